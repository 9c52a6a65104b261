"""Running streams to completion and keeping upserted tables.

Aggregations that must be read "as of now" (counts per key, a device's last
state) run in update mode: each micro-batch emits the current value of every
key it changed. :func:`keep_upserted` stores them as a folder of changes for
each batch and, every few batches, merges everything into one folder with a row
for each key, so the table's size follows its keys and not its batches. A batch
that is replayed after a failure finds its folder in place and adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boxlens import sinks

BATCH = "_batch_id"
MERGED, CHANGES = "merged-", "changes-"
#: Parts a table may have before they are merged.
MERGE_EVERY = 20


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything present, re-raising failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _parts(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """Batch number and folder of the newest merged part of ``table`` and of all changes since."""
    if not sinks.path_exists(spark, table):
        return []
    fs, root = sinks._fs(spark, table)
    names = [status.getPath().getName() for status in fs.listStatus(root)]
    parts = sorted((int(n.rsplit("-", 1)[1]), n) for n in names if n.startswith((MERGED, CHANGES)))
    start = max((i for i, (_, name) in enumerate(parts) if name.startswith(MERGED)), default=0)
    return [(batch, f"{table.rstrip('/')}/{name}") for batch, name in parts[start:]]


def _newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    newest_first = Window.partitionBy(*keys).orderBy(F.desc(BATCH))
    return rows.withColumn("_rn", F.row_number().over(newest_first)).where(F.col("_rn") == 1).drop("_rn")


def keep_upserted(table: str, keys: Sequence[str], merge_every: int = MERGE_EVERY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts each batch's rows into ``table`` by ``keys``.

    Every ``merge_every`` batches the parts are merged. Parts that this run wrote are
    removed one merge later, so that readers of the table can finish; parts of earlier
    runs stay.
    """
    written: list[str] = []
    merged_away: list[str] = []

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parts = _parts(spark, table)
        if parts and parts[-1][0] >= batch_id:
            return
        rows = batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
        merge = len(parts) >= merge_every
        if merge:
            stored = spark.read.schema(rows.schema).parquet(*(folder for _, folder in parts))
            rows = _newest(stored.unionByName(rows), keys)
        folder = sinks.write_whole(rows, f"{table.rstrip('/')}/{MERGED if merge else CHANGES}{batch_id:012d}")
        if merge:
            for old in merged_away:
                fs, path = sinks._fs(spark, old)
                fs.delete(path, True)
            merged_away[:] = written
            written.clear()
        written.append(folder)

    return upsert


def read_upserted(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """The current row of each key of a table kept by :func:`keep_upserted`."""
    return _newest(spark.read.parquet(*(folder for _, folder in _parts(spark, table))), keys).drop(BATCH)


def start_update_stream(
    df: DataFrame, table: str, checkpoint: str, keys: Sequence[str], merge_every: int = MERGE_EVERY
) -> StreamingQuery:
    """Keep ``table`` at the current rows of ``df``, an aggregation by ``keys``."""
    writer = df.writeStream.outputMode("update").foreachBatch(keep_upserted(table, keys, merge_every))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def start_append_stream(
    df: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Append to a Parquet table through Spark's exactly-once file sink."""
    writer = df.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(availableNow=True).start(path)
