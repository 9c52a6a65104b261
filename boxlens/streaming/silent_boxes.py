"""Alerts for boxes that fall silent while the log streams in.

A box is silent when, an hour after a report, no later one has been collected. Each
micro-batch appends its alerts to a table and stores the boxes that may still fall silent.
Those were all heard within the last hour, so what is kept does not grow with the log. A
replayed batch starts from what the batch before it stored and finds its own alerts in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxlens import sinks
from boxlens.operators import ingest
from boxlens.operators.accounts import same_box
from boxlens.streaming.operators import parsed_lines

SILENCE_MICROS = 3600 * 1_000_000
ALERTS = "mac string, last_heard timestamp, alert_at timestamp"


def signs_of_life(lines: DataFrame) -> DataFrame:
    """``mac``, ``heard`` and ``collected_at`` of every line; malformed ones have no mac.

    A report counts from its event time, or from its collection if that is earlier, so that a
    box with a fast clock can't hide its silence.
    """
    box = F.when(F.col(ingest.REASON).isNull(), same_box(F.col("mac")))
    return parsed_lines(lines).select(box.alias("mac"), F.least("event_ts", "collected_at").alias("heard"), "collected_at")


def unanswered(signs: DataFrame) -> DataFrame:
    """The signs of life that no later one of the same box followed within an hour.

    Signs collected over an hour late are left out: they neither prevent nor repeat an alert.
    """
    deadline = F.unix_micros("heard") + SILENCE_MICROS
    timely = signs.where(F.col("mac").isNotNull() & (F.unix_micros("collected_at") <= deadline))
    later = Window.partitionBy("mac").orderBy(F.desc("heard"), "collected_at").rowsBetween(Window.unboundedPreceding, -1)
    answer = F.unix_micros(F.min("collected_at").over(later))
    return timely.withColumn("answer", answer).where(F.col("answer").isNull() | (F.col("answer") > deadline)).drop("answer")


def keep_alerts(table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends each batch's alerts to ``table``.

    It takes the rows of :func:`signs_of_life`, batch after batch in order of collection. A
    table belongs to one checkpoint. Boxes stored by this run are removed two batches later.
    """
    stored: list[str] = []

    def follow(batch: DataFrame, batch_id: int) -> None:
        spark, root = batch.sparkSession, table.rstrip("/")
        alerts, waiting, before = (
            f"{root}/{part}/batch-{number:012d}"
            for part, number in (("alerts", batch_id), ("waiting", batch_id), ("waiting", batch_id - 1))
        )
        if sinks.path_exists(spark, alerts):
            return
        signs = batch.persist()
        now = signs.agg(F.max(F.unix_micros("collected_at"))).first()[0] or 0
        if sinks.path_exists(spark, before):
            signs = signs.unionByName(spark.read.schema(batch.schema).parquet(before))
        last = unanswered(signs)
        over = F.unix_micros("heard") + SILENCE_MICROS < now
        if not sinks.path_exists(spark, waiting):
            stored.append(sinks.write_whole(last.where(~over), waiting))
        alert_at = F.timestamp_micros(F.unix_micros("heard") + SILENCE_MICROS)
        sinks.write_whole(last.where(over).select("mac", F.col("heard").alias("last_heard"), alert_at.alias("alert_at")), alerts)
        batch.unpersist()
        while len(stored) > 2:
            fs, path = sinks._fs(spark, stored.pop(0))
            fs.delete(path, True)

    return follow


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    """All alerts of a table kept by :func:`keep_alerts`."""
    folder = f"{table.rstrip('/')}/alerts"
    if not sinks.path_exists(spark, folder):
        return spark.createDataFrame([], ALERTS)
    return spark.read.schema(ALERTS).option("recursiveFileLookup", True).parquet(folder)
