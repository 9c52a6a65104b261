"""Device-level selections: distinct devices, the busiest devices and their records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Entities that a summary tracks and those it names; reducers that merge the tasks' summaries before the last one.
TRACKED, NAMED, MERGERS = 10_000, 1_000, 256
#: An entity that a summary of n rows does not name has at most this many times n / TRACKED rows:
#: twice the summary's largest error, 3.5 / size, where TRACKED is at most 3/4 of the size.
UNNAMED = 2 * 3.5 * 0.75
BUCKETS = 2**18


def distinct_devices(df: DataFrame, entity: str = "mac") -> DataFrame:
    return df.select(entity).distinct()


def top_entities(df: DataFrame, entity: str = "mac", k: int = 10) -> DataFrame:
    """The ``k`` entities with the most rows: rank, entity, n; ties go to the smaller key.

    Counting aggregates partially per task; the top-k is a bounded
    ``TakeOrderedAndProject`` over the per-entity counts, never a full sort.
    """
    counts = df.groupBy(entity).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc(entity)).limit(k)
    # At most k rows: ranking them in one partition is bounded work.
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("n"), F.asc(entity))).cast("int").alias("rank"), entity, "n"
    )


def top_entities_bounded(df: DataFrame, entity: str = "mac", k: int = 10) -> DataFrame:
    """The rows of :func:`top_entities` for very many entities, most of which are never shuffled.

    Each task keeps a frequent-items summary of fixed size. The entities that the merged
    summary names are counted exactly; the ``k``-th count is then a number of rows that
    the result must reach. If no other entity can reach it, they are the answer. Otherwise
    rows are counted in a fixed number of hash buckets, and entities only in buckets that
    reach it as a whole. Reads ``df`` two to four times, so it should be a scan.
    """
    items, item = df.select(F.col(entity).alias("item")), F.col("item")
    summaries = (
        items.withColumn("merger", F.pmod(F.spark_partition_id(), F.lit(MERGERS)))
        .groupBy("merger")
        .agg(F.expr(f"approx_top_k_accumulate(item, {TRACKED})").alias("summary"), F.count(F.lit(1)).alias("n"))
    )
    merged = F.expr(f"approx_top_k_estimate(approx_top_k_combine(summary, {TRACKED}), {NAMED})")
    # Grouped by a constant, since combining fails on a partition that has no summary.
    summary = summaries.groupBy(F.lit("all")).agg(merged.alias("named"), F.sum("n").alias("n")).select("named", "n").first()
    named, n = summary or ([], 0)
    likely = df.sparkSession.createDataFrame([(row["item"],) for row in named], items.schema).toDF("likely")
    counted = top_entities(items.join(F.broadcast(likely), item.eqNullSafe(F.col("likely")), "left_semi"), "item", k)
    top = counted.collect()
    reached = top[-1]["n"] if len(top) == k else 0
    if reached > max(UNNAMED * n / TRACKED, named[-1]["count"] if len(named) == NAMED else 0):
        return df.sparkSession.createDataFrame(top, counted.schema).withColumnRenamed("item", entity)
    bucket = F.pmod(F.xxhash64("item"), F.lit(BUCKETS))
    full = items.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= reached)
    able = items.join(F.broadcast(full.select("bucket")), bucket == F.col("bucket"), "left_semi")
    return top_entities(able, "item", k).withColumnRenamed("item", entity)


def records_of(df: DataFrame, keys: DataFrame, entity: str = "mac") -> DataFrame:
    """Every row of ``df`` whose entity is among ``keys`` (a small, bounded key list)."""
    return df.join(F.broadcast(keys.select(entity)), on=entity, how="left_semi")


def top_entity_records(df: DataFrame, entity: str = "mac", k: int = 10) -> DataFrame:
    """All rows of the ``k`` busiest entities, repeats kept, columns unchanged."""
    return records_of(df, top_entities(df, entity, k), entity).select(*df.columns)
