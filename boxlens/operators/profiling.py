"""Numeric summaries that skip in-band sentinels, and category frequency tables.

Every summary is one aggregation over masked values: ``when(rule, value)``
is NULL for readings the rule rejects, so a measure with no valid reading
still yields a row with ``n = 0``. Each input row is stacked into one
(column_name, reading) row per rule inside the scan's pipeline, and the
readings are aggregated by column name (and group), combined partially on
every task before the shuffle: one scan and a few small aggregation
buffers, whatever the number of measures.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxlens.functions.stats import (
    ALWAYS_VALID_MEASURES,
    VALID_RULE_MEASURES,
    readings,
    summary_aggregates,
    unfiltered_reading,
    valid_reading,
    with_every_name,
)

CATEGORY_COLUMNS: tuple[str, ...] = ("msg_type", "stream_type", "lost_overflow", "plc", "agent_version")
IDENTIFIER_COLUMNS: tuple[str, ...] = ("cas_type", "cas_key_time", "mac", "stream_addr", "stb_ip")
URL_PLACEHOLDERS: tuple[str, ...] = ("X",)
ACCOUNT_PLACEHOLDERS: tuple[str, ...] = ("-1", "N/A")


def _summaries(df: DataFrame, rules, group_by: Sequence[str] = ()) -> DataFrame:
    stacked = df.select(*group_by, readings(rules))
    if not group_by:
        stacked = with_every_name(stacked, [name for name, _ in rules])
    return stacked.groupBy(*group_by, "column_name").agg(*summary_aggregates())


def numeric_profile(df: DataFrame, measures: Sequence[str] = ALWAYS_VALID_MEASURES) -> DataFrame:
    """count, mean, population stddev, min, max of each measure over all non-NULL values."""
    return _summaries(df, [(m, unfiltered_reading(m)) for m in measures])


def valid_profile(
    df: DataFrame, measures: Sequence[str] = VALID_RULE_MEASURES, group_by: Sequence[str] = ()
) -> DataFrame:
    """The same statistics over valid readings only, per group when ``group_by`` is given.

    Grouped profiles aggregate partially on each map task before the shuffle,
    so a device or region holding a third of the rows costs no more than
    its share of the scan.
    """
    return _summaries(df, [(m, valid_reading(m)) for m in measures], group_by)


class Rule(NamedTuple):
    """A measure to summarise under ``name`` over the rows where ``condition`` (SQL) is true."""

    name: str
    measure: str
    condition: str


def profile_with_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The same statistics for each of the caller's rules: rule, n, mean, stddev, min_value, max_value."""
    chosen = [(r.name, F.when(F.expr(r.condition), F.col(r.measure).cast("double"))) for r in rules]
    return _summaries(df, chosen).withColumnRenamed("column_name", "rule")


def frequencies(df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Rows per value of each column: column_name, value (text), n. NULL is a value of its own."""
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    long = as_text.unpivot([], list(columns), "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def frequencies_with_total(df: DataFrame, column: str, exclude: Sequence[str]) -> DataFrame:
    """Rows per value of ``column`` leaving out ``exclude`` and NULL, beside the kept total.

    The total is a scalar subquery over the (small) count table, which Spark
    evaluates once and inlines; no join and no single-partition window.
    """
    kept = df.where(F.col(column).isNotNull() & ~F.col(column).isin(*exclude))
    counts = kept.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return df.sparkSession.sql(
        "SELECT value, n, (SELECT sum(n) FROM {counts}) AS total FROM {counts}", counts=counts
    )


def capped_frequencies(df: DataFrame, columns: Sequence[str], cap: int = 30) -> DataFrame:
    """The ``cap`` most frequent values per column with their rank, and whether more exist.

    Ranking runs per column over the already aggregated counts (one row per
    distinct value), ties broken by value ascending with NULL last. Every task
    first keeps its own best ``cap + 1``; the one beyond the cap tells that more exist.
    """
    by_column = Window.partitionBy("column_name")
    rank = F.row_number().over(by_column.orderBy(F.desc("n"), F.asc_nulls_last("value")))
    best = frequencies(df, columns).withColumn("rank", rank).where(F.col("rank") <= cap + 1)
    flagged = best.withColumn("has_more", F.max("rank").over(by_column) > cap)
    return flagged.where(F.col("rank") <= cap).select("column_name", "value", "n", "rank", "has_more")
