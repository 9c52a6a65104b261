"""Summaries of measures for any period, merged from states stored for each day.

A state holds what merges exactly (count, mean, sum of squared differences, least and largest
reading) and two sketches: quantiles of the readings and the number of devices with one. Every
run appends the states of its rows to the table, so late rows add to the summary of their own
day and no earlier state changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlens.functions.stats import SUMMARY_FIELDS, VALID_RULE_MEASURES, readings, valid_reading

#: Accuracy of the sketches: ranks within about 0.5 %, devices within about 1 %.
QUANTILE_SIZE, DEVICE_BITS = 400, 14
STATE_SCHEMA = (
    "column_name string, n long, mean double, squares double, min_value double, max_value double, "
    "quantiles binary, devices binary, day date"
)


def summarise_days(df: DataFrame, table: str, measures: Sequence[str] = VALID_RULE_MEASURES) -> None:
    """Append a state for each UTC date of ``event_ts`` and measure in ``df``, valid readings only.

    Rows without ``event_ts`` belong to no day. Summarise every row once.
    """
    stacked = df.where("event_ts is not null").select(
        F.to_date("event_ts").alias("day"), "mac", readings([(m, valid_reading(m)) for m in measures])
    )
    states = stacked.where("v is not null").groupBy("day", "column_name").agg(
        F.count("v").alias("n"),
        F.avg("v").alias("mean"),
        (F.var_pop("v") * F.count("v")).alias("squares"),
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
        F.kll_sketch_agg_double("v", F.lit(QUANTILE_SIZE)).alias("quantiles"),
        F.hll_sketch_agg("mac", F.lit(DEVICE_BITS)).alias("devices"),
    )
    states.write.mode("append").partitionBy("day").parquet(table)


def report_period(
    spark: SparkSession, table: str, first: str, last: str, measures: Sequence[str] = VALID_RULE_MEASURES
) -> DataFrame:
    """Summaries over the days from ``first`` to ``last``, both included, read from stored states alone.

    Returns for each measure: column_name, n, mean, stddev, min_value, max_value, and
    approximately the median and the number of devices. Without readings n and devices are 0
    and the rest is NULL.
    """
    day = F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    states = spark.read.schema(STATE_SCHEMA).parquet(table).where(day)
    overall = states.groupBy("column_name").agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("overall"))
    apart = F.col("squares") + F.col("n") * (F.col("mean") - F.col("overall")) ** 2
    merged = states.join(overall, "column_name").groupBy("column_name").agg(
        F.sum("n").alias("n"),
        F.first("overall").alias("mean"),
        F.sqrt(F.sum(apart) / F.sum("n")).alias("stddev"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.kll_sketch_get_quantile_double(F.kll_merge_agg_double("quantiles"), F.lit(0.5)).alias("median"),
        F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("devices"),
    )
    every = spark.createDataFrame([(m,) for m in measures], "column_name string").join(merged, "column_name", "left")
    zero = {name: F.coalesce(name, F.lit(0)) for name in ("n", "devices")}
    return every.withColumns(zero).select("column_name", *SUMMARY_FIELDS, "median", "devices")
