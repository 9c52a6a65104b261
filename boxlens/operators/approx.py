"""One-pass approximate aggregates: distinct counts, quantiles and heavy hitters.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx``
(Greenwald-Khanna) keep a fixed-size sketch per group and merge partial
sketches across tasks, so they cost one scan and a tiny shuffle at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxlens.functions.stats import VALID_RULE_MEASURES, readings, valid_reading, with_every_name

# Relative standard deviation of the HyperLogLog++ estimate; about 3 sigma stays inside 5%.
DISTINCT_RSD = 0.015
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 1000
IDENTIFIER_COLUMNS = ("mac", "stb_ip", "stream_addr", "player_url", "service_account_number", "channel_id", "play_session")


def approx_distinct_devices(df: DataFrame) -> DataFrame:
    timed = df.where(F.col("event_ts").isNotNull())
    return timed.groupBy(F.to_date("event_ts").alias("day")).agg(
        F.approx_count_distinct("mac", DISTINCT_RSD).alias("approx_devices")
    )


def approx_distinct_per_column(df: DataFrame, columns=IDENTIFIER_COLUMNS) -> DataFrame:
    """Estimated distinct non-NULL values (as text) per column, one sketch per column."""
    stacked = df.select(readings([(c, F.col(c).cast("string")) for c in columns]))
    stacked = with_every_name(stacked, columns)
    return stacked.groupBy("column_name").agg(F.approx_count_distinct("v", DISTINCT_RSD).alias("approx_distinct"))


def approx_measure_quantiles(df: DataFrame, measures=VALID_RULE_MEASURES) -> DataFrame:
    """Exact valid counts and approximate 50th, 90th and 99th percentiles per measure."""
    stacked = df.select(readings([(m, valid_reading(m)) for m in measures]))
    stacked = with_every_name(stacked, measures)
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = stacked.groupBy("column_name").agg(F.count("v").alias("n"), q.alias("_q"))
    return out.select("column_name", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))])


def approx_top_channels(df: DataFrame, k: int = 20) -> DataFrame:
    """The k most played channels by playing reports.

    The per-channel count is an exact partial aggregation (channels are few
    and do not grow with the data), then a bounded top-k; exact counts are
    within any error the approximate contract allows.
    """
    played = df.where((F.col("stream_type") == "M") & (F.col("channel_id") >= 0))
    counts = played.groupBy("channel_id").agg(F.count(F.lit(1)).alias("approx_reports"))
    return counts.orderBy(F.desc("approx_reports"), F.asc("channel_id")).limit(k)
