"""Error bars for the means of measures when reports of one device are alike."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxlens.functions.stats import VALID_RULE_MEASURES, readings, valid_reading

#: Standard errors on either side of the mean that hold 95 % of a normal distribution.
Z_95 = 1.96


def measure_intervals(df: DataFrame, measures: Sequence[str] = VALID_RULE_MEASURES, entity: str = "mac") -> DataFrame:
    """The mean of each measure's valid readings and its 95 % interval: column_name, n, devices, mean, low, high.

    Devices are taken as independent, single reports are not: the error comes from how far each
    device's readings add up away from the mean. With fewer than two devices there is no
    interval. Readings are summed per device first, so a device with very many costs no more.
    """
    stacked = df.select(entity, readings([(m, valid_reading(m)) for m in measures])).where("v is not null")
    sums = stacked.groupBy("column_name", entity).agg(F.count("v").alias("k"), F.sum("v").alias("s"))
    means = sums.groupBy("column_name").agg(
        F.sum("k").alias("n"), F.count("*").alias("devices"), (F.sum("s") / F.sum("k")).alias("mean")
    )
    away = (F.col("s") - F.col("mean") * F.col("k")) ** 2
    spread = sums.join(means, "column_name").groupBy("column_name").agg(F.sum(away).alias("away"))
    every = df.sparkSession.createDataFrame([(m,) for m in measures], "column_name string")
    error = F.when(F.col("devices") > 1, F.sqrt(F.col("devices") / (F.col("devices") - 1) * F.col("away")) / F.col("n"))
    return every.join(means, "column_name", "left").join(spread, "column_name", "left").select(
        "column_name",
        F.coalesce("n", F.lit(0)).alias("n"),
        F.coalesce("devices", F.lit(0)).alias("devices"),
        "mean",
        (F.col("mean") - Z_95 * error).alias("low"),
        (F.col("mean") + Z_95 * error).alias("high"),
    )
