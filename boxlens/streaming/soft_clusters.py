"""Keeping the soft clustering of devices current as reports land.

A stream appends what the clustering needs of each report, by landing date. Each date then
gets a state of its own, made from the state of the date before: older counts fade, the date's
counts are added, and a few updates of the fit go on from the weights so far. A state's folder
is named by the dates and numbers of reports that led to it. A restart finds finished states
in place, and reports that arrive for a date already done only redo the states from there on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxlens import sinks
from boxlens.layout import CLUSTER_ATTRIBUTES
from boxlens.operators import fitting
from boxlens.operators.clustering import attribute_counts
from boxlens.operators.soft_clusters import fit_together

#: What is left of older counts after each date with reports, and updates of the fit for each date.
FADING, UPDATES = 0.9, 5


def clustered_reports(reports: DataFrame, attributes: Sequence[str] = CLUSTER_ATTRIBUTES) -> DataFrame:
    """The landing date, device and attributes of each report, repeats included."""
    return reports.select(F.to_date("landed_at").alias("day"), "mac", *attributes)


def advance_clusters(
    landed: DataFrame,
    table: str,
    start_weights: Callable[[DataFrame, DataFrame, DataFrame], tuple[DataFrame, DataFrame]],
    k: int,
    attributes: Sequence[str] = CLUSTER_ATTRIBUTES,
) -> str | None:
    """Bring the states under ``table`` up to the last date of ``landed``; return the last one's folder.

    A state holds ``counts``, ``devices`` (mac, cluster, weight) and ``values`` (attribute, value,
    cluster, weight). ``start_weights`` takes counts and the weights so far and gives packed
    weights for all devices and values, new ones included.
    """
    spark, name, before = landed.sparkSession, "", None
    for day, n in sorted(tuple(row) for row in landed.groupBy("day").count().collect()):
        name = hashlib.sha256(f"{name} {day} {n}".encode()).hexdigest()[:16]
        folder = f"{table.rstrip('/')}/day={day}-{name}"
        if not sinks.path_exists(spark, f"{folder}/values"):
            counts = attribute_counts(landed.where(F.col("day") == F.lit(day)), "mac", attributes)
            counts = counts.withColumn("n", F.col("n").cast("double"))
            if before:
                devices, values, old = (spark.read.parquet(f"{before}/{part}") for part in ("devices", "values", "counts"))
                faded = old.withColumn("n", FADING * F.col("n"))
                counts = faded.unionByName(counts).groupBy("mac", "attribute", "value").agg(F.sum("n").alias("n"))
            else:
                devices = spark.createDataFrame([], "mac string, cluster int, weight double")
                values = spark.createDataFrame([], "attribute string, value string, cluster int, weight double")
            counts = fitting.prepare_counts(counts)
            q, j = start_weights(counts, devices, values)
            how = {"max_iterations": UPDATES, "tolerance": -1.0, "accelerate": False}
            fitted = fit_together(counts, [q], [j], [k], rounds_dir=f"{folder}/updates", **how)[0]
            parts = {
                "counts": counts,
                "devices": fitting.unpack(fitted.q, ["mac"], "qa"),
                "values": fitting.unpack(fitted.j, ["attribute", "value"], "ja"),
            }
            for part, rows in parts.items():
                if not sinks.path_exists(spark, f"{folder}/{part}"):
                    sinks.write_whole(rows, f"{folder}/{part}")
        before = folder
    return before
