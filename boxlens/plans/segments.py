"""From raw report lines to device segments in one run, with every step's result stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlens import sinks
from boxlens.layout import CLUSTER_ATTRIBUTES
from boxlens.operators import clustering, delivery, fitting, ingest
from boxlens.operators.accounts import same_box
from boxlens.operators.soft_clusters import fit_together
from boxlens.plans.clustering import K, _drawn_weights
from boxlens.plans.common import log_lines
from boxlens.session import run_folder

VALUE = ["attribute", "value"]


def segment_devices(lines: DataFrame, output: str) -> DataFrame:
    """Parse ``lines``, drop repeats, fit the soft clustering and return each device's cluster.

    Writes below ``output``: ``lines``, each distinct line once, typed under ``status=valid`` and
    with its reason under ``status=malformed``; ``devices`` and ``values``, the fitted weights;
    and ``profile``, the probability of each attribute value within a cluster. Returns mac (in
    lower case), cluster, weight and reports.
    """
    spark = lines.sparkSession

    def kept(rows: DataFrame, part: str, *partition_by: str) -> DataFrame:
        sinks.write_parquet(rows, f"{output}/{part}", partition_by)
        return spark.read.schema(rows.schema).parquet(f"{output}/{part}")

    status = F.when(F.col(ingest.REASON).isNull(), "valid").otherwise("malformed")
    parsed = kept(delivery.parse_distinct_lines(lines).withColumn("status", status), "lines", "status")
    telemetry = parsed.where("status = 'valid'").withColumn("mac", same_box(F.col("mac")))
    counts = fitting.prepare_counts(clustering.attribute_counts(telemetry, "mac", CLUSTER_ATTRIBUTES))
    q, j = _drawn_weights(counts, K)
    fitted = fit_together(counts, [q], [j], [K])[0]
    devices = kept(fitting.unpack(fitted.q, ["mac"], "qa"), "devices")
    kept(fitting.unpack(fitted.j, VALUE, "ja"), "values")
    kept(value_probabilities(fitted.j, fitting.value_totals(counts)), "profile")
    reports = telemetry.groupBy("mac").agg(F.count("*").alias("reports"))
    return clustering.cluster_assignment(devices).join(reports, "mac")


def value_probabilities(values: DataFrame, totals: DataFrame) -> DataFrame:
    """How likely a report from each cluster is to carry each attribute value.

    Takes packed value weights and the count ``n`` of each value. Returns attribute, value,
    cluster and probability, which sums to one over the values of an attribute.
    """
    counted = totals.select(F.col("attribute").alias("a"), F.col("value").alias("v"), "n")
    same = (F.col("attribute") == F.col("a")) & F.col("value").eqNullSafe(F.col("v"))
    likely = fitting.value_likelihoods(values, totals, K).join(counted, same)
    shares = likely.select(*VALUE, F.transform("la", lambda x: x * F.col("n")).alias("shares"))
    return fitting.unpack(shares, VALUE, "shares").withColumnRenamed("weight", "probability")


def device_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each device of the raw log with its cluster, the weight in it and its distinct reports."""
    return segment_devices(log_lines(spark, sf_dir), run_folder(spark, "device_segments"))
