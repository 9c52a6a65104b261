"""Repeated deliveries: deduplicating lines, reporting repeats, merging two collectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxlens.layout import TELEMETRY_COLUMNS
from boxlens.operators import ingest


def parse_distinct_lines(lines: DataFrame) -> DataFrame:
    """Each distinct line text parsed once, with its earliest delivery and the delivery count.

    Earliest = smallest (collected_at, source_file, line_no). Copies are merged
    as plain text, on each task before the shuffle, and only one of them is typed.
    """
    merged = lines.groupBy("line").agg(
        F.min(F.struct("collected_at", "source_file", "line_no")).alias("_first"), F.count(F.lit(1)).alias("deliveries")
    )
    origin = ("source_file", "line_no", "collected_at")
    parsed = ingest.parse_lines(merged.select("line", "_first.*", "deliveries"))
    return parsed.select("line", *TELEMETRY_COLUMNS, *origin, "deliveries", ingest.REASON)


def dedup_lines(lines: DataFrame) -> DataFrame:
    """The valid rows of :func:`parse_distinct_lines`."""
    return parse_distinct_lines(lines).where(F.col(ingest.REASON).isNull()).drop(ingest.REASON)


def duplicate_delivery_report(lines: DataFrame) -> DataFrame:
    """Per source_file: its rows, and how many of them carry a line text seen in more than one row.

    Rows are counted per file and text first, so a very common text (an empty
    line, say) brings one row for each file to the join, however often it occurs.
    """
    per_file = lines.groupBy("source_file", "line").agg(F.count(F.lit(1)).alias("_n"))
    repeated = per_file.groupBy("line").agg(F.sum("_n").alias("_copies")).where(F.col("_copies") > 1)
    tagged = per_file.join(repeated, per_file["line"].eqNullSafe(repeated["line"]), "left")
    return tagged.groupBy("source_file").agg(
        F.sum("_n").alias("lines"), F.coalesce(F.sum(F.when(F.col("_copies") > 1, F.col("_n"))), F.lit(0)).alias("repeated")
    )


IDENTITY = ("mac", "event_ts", "counter", "msg_type")


def unify_telemetry(from_log: DataFrame, from_reports: DataFrame) -> DataFrame:
    """One row per report from the log (``collected_at``) and the typed collector (``landed_at``)."""
    log_rows = from_log.select(*TELEMETRY_COLUMNS, F.lit("log").alias("origin"), F.col("collected_at").alias("arrived_at"))
    report_rows = from_reports.select(*TELEMETRY_COLUMNS, F.lit("reports").alias("origin"), F.col("landed_at").alias("arrived_at"))
    return latest_arrivals(log_rows.unionByName(report_rows))


def latest_arrivals(rows: DataFrame) -> DataFrame:
    """One row per report identity (mac, event_ts, counter, msg_type), from its latest arrival.

    Ties in arrival go to the typed collector. Rows without a full identity are
    left out. One aggregation by identity with ``max`` over (arrived_at, origin
    rank, row) picks the winner, so merging results again changes nothing.
    """
    known = rows.dropna(subset=list(IDENTITY)).withColumn("_rank", (F.col("origin") == "reports").cast("int"))
    rest = [c for c in TELEMETRY_COLUMNS if c not in IDENTITY]
    best = known.groupBy(*IDENTITY).agg(F.max(F.struct("arrived_at", "_rank", *rest, "origin")).alias("_w"))
    columns = [F.col(c) if c in IDENTITY else F.col(f"_w.{c}").alias(c) for c in TELEMETRY_COLUMNS]
    return best.select(*columns, "_w.origin", "_w.arrived_at")
