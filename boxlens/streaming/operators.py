"""Streaming transformations of report lines and typed reports.

Each function takes a streaming DataFrame and returns the streaming result;
the same functions work on a batch DataFrame, which is how tests compare
them with the batch jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxlens.layout import CLUSTER_ATTRIBUTES, ORIGIN_COLUMNS, TELEMETRY_COLUMNS
from boxlens.operators import ingest
from boxlens.operators.clustering import attribute_counts

LATE_AFTER = "1 hour"
WINDOW = "5 minutes"
WINDOW_SECONDS = 300


def parsed_lines(lines: DataFrame) -> DataFrame:
    return ingest.parse_lines(lines, keep=ORIGIN_COLUMNS)


def ingest_stream(lines: DataFrame) -> DataFrame:
    """Typed rows and malformed lines in one stream, split by a ``status`` column."""
    parsed = parsed_lines(lines)
    ok = F.col(ingest.REASON).isNull()
    return parsed.select(
        *TELEMETRY_COLUMNS,
        *ORIGIN_COLUMNS,
        F.when(~ok, F.col("line")).alias("line"),
        ingest.REASON,
        F.when(ok, F.lit("valid")).otherwise(F.lit("malformed")).alias("status"),
    )


def _arrived_in_time(arrival: str) -> F.Column:
    return F.col(arrival) <= F.col("event_ts") + F.expr(f"INTERVAL {LATE_AFTER}")


def _window_start(ts: str) -> F.Column:
    """Start of the 5-minute window (aligned to 00:00 UTC) holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / WINDOW_SECONDS) * WINDOW_SECONDS)


def msg_type_windows(lines: DataFrame) -> DataFrame:
    """Valid lines per 5-minute event-time window and message type, late lines dropped.

    A line counts only if it was collected at most an hour after its event
    time. State is bounded by a watermark on ``seen``, the earlier of event
    and collection time, trailing by the same hour: lines arrive in
    collection order, so no line that still counts is ever behind it, and a
    box whose clock runs ahead cannot push it forward. Counts are kept per
    (window, message type, window of ``seen``); :func:`msg_type_window_totals`
    adds up the partial counts of one window.
    """
    valid = ingest.valid_rows(parsed_lines(lines))
    timely = valid.where(F.col("event_ts").isNotNull() & _arrived_in_time("collected_at"))
    seen = timely.withColumn("_seen", F.least("event_ts", "collected_at")).withWatermark("_seen", LATE_AFTER)
    counted = seen.groupBy(_window_start("event_ts").alias("window_start"), "msg_type", F.window("_seen", WINDOW).alias("_seen_window")).count()
    return counted.select(
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {WINDOW}")).alias("window_end"),
        "msg_type",
        F.col("_seen_window.start").alias("seen_start"),
        F.col("count").alias("n"),
    )


def msg_type_window_totals(partial_counts: DataFrame) -> DataFrame:
    """Totals per (window, message type) from the partial counts of :func:`msg_type_windows`."""
    return partial_counts.groupBy("window_start", "window_end", "msg_type").agg(F.sum("n").cast("long").alias("n"))


def attribute_count_updates(lines: DataFrame) -> DataFrame:
    """The count table N over valid lines, as a running aggregation (no row is dropped)."""
    valid = ingest.valid_rows(parsed_lines(lines))
    return attribute_counts(valid, "mac", CLUSTER_ATTRIBUTES)


def device_last_state(lines: DataFrame) -> DataFrame:
    """Per device, its report with the latest event time (ties: later collection, file, line)."""
    valid = ingest.valid_rows(parsed_lines(lines))
    latest = valid.groupBy("mac").agg(
        F.max(
            F.struct("event_ts", "collected_at", "source_file", "line_no", "msg_type", "stream_type", "player_url", "agent_version")
        ).alias("_s")
    )
    return latest.select(
        "mac",
        *[F.col(f"_s.{c}").alias(c) for c in ("event_ts", "msg_type", "stream_type", "player_url", "agent_version", "collected_at")],
    )


def landed_reports(reports: DataFrame, watermark: str = "1 hour") -> DataFrame:
    """Distinct typed reports; state for a landing time is kept for ``watermark`` after it.

    Reports must arrive in landing order: one that landed earlier than the newest by more
    than ``watermark`` is dropped, so backfills need a batch job.
    """
    return reports.withWatermark("landed_at", watermark).dropDuplicates(reports.columns)


def channel_viewers(reports: DataFrame) -> DataFrame:
    """Distinct (channel, 5-minute event-time window, device) rows, late reports dropped.

    A report counts only if it landed at most an hour after its event time.
    Repeats of a device in a window are dropped within a watermark on the
    earlier of event and landing time (so a box with a fast clock cannot
    push on-time reports out), keeping state to one small row per
    (channel, window, device) for an hour. :func:`channel_viewer_totals`
    counts the distinct devices per window from these rows, which stays
    exact even if a repeat arrives after its state was dropped.
    """
    played = reports.where(
        (F.col("stream_type") == "M") & (F.col("channel_id") >= 0) & F.col("event_ts").isNotNull() & _arrived_in_time("landed_at")
    )
    seen = played.withColumn("_seen", F.least("event_ts", "landed_at")).withWatermark("_seen", LATE_AFTER)
    keyed = seen.select("channel_id", _window_start("event_ts").alias("window_start"), "mac", "_seen")
    firsts = keyed.dropDuplicatesWithinWatermark(["channel_id", "window_start", "mac"])
    return firsts.select(
        "channel_id", "window_start", (F.col("window_start") + F.expr(f"INTERVAL {WINDOW}")).alias("window_end"), "mac"
    )


def channel_viewer_totals(viewers: DataFrame) -> DataFrame:
    """Distinct devices per (channel, window) from the rows of :func:`channel_viewers`.

    Exact distinct counting is planned in two levels (by device first), so a
    popular channel's window is spread over many tasks.
    """
    return viewers.groupBy("channel_id", "window_start", "window_end").agg(F.count_distinct("mac").alias("devices"))


def parse_error_rate(lines: DataFrame) -> DataFrame:
    """Lines and malformed lines per hour of collection time.

    No line is too late to count: a file may arrive days after its lines were
    collected. State holds two counts for each hour.
    """
    parsed = parsed_lines(lines)
    counted = parsed.groupBy(F.window("collected_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.col(ingest.REASON)).alias("malformed")
    )
    return counted.select(F.col("window.start").alias("hour"), "lines", "malformed")
