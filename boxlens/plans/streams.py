"""Streaming jobs: each runs a Structured Streaming query over everything available, then
returns the maintained table. The checkpoint and output folders are parameters of the
``run_*`` functions, so a stopped job restarted with the same folders resumes where
it stopped; the ``(spark, folder)`` jobs use fresh folders under the work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxlens import sources
from boxlens.plans.clustering import K, start_weights
from boxlens.plans.logs import VALID_LOG_SQL, read_ingested
from boxlens.plans.oracle import parsed_log_sql
from boxlens.session import ensure_utc, run_folder, table_path
from boxlens.streaming import operators as ops
from boxlens.streaming.silent_boxes import keep_alerts, read_alerts, signs_of_life
from boxlens.streaming.soft_clusters import advance_clusters, clustered_reports
from boxlens.streaming.tables import read_upserted, run_until_caught_up, start_append_stream, start_update_stream

WINDOW_KEYS = ["window_start", "msg_type", "seen_start"]
COUNT_KEYS = ["mac", "attribute", "value"]


def _folders(spark: SparkSession, job: str) -> tuple[str, str]:
    base = run_folder(spark, job)
    return f"{base}/table", f"{base}/checkpoint"


def _log_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    ensure_utc(spark)
    return sources.stream_log_lines(spark, table_path(sf_dir, "stb_log_lines"))


def _report_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    ensure_utc(spark)
    return sources.stream_reports(spark, table_path(sf_dir, "stb_reports"))


def run_incremental_ingest(lines: DataFrame, table: str, checkpoint: str) -> None:
    """Append typed rows (``status=valid``) and malformed lines (``status=malformed``) to ``table``."""
    run_until_caught_up(start_append_stream(ops.ingest_stream(lines), table, checkpoint, ("status",)))


def incremental_log_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the log as a restartable stream; return the typed rows appended."""
    table, checkpoint = _folders(spark, "incremental_log_ingest")
    run_incremental_ingest(_log_stream(spark, sf_dir), table, checkpoint)
    return read_ingested(spark, table)


INCREMENTAL_LOG_INGEST_SQL = f"SELECT * FROM {VALID_LOG_SQL}"


def run_msg_type_windows(lines: DataFrame, table: str, checkpoint: str) -> None:
    run_until_caught_up(start_update_stream(ops.msg_type_windows(lines), table, checkpoint, WINDOW_KEYS))


def stream_msg_type_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid lines per five-minute window and message type, lines over an hour late dropped."""
    table, checkpoint = _folders(spark, "stream_msg_type_windows")
    run_msg_type_windows(_log_stream(spark, sf_dir), table, checkpoint)
    return read_msg_type_windows(spark, table)


def read_msg_type_windows(spark: SparkSession, table: str) -> DataFrame:
    """Current counts per (window, message type) of a table kept by :func:`run_msg_type_windows`."""
    partial = read_upserted(spark, table, WINDOW_KEYS)
    return ops.msg_type_window_totals(partial).select("window_start", "window_end", "msg_type", "n")


STREAM_MSG_TYPE_WINDOWS_SQL = f"""
SELECT time_bucket(INTERVAL '5 minutes', event_ts) AS window_start,
       time_bucket(INTERVAL '5 minutes', event_ts) + INTERVAL '5 minutes' AS window_end, msg_type, count(*) AS n
FROM {VALID_LOG_SQL} WHERE event_ts IS NOT NULL AND collected_at <= event_ts + INTERVAL '1 hour'
GROUP BY 1, 2, 3
"""


def run_attribute_counts(lines: DataFrame, table: str, checkpoint: str) -> None:
    run_until_caught_up(start_update_stream(ops.attribute_count_updates(lines), table, checkpoint, COUNT_KEYS))


def stream_attribute_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The count table N kept current as log lines stream in."""
    table, checkpoint = _folders(spark, "stream_attribute_counts")
    run_attribute_counts(_log_stream(spark, sf_dir), table, checkpoint)
    return read_upserted(spark, table, COUNT_KEYS).select("mac", "attribute", "value", "n")


def _stream_counts_sql() -> str:
    from boxlens.plans.clustering import _counts_sql

    return _counts_sql(VALID_LOG_SQL)


STREAM_ATTRIBUTE_COUNTS_SQL = _stream_counts_sql()


def run_device_last_state(lines: DataFrame, table: str, checkpoint: str) -> None:
    run_until_caught_up(start_update_stream(ops.device_last_state(lines), table, checkpoint, ["mac"]))


def stream_device_last_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each device's latest report, upserted as log lines stream in."""
    table, checkpoint = _folders(spark, "stream_device_last_state")
    run_device_last_state(_log_stream(spark, sf_dir), table, checkpoint)
    cols = ["mac", "event_ts", "msg_type", "stream_type", "player_url", "agent_version", "collected_at"]
    return read_upserted(spark, table, ["mac"]).select(*cols)


STREAM_DEVICE_LAST_STATE_SQL = f"""
SELECT mac, event_ts, msg_type, stream_type, player_url, agent_version, collected_at FROM (
  SELECT *, row_number() OVER (PARTITION BY mac ORDER BY event_ts DESC NULLS LAST, collected_at DESC,
                               source_file DESC, line_no DESC) AS rn
  FROM {VALID_LOG_SQL})
WHERE rn = 1
"""


def run_report_landing(reports: DataFrame, table: str, checkpoint: str) -> None:
    run_until_caught_up(start_append_stream(ops.landed_reports(reports), table, checkpoint))


def stream_report_landing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed reports landed as a stream with exact repeats dropped."""
    table, checkpoint = _folders(spark, "stream_report_landing")
    stream = _report_stream(spark, sf_dir)
    run_report_landing(stream, table, checkpoint)
    return spark.read.schema(stream.schema).parquet(table)


STREAM_REPORT_LANDING_SQL = "SELECT DISTINCT * FROM stb_reports"


def run_channel_viewers(reports: DataFrame, table: str, checkpoint: str) -> None:
    """Append the (channel, window, device) rows of a report stream to ``table``."""
    run_until_caught_up(start_append_stream(ops.channel_viewers(reports), table, checkpoint))


def stream_channel_viewers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct devices playing each channel per five-minute window, late reports dropped."""
    table, checkpoint = _folders(spark, "stream_channel_viewers")
    run_channel_viewers(_report_stream(spark, sf_dir), table, checkpoint)
    return read_channel_viewers(spark, table)


def read_channel_viewers(spark: SparkSession, table: str) -> DataFrame:
    """Current distinct devices per (channel, window) of a table kept by :func:`run_channel_viewers`."""
    schema = "channel_id int, window_start timestamp, window_end timestamp, mac string"
    rows = spark.read.schema(schema).parquet(table)
    return ops.channel_viewer_totals(rows).select("channel_id", "window_start", "window_end", "devices")


STREAM_CHANNEL_VIEWERS_SQL = """
SELECT channel_id, time_bucket(INTERVAL '5 minutes', event_ts) AS window_start,
       time_bucket(INTERVAL '5 minutes', event_ts) + INTERVAL '5 minutes' AS window_end, count(DISTINCT mac) AS devices
FROM stb_reports
WHERE stream_type = 'M' AND channel_id >= 0 AND event_ts IS NOT NULL AND landed_at <= event_ts + INTERVAL '1 hour'
GROUP BY 1, 2, 3
"""


def run_parse_error_rate(lines: DataFrame, table: str, checkpoint: str) -> None:
    run_until_caught_up(start_update_stream(ops.parse_error_rate(lines), table, checkpoint, ["hour"]))


def stream_parse_error_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines and malformed lines per hour of collection time, as the log streams in."""
    table, checkpoint = _folders(spark, "stream_parse_error_rate")
    run_parse_error_rate(_log_stream(spark, sf_dir), table, checkpoint)
    return read_upserted(spark, table, ["hour"]).select("hour", "lines", "malformed")


STREAM_PARSE_ERROR_RATE_SQL = f"""
SELECT date_trunc('hour', collected_at) AS hour, count(*) AS lines, count(reason) AS malformed
FROM {parsed_log_sql()} GROUP BY 1
"""


def run_silent_boxes(lines: DataFrame, table: str, checkpoint: str) -> None:
    """Append an alert to ``table`` for each box that fell silent; ``lines`` come in order of collection."""
    writer = signs_of_life(lines).writeStream.foreachBatch(keep_alerts(table)).option("checkpointLocation", checkpoint)
    run_until_caught_up(writer.trigger(availableNow=True).start())


def stream_silent_boxes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One alert for each time a box was silent for an hour, as the log streams in."""
    table, checkpoint = _folders(spark, "stream_silent_boxes")
    run_silent_boxes(_log_stream(spark, sf_dir), table, checkpoint)
    return read_alerts(spark, table)


STREAM_SILENT_BOXES_SQL = f"""
WITH s AS (SELECT translate(mac, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS mac,
                  least(event_ts, collected_at) AS heard, min(collected_at) AS first_seen FROM {VALID_LOG_SQL} GROUP BY ALL)
SELECT mac, heard AS last_heard, heard + INTERVAL 1 HOUR AS alert_at FROM s
WHERE first_seen <= heard + INTERVAL 1 HOUR AND heard + INTERVAL 1 HOUR < (SELECT max(collected_at) FROM stb_log_lines)
  AND NOT EXISTS (SELECT 1 FROM s later WHERE later.mac = s.mac AND later.heard > s.heard
                  AND later.first_seen <= s.heard + INTERVAL 1 HOUR)
"""


def run_soft_clusters(reports: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Take in a stream of reports and return the device weights after its last landing date."""
    stream = clustered_reports(reports)
    run_until_caught_up(start_append_stream(stream, f"{table}/reports", checkpoint, ("day",)))
    spark = reports.sparkSession
    landed = spark.read.schema(stream.schema).parquet(f"{table}/reports")
    last = advance_clusters(landed, f"{table}/states", start_weights, K)
    if last is None:
        return spark.createDataFrame([], "mac string, cluster int, weight double")
    return spark.read.parquet(f"{last}/devices")


def stream_soft_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster weights of all devices, kept current as typed reports stream in, older ones fading."""
    table, checkpoint = _folders(spark, "stream_soft_clusters")
    return run_soft_clusters(_report_stream(spark, sf_dir), table, checkpoint)
