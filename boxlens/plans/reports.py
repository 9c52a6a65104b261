"""Jobs over the typed collector's rows (``stb_reports``): profiles, counts and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlens import sinks
from boxlens.functions.stats import ALWAYS_VALID_MEASURES, VALID_RULE_MEASURES
from boxlens.operators import activity, approx, devices, faults, intervals, periods, profiling
from boxlens.operators.report import build_report
from boxlens.plans.common import reports
from boxlens.plans.oracle import summary_select, valid_expr
from boxlens.session import run_folder

STATS = ("mean", "stddev", "min_value", "max_value")


def profile_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """count, mean, population stddev, min and max of the 15 always-valid measures."""
    return profiling.numeric_profile(reports(spark, sf_dir))


PROFILE_NUMERIC_SQL = "\nUNION ALL\n".join(
    summary_select(m, f"CAST({m} AS DOUBLE)", "stb_reports") for m in ALWAYS_VALID_MEASURES
)


def profile_valid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The same statistics for 20 measures over their valid readings only."""
    return profiling.valid_profile(reports(spark, sf_dir))


PROFILE_VALID_SQL = "\nUNION ALL\n".join(summary_select(m, valid_expr(m), "stb_reports") for m in VALID_RULE_MEASURES)


def profile_valid_by_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sentinel-aware summaries of the 20 measures for each region."""
    return profiling.valid_profile(reports(spark, sf_dir), group_by=["region_id"])


PROFILE_VALID_BY_REGION_SQL = "\nUNION ALL\n".join(
    summary_select(m, valid_expr(m), "stb_reports", "region_id") for m in VALID_RULE_MEASURES
)


def profile_valid_by_version(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sentinel-aware summaries of the 20 measures for each agent version."""
    return profiling.valid_profile(reports(spark, sf_dir), group_by=["agent_version"])


PROFILE_VALID_BY_VERSION_SQL = "\nUNION ALL\n".join(
    summary_select(m, valid_expr(m), "stb_reports", "agent_version") for m in VALID_RULE_MEASURES
)


def profile_valid_by_device(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sentinel-aware summaries of the 20 measures for each device."""
    return profiling.valid_profile(reports(spark, sf_dir), group_by=["mac"])


PROFILE_VALID_BY_DEVICE_SQL = "\nUNION ALL\n".join(
    summary_select(m, valid_expr(m), "stb_reports", "mac") for m in VALID_RULE_MEASURES
)


def _frequency_sql(columns) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n FROM stb_reports GROUP BY 2"
        for c in columns
    )


def category_frequencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per value of msg_type, stream_type, lost_overflow, plc and agent_version."""
    return profiling.frequencies(reports(spark, sf_dir), profiling.CATEGORY_COLUMNS)


CATEGORY_FREQUENCIES_SQL = _frequency_sql(profiling.CATEGORY_COLUMNS)


def identifier_frequencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per value of cas_type, cas_key_time, mac, stream_addr and stb_ip."""
    return profiling.frequencies(reports(spark, sf_dir), profiling.IDENTIFIER_COLUMNS)


IDENTIFIER_FREQUENCIES_SQL = _frequency_sql(profiling.IDENTIFIER_COLUMNS)


def url_frequencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per player URL other than the placeholder X, beside their total."""
    return profiling.frequencies_with_total(reports(spark, sf_dir), "player_url", profiling.URL_PLACEHOLDERS)


URL_FREQUENCIES_SQL = """
SELECT player_url AS value, count(*) AS n, CAST(sum(count(*)) OVER () AS BIGINT) AS total
FROM stb_reports WHERE player_url IS NOT NULL AND player_url <> 'X' GROUP BY 1
"""


def account_frequencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per service account number other than the unknown markers, beside their total."""
    return profiling.frequencies_with_total(
        reports(spark, sf_dir), "service_account_number", profiling.ACCOUNT_PLACEHOLDERS
    )


ACCOUNT_FREQUENCIES_SQL = """
SELECT service_account_number AS value, count(*) AS n, CAST(sum(count(*)) OVER () AS BIGINT) AS total
FROM stb_reports WHERE service_account_number IS NOT NULL AND service_account_number NOT IN ('-1', 'N/A') GROUP BY 1
"""

CAPPED_COLUMNS = profiling.CATEGORY_COLUMNS + ("player_url",)


def capped_frequencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """At most 30 counted values per categorical column, with rank and a has_more flag."""
    return profiling.capped_frequencies(reports(spark, sf_dir), CAPPED_COLUMNS, cap=30)


CAPPED_FREQUENCIES_SQL = f"""
WITH counts AS ({_frequency_sql(CAPPED_COLUMNS)}),
ranked AS (
  SELECT column_name, value, n,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC NULLS LAST) AS INTEGER) AS rank,
         count(*) OVER (PARTITION BY column_name) > 30 AS has_more
  FROM counts)
SELECT column_name, value, n, rank, has_more FROM ranked WHERE rank <= 30
"""


def statistics_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the full report for the typed reports as a new snapshot and return it."""
    location = run_folder(spark, "statistics_report")
    sinks.write_snapshot(build_report(reports(spark, sf_dir)), location)
    return sinks.read_snapshot(spark, location)


def _report_sql(source: str) -> str:
    stat_items = "[('count', n), ('mean', mean), ('stddev', stddev), ('min', min_value), ('max', max_value)]"
    summary = "\nUNION ALL\n".join(
        [summary_select(f"summary|{m}", f"CAST({m} AS DOUBLE)", source) for m in ALWAYS_VALID_MEASURES]
        + [summary_select(f"valid|{m}", valid_expr(m), source) for m in VALID_RULE_MEASURES]
    )
    freq = "\nUNION ALL\n".join(
        f"SELECT 'frequency' AS section, '{c}' AS column_name, CAST({c} AS VARCHAR) AS item, CAST(count(*) AS DOUBLE) AS metric_value FROM {source} GROUP BY 3"
        for c in profiling.CATEGORY_COLUMNS
    )
    return f"""
WITH stats AS ({summary}),
items AS (
  SELECT split_part(column_name, '|', 1) AS section, split_part(column_name, '|', 2) AS column_name,
         unnest([{{'item': 'count', 'v': CAST(n AS DOUBLE)}}, {{'item': 'mean', 'v': mean}}, {{'item': 'stddev', 'v': stddev}},
                 {{'item': 'min', 'v': min_value}}, {{'item': 'max', 'v': max_value}}]) AS iv
  FROM stats),
urls AS (
  SELECT player_url AS item, CAST(count(*) AS DOUBLE) AS metric_value FROM {source}
  WHERE player_url IS NOT NULL AND player_url <> 'X' GROUP BY 1)
SELECT section, column_name, iv.item AS item, iv.v AS metric_value FROM items
UNION ALL {freq}
UNION ALL SELECT 'url', 'player_url', item, metric_value FROM urls
UNION ALL SELECT 'url', 'player_url', '*total*', coalesce(sum(metric_value), 0) FROM urls
"""


STATISTICS_REPORT_SQL = _report_sql("stb_reports")


def distinct_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every distinct device (mac as written) that sent a typed report."""
    return devices.distinct_devices(reports(spark, sf_dir))


DISTINCT_DEVICES_SQL = "SELECT DISTINCT mac FROM stb_reports"


def top_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten devices with the most typed reports: rank, mac, n."""
    return devices.top_entities(reports(spark, sf_dir), "mac", 10)


TOP_DEVICES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, mac) AS INTEGER) AS rank, mac, n
FROM (SELECT mac, count(*) AS n FROM stb_reports GROUP BY mac ORDER BY n DESC, mac LIMIT 10)
"""


def busiest_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rows of ``top_devices`` for fleets too large to shuffle a count for every device."""
    return devices.top_entities_bounded(reports(spark, sf_dir), "mac", 10)


BUSIEST_DEVICES_SQL = TOP_DEVICES_SQL


def top_device_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All rows of the ten busiest devices, written to Parquet and read back."""
    df = reports(spark, sf_dir)
    folder = run_folder(spark, "top_device_records")
    sinks.write_parquet(devices.top_entity_records(df, "mac", 10), folder)
    return spark.read.schema(df.schema).parquet(folder)


TOP_DEVICE_RECORDS_SQL = """
SELECT r.* FROM stb_reports r
WHERE r.mac IN (SELECT mac FROM (SELECT mac, count(*) AS n FROM stb_reports GROUP BY mac ORDER BY n DESC, mac LIMIT 10))
"""


def hourly_msg_type_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reports per UTC hour of device time and message type."""
    return activity.hourly_msg_type_counts(reports(spark, sf_dir))


HOURLY_MSG_TYPE_COUNTS_SQL = """
SELECT date_trunc('hour', event_ts) AS hour, msg_type, count(*) AS n
FROM stb_reports WHERE event_ts IS NOT NULL GROUP BY 1, 2
"""


def daily_device_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per device and day: reports, playing reports, channels watched, first and last report time."""
    return activity.daily_device_activity(reports(spark, sf_dir))


DAILY_DEVICE_ACTIVITY_SQL = """
SELECT mac, CAST(event_ts AS DATE) AS day, count(*) AS reports,
       count(*) FILTER (WHERE stream_type = 'M') AS playing,
       count(DISTINCT channel_id) FILTER (WHERE stream_type = 'M' AND channel_id >= 0) AS channels,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM stb_reports WHERE event_ts IS NOT NULL GROUP BY 1, 2
"""


def channel_hourly_audience(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per channel and hour: distinct devices playing it and playing reports."""
    return activity.channel_hourly_audience(reports(spark, sf_dir))


CHANNEL_HOURLY_AUDIENCE_SQL = """
SELECT channel_id, date_trunc('hour', event_ts) AS hour, count(DISTINCT mac) AS devices, count(*) AS reports
FROM stb_reports WHERE stream_type = 'M' AND channel_id >= 0 AND event_ts IS NOT NULL GROUP BY 1, 2
"""


def clock_skew_by_device(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per device: count, min, max and mean of server time minus device time, in seconds."""
    return activity.clock_skew_by_device(reports(spark, sf_dir))


_SKEW = "(epoch_us(server_ts) - epoch_us(event_ts)) / 1000000.0"
CLOCK_SKEW_BY_DEVICE_SQL = f"""
SELECT mac, count(*) AS n, min({_SKEW}) AS min_skew, max({_SKEW}) AS max_skew,
       avg({_SKEW}) AS mean_skew
FROM stb_reports WHERE event_ts IS NOT NULL AND server_ts IS NOT NULL GROUP BY mac
"""


def device_identity_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Devices seen with more than one account number, address or region."""
    return activity.device_identity_conflicts(reports(spark, sf_dir))


DEVICE_IDENTITY_CONFLICTS_SQL = """
SELECT * FROM (
  SELECT mac, count(DISTINCT service_account_number) AS accounts, count(DISTINCT stb_ip) AS ips,
         count(DISTINCT region_id) AS regions
  FROM stb_reports GROUP BY mac)
WHERE accounts > 1 OR ips > 1 OR regions > 1
"""


def play_session_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per device and play session: reports, time span, channels and decoding errors."""
    return activity.play_session_summary(reports(spark, sf_dir))


PLAY_SESSION_SUMMARY_SQL = """
SELECT mac, play_session, count(*) AS reports, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       count(DISTINCT channel_id) FILTER (WHERE channel_id >= 0) AS channels,
       CAST(coalesce(sum(vid_decode_errors), 0) AS BIGINT) AS decode_errors
FROM stb_reports WHERE play_session >= 0 GROUP BY 1, 2
"""


def reboot_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per device: reports used and how often uptime fell between consecutive reports."""
    return activity.reboot_counts(reports(spark, sf_dir))


REBOOT_COUNTS_SQL = """
WITH rows AS (SELECT DISTINCT * FROM stb_reports WHERE event_ts IS NOT NULL AND uptime IS NOT NULL),
seq AS (SELECT mac, uptime, lag(uptime) OVER (PARTITION BY mac ORDER BY event_ts, counter, uptime) AS prev FROM rows)
SELECT mac, count(*) AS reports, count(*) FILTER (WHERE uptime < prev) AS reboots FROM seq GROUP BY mac
"""


def msg_type_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of consecutive message-type pairs per device, over all devices."""
    return activity.msg_type_transitions(reports(spark, sf_dir))


MSG_TYPE_TRANSITIONS_SQL = """
WITH rows AS (SELECT DISTINCT * FROM stb_reports WHERE event_ts IS NOT NULL AND msg_type IS NOT NULL),
seq AS (SELECT msg_type, lag(msg_type) OVER (PARTITION BY mac ORDER BY event_ts, counter, msg_type) AS prev FROM rows)
SELECT prev AS from_type, msg_type AS to_type, count(*) AS n FROM seq WHERE prev IS NOT NULL GROUP BY 1, 2
"""


def channel_zapping_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per device and day: channel switches between consecutive playing reports, and channels."""
    return activity.channel_zapping_daily(reports(spark, sf_dir))


CHANNEL_ZAPPING_DAILY_SQL = """
WITH rows AS (SELECT DISTINCT * FROM stb_reports WHERE stream_type = 'M' AND channel_id >= 0 AND event_ts IS NOT NULL),
seq AS (SELECT mac, CAST(event_ts AS DATE) AS day, channel_id,
               lag(channel_id) OVER (PARTITION BY mac, CAST(event_ts AS DATE) ORDER BY event_ts, counter, channel_id) AS prev
        FROM rows)
SELECT mac, day, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> channel_id) AS switches,
       count(DISTINCT channel_id) AS channels
FROM seq GROUP BY 1, 2
"""


def account_device_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per service account: distinct devices and reports."""
    return activity.account_device_counts(reports(spark, sf_dir))


ACCOUNT_DEVICE_COUNTS_SQL = """
SELECT service_account_number, count(DISTINCT mac) AS devices, count(*) AS reports
FROM stb_reports WHERE service_account_number IS NOT NULL AND service_account_number NOT IN ('-1', 'N/A') GROUP BY 1
"""


def channel_error_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per channel: playing reports, decode, data and buffer errors, and mean known bitrate."""
    return activity.channel_error_totals(reports(spark, sf_dir))


CHANNEL_ERROR_TOTALS_SQL = f"""
SELECT channel_id, count(*) AS reports,
       CAST(coalesce(sum(vid_decode_errors), 0) AS BIGINT) AS decode_errors,
       CAST(coalesce(sum(vid_data_errors), 0) AS BIGINT) AS data_errors,
       CAST(coalesce(sum(buf_underruns), 0) AS BIGINT) AS underruns,
       avg(CASE WHEN cur_bitrate > 0 THEN CAST(cur_bitrate AS DOUBLE) END) AS mean_bitrate
FROM stb_reports WHERE stream_type = 'M' AND channel_id >= 0 GROUP BY 1
"""


def faulty_boxes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per box: reports with decoding errors beside those other boxes' reports on its channels suggest."""
    return faults.faulty_boxes(reports(spark, sf_dir))


FAULTY_BOXES_SQL = """
WITH r AS (SELECT mac, channel_id, CAST(vid_decode_errors > 0 AS INT) AS bad FROM stb_reports
           WHERE stream_type = 'M' AND channel_id >= 0 AND vid_frames > 0 AND vid_decode_errors IS NOT NULL),
own AS (SELECT mac, channel_id, count(*) AS n, sum(bad) AS bad FROM r GROUP BY ALL),
others AS (SELECT a.mac, a.channel_id, any_value(a.n) AS n, any_value(a.bad) AS bad, sum(b.bad) / sum(b.n) AS rate
           FROM own a JOIN own b ON a.channel_id = b.channel_id AND a.mac <> b.mac GROUP BY ALL)
SELECT mac, CAST(sum(n) AS BIGINT) AS reports, CAST(sum(bad) AS BIGINT) AS bad, sum(n * rate) AS expected,
       sum(bad) - sum(n * rate) > 3 * sqrt(greatest(sum(n * rate), 1)) AS faulty
FROM others GROUP BY mac
"""


def late_arrival_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day of device time: reports, reports landing over an hour late, longest delay."""
    return activity.late_arrival_profile(reports(spark, sf_dir))


_DELAY = "(epoch_us(landed_at) - epoch_us(event_ts)) / 1000000.0"
LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT CAST(event_ts AS DATE) AS day, count(*) AS reports, count(*) FILTER (WHERE {_DELAY} > 3600) AS late,
       max({_DELAY}) AS max_delay
FROM stb_reports WHERE event_ts IS NOT NULL GROUP BY 1
"""


def region_device_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per region: distinct devices, reports and playing reports."""
    return activity.region_device_counts(reports(spark, sf_dir))


REGION_DEVICE_COUNTS_SQL = """
SELECT region_id, count(DISTINCT mac) AS devices, count(*) AS reports,
       count(*) FILTER (WHERE stream_type = 'M') AS playing
FROM stb_reports GROUP BY 1
"""


def version_adoption_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day and agent version: distinct devices and reports."""
    return activity.version_adoption_daily(reports(spark, sf_dir))


VERSION_ADOPTION_DAILY_SQL = """
SELECT CAST(event_ts AS DATE) AS day, agent_version, count(DISTINCT mac) AS devices, count(*) AS reports
FROM stb_reports WHERE event_ts IS NOT NULL GROUP BY 1, 2
"""


def approx_distinct_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct devices per day (HyperLogLog++, within a few percent)."""
    return approx.approx_distinct_devices(reports(spark, sf_dir))


def approx_distinct_per_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct values of each identifier column (HyperLogLog++)."""
    return approx.approx_distinct_per_column(reports(spark, sf_dir))


def approx_measure_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid-reading counts and approximate 50th, 90th and 99th percentiles of the 20 measures."""
    return approx.approx_measure_quantiles(reports(spark, sf_dir))


def approx_top_channels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty channels with the most playing reports, in one partially aggregated pass."""
    return approx.approx_top_channels(reports(spark, sf_dir), 20)


def playback_quality_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per channel and hour: playing reports and mean decode errors, underruns, loss rate and bitrate."""
    means = ["mean_decode_errors", "mean_underruns", "mean_loss_rate", "mean_bitrate"]
    return activity.playback_quality_hourly(reports(spark, sf_dir))


PLAYBACK_QUALITY_HOURLY_SQL = f"""
SELECT channel_id, date_trunc('hour', event_ts) AS hour, count(*) AS reports,
       avg(CAST(vid_decode_errors AS DOUBLE)) AS mean_decode_errors,
       avg(CAST(buf_underruns AS DOUBLE)) AS mean_underruns,
       avg(CASE WHEN mdi_mlr >= 0 THEN mdi_mlr END) AS mean_loss_rate,
       avg(CASE WHEN cur_bitrate > 0 THEN CAST(cur_bitrate AS DOUBLE) END) AS mean_bitrate
FROM stb_reports WHERE stream_type = 'M' AND channel_id >= 0 AND event_ts IS NOT NULL GROUP BY 1, 2
"""


def channel_viewing_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per channel: viewing spells (same channel, reports at most ten minutes apart) and their lengths."""
    out = activity.channel_viewing_spells(reports(spark, sf_dir))
    return out


_GAP = "(epoch_us(event_ts) - epoch_us(prev_ts)) / 1000000.0"
CHANNEL_VIEWING_SPELLS_SQL = f"""
WITH rows AS (SELECT DISTINCT * FROM stb_reports WHERE stream_type = 'M' AND channel_id >= 0 AND event_ts IS NOT NULL),
seq AS (
  SELECT channel_id, event_ts,
         lag(channel_id) OVER w AS prev_channel, lag(event_ts) OVER w AS prev_ts
  FROM rows WINDOW w AS (PARTITION BY mac ORDER BY event_ts, counter, channel_id)),
steps AS (
  SELECT channel_id,
         (prev_channel IS NULL OR prev_channel <> channel_id OR {_GAP} > 600.0) AS start,
         {_GAP} AS gap
  FROM seq)
SELECT channel_id, count(*) FILTER (WHERE start) AS spells,
       sum(CASE WHEN start THEN 0.0 ELSE gap END) AS viewing_seconds,
       sum(CASE WHEN start THEN 0.0 ELSE gap END) / count(*) FILTER (WHERE start) AS mean_spell_seconds
FROM steps GROUP BY channel_id
"""


#: Measures that mean something only while the box reports frames, a bitrate or a stream.
PLAYBACK_RULES = (
    profiling.Rule("video_errors", "vid_decode_errors", "vid_frames > 0"),
    profiling.Rule("known_bitrate", "cur_bitrate", "cur_bitrate > 0"),
    profiling.Rule("av_skew", "av_time_skew", "vid_frames > 0 AND aud_frames > 0"),
    profiling.Rule("restored", "restored", "restored >= 0"),
    profiling.Rule("playing_received", "received", "stream_type = 'M'"),
)


def profile_with_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summaries of measures where they mean something, by :data:`PLAYBACK_RULES`."""
    return profiling.profile_with_rules(reports(spark, sf_dir), PLAYBACK_RULES)


PROFILE_WITH_RULES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{r.name}' AS rule, count(v) AS n, avg(v) AS mean, stddev_pop(v) AS stddev, min(v) AS min_value, "
    f"max(v) AS max_value FROM (SELECT CAST({r.measure} AS DOUBLE) AS v FROM stb_reports WHERE {r.condition})"
    for r in PLAYBACK_RULES
)


def region_outage_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hours in which far fewer devices of a region reported than expected."""
    return activity.region_outage_hours(reports(spark, sf_dir))


REGION_OUTAGE_HOURS_SQL = """
WITH s AS (SELECT region_id, date_trunc('hour', event_ts) AS hour, count(DISTINCT mac) AS devices
           FROM stb_reports WHERE event_ts IS NOT NULL AND region_id >= 0 GROUP BY 1, 2),
r AS (SELECT region_id, sum(devices)::DOUBLE AS total FROM s GROUP BY 1),
h AS (SELECT hour, sum(devices)::DOUBLE AS total FROM s GROUP BY 1),
g AS (SELECT r.region_id, h.hour, coalesce(s.devices, 0) AS devices,
             h.total * r.total / (SELECT sum(devices) FROM s) AS expected
      FROM r CROSS JOIN h LEFT JOIN s ON s.region_id = r.region_id AND s.hour = h.hour)
SELECT *, expected - devices > 3 * sqrt(expected) AS outage FROM g
"""


def device_identity_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which account, address and region each device had, and from when to when."""
    return activity.device_identity_history(reports(spark, sf_dir))


DEVICE_IDENTITY_HISTORY_SQL = """
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY mac ORDER BY event_ts, landed_at NULLS FIRST, service_account_number, stb_ip, region_id) AS pos
  FROM stb_reports
  WHERE event_ts IS NOT NULL AND service_account_number IS NOT NULL AND stb_ip IS NOT NULL AND region_id IS NOT NULL),
c AS (SELECT *, lag((service_account_number, stb_ip, region_id)) OVER (PARTITION BY mac ORDER BY pos)
                IS DISTINCT FROM (service_account_number, stb_ip, region_id) AS starts FROM o),
p AS (SELECT *, CAST(sum(starts::INT) OVER (PARTITION BY mac ORDER BY pos) AS INTEGER) AS period FROM c),
g AS (SELECT mac, period, service_account_number, stb_ip, region_id, min(event_ts) AS valid_from, count(*) AS reports
      FROM p GROUP BY ALL)
SELECT mac, period, service_account_number, stb_ip, region_id, valid_from,
       lead(valid_from) OVER (PARTITION BY mac ORDER BY period) AS valid_to, reports
FROM g
"""


def channel_audience_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every two channels, how many devices played both."""
    return activity.channel_audience_overlap(reports(spark, sf_dir))


CHANNEL_AUDIENCE_OVERLAP_SQL = """
WITH p AS (SELECT DISTINCT mac, channel_id FROM stb_reports WHERE stream_type = 'M' AND channel_id >= 0 AND mac IS NOT NULL),
n AS (SELECT channel_id, count(*) AS devices FROM p GROUP BY 1),
s AS (SELECT a.channel_id AS channel_a, b.channel_id AS channel_b, count(*) AS shared
      FROM p a JOIN p b ON a.mac = b.mac AND a.channel_id < b.channel_id GROUP BY 1, 2)
SELECT channel_a, channel_b, na.devices AS devices_a, nb.devices AS devices_b, shared,
       shared / (na.devices + nb.devices - shared) AS overlap
FROM s JOIN n na ON na.channel_id = channel_a JOIN n nb ON nb.channel_id = channel_b
"""


def measure_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mean of each of the 20 measures with its error bars, devices taken as independent."""
    return intervals.measure_intervals(reports(spark, sf_dir))


_READINGS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS column_name, mac, {valid_expr(m)} AS v FROM stb_reports" for m in VALID_RULE_MEASURES
)
MEASURE_INTERVALS_SQL = f"""
WITH r AS ({_READINGS_SQL}),
m AS (SELECT column_name, count(v) AS n, count(DISTINCT mac) FILTER (WHERE v IS NOT NULL) AS devices, avg(v) AS mean FROM r GROUP BY 1),
d AS (SELECT column_name, mac, count(v) AS k, sum(v) AS s FROM r WHERE v IS NOT NULL GROUP BY 1, 2),
t AS (SELECT column_name, sum((s - mean * k) ** 2) AS away FROM d JOIN m USING (column_name) GROUP BY 1)
SELECT column_name, n, devices, mean, mean - e AS low, mean + e AS high
FROM (SELECT *, CASE WHEN devices > 1 THEN 1.96 * sqrt(devices / (devices - 1.0) * away) / n END AS e FROM m LEFT JOIN t USING (column_name))
"""


def period_report(
    spark: SparkSession, sf_dir: str, first: str = "2026-03-03", last: str = "2026-03-05", late: str = "2026-03-06 00:00:00"
) -> DataFrame:
    """Summaries of the 20 measures over a range of days, from stored daily states.

    Reports that landed from ``late`` on are summarised by a second run, which adds to their own days.
    """
    df, table = reports(spark, sf_dir), run_folder(spark, "daily-summaries")
    on_time = F.col("landed_at") < F.lit(late).cast("timestamp")
    periods.summarise_days(df.where(on_time), table)
    periods.summarise_days(df.where(~on_time), table)
    return periods.report_period(spark, table, first, last)
