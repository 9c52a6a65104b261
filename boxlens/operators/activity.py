"""Per-device, per-channel and per-time-bucket activity tables from typed telemetry.

All are single aggregations keyed by device, channel, region or time bucket,
combined partially on each map task before the shuffle. Exact distinct counts
sit in the same aggregation: Spark plans them in two levels, first shuffling
by (group, item) and then by group, so a hot device or channel is spread by
the item key instead of collecting one large set in one task.
Ordered per-device sequences (reboots, message-type changes, zapping) use
window functions over (device, hour), stitched across hours, so a hot device
never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def playing() -> Column:
    """A playing report (stream type M)."""
    return F.col("stream_type") == F.lit("M")


def known_channel() -> Column:
    return F.col("channel_id") >= 0

ACCOUNT_PLACEHOLDERS = ("-1", "N/A")


def _hour(ts: str) -> Column:
    return F.date_trunc("hour", F.col(ts))


def _day(ts: str) -> Column:
    return F.to_date(F.col(ts))


def hourly_msg_type_counts(df: DataFrame) -> DataFrame:
    timed = df.where(F.col("event_ts").isNotNull())
    return timed.groupBy(_hour("event_ts").alias("hour"), "msg_type").agg(F.count(F.lit(1)).alias("n"))


def daily_device_activity(df: DataFrame) -> DataFrame:
    timed = df.where(F.col("event_ts").isNotNull()).withColumn("day", _day("event_ts"))
    return timed.groupBy("mac", "day").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(playing(), 1)).alias("playing"),
        F.count_distinct(F.when(playing() & known_channel(), F.col("channel_id"))).alias("channels"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )


def channel_hourly_audience(df: DataFrame) -> DataFrame:
    played = df.where(playing() & known_channel() & F.col("event_ts").isNotNull()).withColumn("hour", _hour("event_ts"))
    return played.groupBy("channel_id", "hour").agg(
        F.count_distinct("mac").alias("devices"), F.count(F.lit(1)).alias("reports")
    )


def _seconds_between(later: str, earlier: str) -> Column:
    """``later - earlier`` in seconds with microsecond precision, as a double."""
    micros = F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))
    return micros / F.lit(1_000_000.0)


def clock_skew_by_device(df: DataFrame) -> DataFrame:
    timed = df.where(F.col("event_ts").isNotNull() & F.col("server_ts").isNotNull())
    skew = _seconds_between("server_ts", "event_ts")
    return timed.groupBy("mac").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(skew).alias("min_skew"),
        F.max(skew).alias("max_skew"),
        F.avg(skew).alias("mean_skew"),
    )


def device_identity_conflicts(df: DataFrame) -> DataFrame:
    """Devices seen with more than one account number, address or region."""
    joined = df.groupBy("mac").agg(
        F.count_distinct("service_account_number").alias("accounts"),
        F.count_distinct("stb_ip").alias("ips"),
        F.count_distinct("region_id").alias("regions"),
    )
    conflict = (F.col("accounts") > 1) | (F.col("ips") > 1) | (F.col("regions") > 1)
    return joined.where(conflict).select("mac", "accounts", "ips", "regions")


def play_session_summary(df: DataFrame) -> DataFrame:
    sessions = df.where(F.col("play_session") >= 0)
    return sessions.groupBy("mac", "play_session").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.count_distinct(F.when(known_channel(), F.col("channel_id"))).alias("channels"),
        F.coalesce(F.sum(F.col("vid_decode_errors").cast("long")), F.lit(0)).alias("decode_errors"),
    )


BUCKET = "_bucket"


def distinct_by_device_hour(df: DataFrame, partition: Sequence[str]) -> DataFrame:
    """Exact distinct rows, tagged with their hour of event time and shuffled once by it.

    Rows are hash-partitioned by (partition..., hour): identical rows meet
    in one task, so the distinct needs no second shuffle, and a device that
    sends a third of all rows is spread over its hours.
    """
    bucketed = df.withColumn(BUCKET, F.date_trunc("hour", F.col("event_ts")))
    return bucketed.repartition(*partition, BUCKET).distinct()


def consecutive_pairs(rows: DataFrame, partition: Sequence[str], order: Sequence[str], value: str):
    """Every pair of consecutive rows per ``partition``, and a per-bucket summary.

    ``rows`` come from :func:`distinct_by_device_hour`. Rows are ordered by
    ``order``. The window never spans a whole device: pairs inside an hour
    come from ``lag`` over the (device, hour) window, and each hour's first
    row is paired with the last row of the device's previous non-empty hour
    from a small table of one row per (device, hour). Both reuse the rows'
    partitioning, so neither shuffles the rows again.

    Returns (pairs, buckets): pairs has (partition..., prev, value), where
    the first row of each partition appears once with ``prev`` NULL;
    buckets has (partition..., _bucket, _rows).
    """
    ordering = F.struct(*order)
    inner_w = Window.partitionBy(*partition, BUCKET).orderBy(*order)
    inner = rows.select(*partition, F.lag(value).over(inner_w).alias("prev"), F.col(value).alias("value"))
    inside = inner.where(F.col("prev").isNotNull())
    buckets = rows.groupBy(*partition, BUCKET).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min_by(F.struct(F.col(value).alias("v")), ordering).alias("_first"),
        F.max_by(F.struct(F.col(value).alias("v")), ordering).alias("_last"),
    )
    bucket_w = Window.partitionBy(*partition).orderBy(BUCKET)
    across = buckets.select(*partition, F.lag("_last").over(bucket_w).alias("_prev_last"), F.col("_first"))
    boundary = across.select(*partition, F.col("_prev_last.v").alias("prev"), F.col("_first.v").alias("value"))
    return inside.unionByName(boundary), buckets.select(*partition, BUCKET, "_rows")


def reboot_counts(df: DataFrame) -> DataFrame:
    """Per device: rows used and how often uptime fell from one report to the next."""
    usable = df.where(F.col("event_ts").isNotNull() & F.col("uptime").isNotNull())
    rows = distinct_by_device_hour(usable, ["mac"])
    pairs, buckets = consecutive_pairs(rows, ["mac"], ["event_ts", "counter", "uptime"], "uptime")
    tally = buckets.select("mac", F.col("_rows").alias("rows"), F.lit(0).alias("falls")).unionByName(
        pairs.select(
            "mac",
            F.lit(0).cast("long").alias("rows"),
            F.when(F.col("prev").isNotNull() & (F.col("value") < F.col("prev")), 1).otherwise(0).alias("falls"),
        )
    )
    return tally.groupBy("mac").agg(
        F.sum("rows").cast("long").alias("reports"), F.sum("falls").cast("long").alias("reboots")
    )


def msg_type_transitions(df: DataFrame) -> DataFrame:
    usable = df.where(F.col("event_ts").isNotNull() & F.col("msg_type").isNotNull())
    rows = distinct_by_device_hour(usable, ["mac"])
    pairs, _ = consecutive_pairs(rows, ["mac"], ["event_ts", "counter", "msg_type"], "msg_type")
    return pairs.where(F.col("prev").isNotNull()).groupBy(F.col("prev").alias("from_type"), F.col("value").alias("to_type")).agg(
        F.count(F.lit(1)).alias("n")
    )


def channel_zapping_daily(df: DataFrame) -> DataFrame:
    played = df.where(playing() & known_channel() & F.col("event_ts").isNotNull()).withColumn("day", _day("event_ts"))
    rows = distinct_by_device_hour(played, ["mac", "day"])
    pairs, _ = consecutive_pairs(rows, ["mac", "day"], ["event_ts", "counter", "channel_id"], "channel_id")
    changed = F.col("prev").isNotNull() & (F.col("prev") != F.col("value"))
    switches = pairs.select("mac", "day", F.when(changed, 1).otherwise(0).alias("switch"), F.lit(0).alias("channel"))
    channels = rows.select("mac", "day", "channel_id").distinct().select(
        "mac", "day", F.lit(0).alias("switch"), F.lit(1).alias("channel")
    )
    tally = switches.unionByName(channels)
    return tally.groupBy("mac", "day").agg(
        F.sum("switch").cast("long").alias("switches"), F.sum("channel").cast("long").alias("channels")
    )


def account_device_counts(df: DataFrame) -> DataFrame:
    accounts = df.where(
        F.col("service_account_number").isNotNull() & ~F.col("service_account_number").isin(*ACCOUNT_PLACEHOLDERS)
    )
    return accounts.groupBy("service_account_number").agg(
        F.count_distinct("mac").alias("devices"), F.count(F.lit(1)).alias("reports")
    )


def channel_error_totals(df: DataFrame) -> DataFrame:
    played = df.where(playing() & known_channel())
    return played.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.coalesce(F.sum(F.col("vid_decode_errors").cast("long")), F.lit(0)).alias("decode_errors"),
        F.coalesce(F.sum(F.col("vid_data_errors").cast("long")), F.lit(0)).alias("data_errors"),
        F.coalesce(F.sum(F.col("buf_underruns").cast("long")), F.lit(0)).alias("underruns"),
        F.avg(F.when(F.col("cur_bitrate") > 0, F.col("cur_bitrate").cast("double"))).alias("mean_bitrate"),
    )


def late_arrival_profile(df: DataFrame, arrival: str = "landed_at", late_after_s: float = 3600.0) -> DataFrame:
    timed = df.where(F.col("event_ts").isNotNull())
    delay = _seconds_between(arrival, "event_ts")
    return timed.groupBy(_day("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(delay > late_after_s, 1)).alias("late"),
        F.max(delay).alias("max_delay"),
    )


def region_device_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("region_id").agg(
        F.count_distinct("mac").alias("devices"),
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(playing(), 1)).alias("playing"),
    )


def version_adoption_daily(df: DataFrame) -> DataFrame:
    timed = df.where(F.col("event_ts").isNotNull()).withColumn("day", _day("event_ts"))
    return timed.groupBy("day", "agent_version").agg(
        F.count_distinct("mac").alias("devices"), F.count(F.lit(1)).alias("reports")
    )


def playback_quality_hourly(df: DataFrame) -> DataFrame:
    """Per channel and hour of playing reports: reports and the mean of key quality readings.

    Means leave out unknown readings: media loss rate only where >= 0, bitrate
    only where > 0; decode errors and buffer underruns count every non-NULL
    value. One partially combined aggregation by (channel, hour).
    """
    played = df.where(playing() & known_channel() & F.col("event_ts").isNotNull())
    mlr = F.col("mdi_mlr").cast("double")
    bitrate = F.col("cur_bitrate").cast("double")
    return played.groupBy("channel_id", _hour("event_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.avg(F.col("vid_decode_errors").cast("double")).alias("mean_decode_errors"),
        F.avg(F.col("buf_underruns").cast("double")).alias("mean_underruns"),
        F.avg(F.when(mlr >= 0, mlr)).alias("mean_loss_rate"),
        F.avg(F.when(bitrate > 0, bitrate)).alias("mean_bitrate"),
    )


SPELL_GAP_SECONDS = 600.0


def channel_viewing_spells(df: DataFrame, max_gap_s: float = SPELL_GAP_SECONDS) -> DataFrame:
    """Per channel: viewing spells, their total length and mean length in seconds.

    A spell is a run of a device's consecutive playing reports (exact repeats
    counted once, ordered by event time, counter, channel) on one channel,
    each at most ``max_gap_s`` after the previous one; its length runs from
    its first to its last report. Built from consecutive pairs, so a busy
    device is spread over its hours like the other sequence queries.
    """
    played = df.where(playing() & known_channel() & F.col("event_ts").isNotNull())
    rows = distinct_by_device_hour(played, ["mac"]).withColumn("_v", F.struct("channel_id", "event_ts"))
    pairs, _ = consecutive_pairs(rows, ["mac"], ["event_ts", "counter", "channel_id"], "_v")
    gap = (F.unix_micros(F.col("value.event_ts")) - F.unix_micros(F.col("prev.event_ts"))) / F.lit(1_000_000.0)
    starts = (
        F.col("prev").isNull()
        | (F.col("prev.channel_id") != F.col("value.channel_id"))
        | (gap > F.lit(max_gap_s))
    )
    steps = pairs.select(
        F.col("value.channel_id").alias("channel_id"),
        F.when(starts, 1).otherwise(0).alias("start"),
        F.when(starts, F.lit(0.0)).otherwise(gap).alias("seconds"),
    )
    totals = steps.groupBy("channel_id").agg(
        F.sum("start").cast("long").alias("spells"), F.sum("seconds").alias("viewing_seconds")
    )
    return totals.select("channel_id", "spells", "viewing_seconds", (F.col("viewing_seconds") / F.col("spells")).alias("mean_spell_seconds"))


def region_outage_hours(df: DataFrame) -> DataFrame:
    """Reporting devices of every region in every hour, against the number to expect.

    Expected: the hour's devices times the region's, over all devices. An hour is an
    outage if it falls short of that by more than three standard deviations of a
    Poisson count. Regions are few, so an hour's counts fit one map, and hours
    without a report from a region are filled in without a join.
    """
    known = df.where(F.col("event_ts").isNotNull() & (F.col("region_id") >= 0))
    seen = known.groupBy("region_id", _hour("event_ts").alias("hour")).agg(F.count_distinct("mac").alias("devices"))
    hours = seen.groupBy("hour").agg(
        F.map_from_entries(F.collect_list(F.struct("region_id", "devices"))).alias("_seen"), F.sum("devices").alias("_hour")
    )
    regions = seen.groupBy("region_id").agg(F.sum("devices").alias("total"))
    listed = regions.agg(F.collect_list(F.struct("region_id", "total")))
    grid = hours.withColumn("_regions", listed.scalar()).select("hour", "_seen", "_hour", "_regions", F.explode("_regions").alias("_r"))
    everything = F.aggregate("_regions", F.lit(0).cast("long"), lambda total, r: total + r["total"])
    expected = F.try_divide(F.col("_hour").cast("double") * F.col("_r.total"), everything)
    counted = grid.select(
        "_r.region_id",
        "hour",
        F.coalesce(F.try_element_at("_seen", F.col("_r.region_id")), F.lit(0)).cast("long").alias("devices"),
        F.coalesce(expected, F.lit(0.0)).alias("expected"),
    )
    return counted.withColumn("outage", F.col("expected") - F.col("devices") > 3 * F.sqrt("expected"))


def device_identity_history(df: DataFrame) -> DataFrame:
    """Per device, the periods in which it kept one account, address and region.

    Runs of equal values are found within each hour of a device first; only one row
    for each run is then put in order over the device's whole history.
    """
    held = ["service_account_number", "stb_ip", "region_id"]
    known = df.dropna(subset=["event_ts", *held]).withColumn("_hour", _hour("event_ts"))

    def numbered(rows: DataFrame, window, name: str) -> DataFrame:
        values = F.struct(*held)
        starts = F.coalesce(values != F.lag(values).over(window), F.lit(True)).cast("int")
        return rows.withColumn("_starts", starts).withColumn(name, F.sum("_starts").over(window).cast("int"))

    in_hour = Window.partitionBy("mac", "_hour").orderBy("event_ts", "landed_at", *held)
    runs = numbered(known, in_hour, "_run")
    runs = runs.groupBy("mac", "_hour", "_run", *held).agg(F.min("event_ts").alias("_from"), F.count(F.lit(1)).alias("_n"))
    periods = numbered(runs, Window.partitionBy("mac").orderBy("_hour", "_run"), "period")
    periods = periods.groupBy("mac", "period", *held).agg(F.min("_from").alias("valid_from"), F.sum("_n").alias("reports"))
    ends = F.lead("valid_from").over(Window.partitionBy("mac").orderBy("period"))
    return periods.select("mac", "period", *held, "valid_from", ends.alias("valid_to"), "reports")


def channel_audience_overlap(df: DataFrame) -> DataFrame:
    """For every two channels with a device in common: their audiences and how far they overlap.

    A device's channels are at most all channels, however much it reports, and its
    pairs are added up on each task before the shuffle. A channel paired with itself
    counts its own audience.
    """
    played = df.where(playing() & known_channel() & F.col("mac").isNotNull())
    channels = played.groupBy("mac").agg(F.sort_array(F.collect_set("channel_id")).alias("_all"))
    firsts = channels.select("_all", F.posexplode("_all").alias("_at", "channel_a"))
    rest = F.slice("_all", F.col("_at") + 1, F.size("_all"))
    pairs = firsts.select("channel_a", F.explode(rest).alias("channel_b")).groupBy("channel_a", "channel_b").agg(
        F.count(F.lit(1)).alias("shared")
    )
    own = pairs.where(F.col("channel_a") == F.col("channel_b"))
    a = own.select("channel_a", F.col("shared").alias("devices_a"))
    b = own.select("channel_b", F.col("shared").alias("devices_b"))
    both = pairs.where(F.col("channel_a") < F.col("channel_b")).join(a, "channel_a").join(b, "channel_b")
    overlap = F.col("shared") / (F.col("devices_a") + F.col("devices_b") - F.col("shared"))
    return both.select("channel_a", "channel_b", "devices_a", "devices_b", "shared", overlap.alias("overlap"))
