"""Per-device sequences are stitched correctly across hour boundaries."""

import datetime as dt

from boxlens.operators import activity

SCHEMA = "mac string, event_ts timestamp, counter int, uptime int, msg_type string, stream_type string, channel_id int"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def t(h, m, s=0):
    return dt.datetime(2026, 3, 2, h, m, s)


def test_reboots_and_transitions_across_hours(spark):
    df = _rows(
        spark,
        [
            ("a", t(10, 58), 1, 500, "K", "M", 1),
            ("a", t(10, 59), 2, 560, "K", "M", 1),
            ("a", t(11, 1), 3, 20, "Z", "U", -1),  # uptime fell across the hour boundary
            ("a", t(11, 1), 3, 20, "Z", "U", -1),  # exact repeat, counted once
            ("a", t(13, 0), 4, 40, "K", "M", 2),
            ("b", t(11, 0), 1, 10, "N", "M", 3),
        ],
    )
    reboots = {r.mac: (r.reports, r.reboots) for r in activity.reboot_counts(df).collect()}
    assert reboots == {"a": (4, 1), "b": (1, 0)}
    moves = {(r.from_type, r.to_type): r.n for r in activity.msg_type_transitions(df).collect()}
    assert moves == {("K", "K"): 1, ("K", "Z"): 1, ("Z", "K"): 1}


def test_zapping_and_spells(spark):
    df = _rows(
        spark,
        [
            ("a", t(10, 55), 1, 1, "K", "M", 1),
            ("a", t(10, 59), 2, 1, "K", "M", 1),
            ("a", t(11, 2), 3, 1, "K", "M", 1),  # same spell, across the hour
            ("a", t(11, 30), 4, 1, "K", "M", 1),  # gap over ten minutes: a new spell
            ("a", t(11, 31), 5, 1, "K", "M", 2),  # channel switch
            ("a", t(11, 32), 6, 1, "Z", "U", -1),  # idle rows are left out
        ],
    )
    (zap,) = activity.channel_zapping_daily(df).collect()
    assert (zap.switches, zap.channels) == (1, 2)
    spells = {r.channel_id: (r.spells, r.viewing_seconds) for r in activity.channel_viewing_spells(df).collect()}
    assert spells == {1: (2, 420.0), 2: (1, 0.0)}
