"""Merging into a stored telemetry table, and one run from text logs to all results."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from boxlens import sinks
from boxlens.layout import LOG_LINE_SCHEMA
from boxlens.operators import activity, delivery, ingest, profiling
from boxlens.plans.logs import run_logs, upsert_telemetry
from tests.lines import line


def _arrivals(spark, rows):
    typed = ingest.telemetry(spark.createDataFrame(rows, LOG_LINE_SCHEMA))
    return delivery.unify_telemetry(typed, typed.limit(0).withColumnRenamed("collected_at", "landed_at"))


def _stored(spark, table):
    return {(r.counter, r.received, str(r.event_date)) for r in spark.read.parquet(table).collect()}


def test_upsert_merges_by_identity_and_repeats_change_nothing(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="boxlens-upsert-"), "telemetry")
    t0 = dt.datetime(2021, 9, 25)
    first = _arrivals(spark, [("made-up/a.log", 1, t0, line(t8="1")), ("made-up/a.log", 2, t0, line(t0="7", t3="24/09/2021", t8="2"))])
    upsert_telemetry(first, table)
    upsert_telemetry(first, table)
    assert _stored(spark, table) == {(42, 1, "2021-09-23"), (7, 2, "2021-09-24")}
    other_day = set(os.listdir(os.path.join(table, "event_date=2021-09-24")))
    later = [
        ("made-up/b.log", 1, t0 + dt.timedelta(hours=1), line(t8="9")),  # replaces the stored report
        ("made-up/b.log", 2, t0 + dt.timedelta(hours=1), line(t0="8", t8="3")),
    ]
    upsert_telemetry(_arrivals(spark, later), table)
    upsert_telemetry(_arrivals(spark, [("made-up/c.log", 1, t0 - dt.timedelta(hours=1), line(t8="5"))]), table)
    assert _stored(spark, table) == {(42, 9, "2021-09-23"), (8, 3, "2021-09-23"), (7, 2, "2021-09-24")}
    assert set(os.listdir(os.path.join(table, "event_date=2021-09-24"))) == other_day


def test_one_run_from_text_files_gives_report_and_tables(spark):
    work = tempfile.mkdtemp(prefix="boxlens-run-")
    for name, texts in (("a/1.log", [line(), line(t0="9"), "junk"]), ("b/2.log", [line(t6="02:00:00:00:00:02")])):
        os.makedirs(os.path.dirname(f"{work}/logs/{name}"), exist_ok=True)
        with open(f"{work}/logs/{name}", "w") as out:
            out.write("".join(text + "\n" for text in texts))
    for _ in range(2):  # a second run replaces the results of the first
        report, tables = run_logs(spark, [f"{work}/logs/a", f"{work}/logs/b"], f"{work}/out", ["msg_type", "stream_type"], k=3)
        assert report.where("section = 'summary' AND column_name = 'counter' AND item = 'count'").first().metric_value == 3
        assert [t.count() for t in tables] == [4, 2 * 3, 2 * 3, 2 * 3 * 2]
        assert sinks.read_snapshot(spark, f"{work}/out/counts").agg(F.sum("n")).first()[0] == 6


def test_rules_are_independent_and_never_missing(spark):
    df = spark.createDataFrame([(2_000_000_000, 1), (2_000_000_000, 0), (None, 1), (5, None)], "x int, y int")
    rules = [profiling.Rule("seen", "x", "y > 0"), profiling.Rule("all", "x", "true"), profiling.Rule("none", "x", "y > 9")]
    out = {r.rule: (r.n, r.mean, r.max_value) for r in profiling.profile_with_rules(df, rules).collect()}
    assert out == {"seen": (1, 2e9, 2e9), "all": (3, 4_000_000_005 / 3, 2e9), "none": (0, None, None)}


def test_silent_region_is_an_outage(spark):
    hours = [dt.datetime(2021, 9, 23, h) for h in (1, 2)]
    rows = [(f"box-{region}-{i}", region, hour) for region in (1, 2) for i in range(40) for hour in hours]
    rows = [r for r in rows if not (r[1] == 2 and r[2] == hours[1])]
    out = activity.region_outage_hours(spark.createDataFrame(rows, "mac string, region_id int, event_ts timestamp")).collect()
    got = {(r.region_id, r.hour): (r.devices, round(r.expected, 3), r.outage) for r in out}
    assert got == {
        (1, hours[0]): (40, 53.333, False),
        (2, hours[0]): (40, 26.667, False),
        (1, hours[1]): (40, 26.667, False),
        (2, hours[1]): (0, 13.333, True),
    }
