import datetime as dt

from pyspark.sql import functions as F

from boxlens.layout import LOG_LINE_SCHEMA, REPORT_SCHEMA, TELEMETRY_COLUMNS
from boxlens.operators import delivery, ingest
from tests.lines import line


def _log(spark, rows):
    return ingest.telemetry(spark.createDataFrame(rows, LOG_LINE_SCHEMA))


def _report(spark, telemetry_row, landed_at):
    values = [telemetry_row[c] for c in TELEMETRY_COLUMNS] + [landed_at]
    return spark.createDataFrame([tuple(values)], REPORT_SCHEMA)


def test_latest_arrival_wins_and_ties_go_to_reports(spark):
    t0 = dt.datetime(2021, 9, 23, 10, 12)
    log = _log(spark, [("made-up/a.log", 1, t0, line(t8="1")), ("made-up/a.log", 2, t0, line(t0="7", t8="2"))])
    first = log.where("counter = 42").first().asDict()
    second = log.where("counter = 7").first().asDict()
    # Identity 42: the typed copy landed later; identity 7: both arrived at t0.
    reports = _report(spark, dict(first, received=100), t0 + dt.timedelta(hours=1)).unionByName(
        _report(spark, dict(second, received=200), t0)
    )
    out = {r.counter: (r.origin, r.received, r.arrived_at) for r in delivery.unify_telemetry(log, reports).collect()}
    assert out == {42: ("reports", 100, t0 + dt.timedelta(hours=1)), 7: ("reports", 200, t0)}


def test_log_row_kept_when_it_arrives_last(spark):
    t0 = dt.datetime(2021, 9, 23, 10, 12)
    log = _log(spark, [("made-up/a.log", 1, t0 + dt.timedelta(hours=2), line())])
    row = log.first().asDict()
    reports = _report(spark, dict(row, received=5), t0)
    (out,) = delivery.unify_telemetry(log, reports).collect()
    assert out.origin == "log" and out.received == 1000


def test_rows_missing_identity_are_left_out(spark):
    t0 = dt.datetime(2021, 9, 23, 10, 12)
    log = _log(spark, [("made-up/a.log", 1, t0, line())]).withColumn("msg_type", F.lit(None).cast("string"))
    assert delivery.unify_telemetry(log, log.limit(0).withColumnRenamed("collected_at", "landed_at")).count() == 0


def test_dedup_keeps_earliest_delivery(spark):
    t0 = dt.datetime(2021, 9, 23, 10, 12)
    rows = [
        ("made-up/b.log", 5, t0, line()),
        ("made-up/a.log", 9, t0, line()),
        ("made-up/retry.log", 1, t0 + dt.timedelta(hours=3), line()),
        ("made-up/a.log", 10, t0, line() + "\r"),
    ]
    lines = spark.createDataFrame([*rows, ("made-up/a.log", 11, t0, "junk")], LOG_LINE_SCHEMA)
    out = {r.line: (r.source_file, r.line_no, r.deliveries) for r in delivery.dedup_lines(lines).collect()}
    assert out == {line(): ("made-up/a.log", 9, 3), line() + "\r": ("made-up/a.log", 10, 1)}
