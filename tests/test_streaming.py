"""Streams processed over several runs give each input row exactly once, like the batch jobs."""

import datetime as dt
import os
import tempfile

from boxlens import sources
from boxlens.layout import LOG_LINE_SCHEMA
from boxlens.plans import streams
from boxlens.plans.logs import read_ingested, read_quarantine
from boxlens.streaming.tables import keep_upserted, read_upserted
from tests.lines import line


def _write_file(spark, folder, name, rows):
    spark.createDataFrame(rows, LOG_LINE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def _rows(start, texts, source):
    base = dt.datetime(2021, 9, 23, 10, 12) + dt.timedelta(minutes=start)
    return [(source, i + 1, base + dt.timedelta(seconds=i), t) for i, t in enumerate(texts)]


def test_incremental_ingest_resumes_without_loss_or_doubling(spark):
    work = tempfile.mkdtemp(prefix="boxlens-stream-")
    landing, table, checkpoint = (os.path.join(work, d) for d in ("landing", "table", "checkpoint"))
    os.makedirs(landing)
    first = _rows(0, [line(), line(t8="X"), line()], "made-up/1.log")
    _write_file(spark, landing, "part1", first)
    streams.run_incremental_ingest(sources.stream_log_lines(spark, landing + "/*"), table, checkpoint)
    assert read_ingested(spark, table).count() == 2
    # A second run with nothing new changes nothing.
    streams.run_incremental_ingest(sources.stream_log_lines(spark, landing + "/*"), table, checkpoint)
    assert read_ingested(spark, table).count() == 2
    second = _rows(5, [line(t0="7"), "", line(t0="7")], "made-up/2.log")
    _write_file(spark, landing, "part2", second)
    streams.run_incremental_ingest(sources.stream_log_lines(spark, landing + "/*"), table, checkpoint)
    typed = read_ingested(spark, table)
    assert typed.count() == 4
    assert typed.where("counter = 7").count() == 2
    bad = read_quarantine(spark, table).collect()
    assert sorted(r.reason for r in bad) == ["bad received", "empty line"]


def test_msg_type_windows_drop_late_lines_and_resume(spark):
    work = tempfile.mkdtemp(prefix="boxlens-stream-")
    landing, table, checkpoint = (os.path.join(work, d) for d in ("landing", "table", "checkpoint"))
    os.makedirs(landing)
    # Event time 10:11:12; collected within the hour, then one line collected two hours late.
    on_time = _rows(0, [line(), line(t1="Z")], "made-up/1.log")
    _write_file(spark, landing, "part1", on_time)
    streams.run_msg_type_windows(sources.stream_log_lines(spark, landing + "/*"), table, checkpoint)
    late = [("made-up/2.log", 1, dt.datetime(2021, 9, 23, 12, 30), line())]
    more = _rows(10, [line()], "made-up/3.log")
    _write_file(spark, landing, "part2", late + more)
    streams.run_msg_type_windows(sources.stream_log_lines(spark, landing + "/*"), table, checkpoint)
    out = {(r.window_start, r.msg_type): r.n for r in streams.read_msg_type_windows(spark, table).collect()}
    assert out == {(dt.datetime(2021, 9, 23, 10, 10), "K"): 2, (dt.datetime(2021, 9, 23, 10, 10), "Z"): 1}


def test_msg_type_windows_count_boxes_with_fast_clocks(spark):
    work = tempfile.mkdtemp(prefix="boxlens-stream-")
    landing, table, checkpoint = (os.path.join(work, d) for d in ("landing", "table", "checkpoint"))
    os.makedirs(landing)
    # Made-up box whose clock runs a day ahead: it counts (collected before its event time) and
    # must not advance the state bound past the other boxes' lines.
    ahead = [("made-up/1.log", 1, dt.datetime(2021, 9, 23, 10, 12), line(t3="24/09/2021"))]
    _write_file(spark, landing, "part1", ahead)
    streams.run_msg_type_windows(sources.stream_log_lines(spark, landing + "/*"), table, checkpoint)
    normal = _rows(1, [line(), line()], "made-up/2.log")
    _write_file(spark, landing, "part2", normal)
    streams.run_msg_type_windows(sources.stream_log_lines(spark, landing + "/*"), table, checkpoint)
    out = {(r.window_start, r.msg_type): r.n for r in streams.read_msg_type_windows(spark, table).collect()}
    assert out == {(dt.datetime(2021, 9, 24, 10, 10), "K"): 1, (dt.datetime(2021, 9, 23, 10, 10), "K"): 2}


def test_device_last_state_keeps_latest_event(spark):
    work = tempfile.mkdtemp(prefix="boxlens-stream-")
    landing, table, checkpoint = (os.path.join(work, d) for d in ("landing", "table", "checkpoint"))
    os.makedirs(landing)
    _write_file(spark, landing, "part1", _rows(0, [line(t4="10:00:00.000", t1="K")], "made-up/1.log"))
    streams.run_device_last_state(sources.stream_log_lines(spark, landing + "/*"), table, checkpoint)
    # An older report arriving later must not replace the state.
    _write_file(spark, landing, "part2", _rows(9, [line(t4="09:00:00.000", t1="Z")], "made-up/2.log"))
    streams.run_device_last_state(sources.stream_log_lines(spark, landing + "/*"), table, checkpoint)
    (row,) = read_upserted(spark, table, ["mac"]).collect()
    assert row.msg_type == "K"


def test_upserted_table_follows_its_keys_and_ignores_replayed_batches(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="boxlens-upsert-"), "table")
    upsert = keep_upserted(table, ["k"], merge_every=3)
    for batch in range(12):
        changed = spark.createDataFrame([(None, batch), (batch % 2, batch)], "k int, n int")
        upsert(changed, batch)
        upsert(changed.withColumn("n", changed.n + 100), batch)
    assert {tuple(r) for r in read_upserted(spark, table, ["k"]).collect()} == {(None, 11), (0, 10), (1, 11)}
    assert len(os.listdir(table)) <= 2 * 3 + 1
    keep_upserted(table, ["k"], merge_every=3)(spark.createDataFrame([(0, 12)], "k int, n int"), 12)
    assert {tuple(r) for r in read_upserted(spark, table, ["k"]).collect()} == {(None, 11), (0, 12), (1, 11)}


def test_stream_jobs_match_batch_on_small_tables(spark, small_dir):
    from boxlens.plans import clustering, logs
    from boxlens.operators.clustering import attribute_counts

    counts = {tuple(r) for r in streams.stream_attribute_counts(spark, small_dir).collect()}
    batch = {tuple(r) for r in attribute_counts(logs.log_telemetry(spark, small_dir)).collect()}
    assert counts == batch
    landed = streams.stream_report_landing(spark, small_dir)
    assert landed.count() == clustering.reports(spark, small_dir).distinct().count()


def test_report_landing_drops_repeats_across_batches(spark):
    from pyspark.sql import functions as F

    from boxlens.layout import REPORT_SCHEMA
    from boxlens.operators import ingest

    work = tempfile.mkdtemp(prefix="boxlens-stream-")
    landing, table, checkpoint = (os.path.join(work, d) for d in ("landing", "table", "checkpoint"))
    os.makedirs(landing)
    typed = ingest.telemetry(spark.createDataFrame(_rows(0, [line(), line(t0="5")], "made-up/1.log"), LOG_LINE_SCHEMA))
    landed = typed.drop("source_file", "line_no").withColumnRenamed("collected_at", "landed_at").select(REPORT_SCHEMA.fieldNames())
    landed.coalesce(1).write.parquet(os.path.join(landing, "part1"))
    streams.run_report_landing(sources.stream_reports(spark, landing + "/*"), table, checkpoint)
    # The same rows again in a later file, plus one new row.
    extra = landed.unionByName(landed.where("counter = 5").withColumn("received", F.lit(1)))
    extra.coalesce(1).write.parquet(os.path.join(landing, "part2"))
    streams.run_report_landing(sources.stream_reports(spark, landing + "/*"), table, checkpoint)
    out = spark.read.schema(REPORT_SCHEMA).parquet(table)
    assert out.count() == 3


def test_channel_viewers_union_devices_across_partial_sets(spark):
    from boxlens.layout import REPORT_SCHEMA
    from boxlens.operators import ingest

    work = tempfile.mkdtemp(prefix="boxlens-stream-")
    landing, table, checkpoint = (os.path.join(work, d) for d in ("landing", "table", "checkpoint"))
    os.makedirs(landing)

    def reports_of(rows):
        typed = ingest.telemetry(spark.createDataFrame(rows, LOG_LINE_SCHEMA))
        return typed.drop("source_file", "line_no").withColumnRenamed("collected_at", "landed_at").select(REPORT_SCHEMA.fieldNames())

    # Made-up box with a clock a day ahead, then two boxes on time; one box reports twice.
    ahead = [("made-up/1.log", 1, dt.datetime(2021, 9, 23, 10, 12), line(t3="24/09/2021"))]
    reports_of(ahead).coalesce(1).write.parquet(os.path.join(landing, "part1"))
    streams.run_channel_viewers(sources.stream_reports(spark, landing + "/*"), table, checkpoint)
    on_time = _rows(1, [line(), line(t6="02:00:00:00:00:02"), line(t0="9")], "made-up/2.log")
    reports_of(on_time).coalesce(1).write.parquet(os.path.join(landing, "part2"))
    streams.run_channel_viewers(sources.stream_reports(spark, landing + "/*"), table, checkpoint)
    out = {(r.window_start, r.devices) for r in streams.read_channel_viewers(spark, table).collect()}
    assert out == {(dt.datetime(2021, 9, 24, 10, 10), 1), (dt.datetime(2021, 9, 23, 10, 10), 2)}
