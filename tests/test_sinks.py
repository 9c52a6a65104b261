import datetime as dt
import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from boxlens import sinks
from boxlens.layout import LOG_LINE_SCHEMA
from boxlens.operators import ingest
from boxlens.plans.logs import write_partitioned_telemetry
from tests.lines import line, log_rows


def test_strict_write_fails_and_leaves_nothing(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="boxlens-sink-"), "telemetry")
    df = spark.createDataFrame(log_rows([line(), line(t8="X")], source="made-up/strict.log"), LOG_LINE_SCHEMA)
    with pytest.raises(Exception, match="made-up/strict.log:2"):
        sinks.write_snapshot(ingest.fail_on_malformed(ingest.parse_lines(df)), target)
    assert not os.path.exists(target)
    assert not [p for p in os.listdir(os.path.dirname(target)) if p.startswith("telemetry")]


def test_strict_write_commits_valid_input(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="boxlens-sink-"), "telemetry")
    df = spark.createDataFrame(log_rows([line(), line()]), LOG_LINE_SCHEMA)
    sinks.write_snapshot(ingest.fail_on_malformed(ingest.parse_lines(df)), target)
    assert sinks.read_snapshot(spark, target).count() == 2


def test_snapshot_replaces_report_as_a_whole(spark):
    location = tempfile.mkdtemp(prefix="boxlens-report-")
    sinks.write_snapshot(spark.createDataFrame([(1,), (2,)], "x int"), location)
    sinks.write_snapshot(spark.createDataFrame([(3,)], "x int"), location)
    assert [r.x for r in sinks.read_snapshot(spark, location).collect()] == [3]


def test_partitioned_write_replaces_only_touched_dates(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="boxlens-dates-"), "t")
    texts = [line(t3="23/09/2021"), line(t3="24/09/2021"), line(t3="24/09/2021")]
    df = spark.createDataFrame(log_rows(texts), LOG_LINE_SCHEMA)
    first = write_partitioned_telemetry(ingest.telemetry(df), table)
    assert {(r.event_date, r.rows) for r in first.collect()} == {(dt.date(2021, 9, 23), 1), (dt.date(2021, 9, 24), 2)}
    rerun = spark.createDataFrame(log_rows([line(t3="24/09/2021")]), LOG_LINE_SCHEMA)
    second = write_partitioned_telemetry(ingest.telemetry(rerun), table)
    assert [(r.event_date, r.rows) for r in second.collect()] == [(dt.date(2021, 9, 24), 1)]
    stored = {(r.event_date, r.n) for r in spark.read.parquet(table).groupBy("event_date").count().withColumnRenamed("count", "n").collect()}
    assert stored == {(dt.date(2021, 9, 23), 1), (dt.date(2021, 9, 24), 1)}


def test_text_folder_reader_relative_paths(spark):
    from boxlens.plans.logs import ingest_text_folder

    folder = tempfile.mkdtemp(prefix="boxlens-text-")
    os.makedirs(os.path.join(folder, "col-1"))
    with open(os.path.join(folder, "col-1", "a b.log"), "w", newline="") as f:
        f.write(line() + "\r\n" + line(t0="9") + "\n" + "junk\n")
    with open(os.path.join(folder, "top.log"), "w") as f:
        f.write(line(t0="5") + "\n")
    out = {(r.source_file, r.counter) for r in ingest_text_folder(spark, folder).collect()}
    assert out == {("col-1/a b.log", 42), ("col-1/a b.log", 9), ("top.log", 5)}


def test_strict_ingest_keeps_previous_table_on_failure(spark):
    from boxlens.plans.logs import ingest_log_strictly

    table = os.path.join(tempfile.mkdtemp(prefix="boxlens-strict-"), "telemetry")
    good = spark.createDataFrame(log_rows([line(), line(t0="8")], source="made-up/good.log"), LOG_LINE_SCHEMA)
    assert ingest_log_strictly(good, table).count() == 2
    before = sorted(os.listdir(table))
    bad = spark.createDataFrame(log_rows([line(), "junk"], source="made-up/bad.log"), LOG_LINE_SCHEMA)
    with pytest.raises(Exception, match="made-up/bad.log:2"):
        ingest_log_strictly(bad, table)
    assert sorted(os.listdir(table)) == before
    assert not [p for p in os.listdir(os.path.dirname(table)) if "staging" in p]
    assert sinks.read_snapshot(spark, table).count() == 2
    replaced = spark.createDataFrame(log_rows([line(t0="9")], source="made-up/new.log"), LOG_LINE_SCHEMA)
    assert [r.counter for r in ingest_log_strictly(replaced, table).collect()] == [9]


def test_long_repeated_urls_are_stored_once(spark, tmp_path):
    # Made-up URLs of 2,000 random characters, which do not compress.
    urls = spark.range(800).select(F.concat_ws("", *(F.sha2(F.concat_ws("-", "id", F.lit(i)), 512) for i in range(16))).alias("url"))
    rows = spark.range(50).coalesce(1).crossJoin(F.broadcast(urls.coalesce(1)))
    sinks.write_parquet(rows, str(tmp_path / "table"))
    folder = sinks.write_snapshot(rows, str(tmp_path / "snapshots"))
    for written in (str(tmp_path / "table"), folder):
        assert sum(file.stat().st_size for file in Path(written).glob("*.parquet")) < 3_000_000
