import os
import tempfile

from pyspark.sql import functions as F

from boxlens import sources
from boxlens.plans import streams
from boxlens.plans.common import log_lines
from boxlens.streaming.silent_boxes import keep_alerts, read_alerts
from tests.compare import assert_same_rows


def test_restarts_neither_lose_nor_repeat_alerts(spark, small_dir):
    work = tempfile.mkdtemp(prefix="boxlens-silent-")
    lines = log_lines(spark, small_dir)
    cuts = ["2026-03-01", "2026-03-03 10:20:00", "2026-03-03 10:50:00", "2026-03-06 05:00:00", "2027-01-01"]
    for number, (begin, end) in enumerate(zip(cuts, cuts[1:])):
        part = lines.where((F.col("collected_at") >= begin) & (F.col("collected_at") < end))
        part.coalesce(1).write.parquet(os.path.join(work, "landing", f"part{number}"))
        stream = sources.stream_log_lines(spark, f"{work}/landing/*")
        streams.run_silent_boxes(stream, f"{work}/alerts", f"{work}/checkpoint")
    assert_same_rows(read_alerts(spark, f"{work}/alerts"), streams.STREAM_SILENT_BOXES_SQL, small_dir)


def test_late_signs_and_replayed_batches_add_nothing(spark):
    """Times are minutes; the box reports at 0, 50, 52, 55 and 200, and two of the reports are delayed."""
    table = f"{tempfile.mkdtemp(prefix='boxlens-silent-')}/alerts"
    follow = keep_alerts(table)
    batches = [[("a", 0, 1), ("a", 0, 1)], [("a", 50, 60), (None, 61, 61)], [("a", 55, 112), ("a", 52, 120)], [("a", 200, 201)], []]
    for number, rows in enumerate(batches):
        at = [F.timestamp_seconds(F.col(name) * 60).alias(name) for name in ("heard", "collected_at")]
        batch = spark.createDataFrame(rows, "mac string, heard long, collected_at long").select("mac", *at)
        follow(batch, number)
        follow(batch, number)
    got = read_alerts(spark, table).select("mac", F.unix_seconds("last_heard") / 60, F.unix_seconds("alert_at") / 60)
    # The report of 55 came after the alert of 110 was due and gets one of its own; that of 52 came over an hour late.
    assert sorted(map(tuple, got.collect())) == [("a", 50, 110), ("a", 55, 115)]
