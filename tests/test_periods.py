import tempfile

import pytest
from pyspark.sql import functions as F

from boxlens.operators import profiling
from boxlens.operators.intervals import measure_intervals
from boxlens.operators.periods import report_period, summarise_days
from boxlens.plans.common import reports

FIRST, LAST = "2026-03-03", "2026-03-05"


def _report(spark, batches):
    table = f"{tempfile.mkdtemp(prefix='boxlens-days-')}/states"
    for batch in batches:
        summarise_days(batch, table)
    return {r.column_name: r for r in report_period(spark, table, FIRST, LAST).collect()}


def test_report_from_states_equals_a_full_scan_however_days_were_summarised(spark, small_dir):
    df = reports(spark, small_dir)
    inside = df.where(F.to_date("event_ts").between(F.lit(FIRST).cast("date"), F.lit(LAST).cast("date")))
    exact = {r.column_name: r for r in profiling.valid_profile(inside).collect()}
    late = F.col("landed_at") > F.col("event_ts") + F.expr("interval 1 hour")
    for batches in ([df], [df.where(late), df.where(~late), df.where(late.isNull())]):
        got = _report(spark, batches)
        assert set(got) == set(exact)
        for name, row in got.items():
            assert tuple(row)[1:6] == pytest.approx(tuple(exact[name])[1:], nan_ok=True), name
            values = [r.v for r in inside.select("mac", profiling.valid_reading(name).alias("v")).collect() if r.v is not None]
            if values:
                assert sum(v <= row.median for v in values) >= 0.49 * len(values)
                assert sum(v < row.median for v in values) <= 0.51 * len(values)
            boxes = inside.where(profiling.valid_reading(name).isNotNull()).select("mac").distinct().count()
            assert row.devices == pytest.approx(boxes, rel=0.05)


def test_days_without_reports_have_empty_summaries(spark, small_dir):
    got = _report(spark, [reports(spark, small_dir).where("event_ts < timestamp'2001-01-01'")])
    assert len(got) == 20 and all(tuple(r)[1:] == (0, None, None, None, None, None, 0) for r in got.values())


def test_repeating_every_report_changes_only_the_count(spark, small_dir):
    df = reports(spark, small_dir)
    once, twice = ({r.column_name: r for r in measure_intervals(x).collect()} for x in (df, df.union(df)))
    for name, row in once.items():
        assert twice[name].n == 2 * row.n
        assert tuple(twice[name])[2:] == pytest.approx(tuple(row)[2:])
