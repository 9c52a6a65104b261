"""Approximate aggregates stay within their stated error of the exact answers."""

import os
from boxlens.plans import reports
from tests.compare import duckdb_rows
from tests.conftest import data_root


def _folder():
    return os.path.join(data_root(), "sf0.01")


def test_distinct_devices_per_day_within_five_percent(spark):
    got = {r.day: r.approx_devices for r in reports.approx_distinct_devices(spark, _folder()).collect()}
    _, exact = duckdb_rows("SELECT CAST(event_ts AS DATE), count(DISTINCT mac) FROM stb_reports WHERE event_ts IS NOT NULL GROUP BY 1", _folder())
    assert set(got) == {d for d, _ in exact}
    for day, n in exact:
        assert abs(got[day] - n) <= 0.05 * n


def test_distinct_per_column_within_five_percent(spark):
    got = {r.column_name: r.approx_distinct for r in reports.approx_distinct_per_column(spark, _folder()).collect()}
    for column, approx in got.items():
        _, [(exact,)] = duckdb_rows(f"SELECT count(DISTINCT CAST({column} AS VARCHAR)) FROM stb_reports", _folder())
        assert abs(approx - exact) <= 0.05 * exact, column


def test_top_channels_are_the_most_played(spark):
    got = [(r.channel_id, r.approx_reports) for r in reports.approx_top_channels(spark, _folder()).collect()]
    _, exact = duckdb_rows(
        "SELECT channel_id, count(*) AS n FROM stb_reports WHERE stream_type = 'M' AND channel_id >= 0 "
        "GROUP BY 1 ORDER BY n DESC, channel_id LIMIT 20",
        _folder(),
    )
    assert got == [tuple(r) for r in exact]
