import pytest
from pyspark.sql import types as T

from boxlens.operators import profiling

SCHEMA = T.StructType(
    [
        T.StructField("received", T.IntegerType()),
        T.StructField("uptime", T.IntegerType()),
        T.StructField("lost", T.IntegerType()),
        T.StructField("cas_type", T.IntegerType()),
        T.StructField("aud_frames", T.IntegerType()),
        T.StructField("aud_data_errors", T.IntegerType()),
    ]
)


def profile(spark, rows, fn, measures):
    df = spark.createDataFrame(rows, SCHEMA)
    return {r.column_name: r for r in fn(df, measures).collect()}


def test_population_stddev(spark):
    out = profile(spark, [(1, 0, 0, 0, 0, 0), (2, 0, 0, 0, 0, 0)], profiling.numeric_profile, ["received"])
    assert out["received"].stddev == pytest.approx(0.5)


def test_no_overflow_near_int_max(spark):
    rows = [(2_000_000_000, 0, 0, 0, 0, 0), (2_000_000_002, 0, 0, 0, 0, 0)]
    out = profile(spark, rows, profiling.numeric_profile, ["received"])
    assert out["received"].stddev == pytest.approx(1.0)
    assert out["received"].mean == pytest.approx(2_000_000_001)


def test_sentinel_rules(spark):
    rows = [(0, 0, v, v, 0, 0) for v in (-1, 0, 4)]
    valid = profile(spark, rows, profiling.valid_profile, ["lost", "cas_type"])
    unfiltered = profile(spark, rows, profiling.numeric_profile, ["lost"])
    assert (unfiltered["lost"].n, unfiltered["lost"].mean) == (3, 1.0)
    assert (valid["lost"].n, valid["lost"].mean) == (2, 2.0)
    assert (valid["cas_type"].n, valid["cas_type"].mean) == (1, 4.0)


def test_audio_errors_gated_on_frames(spark):
    rows = [(0, 0, 0, 0, 0, 9), (0, 0, 0, 0, 10, 0), (0, 0, 0, 0, 10, 4), (0, 0, 0, 0, None, 7)]
    out = profile(spark, rows, profiling.valid_profile, ["aud_data_errors"])
    assert (out["aud_data_errors"].n, out["aud_data_errors"].mean) == (2, 2.0)


def test_measure_without_valid_rows_still_reported(spark):
    out = profile(spark, [(0, 0, -1, 0, 0, 0)], profiling.valid_profile, ["lost", "cas_type"])
    assert out["lost"].n == 0 and out["lost"].mean is None and out["lost"].stddev is None
    assert out["cas_type"].n == 0 and out["cas_type"].max_value is None


def test_grouped_profile_keeps_empty_groups(spark):
    df = spark.createDataFrame([("a", -1), ("b", 3), (None, 5)], "region string, lost int")
    out = {(r.region, r.column_name): r.n for r in profiling.valid_profile(df, ["lost"], ["region"]).collect()}
    assert out == {("a", "lost"): 0, ("b", "lost"): 1, (None, "lost"): 1}


def test_capped_frequencies_flag(spark):
    rows = [(f"v{i:02d}",) for i in range(31)] + [("w",)] * 2
    df = spark.createDataFrame(rows, "a string").selectExpr("a", "substr(a, 1, 1) AS b")
    wide = spark.createDataFrame([(f"v{i:02d}",) for i in range(30)], "c string")
    out = profiling.capped_frequencies(df, ["a", "b"], cap=30).collect()
    a = [r for r in out if r.column_name == "a"]
    assert len(a) == 30 and all(r.has_more for r in a)
    assert a[0].value == "w" and a[0].rank == 1 and a[1].value == "v00"
    thirty = profiling.capped_frequencies(wide, ["c"], cap=30).collect()
    assert len(thirty) == 30 and not any(r.has_more for r in thirty)


def test_frequencies_keep_null_and_placeholders(spark):
    df = spark.createDataFrame([("X",), (None,), ("X",), ("-",)], "plc string")
    out = {(r.value, r.n) for r in profiling.frequencies(df, ["plc"]).collect()}
    assert out == {("X", 2), (None, 1), ("-", 1)}


def test_frequencies_with_total(spark):
    df = spark.createDataFrame([("u1",), ("X",), (None,), ("u1",), ("u2",)], "player_url string")
    out = {(r.value, r.n, r.total) for r in profiling.frequencies_with_total(df, "player_url", ["X"]).collect()}
    assert out == {("u1", 2, 3), ("u2", 1, 3)}
