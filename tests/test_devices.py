from boxlens.operators import devices


def test_ties_at_rank_k_keep_the_smaller_key(spark):
    rows = [("b",)] * 3 + [("a",)] * 2 + [("c",)] * 2 + [("A",)] * 2
    df = spark.createDataFrame(rows, "mac string")
    top = [(r.rank, r.mac, r.n) for r in devices.top_entities(df, "mac", 2).collect()]
    # Upper-case "A" is a different device and sorts before "a" by code point.
    assert top == [(1, "b", 3), (2, "A", 2)]


def test_fewer_devices_than_k(spark):
    df = spark.createDataFrame([("x",)], "mac string")
    assert [(r.rank, r.mac, r.n) for r in devices.top_entities(df, "mac", 10).collect()] == [(1, "x", 1)]


def test_records_of_busiest_keep_repeats_and_columns(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("c", 3)], "mac string, v int")
    out = sorted(tuple(r) for r in devices.top_entity_records(df, "mac", 1).collect())
    assert out == [("a", 1), ("a", 1)]
