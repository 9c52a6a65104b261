import hashlib

import pytest
from pyspark.sql import functions as F

from boxlens.operators import clustering


def draw(*parts):
    digest = hashlib.md5("|".join(parts).encode("utf-8")).hexdigest()
    return int(digest[:13], 16) / 2**52


def expected_weights(seed, tag, keys, k):
    u = [draw(seed, tag, *keys, str(i)) for i in range(1, k + 1)]
    out, rest = [], 1.0
    for i in range(k):
        out.append((u[i] if i < k - 1 else 1.0) * rest)
        rest *= 1.0 - u[i]
    return out


def test_device_weights_follow_the_keyed_draw(spark):
    df = spark.createDataFrame([("a",), ("b|c",), ("d\\e",), ("a",)], "mac string")
    got = {(r.mac, r.cluster): r.weight for r in clustering.device_weights(df, 4, "42").collect()}
    assert len(got) == 12
    for mac, escaped in [("a", "a"), ("b|c", "b\\|c"), ("d\\e", "d\\\\e")]:
        exp = expected_weights("42", "q", [escaped], 4)
        assert [got[(mac, c)] for c in (1, 2, 3, 4)] == pytest.approx(exp, rel=1e-12)
        assert sum(exp) == pytest.approx(1.0)


def test_value_weights_mark_null_values(spark):
    vocab = spark.createDataFrame([("plc", None), ("plc", "\\N")], "attribute string, value string")
    got = {(r.value, r.cluster): r.weight for r in clustering.value_weights(vocab, 4, "42").collect()}
    assert got[(None, 1)] == pytest.approx(expected_weights("42", "j", ["plc", "\\N"], 4)[0])
    assert got[("\\N", 1)] == pytest.approx(expected_weights("42", "j", ["plc", "\\\\N"], 4)[0])


def test_weights_do_not_depend_on_partitioning(spark):
    df = spark.range(200).select(F.format_string("m%03d", "id").alias("mac"))
    one = {tuple(r) for r in clustering.device_weights(df.coalesce(1), 4, "7").collect()}
    many = {tuple(r) for r in clustering.device_weights(df.repartition(8), 4, "7").collect()}
    assert one == many


def test_single_cluster_and_invalid_k(spark):
    df = spark.createDataFrame([("a",)], "mac string")
    assert [r.weight for r in clustering.device_weights(df, 1).collect()] == [1.0]
    with pytest.raises(ValueError):
        clustering.device_weights(df, 0)


def _hand_tables(spark):
    q = spark.createDataFrame([("a", 1, 0.25), ("a", 2, 0.75), ("b", 1, 1.0), ("b", 2, 0.0)], "mac string, cluster int, weight double")
    j = spark.createDataFrame(
        [("x", "x", 1, 0.5), ("x", "x", 2, 0.5), ("y", "y", 1, 0.75), ("y", "y", 2, 0.25)],
        "attribute string, value string, cluster int, weight double",
    )
    return q, j


def test_joint_weights_and_scores_by_hand(spark):
    q, j = _hand_tables(spark)
    h = {(r.mac, r.value, r.cluster): r.weight for r in clustering.joint_weights(q, j).collect()}
    assert h[("a", "x", 1)] == 0.125 and h[("a", "x", 2)] == 0.375 and h[("b", "y", 2)] == 0.0
    scores = {(r.mac, r.value): r.score for r in clustering.device_value_scores(q, j).collect()}
    assert scores == {("a", "x"): 0.5, ("a", "y"): 0.375, ("b", "x"): 0.5, ("b", "y"): 0.75}


def test_salted_cluster_join_matches_broadcast(spark):
    q, j = _hand_tables(spark)
    small = {tuple(r) for r in clustering.join_by_cluster(q, j, "left").collect()}
    salted = {tuple(r) for r in clustering.join_by_cluster(q, j, "left", broadcast_bytes=0).collect()}
    assert small == salted


def test_unmatched_cluster_keeps_device_row(spark):
    q, j = _hand_tables(spark)
    h = clustering.stored_joint_weights(q, j.where("cluster = 1")).where("cluster = 2").collect()
    assert len(h) == 2 and all(r.attribute is None and r.weight is None for r in h)


def test_weight_violations(spark):
    keys = spark.createDataFrame([("ok",), ("short",), ("none",), ("tiny",), ("nullw",)], "mac string")
    w = spark.createDataFrame(
        [("ok", 1, 0.5), ("ok", 2, 0.5), ("short", 1, 0.9), ("tiny", 1, 1 - 1e-16), ("nullw", 1, 1.0), ("nullw", 2, None), ("extra", 1, 0.2)],
        "mac string, cluster int, weight double",
    )
    bad = {r.mac: (r.n_rows, r.total) for r in clustering.weight_violations(keys, w, ["mac"]).collect()}
    assert set(bad) == {"short", "none", "nullw", "extra"}
    assert bad["none"] == (0, None)
    assert bad["short"] == (1, pytest.approx(0.9))


def test_assignment_ties_go_to_smaller_cluster(spark):
    mix = spark.createDataFrame(
        [("a", 2, 0.4), ("a", 1, 0.4), ("a", 3, 0.2), ("b", 1, None), ("c", 4, 0.9), ("c", 4, 0.9)],
        "mac string, cluster int, weight double",
    )
    got = {r.mac: (r.cluster, r.weight) for r in clustering.cluster_assignment(mix).collect()}
    assert got == {"a": (1, 0.4), "c": (4, 0.9)}


def test_attribute_counts_sum_to_rows(spark):
    df = spark.createDataFrame(
        [("m1", "K", "M", "1.0", "X"), ("m1", "K", "U", None, "X"), ("M1", "Z", "U", "1.0", "u")],
        "mac string, msg_type string, stream_type string, agent_version string, player_url string",
    )
    n = clustering.attribute_counts(df)
    totals = {r.attribute: r.t for r in n.groupBy("attribute").agg(F.sum("n").alias("t")).collect()}
    assert totals == {"msg_type": 3, "stream_type": 3, "agent_version": 3, "player_url": 3}
    assert n.where("mac = 'm1' AND attribute = 'player_url' AND value = 'X'").first().n == 2
    assert n.where("attribute = 'agent_version' AND value IS NULL").count() == 1


def test_sum_check_raises_with_examples(spark):
    keys = spark.createDataFrame([("a",), ("b",)], "mac string")
    good = spark.createDataFrame([("a", 1, 1.0), ("b", 1, 0.5), ("b", 2, 0.5)], "mac string, cluster int, weight double")
    clustering.assert_weights_sum_to_one([("device", keys, good, ["mac"])])
    bad = good.where("NOT (mac = 'b' AND cluster = 2)")
    with pytest.raises(ValueError, match="other"):
        clustering.assert_weights_sum_to_one([("device", keys, good, ["mac"]), ("other", keys, bad, ["mac"])])


@pytest.mark.parametrize("broadcast_bytes", [clustering.BROADCAST_BYTES, 0])
def test_scores_add_repeats_and_skip_unknown_weights(spark, broadcast_bytes):
    q = spark.createDataFrame(
        [("a", 1, 0.25), ("a", 1, 0.5), ("a", 2, None), ("b", 2, 0.5), ("b", None, 1.0), ("c", 3, 1.0)],
        "mac string, cluster int, weight double",
    )
    j = spark.createDataFrame(
        [("x", None, 1, 0.5), ("x", None, 1, 0.25), ("x", None, 2, 0.5), ("y", "y", 2, 1.0), ("y", "y", None, 1.0)],
        "attribute string, value string, cluster int, weight double",
    )
    got = {(r.mac, r.value): r.score for r in clustering.device_value_scores(q, j, broadcast_bytes=broadcast_bytes).collect()}
    assert got == {("a", None): 0.5625, ("a", "y"): None, ("b", None): 0.25, ("b", "y"): 0.5}


def test_scores_are_neither_shuffled_nor_grouped_by_pair(spark):
    q, j = _hand_tables(spark)
    scores = clustering.device_value_scores(q, j)
    scores.collect()
    plan = scores._jdf.queryExecution().executedPlan().toString()
    above_the_join = plan[: plan.index("BroadcastNestedLoopJoin")]
    assert "Exchange" not in above_the_join and "Aggregate" not in above_the_join
    assert scores.rdd.getNumPartitions() > 1


def test_joint_weights_are_made_by_many_tasks(spark):
    q, j = _hand_tables(spark)
    assert clustering.joint_weights(q.coalesce(1), j).rdd.getNumPartitions() > 1
