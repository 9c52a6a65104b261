import math

import pytest
from pyspark.sql import functions as F

from boxlens.operators import clustering, fitting


def _counts(spark):
    # Made-up devices: two groups with different message types and versions.
    rows = []
    for d in range(12):
        group = d % 2
        rows += [(f"d{d}", "msg_type", "K" if group else "Z", 10), (f"d{d}", "agent_version", f"v{group}", 8)]
        rows += [(f"d{d}", "player_url", "X", 1)]
    return spark.createDataFrame(rows, "mac string, attribute string, value string, n long")


def test_fit_keeps_weights_normalised_and_converges(spark):
    counts = fitting.prepare_counts(_counts(spark))
    q0 = fitting.pack(clustering.device_weights(counts, 2, "1"), ["mac"], 2, "qa")
    j0 = fitting.pack(clustering.value_weights(clustering.vocabulary(counts), 2, "1"), ["attribute", "value"], 2, "ja")
    result = fitting.fit(counts, q0, j0, 2, max_iterations=40, tolerance=1e-6)
    assert result.converged
    q = fitting.unpack(result.q, ["mac"], "qa")
    sums = [r.s for r in q.groupBy("mac").agg(F.sum("weight").alias("s")).collect()]
    assert len(sums) == 12 and all(s == pytest.approx(1.0) for s in sums)
    j = fitting.unpack(result.j, ["attribute", "value"], "ja")
    assert all(r.s == pytest.approx(1.0) for r in j.groupBy("attribute", "value").agg(F.sum("weight").alias("s")).collect())


def _likelihood(counts, q, j):
    """Log-likelihood of the counts, worked out in plain Python."""
    k, values = len(next(iter(q.values()))), {}
    for (_, v), n in counts.items():
        values[v] = values.get(v, 0) + n
    mass = {a: [sum(n * j[v][c] for v, n in values.items() if v[0] == a) for c in range(k)] for a, _ in values}
    return sum(
        n * math.log(sum(q[d][c] * j[v][c] * values[v] / mass[v[0]][c] for c in range(k) if mass[v[0]][c]))
        for (d, v), n in counts.items()
    )


def test_fit_separates_groups_and_never_loses_likelihood(spark):
    counts = fitting.prepare_counts(_counts(spark))
    n = {(r.mac, (r.attribute, r.value)): r.n for r in counts.collect()}
    q = fitting.pack(clustering.device_weights(counts, 2, "1"), ["mac"], 2, "qa")
    j = fitting.pack(clustering.value_weights(clustering.vocabulary(counts), 2, "1"), ["attribute", "value"], 2, "ja")
    before = -math.inf
    for _ in range(8):
        result = fitting.fit(counts, q, j, 2, max_iterations=2, tolerance=-1.0)
        q, j = result.q, result.j
        weights = {r.mac: r.qa for r in q.collect()}
        now = _likelihood(n, weights, {(r.attribute, r.value): r.ja for r in j.collect()})
        assert now >= before - 1e-9
        before = now
    cluster = {mac: w.index(max(w)) for mac, w in weights.items()}
    assert len({cluster[f"d{d}"] for d in range(0, 12, 2)}) == 1
    assert {cluster["d0"], cluster["d1"]} == {0, 1}


def test_clean_stored_weights(spark):
    stored = spark.createDataFrame(
        [("a", 1, 0.2), ("a", 1, 0.2), ("a", 2, 0.6), ("b", 1, None), ("c", 1, 2.0), ("c", 2, 2.0)],
        "mac string, cluster int, weight double",
    )
    got = {r.mac: r.qa for r in fitting.clean_stored_weights(stored, ["mac"], 2, "qa").collect()}
    assert set(got) == {"a", "c"}
    assert got["a"] == pytest.approx([0.25, 0.75]) and got["c"] == pytest.approx([0.5, 0.5])


def test_fold_in_matches_round_by_round_fit(spark):
    counts = _counts(spark)
    j = fitting.pack(clustering.value_weights(clustering.vocabulary(counts), 2, "3"), ["attribute", "value"], 2, "ja")
    likelihoods = fitting.value_likelihoods(j, fitting.value_totals(counts), 2)
    rounds = 20
    folded = {r.mac: r.qa for r in fitting.fold_in(counts, likelihoods, 2, iterations=rounds, tolerance=-1.0).collect()}
    uniform = counts.select("mac").distinct().select("mac", F.array_repeat(F.lit(0.5), 2).alias("qa"))
    stepped = fitting.fit(fitting.prepare_counts(counts), uniform, j, 2, max_iterations=rounds, tolerance=-1.0, update_j=False)
    assert stepped.iterations == rounds
    got = {r.mac: r.qa for r in stepped.q.collect()}
    assert set(folded) == set(got)
    for mac, qa in folded.items():
        assert sum(qa) == pytest.approx(1.0)
        assert qa == pytest.approx(got[mac], abs=1e-9)


def _brute_force(counts, q, j, rounds):
    """Plain-Python rounds of the same update, for comparison."""
    k = len(next(iter(q.values())))
    for _ in range(rounds):
        dev = {d: [0.0] * k for d in q}
        val = {v: [0.0] * k for v in j}
        mass = {a: [sum(n * j[v][c] for (_, v), n in counts.items() if v[0] == a) for c in range(k)] for a, _ in j}
        for (d, v), n in counts.items():
            p = [q[d][c] * j[v][c] / mass[v[0]][c] for c in range(k)]
            total = sum(p)
            share = [n * x / total for x in p] if total > 0 else [n * x for x in q[d]]
            for c in range(k):
                dev[d][c] += share[c]
                val[v][c] += share[c]
        q = {d: [x / sum(w) for x in w] for d, w in dev.items()}
        j = {v: [x / sum(w) for x in w] for v, w in val.items()}
    return q, j


def test_fit_matches_brute_force_rounds(spark):
    counts = _counts(spark)
    q0 = fitting.pack(clustering.device_weights(counts, 3, "5"), ["mac"], 3, "qa")
    j0 = fitting.pack(clustering.value_weights(clustering.vocabulary(counts), 3, "5"), ["attribute", "value"], 3, "ja")
    result = fitting.fit(fitting.prepare_counts(counts), q0, j0, 3, max_iterations=4, tolerance=-1.0)
    n = {(r.mac, (r.attribute, r.value)): r.n for r in counts.collect()}
    q, j = _brute_force(
        n, {r.mac: r.qa for r in q0.collect()}, {(r.attribute, r.value): r.ja for r in j0.collect()}, 4
    )
    got_q = {r.mac: r.qa for r in result.q.collect()}
    got_j = {(r.attribute, r.value): r.ja for r in result.j.collect()}
    assert set(got_q) == set(q) and set(got_j) == set(j)
    for d in q:
        assert got_q[d] == pytest.approx(q[d], abs=1e-12)
    for v in j:
        assert got_j[v] == pytest.approx(j[v], abs=1e-12)


def test_stopped_fit_resumes_from_its_last_round(spark):
    import tempfile

    counts = fitting.prepare_counts(_counts(spark))
    q0 = fitting.pack(clustering.device_weights(counts, 2, "9"), ["mac"], 2, "qa")
    j0 = fitting.pack(clustering.value_weights(clustering.vocabulary(counts), 2, "9"), ["attribute", "value"], 2, "ja")
    rounds = tempfile.mkdtemp(prefix="boxlens-rounds-")
    first = fitting.fit(counts, q0, j0, 2, max_iterations=2, tolerance=-1.0, rounds_dir=rounds)
    assert first.iterations == 2
    # A restart with the same folder continues at round 3; the start weights passed are ignored.
    resumed = fitting.fit(counts, q0.limit(0), j0, 2, max_iterations=4, tolerance=-1.0, rounds_dir=rounds)
    straight = fitting.fit(counts, q0, j0, 2, max_iterations=4, tolerance=-1.0)
    assert resumed.iterations == 4
    weights = {r.mac: r.qa for r in straight.q.collect()}
    for r in resumed.q.collect():
        assert r.qa == pytest.approx(weights.pop(r.mac), abs=1e-12)
    assert not weights
