import math
import tempfile

import pytest

from boxlens.operators import clustering, fitting, soft_clusters, top_values
from boxlens.operators.soft_clusters import fit_together, predictive_scores


def _counts(spark, devices=45):
    # Made-up devices of three kinds whose channels overlap; one attribute value is NULL.
    rows = []
    for d in range(devices):
        kind = d % 3
        rows += [(f"d{d}", "player_url", f"u{kind * 2 + (d + at) % 4}", 2 + (d * 7 + at) % 5) for at in range(3)]
        rows += [(f"d{d}", "agent_version", None if kind == 2 else f"v{kind}", 9), (f"d{d}", "msg_type", "K", 2 + d % 2)]
    return fitting.prepare_counts(spark.createDataFrame(rows, "mac string, attribute string, value string, n long"))


def _starts(counts, k, seed="42"):
    q = fitting.pack(clustering.device_weights(counts, k, seed), ["mac"], k, "qa")
    return q, fitting.pack(clustering.value_weights(clustering.vocabulary(counts), k, seed), ["attribute", "value"], k, "ja")


def _weights(result):
    return {r.mac: r.qa for r in result.q.collect()}, {(r.attribute, r.value): r.ja for r in result.j.collect()}


def _assert_close(a, b, within):
    assert set(a) == set(b)
    for key in a:
        assert a[key] == pytest.approx(b[key], abs=within), key


def test_plain_passes_equal_the_joined_fit(spark):
    counts = _counts(spark)
    (q2, j2), (q3, j3) = _starts(counts, 2), _starts(counts, 3)
    how = {"max_iterations": 4, "tolerance": -1.0}
    together = fit_together(counts, [q2, q3], [j2, j3], [2, 3], accelerate=False, **how)
    for result, q, j, k in zip(together, (q2, q3), (j2, j3), (2, 3)):
        alone = fitting.fit(counts, q, j, k, **how)
        assert result.iterations == alone.iterations == 4 and not result.converged
        for got, expected in zip(_weights(result), _weights(alone)):
            _assert_close(got, expected, 1e-9)


def test_accelerated_fit_reaches_the_long_plain_fit_sooner(spark):
    counts = _counts(spark)
    q, j = _starts(counts, 3)
    (fast,), (plain,) = (fit_together(counts, [q], [j], [3], tolerance=1e-5, accelerate=leaps) for leaps in (True, False))
    assert fast.converged and plain.converged and fast.iterations < plain.iterations
    for got, expected in zip(_weights(fast), _weights(plain)):
        _assert_close(got, expected, 1e-3)
        assert all(sum(w) == pytest.approx(1) and min(w) >= 0 for w in got.values())


def test_a_stopped_fit_goes_on_from_its_newest_pass(spark):
    counts = _counts(spark)
    q, j = _starts(counts, 2)
    folder = tempfile.mkdtemp(prefix="boxlens-passes-")
    for stop in (2, 3, 7):
        stopped = fit_together(counts, [q], [j], [2], tolerance=-1.0, max_iterations=stop, rounds_dir=folder)[0]
        assert stopped.iterations == stop
    straight = fit_together(counts, [q], [j], [2], tolerance=-1.0, max_iterations=7)[0]
    for got, expected in zip(_weights(stopped), _weights(straight)):
        _assert_close(got, expected, 1e-9)


def test_later_passes_leave_out_finished_clusterings(spark):
    counts, ks = _counts(spark), (2, 3)
    starts = [_starts(counts, k) for k in ks]
    alone = [fit_together(counts, [q], [j], [k])[0] for (q, j), k in zip(starts, ks)]
    (first, _), (last, k) = sorted((result.iterations, k) for result, k in zip(alone, ks))
    assert first + 1 < last
    folder = tempfile.mkdtemp(prefix="boxlens-passes-")
    for stop in (first + 1, last):  # stopped once one clustering is done, then continued
        together = fit_together(counts, *zip(*starts), ks, max_iterations=stop, rounds_dir=folder)
    newest = spark.read.parquet(fitting.latest_round(spark, folder)[1]).where("value is null")
    assert {len(r.past) for r in newest.select("past").collect()} == {3 * k}
    for result, expected in zip(together, alone):
        assert result.converged and result.iterations == expected.iterations
        for got, weights in zip(_weights(result), _weights(expected)):
            _assert_close(got, weights, 1e-9)


def test_large_vocabularies_are_fitted_by_joins(spark, monkeypatch):
    counts = _counts(spark, 9)
    q, j = _starts(counts, 2)
    kept = fit_together(counts, [q], [j], [2], max_iterations=3, tolerance=-1.0, accelerate=False)[0]
    monkeypatch.setattr(soft_clusters, "MOST_WEIGHTS", 4)
    joined = fit_together(counts, [q], [j], [2], max_iterations=3, tolerance=-1.0)[0]
    _assert_close(_weights(kept)[0], _weights(joined)[0], 1e-9)


def test_no_counts_give_no_weights(spark):
    counts = _counts(spark, 1).limit(0)
    q, j = _starts(counts, 2)
    result = fit_together(counts, [q], [j], [2])[0]
    assert result.q.count() == 0 and result.j.count() == 0


def test_predictive_scores_match_plain_python(spark):
    counts = _counts(spark, 12)
    later = spark.createDataFrame(
        [("d0", "msg_type", "K", 3), ("d1", "agent_version", None, 2), ("d1", "player_url", "new", 5), ("new", "msg_type", "K", 9)],
        "mac string, attribute string, value string, n long",
    )
    starts = [_starts(counts, k) for k in (2, 3)]
    fits = dict(zip((2, 3), fit_together(counts, *zip(*starts), (2, 3), max_iterations=3)))
    n = {(r.attribute, r.value): r.n for r in fitting.value_totals(counts).collect()}
    expected = {}
    for k, result in fits.items():
        q, j = _weights(result)
        mass = {a: [sum(n[v] * j[v][c] for v in n if v[0] == a) for c in range(k)] for a, _ in n}
        total = 0
        for mac, value, times in (("d0", ("msg_type", "K"), 3), ("d1", ("agent_version", None), 2)):
            match = sum(q[mac][c] * n[value] * j[value][c] / mass[value[0]][c] for c in range(k))
            total += times * math.log(0.9 * match + 0.1 * n[value] / 50)
        expected[k] = total / 5
    got = {r.clusters: r for r in predictive_scores(fits, counts, 50, later).collect()}
    assert {k: r.score for k, r in got.items()} == pytest.approx(expected) and all(r.tested == 5 for r in got.values())
    assert [k for k, r in got.items() if r.best] == [max(expected, key=expected.get)]
    none = predictive_scores(fits, counts, 50, later.limit(0)).collect()
    assert sorted(tuple(r) for r in none) == [(2, 0, None, False), (3, 0, None, False)]


def test_best_values_equal_the_ranked_join(spark, monkeypatch):
    devices = spark.createDataFrame(
        [("a", 1, 0.5), ("a", 2, 0.25), ("a", 2, 0.25), ("b", 3, 1.0), ("c", 9, 1.0), ("d", 1, None), ("e", 1, 0.0)],
        "mac string, cluster int, weight double",
    )
    values = spark.createDataFrame(
        [("u", v, c, w) for v, c, w in [("x", 1, 0.5), ("y", 1, 0.5), ("z", 2, 0.9), ("z", 2, 0.1), ("q", 3, None), (None, 1, 9.0)]]
        + [("t", "x", 1, 0.1), ("t", "w", 3, 0.2), (None, "x", 1, 1.0)],
        "attribute string, value string, cluster int, weight double",
    )
    excluded = spark.createDataFrame([("a", "z"), ("b", None), ("new", "x")], "mac string, value string")
    for gone in (None, excluded):
        monkeypatch.setattr(top_values, "MOST_VALUES", 100)
        got = {tuple(r) for r in top_values.best_values(devices, values, 2, gone).collect()}
        monkeypatch.setattr(top_values, "MOST_VALUES", 0)
        assert got == {tuple(r) for r in top_values.best_values(devices, values, 2, gone).collect()}
        assert ("a", "u", 1, "x" if gone else "z", 0.25 if gone else 0.5) in got
