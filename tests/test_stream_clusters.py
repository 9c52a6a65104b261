import os
import tempfile

import pytest
from pyspark.sql import functions as F

from boxlens import sources
from boxlens.plans import streams
from boxlens.plans.common import reports


def _weights(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.mac, {})[r.cluster] = r.weight
    return {mac: [w[c] for c in sorted(w)] for mac, w in out.items()}


def test_batches_and_restarts_change_nothing_and_updates_match_plain_python(spark, small_dir):
    from boxlens.operators import clustering, fitting

    df = reports(spark, small_dir).where("landed_at < timestamp'2026-03-04'").coalesce(1)
    days = [df.where(F.to_date("landed_at") == F.lit(day)) for day in ("2026-03-02", "2026-03-03")]
    half = F.pmod(F.xxhash64("mac", "counter"), F.lit(2)) == 0
    results = []
    for batches in ([df], [days[0].where(half), days[0].where(~half).unionByName(days[1].where(half)), days[1].where(~half)]):
        work = tempfile.mkdtemp(prefix="boxlens-clusters-")
        for number, batch in enumerate(batches):
            batch.write.parquet(os.path.join(work, "landing", f"part{number}"))
            stream = sources.stream_reports(spark, f"{work}/landing/*")
            found = streams.run_soft_clusters(stream, f"{work}/table", f"{work}/checkpoint")
        results.append(_weights(found))
    assert set(results[0]) == set(results[1]) == {r.mac for r in df.select("mac").distinct().collect()}

    counts, q, j = {}, {}, {}
    for day in days:
        counts = {key: 0.9 * n for key, n in counts.items()}
        for r in clustering.attribute_counts(day).collect():
            key = (r.mac, (r.attribute, r.value))
            counts[key] = counts.get(key, 0) + r.n
        table = clustering.attribute_counts(day)
        drawn_q = fitting.pack(clustering.device_weights(table), ["mac"], 4, "w").collect()
        drawn_j = fitting.pack(clustering.value_weights(clustering.vocabulary(table)), ["attribute", "value"], 4, "w").collect()
        q = {r.mac: r.w for r in drawn_q} | q
        j = {(r.attribute, r.value): r.w for r in drawn_j} | j
        q, j = _plain_rounds(counts, q, j, 5)
    for got in results:
        for mac, weights in got.items():
            assert weights == pytest.approx(q[mac], abs=1e-8) and sum(weights) == pytest.approx(1)


def _plain_rounds(counts, q, j, rounds):
    """The plain rounds, with each attribute's totals added up once for every round."""
    for _ in range(rounds):
        n = {}
        for (_, value), k in counts.items():
            n[value] = n.get(value, 0) + k
        mass = {}
        for value, k in n.items():
            own = mass.setdefault(value[0], [0.0] * 4)
            mass[value[0]] = [m + k * w for m, w in zip(own, j[value])]
        devices, values = {}, {}
        for (mac, value), k in counts.items():
            chance = [a * b / m if m else 0.0 for a, b, m in zip(q[mac], j[value], mass[value[0]])]
            for sums, key in ((devices, mac), (values, value)):
                own = sums.setdefault(key, [0.0] * 4)
                sums[key] = [s + k * p / sum(chance) for s, p in zip(own, chance)]
        q, j = ({key: [x / sum(w) for x in w] for key, w in sums.items()} for sums in (devices, values))
    return q, j
