"""Tables of the soft clustering of devices by their categorical attributes.

* N, :func:`attribute_counts`: rows per (device, attribute, value).
* Q, :func:`device_weights`: K reproducible random weights per device, summing to one.
* J, :func:`value_weights`: K weights per (attribute, value), summing to one over clusters.
* H, :func:`joint_weights`: Q times J for every device, cluster and vocabulary pair.
* :func:`device_value_scores`: H summed over clusters, the product Q·Jᵀ.

Plus checks and read-outs of stored weights (violations, assignment, sizes,
top values, drift). Weights are long tables keyed by cluster; joins on the
cluster key (only K values) never shuffle by it: the value side is broadcast
when its measured size allows, otherwise salted so that K·S tasks share the
work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxlens.functions.weights import draws, stick_breaking
from boxlens.layout import CLUSTER_ATTRIBUTES
from boxlens.session import work_dir

# Value-side tables up to this size are broadcast to every task.
BROADCAST_BYTES = 256 << 20
SUM_TOLERANCE = 1e-9


def attribute_counts(df: DataFrame, entity: str = "mac", attributes: Sequence[str] = CLUSTER_ATTRIBUTES) -> DataFrame:
    """N: entity, attribute, value, n over the given attributes; NULL is a value of its own."""
    as_text = df.select(entity, *[F.col(a).cast("string").alias(a) for a in attributes])
    long = as_text.unpivot([entity], list(attributes), "attribute", "value")
    return long.groupBy(entity, "attribute", "value").agg(F.count(F.lit(1)).alias("n"))


def vocabulary(counts: DataFrame) -> DataFrame:
    """Distinct (attribute, value) pairs of a count table."""
    return counts.select("attribute", "value").distinct()


def allocate_weights(keys: DataFrame, key_cols: Sequence[str], k: int, seed: str, tag: str) -> DataFrame:
    """K rows per distinct key: key columns, cluster 1..k, weight (stick-breaking of keyed draws)."""
    if k < 1:
        raise ValueError("the number of clusters must be at least 1")
    cols = [F.col(c) for c in key_cols]
    with_draws = keys.select(*key_cols, draws(seed, tag, cols, k).alias("_u"))
    split = with_draws.select(*key_cols, F.inline(stick_breaking(F.col("_u"), k)))
    return split.select(*key_cols, "cluster", "weight")


def device_weights(df: DataFrame, k: int = 4, seed: str = "42", entity: str = "mac") -> DataFrame:
    """Q: entity, cluster, weight for every distinct entity of ``df``."""
    return allocate_weights(df.select(entity).distinct(), [entity], k, seed, "q")


def value_weights(vocab: DataFrame, k: int = 4, seed: str = "42") -> DataFrame:
    """J: attribute, value, cluster, weight for every vocabulary pair."""
    return allocate_weights(vocab.select("attribute", "value").distinct(), ["attribute", "value"], k, seed, "j")


def _salt_count(df: DataFrame) -> int:
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def _task_count(df: DataFrame) -> int:
    """Tasks for rows that a join multiplies; they are too few for Spark to spread them by their size."""
    return 2 * df.sparkSession.sparkContext.defaultParallelism


def _measured(small: DataFrame) -> tuple[DataFrame, int]:
    """The stored rows of ``small`` and about how many bytes they take."""
    work_dir(small.sparkSession)
    small = small.checkpoint()
    texts = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in small.dtypes if kind == "string"]
    lists = [F.lit(24) * F.size(name) for name, kind in small.dtypes if kind.startswith("array")]
    row_bytes = sum(texts + lists, F.lit(16 * len(small.columns)))
    return small, small.agg(F.sum(row_bytes)).first()[0] or 0


def join_by_cluster(
    big: DataFrame, small: DataFrame, how: str = "inner", broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Join on ``cluster`` without hashing all rows of a cluster into one task.

    The small side is stored and measured first; when it fits it is broadcast (the join
    is stated in SQL over the two frames, with a broadcast hint) and the big rows are dealt
    to all tasks, otherwise
    each big row gets one of S salts and the small side is repeated once per
    salt, so the join runs as K·S shuffle partitions. ``how`` is ``inner`` or
    ``left``.
    """
    small, size = _measured(small)
    if size <= broadcast_bytes:
        kind = {"inner": "INNER", "left": "LEFT OUTER"}[how]
        return big.sparkSession.sql(
            f"SELECT /*+ BROADCAST(s) */ * FROM {{big}} b {kind} JOIN {{small}} s USING (cluster)",
            big=big.repartition(_task_count(big)),
            small=small,
        )
    salts = _salt_count(big)
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*big.columns), F.lit(salts)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    return salted_big.join(salted_small, ["cluster", "_salt"], how).drop("_salt")


def joint_weights(q: DataFrame, j: DataFrame, entity: str = "mac") -> DataFrame:
    """H: entity, cluster, attribute, value, weight = Q weight * J weight, for every combination."""
    qw = q.select(entity, "cluster", F.col("weight").alias("_qw"))
    jw = j.select("cluster", "attribute", "value", F.col("weight").alias("_jw"))
    joined = join_by_cluster(qw, jw)
    return joined.select(entity, "cluster", "attribute", "value", (F.col("_qw") * F.col("_jw")).alias("weight"))


def _weights_by_cluster(weights: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """One row per key with an array ``name`` of its clusters and their summed weights (NULL if none is known)."""
    summed = weights.where("cluster is not null").groupBy(*keys, "cluster").agg(F.sum("weight").alias("weight"))
    return summed.groupBy(*keys).agg(F.collect_list(F.struct("cluster", "weight")).alias(name))


def device_value_scores(
    q: DataFrame, j: DataFrame, entity: str = "mac", broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """entity, attribute, value, score = sum over clusters of Q weight * J weight.

    Each device and each value is one row with its weights of all clusters, so a pair's score is
    done as soon as the two meet: no task holds or sorts the D·V pairs. Repeated rows add up,
    products with a NULL weight count for nothing, and pairs without a common cluster have no row.
    """
    devices = _weights_by_cluster(q.repartition(_task_count(q), entity), [entity], "_q")
    devices = devices.select(entity, F.map_from_entries("_q").alias("_q"))
    values, size = _measured(_weights_by_cluster(j, ["attribute", "value"], "_j"))
    values = F.broadcast(values) if size <= broadcast_bytes else values.hint("shuffle_replicate_nl")
    common = F.exists("_j", lambda x: F.map_contains_key("_q", x["cluster"]))

    def add(total, x):
        product = F.element_at("_q", x["cluster"]) * x["weight"]
        return F.coalesce(total + product, total, product)

    score = F.aggregate("_j", F.lit(None).cast("double"), add)
    return devices.join(values, common).select(entity, "attribute", "value", score.alias("score"))


def weight_totals(weights: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Per key: n_rows, total of non-NULL weights, and whether any weight is NULL."""
    return weights.groupBy(*key_cols).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("weight").alias("total"),
        F.count(F.when(F.col("weight").isNull(), 1)).alias("_nulls"),
    )


def weight_violations(
    keys: DataFrame, weights: DataFrame, key_cols: Sequence[str], tolerance: float = SUM_TOLERANCE
) -> DataFrame:
    """Keys whose weights are missing, contain NULL, or do not sum to one within ``tolerance``.

    ``keys`` lists every key that should have weights; keys that appear only
    in ``weights`` are checked as well. Key columns match NULL-safely.
    """
    totals = weight_totals(weights, key_cols)
    expected = keys.select(*key_cols).unionByName(weights.select(*key_cols)).distinct()
    cond = None
    for c in key_cols:
        part = expected[c].eqNullSafe(totals[c])
        cond = part if cond is None else cond & part
    joined = expected.join(totals, cond, "left")
    n_rows = F.coalesce(totals["n_rows"], F.lit(0)).alias("n_rows")
    total = F.when(totals["n_rows"].isNotNull(), totals["total"]).alias("total")
    bad = (
        totals["n_rows"].isNull()
        | (totals["_nulls"] > 0)
        | totals["total"].isNull()
        | (F.abs(totals["total"] - F.lit(1.0)) > F.lit(tolerance))
    )
    return joined.where(bad).select(*[expected[c] for c in key_cols], n_rows, total)


def assert_weights_sum_to_one(checks) -> None:
    """Raise ``ValueError`` naming a few offending keys unless every key's weights sum to one.

    ``checks`` lists (what, keys, weights, key_cols); all are checked in one
    job, which stops after the first few violations.
    """
    found = None
    for what, keys, weights, key_cols in checks:
        bad = weight_violations(keys, weights, key_cols).select(
            F.lit(what).alias("what"), F.to_json(F.struct(*key_cols)).alias("key"), "n_rows", "total"
        )
        found = bad if found is None else found.unionByName(bad)
    rows = found.limit(5).collect() if found is not None else []
    if rows:
        raise ValueError(f"weights do not sum to one, e.g. {[tuple(r) for r in rows]}")


def stored_joint_weights(device_mix: DataFrame, value_mix: DataFrame) -> DataFrame:
    """Stored Q times stored J per cluster; device rows whose cluster has no J rows keep NULLs."""
    qw = device_mix.select("mac", "cluster", F.col("weight").alias("_qw"))
    jw = value_mix.select("cluster", "attribute", "value", F.col("weight").alias("_jw"))
    joined = join_by_cluster(qw, jw, how="left")
    return joined.select("mac", "cluster", "attribute", "value", (F.col("_qw") * F.col("_jw")).alias("weight"))


def stored_device_value_scores(device_mix: DataFrame, value_mix: DataFrame) -> DataFrame:
    """mac, attribute, value, score: the stored weights' product summed over clusters."""
    return device_value_scores(device_mix, value_mix.where(F.col("attribute").isNotNull()))


def cluster_assignment(device_mix: DataFrame) -> DataFrame:
    """mac, cluster of its largest non-NULL weight (ties: smaller cluster), that weight."""
    known = device_mix.where(F.col("weight").isNotNull())
    best = known.groupBy("mac").agg(
        F.max_by(F.struct("cluster", "weight"), F.struct(F.col("weight"), -F.col("cluster"))).alias("_best")
    )
    return best.select("mac", F.col("_best.cluster").alias("cluster"), F.col("_best.weight").alias("weight"))


def cluster_sizes(device_mix: DataFrame) -> DataFrame:
    """Per cluster: expected devices (sum of weights) and devices assigned to it."""
    expected = device_mix.groupBy("cluster").agg(F.coalesce(F.sum("weight"), F.lit(0.0)).alias("expected_devices"))
    assigned = cluster_assignment(device_mix).groupBy("cluster").agg(F.count(F.lit(1)).alias("assigned_devices"))
    out = expected.join(assigned, expected["cluster"].eqNullSafe(assigned["cluster"]), "left")
    return out.select(expected["cluster"], "expected_devices", F.coalesce("assigned_devices", F.lit(0)).alias("assigned_devices"))


def cluster_value_profile(value_mix: DataFrame, top: int = 5) -> DataFrame:
    """Per (cluster, attribute): the ``top`` values by stored weight, with rank."""
    known = value_mix.where(F.col("weight").isNotNull() & F.col("value").isNotNull())
    best = known.groupBy("cluster", "attribute", "value").agg(F.max("weight").alias("weight"))
    w = Window.partitionBy("cluster", "attribute").orderBy(F.desc("weight"), F.asc("value"))
    ranked = best.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select("cluster", "attribute", "rank", "value", "weight")


def weight_drift(q: DataFrame, device_mix: DataFrame, k: int = 4) -> DataFrame:
    """Per device in both tables: sum over clusters 1..k of |Q - stored|, and its stored cluster count."""
    stored = device_mix.groupBy("mac", "cluster").agg(F.sum("weight").alias("_s"))
    per_mac = stored.groupBy("mac").agg(
        F.map_from_entries(F.collect_list(F.struct("cluster", F.coalesce("_s", F.lit(0.0))))).alias("_sm"),
        F.count_distinct("cluster").alias("clusters"),
    )
    fresh = q.where(F.col("cluster").between(1, k)).groupBy("mac").agg(
        F.map_from_entries(F.collect_list(F.struct("cluster", "weight"))).alias("_qm")
    )
    both = fresh.join(per_mac, "mac")
    diffs = F.transform(
        F.sequence(F.lit(1), F.lit(k)),
        lambda c: F.abs(F.coalesce(F.element_at("_qm", c), F.lit(0.0)) - F.coalesce(F.element_at("_sm", c), F.lit(0.0))),
    )
    drift = F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)
    return both.select("mac", drift.alias("drift"), "clusters")
