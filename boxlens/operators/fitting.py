"""Fitting the soft clustering of devices by their attribute counts.

Model: a device d has cluster weights Q[d, c] (summing to one over c) and an
attribute value v has cluster weights J[v, c] (also summing to one over c).
J says how a value's reports divide over clusters, not how likely the value is
within one; that is J[v, c] * n[v] / M[a, c], where n[v] is the value's total count
and M[a, c] the sum of J * n over the values of its attribute. For each observed
count n[d, v] the responsibility of cluster c is therefore proportional to
Q[d, c] * J[v, c] / M[a, c]; without M, one cluster holding everything would fit best. One step spreads every count over the
clusters by these responsibilities and sets

    Q[d, c] = sum_v n[d, v] r[d, v, c] / sum_v n[d, v]
    J[v, c] = sum_d n[d, v] r[d, v, c] / sum_d n[d, v]

which keeps both sum-to-one constraints. Steps repeat until no weight moves
by more than a tolerance.

Weights are held as arrays of K doubles per key. The count table is
hash-partitioned by device once and checkpointed; each step reads it once,
joins the device weights (one row per device) and the value
weights (one row per vocabulary value), and sums the
spread counts per device and per value in one aggregation that combines
partially on each task, so only per-key partial sums are shuffled, never
the counts. Each step's new Q and J, with how far each key moved, are
written as one table in the shared work folder and read back: one job per
step, a lineage that never grows, a lost executor costs at most the current
step, and a stopped fit resumes from its newest round.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from boxlens.session import work_dir

VALUE_KEYS = ("attribute", "value")


def pack(weights: DataFrame, key_cols, k: int, name: str) -> DataFrame:
    """Long (key, cluster, weight) rows to one row per key with an array of K weights."""
    as_map = weights.groupBy(*key_cols).agg(F.map_from_entries(F.collect_list(F.struct("cluster", "weight"))).alias("_m"))
    arr = F.transform(F.sequence(F.lit(1), F.lit(k)), lambda c: F.coalesce(F.element_at("_m", c), F.lit(0.0)))
    return as_map.select(*key_cols, arr.alias(name))


def unpack(packed: DataFrame, key_cols, name: str) -> DataFrame:
    """One row per key and cluster (1-based) from an array of weights."""
    return packed.select(*key_cols, F.posexplode(name).alias("_pos", "weight")).select(
        *key_cols, (F.col("_pos") + 1).cast("int").alias("cluster"), "weight"
    )


def _normalised(sums: list[Column]) -> Column:
    arr = F.array(*sums)
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(total > 0, F.transform(arr, lambda x: x / total))


def _responsibilities(counts: DataFrame, q: DataFrame, j: DataFrame, entity: str) -> DataFrame:
    """Per observed (entity, value): the count spread over clusters, as array ``r``.

    Values join NULL-safely: a NULL attribute value is a value of its own.
    """
    jv = j.select(F.col("attribute").alias("_j_attribute"), F.col("value").alias("_j_value"), "ja", "la")
    with_q = counts.join(q, entity)
    cond = (with_q["attribute"] == jv["_j_attribute"]) & with_q["value"].eqNullSafe(jv["_j_value"])
    joined = with_q.join(jv, cond)
    p = F.zip_with("qa", "la", lambda x, y: x * y)
    total = F.aggregate(p, F.lit(0.0), lambda acc, x: acc + x)
    n = F.col("n").cast("double")
    spread = F.when(total > 0, F.transform(p, lambda x: n * x / total)).otherwise(F.transform("qa", lambda x: n * x))
    return joined.select(entity, *VALUE_KEYS, "qa", "ja", spread.alias("r"))


def value_likelihoods(j: DataFrame, totals: DataFrame, k: int) -> DataFrame:
    """Add ``la``: the value weights divided by their cluster's total for the attribute.

    ``totals`` has the count ``n`` of each value; values without one are left out. Only
    the ratios of a value's entries matter, so the value's own count is not multiplied in.
    """
    known = totals.select(F.col("attribute").alias("_a"), F.col("value").alias("_v"), "n")
    counted = j.join(known, (F.col("attribute") == F.col("_a")) & F.col("value").eqNullSafe(F.col("_v")))
    sums = [F.sum(F.col("ja")[c] * F.col("n")) for c in range(k)]
    masses = counted.groupBy(F.col("attribute").alias("_m")).agg(F.array(*sums).alias("mass"))
    scaled = F.zip_with("ja", "mass", lambda x, m: F.when(m > 0, x / m).otherwise(0.0))
    rows = counted.join(masses, F.col("attribute") == F.col("_m"))
    return rows.select("attribute", "value", "ja", scaled.alias("la"))


def value_totals(counts: DataFrame) -> DataFrame:
    """How often each attribute value was counted, over all entities."""
    return counts.groupBy(*VALUE_KEYS).agg(F.sum("n").alias("n"))


def _array_sums(k: int) -> Column:
    return _normalised([F.sum(F.col("r")[i]) for i in range(k)])


def _first_array(name: str, k: int) -> Column:
    """The (per-key constant) previous weights, aggregated element-wise so hash aggregation applies."""
    return F.array(*[F.first(F.col(name)[i]) for i in range(k)])


def _moved(new: Column, old: Column) -> Column:
    """Largest absolute difference between two weight arrays."""
    return F.array_max(F.zip_with(new, old, lambda a, b: F.abs(a - b)))


def _round_rows(counts: DataFrame, q: DataFrame, j: DataFrame, k: int, entity: str, update_j: bool) -> DataFrame:
    """One round as one table: new Q rows and new J rows, each with how far it moved.

    The responsibilities are computed once: every joined count is stacked
    into a device entry and a value entry, and a single aggregation (combined
    partially on each task) sums both, so each round reads the count table
    once. The previous weights travel with the joined rows, so the change is
    computed in the same aggregation, without joining old and new weights.
    """
    r = _responsibilities(counts, q, j, entity)
    no_key = F.lit(None).cast("string")
    entries = [
        F.struct(
            F.lit("q").alias("_table"),
            F.col(entity).cast("string").alias("_k1"),
            no_key.alias("_k2"),
            F.col("r").alias("r"),
            F.col("qa").alias("_prev"),
        )
    ]
    if update_j:
        entries.append(
            F.struct(
                F.lit("j").alias("_table"),
                F.col("attribute").alias("_k1"),
                F.col("value").alias("_k2"),
                F.col("r").alias("r"),
                F.col("ja").alias("_prev"),
            )
        )
    stacked = r.select(F.inline(F.array(*entries)))
    grouped = stacked.groupBy("_table", "_k1", "_k2").agg(_array_sums(k).alias("_w"), _first_array("_prev", k).alias("_old"))
    rows = grouped.select(
        "_table", "_k1", "_k2", "_w", F.coalesce(_moved(F.col("_w"), F.col("_old")), F.lit(float("inf"))).alias("_change")
    )
    if not update_j:
        kept = j.select(
            F.lit("j").alias("_table"),
            F.col("attribute").alias("_k1"),
            F.col("value").alias("_k2"),
            F.col("ja").alias("_w"),
            F.lit(0.0).alias("_change"),
        )
        rows = rows.unionByName(kept)
    return rows


def read_round(spark, folder: str, entity: str = "mac"):
    """Packed Q and J, and the largest change, of a round written by :func:`fit`."""
    saved = spark.read.parquet(folder)
    q = saved.where(F.col("_table") == "q").select(F.col("_k1").alias(entity), F.col("_w").alias("qa"))
    j = saved.where(F.col("_table") == "j").select(
        F.col("_k1").alias("attribute"), F.col("_k2").alias("value"), F.col("_w").alias("ja")
    )
    return q, j, saved


def latest_round(spark, rounds_dir: str) -> tuple[int, str | None]:
    """Number and folder of the newest complete round under ``rounds_dir``, or 0 and None."""
    from boxlens import sinks

    if not sinks.path_exists(spark, rounds_dir):
        return 0, None
    fs, root = sinks._fs(spark, rounds_dir)
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("round=") and sinks.path_exists(spark, f"{rounds_dir}/{name}/_SUCCESS"):
            done.append((int(name.split("=", 1)[1].split("-")[0]), f"{rounds_dir}/{name}"))
    return max(done, default=(0, None))


def round_folder(rounds_dir: str, i: int) -> str:
    """A new folder for an attempt at round ``i``; one left unfinished is never in the way."""
    return f"{rounds_dir.rstrip('/')}/round={i:05d}-{uuid.uuid4().hex[:8]}"


@dataclass
class FitResult:
    q: DataFrame  # entity, qa (array of K weights)
    j: DataFrame  # attribute, value, ja
    iterations: int
    converged: bool
    last_change: float


def prepare_counts(counts: DataFrame, entity: str = "mac") -> DataFrame:
    """Hash-partition the count table by entity once and checkpoint it for the iterations."""
    work_dir(counts.sparkSession)
    return counts.repartition(entity).checkpoint(eager=True)


def fit(
    counts: DataFrame,
    q: DataFrame,
    j: DataFrame,
    k: int,
    entity: str = "mac",
    max_iterations: int = 50,
    tolerance: float = 1e-6,
    update_j: bool = True,
    rounds_dir: str | None = None,
) -> FitResult:
    """Alternate device and value updates until no weight changes by more than ``tolerance``.

    ``counts`` should come from :func:`prepare_counts`; ``q`` and ``j`` are
    packed tables. With ``update_j=False`` the value weights stay fixed (used
    to place new devices against stored value weights). Every round is
    written to ``rounds_dir/round=<i>`` (a fresh work folder by default) and
    the next round reads it back, so the lineage never grows. If
    ``rounds_dir`` already holds rounds from a stopped run, fitting resumes
    from the newest complete one and ``q`` and ``j`` are not used.
    """
    spark = counts.sparkSession
    if rounds_dir is None:
        from boxlens.session import run_folder

        rounds_dir = run_folder(spark, "fit")
    totals = value_totals(counts).checkpoint(eager=True)
    i, newest = latest_round(spark, rounds_dir)
    change = float("inf")
    if newest:
        q, j, saved = read_round(spark, newest, entity)
        change = float(saved.agg(F.max("_change")).first()[0] or 0.0)
    converged = change <= tolerance
    while not converged and i < max_iterations:
        i += 1
        folder = round_folder(rounds_dir, i)
        # The largest change is observed while the round is written: no extra job.
        moved = Observation(f"round_{i}")
        rows = _round_rows(counts, q, value_likelihoods(j, totals, k), k, entity, update_j).observe(moved, F.max("_change").alias("change"))
        rows.write.mode("errorifexists").parquet(folder)
        q, j, _ = read_round(spark, folder, entity)
        change = float(moved.get["change"] or 0.0)
        converged = change <= tolerance
    return FitResult(q=q, j=j, iterations=i, converged=converged, last_change=change)


def clean_stored_weights(stored: DataFrame, key_cols, k: int, name: str) -> DataFrame:
    """Stored long weights to packed, usable start weights.

    Repeated rows collapse to their mean, NULL weights and missing clusters
    count as 0, and each key is rescaled to sum to one; keys with no positive
    weight are dropped (callers draw fresh weights for them).
    """
    per_cluster = stored.where(F.col("cluster").between(1, k)).groupBy(*key_cols, "cluster").agg(
        F.coalesce(F.avg("weight"), F.lit(0.0)).alias("weight")
    )
    packed = pack(per_cluster, key_cols, k, "_raw")
    total = F.aggregate("_raw", F.lit(0.0), lambda acc, x: acc + F.greatest(x, F.lit(0.0)))
    scaled = F.transform("_raw", lambda x: F.greatest(x, F.lit(0.0)) / total)
    return packed.where(total > 0).select(*key_cols, scaled.alias(name))


def fold_in(
    counts: DataFrame, likelihoods: DataFrame, k: int, entity: str = "mac", iterations: int = 300, tolerance: float = 1e-9
) -> DataFrame:
    """Device weights for new devices against fixed value weights, all rounds in one pass.

    With J fixed, each device's update depends only on its own counts, so a
    device's observations (at most one per vocabulary value, however many
    reports it sent) are gathered into one row next to the J rows,
    and the update rounds run inside one task per partition of devices, as
    array arithmetic over a block of devices at a time. Starting from equal
    weights, the rounds climb each device's likelihood, which is concave in
    its weights, towards the single optimum; a device stops once no weight
    moves by more than ``tolerance``. ``likelihoods`` comes from
    :func:`value_likelihoods`; values it lacks are left out, and a device with
    none of its values keeps equal weights. Returns entity, qa.
    """
    jv = likelihoods.select(
        F.col("attribute").alias("_j_attribute"), F.col("value").alias("_j_value"), F.col("la").alias("ja")
    )
    cond = (counts["attribute"] == jv["_j_attribute"]) & counts["value"].eqNullSafe(jv["_j_value"])
    observed = counts.join(jv, cond, "left").select(entity, F.col("n").cast("double").alias("n"), "ja")
    known = F.when(F.col("ja").isNotNull(), F.struct("n", "ja"))
    per_device = observed.groupBy(entity).agg(F.collect_list(known).alias("obs"))
    schema = f"{entity} string, qa array<double>"

    def fit_block(batches):
        import numpy as np
        import pandas as pd

        for pdf in batches:
            pdf = pdf.iloc[pdf["obs"].map(len).argsort()]  # devices of like size share a block
            start = 0
            while start < len(pdf):
                size = FOLD_BLOCK
                while size > 1 and size * len(pdf["obs"].iloc[min(start + size, len(pdf)) - 1]) > FOLD_CELLS:
                    size //= 2
                block = pdf.iloc[start : start + size]
                start += size
                ns = [[o["n"] for o in obs] for obs in block["obs"]]
                jas = [[o["ja"] for o in obs] for obs in block["obs"]]
                weights = _fold_block(np, ns, jas, k, iterations, tolerance)
                yield pd.DataFrame({entity: block[entity].to_numpy(), "qa": weights})

    return per_device.mapInPandas(fit_block, schema)


# Devices folded in together as one block of array arithmetic, and the values they may hold.
FOLD_BLOCK, FOLD_CELLS = 512, 200_000


def _fold_block(np, ns, jas, k: int, iterations: int, tolerance: float):
    """Mixture weights per device of a block, by multiplicative updates (see :func:`fold_in`)."""
    sizes = [len(x) for x in ns]
    width = max(sizes) if sizes else 0
    b = len(sizes)
    n = np.zeros((b, width))
    jw = np.ones((b, width, k))
    for i, (counts, weights) in enumerate(zip(ns, jas)):
        if sizes[i]:
            n[i, : sizes[i]] = np.asarray(counts, dtype=float)
            jw[i, : sizes[i], :] = np.stack([np.asarray(w, dtype=float) for w in weights])
    q = np.full((b, k), 1.0 / k)
    active = np.ones(b, dtype=bool)
    for _ in range(iterations):
        if not active.any():
            break
        p = jw * q[:, None, :]
        total = p.sum(axis=2, keepdims=True)
        share = np.where(total > 0, n[..., None] * p / np.where(total > 0, total, 1.0), n[..., None] * q[:, None, :])
        raw = share.sum(axis=1)
        norm = raw.sum(axis=1, keepdims=True)
        moved = np.where(norm > 0, raw / np.where(norm > 0, norm, 1.0), q)
        settled = np.abs(moved - q).max(axis=1) <= tolerance
        q = np.where(active[:, None], moved, q)
        active &= ~settled
    return [row.tolist() for row in q]
