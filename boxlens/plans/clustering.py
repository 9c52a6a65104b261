"""Jobs that build, check, read out and fit the soft clustering of devices."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlens import sinks
from boxlens.layout import CLUSTER_ATTRIBUTES
from boxlens.operators import clustering, fitting
from boxlens.operators.soft_clusters import fit_together, predictive_scores
from boxlens.operators.top_values import best_values
from boxlens.plans.common import device_mix, reports, value_mix
from boxlens.session import run_folder

K = 4
SEED = "42"


def attribute_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """N: reports per device, attribute and value over the four clustering attributes."""
    return clustering.attribute_counts(reports(spark, sf_dir), "mac", CLUSTER_ATTRIBUTES)


def _counts_sql(source: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT mac, '{a}' AS attribute, CAST({a} AS VARCHAR) AS value, count(*) AS n FROM {source} GROUP BY mac, {a}"
        for a in CLUSTER_ATTRIBUTES
    )


ATTRIBUTE_COUNTS_SQL = _counts_sql("stb_reports")


def attribute_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct (attribute, value) pairs of N."""
    return clustering.vocabulary(attribute_counts(spark, sf_dir))


ATTRIBUTE_VOCABULARY_SQL = f"SELECT DISTINCT attribute, value FROM ({ATTRIBUTE_COUNTS_SQL})"


def device_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Q: K = 4 reproducible random weights per device (seed 42), summing to one."""
    return clustering.device_weights(reports(spark, sf_dir), K, SEED)


def _escaped(col: str) -> str:
    return rf"replace(replace({col}, '\', '\\'), '|', '\|')"


def _draw(parts: str, i: int) -> str:
    return f"CAST(('0x' || substr(md5(concat_ws('|', {parts}, '{i}')), 1, 13)) AS BIGINT) / 4503599627370496.0"


def _weights_sql(keys_sql: str, key_cols: Sequence[str], tag: str, k: int = K) -> str:
    parts = ", ".join([f"'{SEED}'", f"'{tag}'"] + [rf"coalesce({_escaped(c)}, '\N')" for c in key_cols])
    draws = ", ".join(f"{_draw(parts, i)} AS u{i}" for i in range(1, k + 1))
    selects = []
    for i in range(1, k + 1):
        remaining = "1.0"
        for jx in range(1, i):
            remaining = f"({remaining} * (1.0 - u{jx}))"
        own = f"u{i}" if i < k else "1.0"
        selects.append(f"SELECT {', '.join(key_cols)}, {i} AS cluster, {own} * {remaining} AS weight FROM d")
    return f"WITH keys AS ({keys_sql}), d AS (SELECT *, {draws} FROM keys)\n" + "\nUNION ALL\n".join(selects)


Q_SQL = _weights_sql("SELECT DISTINCT mac FROM stb_reports", ["mac"], "q")
J_SQL = _weights_sql(ATTRIBUTE_VOCABULARY_SQL, ["attribute", "value"], "j")


def joint_weights_sql(source: str) -> str:
    """DuckDB: joint weights of every device and vocabulary pair of telemetry ``source``."""
    q = _weights_sql(f"SELECT DISTINCT mac FROM {source}", ["mac"], "q")
    vocab = f"SELECT DISTINCT attribute, value FROM ({_counts_sql(source)})"
    j = _weights_sql(vocab, ["attribute", "value"], "j")
    return f"""
WITH q AS ({q}), j AS ({j})
SELECT q.mac, CAST(q.cluster AS INTEGER) AS cluster, j.attribute, j.value, q.weight * j.weight AS weight
FROM q JOIN j ON q.cluster = j.cluster
"""

DEVICE_WEIGHTS_SQL = f"SELECT mac, CAST(cluster AS INTEGER) AS cluster, weight AS weight FROM ({Q_SQL})"


def value_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """J: K = 4 reproducible random weights per vocabulary pair, summing to one over clusters."""
    vocab = clustering.vocabulary(clustering.attribute_counts(reports(spark, sf_dir)))
    return clustering.value_weights(vocab, K, SEED)


VALUE_WEIGHTS_SQL = (
    f"SELECT attribute, value, CAST(cluster AS INTEGER) AS cluster, weight AS weight FROM ({J_SQL})"
)


def _q_and_j(spark: SparkSession, sf_dir: str):
    df = reports(spark, sf_dir)
    q = clustering.device_weights(df, K, SEED)
    j = clustering.value_weights(clustering.vocabulary(clustering.attribute_counts(df)), K, SEED)
    return q, j


def joint_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """H: Q weight times J weight for every device, cluster and vocabulary pair."""
    q, j = _q_and_j(spark, sf_dir)
    return clustering.joint_weights(q, j)


JOINT_WEIGHTS_SQL = joint_weights_sql("stb_reports")


def device_value_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score of every device for every vocabulary pair: joint weights summed over clusters."""
    q, j = _q_and_j(spark, sf_dir)
    return clustering.device_value_scores(q, j)


DEVICE_VALUE_SCORES_SQL = f"""
WITH q AS ({Q_SQL}), j AS ({J_SQL})
SELECT q.mac, j.attribute, j.value, sum(q.weight * j.weight) AS score
FROM q JOIN j ON q.cluster = j.cluster GROUP BY 1, 2, 3
"""


def device_mix_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Devices whose stored weights are missing, contain NULL or do not sum to one."""
    keys = reports(spark, sf_dir).select("mac")
    return clustering.weight_violations(keys, device_mix(spark, sf_dir), ["mac"])


DEVICE_MIX_VIOLATIONS_SQL = f"""
WITH keys AS (SELECT mac FROM stb_reports UNION SELECT mac FROM device_mix),
t AS (SELECT mac, count(*) AS n_rows, sum(weight) AS total, count(*) FILTER (WHERE weight IS NULL) AS nulls
      FROM device_mix GROUP BY mac)
SELECT k.mac, coalesce(t.n_rows, 0) AS n_rows, t.total AS total
FROM keys k LEFT JOIN t ON k.mac = t.mac
WHERE t.n_rows IS NULL OR t.nulls > 0 OR t.total IS NULL OR abs(t.total - 1.0) > 1e-9
"""


def value_mix_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vocabulary pairs whose stored weights are missing, contain NULL or do not sum to one."""
    vocab = clustering.vocabulary(clustering.attribute_counts(reports(spark, sf_dir)))
    return clustering.weight_violations(vocab, value_mix(spark, sf_dir), ["attribute", "value"])


VALUE_MIX_VIOLATIONS_SQL = f"""
WITH keys AS (SELECT attribute, value FROM ({ATTRIBUTE_VOCABULARY_SQL}) UNION SELECT attribute, value FROM value_mix),
t AS (SELECT attribute, value, count(*) AS n_rows, sum(weight) AS total, count(*) FILTER (WHERE weight IS NULL) AS nulls
      FROM value_mix GROUP BY attribute, value)
SELECT k.attribute, k.value, coalesce(t.n_rows, 0) AS n_rows, t.total AS total
FROM keys k LEFT JOIN t ON k.attribute IS NOT DISTINCT FROM t.attribute AND k.value IS NOT DISTINCT FROM t.value
WHERE t.n_rows IS NULL OR t.nulls > 0 OR t.total IS NULL OR abs(t.total - 1.0) > 1e-9
"""


def stored_joint_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored device weights times stored value weights per cluster, unmatched device rows kept."""
    return clustering.stored_joint_weights(device_mix(spark, sf_dir), value_mix(spark, sf_dir))


STORED_JOINT_WEIGHTS_SQL = f"""
SELECT d.mac, d.cluster, v.attribute, v.value, d.weight * v.weight AS weight
FROM device_mix d LEFT JOIN value_mix v ON d.cluster = v.cluster
"""


def stored_device_value_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored device weights times stored value weights, summed over clusters per (device, value)."""
    return clustering.stored_device_value_scores(device_mix(spark, sf_dir), value_mix(spark, sf_dir))


STORED_DEVICE_VALUE_SCORES_SQL = f"""
SELECT d.mac, v.attribute, v.value, sum(d.weight * v.weight) AS score
FROM device_mix d JOIN value_mix v ON d.cluster = v.cluster
WHERE v.attribute IS NOT NULL GROUP BY 1, 2, 3
"""


def cluster_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each device's most likely stored cluster."""
    return clustering.cluster_assignment(device_mix(spark, sf_dir))


CLUSTER_ASSIGNMENT_SQL = """
SELECT mac, cluster, weight FROM (
  SELECT mac, cluster, weight, row_number() OVER (PARTITION BY mac ORDER BY weight DESC, cluster ASC) AS rn
  FROM device_mix WHERE weight IS NOT NULL)
WHERE rn = 1
"""


def cluster_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per stored cluster: expected devices (sum of weights) and devices assigned to it."""
    return clustering.cluster_sizes(device_mix(spark, sf_dir))


CLUSTER_SIZES_SQL = f"""
WITH a AS ({CLUSTER_ASSIGNMENT_SQL})
SELECT c.cluster, c.expected AS expected_devices, coalesce(n.assigned, 0) AS assigned_devices
FROM (SELECT cluster, coalesce(sum(weight), 0.0) AS expected FROM device_mix GROUP BY cluster) c
LEFT JOIN (SELECT cluster, count(*) AS assigned FROM a GROUP BY cluster) n ON c.cluster = n.cluster
"""


def cluster_value_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per cluster and attribute, the five values with the largest stored weight."""
    return clustering.cluster_value_profile(value_mix(spark, sf_dir), 5)


CLUSTER_VALUE_PROFILE_SQL = """
SELECT cluster, attribute, CAST(rank AS INTEGER) AS rank, value, weight FROM (
  SELECT cluster, attribute, value, weight,
         row_number() OVER (PARTITION BY cluster, attribute ORDER BY weight DESC, value ASC) AS rank
  FROM (SELECT cluster, attribute, value, max(weight) AS weight FROM value_mix
        WHERE weight IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2, 3))
WHERE rank <= 5
"""


def device_top_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per device and attribute, the value it scores highest from the stored weights."""
    best = best_values(device_mix(spark, sf_dir), value_mix(spark, sf_dir), top=1)
    return best.select("mac", "attribute", "value", "score")


DEVICE_TOP_VALUES_SQL = f"""
WITH s AS (
  SELECT d.mac, v.attribute, v.value, sum(d.weight * v.weight) AS score
  FROM device_mix d JOIN value_mix v ON d.cluster = v.cluster
  WHERE v.attribute IS NOT NULL GROUP BY 1, 2, 3)
SELECT mac, attribute, value, score AS score FROM (
  SELECT *, row_number() OVER (PARTITION BY mac, attribute ORDER BY score DESC, value ASC) AS rn
  FROM s WHERE score IS NOT NULL AND value IS NOT NULL)
WHERE rn = 1
"""


def weight_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far stored device weights moved from the freshly drawn starting weights."""
    q = clustering.device_weights(reports(spark, sf_dir), K, SEED)
    return clustering.weight_drift(q, device_mix(spark, sf_dir), K)


WEIGHT_DRIFT_SQL = f"""
WITH q AS ({Q_SQL}),
s AS (SELECT mac, cluster, coalesce(sum(weight), 0.0) AS w FROM device_mix GROUP BY mac, cluster),
both_macs AS (SELECT DISTINCT q.mac FROM q JOIN s ON q.mac = s.mac),
grid AS (SELECT b.mac, c.cluster FROM both_macs b, (SELECT unnest(range(1, {K + 1})) AS cluster) c)
SELECT g.mac, sum(abs(coalesce(q.weight, 0.0) - coalesce(s.w, 0.0))) AS drift,
       (SELECT count(DISTINCT cluster) FROM device_mix m WHERE m.mac = g.mac) AS clusters
FROM grid g LEFT JOIN q ON q.mac = g.mac AND q.cluster = g.cluster
LEFT JOIN s ON s.mac = g.mac AND s.cluster = g.cluster
GROUP BY g.mac
"""


class ClusteringTables(NamedTuple):
    counts: DataFrame
    device_weights: DataFrame
    value_weights: DataFrame
    joint_weights: DataFrame


def build_clustering_tables(
    telemetry: DataFrame,
    output: str,
    attributes: Sequence[str] = CLUSTER_ATTRIBUTES,
    k: int = K,
    seed: str = SEED,
) -> ClusteringTables:
    """Build and store the counts and start weights of typed telemetry; join the weights (lazy).

    Writes new snapshots of ``<output>/counts``, ``/device_weights`` and
    ``/value_weights``. Raises ``ValueError`` if any device's or value's
    weights differ from one by more than 1e-9.
    """
    spark = telemetry.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(sinks.write_snapshot(df, f"{output}/{name}"))

    n = stored(clustering.attribute_counts(telemetry, "mac", attributes), "counts")
    vocab = clustering.vocabulary(n)
    q = stored(clustering.device_weights(n, k, seed), "device_weights")
    j = stored(clustering.value_weights(vocab, k, seed), "value_weights")
    clustering.assert_weights_sum_to_one(
        [("device", n.select("mac").distinct(), q, ["mac"]), ("value", vocab, j, ["attribute", "value"])]
    )
    return ClusteringTables(n, q, j, clustering.joint_weights(q, j))


# ---- fitting ---------------------------------------------------------------


def _fit_output(result: fitting.FitResult) -> DataFrame:
    return fitting.unpack(result.q, ["mac"], "qa").withColumns(
        {"iterations": F.lit(result.iterations), "converged": F.lit(result.converged)}
    )


def _drawn_weights(counts: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Packed random starting weights of the devices and values in ``counts``."""
    q = fitting.pack(clustering.device_weights(counts, k, SEED), ["mac"], k, "qa")
    return q, fitting.pack(clustering.value_weights(clustering.vocabulary(counts), k, SEED), ["attribute", "value"], k, "ja")


def fit_soft_clusters(spark: SparkSession, sf_dir: str, max_iterations: int = 500, tolerance: float = 1e-4) -> DataFrame:
    """Fit device and value weights from the drawn start; returns device weights.

    Stops when an update moves no weight by more than ``tolerance``; ``converged`` is false if
    ``max_iterations`` came first.
    """
    counts = fitting.prepare_counts(clustering.attribute_counts(reports(spark, sf_dir), "mac", CLUSTER_ATTRIBUTES))
    q0, j0 = _drawn_weights(counts, K)
    return _fit_output(fit_together(counts, [q0], [j0], [K], max_iterations=max_iterations, tolerance=tolerance)[0])


def choose_cluster_count(
    spark: SparkSession, sf_dir: str, ks: Sequence[int] = (2, 3, 4, 5, 6), cut: str = "2026-03-08 00:00:00"
) -> DataFrame:
    """Compare numbers of clusters by how well fits of earlier reports predict later ones.

    All fits run over the reports landed before ``cut`` and share their passes. The score of a
    number of clusters is the mean log-likelihood of the attribute values that known devices
    reported later. Returns clusters, tested (values), score and best.
    """
    df, before = reports(spark, sf_dir), F.col("landed_at") < F.lit(cut).cast("timestamp")
    earlier = df.where(before)
    counts = fitting.prepare_counts(clustering.attribute_counts(earlier, "mac", CLUSTER_ATTRIBUTES))
    starts = [_drawn_weights(counts, k) for k in ks]
    fits = fit_together(counts, [q for q, _ in starts], [j for _, j in starts], ks)
    later = clustering.attribute_counts(df.where(~before), "mac", CLUSTER_ATTRIBUTES)
    return predictive_scores(dict(zip(ks, fits)), counts, earlier.count(), later)


def _same_value(a: DataFrame, b: DataFrame):
    """NULL is a value of its own."""
    return (a["attribute"] == b["attribute"]) & a["value"].eqNullSafe(b["value"])


def start_weights(counts: DataFrame, stored_q: DataFrame, stored_j: DataFrame):
    """Packed start weights: cleaned stored rows, drawn weights for keys the store lacks."""
    devices = counts.select("mac").distinct()
    vocab = clustering.vocabulary(counts)
    clean_q = fitting.clean_stored_weights(stored_q, ["mac"], K, "qa").join(devices, "mac", "left_semi")
    clean_j = fitting.clean_stored_weights(stored_j, ["attribute", "value"], K, "ja")
    clean_j = clean_j.join(vocab, _same_value(clean_j, vocab), "left_semi")
    drawn_q = fitting.pack(clustering.device_weights(devices.join(clean_q, "mac", "left_anti"), K, SEED), ["mac"], K, "qa")
    missing_vocab = vocab.join(clean_j, _same_value(vocab, clean_j), "left_anti")
    drawn_j = fitting.pack(clustering.value_weights(missing_vocab, K, SEED), ["attribute", "value"], K, "ja")
    return clean_q.unionByName(drawn_q), clean_j.unionByName(drawn_j)


def resume_fit(
    spark: SparkSession,
    telemetry: DataFrame,
    stored_q: DataFrame,
    stored_j: DataFrame,
    output: str,
    max_iterations: int = 500,
    tolerance: float = 1e-4,
) -> fitting.FitResult:
    """Continue fitting from stored weights, writing ``<output>/round=<i>`` after every round.

    Stored weights are cleaned first (repeats averaged, missing clusters and
    NULL weights as 0, rescaled to sum to one); devices and values the store
    lacks get freshly drawn weights. If ``output`` already holds completed
    rounds (an earlier run stopped), fitting resumes from the newest one.
    """
    counts = fitting.prepare_counts(clustering.attribute_counts(telemetry, "mac", CLUSTER_ATTRIBUTES))
    q0, j0 = start_weights(counts, stored_q, stored_j)
    return fit_together(counts, [q0], [j0], [K], max_iterations=max_iterations, tolerance=tolerance, rounds_dir=output)[0]


def resume_soft_cluster_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Continue the fit from the stored device and value weights; returns the final device weights."""
    output = run_folder(spark, "resume_soft_cluster_fit")
    result = resume_fit(spark, reports(spark, sf_dir), device_mix(spark, sf_dir), value_mix(spark, sf_dir), output)
    return _fit_output(result)


def score_new_devices(spark: SparkSession, sf_dir: str, iterations: int = 300) -> DataFrame:
    """Cluster weights for devices the stored weights lack, with the stored value weights held fixed.

    Values the store lacks are left out, and a device with no other values gets equal
    weights. Returns mac, cluster, weight.
    """
    counts = fitting.prepare_counts(clustering.attribute_counts(reports(spark, sf_dir), "mac", CLUSTER_ATTRIBUTES))
    new_counts = counts.join(device_mix(spark, sf_dir).select("mac").distinct(), "mac", "left_anti")
    j = fitting.clean_stored_weights(value_mix(spark, sf_dir), ["attribute", "value"], K, "ja")
    likelihoods = fitting.value_likelihoods(j, fitting.value_totals(counts), K)
    return fitting.unpack(fitting.fold_in(new_counts, likelihoods, K, iterations=iterations), ["mac"], "qa")


def channel_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each device, the five channels it has not played that its stored weights make most likely.

    A channel's share of a cluster is its count, weighted by its stored weight there,
    over that of all channels. Devices and channels without a positive stored weight
    are left out.
    """
    df = reports(spark, sf_dir)
    counts = clustering.attribute_counts(df, "mac", ["player_url"]).where(F.col("value") != "X")
    totals = fitting.value_totals(counts)
    stored_j = value_mix(spark, sf_dir).where(F.col("attribute") == "player_url")
    j = fitting.clean_stored_weights(stored_j, ["attribute", "value"], K, "ja")
    likelihoods = fitting.value_likelihoods(j, totals, K).join(totals, ["attribute", "value"])
    shares = likelihoods.select("attribute", "value", F.transform("la", lambda x: x * F.col("n")).alias("sa"))
    q = fitting.clean_stored_weights(device_mix(spark, sf_dir), ["mac"], K, "qa")
    q = q.join(df.select("mac").distinct(), "mac", "left_semi")
    best = best_values(
        fitting.unpack(q, ["mac"], "qa"), fitting.unpack(shares, ["attribute", "value"], "sa"), 5, counts.select("mac", "value")
    )
    return best.select("mac", "rank", F.col("value").alias("player_url"), F.col("score").alias("share"))


def _clean_weights_sql(key: str, table: str) -> str:
    return f"""(
  SELECT {key}, cluster, w / sum(w) OVER (PARTITION BY {key}) AS w
  FROM (SELECT {key}, cluster, greatest(coalesce(avg(weight), 0), 0) AS w FROM {table} GROUP BY 1, 2)
  QUALIFY sum(w) OVER (PARTITION BY {key}) > 0)"""


CHANNEL_RECOMMENDATIONS_SQL = f"""
WITH q AS {_clean_weights_sql("mac", f"(SELECT * FROM device_mix WHERE cluster BETWEEN 1 AND {K})")},
j AS {_clean_weights_sql("value", f"(SELECT * FROM value_mix WHERE attribute = 'player_url' AND cluster BETWEEN 1 AND {K})")},
n AS (SELECT player_url AS value, count(*) AS n FROM stb_reports WHERE player_url <> 'X' GROUP BY 1),
c AS (SELECT value, cluster, n * w AS nw, sum(n * w) OVER (PARTITION BY cluster) AS m FROM j JOIN n USING (value)),
s AS (SELECT q.mac, c.value, sum(q.w * c.nw / c.m) AS share FROM q JOIN c USING (cluster)
      WHERE q.mac IN (SELECT mac FROM stb_reports) GROUP BY 1, 2)
SELECT mac, CAST(row_number() OVER (PARTITION BY mac ORDER BY share DESC, value) AS INTEGER) AS rank, value AS player_url, share
FROM s ANTI JOIN (SELECT DISTINCT mac, player_url AS value FROM stb_reports) p USING (mac, value)
QUALIFY rank <= 5
"""
