"""The best values of every device, from blocks of the device-by-value product.

Scores are sums over clusters of device weight times value weight. The value weights are few
and go to every task, which multiplies them with a block of devices at a time and keeps only
the best values of each. No table holds a row for every device and value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxlens.operators.clustering import device_value_scores

#: Values whose weights are sent to all tasks; more are scored by a join.
MOST_VALUES = 2_000_000
#: Device-value scores a task holds at once.
CELLS = 2_000_000


def _by_cluster(weights: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each key with its clusters and their summed weights; clusters without any weight are left out."""
    summed = weights.groupBy(*keys, "cluster").agg(F.sum("weight").alias("weight")).where("weight is not null")
    entries = F.collect_list(F.struct("cluster", "weight"))
    return summed.groupBy(*keys).agg(entries.alias("entries")).select(*keys, "entries.cluster", "entries.weight")


def _matrix(rows: pd.DataFrame, clusters: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Weights by row and cluster, and which of them are known; other clusters are left out."""
    weights, known = np.zeros((len(rows), len(clusters))), np.zeros((len(rows), len(clusters)), bool)
    for at, (names, values) in enumerate(zip(rows["cluster"], rows["weight"])):
        for name, value in zip(names, values):
            if name in clusters:
                weights[at, clusters[name]], known[at, clusters[name]] = value, True
    return weights, known


def best_values(devices: DataFrame, values: DataFrame, top: int, excluded: DataFrame | None = None) -> DataFrame:
    """For every device and attribute its ``top`` values by score: mac, attribute, rank, value, score.

    ``devices`` has mac, cluster and weight; ``values`` has attribute, value, cluster and weight.
    Weights of repeated rows add up and NULL weights count for nothing; a device and a value that
    share no cluster with weights have no score. NULL attributes and values are left out, as
    are the pairs of mac and value in ``excluded``. Ties go to the smaller value.
    """
    named = values.where("attribute is not null and value is not null")
    if named.select("attribute", "value").distinct().count() > MOST_VALUES:
        return _best_by_join(devices, named, top, excluded)
    table = _by_cluster(named, ["attribute", "value"]).toPandas().sort_values(["attribute", "value"], ignore_index=True)
    clusters = {name: at for at, name in enumerate(sorted({name for names in table["cluster"] for name in names}))}
    weights, known = _matrix(table, clusters)
    groups = [(attribute, rows.index[0], rows.index[-1] + 1) for attribute, rows in table.groupby("attribute")]
    held = devices.sparkSession.sparkContext.broadcast((table["value"].to_numpy(object), weights, known, groups))

    rows, none_excluded = _by_cluster(devices, ["mac"]), excluded is None
    if none_excluded:
        rows = rows.withColumn("excluded", F.array().cast("array<string>"))
    else:
        rows = rows.join(excluded.groupBy("mac").agg(F.collect_set("value").alias("excluded")), "mac", "left")

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, value_weights, value_known, attributes = held.value
        place = {name: np.flatnonzero(names == name) for name in set(names)} if not none_excluded else {}
        step = max(1, CELLS // max(1, len(names)))
        for frame in frames:
            for begin in range(0, len(frame), step):
                block = frame.iloc[begin : begin + step]
                own, own_known = _matrix(block, clusters)
                scores, shared = np.zeros((len(block), len(names))), np.zeros((len(block), len(names)), bool)
                for cluster in range(len(clusters)):  # elementwise, so that equal weights give equal scores
                    scores += own[:, cluster, None] * value_weights[:, cluster]
                    shared |= own_known[:, cluster, None] & value_known[:, cluster]
                scores[~shared] = -np.inf
                for at, gone in enumerate(block["excluded"]):
                    for name in gone if gone is not None else ():
                        scores[at, place.get(name, [])] = -np.inf
                yield from _best_of(block["mac"].to_numpy(), names, scores, attributes, top)

    return rows.mapInPandas(score, "mac string, attribute string, rank int, value string, score double")


def _best_of(macs: np.ndarray, names: np.ndarray, scores: np.ndarray, groups: list, top: int) -> Iterator[pd.DataFrame]:
    """The best columns of each row and group; of equal scores the first, as names are sorted."""
    rows = np.arange(len(macs))
    for attribute, first, end in groups:
        for rank in range(1, min(top, end - first) + 1):
            best = first + scores[:, first:end].argmax(axis=1)
            found = scores[rows, best] > -np.inf
            yield pd.DataFrame(
                {
                    "mac": macs[found],
                    "attribute": attribute,
                    "rank": rank,
                    "value": names[best[found]],
                    "score": scores[rows, best][found],
                }
            )
            scores[rows, best] = -np.inf


def _best_by_join(devices: DataFrame, values: DataFrame, top: int, excluded: DataFrame | None) -> DataFrame:
    """The same for more values than tasks can hold: all scores by a join, ranked by device."""
    scores = device_value_scores(devices, values).where("score is not null")
    if excluded is not None:
        scores = scores.join(excluded, ["mac", "value"], "left_anti")
    best = Window.partitionBy("mac", "attribute").orderBy(F.desc("score"), F.asc("value"))
    ranked = scores.withColumn("rank", F.row_number().over(best).cast("int"))
    return ranked.where(F.col("rank") <= top).select("mac", "attribute", "rank", "value", "score")
