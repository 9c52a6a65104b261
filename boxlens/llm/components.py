"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxlens.llm.tables import stored


def _lowest(edges: DataFrame, target) -> DataFrame:
    return stored(edges.groupBy("a").agg(F.min(target).alias("low")), "components-low")


def _large_star(edges: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at the smallest node around it."""
    both = edges.union(edges.select("b", "a"))
    low = _lowest(both, F.least("a", "b"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    low = _lowest(edges, F.col("b"))
    moved = edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.where("a > b").union(low.select("a", F.col("low").alias("b")))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """For every node of the links ``(a, b)``, the smallest node it can reach.

    Returns ``node`` and ``component`` for nodes with at least one link to
    another node; links with a null end and links from a node to itself count
    for nothing. Large-star and small-star steps alternate until the links no
    longer change, which takes about log(n) rounds; each round is a stored table.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "components-links",
    )
    before = _state(edges)
    while before[0]:
        starred = stored(_large_star(edges).distinct(), "components-large")
        edges = stored(_small_star(starred).distinct(), "components-small")
        now = _state(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
