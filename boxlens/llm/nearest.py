"""Exact nearest neighbours by inner product, as a block matrix join.

Queries are dealt into large blocks and candidates into stripes; each pair of them is one
task, which holds the queries and reads the candidates once, batch by batch. Vectors
rounded to 8-bit integers are multiplied first, tile by tile. The rounding errors bound how
far each product can be from the true one, so only pairs that may still enter a query's
best ``k`` are computed again from the original vectors.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxlens.llm.embeddings import matrix, usable_vectors
from boxlens.llm.tables import groups, stored

NEIGHBOURS = 20
#: Components that a block of queries holds: 65,536 queries of 64 components.
QUERY_COMPONENTS = 2**22
#: Stripes of candidates grow with the root of their number, as do the rows in each: every
#: stripe costs a copy of the queries and ``k`` results for each of them.
STRIPE_ROOT = 1000
#: Queries and candidates of one tile, and the pairs computed again at a time.
TILE, PAIRS = (1024, 2048), 2**16


class Rounded:
    """Vectors as 8-bit integers times a scale, with the length of what rounding lost."""

    def __init__(self, vectors: np.ndarray):
        self.scale = np.abs(vectors).max(axis=1) / 127
        self.scale[self.scale == 0] = 1
        whole = np.rint(vectors / self.scale[:, None])
        self.codes = whole.astype(np.int8)
        self.lost = np.linalg.norm(vectors - whole * self.scale[:, None], axis=1)
        self.length = np.linalg.norm(vectors, axis=1)

    def part(self, rows: slice) -> Rounded:
        part = object.__new__(Rounded)
        part.scale, part.codes, part.lost, part.length = (x[rows] for x in (self.scale, self.codes, self.lost, self.length))
        return part

    def products(self, other: Rounded) -> tuple[np.ndarray, np.ndarray]:
        """Approximate inner products with ``other`` and a bound on each one's error.

        Single precision holds the integer sums exactly for up to 1,000 components; the
        last term of the bound covers the rounding of longer sums and of the scaling.
        """
        near = self.codes.astype(np.float32) @ other.codes.astype(np.float32).T
        near = near * self.scale[:, None] * other.scale
        error = self.length[:, None] * other.lost + self.lost[:, None] * (other.length + other.lost)
        return near, error + 1e-5 * self.length[:, None] * other.length


class Best:
    """The best ``k`` candidates so far for each query of a block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.queries, self.vectors, self.rounded = ids, vectors, Rounded(vectors)
        self.scores = np.full((len(ids), k), -np.inf)
        self.ids = np.full((len(ids), k), np.iinfo(np.int64).max)

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        rounded = Rounded(vectors)
        for c in range(0, len(ids), TILE[1]):
            held = slice(c, c + TILE[1])
            for q in range(0, len(self.queries), TILE[0]):
                self._tile(slice(q, q + TILE[0]), ids[held], vectors[held], rounded.part(held))

    def _tile(self, block: slice, ids: np.ndarray, vectors: np.ndarray, rounded: Rounded) -> None:
        k = self.scores.shape[1]
        near, error = self.rounded.part(block).products(rounded)
        own = self.queries[block, None] == ids
        reached = self.scores[block, -1]
        if len(ids) > k and np.isneginf(reached).any():
            least = np.where(own, -np.inf, near - error)
            reached = np.maximum(reached, np.partition(least, len(ids) - k, axis=1)[:, len(ids) - k])
        q, c = np.nonzero((near + error >= reached[:, None]) & ~own)
        for at in range(0, len(q), PAIRS):
            self._merge(q[at : at + PAIRS] + block.start, c[at : at + PAIRS], ids, vectors)

    def _merge(self, q: np.ndarray, c: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        k, hit = self.scores.shape[1], np.unique(q)
        scores = np.concatenate([self.scores[hit].ravel(), np.einsum("ij,ij->i", self.vectors[q], vectors[c])])
        found, q = np.concatenate([self.ids[hit].ravel(), ids[c]]), np.concatenate([np.repeat(hit, k), q])
        order = np.lexsort((found, -scores, q))
        q = q[order]
        order = order[np.arange(len(q)) - np.searchsorted(q, q) < k]
        self.scores[hit], self.ids[hit] = scores[order].reshape(-1, k), found[order].reshape(-1, k)

    def rows(self) -> pd.DataFrame:
        q, rank = np.nonzero(~np.isneginf(self.scores))
        return pd.DataFrame({"query_id": self.queries[q], "vec_id": self.ids[q, rank], "score": self.scores[q, rank]})


def nearest_neighbours(embeddings: DataFrame, every: int = 20, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` other vectors with the largest inner product for each query vector.

    Takes ``vec_id`` and ``embedding``; other columns are ignored. Queries are the rows
    whose vec_id is divisible by ``every``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score`` in double precision; ties go to the smaller vec_id. Vectors
    that are null, zero or hold null or non-finite components, and rows without vec_id,
    take no part. Shorter vectors count as ending in zeros. Repeated ids count once.
    """
    vectors = stored(usable_vectors(embeddings).dropDuplicates(["vec_id"]), "nearest-vectors")
    is_query = F.col("vec_id") % every == 0
    n, n_queries, width = vectors.agg(F.count("*"), F.count_if(is_query), F.max(F.size("vector"))).first()
    wide = math.ceil(math.sqrt(n / STRIPE_ROOT)) or 1
    high = math.ceil(n_queries * (width or 0) / QUERY_COMPONENTS) or 1

    def dealt(rows: DataFrame, blocks: int, others: int, asked: bool) -> DataFrame:
        own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
        other = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        rows = rows.select("vec_id", "vector", own.alias("own"), other.alias("other"))
        cell = F.col("own") * wide + F.col("other") if asked else F.col("other") * wide + F.col("own")
        return rows.select(cell.cast("int").alias("cell"), F.lit(asked).alias("asked"), "vec_id", "vector")

    def padded(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        vectors = matrix(rows["vector"])
        return rows["vec_id"].to_numpy(), np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries, best = [], None
        for frame in frames:
            asked = frame["asked"].to_numpy(bool)
            if asked.any():
                queries.append(padded(frame[asked]))
            if queries and not asked.all():
                best = best or Best(*(np.concatenate(x) for x in zip(*queries)), k)
                best.offer(*padded(frame[~asked]))
        if best:
            yield best.rows()

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in groups(frames, "query_id"):
            best = heapq.nsmallest(k, zip(-found["score"], found["vec_id"]))
            yield pd.DataFrame(
                {
                    "query_id": found["query_id"].iloc[0],
                    "rank": range(1, len(best) + 1),
                    "vec_id": [vec_id for _, vec_id in best],
                    "score": [-score for score, _ in best],
                }
            )

    cells = dealt(vectors.where(is_query), high, wide, True).union(dealt(vectors, wide, high, False))
    tasks = cells.repartitionById(wide * high, "cell").sortWithinPartitions(F.desc("asked"))
    found = tasks.mapInPandas(search, "query_id long, vec_id long, score double")
    merged = found.repartition("query_id").sortWithinPartitions("query_id")
    return merged.mapInPandas(merge, "query_id long, rank int, vec_id long, score double")
