"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation is learned on a bounded sample so that the signs of the rotated components
make balanced codes that lose as little of the angles as possible. Every vector's code is
then cut into several short keys, one table each. Tables hold codes alone: of the vectors
that share a key, those within a Hamming distance of another are retrieved, and only they
are compared by the cosine of their original components. Codes are not centred, since links
depend on the angle at the origin.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxlens.llm.components import connected_components
from boxlens.llm.embeddings import checked_vectors, matrix
from boxlens.llm.tables import groups, stored

LEAST_COSINE = 0.95
#: Vectors the rotation is fitted on, and the steps of the fit.
SAMPLE, STEPS = 10_000, 40
MOST_BITS = 64
#: Vectors that share a key on average, and the largest block compared in one piece.
BUCKET, BLOCK = 256, 1024
#: Chance that a pair at the least cosine shares no key, and that its codes differ by more than the limit.
MISSED, TOO_FAR = 0.005, 0.0001
#: Chance that such a pair differs in one bit.
FLIP = math.acos(LEAST_COSINE) / math.pi


def directions(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one, without overflow for very large or small ones."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_rotation(sample: np.ndarray, seed: int = 7) -> np.ndarray:
    """Iterative quantisation: the projection whose signs lie closest to the projected vectors."""
    _, axes = np.linalg.eigh(sample.T @ sample)
    axes = axes[:, ::-1][:, :MOST_BITS]
    projected = sample @ axes
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((axes.shape[1],) * 2))
    for _ in range(STEPS):
        left, _, right = np.linalg.svd(projected.T @ np.where(projected @ rotation > 0, 1.0, -1.0))
        rotation = left @ right
    return axes @ rotation


def key_masks(bits: int, n_vectors: int, seed: int = 11) -> list[int]:
    """The code bits of each table's key: disjoint parts of the code, again for more shuffles of it."""
    size = min(bits, max(6, math.ceil(math.log2(max(1, n_vectors) / BUCKET))))
    tables = math.ceil(math.log(MISSED) / math.log(1 - (1 - FLIP) ** size))
    random, masks = np.random.default_rng(seed), []
    while len(masks) < tables:
        order = random.permutation(bits)
        masks += [int(_packed(np.isin(np.arange(bits), order[at : at + size]))) for at in range(0, bits - size + 1, size)]
    return masks[:tables]


def hamming_limit(bits: int) -> int:
    """The distance that codes of a pair at the least cosine exceed with chance ``TOO_FAR`` at most."""
    limit, beyond = 0, 1 - (1 - FLIP) ** bits
    while beyond > TOO_FAR:
        limit += 1
        beyond -= math.comb(bits, limit) * FLIP**limit * (1 - FLIP) ** (bits - limit)
    return limit


def _packed(signs: np.ndarray) -> np.ndarray:
    """Rows of up to 64 signs as integers, the first sign in the lowest bit."""
    return signs.astype(np.int64) @ (np.int64(1) << np.arange(signs.shape[-1]))


def _new_pairs(linked: np.ndarray, rows: pd.DataFrame, masks: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The marked pairs of two different rows that no other cell or earlier table holds."""
    side, codes = rows["own"].to_numpy(), rows["code"].to_numpy()
    if side.min() != side.max():
        linked &= side[:, None] != side
    np.fill_diagonal(linked, False)
    a, b = np.nonzero(linked)
    for mask in masks[: rows["table"].iloc[0]]:
        new = (codes[a] ^ codes[b]) & mask != 0
        a, b = a[new], b[new]
    return a, b


def _retrieve(rows: pd.DataFrame, bits: int, masks: list[int]) -> pd.DataFrame:
    """The rows whose code lies within the Hamming limit of another one's."""
    signs = np.where(rows["code"].to_numpy()[:, None] >> np.arange(bits) & 1, np.float32(1), np.float32(-1))
    a, _ = _new_pairs(signs @ signs.T >= bits - 2 * hamming_limit(bits), rows, masks)
    return rows.iloc[np.unique(a)]


def _compare(rows: pd.DataFrame, masks: list[int]) -> Iterator[pd.DataFrame]:
    """Count each vector's links that no earlier table has, and join what is linked."""
    vectors = directions(matrix(rows["vector"]))
    ids, copies = rows["vec_id"].to_numpy(), rows["copies"].to_numpy()
    a, b = _new_pairs(vectors @ vectors.T >= LEAST_COSINE, rows, masks)
    if not len(a):
        return
    linked = np.zeros((len(ids), len(ids)), bool)
    linked[a, b] = True
    counts = linked @ copies
    some = np.flatnonzero(counts)
    yield pd.DataFrame({"vec_id": ids[some], "n_links": counts[some]})
    new, found = np.ones(len(ids), bool), []
    for first in some.tolist():
        ahead = [first] if new[first] else []
        new[first] = False
        while ahead:
            at = ahead.pop()
            near = np.flatnonzero(linked[at] & new)
            new[near] = False
            ahead += near.tolist()
            found += [(ids[at], ids[other]) for other in near.tolist()]
    yield pd.DataFrame(found, columns=["vec_id", "other"])


def linked_vectors(embeddings: DataFrame) -> DataFrame:
    """Link vectors with a cosine of at least 0.95 and group what is linked.

    Takes ``vec_id`` and ``embedding``; other columns are ignored. Returns for each row
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest
    vec_id reachable over links, itself included) and ``kept`` (true for one vector of each
    group). Vectors that are null, zero or hold null or non-finite components link with
    nothing, as do rows without vec_id, which are kept. Shorter vectors count as ending in
    zeros. A repeated row comes back as often as it was given and counts as another vector.

    Equal vectors are merged first and count with their number. Keys shared by many vectors
    are compared in blocks, one pair of blocks to a task, which returns counts and at most
    one link for each vector.
    """
    name = F.sha2(F.array_join(F.col("vector").cast("array<string>"), ","), 256).alias("name")
    rows = stored(checked_vectors(embeddings).select("vec_id", "vector", name), "links-vectors")
    named = rows.where("vector is not null")
    classes = stored(
        named.groupBy("name").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("vector").alias("vector")),
        "links-classes",
    )
    found = _links(classes)
    links = found.where("other is not null").select(F.col("vec_id").alias("a"), F.col("other").alias("b"))
    counts = found.where("n_links is not null").groupBy("vec_id").agg(F.sum("n_links").alias("near"))
    groups_found = stored(
        classes.join(counts, classes.rep == counts.vec_id, "left")
        .join(connected_components(links), F.col("rep") == F.col("node"), "left")
        .select(
            "name",
            (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "rep").alias("component_id"),
        ),
        "links-groups",
    )
    known = named.select("vec_id", "name").join(groups_found, "name").drop("name")
    alone = rows.where("vector is null").select("vec_id", F.lit(0).alias("n_links"), F.col("vec_id").alias("component_id"))
    return known.unionByName(alone).select(
        "vec_id",
        F.col("n_links").cast("long").alias("n_links"),
        "component_id",
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def _links(classes: DataFrame) -> DataFrame:
    """``(vec_id, n_links, other)``: rows with a count of links, and rows that join two vectors."""
    n = classes.count()
    share = max(1, n // SAMPLE)
    sample = classes.where(F.pmod(F.xxhash64("rep"), F.lit(share)) == 0).select("vector").limit(SAMPLE).toPandas()
    if not len(sample):
        return classes.sparkSession.createDataFrame([], "vec_id long, n_links long, other long")
    width = classes.agg(F.max(F.size("vector"))).first()[0]
    fitted = matrix(sample["vector"])
    rotation = fit_rotation(directions(np.pad(fitted, ((0, 0), (0, width - fitted.shape[1])))))
    bits = rotation.shape[1]
    masks = key_masks(bits, n)

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                vectors = matrix(frame["vector"])
                codes = _packed(directions(vectors) @ rotation[: vectors.shape[1]] > 0)
                yield pd.DataFrame({"vec_id": frame["rep"], "code": codes})

    codes = stored(classes.select("rep", "vector").mapInPandas(encode, "vec_id long, code long"), "links-codes")
    keys = F.array(*(F.col("code").bitwiseAND(F.lit(mask).cast("long")) for mask in masks))
    tables = codes.select("*", F.posexplode(keys).alias("table", "key"))
    blocks = stored(
        tables.groupBy("table", "key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "links-blocks"
    )
    cells = (
        tables.join(blocks, ["table", "key"])
        .withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
        .withColumn("pair", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("cell", F.xxhash64("table", "key", F.least("own", "pair"), F.greatest("own", "pair")))
        .select("cell", "table", "own", "vec_id", "code")
    )

    def retrieve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in groups(frames, "cell"):
            yield _retrieve(rows, bits, masks)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in groups(frames, "cell"):
            for found in _compare(rows, masks):
                yield found.reindex(columns=["vec_id", "n_links", "other"]).astype("Int64")

    by_cell = cells.repartition("cell").sortWithinPartitions("cell")
    near = stored(by_cell.mapInPandas(retrieve, cells.schema), "links-near")
    vectors = classes.select(F.col("rep").alias("vec_id"), "copies", "vector")
    compared = near.join(vectors, "vec_id").repartition("cell").sortWithinPartitions("cell")
    return stored(compared.mapInPandas(compare, "vec_id long, n_links long, other long"), "links-found")
