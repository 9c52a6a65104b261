"""Near-duplicate documents by fast similarity sketches, banding and exact checks.

Every text's shingle set is sketched in rounds of hashed bin placement: in a round
each shingle falls into one hashed bin with a hashed value, and a bin still empty
keeps the smallest value it gets. After as many rounds as there are bins, each
further round sends every shingle to one fixed bin, so no bin stays empty. The
share of equal bins then estimates the similarity of two sets with the same
concentration bounds as independent minimum hashes, in about one pass for long texts.

Texts that agree on all bins of a band are compared on their full shingle sets. At a
similarity of 0.75 the bands miss a pair with a probability of 0.0004.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxlens.llm.components import connected_components
from boxlens.llm.shingles import mix, shingle_sets
from boxlens.llm.tables import groups, map_texts, stored

BANDS, ROWS = 40, 6
BINS = BANDS * ROWS
#: Links need ``100 * shared >= PERCENT * all``.
PERCENT = 75
#: Shingles of one block of texts that are compared in one task, and how many blocks a
#: group of candidates is cut into before its blocks grow towards that size.
BLOCK_SHINGLES, BLOCKS = 200_000, 8
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_STEP = 0x9E3779B97F4A7C15


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of BINS values for each non-empty set."""
    out = np.full(len(sets) * BINS, _EMPTY)
    owner = np.repeat(np.arange(len(sets)) * BINS, [len(s) for s in sets])
    items = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    for turn in range(2 * BINS):
        empty = out == _EMPTY
        short = empty.reshape(-1, BINS).any(axis=1)
        if not short.any():
            break
        if turn:
            still = short[owner // BINS]
            owner, items = owner[still], items[still]
        values = mix(items + np.uint64((turn + 1) * _STEP & 0xFFFFFFFFFFFFFFFF))
        bins = (values >> np.uint64(32)) % np.uint64(BINS) if turn < BINS else np.uint64(turn - BINS)
        found = np.full(len(out), _EMPTY)
        np.minimum.at(found, owner + bins.astype(np.int64), mix(values))
        out[empty] = found[empty]
    return out.reshape(-1, BINS)


def _band_keys(sketch: np.ndarray) -> np.ndarray:
    keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None, :], len(sketch), axis=0)
    for row in range(ROWS):
        keys = mix(keys * np.uint64(_STEP) + sketch[:, row::ROWS])
    return keys.view(np.int64)


def _describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Set size, a 128-bit name of the set and the band keys of each text."""
    for frame in frames:
        for begin in range(0, len(frame), 500):
            part = frame.iloc[begin : begin + 500]
            sets = list(shingle_sets(part["text"]))
            full = [s for s in sets if len(s)]
            keys = iter(_band_keys(sketches(full)))
            yield pd.DataFrame(
                {
                    "doc_id": part["doc_id"].to_numpy(),
                    "n_shingles": [len(s) for s in sets],
                    "set_name": [f"{int(s.sum()):016x}{int(mix(s + np.uint64(_STEP)).sum()):016x}" if len(s) else None for s in sets],
                    "keys": [next(keys) if len(s) else None for s in sets],
                }
            )


def _linked(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join the same sets as all links among ``sets`` do: at most one for each set.

    Walks from set to set; shared counts with all sets not reached yet come from
    the lists of sets that hold each shingle.
    """
    sizes = np.array([len(s) for s in sets])
    holder = np.repeat(np.arange(len(sets)), sizes)
    _, names = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(names, kind="stable")
    lists, ends = holder[order], np.cumsum(np.bincount(names))
    own = np.split(names, np.cumsum(sizes)[:-1])
    new, found = np.ones(len(sets), bool), []
    for first in range(len(sets)):
        if not new[first]:
            continue
        new[first] = False
        ahead = [first]
        while ahead and new.any():
            at = ahead.pop()
            begins = np.where(own[at] > 0, ends[own[at] - 1], 0)
            counts = ends[own[at]] - begins
            places = np.arange(counts.sum()) + np.repeat(begins - np.cumsum(counts) + counts, counts)
            shared = np.bincount(lists[places], minlength=len(sets))
            near = np.flatnonzero(new & (100 * shared >= PERCENT * (sizes + sizes[at] - shared)))
            new[near] = False
            ahead += near.tolist()
            found += [(at, other) for other in near.tolist()]
    return found


def _check_cells(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for cell in groups(frames, "cell"):
        ids = cell["doc_id"].to_numpy()
        pairs = _linked(list(shingle_sets(cell["text"])))
        if pairs:
            a, b = np.array(pairs).T
            yield pd.DataFrame({"a": ids[a], "b": ids[b]})


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents whose shingle sets have a similarity of at least 0.75.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns for each row
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id reachable over
    links) and ``kept`` (true for one document of each group). A null or wordless text
    has no shingles and stands alone. A row without doc_id is linked with nothing, has
    no component_id and is kept. Rows that share a doc_id count as one document.

    Texts with equal sets are merged before anything is compared. Candidates that share
    a band are gathered under the smallest document of their band and compared in
    blocks, so a large group is spread over tasks, each of which returns at most one
    link for each document it holds.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = map_texts(texts, _describe, "n_shingles long, set_name string, keys array<long>")
    known = stored(described, "minhash-sketches")
    classes = stored(
        known.where("set_name is not null and doc_id is not null")
        .groupBy("set_name")
        .agg(F.min("doc_id").alias("doc_id")),
        "minhash-classes",
    )
    links = _links(texts, known.join(classes, ["set_name", "doc_id"]))
    reached = connected_components(links)
    named = stored(
        classes.join(reached, classes.doc_id == reached.node, "left").select(
            "set_name", F.coalesce("component", "doc_id").alias("found")
        ),
        "minhash-groups",
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id"))
    return known.join(named, "set_name", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def _links(texts: DataFrame, known: DataFrame) -> DataFrame:
    """Links among one document of each class, found in bands and checked on full sets."""
    banded = stored(known.select("doc_id", "n_shingles", F.explode("keys").alias("key")), "minhash-bands")
    firsts = stored(
        banded.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last"),
        "minhash-firsts",
    )
    members = stored(
        banded.join(firsts, "key").select("first", "doc_id", "n_shingles").distinct(),
        "minhash-members",
    )
    shingles = F.sum("n_shingles")
    blocks = stored(
        members.groupBy("first").agg(
            F.greatest(F.ceil(shingles / BLOCK_SHINGLES), F.least(F.lit(BLOCKS), F.ceil(shingles * 8 / BLOCK_SHINGLES)))
            .cast("int")
            .alias("blocks")
        ),
        "minhash-blocks",
    )
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    cells = (
        members.join(blocks, "first")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc_id", F.xxhash64("first", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
    )
    gathered = cells.join(texts, "doc_id").repartition("cell").sortWithinPartitions("cell")
    return gathered.select("cell", "doc_id", "text").mapInPandas(_check_cells, "a long, b long")
