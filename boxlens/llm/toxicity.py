"""Toxic documents learned from confirmed examples and unlabelled text.

Word beginnings that are much more frequent in confirmed toxic documents than elsewhere
get a weight, and another one for documents that repeat them, since a rare insult may share
its beginning with a harmless word. Long words, and sentences written without spaces, are
also read from each further character on, so every part of a text counts. A document's features say how many of its words carry a
weight, how strong the strongest is and how large their share and sum are. In training, a
document's own words don't count towards the weights it is seen with, so words that few
documents hold can be used. On the features, a linear classifier is trained by
non-negative positive-unlabelled learning: the risk on unlabelled text is corrected by the
share of toxic documents in it, and is never allowed to count below zero.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxlens.llm.folds import held_out
from boxlens.llm.shingles import BATCH_BYTES, mix
from boxlens.llm.tables import stored

#: Confirmed toxic texts used at most, and unlabelled ones that the classifier sees.
CONFIRMED, UNLABELLED = 20_000, 20_000
#: Confirmed texts that must hold a word beginning before it gets a weight. The number is
#: fixed, so that the words of a rare language count however many texts other languages have.
SUPPORT = 4
#: Standard deviations that counts are moved by, so that a weight is hardly ever due to chance.
CAUTION = 1.65
THRESHOLD = 0.3
FOLDS, HELD_FOLD = 4, 2
#: Bytes of a word that make a beginning, and hashed names for beginnings.
LENGTHS = (4, 5, 6, 8)
NAMES = 1 << 22
#: Words of more bytes than ``LENGTHS`` reach are also read in overlapping pieces of so many bytes.
PIECE = 8
#: Named pieces that a task holds before it adds them up, and different ones before it hands them on.
HELD, HELD_NAMES = 1_000_000, 500_000
#: Features count the words whose weight reaches each level.
LEVELS = (1.0, 2.0, 3.0)
WIDTH = len(LEVELS) + 3

_LETTERS = np.array([0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b >= 0x80 for b in range(256)])
_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint64)


def word_pieces(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: the text each word belongs to, and the word and the name of each piece.

    A beginning longer than its word has the name of the whole word, once. A piece inside a
    long word has the name of a beginning with the same bytes.
    """
    at = 0
    while at < len(texts):
        held, size = [], 0
        while at + len(held) < len(texts) and size < BATCH_BYTES:
            held.append((texts[at + len(held)] or "").encode("utf-8", "surrogatepass"))
            size += len(held[-1]) + 1
        raw = np.frombuffer(b"\n".join([*held, bytes(max(LENGTHS))]), np.uint8)
        letters = _LETTERS[raw]
        starts = np.flatnonzero(letters & ~np.concatenate(([False], letters[:-1])))
        ends = np.flatnonzero(letters & ~np.append(letters[1:], False)) + 1
        words, names, name, before = [], [], np.zeros(len(starts), np.uint64), 0
        for k in range(max(LENGTHS)):
            name = np.where(starts + k < ends, _longer(name, raw[starts + k]), name)
            if k + 1 in LENGTHS:
                words.append(np.flatnonzero(ends - starts > before))
                names.append(name[words[-1]])
                before = k + 1
        long = np.flatnonzero(ends - starts > max(LENGTHS))
        sizes = ends[long] - starts[long] - PIECE
        word = np.repeat(long, sizes)
        place = starts[word] + 1 + np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        whole = (raw[place] & 0xC0) != 0x80  # characters begin here
        word, place, name = word[whole], place[whole], np.uint64(0)
        for k in range(PIECE):
            name = _longer(name, raw[place + k])
        names.append(np.broadcast_to(name, len(word)))
        texts_end = np.cumsum([len(x) + 1 for x in held])
        named = (mix(np.concatenate(names)) % np.uint64(NAMES)).astype(np.int64)
        yield at + np.searchsorted(texts_end, starts, "right"), np.concatenate([*words, word]), named
        at += len(held)


def _longer(name: np.ndarray, byte: np.ndarray) -> np.ndarray:
    """Names with one more byte."""
    return (name + _LOWER[byte] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)


def _count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many confirmed and how many other texts of a task each piece stands.

    Those that repeat it are also counted under its name plus ``NAMES``.
    """
    held: list[np.ndarray] = []
    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def added() -> tuple[np.ndarray, np.ndarray]:
        every, times = np.unique(np.concatenate(held or [keys[:0]]), return_counts=True)
        both, place = np.unique(np.concatenate([keys, every]), return_inverse=True)
        return both, np.bincount(place, np.concatenate([counts, times]), len(both)).astype(np.int64)

    def rows() -> pd.DataFrame:
        kind = keys % 2
        return pd.DataFrame({"name": keys // 2, "confirmed": counts * kind, "others": counts * (1 - kind)})

    for frame in frames:
        confirmed = frame["confirmed"].to_numpy(bool)
        for owner, word, names in word_pieces(frame["text"].tolist()):
            found, times = np.unique(owner[word] * NAMES + names, return_counts=True)
            key = found % NAMES * 2 + confirmed[found // NAMES]
            held += [key, key[times > 1] + 2 * NAMES]
            if sum(map(len, held)) >= HELD:
                keys, counts = added()
                held = []
                if len(keys) >= HELD_NAMES:
                    yield rows()
                    keys, counts = keys[:0], counts[:0]
    keys, counts = added()
    yield rows()


class Weights:
    """Cautious log-ratios of the shares of confirmed and other texts that hold and repeat each piece."""

    def __init__(self, counts: pd.DataFrame, confirmed: int, others: int):
        inside, outside = (np.maximum(counts[name].to_numpy(float), 0) for name in ("confirmed", "others"))
        surely = np.maximum(inside - CAUTION * np.sqrt(inside), 1e-9) / (confirmed + 1)
        ratio = np.log(surely / ((outside + CAUTION * np.sqrt(outside) + 1) / (others + 1)))
        strong = (inside >= SUPPORT) & (ratio >= LEVELS[0])
        name, ratio = counts["name"].to_numpy(np.int64)[strong], ratio[strong]
        self.names = np.append(np.unique(name % NAMES), NAMES)
        self.held, self.repeated = np.zeros(len(self.names)), np.zeros(len(self.names))
        for out, chosen in ((self.held, name < NAMES), (self.repeated, name >= NAMES)):
            out[np.searchsorted(self.names, name[chosen] % NAMES)] = ratio[chosen]
        self.repeated = np.maximum(self.held, self.repeated)

    def places(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the ``names`` have a weight, and where it stands."""
        at = np.searchsorted(self.names, names)
        known = np.flatnonzero(self.names[at] == names)
        return known, at[known]


def text_features(texts: Sequence[str | None], weights: Weights) -> np.ndarray:
    out = np.zeros((len(texts), WIDTH))
    for owner, word, names in word_pieces(texts):
        if len(owner):
            known, at = weights.places(names)
            word = word[known]
            _, place, times = np.unique(owner[word] * len(weights.names) + at, return_inverse=True, return_counts=True)
            strength = np.zeros(len(owner))
            np.maximum.at(strength, word, np.where(times[place] > 1, weights.repeated[at], weights.held[at]))
            n = np.maximum(1, np.bincount(owner, minlength=len(texts)))
            for k, level in enumerate(LEVELS):
                out[:, k] += np.log1p(np.bincount(owner[strength >= level], minlength=len(texts)))
            np.maximum.at(out[:, -3], owner, strength)
            out[:, -2] += np.sqrt(np.bincount(owner[strength >= LEVELS[1]], minlength=len(texts)) / n)
            out[:, -1] += np.bincount(owner, strength, minlength=len(texts)) / np.sqrt(n)
    return out


def fit_positive_unlabelled(
    confirmed: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.05
) -> np.ndarray:
    """Weights, the last one constant, of least non-negative risk under the logistic loss.

    Every feature is a sign of toxicity, so only the constant may be negative.
    """
    mean, spread = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-2
    p, u = (np.column_stack([(x - mean) / spread, np.ones(len(x))]) for x in (confirmed, unlabelled))
    weights, first, second = np.zeros(p.shape[1]), 0.0, 0.0
    for step in range(1, steps + 1):
        on_p, on_u = p @ weights, u @ weights
        as_clean = u.T @ _sigmoid(on_u) / len(u) - prior * (p.T @ _sigmoid(on_p)) / len(p)
        if np.logaddexp(0, on_u).mean() - prior * np.logaddexp(0, on_p).mean() >= 0:
            slope = as_clean - prior * (p.T @ _sigmoid(-on_p)) / len(p)
        else:  # the corrected risk of clean text fell below zero: step back from it
            slope = -as_clean
        slope = slope + 1e-3 * weights
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights[:-1] = np.maximum(weights[:-1], 0)
    scaled = weights[:-1] / spread
    return np.append(scaled, weights[-1] - scaled @ mean)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -60, 60)))


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> Column:
    """The toxicity score of ``text`` as a column, learned outside the held-out fold.

    A text counts once, however many documents hold it, and is toxic if any of them is labelled
    1. At most ``CONFIRMED`` toxic texts, chosen by a hash, are confirmed, and further ones count
    as neither kind when words are weighed; a sample of all texts
    outside the fold, about ``UNLABELLED``, counts as unlabelled, whatever their labels. The
    share of toxic texts among the labelled ones is the class prior. The driver gets the
    weighted word beginnings, at most ``NAMES``, and features of bounded samples. Without
    confirmed texts every score is 0.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out("doc_id", FOLDS, HELD_FOLD))
    rows = documents.where(~held_out("doc_id", FOLDS, HELD_FOLD)).select("doc_id", F.col("text").cast("string").alias("text"))
    named = rows.select("doc_id", F.xxhash64("text").alias("text_name"))
    labelled = stored(
        named.join(known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id")
        .groupBy("text_name")
        .agg(F.max("toxic").alias("toxic")),
        "toxicity-labelled",
    )
    prior = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    chosen = stored(labelled.where("toxic = 1").select("text_name").orderBy("text_name").limit(CONFIRMED), "toxicity-confirmed")
    found = F.broadcast(chosen.withColumn("found", F.lit(True)))

    def marked(texts: DataFrame) -> DataFrame:
        with_name = texts.withColumn("text_name", F.xxhash64("text")).join(found, "text_name", "left")
        return with_name.withColumn("confirmed", F.coalesce("found", F.lit(False)))

    n_confirmed, last = chosen.agg(F.count("*"), F.max("text_name")).first()
    n_toxic = labelled.where("toxic = 1").count()
    totals = n_confirmed, named.select("text_name").distinct().count() - n_toxic
    distinct = marked(rows.select("text").distinct())
    if n_toxic > n_confirmed:
        further = labelled.where((F.col("toxic") == 1) & (F.col("text_name") > last))
        distinct = distinct.join(further.select("text_name"), "text_name", "left_anti")
    counts = distinct.select("confirmed", "text").mapInPandas(_count, "name long, confirmed long, others long")
    more_frequent = F.col("confirmed") * (totals[1] + 1) >= math.exp(LEVELS[0]) * F.col("others") * (totals[0] + 1)
    strong = (
        counts.groupBy("name")
        .agg(F.sum("confirmed").alias("confirmed"), F.sum("others").alias("others"))
        .where((F.col("confirmed") >= SUPPORT) & more_frequent)
        .toPandas()
    )
    held = documents.sparkSession.sparkContext.broadcast(strong)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def features(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        found = held.value
        without_one = (
            Weights(found.assign(others=found["others"] - 1), totals[0], totals[1] - 1),
            Weights(found.assign(confirmed=found["confirmed"] - 1), totals[0] - 1, totals[1]),
        )
        for texts, confirmed in batches:
            out = np.zeros((len(texts), WIDTH))
            for kind, weights in enumerate(without_one):
                rows = np.flatnonzero(confirmed.to_numpy(bool) == bool(kind))
                out[rows] = text_features(texts.iloc[rows].tolist(), weights)
            yield pd.Series(list(out), dtype=object)

    any_text = F.pmod("text_name", F.lit(max(1, sum(totals) // UNLABELLED))) == 0
    sample = marked(rows.select("text")).withColumn("any_text", any_text).where("confirmed or any_text")
    described = sample.select("text_name", "confirmed", "any_text", features("text", "confirmed").alias("features"))
    drawn_rows = described.dropDuplicates(["text_name"]).toPandas()
    is_confirmed, drawn = (drawn_rows[name].to_numpy(bool) for name in ("confirmed", "any_text"))
    matrix = np.array(drawn_rows["features"].tolist()).reshape(-1, WIDTH)
    if is_confirmed.any() and drawn.any():
        model = fit_positive_unlabelled(matrix[is_confirmed], matrix[drawn], prior)
    else:
        model = np.array([0.0] * WIDTH + [-60.0])

    @F.pandas_udf(T.DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = Weights(held.value, *totals)
        for texts in batches:
            yield pd.Series(_sigmoid(text_features(texts.tolist(), weights) @ model[:-1] + model[-1]))

    return score(F.col("text").cast("string"))


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1: toxic).

    Takes ``doc_id`` and ``text`` of the documents and ``doc_id`` and ``toxic`` of the
    labels; other columns are ignored. Null and empty texts hold no words and score low.
    Repeated rows and rows without doc_id are scored, the latter with ``held_out`` false.
    """
    score = fit_toxicity(documents, labels)
    scored = documents.select("doc_id", held_out("doc_id", FOLDS, HELD_FOLD).alias("held_out"), score.alias("score"))
    return scored.select("*", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
