"""Document quality learned from preferences between pairs of documents.

Each pair holds a document labelled good and one labelled bad. The Bradley-Terry model
gives every document a score, linear in its features, such that the difference of two
scores is the log-odds of preferring one; it is fitted by logistic loss on all pairs. How
often a document loses against the other kind depends on its own score and on how theirs
are spread, so a histogram of scores stands for the pairs and every pass takes time in
proportion to the documents. The score that cuts off the labelled share of bad documents
becomes the threshold.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxlens.llm.folds import held_out
from boxlens.llm.tables import stored

#: Updates of the weights at most, and the largest change of a weight that ends them.
UPDATES, TOLERANCE = 25, 1e-2
#: Steps of a histogram of scores, and of those that share one sum of features.
STEPS, SHARED = 1024, 4
PENALTY = 1e-3
THRESHOLD = 0.3
FOLDS, HELD_FOLD = 5, 0
_MARKS = np.array([b for b in range(33, 127) if not chr(b).isalnum()])


def text_features(text: str | None) -> np.ndarray:
    """Shares of kinds of characters, repetition and length of a whole text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words = (text or "").split()
    size, n = max(1, len(raw)), max(1, len(words))
    upper, lower = counts[65:91].sum(), counts[97:123].sum()
    again = sum(map(str.__eq__, words, words[1:]))
    packed = len(zlib.compress(raw, 1)) / (size + 20)
    shares = [
        upper / max(1, upper + lower),
        counts[48:58].sum() / size,
        counts[128:].sum() / size,
        counts[_MARKS].sum() / size,
        *(counts[_MARKS] / size),
        again / n,
        1 - len(set(words)) / n,
    ]
    lengths = [packed, math.log1p(len(words)), min(30.0, size / n)]
    return np.concatenate([np.sqrt(shares), lengths])


@F.pandas_udf(T.BinaryType())
def features(texts: pd.Series) -> pd.Series:
    return pd.Series([text_features(text).tobytes() for text in texts], dtype=object)


def _added(labelled: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all batches of labelled documents, given as features and whether they are good."""

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for frame in frames:
            if len(frame):
                rows = np.frombuffer(b"".join(frame["features"])).reshape(len(frame), -1)
                found = part(rows, frame["quality"].to_numpy() == 1)
                total = found if total is None else total + found
        if total is not None:
            yield pd.DataFrame({"sums": [total.astype(float).ravel()]})

    sums = labelled.mapInPandas(add, "sums array<double>").toPandas()["sums"]
    return np.sum(sums.to_list(), axis=0) if len(sums) else np.zeros(0)


class PairwiseRanking:
    """A linear score fitted on all pairs of a good and a bad row of ``labelled`` (quality, features)."""

    def __init__(self, labelled: DataFrame):
        sums = _added(labelled, lambda rows, good: np.concatenate([[len(rows), good.sum()], rows.sum(axis=0), (rows**2).sum(axis=0)]))
        n, n_good = sums[:2].astype(int) if len(sums) else (0, 0)
        self.known = 0 < n_good < n
        if not self.known:
            self.cut = -math.inf if n_good == n else math.inf
            return
        self.mean, squares = sums[2:].reshape(2, -1) / n
        self.spread = np.sqrt(np.maximum(squares - self.mean**2, 0)) + 1e-3
        self.weights = np.zeros(len(self.mean))
        self._fit(labelled, np.array([n - n_good, n_good]))
        self.cut = self._cut(labelled, n - n_good)

    def _fit(self, labelled: DataFrame, sizes: np.ndarray) -> None:
        """Newton's method; each update takes the spread of scores, then sums over the rows."""
        width, moments = len(self.weights), np.eye(len(self.weights))
        for _ in range(UPDATES):
            reach = 8 * math.sqrt(self.weights @ moments @ self.weights) + 1e-9
            steps = np.linspace(-reach, reach, STEPS)

            def places(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                x = self._scaled(rows)
                return x, np.rint((np.clip(x @ self.weights, -reach, reach) + reach) / (2 * reach) * (STEPS - 1)).astype(int)

            def histogram(rows: np.ndarray, good: np.ndarray) -> np.ndarray:
                return np.bincount(places(rows)[1] + STEPS * good, minlength=2 * STEPS)

            bad_share, good_share = _added(labelled, histogram).reshape(2, STEPS) / sizes[:, None]
            wrong = 1 / (1 + np.exp(np.clip(steps[:, None] - steps, -30, 30)))  # of a good row (first) against a bad one
            unsure = wrong * (1 - wrong)
            lost = np.stack([good_share @ wrong, wrong @ bad_share])
            doubt = np.stack([good_share @ unsure, unsure @ bad_share])

            def slopes(rows: np.ndarray, good: np.ndarray) -> np.ndarray:
                (x, at), out = places(rows), []
                for kind in (0, 1):
                    own, place = x[good == kind], at[good == kind]
                    by_score = np.zeros((STEPS // SHARED, width))
                    np.add.at(by_score, place // SHARED, own)
                    out.append(np.vstack([lost[kind][place] @ own, (own * doubt[kind][place][:, None]).T @ own, by_score]))
                return np.stack(out)

            bad, good = _added(labelled, slopes).reshape(2, -1, width) / sizes[:, None, None]
            squares = good[1 : width + 1] + bad[1 : width + 1]
            both = good[width + 1 :].T @ unsure[SHARED // 2 :: SHARED, SHARED // 2 :: SHARED] @ bad[width + 1 :]
            curve = squares - both - both.T + PENALTY * np.eye(width)
            change = np.linalg.solve(curve, good[0] - bad[0] - PENALTY * self.weights)
            if not self.weights.any():  # all pairs weigh the same, so these are plain second moments
                moments = 2 * squares
            self.weights = self.weights + change
            if np.abs(change).max() <= TOLERANCE:
                break

    def _cut(self, labelled: DataFrame, rank: int) -> float:
        """A score that ``rank`` labelled rows stay below, from ever finer histograms."""
        high = 5 * np.abs(self.weights).sum() + 1
        low, below = -high, 0
        for _ in range(6):
            edges = np.linspace(low, high, STEPS + 1)

            def histogram(rows: np.ndarray, good: np.ndarray) -> np.ndarray:
                place = np.searchsorted(edges, self._scaled(rows) @ self.weights, "right")
                return np.bincount(place, minlength=STEPS + 2)[1:-1]

            upto = below + np.cumsum(_added(labelled, histogram))
            if (upto == rank).any():
                return edges[1:][upto == rank].mean()
            at = int(np.searchsorted(upto, rank, "right"))
            below = upto[at - 1] if at else below
            low, high = edges[at], edges[at + 1]
        return (low + high) / 2

    def _scaled(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.mean) / self.spread, -5, 5)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; ``THRESHOLD`` at the cut."""
        if not self.known:
            return np.full(len(rows), 0.0 if self.cut > 0 else 1.0)
        above = self._scaled(rows) @ self.weights - self.cut + math.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(above, -500, 500)))


def fit_quality(documents: DataFrame, labels: DataFrame) -> Column:
    """The quality score of ``text`` as a column, learned from all labels outside the held-out fold.

    The features of the labelled documents are stored in the work folder; the driver gets
    sums over them only. Without labels of both kinds every score is 1, or 0 if all labels
    are bad.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out("doc_id", FOLDS, HELD_FOLD)).select("doc_id", "quality")
    # Features are much smaller than texts, so they are what the join moves.
    described = documents.where(~held_out("doc_id", FOLDS, HELD_FOLD)).select("doc_id", features(F.col("text").cast("string")).alias("features"))
    labelled = stored(described.join(known.dropDuplicates(["doc_id"]), "doc_id").select("quality", "features"), "quality-labelled")
    model, width = PairwiseRanking(labelled), len(text_features(""))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([text_features(text) for text in texts]).reshape(-1, width)))

    return score(F.col("text").cast("string"))


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1: good).

    Takes ``doc_id`` and ``text`` of the documents and ``doc_id`` and ``quality`` of the
    labels; other columns are ignored. Null and empty texts are scored like any other.
    Repeated rows and rows without doc_id are scored, the latter with ``held_out`` false.
    """
    score = fit_quality(documents, labels)
    scored = documents.select("doc_id", held_out("doc_id", FOLDS, HELD_FOLD).alias("held_out"), score.alias("score"))
    return scored.select("*", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
