"""Pack token streams of documents into fixed windows by best-fit decreasing.

A document longer than a window is cut into full windows and a rest. Rests are placed
longest first, each into the open window that it leaves the least room in, which a
segment tree over the remaining capacities finds. Pieces of one length are alike, so
the placement needs only how many pieces of each length there are: one number for each
length up to the window, whatever the size of the corpus. Every piece then finds its
window from its length and its number among the pieces of that length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxlens.llm.tables import map_texts, stored
from boxlens.llm.tokens import encoder

WINDOW = 1024
PIECES = "start long, length int, ids_crc32 long, doc_tokens long, part int, nth long"


def token_pieces(
    documents: DataFrame,
    ranks: str,
    window: int = WINDOW,
    end_id: int = 0,
    keep_ids: bool = False,
    id_type: str = "<u4",
) -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and cut them into pieces of at most ``window`` ids.

    ``part`` and ``nth`` number the pieces of one length within a task. ``keep_ids``
    adds ``ids``: the piece's ids as numbers of ``id_type``.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        step, last = 4 * window, np.array([end_id], "<u4").tobytes()
        part, seen = TaskContext.get().partitionId(), [0] * (window + 1)
        for frame in frames:
            rows, size = [], 0
            for doc_id, ids in zip(frame["doc_id"], encoder(ranks).encode(frame["text"])):
                ids += last
                for start in range(0, len(ids), step):
                    piece = ids[start : start + step]
                    length = len(piece) // 4
                    row = (doc_id, start // 4, length, zlib.crc32(piece), len(ids) // 4, part, seen[length])
                    rows.append((*row, np.frombuffer(piece, "<u4").astype(id_type).tobytes()) if keep_ids else row)
                    seen[length] += 1
                size += len(ids)
                if size > 1 << 24:
                    yield pd.DataFrame(rows, columns=names)
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=names)

    schema = PIECES + (", ids binary" if keep_ids else "")
    names = ["doc_id", *(field.split()[0] for field in schema.split(", "))]
    return map_texts(documents, cut, schema)


class OpenWindows:
    """Open windows by remaining capacity; a segment tree finds the tightest that fits."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._open = [0] * (2 * self._leaves)
        self._ranges: dict[int, list[tuple[int, int]]] = {}

    def _changed(self, capacity: int, by: int) -> None:
        at = capacity + self._leaves
        while at:
            self._open[at] += by
            at //= 2

    def add(self, capacity: int, first: int, count: int) -> None:
        if capacity and count:
            self._ranges.setdefault(capacity, []).append((first, count))
            self._changed(capacity, 1)

    def take(self, length: int) -> tuple[int, int, int] | None:
        """Remove and return ``(capacity, first window, count)`` of the tightest fit for ``length``."""
        at = length + self._leaves
        if not self._open[at]:
            while at > 1 and (at % 2 or not self._open[at + 1]):
                at //= 2
            if at <= 1:
                return None
            at += 1
            while at < self._leaves:
                at = 2 * at if self._open[2 * at] else 2 * at + 1
        capacity = at - self._leaves
        self._changed(capacity, -1)
        return capacity, *self._ranges[capacity].pop()


def best_fit_decreasing(counts: dict[int, int], window: int = WINDOW) -> tuple[pd.DataFrame, int]:
    """Where the pieces go, given how many there are of each length, and how many windows they take.

    Each row places a run of pieces of one ``length``, from number ``first_piece`` on:
    ``stacked`` of them in each window from ``first_window``, starting at ``offset``.
    """
    tree, windows, placed = OpenWindows(window), 0, []
    for length in sorted(counts, reverse=True):
        done, total = 0, counts[length]
        while done < total:
            found = tree.take(length)
            if found is None:
                found = (window, windows, -(-(total - done) // (window // length)))
                windows += found[2]
            capacity, first, count = found
            stacked = capacity // length
            full = min(count, (total - done) // stacked)
            if full:
                placed.append((length, done, first, stacked, window - capacity))
                tree.add(capacity - stacked * length, first, full)
                done += full * stacked
            if full < count:
                rest = total - done
                if rest:
                    placed.append((length, done, first + full, stacked, window - capacity))
                    tree.add(capacity - rest * length, first + full, 1)
                    done, full = total, full + 1
                tree.add(capacity, first + full, count - full)
    return pd.DataFrame(placed, columns=["length", "first_piece", "first_window", "stacked", "offset"]), windows


def assign_windows(pieces: DataFrame, window: int = WINDOW) -> tuple[DataFrame, int]:
    """Add ``sequence_id`` and ``offset`` to stored ``token_pieces``; also return the number of sequences.

    Sequences are filled from offset 0 without gaps and numbered from 0. The driver
    holds one count for each length and the placement runs that follow from them.
    """
    numbers = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counted = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "packing-counts")
    before = stored(
        counted.select("length", "part", F.coalesce(F.sum("n").over(numbers), F.lit(0)).alias("before")), "packing-numbers"
    )
    totals = {row["length"]: row["n"] for row in counted.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan, windows = best_fit_decreasing(totals, window)
    keys = plan["length"].to_numpy() * (1 << 48) + plan["first_piece"].to_numpy()
    order = np.argsort(keys)
    keys, columns = keys[order], {name: plan[name].to_numpy()[order] for name in plan}

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        length, number = lengths.to_numpy().astype(np.int64), numbers.to_numpy()
        run = np.searchsorted(keys, length * (1 << 48) + number, "right") - 1
        inside = number - columns["first_piece"][run]
        stacked = columns["stacked"][run]
        return pd.DataFrame(
            {
                "sequence_id": columns["first_window"][run] + inside // stacked,
                "offset": columns["offset"][run] + inside % stacked * length,
            }
        )

    joined = pieces.join(before, ["length", "part"])
    placed = joined.withColumn("place", place("length", F.col("before") + F.col("nth")))
    return placed.select("*", "place.*").drop("part", "nth", "before", "place"), windows


def pack_documents(documents: DataFrame, ranks: str, window: int = WINDOW) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens with little padding.

    Takes ``doc_id`` and ``text``; other columns are ignored. Every document's ids end
    with id 0, so a null or empty text gives one piece of one id. Repeated rows and rows
    without doc_id are packed like any other. Returns one row for each piece: ``doc_id``,
    ``start`` (ids of its document before it), ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset`` (its place in the sequence).
    """
    pieces = stored(token_pieces(documents, ranks, window), "packing-pieces")
    placed, _ = assign_windows(pieces, window)
    return placed.select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
