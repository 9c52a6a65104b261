"""Byte-level BPE encoding and decoding as DuckDB queries inside Spark tasks.

Each task holds the vocabulary in an in-process DuckDB database. Words that the task has
not met yet become rows of word, position and token, starting with single bytes. A
recursive query joins neighbours with the merge table and contracts each word's leftmost
pair of the lowest rank until no word has a pair left. Decoding joins token ids with the
vocabulary and aggregates their bytes in order.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from boxlens.llm.tables import map_texts
from boxlens.llm.tokens import SPLIT_PATTERN, pieces, read_ranks

#: Words of one query, texts encoded together and tokens decoded together.
WORDS, TEXTS, TOKENS = 20_000, 200, 500_000
#: Encoded pieces and words that a worker keeps.
KEPT_PIECES, KEPT_WORDS = 500_000, 500_000
#: Words of more bytes go to the tokenizer library: the recursion takes a step for each merge.
LONG_WORD = 1000

ENCODE_WORDS = """
WITH RECURSIVE state(word, pos, id, done) AS (
  SELECT word, pos, id, false FROM bytes_given
  UNION ALL (
    WITH near AS (
      SELECT word, pos, id,
        CASE WHEN lead(word) OVER beside = word THEN lead(id) OVER beside END AS next,
        CASE WHEN lag(word) OVER beside = word THEN lag(pos) OVER beside END AS before
      FROM state WHERE NOT done WINDOW beside AS (ORDER BY pos)
    ), pairs AS (
      SELECT near.*, merges.id::BIGINT * 4294967296 + pos AS pair
      FROM near LEFT JOIN merges ON merges.first = near.id AND merges.second = near.next
    ), lowest AS (SELECT word, min(pair) AS pair FROM pairs GROUP BY word)
    SELECT word, pos, CASE WHEN pairs.pair = lowest.pair THEN (lowest.pair // 4294967296)::INTEGER ELSE id END, lowest.pair IS NULL
    FROM pairs JOIN lowest USING (word)
    WHERE lowest.pair IS NULL OR before IS NULL OR before <> lowest.pair % 4294967296
  )
)
SELECT word, id FROM state WHERE done ORDER BY word, pos
"""
DECODE_TEXTS = """
SELECT text, unhex(string_agg(hexes, '' ORDER BY pos)) AS decoded
FROM ids_given JOIN tokens USING (id) GROUP BY text
"""


class BytePairs:
    """Encodes and decodes with one vocabulary file of ranks."""

    def __init__(self, path: str):
        import duckdb
        import pyarrow as pa
        import regex
        import tiktoken

        ranks = read_ranks(path)
        self._arrow, self._split = pa.table, regex.compile(SPLIT_PATTERN).findall
        self._long = tiktoken.Encoding("ranks", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        self._bytes = np.array([ranks[bytes([value])] for value in range(256)], np.int32)
        self.decimals = np.array([str(rank) for rank in range(max(ranks.values()) + 1)], object)
        self._known: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        merges = [
            (ranks[token[:cut]], ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        self._table("merges", dict(zip(("first", "second", "id"), np.array(merges, np.int32).reshape(-1, 3).T)))
        self._table("tokens", {"id": list(ranks.values()), "hexes": [token.hex() for token in ranks]})

    def _table(self, name: str, columns: dict) -> None:
        self._db.register("given", self._arrow(columns))
        self._db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self._db.unregister("given")

    def _query(self, sql: str, name: str, columns: dict) -> dict:
        self._db.register(name, self._arrow(columns))
        found = self._db.sql(sql).fetchnumpy()
        self._db.unregister(name)
        return found

    def _encode_words(self, words: Sequence[str]) -> Iterator[bytes]:
        for begin in range(0, len(words), WORDS):
            raw = [word.encode("utf-8") for word in words[begin : begin + WORDS]]
            sizes = [len(word) if len(word) <= LONG_WORD else 0 for word in raw]
            data = np.frombuffer(b"".join(word for word, size in zip(raw, sizes) if size), np.uint8)
            rows = {
                "word": np.repeat(np.arange(len(raw), dtype=np.int32), sizes),
                "pos": np.arange(len(data), dtype=np.int32),
                "id": self._bytes[data],
            }
            found = self._query(ENCODE_WORDS, "bytes_given", rows)
            ids = np.asarray(found["id"]).astype("<u4")
            ends = np.searchsorted(np.asarray(found["word"]), np.arange(len(raw)), "right").tolist()
            for word, size, first, end in zip(raw, sizes, [0, *ends], ends):
                yield ids[first:end].tobytes() if size else array("I", self._long.encode_ordinary(word.decode())).tobytes()

    def _encode_pieces(self, texts: Sequence[str]) -> list[bytes]:
        split = [self._split(text) for text in texts]
        if len(self._words) > KEPT_WORDS:
            self._words = {}
        ids = self._words
        words = [word for word in {word for found in split for word in found} if word not in ids]
        ids.update(zip(words, self._encode_words(words)))
        return [b"".join(map(ids.__getitem__, found)) for found in split]

    def encode(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text, without special tokens; a null text has none."""
        for begin in range(0, len(texts), TEXTS):
            cut = [pieces(text or "") for text in texts[begin : begin + TEXTS]]
            if len(self._known) > KEPT_PIECES:
                self._known = {}
            new = [piece for piece in {piece for _, *rest in cut for piece in rest} if piece not in self._known]
            found = self._encode_pieces([" " + piece for piece in new] + [first for first, *_ in cut])
            self._known.update(zip(new, found))
            for first, (_, *rest) in zip(found[len(new) :], cut):
                yield np.frombuffer(first + b"".join(map(self._known.__getitem__, rest)), "<u4")

    def decode(self, ids: Iterable[np.ndarray]) -> Iterator[bytes]:
        """The bytes that each sequence of ids stands for."""
        held: list[np.ndarray] = []
        for sequence in ids:
            held.append(sequence)
            if sum(map(len, held)) >= TOKENS:
                yield from self._decode(held)
                held = []
        yield from self._decode(held)

    def _decode(self, held: list[np.ndarray]) -> Iterator[bytes]:
        sizes = [len(sequence) for sequence in held]
        if sum(sizes):
            rows = {"text": np.repeat(np.arange(len(held)), sizes), "pos": np.arange(sum(sizes)), "id": np.concatenate(held)}
            found = self._query(DECODE_TEXTS, "ids_given", rows)
            decoded = dict(zip(np.asarray(found["text"]).tolist(), found["decoded"]))
        else:
            decoded = {}
        for text in range(len(held)):
            yield bytes(decoded.get(text, b""))


@lru_cache(maxsize=1)
def byte_pairs(path: str) -> BytePairs:
    """The worker's own instance, kept from task to task."""
    return BytePairs(path)


def encode_texts(documents: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of each row's whole ``text``; null texts have none."""

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = byte_pairs(ranks)
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "ids": list(pairs.encode(frame["text"].tolist()))})

    return map_texts(documents, encode, "ids array<int>")


def token_digests(documents: DataFrame, ranks: str) -> DataFrame:
    """Encode whole texts, decode the ids again and describe both results.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns for each row
    ``n_tokens``, ``ids_sha256`` over the decimal ids joined by commas, and
    ``decoded_sha256`` over the decoded bytes. A null text counts as empty. Repeated rows
    and rows without doc_id are encoded like any other.
    """

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = byte_pairs(ranks)
        for frame in frames:
            for begin in range(0, len(frame), TEXTS):
                part = frame.iloc[begin : begin + TEXTS]
                ids = list(pairs.encode(part["text"].tolist()))
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"].to_numpy(),
                        "n_tokens": [len(sequence) for sequence in ids],
                        "ids_sha256": [hashlib.sha256(",".join(pairs.decimals[s].tolist()).encode()).hexdigest() for s in ids],
                        "decoded_sha256": [hashlib.sha256(text).hexdigest() for text in pairs.decode(ids)],
                    }
                )

    return map_texts(documents, digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")
