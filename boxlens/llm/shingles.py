"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once.

A word is a run of bytes other than the space and ``\\t`` to ``\\r``, with A-Z in
lower case. A text's set holds its distinct shingles of five consecutive words; a
text of one to four words has its whole sequence as the only shingle, and a text
without words has an empty set. Two shingles share a hash by chance about once in
2^64 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

WORDS = 5
#: Bytes hashed at once; a batch's temporary arrays take about forty times as much.
BATCH_BYTES = 1 << 20

_SEPARATORS = np.zeros(256, bool)
_SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True
_random = np.random.default_rng(20240607)
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_BYTE_VALUES[_SEPARATORS] = 0
_PLACES = _random.integers(1, 1 << 63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value's bits over the whole word, one to one."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, kept for the longest batch so far."""

    up = np.ones(0, np.uint64)
    down = np.ones(0, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * BATCH_BYTES)
            cls.up, cls.down = _powers(_BASE, size), _powers(_INVERSE, size)
        return cls.up[:n], cls.down


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and its hash."""
    raw = np.frombuffer(data, np.uint8)
    apart = _SEPARATORS[raw]
    starts = np.flatnonzero(~apart & np.concatenate(([True], apart[:-1])))
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    up, down = _Powers.get(len(raw))
    return starts, mix(np.add.reduceat(_BYTE_VALUES[raw] * up, starts) * down[starts])


def _sets(words: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; ``ends``: where its words end."""
    sums = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for k in range(WORDS):
        sums += words[k : k + len(sums)] * _PLACES[k]
    sums = mix(sums)
    begin = 0
    for end in ends.tolist():
        n = end - begin
        if n >= WORDS:
            yield np.unique(sums[begin : end - WORDS + 1])
        elif n:
            yield mix((words[begin:end] * _PLACES[:n]).sum(keepdims=True) + np.uint64(n))
        else:
            yield np.zeros(0, np.uint64)
        begin = end


def shingle_sets(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """For each text its set as sorted hashes; a null text has an empty set."""
    held: list[bytes] = []
    size = 0
    for text in texts:
        held.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(held[-1]) + 1
        if size >= BATCH_BYTES:
            yield from _batch(held)
            held, size = [], 0
    yield from _batch(held)


def _batch(held: list[bytes]) -> Iterator[np.ndarray]:
    if held:
        starts, hashes = word_hashes(b"\n".join(held))
        ends = np.cumsum([len(x) + 1 for x in held])
        yield from _sets(hashes, np.searchsorted(starts, ends))
