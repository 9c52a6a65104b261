"""Token ids of whole texts with a byte-level BPE vocabulary given as a rank file."""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

#: The split pattern of byte-level BPE: each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pieces a worker keeps, and the longest piece worth keeping.
KEPT_PIECES, KEPT_CHARS = 600_000, 48
_LOOSE_SPACE = re.compile(r" (?!\S)")
_PIECE_START = re.compile(r" (?=\S)")


def pieces(text: str) -> list[str]:
    """Cut ``text`` before each space that precedes a non-space; those spaces are left out.

    The split pattern never matches across such a place, so the pieces, each with its
    space, encode to the same ids as the whole text. Texts hold the same pieces again
    and again.
    """
    return _PIECE_START.split(text) if _LOOSE_SPACE.search(text) else text.split(" ")


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary: each token's bytes, in base64, and its rank, which is its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder(dict):
    """Encodes texts; as a dictionary it holds the ids of pieces that follow a space."""

    def __init__(self, path: str):
        import tiktoken

        super().__init__()
        bpe = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
        self._encode = bpe.encode_ordinary
        self._marks = {mark: array("I", self._encode(mark)).tobytes() for mark in ",."}

    def __missing__(self, piece: str) -> bytes:
        if piece[-1:] in self._marks and piece[:-1].isalpha():  # a word and its mark are encoded apart
            ids = self[piece[:-1]] + self._marks[piece[-1]]
        else:
            ids = array("I", self._encode(" " + piece)).tobytes()
        if len(piece) <= KEPT_CHARS:
            self[piece] = ids
        return ids

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text as unsigned 32-bit numbers, without special tokens; null is empty."""
        for text in texts:
            if len(self) > KEPT_PIECES:
                self.clear()
            first, *rest = pieces(text or "")
            yield array("I", self._encode(first)).tobytes() + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The worker's own encoder, kept from task to task."""
    return Encoder(path)
