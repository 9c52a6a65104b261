"""Licence notices in whole texts, exact and with a few changed characters.

Texts are reduced to their words in lower case. A notice that may hold ``k`` edits is cut
into ``k + 1`` seeds, one of which must then stand in the text unchanged; around each place
of a seed, a pattern with bounded errors checks the whole notice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxlens.llm.tables import map_texts

#: Phrases whose exact places are counted, and the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further short notices that are searched with errors, as the phrases are.
NOTICES = PHRASES | {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "boost software license": "boost",
    "creative commons attribution": "cc-by",
}
#: A notice may hold one edit for so many characters.
CHARACTERS_AN_EDIT = 10
SPANS = "array<struct<label: string, first_word: long, n_words: long, edits: int>>"
SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    f"spans {SPANS}"
)

_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)


def words_only(text: str | None) -> bytes:
    """The text's words in lower case, each after one space, with a space at the end."""
    return b" " + b" ".join([*(text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split(), b""])


def places(needle: bytes, text: bytes) -> Iterator[int]:
    at = text.find(needle)
    while at >= 0:
        yield at
        at = text.find(needle, at + 1)


class Notice:
    """One notice with its seeds and its pattern."""

    def __init__(self, phrase: str, label: str):
        import regex

        self.phrase, self.label, self.edits = phrase.encode(), label, len(phrase) // CHARACTERS_AN_EDIT
        cuts = [len(phrase) * k // (self.edits + 1) for k in range(self.edits + 2)]
        self.seeds = [(begin, self.phrase[begin:end]) for begin, end in zip(cuts, cuts[1:])]
        self.pattern = regex.compile(rb"(?be)(?<= )(?:%b){e<=%d}(?= )" % (self.phrase, self.edits))

    def find(self, text: bytes) -> dict[tuple[int, int], int]:
        """Edits of each span of ``text`` that matches, with whole words at both ends."""
        found = {}
        for begin, seed in self.seeds:
            for at in places(seed, text):
                low = max(0, at - begin - self.edits - 1)
                match = self.pattern.search(text, low, at - begin + len(self.phrase) + self.edits + 1)
                if match:
                    found[match.span()] = sum(match.fuzzy_counts)
        return found


def _search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    notices = [Notice(phrase, label) for phrase, label in NOTICES.items()]
    exact = {b" " + phrase.encode() + b" ": label for phrase, label in PHRASES.items()}
    columns = ["doc_id", *(x.split()[0] for x in SCHEMA.split(", ")[:8])]
    for frame in frames:
        rows = []
        for doc_id, text in zip(frame["doc_id"], frame["text"]):
            words = words_only(text)
            spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 0x20)
            base = [
                (int(first), label)
                for phrase, label in exact.items()
                for first in np.searchsorted(spaces, np.fromiter(places(phrase, words), int))
            ]
            spans, score = [], 0.0
            for notice in notices:
                found = notice.find(words)
                firsts = np.searchsorted(spaces, [begin for begin, _ in found]) - 1
                for first, ((begin, end), edits) in zip(firsts.tolist(), found.items()):
                    spans.append((notice.label, first, words.count(b" ", begin, end) + 1, edits))
                    score = max(score, 1 - edits / len(notice.phrase))
            labels = {label for _, label in base}
            rows.append(
                (
                    doc_id,
                    len(spaces) - 1,
                    len(base),
                    min(base)[0] if base else None,
                    max(base)[0] if base else None,
                    ",".join(sorted(labels)),
                    ",".join(sorted(labels | {x[0] for x in spans})),
                    score,
                    sorted(spans, key=lambda x: x[1:]),
                )
            )
        out = pd.DataFrame(rows, columns=columns)
        yield out.astype({"first_word": "Int64", "last_word": "Int64"})


def license_notices(documents: DataFrame) -> DataFrame:
    """Find licence notices in every document.

    Takes ``doc_id`` and ``text``; other columns are ignored. Words are runs of ASCII
    letters and digits and of all other characters beyond ASCII; a null text has none.
    Returns for each row ``n_words``; ``n_base``, the places where a phrase stands exactly,
    with ``first_word`` and ``last_word``, the smallest and largest word they start at, and
    ``base_labels``; ``labels``, which also hold those of notices found with edits;
    ``score``, one less the share of edited characters in the best match, or 0; and
    ``spans``. Repeated rows and rows without doc_id are searched like any other.
    """
    return map_texts(documents, _search, SCHEMA)
