"""Quality rules for documents, the last of them a labelling of their lines.

Simple measures of a text's words and lines rule out short and repetitive ones. For the
others a linear-chain conditional random field marks each line as content or boilerplate:
Viterbi decoding finds the most likely labels of all lines together, so a line's neighbours
count as well as its characters. A document whose words stand mostly in content lines stays.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxlens.llm.folds import held_out
from boxlens.llm.tables import map_texts

#: Labelled documents the field is fitted on at most, and lines taken from each.
SAMPLE, SAMPLE_LINES = 5_000, 40
FOLDS, HELD_FOLD = 5, 0
#: A text needs so many words, and a smaller share of them in repeated windows.
LEAST_WORDS, REPEATED_SHARE = 50, 0.5
#: Share of the words that must stand in content lines.
CONTENT_SHARE = 0.5
SYMBOLS, SPACES = b"#*$%&|<>", b" \t\n\v\f\r"
#: Lines of a chain in training.
CHAIN = 32

#: Kinds of bytes: other marks, space, upper case, lower case and non-ASCII, digits, sentence marks, symbols.
_KINDS = np.zeros(256, np.int64)
for _kind, _bytes in enumerate((SPACES, range(65, 91), [*range(97, 123), *range(128, 256)], range(48, 58), b".,;:?'\"", SYMBOLS), start=1):
    _KINDS[list(_bytes)] = _kind
KINDS = 7
FEATURES = 9
SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_words long"
)


def repeated_words(words: Sequence[bytes]) -> int:
    """Words that stand in a window of three words which the text holds more than once."""
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    if len(numbers) > len(words) - 3:
        return 0
    _, pairs = np.unique(codes[:-2] * len(numbers) + codes[1:-1], return_inverse=True)
    _, window, times = np.unique(pairs * len(numbers) + codes[2:], return_inverse=True, return_counts=True)
    again = np.zeros(len(words), bool)
    for shift in range(3):
        again[shift : len(words) - 2 + shift] |= times[window] > 1
    return int(again.sum())


def line_features(lines: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each line with a word: shares of kinds of characters and measures of its words; and its words."""
    n, raw = len(lines), np.frombuffer(b"".join(lines), np.uint8)
    size = np.fromiter(map(len, lines), np.int64, n)
    kinds = np.bincount(np.repeat(np.arange(n) * KINDS, size) + _KINDS[raw], minlength=n * KINDS).reshape(n, KINDS)
    words = np.fromiter((len(line.split()) for line in lines), np.int64, n)
    size, seen = np.maximum(size, 1), set()
    repeated = [line in seen or seen.add(line) is not None for line in lines]
    marks = kinds[:, [0, 5, 6]] / np.maximum(words, 1)[:, None]
    return np.column_stack(
        [
            np.ones(n),
            np.sqrt(kinds[:, 2] / np.maximum(1, kinds[:, 2] + kinds[:, 3])),
            np.sqrt(kinds[:, 4] / size),
            np.minimum(marks, 3),
            np.minimum(size / np.maximum(words, 1), 30) / 10,
            np.log1p(words) / 5,
            repeated,
        ]
    ), words


class LineField:
    """A linear-chain conditional random field with two labels, 1 for content."""

    def __init__(self) -> None:
        self.weights = np.zeros(FEATURES)
        self.moves = np.zeros((2, 2))  # from label, to label

    def fit(self, lines: np.ndarray, labels: np.ndarray, steps: int = 200, rate: float = 0.1, penalty: float = 1e-3) -> None:
        """Climb the likelihood of the labels of consecutive lines, dealt into chains of equal length.

        The last chain is filled up from the first lines.
        """
        chains = -(-len(lines) // CHAIN)
        at = np.arange(chains * CHAIN).reshape(chains, CHAIN) % len(lines)
        x, y = lines[at], labels[at].astype(int)
        seen = np.zeros((2, 2))
        np.add.at(seen, (y[:, :-1], y[:, 1:]), 1)
        first = second = np.zeros(FEATURES + 4)
        for step in range(1, steps + 1):
            content, moved = self._expected(x)
            slope = np.append(np.einsum("ct,ctf->f", y - content, x), seen - moved) / at.size
            slope -= penalty * np.append(self.weights, self.moves)
            first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
            change = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
            self.weights = self.weights + change[:FEATURES]
            self.moves = self.moves + change[FEATURES:].reshape(2, 2)

    def _expected(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance that each line is content, and expected moves between labels (forward-backward)."""
        score = np.clip(x @ self.weights, -30, 30)
        local = np.stack([np.exp(-np.maximum(score, 0)), np.exp(np.minimum(score, 0))], axis=2)
        moves = np.exp(self.moves - self.moves.max())
        ahead, behind = np.empty_like(local), np.ones_like(local)
        ahead[:, 0] = local[:, 0]
        for t in range(1, CHAIN):
            ahead[:, t] = ahead[:, t - 1] @ moves * local[:, t]
            ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
        for t in range(CHAIN - 2, -1, -1):
            behind[:, t] = (behind[:, t + 1] * local[:, t + 1]) @ moves.T
            behind[:, t] /= behind[:, t].sum(axis=1, keepdims=True)
        both = ahead * behind
        pairs = ahead[:, :-1, :, None] * moves * (behind * local)[:, 1:, None, :]
        return (both[..., 1] / both.sum(axis=2)), (pairs / pairs.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))

    def labels(self, lines: np.ndarray) -> np.ndarray:
        """The most likely labels of a text's lines together (Viterbi)."""
        (bb, bc), (cb, cc) = self.moves.tolist()
        boilerplate, content, came = 0.0, 0.0, []
        for at, score in enumerate((lines @ self.weights).tolist()):
            if at:
                from_b, from_c = content + cb > boilerplate + bb, content + cc >= boilerplate + bc
                came.append((from_b, from_c))
                boilerplate, content = (
                    content + cb if from_b else boilerplate + bb,
                    content + cc if from_c else boilerplate + bc,
                )
            content += score
        label, out = int(content >= boilerplate), []
        for step in reversed(came):
            out.append(label)
            label = int(step[label])
        return np.array([*out, label][::-1][: len(lines)], bool)


def _text_lines(text: str | None) -> list[bytes]:
    """Lines that hold a word."""
    return [line for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n") if line.strip()]


def fit_line_field(documents: DataFrame, labels: DataFrame) -> LineField | None:
    """Learn the field from documents labelled good or bad in ``quality``, outside the held-out fold.

    Lines of good documents count as content and those of bad ones as boilerplate. At most
    ``SAMPLE`` documents, chosen by a hash of their id, with ``SAMPLE_LINES`` lines spread over
    each are used; they follow each other in that order, so labels change along the chains.
    Without documents of both kinds there is no field.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out("doc_id", FOLDS, HELD_FOLD)).select("doc_id", "quality")
    chosen = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)

    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            found, _ = line_features(_text_lines(text))
            out.append(found[:: max(1, len(found) // SAMPLE_LINES)][:SAMPLE_LINES].ravel())
        return pd.Series(out, dtype=object)

    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    sample = texts.select(F.xxhash64("doc_id").alias("place"), "quality", described("text").alias("lines")).toPandas()
    sample = sample[sample["lines"].map(len) > 0].sort_values("place", kind="stable")
    if sample["quality"].nunique() < 2:
        return None
    lines = [np.asarray(found).reshape(-1, FEATURES) for found in sample["lines"]]
    field = LineField()
    field.fit(np.concatenate(lines), np.repeat(sample["quality"].to_numpy(), list(map(len, lines))))
    return field


def measure(text: str | None, field: LineField | None) -> tuple:
    """The columns of ``SCHEMA`` for one text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words, lines = raw.split(), _text_lines(text)
    n, again = len(words), repeated_words(words)
    failed = n < LEAST_WORDS or again > REPEATED_SHARE * n
    content = n
    if field and lines:
        found, held = line_features(lines)
        content = int(held[field.labels(found)].sum())
    return (
        n,
        len(text or "") - len(raw) + len(raw.translate(None, SPACES)),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        again,
        failed,
        not failed and content >= CONTENT_SHARE * n,
        content,
    )


def content_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Measure every document and decide whether it stays.

    Takes ``doc_id`` and ``text`` of the documents and ``doc_id`` and ``quality`` of the labels;
    other columns are ignored. Words are parted by white space. Returns ``doc_id``, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (see :func:`repeated_words`), ``base_failed`` (too few words, or too many
    repeated), ``kept`` (false if the rules failed or the words stand mostly in boilerplate) and
    ``content_words``. Null and empty texts have no words and go. Repeated rows and rows
    without doc_id are measured like any other. Without labels of both kinds all lines are content.
    """
    field = fit_line_field(documents, labels)
    names = ["doc_id", *(column.split()[0] for column in SCHEMA.split(", "))]

    def measured(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(doc_id, *measure(text, field)) for doc_id, text in zip(frame["doc_id"], frame["text"])]
            yield pd.DataFrame(rows, columns=names)

    return map_texts(documents, measured, SCHEMA)
