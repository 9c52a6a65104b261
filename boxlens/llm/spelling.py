"""Spelling variants of words, found by asymmetric chunks.

Two words are near when one inserted, deleted or replaced letter turns one into the other.
Every word is cut into two disjoint chunks, of which such an edit always leaves one intact.
The other word offers the grams of its letters by place, and both meet where a gram equals a
chunk at its own place or, if the other word is longer, at most one further. Thousands of
words share a common beginning, so the key also holds the half of the other chunk that the
edit leaves alone. Pairs that meet are verified by their edit distance.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxlens.llm.tables import stored

#: Letters a word needs, and occurrences over all documents.
LEAST_LETTERS, LEAST_COUNT = 7, 2
#: A word is a variant of a near word that is so many times as frequent.
TIMES = 10
#: Quarters of a word: an edit changes one of them, so a chunk and half of the other stay.
PARTS = 4
#: Different words that a task counts before it hands them on.
HELD_WORDS = 200_000

#: Latin-1 bytes of the letters A-Z, a-z and U+00C0 to U+00FF, A-Z in lower case; others part words.
LETTERS = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0xC0 else 0x20 for b in range(256)
)


def words_of(text: str) -> list[bytes]:
    """The runs of letters in ``text``, A-Z in lower case, a byte for each letter (Latin-1)."""
    return text.encode("latin-1", "replace").translate(LETTERS).split()


def count_words(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``: how often each long enough word stands in all whole texts."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()
        for frame in frames:
            for text in frame["text"]:
                held.update(word for word in words_of(text or "") if len(word) >= least_letters)
                if len(held) >= HELD_WORDS:
                    yield counted(held)
                    held.clear()
        if held:
            yield counted(held)

    def counted(held: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": [word.decode("latin-1") for word in held], "n": list(held.values())})

    partial = documents.select(F.col("text").cast("string").alias("text")).mapInPandas(count, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _keys(size: Column, further: int) -> Column:
    """A key without each quarter of a word, taken as if the word had ``size`` letters.

    Letters after the quarter left out stand ``further`` places on.
    """
    keys = []
    for part in range(PARTS):
        begin, end = (F.floor(size * k / PARTS).cast("int") for k in (part, part + 1))
        rest = F.substr("word", end + F.lit(1 + further), size)
        key = F.xxhash64(size, F.lit(part), F.substr("word", F.lit(1), begin), rest)
        keys.append(F.struct(key.alias("key"), F.lit(part).alias("part"), begin.alias("begin")))
    return F.array(*keys)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words that differ by one edit, both ways round.

    Takes different words with their count ``n``.
    """
    size = F.char_length("word")
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.inline(_keys(size, 0)))
    grams = words.select("word", "n", F.explode(F.concat(_keys(size, 0), _keys(size - 1, 1))).alias("at")).select(
        F.col("word").alias("b"), F.col("n").alias("b_n"), F.col("at.key").alias("key")
    )
    longer = F.char_length("b") > F.char_length("a")
    # Beside a repeated letter a longer word meets under several keys, of which the first counts.
    before = F.substr("a", F.col("begin") + 1) == F.substr("b", F.col("begin") + 2)
    met = chunks.join(grams, "key").where((F.col("a") != F.col("b")) & ~(longer & (F.col("part") > 0) & before))
    one_way = F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n"))
    back = F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n"))
    ways = F.when(longer, F.array(one_way, back)).otherwise(F.array(one_way))
    return met.where(F.levenshtein("a", "b") == 1).select(F.inline(ways))


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """``word`` and ``root``: the end of each word's chain of forms.

    Each form is ``TIMES`` as frequent as the word before it and ``most`` is the largest
    count, so chains are short. Every round doubles the distance covered.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    longest = math.log(max(most, LEAST_COUNT) / LEAST_COUNT, TIMES) + 1
    for _ in range(math.ceil(math.log2(longest))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("end"))
        joined = roots.join(onward, "root", "left")
        roots = stored(joined.select("word", F.coalesce("end", "root").alias("root")), "spelling-roots")
    return roots


def spelling_variants(
    documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, times: int = TIMES
) -> DataFrame:
    """Group the spelling variants of the words in ``text``; other columns are ignored.

    Returns for each word of at least ``least_letters`` letters and ``least_count``
    occurrences: ``word``, ``form`` (the near word of largest count, ties to the smallest in
    code-point order, if it is ``times`` as frequent; else null), ``root`` (the last form
    reached from the word, itself if it has none), ``n`` (occurrences), ``n_near`` (near words)
    and ``form_n`` (occurrences of the form). Null texts hold no words; repeated rows count
    again; no documents give no rows.
    """
    words = stored(count_words(documents, least_letters, least_count), "spelling-words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    frequent = -F.col("best.less") >= times * F.col("n")
    known = stored(
        words.join(best, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = _roots(known.where("form is not null"), known.agg(F.max("n")).first()[0] or 0)
    rooted = known.join(roots, "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
