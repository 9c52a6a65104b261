"""How the word use of sources differs from each other and from their language as a whole.

Every source of a language gives each of the language's terms a price: its smoothed share
of the source's terms, in billionths. Each source's counts are held as arrays sorted by term
number. For every two sources of a language one merge of these arrays adds up how far their
prices lie apart: for terms of both, terms of one only, and terms of neither. Terms are dealt
into blocks, so that an array stays small however many terms a language has.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxlens.llm.tables import stored

#: Documents of a language that must hold a term, and terms reported for each source.
LEAST_DOCUMENTS, TOP_TERMS = 30, 50
#: Occurrences added to each term's count, and the price of all terms together.
SMOOTHING, SCALE = 5, 1_000_000_000
#: Terms of a block on average, and counted terms a task holds before it hands them on.
BLOCK_TERMS, HELD_TERMS = 16_384, 200_000

#: Bytes of a term: ASCII letters, in lower case, and all bytes of other characters.
LETTERS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def _count_terms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences of each term, and the texts that hold it, by language and source."""
    n: defaultdict = defaultdict(Counter)
    texts: defaultdict = defaultdict(Counter)

    def counted() -> pd.DataFrame:
        rows = [(*of, term.decode("utf-8", "replace"), k, texts[of][term]) for of, held in n.items() for term, k in held.items()]
        n.clear()
        texts.clear()
        return pd.DataFrame(rows, columns=["lang", "source", "term", "n", "texts"])

    size = 0
    for frame in frames:
        for lang, source, text in zip(frame["lang"], frame["source"], frame["text"]):
            terms = text.encode("utf-8", "replace").translate(LETTERS).split()
            held = n[lang, source]
            size -= len(held)
            held.update(terms)
            size += len(held)
            texts[lang, source].update(set(terms))
            if size >= HELD_TERMS:
                yield counted()
                size = 0
    if size:
        yield counted()


def prices(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """One more than the whole part of ``SCALE`` times the smoothed share ``(count + SMOOTHING) / total``.

    Three steps of long division by thousands keep whole numbers exact up to totals of 9e15.
    """
    rest, out = np.asarray(counts, np.int64) + SMOOTHING, np.int64(0)
    for _ in range(3):
        rest = rest * 1000
        out = out * 1000 + rest // totals
        rest = rest % totals
    return out + 1


@F.pandas_udf(T.LongType())
def price(counts: pd.Series, totals: pd.Series) -> pd.Series:
    return pd.Series(prices(counts.to_numpy(), totals.to_numpy()))


def distance(ids: Sequence, counts: Sequence, totals: Sequence[int], terms: int) -> int:
    """Sum of price differences of two sources over a block of ``terms`` terms.

    ``ids`` and ``counts`` hold the sorted term numbers and the counts of each source. The
    numbers of the shorter array gallop through the longer one.
    """
    if not terms:
        return 0
    short, long = (0, 1) if len(ids[0]) <= len(ids[1]) else (1, 0)
    nothing = [int(prices(0, total)) for total in totals]
    own = [prices(count, total) for count, total in zip(counts, totals)]
    at = np.searchsorted(ids[long], ids[short])
    both = at < len(ids[long])
    both[both] = ids[long][at[both]] == ids[short][both]
    alone = np.ones(len(ids[long]), bool)
    alone[at[both]] = False
    absent = terms - len(ids[short]) - len(ids[long]) + int(both.sum())
    return int(
        np.abs(own[short][both] - own[long][at[both]]).sum()
        + np.abs(own[short][~both] - nothing[long]).sum()
        + np.abs(own[long][alone] - nothing[short]).sum()
        + absent * abs(nothing[0] - nothing[1])
    )


@F.pandas_udf(T.LongType())
def _distances(a: pd.DataFrame, b: pd.DataFrame, terms: pd.Series) -> pd.Series:
    rows = zip(a["ids"], b["ids"], a["counts"], b["counts"], a["total"], b["total"], terms)
    return pd.Series([distance((i, j), (m, n), (t, u), v) for i, j, m, n, t, u, v in rows], dtype="int64")


def _ranked(rows: DataFrame, part: str, most: int | None = None) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))
    ranked = rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked if most is None else ranked.where(F.col("rank") <= most)


def source_divergence(
    documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS, block_terms: int = BLOCK_TERMS
) -> DataFrame:
    """Compare the sources of each language by their use of terms.

    Takes ``lang``, ``source`` and ``text``; other columns are ignored, and nulls count as
    empty. A term is a run of letters, A-Z in lower case, that at least ``least_documents``
    documents of the language hold. Returns ``lang``, ``source``, ``part``, ``item``, ``value``
    and ``rank`` (from 1, by falling value, then by item). In part ``pair`` the item is another
    source of the language and the value how far all prices of the two lie apart; in part
    ``term`` it is a term that the source uses more than the language does, and by how much,
    for the first ``top_terms``. Repeated rows count again. A language without such terms has
    pairs of value 0; a source alone in its language has none; no documents give no rows.
    """
    texts = documents.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    partial = texts.mapInPandas(_count_terms, "lang string, source string, term string, n long, texts long")
    counts = stored(
        partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")), "divergence-counts"
    )
    kept = stored(
        counts.groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("texts").alias("texts"))
        .where(F.col("texts") >= least_documents),
        "divergence-terms",
    )
    blocks = kept.count() // block_terms + 1
    dealt = kept.select("lang", "term", "lang_n", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"))
    numbered = dealt.withColumn("id", F.row_number().over(Window.partitionBy("lang", "block").orderBy("term")))
    used = stored(counts.select("lang", "source", "term", "n").join(numbered, ["lang", "term"]), "divergence-used")

    smoothing = SMOOTHING * F.coalesce("v", F.lit(0))
    langs = kept.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("v"))
    sizes = used.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sources = stored(
        texts.select("lang", "source")
        .distinct()
        .join(sizes, ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .select(
            "lang",
            "source",
            (F.coalesce("n", F.lit(0)) + smoothing).alias("total"),
            (F.coalesce("lang_total", F.lit(0)) + smoothing).alias("lang_total"),
        ),
        "divergence-sources",
    )

    own, q = price("n", "total"), price("lang_n", "lang_total")
    terms = used.join(sources, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), (own - q).alias("value"))

    entries = F.array_sort(F.collect_list(F.struct("id", "n")))
    arrays = used.groupBy("lang", "source", "block").agg(entries.alias("entries"))
    in_block = dealt.groupBy("lang", "block").agg(F.count("*").alias("terms"))
    none = F.array().cast("array<long>")
    array = F.struct(
        "total",
        F.coalesce(F.col("entries.id").cast("array<long>"), none).alias("ids"),
        F.coalesce(F.col("entries.n"), none).alias("counts"),
    )
    rows = stored(
        sources.join(in_block, "lang", "left")
        .join(arrays, ["lang", "source", "block"], "left")
        .select("lang", "source", F.coalesce("block", F.lit(0)).alias("block"), F.coalesce("terms", F.lit(0)).alias("terms"), array.alias("a")),
        "divergence-arrays",
    )
    others = rows.select("lang", "block", F.col("source").alias("other"), F.col("a").alias("b"))
    pairs = rows.join(others, ["lang", "block"]).where(F.col("source") < F.col("other"))
    summed = stored(
        pairs.select("lang", "source", "other", _distances("a", "b", "terms").alias("value"))
        .groupBy("lang", "source", "other")
        .agg(F.sum("value").alias("value")),
        "divergence-pairs",
    )
    both_ways = summed.select("lang", "source", F.col("other").alias("item"), "value").union(
        summed.select("lang", F.col("other").alias("source"), F.col("source").alias("item"), "value")
    )
    return _ranked(both_ways, "pair").union(_ranked(terms.where("value > 0"), "term", top_terms))
