"""Differences between sources against plain Python on texts made up for these tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from boxlens.llm.source_divergence import prices, source_divergence

SCHEMA = "lang string, source string, text string, term string, id long"


def _rows():
    draw = random.Random(9)
    words = ["".join(draw.choices("abÄß", k=draw.randint(1, 3))) for _ in range(40)]
    rows = []
    for lang in ("en", "de", None):
        for source in ("s1", "s2", "s10", None):
            for _ in range(draw.randint(1, 12)):
                rows.append((lang, source, "-7".join(draw.choices(words[: draw.randint(5, 40)], k=30)), "clash", 1))
    rows += rows[:5]
    return rows + [("en", "no terms", None, None, None), ("en", "no letters", "1 2 3", None, None), ("fr", "alone", "a b", None, None)] + [
        ("it", "rare", "x", None, None),
        ("it", "rare too", "y", None, None),
    ]


def _expected(rows, least_documents, top_terms):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text, *_ in rows:
        lang, source, lower = lang or "", source or "", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lower)
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = set()
    for lang, found in documents.items():
        kept = [term for term, n in found.items() if n >= least_documents]
        sources = sorted(source for of, source in counts if of == lang)
        price = {}
        for of in [*sources, ...]:
            held = sum((counts[lang, s] for s in sources), Counter()) if of is ... else counts[lang, of]
            total = sum(held[term] for term in kept) + 5 * len(kept)
            price[of] = {term: 1 + 10**9 * (held[term] + 5) // total for term in kept}
        for source in sources:
            pairs = [(sum(abs(price[source][t] - price[s][t]) for t in kept), s) for s in sources if s != source]
            terms = [(price[source][t] - price[...][t], t) for t in kept if counts[lang, source][t]]
            terms = sorted(((n, t) for n, t in terms if n > 0), key=lambda x: (-x[0], x[1].encode()))[:top_terms]
            for part, ranked in (("pair", sorted(pairs, key=lambda x: (-x[0], x[1].encode()))), ("term", terms)):
                out |= {(lang, source, part, item, n, rank) for rank, (n, item) in enumerate(ranked, start=1)}
    return out


def test_divergence_matches_brute_force(spark):
    rows = _rows()
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    expected = _expected(rows, 3, 4)
    for block_terms in (5, 1000):
        got = source_divergence(documents, least_documents=3, top_terms=4, block_terms=block_terms).collect()
        assert {tuple(row) for row in got} == expected and len(got) == len(expected)


def test_prices_are_exact_for_large_counts():
    counts, totals = [0, 7, 10**14, 8 * 10**15], [8 * 10**15 + 5] * 4
    assert prices(np.array(counts), np.array(totals)).tolist() == [1 + 10**9 * (n + 5) // t for n, t in zip(counts, totals)]


def test_no_documents_have_no_sources(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
