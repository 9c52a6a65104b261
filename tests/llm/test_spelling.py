"""Spelling variants against plain Python on words made up for these tests."""

import random
import re
from collections import Counter

from boxlens.llm.spelling import spelling_variants

SCHEMA = "word string, text string, near long"
ODD_TEXTS = [None, "", "   ", "12 34", "a", "aaaaaaa aaaaaaaa AAAAAAA aaaaaaaa", "×÷ÀÿÉÉÉÉ ×÷àÿÉÉÉÉ ×÷ÀÿÉÉÉÉ", "w" * 300 + " " + "w" * 301]


def _texts():
    draw = random.Random(3)
    words = ["".join(draw.choices("abé", k=draw.randint(5, 9))) for _ in range(60)]
    times = [draw.choice([1, 2, 3, 25, 300]) for _ in words]
    chain = "lantern " * 50 + "lanterm " * 20 + "lamterm " * 8 + "zamterm " * 3
    bag = [word.upper().replace("É", "é") if draw.random() < 0.2 else word for word, n in zip(words, times) for _ in range(n)]
    draw.shuffle(bag)
    return ODD_TEXTS + ["-".join(bag[at : at + 50]) for at in range(0, len(bag), 50)] + ["w" * 301, "w" * 300, chain]


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:at] + b[at + 1 :] == a for at in range(len(b)))


def _expected(texts, least_letters, least_count, times):
    found = Counter()
    for text in texts:
        lower = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        found.update(word for word in re.findall("[A-Za-zÀ-ÿ]+", lower) if len(word) >= least_letters)
    n = {word: k for word, k in found.items() if k >= least_count}
    near = {word: [other for other in n if _one_edit(word, other)] for word in n}
    best = {word: min(others, key=lambda other: (-n[other], other)) for word, others in near.items() if others}
    forms = {word: form for word, form in best.items() if n[form] >= times * n[word]}
    out = set()
    for word in n:
        root = word
        while root in forms:
            root = forms[root]
        out.add((word, forms.get(word), root, n[word], len(near[word]), n.get(forms.get(word))))
    return out


def test_variants_match_brute_force(spark):
    texts = _texts()
    documents = spark.createDataFrame([("clash", text, 1) for text in texts], SCHEMA).repartition(3)
    for given in ({"least_letters": 7, "least_count": 2, "times": 10}, {"least_letters": 2, "least_count": 1, "times": 2}):
        got = {tuple(row) for row in spelling_variants(documents, **given).collect()}
        assert got == _expected(texts, **given)
    assert ("zamterm", "lamterm", "lantern", 3, 1, 8) in got


def test_no_documents_have_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []
