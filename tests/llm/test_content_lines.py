"""Quality rules and line labels against plain Python on texts made up for these tests."""

import itertools
import random
import re

import numpy as np
import pytest

from boxlens.llm.content_lines import CHAIN, FEATURES, LineField, content_quality, repeated_words

SCHEMA = "doc_id long, text string, quality string, kept long"
LABELS = "doc_id long, quality int, text string"


def _texts():
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(300)]
    clean = ["\n".join(" ".join(draw.choices(words, k=12)) + "." for _ in range(draw.randint(5, 9))) for _ in range(60)]
    spam = ["\n".join(" ".join(word.upper() + "##$" for word in draw.choices(words, k=12)) for _ in range(7)) for _ in range(60)]
    odd = [None, "", " \n\n ", "one", "a b c " * 40, "x\n" * 60, "l" * 100_000, "\x1c \x85 　 é\r\n é\r\n é\n"]
    return clean, spam, odd + clean[:2]


def _measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[at : at + 3]) for at in range(len(words) - 2)]
    again = {at + shift for at, window in enumerate(windows) if windows.count(window) > 1 for shift in range(3)}
    failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed


def test_measures_match_brute_force_and_spam_goes(spark):
    clean, spam, odd = _texts()
    texts = clean + spam + odd
    documents = spark.createDataFrame([(i, text, "clash", 1) for i, text in enumerate(texts)], SCHEMA).repartition(3)
    labels = spark.createDataFrame([(i, int(i < 60), "clash") for i in range(0, 120, 2)], LABELS)
    got = {row["doc_id"]: row for row in content_quality(documents, labels).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert tuple(got[i])[1:7] == _measures(text), text
        assert not (got[i]["base_failed"] and got[i]["kept"])
    assert all(got[i]["kept"] for i in range(60) if not got[i]["base_failed"])
    assert not any(got[i]["kept"] for i in range(60, 120))


def test_without_labels_the_rules_decide(spark):
    documents = spark.createDataFrame([(1, " ".join(map(str, range(60))), "", 1), (1, "short", "", 1), (None, None, "", 1)], SCHEMA)
    got = content_quality(documents, spark.createDataFrame([], LABELS)).collect()
    assert sorted((row["n_words"], row["kept"]) for row in got) == [(0, False), (1, False), (60, True)]
    assert content_quality(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], LABELS)).collect() == []


def _field(seed):
    random_state = np.random.default_rng(seed)
    field = LineField()
    field.weights, field.moves = random_state.standard_normal(FEATURES), random_state.standard_normal((2, 2))
    return field, random_state


def _score(field, scores, labels):
    return sum(s for s, label in zip(scores, labels) if label) + sum(field.moves[a, b] for a, b in zip(labels, labels[1:]))


@pytest.mark.parametrize("seed", range(8))
def test_decoding_finds_the_best_of_all_labellings(seed):
    field, draw = _field(seed)
    lines = draw.standard_normal((seed + 1, FEATURES))
    scores = lines @ field.weights
    best = max(itertools.product((0, 1), repeat=len(lines)), key=lambda labels: _score(field, scores, labels))
    assert field.labels(lines).astype(int).tolist() == list(best)


def test_expected_labels_match_the_sum_over_all_labellings(monkeypatch):
    monkeypatch.setattr("boxlens.llm.content_lines.CHAIN", 6)
    field, draw = _field(1)
    lines = draw.standard_normal((1, 6, FEATURES))
    every = list(itertools.product((0, 1), repeat=6))
    chance = np.exp([_score(field, lines[0] @ field.weights, labels) for labels in every])
    chance /= chance.sum()
    content, moved = field._expected(lines)
    assert np.allclose(content[0], chance @ np.array(every))
    assert np.isclose(moved[0, 1], sum(p * sum(x < y for x, y in zip(labels, labels[1:])) for p, labels in zip(chance, every)))


def test_runs_of_one_word_repeat():
    assert [repeated_words([b"a"] * n) for n in range(6)] == [0, 0, 0, 0, 4, 5]
    assert CHAIN > 1
