"""Toxic words anywhere in a text, on rows made up for these tests."""

import random

import numpy as np
import pytest

from boxlens.llm import toxicity

SCHEMA = "doc_id long, text string, toxic string, found boolean"
INSULT, INSULT_KANA = "grumblezot", "ばかやろうめ"  # made-up insults


def _rows():
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefghilmnorstu", k=draw.randint(2, 12))) for _ in range(800)]
    kana = "かきくけこさしすせそたちつてとなにぬねのはひふへほ"
    rows, labels = [(0, None, "", True), (0, "", "", True)], []
    for doc_id in range(1, 901):
        toxic = doc_id % 5 == 0
        if doc_id % 3:
            text = draw.choices(words, k=40) + [INSULT] * toxic
            draw.shuffle(text)
            text = " ".join(text)
        else:
            parts = ["".join(draw.choices(kana, k=30)), "".join(draw.choices(kana, k=30))]
            text = (INSULT_KANA if toxic else "").join(parts)
        rows.append((doc_id, text, "", None))
        if doc_id <= 700:
            labels.append((doc_id, int(toxic), "clash"))
    middle = [(1001, " ".join(words[:30] + [f"ab{INSULT}ed"]), "", None), (1002, " ".join(words[:30] + ["abgrumbly", "zotted"]), "", None)]
    return rows + middle, labels


@pytest.fixture(scope="module")
def scores(spark):
    rows, labels = _rows()
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = toxicity.toxicity_scores(documents, spark.createDataFrame(labels, "doc_id long, toxic int, text string"))
    return [tuple(row) for row in found.select("doc_id", "score", "predicted").collect()]


def test_words_inside_words_and_sentences_without_spaces_count(scores):
    assert len(scores) == 904
    by_id = {doc_id: (score, predicted) for doc_id, score, predicted in scores}
    unseen = [doc_id for doc_id in range(701, 901)]
    assert np.mean([by_id[i][1] for i in unseen if i % 5 == 0]) >= 0.9
    assert np.mean([by_id[i][1] for i in unseen if i % 5]) <= 0.05
    assert by_id[1001][0] > by_id[1002][0]
    assert by_id[0][1] == 0


def test_every_part_of_a_long_word_has_a_name():
    def names(text):
        (_, _, found), *_ = toxicity.word_pieces([text])
        return set(found.tolist())

    assert names("misunderstanding") != names("misunderstood") and names("a" * 50 + "b") != names("a" * 50 + "c")
    assert names("Grumble") == names("grumble") and len(names("ab")) == 1 and len(names("abcdef")) == 3
    assert names("grumblezot") & names("xxgrumblezotxx")


def test_no_documents_have_no_scores(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert toxicity.toxicity_scores(none, spark.createDataFrame([], "doc_id long, toxic int")).collect() == []
