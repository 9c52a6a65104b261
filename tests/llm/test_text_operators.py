"""Text operators against plain Python on small rows made up for these tests."""

import hashlib
import os
import random
import re
import time

import pandas as pd
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from boxlens.llm import byte_bpe, licenses, minhash, packing, training_order
from boxlens.llm.tokens import SPLIT_PATTERN, Encoder, read_ranks

ODD_TEXTS = [None, "", " ", "a", "One two", "a  b \n c\t d  ", "  it's   x  y \x1c z", "<|endoftext|> a", "é" * 3000, "x" * 5000]
SCHEMA = "doc_id long, text string, cell string, n long"


def _ranks(name="byte_bpe_50k.tiktoken"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(400)]
    out = list(ODD_TEXTS)
    for _ in range(25):
        base = draw.choices(words, k=draw.randint(8, 120))
        out.append(" ".join(base))
        for edits in (1, 2, 5):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            out.append("\n".join(copy).title())
        out.append(out[-2])
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, text, "clash", 1) for i, text in enumerate(texts)] + [(None, "no id here at all", "clash", 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(documents, texts):
    sets = [_shingles(text) for text in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = {row["doc_id"]: row for row in minhash.near_duplicates(documents).collect()}
    assert len(got) == len(texts) + 1
    assert got[None]["component_id"] is None and got[None]["kept"]
    for i, expected in enumerate(component):
        assert (got[i]["n_shingles"], got[i]["component_id"], got[i]["kept"]) == (len(sets[i]), expected, i == expected)


def test_encoder_gives_the_ids_of_the_tokenizer(texts):
    reference = Tokenizer.from_file(_ranks("byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    for text, ids in zip(texts, Encoder(_ranks()).encode(texts)):
        assert memoryview(ids).cast("I").tolist() == reference.encode(text or "", add_special_tokens=False).ids


def test_byte_pairs_round_trip(documents, texts):
    ranks = _ranks("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})
    got = {row["doc_id"]: row for row in byte_bpe.token_digests(documents, ranks).collect()}
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert got[i]["n_tokens"] == len(ids)
        assert got[i]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_packing_places_every_token_once(documents):
    rows = packing.pack_documents(documents, _ranks(), window=64).collect()
    sequences = {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for pieces in sequences.values():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64
    total = sum(row["doc_tokens"] for row in rows if row["start"] == 0)
    assert total == sum(row["length"] for row in rows)
    assert sorted(sequences) == list(range(len(sequences))) and 64 * len(sequences) < 1.1 * total


def test_best_fit_takes_the_tightest_window():
    plan, windows = packing.best_fit_decreasing({7: 1, 6: 1, 3: 1, 2: 1}, 10)
    assert windows == 2
    assert [tuple(row) for row in plan.to_numpy()] == [(7, 0, 0, 1, 0), (6, 0, 1, 1, 0), (3, 0, 0, 1, 7), (2, 0, 1, 2, 6)]


def test_permutation_and_shards(spark, documents, tmp_path):
    import numpy as np

    for total in (1, 2, 7, 1000):
        slots = training_order.permute(np.arange(total), total, key=3)
        assert sorted(slots.tolist()) == list(range(total))
    folder = f"file://{tmp_path}/shards"
    written = training_order.write_training_order(documents, _ranks(), folder, window=64)
    slots = sorted(row["slot"] for row in written.collect())
    assert slots == list(range(len(slots)))
    later = training_order.read_slots(written, folder, first_slot=3, window=64)
    assert later.count() == len(slots) - 3


def test_license_notices(spark):
    rows = [
        (1, "Released under the MIT License. mit-license", "x", 1),
        (2, "See the Apache Lisense, please", "x", 1),  # misspelt on purpose
        (3, "GNU\nGeneral  Public License v3", "x", 1),
        (4, "submit licensee", "x", 1),
        (5, None, "x", 1),
    ]
    got = {row["doc_id"]: row for row in licenses.license_notices(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[1]["n_words"], got[1]["n_base"], got[1]["first_word"], got[1]["last_word"]) == (7, 2, 3, 5)
    assert (got[2]["base_labels"], got[2]["labels"], got[2]["first_word"]) == ("", "apache", None)
    assert got[2]["spans"][0][:3] == ("apache", 2, 2) and 0.9 < got[2]["score"] < 1
    assert (got[3]["labels"], got[3]["score"]) == ("gpl", 1.0)
    assert got[4]["labels"] == "" and (got[5]["n_words"], got[5]["labels"], got[5]["score"]) == (0, "", 0.0)


def test_license_places_match_brute_force():
    draw = random.Random(8)
    words = ["gnu", "General", "public", "license", "MIT", "apache", "cc", "by", "é", "-", "\n"]
    texts = [" ".join(draw.choices(words, k=draw.randint(0, 300))) for _ in range(60)]
    found = next(licenses._search(iter([pd.DataFrame({"doc_id": range(60), "text": texts})])))
    for text, row in zip(texts, found.itertuples()):
        held = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        starts = [i for i in range(len(held)) for phrase in licenses.PHRASES if held[i : i + phrase.count(" ") + 1] == phrase.split()]
        assert (row.n_words, row.n_base) == (len(held), len(starts))
        if starts:
            assert (row.first_word, row.last_word) == (min(starts), max(starts))


def test_license_search_takes_time_in_proportion_to_the_notices():
    def seconds(notices):
        began = time.process_time()
        found = next(licenses._search(iter([pd.DataFrame({"doc_id": ["1"], "text": ["mit license " * notices]})])))
        assert (found["n_base"][0], found["last_word"][0]) == (notices, 2 * notices - 2)
        return time.process_time() - began

    seconds(100)
    assert seconds(40_000) < 10 * seconds(10_000)


@pytest.mark.parametrize("job", [minhash.near_duplicates, licenses.license_notices])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0


def test_empty_table_packs_to_nothing(spark):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), _ranks()).count() == 0


def test_one_row_of_each_group_of_copies_stays(spark):
    same, other = " ".join(f"word{i}" for i in range(60)), " ".join(f"term{i}" for i in range(60))
    rows = [(1, same), (1, same), (2, same), (2, other), (None, same), (None, None)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, same), (2, other), (None, None)], key=str)
