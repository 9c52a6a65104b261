"""Vector, page and classifier operators on small rows and on the small test tables."""

import hashlib
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxlens.llm import nearest, quality, toxicity, vector_links, warc
from boxlens.llm.components import connected_components

VECTORS = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(4)
    rows = random.standard_normal((120, 16)).astype(np.float32)
    near = rows[:20] + 0.1 * random.standard_normal((20, 16)).astype(np.float32)
    return np.vstack([rows, near, near[:5], 2 * rows[:5]])


@pytest.fixture(scope="module")
def embeddings(spark, vectors):
    odd = [None, [0.0] * 16, [1.0, None], [math.nan] * 16, [math.inf] * 16]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(1000 + i, v, 1) for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, VECTORS)


def test_links_match_brute_force(embeddings, vectors):
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    got = {row["vec_id"]: row for row in vector_links.linked_vectors(embeddings).collect()}
    assert len(got) == len(vectors) + 5
    assert [got[i]["n_links"] for i in range(len(vectors))] == linked.sum(axis=1).tolist()
    assert all(got[i]["component_id"] == got[j]["component_id"] for i, j in zip(*np.nonzero(linked)))
    assert all((got[1000 + i]["n_links"], got[1000 + i]["kept"]) == (0, True) for i in range(5))


def test_repeated_rows_come_back_once_each(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [1.0, 0.01], 0), (3, [0.0, 1.0], 0), (4, None, 0), (4, None, 0), (None, [1.0, 0.0], 0)]
    got = vector_links.linked_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    found = sorted(tuple(row) for row in got if row["vec_id"] is not None)
    assert found == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True), (4, 0, 4, True), (4, 0, 4, True)]
    assert [tuple(row) for row in got if row["vec_id"] is None] == [(None, 0, None, True)]


@pytest.mark.parametrize("search", [vector_links.linked_vectors, nearest.nearest_neighbours])
def test_no_vectors_give_no_rows(spark, search):
    assert search(spark.createDataFrame([], VECTORS)).collect() == []


def test_nearest_match_brute_force(embeddings, vectors):
    exact = vectors.astype(float) @ vectors.astype(float).T
    got = {}
    for row in nearest.nearest_neighbours(embeddings, k=7).orderBy("query_id", "rank").collect():
        got.setdefault(row["query_id"], []).append(row)
    assert sorted(got) == list(range(0, len(vectors), 20))
    for query, rows in got.items():
        order = sorted((i for i in range(len(vectors)) if i != query), key=lambda i: (-exact[query, i], i))[:7]
        assert [row["score"] for row in rows] == pytest.approx([exact[query, i] for i in order])
        assert [(row["rank"], row["vec_id"]) for row in rows] == list(enumerate(order, start=1))


def test_best_candidates_over_many_tiles_and_copies():
    random = np.random.default_rng(9)
    vectors = random.standard_normal((5000, 12))
    vectors[1000:2500] = vectors[7]
    vectors[2500:3500] = vectors[8] * (1 + 1e-9 * random.standard_normal((1000, 1)))
    ids = random.permutation(5000)
    best = nearest.Best(ids[:1500], vectors[:1500], 6)
    for at in range(0, 5000, 1700):
        best.offer(ids[at : at + 1700], vectors[at : at + 1700])
    for q in range(0, 1500, 50):
        scores = np.einsum("ij,ij->i", np.broadcast_to(vectors[q], vectors.shape), vectors)
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:6]
        assert best.ids[q].tolist() == ids[order].tolist()


@pytest.mark.parametrize("bits", [8, 64])
def test_codes_of_pairs_at_the_least_cosine_stay_within_the_limit(bits):
    random = np.random.default_rng(5)
    first = vector_links.directions(random.standard_normal((20_000, bits)))
    across = random.standard_normal(first.shape)
    across -= (across * first).sum(axis=1, keepdims=True) * first
    second = 0.95 * first + math.sqrt(1 - 0.95**2) * vector_links.directions(across)
    rotation = vector_links.fit_rotation(first)
    apart = ((first @ rotation > 0) != (second @ rotation > 0)).sum(axis=1)
    assert (apart > vector_links.hamming_limit(rotation.shape[1])).mean() <= 0.001


def test_components_of_a_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 51), (7, 7), (None, 3)], "a long, b long")
    got = {row["node"]: row["component"] for row in connected_components(links).collect()}
    assert got == {i: 0 for i in range(1, 31)} | {51: 50}


def test_archives_return_every_page(spark, tmp_path):
    long = "<p>é</p>" * 20
    pages = [
        (1, "https://a.example.org/x", long),
        (2, "http://b.example.org:80/y?z#part", long),
        (3, "https://a.example.org/x", "short"),
        (4, None, None),
        (5, "no url at all", "short"),
    ]
    table = spark.createDataFrame([(*page, "clash") for page in pages], "page_id long, url string, html string, key string")
    folder = f"file://{tmp_path}/archives"
    archives = warc.write_archives(table, folder)
    keys = table.select(warc.url_key(F.col("url")).alias("key"))
    got = {row["page_id"]: row for row in warc.look_up(archives, folder, keys).collect()}
    assert len(got) == 5 and (got[2]["record_type"], got[2]["refers_to"], got[2]["payload"]) == ("revisit", 1, None)
    for page_id, _, html in pages:
        body = (html or "").encode()
        assert (got[page_id]["payload_bytes"], got[page_id]["payload_digest"]) == (len(body), hashlib.sha256(body).hexdigest())
    one = keys.where(F.col("key") == "org,example,a)/x")
    assert {row["page_id"] for row in warc.look_up(archives, folder, one).collect()} == {1, 3}
    assert warc.look_up(archives, folder, keys.limit(0)).count() == 0


def test_archives_keep_every_payload_of_a_repeated_page(spark, tmp_path):
    first, other = "<p>first</p>" * 20, "<p>other</p>" * 20
    pages = [(1, first), (2, first), (2, first), (2, other)]
    table = spark.createDataFrame([(page_id, "https://a.example.org/x", html) for page_id, html in pages], "page_id long, url string, html string")
    folder = f"file://{tmp_path}/archives"
    archives = warc.write_archives(table, folder)
    rows = warc.look_up(archives, folder, table.select(warc.url_key(F.col("url")).alias("key"))).collect()
    got = sorted((row["page_id"], row["record_type"], bytes(row["payload"] or b"").decode()) for row in rows)
    assert got == [(1, "response", first), (2, "response", other), (2, "revisit", ""), (2, "revisit", "")]


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


@pytest.mark.parametrize(
    "scores, label, least", [(quality.quality_scores, "quality", 0.95), (toxicity.toxicity_scores, "toxic", 0.85)]
)
def test_held_out_accuracy(tables, scores, label, least):
    documents, labels = tables
    odd = documents.limit(1).select(F.lit(-1).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("text"))
    scored = scores(documents.unionByName(odd, allowMissingColumns=True), labels)
    right = F.avg((F.col("predicted") == F.col(label)).cast("int"))
    assert scored.join(labels, "doc_id").where("held_out").agg(right).first()[0] >= least
    assert 0 <= scored.where("doc_id = -1").first()["score"] <= 1


def test_a_much_copied_toxic_text_leaves_clean_ones_alone(tables):
    documents, labels = tables
    copied = documents.join(labels.where("toxic = 1"), "doc_id").where("lang = 'en'").orderBy("doc_id").select("text").limit(1)
    copies = copied.crossJoin(documents.sparkSession.range(10_000_000, 10_000_500).withColumnRenamed("id", "doc_id"))
    known = copies.select("doc_id", F.lit(1).alias("toxic"))
    scored = toxicity.toxicity_scores(
        documents.select("doc_id", "text").unionByName(copies), labels.select("doc_id", "toxic").unionByName(known)
    )
    flagged = scored.join(labels.where("toxic = 0"), "doc_id").where("held_out").agg(F.avg("predicted")).first()[0]
    assert flagged <= 0.1


def test_toxic_documents_are_found_in_every_language(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    scored = toxicity.toxicity_scores(documents, labels).where("held_out").join(labels, "doc_id")
    rows = scored.join(documents.select("doc_id", "lang"), "doc_id").groupBy("lang", "toxic").agg(F.avg("predicted")).collect()
    found = {(lang, toxic): share for lang, toxic, share in rows if toxic is not None}
    assert all(share >= 0.85 if toxic else share <= 0.15 for (_, toxic), share in found.items()), found


def test_quality_weights_fit_all_pairs_and_cut_off_the_bad_share(spark):
    random = np.random.default_rng(5)
    good = random.random(300) < 0.7
    rows = random.standard_normal((300, 3)) + good[:, None] * [1.0, 0.5, 0.0]
    labelled = spark.createDataFrame([(int(g), bytearray(x.tobytes())) for g, x in zip(good, rows)], "quality int, features binary")
    model = quality.PairwiseRanking(labelled.repartition(3))
    x = model._scaled(rows)
    apart = (x[good][:, None] - x[~good]).reshape(-1, 3)
    slope = (apart / (1 + np.exp(apart @ model.weights))[:, None]).mean(axis=0) - quality.PENALTY * model.weights
    assert np.abs(slope).max() < 1e-3
    assert (x @ model.weights < model.cut).sum() == (~good).sum()
