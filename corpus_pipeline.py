"""Training corpus pipeline: keep good, harmless, distinct documents and pack them.

Each stage takes the documents that the one before it kept. All but the last return rows
with the columns of the documents; the last returns packed token pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlens.llm import quality, toxicity
from boxlens.llm.minhash import near_duplicates
from boxlens.llm.packing import pack_documents
from boxlens.llm.tables import stored
from boxlens.session import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    score = quality.fit_quality(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.where(score >= quality.THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    score = toxicity.fit_toxicity(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.where(score < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest doc_id.

    Rows are told apart by a number of their own, so repeated rows, rows that share a doc_id
    and rows without one are treated like any other.
    """
    row = "row"
    while row in docs.columns:
        row += "_"
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "corpus-rows")
    found = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"))
    grouped = found.select(F.col("doc_id").alias(row), F.col("component_id").alias("group"))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text"), F.col(row).alias("row"))
    placed = stored(rows.select(row, place.alias("place")).join(grouped, row), "corpus-groups")
    firsts = placed.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    firsts = stored(firsts.select("group", F.col("first.row").alias("first")), "corpus-firsts")
    dropped = stored(placed.join(firsts, "group").where(F.col(row) != F.col("first")).select(row), "corpus-dropped")
    return rows.join(dropped, row, "left_anti").drop(row)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents in sequences of at most 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each to what the one before it wrote."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (name, stage) in enumerate(STAGES, start=1):
        docs = stage(spark, docs, sf_dir)
        if number < len(STAGES):
            docs = stored(docs, f"corpus-{name.replace(' ', '-')}")
    return docs
