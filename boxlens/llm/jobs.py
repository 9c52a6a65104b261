"""Jobs over the tables in a folder: one function ``(spark, folder)`` for each operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlens.llm.byte_bpe import token_digests
from boxlens.llm.content_lines import content_quality
from boxlens.llm.licenses import license_notices
from boxlens.llm.minhash import near_duplicates
from boxlens.llm.nearest import nearest_neighbours
from boxlens.llm.packing import pack_documents
from boxlens.llm.quality import quality_scores
from boxlens.llm.source_divergence import source_divergence
from boxlens.llm.toxicity import toxicity_scores
from boxlens.llm.training_order import training_order
from boxlens.llm.vector_links import linked_vectors
from boxlens.llm.warc import look_up, url_key, write_archives
from boxlens.session import run_folder, table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, n_shingles, component_id and kept."""
    return near_duplicates(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces packed into sequences of at most 1024 tokens."""
    return pack_documents(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def training_order_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed sequences in random order, written to shards and read back."""
    return training_order(spark, _table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest_neighbours(_table(spark, folder, "embeddings"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95, with each one's number of links."""
    return linked_vectors(_table(spark, folder, "embeddings"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document, exact and with a few edits."""
    return license_notices(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from confirmed and unlabelled ones."""
    return toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again, as checksums."""
    return token_digests(_table(spark, folder, "documents"), _tokenizer("byte_bpe_multi_50k.tiktoken"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back through their capture index."""
    pages, archive_folder = _table(spark, folder, "pages"), run_folder(spark, "archives")
    archives = write_archives(pages, archive_folder)
    captures = look_up(archives, archive_folder, pages.select(url_key(F.col("url")).alias("key")))
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules for every document, with its share of content lines as the last one."""
    return content_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def source_term_use(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their use of terms, and by which terms."""
    return source_divergence(_table(spark, folder, "documents"))
