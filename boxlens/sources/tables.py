"""Batch and streaming readers for the raw log, the typed collector and stored weights."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxlens.layout import DEVICE_MIX_SCHEMA, LOG_LINE_SCHEMA, REPORT_SCHEMA, VALUE_MIX_SCHEMA
from boxlens.session import run_folder


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Collected report lines: source_file, line_no, collected_at, line."""
    return spark.read.schema(LOG_LINE_SCHEMA).parquet(path)


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the typed collector: the 47 telemetry fields and landed_at."""
    return spark.read.schema(REPORT_SCHEMA).parquet(path)


def read_device_mix(spark: SparkSession, path: str) -> DataFrame:
    """Stored cluster weights per device: mac, cluster, weight."""
    return spark.read.schema(DEVICE_MIX_SCHEMA).parquet(path)


def read_value_mix(spark: SparkSession, path: str) -> DataFrame:
    """Stored cluster weights per attribute value: attribute, value, cluster, weight."""
    return spark.read.schema(VALUE_MIX_SCHEMA).parquet(path)


def read_log_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every text file under ``folder`` (subfolders included), one record per line.

    Returns ``source_file`` (the file's path relative to ``folder``) and
    ``line``. Only ``\\n`` ends a line, so a ``\\r`` before it stays in the text.
    """
    return _text_files(spark, folder).select("source_file", "line")


def _text_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines under ``folder`` with ``_metadata`` of their file and the part of it that a task reads."""
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = fs.makeQualified(root).toUri().getPath().rstrip("/") + "/"
    text = spark.read.schema(T.StructType([T.StructField("value", T.StringType())])).option(
        "recursiveFileLookup", "true"
    ).text(folder, lineSep="\n")
    path = F.expr("parse_url(_metadata.file_path, 'PATH')")
    relative = F.when(F.startswith(path, F.lit(prefix)), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)
    name = F.url_decode(F.replace(relative, F.lit("+"), F.lit("%2B")))  # a plus in a path is no space
    return text.select(name.alias("source_file"), F.col("value").alias("line"), "_metadata")


def number_log_lines(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Write the lines of all text files under ``folder`` to ``table``, each with its place in its file.

    Returns ``source_file``, ``line_no`` (from 1) and ``line`` without its line end, which is
    ``\\n`` or ``\\r\\n``. A large file is read in parts by several tasks: lines get numbers that rise
    within a part, and the line counts of the parts before it give a part its first line's place.
    """
    read = _text_files(spark, folder).select(
        "source_file",
        F.col("_metadata.file_block_start").alias("part"),
        F.col("_metadata.file_size").alias("file_size"),
        F.monotonically_increasing_id().alias("number"),
        "line",
    )
    staged = run_folder(spark, "numbered-lines")
    read.write.parquet(staged)
    lines = spark.read.parquet(staged)
    parts = lines.groupBy("source_file", "part").agg(
        F.min("number").alias("first"),
        F.count("*").alias("lines"),
        F.sum(F.octet_length("line") + 1).alias("bytes"),
        F.first("file_size").alias("file_size"),
    )
    file, before = Window.partitionBy("source_file"), Window.partitionBy("source_file").orderBy("part")
    placed = parts.select(
        "source_file",
        "part",
        (F.sum("lines").over(before) - F.col("lines") - F.col("first") + 1).alias("shift"),
        # The last line has no line end if the file is a byte too short for one.
        F.when(F.sum("bytes").over(file) > F.col("file_size"), F.sum("lines").over(file)).alias("open_line"),
    )
    line_no = F.col("number") + F.col("shift")
    whole = F.col("open_line").isNull() | (line_no != F.col("open_line"))
    text = F.when(whole & F.endswith("line", F.lit("\r")), F.expr("left(line, length(line) - 1)")).otherwise(F.col("line"))
    numbered = lines.join(placed, ["source_file", "part"]).select("source_file", line_no.alias("line_no"), text.alias("line"))
    numbered.write.parquet(table)
    return spark.read.parquet(table)


def read_log(spark: SparkSession, paths: Sequence[str], log_format: str = "text") -> DataFrame:
    """The lines of several logs as column ``line``: folders of text files, or ``parquet`` line tables."""
    readers = {"text": read_log_text, "parquet": read_log_lines}
    return reduce(DataFrame.unionByName, [readers[log_format](spark, path).select("line") for path in paths])


def _is_file(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())


def _stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    """A file stream over ``path``: a folder (or glob) of arriving files, or one file."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if "*" not in path and _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def stream_log_lines(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Report lines as a stream of Parquet files arriving in ``path`` (a folder, or one file)."""
    return _stream(spark, path, LOG_LINE_SCHEMA, max_files)


def stream_reports(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Typed collector rows as a stream of Parquet files arriving in ``path``."""
    return _stream(spark, path, REPORT_SCHEMA, max_files)
