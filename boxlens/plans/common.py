"""Shared helpers of the jobs: table readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxlens import sources
from boxlens.operators import ingest
from boxlens.session import ensure_utc, table_path


def reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    ensure_utc(spark)
    return sources.read_reports(spark, table_path(sf_dir, "stb_reports"))


def log_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    ensure_utc(spark)
    return sources.read_log_lines(spark, table_path(sf_dir, "stb_log_lines"))


def parsed_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every log line typed, with origin, line and reason (NULL when valid)."""
    return ingest.parse_lines(log_lines(spark, sf_dir))


def log_telemetry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The valid typed rows of the log, with their origin."""
    return ingest.valid_rows(parsed_log(spark, sf_dir))


def device_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    ensure_utc(spark)
    return sources.read_device_mix(spark, table_path(sf_dir, "device_mix"))


def value_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    ensure_utc(spark)
    return sources.read_value_mix(spark, table_path(sf_dir, "value_mix"))
