"""Jobs over the raw report lines (``stb_log_lines``): ingest, quarantine, dedup and extracts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxlens import sinks, sources
from boxlens.layout import (
    CLUSTER_ATTRIBUTES,
    ORIGIN_COLUMNS,
    ORIGIN_SCHEMA,
    TELEMETRY_COLUMNS,
    TELEMETRY_FIELDS,
    TELEMETRY_SCHEMA,
)
from boxlens.operators import delivery, devices, ingest
from boxlens.operators.accounts import accounts_at_report_time
from boxlens.operators.report import build_report
from boxlens.plans.clustering import K, SEED, ClusteringTables, build_clustering_tables, joint_weights_sql
from boxlens.plans.reports import _report_sql
from boxlens.plans.common import log_lines, log_telemetry, parsed_log, reports
from boxlens.plans.oracle import parsed_log_sql
from boxlens.session import ensure_utc, run_folder, table_path

STATUS = "status"
MAC_TOKEN = next(f.token for f in TELEMETRY_FIELDS if f.name == "mac")

_COLUMNS = ", ".join(TELEMETRY_COLUMNS)
# DuckDB: the valid typed rows of the log with their origin.
VALID_LOG_SQL = f"(SELECT {_COLUMNS}, source_file, line_no, collected_at FROM {parsed_log_sql()} WHERE reason IS NULL)"


def ingest_log_lines(lines: DataFrame, output: str) -> None:
    """Parse ``lines`` once and write the typed table and the quarantine in one pass.

    The output is partitioned by ``status``: ``status=valid`` holds the typed
    rows, ``status=malformed`` the rejected lines with their reason. Each
    line is read and typed exactly once.
    """
    parsed = ingest.parse_lines(lines, keep=ORIGIN_COLUMNS)
    ok = F.col(ingest.REASON).isNull()
    out = parsed.select(
        *TELEMETRY_COLUMNS,
        *ORIGIN_COLUMNS,
        F.when(~ok, F.col("line")).alias("line"),
        ingest.REASON,
        F.when(ok, F.lit("valid")).otherwise(F.lit("malformed")).alias(STATUS),
    )
    sinks.write_parquet(out, output, partition_by=(STATUS,))


INGESTED_SCHEMA = T.StructType(
    list(TELEMETRY_SCHEMA.fields)
    + list(ORIGIN_SCHEMA.fields)
    + [T.StructField("line", T.StringType()), T.StructField(ingest.REASON, T.StringType()), T.StructField(STATUS, T.StringType())]
)


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """The typed telemetry table written by :func:`ingest_log_lines`."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(output).where(F.col(STATUS) == "valid").select(*TELEMETRY_COLUMNS, *ORIGIN_COLUMNS)


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """The malformed lines written by :func:`ingest_log_lines`."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(output).where(F.col(STATUS) == "malformed").select(*ORIGIN_COLUMNS, "line", ingest.REASON)


def ingest_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the typed telemetry table and the quarantine; return the typed table."""
    output = run_folder(spark, "ingest_log")
    ingest_log_lines(log_lines(spark, sf_dir), output)
    return read_ingested(spark, output)


INGEST_LOG_SQL = f"SELECT * FROM {VALID_LOG_SQL}"


def ingest_log_strictly(lines: DataFrame, table: str) -> DataFrame:
    """Replace the typed table at ``table`` if every line is valid; otherwise fail naming a bad line.

    The check runs inside the write (one pass): a malformed line raises in
    its task, the job fails, and the table keeps its previous snapshot.
    Returns the new table.
    """
    spark = lines.sparkSession
    guarded = ingest.fail_on_malformed(ingest.parse_lines(lines))
    sinks.write_snapshot(guarded, table)
    return sinks.read_snapshot(spark, table)


def ingest_log_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the log as a whole or not at all: the typed table, or an error naming a malformed line."""
    return ingest_log_strictly(log_lines(spark, sf_dir), run_folder(spark, "ingest_log_strict"))


def parse_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every malformed line with its origin and the first rule it breaks."""
    return ingest.malformed_rows(parsed_log(spark, sf_dir))


PARSE_ERRORS_SQL = f"SELECT source_file, line_no, collected_at, line, reason FROM {parsed_log_sql()} WHERE reason IS NOT NULL"


def parse_error_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per collector file: lines read, valid lines, malformed lines."""
    parsed = parsed_log(spark, sf_dir)
    return parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col(ingest.REASON).isNull(), 1)).alias("valid_lines"),
        F.count(F.col(ingest.REASON)).alias("malformed_lines"),
    )


PARSE_ERROR_SUMMARY_SQL = f"""
SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS valid_lines,
       count(reason) AS malformed_lines
FROM {parsed_log_sql()} GROUP BY source_file
"""


def dedup_telemetry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One typed row per distinct valid line, from its earliest delivery, with the delivery count."""
    return delivery.dedup_lines(log_lines(spark, sf_dir))


DEDUP_TELEMETRY_SQL = f"""
SELECT line, {_COLUMNS}, source_file, line_no, collected_at, deliveries FROM (
  SELECT *, row_number() OVER (PARTITION BY line ORDER BY collected_at, source_file, line_no) AS rn,
         count(*) OVER (PARTITION BY line) AS deliveries
  FROM {parsed_log_sql()} WHERE reason IS NULL)
WHERE rn = 1
"""


def duplicate_delivery_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per collector file: its lines and how many of them were delivered more than once."""
    return delivery.duplicate_delivery_report(log_lines(spark, sf_dir))


DUPLICATE_DELIVERY_REPORT_SQL = """
WITH c AS (SELECT line, count(*) AS copies FROM stb_log_lines GROUP BY line)
SELECT l.source_file, count(*) AS lines, count(*) FILTER (WHERE c.copies > 1) AS repeated
FROM stb_log_lines l JOIN c ON l.line = c.line GROUP BY 1
"""


def extract_busiest_devices(lines: DataFrame, output: str, k: int = 10) -> None:
    """Write every valid typed row of the ``k`` devices with the most valid lines to ``output``.

    Two passes over the raw lines and no full typed copy: the first counts
    valid lines per device and keeps the top ``k`` (a bounded list), the
    second keeps only lines whose device token is on that list (a broadcast
    semi-join) before typing them, so most lines are never parsed twice.
    """
    top = devices.top_entities(ingest.valid_rows(ingest.parse_lines(lines)), "mac", k)
    keyed = lines.withColumn("_mac_token", F.get(F.split(F.col("line"), " ", -1), MAC_TOKEN))
    # At most k keys: broadcasting them is bounded.
    candidates = keyed.join(F.broadcast(top.select("mac")), F.col("_mac_token") == F.col("mac"), "left_semi")
    typed = ingest.valid_rows(ingest.parse_lines(candidates.drop("_mac_token")))
    sinks.write_parquet(typed, output)


def busiest_device_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every valid row of the ten devices with the most valid lines to Parquet; return it."""
    folder = run_folder(spark, "busiest_device_extract")
    extract_busiest_devices(log_lines(spark, sf_dir), folder, 10)
    return spark.read.schema(INGESTED_SCHEMA).parquet(folder).select(*TELEMETRY_COLUMNS, *ORIGIN_COLUMNS)


BUSIEST_DEVICE_EXTRACT_SQL = f"""
SELECT * FROM {VALID_LOG_SQL} v
WHERE v.mac IN (SELECT mac FROM (SELECT mac, count(*) AS n FROM {VALID_LOG_SQL} GROUP BY mac ORDER BY n DESC, mac LIMIT 10))
"""


def write_partitioned_telemetry(telemetry: DataFrame, table: str) -> DataFrame:
    """Write typed rows partitioned by UTC event date, replacing only the dates present.

    Returns one row per date written with its row count, read from the
    written date folders only (no second pass over the input).
    """
    spark = telemetry.sparkSession
    dated = telemetry.withColumn("event_date", F.to_date("event_ts"))
    touched = sinks.write_date_partitions(dated, table, "event_date")
    if not touched:
        return spark.createDataFrame([], "event_date date, rows bigint")
    paths = [f"{table.rstrip('/')}/{name}" for name in touched]
    written = spark.read.option("basePath", table).parquet(*paths)
    return written.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))


def partitioned_telemetry_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write typed rows partitioned by event date (touched dates only); return rows per date."""
    table = run_folder(spark, "partitioned_telemetry")
    return write_partitioned_telemetry(log_telemetry(spark, sf_dir), table)


PARTITIONED_TELEMETRY_WRITE_SQL = f"SELECT CAST(event_ts AS DATE) AS event_date, count(*) AS rows FROM {VALID_LOG_SQL} GROUP BY 1"


def upsert_telemetry(arrivals: DataFrame, table: str) -> None:
    """Merge ``arrivals`` (one row per report, with origin and arrived_at) into ``table`` by report identity.

    The table is partitioned by UTC event date, which a report's identity fixes, so
    only the dates that arrive are read, merged and replaced. Merging the same rows
    again changes nothing. The merged rows are stored before any date is replaced.
    """
    spark = arrivals.sparkSession
    merged = arrivals
    if sinks.path_exists(spark, table):
        dates = arrivals.select(F.to_date("event_ts").alias("event_date")).distinct()
        stored = spark.read.parquet(table).join(dates, "event_date", "left_semi").drop("event_date")
        merged = delivery.latest_arrivals(stored.unionByName(arrivals))
    folder = run_folder(spark, "merged-telemetry")
    sinks.write_parquet(merged.withColumn("event_date", F.to_date("event_ts")), folder)
    sinks.write_date_partitions(spark.read.parquet(folder), table)


def telemetry_unify(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the log and the typed collector into one table, latest arrival winning; return it."""
    table = run_folder(spark, "telemetry")
    upsert_telemetry(delivery.unify_telemetry(log_telemetry(spark, sf_dir), reports(spark, sf_dir)), table)
    return spark.read.parquet(table).drop("event_date")


def log_statistics_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """From the raw log, write the full statistics report as a new snapshot and return it."""
    location = run_folder(spark, "log_statistics_report")
    write_log_statistics_report(spark, [table_path(sf_dir, "stb_log_lines")], location, "parquet")
    return sinks.read_snapshot(spark, location)


def telemetry_of_logs(spark: SparkSession, log_paths: Sequence[str], log_format: str) -> DataFrame:
    """The valid typed rows of the logs at ``log_paths``, without their origin."""
    ensure_utc(spark)
    return ingest.valid_rows(ingest.parse_lines(sources.read_log(spark, log_paths, log_format)), keep=())


def write_log_statistics_report(
    spark: SparkSession, log_paths: Sequence[str], location: str, log_format: str = "text"
) -> str:
    """Entry point: parse the logs at ``log_paths`` and write their report under ``location``.

    The report is one aggregation, so every line is read and typed once.
    """
    return sinks.write_snapshot(build_report(telemetry_of_logs(spark, log_paths, log_format)), location)


LOG_STATISTICS_REPORT_SQL = _report_sql(VALID_LOG_SQL)


def run_logs(
    spark: SparkSession,
    log_paths: Sequence[str],
    output: str,
    attributes: Sequence[str] = CLUSTER_ATTRIBUTES,
    k: int = K,
    seed: str = SEED,
    log_format: str = "text",
) -> tuple[DataFrame, ClusteringTables]:
    """Entry point: from raw logs, the statistics report and the clustering's starting tables.

    ``log_paths`` are folders of text files, or line tables if ``log_format`` is
    ``parquet``. Every line is parsed once: the typed rows are stored in the work
    folder and all results read them. Stores the report, counts and both weight
    tables under ``output``, each as a new snapshot that replaces the one before,
    and fails if weights don't sum to one. The joint weights are left to the caller
    to write, as they hold a row for each device, cluster and value.
    """
    folder = run_folder(spark, "typed-logs")
    sinks.write_parquet(telemetry_of_logs(spark, log_paths, log_format), folder)
    typed = spark.read.schema(TELEMETRY_SCHEMA).parquet(folder)
    report = spark.read.parquet(sinks.write_snapshot(build_report(typed), f"{output}/report"))
    return report, build_clustering_tables(typed, output, attributes, k, seed)


def clustering_init_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """From the raw log, store counts and start weights with their checks; store and return the joint weights."""
    output = run_folder(spark, "clustering_init_tables")
    _, tables = run_logs(spark, [table_path(sf_dir, "stb_log_lines")], output, log_format="parquet")
    return spark.read.parquet(sinks.write_snapshot(tables.joint_weights, f"{output}/joint_weights"))


def log_run_summary(spark: SparkSession, log_paths: Sequence[str], output: str) -> DataFrame:
    """Run :func:`run_logs` and return the report with the clustering tables' numbers of rows."""
    report, tables = run_logs(spark, log_paths, output)
    sizes = [
        table.agg(F.count(F.lit(1)).cast("double").alias("metric_value")).select(
            F.lit("clustering").alias("section"), F.lit(name).alias("column_name"), F.lit("count").alias("item"), "metric_value"
        )
        for name, table in zip("NQJH", tables)
    ]
    return reduce(DataFrame.unionByName, sizes, report)


def ingest_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every text log file under ``folder`` into typed rows with the file's relative path.

    Lines that break the validity rules are left out; use
    :func:`boxlens.operators.ingest.malformed_rows` on the parsed lines to
    see them.
    """
    lines = sources.read_log_text(spark, folder)
    parsed = ingest.parse_lines(lines, keep=("source_file",))
    return ingest.valid_rows(parsed, keep=("source_file",))


CLUSTERING_INIT_TABLES_SQL = joint_weights_sql(VALID_LOG_SQL)


def account_at_report_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each valid log line with the account that typed reports last gave its box by then."""
    lines = log_telemetry(spark, sf_dir).select(
        "source_file", "line_no", "collected_at", "mac", "event_ts", F.col("service_account_number").alias("reported_account")
    )
    return accounts_at_report_time(lines, reports(spark, sf_dir))


ACCOUNT_AT_REPORT_TIME_SQL = f"""
WITH h AS (
  SELECT translate(mac, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS box, event_ts AS account_ts, service_account_number AS account
  FROM stb_reports WHERE event_ts IS NOT NULL AND service_account_number NOT IN ('-1', 'N/A')
  QUALIFY row_number() OVER (PARTITION BY box, event_ts ORDER BY landed_at DESC, service_account_number) = 1),
l AS (SELECT *, translate(mac, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS box FROM {VALID_LOG_SQL})
SELECT source_file, line_no, collected_at, mac, event_ts, service_account_number AS reported_account, account, account_ts
FROM l ASOF LEFT JOIN h ON l.box = h.box AND l.event_ts >= h.account_ts
"""
