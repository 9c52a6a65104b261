"""Writers: plain Parquet tables, date-partitioned tables and snapshots.

Nothing here deletes a folder it did not create in the same call. Reports and
strictly validated tables are replaced as a whole by writing a new snapshot
folder and reading the newest complete one; a failed write removes only its
own staging folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_PREFIX = "snapshot="
SUCCESS_MARKER = "_SUCCESS"
#: Player URLs of some thousand characters repeat all over a table. Parquet keeps each of them once per
#: row group only if its dictionary holds them all and the first page shows that they repeat; with the usual
#: megabyte for either, about a thousand URLs are enough to have every row spelled out.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.page.size": 32 << 20, "parquet.dictionary.page.size": 64 << 20}


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write a new Parquet table; fails if ``path`` already exists."""
    writer = df.write.mode("errorifexists").options(**PARQUET_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_date_partitions(df: DataFrame, path: str, date_col: str = "event_date") -> list[str]:
    """Write ``df`` partitioned by ``date_col``, replacing only the dates present in ``df``.

    Uses Spark's dynamic partition overwrite: every other date folder keeps
    its files, so reruns and backfills of some dates are safe. The rows are
    brought together by date first, so that a date gets a few files of a good
    size rather than one from every task; a large date still has many tasks.
    Returns the partition folder names (``date_col=value``) this write replaced
    or added, found by comparing the folders' file lists before and after.
    """
    spark = df.sparkSession
    before = partition_files(spark, path, date_col)
    writer = df.hint("rebalance", date_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.options(**PARQUET_OPTIONS).partitionBy(date_col).parquet(path)
    after = partition_files(spark, path, date_col)
    return sorted(name for name, files in after.items() if before.get(name) != files)


def partition_files(spark: SparkSession, table: str, column: str) -> dict[str, frozenset[str]]:
    """For each ``column=value`` folder of a partitioned table, the names of its data files."""
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return {}
    out = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{column}="):
            files = fs.listStatus(status.getPath())
            out[name] = frozenset(f.getPath().getName() for f in files if not f.getPath().getName().startswith((".", "_")))
    return out


def write_whole(df: DataFrame, folder: str) -> str:
    """Write ``df`` as ``folder``, which appears only when complete, and return it.

    The rows go to a staging folder beside it first. A failed write (for instance
    one that raises on a bad row) removes that folder and changes nothing else.
    """
    spark = df.sparkSession
    parent, name = folder.rstrip("/").rsplit("/", 1)
    staging = f"{parent}.staging-{uuid.uuid4().hex}"
    fs, jstaging = _fs(spark, staging)
    try:
        df.write.mode("errorifexists").options(**PARQUET_OPTIONS).parquet(staging)
    except Exception:
        if fs.exists(jstaging):
            fs.delete(jstaging, True)
        raise
    fs.mkdirs(_fs(spark, parent)[1])
    if not fs.rename(jstaging, _fs(spark, f"{parent}/{name}")[1]):
        raise OSError(f"could not move {staging} to {parent}/{name}")
    return f"{parent}/{name}"


def write_snapshot(df: DataFrame, location: str) -> str:
    """Write ``df`` as a new snapshot under ``location`` and return its folder.

    Snapshot names sort by write time; readers take the newest one, so a report
    or table is replaced as a whole or not at all, and earlier snapshots are
    never touched.
    """
    name = f"{SNAPSHOT_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    return write_whole(df, f"{location.rstrip('/')}/{name}")


def latest_snapshot(spark: SparkSession, location: str) -> str:
    """Folder of the newest complete snapshot under ``location``."""
    fs, jroot = _fs(spark, location)
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(jroot) if s.isDirectory()),
        reverse=True,
    )
    for name in names:
        if name.startswith(SNAPSHOT_PREFIX):
            candidate = f"{location.rstrip('/')}/{name}"
            marker_fs, marker = _fs(spark, f"{candidate}/{SUCCESS_MARKER}")
            if marker_fs.exists(marker):
                return candidate
    raise FileNotFoundError(f"no complete snapshot under {location}")


def read_snapshot(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(latest_snapshot(spark, location))
