"""The account each box had when it sent a report."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxlens.operators.profiling import ACCOUNT_PLACEHOLDERS


def same_box(mac: Column) -> Column:
    """Boxes change the spelling of their address: A-Z in lower case."""
    return F.translate(mac, string.ascii_uppercase, string.ascii_lowercase)


def account_history(reports: DataFrame) -> DataFrame:
    """``box``, ``at`` and ``account``: known accounts by report time, one for each box and time.

    Of several at one time, the row that landed last counts, then the smaller account.
    """
    account = F.col("service_account_number")
    known = reports.where(F.col("event_ts").isNotNull() & account.isNotNull() & ~account.isin(*ACCOUNT_PLACEHOLDERS))
    rows = known.select(same_box(F.col("mac")).alias("box"), F.col("event_ts").alias("at"), "landed_at", account.alias("account"))
    latest = rows.groupBy("box", "at").agg(F.min(F.struct(-F.unix_micros("landed_at"), "account")).alias("first"))
    return latest.select("box", "at", F.col("first.account").alias("account"))


def accounts_at_report_time(lines: DataFrame, reports: DataFrame) -> DataFrame:
    """Typed log ``lines`` with the account that ``reports`` last gave their box by then.

    Adds ``account`` and ``account_ts``, NULL where the box has no earlier known account. Rows
    are dealt by box and hour, so a busy box is spread over tasks; what held at the end of each
    hour is carried on to the later hours of the box through one row for each hour.
    """
    hour = F.date_trunc("hour", "at").alias("hour")
    given = account_history(reports).select("box", hour, "at", F.struct("account", F.col("at").alias("account_ts")).alias("told"))
    asked = lines.select(same_box(F.col("mac")).alias("box"), F.date_trunc("hour", "event_ts").alias("hour"), F.col("event_ts").alias("at"), F.struct("*").alias("line"))
    both = given.unionByName(asked, allowMissingColumns=True)
    # NULLs come first in the order: at equal times accounts stand before lines.
    so_far = Window.partitionBy("box", "hour").orderBy("at", F.col("line").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    in_hour = both.withColumn("own", F.last("told", ignorenulls=True).over(so_far)).where("line is not null")

    ends = given.groupBy("box", "hour").agg(F.max_by("told", "at").alias("told"))
    hours = asked.select("box", "hour").distinct().join(ends, ["box", "hour"], "full")
    before = Window.partitionBy("box").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("box", "hour", F.last("told", ignorenulls=True).over(before).alias("earlier")).where("earlier is not null")
    told = F.coalesce("own", "earlier")
    joined = in_hour.join(carried, ["box", "hour"], "left")
    return joined.select("line.*", told["account"].alias("account"), told["account_ts"].alias("account_ts"))
