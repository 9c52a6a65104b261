import pytest
from pyspark.sql import functions as F

from boxlens.operators import devices


@pytest.mark.parametrize(
    "item",
    [
        "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 3 = 1 THEN concat('hot', id % 12) ELSE concat('d', id) END",
        "concat('d', id % 30000)",
        "concat('d', CAST(sqrt(id) AS INT))",
        "concat('d', id % 4)",
    ],
    ids=["heavy and null", "all equal", "slowly falling", "fewer than asked for"],
)
def test_bounded_search_finds_the_busiest(spark, item):
    df = spark.range(0, 90_000, 1, 7).select(F.expr(item).alias("mac"), F.lit(1).alias("likely"), F.lit(2).alias("bucket"))
    found = devices.top_entities_bounded(df, "mac", 10)
    assert found.orderBy("rank").collect() == devices.top_entities(df, "mac", 10).orderBy("rank").collect()


def test_no_rows_have_no_busiest(spark):
    assert devices.top_entities_bounded(spark.createDataFrame([], "mac string"), "mac", 10).collect() == []


def test_summaries_merge_beside_partitions_without_rows(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(0, 5000, 1, 2).select(F.expr("concat('d', CAST(sqrt(id) AS INT))").alias("mac"))
        assert [row["n"] for row in devices.top_entities_bounded(df, "mac", 2).collect()] == [139, 137]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
