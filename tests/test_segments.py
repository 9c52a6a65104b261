import tempfile

import pytest
from pyspark.sql import functions as F

from boxlens.plans import segments
from boxlens.plans.common import log_lines


def test_malformed_and_repeated_lines_change_no_segment(spark, small_dir):
    lines = log_lines(spark, small_dir).where("collected_at < timestamp'2026-03-03'")
    junk = lines.limit(1).withColumn("line", F.lit("no report"))
    found = []
    for rows in (lines, lines.unionByName(lines.limit(50)).unionByName(junk)):
        folder = f"{tempfile.mkdtemp(prefix='boxlens-segments-')}/run"
        found.append({r.mac: (r.cluster, r.weight, r.reports) for r in segments.segment_devices(rows, folder).collect()})
    assert found[0].keys() == found[1].keys() and len(found[0]) > 5
    for mac, (cluster, weight, reports) in found[0].items():
        assert found[1][mac] == (cluster, pytest.approx(weight, abs=1e-6), reports)

    stored = spark.read.parquet(f"{folder}/lines")
    rejected = stored.where("status = 'malformed'")
    assert rejected.where("line = 'no report'").count() == 1 and rejected.where("reason is null").count() == 0
    assert stored.where("status = 'valid'").count() == sum(reports for _, _, reports in found[1].values())
    profile = spark.read.parquet(f"{folder}/profile").groupBy("cluster", "attribute").agg(F.sum("probability")).collect()
    assert len(profile) == 16 and all(total == pytest.approx(1) for _, _, total in profile)
