"""Boxes that decode worse than others on the same channels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bad reports beyond the expected ones, in standard deviations of their number, that make a box faulty.
LEAST_DEVIATION = 3


def faulty_boxes(reports: DataFrame) -> DataFrame:
    """Compare each box's reports with decoding errors with what its channels would lead to expect.

    A channel's share of bad reports is taken over all other boxes, so a box's own errors never
    raise what is expected of it, and its reports on channels that nobody else plays are left
    out. Returns mac, reports, bad, expected and faulty. Reports are counted by box and channel
    before anything is shuffled; the join holds one row for each channel on one side.
    """
    playing = (F.col("stream_type") == "M") & (F.col("channel_id") >= 0) & (F.col("vid_frames") > 0)
    used = reports.where(playing & F.col("vid_decode_errors").isNotNull())
    counts = [F.count("*").alias("n"), F.count_if(F.col("vid_decode_errors") > 0).alias("bad")]
    own = used.groupBy("mac", "channel_id").agg(*counts)
    channels = used.groupBy("channel_id").agg(*(c.alias(name) for c, name in zip(counts, ("all_n", "all_bad"))))
    compared = own.join(channels, "channel_id").where("all_n > n")
    rate = (F.col("all_bad") - F.col("bad")) / (F.col("all_n") - F.col("n"))
    boxes = compared.groupBy("mac").agg(
        F.sum("n").alias("reports"), F.sum("bad").alias("bad"), F.sum(F.col("n") * rate).alias("expected")
    )
    limit = LEAST_DEVIATION * F.sqrt(F.greatest("expected", F.lit(1.0)))
    return boxes.withColumn("faulty", F.col("bad") - F.col("expected") > limit)
