"""Daily summaries of channel activity that merge into any longer period.

A day is summarized once per channel by two small sketches: one of the distinct videos listed, one of
the hours from publication to ingestion.  A week or a month is the union of its days' sketches, so
its rows need not be read again, and a video listed on several days counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Power of two of the videos a sketch holds: exact up to 16,384, beyond that a standard error of about 0.8 %.
VIDEOS_LOG2 = 14
#: Size of the latency sketches: ranks are right to about 0.3 %.
LATENCY_K = 1600


def listed_by_day(listing: DataFrame) -> DataFrame:
    """``videos``, a sketch of the distinct videos listed, per channel and UTC day of landing."""
    return (listing.groupBy("channel_id", F.to_date("landed_at").alias("day"))
            .agg(F.theta_sketch_agg("video_id", VIDEOS_LOG2).alias("videos")))


def latency_by_day(ledger: DataFrame) -> DataFrame:
    """``hours``, a sketch of the hours from publication to ingestion, per channel and UTC day of
    ingestion.  Videos without either time are left out."""
    hours = (F.unix_micros("ingested_at") - F.unix_micros("published_at")) / 3_600_000_000
    return (ledger.where(F.col("ingested_at").isNotNull() & F.col("published_at").isNotNull())
            .groupBy("channel_id", F.to_date("ingested_at").alias("day"))
            .agg(F.kll_sketch_agg_double(hours, LATENCY_K).alias("hours")))


def activity_by_period(listed: DataFrame, latency: DataFrame) -> DataFrame:
    """Distinct videos listed on each day and within the 7 and 30 days that end with it, and the 90th
    percentile of latency within those 30 days, per channel and day with listings."""
    def within(days: int):
        return Window.partitionBy("channel_id").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)

    def distinct(days: int) -> Column:
        merged = F.theta_union_agg("videos", VIDEOS_LOG2).over(within(days))
        return F.theta_sketch_estimate(merged).cast("double").alias(f"videos_{days}d")
    merged = F.kll_merge_agg_double("hours", LATENCY_K).over(within(30))
    p90 = F.when(F.count("hours").over(within(30)) > 0, F.kll_sketch_get_quantile_double(merged, F.lit(0.9)))
    return (listed.join(latency, ["channel_id", "day"], "full")
            .select("channel_id", "day", "videos", *map(distinct, (1, 7, 30)), p90.alias("latency_p90_30d"))
            .where(F.col("videos").isNotNull()).drop("videos"))
