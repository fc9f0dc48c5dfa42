"""New-upload selection per cycle: watermark, lookback, per-channel cap, metadata, live filter.

The order matters because the cap is order-sensitive: live videos use up cap slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from captionflow.operators.metadata import drop_live


def after_watermark(cands: DataFrame, marks: DataFrame) -> DataFrame:
    """Keep uploads published strictly after their channel's mark; all when there is no mark.

    An unparseable publish time survives only in a channel without a mark.
    """
    mark = marks.select("channel_id", F.col("last_published_at").alias("_mark"))
    return (cands.join(mark, "channel_id", "left")
            .where(F.col("_mark").isNull() | (F.col("published_at") > F.col("_mark")))
            .drop("_mark"))


def within_lookback(cands: DataFrame, active: DataFrame, as_of: Column) -> DataFrame:
    """Keep uploads published at or after ``as_of`` minus the channel's lookback days."""
    days = active.select("channel_id", "lookback_days")
    cutoff = as_of - F.make_dt_interval(F.col("lookback_days"))
    return (cands.join(days, "channel_id")
            .where(F.col("published_at") >= cutoff)
            .drop("lookback_days"))


def _newest_first() -> Window:
    return Window.partitionBy("channel_id").orderBy(F.desc("published_at"), F.asc("video_id"))


def rank_newest_first(fresh: DataFrame) -> DataFrame:
    """Every fresh upload with its full rank in its channel (newest first, ties by video_id).

    A channel may hold a large share of the uploads, so ranks are computed per (channel, UTC
    publish day) and shifted by the number of the channel's uploads on later days, taken from
    a small per-(channel, day) count table.  No task sees more than one channel-day.  Fresh
    uploads always have a publish time (the lookback drops the rest).
    """
    day = F.to_date("published_at")
    dated = fresh.withColumn("_day", day)
    local = dated.withColumn("_local", F.row_number().over(
        Window.partitionBy("channel_id", "_day").orderBy(F.desc("published_at"), F.asc("video_id"))))
    later = Window.partitionBy("channel_id").orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dated.groupBy("channel_id", "_day").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(later), F.lit(0))))
    return (local.join(offsets, ["channel_id", "_day"])
            .withColumn("rank", (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_day", "_local", "_n", "_offset"))


def largest_cap(active: DataFrame) -> int:
    """Greatest per-cycle cap over the active channels (one scalar)."""
    row = active.agg(F.max("max_videos").alias("m")).first()
    return int(row["m"] or 0)


def cap_per_channel(fresh: DataFrame, active: DataFrame, cap_bound: int) -> DataFrame:
    """Each channel's newest ``max_videos`` uploads; ``rank`` is the 1-based position.

    ``cap_bound`` (the largest cap, see :func:`largest_cap`) is a literal limit on the rank,
    which lets Spark keep only the top ``cap_bound`` rows per channel in every task before the
    shuffle, so a channel holding a large share of the listing never lands whole in one task.
    """
    caps = active.select("channel_id", "max_videos")
    ranked = fresh.withColumn("rank", F.row_number().over(_newest_first()))
    return (ranked.where(F.col("rank") <= F.lit(int(cap_bound)))
            .join(caps, "channel_id")
            .where(F.col("rank") <= F.col("max_videos"))
            .drop("max_videos"))


def attach_metadata(capped: DataFrame, latest_meta: DataFrame) -> DataFrame:
    """Attach the latest metadata to capped uploads; uploads with none disappear."""
    return capped.join(latest_meta.drop("published_at"), "video_id")


def select_new_uploads(cands: DataFrame, marks: DataFrame, active: DataFrame,
                       latest_meta: DataFrame, as_of: Column, cap_bound: int) -> DataFrame:
    """The cycle's discovered videos: watermark, lookback, cap, metadata, live filter."""
    fresh = within_lookback(after_watermark(cands, marks), active, as_of)
    capped = cap_per_channel(fresh, active, cap_bound)
    chosen = drop_live(attach_metadata(capped, latest_meta))
    domains = active.select("channel_id", "domain")
    return chosen.join(domains, "channel_id").select(
        "video_id", "channel_id", "domain", "published_at", "title")
