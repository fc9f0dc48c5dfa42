"""Upload listings: validation, collapsing repeated poll snapshots, cycle candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from captionflow.functions.times import MICROS_PER_SECOND, parse_instant, whole_units_between


def validate_listing(listing: DataFrame, channels: DataFrame) -> DataFrame:
    """Distinct listing rows with the parsed publish time and a quarantine reason.

    ``reason`` is null for a usable row, else 'unknown_channel' when the channel is not
    configured, else 'bad_published_at' when the publish text does not parse.
    """
    known = channels.select("channel_id").distinct().withColumn("_known", F.lit(True))
    rows = listing.distinct().join(known, "channel_id", "left")
    parsed = parse_instant(F.col("published_at"))
    return rows.select(
        "poll_id", "landed_at", "channel_id", "video_id",
        F.col("published_at").alias("published_text"),
        parsed.alias("published_at"),
        F.when(F.col("_known").isNull(), F.lit("unknown_channel"))
         .when(parsed.isNull(), F.lit("bad_published_at")).alias("reason"),
    )


def first_sighting(listing: DataFrame) -> DataFrame:
    """One row per video: the channel and publish text of its earliest-landed listing row
    (ties: smallest channel_id, then smallest publish text, null last), plus sighting counts.

    A hash aggregation with map-side combine, so a video listed in many polls costs one row
    per task before the shuffle.
    """
    order = F.struct("landed_at", "channel_id", F.col("published_at").isNull(), "published_at")
    first = F.min_by(F.struct("channel_id", F.col("published_at").alias("text")), order)
    return listing.groupBy("video_id").agg(
        first.alias("_first"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.count_distinct("poll_id").alias("n_polls"),
        F.count(F.lit(1)).alias("n_rows"),
    ).select(
        "video_id",
        F.col("_first.channel_id").alias("channel_id"),
        F.col("_first.text").alias("published_text"),
        "first_landed_at", "last_landed_at", "n_polls", "n_rows",
    )


def dedupe_listing(listing: DataFrame) -> DataFrame:
    """Collapse poll snapshots into one row per video with first/last sighting and lateness.

    ``lateness_s`` is whole seconds from publication to the first listing, floored; null when
    the publish time does not parse.
    """
    seen = first_sighting(listing).withColumn("published_at", parse_instant(F.col("published_text")))
    return seen.select(
        "video_id", "channel_id", "published_at", "first_landed_at", "last_landed_at",
        "n_polls", "n_rows",
        whole_units_between(F.col("published_at"), F.col("first_landed_at"),
                            MICROS_PER_SECOND).alias("lateness_s"),
    )


def candidates(listing: DataFrame, active: DataFrame) -> DataFrame:
    """One row per video listed by an active channel: channel and parsed publish time of its
    earliest-landed row among those rows.  Callers restrict ``listing`` to what has landed."""
    rows = listing.join(active.select("channel_id"), "channel_id", "left_semi")
    order = F.struct("landed_at", "channel_id", F.col("published_at").isNull(), "published_at")
    first = F.min_by(F.struct("channel_id", "published_at"), order)
    return (rows.groupBy("video_id").agg(first.alias("_f"))
            .select("video_id", F.col("_f.channel_id").alias("channel_id"),
                    parse_instant(F.col("_f.published_at")).alias("published_at")))
