"""Video metadata as the video API returns it: flattening with defaults, latest fetch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from captionflow.functions.times import parse_instant

DESCRIPTION_CHARS = 500
# Order of the latest fetch: time, then view count and title (greatest wins), then the other
# fields, so that fully tied fetches are still resolved the same way every run.
LATEST_ORDER = ("fetched_at", "view_count", "title", "duration_iso", "description", "like_count",
                "comment_count", "category_id", "audio_language", "live_status", "tags_joined")
FLAT_COLUMNS = ("video_id", "fetched_at", "title", "description", "published_at", "duration_iso",
                "view_count", "like_count", "comment_count", "tags", "tags_joined",
                "category_id", "audio_language", "live_status")


def _count(text: Column) -> Column:
    """A count given as text: decimal digits read as bigint, anything else 0."""
    return F.coalesce(F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint")), F.lit(0).cast("bigint"))


def flatten_video_metadata(raw: DataFrame) -> DataFrame:
    """One flat row per distinct fetch, with the API's defaults for missing fields."""
    tags = F.coalesce(F.col("snippet.tags"), F.array().cast("array<string>"))
    return raw.distinct().select(
        F.col("id").alias("video_id"),
        "fetched_at",
        F.coalesce(F.col("snippet.title"), F.lit("")).alias("title"),
        F.substring(F.coalesce(F.col("snippet.description"), F.lit("")), 1, DESCRIPTION_CHARS).alias("description"),
        parse_instant(F.col("snippet.publishedAt")).alias("published_at"),
        F.coalesce(F.col("contentDetails.duration"), F.lit("")).alias("duration_iso"),
        _count(F.col("statistics.viewCount")).alias("view_count"),
        _count(F.col("statistics.likeCount")).alias("like_count"),
        _count(F.col("statistics.commentCount")).alias("comment_count"),
        tags.alias("tags"),
        F.array_join(tags, ",").alias("tags_joined"),
        F.coalesce(F.col("snippet.categoryId"), F.lit("")).alias("category_id"),
        F.coalesce(F.col("snippet.defaultAudioLanguage"), F.lit("")).alias("audio_language"),
        F.coalesce(F.col("snippet.liveBroadcastContent"), F.lit("none")).alias("live_status"),
    )


def latest_video_metadata(flat: DataFrame, as_of: Column) -> DataFrame:
    """The most recent fetch at or before ``as_of`` per video (ties: greater view count, then
    greater title, then the remaining fields in ``LATEST_ORDER``)."""
    rest = [c for c in FLAT_COLUMNS if c != "video_id"]
    best = F.max_by(F.struct(*rest), F.struct(*LATEST_ORDER))
    return (flat.where(F.col("fetched_at") <= as_of)
            .groupBy("video_id").agg(best.alias("_m"))
            .select("video_id", *[F.col(f"_m.{c}").alias(c) for c in rest]))


def drop_live(meta: DataFrame) -> DataFrame:
    """Keep finished uploads: live status not exactly 'live' or 'upcoming'."""
    return meta.where(~F.col("live_status").isin("live", "upcoming"))
