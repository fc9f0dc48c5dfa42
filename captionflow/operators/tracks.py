"""Caption tracks: a video's channel and language preferences, track choice, segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from captionflow.functions.hashing import fingerprint
from captionflow.operators.channels import effective_languages


def video_channels(listing: DataFrame, channels: DataFrame) -> DataFrame:
    """Each listed video's channel (that of its earliest-landed row, ties: smallest channel_id),
    kept when the channel is configured, with its domain and caption language preferences."""
    first = (listing.groupBy("video_id")
             .agg(F.min_by("channel_id", F.struct("landed_at", "channel_id")).alias("channel_id")))
    prefs = channels.select("channel_id", "domain", effective_languages(F.col("languages")).alias("languages"))
    return first.join(prefs, "channel_id").select("video_id", "channel_id", "domain", "languages")


def pick_caption_track(tracks: DataFrame, videos: DataFrame, as_of: Column | None) -> DataFrame:
    """One track per video: among tracks fetched at or before ``as_of`` whose language is in the
    video's preference list (exact match), the first-preferred language, then the latest fetch.

    ``videos`` carries video_id, channel_id, domain and languages.  A hash of the segments
    breaks the remaining ties, so the choice is deterministic.  Videos without such a track
    get no row.

    Tracks carry whole transcripts, so they are never broadcast: both sides are shuffled by
    video_id, and the choice, the segment explode, the cleaning and the per-video contract
    window all run in that one partitioning.
    """
    t = tracks if as_of is None else tracks.where(F.col("fetched_at") <= as_of)
    t = (t.join(videos.hint("shuffle_merge"), "video_id")
         .withColumn("_pref", F.array_position("languages", F.col("language")))
         .where(F.col("_pref") > 0))
    key = F.struct((-F.col("_pref")).alias("p"), "fetched_at", F.xxhash64("segments").alias("h"))
    best = F.max_by(F.struct("channel_id", "domain", "language", "fetched_at", "segments"), key)
    # Grouping on video_id alone reuses the join's ordering: transcripts are sorted once.
    return (t.groupBy("video_id").agg(best.alias("_t"))
            .select("video_id", *[F.col(f"_t.{c}").alias(c)
                                  for c in ("channel_id", "domain", "language", "fetched_at", "segments")])
            .withColumn("n_segments", F.size("segments").cast("bigint")))


def explode_segments(chosen: DataFrame) -> DataFrame:
    """One row per caption segment, ``seq`` its 0-based position; values exactly as given."""
    return chosen.select("video_id", F.posexplode("segments").alias("seq", "_s")).select(
        "video_id", F.col("seq").cast("bigint").alias("seq"),
        F.col("_s.text").alias("text"), F.col("_s.start").alias("start"),
        F.col("_s.duration").alias("duration"))


def content_fingerprint(tracks: DataFrame) -> DataFrame:
    """Fingerprint per distinct (video_id, language, fetched_at); should one key hold different
    contents, the greatest fingerprint is reported.

    The hash is computed before the shuffle, so only narrow rows move.
    """
    hashed = tracks.select("video_id", "language", "fetched_at",
                           fingerprint(F.col("segments")).alias("content_hash"))
    return (hashed.groupBy("video_id", "language", "fetched_at")
            .agg(F.max("content_hash").alias("content_hash")))
