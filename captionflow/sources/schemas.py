"""Declared schemas of every table read or written, so no read infers types."""

from pyspark.sql import types as T

SEGMENT = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("start", T.DoubleType()),
    T.StructField("duration", T.DoubleType()),
])

CHANNEL_CONFIG = T.StructType([
    T.StructField("channel_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("interval_min", T.IntegerType()),
    T.StructField("max_videos", T.IntegerType()),
    T.StructField("terms", T.ArrayType(T.StringType())),
    T.StructField("active", T.BooleanType()),
    T.StructField("lookback_days", T.IntegerType()),
    T.StructField("languages", T.ArrayType(T.StringType())),
])

UPLOAD_LISTING = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("published_at", T.StringType()),
])

VIDEO_META_RAW = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("snippet", T.StructType([
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("publishedAt", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("categoryId", T.StringType()),
        T.StructField("defaultAudioLanguage", T.StringType()),
        T.StructField("liveBroadcastContent", T.StringType()),
    ])),
    T.StructField("statistics", T.StructType([
        T.StructField("viewCount", T.StringType()),
        T.StructField("likeCount", T.StringType()),
        T.StructField("commentCount", T.StringType()),
    ])),
    T.StructField("contentDetails", T.StructType([
        T.StructField("duration", T.StringType()),
    ])),
])

CAPTION_TRACKS = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("segments", T.ArrayType(SEGMENT)),
])

ENTITY_LABELS = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("english_name", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("bloc", T.StringType()),
])

LEDGER = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("title", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("content_hash", T.StringType()),
    T.StructField("transcript_len", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("discovered_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("attempts", T.LongType()),
    T.StructField("ingest_cycle", T.LongType()),
])

MARKS = T.StructType([
    T.StructField("channel_id", T.StringType()),
    T.StructField("last_published_at", T.TimestampType()),
    T.StructField("last_run_at", T.TimestampType()),
    T.StructField("videos_total", T.LongType()),
])

RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("cycle_id", T.LongType()),
    T.StructField("run_at", T.TimestampType()),
    T.StructField("channel_name", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("discovered", T.LongType()),
    T.StructField("ingested", T.LongType()),
    T.StructField("skipped", T.LongType()),
    T.StructField("failed", T.LongType()),
])

SILVER = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("clean_text", T.StringType()),
    T.StructField("start", T.DoubleType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("n_words", T.LongType()),
    T.StructField("domain", T.StringType()),
    T.StructField("dt", T.DateType()),
])

QUARANTINE = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("start", T.DoubleType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("reason", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("dt", T.DateType()),
])

AUDIT = T.StructType([
    T.StructField("domain", T.StringType()),
    T.StructField("segments_read", T.LongType()),
    T.StructField("quarantined", T.LongType()),
    T.StructField("in_silver", T.LongType()),
    T.StructField("used_by_gold", T.LongType()),
])

MENTIONS = T.StructType([
    T.StructField("domain", T.StringType()),
    T.StructField("entity", T.StringType()),
    T.StructField("mentions", T.LongType()),
])

CO_MENTIONS = T.StructType([
    T.StructField("domain", T.StringType()),
    T.StructField("entity_a", T.StringType()),
    T.StructField("entity_b", T.StringType()),
    T.StructField("co_mentions", T.LongType()),
])

LANDED = {
    "channel_config": CHANNEL_CONFIG,
    "upload_listing": UPLOAD_LISTING,
    "video_meta_raw": VIDEO_META_RAW,
    "caption_tracks": CAPTION_TRACKS,
    "entity_labels": ENTITY_LABELS,
    "ingest_ledger": LEDGER,
    "channel_marks": MARKS,
    "cycle_runs": RUNS,
}


def with_partition_columns(schema: T.StructType, *names: str) -> T.StructType:
    """Schema plus leading partition columns (bigint), as read back from a partitioned root."""
    return T.StructType([T.StructField(n, T.LongType()) for n in names] + list(schema.fields))


def without(schema: T.StructType, *names: str) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name not in names])
