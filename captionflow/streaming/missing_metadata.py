"""Report listed uploads whose metadata does not arrive in time.

Ingestion drops an upload without metadata, and once the channel's mark has passed it, no later cycle
takes it up.  Two streams note when each video was first listed and when its metadata was first
fetched.  Each run then appends the videos whose waiting time has ended without metadata.

Metadata may come long before the listing, so a join of the two streams with a watermark would drop
rows that count.  The notes are tables instead, one small row per video and micro-batch; the work of a
run is one join of these notes by video.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from captionflow.functions.times import MICROS_PER_MINUTE
from captionflow.sources import schemas
from captionflow.sources.lake import CYCLE, Lake, shared_work_root
from captionflow.sources.streams import landed_stream

_ID, _TIME = T.StringType(), T.TimestampType()
LISTED = T.StructType().add("video_id", _ID).add("channel_id", _ID).add("first_landed_at", _TIME).add("last_landed_at", _TIME)
FETCHED = T.StructType().add("video_id", _ID).add("fetched_at", _TIME)
REPORTS = T.StructType().add("video_id", _ID).add("channel_id", _ID).add("first_landed_at", _TIME).add("due_at", _TIME)


def first_listed(listing: DataFrame) -> DataFrame:
    """Each video's first and last landing and the channel that listed it first (ties: smallest id)."""
    return listing.groupBy("video_id").agg(
        F.min_by("channel_id", F.struct("landed_at", "channel_id")).alias("channel_id"),
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"))


def first_fetched(meta: DataFrame) -> DataFrame:
    return meta.groupBy(F.col("id").alias("video_id")).agg(F.min("fetched_at").alias("fetched_at"))


def overdue(listed: DataFrame, fetched: DataFrame, limit_min: int) -> DataFrame:
    """Videos without metadata ``limit_min`` minutes after their first listing, as far as the listing
    has come; ``listed`` and ``fetched`` may hold several notes per video."""
    waiting = listed.groupBy("video_id").agg(
        F.min_by("channel_id", F.struct("first_landed_at", "channel_id")).alias("channel_id"),
        F.min("first_landed_at").alias("first_landed_at"))
    due = F.timestamp_micros(F.unix_micros("first_landed_at") + limit_min * MICROS_PER_MINUTE)
    now = listed.agg(F.max(F.unix_micros("last_landed_at"))).first()[0]
    known = fetched.groupBy("video_id").agg(F.min("fetched_at").alias("_fetched_at"))
    return (waiting.withColumn("due_at", due).where(F.unix_micros("due_at") <= F.lit(now).cast("long"))
            .join(known, "video_id", "left")
            .where(F.col("_fetched_at").isNull() | (F.col("_fetched_at") > F.col("due_at")))
            .select("video_id", "channel_id", "first_landed_at", "due_at"))


def report(lake: Lake, limit_min: int) -> None:
    """Append the overdue videos that no earlier run has reported."""
    reports = lake.read_table("reports", REPORTS)
    run = (reports.agg(F.max(CYCLE)).first()[0] or 0) + 1
    reported = reports.where(F.col(CYCLE) < run).select("video_id")
    missing = overdue(lake.read_table("listed", LISTED), lake.read_table("fetched", FETCHED), limit_min)
    lake.write_cycle("reports", run, missing.join(reported, "video_id", "left_anti"))


def stream_missing_metadata(spark: SparkSession, tables_dir: str, limit_min: int = 30, lake_root: str | None = None,
                            landing_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Read what has landed since the last run and report videos without metadata; returns all reports.

    The listing is read first: metadata that was in time for what it shows has then landed as well.  A
    run that stops midway is continued by the next one, and a report is made once and never taken back.
    """
    lake = Lake(spark, lake_root or shared_work_root(spark, "missing-metadata"))
    for table, source, schema, note in (("listed", "upload_listing", schemas.UPLOAD_LISTING, first_listed),
                                        ("fetched", "video_meta_raw", schemas.VIDEO_META_RAW, first_fetched)):
        stream = landed_stream(spark, landing_dir or tables_dir, schema, f"{source}*.parquet", max_files)

        def store(batch: DataFrame, batch_id: int, table=table, note=note) -> None:
            lake.write_cycle(table, batch_id, note(batch))
        (stream.writeStream.foreachBatch(store).option("checkpointLocation", lake.path("_checkpoints", table))
         .trigger(availableNow=True).start().awaitTermination())
    report(lake, limit_min)
    return lake.read_table("reports", REPORTS).drop(CYCLE)


STREAM_MISSING_METADATA_SQL = """
WITH listed AS (
  SELECT video_id, arg_min(channel_id, (landed_at, channel_id)) AS channel_id, min(landed_at) AS first_landed_at,
         min(landed_at) + INTERVAL 30 MINUTE AS due_at
  FROM upload_listing GROUP BY video_id)
SELECT * FROM listed l
WHERE due_at <= (SELECT max(landed_at) FROM upload_listing)
  AND NOT EXISTS (SELECT 1 FROM video_meta_raw m WHERE m.id = l.video_id AND m.fetched_at <= l.due_at)
"""
