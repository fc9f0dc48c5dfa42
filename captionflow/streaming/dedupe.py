"""Streaming dedupe of landed poll snapshots with permanent per-video state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from captionflow.sources import schemas
from captionflow.sources.streams import landed_stream
from captionflow.sources.lake import Lake, read_or_empty, shared_work_root

EMITTED = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("published_text", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])


def first_rows(batch: DataFrame) -> DataFrame:
    """Each video's earliest-landed row in the batch (ties: poll_id, channel_id, publish text
    with null last)."""
    order = F.struct("landed_at", "poll_id", "channel_id", F.col("published_at").isNull(), "published_at")
    best = F.min_by(F.struct("poll_id", "landed_at", "channel_id", F.col("published_at").alias("published_text")), order)
    return batch.groupBy("video_id").agg(best.alias("_r")).select("video_id", "_r.*")


def emit_new(lake: Lake, batch: DataFrame, batch_id: int) -> None:
    """Append videos never emitted by an earlier batch; the emitted table is the state."""
    seen = (read_or_empty(lake.spark, lake.path("emitted"), EMITTED)
            .where(F.col("batch_id") < F.lit(int(batch_id))).select("video_id"))
    new = first_rows(batch).join(seen, "video_id", "left_anti")
    new.write.mode("overwrite").parquet(lake.path("emitted", f"batch_id={int(batch_id)}"))


def stream_dedupe_listing(spark: SparkSession, tables_dir: str, lake_root: str | None = None,
                          landing_dir: str | None = None, file_glob: str = "upload_listing*.parquet") -> DataFrame:
    """Emit each listed video once, the first time it is seen; returns the emitted table."""
    lake = Lake(spark, lake_root or shared_work_root(spark, "stream-dedupe"))
    stream = landed_stream(spark, landing_dir or tables_dir, schemas.UPLOAD_LISTING, file_glob)
    query = (stream.writeStream.foreachBatch(lambda df, bid: emit_new(lake, df, bid))
             .option("checkpointLocation", lake.path("_checkpoints", "dedupe"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_or_empty(spark, lake.path("emitted"), EMITTED).drop("batch_id")
