"""Keep gold current from landed caption tracks as a stream.

Each micro-batch lands its tracks in bronze, re-chooses the track of every video it touched
(among all tracks landed so far), writes that video's new silver version under the batch id,
and rebuilds gold from the latest version of every video.  A newer fetch therefore replaces
its video's older version, and only touched videos are cleaned again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from captionflow.operators import quality as q
from captionflow.operators import tracks as tr
from captionflow.plans.context import DEFAULT_AS_OF, Context
from captionflow.plans.gold import read_gold, rebuild_gold
from captionflow.plans.silver import SILVER_COLUMNS, VERSIONS, VERSIONS_SCHEMA, land_bronze, read_bronze, read_silver, write_segments
from captionflow.sources import schemas
from captionflow.sources.streams import landed_stream
from captionflow.sources.lake import CYCLE, Lake, shared_work_root

STEP = 1_000_000
#: The as_of of every run of the stream.
AS_OF = T.StructType([T.StructField("as_of", T.TimestampType())])


def refresh_batch(ctx: Context, lake: Lake, batch: DataFrame, batch_id: int) -> None:
    """Land a micro-batch and bring gold up to date.  Batches are numbered in steps, which leaves
    room for the versions that runs with another ``as_of`` write in between."""
    cycle = STEP * (int(batch_id) + 1)
    land_bronze(lake, batch, landing_id=cycle)  # later fetches too: a run with a later as_of reads them
    choose_again(ctx, lake, batch.select("video_id").distinct(), cycle)


def catch_up(ctx: Context, lake: Lake) -> None:
    """Choose again for videos with tracks that landed earlier but were fetched after the as_of of the last run."""
    last = lake.read_table("as_of", AS_OF).agg(F.max(CYCLE), F.max_by("as_of", CYCLE)).first()
    if last[1] is None or last[1] == ctx.spark.range(1).select(ctx.as_of).first()[0]:
        return
    old, new = F.lit(last[1]).cast("timestamp"), ctx.as_of
    between = read_bronze(lake).where(F.col("fetched_at").between(F.least(old, new), F.greatest(old, new)))
    cycle = lake.read_table(VERSIONS, VERSIONS_SCHEMA).agg(F.max(CYCLE)).first()[0] or 0
    choose_again(ctx, lake, between.select("video_id").distinct(), int(cycle) + 1)


def choose_again(ctx: Context, lake: Lake, touched: DataFrame, cycle: int) -> None:
    """Write the silver that some videos have now as version ``cycle``, and rebuild gold.  A video whose
    tracks are all fetched later has none, so it gets an empty version."""
    bronze = read_bronze(lake).join(touched, "video_id", "left_semi")
    prefs = ctx.video_prefs.join(touched, "video_id", "left_semi")
    chosen = tr.pick_caption_track(bronze, prefs, ctx.as_of)
    rows = q.segment_rows(chosen, "channel_id", "domain")
    assessed = prefs.select("video_id", "domain").join(
        q.assess_tracks(chosen, rows).drop("domain"), "video_id", "left").withColumn("rejected", F.coalesce("rejected", F.lit(True)))
    write_segments(lake, cycle, rows, assessed, ctx.dt)
    versions = lake.read_table(VERSIONS, VERSIONS_SCHEMA)
    latest = versions.groupBy("video_id").agg(F.max(CYCLE).alias(CYCLE))
    rebuild_gold(ctx, lake, read_silver(lake, visible=latest).select(*SILVER_COLUMNS))


def stream_gold_refresh(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, lake_root: str | None = None,
                        landing_dir: str | None = None, file_glob: str = "caption_tracks*.parquet") -> DataFrame:
    """Stream the landed caption tracks into gold; returns the final gold mentions."""
    ctx = Context(spark, tables_dir, as_of)
    lake = Lake(spark, lake_root or shared_work_root(spark, "stream-gold"))
    stream = landed_stream(spark, landing_dir or tables_dir, schemas.CAPTION_TRACKS, file_glob)
    done = lake.read_table("as_of", AS_OF).agg(F.max(CYCLE)).first()[0] or 0
    catch_up(ctx, lake)
    lake.write_cycle("as_of", int(done) + 1, spark.range(1).select(ctx.as_of.alias("as_of")))
    query = (stream.writeStream.foreachBatch(lambda df, bid: refresh_batch(ctx, lake, df, bid))
             .option("checkpointLocation", lake.path("_checkpoints", "gold"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_gold(lake, "mentions").select("domain", "entity", "mentions")
