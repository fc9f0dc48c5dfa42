"""Gold kept current by what changed, from counts stored for each version of a transcript.

A refresh takes up the tracks fetched since the one before.  When a newer or more preferred track replaces
a video's version, the old version's stored counts are subtracted and the new one's added; videos without
new tracks are not read.  Several days are refreshed in one pass, with the same result as one by one.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from captionflow.functions.times import to_utc, ts_literal
from captionflow.operators import mentions as mn
from captionflow.operators import quality as q
from captionflow.plans.context import DEFAULT_AS_OF, Context
from captionflow.plans.gold import stored_domains, write_gold
from captionflow.sources.lake import CYCLE, Lake, shared_work_root

FIRST_REFRESH = "2026-03-02T00:00:00+00:00"
_VERSION = T.StructType().add("video_id", "string").add("version", T.StructType().add("preference", "integer").add(
    "fetched_at", "timestamp").add("hash", "long"))
_KEY = T.StructType().add("domain", "string").add("entity", "string").add("other", "string")
#: Versions by the refresh that first showed them; counts per version; changes per refresh; refreshes done.
#: ``other`` is the second entity of a pair, null for a mention.
VERSIONS = _VERSION
COUNTS = T.StructType([*_VERSION.fields, *_KEY.fields, T.StructField("n", T.LongType())])
CHANGES = T.StructType([T.StructField("refreshed_at", T.TimestampType()), *_KEY.fields, T.StructField("change", T.LongType())])
DONE = T.StructType().add("until", "timestamp")


def next_midnight(at: Column) -> Column:
    """The first UTC midnight at or after ``at``."""
    return F.date_trunc("day", at - F.expr("interval 1 microsecond")) + F.expr("interval 1 day")


def version_chain(seen: DataFrame, current: DataFrame) -> DataFrame:
    """Versions in the order in which refreshes show them.

    ``seen`` has new tracks (``video_id``, ``version``, ``at``: the refresh), ``current`` the stored version of
    each video.  Returns ``video_id``, ``version``, ``since`` (null: stored earlier) and ``until`` (null: current).
    """
    daily = seen.groupBy("video_id", "at").agg(F.max("version").alias("version"))
    rows = daily.unionByName(current.select("video_id", F.lit(None).cast("timestamp").alias("at"), "version"))
    in_time = Window.partitionBy("video_id").orderBy("at")  # the stored version comes first
    before = F.max("version").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    shown = rows.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("version") > F.col("_before")))
    return shown.select("video_id", "version", F.col("at").alias("since"), F.lead("at").over(in_time).alias("until"))


def count_versions(ctx: Context, tracks: DataFrame) -> DataFrame:
    """Mentions and pairs in each track (``video_id``, ``version``, ``domain``, ``segments``), as gold counts them.

    Silver and the entities found in it are stored, as several counts read them and would clean all texts again.
    """
    name = F.struct("video_id", "version")
    rows = q.segment_rows(tracks.withColumn("of", name).withColumn("video_id", F.xxhash64("video_id", "version").cast("string")), "domain", "of")
    silver = q.silver_rows(rows, ctx.dt, "of").checkpoint()
    sets = ctx.matched_segments(silver, "of").checkpoint().withColumn("domain", F.struct("domain", "of"))
    pairs = mn.co_mention_counts_from_sets(sets).select("domain", F.col("entity_a").alias("entity"), F.col("entity_b").alias("other"), F.col("co_mentions").alias("n"))
    single = mn.mention_counts(sets.select("domain", F.explode("entities").alias("entity"))).select(
        "domain", "entity", F.lit(None).cast("string").alias("other"), F.col("mentions").alias("n"))
    return single.unionByName(pairs).select("domain.of.*", "domain.domain", "entity", "other", "n")


def refresh(ctx: Context, lake: Lake, until: datetime, first: datetime) -> None:
    """Bring gold to the midnight ``until`` and store what changed at every midnight since the last refresh.

    A refresh that was done before changes nothing; one that was interrupted is repeated from the same state.
    """
    seconds, last = lake.read_table("gold_refreshes", DONE).agg(F.max(F.unix_seconds("until")), F.max(CYCLE)).first()
    done = None if seconds is None else datetime.fromtimestamp(seconds, timezone.utc)
    if done is not None and done >= until:
        return
    number = int(last or 0) + 1
    tracks = ctx.tables.tracks().where(F.col("fetched_at") <= ts_literal(until))
    if done is not None:
        tracks = tracks.where(F.col("fetched_at") > ts_literal(done))
    version = F.struct((-F.array_position("languages", F.col("language"))).cast("int").alias("preference"), "fetched_at",
                       F.xxhash64("segments").alias("hash"))
    tracks = (tracks.join(ctx.video_prefs.hint("shuffle_merge"), "video_id").where(F.array_position("languages", F.col("language")) > 0)
              .withColumn("version", version))
    seen = tracks.select("video_id", "version", F.greatest(next_midnight(F.col("fetched_at")), ts_literal(first)).alias("at"))
    stored = lake.read_table("gold_versions", VERSIONS).where(F.col(CYCLE) < number).join(seen.select("video_id"), "video_id", "left_semi")
    chain = version_chain(seen, stored.groupBy("video_id").agg(F.max("version").alias("version"))).checkpoint()
    new = chain.where(F.col("since").isNotNull()).select("video_id", "version")
    lake.write_cycle("gold_versions", number, new)
    chosen = (tracks.join(new, ["video_id", "version"]).groupBy("video_id", "version", "domain")
              .agg(F.first("segments").alias("segments")))  # equal fetches have equal segments
    lake.write_cycle("gold_counts", number, count_versions(ctx, chosen))

    counts = lake.read_table("gold_counts", COUNTS).where(F.col(CYCLE) <= number).join(chain, ["video_id", "version"])
    moves = F.explode(F.array(F.struct(F.col("since").alias("at"), F.col("n").alias("n")),
                              F.struct(F.col("until").alias("at"), (-F.col("n")).alias("n"))))
    lake.write_cycle("gold_changes", number, counts.select("domain", "entity", "other", moves.alias("_m")).where("_m.at is not null")
                     .groupBy(F.col("_m.at").alias("refreshed_at"), "domain", "entity", "other").agg(F.sum("_m.n").alias("change")).where("change != 0"))
    total = (lake.read_table("gold_changes", CHANGES).where(F.col(CYCLE) <= number).groupBy("domain", "entity", "other")
             .agg(F.sum("change").alias("n")).where("n > 0"))
    write_gold(lake, total.where("other is null").select("domain", "entity", F.col("n").alias("mentions")),
               total.where("other is not null").select("domain", F.col("entity").alias("entity_a"), F.col("other").alias("entity_b"), F.col("n").alias("co_mentions")),
               stored_domains(lake).union(total.select("domain")).distinct())
    lake.write_cycle("gold_refreshes", number, ctx.spark.range(1).select(ts_literal(until).alias("until")))


def gold_changes(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, first_refresh: str = FIRST_REFRESH,
                 lake_root: str | None = None) -> DataFrame:
    """Refresh gold at every midnight up to ``as_of`` and return, per refresh, the mention counts that changed.

    With the same ``lake_root`` a later ``as_of`` continues from the last refresh.
    """
    ctx, first = Context(spark, tables_dir, as_of), to_utc(first_refresh)
    lake = Lake(spark, lake_root or shared_work_root(spark, "gold-changes"))
    until = ctx.as_of_dt.replace(hour=0, minute=0, second=0, microsecond=0)
    if until >= first:
        refresh(ctx, lake, until, first)
    so_far = Window.partitionBy("domain", "entity").orderBy("refreshed_at")  # at most one row per refresh
    return (lake.read_table("gold_changes", CHANGES).where("other is null")
            .select("refreshed_at", "domain", "entity", F.sum("change").over(so_far).alias("mentions"), "change"))
