"""Jobs from caption tracks to silver: track choice, segments, cleaning, contract, quarantine."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from captionflow.functions import text as tx
from captionflow.operators import quality as q
from captionflow.operators import tracks as tr
from captionflow.plans.context import DEFAULT_AS_OF, Context
from captionflow.sources import compaction, schemas
from captionflow.sources.lake import CYCLE, Lake, read_or_empty, shared_work_root

REBUILD_CYCLE = 1
SILVER_COLUMNS = [f.name for f in schemas.SILVER.fields]
QUARANTINE_COLUMNS = ["video_id", "seq", "text", "start", "duration", "reason"]
VERSIONS = "versions"


def write_segments(lake: Lake, cycle_id: int, rows: DataFrame, assessed: DataFrame, dt) -> None:
    """Write one cycle's silver, quarantine and version log from assessed segment rows.

    ``rows`` is persisted while the three outputs are written, so the tracks are read, chosen
    and cleaned once.
    """
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lake.write_cycle("silver", cycle_id, q.silver_rows(rows, dt).select(*SILVER_COLUMNS),
                         partition_by=("domain", "dt"))
        lake.write_cycle("quarantine", cycle_id, q.quarantine_rows(rows, dt),
                         partition_by=("domain", "dt"))
        lake.write_cycle(VERSIONS, cycle_id, assessed.select(
            "video_id", "domain", (~F.col("rejected")).alias("accepted"), "silver_rows"))
    finally:
        rows.unpersist()


def read_silver(lake: Lake, domain: str | None = None, visible: DataFrame | None = None) -> DataFrame:
    """Silver across cycles, optionally one domain (a partition filter) and only the
    (video_id, cycle_id) versions listed in ``visible``.  Empty and typed on a fresh lake.

    After a compaction the cycles up to the compacted one are read from its merged files."""
    df = lake.read_table("silver", schemas.SILVER)
    merged = compaction.latest_generation(lake)
    if merged is not None:
        df = compaction.read_generation(lake, merged.generation).unionByName(df.where(F.col(CYCLE) > merged.last_cycle))
    if domain is not None:
        df = df.where(F.col("domain") == F.lit(domain))
    if visible is not None:
        df = df.join(visible.select("video_id", CYCLE), ["video_id", CYCLE], "left_semi")
    return df


def build_silver(ctx: Context, lake: Lake, cycle_id: int = REBUILD_CYCLE) -> DataFrame:
    """Write the silver of all chosen tracks as one cycle and return it read back."""
    write_segments(lake, cycle_id, ctx.segment_rows, ctx.assessed, ctx.dt)
    return lake.read_cycle("silver", cycle_id, schemas.SILVER).select(*SILVER_COLUMNS)


def silver_build(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, lake_root: str | None = None) -> DataFrame:
    """Rebuild silver (and its quarantine) from stored caption tracks."""
    ctx = Context(spark, tables_dir, as_of)
    lake = Lake(spark, lake_root or shared_work_root(spark, "silver-build"))
    return build_silver(ctx, lake)


def quarantine(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, lake_root: str | None = None) -> DataFrame:
    """Every segment discarded on the way to silver, with its reason, read back."""
    ctx = Context(spark, tables_dir, as_of)
    lake = Lake(spark, lake_root or shared_work_root(spark, "quarantine"))
    build_silver(ctx, lake)
    return lake.read_cycle("quarantine", REBUILD_CYCLE, schemas.QUARANTINE).select(*QUARANTINE_COLUMNS)


def write_silver(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write silver as one cycle, partitioned by domain and day, and read that cycle back."""
    return silver_build(spark, tables_dir, lake_root=lake_root)


def row_audit(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, lake_root: str | None = None) -> DataFrame:
    """Segments read, quarantined, kept in silver and used by gold, per domain; recorded
    with the cycle under ``audit/``."""
    ctx = Context(spark, tables_dir, as_of)
    lake = Lake(spark, lake_root or shared_work_root(spark, "row-audit"))
    silver = build_silver(ctx, lake)
    audit = audit_counts(ctx, lake, REBUILD_CYCLE, silver)
    lake.write_cycle("audit", REBUILD_CYCLE, audit)
    return lake.read_cycle("audit", REBUILD_CYCLE, audit.schema).drop(CYCLE)


def audit_counts(ctx: Context, lake: Lake, cycle_id: int, silver: DataFrame) -> DataFrame:
    quarantined = lake.read_cycle("quarantine", cycle_id, schemas.QUARANTINE)
    q_counts = quarantined.groupBy("domain").agg(F.count(F.lit(1)).alias("quarantined"))
    s_counts = silver.groupBy("domain").agg(F.count(F.lit(1)).alias("in_silver"))
    gated = ctx.gate(silver).select("video_id")
    used = (silver.join(gated, "video_id", "left_semi").groupBy("domain")
            .agg(F.count(F.lit(1)).alias("used_by_gold")))
    domains = ctx.chosen.groupBy("domain").agg(F.sum("n_segments").alias("segments_read"))
    zero = F.lit(0).cast("bigint")
    return (domains.join(q_counts, "domain", "left").join(s_counts, "domain", "left")
            .join(used, "domain", "left")
            .select("domain", F.col("segments_read").cast("bigint"),
                    *[F.coalesce(c, zero).cast("bigint").alias(c) for c in ("quarantined", "in_silver", "used_by_gold")]))


def audit_segments(ctx: Context, rows: DataFrame) -> DataFrame:
    """Row audit of cycles, from the judged segment rows they wrote (which carry cycle_id and domain).

    Gold uses the silver rows of videos whose transcript, as the cycle wrote it, passes the topic gate.
    """
    version = F.concat_ws("@", "video_id", CYCLE)
    silver = rows.where(q.is_silver()).select(version.alias("video_id"), "domain", "seq", "clean_text")
    gated = ctx.gate(silver).select(F.col("video_id").alias("_version"), F.lit(True).alias("_gated"))
    written = F.when(q.is_silver(), F.lit(1)).otherwise(F.lit(0))
    per_video = rows.groupBy(CYCLE, "domain", "video_id").agg(F.count(F.lit(1)).alias("read"), F.sum(written).alias("kept"))
    return (per_video.join(gated, version == F.col("_version"), "left").groupBy(CYCLE, "domain").agg(
        F.sum("read").alias("segments_read"), F.sum(F.col("read") - F.col("kept")).alias("quarantined"),
        F.sum("kept").alias("in_silver"), F.sum(F.when(F.col("_gated"), F.col("kept")).otherwise(F.lit(0))).alias("used_by_gold")))


def read_silver_latest(spark: SparkSession, tables_dir: str, domain: str = "geopolitica",
                       lake_root: str | None = None) -> DataFrame:
    """One domain's silver across cycles, showing each video's latest accepted version.

    Every fetch of a video's chosen language is written as its own cycle, numbered by fetch
    order per video; a later rejected version does not hide an earlier accepted one.
    """
    ctx = Context(spark, tables_dir)
    lake = Lake(spark, lake_root or shared_work_root(spark, "silver-latest"))
    write_fetches(ctx, lake, ctx.dt)
    return read_silver(lake, domain, latest_accepted(lake)).select(*SILVER_COLUMNS)


def latest_accepted(lake: Lake) -> DataFrame:
    """The cycle of each video's latest accepted version."""
    versions = lake.read_table(VERSIONS, VERSIONS_SCHEMA)
    return versions.where("accepted").groupBy("video_id").agg(F.max(CYCLE).alias(CYCLE))


def write_fetches(ctx: Context, lake: Lake, dt: Column) -> None:
    """Write every fetch of a video's chosen language as its own cycle, numbered by fetch order per
    video; ``dt`` is the processing day, which may refer to ``fetched_at``."""
    tracks = ctx.tables.tracks()
    # the language doesn't depend on what is said, so transcripts stay out of this choice
    unread = tracks.withColumn("segments", F.lit(None).cast(tracks.schema["segments"].dataType))
    language = tr.pick_caption_track(unread, ctx.video_prefs, None).select("video_id", "language")
    fetches = (tracks.join(language, ["video_id", "language"])
               .join(ctx.video_prefs.select("video_id", "channel_id", "domain"), "video_id")
               .groupBy("video_id", "channel_id", "domain", "language", "fetched_at")
               .agg(F.max_by("segments", F.xxhash64("segments")).alias("segments"))
               .withColumn(CYCLE, F.row_number().over(Window.partitionBy("video_id").orderBy("fetched_at")).cast("bigint")))
    rows = q.segment_rows(q.without_gaps(fetches), "domain", CYCLE, "fetched_at", version=(CYCLE,)).persist(StorageLevel.MEMORY_AND_DISK)
    assessed = q.assess_versions(rows, "video_id", CYCLE, "domain")
    try:
        lake.write_cycles("silver", q.silver_rows(rows, dt, CYCLE).select(*SILVER_COLUMNS, CYCLE),
                          partition_by=("domain", "dt"))
        lake.write_cycles(VERSIONS, assessed.select("video_id", "domain", CYCLE,
                                                    (~F.col("rejected")).alias("accepted"), "silver_rows"))
    finally:
        rows.unpersist()


def compact_silver(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Compact a lake in which every fetch of a transcript was written as its own cycle, on the day it was
    fetched, and return all silver that readers see."""
    ctx = Context(spark, tables_dir)
    lake = Lake(spark, lake_root or shared_work_root(spark, "compact-silver"))
    write_fetches(ctx, lake, F.to_date("fetched_at"))
    compaction.compact(lake, read_silver(lake, visible=latest_accepted(lake)))
    return read_silver(lake, visible=latest_accepted(lake)).select(*SILVER_COLUMNS)


VERSIONS_SCHEMA = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("silver_rows", T.LongType()),
])


def bronze_landing(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Store raw caption tracks unchanged, each distinct row once, and read them back.

    Landing compares a content key with what bronze already holds, so landing the same rows
    again adds nothing.
    """
    ctx = Context(spark, tables_dir)
    lake = Lake(spark, lake_root or shared_work_root(spark, "bronze"))
    land_bronze(lake, ctx.tables.tracks(), landing_id=1)
    return read_bronze(lake)


BRONZE_SCHEMA = T.StructType([*schemas.CAPTION_TRACKS.fields, T.StructField("row_key", T.StringType()),
                              T.StructField("landing", T.LongType())])


def _row_key(df: DataFrame) -> DataFrame:
    return df.withColumn("row_key", F.sha2(F.to_json(F.struct(
        "video_id", "language", F.unix_micros("fetched_at").alias("fetched_at"), "segments")), 256))


def read_bronze(lake: Lake) -> DataFrame:
    schema = BRONZE_SCHEMA
    df = read_or_empty(lake.spark, lake.path("bronze"), schema)
    return df.select("video_id", "language", "fetched_at", "segments")


def land_bronze(lake: Lake, tracks: DataFrame, landing_id: int) -> None:
    """Append the tracks not yet in bronze as landing ``landing_id`` (replaced whole)."""
    schema = BRONZE_SCHEMA
    existing = (read_or_empty(lake.spark, lake.path("bronze"), schema)
                .where(F.col("landing") != F.lit(int(landing_id))).select("row_key"))
    new = _row_key(tracks.distinct()).join(existing, "row_key", "left_anti")
    new.write.mode("overwrite").parquet(lake.path("bronze", f"landing={int(landing_id)}"))


def pick_caption_track(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The chosen caption track per video and its number of segments."""
    return Context(spark, tables_dir, as_of).chosen.select("video_id", "language", "fetched_at", "n_segments")


def explode_segments(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per segment of each chosen track."""
    return tr.explode_segments(Context(spark, tables_dir, as_of).chosen)


def normalize_text(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Folded caption text per segment."""
    seg = tr.explode_segments(Context(spark, tables_dir, as_of).chosen)
    return seg.select("video_id", "seq", tx.normalize_text(F.col("text")).alias("norm_text"))


def filter_tokens(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cleaned caption text per segment: stopwords and short tokens dropped."""
    seg = tr.explode_segments(Context(spark, tables_dir, as_of).chosen)
    return seg.select("video_id", "seq", tx.clean_text(F.col("text")).alias("clean_text"))


def to_silver(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Segments projected to the silver shape, before the contract."""
    return q.to_silver(Context(spark, tables_dir, as_of).segment_rows)


def enforce_contract(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Contract result per non-empty segment."""
    return q.enforce_contract(Context(spark, tables_dir, as_of).segment_rows)


def content_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every distinct caption track fetch."""
    return tr.content_fingerprint(Context(spark, tables_dir).tables.tracks())


def transcript_stats(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Segments, silver rows, words and seconds of each chosen transcript."""
    return Context(spark, tables_dir, as_of).assessed.select(
        "video_id", "n_segments", "silver_rows", "words", "seconds", "rejected")


def rejection_rate_by_channel(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of videos the contract rejects and quarantined segments by reason, per channel."""
    ctx = Context(spark, tables_dir, as_of)
    videos = ctx.assessed.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("videos"), F.count_if("rejected").alias("rejected"))
    discarded = ctx.segment_rows.where(~q.is_silver())
    reasons = discarded.groupBy("channel_id").agg(
        *[F.count_if(q.quarantine_reason() == r).alias(r) for r in (q.EMPTY_TEXT, q.FAILED_RULE, q.REJECTED_VIDEO)])
    zero = F.lit(0).cast("bigint")
    return videos.join(reasons, "channel_id", "left").select(
        "channel_id", F.col("videos").cast("bigint"), F.col("rejected").cast("bigint"),
        (F.col("rejected") / F.col("videos")).alias("rejected_share"),
        *[F.coalesce(r, zero).cast("bigint").alias(r) for r in (q.EMPTY_TEXT, q.FAILED_RULE, q.REJECTED_VIDEO)])


def caption_language_coverage(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per channel: listed videos with a preferred-language track, only other tracks, or none."""
    ctx = Context(spark, tables_dir, as_of)
    tracks = ctx.tables.tracks().where(F.col("fetched_at") <= ctx.as_of).select("video_id", "language")
    per_video = (tracks.join(ctx.video_prefs.select("video_id", "languages"), "video_id")
                 .groupBy("video_id").agg(
                     F.max(F.array_position("languages", F.col("language")) > 0).alias("_pref")))
    v = ctx.video_prefs.select("video_id", "channel_id").join(per_video, "video_id", "left")
    return v.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("videos"),
        F.count_if(F.col("_pref")).alias("preferred"),
        F.count_if(~F.col("_pref")).alias("other_only"),
        F.count_if(F.col("_pref").isNull()).alias("no_track"))


# DuckDB statements computing the same results as the track and silver jobs above at the
# default as_of; the test suite compares the jobs with them.  Cleaning uses DuckDB's own
# accent stripping, and the contract is a plain anti-join, independent of the Spark rewrite.
_STOPWORDS_SQL = "['entao', 'olha', 'ne', 'tipo', 'veja', 'bem', 'o', 'a', 'que', 'de', 'e', 'aqui', 'isso', 'na', 'pratica', 'com', 'para']"

CHOSEN_TRACKS_SQL = """
video AS (
  SELECT video_id, channel_id FROM (
    SELECT video_id, channel_id, row_number() OVER (PARTITION BY video_id ORDER BY landed_at, channel_id) AS rn
    FROM upload_listing) WHERE rn = 1),
prefs AS (
  SELECT v.video_id, v.channel_id, c.domain, coalesce(c.languages, ['pt', 'pt-BR']) AS languages
  FROM video v JOIN channel_config c USING (channel_id)),
ranked AS (
  SELECT t.video_id, p.channel_id, p.domain, t.language, t.fetched_at, t.segments,
         row_number() OVER (PARTITION BY t.video_id ORDER BY list_position(p.languages, t.language), t.fetched_at DESC) AS rn
  FROM caption_tracks t JOIN prefs p USING (video_id)
  WHERE t.fetched_at <= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND list_position(p.languages, t.language) > 0),
chosen AS (SELECT * FROM ranked WHERE rn = 1)
"""

SILVER_SQL = CHOSEN_TRACKS_SQL + f""",
seg AS (
  SELECT video_id, channel_id, domain, generate_subscripts(segments, 1) - 1 AS seq, unnest(segments) AS s FROM chosen),
cleaned AS (
  SELECT video_id, channel_id, domain, seq::BIGINT AS seq, s.text AS text, s.start AS start, s.duration AS duration,
         array_to_string(list_filter(string_split_regex(regexp_replace(strip_accents(lower(s.text)), '[^a-z]', ' ', 'g'), ' +'),
                                     lambda t: length(t) >= 3 AND NOT list_contains({_STOPWORDS_SQL}, t)), ' ') AS clean_text
  FROM seg),
bad AS (
  SELECT DISTINCT video_id FROM cleaned
  WHERE text IS NULL OR (clean_text <> '' AND (start IS NULL OR isnan(start) OR start < 0
                                                OR duration IS NULL OR isnan(duration) OR duration <= 0))),
silver AS (
  SELECT video_id, channel_id, seq, clean_text, start, duration, len(string_split(clean_text, ' '))::BIGINT AS n_words, domain,
         DATE '2026-06-01' AS dt
  FROM cleaned WHERE clean_text <> '' AND video_id NOT IN (SELECT video_id FROM bad))
"""

PICK_CAPTION_TRACK_SQL = "WITH " + CHOSEN_TRACKS_SQL + """
SELECT video_id, language, fetched_at, len(segments)::BIGINT AS n_segments FROM chosen
"""

SILVER_BUILD_SQL = "WITH " + SILVER_SQL + """
SELECT video_id, seq, clean_text, start, duration, n_words, domain, dt FROM silver
"""

CONTENT_FINGERPRINT_SQL = """
SELECT video_id, language, fetched_at,
       max(CASE WHEN list_bool_or(list_transform(segments, lambda s: s.text IS NULL)) THEN NULL
                ELSE substr(sha256(array_to_string(list_transform(segments, lambda s: s.text), ' ')), 1, 16) END) AS content_hash
FROM caption_tracks GROUP BY video_id, language, fetched_at
"""

_BAD_START_SQL = "(start IS NULL OR isnan(start) OR start < 0)"
_BAD_DURATION_SQL = "(duration IS NULL OR isnan(duration) OR duration <= 0)"

EXPLODE_SEGMENTS_SQL = "WITH " + SILVER_SQL + """
SELECT video_id, seq, text, start, duration FROM cleaned
"""

TO_SILVER_SQL = "WITH " + SILVER_SQL + """
SELECT video_id, seq, clean_text, start, duration, len(string_split(clean_text, ' '))::BIGINT AS n_words
FROM cleaned WHERE clean_text <> ''
"""

ENFORCE_CONTRACT_SQL = "WITH " + SILVER_SQL + f"""
SELECT video_id, seq,
       list_filter([CASE WHEN {_BAD_START_SQL} THEN 'start_ge_0' END,
                    CASE WHEN {_BAD_DURATION_SQL} THEN 'duration_gt_0' END], lambda r: r IS NOT NULL) AS failed_rules,
       video_id IN (SELECT video_id FROM bad) AS video_rejected
FROM cleaned WHERE clean_text <> ''
"""

QUARANTINE_SQL = "WITH " + SILVER_SQL + f"""
SELECT video_id, seq, text, start, duration,
       CASE WHEN clean_text IS NULL OR clean_text = '' THEN 'empty_text'
            WHEN {_BAD_START_SQL} OR {_BAD_DURATION_SQL} THEN 'failed_rule'
            ELSE 'rejected_video' END AS reason
FROM cleaned c
WHERE NOT (coalesce(clean_text, '') <> '' AND video_id NOT IN (SELECT video_id FROM bad))
"""

TRANSCRIPT_STATS_SQL = "WITH " + SILVER_SQL + """
SELECT c.video_id, len(c.segments)::BIGINT AS n_segments, coalesce(s.rows, 0)::BIGINT AS silver_rows,
       coalesce(s.words, 0)::BIGINT AS words, coalesce(s.seconds, 0.0) AS seconds,
       c.video_id IN (SELECT video_id FROM bad) AS rejected
FROM chosen c LEFT JOIN (SELECT video_id, count(*) AS rows, sum(n_words) AS words, sum(duration) AS seconds
                         FROM silver GROUP BY video_id) s USING (video_id)
"""

REJECTION_RATE_BY_CHANNEL_SQL = "WITH " + SILVER_SQL + f""",
q AS (SELECT c.channel_id,
             CASE WHEN clean_text IS NULL OR clean_text = '' THEN 'empty_text'
                  WHEN {_BAD_START_SQL} OR {_BAD_DURATION_SQL} THEN 'failed_rule'
                  ELSE 'rejected_video' END AS reason
      FROM cleaned c WHERE NOT (coalesce(clean_text, '') <> '' AND video_id NOT IN (SELECT video_id FROM bad))),
v AS (SELECT channel_id, count(*) AS videos, count(*) FILTER (WHERE video_id IN (SELECT video_id FROM bad)) AS rejected
      FROM chosen GROUP BY channel_id)
SELECT v.channel_id, v.videos::BIGINT AS videos, v.rejected::BIGINT AS rejected, v.rejected / v.videos AS rejected_share,
       (SELECT count(*) FROM q WHERE q.channel_id = v.channel_id AND reason = 'empty_text')::BIGINT AS empty_text,
       (SELECT count(*) FROM q WHERE q.channel_id = v.channel_id AND reason = 'failed_rule')::BIGINT AS failed_rule,
       (SELECT count(*) FROM q WHERE q.channel_id = v.channel_id AND reason = 'rejected_video')::BIGINT AS rejected_video
FROM v
"""

CAPTION_LANGUAGE_COVERAGE_SQL = "WITH " + CHOSEN_TRACKS_SQL + """,
per_video AS (
  SELECT p.video_id, p.channel_id,
         coalesce(bool_or(coalesce(list_position(p.languages, t.language), 0) > 0), false) AS preferred, count(t.video_id) AS tracks
  FROM prefs p LEFT JOIN caption_tracks t
    ON t.video_id = p.video_id AND t.fetched_at <= TIMESTAMPTZ '2026-06-01 00:00:00+00'
  GROUP BY p.video_id, p.channel_id)
SELECT channel_id, count(*)::BIGINT AS videos,
       count(*) FILTER (WHERE preferred)::BIGINT AS preferred,
       count(*) FILTER (WHERE tracks > 0 AND NOT preferred)::BIGINT AS other_only,
       count(*) FILTER (WHERE tracks = 0)::BIGINT AS no_track
FROM per_video GROUP BY channel_id
"""
