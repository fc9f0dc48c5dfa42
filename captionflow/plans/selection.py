"""Jobs over channel settings, listings and metadata: which uploads a cycle selects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from captionflow.operators import channels as ch
from captionflow.operators import listing as ls
from captionflow.operators import metadata as md
from captionflow.operators import selection as sel
from captionflow.plans.context import DEFAULT_AS_OF, Context
from captionflow.sources.lake import Lake, shared_work_root


LISTED = ("video_id", "channel_id", "published_at")


def active_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective settings of the active channels, absent settings defaulted."""
    return ch.active_channels(Context(spark, tables_dir).channels)


def flatten_video_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat metadata row per distinct fetch of the video API."""
    return Context(spark, tables_dir).meta_flat


def latest_video_metadata(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The most recent metadata fetch per video at ``as_of``."""
    return Context(spark, tables_dir, as_of).latest_meta


def validate_listing(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Flag unusable listing rows and write them to the listing quarantine table."""
    ctx = Context(spark, tables_dir)
    checked = ls.validate_listing(ctx.listing, ctx.channels)
    lake = Lake(spark, lake_root or shared_work_root(spark, "validate-listing"))
    bad = checked.where("reason is not null")
    bad.write.mode("overwrite").parquet(lake.path("listing_quarantine"))
    return checked


def dedupe_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed video with first and last sighting, poll counts and lateness."""
    return ls.dedupe_listing(Context(spark, tables_dir).listing)


def after_watermark(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Candidates published strictly after their channel's mark."""
    ctx = Context(spark, tables_dir, as_of)
    return sel.after_watermark(ctx.candidates, ctx.tables.marks()).select(*LISTED)


def within_lookback(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Candidates published within their channel's lookback window."""
    ctx = Context(spark, tables_dir, as_of)
    return sel.within_lookback(ctx.candidates, ctx.active, ctx.as_of).select(*LISTED)


def fresh_candidates(ctx: Context) -> DataFrame:
    return sel.within_lookback(sel.after_watermark(ctx.candidates, ctx.tables.marks()), ctx.active, ctx.as_of)


def cap_per_channel(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each channel's newest uploads up to its cap, among the fresh candidates."""
    ctx = Context(spark, tables_dir, as_of)
    return sel.cap_per_channel(fresh_candidates(ctx), ctx.active, ctx.cap_bound).select(*LISTED, "rank")


def attach_metadata(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Capped uploads with their latest metadata; uploads without metadata disappear."""
    ctx = Context(spark, tables_dir, as_of)
    capped = sel.cap_per_channel(fresh_candidates(ctx), ctx.active, ctx.cap_bound)
    return sel.attach_metadata(capped, ctx.latest_meta).select(
        "video_id", "channel_id", "published_at", "title", "live_status", "duration_iso", "view_count")


def drop_live(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest metadata of finished uploads (not live, not upcoming)."""
    return md.drop_live(Context(spark, tables_dir, as_of).latest_meta).select("video_id", "live_status")


def selected(ctx: Context) -> DataFrame:
    return sel.select_new_uploads(ctx.candidates, ctx.tables.marks(), ctx.active, ctx.latest_meta,
                                  ctx.as_of, ctx.cap_bound)


def select_new_uploads(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The cycle's discovered videos for every active channel."""
    return selected(Context(spark, tables_dir, as_of))


# DuckDB statement computing the same result as ``active_channels`` over the landed tables;
# the test suite compares the job with it.
ACTIVE_CHANNELS_SQL = """
SELECT channel_id, name, domain, coalesce(interval_min, 60)::INTEGER AS interval_min,
       coalesce(max_videos, 5)::INTEGER AS max_videos,
       CASE WHEN coalesce(len(terms), 0) > 0 THEN terms
            ELSE ['guerra', 'sancao', 'conflito', 'embargo', 'tropas', 'fronteira', 'acordo'] END AS terms,
       coalesce(lookback_days, 30)::INTEGER AS lookback_days,
       coalesce(languages, ['pt', 'pt-BR']) AS languages
FROM channel_config WHERE active IS NULL OR active
"""


def _parse_sql(col: str) -> str:
    """DuckDB expression with the publish-time parsing rule of ``functions.times.parse_instant``."""
    zoned = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})"
    unzoned = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?"
    return (f"CASE WHEN substr({col}, 12, 2) >= '24' THEN NULL "
            f"WHEN regexp_full_match({col}, '{zoned}') THEN TRY_CAST({col} AS TIMESTAMPTZ) "
            f"WHEN regexp_full_match({col}, '{unzoned}') THEN TRY_CAST({col} || '+00:00' AS TIMESTAMPTZ) END")


# DuckDB statements computing the same results as the listing jobs above (as_of 2026-06-01).
DEDUPE_LISTING_SQL = f"""
WITH first AS (
  SELECT video_id, channel_id, published_at AS text,
         row_number() OVER (PARTITION BY video_id ORDER BY landed_at, channel_id, published_at NULLS LAST) AS rn
  FROM upload_listing),
agg AS (SELECT video_id, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
               count(DISTINCT poll_id) AS n_polls, count(*) AS n_rows FROM upload_listing GROUP BY video_id),
p AS (SELECT f.video_id, f.channel_id, {_parse_sql('f.text')} AS published_at FROM first f WHERE rn = 1)
SELECT a.video_id, p.channel_id, p.published_at, a.first_landed_at, a.last_landed_at, a.n_polls, a.n_rows,
       floor((epoch_us(a.first_landed_at) - epoch_us(p.published_at)) / 1000000.0)::BIGINT AS lateness_s
FROM agg a JOIN p USING (video_id)
"""

VALIDATE_LISTING_SQL = f"""
SELECT poll_id, landed_at, channel_id, video_id, published_at AS published_text,
       {_parse_sql('published_at')} AS published_at,
       CASE WHEN channel_id NOT IN (SELECT channel_id FROM channel_config) THEN 'unknown_channel'
            WHEN ({_parse_sql('published_at')}) IS NULL THEN 'bad_published_at' END AS reason
FROM (SELECT DISTINCT * FROM upload_listing)
"""

_CANDIDATES_SQL = f"""
active AS (SELECT channel_id, coalesce(lookback_days, 30) AS lookback_days FROM channel_config WHERE active IS NULL OR active),
rows AS (SELECT l.* FROM upload_listing l JOIN active USING (channel_id) WHERE l.landed_at <= TIMESTAMPTZ '2026-06-01 00:00:00+00'),
first AS (SELECT video_id, channel_id, published_at AS text,
                 row_number() OVER (PARTITION BY video_id ORDER BY landed_at, channel_id, published_at NULLS LAST) AS rn FROM rows),
cands AS (SELECT video_id, channel_id, {_parse_sql('text')} AS published_at FROM first WHERE rn = 1)
"""

AFTER_WATERMARK_SQL = f"""
WITH {_CANDIDATES_SQL}
SELECT c.video_id, c.channel_id, c.published_at
FROM cands c LEFT JOIN channel_marks m USING (channel_id)
WHERE m.last_published_at IS NULL OR c.published_at > m.last_published_at
"""

WITHIN_LOOKBACK_SQL = f"""
WITH {_CANDIDATES_SQL}
SELECT c.video_id, c.channel_id, c.published_at
FROM cands c JOIN active a USING (channel_id)
WHERE c.published_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00' - to_days(a.lookback_days)
"""

_COUNT_SQL = "coalesce(CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS BIGINT) END, 0)::BIGINT"

_FLAT_SQL = f"""
flat AS (
  SELECT id AS video_id, fetched_at, coalesce(snippet.title, '') AS title,
         substring(coalesce(snippet.description, ''), 1, 500) AS description,
         {_parse_sql('snippet.publishedAt')} AS published_at,
         coalesce(contentDetails.duration, '') AS duration_iso,
         {_COUNT_SQL.format(c='statistics.viewCount')} AS view_count,
         {_COUNT_SQL.format(c='statistics.likeCount')} AS like_count,
         {_COUNT_SQL.format(c='statistics.commentCount')} AS comment_count,
         coalesce(snippet.tags, []) AS tags, array_to_string(coalesce(snippet.tags, []), ',') AS tags_joined,
         coalesce(snippet.categoryId, '') AS category_id, coalesce(snippet.defaultAudioLanguage, '') AS audio_language,
         coalesce(snippet.liveBroadcastContent, 'none') AS live_status
  FROM (SELECT DISTINCT * FROM video_meta_raw)),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, view_count DESC, title DESC, duration_iso DESC,
                       description DESC, like_count DESC, comment_count DESC, category_id DESC, audio_language DESC,
                       live_status DESC, tags_joined DESC) AS rn
    FROM flat WHERE fetched_at <= TIMESTAMPTZ '2026-06-01 00:00:00+00') WHERE rn = 1)
"""

FLATTEN_VIDEO_METADATA_SQL = "WITH " + _FLAT_SQL + "SELECT * FROM flat"

LATEST_VIDEO_METADATA_SQL = "WITH " + _FLAT_SQL + "SELECT * FROM latest"

DROP_LIVE_SQL = "WITH " + _FLAT_SQL + "SELECT video_id, live_status FROM latest WHERE live_status NOT IN ('live', 'upcoming')"

SELECTION_STEPS_SQL = _CANDIDATES_SQL + "," + _FLAT_SQL + """,
settings AS (SELECT channel_id, domain, coalesce(max_videos, 5) AS max_videos FROM channel_config WHERE active IS NULL OR active),
fresh AS (
  SELECT c.* FROM cands c JOIN active a USING (channel_id) LEFT JOIN channel_marks m USING (channel_id)
  WHERE (m.last_published_at IS NULL OR c.published_at > m.last_published_at)
    AND c.published_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00' - to_days(a.lookback_days)),
capped AS (
  SELECT * FROM (
    SELECT f.*, s.max_videos,
           row_number() OVER (PARTITION BY f.channel_id ORDER BY f.published_at DESC, f.video_id)::INTEGER AS rank
    FROM fresh f JOIN settings s USING (channel_id)) WHERE rank <= max_videos),
attached AS (
  SELECT c.video_id, c.channel_id, c.published_at, l.title, l.live_status, l.duration_iso, l.view_count
  FROM capped c JOIN latest l USING (video_id))
"""

CAP_PER_CHANNEL_SQL = "WITH " + SELECTION_STEPS_SQL + "SELECT video_id, channel_id, published_at, rank FROM capped"

ATTACH_METADATA_SQL = "WITH " + SELECTION_STEPS_SQL + "SELECT * FROM attached"

SELECT_NEW_UPLOADS_SQL = "WITH " + SELECTION_STEPS_SQL + """
SELECT a.video_id, a.channel_id, s.domain, a.published_at, a.title
FROM attached a JOIN settings s USING (channel_id) WHERE a.live_status NOT IN ('live', 'upcoming')
"""
