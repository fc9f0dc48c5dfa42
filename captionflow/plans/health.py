"""Jobs over the control state: ledger, marks and run log reports for the health dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from captionflow.operators import listing as ls
from captionflow.operators import monitoring as mo
from captionflow.plans.context import DEFAULT_AS_OF, Context
from captionflow.plans.cycle import execute_cycle, latest_state, next_cycle_id
from captionflow.plans.selection import DEDUPE_LISTING_SQL
from captionflow.sources import schemas
from captionflow.sources.lake import Lake, shared_work_root


def status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mo.status_summary(Context(spark, tables_dir).tables.ledger())


def recent_runs(spark: SparkSession, tables_dir: str, k: int = mo.RECENT_RUNS) -> DataFrame:
    return mo.recent_runs(Context(spark, tables_dir).tables.runs(), k)


def run_totals(spark: SparkSession, tables_dir: str, k: int = mo.RECENT_RUNS) -> DataFrame:
    return mo.run_totals(Context(spark, tables_dir).tables.runs(), k)


def watermark_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mo.watermark_report(Context(spark, tables_dir).tables.marks())


def daily_ingestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mo.daily_ingestions(Context(spark, tables_dir).tables.ledger())


def failure_report(spark: SparkSession, tables_dir: str, k: int = mo.RECENT_FAILURES) -> DataFrame:
    return mo.failure_report(Context(spark, tables_dir).tables.ledger(), k)


def freshness(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    ctx = Context(spark, tables_dir, as_of)
    return mo.freshness(ctx.tables.runs(), ctx.as_of)


def channel_health(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    ctx = Context(spark, tables_dir, as_of)
    return mo.channel_health(ctx.active, ctx.tables.runs(), ctx.tables.marks(), ctx.as_of)


def unretried_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = Context(spark, tables_dir)
    return mo.unretried_failures(ctx.tables.ledger(), ctx.tables.marks())


def dropped_late_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = Context(spark, tables_dir)
    return mo.dropped_late_uploads(ls.dedupe_listing(ctx.listing), ctx.tables.ledger(), ctx.tables.marks())


def decision_latency(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Time from a video's publication to its ingestion per channel, against the 24 hours promised."""
    ctx = Context(spark, tables_dir, as_of)
    return mo.decision_latency(ctx.tables.ledger(), ctx.as_of)


def live_channel_report(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Channel health from the state stored in a lake; without ``lake_root``, one cycle runs first."""
    ctx = Context(spark, tables_dir)
    lake = Lake(spark, lake_root or shared_work_root(spark, "live-report"))
    if lake_root is None:
        execute_cycle(ctx, lake, next_cycle_id(ctx))
    ledger, marks = latest_state(ctx, lake)
    columns = ["channel_id", "run_at", "discovered", "ingested", "skipped", "failed"]
    runs = ctx.tables.runs().select(columns).unionByName(lake.read_table("runs", schemas.RUNS).select(columns))
    return mo.live_channel_report(ctx.active, runs, ledger, marks)


def approx_distinct_videos_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mo.approx_distinct_videos_by_channel(Context(spark, tables_dir).listing)


def approx_lateness_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mo.approx_lateness_quantiles(ls.dedupe_listing(Context(spark, tables_dir).listing))


# DuckDB statements computing the same results over the landed tables (registered as views
# under their table names); the test suite compares the jobs above with them.
STATUS_SUMMARY_SQL = """
SELECT status, count(*) AS videos FROM ingest_ledger GROUP BY status
"""

RECENT_RUNS_SQL = """
SELECT * FROM cycle_runs ORDER BY run_at DESC, run_id ASC LIMIT 500
"""

RUN_TOTALS_SQL = """
WITH r AS (SELECT * FROM cycle_runs ORDER BY run_at DESC, run_id ASC LIMIT 500)
SELECT count(*)::BIGINT AS runs, coalesce(sum(discovered), 0)::BIGINT AS discovered,
       coalesce(sum(ingested), 0)::BIGINT AS ingested, coalesce(sum(skipped), 0)::BIGINT AS skipped,
       coalesce(sum(failed), 0)::BIGINT AS failed
FROM r
"""

WATERMARK_REPORT_SQL = """
SELECT row_number() OVER (ORDER BY last_run_at DESC, channel_id ASC)::INTEGER AS rank,
       channel_id, last_published_at, last_run_at, videos_total
FROM channel_marks
"""

DAILY_INGESTIONS_SQL = """
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS day, count(*) AS videos
FROM ingest_ledger WHERE status = 'INGESTED' AND ingested_at IS NOT NULL GROUP BY 1
"""

FAILURE_REPORT_SQL = """
SELECT video_id, channel_id, domain, error, attempts, discovered_at
FROM ingest_ledger WHERE status = 'FAILED'
ORDER BY discovered_at DESC, video_id ASC LIMIT 200
"""

UNRETRIED_FAILURES_SQL = """
SELECT l.video_id, l.channel_id, l.published_at, m.last_published_at AS mark, l.error, l.attempts
FROM ingest_ledger l JOIN channel_marks m USING (channel_id)
WHERE l.status = 'FAILED' AND l.published_at IS NOT NULL AND m.last_published_at IS NOT NULL
  AND l.published_at <= m.last_published_at
"""

FRESHNESS_SQL = """
WITH last AS (SELECT max(run_at) AS last_run_at FROM cycle_runs),
a AS (SELECT last_run_at,
             floor((epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') - epoch_us(last_run_at)) / 60000000.0)::BIGINT AS age_min
      FROM last WHERE last_run_at IS NOT NULL)
SELECT last_run_at, age_min,
       CASE WHEN age_min <= 60 THEN 'active' WHEN age_min <= 1440 THEN 'late' ELSE 'stopped' END AS status,
       CASE WHEN age_min < 60 THEN age_min::VARCHAR || ' min'
            WHEN age_min < 1440 THEN (age_min // 60)::VARCHAR || ' h'
            ELSE (age_min // 1440)::VARCHAR || ' dia(s)' END AS label
FROM a
"""

DECISION_LATENCY_SQL = """
WITH due AS (SELECT channel_id, epoch_us(ingested_at) - epoch_us(published_at) AS took
             FROM ingest_ledger WHERE published_at <= TIMESTAMPTZ '2026-05-31 00:00:00+00')
SELECT channel_id, count(*) AS videos, count(*) FILTER (took < 86400000000) AS in_time, count(*) FILTER (took IS NULL) AS never_ingested,
       count(*) FILTER (took < 86400000000) / count(*) AS in_time_share, median(took) / 3600000000 AS median_hours
FROM due GROUP BY channel_id
"""

CHANNEL_HEALTH_SQL = """
WITH active AS (SELECT channel_id FROM channel_config WHERE active IS NULL OR active),
r AS (SELECT channel_id, count(*) AS runs, max(run_at) AS last_run_at, sum(discovered) AS discovered,
             sum(ingested) AS ingested, sum(skipped) AS skipped, sum(failed) AS failed
      FROM cycle_runs GROUP BY channel_id)
SELECT a.channel_id, coalesce(r.runs, 0)::BIGINT AS runs, r.last_run_at,
       floor((epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') - epoch_us(r.last_run_at)) / 60000000.0)::BIGINT AS age_min,
       CASE WHEN r.last_run_at IS NULL THEN NULL
            WHEN floor((epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') - epoch_us(r.last_run_at)) / 60000000.0) <= 60 THEN 'active'
            WHEN floor((epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') - epoch_us(r.last_run_at)) / 60000000.0) <= 1440 THEN 'late'
            ELSE 'stopped' END AS status,
       coalesce(r.discovered, 0)::BIGINT AS discovered, coalesce(r.ingested, 0)::BIGINT AS ingested,
       coalesce(r.skipped, 0)::BIGINT AS skipped, coalesce(r.failed, 0)::BIGINT AS failed,
       m.last_published_at
FROM active a LEFT JOIN r USING (channel_id) LEFT JOIN channel_marks m USING (channel_id)
"""


def dashboard_refresh(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Rebuild gold and write every table behind the two dashboard pages in one run.

    Returns one row per written table with its row count.
    """
    from captionflow.operators import reports as rp
    from captionflow.plans.gold import read_gold, rebuild_gold
    from captionflow.plans.silver import build_silver

    ctx = Context(spark, tables_dir)
    lake = Lake(spark, lake_root or shared_work_root(spark, "dashboard"))
    rebuild_gold(ctx, lake, build_silver(ctx, lake))
    mentions = read_gold(lake, "mentions").drop("refreshed_at")
    pairs = read_gold(lake, "co_mentions").drop("refreshed_at")
    labelled = rp.label_entities(mentions, ctx.labels)
    ledger, runs, marks = ctx.tables.ledger(), ctx.tables.runs(), ctx.tables.marks()
    tables = {
        "label_entities": labelled,
        "bloc_totals": rp.bloc_totals(labelled),
        "entity_ranking": rp.entity_ranking(labelled),
        "top_pairs": rp.top_pairs(pairs, ctx.labels),
        "status_summary": mo.status_summary(ledger),
        "recent_runs": mo.recent_runs(runs),
        "run_totals": mo.run_totals(runs),
        "watermark_report": mo.watermark_report(marks),
        "daily_ingestions": mo.daily_ingestions(ledger),
        "failure_report": mo.failure_report(ledger),
        "freshness": mo.freshness(runs, ctx.as_of),
        "channel_health": mo.channel_health(ctx.active, runs, marks, ctx.as_of),
    }
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(lake.path("dashboard", name))
    counts = [spark.read.parquet(lake.path("dashboard", name)).select(F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows"))
              .groupBy("table").agg(F.sum("rows").alias("rows")) for name in tables]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out

DROPPED_LATE_UPLOADS_SQL = "WITH d AS (" + DEDUPE_LISTING_SQL + """)
SELECT d.video_id, d.channel_id, d.published_at, d.first_landed_at, d.lateness_s, m.last_published_at AS mark
FROM d JOIN channel_marks m USING (channel_id)
WHERE d.published_at IS NOT NULL AND m.last_published_at IS NOT NULL AND m.last_published_at >= d.published_at
  AND d.video_id NOT IN (SELECT video_id FROM ingest_ledger)
"""
