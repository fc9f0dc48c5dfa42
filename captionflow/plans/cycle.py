"""One incremental cycle over all active channels, and the jobs that show its steps.

A cycle selects new uploads, checks and cleans their transcripts, records one outcome per
video in the ledger, advances channel marks, rebuilds gold per domain and appends the run log
last.  Cycle N reads the state of the latest finished cycle below N (or the given seed state
on a fresh lake) and writes only its own folders, so replaying it reproduces the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from captionflow.functions.hashing import fingerprint
from captionflow.operators import ledger as lg
from captionflow.operators import metadata as md
from captionflow.operators import quality as q
from captionflow.operators import selection as sel
from captionflow.operators import tracks as tr
from captionflow.plans.context import DEFAULT_AS_OF, Context
from captionflow.plans.gold import rebuild_gold
from captionflow.plans.selection import SELECTION_STEPS_SQL, fresh_candidates
from captionflow.plans.silver import SILVER_COLUMNS, SILVER_SQL, VERSIONS, audit_segments, read_silver
from captionflow.sources import schemas
from captionflow.sources.lake import CYCLE, Lake, shared_work_root


OUTCOMES = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("content_hash", T.StringType()),
    T.StructField("transcript_len", T.LongType()),
])


def next_cycle_id(ctx: Context) -> int:
    """One more than the greatest cycle id of the run log (1 for an empty log)."""
    row = ctx.tables.runs().agg(F.max("cycle_id").alias("m")).first()
    return 1 if row is None or row["m"] is None else int(row["m"]) + 1


@dataclass
class CyclePlan:
    """Lazy frames of one cycle."""

    selected: DataFrame
    facts: DataFrame
    outcomes: DataFrame
    registered: DataFrame
    ledger: DataFrame
    marks: DataFrame
    runs: DataFrame

    def persist(self) -> "CyclePlan":
        for df in (self.facts, self.outcomes):
            df.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def unpersist(self) -> None:
        for df in (self.facts, self.outcomes):
            df.unpersist()


def backfill_selection(ctx: Context) -> DataFrame:
    """Every listed upload of an active channel, with metadata and not live; no mark,
    lookback or cap, so unparseable publish times stay."""
    chosen = md.drop_live(sel.attach_metadata(ctx.candidates, ctx.latest_meta))
    return chosen.join(ctx.active.select("channel_id", "domain"), "channel_id").select(
        "video_id", "channel_id", "domain", "published_at", "title")


def _stored(ctx: Context, selected: DataFrame) -> DataFrame:
    """The selection as a table in the shared work folder.

    It is read several times.  Its stored size also lets Spark broadcast a small selection, so that
    caption tracks of other videos are dropped before any shuffle.
    """
    path = f"{shared_work_root(ctx.spark, 'selection')}/selected"
    selected.write.parquet(path)
    return ctx.spark.read.schema(selected.schema).parquet(path)


def plan_cycle(ctx: Context, ledger: DataFrame, marks: DataFrame, cycle_id: int,
               backfill: bool = False) -> CyclePlan:
    as_of = ctx.as_of
    cycle = F.lit(int(cycle_id)).cast("bigint")
    if backfill:
        selected = backfill_selection(ctx)
    else:
        selected = sel.select_new_uploads(ctx.candidates, marks, ctx.active, ctx.latest_meta,
                                          as_of, ctx.cap_bound)
    selected = _stored(ctx, selected)
    prefs = ctx.video_prefs.join(selected.select("video_id"), "video_id", "left_semi")
    tracks = ctx.tables.tracks().join(selected.select("video_id"), "video_id", "left_semi")
    chosen = tr.pick_caption_track(tracks, prefs, as_of)
    facts = q.assess_tracks(chosen, q.segment_rows(chosen))
    outcomes = lg.classify(selected, facts, ledger)
    registered = lg.register(ledger, selected, as_of)
    new_ledger = lg.apply_outcomes(registered, outcomes, as_of, cycle)
    new_marks = lg.advance_watermarks(marks, selected, outcomes, as_of)
    runs = lg.summarize_cycle(ctx.active, outcomes, as_of, cycle)
    return CyclePlan(selected, facts, outcomes, registered, new_ledger, new_marks, runs)


def seed_state(ctx: Context, lake: Lake, cycle_id: int) -> tuple[DataFrame, DataFrame]:
    """Ledger and marks the cycle starts from: the latest finished cycle below it, else the
    given control tables."""
    prior = lake.latest_finished_below(cycle_id)
    if prior is None:
        return ctx.tables.ledger(), ctx.tables.marks()
    return (lake.read_cycle("ledger", prior, schemas.LEDGER).drop(CYCLE),
            lake.read_cycle("marks", prior, schemas.MARKS).drop(CYCLE))


def latest_state(ctx: Context, lake: Lake) -> tuple[DataFrame, DataFrame]:
    """Ledger and marks as they stand after the latest finished cycle."""
    return seed_state(ctx, lake, 1 << 62)


def execute_cycle(ctx: Context, lake: Lake, cycle_id: int, backfill: bool = False,
                  keep_outcomes: bool = False) -> DataFrame:
    """Run one cycle into the lake and return its run log read back (or, with
    ``keep_outcomes``, its per-video outcomes)."""
    ledger, marks = seed_state(ctx, lake, cycle_id)
    return store_cycle(ctx, lake, cycle_id, plan_cycle(ctx, ledger, marks, cycle_id, backfill), keep_outcomes)


def store_cycle(ctx: Context, lake: Lake, cycle_id: int, plan: CyclePlan, keep_outcomes: bool = False) -> DataFrame:
    """Write a planned cycle's tables, rebuild gold, and write the run log last."""
    plan = plan.persist()
    try:
        processed = plan.outcomes.where(F.col("outcome") != lg.OUT_SKIPPED).select("video_id")
        facts = plan.facts.join(processed, "video_id", "left_semi")
        rows = q.segment_rows(facts, "channel_id", "domain").persist(StorageLevel.MEMORY_AND_DISK)
        ingested = plan.outcomes.where(F.col("outcome") == lg.OUT_INGESTED).select("video_id")
        lake.write_cycle("silver", cycle_id,
                         q.silver_rows(rows.join(ingested, "video_id", "left_semi"), ctx.dt).select(*SILVER_COLUMNS),
                         partition_by=("domain", "dt"))
        lake.write_cycle("quarantine", cycle_id, q.quarantine_rows(rows, ctx.dt), partition_by=("domain", "dt"))
        lake.write_cycle("audit", cycle_id, audit_segments(ctx, rows.withColumn(CYCLE, F.lit(cycle_id))))
        rows.unpersist()
        lake.write_cycle(VERSIONS, cycle_id, facts.join(ingested.withColumn("_in", F.lit(True)), "video_id", "left").select(
            "video_id", "domain", F.col("_in").isNotNull().alias("accepted"), "silver_rows"))
        lake.write_cycle("ledger", cycle_id, plan.ledger)
        lake.write_cycle("marks", cycle_id, plan.marks)
        lake.write_cycle("pending_runs", cycle_id, plan.runs)
        if keep_outcomes:
            lake.write_cycle("outcomes", cycle_id, plan.outcomes.select(
                "video_id", "channel_id", "outcome", "content_hash",
                F.coalesce("transcript_len", F.lit(0)).cast("bigint").alias("transcript_len")))
    finally:
        plan.unpersist()
    new_ledger = lake.read_cycle("ledger", cycle_id, schemas.LEDGER)
    visible = new_ledger.where(F.col("ingest_cycle").isNotNull()).select(
        "video_id", F.col("ingest_cycle").alias(CYCLE))
    rebuild_gold(ctx, lake, read_silver(lake, visible=visible).select(*SILVER_COLUMNS))
    log = schemas.without(schemas.RUNS, "run_id")
    lake.write_cycle("runs", cycle_id, lake.read_cycle("pending_runs", cycle_id, log))
    if keep_outcomes:
        return lake.read_cycle("outcomes", cycle_id, OUTCOMES).drop(CYCLE)
    return lake.read_cycle("runs", cycle_id, log)


def ingest_cycle(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, cycle_id: int | None = None,
                 lake_root: str | None = None) -> DataFrame:
    """One incremental cycle; returns its run log (one row per active channel)."""
    ctx = Context(spark, tables_dir, as_of)
    lake = Lake(spark, lake_root or shared_work_root(spark, "cycle"))
    cid = next_cycle_id(ctx) if cycle_id is None else int(cycle_id)
    return execute_cycle(ctx, lake, cid).select(
        "cycle_id", "run_at", "channel_name", "channel_id", "domain",
        "discovered", "ingested", "skipped", "failed")


def plan_repair(ctx: Context, ledger: DataFrame, marks: DataFrame, cycle_id: int) -> CyclePlan:
    """Judge again every known video that isn't ingested or whose transcript has changed since.

    The work comes from the ledger, not from the listing, so marks, lookback and caps play no part.
    """
    prefs = ctx.video_prefs.join(ledger.select("video_id"), "video_id", "left_semi")
    chosen = tr.pick_caption_track(ctx.tables.tracks(), prefs, ctx.as_of)
    prints = chosen.select("video_id", fingerprint(F.col("segments")).alias("_new"))
    changed = F.col("_new").isNotNull() & (F.col("content_hash").isNull() | (F.col("content_hash") != F.col("_new")))
    taken = _stored(ctx, ledger.join(prints, "video_id", "left").where((F.col("status") != lg.INGESTED) | changed)
                    .select("video_id", "channel_id", "domain", "published_at", "title"))
    work = chosen.join(taken.select("video_id"), "video_id", "left_semi")
    facts = q.assess_tracks(work, q.segment_rows(work))
    outcomes = lg.classify(taken, facts, ledger)
    cycle = F.lit(int(cycle_id)).cast("bigint")
    repaired = ctx.channels.join(taken.select("channel_id"), "channel_id", "left_semi")
    return CyclePlan(taken, facts, outcomes, ledger, lg.apply_outcomes(ledger, outcomes, ctx.as_of, cycle), marks,
                     lg.summarize_cycle(repaired, outcomes, ctx.as_of, cycle))


def repair_ingest(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, cycle_id: int | None = None,
                  lake_root: str | None = None) -> DataFrame:
    """Ingest again every known video that failed, was never finished or has a changed transcript,
    wherever its channel's mark stands; returns these videos as the ledger holds them afterwards.

    The repair is a cycle of its own: its silver replaces the videos' earlier versions, marks stay as they
    are, and its run log has the channels with repaired videos.
    """
    ctx = Context(spark, tables_dir, as_of)
    lake = Lake(spark, lake_root or shared_work_root(spark, "repair"))
    cid = next_cycle_id(ctx) if cycle_id is None else int(cycle_id)
    ledger, marks = seed_state(ctx, lake, cid)
    outcomes = store_cycle(ctx, lake, cid, plan_repair(ctx, ledger, marks, cid), keep_outcomes=True)
    return (lake.read_cycle("ledger", cid, schemas.LEDGER).join(outcomes.select("video_id", "outcome"), "video_id")
            .select("video_id", "channel_id", "domain", "outcome", "status", "error", "content_hash", "transcript_len",
                    "attempts", "ingested_at", "ingest_cycle"))


def backfill_channels(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                      lake_root: str | None = None) -> DataFrame:
    """Ingest every listed upload of the active channels regardless of marks, lookback and
    cap; writes silver, ledger, marks and gold like a cycle and returns one row per selected
    video with its outcome (written under ``outcomes/``)."""
    ctx = Context(spark, tables_dir, as_of)
    lake = Lake(spark, lake_root or shared_work_root(spark, "backfill"))
    return execute_cycle(ctx, lake, next_cycle_id(ctx), backfill=True, keep_outcomes=True)


def _given(spark: SparkSession, tables_dir: str, as_of) -> tuple[Context, CyclePlan]:
    ctx = Context(spark, tables_dir, as_of)
    return ctx, plan_cycle(ctx, ctx.tables.ledger(), ctx.tables.marks(), next_cycle_id(ctx))


def register_discovered(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ledger after inserting the cycle's newly discovered videos."""
    return _given(spark, tables_dir, as_of)[1].registered


def detect_changes(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whether each selected video's transcript is new or changed against the ledger."""
    ctx, plan = _given(spark, tables_dir, as_of)
    return lg.detect_changes(plan.selected, plan.facts, ctx.tables.ledger())


def classify_outcomes(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Exactly one outcome per selected video."""
    return _given(spark, tables_dir, as_of)[1].outcomes


def mark_ingested(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ledger rows of the videos ingested by the cycle, after the update."""
    plan = _given(spark, tables_dir, as_of)[1]
    done = plan.outcomes.where(F.col("outcome") == lg.OUT_INGESTED).select("video_id")
    return plan.ledger.join(done, "video_id", "left_semi")


def mark_failed(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ledger rows of the videos that failed in the cycle, after the update."""
    plan = _given(spark, tables_dir, as_of)[1]
    done = plan.outcomes.where(F.col("outcome") == lg.OUT_FAILED).select("video_id")
    return plan.ledger.join(done, "video_id", "left_semi")


def advance_watermarks(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Channel marks after the cycle."""
    return _given(spark, tables_dir, as_of)[1].marks


def summarize_cycle(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The cycle's run-log rows, one per active channel."""
    return _given(spark, tables_dir, as_of)[1].runs


def ingestion_funnel(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per active channel: uploads surviving each selection step and how they end."""
    ctx, plan = _given(spark, tables_dir, as_of)
    fresh = fresh_candidates(ctx)
    capped = sel.cap_per_channel(fresh, ctx.active, ctx.cap_bound)
    with_meta = sel.attach_metadata(capped, ctx.latest_meta)
    with_track = plan.selected.join(plan.facts.select("video_id"), "video_id", "left_semi")
    stages = [("candidates", ctx.candidates), ("fresh", fresh), ("capped", capped),
              ("with_metadata", with_meta), ("selected", plan.selected), ("with_track", with_track)]
    out = ctx.active.select("channel_id")
    for name, df in stages:
        out = out.join(df.groupBy("channel_id").agg(F.count(F.lit(1)).alias(name)), "channel_id", "left")
    ends = plan.outcomes.groupBy("channel_id").agg(
        *[F.count_if(F.col("outcome") == o).alias(o) for o in (lg.OUT_INGESTED, lg.OUT_SKIPPED, lg.OUT_FAILED)])
    out = out.join(ends, "channel_id", "left")
    cols = [n for n, _ in stages] + [lg.OUT_INGESTED, lg.OUT_SKIPPED, lg.OUT_FAILED]
    return out.select("channel_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])


def cap_losses(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fresh uploads beyond their channel's cap that the advancing mark passes for good."""
    ctx, plan = _given(spark, tables_dir, as_of)
    ranked = sel.rank_newest_first(fresh_candidates(ctx))
    over = ranked.join(ctx.active.select("channel_id", "max_videos"), "channel_id").where(
        F.col("rank") > F.col("max_videos"))
    ingesting = plan.outcomes.where(F.col("outcome") == lg.OUT_INGESTED).select("channel_id").distinct()
    new_mark = plan.marks.select("channel_id", F.col("last_published_at").alias("new_mark"))
    return (over.join(ingesting, "channel_id", "left_semi").join(new_mark, "channel_id")
            .where(F.col("published_at") <= F.col("new_mark"))
            .select("video_id", "channel_id", "published_at", "rank", "new_mark"))


def content_change_report(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ingested videos whose chosen transcript's fingerprint differs from the stored one."""
    ctx = Context(spark, tables_dir, as_of)
    ledger = ctx.tables.ledger().where(F.col("status") == lg.INGESTED)
    prints = ctx.chosen.select("video_id", "fetched_at", fingerprint(F.col("segments")).alias("new_hash"))
    return (ledger.join(prints.where(F.col("new_hash").isNotNull()), "video_id")
            .where(F.col("content_hash").isNull() | (F.col("content_hash") != F.col("new_hash")))
            .select("video_id", "channel_id", F.col("content_hash").alias("stored_hash"), "new_hash", "fetched_at"))




# DuckDB statements for the cycle's steps at the default as_of, from the given ledger and
# marks; the test suite compares the jobs above with them.
_AS_OF_SQL = "TIMESTAMPTZ '2026-06-01 00:00:00+00'"
_CYCLE_SQL = SELECTION_STEPS_SQL + "," + SILVER_SQL + f""",
selected AS (
  SELECT a.video_id, a.channel_id, s.domain, a.published_at, a.title
  FROM attached a JOIN settings s USING (channel_id) WHERE a.live_status NOT IN ('live', 'upcoming')),
rules AS (
  SELECT video_id,
         bool_or(clean_text <> '' AND (start IS NULL OR isnan(start) OR start < 0)) AS bad_start,
         bool_or(clean_text <> '' AND (duration IS NULL OR isnan(duration) OR duration <= 0)) AS bad_duration
  FROM cleaned GROUP BY video_id),
facts AS (
  SELECT c.video_id, len(c.segments) AS n_segments,
         coalesce(list_bool_or(list_transform(c.segments, lambda s: s.text IS NULL)), false) AS has_null,
         c.video_id IN (SELECT video_id FROM bad) AS rejected,
         list_filter([CASE WHEN r.bad_start THEN 'start_ge_0' END, CASE WHEN r.bad_duration THEN 'duration_gt_0' END],
                     lambda x: x IS NOT NULL) AS broken,
         CASE WHEN list_bool_or(list_transform(c.segments, lambda s: s.text IS NULL)) THEN NULL
              ELSE substr(sha256(array_to_string(list_transform(c.segments, lambda s: s.text), ' ')), 1, 16) END AS fp,
         (SELECT count(*) FROM silver x WHERE x.video_id = c.video_id) AS silver_rows
  FROM chosen c LEFT JOIN rules r USING (video_id)
  WHERE c.video_id IN (SELECT video_id FROM selected)),
judged AS (
  SELECT s.video_id, s.channel_id, f.video_id IS NULL OR f.n_segments = 0 AS no_track, f.has_null, f.rejected, f.broken,
         f.fp, f.silver_rows,
         coalesce(l.status = 'INGESTED' AND (f.fp IS NULL OR f.fp = l.content_hash), false) AS same
  FROM selected s LEFT JOIN facts f USING (video_id) LEFT JOIN ingest_ledger l USING (video_id)),
outcomes AS (
  SELECT video_id, channel_id,
         CASE WHEN no_track OR has_null THEN 'failed' WHEN same THEN 'skipped' WHEN rejected THEN 'failed'
              ELSE 'ingested' END AS outcome,
         CASE WHEN no_track THEN 'sem legenda' WHEN has_null THEN 'legenda com texto nulo' WHEN same THEN NULL
              WHEN rejected THEN substr('contrato violado: ' || array_to_string(broken, ', '), 1, 300) END AS error,
         CASE WHEN no_track THEN NULL ELSE fp END AS content_hash,
         CASE WHEN NOT no_track AND NOT has_null AND NOT same AND NOT rejected THEN silver_rows END::BIGINT AS transcript_len
  FROM judged),
next_cycle AS (SELECT coalesce(max(cycle_id), 0) + 1 AS cycle_id FROM cycle_runs),
registered AS (
  SELECT * FROM ingest_ledger
  UNION ALL
  SELECT s.video_id, s.channel_id, s.domain, s.published_at, s.title, 'DISCOVERED', NULL, 0, NULL,
         {_AS_OF_SQL}, NULL, 0, NULL
  FROM selected s WHERE s.video_id NOT IN (SELECT video_id FROM ingest_ledger)),
updated AS (
  SELECT r.video_id, r.channel_id, r.domain, r.published_at, r.title,
         CASE o.outcome WHEN 'ingested' THEN 'INGESTED' WHEN 'failed' THEN 'FAILED' ELSE r.status END AS status,
         CASE WHEN o.outcome = 'ingested' THEN o.content_hash ELSE r.content_hash END AS content_hash,
         CASE WHEN o.outcome = 'ingested' THEN o.transcript_len ELSE r.transcript_len END AS transcript_len,
         CASE WHEN o.outcome = 'ingested' THEN NULL WHEN o.outcome = 'failed' THEN substr(o.error, 1, 300)
              ELSE r.error END AS error,
         r.discovered_at,
         CASE WHEN o.outcome = 'ingested' THEN {_AS_OF_SQL} ELSE r.ingested_at END AS ingested_at,
         r.attempts + CASE WHEN o.outcome IN ('ingested', 'failed') THEN 1 ELSE 0 END AS attempts,
         CASE WHEN o.outcome = 'ingested' THEN (SELECT cycle_id FROM next_cycle) ELSE r.ingest_cycle END AS ingest_cycle,
         o.outcome
  FROM registered r LEFT JOIN outcomes o USING (video_id))
"""

CLASSIFY_OUTCOMES_SQL = "WITH " + _CYCLE_SQL + "SELECT * FROM outcomes"

DETECT_CHANGES_SQL = "WITH " + _CYCLE_SQL + """
SELECT j.video_id, j.fp AS content_hash, l.status AS prior_status, l.content_hash AS prior_hash, NOT j.same AS changed
FROM judged j LEFT JOIN ingest_ledger l USING (video_id) WHERE NOT j.no_track
"""

REGISTER_DISCOVERED_SQL = "WITH " + _CYCLE_SQL + "SELECT * FROM registered"

MARK_INGESTED_SQL = "WITH " + _CYCLE_SQL + "SELECT * EXCLUDE (outcome) FROM updated WHERE outcome = 'ingested'"

MARK_FAILED_SQL = "WITH " + _CYCLE_SQL + "SELECT * EXCLUDE (outcome) FROM updated WHERE outcome = 'failed'"

ADVANCE_WATERMARKS_SQL = "WITH " + _CYCLE_SQL + f""",
stats AS (
  SELECT s.channel_id, max(s.published_at) AS max_pub, count(*) FILTER (WHERE o.outcome = 'ingested') AS n
  FROM selected s JOIN outcomes o USING (video_id) GROUP BY s.channel_id HAVING n > 0)
SELECT coalesce(m.channel_id, st.channel_id) AS channel_id,
       CASE WHEN st.n IS NULL THEN m.last_published_at
            ELSE greatest(coalesce(m.last_published_at, st.max_pub), coalesce(st.max_pub, m.last_published_at)) END AS last_published_at,
       CASE WHEN st.n IS NULL THEN m.last_run_at ELSE {_AS_OF_SQL} END AS last_run_at,
       CASE WHEN st.n IS NULL THEN m.videos_total ELSE coalesce(m.videos_total, 0) + st.n END::BIGINT AS videos_total
FROM channel_marks m FULL OUTER JOIN stats st USING (channel_id)
"""

SUMMARIZE_CYCLE_SQL = "WITH " + _CYCLE_SQL + f""",
counts AS (
  SELECT channel_id, count(*) AS discovered, count(*) FILTER (WHERE outcome = 'ingested') AS ingested,
         count(*) FILTER (WHERE outcome = 'skipped') AS skipped, count(*) FILTER (WHERE outcome = 'failed') AS failed
  FROM outcomes GROUP BY channel_id)
SELECT (SELECT cycle_id FROM next_cycle)::BIGINT AS cycle_id, {_AS_OF_SQL} AS run_at, c.name AS channel_name, c.channel_id,
       c.domain, coalesce(k.discovered, 0)::BIGINT AS discovered, coalesce(k.ingested, 0)::BIGINT AS ingested,
       coalesce(k.skipped, 0)::BIGINT AS skipped, coalesce(k.failed, 0)::BIGINT AS failed
FROM channel_config c LEFT JOIN counts k USING (channel_id)
WHERE c.active IS NULL OR c.active
"""
