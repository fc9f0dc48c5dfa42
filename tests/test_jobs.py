"""Jobs over the landed test tables: laws, oracle statements, brute-force checks and plans."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from captionflow.plans import cycle, gold, health, selection, silver
from captionflow.plans.context import Context
from captionflow.sources.lake import Lake

TABLES = ("channel_config", "upload_listing", "video_meta_raw", "caption_tracks", "entity_labels",
          "ingest_ledger", "channel_marks", "cycle_runs")


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.01")


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _value(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        return "NaN" if v != v else round(v, 9)
    if isinstance(v, list):
        return tuple(_value(x) for x in v)
    return v


def norm(rows):
    return sorted((tuple(_value(v) for v in r) for r in rows), key=repr)


ORACLES = {
    "active_channels": (selection.active_channels, selection.ACTIVE_CHANNELS_SQL),
    "status_summary": (health.status_summary, health.STATUS_SUMMARY_SQL),
    "recent_runs": (health.recent_runs, health.RECENT_RUNS_SQL),
    "run_totals": (health.run_totals, health.RUN_TOTALS_SQL),
    "watermark_report": (health.watermark_report, health.WATERMARK_REPORT_SQL),
    "daily_ingestions": (health.daily_ingestions, health.DAILY_INGESTIONS_SQL),
    "failure_report": (health.failure_report, health.FAILURE_REPORT_SQL),
    "unretried_failures": (health.unretried_failures, health.UNRETRIED_FAILURES_SQL),
    "freshness": (health.freshness, health.FRESHNESS_SQL),
    "channel_health": (health.channel_health, health.CHANNEL_HEALTH_SQL),
    "dedupe_listing": (selection.dedupe_listing, selection.DEDUPE_LISTING_SQL),
    "validate_listing": (selection.validate_listing, selection.VALIDATE_LISTING_SQL),
    "after_watermark": (selection.after_watermark, selection.AFTER_WATERMARK_SQL),
    "within_lookback": (selection.within_lookback, selection.WITHIN_LOOKBACK_SQL),
    "content_fingerprint": (silver.content_fingerprint, silver.CONTENT_FINGERPRINT_SQL),
    "pick_caption_track": (silver.pick_caption_track, silver.PICK_CAPTION_TRACK_SQL),
    "silver_build": (silver.silver_build, silver.SILVER_BUILD_SQL),
    "topic_gate": (gold.topic_gate, gold.TOPIC_GATE_SQL),
    "mention_counts": (gold.mention_counts, gold.MENTION_COUNTS_SQL),
    "co_mention_counts": (gold.co_mention_counts, gold.CO_MENTION_COUNTS_SQL),
    "explode_segments": (silver.explode_segments, silver.EXPLODE_SEGMENTS_SQL),
    "to_silver": (silver.to_silver, silver.TO_SILVER_SQL),
    "enforce_contract": (silver.enforce_contract, silver.ENFORCE_CONTRACT_SQL),
    "quarantine": (silver.quarantine, silver.QUARANTINE_SQL),
    "transcript_stats": (silver.transcript_stats, silver.TRANSCRIPT_STATS_SQL),
    "rejection_rate_by_channel": (silver.rejection_rate_by_channel, silver.REJECTION_RATE_BY_CHANNEL_SQL),
    "caption_language_coverage": (silver.caption_language_coverage, silver.CAPTION_LANGUAGE_COVERAGE_SQL),
    "assemble_documents": (gold.assemble_documents, gold.ASSEMBLE_DOCUMENTS_SQL),
    "match_entities": (gold.match_entities, gold.MATCH_ENTITIES_SQL),
    "share_of_voice_entity": (gold.share_of_voice_entity, gold.SHARE_OF_VOICE_ENTITY_SQL),
    "share_of_voice_bloc": (gold.share_of_voice_bloc, gold.SHARE_OF_VOICE_BLOC_SQL),
    "entity_context": (gold.entity_context, gold.ENTITY_CONTEXT_SQL),
    "mentions_by_channel": (gold.mentions_by_channel, gold.MENTIONS_BY_CHANNEL_SQL),
    "label_entities": (gold.label_entities, gold.LABEL_ENTITIES_SQL),
    "bloc_totals": (gold.bloc_totals, gold.BLOC_TOTALS_SQL),
    "entity_ranking": (gold.entity_ranking, gold.ENTITY_RANKING_SQL),
    "top_pairs": (gold.top_pairs, gold.TOP_PAIRS_SQL),
    "flatten_video_metadata": (selection.flatten_video_metadata, selection.FLATTEN_VIDEO_METADATA_SQL),
    "latest_video_metadata": (selection.latest_video_metadata, selection.LATEST_VIDEO_METADATA_SQL),
    "drop_live": (selection.drop_live, selection.DROP_LIVE_SQL),
    "cap_per_channel": (selection.cap_per_channel, selection.CAP_PER_CHANNEL_SQL),
    "attach_metadata": (selection.attach_metadata, selection.ATTACH_METADATA_SQL),
    "select_new_uploads": (selection.select_new_uploads, selection.SELECT_NEW_UPLOADS_SQL),
    "dropped_late_uploads": (health.dropped_late_uploads, health.DROPPED_LATE_UPLOADS_SQL),
    "daily_mentions": (gold.daily_mentions, gold.DAILY_MENTIONS_SQL),
    "mention_surges": (gold.mention_surges, gold.MENTION_SURGES_SQL),
    "entity_first_seen": (gold.entity_first_seen, gold.ENTITY_FIRST_SEEN_SQL),
    "channel_topic_mix": (gold.channel_topic_mix, gold.CHANNEL_TOPIC_MIX_SQL),
    "entity_briefing": (gold.entity_briefing, gold.ENTITY_BRIEFING_SQL),
    "decision_latency": (health.decision_latency, health.DECISION_LATENCY_SQL),
    "classify_outcomes": (cycle.classify_outcomes, cycle.CLASSIFY_OUTCOMES_SQL),
    "detect_changes": (cycle.detect_changes, cycle.DETECT_CHANGES_SQL),
    "register_discovered": (cycle.register_discovered, cycle.REGISTER_DISCOVERED_SQL),
    "mark_ingested": (cycle.mark_ingested, cycle.MARK_INGESTED_SQL),
    "mark_failed": (cycle.mark_failed, cycle.MARK_FAILED_SQL),
    "advance_watermarks": (cycle.advance_watermarks, cycle.ADVANCE_WATERMARKS_SQL),
    "summarize_cycle": (cycle.summarize_cycle, cycle.SUMMARIZE_CYCLE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_oracle(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    job, sql = ORACLES[name]
    assert norm(job(spark, folder).collect()) == norm(duck(folder, sql))


def test_silver_laws(spark, small, lake_root):
    ctx = Context(spark, small)
    rows = ctx.segment_rows
    assert rows.count() == ctx.chosen.agg(F.sum("n_segments")).first()[0]
    kept = silver.silver_build(spark, small, lake_root=lake_root)
    quarantined = silver.quarantine(spark, small, lake_root=lake_root + "-q")
    assert kept.count() + quarantined.count() == rows.count()
    assert kept.join(quarantined, ["video_id", "seq"]).count() == 0
    assert kept.where("n_words < 1 OR clean_text = '' OR start < 0 OR duration <= 0 OR isnan(duration)").count() == 0


def test_gold_laws_and_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    ctx = Context(spark, folder)
    silver_rows = [r.asDict() for r in ctx.silver.collect()]
    terms = {r.domain: r.terms for r in ctx.dterms.collect()}
    lexicon = [r.entity for r in ctx.labels.collect() if r.entity is not None]
    docs = {}
    for r in sorted(silver_rows, key=lambda r: (r["video_id"], r["seq"])):
        docs.setdefault((r["video_id"], r["domain"]), []).append(r["clean_text"])
    gated = {v for (v, d), parts in docs.items()
             if any(f" {t} " in f" {' '.join(parts)} " for t in terms.get(d, []))}
    expected = {}
    for r in silver_rows:
        if r["video_id"] in gated:
            for e in lexicon:
                if f" {e} " in f" {r['clean_text']} ":
                    expected[(r["domain"], e)] = expected.get((r["domain"], e), 0) + 1
    got = {(r.domain, r.entity): r.mentions for r in gold.mention_counts(spark, folder).collect()}
    assert got == expected
    assert {r.video_id for r in gold.topic_gate(spark, folder).collect()} == gated
    pairs = gold.co_mention_counts(spark, folder).collect()
    for p in pairs:
        assert p.entity_a < p.entity_b
        assert p.co_mentions <= min(got[(p.domain, p.entity_a)], got[(p.domain, p.entity_b)])


def test_cycle_replay_is_identical(spark, small, lake_root):
    first = sorted(map(tuple, cycle.ingest_cycle(spark, small, cycle_id=900, lake_root=lake_root).collect()), key=repr)
    again = sorted(map(tuple, cycle.ingest_cycle(spark, small, cycle_id=900, lake_root=lake_root).collect()), key=repr)
    assert first == again
    for r in first:
        assert r[5] == r[6] + r[7] + r[8]


def test_live_report_shows_the_cycle_just_stored(spark, data_dir, lake_root):
    folder = os.path.join(data_dir, "sf0.001")
    new = {r.channel_id: r for r in cycle.ingest_cycle(spark, folder, lake_root=lake_root).collect()}
    before = {r.channel_id: r for r in health.channel_health(spark, folder).collect()}
    report = health.live_channel_report(spark, folder, lake_root=lake_root).collect()
    assert {r.channel_id for r in report} == set(new)
    for r in report:
        assert r.runs == before[r.channel_id].runs + 1
        assert r.ingested == before[r.channel_id].ingested + new[r.channel_id].ingested


def test_unselected_caption_tracks_are_dropped_before_the_shuffle(spark, small):
    plan = cycle.classify_outcomes(spark, small)._jdf.queryExecution().executedPlan().toString().splitlines()
    scans = [n for n, line in enumerate(plan) if "FileScan parquet" in line and "segments" in line]
    assert scans
    for scan in scans:
        above = next(line for line in reversed(plan[:scan]) if "Join" in line or "Exchange hashpartitioning" in line)
        assert "BroadcastHashJoin" in above and "LeftSemi" in above


def test_plans_stay_in_the_jvm(spark, small):
    plan = gold.co_mention_counts(spark, small)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_silver_scan_prunes_domain(spark, small, lake_root):
    from captionflow.sources.lake import Lake
    silver.silver_build(spark, small, lake_root=lake_root)
    plan = silver.read_silver(Lake(spark, lake_root), "geopolitica")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(domain" in plan


def test_cap_limits_rows_before_the_shuffle(spark, small):
    plan = selection.cap_per_channel(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_caption_tracks_are_never_broadcast(spark, small):
    plan = Context(spark, small).chosen._jdf.queryExecution().executedPlan().toString()
    for line in plan.splitlines():
        if "BroadcastExchange" in line:
            index = plan.splitlines().index(line)
            below = "\n".join(plan.splitlines()[index:index + 6])
            assert "segments" not in below
