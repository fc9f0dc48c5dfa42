from datetime import datetime, timezone

from pyspark.sql import functions as F

from captionflow.functions.times import ts_literal
from captionflow.operators import channels as ch
from captionflow.operators import ledger as lg
from captionflow.operators import listing as ls
from captionflow.operators import metadata as md
from captionflow.operators import selection as sel
from captionflow.sources import schemas

AS_OF = datetime(2026, 6, 1, tzinfo=timezone.utc)
LISTED = "video_id string, channel_id string, published_at timestamp"


def ts(s):
    return datetime.fromisoformat(s).replace(tzinfo=timezone.utc)


def test_watermark_boundary_and_missing_mark(spark):
    cands = spark.createDataFrame([("a", "c1", ts("2026-05-10 00:00:00")), ("b", "c1", ts("2026-05-10 00:00:01")),
                                   ("c", "c1", None), ("d", "c2", None), ("e", "c3", ts("2026-01-01 00:00:00"))], LISTED)
    marks = spark.createDataFrame([("c1", ts("2026-05-10 00:00:00"), ts("2026-05-11 00:00:00"), 3),
                                   ("c3", None, ts("2026-05-11 00:00:00"), 0)], schemas.MARKS)
    kept = sorted(r.video_id for r in sel.after_watermark(cands, marks).collect())
    assert kept == ["b", "d", "e"]


def test_lookback_boundary(spark):
    channels = spark.createDataFrame([("c1", "n", "d", None, None, None, None, 10, None)], schemas.CHANNEL_CONFIG)
    cands = spark.createDataFrame([("a", "c1", ts("2026-05-22 00:00:00")), ("b", "c1", ts("2026-05-21 23:59:59")),
                                   ("c", "c1", ts("2026-07-01 00:00:00")), ("d", "c1", None)], LISTED)
    kept = sorted(r.video_id for r in sel.within_lookback(cands, ch.active_channels(channels), ts_literal(AS_OF)).collect())
    assert kept == ["a", "c"]


def test_cap_counts_live_videos_then_drops_them(spark):
    channels = spark.createDataFrame([("c1", "n", "d", None, 2, None, True, None, None)], schemas.CHANNEL_CONFIG)
    active = ch.active_channels(channels)
    fresh = spark.createDataFrame([("old", "c1", ts("2026-05-01 00:00:00")), ("mid", "c1", ts("2026-05-02 00:00:00")),
                                   ("new", "c1", ts("2026-05-03 00:00:00"))], LISTED)
    capped = sel.cap_per_channel(fresh, active, sel.largest_cap(active))
    assert sorted((r.video_id, r.rank) for r in capped.collect()) == [("mid", 2), ("new", 1)]
    meta = spark.createDataFrame([(v, "live" if v == "new" else "none") for v in ("old", "mid", "new")],
                                 "video_id string, live_status string")
    kept = md.drop_live(sel.attach_metadata(capped, meta))
    assert [r.video_id for r in kept.collect()] == ["mid"]


def test_candidates_take_the_earliest_landed_row(spark):
    rows = spark.createDataFrame([
        (1, ts("2026-05-02 00:00:00"), "c2", "v", "2026-05-01T00:00:00Z"),
        (2, ts("2026-05-01 00:00:00"), "c1", "v", "2026-04-30T23:00:00-03:00"),
        (2, ts("2026-05-01 00:00:00"), "c1", "v", "2026-04-30T23:00:00-03:00"),
        (4, ts("2026-05-03 00:00:00"), "c1", "w", "ontem")], schemas.UPLOAD_LISTING)
    deduped = {r.video_id: r for r in ls.dedupe_listing(rows).collect()}
    assert deduped["v"].channel_id == "c1" and deduped["v"].n_polls == 2 and deduped["v"].n_rows == 3
    assert deduped["v"].published_at == datetime(2026, 5, 1, 2, 0) and deduped["v"].lateness_s == -7200
    assert deduped["w"].published_at is None and deduped["w"].lateness_s is None


def _ledger(spark, rows):
    base = dict(channel_id="c1", domain="d", published_at=None, title="t", content_hash=None, transcript_len=0,
                error=None, discovered_at=ts("2026-05-01 00:00:00"), ingested_at=None, attempts=1, ingest_cycle=None)
    full = [{**base, **r} for r in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in schemas.LEDGER.fields) for r in full], schemas.LEDGER)


def test_change_detection_cases(spark):
    ledger = _ledger(spark, [dict(video_id="same", status="INGESTED", content_hash="h1"),
                             dict(video_id="other", status="INGESTED", content_hash="h0"),
                             dict(video_id="failed", status="FAILED", content_hash="h1")])
    facts = spark.createDataFrame([(v, "h1") for v in ("same", "other", "failed", "new")],
                                  "video_id string, content_hash string")
    selected = facts.select("video_id")
    got = {r.video_id: r.changed for r in lg.detect_changes(selected, facts, ledger).collect()}
    assert got == {"same": False, "other": True, "failed": True, "new": True}


def test_failure_keeps_last_good_ingest_and_marks_hold(spark):
    ledger = _ledger(spark, [dict(video_id="v", status="INGESTED", content_hash="h1", transcript_len=7,
                                  ingested_at=ts("2026-05-02 00:00:00"), ingest_cycle=3)])
    outcomes = spark.createDataFrame([("v", "c1", "failed", "x" * 400, None, None)],
                                     "video_id string, channel_id string, outcome string, error string, "
                                     "content_hash string, transcript_len bigint")
    row = lg.apply_outcomes(ledger, outcomes, ts_literal(AS_OF), F.lit(9)).first()
    assert (row.status, row.content_hash, row.transcript_len, row.ingest_cycle, row.attempts) == ("FAILED", "h1", 7, 3, 2)
    assert len(row.error) == 300
    marks = spark.createDataFrame([("c1", ts("2026-05-01 00:00:00"), ts("2026-05-01 00:00:00"), 5)], schemas.MARKS)
    selected = spark.createDataFrame([("v", "c1", ts("2026-05-20 00:00:00"))], LISTED)
    after = lg.advance_watermarks(marks, selected, outcomes, ts_literal(AS_OF)).collect()
    assert [(r.last_published_at, r.videos_total) for r in after] == [(datetime(2026, 5, 1), 5)]
