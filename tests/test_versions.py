"""Jobs that judge or count several versions of a transcript."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from captionflow.operators import mentions as mn
from captionflow.operators import quality as q
from captionflow.plans import gold_changes, silver
from captionflow.plans.context import Context
from captionflow.sources import schemas
from captionflow.sources.lake import Lake


@pytest.fixture(scope="module")
def tracks(spark):
    # made-up captions for the test
    texts = {"kept": [("guerra na china", 0.0, 2.0), ("olha", 2.0, 1.0)], "none": [], "null": [(None, 0.0, 1.0)],
             "late": [("tropas chegam", -1.0, 0.0)], "empty": [("ne", None, None)]}
    return spark.createDataFrame([(name, "pt", datetime(2026, 5, 1), rows) for name, rows in texts.items()], schemas.CAPTION_TRACKS)


def test_versions_are_judged_like_single_tracks(spark, tracks):
    facts = ["video_id", "has_null_text", "rejected", "broken_rules", "silver_rows", "words", "seconds"]
    single = q.assess_tracks(tracks, q.segment_rows(tracks)).select(facts).collect()
    versions = q.assess_versions(q.cleaned_segments(q.without_gaps(tracks), "fetched_at"), "video_id", "fetched_at").select(facts).collect()
    assert sorted(versions) == sorted(single)
    found = {r.video_id: (r.rejected, r.silver_rows, r.broken_rules) for r in single}
    assert found == {"kept": (False, 1, []), "none": (False, 0, []), "empty": (False, 0, []), "null": (True, 0, []),
                     "late": (True, 0, ["start_ge_0", "duration_gt_0"])}


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_counts_of_versions_clean_texts_once(spark, data_dir, tracks):
    versions = tracks.select("video_id", F.struct(F.lit(-1).alias("preference"), "fetched_at", F.lit(1).cast("long").alias("hash")).alias("version"),
                             F.lit("geopolitica").alias("domain"), "segments")
    assert "translate(" not in _plan(gold_changes.count_versions(Context(spark, os.path.join(data_dir, "sf0.001")), versions))


def test_keys_are_found_as_whole_words(spark):
    rows = spark.createDataFrame([("a china e", ["china", "chin", "a china", "", None, "e"]), ("", ["x"]), (None, ["x"])], "text string, keys array<string>")
    assert [r[0] for r in rows.select(mn.keys_in(F.col("text"), F.col("keys"))).collect()] == [["china", "a china", "e"], [], []]


def test_languages_are_chosen_without_transcripts(spark, data_dir, lake_root, monkeypatch):
    pick, seen = silver.tr.pick_caption_track, []
    monkeypatch.setattr(silver.tr, "pick_caption_track", lambda tracks, *rest: seen.append(tracks) or pick(tracks, *rest))
    ctx = Context(spark, os.path.join(data_dir, "sf0.001"))
    silver.write_fetches(ctx, Lake(spark, lake_root), ctx.dt)
    assert len(seen) == 1 and seen[0].where("segments is not null").isEmpty()
