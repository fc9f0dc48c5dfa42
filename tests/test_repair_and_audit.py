import os

from pyspark.sql import functions as F

from captionflow.plans import cycle, gold, gold_changes
from captionflow.plans.context import Context
from captionflow.sources import schemas
from captionflow.sources.lake import CYCLE, Lake
from captionflow.streaming import gold_refresh


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_repair_touches_only_its_videos_and_is_done_once(spark, data_dir, lake_root):
    tiny, lake = os.path.join(data_dir, "sf0.001"), Lake(spark, lake_root)
    ctx = Context(spark, tiny)
    first = cycle.repair_ingest(spark, tiny, cycle_id=5000, lake_root=lake_root)
    taken = {row.video_id: row.outcome for row in first.collect()}
    given = ctx.tables.ledger()
    changed = {row.video_id for row in cycle.content_change_report(spark, tiny).collect()}
    assert set(taken) == changed | {row.video_id for row in given.where("status <> 'INGESTED'").collect()}
    stored = lake.read_cycle("ledger", 5000, schemas.LEDGER).drop(CYCLE)
    others = ~F.col("video_id").isin(list(taken))
    assert rows(stored.where(others)) == rows(given.where(others)) and stored.count() == given.count()
    assert rows(lake.read_cycle("marks", 5000, schemas.MARKS).drop(CYCLE)) == rows(ctx.tables.marks())
    again = cycle.repair_ingest(spark, tiny, cycle_id=5001, lake_root=lake_root).collect()
    assert {row.video_id for row in again} == {video for video, outcome in taken.items() if outcome == "failed"}
    audit = lake.read_cycle("audit", 5000, schemas.AUDIT).agg(F.sum("in_silver"), F.sum(F.col("segments_read") - F.col("quarantined"))).first()
    assert audit[0] == audit[1] == lake.read_cycle("silver", 5000, schemas.SILVER).count()


def test_gold_changes_add_up_to_a_rebuild_however_many_refreshes(spark, data_dir, lake_root):
    tiny = os.path.join(data_dir, "sf0.001")
    for day in ("2026-03-20", "2026-04-12", "2026-04-12"):
        changes = gold_changes.gold_changes(spark, tiny, as_of=day, lake_root=lake_root)
    assert rows(changes) == rows(gold_changes.gold_changes(spark, tiny, as_of="2026-04-12"))
    ctx = Context(spark, tiny, "2026-04-12")
    sets = ctx.matched_segments(ctx.stored_silver)
    found = {name: gold.read_gold(Lake(spark, lake_root), name).drop("refreshed_at") for name in gold.GOLD_TABLES}
    assert rows(found["mentions"]) == rows(gold.mn.mention_counts(gold.mn.explode_entities(sets)))
    assert rows(found["co_mentions"]) == rows(gold.mn.co_mention_counts_from_sets(sets))
    assert rows(changes.groupBy("domain", "entity").agg(F.sum("change").alias("n")).where("n > 0")) == rows(found["mentions"])


def test_streamed_gold_follows_a_later_as_of_and_loses_domains_without_silver(spark, data_dir, lake_root):
    tiny = os.path.join(data_dir, "sf0.001")
    for day in ("2026-04-15", "2026-06-01"):
        found = gold_refresh.stream_gold_refresh(spark, tiny, as_of=day, lake_root=lake_root)
    assert rows(found) == rows(gold.gold_rebuild(spark, tiny).select("domain", "entity", "mentions"))
    lake, ctx = Lake(spark, lake_root), Context(spark, tiny)
    gold.rebuild_gold(ctx, lake, spark.createDataFrame([], schemas.SILVER))
    assert gold.read_gold(lake).count() == gold.read_gold(lake, "co_mentions").count() == 0
