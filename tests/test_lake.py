from datetime import date

from pyspark.sql import functions as F

from captionflow.plans.gold import read_gold, write_gold
from captionflow.sources import schemas
from captionflow.sources.lake import CYCLE, Lake

SILVER_ROW = ("v1", 0, "russia acordo", 0.0, 1.0, 2, "geopolitica", date(2026, 6, 1))


def test_rewriting_a_cycle_replaces_it_and_empty_leaves_nothing(spark, lake_root):
    lake = Lake(spark, lake_root)
    rows = spark.createDataFrame([SILVER_ROW, ("v2", 3, "china", 1.0, 2.0, 1, "clima ", date(2026, 6, 1))], schemas.SILVER)
    lake.write_cycle("silver", 1, rows, partition_by=("domain", "dt"))
    lake.write_cycle("silver", 1, rows, partition_by=("domain", "dt"))
    lake.write_cycle("silver", 2, rows.limit(1), partition_by=("domain", "dt"))
    back = lake.read_cycle("silver", 1, schemas.SILVER).drop(CYCLE)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
    assert {r.domain for r in back.collect()} == {"geopolitica", "clima "}
    lake.write_cycle("silver", 1, spark.createDataFrame([], schemas.SILVER), partition_by=("domain", "dt"))
    assert lake.read_cycle("silver", 1, schemas.SILVER).count() == 0
    assert lake.read_cycle("silver", 2, schemas.SILVER).count() == 1


def test_missing_lake_reads_empty_and_typed(spark, lake_root):
    df = Lake(spark, lake_root).read_table("silver", schemas.SILVER)
    assert df.count() == 0 and "dt" in df.columns and CYCLE in df.columns


def test_gold_is_replaced_per_domain_and_empty_domains_are_emptied(spark, lake_root):
    lake = Lake(spark, lake_root)
    mentions = spark.createDataFrame([("geopolitica", "russia", 3), ("clima", "china", 1)], schemas.MENTIONS)
    pairs = spark.createDataFrame([("geopolitica", "china", "russia", 1)], schemas.CO_MENTIONS)
    domains = spark.createDataFrame([("geopolitica",), ("clima",)], "domain string")
    write_gold(lake, mentions, pairs, domains)
    # Next rebuild: clima has silver but nothing passes the gate any more.
    write_gold(lake, mentions.where("domain = 'geopolitica'"), pairs, domains)
    got = read_gold(lake, "mentions")
    assert sorted((r.domain, r.entity, r.mentions) for r in got.collect()) == [("geopolitica", "russia", 3)]
    assert got.where(F.col("refreshed_at").isNull()).count() == 0
    assert read_gold(lake, "co_mentions").count() == 1


def test_gold_drops_the_pairs_of_a_domain_that_has_none_left(spark, lake_root):
    from captionflow.plans.gold import GOLD_TABLES, read_gold, write_gold
    from captionflow.sources.lake import Lake
    lake = Lake(spark, lake_root)
    mentions = spark.createDataFrame([("news", "china", 2)], GOLD_TABLES["mentions"])
    pairs = spark.createDataFrame([("news", "china", "russia", 1)], GOLD_TABLES["co_mentions"])
    domains = mentions.select("domain")
    write_gold(lake, mentions, pairs, domains)
    assert read_gold(lake, "co_mentions").count() == 1
    write_gold(lake, mentions, pairs.limit(0), domains)
    assert read_gold(lake, "co_mentions").count() == 0 and read_gold(lake, "mentions").count() == 1


def test_fetches_half_a_millisecond_apart_are_both_stored(spark, lake_root):
    from datetime import datetime, timedelta

    from captionflow.plans.silver import land_bronze, read_bronze
    from captionflow.sources import schemas
    from captionflow.sources.lake import Lake
    lake, first = Lake(spark, lake_root), datetime(2026, 5, 1)
    for n in (0, 1, 1):
        land_bronze(lake, spark.createDataFrame(
            [("v", "pt", first + timedelta(microseconds=500 * n), [("oi", 0.0, 1.0)])], schemas.CAPTION_TRACKS), n + 1)
    assert read_bronze(lake).count() == 2


def test_segments_of_a_folder_are_written_together(spark, lake_root):
    lake = Lake(spark, lake_root)
    rows = spark.range(4000).repartition(4).select("id", (F.col("id") % 3).alias("cycle_id"), (F.col("id") % 5).cast("string").alias("domain"))
    lake.write_cycles("silver", rows, partition_by=("domain",))
    stored = spark.read.parquet(lake.path("silver"))
    assert stored.count() == 4000 and len(stored.inputFiles()) == 15
