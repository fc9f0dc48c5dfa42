"""Activity summaries by period, and uploads whose metadata never came."""

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from captionflow.plans import activity
from captionflow.sources.lake import Lake
from captionflow.sources.landed import LandedTables
from captionflow.streaming import missing_metadata as mm


def exact(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("upload_listing", "ingest_ledger", "video_meta_raw"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_periods_stay_within_their_bounds(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = {(r.channel_id, r.day): r for r in activity.activity_by_period(spark, folder).collect()}
    want = exact(folder, activity.ACTIVITY_BY_PERIOD_SQL)
    assert want and len(want) == len(got)
    for channel, day, *videos, hours in want:
        row = got[channel, day]
        assert [row.videos_1d, row.videos_7d, row.videos_30d] == pytest.approx(videos, rel=0.05)
        if not hours:
            assert row.latency_p90_30d is None
            continue
        ranks = [i + 1 for i, h in enumerate(hours) if math.isclose(h, row.latency_p90_30d, rel_tol=1e-12)]
        assert min(abs(r - math.ceil(0.9 * len(hours))) for r in ranks) <= max(1, 0.01 * len(hours))


def test_new_days_are_added_without_the_old_rows(spark, data_dir, lake_root):
    tables = LandedTables(spark, os.path.join(data_dir, "sf0.001"))
    listing, ledger = tables.listing(), tables.ledger()
    cut = F.to_timestamp(F.lit("2026-03-10 12:00:00"))
    assert 0 < listing.where(F.col("landed_at") < cut).count() < listing.count()

    def stored(lake):
        rows = activity.ac.activity_by_period(*(activity.read_or_empty(spark, lake.path(t), s) for t, s in (
            ("activity_listed", activity.LISTED), ("activity_latency", activity.LATENCY))))
        return sorted(map(tuple, rows.collect()))
    whole, grown = Lake(spark, lake_root + "-whole"), Lake(spark, lake_root + "-grown")
    activity.summarize_days(whole, listing, ledger)
    activity.summarize_days(grown, listing.where(F.col("landed_at") < cut), ledger.where(F.col("ingested_at") < cut))
    last = {name: activity.read_or_empty(spark, grown.path(table), schema).agg(F.max("day")).first()[0] for name, table, schema in (
        ("landed_at", "activity_listed", activity.LISTED), ("ingested_at", "activity_latency", activity.LATENCY))}
    activity.summarize_days(grown, listing.where(F.to_date("landed_at") >= F.lit(last["landed_at"])),
                            ledger.where(F.to_date("ingested_at") >= F.lit(last["ingested_at"])))
    assert stored(grown) == stored(whole)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_missing_metadata_equals_sql(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = mm.stream_missing_metadata(spark, folder).withColumns({c: F.unix_micros(c) for c in ("first_landed_at", "due_at")})
    want = exact(folder, f"SELECT video_id, channel_id, epoch_us(first_landed_at), epoch_us(due_at) FROM ({mm.STREAM_MISSING_METADATA_SQL})")
    assert want and sorted(map(tuple, got.collect())) == sorted(want)


def test_reports_survive_restarts_and_small_batches(spark, data_dir, tmp_path, monkeypatch):
    tables = LandedTables(spark, os.path.join(data_dir, "sf0.001"))
    landing, lake_root = str(tmp_path / "landing"), str(tmp_path / "lake")

    def land(day, until):
        for name, rows, instant in (("upload_listing", tables.listing(), "landed_at"), ("video_meta_raw", tables.video_meta(), "fetched_at")):
            part = rows.where((F.col(instant) >= F.lit(day).cast("timestamp")) & (F.col(instant) < F.lit(until).cast("timestamp")))
            os.makedirs(landing, exist_ok=True)
            part.coalesce(1).write.parquet(str(tmp_path / f"{name}-{day}"))
            for file in (tmp_path / f"{name}-{day}").glob("part-*.parquet"):
                os.link(file, f"{landing}/{name}-{day}.parquet")

    def run():
        return mm.stream_missing_metadata(spark, landing, lake_root=lake_root, max_files=1)
    land("2000-01-01", "2026-04-10")
    first = {r.video_id for r in run().collect()}
    land("2026-04-10", "2026-05-10")
    with monkeypatch.context() as stopped:  # a run that ends before it has reported anything
        stopped.setattr(mm, "report", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            run()
    land("2026-05-10", "2100-01-01")
    run()
    got = sorted(map(tuple, run().collect()))
    assert got == sorted(map(tuple, mm.stream_missing_metadata(spark, tables.tables_dir).collect()))
    assert first and first < {r[0] for r in got}
