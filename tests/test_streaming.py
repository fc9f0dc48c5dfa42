"""Streaming jobs over landing folders built by the tests from the landed tables."""

import os

import pytest
from pyspark.sql import functions as F

from captionflow.operators import listing as ls
from captionflow.plans import gold
from captionflow.plans.context import Context
from captionflow.sources import schemas
from captionflow.sources.lake import Lake
from captionflow.streaming import dedupe, gold_refresh


@pytest.fixture(scope="module")
def tiny(data_dir):
    return os.path.join(data_dir, "sf0.001")


def land_in_parts(spark, df, folder, time_col, parts, prefix):
    """Write ``df`` as ``parts`` files split by ``time_col`` so a stream sees them in order."""
    bounds = df.select(F.percentile_approx(F.unix_micros(time_col), [i / parts for i in range(1, parts)], 10000)).first()[0]
    edges = [None, *bounds, None]
    for i in range(parts):
        lo, hi = edges[i], edges[i + 1]
        part = df
        if lo is not None:
            part = part.where(F.unix_micros(time_col) > lo)
        if hi is not None:
            part = part.where(F.unix_micros(time_col) <= hi)
        part.coalesce(1).write.parquet(os.path.join(folder, f"{prefix}{i:03d}"))


def test_stream_dedupe_emits_each_video_once_across_batches_and_restarts(spark, tiny, tmp_path):
    ctx = Context(spark, tiny)
    landing = str(tmp_path / "landing")
    land_in_parts(spark, ctx.listing, landing, "landed_at", 3, "upload_listing_")
    lake = str(tmp_path / "lake")
    first = dedupe.stream_dedupe_listing(spark, tiny, lake_root=lake, landing_dir=landing + "/*",
                                         file_glob="*.parquet")
    again = dedupe.stream_dedupe_listing(spark, tiny, lake_root=lake, landing_dir=landing + "/*",
                                         file_glob="*.parquet")
    got = sorted(map(tuple, again.collect()), key=repr)
    assert got == sorted(map(tuple, first.collect()), key=repr)
    deduped = ls.dedupe_listing(ctx.listing)
    assert len(got) == deduped.count()
    assert {r[0] for r in got} == {r.video_id for r in deduped.select("video_id").collect()}


def _runs_schema():
    return schemas.without(schemas.RUNS, "run_id")


def test_stream_gold_equals_rebuild(spark, tiny, tmp_path):
    ctx = Context(spark, tiny)
    landing = str(tmp_path / "tracks")
    land_in_parts(spark, ctx.tables.tracks(), landing, "fetched_at", 2, "caption_tracks_")
    streamed = gold_refresh.stream_gold_refresh(spark, tiny, lake_root=str(tmp_path / "lake"),
                                                landing_dir=landing + "/*", file_glob="*.parquet")
    rebuilt = gold.gold_rebuild(spark, tiny, lake_root=str(tmp_path / "lake_rebuild"))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, rebuilt.collect()))


def test_gold_without_tracks_is_empty(spark, tiny, tmp_path):
    assert gold.read_gold(Lake(spark, str(tmp_path / "none"))).isEmpty()
    (tmp_path / "landing").mkdir()
    assert gold_refresh.stream_gold_refresh(spark, tiny, lake_root=str(tmp_path / "lake"), landing_dir=str(tmp_path / "landing")).isEmpty()
