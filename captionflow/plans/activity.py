"""Keep daily activity summaries in a lake and answer periods from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from captionflow.operators import activity as ac
from captionflow.sources.lake import Lake, read_or_empty, shared_work_root
from captionflow.sources.landed import LandedTables


def _schema(summary: str) -> T.StructType:
    return T.StructType([T.StructField("channel_id", T.StringType()), T.StructField(summary, T.BinaryType()),
                         T.StructField("day", T.DateType())])


LISTED, LATENCY = _schema("videos"), _schema("hours")


def _from_last_day(rows: DataFrame, instant: str, stored: DataFrame) -> DataFrame:
    """Rows from the last stored day on: that day may have been summarized before it was over."""
    last = stored.agg(F.max("day")).first()[0]
    return rows if last is None else rows.where(F.col(instant) >= F.lit(last).cast("timestamp"))


def _store(lake: Lake, table: str, summaries: DataFrame) -> None:
    """Replace the summaries of the days in ``summaries``; one file a day, as a day has one row per channel."""
    (summaries.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(lake.path(table)))


def summarize_days(lake: Lake, listing: DataFrame, ledger: DataFrame) -> None:
    """Add the days that have passed since the last call; earlier days are not read again.

    A day's latencies are those known when it was summarized: a video ingested again later also counts
    on its new day.
    """
    for table, schema, rows, instant, summarize in (
            ("activity_listed", LISTED, listing, "landed_at", ac.listed_by_day),
            ("activity_latency", LATENCY, ledger, "ingested_at", ac.latency_by_day)):
        stored = read_or_empty(lake.spark, lake.path(table), schema)
        _store(lake, table, summarize(_from_last_day(rows, instant, stored)))


def activity_by_period(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Videos listed per day, week and month and the latency of ingestion, per channel and day, from
    daily summaries.  With the ``lake_root`` of an earlier run only new days are summarized."""
    lake, tables = Lake(spark, lake_root or shared_work_root(spark, "activity")), LandedTables(spark, tables_dir)
    summarize_days(lake, tables.listing(), tables.ledger())
    return ac.activity_by_period(read_or_empty(spark, lake.path("activity_listed"), LISTED),
                                 read_or_empty(spark, lake.path("activity_latency"), LATENCY))


#: Exact counts, and all latencies of the 30 days in ascending order.
ACTIVITY_BY_PERIOD_SQL = """
WITH listed AS (SELECT DISTINCT channel_id, CAST(landed_at AS DATE) AS day, video_id FROM upload_listing),
took AS (
  SELECT channel_id, CAST(ingested_at AS DATE) AS day, (epoch_us(ingested_at) - epoch_us(published_at)) / 3600000000 AS hours
  FROM ingest_ledger WHERE ingested_at IS NOT NULL AND published_at IS NOT NULL),
videos AS (
  SELECT d.channel_id, d.day,
         CAST(count(DISTINCT video_id) FILTER (WHERE l.day = d.day) AS DOUBLE) AS videos_1d,
         CAST(count(DISTINCT video_id) FILTER (WHERE l.day > d.day - 7) AS DOUBLE) AS videos_7d,
         CAST(count(DISTINCT video_id) AS DOUBLE) AS videos_30d
  FROM (SELECT DISTINCT channel_id, day FROM listed) d
  JOIN listed l ON l.channel_id = d.channel_id AND l.day > d.day - 30 AND l.day <= d.day
  GROUP BY ALL)
SELECT v.*, list(hours ORDER BY hours) FILTER (WHERE hours IS NOT NULL) AS hours_30d
FROM videos v LEFT JOIN took t ON t.channel_id = v.channel_id AND t.day > v.day - 30 AND t.day <= v.day
GROUP BY ALL
"""
