"""Readers for the landed input tables, one Parquet file or folder per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from captionflow.sources import schemas


class LandedTables:
    """The raw inputs of a deployment, read with declared schemas.

    ``tables_dir`` holds ``<name>.parquet`` for each table: channel_config, upload_listing,
    video_meta_raw, caption_tracks, entity_labels and the control state left by earlier
    cycles (ingest_ledger, channel_marks, cycle_runs).
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.tables_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.LANDED[name]).parquet(self.path(name))

    def channels(self) -> DataFrame:
        return self.read("channel_config")

    def listing(self) -> DataFrame:
        return self.read("upload_listing")

    def video_meta(self) -> DataFrame:
        return self.read("video_meta_raw")

    def tracks(self) -> DataFrame:
        return self.read("caption_tracks")

    def labels(self) -> DataFrame:
        return self.read("entity_labels")

    def ledger(self) -> DataFrame:
        return self.read("ingest_ledger")

    def marks(self) -> DataFrame:
        return self.read("channel_marks")

    def runs(self) -> DataFrame:
        return self.read("cycle_runs")
