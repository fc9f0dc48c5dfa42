"""The lake: bronze, silver, quarantine, gold and control tables under one root folder.

Layout (every cycle writes only its own folders, each replaced whole, so a replay of cycle N
rewrites exactly what cycle N wrote and reads nothing it writes)::

    bronze/landing=<n>/                      raw caption tracks, each distinct row once
    silver/cycle_id=<n>/domain=<d>/dt=<day>/ cleaned, validated segments
    silver_merged/generation=<g>/domain=<d>/dt=<day>/  silver of older cycles in few files, see ``compaction``
    quarantine/cycle_id=<n>/domain=<d>/dt=<day>/  discarded segments with a reason
    versions/cycle_id=<n>/                   per video version written: accepted or not
    ledger/cycle_id=<n>/                     full ledger snapshot after the cycle
    marks/cycle_id=<n>/                      full channel-mark snapshot after the cycle
    audit/cycle_id=<n>/                      row audit of the cycle
    listing/, progress/                      rows and windows of each micro-batch of a stream
    pending_runs/cycle_id=<n>/               run log of a cycle that has not finished yet
    runs/cycle_id=<n>/                       run log; written last, it marks the cycle finished
    activity_listed/day=<d>/, activity_latency/day=<d>/   one summary per channel and day
    gold/mentions/domain=<d>/, gold/co_mentions/domain=<d>/   replaced per domain
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from captionflow.sources import schemas

CYCLE = "cycle_id"


def shared_work_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's lake under the session's shared checkpoint folder.

    The cluster names its shared folder in ``spark.checkpoint.dir``.  Only a local session
    without one gets a temporary folder, since there every task shares the machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="captionflow-")
        spark.sparkContext.setCheckpointDir(base)
    base = base.rstrip("/")
    return f"{base}/captionflow/{name}-{uuid.uuid4().hex[:12]}"


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet at ``path`` with a declared schema; an empty typed frame when nothing is there."""
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


class Lake:
    """Paths and per-cycle readers and writers of one lake root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def cycle_path(self, table: str, cycle_id: int) -> str:
        return self.path(table, f"{CYCLE}={int(cycle_id)}")

    # ---- writers -------------------------------------------------------------------------
    def write_cycle(self, table: str, cycle_id: int, df: DataFrame, partition_by=()) -> None:
        """Replace one cycle's folder of ``table`` whole (an empty input leaves it empty)."""
        writer = df.drop(CYCLE).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.cycle_path(table, cycle_id))

    def write_cycles(self, table: str, df: DataFrame, partition_by=()) -> None:
        """Write several cycles at once; each cycle present in ``df`` is replaced whole.

        Tables of a few rows per cycle are dealt by cycle, which gives one file each.  Segments are dealt by
        folder, so that not every task writes a small file into each; a folder that holds many rows is split.
        """
        if partition_by:
            df = df.hint("rebalance", CYCLE, *partition_by)
        else:
            df = df.repartition(int(self.spark.conf.get("spark.sql.shuffle.partitions")), CYCLE)
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(CYCLE, *partition_by).parquet(self.path(table)))

    # ---- readers -------------------------------------------------------------------------
    def read_table(self, table: str, schema: T.StructType) -> DataFrame:
        """All cycles of a per-cycle table, with ``cycle_id`` from the folder names."""
        fields = [f for f in schema.fields if f.name != CYCLE]
        full = T.StructType([*fields, T.StructField(CYCLE, T.LongType())])
        return read_or_empty(self.spark, self.path(table), full)

    def read_cycle(self, table: str, cycle_id: int, schema: T.StructType) -> DataFrame:
        return self.read_table(table, schema).where(F.col(CYCLE) == F.lit(int(cycle_id)))

    def finished_cycles(self) -> DataFrame:
        """Cycle ids whose run log was written, i.e. cycles that finished."""
        return self.read_table("runs", schemas.RUNS).select(CYCLE).distinct()

    def latest_finished_below(self, cycle_id: int) -> int | None:
        """Greatest finished cycle id below ``cycle_id`` with a stored ledger (one scalar), None on a
        fresh lake.  Streams and replays store the ledger only after the last window of a batch."""
        stored = self.read_table("ledger", schemas.LEDGER).where(F.col(CYCLE) < F.lit(int(cycle_id))).select(CYCLE).distinct()
        row = stored.join(self.finished_cycles(), CYCLE, "left_semi").agg(F.max(CYCLE).alias("m")).first()
        return None if row is None or row["m"] is None else int(row["m"])
