"""Shared helpers: tables that cut lineage, and gapless numbers without a global sort."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from captionflow.sources.lake import shared_work_root


class Workspace:
    """Parquet tables of one job in the session's shared checkpoint folder.

    A written table survives the loss of executors and is computed once, however often it is
    read.  Tables stay until the owner of the checkpoint folder clears it, since a returned
    frame may still read them.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = shared_work_root(spark, name)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return the stored table."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def number_rows(df: DataFrame, group: str, key: str, into: str, bucket_rows: int = 100_000) -> DataFrame:
    """Number the rows of each ``group`` value from 0 without gaps, in column ``into``.

    Rows are spread over hash buckets of ``key``; each bucket is numbered by itself and starts
    where the buckets before it end.  No task ever holds a whole group, so a group with a large
    part of all rows is no slower than many small ones.  Groups must not be null.
    """
    buckets = max(32, df.count() // bucket_rows)
    spread = df.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (spread.groupBy(group, "_bucket").agg(F.count("*").alias("_rows"))
              .select(group, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(group, "_bucket").orderBy(key)
    return (spread.join(starts, [group, "_bucket"])
            .withColumn(into, F.col("_start") + F.row_number().over(inside) - 1)
            .drop("_bucket", "_start"))


def latest_before(rows: DataFrame, group: str, order: str, candidate: Column, into: str, work: Workspace) -> DataFrame:
    """Add to each row the highest ``order`` (long) below its own among the ``candidate`` rows of its
    ``group``, in column ``into`` (null: there is none).

    Rows are dealt in ranges of group and order, so a group with a large part of all rows is spread
    over many tasks; each range continues from the ranges before it.  Groups must not be null.
    """
    ranged = work.save(rows.withColumn("_candidate", F.when(candidate, F.col(order))).repartitionByRange(group, order)
                       .withColumn("_range", F.spark_partition_id()), f"{into}-ranges")
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(group, "_range").agg(F.max("_candidate").alias("_last"))
              .select(group, "_range", F.max("_last").over(before).alias("_start")))
    inside = Window.partitionBy(group, "_range").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    return (ranged.join(starts, [group, "_range"])
            .withColumn(into, F.coalesce(F.max("_candidate").over(inside), "_start"))
            .drop("_candidate", "_range", "_start"))


def text_batches(batches: Iterator[pa.RecordBatch], column: int = 1, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of each have ``most`` bytes or are a single row, since a
    batch is counted in rows and some texts are very long."""
    for batch in batches:
        start = size = 0
        for row, value in enumerate(batch.column(column)):
            length = len(value.as_buffer() or b"")
            if row > start and size + length > most:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length
        if start < batch.num_rows:
            yield batch.slice(start)
