"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from captionflow.llm.staging import Workspace


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.where("a != b").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("b", "a")).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    return _distinct(both.where("near > node").join(least, "node")
                     .select(F.col("near").alias("a"), F.least("least", "node").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return _distinct(edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                     .union(least.select("a", F.col("least").alias("b"))))


def connected_components(edges: DataFrame, work: Workspace, name: str) -> DataFrame:
    """Components of the links ``a``-``b``: ``node`` and ``root``, the smallest node it reaches.

    Nodes that are themselves roots, or have no links, are left out.  Each step is stored, so lost
    executors cost one step at most, and minima are combined before they are shuffled, so a node with very many links is no burden.
    """
    state = F.struct(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x"))
    links = work.save(_distinct(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), f"{name}-0")
    before, step = None, 0
    while (now := links.agg(state.alias("s")).first()["s"]) != before:
        before, step = now, step + 1
        links = work.save(_small_star(_large_star(links)), f"{name}-{step}")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
