"""Shard assignment by a hierarchical weighted hash tree.

A tree holds regions, racks and shards.  A row descends it level by level: each child of the
current node draws ``-ln(u) / weight`` with ``u`` hashed from the row's key and the child's name,
and the smallest draw wins.  A child wins in proportion to its weight, and its draw depends on
nothing else in the tree.  So when a weight changes, rows move only into or out of the subtrees
whose weights changed; all others stay where they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Shard:
    """One leaf: where the shard stands, and how large a part of the rows it takes."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0


def grid(shards: int, racks_per_region: int = 2, shards_per_rack: int = 2) -> list[Shard]:
    """Equal shards 0 to ``shards`` - 1, filling racks and regions in order."""
    racks = [n // shards_per_rack for n in range(shards)]
    return [Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", n) for n, rack in enumerate(racks)]


def grow(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """Add one shard as a region of its own: rows move only into the new shard."""
    number = max(leaf.shard for leaf in tree) + 1
    return [*tree, Shard(f"region-of-{number}", f"rack-of-{number}", number, weight)]


def _children(tree: list[Shard]) -> dict[str, dict[str, float]]:
    """Children and their weights for every inner node, named by its path."""
    nodes: dict[str, dict[str, float]] = {}
    for leaf in tree:
        path = ""
        for name in (leaf.region, leaf.rack, str(leaf.shard)):
            below = nodes.setdefault(path, {})
            path = f"{path}/{name}"
            below[path] = below.get(path, 0.0) + leaf.weight
    return nodes


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard a key belongs to; equal keys (null ones too) share a shard."""
    if any(leaf.weight <= 0 for leaf in tree) or not tree:
        raise ValueError("a tree needs shards, each of a weight above 0")
    children = F.create_map(*[
        part for node, below in _children(tree).items() for part in (
            F.lit(node), F.array(*[F.struct(F.lit(name).alias("name"), F.lit(weight).alias("weight"))
                                   for name, weight in below.items()]))])

    def draw(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["name"].alias("name"))

    node = F.lit("")
    for _ in ("region", "rack", "shard"):
        node = F.array_min(F.transform(children[node], draw))["name"]
    return F.substring_index(node, "/", -1).cast("int")


def assign_shards(df: DataFrame, key: str, tree: list[Shard], into: str = "shard") -> DataFrame:
    """Add each row's shard in column ``into``, without a shuffle; an empty frame stays empty."""
    return df.withColumn(into, shard_of(F.col(key), tree))
