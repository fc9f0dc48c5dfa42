"""Merkle manifest of a dataset: one root for all rows, and a short proof for each.

Rows are leaves, ordered by id within their group (such as a source); groups are ordered by name.  In
either order, runs of three nodes become one, until one is left.

Leaves are not sorted.  The ids of a group are merged into a bitmap, kept as its non-empty 64-bit words,
with a directory of how many ids come before each word.  An id's place in its group is then the count
before its word plus the bits below its own.  The place says which block a leaf belongs to and which slot
it takes there, and each block folds six levels of the tree at once.  No task holds more than a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from captionflow.llm.staging import Workspace

FANOUT, LEVELS = 3, 6
BLOCK = FANOUT ** LEVELS
PROOF = "array<struct<before:string,after:string>>"


def digest(*columns: Column) -> Column:
    """SHA-256 (hex) over the values of a row; their lengths keep neighbouring values apart."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it differs if the leaf was changed."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 (hex) over the nodes of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.concat(beside["before"], beside["after"])), ""), 256)


def totals_before(df: DataFrame, group: str, order: str, value: str, into: str, work: Workspace) -> DataFrame:
    """Add to each row the sum of ``value`` over its group's rows of lower ``order``, which is unique there.

    Rows are dealt in ranges, and each range goes on from those before it, so no task holds a whole group.
    """
    ranged = work.save(df.repartitionByRange(group, order).withColumn("_range", F.spark_partition_id()), f"ranges-of-{into}")
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(group, "_range").agg(F.sum(value).alias("_sum"))
              .select(group, "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(group, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(starts, [group, "_range"])
            .withColumn(into, F.col("_start") + F.coalesce(F.sum(value).over(inside), F.lit(0))).drop("_range", "_start"))


def ranked(rows: DataFrame, work: Workspace) -> DataFrame:
    """Add to rows of ``group`` and ``id`` the id's 0-based place (``index``) among the group's ids, and
    how many ids the group has (``of``).  Equal ids share a place."""
    rows = rows.withColumn("_word", F.shiftright("id", 6)).withColumn("_bit", F.col("id").bitwiseAND(63).cast("int"))
    words = (rows.groupBy("group", "_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
             .withColumn("_ids", F.bit_count("_bits").cast("long")))
    directory = totals_before(words, "group", "_word", "_ids", "_before", work)
    sizes = directory.groupBy("group").agg(F.sum("_ids").alias("of"))
    upto = F.expr("bit_count(shiftleft(_bits, 63 - _bit))")  # bits of the word up to and with this id's
    return (rows.join(directory.join(sizes, "group"), ["group", "_word"])
            .withColumn("index", F.col("_before") + upto - 1).drop("_word", "_bit", "_bits", "_ids", "_before"))


def _in_blocks(nodes: DataFrame) -> DataFrame:
    """Nodes (``group``, ``index``, ``of``, ``node``, ``row``) gathered in blocks with their slots."""
    slot = (F.col("index") % BLOCK).cast("int").alias("slot")
    return (nodes.groupBy("group", F.floor(F.col("index") / BLOCK).alias("block"))
            .agg(F.max("of").alias("of"), F.collect_list(F.struct(slot, "node", "row")).alias("items")))


def fold_block(slots: np.ndarray, nodes: list[str], of: int) -> list[list[str]]:
    """The levels above a block's nodes, lowest first, starting with the nodes in their slots.

    ``of`` is the number of nodes in the whole group: a group of one block is folded into one node, and
    a block of a larger group goes up ``LEVELS`` levels.  The smallest of several nodes takes a slot.
    """
    placed: list[str | None] = [None] * (int(slots.max()) + 1)
    for slot, node in zip(slots.tolist(), nodes):
        placed[slot] = node if placed[slot] is None else min(placed[slot], node)
    levels = [placed]
    while len(levels) <= LEVELS if of > BLOCK else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[at:at + FANOUT]).encode()).hexdigest() for at in range(0, len(below), FANOUT)])
    return levels


def _folded_blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.StructArray, np.ndarray, list[list[str]]]]:
    for row, (items, of) in enumerate(zip(batch.column("items"), batch.column("of").to_pylist())):
        slots = items.values.field("slot").to_numpy()
        yield row, items.values, slots, fold_block(slots, items.values.field("node").to_pylist(), of)


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = [levels[-1][0] for *_, levels in _folded_blocks(batch)]
        yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in ("group", "block", "of")), pa.array(nodes, pa.string())],
                                         names=["group", "block", "of", "node"])


def _with_proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every item of a block with the nodes beside its way up: those in the block, then those above it."""
    for batch in batches:
        for at, items, slots, levels in _folded_blocks(batch):
            beside, ways = [], []
            for height, nodes in enumerate(levels[:-1]):
                ways.append(len(beside) + slots // FANOUT ** height)
                for start in range(0, len(nodes), FANOUT):
                    run = nodes[start:start + FANOUT]
                    beside += [("".join(run[:n]), "".join(run[n + 1:])) for n in range(len(run))]
            above = batch.column("proof")[at].as_py()
            ways += [np.full(len(slots), len(beside) + n) for n in range(len(above))]
            beside += [(node["before"], node["after"]) for node in above]
            table = pa.StructArray.from_arrays([pa.array([pair[side] for pair in beside], pa.string()) for side in (0, 1)],
                                               ["before", "after"])
            way = np.stack(ways, 1).ravel() if ways else np.zeros(0, np.int64)
            ends = pa.array(np.arange(len(slots) + 1) * len(ways), pa.int32())
            same = pa.array(np.full(len(slots), at))
            yield pa.RecordBatch.from_arrays(
                [items.field("row"), items.field("node"), pa.ListArray.from_arrays(ends, table.take(pa.array(way))),
                 batch.column("subroot").take(same), batch.column("root").take(same)],
                names=["row", "node", "proof", "subroot", "root"])


def _climb(nodes: DataFrame, name: str, work: Workspace) -> tuple[list[DataFrame], DataFrame]:
    """Fold the nodes of every group into one.  Returns the blocks of each pass, and each group's node."""
    passes, largest = [], None
    while largest is None or largest > 1:
        passes.append(work.save(_in_blocks(nodes), f"{name}-{len(passes)}"))
        tops = work.save(passes[-1].select("group", "block", "of", "items").mapInArrow(
            _tops, "group string, block long, of long, node string"), f"{name}-tops-{len(passes)}")
        nodes = tops.select("group", F.col("block").alias("index"), F.ceil(F.col("of") / BLOCK).alias("of"), "node",
                            F.struct("group", F.col("block").alias("index")).alias("row"))
        largest = nodes.agg(F.max("of")).first()[0] or 0
    return passes, tops.select("group", "node")


def _descend(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Proofs of the blocks' items, given those of the blocks (``group``, ``block``, ``proof``, ``subroot``, ``root``)."""
    kind = blocks.schema["items"].dataType.elementType["row"].dataType.simpleString()
    return blocks.join(above, ["group", "block"]).mapInArrow(
        _with_proofs, f"row {kind}, node string, proof {PROOF}, subroot string, root string")


def proofs(rows: DataFrame, group: Column, key: Column, leaf: Column, **keep: Column) -> DataFrame:
    """Build the manifest of ``rows`` and return every row's proof.

    Columns: those of ``keep``, ``leaf``, ``subroot`` (of the row's group), ``root`` (of all) and ``proof``:
    per level, the nodes before and after the own one.  ``key`` must be integer.

    A null group comes first, as does a null key.  Equal rows share a leaf and a proof.  Of different
    rows with the same group and key only the one with the smallest leaf is in the tree; the others
    fail their proof.  An empty table gives no rows.
    """
    work = Workspace(rows.sparkSession, "merkle")
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("group"),
                         F.coalesce(key.cast("long"), F.lit(-1 << 63)).alias("id"), leaf.alias("node"),
                         F.struct(*[column.alias(name) for name, column in keep.items()]).alias("kept"))
    leaves = work.save(leaves.groupBy("group", "id", "node", "kept").agg(F.count("*").alias("times")), "leaves")
    nodes = ranked(leaves, work).withColumn("row", F.struct("node", "kept", "times"))
    passes, subroots = _climb(nodes, "rows", work)

    numbered = totals_before(subroots.select("group", "node", F.lit("").alias("all"), F.lit(1).alias("one")),
                             "all", "group", "one", "index", work)
    roots = numbered.select(F.lit("").alias("group"), "index", F.lit(numbered.count()).cast("long").alias("of"), "node",
                            F.struct("group", F.lit(0).cast("long").alias("index"), F.col("node").alias("subroot")).alias("row"))
    upper, root = _climb(roots, "groups", work)

    at = F.lit(0).cast("long").alias("block")
    above = root.select("group", at, F.array().cast(PROOF).alias("proof"), F.lit(None).cast("string").alias("subroot"),
                        F.col("node").alias("root"))
    for blocks in reversed(upper[1:]):
        above = _descend(blocks, above).select("row.group", F.col("row.index").alias("block"), "proof", "subroot", "root")
    above = _descend(upper[0], above).select("row.group", F.col("row.index").alias("block"), "proof", "row.subroot", "root")
    for blocks in reversed(passes[1:]):
        above = _descend(blocks, above).select("row.group", F.col("row.index").alias("block"), "proof", "subroot", "root")
    proven = _descend(passes[0], above)
    return (proven.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("row.times"))))
            .select("row.kept.*", F.col("row.node").alias("leaf"), "subroot", "root", "proof"))
