"""Near-duplicate documents by MinHash: banding, verification and connected components.

Texts are sets of word shingles.  Each set is hashed by many universal hash functions, of which the
minima are kept; texts that agree in all minima of some band meet in a bucket.  In each bucket every
text is compared with a leader instead of with all others.  A pair counts only if the full shingle sets are as similar as asked.  Buckets that still
hold several components are then searched for links between them, by signature and then by full
sets, so that no link is missed for want of the right leader.  Groups are the connected components.

With 30 bands of 5 minima, two texts with a similarity of 0.8 share no bucket once in 150,000 times.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from captionflow.llm.components import connected_components
from captionflow.llm.staging import Workspace, text_batches

BANDS, ROWS = 30, 5
MINIMA = BANDS * ROWS
BLOCK, BLOCK_SHINGLES = 4096, 4_000_000
_random = np.random.default_rng(20_240_601)
_FACTOR = _random.integers(0, 1 << 32, (MINIMA, 1), np.uint32) | np.uint32(1)
_SHIFT = _random.integers(0, 1 << 32, (MINIMA, 1), np.uint32)
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


@dataclass(frozen=True)
class Likeness:
    """Words per shingle, and the Jaccard similarity in percent from which texts are linked."""

    words: int = 5
    percent: int = 80


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX[0]
    return values ^ (values >> np.uint64(29))


def shingles(words: list[bytes], size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; fewer words are one run."""
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for at in range(size):
        runs = _mixed(runs * _MIX[1] + hashed[at:at + len(runs)])
    return np.unique(runs)


def minima(found: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of shingles."""
    short, least = (found >> np.uint64(32)).astype(np.uint32), np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 1024):  # in blocks that fit the processor's cache
        np.minimum(least, (short[at:at + 1024] * _FACTOR + _SHIFT).min(axis=1), out=least)
    return least


def _bands(least: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, ROWS).T:
        keys = _mixed(keys * _MIX[1] + column)
    return keys.view(np.int64)


def _words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or b"").lower().split()


def signatures(docs: DataFrame, like: Likeness) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``content`` (equal for equal words, null without any), the low
    bytes of the minima, and the keys of the bands."""
    source = docs.select("doc_id", F.col("text").cast("binary"))
    names = ["doc_id", "n_shingles", "content", "signature", "bands"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            rows = []
            for value in batch.column(1):
                words = _words(value.as_py())
                found = shingles(words, like.words)
                least = minima(found)
                rows.append((len(found), xxh3_128_digest(b" ".join(words)), least.astype(np.uint8).tobytes(),
                             _bands(least)) if words else (0, None, None, None))
            kinds = [pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), kinds))], names=names)
    return source.mapInArrow(run, "doc_id long, n_shingles long, content binary, signature binary, bands array<long>")


def _sets(docs: DataFrame, ids: DataFrame, like: Likeness) -> DataFrame:
    """Full shingle sets of the documents in ``ids``, as packed 64-bit hashes.

    ``ids`` is a stored table, so that Spark knows its size and shuffles the texts only if it is large.
    """
    source = docs.select("doc_id", F.col("text").cast("binary")).join(ids, "doc_id", "left_semi")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            packed = [shingles(_words(value.as_py()), like.words).tobytes() for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["id", "found"])
    return source.mapInArrow(run, "id long, found binary").dropDuplicates(["id"])


def _least_agreement(like: Likeness) -> float:
    """Minima in which texts that are similar enough agree, but for chances of one in a billion."""
    share = like.percent / 100
    return MINIMA * share - 6 * math.sqrt(MINIMA * share * (1 - share))


def _filtered(pairs: DataFrame, keep: Callable[[memoryview, memoryview], bool]) -> DataFrame:
    """The pairs ``a``-``b`` whose columns ``left`` and ``right`` satisfy ``keep``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [keep(x.as_buffer(), y.as_buffer()) for x, y in zip(batch.column(2), batch.column(3))]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))
    return pairs.select("a", "b", "left", "right").mapInArrow(run, "a long, b long")


def _confirmed(docs: DataFrame, pairs: DataFrame, texts: DataFrame, like: Likeness, work: Workspace) -> DataFrame:
    """The pairs ``a``-``b`` whose full sets are similar enough; signatures sort out most others."""
    least = _least_agreement(like)

    def agree(left: memoryview, right: memoryview) -> bool:
        return np.count_nonzero(np.frombuffer(left, np.uint8) == np.frombuffer(right, np.uint8)) >= least

    def alike(left: memoryview, right: memoryview) -> bool:
        x, y = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
        shared = len(x) + len(y) - len(np.union1d(x, y))
        return 100 * shared >= like.percent * (len(x) + len(y) - shared)

    def both(pairs: DataFrame, values: DataFrame) -> DataFrame:
        return pairs.join(values.toDF("a", "left"), "a").join(values.toDF("b", "right"), "b")
    near = work.save(_filtered(both(pairs, texts.select("id", "signature")), agree), "near-pairs")
    ids = work.save(near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "led-ids")
    return _filtered(both(near, work.save(_sets(docs, ids, like), "led-sets")), alike)


def _dealt(rows: DataFrame, blocks: Column) -> DataFrame:
    """Deal the rows of each bucket into ``blocks`` blocks, and repeat them for every pair of blocks."""
    sizes = rows.groupBy("bucket").agg(F.ceil(blocks).cast("int").alias("blocks"))
    return (rows.join(sizes, "bucket").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("blocks", "other"))


def _near_rows(block: pd.DataFrame, roots: np.ndarray, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """Each row of a pair of blocks, with the rows of other components that have a similar signature.

    ``roots`` may change meanwhile."""
    marks = np.frombuffer(b"".join(block["signature"]), np.uint8).reshape(-1, MINIMA)
    own = block["own"].to_numpy()
    low, high = np.flatnonzero(own == block["low"].iat[0]), np.flatnonzero(own == block["high"].iat[0])
    for row in low:
        near = high[roots[high] != roots[row]]
        near = near[(marks[near] == marks[row]).sum(axis=1) >= least]
        if len(near):
            yield row, near


def _unled(docs: DataFrame, buckets: DataFrame, groups: DataFrame, texts: DataFrame, like: Likeness, work: Workspace) -> DataFrame:
    """Links ``a``-``b`` between texts of one bucket that are in different components.

    A bucket is compared in blocks of bounded size, each pair of blocks by itself.  Signatures show which
    texts are near one of another component; only the full sets of these are fetched and compared.  Only
    links that join two components are returned, so there are fewer of them than texts, however large the bucket.
    """
    rows = (buckets.join(groups.withColumnRenamed("node", "id"), "id", "left")
            .select("id", "bucket", F.coalesce("root", "id").alias("root")))
    mixed = (rows.groupBy("bucket").agg(F.count("*").alias("n"), F.min("root").alias("x"), F.max("root").alias("y"),
                                        F.bit_xor(F.xxhash64("id")).alias("members"))
             .where("n > 2 and x != y")
             .groupBy("n", "members").agg(F.min("bucket").alias("bucket")).select("bucket"))  # equal buckets once
    marked = work.save(rows.join(mixed, "bucket"), "mixed-buckets").join(texts.select("id", "signature", "n_shingles"), "id")
    least = _least_agreement(like)

    def meet(block: pd.DataFrame) -> pd.DataFrame:
        met = np.zeros(len(block), bool)
        for row, near in _near_rows(block, block["root"].to_numpy(), least):
            met[row] = met[near] = True
        return block.loc[met, ["bucket", "id", "root", "signature", "n_shingles"]]
    keys = ["bucket", "low", "high"]
    met = work.save(_dealt(marked, F.count("*") / BLOCK).groupBy(keys).applyInPandas(
        meet, "bucket long, id long, root long, signature binary, n_shingles long").dropDuplicates(["bucket", "id"]), "met")
    ids = work.save(met.select(F.col("id").alias("doc_id")).distinct(), "met-ids")
    sets = work.save(_sets(docs, ids, like), "met-sets")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(packed, np.uint64) for packed in block["found"]]
        sizes = np.array([len(x) for x in sets])
        ids, roots = block["id"].to_numpy(), block["root"].to_numpy().copy()
        links = []
        for row, near in _near_rows(block, roots, least):
            theirs, mine = np.concatenate([sets[x] for x in near]), sets[row]
            same = mine[np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)] == theirs
            shared = np.add.reduceat(same.astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
            for other in near[100 * shared >= like.percent * (sizes[near] + len(mine) - shared)]:
                if roots[other] != roots[row]:
                    links.append((max(ids[row], ids[other]), min(ids[row], ids[other])))
                    roots[roots == roots[other]] = roots[row]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    blocks = F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)
    return _dealt(met, blocks).join(sets, "id").groupBy(keys).applyInPandas(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """Group documents (``doc_id`` long, ``text``): ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id of the group) and ``kept``, true for one document of each group.

    Documents without words are groups of their own.  Repeated rows share their id and verdict.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    marked = work.save(signatures(docs, like), "signatures")
    one = F.min(F.struct("doc_id", "n_shingles", "signature", "bands"))
    texts = work.save(marked.where("content is not null and doc_id is not null").groupBy("content").agg(one.alias("x"))
                      .select("content", F.col("x.doc_id").alias("id"), "x.n_shingles", "x.signature", "x.bands"), "texts")

    buckets = texts.select("id", F.posexplode("bands").alias("band", "bucket"))
    rank = F.xxhash64("id", F.col("band") % 3)  # a few different leaders for the same group
    leaders = (buckets.groupBy("bucket").agg(F.count("*").alias("n"), F.min(F.struct(rank.alias("rank"), "id")).alias("x"))
               .where("n > 1").select("bucket", F.col("x.id").alias("leader")))
    shared = work.save(buckets.join(leaders, "bucket").select("id", "bucket", "leader"), "buckets")
    pairs = work.save(shared.where("id != leader").select(
        F.greatest("id", "leader").alias("a"), F.least("id", "leader").alias("b")).distinct(), "pairs")
    links = work.save(_confirmed(docs, pairs, texts, like, work), "links")
    groups = connected_components(links, work, "groups")

    more = work.save(_unled(docs, shared.select("id", "bucket"), groups, texts, like, work), "more-links")
    if not more.isEmpty():
        groups = connected_components(links.union(more), work, "all-groups")

    rooted = (texts.select("content", "id").join(groups, F.col("id") == F.col("node"), "left")
              .select("content", F.coalesce("root", "id").alias("root")))
    return (marked.select("doc_id", "n_shingles", "content").join(rooted, "content", "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
