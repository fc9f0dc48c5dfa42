"""Approximate nearest neighbours by cross-polytope hashing.

Vectors are turned by fast pseudo-random rotations (sign flips and Hadamard transforms) and belong to
the signed axis they are nearest to.  Two rotations give a vector's bucket in one table.  A query looks into its
most promising buckets in every table, and the vectors found there, and no others, are ranked by inner product in
double precision.

How many buckets are promising depends on how near a query's neighbours are: near ones share its best buckets, far ones
are scattered.  So each query first looks into a few tables, and the farthest neighbour found there says how many
buckets of every table it takes to meet one like it.  A query that has found too few neighbours, or only very far ones,
looks into all buckets of one table, which hold every point.  The same rule holds for tables of any size.

Points are stored with their buckets and dealt to tasks by table and range of buckets; ranges that hold many points are
split, which changes no result.  Equal vectors are searched once, as one point with its smallest ids, so a vector with
very many copies costs no more than another.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from captionflow.llm.staging import Workspace


@dataclass(frozen=True)
class Index:
    """``tables`` of about ``buckets`` each, and the most points of a table that one task holds.

    A query's first look is into ``first_buckets`` of ``first_tables``.  After that it meets a neighbour as near as the
    farthest one found with the probability ``certainty``, and nearer ones more surely.
    """

    tables: int = 12
    buckets: int = 16_384
    task_points: int = 65_536
    first_tables: int = 3
    first_buckets: int = 200
    certainty: float = 0.95


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """One table's pseudo-random rotation; lengths are kept, dimensions padded to a power of two."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    turned = np.zeros((len(vectors), size))
    turned[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, size))
    for flips in signs:
        turned *= flips
        half = 1
        while half < size:
            pairs = turned.reshape(len(vectors), -1, 2, half)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(vectors), size)
            half *= 2
        turned /= np.sqrt(size)
    return turned


def along_axes(vectors: np.ndarray, table: int, index: Index) -> tuple[np.ndarray, np.ndarray]:
    """Parts of each vector along the signed axes of a table's two rotations.

    The second rotation keeps only as many dimensions as the number of buckets allows.
    """
    first, second = rotate(vectors, 2 * table), rotate(vectors, 2 * table + 1)
    second = second[:, :max(1, index.buckets // (4 * first.shape[1]))]
    return np.hstack([first, -first]), np.hstack([second, -second])


def bucket_of(vectors: np.ndarray, table: int, index: Index) -> np.ndarray:
    """Each vector's bucket: the axis it is nearest to in both rotations."""
    first, second = along_axes(vectors, table, index)
    return first.argmax(axis=1) * second.shape[1] + second.argmax(axis=1)


def promise(vectors: np.ndarray, table: int, index: Index) -> np.ndarray:
    """For every vector and bucket of a table, the sum of the vector's parts along the bucket's two axes."""
    first, second = along_axes(vectors, table, index)
    return (first[:, :, None] + second[:, None, :]).reshape(len(vectors), -1)


@lru_cache
def buckets_needed(dims: int, index: Index, pairs: int = 400) -> np.ndarray:
    """Buckets of each table that a query must open to meet a vector whose cosine with it is 0, 0.05, ... 1.

    Measured on random directions: this is a matter of geometry and the same for all data.
    """
    query, aside = np.random.default_rng(dims).normal(size=(2, pairs, dims))
    query /= np.linalg.norm(query, axis=1, keepdims=True)
    aside -= (aside * query).sum(axis=1, keepdims=True) * query
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    near, in_one_table, needed = promise(query, 0, index), 1 - (1 - index.certainty) ** (1 / index.tables), []
    for cosine in np.linspace(0, 1, 21):
        bucket = bucket_of(cosine * query + np.sqrt(1 - cosine ** 2) * aside, 0, index)
        better = (near > near[np.arange(pairs), bucket][:, None]).sum(axis=1)
        needed.append(1 + np.quantile(better, in_one_table))
    return np.array(needed)


def buckets_to_open(vectors: np.ndarray, table: int, index: Index, cosines: np.ndarray) -> list[np.ndarray]:
    """Each vector's most promising buckets, ascending: as many as it takes to meet neighbours with these ``cosines``.

    When all tables together would open as many buckets as one has, the first is opened whole and the others not at all.
    """
    near, opened = promise(vectors, table, index), []
    needed = np.ceil(np.interp(cosines, np.linspace(0, 1, 21), buckets_needed(vectors.shape[1], index), left=np.inf))
    for row, most in zip(near, needed):
        if most * index.tables < len(row):
            opened.append(np.sort(np.argpartition(-row, int(most) - 1)[:int(most)]))
        else:
            opened.append(np.arange(0 if table else len(row)))
    return opened


def _in_batches(frames: Iterator[pd.DataFrame], rows: int = 256) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Rows with vectors of one length, and these vectors as a matrix."""
    for frame in frames:
        for _, same in frame.groupby(frame["vector"].map(len)):
            for start in range(0, len(same), rows):
                some = same.iloc[start:start + rows]
                yield some, np.stack(some["vector"]).astype("float64")


def _rows_of(buckets: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Positions in sorted ``buckets`` that hold one of the ``wanted`` ones."""
    starts = np.searchsorted(buckets, wanted)
    counts = np.searchsorted(buckets, wanted, "right") - starts
    return np.arange(counts.sum()) + np.repeat(starts - counts.cumsum() + counts, counts)


def _by_range(queries: pd.DataFrame, table: int, opened: Iterable[np.ndarray], width: int) -> pd.DataFrame:
    """The buckets that each query opens in a table, with one row per range of ``width`` buckets."""
    rows = [(query, vector, table, part[0] // width, part) for query, vector, row in zip(queries["point"], queries["vector"], opened)
            for part in np.split(row, np.flatnonzero(np.diff(row // width)) + 1) if len(part)]
    return pd.DataFrame(rows, columns=["query", "sought", "place", "range", "buckets"])


def _usable(vector: Column) -> Column:
    """Neither null nor zero, and without null, infinite or undefined parts."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def _smallest(ids: Column, most: int) -> Column:
    return F.slice(F.array_sort(ids), 1, most)


def _meet(points: DataFrame, parts: DataFrame, queries: DataFrame, most: int) -> DataFrame:
    """The ``most`` best points for each query in each group of buckets: ``query``, ``point``, ``score``, ``cosine``.

    Points have a ``bucket``, queries the vector ``sought`` and an array of ``buckets``; both have ``dims``, ``place`` (table) and
    ``range``.  ``parts`` says into how many parts the points of each range are split.
    """
    keys = ["dims", "place", "range"]

    def search(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(asked):
            own = own.sort_values("bucket")
            ids, buckets, matrix = own["point"].to_numpy(), own["bucket"].to_numpy(), np.stack(own["vector"])
            lengths = np.linalg.norm(matrix.astype("float64"), axis=1)
            for query, vector, wanted in zip(asked["query"], asked["sought"], asked["buckets"]):
                rows = _rows_of(buckets, wanted)
                # summed row by row, so that a pair has the same score wherever it meets
                scores = (matrix[rows].astype("float64") * vector).sum(axis=1)
                best = np.lexsort((ids[rows], -scores))[:most]
                found.append(pd.DataFrame({"query": query, "point": ids[rows[best]], "score": scores[best],
                                           "cosine": scores[best] / lengths[rows[best]] / np.linalg.norm(vector.astype("float64"))}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "point": [], "score": [], "cosine": []})
    split = points.join(parts, keys).withColumn("part", F.pmod(F.xxhash64("point"), "parts")).drop("parts")
    asked = queries.join(parts, keys).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
    return (split.groupBy(*keys, "part").cogroup(asked.groupBy(*keys, "part"))
            .applyInPandas(search, "query long, point long, score double, cosine double"))


def nearest(vectors: DataFrame, queries: Column, k: int = 20, index: Index = Index()) -> DataFrame:
    """The ``k`` nearest other rows of each row that satisfies ``queries``.

    Input: ``vec_id``, ``embedding``; output: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``, ties to
    smaller ids.  Vectors that are null, zero, or hold null or non-finite parts take no part; vectors of
    different lengths are never neighbours.  An empty table gives an empty result.
    """
    work = Workspace(vectors.sparkSession, "vector-search")
    usable = vectors.where(_usable(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda x: x + F.lit(0)).alias("vector"), queries.alias("asks"))
    parts = usable.groupBy("vector", F.pmod("vec_id", F.lit(32)).alias("part")).agg(
        _smallest(F.collect_list("vec_id"), k + 1).alias("ids"), F.max("asks").alias("asks"))
    distinct = (parts.groupBy("vector").agg(_smallest(F.flatten(F.collect_list("ids")), k + 1).alias("ids"), F.max("asks").alias("asks"))
                .withColumn("point", F.col("ids")[0]))

    def settle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some, matrix in _in_batches(frames):
            own = np.stack([bucket_of(matrix, table, index) for table in range(index.tables)], axis=1)
            yield some.assign(buckets=list(own.astype("int32")))
    kind = distinct.schema["vector"].dataType.simpleString()
    points = work.save(distinct.mapInPandas(settle, f"vector {kind}, ids array<long>, asks boolean, point long, buckets array<int>"), "points")
    count = points.count()
    width = -(-index.buckets // max(1, -(-count // index.task_points)))

    def look(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some, matrix in _in_batches(frames):
            for table in range(index.tables):
                opened = buckets_to_open(matrix, table, index, some["cosine"].to_numpy())
                yield _by_range(some, table, opened, width)

    def look_first(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some, matrix in _in_batches(frames):
            for table in range(index.first_tables):
                near = promise(matrix, table, index)
                most = min(index.first_buckets, near.shape[1])
                yield _by_range(some, table, np.sort(np.argpartition(-near, most - 1, axis=1)[:, :most], axis=1), width)
    dims = F.size("vector").alias("dims")
    placed = (points.select("point", "vector", dims, F.posexplode("buckets").alias("place", "bucket"))
              .withColumn("range", F.floor(F.col("bucket") / width).cast("int")))
    # stored, so that Spark knows its size and need not shuffle the points to join it
    parts = work.save(placed.groupBy("dims", "place", "range").agg(F.ceil(F.count("*") / index.task_points).alias("parts")), "parts")
    asking = points.where("asks").select("point", "vector")
    sought = f"query long, sought {kind}, place int, range int, buckets array<int>"
    first_met = _meet(placed.where(F.col("place") < index.first_tables), parts,
                      asking.mapInPandas(look_first, sought).withColumn("dims", F.size("sought")), k + 1)
    best = F.slice(F.sort_array(F.collect_set(F.struct("score", "point", "cosine")), asc=False), 1, k + 1)
    farthest = work.save(first_met.groupBy("query").agg(best.alias("best")).where(F.size("best") > k)
                         .select("query", F.array_min("best.cosine").alias("cosine")), "farthest")
    # without a full list any neighbour may be missing, however far
    known = (asking.join(farthest, F.col("point") == F.col("query"), "left")
             .select("point", "vector", F.coalesce(F.nanvl("cosine", F.lit(-1.0)), F.lit(-1.0)).alias("cosine")))
    met = _meet(placed, parts, known.mapInPandas(look, sought).withColumn("dims", F.size("sought")), k + 1)
    pairs = met.groupBy("query", "point").agg(F.max("score").alias("score"))
    first = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    lists = (pairs.join(points.select("point", "ids"), "point").select("query", "score", F.explode("ids").alias("vec_id"))
             .withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
             .groupBy("query").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near")))
    every = usable.where("asks").select(F.col("vec_id").alias("query_id"), "vector").join(points.select("vector", "point"), "vector")
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (every.join(lists, F.col("point") == F.col("query")).select("query_id", F.posexplode(others).alias("at", "x"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "x.vec_id", "x.score"))
