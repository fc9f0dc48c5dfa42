import hashlib

import pytest
from pyspark.sql import functions as F

from captionflow.llm import merkle


def hashed(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [hashed(*nodes[at:at + 3]) for at in range(0, len(nodes), 3)]
    return nodes[0]


def prove(rows):
    return merkle.proofs(rows, F.col("source"), F.col("id"), merkle.digest(F.col("id"), F.col("text")), id=F.col("id"),
                         source=F.col("source")).withColumn("up", merkle.folded(F.col("leaf"), F.col("proof")))


def test_rows_of_any_ids_are_proven(spark):
    # one group of several blocks with ids far apart and below 0, one with a lone row, one without a name
    ids = {"big": [*range(-70, 700), 729, *range(10_000, 90_000, 97), 1 << 61], "é": [5], None: [3, 1, 64, 128]}
    rows = [(n, source, f"text {n}") for source, numbers in ids.items() for n in numbers]
    found = prove(spark.createDataFrame(rows, "id long, source string, text string")).collect()
    assert len(found) == len(rows)

    def leaf(n):
        return hashed(f"{len(str(n))}:{n}", f"{len(f'text {n}')}:text {n}")
    subroots = {source: root_of([leaf(n) for n in sorted(numbers)]) for source, numbers in ids.items()}
    root = root_of([subroots[None], subroots["big"], subroots["é"]])
    assert all((r.leaf, r.subroot, r.root, r.up) == (leaf(r.id), subroots[r.source], root, root) for r in found)


def test_changed_rows_fail_their_proof(spark):
    docs = spark.createDataFrame([(n, "s", f"text {n}") for n in range(10)], "id long, source string, text string")
    received = merkle.digest(F.col("id"), F.when(F.col("id") == 4, "changed").otherwise(F.col("text")))
    proven = merkle.proofs(docs, F.col("source"), F.col("id"), merkle.digest(F.col("id"), F.col("text")), id=F.col("id"), received=received)
    failed = proven.where(merkle.folded(F.col("received"), F.col("proof")) != F.col("root"))
    assert [row.id for row in failed.collect()] == [4]


def test_odd_rows(spark):
    rows = [(None, None, None), (1, None, None), (1, "s", "same"), (1, "s", "same"), (2, "s", "one"), (2, "s", "other")]
    found = prove(spark.createDataFrame(rows, "id long, source string, text string"))
    assert found.count() == len(rows)
    assert found.where("up <> root").count() == 1  # of two different rows with one id, one is in the tree
    assert prove(spark.createDataFrame([], "id long, source string, text string")).count() == 0


@pytest.mark.parametrize("groups", [1, 3, 800])
def test_many_groups_share_one_root(spark, groups):
    found = prove(spark.range(groups).select("id", F.lpad(F.col("id").cast("string"), 4, "0").alias("source"), F.lit("x").alias("text"))).collect()
    assert {row.root for row in found} == {root_of([row.subroot for row in sorted(found, key=lambda row: row.source)])}
    assert all(row.up == row.root for row in found)
