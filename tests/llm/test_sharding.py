import pytest

from captionflow.llm import sharding
from captionflow.llm.sharding import Shard
from captionflow.llm.staging import number_rows


def placed(spark, tree, n=4000):
    return {r.id: r.shard for r in sharding.assign_shards(spark.range(n), "id", tree).collect()}


def test_growth_moves_rows_only_into_the_new_shard(spark):
    tree = sharding.grid(8)
    before, after = placed(spark, tree), placed(spark, sharding.grow(tree))
    moved = {after[k] for k in before if before[k] != after[k]}
    assert set(before.values()) == set(range(8)) and moved == {8}


def test_weights_set_the_shares_and_confine_movement(spark):
    tree = [Shard("a", "r", 0, 3.0), Shard("a", "r", 1), Shard("b", "r", 2, 2.0), Shard("b", "s", 3, 2.0)]
    before = placed(spark, tree)
    assert abs(sum(v == 0 for v in before.values()) / 4000 - 3 / 8) < 0.04
    heavier = [*tree[:3], Shard("b", "s", 3, 4.0)]
    after = placed(spark, heavier)
    assert all(after[k] in (2, 3) for k in before if before[k] != after[k])
    assert all(after[k] == 3 for k in before if before[k] == 3)


def test_odd_keys_and_trees(spark):
    keys = spark.createDataFrame([(None,), (None,), ("",), ("x" * 100_000,)], "id string")
    rows = sharding.assign_shards(keys, "id", sharding.grid(3)).collect()
    assert len({r.shard for r in rows if r.id is None}) == 1 and all(r.shard in range(3) for r in rows)
    assert sharding.assign_shards(keys.limit(0), "id", sharding.grid(3)).count() == 0
    with pytest.raises(ValueError):
        sharding.assign_shards(keys, "id", [Shard("a", "r", 0, 0.0)])


def test_numbers_are_gapless_within_groups(spark):
    df = spark.range(1000).selectExpr("id", "if(id % 3 = 0, 1, 2) as grp")
    rows = number_rows(df, "grp", "id", "n").collect()
    for g in (1, 2):
        numbers = sorted(r.n for r in rows if r.grp == g)
        assert numbers == list(range(len(numbers)))
    assert number_rows(df.limit(0), "grp", "id", "n").count() == 0
