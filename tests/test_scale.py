"""Tests for the utilities that distribute skewed keys and large join inputs across tasks."""

import random
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from blotter import runtime
from blotter.operators.components import connected_components
from blotter.operators.ordered import OrderedGroups
from blotter.operators.skew import lookup_join, salted_join, with_shard
from tests.build import make_dataframe
from tests.compare import sort_rows, collect_sorted


def largest_partition_share(df) -> float:
    sizes = Counter(
        partition_id for (partition_id,) in df.select(F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, any_size, how):
    keys = ["hot"] * 300 + ["wide", None, "lonely", *map(str, range(50))]
    facts = make_dataframe(spark, "id int, key string", enumerate(keys))
    lookup_keys = ["hot", "hot", None, *["wide"] * 100, *map(str, range(40))]
    lookup = make_dataframe(spark, "partner int, key string", enumerate(lookup_keys))
    assert collect_sorted(lookup_join(facts, lookup, ["key"], how)) == collect_sorted(
        facts.join(lookup, "key", how)
    )


def test_lookup_join_broadcasts_only_when_measured_size_is_small(
    spark, any_size, capsys
):
    lookup_join(spark.range(100), spark.range(10), ["id"]).explain()
    assert ("Broadcast" in capsys.readouterr().out) == (any_size == "small")


def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_large):
    facts = spark.range(4000).selectExpr("id", "0L AS key")
    joined = salted_join(
        facts, spark.range(3).selectExpr("id AS key", "id AS value"), ["key"], "left"
    )
    assert largest_partition_share(joined) < 0.8


def test_only_large_groups_are_sharded(spark, as_if_large):
    sharded = with_shard(
        spark.range(103).selectExpr("id", "id < 100 AS is_hot"), ["is_hot"]
    )
    sizes = Counter((row.is_hot, row.shard) for row in sharded.collect())
    assert sizes[False, 0] == 3
    assert sizes.total() == 103
    assert max(sizes.values()) <= 3 * runtime.get_task_row_limit(spark)


def test_salted_join_rejects_full_join_and_mismatched_key_types(spark):
    ids = spark.range(3)
    with pytest.raises(ValueError, match="unmatched right rows"):
        salted_join(ids, ids, ["id"], "full")
    with pytest.raises(TypeError, match="same types"):
        salted_join(ids, ids.selectExpr("int(id) AS id"), ["id"])


def test_measured_size_includes_nested_strings(spark):
    df = spark.range(10).selectExpr(
        "array(named_struct('text', repeat('x', 1000))) AS texts"
    )
    measured = runtime.checkpoint_with_metrics(df, longest=F.max(F.size("texts")))
    assert (measured.count, measured.metrics) == (10, {"longest": 1})
    assert 10_000 < measured.size < 12_000


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert runtime.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_ordered_group_scans_match_brute_force(spark, any_size):
    rng = random.Random(1)
    keys = rng.choices(["a", "hot", "z", None], [1, 20, 1, 2], k=600)
    rows = [
        (key, pos, pos if rng.random() < 0.01 else None) for pos, key in enumerate(keys)
    ]
    value = F.col("value")
    groups = OrderedGroups.of(
        make_dataframe(spark, "key string, place int, value int", rows),
        ["key"],
        ["place"],
    )
    scanned = groups.scan(
        sum_before={"a": value}, last_before={"b": value}, first_after={"c": value}
    )

    expected = []
    for key, pos, row_value in rows:
        before = [v for k, p, v in rows if k == key and p < pos and v is not None]
        after = [v for k, p, v in rows if k == key and p > pos and v is not None]
        expected.append(
            (
                key,
                pos,
                row_value,
                sum(before),
                max(before, default=None),
                min(after, default=None),
            )
        )
    assert collect_sorted(scanned.rows) == sort_rows(expected)


def test_large_group_is_split_into_blocks_and_scans_correctly_after_filter(
    spark, as_if_large
):
    groups = OrderedGroups.of(
        spark.range(4000).selectExpr("'hot' AS key", "id"), ["key"], ["id"]
    )
    assert largest_partition_share(groups.rows) < 0.5
    endpoints = groups.then(lambda df: df.filter("id IN (0, 3999)"))
    scanned = endpoints.scan(last_before={"previous": F.col("id")}).rows
    assert collect_sorted(scanned) == [("hot", 0, None), ("hot", 3999, 0)]


def test_connected_components_handles_chain_and_star_graphs(spark, any_size):
    chain = [(i, i + 1) for i in range(25)]
    star = [(leaf, 100) for leaf in range(101, 130)]
    edges = make_dataframe(
        spark, "a bigint, b bigint", [*chain, *star, (200, 201), (201, 200), (300, 300)]
    )
    result = (
        connected_components(edges)
        .groupBy("component")
        .agg(F.collect_list("node"))
        .collect()
    )
    assert sorted(sorted(nodes) for _, nodes in result) == [
        [*range(26)],
        [*range(100, 130)],
        [200, 201],
    ]
    assert all(component in nodes for component, nodes in result)
