"""Tests that salted joins match unsalted joins and distribute hot keys across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from reelgrid.operators import skew
from tests.support import assert_rows_equal, configured, get_executed_plan


def _make_skewed_df(spark, num_rows: int, value_col: str):
    """Build a DataFrame with repeated values where a third of the keys are 0 and a third are null."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    return spark.range(num_rows).select(
        key.alias("key"), (col("id") % 50).alias(value_col)
    )


def _max_partition_fraction(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_unsalted_join(spark, either_size, how):
    facts_df = _make_skewed_df(spark, 300, "fact")
    lookup_df = spark.range(0, 200, 2).selectExpr("id AS key", "id")
    assert_rows_equal(
        skew.lookup_join(facts_df, lookup_df, ["key"], how),
        facts_df.join(lookup_df, "key", how),
    )


def test_many_to_many_join_matches_unsalted_join(spark, either_size):
    left_df = _make_skewed_df(spark, 300, "a")
    right_df = _make_skewed_df(spark, 90, "b")
    assert_rows_equal(
        skew.many_to_many_join(left_df, right_df, ["key"]),
        left_df.join(right_df, "key"),
    )


def test_salting_distributes_hot_key_across_partitions(spark, as_if_large):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    left_df = _make_skewed_df(spark, 3000, "a")
    right_df = _make_skewed_df(spark, 900, "b")
    with configured(spark, shuffle_conf):
        assert _max_partition_fraction(left_df.join(right_df, "key")) > 0.99
        assert (
            _max_partition_fraction(skew.many_to_many_join(left_df, right_df, ["key"]))
            < 0.2
        )
        assert (
            _max_partition_fraction(
                skew.lookup_join(left_df, spark.range(9).toDF("key"), ["key"], "left")
            )
            < 0.2
        )


def test_only_keys_exceeding_average_partition_size_are_hot(spark, as_if_large):
    assert (
        skew.find_hot_keys(spark.range(1000).selectExpr("id % 100 AS key"), ["key"])
        is None
    )
    salting = skew.find_hot_keys(_make_skewed_df(spark, 300, "a"), ["key"])
    assert_rows_equal(salting.hot.select("key"), [(0,), (None,)])


def test_cross_join_returns_all_pairs_using_sort_merge_join(spark, monkeypatch):
    monkeypatch.setattr(skew, "PRODUCT_BLOCK_ROWS", 4)
    pairs_df = skew.cross_join(spark.range(19).toDF("a"), spark.range(10).toDF("b"))
    assert_rows_equal(pairs_df, [(a, b) for a in range(19) for b in range(10)])
    assert "SortMergeJoin" in get_executed_plan(pairs_df)


def test_cross_join_with_small_side_preserves_partitioning(spark):
    pairs_df = skew.cross_join(
        spark.range(0, 12, 1, 3).toDF("a"), spark.range(2).toDF("b")
    )
    result_df = pairs_df.withColumn("task", spark_partition_id())
    assert_rows_equal(result_df, [(a, b, a // 4) for a in range(12) for b in range(2)])
