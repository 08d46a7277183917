"""Tests for physical query plans and recovery from executor data loss."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelgrid import files
from reelgrid.operators.matrix import RatingMatrix
from reelgrid.operators.ordering import SortedRows
from reelgrid.operators.skew import many_to_many_join
from reelgrid.plans.catalog import get_all_jobs
from reelgrid.runtime import materialize, materialize_steps
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    get_executed_plan,
    simulate_executor_loss,
    count_shuffled_rows,
)


def _get_job_plan(spark, job: str) -> str:
    return get_executed_plan(get_all_jobs()[job](spark, get_data_dir("sf0.001")))


@pytest.mark.parametrize(
    "job",
    [
        "spatial_range_join",
        "spatial_distance_join",
        "spatial_sql",
        "rectangle_overlap_join",
        "pickups_outside_zones",
        "zone_flows",
        "getis_ord_scores",
        "predicted_ratings",
        "movie_similarity",
    ],
)
def test_plans_use_equi_joins_and_no_python_udfs(spark, either_size, job):
    assert not re.search(
        "NestedLoop|Cartesian|Python|Pandas", _get_job_plan(spark, job)
    )


@pytest.mark.parametrize(
    "job",
    [
        "getis_ord_scores",
        "getis_ord_standard",
        "hot_cells_by_month",
        "pickup_quadtree_partition",
    ],
)
def test_totals_reuse_exchange_instead_of_rescanning_trips(spark, job):
    assert "ReusedExchange" in _get_job_plan(spark, job)


def test_scans_use_column_pruning_and_predicate_pushdown(spark):
    assert "struct<pickup_time:string,pickup_point:string>" in _get_job_plan(
        spark, "cell_counts"
    )
    plan = get_all_jobs()["user_ratings"](
        spark, get_data_dir("sf0.001"), userid=7
    )._jdf.queryExecution()
    assert "EqualTo(userid,7)" in spark._jvm.PythonSQLUtils.explainString(
        plan, "formatted"
    )


def test_row_numbers_for_ties_are_stable_after_executor_loss(spark):
    numbered_df = SortedRows(spark.range(2000).repartition(7), col("id") % 3).numbered(
        "n"
    )
    rows_before = numbered_df.collect()
    simulate_executor_loss(spark)
    assert numbered_df.collect() == rows_before


def test_materialize_steps_deletes_only_intermediate_files(spark):
    input_df = materialize(spark.range(100))
    intermediate_files = []

    def run_steps():
        counts_df = materialize(input_df.groupBy((col("id") % 2).alias("key")).count())
        intermediate_files.extend(counts_df.inputFiles())
        return counts_df.where("key = 1")

    result_df = materialize_steps(spark, run_steps)
    simulate_executor_loss(spark)
    assert_rows_equal(result_df, [(1, 50)])
    assert input_df.count() == 100
    assert intermediate_files and not any(
        fs.exists(path)
        for fs, path in (
            files.get_filesystem_and_path(spark, uri) for uri in intermediate_files
        )
    )


def test_salted_join_recovers_from_executor_loss(spark, as_if_large):
    left_df, right_df = (
        spark.range(60).selectExpr("id % 2 AS key", f"id AS {name}") for name in "ab"
    )
    joined_df = many_to_many_join(left_df.repartition(5), right_df, ["key"])
    joined_df.collect()
    simulate_executor_loss(spark)
    assert_rows_equal(joined_df, left_df.join(right_df, "key"))


def test_rating_matrix_recovers_from_executor_loss_and_unpersists_on_exit(
    spark, either_size
):
    weights_df = spark.range(5).selectExpr("id AS userid", "id AS weight")
    with RatingMatrix(
        spark.range(100).selectExpr("id % 5 AS userid", "id AS movieid")
    ) as matrix:
        for _ in range(2):
            assert (
                matrix.join(weights_df, "userid").agg(F.sum("weight")).first()[0] == 200
            )
            simulate_executor_loss(spark)
    assert not spark._jsc.getPersistentRDDs()


def test_rating_matrix_fully_aggregates_before_shuffle(spark, as_if_large):
    # 2,000 users rate the same 20 movies.
    entries_df = spark.range(40_000).selectExpr(
        "id % 20 AS movieid", "id DIV 20 AS userid"
    )
    with RatingMatrix(entries_df) as matrix:
        joined_df = matrix.join(
            spark.range(20).selectExpr("id AS movieid", "id AS weight"), "movieid"
        )
        sums_df = joined_df.groupBy("userid").agg(F.sum("weight"))
        assert (
            2000
            <= count_shuffled_rows(sums_df)
            <= 2000 + 20 * (spark.sparkContext.defaultParallelism + 1)
        )
        assert_rows_equal(sums_df, [(i, 190) for i in range(2000)])
