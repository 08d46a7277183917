"""Tests for sorting, row numbering, joining and bucketing tables with arbitrary schemas."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql.functions import desc, lit, parse_json, spark_partition_id

from reelgrid.operators import relational
from reelgrid.operators.ordering import (
    SortedRows,
    flag_first_row_per_key,
    top_per_group,
)
from reelgrid.plans.statements import load_statement
from reelgrid.plans.tables.jobs import parallel_join, parallel_sort
from reelgrid.sources.tables import read_table
from reelgrid.sources.text import NULL_MARKER, read_dump
from tests.made_up_tables import write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    configured,
    get_executed_plan,
    read_output_lines,
)


@pytest.fixture(autouse=True)
def several_blocks(spark):
    """Prevent AQE from coalescing the small test tables into a single partition."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.mark.parametrize("pieces", [1, 13])
def test_row_numbers_are_consecutive_for_any_partitioning(spark, pieces):
    df = spark.range(0, 5000, 10).repartition(pieces)
    numbered_df = SortedRows(df, desc("id")).numbered("n", start=7)
    assert [tuple(row) for row in numbered_df.collect()] == [
        (4990 - 10 * i, 7 + i) for i in range(500)
    ]


def test_duplicate_sort_keys_do_not_skew_partitions(spark):
    numbered_df = SortedRows(
        spark.range(8000, numPartitions=8).select(lit(1).alias("a")), "a"
    ).numbered("n")
    assert (
        max(
            size
            for _, size in numbered_df.groupBy(spark_partition_id()).count().collect()
        )
        <= 2000
    )


def test_running_totals_accumulate_across_partitions(spark):
    totals_df = SortedRows(spark.range(200).repartition(5), "id").running_totals("id")
    assert_rows_equal(totals_df, [(i, i * (i + 1) // 2, 19900) for i in range(200)])


def test_flags_exactly_one_first_row_per_key(spark, either_size):
    df = spark.createDataFrame(
        [(0, i % 7) for i in range(100)] + [(1, 5), (None, 3)], ["k", "v"]
    )
    flagged_df = flag_first_row_per_key(df, ["k"], ["v"], "first")
    assert_rows_equal(flagged_df.drop("first"), df)
    assert_rows_equal(
        flagged_df.filter("first").drop("first"), [(0, 0), (1, 5), (None, 3)]
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).selectExpr("id", "id % 2 AS odd"), ["odd"], ["id"], 3
    )
    assert "3, Partial" in get_executed_plan(top_df)


def test_sort_job_writes_and_dumps_all_rows_in_order(spark, data_dir, tmp_path):
    parallel_sort(spark, data_dir, table="movies", column="title", output_dir=tmp_path)
    result_df = parallel_sort(spark, data_dir, output_dir=tmp_path)
    assert_matches_sql(
        result_df.select("position", "rating"),
        load_statement("sorted_rating_values"),
        data_dir,
    )
    assert_rows_equal(
        result_df.drop("position"), read_table(spark, data_dir, "ratings")
    )
    assert read_output_lines(tmp_path / "dump") == [
        "\t".join(NULL_MARKER if value is None else str(value) for value in row[1:])
        for row in result_df.orderBy("position").collect()
    ]
    assert spark.read.parquet(str(tmp_path / "missing_keys")).isEmpty()


def test_sort_supports_arbitrary_schemas(spark):
    df = spark.createDataFrame(
        [("b", {1: 2}), (None, {}), ("a", None)], "`a.b` string, m map<int,int>"
    )
    assert_rows_equal(
        relational.sort_table(df, "a.b"),
        [(1, "a", None), (2, "b", {1: 2}), (3, None, {})],
    )
    with pytest.raises(ValueError, match="another name"):
        relational.sort_table(df, "a.b", position="M")


def test_sort_output_can_be_sorted_again(spark, tmp_path):
    columns = ["position", "_tie", "_block", "_id"]
    spark.createDataFrame([(1, 9, 0, 0), (2, 8, 0, 0)], columns).write.parquet(
        f"{tmp_path}/sorted.parquet"
    )
    result_df = parallel_sort(
        spark, str(tmp_path), table="sorted", column="_tie", output_dir=tmp_path / "out"
    )
    assert result_df.columns == ["position_2", *columns]
    assert_rows_equal(result_df, [(1, 2, 8, 0, 0), (2, 1, 9, 0, 0)])
    assert read_output_lines(tmp_path / "out/dump") == ["2\t8\t0\t0", "1\t9\t0\t0"]


def test_sort_job_reports_rows_missing_from_output(spark, tmp_path, monkeypatch):
    def drop_rows_and_sort(df, *args):
        return original_sort(df.filter("userid > 2"), *args)

    original_sort = relational.sort_table
    monkeypatch.setattr(relational, "sort_table", drop_rows_and_sort)
    rating = Decimal(3)
    data_dir = write_tables(
        tmp_path, {"ratings": [(1, 7, rating, 0), (2, 8, rating, 0), (3, 8, rating, 0)]}
    )
    parallel_sort(spark, data_dir, check_key="movieid", output_dir=tmp_path / "out")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/missing_keys"), [(1, 7, rating, 0)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/reconciliation"),
        [(7, 1, 0, 1, 0), (8, 2, 1, 1, 0)],
    )


def test_reconcile_compares_full_rows_with_arbitrary_schemas(spark):
    def make_df(*rows):
        df = spark.createDataFrame(rows, "`a.b` string, is_input map<int,int>")
        return df.withColumn("v", parse_json(lit("[1]")))

    input_df = make_df(
        ("same", {1: 2}), ("changed", {1: 2}), (None, None), (None, None), ("lost", {})
    )
    output_df = make_df(
        ("same", {1: 2}), ("changed", {1: 3}), (None, None), ("new", {})
    )
    expected = [
        ("changed", 1, 1, 1, 1),
        (None, 2, 1, 1, 0),
        ("lost", 1, 0, 1, 0),
        ("new", 0, 1, 0, 1),
    ]
    assert_rows_equal(relational.reconcile(input_df, output_df, "a.b"), expected)
    assert [
        row[0]
        for row in relational.find_unmatched_rows_null_safe(
            input_df, output_df, "a.b"
        ).collect()
    ] == ["lost"]


def test_join_handles_collisions_with_internal_column_names(spark, either_size):
    columns = ["_key", "key", "_left_salt", "_right_salt", "_across", "left_0"]
    df = spark.createDataFrame([(1, 2, 3, 4, 5, 6)] * 5, columns)
    joined_df = relational.join_tables(df, df, "_left_salt", "_left_salt")
    assert joined_df.columns == columns + [f"{name}_right" for name in columns]
    assert_rows_equal(joined_df, [(1, 2, 3, 4, 5, 6) * 2] * 25)


def test_join_dump_preserves_nulls_tabs_and_line_breaks(spark, odd_dir, tmp_path):
    result_df = parallel_join(spark, odd_dir, output_dir=tmp_path)
    assert_rows_equal(
        read_dump(spark, str(tmp_path / "dump"), result_df.schema), result_df
    )
    assert spark.read.parquet(str(tmp_path / "missing_keys")).isEmpty()


def test_join_fans_out_duplicate_keys_and_renames_conflicting_columns(
    spark, either_size
):
    left_df = spark.createDataFrame(
        [("k", 1), ("k", 1), (None, 2), ("x", 3)], ["key", "v"]
    )
    right_df = spark.createDataFrame(
        [(4, 5, "k")] * 3 + [(6, 7, None)], ["V", "v_right", "other.key"]
    )
    joined_df = relational.join_tables(left_df, right_df, "key", "other.key")
    assert joined_df.columns == ["key", "v", "V_right_right", "v_right", "other.key"]
    assert_rows_equal(joined_df, [("k", 1, 4, 5, "k")] * 6)


def test_join_supports_self_joins(spark, either_size):
    df = spark.createDataFrame([(1, 2), (2, 3)], "id int, next long")
    assert_rows_equal(relational.join_tables(df, df, "next", "id"), [(1, 2, 2, 3)])


def test_null_keys_do_not_match_or_mask_missing_keys(spark):
    expected_df = spark.createDataFrame(
        [("a", 1), ("b", 2), ("b", 2), ("c", None)], ["name", "key"]
    )
    actual_df = spark.createDataFrame([(1,), (None,)], ["key"])
    assert_rows_equal(
        relational.missing_keys(expected_df, actual_df, "key"),
        [("b", 2), ("b", 2), ("c", None)],
    )


@pytest.mark.parametrize(
    ("kind", "keys", "sizes"),
    [
        ("long", [0, 1, 2, 3], [2, 1, 1]),
        ("long", [7, 7], [2, 0, 0]),
        (
            "long",
            [
                -(2**63),
                -(2**63) + (2**64 - 1) // 3,
                -(2**63) + 2**64 // 3 + 1,
                2**63 - 1,
            ],
            [2, 1, 1],
        ),
        (
            "decimal(3,2)",
            [Decimal(text) for text in ("0", "0.33", "0.34", "0.66", "0.67", "1")],
            [2, 2, 2],
        ),
        ("double", [0.0, 5 / 3, 5.0, float("nan"), None], [1, 1, 1]),
    ],
)
def test_equal_width_bounds_are_compared_without_rounding(spark, kind, keys, sizes):
    df = spark.createDataFrame([(key,) for key in keys], f"key {kind}")
    buckets_df = relational.equal_width_buckets(df, df.limit(0), "key", "key", 3)
    assert [row[3:] for row in sorted(buckets_df.collect())] == [
        (size, 0) for size in sizes
    ]
