"""Generic jobs that work on any raw table and column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelgrid.operators import relational
from reelgrid.operators.ordering import SortedRows
from reelgrid.operators.relational import get_distinct_keys
from reelgrid.runtime import resolve_output_folder, side_by_side
from reelgrid.sources import records
from reelgrid.sources.sinks import overwrite_table
from reelgrid.sources.tables import LOAD_ORDER_COLUMNS, read_table, read_tables
from reelgrid.sources.text import overwrite_dump


def _write_reconciliation_report(
    input_df: DataFrame, output_df: DataFrame, key: str, folder: str
) -> None:
    diff_df = overwrite_table(
        relational.reconcile(input_df, output_df, key), f"{folder}/reconciliation"
    )
    missing_df = (
        input_df.limit(0)
        if diff_df.isEmpty()
        else relational.find_unmatched_rows_null_safe(input_df, output_df, key)
    )
    overwrite_table(missing_df, f"{folder}/missing_keys")


def parallel_sort(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "ratings",
    column: str = "rating",
    check_key: str | None = None,
    position: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Sort a table by one column and write the result as a ``table`` and an ordered text ``dump``.

    ``position`` names the row number column; by default an unused name is chosen. The output is then
    reconciled with the input on ``check_key``, which defaults to the sort column: ``reconciliation`` lists
    keys whose row counts differ, and ``missing_keys`` lists input rows whose key is not in the output.
    """
    folder = resolve_output_folder(spark, output_dir)
    input_df = read_table(spark, data_dir, table)
    sorted_df = relational.sort_table(input_df, column, position)
    output_df = overwrite_table(sorted_df, f"{folder}/table")
    side_by_side(
        spark,
        lambda: overwrite_dump(sorted_df.drop(sorted_df.columns[0]), f"{folder}/dump"),
        lambda: _write_reconciliation_report(
            input_df, output_df, check_key or column, folder
        ),
    )
    return output_df


def parallel_join(
    spark: SparkSession,
    data_dir: str,
    *,
    left: str = "ratings",
    right: str = "movies",
    left_column: str = "movieid",
    right_column: str = "movieid",
    output_dir: str | None = None,
) -> DataFrame:
    """Join two tables on a single-column key and write the result as a ``table`` and a text ``dump``.

    Join keys present in both inputs but absent from the output are reported in ``missing_keys``.
    """
    folder = resolve_output_folder(spark, output_dir)
    input_dfs = read_tables(spark, data_dir, left, right)
    joined_df = relational.join_tables(*input_dfs, left_column, right_column)
    output_df = overwrite_table(joined_df, f"{folder}/table")
    common_keys = get_distinct_keys(input_dfs[0], left_column).intersect(
        get_distinct_keys(input_dfs[1], right_column)
    )
    side_by_side(
        spark,
        lambda: overwrite_dump(output_df, f"{folder}/dump"),
        lambda: overwrite_table(
            relational.missing_keys(common_keys, output_df, left_column),
            f"{folder}/missing_keys",
        ),
    )
    return output_df


def missing_keys(
    spark: SparkSession, data_dir: str, *, table: str = "ratings", key: str = "movieid"
) -> DataFrame:
    """Return the rating log records whose ``key`` has no match in ``table``."""
    expected_df = records.ratings(read_table(spark, data_dir, "rating_log")).drop(
        "batch_no"
    )
    return relational.missing_keys(expected_df, read_table(spark, data_dir, table), key)


def global_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row numbers, starting at 1, to all rating log lines in load order."""
    lines = read_table(spark, data_dir, "rating_log").select(*LOAD_ORDER_COLUMNS)
    return (
        SortedRows(lines, *LOAD_ORDER_COLUMNS)
        .numbered("row_no")
        .select("seq", "row_no")
    )


def equal_width_buckets(
    spark: SparkSession,
    data_dir: str,
    *,
    left: str = "ratings",
    right: str = "movies",
    left_column: str = "movieid",
    right_column: str = "movieid",
    count: int = 5,
) -> DataFrame:
    """Compute the row distribution of two tables across equal-width buckets of their join key."""
    input_dfs = read_tables(spark, data_dir, left, right)
    return relational.equal_width_buckets(*input_dfs, left_column, right_column, count)


def approx_balanced_buckets(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "ratings",
    column: str = "ts",
    count: int = 5,
) -> DataFrame:
    """Compute range boundaries that split a skewed key into buckets with roughly equal row counts."""
    return relational.balanced_buckets(
        read_table(spark, data_dir, table), column, count
    )
