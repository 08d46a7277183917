"""Tests for the tables persisted by database jobs. The statement tests cover their return values."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, expr

from reelgrid.operators import integrity, upsert
from reelgrid.operators.integrity import MOVIE_CONSTRAINTS, TableConstraints
from reelgrid.plans.database import jobs
from reelgrid.plans.reports.jobs import movie_report_tables, save_result
from reelgrid.plans.statements import load_statement
from reelgrid.sources.tables import read_table
from tests.made_up_tables import write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    run_reference_sql,
    stopping_before_publishing,
)


def _read_stored_tables(dataset, constraints=MOVIE_CONSTRAINTS):
    return {name: dataset.read(name) for name in constraints}


def test_database_load_passes_integrity_checks_without_losing_rows(
    spark, odd_dir, dataset
):
    for _ in range(2):
        jobs.movie_database_load(spark, odd_dir, output_dir=dataset.path)
    tables = _read_stored_tables(dataset)
    for check in (integrity.row_violations, integrity.repeated_keys, integrity.orphans):
        assert check(tables).collect() == []
    for name, loaded_df in tables.items():
        rejects_df = dataset.read(f"{name}_rejects").drop("reason")
        assert_rows_equal(loaded_df.union(rejects_df), read_table(spark, odd_dir, name))
    earliest_ratings_sql = """
        FROM ratings SEMI JOIN users USING (userid) SEMI JOIN movies USING (movieid)
        WHERE rating BETWEEN 0 AND 5 AND ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY userid, movieid ORDER BY ts, rating) = 1"""
    assert_matches_sql(tables["ratings"], earliest_ratings_sql, odd_dir)


@pytest.fixture
def chain(spark):
    """Return three tables linked by foreign keys (seats -> halls -> cinemas) and their constraints."""
    constraints = {
        "seats": TableConstraints(key=["seat"], parents={"hall": "halls"}),
        "halls": TableConstraints(key=["hall"], parents={"cinema": "cinemas"}),
        "cinemas": TableConstraints(key=["cinema"]),
    }
    tables = {
        "cinemas": spark.createDataFrame(
            [(1, "open"), (2, None), (3, "shut")], ["cinema", "state"]
        ),
        "halls": spark.createDataFrame([(10, 1), (20, 2), (30, 3)], ["hall", "cinema"]),
        "seats": spark.createDataFrame(
            [(100, 10), (200, 20), (300, 30)], ["seat", "hall"]
        ),
    }
    return tables, constraints


def test_children_of_rejected_parent_are_rejected_as_orphans(dataset, chain):
    tables, constraints = chain
    integrity.load_database(tables, dataset, constraints)
    assert_rows_equal(dataset.read("seats_rejects"), [(200, 20, "orphan")])


def test_delete_cascades_through_multiple_levels(dataset, chain):
    tables, constraints = chain
    integrity.cascade_delete(
        tables, {"cinemas": col("state") == "shut"}, dataset, constraints
    )
    assert_rows_equal(dataset.read("seats"), [(100, 10), (200, 20)])


def test_cascade_delete_is_idempotent(spark, odd_dir, dataset):
    first_report = jobs.cascade_delete(
        spark, odd_dir, output_dir=dataset.path
    ).collect()
    assert all(row.rows_deleted for row in first_report)
    conditions = {
        table: expr(condition)
        for table, condition in jobs.DEFAULT_DELETE_CONDITIONS.items()
    }
    second_report = integrity.cascade_delete(
        _read_stored_tables(dataset), conditions, dataset
    )
    assert_rows_equal(
        second_report,
        [(row.table_name, row.rows_after, 0, row.rows_after) for row in first_report],
    )


def test_saved_reports_can_be_read_by_name(spark, odd_dir, tmp_path):
    movie_report_tables(spark, odd_dir, output_dir=tmp_path)
    movie_report_tables(spark, odd_dir, userid=5, output_dir=tmp_path)
    assert_matches_sql(
        spark.sql("SELECT * FROM query3"),
        load_statement("frequently_rated_movies"),
        odd_dir,
    )
    user_ratings_sql = "-- uses: usable_ratings\nSELECT movieid, rating FROM usable_ratings WHERE userid = 5"
    assert_rows_equal(
        spark.table("query9"), run_reference_sql(user_ratings_sql, odd_dir)
    )
    save_result(spark, odd_dir)
    assert_matches_sql(
        spark.table("movie_stats"), load_statement("movie_stats"), odd_dir
    )


@pytest.mark.parametrize("merged_folders", [2, 8], ids=["merging", "side_by_side"])
def test_upsert_keeps_latest_rating_after_each_batch(
    spark, dataset, monkeypatch, merged_folders
):
    monkeypatch.setattr("reelgrid.sources.dataset.MERGED_FOLDERS", merged_folders)

    def upsert_and_collect(*rows) -> list:
        schema = "userid long, movieid long, rating double, ts long, seq long"
        upsert.upsert_ratings(dataset, spark.createDataFrame(rows, schema))
        return (
            upsert.get_current_ratings_table(dataset)
            .read()
            .select("movieid", "rating")
            .collect()
        )

    initial_batch = (1, 1, 2.0, 5, None), (1, 1, 3.0, 5, None), (1, 2, 5.0, None, None)
    assert_rows_equal(upsert_and_collect(*initial_batch), [(1, 3.0), (2, 5.0)])
    weekly_batch = (
        (1, 1, 1.0, 5, 7),
        (1, 2, 0.5, -9, 8),
        (1, 3, 4.0, 1, 9),
        (1, 3, 9.0, 2, 10),
    )
    assert_rows_equal(upsert_and_collect(*weekly_batch), [(1, 1.0), (2, 0.5), (3, 4.0)])
    with stopping_before_publishing():
        upsert_and_collect((1, 1, 0.0, 99, 99))
    assert_rows_equal(
        upsert_and_collect((1, 1, 5.0, 4, 11), (1, 3, 2.0, 1, 12)),
        [(1, 1.0), (2, 0.5), (3, 2.0)],
    )
    assert_rows_equal(upsert_and_collect(*weekly_batch), [(1, 1.0), (2, 0.5), (3, 2.0)])


def test_upsert_applies_late_arriving_rows_of_merged_batch(spark, tmp_path):
    log_rows = [(1, 8, "1::1::2::5"), (2, 8, "1::2::3::5"), (3, 8, "1::1::4::6")]
    for row_count, expected in (
        (1, [(1, 2.0)]),
        (3, [(1, 4.0), (2, 3.0)]),
        (3, [(1, 4.0), (2, 3.0)]),
    ):
        data_dir = write_tables(tmp_path, {"rating_log": log_rows[:row_count]})
        stored_df = jobs.ratings_upsert(spark, data_dir, output_dir=tmp_path / "out")
        assert_rows_equal(stored_df.select("movieid", "rating"), expected)


def test_stored_ratings_are_not_scanned_on_upsert_or_shuffled_on_read(
    spark, dataset, as_if_large
):
    def make_batch(rating: int):
        return spark.range(50).selectExpr(
            "id AS userid", "1L AS movieid", f"{rating}L AS ts", "ts AS rating"
        )

    with patch.object(
        dataset, "read_folders", side_effect=AssertionError("the table was read")
    ):
        for rating in (1, 3, 2):
            upsert.upsert_ratings(dataset, make_batch(rating))
    table = upsert.get_current_ratings_table(dataset)
    assert "Exchange" not in get_executed_plan(table.read())
    matched_df = table.read(
        spark.range(5).selectExpr("id * 2 AS userid", "id % 2 AS movieid")
    )
    plan = get_executed_plan(matched_df).partition("== Initial Plan ==")[0]
    assert (
        plan.count("Exchange") == 1 and "FileScan" not in plan.partition("Exchange")[2]
    )
    assert plan.count("FileScan") == 1
    assert_rows_equal(matched_df.select("userid", "rating"), [(2, 3.0), (6, 3.0)])

    required_files = (
        dataset.read("ratings")
        .filter("userid = 2")
        .select("_metadata.file_name")
        .collect()
    )
    for file in Path(dataset.path).rglob("*.parquet"):
        if (file.name,) not in required_files:
            file.write_bytes(b"corrupted on purpose")
    assert table.read(spark.sql("SELECT 2 AS userid, 1 AS movieid")).first().rating == 3
