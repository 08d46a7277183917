"""Tests for text file loaders and writers. The malformed lines are synthetic test data."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from unittest.mock import patch

import pytest

from reelgrid.operators import ordering
from reelgrid.sources import loaders, text
from tests.support import (
    assert_rows_equal,
    configured,
    get_executed_plan,
    read_output_lines,
)


@pytest.fixture
def file_of(tmp_path):
    def write_file(content: str, name: str = "input.txt") -> str:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content.encode())
        return str(tmp_path / name)

    return write_file


def test_load_ratings_is_idempotent_and_quarantines_malformed_lines(dataset, file_of):
    path = file_of("1::2::4.5::10\r\nheader\r\n1::2::4.5::10\n\n3::4::9::11")
    loaders.load_ratings(path, dataset)
    assert_rows_equal(
        loaders.load_ratings(path, dataset), [(1, 2, 4.5, 10)] * 2 + [(3, 4, 9.0, 11)]
    )
    assert_rows_equal(
        dataset.read("ratings_rejects"), [("header", "malformed"), ("", "malformed")]
    )


def test_lines_are_numbered_without_a_shuffle(spark, file_of, tmp_path):
    lines = ["same", "", "same", *map(str, range(300))]
    for name, file_lines in {"a": lines[:4], "b": [], "c d": lines[4:]}.items():
        file_of("\n".join(file_lines), f"parts/{name}")
    with (
        configured(
            spark,
            {
                "spark.sql.files.maxPartitionBytes": "200",
                "spark.sql.files.openCostInBytes": "0",
            },
        ),
        patch.object(
            ordering, "checkpoint", wraps=ordering.checkpoint
        ) as checkpoint_spy,
    ):
        assert_rows_equal(
            text.read_lines(spark, str(tmp_path / "parts"), "n"), enumerate(lines, 1)
        )
    assert not any(
        "Exchange" in get_executed_plan(call.args[0])
        for call in checkpoint_spy.call_args_list
    )


def test_read_lines_returns_no_rows_for_empty_file(spark, file_of):
    assert_rows_equal(text.read_lines(spark, file_of("", "empty"), "n"), [])


def test_non_contiguous_runs_are_sorted_before_numbering(spark):
    df = spark.range(6, numPartitions=2).selectExpr("id % 2 AS run", "id")
    numbered_df = ordering.SortedRows.from_runs(df, "run").numbered("n")
    assert_rows_equal(numbered_df.select("n", "id"), enumerate([0, 2, 4, 1, 3, 5], 1))


def test_load_ratings_can_drop_timestamp_column(dataset, file_of):
    assert_rows_equal(
        loaders.load_ratings(file_of("1::2::3::4"), dataset, keep_ts=False),
        [(1, 2, 3.0)],
    )
    assert dataset.read("ratings_rejects").isEmpty()


def test_failed_strict_load_preserves_existing_table(dataset, file_of):
    loaders.load_rectangles(file_of("3,4,1,2\r\n"), dataset, strict=True)
    with pytest.raises(Exception, match="malformed input for rectangles: 1,2,3"):
        loaders.load_rectangles(file_of("5,6,7,8\n1,2,3\n"), dataset, strict=True)
    assert_rows_equal(dataset.read("rectangles"), [("3,4,1,2", 1.0, 2.0, 3.0, 4.0)])


def test_loading_one_table_preserves_other_tables(dataset, file_of):
    loaders.load_points(file_of("1,2\tname\n"), dataset)
    loaders.load_rectangles(file_of("1,2,3,4\n"), dataset, "zones")
    assert_rows_equal(dataset.read("points"), [(1.0, 2.0)])


def test_load_trips_parses_fields_by_position(dataset, file_of):
    lines = [
        "V;2011-01-02 15:00:00;;1;2;(1,2);(0,0);cash;5;one;too;many",
        "V;2011-02-31 15:00:00;;1;2;(3,4);(0,0);cash;5",
        "V;2011-01-02 15:00:00",
    ]
    pickups_df = loaders.load_trips(file_of("\r\n".join(lines)), dataset)
    assert_rows_equal(
        pickups_df, [(datetime(2011, 1, 2, 15), 1.0, 2.0), (None, 3.0, 4.0)]
    )
    assert_rows_equal(
        dataset.read("pickups_rejects"),
        [(lines[1], "bad_time"), (lines[2] + ";" * 7, "bad_point")],
    )


def test_load_trips_handles_quoted_fields_and_unbalanced_quotes(dataset, file_of):
    quoted_fields = [
        ('"CMT', "cash"),
        ('"CMT', 'cash"'),
        ('C"MT', '"cash'),
        ('"', '"'),
        ('"a;b ""c"""', '"d;"'),
    ]
    lines = [
        f"{vendor};2011-01-02 15:00:00;;1;2;(1,2);(0,0);{payment};5"
        for vendor, payment in quoted_fields
    ]
    lines.append('V;"2011-01-02 15:00:00";;1;2;"(1,2)";(0,0);cash;5')
    pickups_df = loaders.load_trips(file_of("\n".join(lines)), dataset, strict=True)
    assert_rows_equal(pickups_df, [(datetime(2011, 1, 2, 15), 1.0, 2.0)] * len(lines))


def test_line_numbers_preserve_file_order_across_input_splits(
    spark, dataset, file_of, tmp_path
):
    file_of("".join(f"1::{i}::3::0\n" for i in range(1, 101)), "log/a.txt")
    file_of("".join(f"1::{i}::3::0\n" for i in range(101, 1001)), "log/b.txt")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        ratings_df = loaders.load_ratings(
            str(tmp_path / "log"), dataset, keep_order=True
        )
    assert_rows_equal(
        ratings_df.select("seq", "movieid"), [(i, i) for i in range(1, 1001)]
    )


def test_csv_output_is_appended_or_overwritten(spark, tmp_path):
    path = tmp_path / "out"
    df = spark.createDataFrame([(" a,b", 1, 0.5)])
    text.append_csv(df, str(path))
    text.append_csv(df, str(path))
    assert read_output_lines(path) == ['" a,b",1,0.5'] * 2
    text.overwrite_csv(df, str(path))
    assert read_output_lines(path) == ['" a,b",1,0.5']


def test_dump_round_trip_is_lossless(spark, tmp_path):
    strings = [
        None,
        "",
        "\\N",
        "\\",
        "\\\\t",
        "a\tb\nc\r\nd",
        ' "quoted" ',
        "\\\n",
        "Été 😀",
    ]
    other_values = (
        Decimal("-1.50"),
        1e-300,
        date(2011, 1, 1),
        True,
        b"\t\x00",
        ["a\t", None],
    )
    df = spark.createDataFrame(
        [(value, *other_values) for value in strings]
        + [("nulls", *[None] * len(other_values))],
        "`odd.name` string, d decimal(3,2), f double, day date, b boolean, raw binary, a array<string>",
    )
    text.overwrite_dump(df, str(tmp_path / "dump"))
    assert len(read_output_lines(tmp_path / "dump")) == len(strings) + 1
    assert_rows_equal(text.read_dump(spark, str(tmp_path / "dump"), df.schema), df)
