"""Tests for record parsing and field validation. The malformed lines are synthetic test data."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from reelgrid.sources import records
from tests.made_up_tables import EDGE_CASE_RATING_LINES, EDGE_CASE_TIMES
from tests.support import assert_rows_equal


def _make_lines_df(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "line string")


def test_ratings_require_four_valid_fields(spark):
    assert_rows_equal(
        records.ratings(_make_lines_df(spark, EDGE_CASE_RATING_LINES)),
        [(-(2**63), 2, 0.5, -4)]
        + [(1, 2, rating, 4) for rating in (5.0, 0.0, 1.67, 3.33, 5.0000001)],
    )


def test_points_parse_first_two_finite_numbers_before_tab(spark):
    valid_lines = [" +1e-2 , .5 ,extra", "3,4\t5,6", "7.,8\r"]
    invalid_lines = [
        None,
        "",
        "1",
        "1\t,2",
        "NaN,1",
        "1,Infinity",
        "1e999,0",
        "0x10,1",
        "1f,2",
        "1 2,3",
        ".,1",
    ]
    assert_rows_equal(
        records.points(_make_lines_df(spark, valid_lines + invalid_lines)),
        [(0.01, 0.5), (3.0, 4.0), (7.0, 8.0)],
    )


def test_boxes_normalize_corners_and_preserve_raw_text(spark):
    lines = [" 3,1, 2,4 ,x\tlabel", "1,,3,4", "1,2,3", "1,2,3,1e999"]
    assert_rows_equal(
        records.boxes(_make_lines_df(spark, lines)),
        [(" 3,1, 2,4 ,x", 2.0, 1.0, 3.0, 4.0)],
    )


def test_timestamps_are_parsed_strictly_without_time_zone(spark):
    trips_df = spark.createDataFrame(
        [(text, "(1,2)") for text in EDGE_CASE_TIMES],
        "pickup_time string, pickup_point string",
    )
    assert sorted(
        row.pickup_time for row in records.get_timed_pickups(trips_df).collect()
    ) == [
        datetime(1, 1, 3),
        datetime(1582, 10, 10, 12, 30),
        datetime(2011, 3, 13, 2, 30),
        datetime(2012, 12, 31, 23, 59, 59),
    ]


@pytest.mark.parametrize("line", ["west,1", "1e999,1", None])
def test_strict_mode_raises_on_malformed_line_despite_downstream_filter(spark, line):
    points_df = records.points(_make_lines_df(spark, ["1,1", line]), strict=True)
    with pytest.raises(SparkRuntimeException, match="malformed point"):
        points_df.filter("x BETWEEN 0 AND 2").count()


def test_downstream_filters_do_not_repeat_parsing(spark):
    points_df = records.points(_make_lines_df(spark, ["1,1"])).filter(
        "x > 0 AND x < 2 AND y > 0 AND y < 2"
    )
    assert (
        points_df._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1
    )
