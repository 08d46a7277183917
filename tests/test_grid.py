"""Tests for the space-time cube, using inputs small enough to verify by hand."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from reelgrid.operators import grid, hotspots
from reelgrid.operators.grid import Cube
from tests.support import assert_rows_equal

TINY_CUBE = Cube(step=1.0, x=(0, 2), y=(0, 2), z=(1, 3))


def _make_cell_counts_df(spark, cells):
    return spark.createDataFrame(cells, "x int, y int, z int, pickups long")


def test_cell_indices_are_floored_and_cube_includes_entire_last_cell(spark):
    points = [
        (-74.5, 40.5),
        (-74.500001, 40.5),
        (-73.690001, 40.909999),
        (-73.689, 40.6),
        (1e30, 40.6),
    ]
    pickups_df = spark.createDataFrame(
        [(datetime(2011, 2, 5), *point) for point in points],
        "pickup_time timestamp_ntz, x double, y double",
    )
    assert [row.x for row in grid.assign_cells(pickups_df).collect()] == [
        -7450,
        -7451,
        -7370,
        -7369,
        None,
    ]
    assert_rows_equal(
        grid.cell_counts(pickups_df), [(-7450, 4050, 5, 1), (-7370, 4090, 5, 1)]
    )


@pytest.mark.parametrize("textbook", [False, True])
def test_getis_ord_scores_for_interior_face_edge_and_corner_cells(spark, textbook):
    cells = [(1, 1, 2, 4), (1, 1, 1, 3), (0, 1, 1, 2), (2, 2, 3, 1)]
    mean = 10 / 27
    stddev = math.sqrt(30 / 27 - (10 / 27) ** 2)
    expected = []
    for cell, neighbourhood_sum, neighbourhood_size in zip(
        cells, [10, 9, 9, 5], [27, 18, 12, 8]
    ):
        weight = neighbourhood_size if textbook else neighbourhood_size - 1
        denominator = stddev * math.sqrt((27 - weight) * weight / 26)
        score = (
            (neighbourhood_sum - mean * weight) / denominator if denominator else None
        )
        expected.append(
            (
                *cell,
                neighbourhood_sum,
                neighbourhood_size,
                neighbourhood_size - 1,
                score,
            )
        )
    assert_rows_equal(
        grid.getis_ord(
            _make_cell_counts_df(spark, cells), TINY_CUBE, textbook=textbook
        ),
        expected,
    )


def test_large_equal_counts_have_zero_variance_and_tied_scores(spark):
    counts_df = grid.with_empty_cells(
        _make_cell_counts_df(spark, []), TINY_CUBE
    ).withColumn("pickups", lit(10**13 + 1))
    assert_rows_equal(
        grid.cell_moments(counts_df, TINY_CUBE),
        [(27, 27, 27 * (10**13 + 1), 1e13 + 1, 0.0)],
    )
    top_cells_df = hotspots.hottest_cells(grid.getis_ord(counts_df, TINY_CUBE), 2).drop(
        "pickups"
    )
    assert_rows_equal(top_cells_df, [(1, 0, 0, 1, None), (2, 0, 0, 2, None)])


def test_streaks_and_regions_do_not_wrap_around_month_boundary(spark):
    cells = [(-7400, 4060, z, 1) for z in (1, 2, 9, 29, 30, 31)] + [
        (-7400, 4061, 1, 1),
        (-7401, 4059, 10, 1),
    ]
    scores_df = _make_cell_counts_df(spark, cells).withColumn("g", lit(1.96))
    hot_spots_df = hotspots.persistent_hot_spots(scores_df).filter("y = 4060")
    assert_rows_equal(hot_spots_df, [(-7400, 4060, 6, 1, 31, 3, 1.96)])
    assert_rows_equal(
        hotspots.hot_regions(scores_df).drop("pickups", "max_g"),
        [
            (-7400, 4060, 1, 3, 1, 2),
            (-7401, 4059, 10, 2, 9, 10),
            (-7400, 4060, 29, 3, 29, 31),
        ],
    )


def test_cube_rejects_reversed_bounds():
    with pytest.raises(ValueError):
        Cube(x=(1, 0))
