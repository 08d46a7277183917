"""Skew-aware spatial joins and counts of points in indexed shapes.

A tile with both many shapes and many points is subdivided. For each shape, disjoint subtiles are
pruned, fully covered subtiles match in bulk, and only subtiles on its boundary are refined further.
The cost therefore scales with the output size, and counts don't need to enumerate every pair.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, floor, least, lit, try_divide

from reelgrid.functions.geometry import Box, Point, bounding_box
from reelgrid.operators.box_index import TILE_KEY, BoxIndex
from reelgrid.operators.relational import union_by_name
from reelgrid.operators.skew import lookup_join, salted_many_to_many_join
from reelgrid.runtime import materialize

# A tile or subtile is subdivided when both its shape count and its point count exceed these thresholds.
CROWD_SHAPES = 2048
CROWD_PLACES = 64

# A subtile is keyed by its tile and its subdivision path.
_SUBTILE_KEY = [*TILE_KEY, "_path"]


class ShapePredicates(NamedTuple):
    """Predicates for whether an indexed shape fully covers a box and whether it may intersect it."""

    covers: Callable[[Box], Column]
    touches: Callable[[Box], Column]

    def holds_point(self) -> Column:
        return self.covers(Box.of(Point.columns()))


def _find_skewed_subtiles(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return the subtiles to subdivide, with the bounding box of their points in ``_extent_*``."""
    dense_subtiles_df = (
        shapes.groupBy(*_SUBTILE_KEY).count().filter(col("count") > CROWD_SHAPES)
    )
    point_stats_df = points.groupBy(*_SUBTILE_KEY).agg(
        count("*").alias("_places"), *bounding_box("_extent_")
    )
    return point_stats_df.filter(col("_places") > CROWD_PLACES).join(
        dense_subtiles_df, _SUBTILE_KEY, "left_semi"
    )


def _child_subtile_path(extent: Box) -> Column:
    """Return the path of the subtile containing a point when ``extent`` is split into an 8 x 8 grid."""
    normalized_coords = [
        try_divide(col("x") - extent.xmin, extent.xmax - extent.xmin),
        try_divide(col("y") - extent.ymin, extent.ymax - extent.ymin),
    ]
    return concat(
        "_path",
        *(
            least(floor(coord * 8), lit(7)).cast("string")
            for coord in normalized_coords
        ),
    )


def _subdivide(
    index: BoxIndex, predicates: ShapePredicates, points: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign points and shapes to subtiles so that each matching pair shares exactly one subtile.

    Each pass splits the subtiles that are still skewed. ``_covered`` flags shapes that cover their subtile.
    """
    extent = Box.columns("_extent_")
    root_path = lit("")
    shapes = index.entries().withColumns({"_path": root_path, "_covered": lit(False)})
    points = materialize(index.probes(points).withColumn("_path", root_path))
    point_dfs, shape_dfs = [points], []
    while not (
        skewed_df := materialize(_find_skewed_subtiles(points, shapes))
    ).isEmpty():
        skewed_points_df = lookup_join(points, skewed_df, _SUBTILE_KEY)
        skewed_points_df = materialize(
            skewed_points_df.select(
                *points.columns, _child_subtile_path(extent).alias("_next")
            )
        )
        subtiles_df = materialize(
            skewed_points_df.groupBy(*_SUBTILE_KEY, "_next").agg(
                *bounding_box("_extent_")
            )
        )
        intersecting_df = materialize(
            lookup_join(shapes, subtiles_df, _SUBTILE_KEY)
            .filter(predicates.touches(extent))
            .withColumns({"_path": col("_next"), "_covered": predicates.covers(extent)})
            .select(*shapes.columns)
        )
        shape_dfs += [
            lookup_join(shapes, skewed_df, _SUBTILE_KEY, "left_anti"),
            intersecting_df.filter("_covered"),
        ]
        shapes = intersecting_df.filter("NOT _covered")
        points = skewed_points_df.withColumn("_path", col("_next")).drop("_next")
        point_dfs.append(points)
    return union_by_name(point_dfs), union_by_name([*shape_dfs, shapes])


def join_points_to_shapes(
    index: BoxIndex, predicates: ShapePredicates, points: DataFrame
) -> DataFrame:
    """Join each point to every shape that contains it. The inputs must not share column names."""
    if index.most_per_tile > CROWD_SHAPES:
        candidates_df = salted_many_to_many_join(
            *_subdivide(index, predicates, points), _SUBTILE_KEY
        ).drop(*_SUBTILE_KEY, "_covered")
    else:
        candidates_df = index.candidates(points)
    return candidates_df.filter(predicates.holds_point())


def count_points_per_shape(
    index: BoxIndex,
    predicates: ShapePredicates,
    points: DataFrame,
    key: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Count ``points`` grouped by the shape ``key`` and the point columns in ``by``.

    Duplicate points are pre-aggregated, unless a broadcast join avoids shuffling the points.
    """

    def sum_points(df: DataFrame, *group_cols: str) -> DataFrame:
        return df.groupBy(*group_cols, *by).agg(F.sum("points").alias("points"))

    points = points.select("x", "y", *by, lit(1).alias("points"))
    locations_df = sum_points(points, "x", "y")
    if index.most_per_tile <= CROWD_SHAPES:
        return sum_points(
            join_points_to_shapes(
                index, predicates, points if index.is_broadcast else locations_df
            ),
            *key,
        )
    locations_df, shapes = _subdivide(index, predicates, locations_df)
    covered_df = lookup_join(
        shapes.filter("_covered"), sum_points(locations_df, *_SUBTILE_KEY), _SUBTILE_KEY
    )
    boundary_df = salted_many_to_many_join(
        locations_df, shapes.filter("NOT _covered"), _SUBTILE_KEY
    ).filter(predicates.holds_point())
    return sum_points(union_by_name([covered_df, boundary_df]), *key)
