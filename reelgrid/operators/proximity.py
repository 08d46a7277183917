"""Distance queries and distance joins on points. All distance limits are inclusive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from reelgrid.functions import geometry
from reelgrid.functions.geometry import BOX_COLUMNS, Box, Point
from reelgrid.operators.box_index import BoxIndex
from reelgrid.operators.matching import (
    ShapePredicates,
    count_points_per_shape,
    join_points_to_shapes,
)
from reelgrid.operators.skew import salted_join


def aggregate_by_location(points: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count ``points`` per ``x, y``, collapsing hotspots such as taxi ranks into a single row."""
    return points.groupBy("x", "y").agg(count("*").alias("points"), *extra_aggs)


def distance_query(points: DataFrame, centre: Point, max_distance: float) -> DataFrame:
    """Return points within ``max_distance`` of ``centre``. A bounding-box filter enables data skipping."""
    candidates = points.filter(
        geometry.contains(Box.around(centre, max_distance), Point.columns())
    )
    return candidates.filter(geometry.distance(Point.columns(), centre) <= max_distance)


def _build_circle_index(
    centres: DataFrame, max_distance: float | str
) -> tuple[BoxIndex, ShapePredicates]:
    """Index the circles around ``centres`` by bounding box, prefixing their columns with ``other_``."""
    centre = Point.columns("other_")
    if isinstance(max_distance, str):
        radius = half_side = col(f"other_{max_distance}")
        tile_size = None
    else:
        radius, half_side = max_distance, max(max_distance, 0.0)
        tile_size = geometry.reach(half_side)
    prefixed_centres = centres.toDF(*(f"other_{name}" for name in centres.columns))
    predicates = ShapePredicates(
        covers=lambda extent: geometry.max_box_distance(Box.of(centre), extent)
        <= radius,
        touches=lambda extent: geometry.min_box_distance(Box.of(centre), extent)
        <= radius,
    )
    return (
        BoxIndex(
            prefixed_centres.withColumns(
                geometry.box_columns_around(centre, half_side)
            ),
            tile_size,
        ),
        predicates,
    )


def distance_join(
    points: DataFrame, others: DataFrame, max_distance: float | str
) -> DataFrame:
    """Join each point to the ``others`` within ``max_distance``, prefixing their columns with ``other_``.

    ``max_distance`` is a number, or the name of a column of ``others`` holding a per-row distance. Pass
    the smaller table as ``others``, because its rows are replicated to every tile within range.
    """
    return join_points_to_shapes(
        *_build_circle_index(others, max_distance), points
    ).drop(*BOX_COLUMNS)


def count_nearby(
    centres: DataFrame, points: DataFrame, max_distance: float
) -> DataFrame:
    """Count the ``points`` within ``max_distance`` of each row of ``centres``, dropping rows with none."""
    index_and_predicates = _build_circle_index(
        centres.select("x", "y").distinct(), max_distance
    )
    counts = count_points_per_shape(
        *index_and_predicates, points, ["other_x", "other_y"]
    )
    return salted_join(centres, counts.toDF("x", "y", "points"), ["x", "y"])
