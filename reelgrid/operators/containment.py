"""Point-in-box queries and box overlap joins. Boundaries are inclusive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least, try_divide, zeroifnull

from reelgrid.functions import geometry
from reelgrid.functions.geometry import BOX_COLUMNS, Box, Point
from reelgrid.operators.box_index import BoxIndex
from reelgrid.operators.matching import (
    ShapePredicates,
    count_points_per_shape,
    join_points_to_shapes,
)
from reelgrid.operators.overlaps import find_overlapping_pairs
from reelgrid.operators.skew import salted_join

BOX_PREDICATES = ShapePredicates(
    covers=lambda extent: geometry.box_contains(Box.columns(), extent),
    touches=lambda extent: geometry.intersect(Box.columns(), extent),
)


def range_query(points: DataFrame, box: Box) -> DataFrame:
    """Return the points inside ``box``. For stored coordinates, the filter is pushed down to the scan."""
    return points.filter(geometry.contains(box, Point.columns()))


def range_join(boxes: DataFrame, points: DataFrame) -> DataFrame:
    """Join each box to the points it contains. The inputs must not share any column names."""
    return join_points_to_shapes(BoxIndex(boxes), BOX_PREDICATES, points)


def count_in_boxes(
    boxes: DataFrame, points: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of ``boxes`` that contain a point, with a ``points`` count per ``by`` group."""
    counts = count_points_per_shape(
        BoxIndex(boxes.select(*BOX_COLUMNS).distinct()),
        BOX_PREDICATES,
        points,
        BOX_COLUMNS,
        by,
    )
    return salted_join(boxes, counts, BOX_COLUMNS)


def box_densities(boxes: DataFrame, points: DataFrame, key: str) -> DataFrame:
    """Return ``point_count`` and ``density`` for all boxes, including empty ones; zero area gives a null density."""
    boxes = boxes.select(key, *BOX_COLUMNS)
    counts = count_points_per_shape(
        BoxIndex(boxes.drop(key).distinct()), BOX_PREDICATES, points, BOX_COLUMNS
    )
    point_count = zeroifnull("points")
    return salted_join(boxes, counts, BOX_COLUMNS, "left").select(
        key,
        point_count.alias("point_count"),
        try_divide(point_count, geometry.area(Box.columns())).alias("density"),
    )


def overlap_join(boxes: DataFrame, key: str) -> DataFrame:
    """Return ``left_id, right_id, overlap_area`` for boxes that overlap or touch; ``key`` must be unique."""
    intersection = geometry.intersection(Box.columns(), Box.columns("other_"))
    pairs = find_overlapping_pairs(boxes.select(key, *BOX_COLUMNS), key)
    return pairs.select(
        least(key, f"other_{key}").alias("left_id"),
        greatest(key, f"other_{key}").alias("right_id"),
        geometry.area(intersection).alias("overlap_area"),
    )
