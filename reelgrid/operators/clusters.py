"""Grid-based DBSCAN clustering that avoids enumerating point pairs in dense areas.

Space is divided into cells small enough that all points in a cell are neighbours (Gunawan, 2013).
A cell with enough points therefore contains only core points, with no distance computation needed,
and clusters are built by linking cells instead of points.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    floor,
    lit,
    struct,
    when,
    xxhash64,
)

from reelgrid.functions.geometry import Box, Point, distance, min_box_distance
from reelgrid.operators.components import connected_components
from reelgrid.operators.proximity import distance_join, aggregate_by_location
from reelgrid.operators.skew import lookup_join, many_to_many_join
from reelgrid.runtime import materialize, side_by_side

# Cells per side of a block. Linked cells within a block are merged by a single task.
BLOCK_CELLS = 64

_CELL_KEY = ["cell_x", "cell_y"]
# Directions in which each cell's extreme points are kept: west, south, east, north, then the diagonals.
_DIRECTIONS = ((-1, 0), (0, -1), (1, 0), (0, 1), (-1, -1), (-1, 1), (1, -1), (1, 1))


def _cell_start(value: Column, cell_size: float) -> Column:
    """Return the lower bound of the value's cell. This is exact because the cell size is a power of two."""
    return when(
        F.abs(value) < cell_size * 2**52, floor(value / cell_size) * cell_size
    ).otherwise(value)


def _find_core_points(
    locations: DataFrame, radius: float, min_points: int
) -> DataFrame:
    cell_counts = locations.groupBy(*_CELL_KEY).agg(F.sum("points").alias("crowd"))
    locations = materialize(lookup_join(locations, cell_counts, _CELL_KEY))
    is_dense = col("crowd") >= min_points
    columns = ["x", "y", "first_id", *_CELL_KEY]
    neighbour_counts = (
        distance_join(
            locations.select("x", "y", "points"),
            locations.filter(~is_dense).select(*columns),
            radius,
        )
        .groupBy(*(col(f"other_{name}").alias(name) for name in columns))
        .agg(F.sum("points").alias("crowd"))
    )
    return (
        locations.filter(is_dense)
        .select(*columns)
        .union(neighbour_counts.filter(is_dense).select(*columns))
    )


def _aggregate_core_cells(core_points: DataFrame) -> DataFrame:
    """Return each cell's minimum core point id as ``node`` and its extreme core points as ``outposts``."""
    x, y = Point.columns()
    extremes = [
        F.max(struct((dx * x + dy * y).alias("reach"), x, y)) for dx, dy in _DIRECTIONS
    ]
    return core_points.groupBy(*_CELL_KEY).agg(
        F.min("first_id").alias("node"), array(extremes).alias("outposts")
    )


def _extent(extremes_col: str = "outposts") -> Box:
    west, south, east, north = (col(extremes_col)[i] for i in range(4))
    return Box(west.x, south.y, east.x, north.y)


def _find_cell_links(
    cells: DataFrame, members: DataFrame, radius: float, cell_size: float
) -> DataFrame:
    """Return cell pairs ``a, b`` with core points within ``radius`` of each other, and their location ``x, y``.

    Extreme points confirm most links, and bounding boxes prune most other candidates. The remaining
    pairs are compared point by point, using only points within ``radius`` of the other cell's box.
    """
    corners = cells.withColumnsRenamed({"cell_x": "x", "cell_y": "y"})
    extremes_in_range = exists(
        "outposts",
        lambda a: exists("other_outposts", lambda b: distance(a, b) <= radius),
    )
    candidate_pairs = materialize(
        distance_join(corners, corners, radius + 1.5 * cell_size)
        .filter("node < other_node")
        .filter(min_box_distance(_extent(), _extent("other_outposts")) <= radius)
        .withColumnsRenamed({"node": "a", "other_node": "b"})
        .select("a", "b", "x", "y", extremes_in_range.alias("proven"))
    )
    unresolved_pairs = candidate_pairs.filter("NOT proven")

    def find_candidates(node_col: str, other_col: str) -> DataFrame:
        targets = unresolved_pairs.select("a", "b").join(
            cells.withColumnRenamed("node", other_col), other_col
        )
        joined = many_to_many_join(
            members.toDF("x", "y", node_col), materialize(targets), [node_col]
        )
        within_radius = min_box_distance(Box.of(Point.columns()), _extent()) <= radius
        return materialize(joined.filter(within_radius).select("a", "b", "x", "y"))

    points_a, points_b = side_by_side(
        cells.sparkSession,
        lambda: find_candidates("a", "b"),
        lambda: find_candidates("b", "a"),
    )
    point_pairs = many_to_many_join(
        points_a, points_b.toDF("a", "b", "other_x", "other_y"), ["a", "b"]
    )
    point_pairs = point_pairs.filter(
        distance(Point.columns(), Point.columns("other_")) <= radius
    )
    confirmed_pairs = unresolved_pairs.join(
        point_pairs.select("a", "b").distinct(), ["a", "b"]
    )
    return (
        candidate_pairs.filter("proven")
        .unionByName(confirmed_pairs)
        .select("a", "b", "x", "y")
    )


def density_clusters(
    points: DataFrame, radius: float = 0.05, min_points: int = 5, key: str = "point_id"
) -> DataFrame:
    """Label each point with its DBSCAN ``kind`` (core, border or noise) and ``cluster_id``.

    A point is core if at least ``min_points`` points, including itself, lie within ``radius``.
    Connected core points form a cluster, identified by its minimum core point id. Any other point
    within ``radius`` of a core point is a border point and takes the smallest such cluster id.
    """
    if not 0 <= radius < math.inf:
        raise ValueError(f"the radius must be finite and not negative, got {radius!r}")
    cell_size = 2.0 ** math.floor(math.log2(max(radius, 1e-150) / 1.5))
    points = materialize(points.select(key, "x", "y"))
    locations = aggregate_by_location(points, F.min(key).alias("first_id")).withColumns(
        {
            "cell_x": _cell_start(col("x"), cell_size),
            "cell_y": _cell_start(col("y"), cell_size),
        }
    )
    core_points = materialize(_find_core_points(locations, radius, min_points))
    cells = materialize(_aggregate_core_cells(core_points))
    members = materialize(
        lookup_join(core_points, cells.drop("outposts"), _CELL_KEY).select(
            "x", "y", "node"
        )
    )

    block = xxhash64(
        *(_cell_start(col(axis), cell_size * BLOCK_CELLS) for axis in ("x", "y"))
    )
    components = materialize(
        connected_components(_find_cell_links(cells, members, radius, cell_size), block)
    )
    clustered = materialize(
        lookup_join(members, components, ["node"], "left").select(
            "x", "y", coalesce("component", "node").alias("cluster_id")
        )
    )
    non_core = materialize(
        locations.select("x", "y").join(core_points, ["x", "y"], "left_anti")
    )
    border = (
        distance_join(clustered, non_core, radius)
        .groupBy("other_x", "other_y")
        .agg(F.min("cluster_id"))
    )
    labels = clustered.withColumn("kind", lit("core")).union(
        border.withColumn("kind", lit("border"))
    )
    return lookup_join(points, labels, ["x", "y"], "left").select(
        key, coalesce("kind", lit("noise")).alias("kind"), "cluster_id"
    )
