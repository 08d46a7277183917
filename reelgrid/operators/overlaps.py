"""Spatial self-join that finds intersecting bounding boxes of any size and aspect ratio.

A box's size class is the tile size at which it spans at most 3 x 3 tiles. Tiles are square, except that
thin boxes get equally thin tiles so that adjacent parallel strips don't share one. Two boxes are joined
in the grid with the larger of their tile widths and the larger of their tile heights. In that grid the
wider box is on the build side and the other is on the probe side.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, explode, expr, greatest, when

from reelgrid.functions import geometry
from reelgrid.functions.geometry import Box, tile_index, tile_size_for, tiles_between
from reelgrid.operators.relational import union_by_name
from reelgrid.operators.skew import (
    lookup_join,
    salted_many_to_many_join,
    repartition_if_small,
)
from reelgrid.runtime import broadcast_limit, materialize

# A box is thin if the ratio between the tile sizes of its two sides exceeds this value.
THIN_ASPECT_RATIO = 16
_TILE_KEY_COLUMNS = ["crossing", "width", "height", "tile_x", "tile_y"]
# Upper bound on memory per box per grid: nine tiles, each with a row of about twelve 8-byte values.
_ENTRY_BYTES = 9 * 12 * 8

SizeClass = tuple[float, float]


class Grid(NamedTuple):
    """A tile grid. If ``crossing``, the wider box is the shorter one; otherwise its size class matches the grid."""

    crossing: bool
    width: float
    height: float


def _get_size_class(box: Box) -> dict[str, Column]:
    sizes = {
        "own_width": tile_size_for(box.xmin, box.xmax),
        "own_height": tile_size_for(box.ymin, box.ymax),
    }
    max_size = greatest(*sizes.values())
    return {
        name: when(size < max_size / THIN_ASPECT_RATIO, size).otherwise(max_size)
        for name, size in sizes.items()
    }


def _plan_grid_routes(
    size_classes: Iterable[SizeClass],
) -> tuple[set[tuple[SizeClass, Grid]], set[tuple[SizeClass, Grid]]]:
    """Return the ``(size class, grid)`` routes for the build side and for the probe side."""
    build_routes, probe_routes = set(), set()
    for wider, other in product(size_classes, repeat=2):
        if wider >= other:
            grid = Grid(wider[1] < other[1], wider[0], max(wider[1], other[1]))
            build_routes.add((wider, grid))
            probe_routes.add((other, grid))
    return build_routes, probe_routes


def _select_broadcast_grids(
    build_routes: set[tuple[SizeClass, Grid]],
    box_counts: Mapping[SizeClass, int],
    budget_bytes: int,
) -> set[Grid]:
    """Select the grids with the smallest build sides that together fit within ``budget_bytes``."""
    bytes_by_grid, broadcast_grids = Counter(), set()
    for size_class, grid in build_routes:
        bytes_by_grid[grid] += box_counts[size_class] * _ENTRY_BYTES
    for grid, grid_bytes in reversed(bytes_by_grid.most_common()):
        if (budget_bytes := budget_bytes - grid_bytes) >= 0:
            broadcast_grids.add(grid)
    return broadcast_grids


def _explode_to_tiles(
    boxes: DataFrame, routes: Iterable[tuple[SizeClass, Grid]], prefix: str = ""
) -> DataFrame:
    """Emit a row per tile that a box intersects in its routed grids, prefixing box columns with ``prefix``."""
    route_columns = ["own_width", "own_height", *Grid._fields]
    schema = pa.schema(
        {
            name: pa.bool_() if name == "crossing" else pa.float64()
            for name in route_columns
        }
    )
    route_table = pa.Table.from_pylist(
        [dict(zip(route_columns, size_class + grid)) for size_class, grid in routes],
        schema,
    )
    box = Box.columns()
    return (
        lookup_join(
            boxes, boxes.sparkSession.createDataFrame(route_table), route_columns[:2]
        )
        .withColumn("tile_x", explode(tiles_between(box.xmin, box.xmax, col("width"))))
        .withColumn("tile_y", explode(tiles_between(box.ymin, box.ymax, col("height"))))
        .select(
            *_TILE_KEY_COLUMNS,
            *(col(name).alias(prefix + name) for name in boxes.columns),
        )
    )


def candidates(boxes: DataFrame) -> DataFrame:
    """Return candidate box pairs, one row per shared tile. Probe-side columns are prefixed with ``other_``."""
    classified = materialize(boxes.withColumns(_get_size_class(Box.columns())))
    box_counts = {
        row[:2]: row[2]
        for row in classified.groupBy("own_width", "own_height").count().collect()
    }
    build_routes, probe_routes = _plan_grid_routes(box_counts)
    broadcast_grids = _select_broadcast_grids(
        build_routes, box_counts, broadcast_limit(boxes.sparkSession)
    )

    def get_join_sides(is_broadcast: bool) -> tuple[DataFrame, DataFrame]:
        probe_subset, build_subset = (
            [r for r in routes if (r[1] in broadcast_grids) == is_broadcast]
            for routes in (probe_routes, build_routes)
        )
        return _explode_to_tiles(
            repartition_if_small(classified), probe_subset, "other_"
        ), _explode_to_tiles(classified, build_subset)

    probe_df, build_df = get_join_sides(is_broadcast=True)
    pair_dfs = [probe_df.join(broadcast(build_df), _TILE_KEY_COLUMNS)]
    if any(grid not in broadcast_grids for _, grid in build_routes):
        pair_dfs.append(
            salted_many_to_many_join(
                *get_join_sides(is_broadcast=False), _TILE_KEY_COLUMNS
            )
        )
    return union_by_name(pair_dfs)


def find_overlapping_pairs(boxes: DataFrame, key: str) -> DataFrame:
    """Return each pair of distinct intersecting boxes once, with one box's columns prefixed with ``other_``.

    Pairs that share several tiles are deduplicated by keeping only the tile that contains the
    lower-left corner of their intersection.
    """
    box, other = Box.columns(), Box.columns("other_")
    overlap = geometry.intersection(box, other)
    same_size_class = expr(
        "own_width = other_own_width AND own_height = other_own_height"
    )
    return (
        candidates(boxes)
        .filter(~same_size_class | (col(f"other_{key}") < col(key)))
        .filter(geometry.intersect(box, other))
        .filter(tile_index(overlap.xmin, col("width")) == col("tile_x"))
        .filter(tile_index(overlap.ymin, col("height")) == col("tile_y"))
        .select(*boxes.columns, *(f"other_{name}" for name in boxes.columns))
    )
