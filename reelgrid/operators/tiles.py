"""Spatial partitioning: points stored by map tile, and quadtree tiles that adapt to point density."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    lit,
    sequence,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from reelgrid.functions.buckets import require_positive_int
from reelgrid.functions.geometry import Box, Point, clamp, tile_index
from reelgrid.operators.containment import range_query
from reelgrid.operators.proximity import distance_query
from reelgrid.sources.dataset import Dataset

_MAX_TILE_INDEX = 2**31 - 1


def _get_tile_index(value: Column | float, width: float) -> Column:
    """Return a 32-bit tile index, clamping out-of-range values to the outermost tiles."""
    return clamp(
        tile_index(lit(value), width), -_MAX_TILE_INDEX - 1, _MAX_TILE_INDEX
    ).cast("int")


class TiledPoints:
    """Points partitioned by square tile, so that queries prune the tiles they don't intersect."""

    def __init__(self, dataset: Dataset):
        self.dataset = dataset

    def create(self, points_df: DataFrame, width: float = 5.0) -> None:
        """Overwrite the stored points. Rebalancing merges small tiles' files and splits large ones."""
        if not 0 < width < math.inf:
            raise ValueError(
                f"the tile width must be positive and finite, got {width!r}"
            )
        tile_cols = {
            f"tile_{axis}": _get_tile_index(col(axis), width) for axis in ("x", "y")
        }
        with self.dataset.change(fresh=True) as txn:
            txn.replace(
                "points",
                points_df.withColumns(tile_cols).hint("rebalance", *tile_cols),
                list(tile_cols),
            )
            txn.settings["tile_width"] = width

    def _touched_by(self, box: Box) -> DataFrame:
        manifest = self.dataset.manifest()
        tile_bounds = Box(
            *(_get_tile_index(edge, manifest.settings["tile_width"]) for edge in box)
        )
        return (
            self.dataset.read("points", manifest)
            .filter(col("tile_x").between(tile_bounds.xmin, tile_bounds.xmax))
            .filter(col("tile_y").between(tile_bounds.ymin, tile_bounds.ymax))
        )

    def range_query(self, box: Box) -> DataFrame:
        return range_query(self._touched_by(box), box)

    def distance_query(self, centre: Point, max_distance: float) -> DataFrame:
        return distance_query(
            self._touched_by(Box.around(centre, max_distance)), centre, max_distance
        )


def quadtree_tiles(
    points_df: DataFrame, parts: int = 100, max_depth: int = 20
) -> DataFrame:
    """Return ``depth, tile_x, tile_y, points`` for the non-empty leaves of a quadtree over the globe.

    A tile is split while it holds more than ``1 / parts`` of all points. Whether a tile is a leaf
    depends only on its own count and its parent's, so the counts at ``max_depth`` are rolled up
    to all depths at once, and the points are scanned only once.
    """
    require_positive_int(max_depth, "the greatest depth")
    if parts < 2:
        raise ValueError(f"the map must be split into at least 2 parts, got {parts!r}")
    u = (col("x") + 180) / 360
    v = (col("y") + 90) / 180
    max_depth_counts_df = (
        points_df.filter((u >= 0) & (u < 1) & (v >= 0) & (v < 1))
        .groupBy(floor(u * 2**max_depth).alias("u"), floor(v * 2**max_depth).alias("v"))
        .agg(count("*").alias("points"))
    )
    total_points = max_depth_counts_df.agg(F.sum("points")).scalar()

    ancestors_df = max_depth_counts_df.withColumn(
        "depth", explode(sequence(lit(1), lit(max_depth)))
    )
    x, y = (expr(f"{axis} >> ({max_depth} - depth)") for axis in ("u", "v"))
    quadrants = {f"quarter_{dx}{dy}": (dx, dy) for dx in (0, 1) for dy in (0, 1)}
    quadrant_counts_df = ancestors_df.groupBy(
        "depth", shiftright(x, 1).alias("parent_x"), shiftright(y, 1).alias("parent_y")
    ).agg(
        *(
            zeroifnull(F.sum(when((x % 2 == dx) & (y % 2 == dy), col("points")))).alias(
                name
            )
            for name, (dx, dy) in quadrants.items()
        )
    )
    child_tiles = [
        struct(
            (2 * col("parent_x") + dx).cast("int").alias("tile_x"),
            (2 * col("parent_y") + dy).cast("int").alias("tile_y"),
            col(name).alias("points"),
        )
        for name, (dx, dy) in quadrants.items()
    ]
    return (
        quadrant_counts_df.filter(sum(map(col, quadrants)) * parts > total_points)
        .select("depth", inline(array(child_tiles)))
        .filter(col("points") > 0)
        .filter((col("points") * parts <= total_points) | (col("depth") == max_depth))
    )
