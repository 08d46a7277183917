"""A multi-resolution grid index over bounding boxes that turns a spatial join into an equi-join.

No single tile size suits both a city block and the whole world, so tile sizes grow by a factor of four
from grid to grid, and each box is indexed in the grid where it covers at most 3 x 3 tiles. A point
lies in exactly one tile per grid, so each pair is found once and no deduplication is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    zeroifnull,
)

from reelgrid.functions import geometry
from reelgrid.functions.geometry import (
    Box,
    Point,
    clamp,
    tile_index,
    tile_size_for,
    tiles_between,
)
from reelgrid.operators.relational import union_by_name
from reelgrid.operators.skew import (
    salted_join,
    salted_many_to_many_join,
    repartition_if_small,
)
from reelgrid.runtime import (
    broadcast_limit,
    estimated_bytes,
    run_in_parallel,
    materialize,
)

TILE_KEY = ["_tile_size", "_tile_x", "_tile_y"]
# Above this many boxes in a tile, even a small points table is worth repartitioning across all cores.
HOT_TILE_THRESHOLD = 256


def _fitting_tile_size(box: Box) -> Column:
    return greatest(
        tile_size_for(box.xmin, box.xmax), tile_size_for(box.ymin, box.ymax)
    )


def _explode_box_tiles(df: DataFrame) -> DataFrame:
    """Explode each box into one row per tile of size ``_tile_size`` that it intersects."""
    box = Box.columns()
    tile_size = col("_tile_size")
    df = df.withColumn("_tile_x", explode(tiles_between(box.xmin, box.xmax, tile_size)))
    return df.withColumn(
        "_tile_y", explode(tiles_between(box.ymin, box.ymax, tile_size))
    )


def _assign_point_tiles(points: DataFrame, sizes: Sequence[float]) -> DataFrame:
    """Explode each point into one row per grid, with the tile that contains it."""
    tile_size = col("_tile_size")
    exploded = points.withColumn("_tile_size", explode(lit(list(sizes))))
    return exploded.withColumns(
        {
            "_tile_x": tile_index(col("x"), tile_size),
            "_tile_y": tile_index(col("y"), tile_size),
        }
    )


def _estimate_entry_bytes(boxes: DataFrame) -> Column:
    """Estimate the in-memory size of an index entry: 8 bytes per column, plus the length of variable-width values."""
    num_bytes = lit(8 * (len(boxes.columns) + len(TILE_KEY)))
    for name, dtype in boxes.dtypes:
        if dtype.startswith(("string", "binary", "array", "map", "struct")):
            num_bytes += zeroifnull(octet_length(col(name).cast("string")))
    return num_bytes


def _compute_grid_stats(boxes: DataFrame) -> DataFrame:
    """Return each grid's estimated size in bytes and the approximate entry count of its hottest tile.

    All entries of a box are attributed to its first tile, which avoids exploding the boxes.
    """
    box = Box.columns()
    tile_size = col("_tile_size")
    x_tiles = tiles_between(box.xmin, box.xmax, tile_size)
    y_tiles = tiles_between(box.ymin, box.ymax, tile_size)
    num_entries = F.size(x_tiles) * F.size(y_tiles)
    tile_stats = boxes.groupBy(
        tile_size, tile_index(box.xmin, tile_size), tile_index(box.ymin, tile_size)
    ).agg(
        F.sum(num_entries * _estimate_entry_bytes(boxes)).alias("bytes"),
        F.sum(num_entries).alias("entries"),
    )
    return tile_stats.groupBy(tile_size).agg(F.sum("bytes"), F.max("entries"))


class BoxIndex:
    """A spatial index of boxes with finite coordinates, keyed by tile.

    Grid statistics are collected in one pass. The grids with the fewest bytes are broadcast, up to the
    session's broadcast limit; these are typically the coarse grids, whose few tiles would skew all points
    onto a few tasks. For the remaining grids, the points are broadcast if they are small enough; otherwise
    both sides are shuffled, with hot tiles salted.

    For uniformly sized boxes, pass a fixed ``tile_size`` of about half their side length.
    """

    def __init__(self, boxes: DataFrame, tile_size: float | None = None):
        if tile_size is None:
            size = _fitting_tile_size(Box.columns())
        else:
            size = clamp(lit(tile_size), geometry.SMALLEST_TILE, geometry.LARGEST_TILE)
        self._boxes = boxes.withColumn("_tile_size", size)
        grid_stats = _compute_grid_stats(self._boxes).collect()
        self.most_per_tile = max(
            (max_entries for _, _, max_entries in grid_stats), default=0
        )

        broadcast_budget = broadcast_limit(boxes.sparkSession)
        self._light: list[float] = [] if grid_stats else [1.0]
        self._heavy: list[float] = []
        for size, grid_bytes, _ in sorted(grid_stats, key=lambda row: row[1]):
            broadcast_budget -= grid_bytes
            (self._light if broadcast_budget >= 0 else self._heavy).append(size)

    @property
    def is_broadcast(self) -> bool:
        return not self._heavy

    def entries(self) -> DataFrame:
        """Return one row per box and intersecting tile, with the ``TILE_KEY`` columns."""
        return _explode_box_tiles(self._boxes)

    def _in_grids(self, sizes: Sequence[float]) -> DataFrame:
        return self._boxes.filter(col("_tile_size").isin(*sizes))

    def probes(self, points: DataFrame) -> DataFrame:
        """Return one row per point and grid, with the ``TILE_KEY`` columns for joining to the index entries."""
        return _assign_point_tiles(points, self._light + self._heavy)

    def candidates(self, points: DataFrame) -> DataFrame:
        """Return the point-box pairs that share a tile: all true matches, plus some false positives."""
        candidate_dfs = []
        if self._heavy:
            boxes = self._in_grids(self._heavy)
            if estimated_bytes(points) * len(self._heavy) <= broadcast_limit(
                points.sparkSession
            ):
                probes = broadcast(_assign_point_tiles(points, self._heavy))
                candidate_dfs.append(
                    _explode_box_tiles(repartition_if_small(boxes)).join(
                        probes, TILE_KEY
                    )
                )
            else:
                points, boxes = run_in_parallel(
                    points.sparkSession, materialize, [points, boxes]
                )
                candidate_dfs.append(
                    salted_many_to_many_join(
                        _assign_point_tiles(points, self._heavy),
                        _explode_box_tiles(boxes),
                        TILE_KEY,
                    )
                )
        if self._light:
            entries = broadcast(_explode_box_tiles(self._in_grids(self._light)))
            points = (
                repartition_if_small(points)
                if self.most_per_tile > HOT_TILE_THRESHOLD
                else points
            )
            candidate_dfs.append(
                _assign_point_tiles(points, self._light).join(entries, TILE_KEY)
            )
        return union_by_name(candidate_dfs).drop(*TILE_KEY)

    def uncovered(self, points: DataFrame) -> DataFrame:
        """Return the points not contained in any box. Broadcast grids are checked first, so fewer points are shuffled."""
        contains_point = geometry.contains(Box.columns(), Point.columns())
        for size in sorted(self._light, reverse=True):
            entries = _explode_box_tiles(self._in_grids([size])).withColumnsRenamed(
                {k: f"{k}_" for k in TILE_KEY}
            )
            join_conditions = [
                contains_point,
                *(col(key) == col(f"{key}_") for key in TILE_KEY),
            ]
            points = _assign_point_tiles(points, [size]).join(
                broadcast(entries), join_conditions, "left_anti"
            )
        points = points.drop(*TILE_KEY)
        if not self._heavy:
            return points
        points = materialize(points)
        probes = _assign_point_tiles(points.select("x", "y").distinct(), self._heavy)
        covered = salted_many_to_many_join(
            probes, _explode_box_tiles(self._in_grids(self._heavy)), TILE_KEY
        ).filter(contains_point)
        uncovered_points = salted_join(
            points, covered.select("x", "y").distinct(), ["x", "y"], "left_anti"
        )
        return uncovered_points.select(*points.columns)
