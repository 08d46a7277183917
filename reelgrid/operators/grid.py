"""Pickup counts on a space-time grid, and the Getis-Ord statistic for hotspot detection.

Trips are aggregated to one count per occupied cell in a single pass. All later steps operate on
those counts, so their input size is bounded by the cube size rather than the number of trips.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count_if,
    dayofmonth,
    dayofyear,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    zeroifnull,
)

from reelgrid.functions.geometry import tile_index

AXES = ["x", "y", "z"]


@dataclass(frozen=True)
class Cube:
    """A space-time grid with cells of ``step`` degrees by one day, and inclusive bounds.

    The default covers New York City and groups by day of month, combining all months.
    """

    step: float = 0.01
    x: tuple[int, int] = (-7450, -7370)
    y: tuple[int, int] = (4050, 4090)
    z: tuple[int, int] = (1, 31)
    day_of: Literal["month", "year"] = "month"

    def __post_init__(self):
        if not self.step > 0 or any(low > high for low, high in self.limits.values()):
            raise ValueError(
                f"a cube needs a positive step and ordered limits, got {self}"
            )

    @property
    def limits(self) -> dict[str, tuple[int, int]]:
        return {"x": self.x, "y": self.y, "z": self.z}

    @property
    def lengths(self) -> dict[str, int]:
        return {axis: high - low + 1 for axis, (low, high) in self.limits.items()}

    @property
    def size(self) -> int:
        return math.prod(self.lengths.values())

    def holds(self) -> Column:
        """Return a predicate that is true when the cell ``x, y, z`` is inside the cube."""
        x, y, z = (col(axis).between(*bounds) for axis, bounds in self.limits.items())
        return x & y & z

    def cell_number(self) -> Column:
        """Return the cell's zero-based linear index, ordered by ``x``, then ``y``, then ``z``."""
        index = lit(0).cast("bigint")
        for axis, length in self.lengths.items():
            index = index * length + (col(axis) - self.limits[axis][0])
        return index

    def cell_at(self, index: Column) -> list[Column]:
        """Return ``x, y, z`` for a linear index; the inverse of ``cell_number``."""
        stride, coords = self.size, []
        for axis, length in self.lengths.items():
            stride //= length
            offset = call_function("div", index, lit(stride)) % length
            coords.append((offset + self.limits[axis][0]).cast("int").alias(axis))
        return coords


CITY_MONTH_CUBE = Cube()
STREET_YEAR_CUBE = Cube(0.001, (-74500, -73691), (40500, 40909), (1, 366), "year")


def assign_cells(pickups: DataFrame, cube: Cube = CITY_MONTH_CUBE) -> DataFrame:
    """Replace the coordinates ``x, y`` with cell indices (null on 32-bit overflow) and add the day as ``z``."""
    extract_day = {"month": dayofmonth, "year": dayofyear}[cube.day_of]
    cell_indices = {
        axis: tile_index(col(axis), cube.step).try_cast("int") for axis in ("x", "y")
    }
    return pickups.withColumns({**cell_indices, "z": extract_day("pickup_time")})


def clip_to_cube(pickups: DataFrame, cube: Cube = CITY_MONTH_CUBE) -> DataFrame:
    """Return the pickups inside the cube, with their coordinates replaced by cell indices."""
    return assign_cells(pickups, cube).filter(cube.holds())


def cell_counts(
    pickups: DataFrame, cube: Cube = CITY_MONTH_CUBE, by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``pickups`` in each occupied cell. Also supports streaming DataFrames."""
    return (
        clip_to_cube(pickups, cube)
        .groupBy(*by, *AXES)
        .agg(F.count("*").alias("pickups"))
    )


def with_empty_cells(counts: DataFrame, cube: Cube = CITY_MONTH_CUBE) -> DataFrame:
    """Return one row per cell of the cube, with 0 ``pickups`` for cells missing from ``counts``."""
    cells = counts.sparkSession.range(cube.size).select(cube.cell_at(col("id")))
    return cells.join(counts, AXES, "left").fillna(0, ["pickups"])


def cell_moments(
    counts: DataFrame, cube: Cube = CITY_MONTH_CUBE, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``mean`` and population ``sd`` of the counts over the whole cube, including empty cells.

    The variance uses exact integer arithmetic to avoid overflow and catastrophic cancellation.
    """
    count = col("pickups").cast("decimal(19,0)")
    total = zeroifnull(F.sum(count))
    sum_of_squares = zeroifnull(F.sum(count * count))
    variance_numerator = (sum_of_squares * cube.size - total * total).cast("double")
    return counts.groupBy(*by).agg(
        lit(cube.size).cast("bigint").alias("cube_cells"),
        count_if(count > 0).alias("occupied_cells"),
        total.cast("bigint").alias("pickups"),
        (total.cast("double") / cube.size).alias("mean"),
        (sqrt(variance_numerator) / cube.size).alias("sd"),
    )


def neighbourhood_sums(
    counts: DataFrame, cube: Cube = CITY_MONTH_CUBE, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``block_pickups`` and ``block_cells`` for each cell's 3 x 3 x 3 neighbourhood.

    Each count is replicated to its 3 x 3 spatial neighbourhood, then summed per location over a sliding
    three-day window. This needs one shuffle, and a window partition has at most nine rows per day.
    """
    offsets = [
        struct(lit(dx).alias("dx"), lit(dy).alias("dy"))
        for dx in (-1, 0, 1)
        for dy in (-1, 0, 1)
    ]
    is_centre = (col("dx") == 0) & (col("dy") == 0)
    replicated = (
        counts.select("*", inline(array(offsets)))
        .filter(is_centre | (col("pickups") > 0))
        .withColumns(
            {"x": col("x") + col("dx"), "y": col("y") + col("dy"), "own": is_centre}
        )
    )
    three_day_window = (
        Window.partitionBy(*by, "x", "y").orderBy("z").rangeBetween(-1, 1)
    )
    block_cells = math.prod(
        least(col(axis) + 1, lit(high)) - greatest(col(axis) - 1, lit(low)) + 1
        for axis, (low, high) in cube.limits.items()
    )
    return (
        replicated.withColumn("block_pickups", F.sum("pickups").over(three_day_window))
        .filter("own")
        .select(*counts.columns, "block_pickups", block_cells.alias("block_cells"))
    )


def getis_ord(
    counts: DataFrame,
    cube: Cube = CITY_MONTH_CUBE,
    by: Sequence[str] = (),
    textbook: bool = False,
) -> DataFrame:
    """Add each cell's neighbourhood sums, ``neighbours`` count and Getis-Ord score ``g``.

    ``g = (S - mean*W) / (sd * sqrt((N*W - W*W) / (N - 1)))``, where ``S`` is ``block_pickups`` and
    ``N`` is the cube size; ``g`` is null if all counts are equal. ``W`` is the number of neighbours
    by default, and with ``textbook`` it also includes the cell itself (Ord and Getis, 1995). Each
    ``by`` group is scored as a separate cube.
    """
    moments = cell_moments(counts, cube, by).select(
        *by, struct("mean", "sd").alias("moments")
    )
    cells = neighbourhood_sums(counts, cube, by).withColumn(
        "neighbours", col("block_cells") - 1
    )
    cells = (
        cells.join(moments, list(by))
        if by
        else cells.withColumn("moments", moments.scalar())
    )
    weight = col("block_cells" if textbook else "neighbours").cast("double")
    scale = sqrt(try_divide(cube.size * weight - weight * weight, lit(cube.size - 1)))
    deviation = col("block_pickups") - col("moments.mean") * weight
    return cells.withColumn("g", try_divide(deviation, col("moments.sd") * scale)).drop(
        "moments"
    )
