"""Hot spot analysis on scored grid cells: top cells, persistent hot spots and connected regions."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc_nulls_last,
    explode,
    floor,
    format_string,
    lag,
    lit,
    month,
    when,
    xxhash64,
    year,
)

from reelgrid.functions.geometry import BOX_COLUMNS
from reelgrid.operators.components import connected_components
from reelgrid.operators.containment import range_join
from reelgrid.operators.grid import AXES, CITY_MONTH_CUBE, Cube, cell_counts, getis_ord
from reelgrid.operators.ordering import top_per_group, get_top_n_rows
from reelgrid.runtime import materialize

# Minimum z-score for a cell to count as a hot spot at the two-sided 5% significance level.
SIGNIFICANCE_THRESHOLD = 1.96
# Side length, in cells, of the blocks within which a single task merges adjacent cells.
BLOCK_CELLS = 32


def _hotspot_sort_order() -> list[Column | str]:
    return [desc_nulls_last("g"), *AXES]


def hottest_cells(scores_df: DataFrame, top_n: int = 50) -> DataFrame:
    """Return the ``top_n`` highest-scoring cells, breaking ties by ascending ``x, y, z``."""
    return get_top_n_rows(scores_df, _hotspot_sort_order(), top_n).select(
        "position", *AXES, "pickups", "g"
    )


def hottest_cells_by_month(
    pickups_df: DataFrame, cube: Cube = CITY_MONTH_CUBE, top_n: int = 50
) -> DataFrame:
    """Return the ``top_n`` cells per calendar month, scoring each month independently."""
    monthly_df = pickups_df.withColumns(
        {"year": year("pickup_time"), "month": month("pickup_time")}
    )
    group_cols = ["year", "month"]
    scores_df = getis_ord(cell_counts(monthly_df, cube, group_cols), cube, group_cols)
    return top_per_group(scores_df, group_cols, _hotspot_sort_order(), top_n).select(
        format_string("%04d-%02d", *group_cols).alias("pickup_month"),
        "position",
        *AXES,
        "g",
    )


def significant_cells(
    scores_df: DataFrame, threshold: float = SIGNIFICANCE_THRESHOLD
) -> DataFrame:
    return scores_df.filter(col("g") >= threshold).select(*AXES, "pickups", "g")


def persistent_hot_spots(
    scores_df: DataFrame, threshold: float = SIGNIFICANCE_THRESHOLD
) -> DataFrame:
    """Return the number of hot days and the longest run of consecutive hot days per location."""
    location_window = Window.partitionBy("x", "y").orderBy("z")
    is_run_start = ~lag("z").over(location_window).eqNullSafe(col("z") - 1)
    hot_df = significant_cells(scores_df, threshold).withColumn(
        "start", when(is_run_start, col("z"))
    )
    hot_df = hot_df.withColumn(
        "run", col("z") - F.max("start").over(location_window) + 1
    )
    return hot_df.groupBy("x", "y").agg(
        count("*").cast("int").alias("hot_days"),
        F.min("z").alias("first_day"),
        F.max("z").alias("last_day"),
        F.max("run").alias("longest_run"),
        F.max("g").alias("max_g"),
    )


def hot_cells_in_zones(
    scores_df: DataFrame,
    zones_df: DataFrame,
    cube: Cube = CITY_MONTH_CUBE,
    threshold: float = SIGNIFICANCE_THRESHOLD,
) -> DataFrame:
    """Aggregate hot cells by the zones that contain their centres."""
    centres_df = (
        significant_cells(scores_df, threshold)
        .groupBy("x", "y")
        .agg(
            count("*").alias("cells"),
            F.sum("pickups").alias("pickups"),
            F.max("g").alias("g"),
        )
        .withColumns({axis: (col(axis) + 0.5) * cube.step for axis in ("x", "y")})
    )
    return (
        range_join(zones_df.select("zone_id", *BOX_COLUMNS), centres_df)
        .groupBy("zone_id")
        .agg(
            F.sum("cells").alias("hot_cells"),
            F.sum("pickups").alias("pickups"),
            F.max("g").alias("max_g"),
        )
    )


def hot_regions(
    scores_df: DataFrame,
    cube: Cube = CITY_MONTH_CUBE,
    threshold: float = SIGNIFICANCE_THRESHOLD,
) -> DataFrame:
    """Return one row per connected component of adjacent hot cells, identified by its first cell."""
    hot_df = materialize(
        significant_cells(scores_df, threshold).withColumn("node", cube.cell_number())
    )

    # Adjacency is symmetric, so half of the offsets suffice. The zero offset retains isolated cells.
    offsets = [
        lit(list(offset))
        for offset in product((-1, 0, 1), repeat=3)
        if offset >= (0, 0, 0)
    ]
    neighbours_df = hot_df.withColumn("step", explode(array(offsets))).select(
        col("node").alias("a"),
        *((col(axis) + col("step")[i]).alias(axis) for i, axis in enumerate(AXES)),
    )
    edges_df = neighbours_df.join(hot_df.select(col("node").alias("b"), *AXES), AXES)
    block_id = xxhash64(*(floor(col(axis) / BLOCK_CELLS) for axis in AXES))
    regions_df = (
        hot_df.join(connected_components(edges_df, block_id), "node")
        .groupBy("component")
        .agg(
            count("*").alias("cells"),
            F.sum("pickups").alias("pickups"),
            F.min("z").alias("first_day"),
            F.max("z").alias("last_day"),
            F.max("g").alias("max_g"),
        )
    )
    return regions_df.select(*cube.cell_at(col("component")), "*").drop("component")
