"""Exact k-nearest-neighbour search for every point, with no distance limit.

Any ``k`` other locations give an upper bound on the distance to the ``k``-th nearest neighbour, and
adjacent locations along a few shifted Z-order curves give a tight one (Chan, 1998). A single distance
join with that radius then finds the exact neighbours in both dense and sparse regions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lag,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    shiftleft,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from reelgrid.functions.buckets import require_positive_int
from reelgrid.functions.geometry import Point, clamp, distance
from reelgrid.operators.ordering import top_per_group
from reelgrid.operators.proximity import distance_join
from reelgrid.operators.skew import lookup_join
from reelgrid.runtime import materialize, choose_num_partitions

_GRID_SIZE = 1 << 30
_NUM_CURVES = 3
# Shifts and masks that spread the low 32 bits of an integer into the even bit positions.
_BIT_INTERLEAVE_MASKS = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def _add_z_order_values(locations_df: DataFrame) -> DataFrame:
    """Return one row per location and ``curve``, with its Z-order value in ``z``.

    The curves are scaled to percentile bounds so that outliers don't reduce their resolution.
    """
    percentile_exprs = [percentile_approx(axis, [0.001, 0.999]) for axis in ("x", "y")]
    axis_bounds = [
        bounds or [0.0, 0.0] for bounds in locations_df.agg(*percentile_exprs).first()
    ]
    side_length = 2 * max(high - low for low, high in axis_bounds) or 1.0
    df = locations_df.withColumn(
        "curve", explode(sequence(lit(0), lit(_NUM_CURVES - 1)))
    )
    for axis, (low, _) in zip(("x", "y"), axis_bounds):
        bits = col(f"{axis}_bits")
        normalized_coord = clamp((col(axis) - low) / side_length + 0.25, 0.0, 1.0)
        cell_index = floor((normalized_coord + col("curve") / _NUM_CURVES) * _GRID_SIZE)
        df = df.withColumn(f"{axis}_bits", cell_index)
        for shift, mask in _BIT_INTERLEAVE_MASKS:
            spread_bits = bits.bitwiseOR(shiftleft(bits, shift)).bitwiseAND(mask)
            df = df.withColumn(f"{axis}_bits", spread_bits)
    z = shiftleft("x_bits", 1).bitwiseOR(col("y_bits"))
    return df.select(*locations_df.columns, "curve", z.alias("z"))


def _compute_search_radii(locations_df: DataFrame, k: int) -> DataFrame:
    """Return a search ``radius`` per location that contains at least ``k`` other points."""
    has_enough_points = (size("ids") > k).alias("full")
    num_partitions = choose_num_partitions(locations_df)
    partitioned_df = (
        _add_z_order_values(locations_df.select("x", "y", has_enough_points))
        .repartitionByRange(num_partitions, "curve", "z", "x", "y")
        .withColumn("section", spark_partition_id())
        .repartitionById(num_partitions, "section")
    )
    curve_window = Window.partitionBy("section", "curve").orderBy("z", "x", "y")
    distances = [
        distance(
            Point.columns(),
            Point(
                lag("x", offset).over(curve_window), lag("y", offset).over(curve_window)
            ),
        )
        for offset in range(-k, k + 1)
        if offset
    ]
    distances = sort_array(
        array([coalesce(dist, lit(float("inf"))) for dist in distances])
    )
    radii_df = partitioned_df.withColumn(
        "radius", when(col("full"), 0.0).otherwise(distances[k - 1])
    )
    return radii_df.groupBy("x", "y").agg(F.min("radius").alias("radius"))


def nearest_points(
    points_df: DataFrame, k: int = 5, id_col: str = "point_id"
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours, breaking ties by ascending ``id_col``."""
    require_positive_int(k, "the number of neighbours")
    points_df = materialize(points_df.select(id_col, "x", "y"))

    # Among points with identical coordinates, only the k + 1 lowest ids can be returned as neighbours.
    locations_df = materialize(
        top_per_group(points_df, ["x", "y"], [id_col], k + 1)
        .groupBy("x", "y")
        .agg(collect_list(id_col).alias("ids"))
    )
    candidates_df = distance_join(
        locations_df, materialize(_compute_search_radii(locations_df, k)), "radius"
    ).select(
        col("other_x").alias("x"),
        col("other_y").alias("y"),
        distance(Point.columns(), Point.columns("other_")).alias("distance"),
        explode("ids").alias("neighbour_id"),
    )

    # Keep k + 1 candidates per location, because each point excludes itself from its own result.
    top_candidates_df = (
        top_per_group(candidates_df, ["x", "y"], ["distance", "neighbour_id"], k + 1)
        .groupBy("x", "y")
        .agg(
            sort_array(collect_list(struct("distance", "neighbour_id"))).alias(
                "nearest"
            )
        )
    )
    neighbours = F.slice(
        F.filter("nearest", lambda candidate: candidate.neighbour_id != col(id_col)),
        1,
        k,
    )
    exploded_df = lookup_join(points_df, top_candidates_df, ["x", "y"]).select(
        id_col, posexplode(neighbours)
    )
    return exploded_df.select(
        id_col, (col("pos") + 1).alias("position"), "col.neighbour_id", "col.distance"
    )
