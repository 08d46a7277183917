"""Taxi trip aggregations by zone. Zones may overlap, and a pickup counts in every zone that contains it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    desc,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    year,
)

from reelgrid.functions.geometry import BOX_COLUMNS
from reelgrid.operators.box_index import BoxIndex
from reelgrid.operators.containment import BOX_PREDICATES, count_in_boxes
from reelgrid.operators.matching import join_points_to_shapes
from reelgrid.operators.ordering import SortedRows, top_per_group


def hot_zones(zones_df: DataFrame, pickups_df: DataFrame) -> DataFrame:
    """Return ``noofpoints`` per ``rectangle`` string with a pickup, numbered in string order.

    A zone listed twice is counted twice.
    """
    counts_df = count_in_boxes(zones_df.select("rectangle", *BOX_COLUMNS), pickups_df)
    rectangle_counts_df = counts_df.groupBy("rectangle").agg(
        F.sum("points").alias("noofpoints")
    )
    numbered_df = SortedRows(rectangle_counts_df, "rectangle").numbered("position")
    return numbered_df.select(col("position").cast("int"), "rectangle", "noofpoints")


def _count_pickups_by_zone(
    zones_df: DataFrame, pickups_df: DataFrame, *group_cols: str
) -> DataFrame:
    counts_df = count_in_boxes(
        zones_df.select("zone_id", *BOX_COLUMNS), pickups_df, group_cols
    )
    return counts_df.select("zone_id", *group_cols, col("points").alias("pickups"))


def busiest_zones_by_day(
    zones_df: DataFrame, pickups_df: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top ``count`` zones by pickups for each calendar day, breaking ties by ascending id."""
    dated_pickups_df = pickups_df.withColumn(
        "pickup_date", col("pickup_time").cast("date")
    )
    counts_df = _count_pickups_by_zone(zones_df, dated_pickups_df, "pickup_date")
    top_zones_df = top_per_group(
        counts_df, ["pickup_date"], [desc("pickups"), "zone_id"], count
    )
    return top_zones_df.select("pickup_date", "position", "zone_id", "pickups")


def count_hourly_pickups(zones_df: DataFrame, pickups_df: DataFrame) -> DataFrame:
    """Return ``zone_id, hour_start, pickups`` for each zone and wall-clock hour with a pickup."""
    # date_trunc would convert through the session time zone and shift hours that fall in a DST gap.
    time_parts = [extract("pickup_time") for extract in (year, month, dayofmonth, hour)]
    hour_start = make_timestamp_ntz(*time_parts, lit(0), lit(0))
    return _count_pickups_by_zone(
        zones_df, pickups_df.withColumn("hour_start", hour_start), "hour_start"
    )


def find_pickups_outside_zones(zones_df: DataFrame, pickups_df: DataFrame) -> DataFrame:
    """Return the pickups that fall outside every zone."""
    return BoxIndex(zones_df.select(*BOX_COLUMNS).distinct()).uncovered(pickups_df)


def zone_flows(zones_df: DataFrame, trips_df: DataFrame) -> DataFrame:
    """Return ``trip_count`` per origin-destination zone pair, for trips from ``from_x, from_y`` to ``to_x, to_y``.

    Trips are aggregated per pair of distinct boxes before the boxes are joined to their zone ids.
    """
    index = BoxIndex(zones_df.select(*BOX_COLUMNS).distinct())
    flows_df = trips_df.select("from_x", "from_y", "to_x", "to_y")
    box_cols_by_endpoint = {
        endpoint: [f"{endpoint}_{name}" for name in BOX_COLUMNS]
        for endpoint in ("from", "to")
    }
    for endpoint, box_cols in box_cols_by_endpoint.items():
        flows_df = join_points_to_shapes(
            index,
            BOX_PREDICATES,
            flows_df.withColumnsRenamed({f"{endpoint}_x": "x", f"{endpoint}_y": "y"}),
        )
        flows_df = flows_df.withColumnsRenamed(dict(zip(BOX_COLUMNS, box_cols))).drop(
            "x", "y"
        )
    flows_df = flows_df.groupBy(*flows_df.columns).agg(F.count("*").alias("trip_count"))
    for endpoint, box_cols in box_cols_by_endpoint.items():
        flows_df = flows_df.join(
            zones_df.select("zone_id", *BOX_COLUMNS).toDF(
                f"{endpoint}_zone", *box_cols
            ),
            box_cols,
        )
    return flows_df.select("from_zone", "to_zone", "trip_count")


def zone_pickups(zones_df: DataFrame, pickups_df: DataFrame) -> DataFrame:
    """Return ``pickups`` for every zone (0 if empty), computed in one pass with map-side aggregation."""
    zone_counts_df = zones_df.select("zone_id").join(
        _count_pickups_by_zone(zones_df, pickups_df), "zone_id", "left"
    )
    return zone_counts_df.fillna(0, ["pickups"])
