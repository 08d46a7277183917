"""Spatial jobs on landmark points and district rectangles. Malformed lines never match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelgrid.functions.geometry import Box, Point
from reelgrid.functions.parsing import extract_geometry_text
from reelgrid.functions.sql_predicates import (
    RANGE_JOIN_SQL,
    register_spatial_predicates,
)
from reelgrid.operators import clusters, containment, nearest, proximity
from reelgrid.operators.relational import union_by_name
from reelgrid.operators.tiles import TiledPoints
from reelgrid.runtime import resolve_output_folder
from reelgrid.sources import records
from reelgrid.sources.archive import restore_files
from reelgrid.sources.dataset import Dataset
from reelgrid.sources.tables import read_table
from reelgrid.sources.text import read_lines
from reelgrid.tasks import run_tasks

# Default query parameters.
DEFAULT_RECTANGLE = "-93.63173,33.0183,-93.359203,33.219456"
DEFAULT_CENTRE = "-88.331492,32.324142"
DEFAULT_RADIUS = 1.0
DEFAULT_JOIN_DISTANCE = 0.1


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.points(read_table(spark, data_dir, "points"))


def _read_rectangles(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.boxes(read_table(spark, data_dir, "rectangles")).drop("rectangle")


def spatial_range_query(
    spark: SparkSession, data_dir: str, *, rectangle: str = DEFAULT_RECTANGLE
) -> DataFrame:
    """Return the points inside ``rectangle``, including its boundary."""
    return containment.range_query(_read_points(spark, data_dir), Box.parse(rectangle))


def spatial_distance_query(
    spark: SparkSession,
    data_dir: str,
    *,
    centre: str = DEFAULT_CENTRE,
    distance: float = DEFAULT_RADIUS,
) -> DataFrame:
    """Return the points within ``distance`` of ``centre``."""
    return proximity.distance_query(
        _read_points(spark, data_dir), Point.parse(centre), distance
    )


def spatial_range_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rectangle to the points it contains, including those on its boundary."""
    pairs = containment.range_join(
        _read_rectangles(spark, data_dir), _read_points(spark, data_dir)
    )
    return pairs.select("rect_id", "point_id")


def spatial_distance_join(
    spark: SparkSession, data_dir: str, *, distance: float = DEFAULT_JOIN_DISTANCE
) -> DataFrame:
    """Return all ordered pairs of points within ``distance`` of each other, including self-pairs."""
    points = _read_points(spark, data_dir)
    pairs = proximity.distance_join(points, points, distance)
    return pairs.select("point_id", "other_point_id").toDF("left_id", "right_id")


def spatial_query_counts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run the four spatial queries as a task list over text files, and read back the saved counts."""
    points_path, rectangles_path = (
        restore_files(spark, data_dir, name) for name in ("points", "rectangles")
    )
    task_args = [
        *("rangequery", points_path, DEFAULT_RECTANGLE),
        *("rangejoinquery", points_path, rectangles_path),
        *("distancequery", points_path, DEFAULT_CENTRE, str(DEFAULT_RADIUS)),
        *("distancejoinquery", points_path, points_path, str(DEFAULT_JOIN_DISTANCE)),
    ]
    tasks = run_tasks(
        spark, f"{resolve_output_folder(spark, output_dir)}/task", task_args
    )
    return union_by_name(
        read_lines(spark, task.output)
        .filter(col("line") != task.name)
        .select(
            lit(task_no).alias("task_no"),
            lit(task.name).alias("query_name"),
            col("line").cast("bigint").alias("result_count"),
        )
        for task_no, task in enumerate(tasks)
    )


def spatial_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    rectangle: str = DEFAULT_RECTANGLE,
    centre: str = DEFAULT_CENTRE,
    distance: float = DEFAULT_RADIUS,
) -> DataFrame:
    """Register ``ST_Contains`` and ``ST_Within``, and run three SQL queries on geometry strings."""
    register_spatial_predicates(spark)
    points = read_table(spark, data_dir, "points").select(
        "point_id", extract_geometry_text("line").alias("point")
    )
    zones = read_table(spark, data_dir, "zones").select(
        "zone_id", extract_geometry_text("line").alias("rectangle")
    )
    return spark.sql(
        """
        SELECT 'rangequery' AS query_name, point_id, CAST(NULL AS BIGINT) AS zone_id
        FROM {points} WHERE ST_Contains(:rectangle, point)
        UNION ALL
        SELECT 'distancequery', point_id, NULL
        FROM {points} WHERE ST_Within(point, :centre, :distance)
        UNION ALL
        SELECT 'rangejoinquery', point_id, zone_id FROM {pairs}
        """,
        args={"rectangle": rectangle, "centre": centre, "distance": float(distance)},
        points=points,
        pairs=spark.sql(RANGE_JOIN_SQL, boxes=zones, points=points),
    )


def tiled_point_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    tile_width: float = 5.0,
    rectangle: str = DEFAULT_RECTANGLE,
    centre: str = DEFAULT_CENTRE,
    distance: float = DEFAULT_RADIUS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the points partitioned by tile, then run a range and a distance query with tile pruning."""
    store = TiledPoints(Dataset(spark, resolve_output_folder(spark, output_dir)))
    store.create(_read_points(spark, data_dir), tile_width)
    query_results = {
        "rangequery": store.range_query(Box.parse(rectangle)),
        "distancequery": store.distance_query(Point.parse(centre), distance),
    }
    return union_by_name(
        result_df.select(lit(name).alias("query_name"), "point_id", "tile_x", "tile_y")
        for name, result_df in query_results.items()
    )


def rectangle_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point count and density per rectangle, including empty rectangles."""
    return containment.box_densities(
        _read_rectangles(spark, data_dir), _read_points(spark, data_dir), "rect_id"
    )


def rectangle_overlap_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of rectangles that overlap or touch, with their intersection area."""
    return containment.overlap_join(_read_rectangles(spark, data_dir), "rect_id")


def pickups_near_points(
    spark: SparkSession, data_dir: str, *, distance: float = 0.002
) -> DataFrame:
    """Count the taxi pickups within ``distance`` of each landmark, omitting landmarks with none."""
    pickups = records.get_valid_trip_points(read_table(spark, data_dir, "trips"))
    counts = proximity.count_nearby(_read_points(spark, data_dir), pickups, distance)
    return counts.select("point_id", col("points").alias("pickups"))


def nearest_points(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Find each point's ``count`` nearest neighbours, excluding itself, with no distance limit."""
    return nearest.nearest_points(_read_points(spark, data_dir), count)


def point_density_clusters(
    spark: SparkSession, data_dir: str, *, distance: float = 0.05, min_points: int = 5
) -> DataFrame:
    """Cluster the points by density (DBSCAN) and label unclustered points as noise."""
    return clusters.density_clusters(
        _read_points(spark, data_dir), distance, min_points
    )
