"""Jobs on taxi trip records. Records are not deduplicated, and timestamps have no time zone.

Jobs that read text files restore them from the data directory unless input paths are given.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, dayofyear, lit, struct

from reelgrid import tasks
from reelgrid.operators import (
    centres,
    forecast,
    frequent,
    grid,
    hotspots,
    tiles,
    trends,
    zones,
)
from reelgrid.operators.grid import AXES, CITY_MONTH_CUBE, STREET_YEAR_CUBE, Cube
from reelgrid.operators.hotspots import SIGNIFICANCE_THRESHOLD
from reelgrid.operators.relational import union_by_name
from reelgrid.runtime import run_in_parallel, resolve_output_folder
from reelgrid.sources import records
from reelgrid.sources.archive import restore_files
from reelgrid.sources.tables import read_table
from reelgrid.sources.text import read_lines


def _read_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trips that have a valid pickup point."""
    return records.get_valid_trip_points(read_table(spark, data_dir, "trips")).select(
        "trip_id", "x", "y"
    )


def _read_timed_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trips that have a valid pickup point and time."""
    pickups = records.get_timed_pickups(read_table(spark, data_dir, "trips"))
    return pickups.select("trip_id", "pickup_time", "x", "y")


def _read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.boxes(read_table(spark, data_dir, "zones"))


def _compute_getis_ord_scores(
    spark: SparkSession, data_dir: str, cube: Cube
) -> DataFrame:
    return grid.getis_ord(cell_counts(spark, data_dir, cube=cube), cube)


def hot_zones(
    spark: SparkSession,
    data_dir: str,
    *,
    trips_path: str | None = None,
    zones_path: str | None = None,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Count pickups per zone from text files, and write the zones to a CSV in lexicographic order."""
    trips_path = trips_path or restore_files(spark, data_dir, "trips")
    zones_path = zones_path or restore_files(spark, data_dir, "zones")
    output_path = f"{resolve_output_folder(spark, output_dir)}/hot_zones"
    return tasks.write_hot_zones(
        spark, output_path, trips_path, zones_path, strict=strict
    )


def hot_cells(
    spark: SparkSession,
    data_dir: str,
    *,
    trips_path: str | None = None,
    cube: Cube = CITY_MONTH_CUBE,
    count: int = 50,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Find the hottest space-time cells from text files, and write them to a CSV by descending score."""
    trips_path = trips_path or restore_files(spark, data_dir, "trips")
    output_path = f"{resolve_output_folder(spark, output_dir)}/hot_cells"
    return tasks.write_hot_cells(
        spark, output_path, trips_path, cube=cube, count=count, strict=strict
    )


def hotspot_task_run(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run both hot-spot analyses as a task list over text files, and read back the output lines."""
    trips_path, zones_path = (
        restore_files(spark, data_dir, name) for name in ("trips", "zones")
    )
    task_args = [
        "hotzoneanalysis",
        trips_path,
        zones_path,
        "hotcellanalysis",
        trips_path,
    ]
    completed_tasks = tasks.run_tasks(
        spark, f"{resolve_output_folder(spark, output_dir)}/task", task_args
    )

    def read_task_output(task_no: int) -> DataFrame:
        return read_lines(
            spark, completed_tasks[task_no].output, number_as="line_no"
        ).select(
            lit(task_no).alias("task_no"),
            lit(completed_tasks[task_no].name).alias("task_name"),
            col("line_no").cast("int"),
            "line",
        )

    return union_by_name(
        run_in_parallel(spark, read_task_output, range(len(completed_tasks)))
    )


def assign_cells(
    spark: SparkSession, data_dir: str, *, cube: Cube = CITY_MONTH_CUBE
) -> DataFrame:
    """Assign each pickup to a space-time cell and flag whether that cell is inside ``cube``."""
    return grid.assign_cells(_read_timed_pickups(spark, data_dir), cube).select(
        "trip_id",
        *AXES,
        dayofyear("pickup_time").alias("day_of_year"),
        coalesce(cube.holds(), lit(False)).alias("in_cube"),
    )


def clip_to_cube(
    spark: SparkSession, data_dir: str, *, cube: Cube = CITY_MONTH_CUBE
) -> DataFrame:
    """Return the pickups included in the hot-cell analysis, with their cell coordinates."""
    return grid.clip_to_cube(_read_timed_pickups(spark, data_dir), cube).select(
        "trip_id", *AXES
    )


def cell_counts(
    spark: SparkSession, data_dir: str, *, cube: Cube = CITY_MONTH_CUBE
) -> DataFrame:
    """Count the pickups in each non-empty cell of the cube."""
    return grid.cell_counts(_read_timed_pickups(spark, data_dir), cube)


def cell_moments(
    spark: SparkSession, data_dir: str, *, cube: Cube = CITY_MONTH_CUBE
) -> DataFrame:
    """Compute the mean and standard deviation of pickups per cell over the whole cube."""
    return grid.cell_moments(cell_counts(spark, data_dir, cube=cube), cube)


def neighbourhood_sums(
    spark: SparkSession, data_dir: str, *, cube: Cube = CITY_MONTH_CUBE
) -> DataFrame:
    """Sum pickups over each non-empty cell and its neighbours to smooth demand across space and time."""
    return grid.neighbourhood_sums(cell_counts(spark, data_dir, cube=cube), cube)


def getis_ord_scores(
    spark: SparkSession, data_dir: str, *, cube: Cube = CITY_MONTH_CUBE
) -> DataFrame:
    """Compute the neighbourhood sum, neighbour count and Getis-Ord score of each non-empty cell."""
    return _compute_getis_ord_scores(spark, data_dir, cube).select(
        *AXES, "pickups", "block_pickups", "neighbours", "g"
    )


def getis_ord_standard(
    spark: SparkSession, data_dir: str, *, cube: Cube = CITY_MONTH_CUBE
) -> DataFrame:
    """Compute the standard Gi* score of every cell in the cube, including empty cells."""
    counts = grid.with_empty_cells(cell_counts(spark, data_dir, cube=cube), cube)
    scores = grid.getis_ord(counts, cube, textbook=True)
    return scores.select(*AXES, "pickups", "block_pickups", "block_cells", "g")


def getis_ord_fine_grid(
    spark: SparkSession, data_dir: str, *, cube: Cube = STREET_YEAR_CUBE
) -> DataFrame:
    """Compute street-level scores for a full year without materializing the 120 million empty cells."""
    return _compute_getis_ord_scores(spark, data_dir, cube).select(
        *AXES, "pickups", "g"
    )


def hot_cells_by_month(
    spark: SparkSession, data_dir: str, *, cube: Cube = CITY_MONTH_CUBE, count: int = 50
) -> DataFrame:
    """Return the hottest cells per calendar month, scoring each month separately."""
    return hotspots.hottest_cells_by_month(
        _read_timed_pickups(spark, data_dir), cube, count
    )


def persistent_hot_spots(
    spark: SparkSession,
    data_dir: str,
    *,
    cube: Cube = CITY_MONTH_CUBE,
    threshold: float = SIGNIFICANCE_THRESHOLD,
) -> DataFrame:
    """Count the total and consecutive days on which each location is a hot spot."""
    return hotspots.persistent_hot_spots(
        _compute_getis_ord_scores(spark, data_dir, cube), threshold
    )


def hot_cells_in_zones(
    spark: SparkSession,
    data_dir: str,
    *,
    cube: Cube = CITY_MONTH_CUBE,
    threshold: float = SIGNIFICANCE_THRESHOLD,
) -> DataFrame:
    """Return the zones that contain statistically significant hot cells, with their scores."""
    scores = _compute_getis_ord_scores(spark, data_dir, cube)
    return hotspots.hot_cells_in_zones(
        scores, _read_zones(spark, data_dir), cube, threshold
    )


def hot_regions(
    spark: SparkSession,
    data_dir: str,
    *,
    cube: Cube = CITY_MONTH_CUBE,
    threshold: float = SIGNIFICANCE_THRESHOLD,
) -> DataFrame:
    """Merge adjacent hot cells into connected space-time regions."""
    return hotspots.hot_regions(
        _compute_getis_ord_scores(spark, data_dir, cube), cube, threshold
    )


def hot_zones_by_day(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the top zones by pickup count for each calendar day."""
    return zones.busiest_zones_by_day(
        _read_zones(spark, data_dir), _read_timed_pickups(spark, data_dir), count
    )


def pickups_outside_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickups that fall outside every zone and are therefore excluded from zone counts."""
    return zones.find_pickups_outside_zones(
        _read_zones(spark, data_dir), _read_pickups(spark, data_dir)
    )


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips for each origin-destination pair of zones."""
    trip_endpoints = records.get_trip_endpoints(read_table(spark, data_dir, "trips"))
    return zones.zone_flows(_read_zones(spark, data_dir), trip_endpoints)


def approx_hot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per zone in a single pass. Trips are not sampled, so counts are exact at any scale."""
    return zones.zone_pickups(
        _read_zones(spark, data_dir), _read_pickups(spark, data_dir)
    )


def approx_busiest_pickup_points(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.0001
) -> DataFrame:
    """Find frequently occurring pickup coordinates, such as taxi ranks and default GPS positions."""
    frequent_locations = frequent.find_frequent_locations(
        _read_pickups(spark, data_dir), min_share
    )
    return frequent_locations.withColumnRenamed("points", "pickups")


def pickup_quadtree_partition(
    spark: SparkSession, data_dir: str, *, parts: int = 100, max_depth: int = 20
) -> DataFrame:
    """Partition pickups into quadtree tiles, subdividing dense areas to limit each tile's share."""
    leaf_tiles = tiles.quadtree_tiles(_read_pickups(spark, data_dir), parts, max_depth)
    return leaf_tiles.withColumnRenamed("points", "pickups")


def pickup_centres(
    spark: SparkSession, data_dir: str, *, cube: Cube = CITY_MONTH_CUBE, count: int = 20
) -> DataFrame:
    """Find demand centres by running k-means on the pickup locations in the cube."""
    pickups = _read_timed_pickups(spark, data_dir).withColumn("place", struct("x", "y"))
    locations = grid.clip_to_cube(pickups, cube).select("place.*")
    return centres.fit_kmeans(locations, count).withColumnRenamed("points", "pickups")


def cell_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: str = "2011-01-01",
    last_day: str = "2011-03-24",
    horizon: int = 7,
    cube: Cube = CITY_MONTH_CUBE,
) -> DataFrame:
    """Return forecast and actual daily pickups per spatial cell for the days after the training period."""
    training_period = map(date.fromisoformat, (first_day, last_day))
    return forecast.forecast_demand(
        _read_timed_pickups(spark, data_dir), *training_period, horizon, cube
    )


def cell_demand_trends(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: str = "2011-01-01",
    last_day: str = "2011-03-31",
    cube: Cube = CITY_MONTH_CUBE,
) -> DataFrame:
    """Detect rising or falling demand at each location, controlling for weekly seasonality."""
    period = map(date.fromisoformat, (first_day, last_day))
    return trends.demand_trends(_read_timed_pickups(spark, data_dir), *period, cube)
