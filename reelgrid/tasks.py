"""Run a list of spatial tasks from text files to numbered output folders.

usage: python -m reelgrid.tasks OUTPUT TASK [PARAMETER ...] [TASK [PARAMETER ...] ...]

    rangequery         POINTS x1,y1,x2,y2
    rangejoinquery     POINTS RECTANGLES
    distancequery      POINTS x,y DISTANCE
    distancejoinquery  POINTS POINTS DISTANCE
    hotzoneanalysis    TRIPS ZONES
    hotcellanalysis    TRIPS

Task names are case-insensitive and may repeat. Task n (zero-based) overwrites the folder OUTPUTn.
The four queries write their name and their result count; the two analyses write their report.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Collection, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    lit,
    posexplode,
    regexp_replace,
    struct,
    to_csv,
    zeroifnull,
)

from reelgrid.functions.geometry import BOX_COLUMNS, Box, Point
from reelgrid.operators import containment, hotspots, proximity, zones
from reelgrid.operators.grid import AXES, CITY_MONTH_CUBE, Cube, cell_counts, getis_ord
from reelgrid.runtime import run_in_parallel, materialize
from reelgrid.sources import records
from reelgrid.sources.text import overwrite_report, read_lines, read_trip_records


def write_hot_zones(
    spark: SparkSession,
    output: str,
    trips_path: str,
    zones_path: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write each zone's quoted text and pickup count to a single CSV file and return the report.

    Double quotes and backslashes in the zone text are backslash-escaped in the file.
    """
    pickups_df = records.get_valid_trip_points(
        read_trip_records(spark, trips_path), strict=strict
    )
    report_df = zones.hot_zones(
        records.boxes(read_lines(spark, zones_path), strict), pickups_df
    )
    escaped_zone = regexp_replace("rectangle", r'["\\]', r"\\$0")
    overwrite_report(
        report_df, format_string('"%s",%d', escaped_zone, "noofpoints"), output
    )
    return report_df


def write_hot_cells(
    spark: SparkSession,
    output: str,
    trips_path: str,
    *,
    cube: Cube = CITY_MONTH_CUBE,
    count: int = 50,
    with_score: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Write ``x,y,z`` of the top cells by Getis-Ord score to a single CSV file and return the report."""
    pickups_df = records.get_timed_pickups(read_trip_records(spark, trips_path), strict)
    columns = [*AXES, "g"] if with_score else AXES
    top_cells_df = hotspots.hottest_cells(
        getis_ord(cell_counts(pickups_df, cube), cube), count
    )
    report_df = materialize(top_cells_df.select("position", *columns))
    overwrite_report(report_df, to_csv(struct(*columns)), output)
    return report_df


def _read_points(spark: SparkSession, path: str) -> DataFrame:
    return records.points(read_lines(spark, path))


def _count_range(spark: SparkSession, points: str, box: Box) -> DataFrame:
    return containment.range_query(_read_points(spark, points), box).agg(F.count("*"))


def _count_distance(
    spark: SparkSession, points: str, centre: Point, limit: float
) -> DataFrame:
    return proximity.distance_query(_read_points(spark, points), centre, limit).agg(
        F.count("*")
    )


def _count_range_join(spark: SparkSession, points: str, rectangles: str) -> DataFrame:
    boxes_df = records.boxes(read_lines(spark, rectangles)).select(*BOX_COLUMNS)
    return containment.count_in_boxes(boxes_df, _read_points(spark, points)).agg(
        zeroifnull(F.sum("points"))
    )


def _count_distance_join(
    spark: SparkSession, left: str, right: str, limit: float
) -> DataFrame:
    counts_df = proximity.count_nearby(
        _read_points(spark, left), _read_points(spark, right), limit
    )
    return counts_df.agg(zeroifnull(F.sum("points")))


class _TaskSpec(NamedTuple):
    """Task definition: the function to run and a parser for each command-line parameter."""

    function: Callable[..., DataFrame]
    parsers: tuple[Callable[[str], Any], ...]
    is_count: bool


_TASK_SPECS = {
    "rangequery": _TaskSpec(_count_range, (str, Box.parse), is_count=True),
    "rangejoinquery": _TaskSpec(_count_range_join, (str, str), is_count=True),
    "distancequery": _TaskSpec(
        _count_distance, (str, Point.parse, float), is_count=True
    ),
    "distancejoinquery": _TaskSpec(
        _count_distance_join, (str, str, float), is_count=True
    ),
    "hotzoneanalysis": _TaskSpec(write_hot_zones, (str, str), is_count=False),
    "hotcellanalysis": _TaskSpec(write_hot_cells, (str,), is_count=False),
}


class Task(NamedTuple):
    name: str
    parameters: list
    output: str


def split_task_args(
    args: Sequence[str], task_names: Collection[str]
) -> list[tuple[str, list[str]]]:
    """Split ``args`` into (task name, parameters) pairs, matching ``task_names`` case-insensitively."""
    starts = [i for i, arg in enumerate(args) if arg.lower() in task_names]
    if args and 0 not in starts:
        raise ValueError(
            f"unknown task {args[0]!r}; the tasks are {', '.join(task_names)}"
        )
    return [
        (args[i], list(args[i + 1 : stop]))
        for i, stop in zip(starts, [*starts[1:], len(args)])
    ]


def parse_tasks(output: str, args: Sequence[str]) -> list[Task]:
    """Parse command-line arguments into tasks, raising ``ValueError`` for an invalid name or parameter."""
    tasks = []
    for index, (name, raw_params) in enumerate(split_task_args(args, _TASK_SPECS)):
        parsers = _TASK_SPECS[name.lower()].parsers
        if len(raw_params) != len(parsers):
            raise ValueError(
                f"{name} takes {len(parsers)} parameter(s) before the next known task, got {raw_params}"
            )
        parameters = [parse(arg) for parse, arg in zip(parsers, raw_params)]
        tasks.append(Task(name, parameters, f"{output}{index}"))
    return tasks


def _run_task(spark: SparkSession, task: Task) -> None:
    spec = _TASK_SPECS[task.name.lower()]
    if not spec.is_count:
        spec.function(spark, task.output, *task.parameters)
        return
    count_df = spec.function(spark, *task.parameters).toDF("count")
    lines = array(lit(task.name), col("count").cast("string"))
    overwrite_report(
        count_df.select(posexplode(lines).alias("position", "text")),
        col("text"),
        task.output,
    )


def run_tasks(spark: SparkSession, output: str, args: Sequence[str]) -> list[Task]:
    """Validate all task arguments, then run the tasks in parallel."""
    tasks = parse_tasks(output, args)
    run_in_parallel(spark, lambda task: _run_task(spark, task), tasks)
    return tasks


def main(arguments: Sequence[str]) -> None:
    if len(arguments) < 2:
        sys.exit(__doc__)
    output, *task_args = arguments
    try:
        parse_tasks(output, task_args)
    except ValueError as error:
        sys.exit(str(error))
    run_tasks(
        SparkSession.builder.appName("reelgrid tasks").getOrCreate(), output, task_args
    )


if __name__ == "__main__":
    main(sys.argv[1:])
