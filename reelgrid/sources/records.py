"""Parse raw lines and records into typed rows.

The ``parse_*`` functions add typed columns and a boolean ``valid`` to every row. The others return
only valid rows or, in strict mode, fail on the first invalid row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    raise_error,
    struct,
    when,
)

from reelgrid.functions import parsing


def _expand_struct(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating it once per row.

    With a plain projection, Spark would duplicate the parsing in every downstream filter on those
    fields. A generator blocks that predicate pushdown, which makes these scans several times faster.
    """
    return df.select("*", inline(array(struct_column)))


def assert_condition(
    df: DataFrame, condition: Column, record_type: str, raw_column: str
) -> DataFrame:
    """Fail the job on any row that violates ``condition``, even if it is filtered out downstream."""
    message = concat(
        lit(f"malformed {record_type}: "), coalesce(raw_column, lit("null"))
    )
    validated_row = when(condition, struct(*df.columns)).otherwise(raise_error(message))
    return df.select(inline(array(validated_row)))


def _filter_valid_rows(
    df: DataFrame, strict: bool, record_type: str, raw_column: str
) -> DataFrame:
    valid_df = (
        assert_condition(df, col("valid"), record_type, raw_column)
        if strict
        else df.filter("valid")
    )
    return valid_df.drop("valid", raw_column)


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse ``userid, movieid, rating, ts`` from ``line``. The rating range is not validated."""
    df = _expand_struct(lines, parsing.parse_rating_line(col("line")))
    has_valid_integers = isnotnull("userid") & isnotnull("movieid") & isnotnull("ts")
    return df.withColumn("valid", has_valid_integers & parsing.all_finite("rating"))


def parse_points(lines: DataFrame) -> DataFrame:
    """Parse ``x, y`` from the first field of ``line``."""
    df = _expand_struct(
        lines,
        parsing.parse_coordinates(parsing.extract_geometry_text("line"), ["x", "y"]),
    )
    return df.withColumn("valid", parsing.all_finite("x", "y"))


def parse_boxes(lines: DataFrame) -> DataFrame:
    """Extract the first field of ``line`` as ``rectangle`` and parse its min/max bounds."""
    corner_columns = ["x1", "y1", "x2", "y2"]
    df = lines.withColumn("rectangle", parsing.extract_geometry_text("line"))
    df = _expand_struct(df, parsing.parse_coordinates(col("rectangle"), corner_columns))
    return df.withColumns(
        {
            "xmin": least("x1", "x2"),
            "ymin": least("y1", "y2"),
            "xmax": greatest("x1", "x2"),
            "ymax": greatest("y1", "y2"),
            "valid": parsing.all_finite(*corner_columns),
        }
    ).drop(*corner_columns)


def parse_trip_point(
    trips_df: DataFrame, point_column: str = "pickup_point"
) -> DataFrame:
    """Parse ``x, y`` from one of a trip's ``(x,y)`` columns."""
    df = trips_df.withColumn("_bare", parsing.strip_parentheses(point_column))
    df = _expand_struct(df, parsing.parse_coordinates(col("_bare"), ["x", "y"])).drop(
        "_bare"
    )
    return df.withColumn("valid", parsing.all_finite("x", "y"))


def parse_pickup_time(trips_df: DataFrame) -> DataFrame:
    """Parse ``pickup_time`` (null if invalid), keeping the raw string as ``pickup_time_text``."""
    df = trips_df.withColumnRenamed("pickup_time", "pickup_time_text")
    pickup_time = parsing.parse_local_time(col("pickup_time_text"))
    return _expand_struct(df, struct(pickup_time.alias("pickup_time")))


def ratings(lines: DataFrame, strict: bool = False) -> DataFrame:
    return _filter_valid_rows(parse_ratings(lines), strict, "rating line", "line")


def points(lines: DataFrame, strict: bool = False) -> DataFrame:
    return _filter_valid_rows(parse_points(lines), strict, "point", "line")


def boxes(lines: DataFrame, strict: bool = False) -> DataFrame:
    return _filter_valid_rows(parse_boxes(lines), strict, "rectangle", "line")


def get_valid_trip_points(
    trips_df: DataFrame, point_column: str = "pickup_point", strict: bool = False
) -> DataFrame:
    """Return trips with a valid point in ``point_column``. Timestamps are not validated."""
    return _filter_valid_rows(
        parse_trip_point(trips_df, point_column), strict, "trip point", point_column
    )


def get_timed_pickups(trips_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return trips with both a valid pickup point and a valid pickup time."""
    df = parse_pickup_time(get_valid_trip_points(trips_df, strict=strict))
    df = df.withColumn("valid", isnotnull("pickup_time"))
    return _filter_valid_rows(df, strict, "pickup time", "pickup_time_text")


def get_trip_endpoints(trips_df: DataFrame) -> DataFrame:
    """Return trips with valid pickup and dropoff points, as ``from_x, from_y`` and ``to_x, to_y``."""
    for prefix, point_column in (("from", "pickup_point"), ("to", "dropoff_point")):
        trips_df = get_valid_trip_points(trips_df, point_column).withColumnsRenamed(
            {"x": f"{prefix}_x", "y": f"{prefix}_y"}
        )
    return trips_df
