"""Schemas and readers for the raw Parquet tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The fields of a taxi record, in file order.
TRIP_FIELDS = (
    "vendor",
    "pickup_time",
    "dropoff_time",
    "passengers",
    "miles",
    "pickup_point",
    "dropoff_point",
    "payment",
    "amount",
)
TRIP_RECORD_SCHEMA = ", ".join(f"{name} string" for name in TRIP_FIELDS)

SCHEMAS = {
    "users": "userid bigint, user_name string",
    "movies": "movieid bigint, title string",
    "genres": "genreid bigint, genre_name string",
    "taginfo": "tagid bigint, tag_text string",
    "ratings": "userid bigint, movieid bigint, rating decimal(3,2), ts bigint",
    "tags": "userid bigint, movieid bigint, tagid bigint, ts bigint",
    "hasagenre": "movieid bigint, genreid bigint",
    "rating_log": "seq bigint, batch_no int, line string",
    "points": "point_id bigint, line string",
    "rectangles": "rect_id bigint, line string",
    "zones": "zone_id bigint, line string",
    "trips": f"trip_id bigint, {TRIP_RECORD_SCHEMA}",
}

# Sort key that puts ``rating_log`` lines in load order.
LOAD_ORDER_COLUMNS = ("batch_no", "seq")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or folder), using its declared schema if it has one."""
    return spark.read.load(
        f"{data_dir}/{name}.parquet", format="parquet", schema=SCHEMAS.get(name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
