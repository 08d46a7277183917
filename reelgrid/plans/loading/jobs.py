"""Jobs that load text files into tables and export results as delimited text.

Load jobs read the files at ``path``. If no path is given, they restore the files from the lines
archived in the data directory and load those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelgrid.operators import reports
from reelgrid.operators.ratings import aggregate_movie_ratings
from reelgrid.operators.relational import union_by_name
from reelgrid.runtime import resolve_output_folder
from reelgrid.sources import loaders, records, text
from reelgrid.sources.archive import restore_files
from reelgrid.sources.dataset import Dataset
from reelgrid.sources.tables import read_table, read_tables


def load_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    path: str | None = None,
    keep_ts: bool = True,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite the ratings table with the well-formed lines of ``::``-delimited files."""
    target = Dataset(spark, resolve_output_folder(spark, output_dir))
    path = path or restore_files(spark, data_dir, "rating_log")
    return loaders.load_ratings(path, target, keep_ts=keep_ts, strict=strict)


def load_points(
    spark: SparkSession,
    data_dir: str,
    *,
    path: str | None = None,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite the points table with the valid lines of tab-delimited files."""
    target = Dataset(spark, resolve_output_folder(spark, output_dir))
    return loaders.load_points(
        path or restore_files(spark, data_dir, "points"), target, strict=strict
    )


def load_rectangles(
    spark: SparkSession,
    data_dir: str,
    *,
    path: str | None = None,
    zones_path: str | None = None,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite the rectangles and zones tables with boxes whose corner order is normalized."""
    target = Dataset(spark, resolve_output_folder(spark, output_dir))

    def load_table(table: str, input_path: str | None) -> DataFrame:
        input_path = input_path or restore_files(spark, data_dir, table)
        loaded_df = loaders.load_rectangles(input_path, target, table, strict=strict)
        return loaded_df.select(lit(table).alias("table_name"), "*")

    return union_by_name(
        [load_table("rectangles", path), load_table("zones", zones_path)]
    )


def load_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    path: str | None = None,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite the pickups table with the times and locations from ``;``-delimited taxi records."""
    target = Dataset(spark, resolve_output_folder(spark, output_dir))
    return loaders.load_trips(
        path or restore_files(spark, data_dir, "trips"), target, strict=strict
    )


def append_delimited(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append the rating log's well-formed records to a CSV extract and return the full extract."""
    extract_path = f"{resolve_output_folder(spark, output_dir)}/ratings"
    ratings = records.ratings(read_table(spark, data_dir, "rating_log")).drop(
        "batch_no"
    )
    text.append_csv(ratings, extract_path)
    return spark.read.csv(extract_path, schema=ratings.schema)


def export_delimited(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Overwrite a tab-delimited dump of the average rating per title and return its contents."""
    dump_path = f"{resolve_output_folder(spark, output_dir)}/movie_averages"
    movies, ratings = read_tables(spark, data_dir, "movies", "ratings")
    averages = reports.movie_avg_rating(movies, aggregate_movie_ratings(ratings))
    text.overwrite_dump(averages, dump_path)
    return text.read_dump(spark, dump_path, averages.schema)
