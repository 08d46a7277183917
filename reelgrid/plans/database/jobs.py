"""Jobs for the seven movie tables and their integrity constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reelgrid.operators import integrity, upsert
from reelgrid.runtime import resolve_output_folder
from reelgrid.sources import records
from reelgrid.sources.batches import changed_batches
from reelgrid.sources.dataset import Dataset
from reelgrid.sources.tables import read_table

FACT_TABLES = ("ratings", "tags", "hasagenre")
_ID_COLUMNS = ["userid", "movieid", "tagid", "genreid"]

# Rows that ``cascade_delete`` removes by default.
DEFAULT_DELETE_CONDITIONS = {
    "users": "user_name = '[closed]'",
    "movies": "startswith(title, '[withdrawn]')",
    "taginfo": "tag_text = 'spam'",
    "genres": "genre_name = 'Horror'",
}


def _read_tables_by_name(
    spark: SparkSession, data_dir: str, table_names=integrity.MOVIE_CONSTRAINTS
) -> integrity.Tables:
    return {name: read_table(spark, data_dir, name) for name in table_names}


def movie_database_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the movie tables with all constraints enforced, and return rejected row counts by reason."""
    target = Dataset(spark, resolve_output_folder(spark, output_dir))
    return integrity.load_database(_read_tables_by_name(spark, data_dir), target)


def check_row_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows with a null or an out-of-range rating, once per violated constraint."""
    violations_df = integrity.row_violations(
        _read_tables_by_name(spark, data_dir, FACT_TABLES)
    )
    return violations_df.select("table_name", "rule_name", *_ID_COLUMNS, "rating", "ts")


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate primary keys in each fact table."""
    duplicates_df = integrity.repeated_keys(
        _read_tables_by_name(spark, data_dir, FACT_TABLES)
    )
    return duplicates_df.select("table_name", *_ID_COLUMNS, "copies")


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings, tags and genre links that reference a missing user, movie, tag or genre."""
    orphans_df = integrity.orphans(_read_tables_by_name(spark, data_dir))
    return orphans_df.select("table_name", "column_name", *_ID_COLUMNS, "rating", "ts")


def cascade_delete(
    spark: SparkSession,
    data_dir: str,
    *,
    conditions: Mapping[str, str] = DEFAULT_DELETE_CONDITIONS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the movie tables without the matching rows and their dependents, and return deletion counts.

    ``conditions`` maps a table name to a SQL predicate that selects the rows to delete.
    """
    predicates = {table: expr(condition) for table, condition in conditions.items()}
    target = Dataset(spark, resolve_output_folder(spark, output_dir))
    return integrity.cascade_delete(
        _read_tables_by_name(spark, data_dir), predicates, target
    )


def ratings_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the log's new and changed batches into a stored table of each user's latest ratings."""
    target = Dataset(spark, resolve_output_folder(spark, output_dir))
    if not upsert.get_current_ratings_table(target).exists():
        upsert.upsert_ratings(target, read_table(spark, data_dir, "ratings"))
    with changed_batches(read_table(spark, data_dir, "rating_log"), target) as lines_df:
        upsert.upsert_ratings(target, records.ratings(lines_df))
    return (
        upsert.get_current_ratings_table(target)
        .read()
        .select("userid", "movieid", "rating", "ts")
    )
