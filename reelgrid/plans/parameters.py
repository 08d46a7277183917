"""Parameter defaults shared across job packages."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reelgrid.sources.tables import read_table


def resolve_user_id(
    spark: SparkSession, data_dir: str, userid: int | None
) -> int | None:
    """Return ``userid`` if given, else the smallest user ID, or ``None`` if there are no users."""
    if userid is not None:
        return userid
    return read_table(spark, data_dir, "users").agg(F.min("userid")).first()[0]
