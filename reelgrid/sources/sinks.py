"""Write results as plain Parquet tables that other tools can read."""

from __future__ import annotations

from pyspark.sql import DataFrame


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_named_table(rows: DataFrame, name: str, path: str) -> DataFrame:
    """Overwrite the catalog table ``name``, stored at ``path``, and read it back."""
    rows.write.saveAsTable(name, format="parquet", mode="overwrite", path=path)
    return rows.sparkSession.table(name)


def save_view(rows: DataFrame, name: str) -> DataFrame:
    """Register ``rows`` as a session-scoped temporary view without writing any data."""
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)
