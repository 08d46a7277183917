"""Parquet directories bucketed and sorted by a key, so that joins on that key avoid a shuffle.

Spark only tracks bucketing through catalog tables, so each call registers a temporary one. The table
is external: dropping it leaves the files in place, and DataFrames created from it remain usable.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, regexp_extract
from pyspark.sql.types import StructType

# Spark's default limit on the number of buckets per table.
MAX_BUCKETS = 100_000


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"reelgrid_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing into ``count`` buckets on the ``key`` columns."""

    count: int
    key: Sequence[str]

    def write(self, df: DataFrame, path: str) -> None:
        """Write bucketed Parquet without a shuffle. Each task writes one file per bucket it has rows for."""
        with _temporary_table(df.sparkSession) as table_name:
            writer = df.write.bucketBy(self.count, *self.key).sortBy(*self.key)
            writer.saveAsTable(
                table_name, format="parquet", path=path, compression="zstd"
            )

    def read(
        self, spark: SparkSession, paths: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read sibling directories as one bucketed table, so that a task reads the same bucket from each."""
        key_sql = ", ".join(
            "`" + col_name.replace("`", "``") + "`" for col_name in self.key
        )
        path_glob = f"{posixpath.dirname(paths[0])}/{{{','.join(map(posixpath.basename, paths))}}}"
        location = path_glob.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({key_sql}) SORTED BY ({key_sql}) INTO {self.count} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table_name)

    def touched_by(self, bucketed_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Prune a DataFrame returned by ``read`` to the files of the buckets that ``keys_df`` hashes to."""
        key_cols = [
            keys_df[col_name].cast(bucketed_df.schema[col_name].dataType)
            for col_name in self.key
        ]
        bucket_ids = [
            bucket
            for (bucket,) in keys_df.select(pmod(F.hash(*key_cols), lit(self.count)))
            .distinct()
            .collect()
        ]
        return bucketed_df.filter(
            regexp_extract("_metadata.file_name", r"_(\d+)\.", 1)
            .cast("int")
            .isin(bucket_ids)
        )
