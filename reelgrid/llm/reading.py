"""Read text tables, whose rows are far more expensive to process than to scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelgrid.runtime import MIN_TASK_BYTES, estimated_bytes, materialize
from reelgrid.sources.tables import read_table


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a raw table, repartitioning it if needed to use the available cores.

    A single file that fits in one input split often has only one row group, which Spark assigns to one
    task. Such a file is repartitioned and materialized first. Any other table is read in place.
    """
    df = read_table(spark, data_dir, name)
    size_bytes = estimated_bytes(df)
    num_partitions = min(
        size_bytes // MIN_TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    if (
        num_partitions > 1
        and size_bytes <= spark._jconf.filesMaxPartitionBytes()
        and len(df.inputFiles()) == 1
    ):
        return materialize(df.repartition(num_partitions))
    return df
