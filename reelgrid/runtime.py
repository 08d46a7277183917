"""Session utilities shared by all jobs: shared storage, lineage truncation and size estimates."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from reelgrid import files
from reelgrid.bucketing import MAX_BUCKETS, BucketSpec

# Minimum bytes per task when ``choose_num_partitions`` scales beyond one task per core.
MIN_TASK_BYTES = 1 << 20

Item = TypeVar("Item")
Result = TypeVar("Result")

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def _create_warehouse_folder(spark: SparkSession) -> str:
    """Create a folder in the session's warehouse that is deleted when the application exits."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith("file:") and not re.fullmatch(
        r"local(\[.*\])?", spark.sparkContext.master
    ):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    folder = f"{warehouse}/reelgrid-{uuid.uuid4().hex}"
    fs, hadoop_path = files.get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder all executors can reach: ``spark.checkpoint.dir``, or else one in the warehouse."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured_dir or _create_warehouse_folder(spark))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _new_folder(spark: SparkSession, prefix: str) -> str:
    return f"{get_shared_folder(spark)}/reelgrid/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new output path in the shared folder."""
    return _new_folder(spark, "output") if output_dir is None else str(output_dir)


def _register_folder_cleanup(spark: SparkSession, folder: str) -> None:
    """Schedule a new folder for deletion when its ``scratch_scope`` ends, or on exit if unscoped."""
    scoped_folders = _scoped_folders.get()
    if scoped_folders is None:
        fs, hadoop_path = files.get_filesystem_and_path(spark, folder)
        fs.deleteOnExit(hadoop_path)
    else:
        scoped_folders.append(folder)


def create_scratch_path(spark: SparkSession) -> str:
    """Return a path for intermediate files in a new shared folder, cleaned up by ``scratch_scope``."""
    folder = _new_folder(spark, "scratch")
    fs, hadoop_path = files.get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    _register_folder_cleanup(spark, folder)
    return f"{folder}/data"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute ``rows`` once into a scratch table that survives executor loss.

    Downstream plans get accurate size statistics and column pruning.
    """
    folder = create_scratch_path(rows.sparkSession)
    rows.write.partitionBy(*partition_by).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Materialize a large DataFrame bucketed by ``key``, so joins and aggregations on it avoid a shuffle."""
    spark = rows.sparkSession
    folder = create_scratch_path(spark)
    bucket_spec = BucketSpec(min(get_shuffle_partitions(spark), MAX_BUCKETS), (key,))
    bucket_spec.write(rows, folder)
    return bucket_spec.read(spark, [folder], rows.schema)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        # Restore only if this block changed the value; another thread's block may have set it first.
        if previous_value != value:
            spark.conf.set(name, previous_value)


def shuffle_cleanup_scope(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files after each action in the block instead of waiting for garbage collection."""
    return session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables and checkpoints on exit, so long-running streams don't leak them."""
    scoped_folders: list[str] = []
    token = _scoped_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in scoped_folders:
            fs, hadoop_path = files.get_filesystem_and_path(spark, folder)
            fs.delete(hadoop_path, True)


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and clean up its intermediate tables and shuffle files."""
    folder = create_scratch_path(spark)
    with scratch_scope(spark), shuffle_cleanup_scope(spark):
        df = build_df()
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike ``materialize``, this preserves exact partitioning and row order."""
    get_shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    _register_folder_cleanup(
        rows.sparkSession,
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
    )
    return checkpointed_df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    return max(
        spark._jconf.numShufflePartitions(), spark.sparkContext.defaultParallelism
    )


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jconf.autoBroadcastJoinThreshold()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses file sizes for scans and overestimates joins."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def choose_num_partitions(rows: DataFrame) -> int:
    """Choose a partition count by data size, between one per core and the shuffle partition count."""
    spark = rows.sparkSession
    partitions_by_size = min(
        estimated_bytes(rows) // MIN_TASK_BYTES, get_shuffle_partitions(spark)
    )
    return max(partitions_by_size, spark.sparkContext.defaultParallelism)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is within the session's broadcast threshold.

    The estimate ignores rows added by ``explode``, so materialize exploded DataFrames first.
    """
    return estimated_bytes(rows) <= broadcast_limit(rows.sparkSession)


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def side_by_side(spark: SparkSession, *actions: Callable[[], Result]) -> list[Result]:
    """Run zero-argument callables concurrently using ``run_in_parallel``."""
    return run_in_parallel(spark, lambda action: action(), actions)
