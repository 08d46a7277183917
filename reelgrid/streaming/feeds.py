"""File stream sources and helpers for exactly-once processing."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from reelgrid import files
from reelgrid.functions.buckets import (
    bucket_index,
    equal_width_bounds,
    require_positive_int,
)
from reelgrid.runtime import materialize, scratch_scope
from reelgrid.sources.dataset import Dataset, Delivery
from reelgrid.sources.tables import SCHEMAS

Trigger = dict[str, Any]

# Process all available data, then stop. Use ``{"processingTime": "1 minute"}`` to keep a job running.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}


def read_file_stream(
    spark: SparkSession, inbox: str, table: str, **options
) -> DataFrame:
    """Stream Parquet files recursively from ``inbox``, using the schema of a raw table.

    ``options`` are passed to Spark's file source; ``maxBytesPerTrigger`` limits the micro-batch size.
    Spark tracks the name of every file newer than ``maxFileAge``. Lower it for a high-volume source
    whose files never arrive with old modification times.
    """
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    options = {"recursiveFileLookup": True, "maxFileAge": "36500d", **options}
    return spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(inbox)


def start_foreach_batch(
    stream_df: DataFrame,
    target: Dataset,
    apply_batch: Callable[[DataFrame, Delivery], None],
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that applies each micro-batch to ``target`` exactly once.

    Spark replays any batch whose completion it didn't record. ``apply_batch`` must commit the batch ID
    atomically with its writes, so that replays are detected and skipped. The checkpoint is stored
    inside the dataset, so the two cannot be mismatched.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        batch_id = Delivery("stream", batch_number)
        if target.has_applied(batch_id):
            # Stateful operators commit their state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        with scratch_scope(target.spark):
            apply_batch(batch_df, batch_id)

    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{target.path}/stream")
        .trigger(**trigger)
        .start()
    )


def await_termination(query: StreamingQuery) -> None:
    """Wait for a query to terminate, and stop it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    history_df: DataFrame,
    arrival_column: str,
    id_column: str,
    inbox: str,
    max_batches: int,
) -> Iterator[str]:
    """Replay an archived table into a stream's inbox in batches, yielding each batch's folder.

    Rows are split into at most ``max_batches`` consecutive ranges of ``arrival_column``. Let the stream
    catch up after each batch to preserve ordering. A replay can be rerun after an interruption or when
    the history has grown: it yields the last published batch again, then publishes the rows whose
    ``id_column`` value is not in any earlier batch.
    """
    require_positive_int(max_batches, "the number of deliveries")
    spark = history_df.sparkSession
    published_folders = [
        f"{inbox}/{name}"
        for name in files.list_names(spark, inbox)
        if name.startswith("history-")
    ]
    if published_folders:
        yield published_folders[-1]
        published_df = spark.read.schema(history_df.schema).parquet(*published_folders)
        history_df = materialize(history_df.join(published_df, id_column, "left_anti"))
    min_arrival, max_arrival = history_df.agg(
        F.min(arrival_column), F.max(arrival_column)
    ).first()
    if min_arrival is None and published_folders:
        return
    bounds = (
        []
        if min_arrival is None
        else equal_width_bounds(min_arrival, max_arrival, max_batches)
    )
    split_points = sorted({math.floor(bound) for bound in bounds[1:-1]})
    for batch_index in range(len(split_points) + 1):
        batch_df = history_df.filter(
            bucket_index(col(arrival_column), split_points) == batch_index
        )
        yield publish_to_inbox(
            batch_df, inbox, f"history-{len(published_folders) + batch_index:05d}"
        )


def publish_to_inbox(df: DataFrame, inbox: str, name: str) -> str:
    """Atomically publish ``df`` as the folder ``<inbox>/<name>``, unless it already exists."""
    spark, folder = df.sparkSession, f"{inbox}/{name}"
    if not files.exists(spark, folder):
        staging_folder = f"{inbox}/.{uuid.uuid4().hex}"
        df.write.parquet(staging_folder)
        files.publish(spark, staging_folder, folder)
    return folder
