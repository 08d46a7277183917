"""Streaming jobs for taxi trip records. No job uses a watermark, so late records are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from reelgrid.operators.grid import AXES, CITY_MONTH_CUBE, Cube, cell_counts, getis_ord
from reelgrid.operators.hotspots import SIGNIFICANCE_THRESHOLD, hottest_cells
from reelgrid.operators.upsert import UpsertTable, make_sum_combiner
from reelgrid.operators.zones import count_hourly_pickups
from reelgrid.runtime import materialize, session_setting
from reelgrid.sources import records
from reelgrid.sources.dataset import Dataset, Delivery
from reelgrid.sources.tables import TRIP_FIELDS
from reelgrid.streaming.feeds import AVAILABLE_NOW_TRIGGER, Trigger, start_foreach_batch

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def start_ingest(
    trips: DataFrame, target: Dataset, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Append deduplicated trips to the ``pickups`` table and malformed records to ``rejects``.

    Records that match on all nine fields are duplicates. A duplicate can arrive at any time, so a
    digest of every trip is kept in the RocksDB state store, on disk and off-heap. Deduplication uses
    an aggregation instead of ``dropDuplicates`` so that duplicates are combined before the shuffle.
    Malformed records pass through the aggregation individually, which avoids reading the stream twice.
    """
    parsed = records.parse_pickup_time(
        records.parse_trip_point(trips)
    ).withColumnsRenamed({"pickup_time": "time", "pickup_time_text": "pickup_time"})
    reason = when(~col("valid"), "bad_point").when(isnull("time"), "bad_time")
    digest = unhex(sha2(to_json(array(*TRIP_FIELDS)), 256))
    rejected_record = when(
        reason.isNotNull(), struct(*trips.columns, reason.alias("reason"))
    )

    # In a stream, current_timestamp() is the micro-batch timestamp, which is unchanged on replay.
    deduplicated = (
        parsed.withColumn("batch_time", current_timestamp())
        .groupBy(digest.alias("digest"), rejected_record.alias("reject"))
        .agg(
            F.min("time").alias("pickup_time"),
            F.min("x").alias("x"),
            F.min("y").alias("y"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )

    def append_new_records(batch_df: DataFrame, batch_id: Delivery) -> None:
        new_df = batch_df.filter("is_new").select(
            "pickup_time", "x", "y", "reject", isnull("reject").alias("accepted")
        )
        # Partition so that each append reads only its own rows. Spark falls back to sorting when a task's
        # open files reach this limit, so set it one above the two files that each task writes.
        with session_setting(batch_df.sparkSession, _MAX_FILE_WRITERS_KEY, "3"):
            new_df = materialize(new_df, partition_by=["accepted"])
        with target.change(batch_id) as transaction:
            transaction.append(
                "pickups", new_df.filter("accepted").select("pickup_time", "x", "y")
            )
            transaction.append(
                "rejects", new_df.filter("NOT accepted").select("reject.*")
            )

    with session_setting(target.spark, _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER):
        return start_foreach_batch(
            deduplicated, target, append_new_records, trigger, "update"
        )


def zone_hours(target: Dataset) -> UpsertTable:
    """Return the upsert table with columns ``zone_id, hour_start, pickups``."""
    return UpsertTable(
        target, "zone_hours", ["zone_id", "hour_start"], make_sum_combiner("pickups")
    )


def start_zone_hourly_counts(
    trips: DataFrame,
    zones: DataFrame,
    target: Dataset,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Add each micro-batch's pickups to the stored counts per zone and hour, including past hours."""

    def upsert_counts(batch_df: DataFrame, batch_id: Delivery) -> None:
        with target.change(batch_id) as transaction:
            zone_hours(target).merge(transaction, count_hourly_pickups(zones, batch_df))

    return start_foreach_batch(
        records.get_timed_pickups(trips).select("pickup_time", "x", "y"),
        target,
        upsert_counts,
        trigger,
    )


def start_hot_cells(
    trips: DataFrame,
    target: Dataset,
    cube: Cube = CITY_MONTH_CUBE,
    count: int = 50,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Overwrite the ``hot_cells`` table after each micro-batch.

    The state holds one count per cell, so its size is bounded by the cube. Every cell is rescored on
    each batch because any new trip changes the mean, and therefore every score.
    """

    def write_top_cells(counts: DataFrame, batch_id: Delivery) -> None:
        with target.change(batch_id) as transaction:
            transaction.replace(
                "hot_cells", hottest_cells(getis_ord(materialize(counts), cube), count)
            )

    return start_foreach_batch(
        cell_counts(records.get_timed_pickups(trips), cube),
        target,
        write_top_cells,
        trigger,
        "complete",
    )


def start_hot_cell_alerts(
    trips: DataFrame,
    target: Dataset,
    cube: Cube = CITY_MONTH_CUBE,
    threshold: float = SIGNIFICANCE_THRESHOLD,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append to ``alerts`` when a cell's score crosses ``threshold``, and keep current hot cells in ``active``.

    Each alert contains the micro-batch's ``batch_no``, an ``action`` (``raised`` or ``withdrawn``), and
    the cell's coordinates, pickup count and score as of that batch.
    """

    def write_alerts(counts: DataFrame, batch_id: Delivery) -> None:
        scores = getis_ord(materialize(counts), cube).select(*AXES, "pickups", "g")
        active = (
            target.read("active") if target.has_table("active") else scores.limit(0)
        )
        previous_hot_cells = active.select(*AXES, lit(True).alias("was_hot"))
        cells = materialize(
            scores.withColumn("is_hot", col("g") >= threshold)
            .join(previous_hot_cells, AXES, "left")
            .fillna(False)
            .filter("is_hot OR was_hot")
        )
        action = when(col("is_hot"), "raised").otherwise("withdrawn")
        alerts = cells.filter("is_hot != was_hot").select(
            lit(batch_id.number).alias("batch_no"),
            action.alias("action"),
            *scores.columns,
        )
        with target.change(batch_id) as transaction:
            transaction.append("alerts", alerts)
            transaction.replace(
                "active", cells.filter("is_hot").select(*scores.columns)
            )

    counts = cell_counts(records.get_timed_pickups(trips), cube)
    return start_foreach_batch(counts, target, write_alerts, trigger, "complete")
