"""Jobs that backfill a streaming query from historical data.

Each job replays a raw table through ``<output_dir>/inbox`` in ``deliveries`` batches and returns the
stored result. The same streaming query can then run continuously against that inbox and
``<output_dir>/result``, resuming where the backfill ended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelgrid.operators.layouts import Layout, RangeLayout, RoundRobinLayout
from reelgrid.runtime import materialize, resolve_output_folder
from reelgrid.sources import records
from reelgrid.sources.dataset import Dataset
from reelgrid.sources.tables import read_table
from reelgrid.streaming import feeds, ratings, trips

DEFAULT_NUM_BATCHES = 2

# The (arrival order column, row ID column) of each table.
_ARRIVAL_COLUMNS = {"rating_log": ("batch_no", "seq"), "trips": ("trip_id", "trip_id")}


def _backfill(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start_query: Callable[[DataFrame, Dataset], StreamingQuery],
    deliveries: int,
    output_dir: str | None,
) -> Dataset:
    output_folder = resolve_output_folder(spark, output_dir)
    inbox_path = f"{output_folder}/inbox"
    target = Dataset(spark, f"{output_folder}/result")
    for _ in feeds.replay(
        read_table(spark, data_dir, table),
        *_ARRIVAL_COLUMNS[table],
        inbox_path,
        deliveries,
    ):
        feeds.await_termination(
            start_query(feeds.read_file_stream(spark, inbox_path, table), target)
        )
    return target


def _run_streaming_inserts(
    layout_cls: type[Layout],
    spark: SparkSession,
    data_dir: str,
    num_fragments: int,
    deliveries: int,
    output_dir: str | None,
) -> DataFrame:
    def start_query(stream_df: DataFrame, target: Dataset) -> StreamingQuery:
        return ratings.start_inserts(stream_df, layout_cls(target), num_fragments)

    layout = layout_cls(
        _backfill(spark, data_dir, "rating_log", start_query, deliveries, output_dir)
    )
    return layout.fragments().select("seq", "fragment", "userid", "movieid", "rating")


def stream_range_insert(
    spark: SparkSession,
    data_dir: str,
    *,
    fragments: int = 5,
    deliveries: int = DEFAULT_NUM_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream ratings into a base table and its range-partitioned fragments, exactly once."""
    return _run_streaming_inserts(
        RangeLayout, spark, data_dir, fragments, deliveries, output_dir
    )


def stream_round_robin_insert(
    spark: SparkSession,
    data_dir: str,
    *,
    fragments: int = 5,
    deliveries: int = DEFAULT_NUM_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream ratings into round-robin fragments, preserving the round-robin position across restarts."""
    return _run_streaming_inserts(
        RoundRobinLayout, spark, data_dir, fragments, deliveries, output_dir
    )


def stream_movie_averages(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = DEFAULT_NUM_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain each movie's average rating from a stream in which users can update their ratings."""
    start_query = ratings.start_movie_averages
    target = _backfill(
        spark, data_dir, "rating_log", start_query, deliveries, output_dir
    )
    return ratings.read_movie_averages(target)


def stream_trip_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = DEFAULT_NUM_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest a stream of trips, deduplicating redelivered records and quarantining malformed ones."""
    target = _backfill(
        spark, data_dir, "trips", trips.start_ingest, deliveries, output_dir
    )
    return target.read("pickups")


def stream_zone_hourly_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = DEFAULT_NUM_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain pickup counts per zone and hour from a stream with late-arriving records."""
    zones = materialize(records.boxes(read_table(spark, data_dir, "zones")))

    def start_query(stream_df: DataFrame, target: Dataset) -> StreamingQuery:
        return trips.start_zone_hourly_counts(stream_df, zones, target)

    return trips.zone_hours(
        _backfill(spark, data_dir, "trips", start_query, deliveries, output_dir)
    ).read()


def stream_hot_cells(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = DEFAULT_NUM_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the 50 hottest cells as trips arrive, without rereading earlier trips."""
    target = _backfill(
        spark, data_dir, "trips", trips.start_hot_cells, deliveries, output_dir
    )
    return target.read("hot_cells")


def stream_hot_cell_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = DEFAULT_NUM_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Raise an alert when a cell becomes a significant hot spot, and clear it when it no longer is."""
    target = _backfill(
        spark, data_dir, "trips", trips.start_hot_cell_alerts, deliveries, output_dir
    )
    return target.read("alerts")
