"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, arrival order and restarts."""

from __future__ import annotations

import os
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit, pmod

from reelgrid.operators.layouts import RangeLayout, RoundRobinLayout
from reelgrid.plans.statements import load_statement
from reelgrid.plans.streams.jobs import stream_hot_cell_alerts, stream_range_insert
from reelgrid.runtime import get_shared_folder
from reelgrid.sources import records
from reelgrid.sources.dataset import Transaction, Dataset
from reelgrid.sources.tables import SCHEMAS, read_table
from reelgrid.streaming import feeds, ratings, trips
from tests.made_up_tables import write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_data_dir,
    count_scanned_rows,
    run_reference_sql,
    stopping_after_publishing,
    stopping_before_publishing,
)


def _run_stream_with_failures(
    dataset: Dataset, table: str, batches: list, start_query
) -> None:
    """Stream three batches, failing and restarting before the second commit and after the third."""
    inbox = f"{dataset.path}-inbox"

    def run_query() -> None:
        feeds.await_termination(
            start_query(feeds.read_file_stream(dataset.spark, inbox, table), dataset)
        )

    for batch_index, inject_failure in enumerate(
        [None, stopping_before_publishing, stopping_after_publishing]
    ):
        feeds.publish_to_inbox(batches[batch_index], inbox, f"piece-{batch_index}")
        if inject_failure:
            with inject_failure():
                run_query()
        run_query()


@pytest.fixture
def log(spark, odd_dir):
    return read_table(spark, odd_dir, "rating_log")


@pytest.fixture
def trip_pieces(spark, odd_dir):
    """Split trips into three batches by ID rather than event time, so most records arrive late."""
    return [
        read_table(spark, odd_dir, "trips").filter(pmod("trip_id", lit(3)) == i)
        for i in range(3)
    ]


def test_movie_averages_reflect_updated_and_late_ratings(dataset, log, odd_dir):
    batches = [log.filter(pmod("seq", lit(3)) == i) for i in range(3)]
    _run_stream_with_failures(
        dataset, "rating_log", batches, ratings.start_movie_averages
    )
    assert_matches_sql(
        ratings.read_movie_averages(dataset),
        load_statement("stream_movie_averages"),
        odd_dir,
    )


def test_ingest_deduplicates_across_restarts(dataset, trip_pieces, odd_dir):
    _run_stream_with_failures(dataset, "trips", trip_pieces, trips.start_ingest)
    assert_matches_sql(
        dataset.read("pickups"), load_statement("stream_trip_ingest"), odd_dir
    )
    rejects_sql = """-- uses: valid_pickups
        SELECT trip_id, if(x IS NULL, 'bad_point', 'bad_time')
        FROM trips LEFT JOIN valid_pickups p USING (trip_id) WHERE p.pickup_time IS NULL"""
    rejects_df = dataset.read("rejects").select("trip_id", "reason")
    assert_rows_equal(rejects_df, run_reference_sql(rejects_sql, odd_dir))
    assert "RocksDB" in Path(dataset.path, "stream/offsets/0").read_text()


def test_ingest_scans_each_new_record_for_only_one_output_table(
    spark, dataset, tmp_path
):
    def make_trip(trip_id, pickup_time, pickup_point):
        return (
            trip_id,
            None,
            pickup_time,
            None,
            None,
            None,
            pickup_point,
            None,
            None,
            None,
        )

    # Synthetic test data; the second list is intentionally malformed.
    noon = "2011-01-10 12:00:00"
    valid_rows = [make_trip(i % 50, noon, f"({i},1)") for i in range(100)] + [
        make_trip(None, noon, "(0,1)")
    ]
    invalid_rows = [
        make_trip(1, "never", "(1,1)"),
        make_trip(None, None, None),
        make_trip(None, None, None),
    ]
    inbox = str(tmp_path / "inbox")
    scanned_row_counts = []
    original_append = Transaction.append

    def count_and_append(transaction, table, df):
        scanned_row_counts.append(count_scanned_rows(df))
        original_append(transaction, table, df)

    with patch.object(Transaction, "append", count_and_append):
        for batch_name in ("first", "sent-again"):
            feeds.publish_to_inbox(
                spark.createDataFrame(valid_rows + invalid_rows, SCHEMAS["trips"]),
                inbox,
                batch_name,
            )
            feeds.await_termination(
                trips.start_ingest(
                    feeds.read_file_stream(spark, inbox, "trips"), dataset
                )
            )
    assert_rows_equal(
        dataset.read("pickups").select("x"), [(float(i),) for i in range(100)]
    )
    assert_rows_equal(
        dataset.read("rejects").select("trip_id", "reason"),
        [(1, "bad_time"), (None, "bad_point")],
    )
    assert scanned_row_counts == [100, 2, 0, 0]


def test_hourly_counts_include_late_records_exactly_once(
    spark, dataset, trip_pieces, odd_dir
):
    zones_df = records.boxes(read_table(spark, odd_dir, "zones"))

    def start_query(stream_df, target):
        return trips.start_zone_hourly_counts(stream_df, zones_df, target)

    _run_stream_with_failures(dataset, "trips", trip_pieces, start_query)
    assert_matches_sql(
        trips.zone_hours(dataset).read(),
        load_statement("stream_zone_hourly_counts"),
        odd_dir,
    )


def test_hot_cell_counts_persist_across_restarts(dataset, trip_pieces, odd_dir):
    _run_stream_with_failures(dataset, "trips", trip_pieces, trips.start_hot_cells)
    assert_matches_sql(
        dataset.read("hot_cells"), load_statement("stream_hot_cells"), odd_dir
    )


def test_alert_is_raised_withdrawn_and_raised_again(spark, dataset):
    def make_trips_df(num_trips: int, pickup_point: str):
        record = (
            0,
            None,
            "2011-01-10 12:00:00",
            None,
            None,
            None,
            pickup_point,
            None,
            None,
            None,
        )
        return spark.createDataFrame([record] * num_trips, SCHEMAS["trips"])

    west = "(-74.295,40.705)"
    east = "(-73.795,40.705)"
    batches = [
        make_trips_df(1, west),
        make_trips_df(100, east),
        make_trips_df(50, west),
    ]
    _run_stream_with_failures(dataset, "trips", batches, trips.start_hot_cell_alerts)
    assert_rows_equal(
        dataset.read("alerts").select("batch_no", "action", "x", "pickups"),
        [
            (0, "raised", -7430, 1),
            (1, "withdrawn", -7430, 1),
            (1, "raised", -7380, 100),
            (2, "raised", -7430, 51),
        ],
    )
    assert_rows_equal(dataset.read("active").select("x"), [(-7430,), (-7380,)])


def test_active_alerts_match_batch_hot_cells(spark):
    data_dir = get_data_dir("sf0.001")
    active_cells = set()
    alerts = sorted(stream_hot_cell_alerts(spark, data_dir, deliveries=3).collect())
    for alert in alerts:
        cell = (alert.x, alert.y, alert.z)
        assert (cell in active_cells) == (alert.action == "withdrawn")
        active_cells ^= {cell}
    assert len(alerts) > len(active_cells)
    hot_cells = run_reference_sql(
        "-- uses: significant_cells\nSELECT x, y, z FROM significant_cells", data_dir
    )
    assert active_cells == set(hot_cells)


def test_backfill_is_idempotent_and_resumes_as_live_stream(spark, odd_dir, tmp_path):
    backfill_count = stream_range_insert(spark, odd_dir, output_dir=tmp_path).count()
    assert (
        stream_range_insert(spark, odd_dir, output_dir=tmp_path).count()
        == backfill_count
    )

    inbox = str(tmp_path / "inbox")
    layout = RangeLayout(Dataset(spark, str(tmp_path / "result")))
    stream_df = feeds.read_file_stream(spark, inbox, "rating_log")
    query = ratings.start_inserts(
        stream_df, layout, trigger={"processingTime": "100 milliseconds"}
    )
    try:
        feeds.publish_to_inbox(
            spark.createDataFrame([(10**9, 9, "1::2::3::4")], SCHEMAS["rating_log"]),
            inbox,
            "new",
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert layout.fragments().count() == backfill_count + 1


def test_stream_reads_file_with_old_modification_time(spark, dataset, tmp_path):
    inbox = tmp_path / "inbox"
    layout = RangeLayout(dataset)
    for seq, batch_name in enumerate(["recent", "old"]):
        batch_df = spark.createDataFrame(
            [(seq, 0, "1::2::3::4")], SCHEMAS["rating_log"]
        )
        feeds.publish_to_inbox(batch_df, str(inbox), batch_name)
        for file in inbox.glob("old/*"):
            os.utime(file, (10**9, 10**9))
        feeds.await_termination(
            ratings.start_inserts(
                feeds.read_file_stream(spark, str(inbox), "rating_log"), layout
            )
        )
    assert layout.fragments().count() == 2


def test_backfill_rerun_ingests_new_source_records(spark, tmp_path):
    lines = [
        (5, 3, "1::1::1::1"),
        (9, 3, "1::2::2::1"),
        (2, 1, "1::3::3::1"),
        (7, 8, "1::4::4::1"),
    ]
    for num_lines in (1, 2, 4):
        data_dir = write_tables(tmp_path, {"rating_log": lines[:num_lines]})
        result_df = stream_range_insert(spark, data_dir, output_dir=tmp_path / "out")
        assert_rows_equal(
            result_df.select("seq"), [line[:1] for line in lines[:num_lines]]
        )


def test_micro_batches_clean_up_temp_files_and_compact_output(spark, dataset, tmp_path):
    def list_temp_files() -> set[Path]:
        return set(Path(get_shared_folder(spark).removeprefix("file:")).glob("*/*"))

    inbox = tmp_path / "inbox"
    layout = RoundRobinLayout(dataset)
    for seq in range(20):
        (inbox / str(seq)).mkdir(parents=True)
        write_tables(inbox / str(seq), {"rating_log": [(seq, seq, "1::2::3::4")]})
    temp_files_before = list_temp_files()
    stream_df = feeds.read_file_stream(
        spark,
        str(inbox),
        "rating_log",
        maxFilesPerTrigger=1,
        pathGlobFilter="rating_log*",
    )
    feeds.await_termination(ratings.start_inserts(stream_df, layout))
    assert list_temp_files() <= temp_files_before
    assert dataset.manifest().deliveries == {"stream": 19}
    assert [len(folders) for folders in dataset.manifest().folders.values()] == [6, 6]
    assert_rows_equal(
        layout.verify().drop("layout"),
        [(fragment, 4, 4, 0, 0, 0) for fragment in range(5)],
    )
