"""Tests for persisted datasets and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from reelgrid import files, runtime
from reelgrid.sources.dataset import Delivery
from tests.support import assert_rows_equal, configured, stopping_before_publishing


def test_multi_table_change_is_atomic(spark, dataset):
    with dataset.change() as change:
        change.replace("a", spark.range(1))
    with stopping_before_publishing(), dataset.change(Delivery("week 1")) as change:
        change.append("a", spark.range(5))
        change.replace("b", spark.range(5))
        change.settings["note"] = "lost"
    assert_rows_equal(dataset.read("a"), [(0,)])
    assert not dataset.has_table("b") and not dataset.manifest().settings
    assert not dataset.has_applied(Delivery("week 1"))


def test_readers_have_snapshot_isolation(spark, dataset):
    with dataset.change() as change:
        change.replace("a", spark.range(1))
    snapshot_df = dataset.read("a")
    with dataset.change(fresh=True) as change:
        change.replace("b", spark.range(2))
    assert_rows_equal(snapshot_df, [(0,)])
    with pytest.raises(FileNotFoundError):
        dataset.read("a")
    assert [Path(folder).parent.name for folder in dataset.unused_folders()] == ["a"]


def test_append_conforms_rows_to_table_schema(spark, dataset):
    with dataset.change() as change:
        change.append("a", spark.sql("SELECT 1L AS id, 2D AS value"))
        change.append("a", spark.sql("SELECT 'extra' AS note, 4.5 AS value, 3 AS id"))
    assert_rows_equal(dataset.read("a"), [(1, 2.0), (3, 4.5)])


def test_earlier_batches_of_same_feed_count_as_applied(dataset):
    with dataset.change(Delivery("feed", 3)):
        pass
    assert [
        dataset.has_applied(Delivery("feed", batch_no)) for batch_no in (0, 3, 4)
    ] == [True, True, False]
    assert not dataset.has_applied(Delivery("other feed"))


def test_concurrent_write_conflict_rejects_later_commit(spark, dataset):
    with pytest.raises(FileExistsError), dataset.change() as slow_writer:
        slow_writer.replace("a", spark.range(5))
        with dataset.change() as fast_writer:
            fast_writer.replace("a", spark.range(1))
    assert_rows_equal(dataset.read("a"), [(0,)])


def test_scratch_scope_drops_only_its_own_tables(spark):
    outer_df = runtime.materialize(spark.range(1))
    with runtime.scratch_scope(spark):
        [inner_df] = runtime.run_in_parallel(
            spark, runtime.materialize, [spark.range(1)]
        )
        assert (
            runtime.get_shared_folder(spark).removeprefix("file:")
            in inner_df.inputFiles()[0]
        )
    assert files.exists(spark, outer_df.inputFiles()[0])
    assert not files.exists(spark, inner_df.inputFiles()[0])


def test_cluster_requires_configured_shared_folder():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    conf = {"spark.sql.warehouse.dir": "file:/on/one/machine"}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(
            SimpleNamespace(conf=conf, sparkContext=spark_context)
        )


def test_broadcast_check_uses_session_threshold(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert runtime.fits_broadcast(spark.range(100))
        assert not runtime.fits_broadcast(spark.range(1000))


def test_appended_folders_use_tiered_compaction(spark, dataset, monkeypatch):
    monkeypatch.setattr("reelgrid.sources.dataset.MERGED_FOLDERS", 2)
    for batch_no in range(1, 9):
        with dataset.change() as change:
            change.append(
                "a",
                spark.sql(f"SELECT {batch_no} AS id, {batch_no % 2} AS part"),
                ["part"],
            )
        assert len(dataset.manifest().folders["a"]) == batch_no.bit_count()
    assert_rows_equal(
        dataset.read("a"), [(batch_no, batch_no % 2) for batch_no in range(1, 9)]
    )
