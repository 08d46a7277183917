"""Tests for range and round-robin partitioning layouts."""

from __future__ import annotations

import re
from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from reelgrid.operators import layouts
from reelgrid.operators.layouts import LayoutError, RangeLayout, RoundRobinLayout
from reelgrid.plans.fragments import jobs
from reelgrid.plans.statements import load_statement
from reelgrid.sources.dataset import Dataset, Delivery
from tests.made_up_tables import generate_edge_case_tables, write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    stopping_before_publishing,
    read_output_lines,
)

# Twenty ratings covering every 0.5 increment and every fragment boundary.
RATINGS = [5, 4.5, 4, 3.5, 3, 2.5, 2, 1.5, 1, 0.5, 0, 3.5, 5, 4, 5, 2.5, 5, 3.5, 5, 1.5]

parametrize_layouts = pytest.mark.parametrize("kind", [RangeLayout, RoundRobinLayout])


def _make_ratings_df(spark, ratings, first_seq: int = 0):
    rows = [
        (first_seq + i, 0, 1, 100 + i, None if rating is None else float(rating), 99)
        for i, rating in enumerate(ratings)
    ]
    schema = "seq long, batch_no int, userid long, movieid long, rating double, ts long"
    return spark.createDataFrame(rows[::-1], schema).coalesce(2)


def _create_layout(layout_cls, dataset, ratings=RATINGS, fragments: int = 5):
    layout = layout_cls(dataset)
    layout.create(_make_ratings_df(dataset.spark, ratings), fragments)
    return layout


def _get_fragment_sizes(layout) -> list[int]:
    return [row.row_count for row in sorted(layout.summary().collect())]


def _get_fragment_assignments(layout, first_seq: int = 0) -> list[int]:
    ordered_df = layout.fragments().filter(col("seq") >= first_seq).orderBy("seq")
    return [row.fragment for row in ordered_df.collect()]


def _count_matches_per_fragment(layout, low: float, high: float) -> list[int]:
    match_counts = Counter(
        row.partition_name for row in layout.lookup(low, high).collect()
    )
    return [match_counts[f"{layout.fragment_prefix}{i}"] for i in range(5)]


def test_range_fragments_have_inclusive_upper_bounds(spark, dataset):
    layout = _create_layout(RangeLayout, dataset)
    assert _get_fragment_sizes(layout) == [3, 3, 3, 5, 6]
    assert _count_matches_per_fragment(layout, 1.5, 3.5) == [0, 3, 3, 3, 0]
    assert _count_matches_per_fragment(layout, 0.5, 0.5) == [1, 0, 0, 0, 0]
    layout.insert(_make_ratings_df(spark, [3, 0, -0.5, 5.5, None], 20))
    assert _get_fragment_assignments(layout, 20) == [2, 0]


def test_round_robin_assigns_rows_in_order_and_resumes_across_inserts(spark, dataset):
    layout = _create_layout(RoundRobinLayout, dataset)
    assert _get_fragment_sizes(layout) == [4] * 5
    assert _count_matches_per_fragment(layout, 1.5, 3.5) == [2, 2, 2, 1, 2]
    assert _count_matches_per_fragment(layout, 0.5, 0.5) == [0, 0, 0, 0, 1]
    layout.insert(_make_ratings_df(spark, [3, 9, 3], 20))
    RoundRobinLayout(dataset).insert(_make_ratings_df(spark, [3] * 4, 30))
    assert _get_fragment_assignments(layout, 20) == [0, 1, 2, 3, 4, 0]


@pytest.mark.parametrize(
    ("kind", "fragment"), [(RangeLayout, 2), (RoundRobinLayout, 0)]
)
def test_inserts_single_rating(dataset, kind, fragment):
    layout = _create_layout(kind, dataset)
    layout.insert_one(100, 2, 3)
    assert_rows_equal(
        layout.fragments().filter("userid = 100").select("movieid", "fragment"),
        [(2, fragment)],
    )
    assert layout.base().count() == 21


@pytest.mark.parametrize("fragments", [1, 3, 7, 49])
def test_boundary_values_are_assigned_to_lower_fragment(spark, dataset, fragments):
    bounds = [5 * i / fragments for i in range(fragments + 1)]
    assignments_df = (
        RangeLayout(dataset)
        .plan(_make_ratings_df(spark, bounds), fragments)
        .orderBy("seq")
    )
    assert [row.fragment for row in assignments_df.collect()] == [0, *range(fragments)]


@parametrize_layouts
@pytest.mark.parametrize("fragments", [0, -1, 2.5, "5", True])
def test_invalid_fragment_count_is_rejected_before_writing(
    dataset, tmp_path, kind, fragments
):
    with pytest.raises(ValueError, match="positive integer"):
        _create_layout(kind, dataset, fragments=fragments)
    assert not list(tmp_path.iterdir())


@parametrize_layouts
def test_rerun_overwrites_layout_and_summary_includes_empty_fragments(dataset, kind):
    _create_layout(kind, dataset)
    assert _get_fragment_sizes(_create_layout(kind, dataset, [0], fragments=3)) == [
        1,
        0,
        0,
    ]


@parametrize_layouts
def test_insert_is_applied_exactly_once_after_failure_and_retries(spark, dataset, kind):
    layout = _create_layout(kind, dataset, [1, 2])
    batch_df = _make_ratings_df(spark, [3, 4], 20)
    original_files = set(layout.fragments().inputFiles())
    with stopping_before_publishing():
        layout.insert(batch_df, Delivery("week 1"))
    assert layout.base().count() == layout.fragments().count() == 2
    layout.insert(batch_df, Delivery("week 1"))
    layout.insert(batch_df, Delivery("week 1"))
    assert _get_fragment_assignments(layout) == [0, 1, 2, 3]
    assert_rows_equal(
        layout.base().select("seq", "ts"), [(0, 99), (1, 99), (20, None), (21, None)]
    )
    assert original_files < set(layout.fragments().inputFiles())


def test_compaction_preserves_rows_round_robin_position_and_applied_batches(
    spark, dataset
):
    layout = _create_layout(RoundRobinLayout, dataset, [1, 2], fragments=3)
    layout.insert(_make_ratings_df(spark, [3, 4], 10), Delivery("week 1"))
    layout.compact()
    assert [len(folders) for folders in dataset.manifest().folders.values()] == [1, 1]
    layout.insert(_make_ratings_df(spark, [3, 4], 10), Delivery("week 1"))
    layout.insert(_make_ratings_df(spark, [5], 20))
    assert _get_fragment_assignments(layout) == [0, 1, 2, 0, 1]
    assert layout.base().count() == 5


def test_lookup_uses_partition_pruning(dataset):
    layout = _create_layout(RangeLayout, dataset)
    expected_counts = {(2, 2): 1, (1.5, 2): 3, (6, 7): 0, (-2, -1): 0, (3.9, 3.1): 0}
    for file in layout.fragments().inputFiles():
        if "fragment=1" not in file:
            with open(re.sub("^file:/*", "/", file), "wb") as handle:
                handle.write(b"corrupted on purpose")
    assert {
        bounds: layout.lookup(*bounds).count() for bounds in expected_counts
    } == expected_counts


def test_repartition_updates_bounds_for_inserts_and_lookups(spark, dataset):
    layout = _create_layout(RangeLayout, dataset, [0, 1.66, 1.67, 3.33, 3.34])
    with stopping_before_publishing():
        layout.repartition(3)
    assert _get_fragment_sizes(layout) == [1, 2, 0, 2, 0]
    layout.repartition(3)
    layout.insert(_make_ratings_df(spark, [5], 20))
    assert _get_fragment_assignments(layout) == [0, 0, 1, 1, 2, 2]
    assert _count_matches_per_fragment(layout, 5, 5) == [0, 0, 1, 0, 0]
    assert layout.base().count() == 6


def _corrupt_fragments(layout, assignments: list[tuple[int, int]]) -> None:
    with layout.dataset.change() as change:
        corrupted_df = layout.dataset.spark.createDataFrame(
            assignments, "seq long, fragment int"
        )
        change.replace("fragments", corrupted_df, partition_by=["fragment"])


@parametrize_layouts
def test_audit_distinguishes_missing_duplicate_and_misplaced_rows(spark, dataset, kind):
    ratings = [1, 4, 1, 4]
    layout = _create_layout(kind, dataset, ratings, fragments=2)
    source_df = _make_ratings_df(spark, ratings)
    assert_rows_equal(
        layout.audit(source_df, 2).drop("layout"),
        [(0, 2, 2, 0, 0, 0), (1, 2, 2, 0, 0, 0)],
    )
    # Row 0 is stored three times, row 1 is missing, row 2 is misplaced, and row 9 is not in the source.
    _corrupt_fragments(layout, [(0, 0), (0, 0), (0, 0), (2, 1), (3, 1), (9, 1)])
    assert_rows_equal(
        layout.audit(source_df, 2).drop("layout"),
        [(0, 2, 3, 0, 2, 0), (1, 2, 3, 1, 0, 2)],
    )


def test_audit_scans_source_once_and_handles_null_and_duplicate_ids(spark, dataset):
    layout = _create_layout(RangeLayout, dataset, [1], fragments=2)
    rows_read = spark.sparkContext.accumulator(0)
    # The null id is misplaced, id 1 is expected twice but stored once, and both rows with id 2 are missing.
    rows = [(None, 1.0), (1, 1.0), (1, 1.0), (2, 1.0), (2, 4.0), (3, None)]
    _corrupt_fragments(layout, [(None, 1), (1, 0)])

    def track_read(row):
        rows_read.add(1)
        return row

    source_df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 2).map(track_read),
        "seq long, rating double",
    )
    assert_rows_equal(
        layout.audit(source_df, 2).drop("layout"),
        [(0, 4, 1, 0, 0, 0), (1, 1, 1, 1, 0, 1)],
    )
    assert rows_read.value == len(rows)


def test_fragment_count_is_validated_against_metadata(dataset):
    layout = _create_layout(RangeLayout, dataset, [1], fragments=2)
    with pytest.raises(LayoutError, match="metadata says 2"):
        layout.check_fragment_count(5)
    _corrupt_fragments(layout, [(0, 2)])
    with pytest.raises(LayoutError, match="outside the 2 fragments"):
        layout.check_fragment_count(2)
    with pytest.raises(LayoutError, match="no round_robin layout"):
        RoundRobinLayout(dataset).summary()


def test_lookup_jobs_append_to_same_output(spark, odd_dir, tmp_path):
    matches = jobs.partition_range_query(spark, odd_dir, output_dir=tmp_path).collect()
    matches += jobs.partition_point_query(spark, odd_dir, output_dir=tmp_path).collect()
    assert sorted(read_output_lines(tmp_path / "matches")) == sorted(
        ",".join(map(str, row)) for row in matches
    )


@pytest.mark.parametrize(
    "earlier_job", [jobs.round_robin_insert, jobs.round_robin_partition]
)
def test_insert_job_skips_already_stored_batches(spark, odd_dir, tmp_path, earlier_job):
    stored_files = set(earlier_job(spark, odd_dir, output_dir=tmp_path).inputFiles())
    assert (
        set(jobs.round_robin_insert(spark, odd_dir, output_dir=tmp_path).inputFiles())
        == stored_files
    )


def _count_violations(report_df) -> list[int]:
    return [sum(counts) for counts in zip(*(row[-3:] for row in report_df.collect()))]


@pytest.mark.parametrize("job", [jobs.range_insert, jobs.round_robin_insert])
@pytest.mark.parametrize("cut_short", ["bulk", "last"])
def test_insert_job_adds_late_arriving_rows_of_stored_batch(
    spark, odd_dir, tmp_path, job, cut_short
):
    log = sorted(
        generate_edge_case_tables()["rating_log"],
        key=lambda row: (row[1] != 0, row[1], row[0]),
    )
    batch = [row for row in log if row[1] == (0 if cut_short == "bulk" else log[-1][1])]
    partial_dir = write_tables(
        tmp_path, {"rating_log": log[: log.index(batch[len(batch) // 2])]}
    )
    count_before = job(spark, partial_dir, output_dir=tmp_path / "store").count()
    result_df = job(spark, odd_dir, output_dir=tmp_path / "store")
    assert result_df.count() > count_before
    assert_matches_sql(result_df, load_statement(job.__name__), odd_dir)
    if job is jobs.round_robin_insert:
        assert _count_violations(
            jobs.verify_layouts(spark, odd_dir, output_dir=tmp_path / "store")
        ) == [0, 0, 0]


def test_partition_insert_and_audit_from_files_share_output_dir(spark, tmp_path):
    bulk_path = tmp_path / "bulk.txt"
    weekly_path = tmp_path / "week.txt"
    output_dir = tmp_path / "store"
    bulk_path.write_text(
        "".join(f"1::{i}::{rating}::99\n" for i, rating in enumerate([*RATINGS, 7]))
    )
    weekly_path.write_text("100::1::9::5\n100::2::3::5\nheader\n100::3::0::5\n")
    cases = {
        RangeLayout: (jobs.range_partition, jobs.range_insert, [(2, 2), (3, 0)]),
        RoundRobinLayout: (
            jobs.round_robin_partition,
            jobs.round_robin_insert,
            [(2, 1), (3, 2)],
        ),
    }
    for layout_cls, (partition_job, insert_job, expected_assignments) in cases.items():
        partition_job(spark, "unused", path=str(bulk_path), output_dir=output_dir)
        for _ in range(2):
            result_df = insert_job(
                spark, "unused", path=str(weekly_path), output_dir=output_dir
            )
        layout = layout_cls(Dataset(spark, f"{output_dir}/{layout_cls.kind}"))
        assert_rows_equal(
            result_df.filter("userid = 100").select("movieid", "fragment"),
            expected_assignments,
        )
        assert_rows_equal(
            layout.base().filter("userid = 100").select("movieid", "ts"),
            [(2, None), (3, None)],
        )
        assert_rows_equal(
            layout.dataset.read("rejects"), [(str(weekly_path), 3, "header")]
        )
    assert _count_violations(
        jobs.verify_layouts(spark, "unused", output_dir=output_dir)
    ) == [0, 0, 0]

    stored_df = layout.fragments()
    with layout.dataset.change() as change:
        corrupted_df = stored_df.filter("userid = 1").union(
            stored_df.filter("rating = 7")
        )
        change.replace("fragments", corrupted_df, partition_by=["fragment"])
    assert _count_violations(
        jobs.verify_layouts(spark, "unused", output_dir=output_dir)
    ) == [2, 1, 0]
    with pytest.raises(LayoutError, match="metadata says 5"):
        jobs.partition_summary(spark, "unused", fragments=3, output_dir=output_dir)


def test_incremental_batches_share_one_row_numbering_pass(spark, odd_dir, tmp_path):
    with patch.object(
        layouts, "SortedRows", wraps=layouts.SortedRows
    ) as sorted_rows_spy:
        jobs.round_robin_insert(spark, odd_dir, output_dir=tmp_path)
    assert sorted_rows_spy.call_count == len(["bulk", "deliveries"])
