"""Jobs for the partitioned layouts of the rating log.

The layouts are stored in ``range`` and ``round_robin`` under ``output_dir``. The two partition jobs
overwrite a layout. All other jobs reuse existing layouts and create any that are missing.
They use an existing layout's number of ``fragments``, and reject a conflicting value.

If ``path`` is given, the partition and insert jobs read a ``::``-delimited rating file instead of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelgrid.functions.buckets import require_positive_int
from reelgrid.operators.layouts import Layout, RangeLayout, RoundRobinLayout
from reelgrid.operators.ratings import is_rating_in_range
from reelgrid.operators.relational import union_by_name
from reelgrid.runtime import run_in_parallel, materialize, resolve_output_folder
from reelgrid.sources import records
from reelgrid.sources.batches import changed_batches
from reelgrid.sources.dataset import Dataset
from reelgrid.sources.loaders import RatingFile
from reelgrid.sources.sinks import overwrite_table
from reelgrid.sources.tables import LOAD_ORDER_COLUMNS, read_table
from reelgrid.sources.text import append_csv

BULK_LOAD_BATCH_NO = 0
DEFAULT_NUM_FRAGMENTS = 5


def _read_rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_log")


def _open_layout(
    layout_cls: type[Layout], spark: SparkSession, output_dir: str | None
) -> Layout:
    return layout_cls(
        Dataset(spark, f"{resolve_output_folder(spark, output_dir)}/{layout_cls.kind}")
    )


def _read_fragment_rows(layout: Layout, *extra_cols: str) -> DataFrame:
    return layout.fragments().select(
        "seq", "fragment", "userid", "movieid", "rating", *extra_cols
    )


def _resolve_fragment_count(layout: Layout, fragments: int | None) -> int:
    """Return the fragment count to create ``layout`` with; an explicit count must match any stored layout."""
    if fragments is None:
        return DEFAULT_NUM_FRAGMENTS
    require_positive_int(fragments, "the number of fragments")
    if layout.is_stored():
        layout.require_saved_count(fragments)
    return fragments


def _prepare_layouts(
    spark: SparkSession, data_dir: str, fragments: int | None, base_dir: str
) -> list[Layout]:
    layouts = [
        _open_layout(layout_cls, spark, base_dir)
        for layout_cls in (RangeLayout, RoundRobinLayout)
    ]
    fragment_counts = {
        layout: _resolve_fragment_count(layout, fragments) for layout in layouts
    }
    if missing_layouts := [layout for layout in layouts if not layout.is_stored()]:
        ratings_df = materialize(records.ratings(_read_rating_log(spark, data_dir)))
        run_in_parallel(
            spark,
            lambda layout: layout.create(ratings_df, fragment_counts[layout]),
            missing_layouts,
        )
    return layouts


def _partition_ratings(
    layout: Layout, data_dir: str, path: str | None, fragments: int
) -> None:
    require_positive_int(fragments, "the number of fragments")
    if path is None:
        layout.create(
            records.ratings(_read_rating_log(layout.dataset.spark, data_dir)), fragments
        )
    else:
        rating_file = RatingFile(layout.dataset.spark, path)
        layout.create(rating_file.ratings, fragments)
        rating_file.report_rejects(layout.dataset)


def _insert_pending_batches(layout: Layout, log_df: DataFrame, fragments: int) -> None:
    """Load the bulk batch and insert the incremental batches, skipping lines already in the base table.

    All pending batches are numbered in one pass, in load order, and committed together.
    """
    is_bulk_batch = col("batch_no") == BULK_LOAD_BATCH_NO
    with changed_batches(log_df, layout.dataset) as lines_df:
        if not layout.dataset.has_table("base"):
            layout.create(records.ratings(lines_df.filter(is_bulk_batch)), fragments)
            layout.insert(records.ratings(lines_df.filter(~is_bulk_batch)))
            return
        min_batch_no, max_batch_no = lines_df.agg(
            F.min("batch_no"), F.max("batch_no")
        ).first()
        existing_df = layout.base().filter(
            col("batch_no").between(min_batch_no, max_batch_no)
        )
        new_df = materialize(
            records.ratings(lines_df).join(
                existing_df, list(LOAD_ORDER_COLUMNS), "left_anti"
            )
        )
        if not (bulk_df := new_df.filter(is_bulk_batch)).isEmpty():
            layout.load_more(bulk_df)
        if not (
            incremental_df := new_df.filter(~is_bulk_batch & is_rating_in_range())
        ).isEmpty():
            layout.insert(incremental_df)


def _insert_ratings(
    layout: Layout, data_dir: str, path: str | None, fragments: int | None
) -> None:
    spark = layout.dataset.spark
    num_fragments = _resolve_fragment_count(layout, fragments)
    if path is None:
        _insert_pending_batches(
            layout, _read_rating_log(spark, data_dir), num_fragments
        )
        return
    rating_file = RatingFile(spark, path)
    if not layout.dataset.has_applied(batch_id := rating_file.delivery()):
        layout.create_if_absent(num_fragments)
        layout.insert(rating_file.ratings, batch_id)
        rating_file.report_rejects(layout.dataset)


def range_partition(
    spark: SparkSession,
    data_dir: str,
    *,
    fragments: int = DEFAULT_NUM_FRAGMENTS,
    path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the ratings to a base table and partition them into fragments by equal-width rating ranges."""
    layout = _open_layout(RangeLayout, spark, output_dir)
    _partition_ratings(layout, data_dir, path, fragments)
    return _read_fragment_rows(layout, "ts")


def round_robin_partition(
    spark: SparkSession,
    data_dir: str,
    *,
    fragments: int = DEFAULT_NUM_FRAGMENTS,
    path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the ratings to a base table and partition them round-robin, in load order, into equal-size fragments."""
    layout = _open_layout(RoundRobinLayout, spark, output_dir)
    _partition_ratings(layout, data_dir, path, fragments)
    return _read_fragment_rows(layout)


def range_insert(
    spark: SparkSession,
    data_dir: str,
    *,
    fragments: int | None = None,
    path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Insert rating batches into a base table and its range fragments; reruns add only new lines."""
    layout = _open_layout(RangeLayout, spark, output_dir)
    _insert_ratings(layout, data_dir, path, fragments)
    return _read_fragment_rows(layout, "ts")


def round_robin_insert(
    spark: SparkSession,
    data_dir: str,
    *,
    fragments: int | None = None,
    path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Insert rating batches into a base table and its fragments, continuing the round-robin order."""
    layout = _open_layout(RoundRobinLayout, spark, output_dir)
    _insert_ratings(layout, data_dir, path, fragments)
    return _read_fragment_rows(layout)


def range_repartition(
    spark: SparkSession,
    data_dir: str,
    *,
    fragments: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Change the range layout's fragment count, first creating it with the default count if it is missing."""
    require_positive_int(fragments, "the number of fragments")
    layout = _open_layout(RangeLayout, spark, output_dir)
    if not layout.is_stored():
        layout.create(
            records.ratings(_read_rating_log(spark, data_dir)), DEFAULT_NUM_FRAGMENTS
        )
    layout.repartition(fragments)
    return _read_fragment_rows(layout, "ts")


def partition_range_query(
    spark: SparkSession,
    data_dir: str,
    *,
    low: float = 1.5,
    high: float = 3.5,
    fragments: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Query both layouts for a rating range, and append the rows to the CSV output ``matches``."""
    base_dir = resolve_output_folder(spark, output_dir)
    layouts = _prepare_layouts(spark, data_dir, fragments, base_dir)
    matches_df = union_by_name(layout.lookup(low, high) for layout in layouts)
    append_csv(matches_df, f"{base_dir}/matches")
    return matches_df


def partition_point_query(
    spark: SparkSession,
    data_dir: str,
    *,
    rating: float = 0.5,
    fragments: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Query both layouts for one rating value, and append the rows to the CSV output ``matches``."""
    return partition_range_query(
        spark,
        data_dir,
        low=rating,
        high=rating,
        fragments=fragments,
        output_dir=output_dir,
    )


def partition_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    fragments: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each fragment's bounds and size to a ``summary`` table next to the layouts."""
    base_dir = resolve_output_folder(spark, output_dir)
    layouts = _prepare_layouts(spark, data_dir, fragments, base_dir)
    return overwrite_table(
        union_by_name(layout.summary() for layout in layouts), f"{base_dir}/summary"
    )


def reconstruct_partitions(
    spark: SparkSession,
    data_dir: str,
    *,
    fragments: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the ratings from the fragments of each layout, preserving duplicates."""
    return union_by_name(
        layout.rebuild().select(
            lit(layout.kind).alias("layout"), "userid", "movieid", "rating"
        )
        for layout in _prepare_layouts(
            spark, data_dir, fragments, resolve_output_folder(spark, output_dir)
        )
    )


def verify_layouts(
    spark: SparkSession,
    data_dir: str,
    *,
    fragments: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Count the missing, duplicated and misplaced rows in each layout's fragments, compared with its base table."""
    layouts = _prepare_layouts(
        spark, data_dir, fragments, resolve_output_folder(spark, output_dir)
    )
    return union_by_name(
        run_in_parallel(spark, lambda layout: layout.verify(), layouts)
    )
