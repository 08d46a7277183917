"""Streaming jobs for rating lines. No watermarks are used, so late data is never dropped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from reelgrid.operators.layouts import Layout
from reelgrid.operators.ratings import USER_MOVIE_KEY, mean, is_rating_in_range
from reelgrid.operators.upsert import (
    UpsertTable,
    make_sum_combiner,
    get_current_ratings_table,
)
from reelgrid.runtime import materialize
from reelgrid.sources import records
from reelgrid.sources.dataset import Dataset, Delivery
from reelgrid.streaming.feeds import AVAILABLE_NOW_TRIGGER, Trigger, start_foreach_batch


def start_inserts(
    lines: DataFrame,
    layout: Layout,
    num_fragments: int = 5,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Stream ratings into a layout, creating it with ``num_fragments`` empty fragments if needed.

    A round-robin layout commits its position with each batch, so the position survives restarts.
    """
    layout.create_if_absent(num_fragments)
    return start_foreach_batch(
        records.ratings(lines), layout.dataset, layout.insert, trigger
    )


def _get_movie_averages_table(target: Dataset) -> UpsertTable:
    def combine_totals(df: DataFrame, key: Sequence[str]) -> DataFrame:
        totals_df = make_sum_combiner("raters", "stars")(df, key)
        return totals_df.withColumn("average", mean(col("stars"), col("raters")))

    return UpsertTable(target, "movie_averages", ["movieid"], combine_totals)


def start_movie_averages(
    lines: DataFrame, target: Dataset, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain each user's current ratings and each movie's rating count, sum and mean.

    Each batch retracts superseded ratings from the totals and adds the new ones, so the stored
    ratings are read once per batch and never shuffled. Sums use decimals to avoid floating-point drift.
    """
    ratings_table = get_current_ratings_table(target)
    totals_table = _get_movie_averages_table(target)

    def to_deltas(df: DataFrame, sign: int) -> DataFrame:
        signed_rating = (col("rating") * sign).cast("decimal(38,18)")
        return df.select(
            "movieid", lit(sign).alias("raters"), signed_rating.alias("stars")
        )

    def upsert_batch(batch_df: DataFrame, batch_id: Delivery) -> None:
        updates_df = materialize(ratings_table.reduce(batch_df))
        existing_df = (
            materialize(ratings_table.read(updates_df))
            if ratings_table.exists()
            else updates_df.limit(0)
        )
        current_df = ratings_table.reduce(existing_df.unionByName(updates_df))
        with target.change(batch_id) as txn:
            ratings_table.merge(txn, updates_df)
            totals_table.merge(
                txn, to_deltas(current_df, 1).union(to_deltas(existing_df, -1))
            )

    valid_df = (
        records.ratings(lines)
        .filter(is_rating_in_range())
        .select(*USER_MOVIE_KEY, "ts", "seq", "rating")
    )
    return start_foreach_batch(valid_df, target, upsert_batch, trigger)


def read_movie_averages(target: Dataset) -> DataFrame:
    """Return ``movieid, raters, average`` as of the last committed batch."""
    return _get_movie_averages_table(target).read().drop("stars")
