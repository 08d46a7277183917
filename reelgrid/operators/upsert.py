"""Stored tables with one row per key, maintained by batch upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from reelgrid.bucketing import MAX_BUCKETS, BucketSpec
from reelgrid.operators.ratings import USER_MOVIE_KEY, filter_valid_ratings
from reelgrid.runtime import get_shuffle_partitions
from reelgrid.sources.dataset import Transaction, Dataset

Combiner = Callable[[DataFrame, Sequence[str]], DataFrame]


def make_max_combiner(*columns: str) -> Combiner:
    """Return a combiner that keeps the greatest row per key, ordered by ``columns`` with nulls lowest."""

    def combine(df: DataFrame, key: Sequence[str]) -> DataFrame:
        max_df = df.groupBy(*key).agg(F.max(struct(*columns)).alias("winner"))
        return max_df.select(*key, "winner.*")

    return combine


def make_sum_combiner(*columns: str) -> Combiner:
    """Return a combiner that sums ``columns`` per key."""

    def combine(df: DataFrame, key: Sequence[str]) -> DataFrame:
        return df.groupBy(*key).agg(*(F.sum(name).alias(name) for name in columns))

    return combine


class UpsertTable:
    """A merge-on-read table in a dataset, in which ``combine`` reduces the rows of each key to one.

    Rewriting a large table for every small batch would be too expensive. Instead, each batch is reduced and
    appended with the same bucketing by key, and the few rows per key are combined on read or during
    compaction. Reads need no shuffle, and an upsert doesn't scan the table.
    """

    def __init__(
        self, dataset: Dataset, name: str, key: Sequence[str], combine: Combiner
    ):
        self.dataset = dataset
        self.key = list(key)
        self._name = name
        self._combine = combine

    def exists(self) -> bool:
        return self.dataset.has_table(self._name)

    def reduce(self, df: DataFrame) -> DataFrame:
        """Reduce ``df`` to one row per key using the table's combiner."""
        return self._combine(df, self.key)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows. If ``keys_df`` is given, return only those keys and scan only their buckets."""
        manifest = self.dataset.manifest()
        df = self.dataset.read(self._name, manifest)
        if keys_df is not None:
            pruned_df = BucketSpec(**manifest.buckets[self._name]).touched_by(
                df, keys_df
            )
            df = pruned_df.join(keys_df.select(*self.key), self.key, "left_semi")
        return self.reduce(df)

    def merge(self, txn: Transaction, updates_df: DataFrame) -> None:
        """Upsert ``updates_df`` into the table as part of the transaction ``txn``."""
        bucket_spec = BucketSpec(
            min(get_shuffle_partitions(self.dataset.spark), MAX_BUCKETS), self.key
        )
        txn.append_bucketed(
            self._name, self.reduce(updates_df), bucket_spec, self.reduce
        )


def get_current_ratings_table(dataset: Dataset) -> UpsertTable:
    """Return the table of the latest rating per user and movie, by ``ts``, then ``seq``, then ``rating``."""
    return UpsertTable(
        dataset, "ratings", USER_MOVIE_KEY, make_max_combiner("ts", "seq", "rating")
    )


def upsert_ratings(dataset: Dataset, ratings_df: DataFrame) -> None:
    """Upsert valid ratings into the current ratings table; batches may be replayed or arrive out of order.

    When ``ts`` is tied, rows with an arrival sequence number ``seq`` take precedence over rows without one.
    """
    seq = col("seq") if "seq" in ratings_df.columns else lit(None)
    updates_df = filter_valid_ratings(ratings_df).select(
        *USER_MOVIE_KEY,
        "ts",
        seq.cast("bigint").alias("seq"),
        col("rating").cast("double"),
    )
    with dataset.change() as txn:
        get_current_ratings_table(dataset).merge(txn, updates_df)
