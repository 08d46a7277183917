"""Range and round-robin partitioning of ratings into fragments.

A layout is a dataset with an unpartitioned ``base`` table and a ``fragments`` table partitioned by the
``fragment`` column. In both, ``change_no`` identifies the transaction that added a row. Every task
writes its own rows to the fragments, so even a skewed fragment with a third of all rows is written
and read in parallel across the cluster.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Callable, Sequence
from typing import Any, ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, greatest, lit, when

from reelgrid.functions.buckets import (
    bucket_index,
    equal_width_bounds,
    require_positive_int,
)
from reelgrid.operators.ordering import SortedRows
from reelgrid.operators.ratings import MAX_RATING, MIN_RATING, is_rating_in_range
from reelgrid.operators.relational import create_literal_df, union_by_name
from reelgrid.runtime import materialize, scratch_scope, side_by_side
from reelgrid.sources.dataset import Transaction, Dataset, Delivery, Manifest
from reelgrid.sources.tables import LOAD_ORDER_COLUMNS

Settings = dict[str, Any]


class LayoutError(ValueError):
    """Raised when a layout's metadata is missing or doesn't match the stored data or the request."""


def _with_change_number(df: DataFrame, txn: Transaction) -> DataFrame:
    return df.withColumn("change_no", lit(txn.number).cast("bigint"))


def load_base(dataset: Dataset, df: DataFrame) -> None:
    """Overwrite the dataset with an unpartitioned base table, ready for ``Layout.split_base``."""
    with dataset.change(fresh=True) as txn:
        txn.replace("base", _with_change_number(df, txn))


class Layout(ABC):
    """Base class for partitioning schemes. Subclasses define how rows are assigned to fragments."""

    kind: ClassVar[str]
    fragment_prefix: ClassVar[str]

    def __init__(self, dataset: Dataset):
        self.dataset = dataset

    @abstractmethod
    def _initial_settings(self, fragments: int) -> Settings:
        """Return the metadata for an empty layout, excluding its kind and fragment count."""

    @abstractmethod
    def _route(self, df: DataFrame, settings: Settings) -> tuple[DataFrame, Settings]:
        """Return the rows to write with their assigned ``fragment``, and any settings updates."""

    @abstractmethod
    def _describe(self, fragment: int, settings: Settings) -> tuple:
        """Return ``(min_rating, max_rating, next_insert)`` for a fragment."""

    def _fragments_for(self, low: float, high: float, settings: Settings) -> range:
        """Return the fragments that may contain ratings between ``low`` and ``high``."""
        return range(settings["fragments"])

    def is_stored(self) -> bool:
        return bool(self.dataset.manifest().settings)

    def settings(self, manifest: Manifest | None = None) -> Settings:
        """Return the saved metadata: kind, number of ``fragments``, and ``bounds`` or ``next_insert``."""
        settings = (manifest or self.dataset.manifest()).settings
        if settings.get("kind") != self.kind:
            raise LayoutError(f"{self.dataset.path} holds no {self.kind} layout")
        return settings

    def _empty(self, fragments: int) -> Settings:
        require_positive_int(fragments, "the number of fragments")
        return {
            "kind": self.kind,
            "fragments": fragments,
            **self._initial_settings(fragments),
        }

    def plan(self, df: DataFrame, fragments: int) -> DataFrame:
        """Return the rows that ``create`` would write, with their assigned ``fragment``."""
        return self._route(df, self._empty(fragments))[0]

    def create(self, df: DataFrame, fragments: int) -> None:
        """Overwrite the dataset with ``df``, writing the base table and the given number of fragments."""
        settings = self._empty(fragments)
        with self.dataset.change(fresh=True) as txn:
            self._add(txn, txn.replace, df, settings)

    def create_if_absent(self, fragments: int) -> None:
        """Initialize an empty layout unless one already exists."""
        settings = self._empty(fragments)
        if not self.is_stored():
            with self.dataset.change() as txn:
                txn.settings.update(settings)

    def split_base(self, fragments: int) -> None:
        """Rebuild the fragments from the base table, replacing any layout. The base table is unchanged."""
        settings = self._empty(fragments)
        with self.dataset.change() as txn:
            routed_df, settings_updates = self._route(self.base(), settings)
            txn.replace("fragments", routed_df, partition_by=["fragment"])
            txn.settings.clear()
            txn.settings.update(settings | settings_updates)

    def load_more(self, df: DataFrame) -> None:
        """Bulk append rows. As in ``create``, the base table keeps ``ts`` and out-of-range ratings."""
        settings = self.settings()
        with self.dataset.change() as txn:
            self._add(txn, txn.append, df, settings)

    def insert(self, df: DataFrame, batch_id: Delivery | None = None) -> None:
        """Atomically append new ratings to the base table and the fragments, with a null ``ts``.

        Out-of-range ratings are dropped. An already applied ``batch_id`` is skipped, so retrying an
        interrupted run is idempotent.
        """
        if batch_id is not None and self.dataset.has_applied(batch_id):
            return
        settings = self.settings()
        valid_df = df.filter(is_rating_in_range()).withColumn(
            "ts", lit(None).cast("bigint")
        )
        with self.dataset.change(batch_id) as txn:
            self._add(txn, txn.append, valid_df, settings)

    def insert_one(self, userid: int, movieid: int, rating: float) -> None:
        """Insert a single rating, setting any other columns in the stored schema to null."""
        schema = "userid bigint, movieid bigint, rating double"
        rating_df = create_literal_df(
            self.dataset.spark, [(userid, movieid, rating)], schema
        )
        self.insert(union_by_name([self.rebuild().limit(0), rating_df]))

    def _add(
        self,
        txn: Transaction,
        write_fn: Callable[..., None],
        df: DataFrame,
        settings: Settings,
    ) -> None:
        df = _with_change_number(df, txn)

        def write_fragments() -> None:
            routed_df, settings_updates = self._route(df, settings)
            write_fn("fragments", routed_df, partition_by=["fragment"])
            txn.settings.update(settings | settings_updates)

        with scratch_scope(self.dataset.spark):
            side_by_side(
                self.dataset.spark, write_fragments, lambda: write_fn("base", df)
            )

    def compact(self) -> None:
        """Compact each table into a single directory, preserving fragment assignments."""
        with self.dataset.change() as txn:
            txn.replace("fragments", self.fragments(), partition_by=["fragment"])
            txn.replace("base", self.base())

    def base(self) -> DataFrame:
        return self.dataset.read("base")

    def fragments(self) -> DataFrame:
        """Return all stored rows with their ``fragment``. Filtering on it enables partition pruning."""
        return self.dataset.read("fragments")

    def rebuild(self) -> DataFrame:
        """Reconstruct the unpartitioned table from the fragments alone."""
        return self.fragments().drop("fragment")

    def lookup(self, low: float, high: float) -> DataFrame:
        """Return ratings between ``low`` and ``high`` inclusive, with the name of their fragment."""
        manifest = self.dataset.manifest()
        fragment_range = self._fragments_for(low, high, self.settings(manifest))
        fragment = col("fragment")
        partition_name = concat(lit(self.fragment_prefix), fragment.cast("string"))
        return (
            self.dataset.read("fragments", manifest)
            .filter(fragment.between(fragment_range.start, fragment_range.stop - 1))
            .filter(col("rating").between(low, high))
            .select(
                partition_name.alias("partition_name"), "userid", "movieid", "rating"
            )
        )

    def _catalogue(self) -> DataFrame:
        settings = self.settings()
        return create_literal_df(
            self.dataset.spark,
            [
                (self.kind, i, *self._describe(i, settings))
                for i in range(settings["fragments"])
            ],
            "layout string, fragment int, min_rating double, max_rating double, next_insert int",
        )

    def summary(self) -> DataFrame:
        """Return the metadata and row count of every fragment, including empty ones."""
        row_counts_df = (
            self.fragments().groupBy("fragment").agg(count("*").alias("row_count"))
        )
        return (
            self._catalogue()
            .join(row_counts_df, "fragment", "left")
            .fillna(0, ["row_count"])
            .select(
                "layout",
                "fragment",
                "min_rating",
                "max_rating",
                "row_count",
                "next_insert",
            )
        )

    def require_saved_count(self, expected_count: int) -> None:
        saved_count = self.settings()["fragments"]
        if saved_count != expected_count:
            raise LayoutError(
                f"expected {expected_count} fragments, but the metadata says {saved_count}"
            )

    def check_fragment_count(self, expected_count: int) -> None:
        """Raise unless the metadata has the expected count and covers every stored fragment."""
        self.require_saved_count(expected_count)
        if (
            not self.fragments()
            .filter(~col("fragment").between(0, expected_count - 1))
            .isEmpty()
        ):
            raise LayoutError(
                f"rows are stored outside the {expected_count} fragments of the metadata"
            )

    def verify(self) -> DataFrame:
        """Run ``audit`` against the base table, the source of truth for all loaded and inserted rows."""
        return self.audit(
            self.base(), self.settings()["fragments"], ["change_no", "seq"]
        )

    def audit(
        self, source: DataFrame, fragments: int, id_cols: Sequence[str] = ("seq",)
    ) -> DataFrame:
        """Reconcile the stored rows against a fresh layout of ``source``, returning counts per fragment.

        A row is missing if no fragment contains it, a duplicate if it repeats within a fragment, and
        misrouted if it belongs in another fragment or in none.
        """
        self.check_fragment_count(fragments)
        combined_df = union_by_name(
            df.select(*id_cols, "fragment", lit(is_expected).alias("wanted"))
            for df, is_expected in (
                (self.plan(source, fragments), True),
                (self.fragments(), False),
            )
        )
        row_counts_df = combined_df.groupBy(*id_cols, "fragment").agg(
            count_if("wanted").alias("expected"),
            count_if(~col("wanted")).alias("stored"),
        )
        expected = col("expected")
        stored = col("stored")
        # Only mismatched rows keep their id, so a correct layout aggregates to one row per fragment.
        is_mismatch = (expected == 0) | (stored == 0)
        mismatch_id_cols = [
            when(is_mismatch, col(name)).alias(name) for name in id_cols
        ]
        metrics = {
            "expected_rows": expected,
            "stored_rows": stored,
            "duplicate_rows": greatest(stored - 1, lit(0)),
            "misrouted_rows": when(expected == 0, stored),
        }
        grouped = row_counts_df.groupBy(
            "fragment", is_mismatch.alias("stray"), *mismatch_id_cols
        )
        subtotals_df = materialize(
            grouped.agg(*(F.sum(expr).alias(name) for name, expr in metrics.items()))
        )
        totals_df = subtotals_df.groupBy("fragment").agg(
            *(F.sum(name).alias(name) for name in metrics)
        )
        missing_df = (
            subtotals_df.filter("stray")
            .groupBy(*id_cols)
            .agg(
                F.sum("stored_rows").alias("stored"),
                F.max("fragment").alias("fragment"),
            )
            .filter(stored == 0)
            .groupBy("fragment")
            .agg(count("*").alias("missing_rows"))
        )
        count_cols = [
            f"{metric}_rows"
            for metric in ("expected", "stored", "missing", "duplicate", "misrouted")
        ]
        report_df = (
            self._catalogue()
            .join(totals_df, "fragment", "left")
            .join(missing_df, "fragment", "left")
        )
        return report_df.select("layout", "fragment", *count_cols).fillna(0)


class RangeLayout(Layout):
    """Partitions by equal-width, right-closed rating ranges, excluding out-of-range ratings."""

    kind = "range"
    fragment_prefix = "RangeRatingsPart"

    def _initial_settings(self, fragments: int) -> Settings:
        bounds = equal_width_bounds(MIN_RATING, MAX_RATING, fragments)
        return {"bounds": [float(bound) for bound in bounds]}

    def _route(self, df: DataFrame, settings: Settings) -> tuple[DataFrame, Settings]:
        fragment = bucket_index(col("rating"), settings["bounds"][1:-1])
        return df.filter(is_rating_in_range()).withColumn("fragment", fragment), {}

    def _describe(self, fragment: int, settings: Settings) -> tuple:
        return settings["bounds"][fragment], settings["bounds"][fragment + 1], None

    def _fragments_for(self, low: float, high: float, settings: Settings) -> range:
        min_rating, *split_points, max_rating = settings["bounds"]
        if max(low, min_rating) > min(high, max_rating):
            return range(0)
        return range(
            bisect_left(split_points, low), bisect_left(split_points, high) + 1
        )

    def repartition(self, fragments: int) -> None:
        """Rewrite the stored rows into a different number of fragments, without a shuffle."""
        settings = self.settings() | self._empty(fragments)
        with self.dataset.change() as txn:
            routed_df, _ = self._route(self.rebuild(), settings)
            txn.replace("fragments", routed_df, partition_by=["fragment"])
            txn.settings.update(settings)


class RoundRobinLayout(Layout):
    """Assigns row ``k`` to fragment ``k mod n`` and drops the ``ts`` column.

    Rows are numbered by transaction, then by the ``order`` columns, which must form a unique key.
    """

    kind = "round_robin"
    fragment_prefix = "RoundRobinRatingsPart"

    def __init__(self, dataset: Dataset, order: Sequence[str] = LOAD_ORDER_COLUMNS):
        super().__init__(dataset)
        self.order = order

    def _initial_settings(self, fragments: int) -> Settings:
        return {"next_insert": 0}

    def _route(self, df: DataFrame, settings: Settings) -> tuple[DataFrame, Settings]:
        start = settings["next_insert"]
        fragments = settings["fragments"]
        txn_cols = ["change_no"] if "change_no" in df.columns else []
        sorted_rows = SortedRows(df.drop("ts"), *txn_cols, *self.order)
        fragment = (col("_turn") % fragments).cast("int")
        routed_df = (
            sorted_rows.numbered("_turn", start)
            .withColumn("fragment", fragment)
            .drop("_turn")
        )
        return routed_df, {"next_insert": (start + sorted_rows.count()) % fragments}

    def _describe(self, fragment: int, settings: Settings) -> tuple:
        return None, None, settings["next_insert"]


LAYOUTS = {layout.kind: layout for layout in (RangeLayout, RoundRobinLayout)}


def load_layout(dataset: Dataset) -> Layout:
    """Return the layout matching the kind recorded in the dataset's manifest."""
    kind = dataset.manifest().settings.get("kind")
    if kind not in LAYOUTS:
        raise LayoutError(f"{dataset.path} holds no fragments; partition it first")
    return LAYOUTS[kind](dataset)
