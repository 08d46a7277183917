"""Sparse user-movie matrix, partitioned and cached for iterative algorithms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode, lit, pmod, xxhash64

from reelgrid.operators.skew import find_hot_keys
from reelgrid.runtime import materialize

# Approximate maximum number of entries per block; there is at least one block per core.
BLOCK_ENTRIES = 5_000_000
_OPPOSITE_KEY = {"userid": "movieid", "movieid": "userid"}


class RatingMatrix:
    """Entries keyed by ``userid, movieid`` that can be joined to per-user or per-movie vectors.

    The entries are cached twice, partitioned into user blocks and into movie blocks, with hot keys salted
    across several blocks. Each movie's vector row is sent once to every user block that rated it, so per-user
    sums are mostly aggregated map-side, and vice versa. Joins don't reshuffle the entries, and a lost cache
    block is recomputed from the materialized entries.

    Use the matrix as a context manager, and materialize results before exiting it.
    """

    def __init__(self, entries_df: DataFrame):
        self.entries = materialize(entries_df)
        num_cores = entries_df.sparkSession.sparkContext.defaultParallelism
        self._blocks = max(num_cores, self.entries.count() // BLOCK_ENTRIES + 1)
        self._arranged: dict[str, DataFrame] = {}
        self._routes: dict[str, DataFrame] = {}

    def __enter__(self) -> RatingMatrix:
        return self

    def __exit__(self, *_) -> None:
        for cached_df in (*self._routes.values(), *self._arranged.values()):
            cached_df.unpersist()

    def entries_by(self, key_col: str) -> DataFrame:
        """Return the entries, partitioned for aggregation by ``key_col``."""
        return self._arrange(key_col).drop("_block")

    def join(self, vector_df: DataFrame, key_col: str) -> DataFrame:
        """Join the entries to the numeric columns of ``vector_df``, which must be unique on ``key_col``."""
        routed_df = self._route(key_col).join(
            vector_df.repartition(self._blocks, key_col).hint("merge"), key_col
        )
        replicated_df = routed_df.select(
            *vector_df.columns, explode("_blocks").alias("_block")
        )
        replicated_df = replicated_df.repartitionById(self._blocks, "_block").hint(
            "merge"
        )
        return (
            self._arrange(_OPPOSITE_KEY[key_col])
            .join(replicated_df, [key_col, "_block"])
            .drop("_block")
        )

    def _arrange(self, key_col: str) -> DataFrame:
        """Return the cached entries with a ``_block`` per ``key_col``, each block sorted by the opposite key."""
        if key_col not in self._arranged:
            salting = find_hot_keys(self.entries, [key_col])
            entries_df = self.entries
            block_id = pmod(xxhash64(key_col), lit(self._blocks))
            if salting is not None:
                entries_df = salting.split(entries_df)
                block_id = (block_id + col(salting.salt)) % self._blocks
            entries_df = entries_df.select(
                *self.entries.columns, block_id.cast("int").alias("_block")
            )
            entries_df = entries_df.repartitionById(self._blocks, "_block")
            self._arranged[key_col] = entries_df.sortWithinPartitions(
                _OPPOSITE_KEY[key_col], "_block"
            ).persist()
        return self._arranged[key_col]

    def _route(self, key_col: str) -> DataFrame:
        """Return a routing table from each ``key_col`` value to the opposite-key ``_blocks`` containing it."""
        if key_col not in self._routes:
            key_blocks_df = (
                self._arrange(_OPPOSITE_KEY[key_col])
                .select(key_col, "_block")
                .distinct()
            )
            grouped = key_blocks_df.repartition(self._blocks, key_col).groupBy(key_col)
            self._routes[key_col] = grouped.agg(
                collect_list("_block").alias("_blocks")
            ).persist()
            # Populate the cache now: the planner only uses its partitioning once it is materialized.
            self._routes[key_col].count()
        return self._routes[key_col]
