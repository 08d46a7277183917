"""Skew-resistant joins for data in which one key holds a large share of the rows.

A side within the session's broadcast threshold is broadcast, which avoids a shuffle. Otherwise hot
keys are detected by sampling: their rows are salted, and the matching rows on the other side are
replicated for every salt value. Sampling only affects partitioning, never the join result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType, VariantType

from reelgrid.runtime import (
    fits_broadcast,
    materialize,
    get_shuffle_partitions,
    choose_num_partitions,
)

SAMPLE_RATE = 0.01
# Lower bound on the target number of rows per salt bucket.
MIN_PIECE_ROWS = 20_000
# Rows per side in one block of ``cross_join``.
PRODUCT_BLOCK_ROWS = 1024


def quoted(name: str) -> Column:
    """Return the column with this exact name, escaping it in case it contains dots."""
    return col("`" + name.replace("`", "``") + "`")


def deterministic_salt(df: DataFrame) -> Column:
    """Return a hash that distributes rows evenly, including duplicates in different partitions.

    Unlike ``rand``, it doesn't depend on row order, so a retried task gives each row the same salt.
    """
    atomic_cols = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    return xxhash64(spark_partition_id(), *atomic_cols)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before a step that multiplies its rows."""
    return df.repartition(choose_num_partitions(df)) if fits_broadcast(df) else df


@dataclass(frozen=True)
class Salting:
    """Salts the hot keys listed in ``hot``, whose ``pieces`` column holds each key's salt bucket count.

    Every hot key exceeds the average load per task, so ``hot`` has fewer rows than there are shuffle
    partitions and can always be broadcast.
    """

    hot: DataFrame
    keys: Sequence[str]
    pieces: str = "_pieces"
    salt: str = "_salt"

    def split(self, df: DataFrame) -> DataFrame:
        """Assign each row to one salt bucket of its key."""
        return self._salted(df, pmod(deterministic_salt(df), self._piece_count()))

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every salt bucket of its key."""
        return self._salted(df, explode(sequence(lit(0), self._piece_count() - 1)))

    def _piece_count(self) -> Column:
        return coalesce(self.pieces, lit(1))

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        aliases = {f"_hot_{i}": key for i, key in enumerate(self.keys)}
        hot_keys_df = self.hot.select(
            *(col(key).alias(name) for name, key in aliases.items()), self.pieces
        )
        join_condition = [
            col(key).eqNullSafe(col(name)) for name, key in aliases.items()
        ]
        joined_df = df.join(broadcast(hot_keys_df), join_condition, "left")
        return joined_df.withColumn(self.salt, salt).drop(self.pieces, *aliases)


def _estimate_key_counts(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    sample_df = df.select(*keys).sample(SAMPLE_RATE, seed=0)
    return sample_df.groupBy(*keys).agg((count("*") / SAMPLE_RATE).alias(name))


def _find_overloaded_keys(key_loads_df: DataFrame) -> DataFrame | None:
    """Return the keys whose ``_load`` exceeds the per-task target, with their salt count in ``_pieces``."""
    total_load = key_loads_df.agg(F.sum("_load")).scalar()
    target_load = greatest(
        total_load / get_shuffle_partitions(key_loads_df.sparkSession),
        lit(MIN_PIECE_ROWS),
    )
    hot_keys_df = key_loads_df.withColumn(
        "_pieces", ceil(col("_load") / target_load)
    ).filter("_pieces > 1")
    hot_keys_df = materialize(hot_keys_df)
    return None if hot_keys_df.isEmpty() else hot_keys_df


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Salting | None:
    """Return a ``Salting`` for the keys of ``df`` that are too large for one task, or None if none are."""
    if fits_broadcast(df):
        return None
    hot_keys_df = _find_overloaded_keys(_estimate_key_counts(df, keys, "_load"))
    return None if hot_keys_df is None else Salting(hot_keys_df, keys)


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed ``fact_df`` to a lookup table with few rows per key (inner, left, semi or anti)."""
    if fits_broadcast(lookup_df):
        return fact_df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(fact_df, lookup_df, keys, how)


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``lookup_join``, salting hot keys, when the lookup table is large or of unknown size."""
    salting = find_hot_keys(fact_df, keys)
    if salting is None:
        return fact_df.join(lookup_df, list(keys), how)
    joined_df = salting.split(fact_df).join(
        salting.copy(lookup_df), [*keys, salting.salt], how
    )
    return joined_df.drop(salting.salt)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join on keys that may be frequent on both sides; ``right`` should be the smaller side."""
    if fits_broadcast(right):
        return repartition_if_small(left).join(broadcast(right), list(keys))
    return salted_many_to_many_join(left, right, keys)


def salted_many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join with both sides salted, splitting each hot key's output into a grid of near-square blocks.

    A key's load is its output row count, which Spark's built-in skew handling doesn't account for.
    """
    keys = list(keys)
    counts_df = _estimate_key_counts(left, keys, "_left").join(
        _estimate_key_counts(right, keys, "_right"), keys, "full"
    )
    # A key sampled only once is most likely rare, so the first sampled row is not scaled up.
    left_count, right_count = (
        coalesce(col(side) - 1 / SAMPLE_RATE, lit(0)) + 1
        for side in ("_left", "_right")
    )
    hot_keys_df = _find_overloaded_keys(
        counts_df.withColumn(
            "_load", greatest(left_count * right_count, "_left", "_right")
        )
    )
    if hot_keys_df is None:
        return left.join(right.hint("merge"), keys)

    num_left_salts = least(
        ceil(sqrt(col("_pieces") * left_count / right_count)), "_pieces"
    )
    hot_keys_df = hot_keys_df.withColumns(
        {"_across": num_left_salts, "_down": ceil(col("_pieces") / num_left_salts)}
    )
    left_salting = Salting(hot_keys_df, keys, "_across", "_left_salt")
    right_salting = Salting(hot_keys_df, keys, "_down", "_right_salt")
    salted_keys = [*keys, left_salting.salt, right_salting.salt]
    # An explicit partition count stops AQE from coalescing blocks with small inputs but large outputs.
    num_partitions = get_shuffle_partitions(left.sparkSession)
    left = right_salting.copy(left_salting.split(left)).repartition(
        num_partitions, *salted_keys
    )
    right = left_salting.copy(right_salting.split(right)).repartition(
        num_partitions, *salted_keys
    )
    return left.join(right.hint("merge"), salted_keys).drop(
        left_salting.salt, right_salting.salt
    )


def cross_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the Cartesian product, for reports that need every combination of rows.

    If ``right`` fits in a single block, it is attached to each left row without shuffling ``left``.
    Otherwise the product is built in blocks of bounded size, so no task has to hold a large side in full.
    """

    def count_blocks(df: DataFrame) -> int:
        return df.count() // PRODUCT_BLOCK_ROWS + 1

    def partition_by_block(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        df = df.withColumn(
            block_col, pmod(deterministic_salt(df), lit(num_blocks)).cast("int")
        )
        df = df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return df.repartition(num_partitions, "_across", "_down")

    num_right_blocks = count_blocks(right)
    if num_right_blocks == 1:
        right_rows = right.agg(collect_list(struct("*"))).scalar()
        return left.withColumn("_block", right_rows).select(
            *map(quoted, left.columns), inline("_block")
        )
    num_left_blocks = count_blocks(left)
    num_partitions = min(
        num_left_blocks * num_right_blocks, get_shuffle_partitions(left.sparkSession)
    )
    left = partition_by_block(
        left, "_across", num_left_blocks, "_down", num_right_blocks
    )
    right = partition_by_block(
        right, "_down", num_right_blocks, "_across", num_left_blocks
    )
    return left.join(right.hint("merge"), ["_across", "_down"]).drop("_across", "_down")
