"""Row numbers, running totals and rankings without shuffling a table into a single partition."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from reelgrid.operators.skew import find_hot_keys, deterministic_salt
from reelgrid.runtime import checkpoint

SortKey = Column | str


def _lookup_by_block(values_by_block: dict[int, float], kind: str) -> Column:
    """Look up the value for each row's ``_block`` in a literal array with element type ``kind``."""
    dense_values = [
        values_by_block.get(block, 0)
        for block in range(max(values_by_block, default=0) + 1)
    ]
    return from_json(lit(json.dumps(dense_values)), f"array<{kind}>")[col("_block")]


class SortedRows:
    """A table range-partitioned into sorted blocks of similar size, one per task.

    Equal sort keys are salted across blocks, so frequent values don't cause skew.
    Range boundaries are sampled, so the result is checkpointed to give later passes and
    retried tasks the same blocks. Only one summary row per block is collected to the driver.
    """

    def __init__(self, rows: DataFrame, *order: SortKey):
        partitioned_df = rows.withColumn(
            "_tie", deterministic_salt(rows)
        ).repartitionByRange(*order, "_tie")
        self._rows = checkpoint(
            partitioned_df.drop("_tie")
            .sortWithinPartitions(*order)
            .withColumns(
                {"_block": spark_partition_id(), "_id": monotonically_increasing_id()}
            )
        )

    @classmethod
    def from_runs(cls, rows: DataFrame, *key: str) -> SortedRows:
        """Order rows by a non-null string or integer ``key``, preserving input order within each key.

        Intended for keys with few distinct values per partition, such as the file split a line came from.
        If each key's rows are contiguous, they already form a block and are not shuffled.
        """
        checkpointed_df = checkpoint(
            rows.withColumn("_id", monotonically_increasing_id())
        )
        runs = sorted(
            checkpointed_df.groupBy(*key)
            .agg(F.min("_id"), F.max("_id"), F.count("*"))
            .collect()
        )
        if any(last_id - first_id + 1 != size for *_, first_id, last_id, size in runs):
            return cls(checkpointed_df, *key, "_id")
        blocks_json = json.dumps(
            [dict(zip(key, run), _block=block) for block, run in enumerate(runs)]
        )
        schema = ArrayType(
            StructType([rows.schema[name] for name in key]).add("_block", "integer")
        )
        blocks_df = rows.sparkSession.range(0, 1, 1, 1).select(
            inline(from_json(lit(blocks_json), schema))
        )
        instance = cls.__new__(cls)
        instance._rows = checkpointed_df.join(broadcast(blocks_df), list(key)).select(
            *checkpointed_df.columns, "_block"
        )
        instance._blocks = [
            (block, first_id, size)
            for block, (*_, first_id, _, size) in enumerate(runs)
        ]
        return instance

    @cached_property
    def _blocks(self) -> list[tuple[int, int, int]]:
        """The block id, first row id and row count of each block, in block order."""
        return sorted(
            self._rows.groupBy("_block").agg(F.min("_id"), F.count("*")).collect()
        )

    def count(self) -> int:
        return sum(size for _, _, size in self._blocks)

    def numbered(self, name: str, start: int = 1) -> DataFrame:
        """Add a ``name`` column of consecutive row numbers in sort order, beginning at ``start``."""
        offsets = {}
        for block, first_id, size in self._blocks:
            offsets[block] = start - first_id
            start += size
        row_number = col("_id") + _lookup_by_block(offsets, "bigint")
        return self._rows.withColumn(name, row_number).drop("_block", "_id")

    def running_totals(self, *columns: str) -> DataFrame:
        """Add the inclusive cumulative sum ``<column>_so_far`` and the grand total ``<column>_total``.

        The columns must be non-null integers or doubles.
        """
        block_sums_df = self._rows.groupBy("_block").agg(
            *(F.sum(name).alias(name) for name in columns)
        )
        block_sums = sorted(block_sums_df.collect())
        running_window = (
            Window.partitionBy("_block")
            .orderBy("_id")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        new_cols = {}
        for name, dtype in block_sums_df.dtypes[1:]:
            prefix_sums = list(accumulate((row[name] for row in block_sums), initial=0))
            offsets = {
                row["_block"]: total for row, total in zip(block_sums, prefix_sums)
            }
            new_cols[f"{name}_so_far"] = F.sum(name).over(
                running_window
            ) + _lookup_by_block(offsets, dtype)
            new_cols[f"{name}_total"] = lit(prefix_sums[-1]).cast(dtype)
        partitioned_df = self._rows.repartitionById(
            block_sums[-1]["_block"] + 1 if block_sums else 1, "_block"
        )
        return partitioned_df.withColumns(new_cols).drop("_block", "_id")


def top_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[SortKey], count: int
) -> DataFrame:
    """Return the top ``count`` rows per group, with a 1-based ``position``.

    Spark applies the limit in every task before the shuffle, so large groups are reduced early.
    """
    position = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("position", position).filter(col("position") <= count)


def get_top_n_rows(rows: DataFrame, order: Sequence[SortKey], count: int) -> DataFrame:
    """Return the top ``count`` rows of the table, with a 1-based ``position``."""
    top_df = rows.orderBy(*order).limit(count)
    return top_df.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def flag_first_row_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[SortKey], name: str
) -> DataFrame:
    """Add a boolean ``name`` column that is true only for the first row per key, keeping all rows.

    Hot keys are salted and ranked in two stages: within each salt bucket, then across the buckets' first rows.
    """

    def is_first(*salt_cols: SortKey) -> Column:
        return (
            F.row_number().over(Window.partitionBy(*key, *salt_cols).orderBy(*order))
            == 1
        )

    salting = find_hot_keys(rows, key)
    if salting is None:
        return rows.withColumn(name, is_first())
    salted_df = salting.split(rows).withColumn(name, is_first(salting.salt))
    salt_unless_first = when(~col(name), col(salting.salt))
    return salted_df.withColumn(name, col(name) & is_first(salt_unless_first)).drop(
        salting.salt
    )
