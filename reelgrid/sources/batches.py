"""Detect new or changed rating log batches for incremental processing."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from reelgrid.operators.skew import lookup_join
from reelgrid.runtime import materialize
from reelgrid.sources.dataset import Dataset

_APPLIED_BATCHES_KEY = "applied_batches"


@contextmanager
def changed_batches(log_df: DataFrame, target: Dataset) -> Iterator[DataFrame]:
    """Yield all lines of the batches that are new or have changed since last applied to ``target``.

    Each batch's line count and digest are committed after the block succeeds. A batch that has grown
    or whose run was interrupted is reprocessed in full, so applying a line must be idempotent.
    """
    digests_df = log_df.groupBy("batch_no").agg(
        count("*").alias("lines"), bit_xor(xxhash64("seq")).alias("digest")
    )
    if target.has_table(_APPLIED_BATCHES_KEY):
        changed_df = materialize(
            digests_df.subtract(target.read(_APPLIED_BATCHES_KEY)).select("batch_no")
        )
        min_batch, max_batch = changed_df.agg(
            F.min("batch_no"), F.max("batch_no")
        ).first()
        yield lookup_join(
            log_df.filter(col("batch_no").between(min_batch, max_batch)),
            changed_df,
            ["batch_no"],
            "left_semi",
        )
    else:
        yield log_df
    with target.change() as txn:
        txn.replace(_APPLIED_BATCHES_KEY, digests_df)
