"""Join every corpus position to a lookup table too large to broadcast, without shuffling the corpus.

Each block of texts is dictionary-encoded into one row: its distinct keys, packed into one lookup request
("parcel") per shard of the key space, and the dictionary index of the key at each position. These rows are
materialized bucketed by block and never shuffled again. Only the requests and their responses are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline

from reelgrid.llm.arrays import (
    in_blocks,
    to_list_array,
    sizes_to_offsets,
    release_memory,
)
from reelgrid.llm.columns import document_id, limit_arrow_batch_size, sanitized_text
from reelgrid.runtime import materialize_bucketed

# Larger blocks duplicate fewer keys, but a Python worker needs several times the block size in memory.
BLOCK_BYTES = 16 << 20


def pack_ints(numbers: np.ndarray) -> pa.Array:
    """Compress non-negative 32-bit integers into one binary value, grouping their bytes by significance."""
    byte_planes = numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return pa.array([zstandard.compress(byte_planes.tobytes(), 1)], pa.binary())


def unpack_ints(cell: pa.Scalar) -> np.ndarray:
    byte_planes = np.frombuffer(
        zstandard.decompress(cell.as_buffer()), np.uint8
    ).reshape(4, -1)
    return np.stack(byte_planes, axis=1).view("<i4").ravel()


def compress_each(values: pa.Array) -> pa.Array:
    """Compress each value with zstd. Spark's usual codecs rely on repeated sequences, which distinct keys lack."""
    return pa.array(
        map(zstandard.ZstdCompressor(1).compress, values.to_pylist()), pa.binary()
    )


def decompress_each(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdDecompressor().decompress, values.to_pylist()), pa.binary()
    )


def to_singleton_list(values: np.ndarray | pa.Array) -> pa.Array:
    return to_list_array(values, np.array([0, len(values)]))


def shard_offsets(shards: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shard ids in a sorted array and the offsets of their runs."""
    shard_ids, counts = np.unique(shards, return_counts=True)
    return shard_ids.astype(np.int32), sizes_to_offsets(counts)


class StoredBlocks:
    """Documents materialized as one row per block. ``index_fn`` computes ``columns`` for a block of texts.

    The ``parcels`` method requires a ``parcels`` column: an array of structs with a ``shard`` field.
    """

    def __init__(
        self,
        docs: DataFrame,
        index_fn: Callable[[pa.Array], dict[str, pa.Array]],
        columns: str,
    ):
        block_bytes = BLOCK_BYTES

        def build_block_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, block in enumerate(
                in_blocks(batches, block_bytes), TaskContext.get().partitionId() << 32
            ):
                id_columns = {
                    "block": pa.array([block_id], pa.int64()),
                    "doc_ids": to_singleton_list(block["doc_id"]),
                }
                yield pa.record_batch(id_columns | index_fn(block["text"]))

        texts_df = limit_arrow_batch_size(docs).select(document_id(), sanitized_text())
        blocks_df = texts_df.mapInArrow(
            build_block_rows, f"block bigint, doc_ids array<bigint>, {columns}"
        )
        self._blocks = materialize_bucketed(blocks_df, "block")

    def total(self, column: str) -> int:
        return self._blocks.agg(F.sum(column)).first()[0] or 0

    def parcels(self) -> DataFrame:
        """Return one row per lookup request, with ``block`` and the request's fields."""
        return self._blocks.select("block", inline("parcels"))

    def visit(
        self,
        answers: DataFrame,
        process_fn: Callable[[dict[str, pa.Scalar], pa.Table], pa.Table],
        columns: str,
    ) -> DataFrame:
        """Apply ``process_fn`` to each block and its lookup responses so far, sorted by shard."""

        def process_block(block_table: pa.Table, responses: pa.Table) -> pa.Table:
            release_memory()
            return process_fn(
                {name: block_table[name][0] for name in block_table.column_names},
                responses.sort_by("shard"),
            )

        return (
            self._blocks.groupBy("block")
            .cogroup(answers.groupBy("block"))
            .applyInArrow(process_block, columns)
        )

    def assemble(
        self,
        answers: DataFrame,
        finalize_fn: Callable[[dict[str, pa.Scalar], pa.Table], dict],
        columns: str,
    ) -> DataFrame:
        """Return ``doc_id`` and the ``columns`` that ``finalize_fn`` computes from each block and its responses.

        ``answers`` has one response row with ``block`` and ``shard`` per request. ``finalize_fn`` receives
        them sorted by shard.
        """

        def build_document_rows(block_table: pa.Table, responses: pa.Table) -> pa.Table:
            release_memory()
            block = {name: block_table[name][0] for name in block_table.column_names}
            return pa.table(
                {"doc_id": block["doc_ids"].values}
                | finalize_fn(block, responses.sort_by("shard"))
            )

        cogrouped = (
            self._blocks.drop("parcels")
            .groupBy("block")
            .cogroup(answers.groupBy("block"))
        )
        return cogrouped.applyInArrow(build_document_rows, f"doc_id bigint, {columns}")
