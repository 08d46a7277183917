"""Store a tokenized corpus as wavelet-matrix shards that can be read, counted and searched directly.

``<folder>/shards`` has one single-row, zstd-compressed Parquet file per shard. It contains the document ids and
lengths, the ``alphabet`` of token ids in descending order of frequency, and the bit ``planes`` of each token's
index in that alphabet. A run is the set of shards written by one task. ``<folder>/manifest.json`` is published
last and records the global token offset of each run.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, spark_partition_id, xxhash64

from reelgrid import files
from reelgrid.llm.arrays import (
    in_blocks,
    to_list_array,
    sizes_to_offsets,
    buffers_to_texts,
)
from reelgrid.llm.columns import document_id, limit_arrow_batch_size, sanitized_text
from reelgrid.llm.parcels import to_singleton_list
from reelgrid.llm.token_ids import BlockEncoder
from reelgrid.llm.wavelet import WaveletMatrix
from reelgrid.runtime import (
    estimated_bytes,
    shuffle_cleanup_scope,
    get_shuffle_partitions,
)

# Target sizes: bytes of text per shard, and bytes of stored input per run.
SHARD_BYTES = 8 << 20
RUN_BYTES = 64 << 20
_LOOKUP_BATCH_SIZE = 1 << 16
_MANIFEST_FILE = "manifest.json"
_SHARD_SCHEMA = (
    "run int, start_in_run bigint, size bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "alphabet array<int>, planes array<binary>"
)


def _build_shard_row(
    doc_ids: pa.Array, encoded: pa.ListArray, end_id: int, start_in_run: int
) -> pa.RecordBatch:
    offsets = encoded.offsets.to_numpy().astype(np.int64)
    token_ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
    counts = np.bincount(token_ids)
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    token_to_symbol = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
    token_to_symbol[alphabet] = np.arange(len(alphabet))
    planes = [
        plane.packed for plane in WaveletMatrix.build(token_to_symbol[token_ids]).planes
    ]
    return pa.record_batch(
        {
            "run": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "start_in_run": [start_in_run],
            "size": [len(token_ids)],
            "doc_ids": to_singleton_list(doc_ids),
            "lengths": to_singleton_list(np.diff(offsets) + 1),
            "alphabet": to_singleton_list(alphabet.astype(np.int32)),
            "planes": to_singleton_list(pa.array(planes, pa.binary())),
        }
    )


class Shard:
    """A shard file loaded into a task's memory; ``start`` is the number of tokens in all preceding shards."""

    def __init__(self, batch: pa.RecordBatch, row_index: int):
        self.start = batch["start"][row_index].as_py()
        self.doc_ids = batch["doc_ids"][row_index].values
        self.offsets = sizes_to_offsets(batch["lengths"][row_index].values.to_numpy())
        self.alphabet = batch["alphabet"][row_index].values.to_numpy()
        self.matrix = WaveletMatrix(
            batch["planes"][row_index].as_py(), int(self.offsets[-1])
        )

    def documents(self, packed: bool) -> Iterator[list]:
        ids = self.alphabet.astype("<i4")[self.matrix.to_array()]
        ids = (
            buffers_to_texts(ids, 4 * self.offsets, pa.binary())
            if packed
            else to_list_array(ids, self.offsets)
        )
        yield [self.doc_ids, self.start + self.offsets[:-1], ids]

    def counts(self, token_ids: Sequence[int]) -> Iterator[list]:
        symbols = np.flatnonzero(np.isin(self.alphabet, token_ids))
        counts = [
            self.matrix.rank(symbol, self.offsets[-1:])[0]
            for symbol in symbols.tolist()
        ]
        yield [self.alphabet[symbols], np.array(counts, np.int64)]

    def occurrences(self, token_id: int) -> Iterator[list]:
        for symbol in np.flatnonzero(self.alphabet == token_id).tolist():
            count = self.matrix.rank(symbol, self.offsets[-1:])[0]
            for batch_start in range(0, count, _LOOKUP_BATCH_SIZE):
                positions = self.matrix.select(
                    symbol,
                    np.arange(
                        batch_start, min(batch_start + _LOOKUP_BATCH_SIZE, count)
                    ),
                )
                doc_indices = np.searchsorted(self.offsets, positions, side="right") - 1
                yield [
                    self.start + positions,
                    self.doc_ids.take(doc_indices),
                    positions - self.offsets[doc_indices],
                ]

    def span(self, start: int, stop: int) -> Iterator[list]:
        end = min(stop - self.start, self.matrix.size)
        for batch_start in range(max(start - self.start, 0), end, _LOOKUP_BATCH_SIZE):
            positions = np.arange(
                batch_start, min(batch_start + _LOOKUP_BATCH_SIZE, end)
            )
            yield [self.start + positions, self.alphabet[self.matrix.access(positions)]]


class TokenShards:
    """Query interface for a folder of shards. Positions are zero-based token offsets across all shards."""

    def __init__(self, spark: SparkSession, folder: str):
        run_starts = json.loads(files.read_text(spark, f"{folder}/{_MANIFEST_FILE}"))[
            "run_starts"
        ]
        run_start = from_json(lit(json.dumps(run_starts)), "array<bigint>")[col("run")]
        shards_df = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
        self._shards = limit_arrow_batch_size(shards_df).withColumn(
            "start", run_start + col("start_in_run")
        )
        self.size = run_starts[-1]

    def _ask(
        self,
        query_fn: Callable[[Shard], Iterable[list]],
        columns: str,
        predicate: Column | None = None,
    ) -> DataFrame:
        column_names = [column.split()[0] for column in columns.split(", ")]

        def query_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(len(batch)):
                    yield from (
                        pa.record_batch(arrays, column_names)
                        for arrays in query_fn(Shard(batch, row_index))
                    )

        return (
            self._shards if predicate is None else self._shards.filter(predicate)
        ).mapInArrow(query_shards, columns)

    def documents(self, packed: bool = False) -> DataFrame:
        """Return ``doc_id, start, ids``: each document's start position and token ids, including the end id.

        ``ids`` is an array, or a binary value of little-endian 32-bit integers if ``packed`` is true.
        """
        columns = (
            f"doc_id bigint, start bigint, ids {'binary' if packed else 'array<int>'}"
        )
        return self._ask(lambda shard: shard.documents(packed), columns)

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``token_id, count`` for the given ids that occur, using one rank query per id and shard."""
        shard_counts = self._ask(
            lambda shard: shard.counts(token_ids), "token_id int, count bigint"
        )
        return shard_counts.groupBy("token_id").agg(F.sum("count").alias("count"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return ``position, doc_id, offset`` for every occurrence of a token; ``offset`` is within the document."""
        return self._ask(
            lambda shard: shard.occurrences(token_id),
            "position bigint, doc_id bigint, offset bigint",
        )

    def span(self, start: int, stop: int) -> DataFrame:
        """Return ``position, token_id`` for the positions in the half-open range ``[start, stop)``."""
        overlaps = (col("start") < stop) & (col("start") + col("size") > start)
        return self._ask(
            lambda shard: shard.span(start, stop),
            "position bigint, token_id int",
            overlaps,
        )


def write_token_shards(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> TokenShards:
    """Tokenize each text in full, append ``end_id``, and write the ids to a new folder in ``doc_id`` order.

    A null or empty text is encoded as just the end id. Null ids sort last, ties are broken by a hash of
    the text, and duplicate rows are kept. A document is never split across shards, regardless of its
    length. Other columns are ignored, and empty input produces a folder with no shards. Spark commits
    the files, so a retried task does not duplicate its output.
    """
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    shard_bytes = SHARD_BYTES

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BlockEncoder(tokenizer_json.value)
        tokens_written = 0
        for block in in_blocks(batches, shard_bytes):
            row = _build_shard_row(
                block["doc_id"], encoder.encode(block["text"]), end_id, tokens_written
            )
            tokens_written += row["size"][0].as_py()
            yield row

    num_runs = max(
        min(estimated_bytes(docs) // RUN_BYTES, get_shuffle_partitions(spark)),
        spark.sparkContext.defaultParallelism,
    )
    # Exact duplicates are interchangeable, so the source partition id can spread them over several runs.
    tiebreakers = {"content": xxhash64("text"), "origin": spark_partition_id()}
    sort_keys = [col("doc_id").asc_nulls_last(), *tiebreakers]
    texts = (
        limit_arrow_batch_size(docs)
        .select(document_id(), sanitized_text())
        .withColumns(tiebreakers)
    )
    sorted_texts = texts.repartitionByRange(num_runs, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    writer = sorted_texts.mapInArrow(build_shards, _SHARD_SCHEMA).write.option(
        "maxRecordsPerFile", 1
    )
    with shuffle_cleanup_scope(spark):
        writer.parquet(f"{folder}/shards", compression="zstd")

    shards_df = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
    run_sizes = dict(shards_df.groupBy("run").agg(F.sum("size")).collect())
    run_starts = sizes_to_offsets(
        np.array(
            [run_sizes.get(run, 0) for run in range(max(run_sizes, default=0) + 1)]
        )
    )
    files.publish_text(
        spark,
        folder,
        _MANIFEST_FILE,
        json.dumps({"end_id": end_id, "run_starts": run_starts.tolist()}),
    )
    return TokenShards(spark, folder)
