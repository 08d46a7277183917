"""SentencePiece encoding with corpus-wide chunk deduplication, and decoding of token ids to text.

A chunk is a word plus its leading whitespace markers. If no piece crosses a chunk boundary, a text's token
ids are the concatenation of its chunks' ids. Chunks are therefore hash-partitioned into shards, each
distinct chunk is encoded once, and its ids are joined back to every position where it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from reelgrid.llm import parcels
from reelgrid.llm.arrays import (
    TokenizedBlock,
    in_blocks,
    to_list_array,
    sizes_to_offsets,
    texts_to_buffers,
    buffers_to_texts,
)
from reelgrid.llm.columns import limit_arrow_batch_size
from reelgrid.llm.parcels import (
    StoredBlocks,
    compress_each,
    decompress_each,
    to_singleton_list,
    pack_ints,
    shard_offsets,
    unpack_ints,
)
from reelgrid.llm.piece_model import PieceModel
from reelgrid.runtime import get_shuffle_partitions

# Delimits the chunks in a lookup request; this byte never occurs in valid UTF-8.
_CHUNK_SEPARATOR = b"\xff"


def _argsort_by_frequency(log_counts: np.ndarray) -> np.ndarray:
    return np.argsort(-log_counts, kind="stable").astype(np.int32)


def _index_block(tokenized: TokenizedBlock, shards: int) -> dict[str, pa.Array]:
    chunks = tokenized.distinct.cast(pa.binary())
    chunk_shards = (
        np.fromiter(
            map(xxhash.xxh32_intdigest, chunks.to_pylist()), np.int64, len(chunks)
        )
        % shards
    )
    # Sorting puts chunks with a common prefix next to each other, which improves compression.
    order = pc.sort_indices(
        pa.table({"home": chunk_shards, "chunk": chunks}),
        [("home", "ascending"), ("chunk", "ascending")],
    ).to_numpy()
    shard_ids, offsets = shard_offsets(chunk_shards[order])
    payloads = compress_each(
        pc.binary_join(to_list_array(chunks.take(order), offsets), _CHUNK_SEPARATOR)
    )
    # Frequent chunks get small dictionary indices, which compress well. Log2 counts suffice to restore the order.
    log_counts = np.log2(np.bincount(tokenized.slots)[order]).astype(np.int32)
    frequency_ranks = np.empty(len(chunks), np.int32)
    frequency_ranks[order[_argsort_by_frequency(log_counts)]] = np.arange(len(chunks))
    return {
        "sizes": pack_ints(np.diff(tokenized.offsets)),
        "slots": pack_ints(frequency_ranks[tokenized.slots]),
        "magnitudes": pack_ints(log_counts),
        "parcels": to_singleton_list(
            pa.StructArray.from_arrays([shard_ids, payloads], ["shard", "chunks"])
        ),
    }


def _decompress_chunks(requests: pa.RecordBatch) -> pa.RecordBatch:
    return requests.drop_columns("chunks").append_column(
        "chunks", decompress_each(requests["chunks"])
    )


def _encode_requests(
    requests: pa.RecordBatch, model: PieceModel, id_dtype: np.dtype
) -> pa.RecordBatch:
    """Return each request's concatenated token ids, with the dtype's maximum as a sentinel after each chunk."""
    chunks = pc.split_pattern(requests["chunks"].cast(pa.binary()), _CHUNK_SEPARATOR)
    tokenized = TokenizedBlock.of(
        chunks.values.cast(pa.string()), chunks.offsets.to_numpy()
    )
    ids_by_chunk = model.segment(tokenized.distinct)
    offsets = ids_by_chunk.offsets.to_numpy()
    terminated_ids = np.insert(
        ids_by_chunk.values.to_numpy().astype(id_dtype),
        offsets[1:],
        np.iinfo(id_dtype).max,
    )
    ids = tokenized.joined(
        to_list_array(terminated_ids, offsets + np.arange(len(offsets)))
    )
    payloads = buffers_to_texts(
        ids.values.to_numpy(), ids.offsets.to_numpy() * id_dtype.itemsize, pa.binary()
    )
    return pa.record_batch(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            "ids": compress_each(payloads),
        }
    )


def _join_by_position(
    block: dict[str, pa.Scalar], responses: pa.Table, id_dtype: np.dtype
) -> pa.ListArray:
    terminated_ids = np.frombuffer(
        texts_to_buffers(decompress_each(responses["ids"]))[0], id_dtype
    )
    chunk_ends = np.flatnonzero(terminated_ids == np.iinfo(id_dtype).max)
    ids_by_chunk = to_list_array(
        np.delete(terminated_ids, chunk_ends).astype(np.int32),
        sizes_to_offsets(np.diff(chunk_ends, prepend=-1) - 1),
    )
    ids_by_position = ids_by_chunk.take(
        _argsort_by_frequency(unpack_ints(block["magnitudes"]))[
            unpack_ints(block["slots"])
        ]
    )
    return to_list_array(
        ids_by_position.values,
        ids_by_position.offsets.to_numpy()[
            sizes_to_offsets(unpack_ints(block["sizes"]))
        ],
    )


def encode(
    docs: DataFrame, model_path: str, *, with_decoded: bool = False
) -> DataFrame:
    """Return ``doc_id, ids``, matching the SentencePiece library's token ids without BOS and EOS.

    ``with_decoded`` also adds the output of ``decode`` within the same tasks, avoiding extra Python workers.

    Every row is encoded without truncation, including duplicates and null ids; other columns are ignored.
    A null or empty text has no token ids, and empty input returns an empty result. If the model's pieces
    can cross word boundaries, each text is a single chunk. Shards larger than the block size are encoded
    one block at a time.
    """
    spark = docs.sparkSession
    model_broadcast = spark.sparkContext.broadcast(Path(model_path).read_bytes())
    model = PieceModel(model_broadcast.value)
    keep_whole = model.pieces_cross_words()
    id_dtype = np.min_scalar_type(len(model.processor))
    num_shards = get_shuffle_partitions(spark)
    block_bytes = parcels.BLOCK_BYTES

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_model = PieceModel(model_broadcast.value)
        for requests in in_blocks(
            map(_decompress_chunks, batches), block_bytes, "chunks"
        ):
            yield _encode_requests(requests, task_model, id_dtype)

    def finalize_block(
        block: dict[str, pa.Scalar], responses: pa.Table
    ) -> dict[str, pa.Array]:
        ids = _join_by_position(block, responses, id_dtype)
        return {"ids": ids} | (
            {"decoded": PieceModel(model_broadcast.value).decode(ids)}
            if with_decoded
            else {}
        )

    blocks = StoredBlocks(
        docs,
        lambda texts: _index_block(
            PieceModel(model_broadcast.value).chunks(texts, keep_whole), num_shards
        ),
        "sizes binary, slots binary, magnitudes binary, parcels array<struct<shard: int, chunks: binary>>",
    )
    responses_df = (
        blocks.parcels()
        .groupBy("shard")
        .applyInArrow(encode_shard, "block bigint, shard int, ids binary")
    )
    return blocks.assemble(
        responses_df,
        finalize_block,
        "ids array<int>" + (", decoded string" if with_decoded else ""),
    )


def decode(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into the ``decoded`` column. Null or empty ``ids`` decode to an empty string."""
    model_broadcast = encoded_df.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(PieceModel(model_broadcast.value).decode, batches)

    return limit_arrow_batch_size(encoded_df).withColumn(
        "decoded", arrow_udf(decode_batches, "string")("ids")
    )
