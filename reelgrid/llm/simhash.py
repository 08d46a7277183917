"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints close in Hamming distance."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnull, struct, xxhash64, zeroifnull

from reelgrid.llm.arrays import (
    to_list_array,
    map_blocks,
    sizes_to_offsets,
    ranges,
    word_lists,
)
from reelgrid.llm.columns import document_id, limit_arrow_batch_size, sanitized_text
from reelgrid.llm.hamming import group_near_duplicates
from reelgrid.operators.skew import lookup_join
from reelgrid.runtime import materialize, shuffle_cleanup_scope

BLOCK_BYTES = 1 << 20
_SHINGLE_BATCH_SIZE = 1 << 15
_HASH_SEED = 42


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, offsets = word_lists(pc.ascii_lower(texts))
    text_bytes = (
        pc.binary_join(to_list_array(words, np.array([0, len(words)])), " ")[0]
        .as_buffer()
        .to_pybytes()
    )
    word_starts = sizes_to_offsets(pc.binary_length(words).to_numpy() + 1)
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    first_word_indices = ranges(offsets[:-1], shingle_counts)
    doc_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    starts = word_starts[first_word_indices]
    stops = (
        word_starts[
            first_word_indices + np.minimum(word_counts, shingle_words)[doc_indices]
        ]
        - 1
    )
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for batch_start in range(0, len(first_word_indices), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        shingles = [
            text_bytes[start:stop]
            for start, stop in zip(starts[batch].tolist(), stops[batch].tolist())
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)),
            "<u8",
            len(shingles),
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        batch_doc_indices, doc_starts = np.unique(doc_indices[batch], return_index=True)
        for doc_index, doc_bits in zip(
            batch_doc_indices, np.split(bits, doc_starts[1:])
        ):
            bit_counts[doc_index] += doc_bits.sum(axis=0, dtype=np.uint16)
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None], bitorder="little").view(
            "<i8"
        )
    )


def fingerprint(shingle_words: int) -> Column:
    """Return the SimHash of the full ``text`` as a signed 64-bit integer.

    Shingles are ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces, and are not
    deduplicated; a shorter text is a single shingle. A bit is set if it is set in more than half of the
    shingles' XXH64 hashes, so ties give 0. A text that is null or has no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, got {shingle_words}")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return map_blocks(
            texts,
            BLOCK_BYTES,
            lambda block: _compute_fingerprints(block, shingle_words),
        )

    return arrow_udf(fingerprint_batch, "bigint")(sanitized_text())


def _group_by_fingerprint(
    docs: DataFrame, id_col: Column, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``identity, fingerprint`` per row, and ``fingerprint, first`` with each group's minimum identity.

    Fingerprints are deduplicated first, so exact duplicates add no cost to the near-duplicate search.
    """
    with shuffle_cleanup_scope(docs.sparkSession):
        fingerprints_df = limit_arrow_batch_size(docs).select(
            id_col, fingerprint(shingle_words)
        )
        fingerprints_df = materialize(fingerprints_df.toDF("identity", "fingerprint"))
        distinct_df = materialize(
            fingerprints_df.groupBy("fingerprint").agg(F.min("identity").alias("least"))
        )
        members_df = group_near_duplicates(distinct_df, max_distance)
        representatives_df = members_df.groupBy("group").agg(
            F.min("least").alias("first")
        )
        return fingerprints_df, materialize(
            lookup_join(members_df, representatives_df, ["group"]).select(
                "fingerprint", "first"
            )
        )


def find_near_duplicate_components(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row, including duplicates.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id``
    is the minimum id in the connected component. Texts without words get no special treatment. Rows with a
    null id still connect other rows; a component with only null ids has a null ``component_id``. Other
    columns are ignored, and empty input returns an empty result.
    """
    fingerprints_df, representatives_df = _group_by_fingerprint(
        docs, document_id(), shingle_words, max_distance
    )
    components_df = lookup_join(fingerprints_df, representatives_df, ["fingerprint"])
    return components_df.select(
        col("identity").alias("doc_id"),
        "fingerprint",
        col("first").alias("component_id"),
    )


def keep_one_per_group(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate to exactly one unchanged row per near-duplicate component, keeping the minimum id.

    Null ids sort last. Ties on id are broken by a hash of the text, and any remaining ties are broken
    arbitrarily.
    """
    dedup_key = {
        "unnamed": isnull("doc_id"),
        "number": zeroifnull(document_id()),
        "content": xxhash64("text"),
    }
    key_columns = [expr.alias(name) for name, expr in dedup_key.items()]
    _, representatives_df = _group_by_fingerprint(
        docs, struct(*key_columns), shingle_words, max_distance
    )
    keyed_df = docs.select(*key_columns, struct("*").alias("row")).dropDuplicates(
        list(dedup_key)
    )
    return keyed_df.join(
        representatives_df.select("first.*").distinct(), list(dedup_key)
    ).select("row.*")
