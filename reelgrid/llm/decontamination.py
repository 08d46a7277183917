"""Finds documents that contain a benchmark item, either verbatim or within a few word edits.

The benchmark is indexed in blocks of bounded size, and each index is broadcast to the documents, so
the corpus is never shuffled. See ``edit_search`` for the algorithm.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrow_udf,
    col,
    concat,
    explode,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    split,
    trim,
    xxhash64,
)

from reelgrid.functions.names import make_unique_name
from reelgrid.llm.arrays import ROW_BYTES, map_blocks
from reelgrid.llm.columns import (
    WHITESPACE_PATTERN,
    limit_arrow_batch_size,
    sanitized_text,
)
from reelgrid.llm.edit_search import ItemIndex, SearchConfig
from reelgrid.runtime import materialize

BLOCK_BYTES = 4 << 20
# Approximate limit on the benchmark text that is indexed and broadcast at once.
BENCHMARK_BYTES = 16 << 20
_LEAKS_TYPE = "array<struct<edits: int, item_id: bigint>>"


def _iter_benchmark_blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    items = benchmark.select(col("item_id").cast("bigint"), sanitized_text()).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 0
    num_blocks = total_bytes // BENCHMARK_BYTES + 1
    for block_id in range(num_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        yield block_items.toArrow().sort_by(
            [("text", "ascending"), ("item_id", "ascending")]
        )


def _build_leaks_column(
    spark: SparkSession, items: pa.Table, config: SearchConfig
) -> Column:
    index = ItemIndex(items["text"].combine_chunks(), config)
    broadcast_index = spark.sparkContext.broadcast(
        cloudpickle.dumps((index, items["item_id"].to_pylist()))
    )

    def search_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_index, item_ids = pickle.loads(broadcast_index.value)
        dtype = pa.list_(pa.struct({"edits": pa.int32(), "item_id": pa.int64()}))

        def search_block(texts: pa.Array) -> pa.Array:
            matches = local_index.matches(texts)
            return pa.array(
                [
                    [(edits, item_ids[item]) for item, edits in hits.items()]
                    for hits in matches
                ],
                dtype,
            )

        for batch in batches:
            yield map_blocks(batch, BLOCK_BYTES, search_block)

    return arrow_udf(search_batches, _LEAKS_TYPE)(sanitized_text())


def add_long_line_items(benchmark: DataFrame, min_words: int = 10) -> DataFrame:
    """Return the items plus, under the same ids, each of their lines with at least ``min_words`` words.

    Searching for these also detects partial copies of an item from which some lines were removed.
    """
    lines = F.filter(
        split("text", "\n"),
        lambda line: size(split(trim(line), WHITESPACE_PATTERN)) >= min_words,
    )
    return benchmark.select(
        "item_id", explode(array_prepend(lines, col("text"))).alias("text")
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SearchConfig | None = None,
    name: str = "leaks",
) -> DataFrame:
    """Add or replace column ``name`` with the ``edits, item_id`` of each document's matches, closest first.

    ``benchmark`` has columns ``item_id, text``. The full text is searched, ignoring case, whitespace and
    ASCII punctuation. Every match is verified, so there are no false positives. Null or empty texts never
    match, on either side. Duplicate documents each get their own result, a duplicate item is reported
    once, and ids may be null. Either table may be empty.
    """
    result = None
    for items in _iter_benchmark_blocks(benchmark):
        leaks = _build_leaks_column(docs.sparkSession, items, config or SearchConfig())
        if result is None:
            result = limit_arrow_batch_size(docs).withColumn(name, leaks)
        else:
            # Materialize between blocks so that a task holds only one index in memory at a time.
            result = materialize(result).withColumn(name, concat(name, leaks))
    return result.withColumn(name, sort_array(name))


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig | None = None
) -> DataFrame:
    """Drop the documents in which ``find_leaks`` finds a match, leaving the rest unchanged."""
    leaks_col = make_unique_name("leaks", docs.columns)
    return (
        find_leaks(docs, benchmark, config, leaks_col)
        .filter(size(leaks_col) == 0)
        .drop(leaks_col)
    )
