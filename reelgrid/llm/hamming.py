"""Groups 64-bit fingerprints within a small Hamming distance, using an inverted index on their bytes.

Two fingerprints within d bits have the same byte in at least 8 - d of their 8 positions. Candidate pairs
that share a posting list are filtered by this minimum number of matching bytes, and their Hamming
distance is then verified.

A posting list for a single byte would hold 1/256 of the data, so each list is keyed on w positions, with
w chosen to keep lists short. At most d of the first d + w positions differ, so indexing every combination
of w of them misses no pair.

Large clusters of near duplicates still skew some lists. These oversized lists are partitioned, and
comparing within partitions already connects almost all of a cluster. A second pass then compares only
the outliers (members outside their list's largest group) against the whole list. No task emits more than
one edge per member.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from reelgrid.operators.components import connected_components
from reelgrid.operators.skew import lookup_join
from reelgrid.runtime import materialize, get_shuffle_partitions

FINGERPRINT_BYTES = 8
# Byte positions are added to the key until the expected list size for random fingerprints is at most this.
TYPICAL_LIST = 4
# Longer lists are split into partitions of about this size. A tile is one or two partitions and fits in any task.
PART_SIZE = 512
# List sizes are estimated from a 1-in-N sample of the fingerprints.
SIZE_SAMPLING = 16
_POSTING_LIST_KEY = ["positions", "bytes"]


def _byte_position_sets(
    num_fingerprints: int, max_distance: int
) -> list[tuple[int, ...]]:
    width = 1
    while (
        width < FINGERPRINT_BYTES - max_distance
        and num_fingerprints > TYPICAL_LIST * 256**width
    ):
        width += 1
    return list(combinations(range(max_distance + width), width))


def _build_postings(df: DataFrame, position_sets: list[tuple[int, ...]]) -> DataFrame:
    """Explode each ``fingerprint`` and its ``group`` into one row per posting list it belongs to."""
    masks = [
        bytes(255 * (i in positions) for i in range(FINGERPRINT_BYTES))
        for positions in position_sets
    ]
    keys = [
        col("fingerprint").bitwiseAND(int.from_bytes(mask, "little", signed=True))
        for mask in masks
    ]
    return df.select(
        posexplode(array(*keys)).alias(*_POSTING_LIST_KEY), "fingerprint", "group"
    )


def _posting_partition(parts: Column) -> Column:
    return pmod(xxhash64("fingerprint", "positions"), parts)


def _tile_oversized_lists(postings: DataFrame) -> DataFrame:
    """Assign the postings of oversized lists to tiles, so each outlier shares a ``tile`` with every other member."""
    list_stats = (
        postings.groupBy(*_POSTING_LIST_KEY, "group")
        .count()
        .groupBy(*_POSTING_LIST_KEY)
        .agg(
            max_by("group", struct("count", "group")).alias("main"),
            ceil(F.max("count") / PART_SIZE).alias("main_parts"),
            ceil((F.sum("count") - F.max("count")) / PART_SIZE).alias("stray_parts"),
        )
    )
    in_main = col("group") == col("main")
    outlier_parts = col("stray_parts")
    parts = outlier_parts + col("main_parts")
    other_part = col("other")
    own_part = when(
        in_main, outlier_parts + _posting_partition(col("main_parts"))
    ).otherwise(_posting_partition(outlier_parts))
    return (
        lookup_join(
            postings,
            materialize(list_stats.filter(outlier_parts > 0)),
            _POSTING_LIST_KEY,
        )
        .withColumn(
            "other",
            explode(
                sequence(lit(0), when(in_main, outlier_parts).otherwise(parts) - 1)
            ),
        )
        .withColumn(
            "tile", least(own_part, other_part) * parts + greatest(own_part, other_part)
        )
    )


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted ``positions, bytes, tile, fingerprint, group`` rows into matrices that end on tile boundaries."""
    buffer = np.empty((0, 5), np.int64)
    for batch in batches:
        buffer = np.concatenate(
            [buffer, np.stack([column.to_numpy() for column in batch.columns], axis=1)]
        )
        last_tile_start = np.argmax((buffer[:, :3] == buffer[-1, :3]).all(axis=1))
        yield buffer[:last_tile_start]
        buffer = buffer[last_tile_start:]
    yield buffer


def _find_spanning_edges(
    postings: np.ndarray, first_list_by_mask: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return a spanning forest, at most one edge per group, connecting all near-duplicate pairs in these tiles."""
    fingerprints = np.ascontiguousarray(postings[:, 3])
    tile_ids = np.cumsum(np.diff(postings[:, :3], axis=0, prepend=0).any(axis=1))
    group_ids, nodes = np.unique(postings[:, 4], return_inverse=True)
    roots = np.arange(len(group_ids))
    left = np.arange(len(fingerprints))
    offset = 1
    while True:
        left = left[left + offset < len(fingerprints)]
        left = left[tile_ids[left] == tile_ids[left + offset]]
        if not len(left):
            break
        diff_bits = (fingerprints[left] ^ fingerprints[left + offset]).view("<u8")
        match_masks = np.packbits(diff_bits.view(np.uint8) == 0, bitorder="little")
        has_min_overlap = (
            np.bitwise_count(match_masks) >= FINGERPRINT_BYTES - max_distance
        )
        # A pair can share several posting lists; verify it only in the first one.
        candidates = np.flatnonzero(
            has_min_overlap & (first_list_by_mask[match_masks] == postings[left, 0])
        )
        verified = left[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        a, b = nodes[verified], nodes[verified + offset]
        while (roots[a] != roots[b]).any():
            np.minimum.at(
                roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
        offset += 1
    has_parent = roots != np.arange(len(group_ids))
    return pa.record_batch(
        {"a": group_ids[roots[has_parent]], "b": group_ids[has_parent]}
    )


def _merge_groups(
    df: DataFrame, tiles: DataFrame, position_sets: list[tuple], max_distance: int
) -> DataFrame:
    """Relabel ``df`` so that groups connected by near-duplicate pairs in the tiles share one ``group``."""
    position_masks = np.array(
        [sum(1 << i for i in positions) for positions in position_sets]
    )
    first_list_by_mask = np.argmax(
        np.arange(256)[:, None] & position_masks == position_masks, axis=1
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for postings in _iter_complete_tiles(batches):
            yield _find_spanning_edges(postings, first_list_by_mask, max_distance)

    tile_key = [*_POSTING_LIST_KEY, "tile"]
    partitioned = tiles.repartition(
        get_shuffle_partitions(df.sparkSession), *tile_key
    ).sortWithinPartitions(*tile_key)
    edges = partitioned.select(*tile_key, "fingerprint", "group").mapInArrow(
        find_edges, "a bigint, b bigint"
    )
    components = materialize(
        connected_components(edges, col("a")).toDF("group", "merged")
    )
    relabeled = lookup_join(df, components, ["group"], "left").withColumn(
        "group", coalesce("merged", "group")
    )
    return materialize(relabeled.select(*df.columns))


def group_near_duplicates(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add a ``group`` column to rows with distinct ``fingerprint`` values.

    A group is a connected component of pairs within ``max_distance`` bits, labeled by one of its fingerprints.
    """
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(
            f"max_distance must be from 0 to {FINGERPRINT_BYTES - 1}, got {max_distance}"
        )
    position_sets = _byte_position_sets(fingerprints.count(), max_distance)
    singletons = fingerprints.withColumn("group", col("fingerprint"))
    postings = _build_postings(singletons, position_sets)
    # Sizes only affect how a list is partitioned, never which pairs are found, so a sample is sufficient.
    sampled = postings.filter(pmod(xxhash64("fingerprint"), lit(SIZE_SAMPLING)) == 0)
    sizes = sampled.groupBy(*_POSTING_LIST_KEY).agg(
        ceil(count("*") * SIZE_SAMPLING / PART_SIZE).alias("parts")
    )
    oversized = materialize(sizes.filter("parts > 1"))

    tiles = lookup_join(postings, oversized, _POSTING_LIST_KEY, "left").withColumn(
        "tile", _posting_partition(coalesce("parts", lit(1)))
    )
    grouped = _merge_groups(singletons, tiles, position_sets, max_distance)
    if oversized.isEmpty():
        return grouped
    oversized_postings = lookup_join(
        _build_postings(grouped, position_sets),
        oversized,
        _POSTING_LIST_KEY,
        "left_semi",
    )
    return _merge_groups(
        grouped,
        _tile_oversized_lists(materialize(oversized_postings)),
        position_sets,
        max_distance,
    )
