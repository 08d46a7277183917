"""Encodes large arrays of hashes and counts as binary cells, one per shard of the key space."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from reelgrid.llm.arrays import sizes_to_offsets, texts_to_buffers, buffers_to_texts

# Number of leading key bits that determine the shard.
SHARD_PREFIX_BITS = 24


class ShardRouting:
    """Groups 64-bit keys by shard and deduplicates adjacent keys, using a single sort on their leading bits.

    The keys at ``sent[bounds[i]:bounds[i + 1]]`` are routed to ``shards[i]``. Duplicate keys are sent more
    than once in the rare case that a different key with the same leading bits sorts between them.
    """

    def __init__(
        self, keys: np.ndarray, shards: int, routing_keys: np.ndarray | None = None
    ):
        """Sort by ``routing_keys`` instead of ``keys`` if given; equal keys must have equal routing keys."""
        index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
        packed = (keys if routing_keys is None else routing_keys).view(
            np.uint64
        ) & ~index_mask
        packed |= np.arange(len(keys), dtype=np.uint32)
        packed.sort()
        lower_bounds = (
            np.arange(shards, dtype=np.uint64) << SHARD_PREFIX_BITS
        ) // shards << (64 - SHARD_PREFIX_BITS)
        starts = np.searchsorted(packed, lower_bounds)
        packed &= index_mask
        self._order = packed.view(np.int64)
        self.shards = np.flatnonzero(np.diff(starts, append=len(keys))).astype(np.int32)
        starts = starts[self.shards]

        sorted_keys = keys.take(self._order)
        is_run_start = np.ones(len(keys) + 1, bool)
        np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=is_run_start[1:-1])
        del sorted_keys
        is_run_start[starts] = True
        self._runs = np.flatnonzero(is_run_start)
        self.bounds = np.searchsorted(self._runs, np.append(starts, len(keys)))

    @property
    def sent(self) -> np.ndarray:
        return self._order.take(self._runs[:-1])

    @property
    def repeats(self) -> np.ndarray:
        """The number of input keys that each sent key represents."""
        return np.diff(self._runs)

    def back(self, results: np.ndarray) -> np.ndarray:
        """Scatter the results for the sent keys back to all input keys, in input order."""
        values = np.empty(len(self._order), results.dtype)
        values[self._order] = np.repeat(results, self.repeats)
        return values


def hash_cells(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap each ``bounds`` slice of 64-bit hashes in a zero-copy cell. Hashes are incompressible, so they stay raw."""
    return buffers_to_texts(hashes.view(np.uint8), 8 * bounds, pa.binary())


def decode_hashes(cells: pa.ChunkedArray) -> np.ndarray:
    """Decode and concatenate the hashes of all cells."""
    buffers = [texts_to_buffers(chunk)[0] for chunk in cells.chunks if len(chunk)]
    return np.concatenate([np.empty(0, np.uint8), *buffers]).view(np.int64)


def hash_offsets(cells: pa.ChunkedArray) -> np.ndarray:
    return sizes_to_offsets(pc.binary_length(cells).to_numpy() // 8)


def count_cells(counts: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each slice of counts as a cell: a byte-width header, then compressed byte planes, low byte first."""
    width = max((int(counts.max(initial=0)).bit_length() + 7) // 8, 1)
    planes = np.stack([(counts >> 8 * byte).astype(np.uint8) for byte in range(width)])
    header = bytes([width])
    compress = zstandard.ZstdCompressor(1).compress
    return pa.array(
        [
            header + compress(planes[:, a:b].tobytes())
            for a, b in pairwise(bounds.tolist())
        ],
        pa.binary(),
    )


def decode_counts(cells: pa.ChunkedArray) -> np.ndarray:
    """Decode and concatenate the counts of all cells, as int32 if all fit in three bytes and int64 otherwise."""
    decompress = zstandard.ZstdDecompressor().decompress
    chunks = [
        np.frombuffer(decompress(cell[1:]), np.uint8).reshape(cell[0], -1)
        for cell in cells.to_pylist()
    ]
    offsets = sizes_to_offsets(np.array([chunk.shape[1] for chunk in chunks], np.int64))
    planes = np.zeros((max(map(len, chunks), default=1), offsets[-1]), np.uint8)
    for chunk, (start, stop) in zip(chunks, pairwise(offsets)):
        planes[: len(chunk), start:stop] = chunk
    counts = planes[-1].astype(np.int32 if len(planes) < 4 else np.int64)
    for plane in planes[-2::-1]:
        counts <<= 8
        counts |= plane
    return counts


def encode_keys(keys: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Like ``hash_cells``, for ``ShardRouting`` keys: their three leading bytes are sorted, so the deltas compress."""
    low = keys.astype("<u4")
    middle = (keys >> 32).astype(np.uint8)
    prefixes = (keys >> 40).astype(np.uint32)
    deltas = np.diff(prefixes, prepend=np.uint32(0))
    deltas[bounds[:-1]] = prefixes[bounds[:-1]]
    planes = np.stack([(deltas >> 8 * byte).astype(np.uint8) for byte in range(3)])
    compress = zstandard.ZstdCompressor(1).compress
    cells = [
        b"".join(
            [
                (b - a).to_bytes(4, "little"),
                low[a:b],
                middle[a:b],
                compress(planes[:, a:b].tobytes()),
            ]
        )
        for a, b in pairwise(bounds.tolist())
    ]
    return pa.array(cells, pa.binary())


def decode_keys(cells: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated keys of all cells and the cell boundaries within them."""
    buffers = [memoryview(cell.as_buffer()) for cell in cells]
    bounds = sizes_to_offsets(
        np.array([int.from_bytes(data[:4], "little") for data in buffers], np.int64)
    )
    key_halves = np.empty((bounds[-1], 2), "<u4")
    decompress = zstandard.ZstdDecompressor().decompress
    for data, (start, stop) in zip(buffers, pairwise(bounds.tolist())):
        size = stop - start
        deltas = (
            np.frombuffer(decompress(data[4 + 5 * size :]), np.uint8)
            .reshape(3, size)
            .astype(np.uint32)
        )
        prefixes = np.cumsum(
            deltas[0] << 8 | deltas[1] << 16 | deltas[2] << 24, dtype=np.uint32
        )
        key_halves[start:stop, 0] = np.frombuffer(data, "<u4", size, 4)
        key_halves[start:stop, 1] = prefixes | np.frombuffer(
            data, np.uint8, size, 4 + 4 * size
        )
    return key_halves.view("<i8").ravel(), bounds
