"""Wavelet matrix (Claude, Navarro and Ordonez, 2015): a sequence stored as bit planes with rank and select.

Plane 0 holds the most significant bit of every symbol. Each subsequent plane holds the next bit, after the
symbols have been stably partitioned by their bit in the previous plane, zeros first.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np

# Number of 64-bit words per rank directory entry.
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS


class BitPlane:
    """A packed bit vector in little-endian bit order. The rank directory is built lazily and adds 12.5% overhead."""

    def __init__(self, packed: bytes, size: int):
        self.packed, self.size = packed, size

    @cached_property
    def _blocks(self) -> np.ndarray:
        padded = bytes(self.packed).ljust(
            (self.size // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, b"\0"
        )
        return np.frombuffer(padded, "<u8").reshape(-1, _BLOCK_WORDS)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return np.concatenate(
            [[0], np.cumsum(np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64))]
        )

    @property
    def zeros(self) -> int:
        return self.size - int(self._ones_before[-1])

    def bits(self) -> np.ndarray:
        return np.unpackbits(
            np.frombuffer(self.packed, np.uint8), count=self.size, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            np.frombuffer(self.packed, np.uint8)[positions >> 3] >> (positions & 7)
        ) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_indices, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        prefix_lengths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        words = np.where(
            prefix_lengths > 0,
            self._blocks[block_indices] << ((64 - prefix_lengths) & 63),
            0,
        )
        return self._ones_before[block_indices] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` at each zero-based rank."""
        block_ranks = (
            self._ones_before
            if bit
            else _BLOCK_BITS * np.arange(len(self._ones_before)) - self._ones_before
        )
        block_indices = np.searchsorted(block_ranks, ranks, side="right") - 1
        words = self._blocks[block_indices] if bit else ~self._blocks[block_indices]
        popcounts = np.bitwise_count(words).astype(np.int16)
        remaining = ranks - block_ranks[block_indices]
        is_skipped = np.cumsum(popcounts, axis=1, dtype=np.int16) <= remaining[:, None]
        remaining -= (popcounts * is_skipped).sum(axis=1)
        word = words[np.arange(len(ranks)), is_skipped.sum(axis=1)]
        positions = block_indices * _BLOCK_BITS + 64 * is_skipped.sum(axis=1)
        for half_width in (32, 16, 8, 4, 2, 1):
            low_popcount = np.bitwise_count(word & np.uint64((1 << half_width) - 1))
            in_upper_half = low_popcount <= remaining
            word = np.where(in_upper_half, word >> np.uint64(half_width), word)
            remaining -= low_popcount * in_upper_half
            positions += half_width * in_upper_half
        return positions

    def descend(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions in this plane to positions in the next plane, given the bit of each symbol."""
        ones_before = self.rank(positions)
        return np.where(bits, self.zeros + ones_before, positions - ones_before)


class WaveletMatrix:
    """A symbol sequence with vectorized queries, each costing one rank or select per plane."""

    def __init__(self, planes: Sequence[bytes], size: int):
        self.planes = [BitPlane(packed, size) for packed in planes]
        self.size = size

    @classmethod
    def build(cls, symbols: np.ndarray) -> WaveletMatrix:
        """Build a matrix from unsigned symbols, with one plane per bit of the largest symbol."""
        planes = []
        for shift in reversed(range(int(symbols.max(initial=0)).bit_length())):
            is_set = (symbols & (1 << shift)) != 0
            planes.append(np.packbits(is_set, bitorder="little").tobytes())
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )
        return cls(planes, len(symbols))

    def to_array(self) -> np.ndarray:
        """Decode the full sequence by inverting each stable partition, from the last plane to the first."""
        symbols = np.zeros(self.size, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            restored = np.empty_like(symbols)
            zero_positions = np.flatnonzero(~bits)
            restored[zero_positions] = symbols[: len(zero_positions)]
            restored[np.flatnonzero(bits)] = symbols[len(zero_positions) :] | (
                1 << shift
            )
            symbols = restored
        return symbols

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbol at each position."""
        symbols = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            symbols = 2 * symbols + bits
            positions = plane.descend(positions, bits)
        return symbols

    def _path(self, symbol: int) -> list[tuple[BitPlane, int]]:
        return [
            (plane, symbol >> (len(self.planes) - 1 - i) & 1)
            for i, plane in enumerate(self.planes)
        ]

    def _to_bottom(self, symbol: int, positions: np.ndarray) -> np.ndarray:
        for plane, bit in self._path(symbol):
            positions = plane.descend(positions, bit)
        return positions

    def rank(self, symbol: int, positions: np.ndarray) -> np.ndarray:
        """Return the number of occurrences of ``symbol`` before each position."""
        bottom_positions = self._to_bottom(symbol, np.append(positions, 0))
        return bottom_positions[:-1] - bottom_positions[-1]

    def select(self, symbol: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``symbol`` at each zero-based rank."""
        positions = self._to_bottom(symbol, np.zeros(1, np.int64)) + ranks
        for plane, bit in reversed(self._path(symbol)):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions
