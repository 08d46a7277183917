"""Executor-side helpers that split Arrow text batches into blocks and dictionary-encode their words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
ROW_BYTES = 256
_SPLIT_BYTES = 2 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum ``values[offsets[i]:offsets[i + 1]]`` for each i. The segments must cover ``values``."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes and the offsets of each text within it."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_texts(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType | None = None
) -> pa.Array:
    """Build an Arrow array from bytes and offsets; the inverse of ``texts_to_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type or pa.string(), len(offsets) - 1, buffers)


def release_memory() -> None:
    """Return unused memory to the OS. Python workers are reused and would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _rebatch(
    batches: Iterable[pa.RecordBatch], block_bytes: int, column: str
) -> Iterator[pa.RecordBatch]:
    pending, remaining_bytes = [], block_bytes
    for batch in batches:
        offsets = sizes_to_offsets(
            pc.binary_length(batch[column]).to_numpy() + ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes = remaining_bytes - (offsets[stop] - offsets[start])
            start = stop
            if remaining_bytes <= 0:
                block = pa.concat_batches(pending)
                pending = []
                remaining_bytes = block_bytes
                yield block
    if pending:
        block, pending = pa.concat_batches(pending), []
        yield block


def in_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Rebatch a task's rows into blocks, each ending with the row at which ``column`` reaches ``block_bytes``."""
    for block in _rebatch(batches, block_bytes, column):
        release_memory()
        yield block


def iter_text_blocks(texts: pa.Array, block_bytes: int) -> Iterator[pa.Array]:
    return (
        block["text"]
        for block in _rebatch([pa.record_batch({"text": texts})], block_bytes, "text")
    )


def map_blocks(
    texts: pa.Array, block_bytes: int, func: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Apply ``func`` to ``texts`` one block at a time to bound memory usage."""
    return pa.concat_arrays(
        [func(block) for block in iter_text_blocks(texts, block_bytes)]
    )


@dataclass(frozen=True)
class TokenizedBlock:
    """A dictionary-encoded block of texts. The words of text i are ``distinct[slots[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    slots: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> TokenizedBlock:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(
        cls,
        texts: pa.Array,
        splitter: Callable[[pa.Array], tuple[pa.Array, np.ndarray]],
    ) -> TokenizedBlock:
        """Tokenize ``texts`` in small blocks to bound memory usage. ``splitter`` returns ``(words, offsets)``."""
        parts = [
            splitter(block) for block in iter_text_blocks(texts, _SPLIT_BYTES)
        ] or [splitter(texts)]
        encoded = pa.chunked_array([words for words, _ in parts]).dictionary_encode()
        vocabulary = (
            encoded.chunks[-1].dictionary if encoded.num_chunks else parts[0][0]
        )
        indices = pa.chunked_array(
            [chunk.indices for chunk in encoded.chunks], pa.int32()
        ).to_numpy()
        return cls(
            vocabulary,
            indices,
            sizes_to_offsets(
                np.concatenate([np.diff(offsets) for _, offsets in parts])
            ),
        )

    def joined(self, lists_per_word: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct word, concatenate the lists of each text's words."""
        gathered = lists_per_word.take(self.slots)
        return to_list_array(gathered.values, gathered.offsets.to_numpy()[self.offsets])


def word_lists(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened non-empty words and each text's offsets into them."""
    split_texts = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = split_texts.values
    offsets = split_texts.offsets.to_numpy()
    non_empty = pc.binary_length(words).to_numpy() > 0
    if non_empty.all():
        return words, offsets.astype(np.int64)
    return words.filter(non_empty), sizes_to_offsets(segment_sums(non_empty, offsets))


def split_words(texts: pa.Array) -> TokenizedBlock:
    return TokenizedBlock.split(texts, word_lists)


class WordCache:
    """Per-task cache of ``compute`` results by word. The cache is reset once it exceeds ``capacity``."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 1_500_000
    ):
        self._compute, self._capacity = compute, capacity
        self._words = self._values = None

    def lookup(self, distinct_words: pa.Array) -> pa.Array:
        if self._words is None or len(self._words) > self._capacity:
            self._words, self._values = distinct_words, self._compute(distinct_words)
            return self._values
        indices = (
            pc.index_in(distinct_words, self._words).fill_null(-1).to_numpy().copy()
        )
        cache_misses = np.flatnonzero(indices < 0)
        indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = distinct_words.take(cache_misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._values = pa.concat_arrays([self._values, self._compute(new_words)])
        return self._values.take(indices)
