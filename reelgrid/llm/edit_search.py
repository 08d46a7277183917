"""Finds passages within a few word edits of known items, using CGK embeddings and sampled coordinates.

The embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence. Each step emits
the current word, and a random bit derived from that word and step decides whether to advance. Two walks
misaligned by an edit resynchronize, so few edits give a small Hamming distance. A few sampled coordinates of
the embedding form a hash key, and independent repetitions increase recall (Zhang and Zhang, 2017).
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelgrid.llm.arrays import (
    TokenizedBlock,
    to_list_array,
    ranges,
    split_words,
    texts_to_buffers,
    buffers_to_texts,
)

# Reserved symbols for padding past the end of a window and for out-of-vocabulary words.
PADDING, UNKNOWN = 0, 1
# Maximum ratio of item length to window size among items that share a window size.
_SIZE_RATIO = 1.2
# Number of edited copies used to estimate recall, and the maximum window shift tried against each copy.
_TRIALS, _TRIAL_MARGIN = 1000, 2
_MAX_REPETITIONS = 2000
_SYMBOL_BATCH_SIZE = 1 << 18
_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(string.punctuation.encode(), b" " * 32), np.uint8
)
# Matches a character from a script written without spaces: Thai, Lao, Tibetan, Burmese, Khmer, Chinese or Japanese.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    r"[\u0e00-\u109f\u1780-\u17ff\u2e80-\u9fff\uf900-\ufaff\uff00-\uff9f\U00020000-\U0003ffff]"
)


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. A passage matches an item of n words within ``floor(max_edit_share * n)`` word edits.

    Embeddings are added until they reach ``target_recall`` on test copies with that many random edits. Exact
    copies are always found. Items shorter than ``min_words`` words only match exactly, and are skipped as too
    common to indicate a leak unless their words total ``min_chars`` characters (unspaced scripts count double).
    Items longer than ``max_words`` are split into equal passages, and a match on any passage counts for the item.
    """

    max_edit_share: float = 0.15
    target_recall: float = 0.97
    sampled_steps: int = 4
    min_words: int = 5
    max_words: int = 100
    seed: int = 0
    min_chars: int = 20

    def __post_init__(self):
        ratios_valid = 0 <= self.max_edit_share < 0.5 and 0 < self.target_recall < 1
        if not (ratios_valid and 0 < 2 * self.min_words <= self.max_words):
            raise ValueError(f"unusable search settings: {self}")

    def edits(self, words: int) -> int:
        return int(self.max_edit_share * words + 1e-9)


def split_normalized_words(texts: pa.Array) -> TokenizedBlock:
    """Split texts into lowercase words, treating ASCII punctuation as whitespace."""
    data, offsets = texts_to_buffers(texts)
    words = split_words(
        pc.ascii_lower(buffers_to_texts(_PUNCTUATION_TO_SPACE[data], offsets))
    )
    return TokenizedBlock(pc.utf8_lower(words.distinct), words.slots, words.offsets)


def infix_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text`` (Myers' bit vectors, 1999)."""
    symbol_masks: dict[int, int] = {}
    for i, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << i
    mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_pos = mask
    vert_neg = 0
    distance = len(pattern)
    min_distance = distance
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & mask
        vert_neg = horiz_pos << 1 & diag_zero & mask
    return min_distance


class RandomWalkEmbedding:
    """A single CGK embedding for windows of ``size`` words, with the steps at which it is sampled."""

    def __init__(self, size: int, n_samples: int, rng: np.random.Generator):
        # A walk takes about two steps per word. Stratified sampling avoids picking the same word repeatedly.
        self._sampled = set(
            ((np.arange(n_samples) + rng.random(n_samples)) * 2 * size / n_samples)
            .astype(int)
            .tolist()
        )
        self._multipliers = (
            rng.integers(1 << 32, size=max(self._sampled) + 1, dtype=np.uint32) | 1
        )

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return the hash key of each row of word codes. Rows end in code 0, which a walk never advances past."""
        codes = windows.ravel()
        cursors = np.arange(len(windows)) * windows.shape[1]
        keys = np.zeros(len(windows), np.uint64)
        for step, multiplier in enumerate(self._multipliers):
            emitted = codes.take(cursors)
            if step in self._sampled:
                keys = (keys + emitted) * np.uint64(0x9E3779B97F4A7C15)
            cursors += (emitted * multiplier) >> 31
        return keys


class WindowIndex:
    """Locality-sensitive hash tables over items of similar length."""

    def __init__(
        self,
        items_by_id: dict[int, np.ndarray],
        codes: np.ndarray,
        config: SearchConfig,
    ):
        items = list(items_by_id.values())
        self.size = min(map(len, items))
        self._edits = config.edits(max(map(len, items)))
        self._codes = codes
        self._foreign_pairs = np.ones(
            1 << (8 * sum(map(len, items))).bit_length(), bool
        )
        for item in items:
            self._foreign_pairs[self._pair_hashes(item)] = False
        prefixes = self._windows(
            np.concatenate([item[: self.size] for item in items]),
            np.arange(len(items)) * self.size,
        )
        self.tables = []
        for embedding, keys in self._enough_walks(items, prefixes, config):
            order = np.argsort(keys)
            self.tables.append(
                (embedding, keys[order], np.array(list(items_by_id), np.int32)[order])
            )

    def _enough_walks(
        self, items: list[np.ndarray], prefixes: np.ndarray, config: SearchConfig
    ) -> Iterator[tuple[RandomWalkEmbedding, np.ndarray]]:
        """Yield new embeddings with the items' keys until they reach the target recall on randomly edited copies."""
        rng = np.random.default_rng([config.seed, self.size])
        sample_ids = rng.integers(len(items), size=_TRIALS)
        copies = np.stack(
            [
                self._damaged(items[i], config.edits(len(items[i])), rng)
                for i in sample_ids
            ]
        )
        trials, shifts = np.divmod(
            self._possible_starts(copies.ravel()), copies.shape[1]
        )
        trials, shifts = (
            values[shifts <= 2 * _TRIAL_MARGIN] for values in (trials, shifts)
        )
        windows = self._windows(copies.ravel(), trials * copies.shape[1] + shifts)
        found = np.zeros(_TRIALS, bool)
        for _ in range(_MAX_REPETITIONS):
            embedding = RandomWalkEmbedding(self.size, config.sampled_steps, rng)
            keys = embedding.keys(prefixes)
            yield embedding, keys
            found[trials[embedding.keys(windows) == keys[sample_ids[trials]]]] = True
            if found.mean() >= config.target_recall:
                return
        raise ValueError(
            f"items of {self.size} words can't be found with the recall of {config}"
        )

    def _damaged(
        self, item: np.ndarray, num_edits: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Return the prefix of a randomly edited copy of ``item``, padded on both sides with unknown words."""
        words = item.tolist()
        for num_deleted, num_inserted in np.array([(1, 0), (0, 1), (1, 1)])[
            rng.integers(3, size=num_edits)
        ]:
            position = rng.integers(len(words))
            words[position : position + num_deleted] = [UNKNOWN] * num_inserted
        padded = (
            [UNKNOWN] * _TRIAL_MARGIN + words + [UNKNOWN] * (num_edits + _TRIAL_MARGIN)
        )
        return np.array(padded[: self.size + 2 * _TRIAL_MARGIN])

    def _pair_hashes(self, symbols: np.ndarray) -> np.ndarray:
        codes = self._codes[symbols]
        return (codes[:-1] ^ (codes[1:] >> 1)) & (len(self._foreign_pairs) - 1)

    def _possible_starts(self, symbols: np.ndarray) -> np.ndarray:
        """Return the positions where a match could start: each edit adds at most two bigrams unseen in the items."""
        n_unseen = np.zeros(len(symbols), np.int32)
        has_unknown = np.minimum(symbols[:-1], symbols[1:]) == UNKNOWN
        np.cumsum(
            self._foreign_pairs[self._pair_hashes(symbols)] | has_unknown,
            out=n_unseen[1:],
        )
        return np.flatnonzero(
            n_unseen[self.size - 1 :] - n_unseen[: len(symbols) - self.size + 1]
            <= 2 * self._edits
        )

    def _windows(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        windows = np.zeros((len(starts), self.size + 1), np.uint32)
        windows[:, :-1] = self._codes[
            np.lib.stride_tricks.sliding_window_view(symbols, self.size)[starts]
        ]
        return windows

    def candidates(self, symbols: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of sorted, distinct ``item, start`` rows for windows that share a hash key with an item."""
        symbols = np.concatenate([symbols, np.full(self.size, UNKNOWN, symbols.dtype)])
        possible_starts = self._possible_starts(symbols)
        batch_size = max(_SYMBOL_BATCH_SIZE // self.size, 1)
        for offset in range(0, len(possible_starts), batch_size):
            starts = possible_starts[offset : offset + batch_size]
            windows = self._windows(symbols, starts)
            pairs = []
            for embedding, index_keys, items in self.tables:
                keys = embedding.keys(windows)
                low = np.searchsorted(index_keys, keys)
                hits = np.flatnonzero(index_keys.take(low, mode="clip") == keys)
                sizes = (
                    np.searchsorted(index_keys, keys[hits], side="right") - low[hits]
                )
                pairs.append(
                    items[ranges(low[hits], sizes)].astype(np.int64) << 32
                    | np.repeat(starts[hits], sizes)
                )
            yield np.stack(np.divmod(np.unique(np.concatenate(pairs)), 1 << 32), axis=1)


def _join_words(words: TokenizedBlock) -> list[str]:
    return pc.binary_join(
        to_list_array(words.distinct.take(words.slots), words.offsets), " "
    ).to_pylist()


def _splits_word(text: str, position: int) -> bool:
    adjacent_chars = text[max(position - 1, 0) : position + 1]
    return (
        len(adjacent_chars) == 2
        and adjacent_chars.isalnum()
        and not _UNSPACED_SCRIPT_PATTERN.search(adjacent_chars)
    )


class ExactIndex:
    """An Aho-Corasick automaton over the items whose exact copies the word-window search would miss.

    These items are too short, or start or end in an unspaced script and so merge with the adjacent text.
    """

    def __init__(self, words: TokenizedBlock, config: SearchConfig):
        self._automaton = ahocorasick.Automaton()
        for item, (text, length) in enumerate(
            zip(_join_words(words), np.diff(words.offsets))
        ):
            if length < config.min_words:
                eligible = (
                    len(text.replace(" ", ""))
                    + len(_UNSPACED_SCRIPT_PATTERN.findall(text))
                    >= config.min_chars
                )
            else:
                eligible = _UNSPACED_SCRIPT_PATTERN.search(text[0] + text[-1])
            if text and eligible:
                _, duplicates = self._automaton.get(text, (0, []))
                self._automaton.add_word(text, (len(text), [*duplicates, item]))
        self._automaton.make_automaton()

    def copies(self, words: TokenizedBlock) -> Iterator[tuple[int, int]]:
        """Yield ``text_idx, item`` for each exact match that starts and ends on a word boundary."""
        for text_idx, text in enumerate(
            _join_words(words) if len(self._automaton) else []
        ):
            for end_idx, (size, items) in self._automaton.iter(text):
                if not (
                    _splits_word(text, end_idx + 1 - size)
                    or _splits_word(text, end_idx + 1)
                ):
                    yield from ((text_idx, item) for item in items)


def _split_passages(
    offsets: np.ndarray, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's source item and the passage offsets. A short item is a single passage."""
    lengths = np.diff(offsets)
    counts = -(-lengths // max_words)
    source_items = np.repeat(np.arange(len(lengths)), counts)
    starts = (
        offsets[source_items]
        + ranges(np.zeros_like(counts), counts)
        * lengths[source_items]
        // counts[source_items]
    )
    return source_items, np.append(starts, offsets[-1])


class ItemIndex:
    """A self-contained index that tasks use to search texts for the given items, which are numbered from 0."""

    def __init__(self, texts: pa.Array, config: SearchConfig):
        words = split_normalized_words(texts)
        self._search = config
        self._vocabulary = pc.unique(words.distinct)
        self._symbols = self._to_symbols(words)
        self._exact = ExactIndex(words, config)
        self._owners, self._offsets = _split_passages(words.offsets, config.max_words)
        codes = np.random.default_rng(config.seed).integers(
            1, 1 << 32, len(self._vocabulary) + 2, dtype=np.uint32
        )
        codes[PADDING] = 0
        lengths = np.diff(self._offsets)
        size = config.min_words
        self.windows = []
        while (lengths >= size).any():
            shortest = lengths[lengths >= size].min()
            size = int(shortest * _SIZE_RATIO) + 1
            bucket = np.flatnonzero((lengths >= shortest) & (lengths < size)).tolist()
            self.windows.append(
                WindowIndex({item: self._item(item) for item in bucket}, codes, config)
            )

    def _item(self, item: int) -> np.ndarray:
        return self._symbols[self._offsets[item] : self._offsets[item + 1]]

    def _to_symbols(self, words: TokenizedBlock) -> np.ndarray:
        return (
            pc.index_in(words.distinct, self._vocabulary).fill_null(-1).to_numpy() + 2
        )[words.slots]

    def _stretches(
        self, pairs: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``item, text_idx, start, stop`` for each text span that could contain a candidate's match."""
        for item, rows in groupby(pairs.tolist(), lambda pair: pair[0]):
            starts = np.array([start for _, start in rows])
            length = len(self._item(item))
            for run in np.split(
                starts, np.flatnonzero(np.diff(starts) > 2 * length) + 1
            ):
                start, stop = max(run[0] - length, 0), min(
                    run[-1] + 2 * length, offsets[-1]
                )
                for text_idx in range(
                    np.searchsorted(offsets, start, side="right") - 1,
                    np.searchsorted(offsets, stop),
                ):
                    yield item, text_idx, max(start, offsets[text_idx]), min(
                        stop, offsets[text_idx + 1]
                    )

    def matches(self, texts: pa.Array) -> list[dict[int, int]]:
        """Return, for each text, a mapping from the items it contains to their exact edit distances."""
        words = split_normalized_words(texts)
        symbols = self._to_symbols(words)
        results = [{} for _ in range(len(texts))]
        for pairs in (
            pairs for index in self.windows for pairs in index.candidates(symbols)
        ):
            for item, text_idx, start, stop in self._stretches(pairs, words.offsets):
                pattern = self._item(item).tolist()
                source_item = int(self._owners[item])
                distance = infix_edit_distance(pattern, symbols[start:stop].tolist())
                if distance <= self._search.edits(len(pattern)):
                    results[text_idx][source_item] = min(
                        distance, results[text_idx].get(source_item, distance)
                    )
        for text_idx, item in self._exact.copies(words):
            results[text_idx][item] = 0
        return results
