"""Language-agnostic numeric features that describe the surface form of a text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelgrid.llm.arrays import (
    TokenizedBlock,
    segment_sums,
    split_words,
    texts_to_buffers,
)

# Each of these features is the fraction of a text's bytes that belong to the given class.
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "symbols": b"#*$%&<>@^~=+_\\",
    "bars_and_brackets": b"|[]{}()",
    "exclamations": b"!?",
    "full_stops": b".",
    "commas": b",;:",
    "line_breaks": b"\n",
    "non_ascii": bytes(range(128, 256)),
}
FEATURES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "words",
    "word_length",
    "short_words",
    "distinct_words",
    "top_word",
    "doubled_words",
    "repeated_triples",
    "repeated_lines",
)
# Odd multiplier for combining the ids of adjacent words into one hash.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _byte_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = texts_to_buffers(texts)
    counts = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in zip(offsets, offsets[1:])
        ]
    )
    frequencies = counts / np.maximum(np.diff(offsets), 1)[:, None]
    features = {
        name: frequencies[:, list(members)].sum(axis=1)
        for name, members in _BYTE_CLASSES.items()
    }
    return features | {
        "byte_entropy": -(frequencies * np.log2(np.where(counts, frequencies, 1))).sum(
            axis=1
        )
    }


def _distinct_and_top_counts(
    values: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct value count and the count of its most frequent value. Values must fit in 40 bits."""
    keys, counts = np.unique((text_ids << 40) | values, return_counts=True)
    top_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(top_counts, keys >> 40, counts)
    return np.bincount(keys >> 40, minlength=n_texts), top_counts


def _word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    word_ids = words.slots
    text_ids = np.repeat(np.arange(len(texts)), word_counts)
    lengths = pc.utf8_length(words.distinct).to_numpy()[word_ids]
    distinct_counts, top_counts = _distinct_and_top_counts(
        word_ids, text_ids, len(texts)
    )
    doubled_word_text_ids = text_ids[1:][
        (word_ids[1:] == word_ids[:-1]) & (text_ids[1:] == text_ids[:-1])
    ]
    ids_u64 = word_ids.astype(np.uint64)
    in_same_text = text_ids[2:] == text_ids[:-2]
    trigram_hashes = (
        (
            (
                (ids_u64[:-2] * _HASH_MULTIPLIER + ids_u64[1:-1]) * _HASH_MULTIPLIER
                + ids_u64[2:]
            )
            * _HASH_MULTIPLIER
        )
        >> np.uint64(24)
    ).view(np.int64)
    distinct_trigrams, _ = _distinct_and_top_counts(
        trigram_hashes[in_same_text], text_ids[2:][in_same_text], len(texts)
    )
    totals = {
        "word_length": segment_sums(lengths, words.offsets),
        "short_words": segment_sums(lengths <= 3, words.offsets),
        "distinct_words": distinct_counts,
        "top_word": top_counts,
        "doubled_words": np.bincount(doubled_word_text_ids, minlength=len(texts)),
        "repeated_triples": np.maximum(word_counts - 2, 0) - distinct_trigrams,
    }
    return {"words": word_counts} | {
        name: values / np.maximum(word_counts, 1) for name, values in totals.items()
    }


def _repeated_line_ratio(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = TokenizedBlock.of(line_lists.values, line_lists.offsets.to_numpy())
    line_counts = np.diff(lines.offsets)
    return (
        1
        - _distinct_and_top_counts(
            lines.slots, np.repeat(np.arange(len(texts)), line_counts), len(texts)
        )[0]
        / line_counts
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per entry in ``FEATURES``; an empty text is all zeros."""
    features = (
        _byte_features(texts)
        | _word_features(texts)
        | {"repeated_lines": _repeated_line_ratio(texts)}
    )
    return np.stack([features[name] for name in FEATURES], axis=1).astype(np.float32)
