"""Tokenizes blocks of texts and hashes the context preceding each token.

A context is a sequence of tokens. ``END`` terminates every text, so a context that begins with it marks the
start of a text; no context extends further back than that. A context's parent is the context without its
earliest token, and its node is a 64-bit hash of that token and the parent's node.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelgrid.llm.arrays import TokenizedBlock, word_lists

# Words are never empty, so the end token cannot collide with one.
END = ""
ROOT_NODE = 0


def tokenize(texts: pa.Array) -> TokenizedBlock:
    """Split each text into ASCII-lowercased words followed by ``END``, which is the last distinct token."""
    words = TokenizedBlock.split(texts, lambda block: word_lists(pc.ascii_lower(block)))
    return TokenizedBlock(
        pa.concat_arrays([words.distinct, pa.array([END])]),
        np.insert(words.slots, words.offsets[1:], len(words.distinct)),
        words.offsets + np.arange(len(words.offsets)),
    )


def hash_tokens(tokens: pa.Array) -> np.ndarray:
    encoded = tokens.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded), np.uint64, len(encoded)
    ).view(np.int64)


def hash_child_nodes(parents: np.ndarray, token_hashes: np.ndarray) -> np.ndarray:
    """Compute the nodes of the contexts formed by prepending a token to each parent, using the SplitMix64 mixer."""
    mixed = (parents ^ token_hashes).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed.view(np.int64)


def argsort_keys(keys: np.ndarray) -> np.ndarray:
    """Stable argsort of 64-bit keys. Sorting their leading bits packed with their indices outperforms ``argsort``."""
    if not len(keys):
        return np.empty(0, np.int64)
    index_bits = len(keys).bit_length()
    packed = (keys - keys.min()).view(np.uint64)
    dropped_bits = max(int(packed.max()).bit_length() + index_bits - 64, 0)
    packed >>= dropped_bits
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    order = packed.view(np.int64)
    # Few keys differ only in the dropped bits, and merge sort is linear on nearly sorted input.
    return order[np.argsort(keys[order], kind="stable")] if dropped_bits else order


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's dense rank and the index of one occurrence of each distinct key."""
    order = argsort_keys(keys)
    sorted_keys = keys[order]
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = sorted_keys[1:] != sorted_keys[:-1]
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return ranks, order[np.flatnonzero(is_run_start)]


def compute_context_nodes(
    positions: np.ndarray, depth: int, token_ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nodes, their parents, and for each position the node index of the preceding ``depth`` tokens.

    The token at position p is ``hashes[token_ids[p]]``; lookups wrap around, so the last text's end token
    precedes the first text. For depths above 1, the nodes may contain duplicates.
    """
    previous_ids = token_ids.take(positions - 1)
    is_present = np.zeros(len(hashes), bool)
    is_present[previous_ids] = True
    node_indices = (np.cumsum(is_present, dtype=np.int32) - 1).take(previous_ids)
    parents = np.full(np.count_nonzero(is_present), ROOT_NODE, np.int64)
    nodes = hash_child_nodes(parents, hashes[is_present])
    if depth > 1:
        nodes = nodes.take(node_indices)
        node_indices = np.arange(len(positions), dtype=np.int32)
    for lag in range(2, depth + 1):
        parents = nodes
        nodes = hash_child_nodes(nodes, hashes.take(token_ids.take(positions - lag)))
    return nodes, parents, node_indices
