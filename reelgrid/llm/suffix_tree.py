"""A word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996), fitted and applied on Spark.

A context is a candidate if it meets a minimum count. It is retained if its next-token distribution diverges
from its parent's. The contexts and their next-token counts grow with the corpus, so both are kept as
DataFrames. Stored text blocks traverse the tree one depth at a time, sending their distinct events, or
(context, next token) pairs, in batched messages to the shards of the key space. An event is itself a context at
the next depth, with the same count, so that count also determines which positions continue: each depth takes
one exchange. Responses echo the requesting positions, so no depth has to recompute all the previous ones.

More positions reach the deeper levels as the corpus grows, so the payload per context is kept small. During
fitting, only one block reports a context's lineage: its parent and its origin, the key of the corresponding
event at the previous depth. During scoring, a context's statistics arrive in the response to that event. The
training text receives all its counts during fitting, so scoring it only requires looking up which of its
contexts were retained.

Most events end in one of a few common tokens. Every fitting task receives a fixed-size list of these, so an
event can encode such a token by its rank instead of its 64-bit hash.

Each token is scored in the state of its longest retained context s, with Witten-Bell smoothing::

    P(w | s)    = (count(s, w) + distinct(s) * P(w | parent of s)) / (total(s) + distinct(s))
    P(w | root) = (count(w) + 1) / (total(root) + distinct(root) + 1)

All unseen words count as one unknown token, so every state's probabilities sum to 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    col,
    desc,
    inline_outer,
    isnotnull,
    lit,
    log,
    log1p,
    when,
    zeroifnull,
)

from reelgrid.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    release_memory,
    segment_sums,
)
from reelgrid.llm.cells import (
    SHARD_PREFIX_BITS,
    ShardRouting,
    count_cells,
    decode_counts,
    hash_offsets,
    hash_cells,
    decode_hashes,
    encode_keys,
    decode_keys,
)
from reelgrid.llm.contexts import (
    ROOT_NODE,
    compute_context_nodes,
    factorize_keys,
    hash_tokens,
    tokenize,
)
from reelgrid.llm.parcels import StoredBlocks, pack_ints, unpack_ints
from reelgrid.operators.skew import lookup_join
from reelgrid.runtime import (
    materialize,
    shuffle_cleanup_scope,
    create_scratch_path,
    scratch_scope,
    get_shuffle_partitions,
)

# Approximate limit on the stored rows, and on the keys from blocks, that a task holds at a time.
SHARD_ROWS = 2_000_000
# To limit skew, a context's events are split across shards in chunks of about this many occurrences.
PIECE_ROWS = 10_000
# Number of most frequent tokens sent to every task; a rank must fit in a smallint.
COMMON_TOKENS = 1 << 15
_HEADER_FIELDS = "block bigint, shard int, spread binary"
_NODE_LINEAGE_FIELDS = "named binary, parents binary, origins binary"
_TOKEN_FIELDS = "is_common binary, ranks array<smallint>, tokens binary"
_EVENTS_SCHEMA = f"{_HEADER_FIELDS}, nodes binary, {_NODE_LINEAGE_FIELDS}, runs binary, {_TOKEN_FIELDS}, counts binary, above binary"
_REQUESTS_SCHEMA = f"{_HEADER_FIELDS}, keys binary"
# A response holds each event's count, and an ``onward`` value for the context it forms at the next depth.
_RESPONSES_SCHEMA = f"{_HEADER_FIELDS}, answers binary, onward binary"
_LOOKUP_SCHEMA = "shard int, keys binary, answers binary"
_PACKED_COUNTS_SCHEMA = (
    "nodes binary, runs binary, tokens binary, slots binary, counts binary"
)
_COUNTS_SCHEMA = "node bigint, token bigint, count bigint"
_NODES_SCHEMA = (
    "node bigint, parent bigint, origin bigint, total bigint, distinct bigint"
)
_PARTIAL_NODES_SCHEMA = f"{_NODES_SCHEMA}, repeated array<bigint>, above array<bigint>"
_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double, n_in_context bigint"
_LOW_BITS_MASK = (1 << 64 - SHARD_PREFIX_BITS) - 1
# Token bits that salt an event's routing key, indexed by spread: from none to all of the shard prefix bits.
_SHARD_PREFIX_MASKS = np.array(
    [
        0,
        _LOW_BITS_MASK,
        *(-1 << 64 - bits | _LOW_BITS_MASK for bits in range(1, SHARD_PREFIX_BITS + 1)),
    ],
    np.int64,
)

Block = dict[str, pa.Scalar]


@dataclass(frozen=True)
class SuffixTreeModel:
    """A suffix tree model. ``contexts`` holds ``depth, node, origin, total, distinct`` for the retained contexts.

    ``counts`` holds ``depth, node, token, count`` for the candidates; ``total`` and ``distinct`` are the per-node
    sum and row count. A fitted model stores the counts only in ``packed`` form, one row per depth and shard.
    If fitted with ``score_training``, it also holds the ``training`` rows and their ``training_scores``.
    """

    contexts: DataFrame
    counts: DataFrame
    packed: DataFrame | None = None
    training: DataFrame | None = None
    training_scores: DataFrame | None = None

    @property
    def root(self) -> tuple[int, int]:
        """The ``total`` and ``distinct`` of the empty context."""
        return _get_root_counts(self.contexts)

    @property
    def train_tokens(self) -> int:
        return self.root[0]

    def save(self, folder: str) -> None:
        """Write the model to a new folder; an unsaved model only lasts as long as the Spark application."""
        self.contexts.write.parquet(f"{folder}/contexts")
        self.counts.write.parquet(f"{folder}/counts")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SuffixTreeModel:
        return cls(
            spark.read.parquet(f"{folder}/contexts"),
            spark.read.parquet(f"{folder}/counts"),
        )


def _get_root_counts(contexts: DataFrame) -> tuple[int, int]:
    return tuple(
        contexts.filter("depth = 0").select("total", "distinct").first() or (0, 0)
    )


class _LevelEvents:
    """A block's events at one depth: ``tokens[i]`` follows the context ``nodes[contexts[i]]``.

    ``spread`` is 0 for a position that doesn't reach this depth. Otherwise it is 1 plus the number of salt bits
    used to split its context's events for counting. At the root, the events are the distinct tokens.
    """

    def __init__(
        self, traversal: _BlockTraversal, depth: int, spread: np.ndarray | None
    ):
        self.walk = traversal
        self.depth = depth
        self.spread = spread
        if depth:
            self.positions = np.flatnonzero(spread > 0)
            self.nodes, self.parents, self.contexts = compute_context_nodes(
                self.positions, depth, traversal.slots, traversal.hashes
            )
            self.tokens = traversal.hashes.take(traversal.slots.take(self.positions))
        else:
            self.nodes = self.parents = np.full(1, ROOT_NODE, np.int64)
            self.contexts = np.zeros(len(traversal.hashes), np.int32)
            self.tokens = traversal.hashes

    def keys(self) -> np.ndarray:
        return self.nodes.take(self.contexts) ^ self.tokens

    def counting_route(self) -> ShardRouting:
        """Route each context's events to one shard, salting frequent contexts across several."""
        if not self.depth:
            return self.asking_route()
        routing_keys = _SHARD_PREFIX_MASKS.take(self.spread.take(self.positions))
        routing_keys &= self.tokens
        routing_keys ^= self.nodes.take(self.contexts)
        return ShardRouting(self.keys(), self.walk.shards, routing_keys)

    def asking_route(self) -> ShardRouting:
        return ShardRouting(self.keys(), self.walk.shards)

    def context_route(self) -> ShardRouting:
        return ShardRouting(self.nodes, self.walk.shards)

    def by_position(self, event_values: np.ndarray) -> np.ndarray:
        """Scatter per-event values to block positions, with 0 where there is no event."""
        if not self.depth:
            return event_values.take(self.walk.slots)
        values = np.zeros(len(self.walk.slots), event_values.dtype)
        values[self.positions] = event_values
        return values

    def parcels(self, route: ShardRouting, **payload: pa.Array) -> pa.Table:
        """Build one message row per shard. One row carries ``spread``, which is echoed in its response."""
        block = self.walk.block
        spreads = [None] * len(route.shards)
        if self.depth and spreads:
            spreads[sum(divmod(block, 1 << 32)) % len(spreads)] = zstandard.compress(
                self.spread, 1
            )
        block_ids = np.full(len(spreads), block, np.int64)
        return pa.table(
            {
                "block": block_ids,
                "shard": route.shards,
                "spread": pa.array(spreads, pa.binary()),
            }
            | payload
        )


class _BlockTraversal:
    """Tree traversal state for one block. The token at position p is ``hashes[slots[p]]``."""

    def __init__(self, block: Block, answers: pa.Table, shards: int):
        self.slots = unpack_ints(block["slots"])
        self.hashes = np.frombuffer(block["hashes"].as_py(), np.int64)
        self.offsets = sizes_to_offsets(unpack_ints(block["sizes"]))
        self.block = block["block"].as_py()
        self.answers = answers
        self.shards = shards

    def _cells(self, name: str, depth: int) -> pa.ChunkedArray:
        return (
            self.answers[name]
            .filter(pc.equal(self.answers["depth"], depth))
            .drop_null()
        )

    def _of_next_contexts(self, values: np.ndarray, depth: int) -> np.ndarray:
        """Shift each event's value to the next position, which has that event as its context."""
        values = np.roll(values, 1)
        if depth:
            values[self.offsets[:-1]] = 0
        return values

    def level(self, depth: int) -> _LevelEvents:
        """Rebuild the events sent at ``depth`` from the ``spread`` echoed in their responses."""
        spreads = self._cells("spread", depth).to_pylist()
        return _LevelEvents(
            self,
            depth,
            np.frombuffer(b"".join(map(zstandard.decompress, spreads)), np.uint8),
        )

    def answered(
        self, depth: int, route: Callable[[_LevelEvents], ShardRouting]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode the responses to the events sent along ``route`` at ``depth``.

        Return three per-position arrays: the event count, and the total and ``onward`` value of the next-depth context.
        """
        level = self.level(depth)
        restore_order = route(level).back
        counts, onward = (
            level.by_position(restore_order(decode_counts(self._cells(name, depth))))
            for name in ("answers", "onward")
        )
        return (
            counts,
            self._of_next_contexts(counts, depth),
            self._of_next_contexts(onward, depth),
        )

    def counted(self, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the same arrays as ``answered`` does in scoring, using the fitted counts and context lookups."""
        level = self.level(depth)
        counts = level.by_position(
            level.counting_route().back(decode_counts(self._cells("answers", depth)))
        )
        del level
        next_level = self.level(depth + 1)
        distinct = next_level.context_route().back(
            decode_counts(self._cells("distinct", depth + 1))
        )
        return (
            counts,
            self._of_next_contexts(counts, depth),
            next_level.by_position(distinct.take(next_level.contexts)),
        )

    def keys_at(self, positions: np.ndarray, depth: int) -> np.ndarray:
        """Return the event keys for the given positions and depth."""
        keys = self.hashes.take(self.slots.take(positions))
        if depth:
            nodes, _, contexts = compute_context_nodes(
                positions, depth, self.slots, self.hashes
            )
            keys ^= nodes.take(contexts)
        return keys


@dataclass(frozen=True)
class _CommonTokens:
    """The most frequent tokens of a corpus, ordered by rank, with their counts at the root."""

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, root: DataFrame) -> _CommonTokens:
        """Collect the most frequent tokens from the packed counts at depth 0."""
        top_tokens = (
            root.mapInArrow(_iter_count_batches, _COUNTS_SCHEMA)
            .orderBy(desc("count"), "token")
            .limit(COMMON_TOKENS)
            .toArrow()
        )
        return cls(top_tokens["token"].to_numpy(), top_tokens["count"].to_numpy())

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        """Return the rank of each token, or -1 if it isn't a common token."""
        return (
            pc.index_in(hashes, pa.array(self.hashes))
            .fill_null(-1)
            .cast(pa.int16())
            .to_numpy()
        )


def _build_event_messages(
    traversal: _BlockTraversal,
    depth: int,
    enough: float,
    piece_rows: int,
    common: _CommonTokens,
) -> pa.Table:
    """Build messages with the next-token counts of each context that occurs at least ``enough`` times.

    The ``above`` column holds the same tokens' counts in the parent context.
    """
    spread = None
    if depth:
        parent_counts, totals, is_lineage_reporter = traversal.answered(
            depth - 1, _LevelEvents.counting_route
        )
        spread = (totals >= enough).astype(np.uint8)
        # Splitting beyond a few chunks per shard doesn't improve the balance.
        for salt_bits in range(
            min(int(totals.max()) // piece_rows, 4 * traversal.shards).bit_length()
        ):
            spread += totals > max(piece_rows << salt_bits, int(enough))
        del totals
    level = _LevelEvents(traversal, depth, spread)
    route = level.counting_route()
    sent_indices, bounds = route.sent, route.bounds
    contexts = level.contexts.take(sent_indices)
    is_run_start = np.ones(len(sent_indices) + 1, bool)
    nodes = level.nodes.take(contexts)
    is_run_start[1:-1], is_run_start[bounds] = nodes[1:] != nodes[:-1], True
    run_offsets = np.flatnonzero(is_run_start)
    if depth:
        positions = level.positions.take(sent_indices)
        counts = route.repeats
        parent_counts = parent_counts.take(positions)
        has_lineage = is_lineage_reporter.take(positions.take(run_offsets[:-1]))
        lineage_indices = run_offsets[:-1][has_lineage > 0]
        origins = traversal.keys_at(positions.take(lineage_indices) - 1, depth - 1)
        ranks = common.ranks(traversal.hashes).take(traversal.slots.take(positions))
    else:
        counts = np.bincount(traversal.slots).take(sent_indices)
        parent_counts = np.zeros_like(sent_indices)
        has_lineage = np.zeros_like(run_offsets[:-1])
        lineage_indices = origins = np.empty(0, np.int64)
        ranks = np.full(len(sent_indices), -1, np.int16)
    is_common = ranks >= 0
    rank_bounds = sizes_to_offsets(segment_sums(is_common, bounds))
    if depth == 1:
        # The parent is the root, and the shards already have its counts for the common tokens.
        parent_counts[is_common] = 0
    run_bounds = np.searchsorted(run_offsets, bounds)
    lineage_bounds = np.searchsorted(lineage_indices, bounds)
    nodes = nodes.take(run_offsets[:-1])
    return level.parcels(
        route,
        nodes=encode_keys(nodes, run_bounds),
        named=count_cells(has_lineage, run_bounds),
        parents=hash_cells(
            level.parents.take(contexts.take(lineage_indices)), lineage_bounds
        ),
        origins=hash_cells(origins, lineage_bounds),
        runs=count_cells(np.diff(run_offsets), run_bounds),
        is_common=count_cells(is_common.astype(np.uint8), bounds),
        ranks=to_list_array(ranks[is_common], rank_bounds),
        tokens=hash_cells(
            level.tokens.take(sent_indices[~is_common]), bounds - rank_bounds
        ),
        counts=count_cells(counts, bounds),
        above=count_cells(parent_counts, bounds),
    )


def _build_lookup_requests(
    traversal: _BlockTraversal, depth: int, least: int, deepest: int
) -> pa.Table:
    """Build lookup requests for events whose context is retained or may lead to one (count >= ``least``)."""
    spread = None
    if depth:
        totals, distinct = traversal.answered(depth - 1, _LevelEvents.asking_route)[1:]
        spread = (totals >= least if depth < deepest else distinct > 0).astype(np.uint8)
        del totals, distinct
    level = _LevelEvents(traversal, depth, spread)
    keys = level.keys()
    route = ShardRouting(keys, traversal.shards)
    return level.parcels(route, keys=encode_keys(keys.take(route.sent), route.bounds))


def _build_responses(
    requests: pa.Table, bounds: np.ndarray, counts: np.ndarray, onward: np.ndarray
) -> pa.Table:
    header = {name: requests[name] for name in ("block", "shard", "spread")}
    return pa.table(
        header
        | {
            "answers": count_cells(counts, bounds),
            "onward": count_cells(onward, bounds),
        }
    )


def _index_block(texts: pa.Array) -> dict[str, pa.Array]:
    tokens = tokenize(texts)
    return {
        "sizes": pack_ints(np.diff(tokens.offsets)),
        "slots": pack_ints(tokens.slots),
        "hashes": pa.array([hash_tokens(tokens.distinct).tobytes()], pa.binary()),
        "tokens": pa.array([len(tokens.slots)]),
    }


class _TokenizedCorpus:
    """Stored token blocks and their responses so far. The shard count also accounts for ``stored_rows``."""

    def __init__(self, docs: DataFrame, stored_rows: int = 0):
        spark = docs.sparkSession
        self.blocks = StoredBlocks(
            docs,
            _index_block,
            "sizes binary, slots binary, hashes binary, tokens bigint",
        )
        self.tokens = self.blocks.total("tokens")
        self.shards = max(
            get_shuffle_partitions(spark),
            max(self.tokens, stored_rows) // SHARD_ROWS + 1,
        )
        self.answers: list[DataFrame] = []
        self._unanswered = spark.range(0).selectExpr("id AS block", "0 AS shard")

    def send(
        self, parcels: Callable[[_BlockTraversal, int], pa.Table], columns: str
    ) -> DataFrame:
        """Build each block's messages for the next depth with ``parcels``; only the latest responses are needed."""
        shards, depth = self.shards, len(self.answers)

        def build_block_messages(block: Block, answers: pa.Table) -> pa.Table:
            return parcels(_BlockTraversal(block, answers, shards), depth)

        return self.blocks.visit(
            self.answers[-1] if depth else self._unanswered,
            build_block_messages,
            columns,
        )

    def receive(self, responses: DataFrame) -> None:
        depth = lit(len(self.answers)).alias("depth")
        self.answers.append(
            responses.select("block", "shard", "spread", "answers", "onward", depth)
        )


def _aggregate_events(
    parcels: pa.Table, depth: int, enough: float, common: _CommonTokens
) -> pa.Table:
    """Aggregate a shard's events over all blocks into rows of packed counts, partial node aggregates and responses.

    For each event that occurs at least ``enough`` times, one sending block is chosen to report the lineage of
    the context it forms at the next depth.
    """
    release_memory()
    nodes, _ = decode_keys(parcels["nodes"])
    node_ids, unique_indices = factorize_keys(nodes)
    nodes = nodes[unique_indices]
    lineage_node_ids = node_ids[decode_counts(parcels["named"]) > 0]
    parents, origins = np.zeros((2, len(nodes)), np.int64)
    parents[lineage_node_ids], origins[lineage_node_ids] = decode_hashes(
        parcels["parents"]
    ), decode_hashes(parcels["origins"])
    node_ids = np.repeat(node_ids, decode_counts(parcels["runs"]))
    is_common = decode_counts(parcels["is_common"]) > 0
    tokens = np.empty(len(is_common), np.int64)
    tokens[is_common] = common.hashes[pc.list_flatten(parcels["ranks"]).to_numpy()]
    tokens[~is_common] = decode_hashes(parcels["tokens"])
    encoded = pa.array(tokens).dictionary_encode()
    tokens = encoded.dictionary.to_numpy()
    token_ids = encoded.indices.to_numpy()
    event_ids, unique_indices = factorize_keys(
        node_ids * np.int64(len(tokens)) + token_ids
    )
    event_counts = np.bincount(event_ids, decode_counts(parcels["counts"])).astype(
        np.int64
    )
    bounds = hash_offsets(parcels["tokens"]) + sizes_to_offsets(
        pc.list_value_length(parcels["ranks"]).to_numpy()
    )
    senders = np.repeat(np.arange(len(parcels), dtype=np.int32), np.diff(bounds))
    is_lineage_reporter = senders == np.where(
        event_counts >= enough, senders.take(unique_indices), -1
    ).take(event_ids)
    responses = _build_responses(
        parcels,
        bounds,
        event_counts.take(event_ids),
        is_lineage_reporter.view(np.uint8),
    )

    distinct = np.bincount(node_ids.take(unique_indices))
    parent_counts = decode_counts(parcels["above"]).take(unique_indices)
    if depth == 1:
        ranks = common.ranks(tokens).take(token_ids.take(unique_indices))
        parent_counts = np.where(ranks >= 0, common.counts[ranks], parent_counts)
    offsets = sizes_to_offsets(distinct)
    repeated = np.flatnonzero((event_counts > 1) & (parent_counts > 0))
    bounds = np.searchsorted(repeated, offsets)
    partial_nodes = {
        "node": nodes,
        "parent": parents,
        "origin": origins,
        "total": segment_sums(event_counts, offsets),
        "distinct": distinct,
        "repeated": to_list_array(event_counts[repeated], bounds),
        "above": to_list_array(parent_counts[repeated].astype(np.int64), bounds),
    }
    columns = [
        ("nodes", hash_cells, nodes),
        ("runs", count_cells, distinct),
        ("tokens", hash_cells, tokens),
        ("slots", count_cells, token_ids.take(unique_indices)),
        ("counts", count_cells, event_counts),
    ]
    packed = {
        name: encode(values, np.array([0, len(values)]))
        for name, encode, values in columns
    }
    return pa.concat_tables(
        [pa.table(packed), pa.table(partial_nodes), responses],
        promote_options="default",
    )


def _summed_events(
    events: DataFrame, depth: int, enough: float, common: _CommonTokens
) -> DataFrame:
    def aggregate_shard(parcels: pa.Table) -> pa.Table:
        return _aggregate_events(parcels, depth, enough, common)

    return events.groupBy("shard").applyInArrow(
        aggregate_shard,
        f"{_PACKED_COUNTS_SCHEMA}, {_PARTIAL_NODES_SCHEMA}, {_RESPONSES_SCHEMA}",
    )


def _unpack_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the nodes, tokens and counts of each packed row."""
    for row in (
        pa.table(batch.slice(i, 1)) for batch in batches for i in range(len(batch))
    ):
        nodes = np.repeat(decode_hashes(row["nodes"]), decode_counts(row["runs"]))
        yield nodes, decode_hashes(row["tokens"]).take(
            decode_counts(row["slots"])
        ), decode_counts(row["counts"])


def _iter_count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for nodes, tokens, counts in _unpack_counts(batches):
        yield from pa.table(
            {"node": nodes, "token": tokens, "count": counts.astype(np.int64)}
        ).to_batches(1 << 16)


def _compute_divergences(pieces: DataFrame) -> DataFrame:
    """Compute a leave-one-out estimate of each node's Kullback-Leibler ``divergence`` from its parent, in nats.

    Every occurrence is predicted from all the others, by the smoothed node and by the parent. The plug-in
    estimate would make any rare context look informative. Only tokens that follow a node more than once
    contribute a gain; the partial aggregates in ``pieces`` list their counts in ``repeated``, and the parent's
    in ``above``.
    """
    count, total, distinct = map(col, ("count", "total", "distinct"))
    count_aggs = [F.sum(total).alias("total"), F.sum(distinct).alias("distinct")]
    # Partial aggregates without input from the block that reports the lineage hold 0 in both columns.
    lineage_aggs = [bit_or(name).alias(name) for name in ("parent", "origin")]
    nodes = materialize(pieces.groupBy("depth", "node").agg(*lineage_aggs, *count_aggs))
    nodes = lookup_join(
        nodes,
        nodes.select(col("node").alias("parent"), total.alias("parent_total")),
        ["parent"],
    )
    count_pairs = pieces.select("node", "repeated", "above").join(nodes, "node")
    count_pairs = count_pairs.select(
        *nodes.columns,
        inline_outer(arrays_zip("repeated", "above")).alias("count", "above"),
    )
    parent_prob = (col("above") - 1) / (col("parent_total") - 1)
    gain = when(count > 1, count * log1p((count - 1) / (parent_prob * distinct)))
    divergence = zeroifnull(F.sum(gain)) / total + log(
        distinct / (total - 1 + distinct)
    )
    return count_pairs.groupBy(
        "node", "depth", "parent", "origin", total, distinct
    ).agg(divergence.alias("divergence"))


def _prune_contexts(
    pieces: DataFrame, max_depth: int, min_divergence: float
) -> DataFrame:
    """Keep the root, the contexts that meet ``min_divergence``, and all their suffixes."""
    candidates = materialize(_compute_divergences(pieces))
    is_divergent = col("divergence") >= min_divergence
    levels = []
    for depth in range(max_depth, 0, -1):
        level = candidates.filter(col("depth") == depth)
        is_retained = is_divergent
        if levels:
            required_parents = (
                levels[-1]
                .select(col("parent").alias("node"), lit(True).alias("needed"))
                .distinct()
            )
            level = level.join(required_parents, "node", "left")
            is_retained = is_divergent | col("needed")
        levels.append(materialize(level.filter(is_retained).drop("needed")))
    return reduce(DataFrame.unionByName, levels, candidates.filter("depth = 0")).drop(
        "parent", "divergence"
    )


def fit(
    docs: DataFrame,
    *,
    max_depth: int = 4,
    min_share: float = 0.0,
    min_count: int = 10,
    min_divergence: float = 0.05,
    score_training: bool = False,
) -> SuffixTreeModel:
    """Fit a model on the full ``text`` of every row. Null text is treated as empty, and duplicate rows all count.

    Every context of up to ``max_depth`` tokens that occurs at least ``min_count`` times is tested, regardless of
    corpus size; for a smaller model, also require a ``min_share`` of all tokens. A context is retained, with its
    suffixes, if it diverges by at least ``min_divergence`` nats. The result doesn't depend on input partitioning.

    ``score_training`` also scores these rows while their counts are available, for ``score`` to reuse. This
    requires a ``doc_id`` column.
    """
    if not 0 <= min_share <= 1:
        raise ValueError(f"min_share must be from 0 to 1, got {min_share}")
    spark = docs.sparkSession
    counts_folder, contexts_folder, scores_folder = (
        create_scratch_path(spark) for _ in range(3)
    )
    with scratch_scope(spark), shuffle_cleanup_scope(spark):
        corpus = _TokenizedCorpus(
            docs if score_training else docs.select(lit(0).alias("doc_id"), "text")
        )
        levels = []
        count_threshold = max(min_count, min_share * corpus.tokens, 1)
        common = _CommonTokens(np.empty(0, np.int64), np.empty(0, np.int64))
        for depth in range(max_depth + 1):
            if depth == 1:
                common = _CommonTokens.of(levels[0].filter(isnotnull("runs")))
            events = corpus.send(
                partial(
                    _build_event_messages,
                    enough=count_threshold,
                    piece_rows=PIECE_ROWS,
                    common=common,
                ),
                _EVENTS_SCHEMA,
            )
            aggregated = materialize(
                _summed_events(events, depth, count_threshold, common)
            )
            corpus.receive(aggregated.filter(isnotnull("block")))
            levels.append(aggregated.withColumn("depth", lit(depth)))
        aggregated = reduce(DataFrame.union, levels)
        contexts = _prune_contexts(
            aggregated.filter(isnotnull("node")), max_depth, min_divergence
        )
        contexts.write.parquet(contexts_folder)
        contexts = spark.read.schema(contexts.schema).parquet(contexts_folder)
        if score_training:
            _score_training_corpus(corpus, contexts).write.parquet(scores_folder)
        packed = aggregated.filter(isnotnull("runs")).select(
            "depth", "nodes", "runs", "tokens", "slots", "counts"
        )
        packed.write.parquet(counts_folder)
    packed = spark.read.schema(packed.schema).parquet(counts_folder)
    counts = [
        packed.filter(col("depth") == depth)
        .mapInArrow(_iter_count_batches, _COUNTS_SCHEMA)
        .withColumn("depth", lit(depth))
        for depth in range(max_depth + 1)
    ]
    counts = reduce(DataFrame.union, counts)
    if not score_training:
        return SuffixTreeModel(contexts, counts, packed)
    scores = spark.read.schema(f"doc_id bigint, {_SCORES_SCHEMA}").parquet(
        scores_folder
    )
    return SuffixTreeModel(contexts, counts, packed, docs, scores)


def _route_to_shards(
    keys: np.ndarray, values: np.ndarray, shards: int
) -> pa.RecordBatch:
    route = ShardRouting(keys, shards)
    sent_indices, bounds = route.sent, route.bounds
    payload = {
        "keys": encode_keys(keys.take(sent_indices), bounds),
        "answers": count_cells(values.take(sent_indices), bounds),
    }
    return pa.record_batch({"shard": route.shards} | payload)


def _shard_lookup_table(pairs: DataFrame, shards: int) -> DataFrame:
    """Pack a key-value table into per-shard messages."""
    flush_threshold = SHARD_ROWS

    def route_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        return _route_to_shards(
            *(column.to_numpy() for column in pa.Table.from_batches(batches).columns),
            shards,
        )

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, pending_rows = [], 0
        for batch in batches:
            pending.append(batch)
            pending_rows += len(batch)
            if pending_rows >= flush_threshold:
                yield route_batches(pending)
                pending, pending_rows = [], 0
        if pending:
            yield route_batches(pending)

    return pairs.mapInArrow(route_partition, _LOOKUP_SCHEMA)


def _build_model_lookup(model: SuffixTreeModel, depth: int, shards: int) -> DataFrame:
    """Build a sharded lookup of the event counts at ``depth`` and the ``distinct`` of the retained nodes they form."""
    at_depth = col("depth") == depth

    def route_packed_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for nodes, tokens, counts in _unpack_counts(batches):
            yield _route_to_shards(nodes ^ tokens, counts, shards)

    if model.packed is None:
        events = model.counts.filter(at_depth).select(
            col("node").bitwiseXOR(col("token")).alias("key"), "count"
        )
        counts = _shard_lookup_table(events, shards)
    else:
        counts = model.packed.filter(at_depth).mapInArrow(
            route_packed_counts, _LOOKUP_SCHEMA
        )
    next_contexts = _shard_lookup_table(
        model.contexts.filter(col("depth") == depth + 1).select("origin", "distinct"),
        shards,
    )
    return counts.withColumn("is_onward", lit(False)).union(
        next_contexts.withColumn("is_onward", lit(True))
    )


def _lookup_keys(requests: pa.Table, lookup: pa.Table) -> pa.Table:
    """Look up the count and ``onward`` value of each requested key, defaulting to 0."""
    release_memory()
    (requested_keys, bounds), (keys, lookup_bounds) = decode_keys(
        requests["keys"]
    ), decode_keys(lookup["keys"])
    keys = np.concatenate([requested_keys, keys])
    n_requested = len(requested_keys)
    del requested_keys
    key_ids = factorize_keys(keys)[0]
    counts = decode_counts(lookup["answers"])
    value_types = np.repeat(
        lookup["is_onward"].to_numpy().astype(np.uint8), np.diff(lookup_bounds)
    )
    values = np.zeros((2, len(keys)), counts.dtype)
    values[value_types, key_ids[n_requested:]] = counts
    return _build_responses(
        requests, bounds, *(row.take(key_ids[:n_requested]) for row in values)
    )


def _score_block(
    block: Block,
    answers: pa.Table,
    shards: int,
    deepest: int,
    root: tuple[int, int],
    numbers: Callable,
) -> dict:
    """Score each text in a block.

    ``numbers(traversal, depth)`` returns each event's count, and the ``total`` and ``distinct`` of the next contexts.
    """
    traversal = _BlockTraversal(block, answers, shards)
    offsets, (counts, totals, distinct) = traversal.offsets, numbers(traversal, 0)
    probs = (counts + 1) / float(sum(root) + 1)
    in_context = np.zeros(len(counts), bool)
    root_metrics = {
        "n_tokens": np.diff(offsets),
        "n_known": segment_sums(counts > 0, offsets),
        "base_score": segment_sums(np.log10(probs), offsets, np.float64),
    }
    for depth in range(1, deepest + 1):
        retained = np.flatnonzero(distinct > 0)
        context_totals = totals.take(retained)
        context_distinct = distinct.take(retained)
        del counts, totals, distinct
        counts, totals, distinct = numbers(traversal, depth)
        smoothed_counts = counts.take(retained) + context_distinct * probs.take(
            retained
        )
        probs[retained], in_context[retained] = (
            smoothed_counts / (context_totals + context_distinct),
            True,
        )
    scores = segment_sums(np.log10(probs), offsets, np.float64)
    return root_metrics | {
        "score": scores,
        "n_in_context": segment_sums(in_context, offsets),
    }


def _build_context_requests(
    block: Block, spreads: pa.Table, shards: int, depths: range
) -> pa.Table:
    """Build lookup requests for the context nodes that a block reached during fitting."""
    traversal = _BlockTraversal(block, spreads, shards)
    requests = []
    for depth in depths:
        level = traversal.level(depth)
        route = level.context_route()
        keys = encode_keys(level.nodes.take(route.sent), route.bounds)
        header = {
            "block": np.full(len(keys), traversal.block, np.int64),
            "depth": np.full(len(keys), depth, np.int32),
        }
        requests.append(pa.table(header | {"shard": route.shards, "keys": keys}))
        del level, route
    return pa.concat_tables(requests)


def _lookup_contexts(requests: pa.Table, retained: pa.Table) -> pa.Table:
    """Look up the ``distinct`` of each requested node, or 0 if it wasn't retained."""
    release_memory()
    (requested_nodes, bounds), (nodes, _) = decode_keys(requests["keys"]), decode_keys(
        retained["keys"]
    )
    distinct = (
        pa.array(decode_counts(retained["answers"]))
        .take(pc.index_in(requested_nodes, pa.array(nodes)))
        .fill_null(0)
    )
    return requests.drop_columns("keys").append_column(
        "distinct", count_cells(distinct.to_numpy(), bounds)
    )


def _score_training_corpus(corpus: _TokenizedCorpus, contexts: DataFrame) -> DataFrame:
    """Score the corpus that ``contexts`` were fitted on, reusing the event counts it has already received."""
    shards = corpus.shards
    tree_depth = contexts.agg(F.max("depth")).first()[0] or 0
    responses = reduce(DataFrame.union, corpus.answers[: tree_depth + 1]).drop("onward")
    depths = range(1, max(tree_depth, 1) + 1)
    requests = corpus.blocks.visit(
        responses.filter(isnotnull("spread")).drop("answers"),
        partial(_build_context_requests, shards=shards, depths=depths),
        "block bigint, depth int, shard int, keys binary",
    )
    retained = []
    for depth in depths:
        nodes = contexts.filter(col("depth") == depth).select("node", "distinct")
        retained.append(
            _shard_lookup_table(nodes, shards).withColumn("depth", lit(depth))
        )
    cogrouped = requests.groupBy("depth", "shard").cogroup(
        reduce(DataFrame.union, retained).groupBy("depth", "shard")
    )
    distinct = cogrouped.applyInArrow(
        _lookup_contexts, "block bigint, depth int, shard int, distinct binary"
    )
    responses = responses.unionByName(materialize(distinct), allowMissingColumns=True)
    score_fn = partial(
        _score_block,
        shards=shards,
        deepest=tree_depth,
        root=_get_root_counts(contexts),
        numbers=_BlockTraversal.counted,
    )
    return corpus.blocks.assemble(responses, score_fn, _SCORES_SCHEMA)


def score(
    docs: DataFrame, model: SuffixTreeModel, *, fitted_on: Column | None = None
) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score, n_in_context`` for every row.

    ``score`` is the log10 probability of the full text and its end token; ``base_score`` is the same using only
    the root. ``n_known`` counts tokens seen in training, and ``n_in_context`` those scored below the root.
    Contexts and counts are looked up by 64-bit hash. A null or empty text consists of just the end token.
    Duplicate rows and null ids are scored normally, other columns are ignored, and an empty input
    gives an empty result. A model fitted on no rows scores everything 0.

    If the model was fitted on ``docs.where(fitted_on)`` with ``score_training``, pass that condition:
    the result is the same, and the counts for those rows are not looked up again.
    """
    if fitted_on is not None:
        if model.training is None or not model.training.sameSemantics(
            docs.filter(fitted_on)
        ):
            raise ValueError(
                "the model was not fitted on docs.where(fitted_on) with score_training"
            )
        return model.training_scores.union(
            score(docs.filter(~fitted_on.eqNullSafe(True)), model)
        )
    # A prefix occurs at least as often as the full context, so no event below min_total leads to a retained one.
    tree_depth, min_total = (
        value or 0
        for value in model.contexts.agg(F.max("depth"), F.min("total")).first()
    )
    root = model.root
    with shuffle_cleanup_scope(docs.sparkSession):
        corpus = _TokenizedCorpus(docs, stored_rows=root[0])
        for depth in range(tree_depth + 1):
            requests = corpus.send(
                partial(_build_lookup_requests, least=min_total, deepest=tree_depth),
                _REQUESTS_SCHEMA,
            )
            cogrouped = requests.groupBy("shard").cogroup(
                _build_model_lookup(model, depth, corpus.shards).groupBy("shard")
            )
            corpus.receive(
                materialize(cogrouped.applyInArrow(_lookup_keys, _RESPONSES_SCHEMA))
            )
    decode_responses = partial(
        _BlockTraversal.answered, route=_LevelEvents.asking_route
    )
    return corpus.blocks.assemble(
        reduce(DataFrame.union, corpus.answers),
        partial(
            _score_block,
            shards=corpus.shards,
            deepest=tree_depth,
            root=root,
            numbers=decode_responses,
        ),
        _SCORES_SCHEMA,
    )
