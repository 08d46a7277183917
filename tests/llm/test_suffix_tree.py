"""Tests for the suffix tree against a pure-Python reference that counts every context."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from reelgrid.llm import cells, jobs, suffix_tree
from reelgrid.llm.contexts import (
    END,
    ROOT_NODE,
    hash_child_nodes,
    argsort_keys,
    hash_tokens,
)
from reelgrid.llm.parcels import StoredBlocks
from reelgrid.llm.statements import UNIGRAM_BASELINE_SQL
from reelgrid.runtime import materialize
from tests.llm.support import (
    assert_shared_columns_match_sql,
    documents,
    collect_input_rows,
    split_lowercase_words,
    make_edge_case_rows,
)
from tests.support import assert_rows_equal, get_data_dir

SETTINGS = {"max_depth": 3, "min_share": 0.01, "min_count": 5, "min_divergence": 0.05}


def _get_token_contexts(text: str | None):
    """Yield each token with its preceding contexts, shortest first."""
    tokens = [END, *split_lowercase_words(text), END]
    for i in range(1, len(tokens)):
        yield tokens[i], [
            tuple(tokens[i - depth : i])
            for depth in range(min(i, SETTINGS["max_depth"]) + 1)
        ]


class ReferenceSuffixTree:
    def __init__(self, texts, min_share=SETTINGS["min_share"]):
        self.after = defaultdict(Counter)
        for token, contexts in (
            pair for text in texts for pair in _get_token_contexts(text)
        ):
            for context in contexts:
                self.after[context][token] += 1
        min_support = max(SETTINGS["min_count"], min_share * self.after[()].total())
        self.frequent = {
            context
            for context, counts in self.after.items()
            if context and counts.total() >= min_support
        }
        divergent = [
            context
            for context in self.frequent
            if self._divergence(context) >= SETTINGS["min_divergence"]
        ]
        self.retained = {()} | {
            context[i:] for context in divergent for i in range(len(context))
        }

    def _divergence(self, context) -> float:
        context_counts = self.after[context]
        parent_counts = self.after[context[1:]]
        log_ratio_sum = 0.0
        context_total = context_counts.total()
        parent_total = parent_counts.total()
        for token, count in context_counts.items():
            parent_prob = max(parent_counts[token] - 1, 1) / (parent_total - 1)
            context_prob = (count - 1 + len(context_counts) * parent_prob) / (
                context_total - 1 + len(context_counts)
            )
            log_ratio_sum += count * math.log(context_prob / parent_prob)
        return log_ratio_sum / context_counts.total()

    def probability(self, token: str, context) -> float:
        counts = self.after[context]
        if not context:
            return (counts[token] + 1) / (counts.total() + len(counts) + 1)
        return (counts[token] + len(counts) * self.probability(token, context[1:])) / (
            counts.total() + len(counts)
        )

    def score(self, text: str | None) -> tuple:
        states = [
            (token, [c for c in contexts if c in self.retained][-1])
            for token, contexts in _get_token_contexts(text)
        ]
        return (
            len(states),
            sum(token in self.after[()] for token, _ in states),
            sum(math.log10(self.probability(token, ())) for token, _ in states),
            sum(math.log10(self.probability(*state)) for state in states),
            sum(bool(context) for _, context in states),
        )


def _hash_context(context) -> int:
    node = np.array([ROOT_NODE])
    for token in reversed(context):
        node = hash_child_nodes(node, hash_tokens(pa.array([token])))
    return node.item()


def _generate_phrases(seed: int) -> str:
    # The token after "b" depends on the token before it; "x", "y" and "z" have no predictive value.
    return " ".join(
        random.Random(seed).choices(["a b c", "D b e", "x", "y", "z"], k=30)
    )


def test_contexts_and_scores_match_reference(
    spark, small_blocks, monkeypatch, tmp_path
):
    monkeypatch.setattr(suffix_tree, "SHARD_ROWS", 500)
    training_rows = [(seed, _generate_phrases(seed % 50)) for seed in range(60)] + [
        (None, None),
        (None, "one Two"),
    ]
    reference = ReferenceSuffixTree(text for _, text in training_rows)
    model = suffix_tree.fit(documents(spark, training_rows), **SETTINGS)
    assert_rows_equal(
        model.contexts.select("node"),
        [(_hash_context(context),) for context in reference.retained],
    )
    assert {("a", "b"), ("d", "b")} <= reference.retained and (
        "x",
        "a",
    ) in reference.frequent - reference.retained
    for context in reference.retained:
        assert sum(
            reference.probability(token, context)
            for token in [*reference.after[()], "unseen"]
        ) == pytest.approx(1)

    model.save(str(tmp_path))
    model = suffix_tree.SuffixTreeModel.load(spark, str(tmp_path))
    rows = make_edge_case_rows([_generate_phrases(100), _generate_phrases(101)])
    assert_rows_equal(
        suffix_tree.score(documents(spark, rows), model),
        [(doc_id, *reference.score(text)) for doc_id, text in rows],
    )


def test_training_scores_from_fit_counts_match_reference(
    spark, small_blocks, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "PIECE_ROWS", 20)
    rows = [(seed % 40, _generate_phrases(seed % 50)) for seed in range(60)]
    rows += [
        (1, None),
        (1, ""),
        (1, " \t\n"),
        (1, "Once"),
        (2, "a b c"),
        (2, "a b c"),
        (3, None),
        (None, "a b e"),
    ]
    # The predicate is null for a null doc_id, so that row is scored but excluded from training.
    docs = documents(spark, rows)
    is_training = col("doc_id") % 3 != 0
    reference = ReferenceSuffixTree(
        (text for doc_id, text in rows if doc_id is not None and doc_id % 3),
        min_share=0,
    )
    assert {("a", "b"), ("d", "b")} <= reference.retained
    model = suffix_tree.fit(
        docs.filter(is_training), max_depth=3, min_count=5, score_training=True
    )
    assert_rows_equal(
        suffix_tree.score(docs, model, fitted_on=is_training),
        [(doc_id, *reference.score(text)) for doc_id, text in rows],
    )
    with pytest.raises(ValueError, match="not fitted on"):
        suffix_tree.score(docs, model, fitted_on=~is_training)


@pytest.mark.parametrize("rows", [[], [(None, "a b"), (None, None)]])
def test_training_rows_are_scored_when_no_context_is_retained(spark, rows):
    model = suffix_tree.fit(documents(spark, rows), max_depth=1, score_training=True)
    reference = ReferenceSuffixTree(text for _, text in rows)
    assert_rows_equal(
        model.training_scores,
        [(doc_id, *reference.score(text)) for doc_id, text in rows],
    )


def test_job_tokenizes_each_document_once(spark):
    with patch.object(
        suffix_tree, "StoredBlocks", wraps=StoredBlocks
    ) as stored_blocks_spy:
        jobs.suffix_tree_scores(spark, get_data_dir("sf0.01"), max_depth=1)
    assert sum(
        call.args[0].count() for call in stored_blocks_spy.call_args_list
    ) == len(collect_input_rows())


def test_rare_context_is_retained_regardless_of_corpus_size(spark):
    rows = [
        (0, "filler " * 200_000),
        *[(1, "filler rare pair")] * 10,
        *[(2, "filler rarer couple")] * 9,
    ]
    model = suffix_tree.fit(documents(spark, rows))
    scores_df = suffix_tree.score(
        documents(spark, [(1, "unseen rare pair"), (2, "unseen rarer couple")]), model
    )
    # "rare" and "pair" occur ten times and meet the minimum count; "rarer" and "couple" occur only nine times.
    assert_rows_equal(scores_df.select("doc_id", "n_in_context"), [(1, 2), (2, 0)])
    assert {_hash_context(["rare"]), _hash_context(["pair"])} <= {
        row.node for row in model.contexts.collect()
    }


def test_scans_corpus_once_per_depth(spark):
    docs = documents(spark, [(seed, _generate_phrases(seed)) for seed in range(40)])
    with patch.object(
        StoredBlocks, "visit", autospec=True, side_effect=StoredBlocks.visit
    ) as visit_spy:
        model = suffix_tree.fit(docs, max_depth=2)
        assert visit_spy.call_count == 3
        suffix_tree.score(docs, model)
        assert visit_spy.call_count == 6


def test_common_tokens_are_rank_encoded_without_changing_counts(
    spark, small_blocks, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "COMMON_TOKENS", 3)
    rows = [(seed % 30, _generate_phrases(seed % 35)) for seed in range(40)] + [
        (None, None),
        (None, ""),
        (1, "one Two"),
    ]
    reference = ReferenceSuffixTree(text for _, text in rows)
    captured_hashes = set()
    original_summed_events = suffix_tree._summed_events

    def capture_hashes(events, depth, *args):
        if depth == 1:
            captured_hashes.update(
                cells.decode_hashes(events.toArrow()["tokens"]).tolist()
            )
        return original_summed_events(events, depth, *args)

    with patch.object(suffix_tree, "_summed_events", capture_hashes):
        model = suffix_tree.fit(documents(spark, rows), **SETTINGS)
    hash_by_token = {
        token: hash_tokens(pa.array([token])).item() for token in reference.after[()]
    }
    common_tokens = sorted(
        hash_by_token,
        key=lambda token: (-reference.after[()][token], hash_by_token[token]),
    )[:3]
    emitted_tokens = {
        token for context in reference.frequent for token in reference.after[context]
    }
    assert captured_hashes == {
        hash_by_token[token] for token in emitted_tokens.difference(common_tokens)
    }
    assert_rows_equal(
        model.contexts.select("node"),
        [(_hash_context(context),) for context in reference.retained],
    )
    expected = [
        (_hash_context(c), hash_by_token[token], n)
        for c in reference.frequent | {()}
        for token, n in reference.after[c].items()
    ]
    assert_rows_equal(model.counts.drop("depth"), expected)


def test_split_contexts_are_evaluated_without_materializing_one_row_per_count(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "PIECE_ROWS", 20)
    # Each of the 80 words has 40 distinct successor words, and each such bigram occurs three times.
    rows = [
        (0, f"{a}{i} {b}{j}")
        for a, b in ("xy", "yx")
        for i in range(40)
        for j in range(40)
    ] * 3
    reference = ReferenceSuffixTree((text for _, text in rows), min_share=0)
    materialized_row_counts = []

    def materialize_and_count(df):
        df = materialize(df)
        materialized_row_counts.append(df.count())
        return df

    with patch.object(suffix_tree, "materialize", materialize_and_count):
        model = suffix_tree.fit(documents(spark, rows), max_depth=2, min_count=5)
    assert max(materialized_row_counts) < 80 * 40
    assert {row.node for row in model.contexts.collect()} == set(
        map(_hash_context, reference.retained)
    )
    expected = [
        (len(c), n)
        for c in reference.frequent | {()}
        for n in reference.after[c].values()
    ]
    assert_rows_equal(model.counts.select("depth", "count"), expected)


@pytest.mark.parametrize("shards", [1, 7, 211])
def test_keys_and_counts_round_trip_through_shards(shards):
    rng = np.random.default_rng(0)
    clustered_keys = rng.choice([-(2**63), -5, 2**63 - 9], 500) + rng.integers(
        0, 9, 500
    )
    keys = np.concatenate([rng.integers(-(2**63), 2**63, 300_000), clustered_keys])
    for input_keys in (keys[:0], keys[:1], clustered_keys, keys):
        routing = cells.ShardRouting(input_keys, shards)
        encoded_keys = cells.encode_keys(input_keys[routing.sent], routing.bounds)
        decoded_keys, bounds = cells.decode_keys(pa.chunked_array([encoded_keys]))
        key_shard_pairs = set(
            zip(
                decoded_keys.tolist(),
                np.repeat(routing.shards, np.diff(bounds)).tolist(),
            )
        )
        assert len(key_shard_pairs) == len(set(input_keys.tolist()))
        decoded_counts = cells.decode_counts(
            pa.chunked_array([cells.count_cells(decoded_keys % 2**40, bounds)])
        )
        assert np.array_equal(
            routing.back(decoded_keys), input_keys
        ) and np.array_equal(routing.back(decoded_counts), input_keys % 2**40)
    assert encoded_keys.nbytes < 7 * len(keys)


def test_argsort_orders_keys_that_differ_in_low_bits():
    rng = np.random.default_rng(0)
    keys = rng.choice([-(2**63), -5, 2**63 - 9], 5000) + rng.integers(0, 9, 5000)
    for input_keys in (keys, keys % 7, keys[:1], keys[:0]):
        assert np.array_equal(
            argsort_keys(input_keys), np.argsort(input_keys, kind="stable")
        )


def test_retains_all_divergent_contexts_in_sample_corpus(spark):
    rows = collect_input_rows()
    training_rows = rows[len(rows) // 7 :]
    reference = ReferenceSuffixTree((text for _, text in training_rows), min_share=0)
    model = suffix_tree.fit(documents(spark, training_rows), max_depth=3, min_count=5)
    assert {row.node for row in model.contexts.collect()} == set(
        map(_hash_context, reference.retained)
    )
    assert_rows_equal(
        suffix_tree.score(documents(spark, rows[:20]), model),
        [(doc_id, *reference.score(text)) for doc_id, text in rows[:20]],
    )


def test_fit_and_score_handle_empty_input(spark):
    model = suffix_tree.fit(documents(spark, []))
    assert suffix_tree.score(documents(spark, []), model).collect() == []
    assert_rows_equal(
        suffix_tree.score(documents(spark, [(1, "a b")]), model),
        [(1, 3, 0, 0.0, 0.0, 0)],
    )


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark):
    scores_df = jobs.suffix_tree_scores(spark, get_data_dir("sf0.01"))
    training_ids = [
        doc_id
        for doc_id, _ in collect_input_rows()
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    sql = f"WITH training AS (SELECT unnest({training_ids}) AS doc_id) FROM ({UNIGRAM_BASELINE_SQL})"
    assert_shared_columns_match_sql(scores_df, sql, "documents")
    held_out = scores_df.filter("held_out").collect()
    assert {row.doc_id for row in held_out} == dict(
        collect_input_rows()
    ).keys() - training_ids
    assert sum(row.score > row.base_score for row in held_out) > 0.8 * len(held_out)
