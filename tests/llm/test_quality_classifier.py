"""Tests for the additive model, its text features and its accuracy on held-out labels."""

from __future__ import annotations

import zlib
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from reelgrid.llm import jobs, quality_classifier
from reelgrid.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from reelgrid.llm.text_features import FEATURES, extract_text_features
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_input_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, get_data_dir


def _make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def _spy_on_model_fit():
    return patch.object(
        quality_classifier, "fit_additive_model", wraps=fit_additive_model
    )


def test_learns_xor_only_with_pairwise_interaction_term():
    features = np.random.default_rng(0).normal(size=(6000, 5))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(float)

    def compute_accuracy(model) -> float:
        return ((model.probabilities(features[4000:]) > 0.5) == labels[4000:]).mean()

    pairwise_model = fit_additive_model(
        features[:4000], labels[:4000], BoostingConfig(pairs=1)
    )
    assert (
        pairwise_model.terms[-1].features == (1, 3)
        and compute_accuracy(pairwise_model) > 0.95
    )
    restored = AdditiveModel.from_json(pairwise_model.to_json())
    assert np.array_equal(
        restored.probabilities(features), pairwise_model.probabilities(features)
    )
    assert (
        compute_accuracy(
            fit_additive_model(features[:4000], labels[:4000], BoostingConfig(pairs=0))
        )
        < 0.6
    )


def test_learns_non_monotonic_lookup_table():
    features = np.linspace(0, 1, 2000)[:, None]
    model = fit_additive_model(
        features, (abs(features[:, 0] - 0.5) < 0.2).astype(float), BoostingConfig()
    )
    assert model.probabilities(
        np.array([[-9], [0.1], [0.5], [0.9]])
    ).round().tolist() == [0, 0, 1, 0]


def test_features_match_hand_computed_values():
    actual = dict(
        zip(
            FEATURES,
            extract_text_features(pa.array(["Go go go go\n#1 there!\n#1 there!"]))[0],
        )
    )
    expected = {
        "words": 8,
        "distinct_words": 3 / 8,
        "top_word": 4 / 8,
        "doubled_words": 3 / 8,
        "symbols": 2 / 31,
    }
    expected |= {
        "repeated_triples": 1 / 8,
        "repeated_lines": 1 / 3,
        "word_length": 3,
        "upper_case": 1 / 31,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_features_do_not_depend_on_other_texts_in_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS] * 2
    unbatched = np.concatenate(
        [extract_text_features(pa.array([text])) for text in texts]
    )
    assert (
        np.array_equal(extract_text_features(pa.array(texts)), unbatched)
        and not unbatched[0].any()
    )


def test_scores_edge_case_rows_and_drops_low_quality_documents(spark):
    # Synthetic data: every third text is corrupted with symbols.
    rows = [
        (i, generate_text(i, 80).replace(" ", " " if i % 3 else "### "))
        for i in range(100, 400)
    ]
    labels = [(i, int(i % 3 > 0)) for i in range(100, 300)] * 2 + [
        (100, None),
        (None, 1),
        (101, 7),
        (999, 0),
    ]
    docs = documents(spark, rows + rows[:9] + make_edge_case_rows())
    with _spy_on_model_fit() as fit_spy:
        model = quality_classifier.fit(
            docs, _make_labels_df(spark, labels), max_rows=120
        )
    assert len(fit_spy.call_args.args[0]) == 120

    scores = quality_classifier.score(docs, model).select("text", "score").collect()
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[None] == dict(scores)[""]
    filtered_docs = quality_classifier.filter_by_quality(
        documents(spark, rows), model, 0.3
    )
    assert_rows_equal(
        filtered_docs, documents(spark, [row for row in rows if row[0] % 3])
    )


def test_handles_empty_training_set_and_empty_input(spark):
    model = quality_classifier.fit(
        documents(spark, []), _make_labels_df(spark, [(1, 0)])
    )
    assert quality_classifier.score(documents(spark, []), model).collect() == []
    assert (
        quality_classifier.score(documents(spark, [(1, "a")]), model).first().score
        == 0.5
    )


def test_job_is_accurate_on_held_out_labels(spark):
    labels = dict(collect_input_rows("labels", ["doc_id", "quality"]))
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    with _spy_on_model_fit() as fit_spy:
        result = jobs.quality_scores(spark, get_data_dir("sf0.01")).collect()
    assert len(fit_spy.call_args.args[0]) == len(labels) - len(held_out_ids)
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in result
        if row.held_out and row.doc_id in labels
    ]
    assert len(is_correct) == len(held_out_ids) and sum(is_correct) >= 0.95 * len(
        is_correct
    )
