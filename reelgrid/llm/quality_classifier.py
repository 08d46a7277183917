"""Score text quality with an additive model trained on labeled documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    shiftrightunsigned,
    xxhash64,
)

from reelgrid.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from reelgrid.llm.arrays import to_list_array, map_blocks
from reelgrid.llm.columns import limit_arrow_batch_size, sanitized_text
from reelgrid.llm.text_features import FEATURES, extract_text_features
from reelgrid.runtime import materialize

BLOCK_BYTES = 2 << 20


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    def featurize_block(block: pa.Array) -> pa.Array:
        return to_list_array(
            extract_text_features(block).ravel(),
            len(FEATURES) * np.arange(len(block) + 1),
        )

    return map_blocks(texts, BLOCK_BYTES, featurize_block)


def _sample_labels(labels: DataFrame, size: int) -> DataFrame:
    """Sample the ``size`` labels with the lowest id hashes. Prefiltering on the hash keeps the sort small."""
    id_hash = shiftrightunsigned(xxhash64("doc_id"), 1)
    fraction = (2 * size + 100) / max(labels.count(), 1)
    return (
        labels.filter(id_hash <= fraction * 2.0**63)
        .orderBy(id_hash, "doc_id", "label")
        .limit(size)
    )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 50_000,
    settings: BoostingConfig | None = None,
) -> AdditiveModel:
    """Train a classifier on ``docs`` and ``labels`` (``doc_id, label``), where 1 means high quality.

    At most ``max_rows`` labeled documents are sampled by id hash, and only their features are collected to
    the driver. Labels that are null, are not 0 or 1, or have no matching document are ignored. Duplicate
    rows in either table count once, and an id with both labels counts once per label.
    With no labels, the model always predicts 0.5.
    """
    valid_labels = (
        labels.filter(col("label").isin(0, 1)).select("doc_id", "label").distinct()
    )
    sampled_labels = _sample_labels(
        materialize(valid_labels.join(docs.select("doc_id").distinct(), "doc_id")),
        max_rows,
    )
    labeled_docs = (
        limit_arrow_batch_size(docs)
        .select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
    )
    features = arrow_udf(_extract_feature_lists, "array<float>")(
        sanitized_text()
    ).alias("features")
    examples_df = labeled_docs.select("doc_id", "label", features).distinct()
    train_table = (
        examples_df.orderBy(xxhash64(*examples_df.columns)).limit(max_rows).toArrow()
    )
    feature_matrix = (
        train_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(
        feature_matrix,
        train_table["label"].to_numpy().astype(float),
        settings or BoostingConfig(),
    )


def quality(model: AdditiveModel) -> Column:
    """Return the probability that the full ``text`` is high quality. Reads only ``text``; null is treated as empty."""

    def predict_proba(texts: pa.Array) -> pa.Array:
        return map_blocks(
            texts,
            BLOCK_BYTES,
            lambda block: pa.array(model.probabilities(extract_text_features(block))),
        )

    return arrow_udf(predict_proba, "double")(sanitized_text())


def score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add or replace the ``score`` column with each row's ``quality``. Duplicate rows are preserved."""
    return limit_arrow_batch_size(docs).withColumn("score", quality(model))


def filter_by_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged. No shuffle is needed."""
    return limit_arrow_batch_size(docs).filter(quality(model) >= threshold)
