"""Production settings shared by the jobs and the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32

from reelgrid.llm import quality_classifier
from reelgrid.llm.additive_model import AdditiveModel
from reelgrid.llm.url_filter import Rule

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
# Appended to every document in the token shards.
EOS_TOKEN_ID = 2
# Documents scoring below this threshold are classified as low quality.
MIN_QUALITY = 0.3
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def is_language_model_holdout() -> Column:
    return _in_fold(2, 7)


def is_quality_model_holdout() -> Column:
    return _in_fold(0, 5)


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Train the classifier on ``labels.quality``, excluding the 20% holdout set."""
    train_labels = labels.filter(~is_quality_model_holdout()).select(
        "doc_id", col("quality").alias("label")
    )
    return quality_classifier.fit(docs, train_labels)
