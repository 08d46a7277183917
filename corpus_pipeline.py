"""Pipeline that cleans raw documents and encodes them as token ids for a training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of raw tables, and processes the
full output of the previous stage. All stages but the last preserve the columns of ``docs``, including extra ones.
Texts are never truncated, null ids and sources are allowed, and empty input produces empty output.
Duplicate rows are treated identically by every stage except deduplication.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from reelgrid.llm import (
    decontamination,
    piece_encoding,
    quality_classifier,
    quality_rules,
    settings,
    simhash,
)
from reelgrid.llm.reading import read_texts
from reelgrid.runtime import materialize_steps
from reelgrid.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows with the quality classifier. Null text is scored as empty; without labels, all rows are kept."""
    model = settings.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return quality_classifier.filter_by_quality(docs, model, settings.MIN_QUALITY)


def strip_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip each source's boilerplate lines and drop null, empty, short, repetitive or heavily stripped texts."""
    return quality_rules.clean(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, once even if it has exact duplicates."""
    return simhash.keep_one_per_group(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item or a long line from one. Null and empty texts are kept."""
    return decontamination.decontaminate(
        docs,
        decontamination.add_long_line_items(read_table(spark, sf_dir, "benchmark")),
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``doc_id, n_tokens, ids`` and ``decoded_sha256``, the decoded text's hash."""
    encoded_df = piece_encoding.encode(
        docs,
        settings.get_tokenizer_path(settings.SENTENCEPIECE_MODEL_FILE),
        with_decoded=True,
    )
    n_tokens = size("ids").cast("bigint").alias("n_tokens")
    return encoded_df.select(
        "doc_id", n_tokens, "ids", sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("quality_rules", strip_common_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory.

    A stage's intermediate and shuffle data is released before the next stage starts.
    """
    docs = read_texts(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_steps(spark, partial(stage, spark, docs, sf_dir))
    return docs
