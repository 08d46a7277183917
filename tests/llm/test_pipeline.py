"""Tests for the corpus pipeline, using a synthetic corpus with a case that exercises each stage."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import length
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from reelgrid.llm.settings import SENTENCEPIECE_MODEL_FILE, get_tokenizer_path
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal

BENCHMARK_ITEM = generate_text(-1, 25)


def _write_tables(spark, output_dir, rows, labels=()) -> str:
    tables = {
        "documents": documents(spark, rows).withColumn(
            "n_chars", length("text").cast("bigint")
        ),
        "labels": spark.createDataFrame(list(labels), "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(0, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    bodies = {i: generate_text(i, 60 + i) for i in range(10, 70)}
    clean_rows = [
        (i, f"{body}\nall rights reserved", "site") for i, body in bodies.items()
    ]
    # Deliberately corrupted documents; the last three are unlabelled.
    corrupted_rows = [
        (i, generate_text(i, 80).replace(" ", "### ") + "\nall rights reserved", "site")
        for i in range(100, 133)
    ]
    rows_to_drop = [
        (200, f"{generate_text(200, 4)}\nall rights reserved", "site"),
        (201, f"{bodies[10].capitalize()}\nAll rights  reserved", "site"),
        (
            202,
            f"{generate_text(202, 60)} {BENCHMARK_ITEM}\nall rights reserved",
            "site",
        ),
    ]
    labels = [(row[0], 1) for row in clean_rows + rows_to_drop] + [
        (row[0], 0) for row in corrupted_rows[:-3]
    ]
    result = corpus_pipeline.run(
        spark,
        _write_tables(
            spark,
            tmp_path,
            clean_rows + corrupted_rows + rows_to_drop + clean_rows[:1],
            labels,
        ),
    )
    tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    assert_rows_equal(
        result.select("doc_id", "ids"),
        [(i, tokenizer.encode(body)) for i, body in bodies.items()],
    )


# The quality rules keep only the long text and a ten-word edge-case text. For deduplication, the four
# rows without words form one duplicate group, and the repeated row forms another.
@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality_classifier", len(make_edge_case_rows())),
        ("quality_rules", 2),
        ("simhash_near_dedup", len(make_edge_case_rows()) - 4),
        ("benchmark_decontamination", len(make_edge_case_rows())),
        ("sentencepiece_encoding", len(make_edge_case_rows())),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, stage, kept):
    docs = documents(spark, make_edge_case_rows())
    result = dict(corpus_pipeline.STAGES)[stage](
        spark, docs, _write_tables(spark, tmp_path, [])
    )
    assert len(result.collect()) == kept
    assert result.dtypes == docs.dtypes or stage == corpus_pipeline.STAGES[-1][0]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, _write_tables(spark, tmp_path, [])).collect() == []
    )
