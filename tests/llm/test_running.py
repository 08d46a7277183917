"""Tests for text operator execution: the CLI, malformed text, and recovery from executor loss."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from reelgrid.llm import piece_encoding, quality_rules, reading, simhash, suffix_tree
from reelgrid.llm.__main__ import main
from reelgrid.llm.settings import SENTENCEPIECE_MODEL_FILE, get_tokenizer_path
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import (
    assert_rows_equal,
    configured,
    get_data_dir,
    simulate_executor_loss,
)

OPERATORS = {
    "scores": lambda docs: suffix_tree.score(docs, suffix_tree.fit(docs)),
    "pieces": lambda docs: piece_encoding.encode(
        docs, get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    ),
    "near_copies": simhash.keep_one_per_group,
    "lines": quality_rules.clean,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_unchanged_after_executor_loss(spark, name):
    result = OPERATORS[name](
        documents(
            spark, [(i, generate_text(i % 20, 30)) for i in range(30)]
        ).repartition(4)
    )
    rows_before_loss = result.collect()
    simulate_executor_loss(spark)
    assert rows_before_loss
    assert_rows_equal(result, rows_before_loss)


def test_invalid_utf8_decodes_to_replacement_character(spark):
    # The text is intentionally invalid UTF-8.
    docs = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xffb").cast("string").alias("text")
    )
    assert (
        piece_encoding.encode(
            docs, get_tokenizer_path(SENTENCEPIECE_MODEL_FILE), with_decoded=True
        )
        .first()
        .decoded
        == "a�b"
    )


@pytest.mark.parametrize(
    ("files", "split", "is_dealt"),
    [(1, "128m", True), (1, "64k", False), (2, "128m", False)],
)
def test_read_texts_repartitions_only_single_small_file(
    spark, tmp_path, monkeypatch, files, split, is_dealt
):
    monkeypatch.setattr(reading, "MIN_TASK_BYTES", 1000)
    docs = documents(spark, make_edge_case_rows())
    docs.repartition(files).write.parquet(str(tmp_path / "documents.parquet"))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": split}):
        result = reading.read_texts(spark, str(tmp_path))
    assert (len(result.inputFiles()) > files) == is_dealt
    assert_rows_equal(result, docs)


def test_cli_runs_job_by_name(spark, tmp_path):
    main(
        [
            "benchmark_leaks",
            get_data_dir("sf0.001"),
            "max_edit_share=0",
            "--save",
            str(tmp_path / "out"),
        ]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")).select("edits").distinct(),
        [(0,), (None,)],
    )
