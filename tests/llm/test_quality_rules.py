"""Tests for text statistics against a pure-Python reference, and for boilerplate line removal."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql.functions import col, length

from reelgrid.llm import jobs
from reelgrid.llm.columns import sorted_contains
from reelgrid.llm.quality_rules import QualityRules, clean, evaluate_rules
from reelgrid.llm.statements import TEXT_STATISTICS_SQL
from tests.llm.support import (
    assert_shared_columns_match_sql,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal, configured, get_data_dir, get_executed_plan


def _reference_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    num_repeated_words = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * num_repeated_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
        not failed,
    )


def test_statistics_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "ab ", "a", "<#>\n", "\n", "\r\n"], k=size))
        for size in range(150)
    ]
    text_at_threshold = f"a b c d e {generate_text(1, 40)} a b c d e"
    rows = make_edge_case_rows(
        [*texts, text_at_threshold, text_at_threshold[2:], "a a a a a", "a a a a a a"]
    )
    result = evaluate_rules(
        documents(spark, rows), QualityRules(max_documents=1000)
    ).drop("n_removed_lines", "n_removed_chars")
    assert_rows_equal(result, [(i, *_reference_statistics(text)) for i, text in rows])


def test_removes_frequent_lines_and_drops_documents_with_too_little_text_left(
    spark, either_size
):
    footer = "Page {} of  this site"
    notice = generate_text(99, 60)
    bodies = {i: generate_text(i, 12) for i in range(12)}
    rows = [
        # Three documents on one host share a long notice and a footer (ignoring case, whitespace and digits).
        (
            1,
            f"{footer.format(1)}\n{generate_text(1, 40)}\n\n{notice}\n{footer.format(1)}",
            "a",
        ),
        (2, f"{bodies[2]}\n {footer.format(22).upper()}\r\n{notice}", "a"),
        (3, f"{footer.format(3)}\n{notice}", "a"),
        # On another host, two distinct texts have the footer, which is within the limit; duplicates don't count.
        *[(i, f"{bodies[4]}\n{footer.format(1)}", "b") for i in (4, 4, 5, None)],
        (6, f"{bodies[6]}\n{footer.format(1)}", "b"),
        *[(i, f"menu\n{bodies[i]}", None) for i in (7, 8, 9, 9)],
        (10, None, None),
    ]
    docs = documents(spark, rows).withColumn("n_chars", length("text"))
    rules = QualityRules(max_documents=2)
    footer_length = len("pageofthissite")
    notice_length = len(notice.replace(" ", ""))
    expected_unchanged = [(i, True, 0, 0) for i in (4, 4, 5, None, 6)]
    assert_rows_equal(
        evaluate_rules(docs, rules).select(
            "doc_id", "kept", "n_removed_lines", "n_removed_chars"
        ),
        [
            (1, True, 3, 2 * footer_length + notice_length),
            *expected_unchanged,
            (10, False, 0, 0),
        ]
        + [(i, False, 2, footer_length + notice_length) for i in (2, 3)]
        + [(i, True, 1, 4) for i in (7, 8, 9, 9)],
    )
    expected_rows = [
        (1, f"{generate_text(1, 40)}\n", "a"),
        *rows[3:8],
        *[(i, bodies[i], None) for i in (7, 8, 9, 9)],
    ]
    cleaned = clean(docs, rules)
    assert cleaned.dtypes == docs.dtypes
    assert_rows_equal(
        cleaned, documents(spark, expected_rows).withColumn("n_chars", length("text"))
    )


def test_removes_line_only_if_it_also_exceeds_max_share_per_host(spark):
    rows = [
        (i, f"{generate_text(i, 12)}\n{'quote' if i < 4 else 'menu' if i < 9 else ''}")
        for i in range(16)
    ]
    result = evaluate_rules(
        documents(spark, rows), QualityRules(max_documents=2, max_share=0.25)
    )
    assert_rows_equal(
        result.filter("n_removed_lines > 0").select("doc_id"),
        [(i,) for i in range(4, 9)],
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(
        clean(documents(spark, rows), QualityRules(max_documents=2))
    )


def test_line_frequency_threshold_is_independent_of_host_size(spark, either_size):
    notice = generate_text(-1, 50)
    quote = generate_text(-2, 50)
    shared_lines = [notice] * 11 + [quote] * 10
    rows = [
        (i, f"{generate_text(i, 6)}\n{line}", host)
        for host in ("large", "small")
        for i, line in enumerate(shared_lines)
    ]
    docs = documents(
        spark, rows + [(i, generate_text(i, 12), "large") for i in range(100, 12_100)]
    )
    stripped_docs = evaluate_rules(docs).filter("n_removed_lines > 0")
    assert_rows_equal(
        stripped_docs.select("doc_id", "kept"), [(i, False) for i in range(11)] * 2
    )
    assert_rows_equal(
        clean(docs).filter("doc_id < 100").select("doc_id"),
        [(i,) for i in range(11, 21)] * 2,
    )


def test_clean_avoids_shuffle_when_removing_lines_from_many_documents(spark):
    docs = documents(
        spark,
        [(i, f"{generate_text(i, 12)}\nmenu", "a") for i in range(5000)]
        + [(-1, "menu", "b")],
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        cleaned = clean(docs, QualityRules(min_words=1, min_left_chars=1))
        assert "Exchange hashpartitioning" not in get_executed_plan(cleaned)
    assert_rows_equal(
        cleaned.select("doc_id", "text"),
        [(i, generate_text(i, 12)) for i in range(5000)] + [(-1, "menu")],
    )


def test_sorted_contains_matches_python_membership(spark):
    cases = [
        (list(range(0, 2 * size, 2)), value)
        for size in range(10)
        for value in (None, *range(-1, 20))
    ]
    df = spark.createDataFrame([*cases, (None, 0)], "members array<long>, value long")
    result = df.select("*", sorted_contains(col("members"), col("value")))
    assert_rows_equal(
        result, [(*case, case[1] in case[0]) for case in cases] + [(None, 0, False)]
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_rules(documents(spark, [])).collect() == []


def test_job_matches_sql_without_python_udfs(spark):
    result = jobs.line_frequency_rules(spark, get_data_dir("sf0.01"))
    assert_shared_columns_match_sql(result, TEXT_STATISTICS_SQL, "documents")
    assert not any(name in get_executed_plan(result) for name in ("Python", "Arrow"))
    outcome_counts = Counter((row.base_failed, row.kept) for row in result.collect())
    assert (
        not outcome_counts[True, True]
        and outcome_counts[False, True] > 50 * outcome_counts[False, False]
    )
