"""Tests for benchmark contamination search against brute-force edit distance, using synthetic items."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from reelgrid.llm import decontamination, jobs
from reelgrid.llm.edit_search import ItemIndex, SearchConfig, infix_edit_distance
from tests.llm.support import (
    LONG_TEXT,
    documents,
    collect_input_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, get_data_dir


def _reference_edit_distance(item, text) -> int:
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_word != text_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def _apply_random_edits(item: str, num_edits: int, rng: random.Random) -> str:
    words = item.split()
    for _ in range(num_edits):
        position, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        words[position : position + num_deleted] = [
            generate_text(rng.random(), 1)
        ] * num_inserted
    return " ".join(words)


def _make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def test_bit_vector_edit_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(500):
        item, text = (
            rng.choices(range(3), k=rng.randint(min_length, 80))
            for min_length in (1, 0)
        )
        assert infix_edit_distance(item, text) == _reference_edit_distance(item, text)


def test_search_has_high_recall_at_edit_limit_and_no_false_positives():
    rng, config = random.Random(1), SearchConfig()
    items = [generate_text(i, rng.randint(8, 70)) for i in range(400)]
    edited_items = [
        _apply_random_edits(item, config.edits(len(item.split())) + i % 4 // 3 * 3, rng)
        for i, item in enumerate(items)
    ]
    texts = [
        f"{generate_text(-i - 1000, i % 20)} {edited} {generate_text(i + 5000, i % 7)}"
        for i, edited in enumerate(edited_items)
    ]
    matches = ItemIndex(pa.array(items), config).matches(pa.array(texts))
    recalled = []
    for index, (item, text) in enumerate(zip(items, texts)):
        for matched_index, distance in matches[index].items():
            words = items[matched_index].split()
            assert (
                distance
                == _reference_edit_distance(words, text.split())
                <= config.edits(len(words))
            )
        if _reference_edit_distance(item.split(), text.split()) <= config.edits(
            len(item.split())
        ):
            recalled.append(index in matches[index])
    assert 300 <= len(recalled) < 400 and sum(recalled) >= 0.93 * len(recalled)


def test_matches_do_not_span_document_boundaries():
    words = generate_text(1, 30).split()
    index = ItemIndex(pa.array([" ".join(words)]), SearchConfig())
    texts = pa.array(
        [" ".join(part) for part in (words[:15], words[15:], [], words, [], words[:1])]
    )
    assert index.matches(texts) == [{}, {}, {}, {0: 0}, {}, {}]


def test_long_item_matches_on_any_passage():
    words = LONG_TEXT.split()
    index = ItemIndex(pa.array(["", LONG_TEXT, generate_text(1, 101)]), SearchConfig())
    texts = pa.array(
        [
            " ".join(words[-100:]),
            " ".join(words[30_030:30_230]),
            " ".join(words[:60]),
            generate_text(1, 101),
        ]
    )
    assert index.matches(texts) == [{1: 0}, {1: 0}, {}, {2: 0}]


@pytest.mark.parametrize("benchmark_bytes", [1000, 10**6], ids=["in_blocks", "at_once"])
def test_handles_edge_case_documents_and_items(spark, monkeypatch, benchmark_bytes):
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES", benchmark_bytes)
    first_item = generate_text(1, 20)
    second_item = generate_text(2, 45)
    items = [
        (1, first_item),
        (1, first_item),
        (2, second_item),
        (None, second_item),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    expected_leaks = {
        (100, first_item): [(0, 1)],
        (None, f"{LONG_TEXT} {first_item.upper().replace(' ', ', ')}!"): [(0, 1)],
        (101, f"{second_item.rpartition(' ')[0]} changed\n{first_item}"): [
            (0, 1),
            (1, None),
            (1, 2),
        ],
    }
    rows = [*make_edge_case_rows(), *expected_leaks, (100, first_item)]
    docs = documents(spark, rows)
    benchmark = _make_benchmark_df(spark, items)
    result = decontamination.find_leaks(docs, benchmark).collect()
    assert_rows_equal(
        [(row.doc_id, list(map(tuple, row.leaks))) for row in result],
        [(row[0], expected_leaks.get(row, [])) for row in rows],
    )
    assert_rows_equal(
        decontamination.decontaminate(docs, benchmark),
        documents(spark, make_edge_case_rows()),
    )


def test_items_with_few_words_match_if_they_have_enough_characters(spark):
    # The items and documents are synthetic.
    short_phrase = "Crystallographic étude notwithstanding"
    unspaced = "紫色的大象每天早上在屋顶吃几个苹果"
    clauses = "甲乙,丙,丁,戊,己庚"
    benchmark = _make_benchmark_df(
        spark,
        [
            (1, short_phrase),
            (2, short_phrase.lower()),
            (3, unspaced),
            (4, "of the day"),
            (5, clauses),
        ],
    )
    cases = [
        ("So: CRYSTALLOGRAPHIC,  Étude\nnotwithstanding!", [1, 2]),
        (short_phrase, [1, 2]),
        (f"请问{unspaced}呢", [3]),
        (f"请问{clauses}呢", [5]),
        *[
            (text, [])
            for text in (
                f"non{short_phrase}",
                f"{short_phrase}s",
                unspaced[:9],
                unspaced[9:],
                "word of the day",
                None,
            )
        ],
    ]
    result = decontamination.find_leaks(
        documents(spark, [(0, text) for text, _ in cases]), benchmark
    ).collect()
    expected = {
        text: [(0, item_id) for item_id in item_ids] for text, item_ids in cases
    }
    assert {row.text: list(map(tuple, row.leaks)) for row in result} == expected


def test_long_line_items_detect_partially_quoted_item(spark):
    lines = [generate_text(1, 10), generate_text(2, 9), generate_text(3, 30)]
    benchmark = _make_benchmark_df(spark, [(7, "\n".join(lines)), (8, None)])
    docs = documents(
        spark, [(i, f"{generate_text(9, 20)} {line}") for i, line in enumerate(lines)]
    )
    assert decontamination.decontaminate(docs, benchmark).count() == 3
    clean_docs = decontamination.decontaminate(
        docs, decontamination.add_long_line_items(benchmark)
    )
    assert_rows_equal(clean_docs.select("doc_id"), [(1,)])


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, generate_text(1, 20))]
    assert (
        decontamination.decontaminate(
            documents(spark, rows), _make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        decontamination.decontaminate(
            documents(spark, []), _make_benchmark_df(spark, rows)
        ).collect()
        == []
    )


def test_job_flags_documents_containing_benchmark_items(spark):
    items = [text for _, text in collect_input_rows("benchmark", ["item_id", "text"])]
    expected = [
        (i, any(item in text for item in items)) for i, text in collect_input_rows()
    ]
    assert_rows_equal(
        jobs.benchmark_leaks(spark, get_data_dir("sf0.01")).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
