"""Tests for deduplicating and rendering conversation snapshots. All chat turns defined here are synthetic."""

from __future__ import annotations

import random

import pytest

from reelgrid.llm import jobs
from reelgrid.llm.chat import ChatTemplate, render_maximal_conversations
from reelgrid.llm.statements import MAXIMAL_CONVERSATIONS_SQL
from tests.llm.support import (
    LONG_TEXT,
    assert_shared_columns_match_sql,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_data_dir, get_executed_plan

SIMPLE_TEMPLATE = ChatTemplate(opening="[", after_role=":", closing="]")


def _make_turns_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


@pytest.mark.parametrize("part_size", [2, 1024])
def test_removes_duplicate_and_prefix_conversations(spark, as_if_large, part_size):
    rng = random.Random(0)
    messages = [("user", "a"), ("user", "b"), ("assistant", "a")]
    conversations = [
        tuple(rng.choices(messages, k=rng.randint(1, 6))) for _ in range(250)
    ]
    rows = [
        (i, i % 3 + turn * (i % 5 + 1), *message)
        for i, conv in enumerate(conversations)
        for turn, message in enumerate(conv)
    ]
    maximal = set(conversations) - {
        conv[:size] for conv in conversations for size in range(len(conv))
    }
    expected = [
        (
            conversations.index(conv),
            part,
            conversations.count(conv),
            "".join(f"[{r}:{t}]" for r, t in conv[start : start + part_size]),
        )
        for conv in maximal
        for part, start in enumerate(range(0, len(conv), part_size))
    ]
    result = render_maximal_conversations(
        _make_turns_df(spark, rng.sample(rows, len(rows))),
        SIMPLE_TEMPLATE,
        part_size=part_size,
    )
    assert_rows_equal(result.select("conv_id", "part", "n_copies", "text"), expected)


def test_edge_case_turns_sort_deterministically_and_spans_cover_assistant_replies(
    spark,
):
    rows = [
        (1, None, "assistant", "last"),
        (1, 5, "user", "tie"),
        (1, 5, "assistant", "😀é"),
        (1, 5, "assistant", "😀é"),
        (1, -1, None, None),
        (None, 0, "user", LONG_TEXT),
        (None, 1, "assistant", ""),
        (2, 0, "user", LONG_TEXT),
    ]
    result = render_maximal_conversations(
        _make_turns_df(spark, rows), SIMPLE_TEMPLATE
    ).collect()
    assert_rows_equal(
        [
            (
                row.conv_id,
                row.text,
                [row.text[start:stop] for start, stop in row.trained_spans],
            )
            for row in result
        ],
        [
            (
                1,
                "[unknown:][assistant:😀é][user:tie][assistant:last]",
                ["😀é]", "last]"],
            ),
            (None, f"[user:{LONG_TEXT}][assistant:]", ["]"]),
        ],
    )


def test_empty_input_returns_no_transcripts(spark):
    assert render_maximal_conversations(_make_turns_df(spark, [])).collect() == []


def test_job_matches_sql_without_python_udfs(spark):
    result = jobs.chat_transcripts(spark, get_data_dir("sf0.01"))
    assert_shared_columns_match_sql(result, MAXIMAL_CONVERSATIONS_SQL, "conversations")
    assert not any(name in get_executed_plan(result) for name in ("Python", "Arrow"))
