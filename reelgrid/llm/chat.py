"""Renders logged conversations as training text, dropping snapshots that are prefixes of longer ones.

Chat services often log the whole conversation again after every message. Each prefix of a conversation
gets a rolling hash: the XOR of 128-bit hashes of its messages and their positions. A conversation whose
hash matches a proper prefix of another is a snapshot, and an anti-join drops it. Only built-in
functions are used, and deduplication runs on digests; the text is shuffled only once, for rendering.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    isnull,
    length,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from reelgrid.llm.columns import sanitized_text
from reelgrid.operators.ordering import SortedRows
from reelgrid.operators.skew import lookup_join
from reelgrid.runtime import materialize, materialize_steps

_HASH_COLUMNS = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a message as ``opening``, role, ``after_role``, text and ``closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"


def _build_messages(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return ``conversation, message, text``. Both join keys are structs, which makes the joins null-safe."""
    role = coalesce("role", lit(template.unknown_role)).alias("role")
    digest = unhex(md5(sanitized_text())).alias("digest")
    message = struct(isnull("turn").alias("last"), "turn", role, digest)
    return turns.select(
        struct("conv_id").alias("conversation"),
        message.alias("message"),
        sanitized_text(),
    )


def _index_messages(messages: DataFrame, part_size: int) -> DataFrame:
    """Compute the ``position``, ``part`` and hash columns of each distinct message; ``message`` is null in part 0."""
    distinct = materialize(messages.drop("text").distinct())
    numbered = materialize(
        SortedRows(distinct, "conversation", "message").numbered("number")
    )
    first_row_numbers = numbered.groupBy("conversation").agg(
        F.min("number").alias("first")
    )
    position = col("number") - col("first")
    hashes = [
        xxhash64(lit(name), position, "message.role", "message.digest").alias(name)
        for name in _HASH_COLUMNS
    ]
    return lookup_join(numbered, first_row_numbers, ["conversation"]).select(
        "conversation",
        when(position >= part_size, col("message")).alias("message"),
        position.alias("position"),
        floor(position / part_size).alias("part"),
        *hashes,
    )


def _rolling_prefix_hash(window: Window) -> list[Column]:
    """Return the XOR hash of all rows preceding the current row in the window."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return [coalesce(bit_xor(name).over(preceding), lit(0)) for name in _HASH_COLUMNS]


def _xor_hash_aggregates() -> list[Column]:
    return [bit_xor(name).alias(name) for name in _HASH_COLUMNS]


def _proper_prefix_hashes(indexed: DataFrame, part_hashes: DataFrame) -> DataFrame:
    """Return the distinct proper-prefix hashes, combining each part's rolling hash with that of earlier parts."""
    carry = array(
        *_rolling_prefix_hash(Window.partitionBy("conversation").orderBy("part"))
    ).alias("carried")
    within_part = _rolling_prefix_hash(
        Window.partitionBy("conversation", "part").orderBy("position")
    )
    joined = indexed.join(
        part_hashes.select("conversation", "part", carry), ["conversation", "part"]
    )
    return joined.select(
        *(
            within_part[i].bitwiseXOR(col("carried")[i]).alias(name)
            for i, name in enumerate(_HASH_COLUMNS)
        )
    ).distinct()


def _find_maximal_parts(indexed: DataFrame) -> DataFrame:
    """Return ``conversation, part, n_copies`` for deduplicated conversations that are not a prefix of another."""
    part_hashes = materialize(
        indexed.groupBy("conversation", "part").agg(*_xor_hash_aggregates())
    )
    conv_hashes = part_hashes.groupBy("conversation").agg(
        *_xor_hash_aggregates(), F.max("part").alias("last_part")
    )
    deduplicated = conv_hashes.groupBy(*_HASH_COLUMNS).agg(
        F.min("conversation.conv_id").alias("conv_id"),
        F.max("last_part").alias("last_part"),
        count("*").alias("n_copies"),
    )
    maximal = deduplicated.join(
        _proper_prefix_hashes(indexed, part_hashes), list(_HASH_COLUMNS), "left_anti"
    )
    part = explode(sequence(lit(0), "last_part")).alias("part")
    return maximal.select(struct("conv_id").alias("conversation"), part, "n_copies")


def _render_columns(messages: Column, template: ChatTemplate) -> list[Column]:
    def header(message: Column) -> Column:
        return concat(
            lit(template.opening), message["message"]["role"], lit(template.after_role)
        )

    def body(message: Column) -> Column:
        return concat(message["text"], lit(template.closing))

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + length(header(message))
        stop = start + length(body(message))
        with_span = array_append(
            acc["spans"], struct(start.alias("start"), stop.alias("stop"))
        )
        spans = when(
            message["message"]["role"] == template.trained_role, with_span
        ).otherwise(acc["spans"])
        return struct(stop.alias("length"), spans.alias("spans"))

    initial = struct(lit(0), array()).cast(
        "struct<length: int, spans: array<struct<start: int, stop: int>>>"
    )
    return [
        size(messages).alias("n_messages"),
        concat_ws(
            "",
            transform(messages, lambda message: concat(header(message), body(message))),
        ).alias("text"),
        aggregate(messages, initial, accumulate_spans)["spans"].alias("trained_spans"),
    ]


def render_maximal_conversations(
    turns: DataFrame, template: ChatTemplate | None = None, *, part_size: int = 1024
) -> DataFrame:
    """Render ``conv_id, turn, role, text`` rows as ``conv_id, part, n_copies, n_messages, text, trained_spans``.

    A conversation is dropped if its roles and texts are a proper prefix of another's. Of ``n_copies``
    identical conversations, the one with the smallest id is kept. Nothing is truncated: to bound row size,
    a conversation continues in the next ``part`` after ``part_size`` messages. ``trained_spans`` are the
    zero-based, half-open code point ranges of ``text`` that cover the trained role's texts and closings.

    Duplicate rows count as one message. Different messages with the same turn are all kept, ordered by role
    and then by the MD5 of their text, and null turns sort last. A null text is treated as empty, a null role
    as the template's ``unknown_role``, and rows with a null id form one conversation. Other columns are
    ignored, and empty input gives an empty result.
    """
    template = template or ChatTemplate()
    messages = _build_messages(turns, template)
    indexed = materialize_steps(
        turns.sparkSession, lambda: _index_messages(messages, part_size)
    )
    maximal = materialize_steps(
        turns.sparkSession, lambda: _find_maximal_parts(indexed)
    )
    overflow = materialize(
        indexed.filter("part > 0").select("conversation", "message", "part")
    )
    grouped = (
        lookup_join(messages, overflow, ["conversation", "message"], "left")
        .groupBy("conversation", coalesce("part", lit(0)).alias("part"))
        .agg(collect_set(struct("message", "text")).alias("messages"))
    )
    retained = grouped.join(maximal, ["conversation", "part"])
    ordered = retained.withColumn("messages", sort_array("messages"))
    return ordered.select(
        "conversation.conv_id",
        "part",
        "n_copies",
        *_render_columns(col("messages"), template),
    )
