"""Counts within one text, as built-in expressions: words, symbols, and repeated lines and passages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    arrays_zip,
    btrim,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reelgrid.llm.columns import let

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
_WHITE_SPACE = " \t\n\v\f\r"


def _windows(words: Column) -> Column:
    """A 64-bit hash of every run of ``WINDOW_WORDS`` words; there must be at least one."""
    shifted = [
        F.slice(words, first + 1, size(words) - WINDOW_WORDS + 1)
        for first in range(WINDOW_WORDS)
    ]
    return transform(arrays_zip(*shifted), lambda window: xxhash64(window))


def _repeated_window_starts(windows: Column) -> Column:
    """The ascending positions of the windows that occur more than once; sorting puts those side by side."""

    def with_twin(ordered: Column) -> Column:
        def has_twin(entry: Column, i: Column) -> Column:
            return (entry["hash"] == get(ordered, i - 1)["hash"]) | (
                entry["hash"] == get(ordered, i + 1)["hash"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    placed = transform(
        windows,
        lambda window, start: struct(window.alias("hash"), start.alias("start")),
    )
    return let(sort_array(placed), with_twin)


def _count_covered_words(starts: Column) -> Column:
    def added(start: Column, i: Column) -> Column:
        return least(start - get(starts, i - 1), lit(WINDOW_WORDS))

    return aggregate(
        transform(starts, added), lit(0), lambda total, words: total + words
    )


def _count_repeated_words(words: Column) -> Column:
    def covered(windows: Column) -> Column:
        all_differ = size(array_distinct(windows)) == size(windows)
        return when(all_differ, 0).otherwise(
            let(_repeated_window_starts(windows), _count_covered_words)
        )

    return when(size(words) <= WINDOW_WORDS, 0).otherwise(let(_windows(words), covered))


def has_word(line: Column) -> Column:
    return btrim(line, lit(_WHITE_SPACE)) != ""


def text_statistics(text: Column) -> Column:
    """A struct of counts over the whole of a text that isn't null.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the characters among ``SYMBOLS``;
    ``n_dup_lines``, the lines with a word that equal an earlier line; and ``n_repeat_words``, the words in
    any run of five that the text has twice or more.
    """
    lines = F.filter(split(text, "\n"), has_word)

    def counts(words: Column) -> Column:
        fields = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": length(regexp_replace(text, f"[^{SYMBOLS}]+", "")),
            "n_dup_lines": let(
                lines, lambda found: size(found) - size(array_distinct(found))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in fields.items())
        )

    # Splitting at a plain space needs no regular expression, which makes it much the faster.
    return let(
        array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""), counts
    )
