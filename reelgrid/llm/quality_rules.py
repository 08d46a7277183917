"""Remove boilerplate lines shared by many of a host's documents, and reject documents with little other content.

Only built-in Spark functions are used. Lines are counted as 64-bit hashes with partial aggregation, so
neither a large host nor a common line skews a single task. There are far fewer common lines than documents
containing them. If they fit in a broadcast, each task searches one sorted array of them and the documents
are not shuffled. Otherwise, a salted join on host and hash flags them, and each document is joined to its
own flagged lines, whose number is bounded by the length of its text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    inline,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reelgrid.llm.columns import let, sorted_contains, sanitized_text
from reelgrid.llm.text_statistics import has_word, text_statistics
from reelgrid.operators.skew import lookup_join
from reelgrid.runtime import fits_broadcast, materialize, shuffle_cleanup_scope

# Above this many common lines, join them to the documents instead of broadcasting them.
MAX_BROADCAST_LINES = 1 << 18


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. ``host`` is the name of the column that identifies a document's source.

    A text fails the base checks if it has fewer than ``min_words`` words or more than ``max_repeat_percent``
    of them are in repeated passages. A line is removed if it occurs in more than ``max_documents`` of its
    host's distinct texts, regardless of host size. To keep passages that are only quoted occasionally, set
    ``max_share`` so that the line must also exceed that fraction of the texts. A text with removed lines is
    rejected if less than ``min_left_chars`` or ``min_left_percent`` of its characters remain, excluding
    whitespace and digits.
    """

    host: str = "source"
    min_words: int = 10
    max_repeat_percent: int = 20
    max_documents: int = 10
    max_share: float | None = None
    min_left_chars: int = 40
    min_left_percent: int = 30

    def __post_init__(self):
        if self.max_share is not None and not self.max_share > 0:
            raise ValueError(f"max_share must be above 0, got {self.max_share}")


def _line_summaries() -> Column:
    """Return each line's ``hash`` and ``chars`` after lowercasing and removing whitespace and digits; null if blank."""

    def hash_and_measure(normalized: Column) -> Column:
        return struct(
            xxhash64(normalized).alias("hash"), length(normalized).alias("chars")
        )

    def summarize_line(line: Column) -> Column:
        stripped = regexp_replace(replace(line, lit(" ")), r"[\x09-\x0D0-9]+", "")
        return when(has_word(line), let(lower(stripped), hash_and_measure))

    return transform(split(sanitized_text(), "\n"), summarize_line)


def _host_and_content_hashes(rules: QualityRules) -> list[Column]:
    return [xxhash64(rules.host).alias("host"), xxhash64("text").alias("content")]


def _find_common_lines(
    docs: DataFrame, rules: QualityRules
) -> tuple[DataFrame, DataFrame]:
    """Return ``host, content, line`` for all lines and ``host, line`` for those to remove. Duplicate texts count once."""
    line_hash = explode(array_distinct(array_compact(_line_summaries()["hash"]))).alias(
        "line"
    )
    texts_df = docs.select(*_host_and_content_hashes(rules), "text")
    line_hashes = materialize(texts_df.select("host", "content", line_hash))
    doc_frequencies = line_hashes.groupBy("host", "line").agg(
        count_distinct("content").alias("documents")
    )
    common = materialize(doc_frequencies.filter(col("documents") > rules.max_documents))
    if rules.max_share is not None:
        host_counts = materialize(
            line_hashes.groupBy("host").agg(count_distinct("content").alias("texts"))
        )
        joined_df = lookup_join(common, host_counts, ["host"])
        common = materialize(
            joined_df.filter(col("documents") > rules.max_share * col("texts"))
        )
    return line_hashes, common.select("host", "line")


def _flag_lines_by_search(
    docs: DataFrame, passthrough_col: Column, common: DataFrame, rules: QualityRules
) -> DataFrame:
    """Flag lines for removal by searching one sorted array of all ``common`` lines.

    Returns ``passthrough_col``, the ``text_statistics`` columns, ``lines`` and the removal flags in ``goes``.
    """

    def summarize_document(lines: Column) -> Column:
        keys = transform(lines, lambda line: xxhash64("host", line["hash"]))
        removal_flags = let(
            col("common"),
            lambda common_keys: transform(
                keys, lambda key: sorted_contains(common_keys, key)
            ),
        )
        return struct(
            lines.alias("lines"),
            removal_flags.alias("goes"),
            let(sanitized_text(), text_statistics).alias("counts"),
        )

    sorted_keys = common.agg(
        sort_array(collect_list(xxhash64("host", "line")))
    ).scalar()
    df = docs.select(
        passthrough_col,
        *_host_and_content_hashes(rules),
        "text",
        sorted_keys.alias("common"),
    )
    df = df.select(
        df.columns[0], let(_line_summaries(), summarize_document).alias("summary")
    )
    return df.select(df.columns[0], inline(array("summary"))).select("*", "counts.*")


def _flag_lines_by_join(
    docs: DataFrame,
    passthrough_col: Column,
    line_hashes: DataFrame,
    common: DataFrame,
    rules: QualityRules,
) -> DataFrame:
    """Flag lines like ``_flag_lines_by_search``, using joins to scale to any number of ``common`` lines."""
    lines_to_remove = lookup_join(line_hashes, common, ["host", "line"], "semi")
    removals_by_doc = materialize(
        lines_to_remove.groupBy("host", "content").agg(
            sort_array(collect_set("line")).alias("common")
        )
    )
    counts = let(sanitized_text(), text_statistics).alias("counts")
    summary_df = docs.select(
        passthrough_col,
        *_host_and_content_hashes(rules),
        counts,
        _line_summaries().alias("lines"),
    )
    joined_df = lookup_join(summary_df, removals_by_doc, ["host", "content"], "left")
    removal_flags = transform(
        "lines", lambda line: sorted_contains(col("common"), line["hash"])
    )
    # The generator blocks predicate pushdown, so these columns are computed once however they are used. It
    # comes after the join so that the join's hot-key detection does not have to compute them too.
    return joined_df.select(
        "*", inline(array(col("counts").withField("goes", removal_flags)))
    )


def _total_chars(lines: Column) -> Column:
    return aggregate(
        array_compact(lines["chars"]),
        lit(0).cast("bigint"),
        lambda total, chars: total + chars,
    )


def _apply_rules(
    docs: DataFrame, passthrough_col: Column, rules: QualityRules
) -> DataFrame:
    """Return ``passthrough_col``, the ``evaluate_rules`` result columns, and per-line removal flags in ``goes``."""
    with shuffle_cleanup_scope(docs.sparkSession):
        line_hashes, common = _find_common_lines(docs, rules)
        if fits_broadcast(common) and common.count() <= MAX_BROADCAST_LINES:
            flagged_df = _flag_lines_by_search(docs, passthrough_col, common, rules)
        else:
            flagged_df = _flag_lines_by_join(
                docs, passthrough_col, line_hashes, common, rules
            )
    lines = col("lines")
    removal_flags = col("goes")
    removed_lines = F.filter(lines, lambda _, i: removal_flags[i])
    n_words = col("n_words")
    remaining_chars = _total_chars(lines) - _total_chars(removed_lines)
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    is_too_short = (remaining_chars < rules.min_left_chars) | (
        100 * remaining_chars < rules.min_left_percent * _total_chars(lines)
    )
    result_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & ~(array_contains(removal_flags, True) & is_too_short),
        "n_removed_lines": size(removed_lines).cast("bigint"),
        "n_removed_chars": _total_chars(removed_lines),
    }
    return flagged_df.withColumns(result_columns).drop(
        "host", "content", "counts", "lines", "common"
    )


def evaluate_rules(docs: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """Return ``doc_id``, the ``text_statistics`` columns and ``base_failed, kept, n_removed_lines, n_removed_chars``.

    Every row is evaluated on its full text, including duplicates and null ids. A null text has no words
    and fails. A null host is treated like any other host. Exact duplicates count as one document so that
    they don't turn each other's lines into boilerplate; deduplication is a separate step. A value equal to
    a threshold passes. Other columns are ignored, and empty input returns an empty result. Text is never
    shuffled.
    """
    return _apply_rules(docs, col("doc_id"), rules or QualityRules()).drop("goes")


def clean(docs: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """Return the rows that pass ``evaluate_rules``, with their boilerplate lines removed.

    ``n_chars``, if present, is recomputed when the text changes. All other columns are unchanged.
    The rows are shuffled once if there are too many common lines to broadcast.
    """
    row, removal_flags = col("row"), col("goes")

    def replace_text(text: Column) -> Column:
        updated_row = row.withField("text", text)
        if "n_chars" in docs.columns:
            return updated_row.withField(
                "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
            )
        return updated_row

    valid_df = _apply_rules(
        docs, struct("*").alias("row"), rules or QualityRules()
    ).filter("kept")
    cleaned_text = array_join(
        F.filter(split(row["text"], "\n"), lambda _, i: ~removal_flags[i]), "\n"
    )
    cleaned_row = when(
        array_contains(removal_flags, True), let(cleaned_text, replace_text)
    ).otherwise(row)
    return valid_df.select(inline(array(cleaned_row)))
