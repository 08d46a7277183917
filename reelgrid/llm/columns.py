"""Column expressions and Arrow batch settings shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    get,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    transform,
    when,
)

# Word delimiters: spaces, tabs and ASCII line breaks.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
ARROW_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at ``ARROW_BATCH_BYTES`` and return ``df`` unchanged.

    The JVM and Python each hold several off-heap copies of a batch. When rows contain whole documents,
    Spark's default limit would cost every task hundreds of megabytes.
    """
    spark = df.sparkSession
    if spark._jconf.arrowMaxBytesPerBatch() > ARROW_BATCH_BYTES:
        spark.conf.set(
            "spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES)
        )
    return df


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit(""))).alias("text")


def document_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def sorted_contains(sorted_array: Column, value: Column) -> Column:
    """Like ``array_contains``, but binary searches an ascending array. Returns false if either input is null."""

    def search_step(index: Column, exponent: Column) -> Column:
        probe = index + call_function("shiftleft", lit(1), exponent)
        return when(get(sorted_array, probe) <= value, probe).otherwise(index)

    exponents = sequence(log2(size(sorted_array)).cast("int"), lit(0))
    return coalesce(
        get(sorted_array, aggregate(exponents, lit(0), search_step)) == value,
        lit(False),
    )
