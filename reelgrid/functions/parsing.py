"""Parse typed fields from delimited text.

Spark's casts are more permissive than the file formats (``NaN``, ``1d``, hexadecimal floats, a date
without a time), so text is validated against a regex before it is cast.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, replace, struct, substring_index, when

# Field patterns. Possessive quantifiers prevent backtracking, so matching stays linear on very long lines.
_PADDING_PATTERN = r"[\x00-\x20]*+"
INTEGER_PATTERN = rf"{_PADDING_PATTERN}[+-]?+[0-9]++{_PADDING_PATTERN}"
NUMBER_PATTERN = rf"{_PADDING_PATTERN}[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+{_PADDING_PATTERN}"
LOCAL_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
RATING_LINE_PATTERN = (
    rf"\A{INTEGER_PATTERN}::{INTEGER_PATTERN}::{NUMBER_PATTERN}::{INTEGER_PATTERN}\z"
)


def coordinates_pattern(count: int) -> str:
    """Return a regex matching text whose first ``count`` comma-separated fields are numbers."""
    return r"\A" + ",".join([NUMBER_PATTERN] * count) + r"(?:,|\z)"


def _split_part(text: Column, separator: str, index: int) -> Column:
    return substring_index(substring_index(text, separator, index + 1), separator, -1)


def parse_coordinates(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the leading comma-separated numbers into a struct, or null if any is missing or malformed."""
    coordinates = [
        _split_part(text, ",", i).cast("double").alias(name)
        for i, name in enumerate(field_names)
    ]
    return when(text.rlike(coordinates_pattern(len(field_names))), struct(*coordinates))


def parse_rating_line(line: Column) -> Column:
    """``userid::movieid::rating::ts`` as a struct; an integer beyond 64 bits becomes null."""
    field_types = {
        "userid": "bigint",
        "movieid": "bigint",
        "rating": "double",
        "ts": "bigint",
    }
    fields = [
        _split_part(line, "::", i).try_cast(data_type).alias(name)
        for i, (name, data_type) in enumerate(field_types.items())
    ]
    return when(line.rlike(RATING_LINE_PATTERN), struct(*fields))


def parse_local_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``. Other formats and invalid dates become null."""
    return when(text.rlike(LOCAL_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def extract_geometry_text(line: Column | str) -> Column:
    """Return the first field of a tab-delimited line, which holds the geometry."""
    return substring_index(line, "\t", 1)


def strip_parentheses(text: Column | str) -> Column:
    return replace(replace(text, lit("(")), lit(")"))


def all_finite(*col_names: str) -> Column:
    """Return true if none of the columns is null, NaN or infinite. The result is never null."""
    is_finite = reduce(and_, (F.abs(name) < float("inf") for name in col_names))
    return coalesce(is_finite, lit(False))
