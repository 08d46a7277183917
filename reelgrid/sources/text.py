"""Readers and writers for the headerless text formats used for input and output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    left,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    size,
    split,
    to_json,
    transform,
    trim,
    unhex,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StructType,
)

from reelgrid import files
from reelgrid.operators.ordering import SortedRows
from reelgrid.sources.tables import TRIP_FIELDS

# Escape sequences for tab-delimited dumps, as in PostgreSQL's text format. Backslashes are doubled.
NULL_MARKER = r"\N"
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}

_NESTED_TYPES = (ArrayType, MapType, StructType)
_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'
_KEEP_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_lines(
    spark: SparkSession, path: str, number_as: str | None = None
) -> DataFrame:
    """Read LF or CRLF files into a ``line`` column.

    ``number_as`` names an optional 1-based line number column, ordered by file path and offset.
    """
    raw_df = spark.read.schema("value string").text(path, lineSep="\n")
    text = col("value")
    line = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    if number_as is None:
        return raw_df.select(line.alias("line"))
    with_metadata_df = raw_df.select(
        line.alias("line"), "_metadata.file_path", "_metadata.file_block_start"
    )
    sorted_rows = SortedRows.from_runs(
        with_metadata_df, "file_path", "file_block_start"
    )
    return sorted_rows.numbered(number_as).select(number_as, "line")


def _split_trip_fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        inner = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), inner).otherwise(
            field
        )

    quote_aware_fields = regexp_extract_all(
        concat(line, lit(";")), lit(f"({_QUOTED_FIELD_PATTERN}|[^;]*+);")
    )
    has_valid_quoting = line.contains('"') & (
        size(quote_aware_fields) >= len(TRIP_FIELDS)
    )
    return when(has_valid_quoting, transform(quote_aware_fields, unquote)).otherwise(
        split(line, ";")
    )


def read_trip_records(spark: SparkSession, path: str) -> DataFrame:
    """Read ``;``-delimited taxi records by field position. Empty and missing fields are null.

    A double-quoted field may contain ``;`` as long as the record still has all its fields. Any other quote
    is treated as a literal, so an unmatched quote never consumes later fields. Blank lines are skipped.
    """
    lines = read_lines(spark, path).filter(trim("line") != "")
    fields_df = lines.select(
        explode(array(_split_trip_fields(col("line")))).alias("fields")
    )
    return fields_df.select(
        [
            nullif(get("fields", i), lit("")).alias(name)
            for i, name in enumerate(TRIP_FIELDS)
        ]
    )


def append_csv(rows: DataFrame, path: str) -> None:
    """Append rows to the CSV output at ``path``."""
    rows.write.csv(path, mode="append", **_KEEP_WHITESPACE_OPTIONS)


def overwrite_csv(rows: DataFrame, path: str) -> None:
    """Overwrite the CSV output at ``path``. Fields containing a comma are quoted."""
    rows.write.csv(path, mode="overwrite", **_KEEP_WHITESPACE_OPTIONS)


def overwrite_report(rows: DataFrame, line: Column, path: str) -> None:
    """Overwrite a folder with a single CSV file, one preformatted ``line`` per row, sorted by ``position``.

    A single task writes the file, so use this for final reports and ``overwrite_dump`` for tables.
    """
    lines = rows.select("position", line.alias("line")).repartition(1)
    lines.sortWithinPartitions("position").select("line").write.mode("overwrite").text(
        path
    )
    # The CSV writer would quote the lines again, so write them as text and rename the file to .csv.
    for name in files.list_names(rows.sparkSession, path):
        files.publish(
            rows.sparkSession,
            f"{path}/{name}",
            f"{path}/{name.replace('.txt', '.csv')}",
        )


def _serialize_field(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, BinaryType):
        text = F.hex(value)
    elif isinstance(data_type, NumericType):
        text = value.cast("string")
    else:
        text = (
            to_json(value)
            if isinstance(data_type, _NESTED_TYPES)
            else value.cast("string")
        )
        for character, escape in {"\\": "\\\\", **ESCAPES}.items():
            text = replace(text, lit(character), lit(escape))
    return coalesce(text, lit(NULL_MARKER))


def _deserialize_field(text: Column, data_type: DataType) -> Column:
    def unescape(part: Column) -> Column:
        for character, escape in ESCAPES.items():
            part = replace(part, lit(escape), lit(character))
        return part

    parts = split(nullif(text, lit(NULL_MARKER)), r"\\\\")
    unescaped = array_join(transform(parts, unescape), "\\")
    if isinstance(data_type, BinaryType):
        return unhex(unescaped)
    return (
        from_json(unescaped, data_type)
        if isinstance(data_type, _NESTED_TYPES)
        else unescaped.cast(data_type)
    )


def overwrite_dump(rows: DataFrame, path: str) -> None:
    """Overwrite a tab-delimited dump with one line per row, escaping nulls, tabs and line breaks.

    Reading the files in part-number order reproduces the DataFrame's row order.
    """
    renamed_df = rows.toDF(*(f"field_{i}" for i in range(len(rows.columns))))
    fields = [
        _serialize_field(col(field.name), field.dataType) for field in renamed_df.schema
    ]
    renamed_df.select(concat_ws("\t", *fields)).write.mode("overwrite").text(path)


def read_dump(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a tab-delimited dump written by ``overwrite_dump``."""
    fields_df = spark.read.text(path).select(split("value", "\t").alias("fields"))
    return fields_df.select(
        [
            _deserialize_field(col("fields")[i], field.dataType).alias(field.name)
            for i, field in enumerate(schema)
        ]
    )
