"""Restore the original text files from archived raw tables."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, replace, when

from reelgrid.runtime import create_scratch_path
from reelgrid.sources.tables import TRIP_FIELDS, read_table


def _format_trip_field(name: str) -> Column:
    value = coalesce(name, lit(""))
    quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    return when(value.contains(";") | value.startswith('"'), quoted).otherwise(value)


def _replace_line_break(line_break: str, text: Column) -> Column:
    """Replace embedded line breaks with form feeds, which every field parser treats as equivalent."""
    return replace(text, lit(line_break), lit("\f"))


def restore_files(spark: SparkSession, data_dir: str, table: str) -> str:
    """Write ``trips`` or a table of lines to a scratch folder, one line per row, and return the path."""
    line = col("line")
    if table == "trips":
        line = _replace_line_break(
            "\r", concat_ws(";", *map(_format_trip_field, TRIP_FIELDS))
        )
    folder = create_scratch_path(spark)
    read_table(spark, data_dir, table).select(
        _replace_line_break("\n", line)
    ).write.text(folder, lineSep="\r\n")
    return folder
