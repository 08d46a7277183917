"""Shared data and helpers for the text operator tests. All text defined here is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_rows_equal, get_data_dir

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "block shard host content line row score leaks identity fingerprint tie ids decoded count node token "
    "removed kept words n_words label features shape junk template part message position _salt _pieces"
).split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ten",
        "ur",
        "ré",
        "sho",
        "va",
        "ni",
        "ost",
        "ba",
        "el",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "  Two  WORDS ",
    "É é İ ß ǅ e\u0301 \u0301x",
    "no\u00a0break\u2003space \u00a0 \x1c \x85 \u2028",
    "a\x00b ▁ ▁▁mark▁ed" + " " * 40 + "x",
    "😀 梦 \U0010ffff <s> </s> <|endoftext|> ^ it's ^^ 12.5\r\n",
    "same " * 30,
    "x" * 3000,
]
LONG_TEXT = generate_text(0, 60_000)


def make_edge_case_rows(
    extra_texts: Sequence[str] = (),
) -> list[tuple[int | None, str | None]]:
    """Return rows with edge-case and long texts, a duplicate row, a duplicate id, null ids and boundary ids."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, LONG_TEXT, *extra_texts]))
    return [
        *rows,
        rows[4],
        (3, "another text"),
        (None, "no id"),
        (None, None),
        (-(2**63), "a"),
        (2**63 - 1, "z"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Sequence[tuple], pieces: int = 3) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, adding columns with conflicting names."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table).coalesce(pieces))


def collect_input_rows(
    table_name: str = "documents", columns: Sequence[str] = ("doc_id", "text")
) -> list[tuple]:
    table = pq.read_table(
        f"{get_data_dir('sf0.01')}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )


def assert_shared_columns_match_sql(
    result: DataFrame, sql: str, table_name: str
) -> None:
    """Assert that ``result`` matches the DuckDB output of ``sql`` on the columns that the query returns."""
    connection = duckdb.connect()
    connection.read_parquet(
        f"{get_data_dir('sf0.01')}/{table_name}.parquet"
    ).create_view(table_name)
    expected = connection.sql(sql)
    assert_rows_equal(result.select(*expected.columns), expected.fetchall())
