"""Helpers that the tests share."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from reelgrid import files
from reelgrid.operators import skew
from reelgrid.plans.statements import complete
from reelgrid.sources.tables import SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def get_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with the raw tables of a folder as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = f"{data_dir}/{name}.parquet"
        connection.read_parquet(
            f"{path}/*.parquet" if os.path.isdir(path) else path
        ).create_view(name)
    return connection


def run_reference_sql(sql: str, data_dir: str) -> list[tuple]:
    """The result of a statement, which may name others in a ``-- uses:`` line."""
    return connect_duckdb(data_dir).execute(complete(sql)).fetchall()


def _sort_key(row: tuple) -> tuple:
    exact = [(value is None, value) for value in row if not isinstance(value, float)]
    return repr(exact), [
        float(f"{value:.8e}") for value in row if isinstance(value, float)
    ]


def rows(table: DataFrame | Iterable[tuple]) -> list[tuple]:
    """The rows as tuples, in an order that is the same for any two equal multisets."""
    return sorted(
        map(tuple, table.collect() if isinstance(table, DataFrame) else table),
        key=_sort_key,
    )


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-13) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Both hold the same rows the same number of times, up to the rounding of doubles."""
    actual, expected = rows(actual), rows(expected)
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"{found} != {wanted} ({len(actual)} rows, expected {len(expected)})"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """The columns, their types and the rows are those of the statement."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql)
    types = [str(kind).lower() for kind in expected.types]
    columns = [
        (name, _SPARK_TYPES.get(kind, kind))
        for name, kind in zip(expected.columns, types)
    ]
    assert actual.dtypes == columns, f"{actual.dtypes} != {columns}"
    assert_rows_equal(actual, expected.fetchall())


def get_executed_plan(table: DataFrame) -> str:
    """The plan as Spark ran it."""
    table.collect()
    return table._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@contextmanager
def large_table_paths(spark: SparkSession) -> Iterator[None]:
    """Sends small tables down the paths meant for large ones: no broadcasts, and eager salting."""
    with (
        patch.multiple(skew, SAMPLE_RATE=1.0, MIN_PIECE_ROWS=2),
        configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
    ):
        yield


def read_output_lines(folder: Path) -> list[str]:
    """The lines of a folder of text output, in the order of its files."""
    content = b"".join(part.read_bytes() for part in sorted(folder.glob("part-*")))
    return content.decode().split("\n")[:-1]


@contextmanager
def stopping_before_publishing() -> Iterator[None]:
    """Expects the block to fail where it would publish a change whose data it has written."""
    with (
        patch.object(files, "publish_text", side_effect=OSError("stopped by the test")),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield


@contextmanager
def stopping_after_publishing() -> Iterator[None]:
    """Expects the block to fail right after it has published a change."""
    publish = files.publish_text

    def publish_and_stop(*arguments) -> None:
        publish(*arguments)
        raise OSError("stopped by the test")

    with (
        patch.object(files, "publish_text", publish_and_stop),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Forget all shuffle output and cached blocks, as happens when an executor dies."""
    environment = spark._jvm.org.apache.spark.SparkEnv.get()
    environment.mapOutputTracker().removeOutputsOnExecutor(environment.executorId())
    for cached in list(spark._jsc.getPersistentRDDs()):
        environment.blockManager().master().removeRdd(cached, True)


def count_scanned_rows(table: DataFrame) -> int:
    """Computes ``table``, a filter and projection of stored files, and counts the rows that it reads."""
    table.collect()
    scan = table._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def count_shuffled_rows(table: DataFrame) -> int:
    """Computes ``table``, and counts the rows that its own plan shuffles."""

    def below(node) -> int:
        if node.nodeName() in ("ResultQueryStage", "ShuffleQueryStage"):
            return below(node.plan())
        own = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return own + sum(
            below(node.children().apply(i)) for i in range(node.children().size())
        )

    table.collect()
    return below(table._jdf.queryExecution().executedPlan().executedPlan())
