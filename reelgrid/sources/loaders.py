"""Load text files into typed dataset tables.

Each loader reads its files once, overwrites one table of a dataset and returns the stored table.
Invalid lines go to ``<table>_rejects`` with a reason. In strict mode the first invalid line fails
the load instead, leaving the previous table unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from reelgrid.functions.geometry import BOX_COLUMNS
from reelgrid.runtime import materialize
from reelgrid.sources import records
from reelgrid.sources.dataset import Dataset, Delivery
from reelgrid.sources.text import read_lines, read_trip_records


def _store_valid_rows(
    target: Dataset, table: str, df: DataFrame, columns: Sequence[str], strict: bool
) -> DataFrame:
    if strict:
        df = records.assert_condition(
            df, isnull("reason"), f"input for {table}", "line"
        )
    df = df.withColumn("line", when(isnotnull("reason"), col("line")))
    with target.change() as txn:
        txn.load(table, df, columns, evidence=["line"])
    return target.read(table)


def _with_reject_reason(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.withColumn("reason", when(~col("valid"), "malformed"))


def load_ratings(
    path: str,
    target: Dataset,
    table: str = "ratings",
    *,
    keep_ts: bool = True,
    keep_order: bool = False,
    strict: bool = False,
) -> DataFrame:
    """``userid::movieid::rating::ts`` lines. ``keep_order`` stores the line number as ``seq``."""
    lines = read_lines(target.spark, path, number_as="seq" if keep_order else None)
    columns = ["userid", "movieid", "rating"]
    if keep_ts:
        columns.append("ts")
    if keep_order:
        columns.insert(0, "seq")
    return _store_valid_rows(
        target,
        table,
        _with_reject_reason(records.parse_ratings(lines)),
        columns,
        strict,
    )


class RatingFile:
    """A rating file or folder, parsed once into the same schema as the parsed rating log.

    ``seq`` is the line number, and ``batch_no`` is null.
    """

    def __init__(self, spark: SparkSession, path: str):
        lines = read_lines(spark, path, number_as="seq").withColumn(
            "batch_no", lit(None).cast("int")
        )
        self._path = path
        self._parsed = materialize(records.parse_ratings(lines))
        self.ratings = self._parsed.filter("valid").drop("valid", "line")

    def delivery(self) -> Delivery:
        """Build a batch ID from the path and content hash; both must match to count as a duplicate."""
        digest = self._parsed.agg(bit_xor(xxhash64("seq", "line"))).first()[0]
        return Delivery(f"{self._path} {digest}")

    def report_rejects(self, target: Dataset) -> None:
        """Append the malformed lines to the ``rejects`` table."""
        malformed_df = self._parsed.filter("NOT valid").select(
            lit(self._path).alias("path"), "seq", "line"
        )
        with target.change() as txn:
            txn.append("rejects", malformed_df)


def load_points(
    path: str, target: Dataset, table: str = "points", *, strict: bool = False
) -> DataFrame:
    """Load points from tab-delimited lines that start with ``x,y``."""
    parsed_df = records.parse_points(read_lines(target.spark, path))
    return _store_valid_rows(
        target, table, _with_reject_reason(parsed_df), ["x", "y"], strict
    )


def load_rectangles(
    path: str, target: Dataset, table: str = "rectangles", *, strict: bool = False
) -> DataFrame:
    """Load rectangles from tab-delimited lines that start with ``x1,y1,x2,y2``."""
    parsed_df = records.parse_boxes(read_lines(target.spark, path))
    return _store_valid_rows(
        target,
        table,
        _with_reject_reason(parsed_df),
        ["rectangle", *BOX_COLUMNS],
        strict,
    )


def load_trips(
    path: str, target: Dataset, table: str = "pickups", *, strict: bool = False
) -> DataFrame:
    """Load pickup times and locations from ``;``-delimited taxi records.

    A record with a valid point but an invalid time is stored with a null time and also written to rejects.
    """
    trips_df = read_trip_records(target.spark, path)
    trips_df = trips_df.withColumn(
        "line", array_join(array(*trips_df.columns), ";", "")
    )
    parsed_df = records.parse_pickup_time(records.parse_trip_point(trips_df))
    null_reason = lit(None).cast("string")
    reasons = (
        when(~col("valid"), array(lit("bad_point")))
        .when(isnull("pickup_time"), array(null_reason, lit("bad_time")))
        .otherwise(array(null_reason))
    )
    df = parsed_df.withColumn("reason", explode(reasons))
    return _store_valid_rows(target, table, df, ["pickup_time", "x", "y"], strict)
