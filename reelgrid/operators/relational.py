"""Schema-agnostic operators for sorting, joining, reconciling and range-bucketing tables."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from decimal import Decimal
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, DecimalType, IntegralType, StructField

from reelgrid.functions.buckets import (
    bucket_index,
    equal_width_bounds,
    require_positive_int,
)
from reelgrid.functions.names import make_unique_name
from reelgrid.operators.ordering import SortedRows
from reelgrid.operators.skew import lookup_join, many_to_many_join, quoted
from reelgrid.runtime import estimated_bytes, materialize


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals in the query plan, avoiding ``createDataFrame``'s Python task."""
    values = array([struct([lit(value) for value in row]) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        inline(values.cast(f"array<struct<{schema}>>"))
    )


def _make_temp_column_names(prefix: str, rows: DataFrame) -> list[str]:
    """Generate temporary names for the columns of ``rows`` to avoid collisions with an operator's columns."""
    return [f"{prefix}_{index}" for index in range(len(rows.columns))]


def _resolve_column_name(rows: DataFrame, column: str) -> str:
    """Resolve a column name case-insensitively, preferring an exact match."""
    matches = [name for name in rows.columns if name.lower() == column.lower()]
    if not matches:
        raise ValueError(f"no column {column!r} among {rows.columns}")
    return column if column in matches else matches[0]


def sort_table(rows: DataFrame, column: str, position: str | None = None) -> DataFrame:
    """Sort by ``column`` ascending, nulls last, and prepend a 1-based row number column.

    That column's name defaults to ``position``, or ``position_2`` and so on if that is taken.
    """
    position = position or make_unique_name("position", rows.columns)
    if position.lower() in map(str.lower, rows.columns):
        raise ValueError(
            f"the table has a column {position!r}; choose another name for the place"
        )
    fields = _make_temp_column_names("field", rows)
    sort_key = col(fields[rows.columns.index(_resolve_column_name(rows, column))])
    numbered = SortedRows(rows.toDF(*fields), sort_key.asc_nulls_last()).numbered(
        "place"
    )
    return numbered.select("place", *fields).toDF(position, *rows.columns)


def join_tables(
    left: DataFrame,
    right: DataFrame,
    left_column: str,
    right_column: str,
    suffix: str = "_right",
) -> DataFrame:
    """Inner equi-join two tables, returning left then right columns. Colliding right names get ``suffix``."""
    left_names = {name.lower() for name in left.columns}
    used_names = left_names | {name.lower() for name in right.columns}
    right_names = []
    for name in right.columns:
        if name.lower() in left_names:
            while name.lower() in used_names:
                name += suffix
            used_names.add(name.lower())
        right_names.append(name)

    def with_join_key(rows: DataFrame, column: str, fields: list[str]) -> DataFrame:
        return (
            rows.select("*", quoted(column))
            .toDF(*fields, "key")
            .filter(isnotnull("key"))
        )

    left_fields = _make_temp_column_names("left", left)
    right_fields = _make_temp_column_names("right", right)
    join_sides = [
        with_join_key(left, left_column, left_fields),
        with_join_key(right, right_column, right_fields),
    ]
    smaller, larger = sorted(join_sides, key=estimated_bytes)
    joined = many_to_many_join(larger, smaller, ["key"])
    return joined.select(*left_fields, *right_fields).toDF(*left.columns, *right_names)


def get_distinct_keys(rows: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of a column."""
    return rows.select(quoted(column)).filter(quoted(column).isNotNull()).distinct()


def _find_unmatched_rows(
    expected: DataFrame, actual: DataFrame, key: Column
) -> DataFrame:
    fields = _make_temp_column_names("field", expected)
    keyed = expected.select("*", key).toDF(*fields, "key")
    unmatched = lookup_join(
        keyed, actual.select(key.alias("key")).distinct(), ["key"], "left_anti"
    )
    return unmatched.select(*fields).toDF(*expected.columns)


def missing_keys(expected: DataFrame, actual: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``expected`` whose key is missing from ``actual``. Null keys never match."""
    return _find_unmatched_rows(expected, actual, quoted(key))


def find_unmatched_rows_null_safe(
    expected: DataFrame, actual: DataFrame, key: str
) -> DataFrame:
    """Like ``missing_keys``, but with null-safe key comparison."""
    return _find_unmatched_rows(expected, actual, struct(quoted(key).alias("value")))


def _cast_to_string_if_type(type_names: set[str], column: StructField) -> Column:
    """Cast the column to string if its type, or any nested type, is in ``type_names``."""
    type_tokens = set(re.split(r"[<>,:]", column.dataType.simpleString()))
    return (
        quoted(column.name).cast("string")
        if type_names & type_tokens
        else quoted(column.name)
    )


def _find_checksum_mismatches(combined: DataFrame, fields: list[str]) -> DataFrame:
    """Return the keys whose row counts or summed 64-bit row hashes differ between input and output."""
    # xxhash64 skips nulls and rejects maps, so add null flags and hash nested values as strings.
    values = [
        _cast_to_string_if_type({"array", "map", "struct"}, combined.schema[name])
        for name in fields
    ]
    row_hash = xxhash64(*values, *map(isnull, fields))
    sign = when(col("is_input"), 1).otherwise(-1)
    checksum_parts = [
        lit(1),
        *(
            shiftrightunsigned(row_hash, shift).bitwiseAND(2**22 - 1)
            for shift in (0, 22, 44)
        ),
    ]
    checksum_diffs = combined.groupBy("key").agg(
        greatest(*(F.abs(F.sum(sign * part)) for part in checksum_parts)).alias("gap")
    )
    return checksum_diffs.filter("gap > 0").select("key")


def reconcile(input_df: DataFrame, output_df: DataFrame, key: str) -> DataFrame:
    """Return ``key, input_rows, output_rows, missing_rows, surplus_rows`` for each key whose rows differ.

    Rows are compared null-safely on all columns of ``input_df``, and duplicates are matched one to
    one. Per-key checksums are compared first, so only the rows of mismatched keys are shuffled.
    """
    fields = _make_temp_column_names("field", input_df)
    key_field = fields[input_df.columns.index(_resolve_column_name(input_df, key))]
    values = [
        _cast_to_string_if_type({"variant"}, column) for column in input_df.schema
    ]
    combined = union_by_name(
        df.select(*values, lit(is_input)).toDF(*fields, "is_input")
        for df, is_input in ((input_df, True), (output_df, False))
    ).withColumn("key", struct(key_field))
    mismatched = lookup_join(
        combined,
        materialize(_find_checksum_mismatches(combined, fields)),
        ["key"],
        "left_semi",
    )
    row_counts = mismatched.groupBy(*fields).agg(
        count_if("is_input").alias("given"),
        count_if(~col("is_input")).alias("produced"),
    )
    count_diff = col("given") - col("produced")
    metrics = {
        "input_rows": F.sum("given"),
        "output_rows": F.sum("produced"),
        "missing_rows": F.sum(greatest(count_diff, lit(0))),
        "surplus_rows": F.sum(greatest(-count_diff, lit(0))),
    }
    key_metrics = row_counts.groupBy(key_field).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return key_metrics.filter("missing_rows + surplus_rows > 0").toDF(
        make_unique_name(key, metrics), *metrics
    )


def _floor_to_type(bound: Fraction, kind: DataType):
    """Return the largest value of type ``kind`` that is at most ``bound``, so comparisons stay exact."""
    if isinstance(kind, IntegralType):
        return math.floor(bound)
    if isinstance(kind, DecimalType):
        return Decimal(f"{math.floor(bound * 10**kind.scale)}e-{kind.scale}")
    nearest = float(bound)
    return nearest if nearest <= bound else math.nextafter(nearest, -math.inf)


def equal_width_buckets(
    left: DataFrame,
    right: DataFrame,
    left_column: str,
    right_column: str,
    count: int = 5,
) -> DataFrame:
    """Count each table's rows in equal-width buckets of their shared numeric key.

    Buckets are right-closed, and the first also includes the minimum key.
    """
    require_positive_int(count, "the number of buckets")
    keys = union_by_name(
        df.select(quoted(column).alias("key"), lit(is_left).alias("is_left"))
        for df, column, is_left in (
            (left, left_column, True),
            (right, right_column, False),
        )
    ).dropna()
    min_key, max_key = keys.agg(F.min("key"), F.max("key")).first()
    bounds = [] if min_key is None else equal_width_bounds(min_key, max_key, count)
    splits = [
        _floor_to_type(bound, keys.schema["key"].dataType) for bound in bounds[1:-1]
    ]
    bucket_counts = keys.groupBy(bucket_index(col("key"), splits).alias("bucket")).agg(
        count_if("is_left").alias("left_rows"),
        count_if(~col("is_left")).alias("right_rows"),
    )
    buckets = create_literal_df(
        left.sparkSession,
        [
            (i, float(lower), float(upper))
            for i, (lower, upper) in enumerate(zip(bounds, bounds[1:]))
        ],
        "bucket int, lower_bound double, upper_bound double",
    )
    return buckets.join(bucket_counts, "bucket", "left").fillna(
        0, ["left_rows", "right_rows"]
    )


def _refine_bucket_bounds(
    keys: DataFrame, approx_splits: list[float], quantiles: list[float], accuracy: int
) -> list:
    """Refine each split among the keys that round to it as doubles, using offsets from the smallest such key."""
    key = col("key")
    double_key = col("key").cast("double")
    split_stats = [
        struct(
            count_if(double_key < split),
            count_if(double_key == split),
            F.min(when(double_key == split, key)),
        )
        for split in approx_splits
    ]
    total, *split_stats = keys.agg(F.count("*"), *split_stats).first()
    offsets = [
        percentile_approx(
            when(double_key == split, key - min_key),
            min(max((quantile * total - num_below) / num_tied, 0.0), 1.0),
            accuracy,
        )
        for split, quantile, (num_below, num_tied, min_key) in zip(
            approx_splits, quantiles, split_stats
        )
    ]
    return [
        _floor_to_type(
            Fraction(min_key) + Fraction(offset), keys.schema["key"].dataType
        )
        for (_, _, min_key), offset in zip(split_stats, keys.agg(*offsets).first())
    ]


def balanced_buckets(
    rows: DataFrame, column: str, count: int = 5, rank_error: float = 0.001
) -> DataFrame:
    """Return approximately equal-frequency bucket bounds for a numeric key, with exact row counts.

    A mergeable quantile sketch places each bound within ``rank_error`` of its ideal rank. A second
    pass counts the rows and snaps each bound to the largest key in its bucket. The sketch uses
    doubles, so bounds among keys that exceed double precision take two more passes.
    """
    require_positive_int(count, "the number of buckets")
    keys = rows.select(quoted(column).alias("key")).dropna()
    value = col("key").cast("double")
    quantiles = [(i + 1) / count for i in range(count)]
    accuracy = math.ceil(1 / rank_error)
    splits = keys.agg(percentile_approx(value, quantiles, accuracy)).first()[0] or []
    key_type = keys.schema["key"].dataType
    scale_factor = (
        10**key_type.scale
        if isinstance(key_type, DecimalType)
        else isinstance(key_type, IntegralType)
    )
    if any(abs(split) * scale_factor >= 2**52 for split in splits):
        value, splits = col("key"), _refine_bucket_bounds(
            keys, splits, quantiles, accuracy
        )
    bucket_stats = keys.groupBy(bucket_index(value, splits[:-1]).alias("bucket")).agg(
        F.max("key"), F.count("*")
    )
    stats_by_bucket = {
        bucket: (max_key, row_count)
        for bucket, max_key, row_count in bucket_stats.collect()
    }
    buckets, upper_bound = [], None
    for bucket in range(len(splits)):
        upper_bound, row_count = stats_by_bucket.get(bucket, (upper_bound, 0))
        buckets.append((bucket, upper_bound, row_count))
    schema = f"bucket int, upper_bound {dict(keys.dtypes)['key']}, row_count bigint"
    return create_literal_df(rows.sparkSession, buckets, schema)
