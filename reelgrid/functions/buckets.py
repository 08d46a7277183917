"""Right-closed range buckets, used for range partitioning and load estimation."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from numbers import Integral

from pyspark.sql import Column
from pyspark.sql.functions import lit, when


def require_positive_int(value: int, description: str) -> None:
    """Refuse anything but a positive integer."""
    if isinstance(value, bool) or not isinstance(value, Integral) or value < 1:
        raise ValueError(f"{description} must be a positive integer, got {value!r}")


def equal_width_bounds(low, high, num_buckets: int) -> list[Fraction]:
    """Return the ``num_buckets + 1`` exact boundaries that split ``low..high`` into equal-width ranges."""
    require_positive_int(num_buckets, "the number of ranges")
    low, high = Fraction(low), Fraction(high)
    return [low + (high - low) * i / num_buckets for i in range(num_buckets + 1)]


def bucket_index(value: Column, boundaries: Sequence, offset: int = 0) -> Column:
    """Return ``offset`` plus the number of ascending ``boundaries`` below ``value``, using binary search.

    A value equal to a boundary falls in the lower bucket, unlike with Spark's ``width_bucket``.
    """
    if not boundaries:
        return lit(offset)
    mid = len(boundaries) // 2
    return when(
        value <= lit(boundaries[mid]), bucket_index(value, boundaries[:mid], offset)
    ).otherwise(bucket_index(value, boundaries[mid + 1 :], offset + mid + 1))
