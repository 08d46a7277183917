"""Planar geometry on flat columns.

Points use the columns ``x, y`` and boxes use ``xmin, ymin, xmax, ymax``. Box edges and distance limits
are inclusive, and distances are in coordinate units.
"""

from __future__ import annotations

import math
import sys
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    sqrt,
    when,
)

Coordinate = Column | float

# Tile sizes range from about 0.1 mm (in degrees) to the limit of a double, giving at most 527 sizes.
SMALLEST_TILE, LARGEST_TILE = 4.0**-15, 4.0**511


def _parse_numbers(text: str, count: int) -> list[float]:
    numbers = [float(part) for part in text.split(",")[:count]]
    if len(numbers) < count or not all(map(math.isfinite, numbers)):
        raise ValueError(
            f"expected {count} finite comma-separated numbers, got {text!r}"
        )
    return numbers


class Point(NamedTuple):
    """A point whose coordinates are literals or columns."""

    x: Coordinate
    y: Coordinate

    @classmethod
    def parse(cls, text: str) -> Point:
        return cls(*_parse_numbers(text, 2))

    @classmethod
    def columns(cls, prefix: str = "") -> Point:
        return cls(*(col(prefix + name) for name in cls._fields))


class Box(NamedTuple):
    """An axis-aligned rectangle whose bounds are literals or columns."""

    xmin: Coordinate
    ymin: Coordinate
    xmax: Coordinate
    ymax: Coordinate

    @classmethod
    def parse(cls, text: str) -> Box:
        """Parse ``x1,y1,x2,y2`` as two opposite corners in any order."""
        x1, y1, x2, y2 = _parse_numbers(text, 4)
        return cls(min(x1, x2), min(y1, y2), max(x1, x2), max(y1, y2))

    @classmethod
    def columns(cls, prefix: str = "") -> Box:
        return cls(*(col(prefix + name) for name in cls._fields))

    @classmethod
    def of(cls, point: Point) -> Box:
        """Return the degenerate box that contains only ``point``."""
        return cls(*point, *point)

    @classmethod
    def around(cls, center: Point, radius: Coordinate) -> Box:
        """Return a box containing every point whose computed distance to ``center`` is within ``radius``."""
        padding = reach(radius)
        return cls(
            center.x - padding,
            center.y - padding,
            center.x + padding,
            center.y + padding,
        )


BOX_COLUMNS = list(Box._fields)


def reach(radius: Coordinate) -> Coordinate:
    """Pad ``radius`` to allow for floating-point rounding and underflow in computed distances."""
    if isinstance(radius, float) and math.isnan(radius):
        raise ValueError("a distance limit must be a number")
    return radius * (1 + 1e-12) + 1e-150


def clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def box_columns_around(center: Point, radius: Coordinate) -> dict[str, Column]:
    """Return ``Box.around`` as named columns, clamped to finite values."""
    max_double = sys.float_info.max
    return {
        name: clamp(bound, -max_double, max_double)
        for name, bound in zip(BOX_COLUMNS, Box.around(center, radius))
    }


def contains(box: Box, point: Point) -> Column:
    return point.x.between(box.xmin, box.xmax) & point.y.between(box.ymin, box.ymax)


def box_contains(box: Box, inner: Box) -> Column:
    contains_x = (box.xmin <= inner.xmin) & (inner.xmax <= box.xmax)
    return contains_x & (box.ymin <= inner.ymin) & (inner.ymax <= box.ymax)


def _vector_length(dx: Column, dy: Column) -> Column:
    return sqrt(dx * dx + dy * dy)


def distance(a: Point, b: Point) -> Column:
    return _vector_length(a.x - b.x, a.y - b.y)


def min_box_distance(a: Box, b: Box) -> Column:
    """Return the minimum distance between a point in ``a`` and a point in ``b``."""
    return _vector_length(
        greatest(a.xmin - b.xmax, b.xmin - a.xmax, lit(0.0)),
        greatest(a.ymin - b.ymax, b.ymin - a.ymax, lit(0.0)),
    )


def max_box_distance(a: Box, b: Box) -> Column:
    """Return the maximum distance between a point in ``a`` and a point in ``b``."""
    return _vector_length(
        greatest(a.xmax - b.xmin, b.xmax - a.xmin),
        greatest(a.ymax - b.ymin, b.ymax - a.ymin),
    )


def intersection(a: Box, b: Box) -> Box:
    """Return the intersection of two boxes. Only valid where ``intersect`` is true."""
    return Box(
        greatest(a.xmin, b.xmin),
        greatest(a.ymin, b.ymin),
        least(a.xmax, b.xmax),
        least(a.ymax, b.ymax),
    )


def intersect(a: Box, b: Box) -> Column:
    return (
        (a.xmin <= b.xmax)
        & (b.xmin <= a.xmax)
        & (a.ymin <= b.ymax)
        & (b.ymin <= a.ymax)
    )


def area(box: Box) -> Column:
    width = box.xmax - box.xmin
    height = box.ymax - box.ymin
    return when((width == 0) | (height == 0), 0.0).otherwise(width * height)


def bounding_box(prefix: str = "") -> list[Column]:
    """Return aggregate expressions for the minimum bounding box of a group of points."""
    bounds = [F.min("x"), F.min("y"), F.max("x"), F.max("y")]
    return [bound.alias(prefix + name) for bound, name in zip(bounds, BOX_COLUMNS)]


def tile_size_for(low: Column, high: Column) -> Column:
    """Return the smallest power-of-four tile size that limits the closed interval to at most three tiles."""
    half_width = greatest(high / 2 - low / 2, lit(SMALLEST_TILE))
    return least(F.pow(4.0, ceil(log2(half_width) / 2)), lit(LARGEST_TILE))


def tile_index(value: Column, tile_size: Coordinate) -> Column:
    """Return the index of the tile containing ``value``. Extreme values saturate to the outermost tiles."""
    return floor(value / tile_size)


def tiles_between(low: Column, high: Column, tile_size: Coordinate) -> Column:
    """Return the indices of all tiles that overlap the closed interval."""
    return sequence(tile_index(low, tile_size), tile_index(high, tile_size))
