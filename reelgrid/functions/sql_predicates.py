"""Spatial SQL predicates on raw geometry text, and tile functions for scalable spatial joins.

Joining on a predicate alone compares all pairs of rows. Adding the tile as a join key lets Spark plan an
equi-join that finds every match exactly once; see ``RANGE_JOIN_SQL`` and ``DISTANCE_JOIN_SQL``.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from reelgrid.functions.geometry import LARGEST_TILE, SMALLEST_TILE
from reelgrid.functions.parsing import coordinates_pattern

# Join {boxes} (with a "rectangle" column) to the {points} (with a "point" column) they contain.
RANGE_JOIN_SQL = """
    WITH b AS (SELECT *, ST_Tiles(rectangle) AS tiles FROM {boxes}),
         sized AS (SELECT *, (SELECT collect_set(tiles[0].size) FROM b) AS sizes FROM {points}),
         p AS (SELECT * EXCEPT (sizes), ST_PointTiles(point, sizes) AS tiles FROM sized)
    SELECT * EXCEPT (tile)
    FROM (SELECT * EXCEPT (tiles), explode(tiles) AS tile FROM b)
    JOIN (SELECT * EXCEPT (tiles), explode(tiles) AS tile FROM p) USING (tile)
    WHERE ST_Contains(rectangle, point)
"""
# Join {points} to the {others} (with an "other" column) that lie within :distance.
DISTANCE_JOIN_SQL = """
    WITH p AS (SELECT *, ST_NearTiles(point, :distance) AS tiles FROM {points})
    SELECT * EXCEPT (tile)
    FROM (SELECT * EXCEPT (tiles), explode(tiles) AS tile FROM p)
    JOIN (SELECT *, ST_HomeTile(other, :distance) AS tile FROM {others}) USING (tile)
    WHERE ST_Within(point, other, :distance)
"""
_TILE_TYPE = "STRUCT<size: DOUBLE, x: BIGINT, y: BIGINT>"
_MAX_DOUBLE_SQL = f"{sys.float_info.max!r}D"


def _coordinate_sql(text_expr: str, index: int) -> str:
    field_expr = (
        f"substring_index(substring_index({text_expr}, ',', {index + 1}), ',', -1)"
    )
    return f"try_cast({field_expr} AS DOUBLE)"


def _is_valid_sql(text_expr: str, num_coords: int) -> str:
    finite_checks = [
        f"abs({_coordinate_sql(text_expr, i)}) < double('inf')"
        for i in range(num_coords)
    ]
    return " AND ".join(
        [f"{text_expr} RLIKE r'{coordinates_pattern(num_coords)}'", *finite_checks]
    )


def _let_sql(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _with_coordinates_sql(text_expr: str, num_coords: int, body: str) -> str:
    """Return SQL for ``body`` with the parsed coordinates bound to array ``c``. Malformed text yields null."""
    coords = ", ".join(_coordinate_sql(text_expr, i) for i in range(num_coords))
    return f"CASE WHEN {_is_valid_sql(text_expr, num_coords)} THEN {_let_sql('c', f'array({coords})', body)} END"


def _covering_tiles_sql(xmin: str, ymin: str, xmax: str, ymax: str) -> str:
    """Return SQL for the tiles of size ``s`` that overlap a box."""
    x_indices, y_indices = (
        f"sequence(floor({low} / s), floor({high} / s))"
        for low, high in ((xmin, xmax), (ymin, ymax))
    )
    return f"flatten(transform({x_indices}, i -> transform({y_indices}, j -> struct(s, i, j))))"


def _build_tile_functions() -> dict[str, str]:
    """Return the SQL body of each tile function, keyed by signature."""
    point_tile = "struct(s, floor(c[0] / s), floor(c[1] / s))"
    half_side = f"greatest(abs(c[0] / 2 - c[2] / 2), abs(c[1] / 2 - c[3] / 2), {SMALLEST_TILE!r}D)"
    box_tile_size = f"least(pow(4D, ceil(log2({half_side}) / 2)), {LARGEST_TILE!r}D)"
    box_bounds = [
        f"{func}(c[{axis}], c[{axis + 2}])"
        for func in ("least", "greatest")
        for axis in (0, 1)
    ]
    # Pad the distance to allow for floating-point rounding and underflow. Distances large enough
    # to risk overflow are treated as unbounded.
    radius = "(greatest(distance, 0D) * (1 + 1e-12) + 1e-150)"
    is_unbounded = "distance > 1e150"
    search_tile_size = (
        f"if({is_unbounded}, {LARGEST_TILE!r}D, greatest({radius}, {SMALLEST_TILE!r}D))"
    )
    search_bounds = [
        f"if({is_unbounded}, {sign}{_MAX_DOUBLE_SQL}, c[{axis}] {sign} {radius})"
        for sign in "-+"
        for axis in (0, 1)
    ]
    return {
        f"ST_Tiles(rectangle STRING) RETURNS ARRAY<{_TILE_TYPE}>": _with_coordinates_sql(
            "rectangle",
            4,
            _let_sql("s", box_tile_size, _covering_tiles_sql(*box_bounds)),
        ),
        f"ST_PointTiles(point STRING, sizes ARRAY<DOUBLE>) RETURNS ARRAY<{_TILE_TYPE}>": _with_coordinates_sql(
            "point", 2, f"transform(sizes, s -> {point_tile})"
        ),
        f"ST_NearTiles(point STRING, distance DOUBLE) RETURNS ARRAY<{_TILE_TYPE}>": _with_coordinates_sql(
            "point",
            2,
            _let_sql("s", search_tile_size, _covering_tiles_sql(*search_bounds)),
        ),
        f"ST_HomeTile(point STRING, distance DOUBLE) RETURNS {_TILE_TYPE}": _with_coordinates_sql(
            "point", 2, _let_sql("s", search_tile_size, point_tile)
        ),
    }


def register_spatial_predicates(spark: SparkSession) -> None:
    """Register two spatial predicates and four tile functions as temporary SQL functions.

    ``ST_Contains(rectangle, point)`` is true if the point lies inside or on the rectangle, and
    ``ST_Within(point, other, distance)`` if the points are at most ``distance`` apart. Both return false
    for null or malformed text. They are SQL UDFs, which Spark inlines into the query.

    ``ST_Tiles(rectangle)`` returns the few tiles covering a rectangle, sized to its extent, and
    ``ST_PointTiles(point, sizes)`` returns a point's tile at each size. ``ST_NearTiles(point, distance)``
    includes the ``ST_HomeTile(other, distance)`` of every point in range. Malformed text yields no tiles.
    """
    for signature, body in _build_tile_functions().items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
    x, y = (_coordinate_sql("point", i) for i in range(2))
    x1, y1, x2, y2 = (_coordinate_sql("rectangle", i) for i in range(4))
    dx, dy = (
        f"({_coordinate_sql('point', i)} - {_coordinate_sql('other', i)})"
        for i in range(2)
    )
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION ST_Contains(rectangle STRING, point STRING)
        RETURNS BOOLEAN
        RETURN coalesce(
            {x} BETWEEN least({x1}, {x2}) AND greatest({x1}, {x2})
            AND {y} BETWEEN least({y1}, {y2}) AND greatest({y1}, {y2})
            AND {_is_valid_sql("rectangle", 4)} AND {_is_valid_sql("point", 2)},
            false)
    """)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION ST_Within(point STRING, other STRING, distance DOUBLE)
        RETURNS BOOLEAN
        RETURN coalesce(
            sqrt({dx} * {dx} + {dy} * {dy}) <= distance AND NOT isnan(distance)
            AND {_is_valid_sql("point", 2)} AND {_is_valid_sql("other", 2)},
            false)
    """)
