"""Tests comparing spatial joins and queries with brute-force results across scales and boundary cases."""

from __future__ import annotations

import math
import random
import re
import sys
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, pmod

from reelgrid.functions.geometry import Box, Point
from reelgrid.functions.sql_predicates import (
    DISTANCE_JOIN_SQL,
    RANGE_JOIN_SQL,
    register_spatial_predicates,
)
from reelgrid.operators import (
    box_index,
    components,
    containment,
    matching,
    nearest,
    overlaps,
    proximity,
)
from reelgrid.operators.tiles import TiledPoints
from reelgrid.plans.spatial.jobs import point_density_clusters
from reelgrid.plans.statements import load_statement
from reelgrid.runtime import side_by_side
from tests.made_up_tables import write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    configured,
    get_executed_plan,
)

MAX_FLOAT = sys.float_info.max
# Values on tile boundaries, near zero and at the limits of double precision.
EDGE_CASE_COORDINATES = [
    0.0,
    -0.0,
    5e-324,
    1e-200,
    0.25,
    -0.25,
    1.0,
    3.0,
    4.0,
    -4.0,
    1e17,
    3.4e38,
    MAX_FLOAT,
    -MAX_FLOAT,
]


def _random_coordinate(rng: random.Random) -> float:
    return (
        rng.choice(EDGE_CASE_COORDINATES)
        if rng.random() < 0.4
        else rng.gauss(0, 10 ** rng.randint(-3, 1))
    )


@pytest.fixture
def points():
    rng = random.Random(1)
    return [(i, _random_coordinate(rng), _random_coordinate(rng)) for i in range(250)]


@pytest.fixture
def boxes():
    rng = random.Random(2)
    corners = [
        ",".join(repr(_random_coordinate(rng)) for _ in range(4)) for _ in range(120)
    ]
    corners += [
        "0,0,0,0",
        "0,0,0,0",
        "3.4e38,1,3.4e38,1",
        f"{-MAX_FLOAT},{-MAX_FLOAT},{MAX_FLOAT},{MAX_FLOAT}",
    ]
    return [(i, *Box.parse(text)) for i, text in enumerate(corners)]


def _make_points_df(spark, points):
    return spark.createDataFrame(points, "point_id long, x double, y double")


def _make_boxes_df(spark, boxes):
    return spark.createDataFrame(boxes, ["box_id", *Box._fields])


def _distance(a, b) -> float:
    dx, dy = a[1] - b[1], a[2] - b[2]
    return math.sqrt(dx * dx + dy * dy)


def _reference_containment_pairs(boxes, points) -> list[tuple[int, int]]:
    return [
        (box_id, point_id)
        for box_id, xmin, ymin, xmax, ymax in boxes
        for point_id, x, y in points
        if xmin <= x <= xmax and ymin <= y <= ymax
    ]


def test_range_join_finds_each_pair_once(spark, boxes, points, either_size):
    pairs_df = containment.range_join(
        _make_boxes_df(spark, boxes), _make_points_df(spark, points)
    )
    assert_rows_equal(
        pairs_df.select("box_id", "point_id"),
        _reference_containment_pairs(boxes, points),
    )


def test_uncovered_returns_points_outside_all_boxes(spark, boxes, points, either_size):
    covered_ids = {
        point_id for _, point_id in _reference_containment_pairs(boxes[:20], points)
    }
    uncovered_df = box_index.BoxIndex(_make_boxes_df(spark, boxes[:20])).uncovered(
        _make_points_df(spark, points)
    )
    assert_rows_equal(
        uncovered_df, [point for point in points if point[0] not in covered_ids]
    )


def test_range_join_broadcasts_small_grids_and_shuffles_large_grids(
    spark, boxes, points, monkeypatch
):
    monkeypatch.setattr(box_index, "broadcast_limit", lambda _: 5000)
    pairs_df = containment.range_join(
        _make_boxes_df(spark, boxes), _make_points_df(spark, points)
    )
    plan = get_executed_plan(pairs_df)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan
    assert_rows_equal(
        pairs_df.select("box_id", "point_id"),
        _reference_containment_pairs(boxes, points),
    )


def test_range_join_broadcasts_small_points_table(spark, boxes, monkeypatch):
    monkeypatch.setattr(box_index, "broadcast_limit", lambda _: 5000)
    points_df = spark.range(3).selectExpr("id AS point_id", "id / 4 AS x", "0D AS y")
    pairs_df = containment.range_join(_make_boxes_df(spark, boxes), points_df).select(
        "box_id", "point_id"
    )
    assert "SortMergeJoin" not in get_executed_plan(pairs_df)
    assert_rows_equal(
        pairs_df, _reference_containment_pairs(boxes, points_df.collect())
    )


def test_overlap_join_finds_each_pair_once(spark, boxes, either_size):
    expected = [
        (a[0], b[0])
        for a in boxes
        for b in boxes
        if a[0] < b[0]
        and a[1] <= b[3]
        and b[1] <= a[3]
        and a[2] <= b[4]
        and b[2] <= a[4]
    ]
    assert_rows_equal(
        containment.overlap_join(_make_boxes_df(spark, boxes), "box_id").drop(
            "overlap_area"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "order", [Box._fields, ("ymin", "xmin", "ymax", "xmax")], ids=["lying", "standing"]
)
def test_disjoint_strips_produce_few_candidate_pairs(spark, order):
    strips_df = (
        spark.range(200_000)
        .selectExpr("id", "0D", "id / 2e5", "1D", "(id + 0.5D) / 2e5")
        .toDF("id", *order)
    )
    assert overlaps.candidates(strips_df).count() < 10 * 200_000


@pytest.mark.parametrize("limit", [-1, 0, 0.25, 5, math.inf])
def test_distance_join_limit_is_inclusive(spark, points, either_size, limit):
    pairs_df = proximity.distance_join(
        _make_points_df(spark, points), _make_points_df(spark, points[:80]), limit
    )
    expected = [
        (a[0], b[0]) for a in points for b in points[:80] if _distance(a, b) <= limit
    ]
    assert_rows_equal(pairs_df.select("point_id", "other_point_id"), expected)


def test_count_in_boxes_matches_brute_force(spark, boxes, points, either_size):
    counts_df = containment.count_in_boxes(
        _make_boxes_df(spark, boxes), _make_points_df(spark, points * 2)
    )
    expected = Counter(
        box_id for box_id, _ in _reference_containment_pairs(boxes, points * 2)
    )
    assert_rows_equal(counts_df.select("box_id", "points"), expected.items())


@pytest.mark.parametrize("limit", [-1, 0, 0.25, 5])
def test_count_nearby_matches_brute_force(spark, points, either_size, limit):
    counts_df = proximity.count_nearby(
        _make_points_df(spark, points[:80]), _make_points_df(spark, points * 2), limit
    )
    expected = Counter(
        a[0] for a in points[:80] for b in points * 2 if _distance(a, b) <= limit
    )
    assert_rows_equal(counts_df.select("point_id", "points"), expected.items())


def test_results_are_exact_when_dense_tiles_are_subdivided(
    spark, boxes, points, monkeypatch
):
    monkeypatch.setattr(matching, "CROWD_SHAPES", 3)
    monkeypatch.setattr(matching, "CROWD_PLACES", 12)
    points_df = _make_points_df(spark, points * 2).withColumn(
        "parity", col("point_id") % 2
    )
    pairs_df, box_counts_df, nearby_counts_df = side_by_side(
        spark,
        lambda: containment.range_join(_make_boxes_df(spark, boxes), points_df),
        lambda: containment.count_in_boxes(
            _make_boxes_df(spark, boxes), points_df, by=["parity"]
        ),
        lambda: proximity.count_nearby(_make_points_df(spark, points), points_df, 0.25),
    )
    assert_rows_equal(
        pairs_df.select("box_id", "point_id"),
        _reference_containment_pairs(boxes, points * 2),
    )
    expected = Counter(
        (box_id, point_id % 2)
        for box_id, point_id in _reference_containment_pairs(boxes, points * 2)
    )
    assert_rows_equal(
        box_counts_df.select("box_id", "parity", "points"),
        [(*k, n) for k, n in expected.items()],
    )
    expected = Counter(
        a[0] for a in points for b in points * 2 if _distance(a, b) <= 0.25
    )
    assert_rows_equal(nearby_counts_df.select("point_id", "points"), expected.items())


def test_range_join_avoids_pairwise_comparison_of_non_matching_duplicates(spark):
    # Checking every box against every point would take 10**10 comparisons.
    boxes_df = spark.range(100_000).withColumns(
        dict(zip(Box._fields, map(lit, (0.0, 0.0, 0.6, 0.6))))
    )
    points_df = spark.range(100_000).selectExpr(
        "if(id = 0, 0.6D, 0.61D) AS x", "0.5D AS y"
    )
    assert containment.range_join(boxes_df, points_df).count() == 100_000


@pytest.mark.parametrize("size", [1, 4, 250])
def test_finds_nearest_points_at_any_distance(spark, points, size):
    points = points[:size] + [(1000 + i, 1.0, 3.0) for i in range(size // 10)]
    expected = [
        (a[0], rank, neighbour_id, distance)
        for a in points
        for rank, (distance, neighbour_id) in enumerate(
            sorted((_distance(a, b), b[0]) for b in points if b is not a)[:5], start=1
        )
    ]
    assert_rows_equal(nearest.nearest_points(_make_points_df(spark, points)), expected)


@pytest.mark.parametrize("side", [0.8, 1.0])
def test_density_clusters_match_sql_near_connectivity_threshold(spark, tmp_path, side):
    rng = random.Random(3)
    lines = [
        (i, f"{rng.uniform(-side, side):.3f},{rng.uniform(-side, side):.3f}")
        for i in range(2000)
    ]
    data_dir = write_tables(tmp_path, {"points": lines})
    result_df = point_density_clusters(spark, data_dir)
    assert_matches_sql(result_df, load_statement("point_density_clusters"), data_dir)


@pytest.mark.parametrize("chunk_edges", [3, 1000], ids=["by_stars", "in_one_chunk"])
def test_connected_components_merges_long_chains_across_partitions(
    spark, monkeypatch, chunk_edges
):
    monkeypatch.setattr(components, "CHUNK_EDGES", chunk_edges)
    nodes = random.Random(4).sample(range(-(2**61), 2**61), 300)
    chains = [nodes[:200], nodes[200:299], nodes[299:] * 2]
    edges_df = spark.createDataFrame(
        [pair for chain in chains for pair in zip(chain, chain[1:])], ["a", "b"]
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        labels_df = components.connected_components(edges_df, pmod("a", lit(7)))
    assert_rows_equal(
        labels_df, {(node, min(chain)) for chain in chains for node in chain}
    )


def test_tiled_queries_prune_partitions(spark, dataset, tmp_path, points):
    store = TiledPoints(dataset)
    store.create(_make_points_df(spark, points[:80]), width=4.0)
    for file in tmp_path.rglob("*.parquet"):
        if "tile_x=0/tile_y=0" not in str(file):
            file.write_bytes(b"corrupted on purpose")
    points_in_box = [
        point for point in points[:80] if 0 <= point[1] <= 3 and 0 <= point[2] <= 3
    ]
    nearby_points = [
        point for point in points[:80] if _distance(point, (None, 1.5, 1.5)) <= 1.49
    ]
    assert_rows_equal(
        store.range_query(Box.parse("3,0,0,3")).drop("tile_x", "tile_y"), points_in_box
    )
    assert_rows_equal(
        store.distance_query(Point(1.5, 1.5), 1.49).drop("tile_x", "tile_y"),
        nearby_points,
    )


def test_sql_predicates_return_false_for_malformed_input(spark):
    register_spatial_predicates(spark)
    cases = {
        "ST_Contains('2,2, 0,0,extra', ' 2e0,0 ')": True,
        "ST_Contains('0,0,2,2', '2.0000001,0')": False,
        "ST_Contains('0,0,2', '0,0')": False,
        "ST_Contains('0,0,1e999,2', '1,1')": False,
        "ST_Contains('0,0,NaN,2', '1,1')": False,
        "ST_Contains('0,0,2,2', '1d,1')": False,
        "ST_Contains(NULL, '1,1')": False,
        "ST_Within('0,0', '3,4', 5)": True,
        "ST_Within('0,0', '3,4', 4.999)": False,
        "ST_Within('0,0', '0,0', -1)": False,
        "ST_Within('0,0', '0,0', NULL)": False,
        "ST_Within('0,0', '', 5)": False,
    }
    assert dict(zip(cases, spark.sql(f"SELECT {', '.join(cases)}").first())) == cases


def _make_shape_text_df(spark, shapes, *columns: str):
    rows = [
        (shape_id, ",".join(map(repr, coordinates)))
        for shape_id, *coordinates in shapes
    ]
    return spark.createDataFrame([*rows, (-1, None), (-2, "nowhere")], columns)


def test_sql_range_join_is_planned_as_equi_join(spark, boxes, points):
    register_spatial_predicates(spark)
    tables = {
        "boxes": _make_shape_text_df(spark, boxes, "a", "rectangle"),
        "points": _make_shape_text_df(spark, points, "b", "point"),
    }
    pairs_df = spark.sql(RANGE_JOIN_SQL, **tables).select("a", "b")
    assert not re.search("NestedLoop|Cartesian", get_executed_plan(pairs_df))
    assert_rows_equal(pairs_df, _reference_containment_pairs(boxes, points))


@pytest.mark.parametrize("limit", [-1.0, 0.0, 0.25, 1e200, math.inf])
def test_sql_distance_join_is_planned_as_equi_join(spark, points, limit):
    register_spatial_predicates(spark)
    tables = {
        "points": _make_shape_text_df(spark, points[:80], "a", "point"),
        "others": _make_shape_text_df(spark, points, "b", "other"),
    }
    pairs_df = spark.sql(DISTANCE_JOIN_SQL, args={"distance": limit}, **tables).select(
        "a", "b"
    )
    assert not re.search("NestedLoop|Cartesian", get_executed_plan(pairs_df))
    assert_rows_equal(
        pairs_df,
        [(a[0], b[0]) for a in points[:80] for b in points if _distance(a, b) <= limit],
    )


@pytest.mark.parametrize("text", ["1,2,3", "1,2,3,nan", "a,b,c,d"])
def test_box_parse_rejects_malformed_input(text):
    with pytest.raises(ValueError):
        Box.parse(text)
