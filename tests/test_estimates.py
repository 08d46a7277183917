"""Tests that approximate jobs stay within their error bounds relative to exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest
from pyspark.sql.functions import col, floor, format_string, when

from reelgrid.operators import audiences, frequent, relational, zones
from reelgrid.plans.recommendations.jobs import approx_similar_audiences
from reelgrid.plans.reports.jobs import approx_genre_raters
from reelgrid.plans.tables.jobs import approx_balanced_buckets
from reelgrid.plans.taxi.jobs import approx_busiest_pickup_points, approx_hot_zones
from reelgrid.sources import records
from tests.support import assert_rows_equal, rows, run_reference_sql


def test_balanced_buckets_have_similar_sizes_and_exact_counts(spark, data_dir):
    keys = [
        ts
        for (ts,) in run_reference_sql(
            "SELECT ts FROM ratings WHERE ts NOT NULL ORDER BY ts", data_dir
        )
    ]
    buckets = sorted(approx_balanced_buckets(spark, data_dir).collect())
    assert [row.bucket for row in buckets] == list(range(5))
    tolerance = 0.005 * len(keys) + 1
    cumulative_count = 0
    for bucket, upper_bound, row_count in buckets:
        target_rank = len(keys) * (bucket + 1) / 5
        cumulative_count = cumulative_count + row_count
        assert upper_bound in keys
        assert bisect_left(keys, upper_bound) <= target_rank + tolerance
        assert (
            cumulative_count
            == bisect_right(keys, upper_bound)
            >= target_rank - tolerance
        )
    assert cumulative_count == len(keys)


def test_bucket_bounds_match_input_keys_beyond_double_precision(spark):
    keys_df = spark.range(100).select((col("id") * 10_001 + 2**62 + 1).alias("key"))
    bounds = {
        row.upper_bound
        for row in relational.balanced_buckets(keys_df, "key", 4).collect()
    }
    assert len(bounds) == 4 and bounds <= {row.key for row in keys_df.collect()}


@pytest.mark.parametrize(
    "key",
    [
        f"id + {2**62}",
        f"if(id < 130, id - {2**63 - 1}, id + {2**63 - 600})",
        "cast(id / 1000000BD + 12345678901234567890BD AS decimal(30,6))",
    ],
)
def test_buckets_are_balanced_for_consecutive_keys_beyond_double_precision(spark, key):
    buckets_df = relational.balanced_buckets(
        spark.range(500).selectExpr(f"{key} AS key"), "key", 5
    )
    assert all(abs(row.row_count - 100) <= 2 for row in buckets_df.collect())


def test_genre_rater_estimates_are_within_five_percent(spark, data_dir):
    exact = run_reference_sql(
        """-- uses: genre_links, usable_ratings
        SELECT (genreid, genre_name), count(DISTINCT userid)
        FROM genre_links JOIN usable_ratings USING (movieid) GROUP BY ALL""",
        data_dir,
    )
    estimates = {
        row[:2]: row.raters for row in approx_genre_raters(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for genre, rater_count in exact:
        assert abs(estimates[genre] - rater_count) <= max(0.05 * rater_count, 2)


def _assert_zone_estimates(estimates: dict, exact: dict, total: int) -> None:
    assert estimates.keys() == exact.keys()
    for zone, count in exact.items():
        assert abs(estimates[zone] - count) <= (
            0.1 * count + 0.001 * total if count else 0
        )


def test_zone_estimates_cover_every_zone(spark, data_dir):
    exact = run_reference_sql(
        """-- uses: valid_zones, zone_pickups
        SELECT zone_id, count(trip_id) FROM valid_zones LEFT JOIN zone_pickups USING (zone_id)
        GROUP BY ALL""",
        data_dir,
    )
    [(total,)] = run_reference_sql(
        "-- uses: valid_pickups\nSELECT count(*) FROM valid_pickups", data_dir
    )
    _assert_zone_estimates(
        dict(approx_hot_zones(spark, data_dir).collect()), dict(exact), total
    )


def test_zone_pickup_counts_are_exact_for_all_zone_sizes(spark):
    # Synthetic data: 75% of records are corrupt, and the rest are evenly spaced along a line.
    point = when(col("id") % 4 == 0, format_string("(%d,0)", "id")).otherwise("corrupt")
    trips_df = spark.range(800_000).select(point.alias("pickup_point"))
    upper_bounds = [-1, 39, 3_999, 79_999, 799_999]
    zones_df = spark.createDataFrame(
        [(x_max, f"-5,0,{x_max},0") for x_max in upper_bounds],
        "zone_id long, line string",
    )
    counts_df = zones.zone_pickups(
        records.boxes(zones_df), records.get_valid_trip_points(trips_df)
    )
    assert_rows_equal(counts_df, [(x_max, (x_max + 1) // 4) for x_max in upper_bounds])


def _assert_heavy_hitters(reported: list, exact: list, min_support: float) -> None:
    counts = {(x, y): count for x, y, count in exact}
    estimates = {(x, y): count for x, y, count in reported}
    threshold = min_support * sum(counts.values())
    assert len(estimates) == len(reported)
    assert {
        location for location, count in counts.items() if count >= threshold
    } <= estimates.keys()
    for location, estimate in estimates.items():
        assert counts[location] >= threshold / 2 >= abs(estimate - counts[location])


def test_busiest_pickup_points_include_all_heavy_hitters(spark, data_dir):
    exact = run_reference_sql(
        "-- uses: valid_pickups\nSELECT x, y, count(*) FROM valid_pickups GROUP BY ALL",
        data_dir,
    )
    _assert_heavy_hitters(
        approx_busiest_pickup_points(spark, data_dir).collect(), exact, 0.0001
    )


def test_finds_heavy_hitters_with_sketches_much_smaller_than_input(spark):
    # Location k has about 1 / k**2 of the points; y alternates between 0.0 and -0.0.
    x = floor(100_000 / (col("id") * 7919 % 100_000 + 1)).cast("double")
    y = when(col("id") % 2 == 0, 0.0).otherwise(-0.0)
    points_df = spark.range(100_000, numPartitions=3).select(x.alias("x"), y.alias("y"))
    exact = points_df.groupBy("x", "y").count().collect()
    _assert_heavy_hitters(
        frequent.find_frequent_locations(points_df, 0.02).collect(), exact, 0.02
    )


def test_similar_audiences_have_high_recall_and_no_false_positives(spark, data_dir):
    exact = run_reference_sql(
        """-- uses: rating_pairs
        WITH sized AS (SELECT *, count(*) OVER (PARTITION BY movieid) AS size FROM rating_pairs)
        SELECT a.movieid, b.movieid, count(*) / (a.size + b.size - count(*)) AS jaccard
        FROM sized a JOIN sized b ON a.userid = b.userid AND a.movieid < b.movieid
        WHERE a.size >= 10 AND b.size >= 10
        GROUP BY a.movieid, b.movieid, a.size, b.size HAVING jaccard >= 0.5""",
        data_dir,
    )
    similar_pairs = rows(approx_similar_audiences(spark, data_dir))
    assert len(set(similar_pairs)) == len(similar_pairs) >= 0.9 * len(exact) > 0
    assert set(similar_pairs) <= set(exact)


def test_finds_pairs_at_jaccard_threshold_when_one_user_rated_every_movie(spark):
    # Movies 2k and 2k + 1 have 12 raters each and share 8 of them, including user -1.
    ratings = [
        (user, movie, 3.0)
        for movie in range(200)
        for user in [
            -1,
            *range(
                movie // 2 * 20 + movie % 2 * 4, movie // 2 * 20 + movie % 2 * 4 + 11
            ),
        ]
    ]
    ratings_df = spark.createDataFrame(
        ratings, "userid long, movieid long, rating double"
    )
    similar_pairs = rows(audiences.find_similar_audiences(ratings_df))
    assert set(similar_pairs) <= {(movie, movie + 1, 0.5) for movie in range(0, 200, 2)}
    assert len(similar_pairs) >= 98


def test_movies_with_identical_raters_pair_with_each_other_and_similar_movies(
    spark, either_size
):
    raters = {
        5: range(12),
        1: range(12),
        9: range(12),
        3: range(2, 14),
        7: range(2, 14),
        2: range(9),
    }
    ratings = [
        (user, movie, 3.0) for movie, users in raters.items() for user in users
    ] * 2
    ratings_df = spark.createDataFrame(
        ratings, "userid long, movieid long, rating double"
    )
    expected = [
        (left, right, 1.0 if raters[left] == raters[right] else 10 / 14)
        for left, right in combinations([1, 3, 5, 7, 9], 2)
    ]
    assert_rows_equal(audiences.find_similar_audiences(ratings_df), expected)
