"""Test report jobs on small datasets with hand-calculated expected results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from reelgrid.plans.catalog import get_all_jobs
from tests.made_up_tables import write_tables
from tests.support import assert_rows_equal

# Movie 1 is a comedy rated 5, 4 and 3; movie 2 is a romantic comedy rated 2; movie 3 is a romance rated
# 1 and 0.5. Movie 4 is an unrated comedy, and movie 9 is a romance rated 3 with no row in the movies table.
VALID_RATINGS = [
    (1, 1, "5"),
    (2, 1, "4"),
    (2, 1, "3"),
    (1, 2, "2"),
    (1, 3, "1"),
    (3, 3, "0.5"),
    (3, 9, "3"),
]
INVALID_RATINGS = [(None, 1, "1"), (1, None, "1"), (1, 2, "5.5")]


def _make_trip(trip_id: int, day: int, pickup: str, dropoff: str) -> tuple:
    return (
        trip_id,
        None,
        f"2011-01-{day:02d} 12:00:00",
        None,
        None,
        None,
        pickup,
        dropoff,
    )


TABLES = {
    "users": [(1, "A"), (2, "B"), (3, "C")],
    "movies": [(1, "One"), (2, "Two"), (3, "Two"), (4, "Four")],
    "genres": [(10, "Comedy"), (20, "Romance"), (30, "Western")],
    "hasagenre": [(1, 10), (1, 10), (2, 10), (2, 20), (3, 20), (4, 10), (9, 20)],
    "ratings": [
        (user, movie, Decimal(rating))
        for user, movie, rating in VALID_RATINGS + INVALID_RATINGS
    ],
    "taginfo": [(1, "fun"), (2, "new"), (3, "unused")],
    "tags": [(1, 1, 1), (2, 1, 1), (1, 2, 1), (1, 4, 2)],
    # Zones 1 and 2 share the edge x = 2, and zone 3 contains no pickups or dropoffs.
    "zones": [(1, "0,0,2,2"), (2, "4,2,2,0"), (3, "50,50,60,60")],
    "trips": [
        _make_trip(1, 1, "(1,1)", "(3,1)"),
        _make_trip(2, 1, "(2,1)", "(3,1)"),
        _make_trip(3, 2, "(3,1)", "(9,9)"),
        _make_trip(4, 2, "(-100,-50)", "(1,1)"),
        _make_trip(5, 32, "(100,50)", "(1,1)"),
    ],
}

EXAMPLES = [
    ("genre_movie_counts", {}, [("Comedy", 3), ("Romance", 2)]),
    ("genre_avg_rating", {}, [("Comedy", 14 / 4), ("Romance", 6.5 / 4)]),
    ("frequently_rated_movies", {"min_ratings": 2}, [("One", 3), ("Two", 2)]),
    ("movies_in_genre", {}, [(1, "One"), (2, "Two"), (4, "Four")]),
    ("movie_avg_rating", {}, [("One", 4.0), ("Two", 2.0), ("Two", 0.75)]),
    ("avg_rating_in_genre", {}, [(14 / 4,)]),
    ("avg_rating_both_genres", {}, [(2.0,)]),
    ("avg_rating_genre_except", {}, [(4.5 / 3,)]),
    ("user_ratings", {"userid": 2}, [(1, Decimal("4.00")), (1, Decimal("3.00"))]),
    (
        "genre_top_movies",
        {"min_ratings": 1, "count": 1},
        [(10, 1, 1, "One", 3, 4.0), (20, 1, 2, "Two", 1, 2.0)],
    ),
    (
        "genre_pair_ratings",
        {},
        [
            ("Comedy", "Romance", 1, 2.0, 3, 4.0),
            ("Romance", "Comedy", 1, 2.0, 3, 1.5),
            ("Comedy", "Western", 0, None, 4, 3.5),
            ("Romance", "Western", 0, None, 4, 1.625),
            ("Western", "Comedy", 0, None, 0, None),
            ("Western", "Romance", 0, None, 0, None),
        ],
    ),
    ("tag_avg_rating", {}, [(1, "fun", 2, 4, 3.5), (2, "new", 1, 0, None)]),
    ("zone_flows", {}, [(1, 2, 2), (2, 2, 1)]),
    ("approx_hot_zones", {}, [(1, 2), (2, 2), (3, 0)]),
    (
        "hot_zones_by_day",
        {},
        [
            (date(2011, 1, 1), 1, 1, 2),
            (date(2011, 1, 1), 2, 2, 1),
            (date(2011, 1, 2), 1, 2, 1),
        ],
    ),
    # The north-east quadrant holds four of the five pickups and is split; three fall in the same child cell.
    (
        "pickup_quadtree_partition",
        {"parts": 2, "max_depth": 2},
        [(1, 0, 0, 1), (2, 2, 2, 3), (2, 3, 3, 1)],
    ),
]


@pytest.mark.parametrize(
    ("job", "parameters", "expected"), EXAMPLES, ids=[job for job, _, _ in EXAMPLES]
)
def test_job_returns_expected_rows(spark, tmp_path, job, parameters, expected):
    assert_rows_equal(
        get_all_jobs()[job](spark, write_tables(tmp_path, TABLES), **parameters),
        expected,
    )


def test_recommender_holdout_error_for_single_prediction(spark, tmp_path):
    # User 1's held-out (latest) rating is 2 for movie 3, whose training mean is 4. The movies they rated 5 and 1
    # have means 5 and 1, giving weights 0.8 and 0.4 and a prediction of 11/3. User 3 gets no prediction because
    # no other user has rated their held-out movie.
    ratings = [
        (1, 1, 5, 1),
        (1, 2, 1, 2),
        (1, 3, 2, 3),
        (2, 3, 4, 1),
        (3, 1, 5, 1),
        (3, 2, 1, 2),
        (3, 7, 1, 3),
    ]
    data_dir = write_tables(
        tmp_path,
        {"ratings": [(u, m, Decimal(rating), ts) for u, m, rating, ts in ratings]},
    )
    assert_rows_equal(
        get_all_jobs()["recommender_holdout_error"](spark, data_dir, min_pairs=3),
        [(2, 1, 5 / 3, 5 / 3)],
    )


def test_cell_demand_trends_detects_weekly_pickup_increase(spark, tmp_path):
    # Each day of the week has pickup counts 1, 2 and 3, giving a Mann-Kendall S of 3 and variance 3 * 2 * 11 / 18.
    days = [day for day in range(1, 22) for _ in range((day + 6) // 7)]
    data_dir = write_tables(
        tmp_path,
        {
            "trips": [
                _make_trip(i, day, "(-73.995,40.755)", "") for i, day in enumerate(days)
            ]
        },
    )
    result_df = get_all_jobs()["cell_demand_trends"](
        spark, data_dir, last_day="2011-01-21"
    )
    assert_rows_equal(
        result_df, [(-7400, 4075, 42, 21, 20 / (7 * 66 / 18) ** 0.5, 1.0, "rising")]
    )
