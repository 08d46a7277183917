"""Edge-case tests for the item-based recommender and movie neighbours."""

from __future__ import annotations

import random
from decimal import Decimal
from unittest.mock import patch

import pytest

from reelgrid.operators import (
    audiences,
    dense_neighbours,
    recommend,
    recommend_all,
    walk,
)
from reelgrid.plans.recommendations import jobs
from reelgrid.plans.statements import load_statement
from tests.made_up_tables import write_tables
from tests.support import assert_matches_sql, assert_rows_equal, configured


def _make_ratings_df(spark, rows):
    return spark.createDataFrame(rows, "userid long, movieid long, rating double")


def test_prediction_is_similarity_weighted_mean(spark):
    # The similarities to movie 3 are 0.8 and 0.4, and movie 1 is rated twice.
    ratings_df = _make_ratings_df(
        spark, [(1, 1, 5.0), (1, 1, 5.0), (1, 2, 1.0), (2, 3, 4.0)]
    )
    assert_rows_equal(
        recommend.predicted_ratings(ratings_df, 1), [(3, (2 * 0.8 * 5 + 0.4 * 1) / 2.0)]
    )
    assert_rows_equal(
        recommend.movie_similarity(ratings_df, 1), [(1, 3, 0.8), (2, 3, 0.4)]
    )
    assert recommend.predicted_ratings(ratings_df, 404).collect() == []


def test_prediction_is_null_when_weights_sum_to_zero(spark):
    ratings_df = _make_ratings_df(spark, [(1, 1, 5.0), (2, 2, 0.0), (2, 3, 0.1)])
    assert sorted(recommend.predicted_ratings(ratings_df, 1).collect()) == [
        (2, None),
        (3, 5.0),
    ]


@pytest.mark.parametrize(
    ("own_rating", "titles"), [(3.9, []), (3.91, [("Same",), ("Same",)])]
)
def test_recommendation_threshold_is_exclusive(spark, tmp_path, own_rating, titles):
    tables = {
        "users": [(1, "A")],
        "movies": [(movie, "Same") for movie in range(1, 5)],
        "ratings": [
            (1, 1, Decimal(str(own_rating))),
            (2, 2, Decimal("0.7")),
            (2, 3, Decimal("4.1")),
        ],
    }
    jobs.recommend_movies(spark, write_tables(tmp_path, tables))
    assert_rows_equal(spark.sql("SELECT title FROM recommendation"), titles)


@pytest.mark.parametrize("seed", range(3))
def test_recommend_all_users_matches_brute_force_scoring(
    spark, tmp_path, monkeypatch, seed
):
    """Sparse, extreme ratings produce many ties, flat prediction curves and zero weights."""
    monkeypatch.setattr(recommend_all, "SECTION_MOVIES", 16)
    rng = random.Random(seed)
    ratings = [
        (user, rng.randrange(300), Decimal(rng.choice([0, 4, 5, 5, 5])))
        for user in range(120)
        for _ in range(rng.choice([1, 1, 2, 3, 15]))
    ]
    movies = [(movie, "") for movie in range(300) if rng.random() < 0.8]
    data_dir = write_tables(tmp_path, {"ratings": ratings, "movies": movies})
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = jobs.recommend_all_users(spark, data_dir)
        assert_matches_sql(result_df, load_statement("recommend_all_users"), data_dir)


@pytest.mark.parametrize("direction", [1, -1])
def test_predictions_equal_to_nine_decimals_are_tied(spark, direction):
    mean_ratings = {movie: 4.5 + direction * movie * 3.1e-10 for movie in range(100)}
    user_ratings = {200: 4.0, 201: 5.0}
    ratings = [(1, *pair) for pair in user_ratings.items()] + [
        (2, *pair) for pair in mean_ratings.items()
    ]

    def predict_rating(movie: int) -> float:
        weights = {
            rating: 1 - abs(mean_ratings[movie] - rating) / 5
            for rating in user_ratings.values()
        }
        return round(
            sum(rating * weight for rating, weight in weights.items())
            / sum(weights.values()),
            9,
        )

    expected = sorted(mean_ratings, key=lambda movie: (-predict_rating(movie), movie))[
        :10
    ]
    result_df = recommend_all.recommend_all_users(
        spark.range(100).toDF("movieid"), _make_ratings_df(spark, ratings)
    )
    assert [
        row.movieid for row in sorted(result_df.filter("userid = 1").collect())
    ] == expected


@pytest.mark.parametrize("heavy_share", [0.5, 100], ids=["dense", "sparse"])
def test_neighbours_are_exact_with_small_chunks(
    spark, odd_dir, monkeypatch, either_size, heavy_share
):
    monkeypatch.setattr(audiences, "HEAVY_SHARE", heavy_share)
    monkeypatch.setattr(audiences, "LIST_LENGTH", 6)
    monkeypatch.setattr(audiences, "PIECE_RATERS", 14)
    result_df = jobs.co_rated_movie_neighbours(spark, odd_dir)
    assert_matches_sql(result_df, load_statement("co_rated_movie_neighbours"), odd_dir)


@pytest.mark.parametrize("heavy_users", [5, 50])
def test_heavy_users_do_not_materialize_all_movie_pairs(
    spark, tmp_path, monkeypatch, heavy_users
):
    monkeypatch.setattr(audiences, "LIST_LENGTH", 50)
    monkeypatch.setattr(dense_neighbours, "BLOCK_MOVIES", 150)
    rng = random.Random(heavy_users)
    movies = range(400)
    ratings = [(-user, movie) for user in range(1, heavy_users + 1) for movie in movies]
    ratings += [(user, movie) for user in range(900) for movie in rng.sample(movies, 3)]
    data_dir = write_tables(
        tmp_path,
        {"ratings": [(*pair, Decimal(rng.choice([0, 5]))) for pair in ratings]},
    )
    with (
        patch.object(
            audiences, "best_in_tiles", wraps=audiences.best_in_tiles
        ) as scoring_spy,
        patch.object(
            audiences, "top_per_group", wraps=audiences.top_per_group
        ) as ranking_spy,
    ):
        result_df = jobs.co_rated_movie_neighbours(spark, data_dir)
    assert_matches_sql(result_df, load_statement("co_rated_movie_neighbours"), data_dir)
    assert scoring_spy.call_args.args[1].count() <= 900 * 3
    assert ranking_spy.call_args.args[0].count() <= len(movies) * 3 * 10


@pytest.mark.parametrize(("light_users", "aside"), [(3000, 0), (40, 4)])
def test_heavy_users_are_isolated_only_when_they_dominate(
    spark, tmp_path, monkeypatch, light_users, aside
):
    monkeypatch.setattr(audiences, "LIST_LENGTH", 50)
    rng = random.Random(0)
    movies = range(100 if aside == 0 else 10)
    ratings = [(-user, movie) for user in range(1, 5) for movie in range(80)]
    ratings += [
        (user, movie) for user in range(light_users) for movie in rng.sample(movies, 3)
    ]
    data_dir = write_tables(
        tmp_path, {"ratings": [(*pair, Decimal(rng.randint(0, 5))) for pair in ratings]}
    )
    with patch.object(audiences, "_cosines", wraps=audiences._cosines) as scoring_spy:
        result_df = jobs.co_rated_movie_neighbours(spark, data_dir)
    assert_matches_sql(result_df, load_statement("co_rated_movie_neighbours"), data_dir)
    pairs_df, _, num_heavy_users = scoring_spy.call_args.args
    assert num_heavy_users == aside
    assert pairs_df.filter(f"shared_raters < {5 - aside}").isEmpty()


def test_neighbours_support_string_ids(spark):
    ratings = [(user, movie, 2.0, 0) for user in "abc" for movie in ("one", "two")]
    df = spark.createDataFrame(
        ratings, "userid string, movieid string, rating double, ts long"
    )
    assert_rows_equal(
        audiences.co_rated_neighbours(df, 3, 3),
        [("one", 1, "two", 3, 1.0), ("two", 1, "one", 3, 1.0)],
    )


@pytest.mark.parametrize(("steps", "share"), [(3, 1.0), (4, 0.15)])
def test_random_walk_reaches_movie_liked_by_co_rater_in_three_steps(
    spark, steps, share
):
    ratings_df = _make_ratings_df(
        spark, [(1, 1, 5.0), (2, 1, 4.0), (2, 2, 4.0), (2, 3, 3.9), (3, 4, 5.0)]
    )
    assert_rows_equal(
        walk.random_walk_scores(ratings_df, 1, steps), [(2, share * 0.85**3 / 4)]
    )
