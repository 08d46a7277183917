"""The learned models, against exact solutions, brute force and held-out data."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import explode, lit, sequence

from reelgrid.operators import bias, centres, factor_search, factors, forecast
from reelgrid.plans.recommendations import jobs as recommendations
from reelgrid.plans.taxi import jobs as taxi
from reelgrid.runtime import materialize, materialize_bucketed
from reelgrid.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    rows,
    count_shuffled_rows,
    run_reference_sql,
)


def _rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def _solve_exact_biases(ratings: list[tuple], penalty: float = 10.0) -> dict:
    """Solves the normal equations directly."""
    overall = np.mean([rating for _, _, rating in ratings])
    ends = [(("user", user), ("movie", movie)) for user, movie, _ in ratings]
    index = {
        entity: i
        for i, entity in enumerate({entity for pair in ends for entity in pair})
    }
    gram = np.zeros((len(index), len(index)))
    target = np.zeros(len(index))
    for pair, (_, _, rating) in zip(ends, ratings):
        both = [index[entity] for entity in pair]
        gram[np.ix_(both, both)] += 1
        target[both] += rating - overall
    offsets = np.linalg.solve(gram + penalty * np.eye(len(index)), target)
    return {entity: (gram[i, i], overall + offsets[i]) for entity, i in index.items()}


def _assert_biases(model, ratings: list[tuple]) -> None:
    exact = _solve_exact_biases(ratings)
    fitted = model.collect()
    assert len(fitted) == len(exact)
    for row in fitted:
        assert row[2:] == pytest.approx(exact[row[:2]], abs=1e-4)


def test_offsets_are_the_exact_minimum(spark, data_dir):
    ratings = run_reference_sql(
        "-- uses: usable_ratings\nSELECT userid, movieid, rating::DOUBLE FROM usable_ratings",
        data_dir,
    )
    _assert_biases(recommendations.rating_bias_model(spark, data_dir), ratings)


def test_offsets_converge_on_separate_communities_with_a_flood_of_repeats(
    spark, as_if_large
):
    ratings = (
        [(1, 1, 0.5)] * 3000 + [(2, 2, 5.0)] * 500 + [(2, 3, 4.0)] * 200 + [(3, 3, 1.0)]
    )
    table = spark.createDataFrame(ratings, "userid long, movieid long, rating double")
    _assert_biases(bias.fit_offsets(table), ratings)


def test_offsets_shuffle_one_sum_for_each_user(spark, as_if_large):
    ratings = spark.range(40_000).selectExpr(
        "id DIV 20 AS userid", "id % 20 AS movieid", "3.0 AS rating"
    )
    shuffled = []

    def stored(table):
        if not shuffled:
            shuffled.append(count_shuffled_rows(table))
        return materialize(table)

    with patch.object(bias, "materialize", stored):
        model = bias.fit_offsets(ratings)
    assert_rows_equal(
        model.drop("entity_id"),
        [("user", 20, 3.0)] * 2000 + [("movie", 2000, 3.0)] * 20,
    )
    assert shuffled[0] <= 2000 + 20 * (2 * spark.sparkContext.defaultParallelism + 1)


def test_offsets_shuffle_neither_unfinished_sums_nor_the_state_of_the_solver(
    spark, as_if_large
):
    # Each of 1,000 users rates a movie of their own, once in each of eight files.
    columns = ["id % 1000 AS userid", "id % 1000 AS movieid", "id % 2 * 4.0 AS rating"]
    ratings = spark.range(8000, numPartitions=8).selectExpr(*columns)
    shuffled = []

    def counted(store):
        def stored(table, *arguments):
            shuffled.append(count_shuffled_rows(table))
            return store(table, *arguments)

        return stored

    stores = {
        store.__name__: counted(store) for store in (materialize, materialize_bucketed)
    }
    with patch.multiple(bias, create=True, **stores):
        model = bias.fit_offsets(ratings)
    assert_rows_equal(
        model.select("countofratings", "adjusted_mean"),
        [(8, 2 - 16 / 26), (8, 2 + 16 / 26)] * 1000,
    )
    first, *_, last_step, _ = shuffled
    # A number of a user or a movie travels to be summed, to learn its blocks, and to reach them.
    assert first <= 4 * 1000
    assert last_step <= 6 * 1000


def test_factor_model_beats_the_mean_on_held_out_ratings(spark):
    data_dir = get_data_dir("sf0.01")
    pairs = run_reference_sql("-- uses: rating_pairs\nFROM rating_pairs", data_dir)
    training_mean = np.mean(
        [rating for _, _, rating, _, held_out in pairs if not held_out]
    )
    result = recommendations.rating_factor_model(spark, data_dir).collect()
    assert_rows_equal(
        [row[:3] for row in result], [pair[:3] for pair in pairs if pair[-1]]
    )
    actual, predicted = np.array([row[2:] for row in result]).T
    assert 0 <= predicted.min() and predicted.max() <= 5
    assert _rmse(predicted - actual) <= 0.85 * _rmse(training_mean - actual)


def test_held_out_ratings_do_not_reach_the_factor_model(spark, odd_dir, as_if_large):
    def predictions(latest_rating: float):
        # User 1's latest rating is of a movie that nobody else rated.
        latest = [
            (user, 777 if user == 1 else 778, latest_rating, 99)
            for user in range(1, 30)
        ]
        ratings = read_table(spark, odd_dir, "ratings").union(
            spark.createDataFrame(latest)
        )
        return rows(factors.predict_held_out(ratings, iterations=1).drop("rating"))

    low = predictions(0.0)
    assert all(prediction is not None for *_, prediction in low)
    assert_rows_equal(low, predictions(5.0))


def test_factor_recommendations_are_listed_unseen_and_ranked(spark, odd_dir):
    result = recommendations.factor_model_recommendations(
        spark, odd_dir, iterations=1
    ).toPandas()
    unseen = pd.DataFrame(
        run_reference_sql(
            """-- uses: rating_pairs, movie_stats
            SELECT p.userid, m.movieid FROM rating_pairs p, movie_stats m
            EXCEPT SELECT userid, movieid FROM rating_pairs""",
            odd_dir,
        ),
        columns=["userid", "movieid"],
    )
    assert len(result.merge(unseen)) == len(result)
    assert (
        result.groupby("userid")
        .size()
        .equals(unseen.groupby("userid").size().clip(upper=10))
    )
    for _, ranked in result.sort_values("position").groupby("userid"):
        assert list(ranked.position) == list(range(1, len(ranked) + 1))
        assert ranked.score.is_monotonic_decreasing


def test_pruned_search_equals_scoring_every_movie(spark, monkeypatch, either_size):
    monkeypatch.setattr(factor_search, "BLOCK_MOVIES", 8)
    monkeypatch.setattr(factor_search, "BATCH_USERS", 16)
    draw = np.random.default_rng(1)
    users = draw.normal(size=(60, 3))
    movies = draw.normal(size=(150, 3))
    users[:, 1:] *= draw.choice([0, 0.1, 1, 4], size=(60, 1))
    movies[100:110] = movies[0]
    seen = draw.random((60, 150)) < draw.choice([0, 0.2, 0.98, 1], size=(60, 1))

    def table(vectors: np.ndarray, key: str):
        listed = [(i, *vector) for i, vector in enumerate(vectors.tolist())]
        return spark.createDataFrame(listed, [key, "bias", "f", "g"])

    model = factors.FactorModel(
        3.0, ["f", "g"], table(users, "userid"), table(movies, "movieid")
    )
    found = factor_search.recommend_unseen_movies(
        model,
        spark.range(140).toDF("movieid"),
        spark.createDataFrame(np.argwhere(seen).tolist(), ["userid", "movieid"]),
        count=5,
    )
    expected = []
    for user, (user_bias, f, g) in enumerate(users):
        scores = 3 + user_bias + movies[:, 0] + f * movies[:, 1] + g * movies[:, 2]
        best = sorted(
            (-scores[movie], movie) for movie in range(140) if not seen[user, movie]
        )[:5]
        expected += [
            (user, i + 1, movie, -float(score)) for i, (score, movie) in enumerate(best)
        ]
    assert_rows_equal(found.drop("prediction"), expected)


def test_later_blocks_pass_on_only_movies_that_can_win(spark, monkeypatch):
    monkeypatch.setattr(factor_search, "BLOCK_MOVIES", 1500)
    draw = np.random.default_rng(2)
    # All traits have the same length, so no bound rules out a block.
    tastes = draw.normal(size=(600, 2))
    angles = draw.uniform(0, 2 * np.pi, 1800)
    traits = np.column_stack([np.cos(angles), np.sin(angles)])
    ranked = np.argsort(-tastes @ traits.T)
    users, movies = (
        spark.createDataFrame(
            [(i, 0.0, *vector) for i, vector in enumerate(vectors.tolist())],
            [key, "bias", "f", "g"],
        )
        for key, vectors in (("userid", tastes), ("movieid", traits))
    )
    seen = spark.createDataFrame(
        list(enumerate(ranked[:, 0].tolist())), ["userid", "movieid"]
    )
    model = factors.FactorModel(3.0, ["f", "g"], users, movies)
    with patch.object(
        factor_search, "top_per_group", wraps=factor_search.top_per_group
    ) as ranking:
        found = factor_search.recommend_unseen_movies(
            model, movies.select("movieid"), seen, count=5
        )
    expected = [
        (user, i, int(ranked[user, i])) for user in range(600) for i in range(1, 6)
    ]
    assert_rows_equal(found.select("userid", "position", "movieid"), expected)
    assert ranking.call_args.args[0].count() < 1.5 * len(expected)


def _assert_centres(result: list, points: np.ndarray, count: int) -> None:
    result = sorted(result)
    places = [row[1:3] for row in result]
    assert [row[0] for row in result] == list(range(count))
    assert places == sorted(set(places))
    gaps = ((points[:, None] - np.array(places)) ** 2).sum(axis=2)
    nearest = gaps.argmin(axis=1)
    assert [row[3] for row in result] == np.bincount(nearest, minlength=count).tolist()
    assert [row[4] for row in result] == pytest.approx(
        np.bincount(nearest, gaps.min(axis=1), count)
    )
    assert gaps.min(axis=1).sum() <= 0.05 * ((points - points.mean(axis=0)) ** 2).sum()


def test_centres_lie_close_to_the_pickups(spark, data_dir):
    points = run_reference_sql(
        """-- uses: valid_pickups, clip_to_cube
        SELECT x, y FROM valid_pickups SEMI JOIN clip_to_cube USING (trip_id)""",
        data_dir,
    )
    _assert_centres(
        taxi.pickup_centres(spark, data_dir).collect(), np.array(points), 20
    )


@pytest.mark.parametrize(("tight_places", "expected"), [(2, 3), (30, 5)])
def test_there_are_as_many_centres_as_the_places_allow(spark, tight_places, expected):
    points = [(i * 1e-6, 0.0) for i in range(tight_places)] * 3 + [(50.0, 50.0)]
    result = centres.fit_kmeans(spark.createDataFrame(points, ["x", "y"]), count=5)
    _assert_centres(result.collect(), np.array(points), expected)


@pytest.mark.parametrize(("scale", "allowed"), [("sf0.001", 1.1), ("sf0.1", 0.85)])
def test_forecast_holds_its_own_against_the_daily_mean(spark, scale, allowed):
    expected = run_reference_sql(
        """-- uses: valid_pickups, clip_to_cube
        SELECT c.x, c.y, DATE '2011-03-25' + ahead::INT AS day,
               count(*) FILTER (pickup_time::DATE = DATE '2011-03-25' + ahead::INT),
               count(*) FILTER (pickup_time::DATE BETWEEN '2011-01-01' AND '2011-03-24') / 83 AS mean
        FROM clip_to_cube c JOIN valid_pickups USING (trip_id), range(7) week(ahead)
        GROUP BY c.x, c.y, ahead HAVING mean > 0 ORDER BY ALL""",
        get_data_dir(scale),
    )
    result = sorted(taxi.cell_demand_forecast(spark, get_data_dir(scale)).collect())
    assert [row[:4] for row in result] == [row[:4] for row in expected]
    assert all(0 <= row.forecast < np.inf for row in result)
    baseline = _rmse([mean - actual for *_, actual, mean in expected])
    assert _rmse([row.forecast - row.pickups for row in result]) <= allowed * baseline


def test_forecast_learns_the_week_and_ignores_crowds_and_the_future(spark):
    counts = [40 if day % 7 == 0 else 10 for day in range(35)] + [500] * 7
    counts[17] = 2000
    days = [
        (datetime(2011, 1, 1, 12) + timedelta(day), count)
        for day, count in enumerate(counts)
    ]
    pickups = spark.createDataFrame(
        days, "pickup_time timestamp_ntz, count int"
    ).withColumns(
        {"x": lit(-74.0), "y": lit(40.7), "trip": explode(sequence(lit(1), "count"))}
    )
    result = sorted(
        forecast.forecast_demand(pickups, date(2011, 1, 1), date(2011, 2, 4)).collect()
    )
    assert [row.pickups for row in result] == [500] * 7
    assert [row.forecast for row in result] == pytest.approx([40] + [10] * 6, abs=3)
