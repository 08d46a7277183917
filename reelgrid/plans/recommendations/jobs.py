"""Recommendation jobs. Single-user jobs take ``userid``, which defaults to the smallest ID in ``users``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelgrid.operators import audiences, bias, factors, recommend, recommend_all, walk
from reelgrid.operators.factor_search import recommend_unseen_movies
from reelgrid.operators.ratings import merge_duplicate_ratings
from reelgrid.operators.recommend import DEFAULT_THRESHOLD
from reelgrid.plans.parameters import resolve_user_id
from reelgrid.runtime import materialize
from reelgrid.sources.sinks import save_view
from reelgrid.sources.tables import read_table, read_tables


def _read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def recommend_movies(
    spark: SparkSession,
    data_dir: str,
    *,
    userid: int | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the unseen titles a user is predicted to like and save them as the ``recommendation`` view."""
    movies, ratings = read_tables(spark, data_dir, "movies", "ratings")
    userid = resolve_user_id(spark, data_dir, userid)
    return save_view(
        recommend.recommend_movies(movies, ratings, userid, threshold), "recommendation"
    )


def unrated_movies(
    spark: SparkSession, data_dir: str, *, userid: int | None = None
) -> DataFrame:
    """Return the movies a user has not rated."""
    movies, ratings = read_tables(spark, data_dir, "movies", "ratings")
    return recommend.unrated_movies(
        movies, ratings, resolve_user_id(spark, data_dir, userid)
    )


def seen_unseen_averages(
    spark: SparkSession, data_dir: str, *, userid: int | None = None
) -> DataFrame:
    """Return each rated movie's overall average rating and a flag for whether the user has seen it."""
    userid = resolve_user_id(spark, data_dir, userid)
    return recommend.seen_unseen_averages(_read_ratings(spark, data_dir), userid)


def seen_movie_averages(
    spark: SparkSession, data_dir: str, *, userid: int | None = None
) -> DataFrame:
    """Return the overall average rating of each movie a user has rated, ordered by movie ID."""
    averages = seen_unseen_averages(spark, data_dir, userid=userid)
    return averages.filter("seen").drop("seen").orderBy("movieid")


def unseen_movie_averages(
    spark: SparkSession, data_dir: str, *, userid: int | None = None
) -> DataFrame:
    """Return the average rating of each movie rated only by other users, ordered by movie ID."""
    averages = seen_unseen_averages(spark, data_dir, userid=userid)
    return averages.filter("NOT seen").drop("seen").orderBy("movieid")


def movie_similarity(
    spark: SparkSession, data_dir: str, *, userid: int | None = None
) -> DataFrame:
    """Compute the similarity between each movie a user has seen and each rated movie they have not."""
    return recommend.movie_similarity(
        _read_ratings(spark, data_dir), resolve_user_id(spark, data_dir, userid)
    )


def predicted_ratings(
    spark: SparkSession, data_dir: str, *, userid: int | None = None
) -> DataFrame:
    """Predict a user's rating for every rated movie they have not seen."""
    return recommend.predicted_ratings(
        _read_ratings(spark, data_dir), resolve_user_id(spark, data_dir, userid)
    )


def recommend_all_users(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = DEFAULT_THRESHOLD,
    count: int = 10,
) -> DataFrame:
    """Return the top unseen movies for every user, using the item-based recommender."""
    movies, ratings = read_tables(spark, data_dir, "movies", "ratings")
    return recommend_all.recommend_all_users(movies, ratings, threshold, count)


def recommender_holdout_error(
    spark: SparkSession, data_dir: str, *, min_pairs: int = 5
) -> DataFrame:
    """Compute the item-based recommender's holdout error on each active user's latest rating."""
    return recommend.holdout_error(_read_ratings(spark, data_dir), min_pairs)


def recommend_by_random_walk(
    spark: SparkSession, data_dir: str, *, userid: int | None = None, steps: int = 10
) -> DataFrame:
    """Score a user's unseen movies with a random walk over the graph of users and their liked movies."""
    userid = resolve_user_id(spark, data_dir, userid)
    return walk.random_walk_scores(_read_ratings(spark, data_dir), userid, steps)


def co_rated_movie_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    min_raters: int = 10,
    min_shared: int = 5,
    count: int = 10,
) -> DataFrame:
    """Find each frequently rated movie's nearest neighbours, based on the users who rated both movies."""
    return audiences.co_rated_neighbours(
        _read_ratings(spark, data_dir), min_raters, min_shared, count
    )


def approx_similar_audiences(
    spark: SparkSession,
    data_dir: str,
    *,
    min_jaccard: float = 0.5,
    min_audience: int = 10,
) -> DataFrame:
    """Find nearly all movie pairs whose raters have high Jaccard similarity, e.g. sequels and duplicates."""
    return audiences.find_similar_audiences(
        _read_ratings(spark, data_dir), min_jaccard, min_audience
    )


def rating_bias_model(
    spark: SparkSession, data_dir: str, *, penalty: float = 10.0
) -> DataFrame:
    """Fit regularized user and movie rating biases, each adjusted for the other."""
    return bias.fit_offsets(_read_ratings(spark, data_dir), penalty)


def rating_factor_model(
    spark: SparkSession, data_dir: str, *, rank: int = 4, iterations: int = 4
) -> DataFrame:
    """Hold out each active user's latest rating and return it with a latent factor model's prediction."""
    return factors.predict_held_out(
        _read_ratings(spark, data_dir), rank=rank, iterations=iterations
    )


def factor_model_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int = 4,
    iterations: int = 4,
    count: int = 10,
) -> DataFrame:
    """Return the top unseen movies for every user, using a latent factor model trained on all ratings."""
    deduplicated_ratings = materialize(
        merge_duplicate_ratings(_read_ratings(spark, data_dir))
    )
    model = factors.fit_factor_model(deduplicated_ratings, rank, iterations=iterations)
    return recommend_unseen_movies(
        model, read_table(spark, data_dir, "movies"), deduplicated_ratings, count
    )
