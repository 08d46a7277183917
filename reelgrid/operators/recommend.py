"""Item-based recommender that treats two movies as similar if their mean ratings are close.

A user's predicted rating of a movie with mean ``m`` is the mean of their own ratings, each weighted
by ``1 - |m - mean of the rated movie| / 5``. Splitting the rated movies into those with means below
and above ``m`` eliminates the absolute values, giving ``(a + b*m) / (c + d*m)``, whose coefficients
come from running sums. Predictions therefore need no cross join of seen and unseen movies.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    greatest,
    least,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from reelgrid.operators.ordering import SortedRows
from reelgrid.operators.ratings import (
    MAX_RATING,
    round_score,
    hold_out_latest,
    aggregate_movie_ratings,
)
from reelgrid.operators.reports import user_ratings
from reelgrid.operators.skew import lookup_join, cross_join
from reelgrid.runtime import materialize

# A movie is recommended if its predicted rating is strictly above this.
DEFAULT_THRESHOLD = 3.9
# Terms summed per user: rating count (n), rating sum (r), and each times the movie's mean (nm, rm).
CURVE_TERM_COLUMNS = ("n", "r", "nm", "rm")


def similarity(first_mean: Column, second_mean: Column) -> Column:
    return 1 - F.abs(first_mean - second_mean) / MAX_RATING


def compute_curve_terms(
    count: Column, rating_sum: Column, average: Column
) -> dict[str, Column]:
    """Return the curve terms for a movie with mean ``average`` that a user rated ``count`` times."""
    count = count.cast("double")
    rating_sum = rating_sum.cast("double")
    return dict(
        zip(
            CURVE_TERM_COLUMNS,
            (count, rating_sum, count * average, rating_sum * average),
        )
    )


class PredictionCurve(NamedTuple):
    """A user's predicted rating as a function of movie mean, valid between two adjacent rated movies."""

    a: Column
    b: Column
    c: Column
    d: Column

    @classmethod
    def from_running_totals(cls) -> PredictionCurve:
        """Build a curve from the ``<term>_so_far`` and ``<term>_total`` columns of ``CURVE_TERM_COLUMNS``."""

        def get_linear_coefficients(
            base_term: str, scaled_term: str
        ) -> tuple[Column, Column]:
            total = col(f"{base_term}_total")
            intercept = (
                MAX_RATING * total
                + 2 * col(f"{scaled_term}_so_far")
                - col(f"{scaled_term}_total")
            )
            return intercept, total - 2 * col(f"{base_term}_so_far")

        return cls(
            *get_linear_coefficients("r", "rm"), *get_linear_coefficients("n", "nm")
        )

    @classmethod
    def columns(cls) -> PredictionCurve:
        return cls(*map(col, cls._fields))

    def weight(self, average: Column | float) -> Column:
        return self.c + self.d * average

    def at(self, average: Column) -> Column:
        """Return the prediction at ``average``, or null if the weights sum to 0."""
        return try_divide(self.a + self.b * average, self.weight(average))

    def rises(self) -> Column:
        return self.b * self.c > self.a * self.d


def unrated_movies(
    movies: DataFrame, ratings: DataFrame, userid: int | None
) -> DataFrame:
    """Return the catalog movies that the user hasn't rated, including those with no ratings at all."""
    return movies.join(
        user_ratings(ratings, userid).select("movieid").distinct(), "movieid", "anti"
    )


def seen_unseen_averages(ratings: DataFrame, userid: int | None) -> DataFrame:
    """Return each rated movie's mean over all users, with a ``seen`` flag for this user."""
    seen = bool_or(col("userid").eqNullSafe(userid)).alias("seen")
    return aggregate_movie_ratings(ratings, seen).select("movieid", "seen", "average")


def movie_similarity(ratings: DataFrame, userid: int | None) -> DataFrame:
    """Return ``seen, notseen, sim`` for each pair of a movie the user rated and one only others rated."""
    averages = materialize(seen_unseen_averages(ratings, userid))
    seen = (
        averages.filter("seen").select("movieid", "average").toDF("seen", "seen_mean")
    )
    unseen = (
        averages.filter("NOT seen")
        .select("movieid", "average")
        .toDF("notseen", "unseen_mean")
    )
    sim = similarity(col("seen_mean"), col("unseen_mean"))
    return cross_join(unseen, seen).select("seen", "notseen", sim.alias("sim"))


def predicted_ratings(ratings: DataFrame, userid: int | None) -> DataFrame:
    """Return ``movieid, prediction`` for every rated movie the user hasn't seen."""
    user_rating = when(col("userid") == userid, col("rating"))
    movie_totals = aggregate_movie_ratings(
        ratings,
        F.count(user_rating).alias("own_count"),
        F.sum(user_rating).alias("own_stars"),
    )
    terms = compute_curve_terms(
        col("own_count"), zeroifnull("own_stars"), col("average")
    )
    sorted_by_mean = SortedRows(
        movie_totals.withColumns(terms).select("movieid", "average", *terms), "average"
    )
    unseen = sorted_by_mean.running_totals(*terms).filter("n = 0 AND n_total > 0")

    # Clamp to the user's rating range, since floating-point error can push a weighted mean outside it.
    min_max = struct(F.min("rating").alias("low"), F.max("rating").alias("high"))
    rating_range = user_ratings(ratings, userid).agg(min_max).scalar()
    raw_prediction = PredictionCurve.from_running_totals().at(col("average"))
    clamped = least(
        greatest(raw_prediction, rating_range["low"].cast("double")),
        rating_range["high"].cast("double"),
    )
    return unseen.select(
        "movieid", when(raw_prediction.isNotNull(), clamped).alias("prediction")
    )


def recommend_movies(
    movies: DataFrame,
    ratings: DataFrame,
    userid: int | None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the ``title`` of every unseen catalog movie with a prediction above the threshold."""
    recommended = predicted_ratings(ratings, userid).filter(
        round_score("prediction") > threshold
    )
    return movies.join(recommended, "movieid", "left_semi").select("title")


def holdout_error(ratings: DataFrame, min_pairs: int = 5) -> DataFrame:
    """Return one row of error metrics (RMSE, MAE) for predicting each user's held-out latest rating."""
    training, held_out = hold_out_latest(ratings, min_pairs)
    movie_means = materialize(
        training.groupBy("movieid").agg(avg("rating").alias("average"))
    )
    targets = materialize(
        lookup_join(held_out, movie_means, ["movieid"]).select(
            "userid", col("rating").alias("actual"), col("average").alias("target_mean")
        )
    )
    training_with_targets = lookup_join(
        lookup_join(training, movie_means, ["movieid"]), targets, ["userid"]
    )
    weight = similarity(col("target_mean"), col("average"))
    prediction = try_divide(F.sum(weight * col("rating")), F.sum(weight))
    errors = training_with_targets.groupBy("userid").agg(
        (prediction - F.max("actual")).alias("error")
    )
    error = col("error")
    return errors.agg(
        F.count(error).alias("predicted"),
        sqrt(avg(error * error)).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
    ).select(held_out.agg(F.count("*")).scalar().alias("held_out"), "*")
