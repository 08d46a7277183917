"""Ratings transformations shared by the reports and models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, try_divide

from reelgrid.operators.skew import lookup_join
from reelgrid.runtime import materialize

# Inclusive bounds of the rating scale.
MIN_RATING = 0
MAX_RATING = 5

USER_MOVIE_KEY = ["userid", "movieid"]


def is_rating_in_range() -> Column:
    return col("rating").between(MIN_RATING, MAX_RATING)


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with non-null user and movie ids and an in-range rating. Duplicates are retained."""
    return ratings.filter(
        isnotnull("userid") & isnotnull("movieid") & is_rating_in_range()
    )


def round_score(score: Column | str) -> Column:
    """Round a score to remove floating-point noise that depends on summation order."""
    return F.round(score, 9)


def mean(rating_sum: Column, count: Column) -> Column:
    """Divide a sum by a count. Sums stay exact decimals until here, so partitioning can't affect the mean."""
    return try_divide(rating_sum.cast("double"), count)


def aggregate_movie_ratings(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``countofratings``, ``stars`` (the rating sum), ``average`` and ``extra_aggs`` per rated movie.

    Reports join these totals instead of the raw ratings, so popular movies don't cause join skew.
    """
    totals = (
        filter_valid_ratings(ratings)
        .groupBy("movieid")
        .agg(
            F.count("*").alias("countofratings"),
            F.sum("rating").alias("stars"),
            *extra_aggs,
        )
    )
    return totals.withColumn("average", mean(col("stars"), col("countofratings")))


def merge_duplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate to one row per user and movie, with the mean ``rating`` and the latest ``ts``."""
    return (
        filter_valid_ratings(ratings)
        .groupBy(*USER_MOVIE_KEY)
        .agg(
            mean(F.sum("rating"), F.count("*")).alias("rating"), F.max("ts").alias("ts")
        )
    )


def hold_out_latest(
    ratings: DataFrame, min_pairs: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Split deduplicated ratings into a training set and a holdout set.

    The holdout set has the latest rating of each user who rated at least ``min_pairs`` movies.
    A null ``ts`` sorts earliest, and ties are broken by the highest movie id.
    """
    deduplicated = materialize(merge_duplicate_ratings(ratings))
    held_out = materialize(
        deduplicated.groupBy("userid")
        .agg(
            F.count("*").alias("pairs"),
            F.max(struct("ts", "movieid", "rating")).alias("last"),
        )
        .filter(col("pairs") >= min_pairs)
        .select("userid", "last.movieid", "last.rating")
    )
    return (
        lookup_join(
            deduplicated.drop("ts"),
            held_out.select(*USER_MOVIE_KEY),
            USER_MOVIE_KEY,
            "left_anti",
        ),
        held_out,
    )
