"""Recommendations by random walk with restart over the bipartite graph of users and their favourite movies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from reelgrid.functions.buckets import require_positive_int
from reelgrid.operators.matrix import RatingMatrix
from reelgrid.operators.ratings import USER_MOVIE_KEY, filter_valid_ratings
from reelgrid.operators.relational import create_literal_df
from reelgrid.operators.reports import user_ratings
from reelgrid.operators.skew import lookup_join
from reelgrid.runtime import materialize


def _build_weighted_edges(ratings_df: DataFrame, min_rating: float) -> DataFrame:
    """Return one edge per user and movie rated at least ``min_rating``, with the degree of both endpoints."""
    edges_df = weighted_df = materialize(
        filter_valid_ratings(ratings_df)
        .filter(col("rating") >= min_rating)
        .select(*USER_MOVIE_KEY)
        .distinct()
    )
    for node_col in USER_MOVIE_KEY:
        degrees_df = edges_df.groupBy(node_col).agg(
            count("*").alias(f"{node_col}_edges")
        )
        weighted_df = lookup_join(weighted_df, degrees_df, [node_col])
    return weighted_df


def random_walk_scores(
    ratings_df: DataFrame,
    userid: int | None,
    steps: int = 10,
    damping: float = 0.85,
    min_rating: float = 4,
) -> DataFrame:
    """Return ``movieid, score``: the probability that a walk from the user ends on each movie they haven't rated.

    At every step the walk follows a random edge with probability ``damping``, or else restarts at
    the user. The graph is bipartite, so the movies' probability mass depends only on the users' mass
    one step earlier, and vice versa. Each step therefore computes just one side.
    """
    require_positive_int(steps, "the number of steps")
    spark = ratings_df.sparkSession

    def create_restart_df(mass: float) -> DataFrame:
        return create_literal_df(spark, [(userid, mass)], "userid bigint, mass double")

    with RatingMatrix(_build_weighted_edges(ratings_df, min_rating)) as graph:

        def propagate_mass(
            mass_df: DataFrame, source_col: str, target_col: str
        ) -> DataFrame:
            contribution = damping * col("mass") / col(f"{source_col}_edges")
            return graph.join(mass_df, source_col).select(
                target_col, contribution.alias("mass")
            )

        def sum_mass(contributions_df: DataFrame, node_col: str) -> DataFrame:
            return contributions_df.groupBy(node_col).agg(F.sum("mass").alias("mass"))

        user_mass_df = create_restart_df(1.0 if steps % 2 else 1 - damping)
        for _ in range((steps + 1) // 2):
            movie_mass_df = materialize(
                sum_mass(propagate_mass(user_mass_df, "userid", "movieid"), "movieid")
            )
            user_mass_df = sum_mass(
                propagate_mass(movie_mass_df, "movieid", "userid").union(
                    create_restart_df(1 - damping)
                ),
                "userid",
            )

    rated_movies_df = user_ratings(ratings_df, userid).select("movieid").distinct()
    return (
        movie_mass_df.filter("mass > 0")
        .join(rated_movies_df, "movieid", "left_anti")
        .toDF("movieid", "score")
    )
