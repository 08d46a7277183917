"""User and movie rating biases, fitted jointly by ridge regression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from reelgrid.operators.matrix import RatingMatrix
from reelgrid.operators.ratings import USER_MOVIE_KEY, filter_valid_ratings
from reelgrid.operators.relational import union_by_name
from reelgrid.runtime import materialize, materialize_bucketed


def _solve_user_offsets(
    matrix: RatingMatrix,
    centered_rating: Column,
    penalty: float,
    tolerance: float,
    max_iterations: int,
) -> DataFrame:
    """Solve the normal equations for the user offsets by conjugate gradients, with the movie offsets eliminated.

    Uses the preconditioned variant of Chronopoulos and Gear (1989), which needs one state table and one
    global aggregation per iteration. The system is diagonally dominant by ``penalty``, so the error in
    any offset is bounded by the largest residual divided by ``penalty``. The state table is bucketed by
    user, so only the new sums are shuffled to join it.
    """

    def with_movie_effect(entries: DataFrame, value: Column) -> DataFrame:
        """Return the matrix entries with a ``taken`` column: the part of ``value`` explained by the movie offset."""
        movie_effect = (F.sum(value) / (count("*") + penalty)).alias("taken")
        return matrix.join(entries.groupBy("movieid").agg(movie_effect), "movieid")

    users = materialize(
        with_movie_effect(matrix.entries_by("movieid"), centered_rating)
        .groupBy("userid")
        .agg(
            count("*").alias("countofratings"),
            F.sum(centered_rating - col("taken")).alias("residual"),
        )
    ).withColumns(dict.fromkeys(["offset", "direction", "image"], lit(0.0)))
    residual = col("residual")
    precond_residual = residual / (col("countofratings") + penalty)
    prev_residual_dot, step_size = float("inf"), 1.0
    for _ in range(max_iterations):
        joined_entries = matrix.join(
            users.select("userid", precond_residual.alias("guess")), "userid"
        )
        movie_effect_sums = (
            with_movie_effect(joined_entries, col("guess"))
            .groupBy("userid")
            .agg(F.sum("taken").alias("echo"))
        )
        users = materialize_bucketed(
            users.join(movie_effect_sums.hint("merge"), "userid"), "userid"
        )
        precond_matvec = residual - col("echo")
        max_residual, residual_dot, curvature = users.agg(
            F.max(F.abs(residual)),
            F.sum(residual * precond_residual),
            F.sum(precond_matvec * precond_residual),
        ).first()
        if (max_residual or 0.0) / penalty <= tolerance:
            return users
        beta = residual_dot / prev_residual_dot
        prev_residual_dot = residual_dot
        step_size = residual_dot / (curvature - beta * residual_dot / step_size)
        direction = precond_residual + beta * col("direction")
        direction_matvec = precond_matvec + beta * col("image")
        users = users.withColumns(
            {
                "direction": direction,
                "image": direction_matvec,
                "offset": col("offset") + step_size * direction,
                "residual": residual - step_size * direction_matvec,
            }
        ).drop("echo")
    raise RuntimeError(f"the offsets did not converge in {max_iterations} iterations")


def fit_offsets(
    ratings: DataFrame,
    penalty: float = 10.0,
    tolerance: float = 1e-4,
    max_iterations: int = 200,
) -> DataFrame:
    """Return the ``adjusted_mean`` of each user and each movie: the global mean plus its fitted offset.

    The offsets minimise the squared error of ``global mean + user offset + movie offset`` with L2
    regularisation weighted by ``penalty``. Each offset is accurate to within ``tolerance``.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive, or the offsets aren't unique")
    with RatingMatrix(
        filter_valid_ratings(ratings).select(
            *USER_MOVIE_KEY, col("rating").cast("double")
        )
    ) as matrix:
        global_mean = matrix.entries.agg(avg("rating")).first()[0] or 0.0
        centered_rating = col("rating") - global_mean
        users = _solve_user_offsets(
            matrix, centered_rating, penalty, tolerance, max_iterations
        )
        movies = materialize(
            matrix.join(users.select("userid", "offset"), "userid")
            .groupBy("movieid")
            .agg(
                count("*").alias("countofratings"),
                (F.sum(centered_rating - col("offset")) / (count("*") + penalty)).alias(
                    "offset"
                ),
            )
        )
    return union_by_name(
        offsets.select(
            lit(kind).alias("kind"),
            col(f"{kind}id").alias("entity_id"),
            "countofratings",
            (global_mean + col("offset")).alias("adjusted_mean"),
        )
        for kind, offsets in (("user", users), ("movie", movies))
    )
