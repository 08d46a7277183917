"""Latent-factor rating model: ``global mean + user bias + movie bias + user factors . movie factors``.

The model is fitted by alternating least squares (ALS). MLlib's ALS has no bias terms, supports only
32-bit ids and sends all of a movie's ratings to one task. Here each least-squares system is a sum
over rating rows, which Spark partially aggregates, so popular movies do not cause task skew.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    pandas_udf,
    xxhash64,
    zeroifnull,
)

from reelgrid.functions.buckets import require_positive_int
from reelgrid.operators.matrix import RatingMatrix
from reelgrid.operators.ratings import (
    MAX_RATING,
    MIN_RATING,
    USER_MOVIE_KEY,
    hold_out_latest,
)
from reelgrid.operators.skew import lookup_join
from reelgrid.runtime import materialize


def clamp_to_rating_scale(prediction: Column) -> Column:
    return least(greatest(prediction, lit(MIN_RATING)), lit(MAX_RATING))


@dataclass(frozen=True)
class FactorModel:
    """A fitted model. ``users`` and ``movies`` have an id, a ``bias`` and the columns named in ``factors``."""

    overall: float
    factors: list[str]
    users: DataFrame
    movies: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` clamped to the rating scale; unknown users and movies get zero bias and factors."""
        param_cols = ["bias", *self.factors]
        joined = pairs
        for id_col, vectors in (("userid", self.users), ("movieid", self.movies)):
            renamed = vectors.withColumnsRenamed(
                {name: f"{id_col}_{name}" for name in param_cols}
            )
            joined = lookup_join(joined, renamed, [id_col], "left")
        terms = [col("userid_bias"), col("movieid_bias")]
        terms += [
            col(f"userid_{name}") * col(f"movieid_{name}") for name in self.factors
        ]
        prediction = clamp_to_rating_scale(
            sum(map(zeroifnull, terms), lit(self.overall))
        )
        return joined.select(*pairs.columns, prediction.alias("prediction"))


def _ridge_solution(features: list[Column], target: Column, penalty: float) -> Column:
    """Return an aggregate expression for each group's ridge regression weights of ``target`` on ``features``."""
    num_features = len(features)
    rows, columns = np.triu_indices(num_features)

    @pandas_udf("array<double>")
    def solve(sums: pd.Series) -> pd.Series:
        stacked = np.stack(sums)
        gram = np.empty((len(stacked), num_features, num_features))
        gram[:, rows, columns] = gram[:, columns, rows] = stacked[:, num_features:]
        weights = np.linalg.solve(
            gram + penalty * np.eye(num_features), stacked[:, :num_features, None]
        )
        return pd.Series(list(weights[:, :, 0]))

    products = [feature * target for feature in features]
    products += [features[i] * features[j] for i, j in zip(rows, columns)]
    return solve(array([F.sum(product) for product in products]))


def fit_factor_model(
    pairs: DataFrame,
    rank: int = 4,
    penalty: float = 3.0,
    iterations: int = 4,
    seed: int = 0,
) -> FactorModel:
    """Fit the model to ``userid, movieid, rating`` rows. Deterministic for a given input and seed."""
    require_positive_int(rank, "the rank")
    require_positive_int(iterations, "the number of iterations")
    factors = [f"factor_{i}" for i in range(rank)]
    with RatingMatrix(pairs.select(*USER_MOVIE_KEY, "rating")) as matrix:
        scale_midpoint = lit((MIN_RATING + MAX_RATING) / 2)
        global_mean = matrix.entries.agg(
            coalesce(avg("rating"), scale_midpoint)
        ).first()[0]
        features = [lit(1.0), *map(col, factors)]
        weights = _ridge_solution(
            features, col("rating") - global_mean - col("bias"), penalty
        )
        weight_cols = [
            col("weights")[i].alias(name) for i, name in enumerate(["bias", *factors])
        ]

        def solve_factors(id_col: str, with_fixed_factors: DataFrame) -> DataFrame:
            solved = with_fixed_factors.groupBy(id_col).agg(weights.alias("weights"))
            return materialize(solved.select(id_col, *weight_cols))

        initial_factors = {
            name: xxhash64("movieid", lit(name), lit(seed)) / 2.0**64
            for name in factors
        }
        with_movie_factors = matrix.entries_by("userid").withColumns(
            {"bias": lit(0.0), **initial_factors}
        )
        for _ in range(iterations):
            users = solve_factors("userid", with_movie_factors)
            movies = solve_factors("movieid", matrix.join(users, "userid"))
            with_movie_factors = matrix.join(movies, "movieid")
    return FactorModel(global_mean, factors, users, movies)


def predict_held_out(ratings: DataFrame, min_pairs: int = 5, **fit_kwargs) -> DataFrame:
    """Hold out each active user's latest rating and predict it with a model fitted to all other ratings."""
    training, held_out = hold_out_latest(ratings, min_pairs)
    return fit_factor_model(training, **fit_kwargs).predict(held_out)
