"""Exact top-k search for each user's highest-scoring unseen movies under a factor model.

A movie's score is at most ``bias + |user factors| * |movie factors|``. Movies are sorted by this
upper bound at the mean user norm (the ``promise`` column) and split into blocks. Scoring all users
against the first block sets a per-user threshold, and later blocks whose bound is below it are pruned.
The same pruning applies to each slice within a block, so blocks can be large and user-block pairs few.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    length,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from reelgrid.operators.factors import FactorModel, clamp_to_rating_scale
from reelgrid.operators.ordering import SortedRows, top_per_group
from reelgrid.operators.skew import lookup_join, many_to_many_join
from reelgrid.runtime import materialize

# Each task searches a block of at most BLOCK_MOVIES movies for a batch of about BATCH_USERS users.
BLOCK_MOVIES = 16_384
BATCH_USERS = 16_384
# Maximum number of movies, and of users, in a single matrix multiplication.
SLICE_SIZE = 512
# Tolerance for floating-point rounding in the upper bounds.
_BOUND_TOLERANCE = 1e-9


def _make_block_search(
    mean_norm: float, count: int, size: int
) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Build a UDF that finds each user's top unseen movies scoring at least ``to_beat``, in slices of ``size``."""

    def pop_top_k(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's top column indices and values. Mutates ``scores``; ties go to the first column."""
        rows = np.arange(len(scores))
        columns = []
        values = []
        for _ in range(count):
            columns.append(scores.argmax(axis=1))
            values.append(scores[rows, columns[-1]])
            scores[rows, columns[-1]] = -np.inf
        return np.column_stack(columns), np.column_stack(values)

    def search_block(users: pd.DataFrame, movies: pd.DataFrame) -> pd.DataFrame:
        if users.empty or movies.empty:
            return pd.DataFrame()
        user_factors = np.stack(users["vector"])
        norm_delta = users["norm"].to_numpy() - mean_norm
        min_scores = users["to_beat"].fillna(-np.inf).to_numpy()
        seen_rows = np.repeat(np.arange(len(users)), users["seen"].map(len))
        seen_ids = np.concatenate(users["seen"].to_list())
        top_scores = np.full((len(users), count), -np.inf)
        top_ids = np.zeros((len(users), count), np.int64)
        movies = movies.sort_values("promise", ascending=False)
        for start in range(0, len(movies), size):
            chunk = movies.iloc[start : start + size].sort_values("movieid")
            ids = chunk["movieid"].to_numpy()
            movie_factors = np.stack(chunk["vector"])
            biases = chunk["bias"].to_numpy()
            norms = np.linalg.norm(movie_factors, axis=1)
            threshold = np.maximum(min_scores, top_scores[:, -1]) - _BOUND_TOLERANCE
            upper_bound = chunk["promise"].max() + np.maximum(
                norm_delta * norms.min(), norm_delta * norms.max()
            )
            active_rows, seen_in_chunk = np.flatnonzero(
                upper_bound >= threshold
            ), np.flatnonzero(pd.Index(seen_ids).isin(ids))
            for rows in (
                active_rows[offset : offset + size]
                for offset in range(0, len(active_rows), size)
            ):
                scores = user_factors[rows] @ movie_factors.T + biases
                excluded = seen_in_chunk[np.isin(seen_rows[seen_in_chunk], rows)]
                scores[
                    np.searchsorted(rows, seen_rows[excluded]),
                    np.searchsorted(ids, seen_ids[excluded]),
                ] = -np.inf
                can_improve = scores.max(axis=1) >= threshold[rows]
                rows, (columns, values) = rows[can_improve], pop_top_k(
                    scores[can_improve], count
                )
                merged_ids = np.hstack([top_ids[rows], ids[columns]])
                values = np.hstack([top_scores[rows], values])
                order = np.lexsort((merged_ids, -values))[:, :count]
                top_ids[rows], top_scores[rows] = np.take_along_axis(
                    merged_ids, order, 1
                ), np.take_along_axis(values, order, 1)
        is_valid = np.isfinite(top_scores) & (
            top_scores >= min_scores[:, None] - _BOUND_TOLERANCE
        )
        user_ids = np.repeat(users["userid"].to_numpy(), is_valid.sum(axis=1))
        return pd.DataFrame(
            {
                "userid": user_ids,
                "movieid": top_ids[is_valid],
                "affinity": top_scores[is_valid],
            }
        )

    return search_block


def _score_candidate_blocks(
    user_blocks: DataFrame,
    blocks: DataFrame,
    seen: DataFrame,
    mean_norm: float,
    count: int,
) -> DataFrame:
    """Return the top unseen movies for each ``userid, vector, norm, to_beat, block`` row of ``user_blocks``."""
    user_blocks = materialize(user_blocks)
    batch_counts = materialize(
        user_blocks.groupBy("block").agg(
            ceil(F.count("*") / BATCH_USERS).alias("batches")
        )
    )
    users = lookup_join(user_blocks, batch_counts, ["block"]).join(
        seen, ["userid", "block"], "left"
    )
    users = users.withColumns(
        {
            "batch": pmod(xxhash64("userid"), "batches"),
            "seen": coalesce("seen", array().cast("array<bigint>")),
        }
    )
    batches = batch_counts.select(
        "block", explode(sequence(lit(0), col("batches") - 1)).alias("batch")
    )
    movies = many_to_many_join(
        batches,
        blocks.select("block", "movieid", "bias", "vector", "promise"),
        ["block"],
    )
    cogrouped = users.groupBy("block", "batch").cogroup(
        movies.groupBy("block", "batch")
    )
    search_block = _make_block_search(mean_norm, count, SLICE_SIZE)
    return cogrouped.applyInPandas(
        search_block, "userid bigint, movieid bigint, affinity double"
    )


def _find_remaining_candidate_blocks(
    users: DataFrame, blocks: DataFrame, mean_norm: float
) -> DataFrame:
    """Pair each user with the blocks after the first that could contain a score of at least ``to_beat``.

    Bounds are aggregated over tiers of 1, 2, 4, ... blocks, so there are at most 63 tiers.
    """
    tiers = (
        blocks.where("block > 0")
        .groupBy(length(F.bin("block")))
        .agg(
            struct(
                F.min("block").alias("first_block"),
                F.max("block").alias("last_block"),
                F.max("promise").alias("promise"),
                F.min("norm").alias("least_norm"),
                F.max("norm").alias("greatest_norm"),
            ).alias("tier")
        )
        .agg(collect_list("tier"))
    )
    norm_delta = col("norm") - mean_norm
    upper_bound = col("promise") + greatest(
        norm_delta * col("least_norm"), norm_delta * col("greatest_norm")
    )
    return (
        users.withColumn("tiers", tiers.scalar())
        .select("userid", "vector", "norm", "to_beat", inline("tiers"))
        .where(isnull("to_beat") | (upper_bound >= col("to_beat") - 1e-9))
        .select(
            *users.columns,
            explode(sequence("first_block", "last_block")).alias("block"),
        )
    )


def recommend_unseen_movies(
    model: FactorModel, movies: DataFrame, seen: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top ``count`` of ``movies`` for each user in the model, excluding pairs in ``seen``.

    Results are ranked by ``score``, the raw model output; ``prediction`` is clamped to the rating scale.
    """
    vector = array(*model.factors).alias("vector")
    norm = sqrt(sum(col(name) * col(name) for name in model.factors)).alias("norm")
    users = model.users.select("userid", vector, norm)
    mean_norm = users.agg(avg("norm")).first()[0] or 0.0

    candidates = model.movies.join(movies, "movieid", "left_semi").select(
        "movieid", "bias", vector, norm
    )
    candidates = candidates.withColumn("promise", col("bias") + mean_norm * col("norm"))
    ranked = SortedRows(candidates, desc("promise"), "movieid").numbered(
        "rank", start=0
    )
    blocks = materialize(ranked.withColumn("block", floor(col("rank") / BLOCK_MOVIES)))
    seen = materialize(
        lookup_join(
            seen.select("userid", "movieid"),
            blocks.select("movieid", "block"),
            ["movieid"],
        )
        .groupBy("userid", "block")
        .agg(collect_set("movieid").alias("seen"))
    )

    first_block_users = users.withColumns(
        {"to_beat": lit(None).cast("double"), "block": lit(0).cast("bigint")}
    )
    first_pass = materialize(
        _score_candidate_blocks(first_block_users, blocks, seen, mean_norm, count)
    )
    threshold = when(F.count("*") == count, F.min("affinity")).alias("to_beat")
    user_thresholds = users.join(
        first_pass.groupBy("userid").agg(threshold), "userid", "left"
    )
    second_pass = _score_candidate_blocks(
        _find_remaining_candidate_blocks(user_thresholds, blocks, mean_norm),
        blocks,
        seen,
        mean_norm,
        count,
    )

    top_movies = top_per_group(
        first_pass.union(second_pass), ["userid"], [desc("affinity"), "movieid"], count
    )
    score = model.overall + col("bias") + col("affinity")
    return top_movies.join(model.users.select("userid", "bias"), "userid").select(
        "userid",
        "position",
        "movieid",
        score.alias("score"),
        clamp_to_rating_scale(score).alias("prediction"),
    )
