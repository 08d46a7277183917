"""K-means on 2D points: initialize centres from a grid summary, then run Lloyd's algorithm on all points."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, col, desc, floor

from reelgrid.functions.buckets import require_positive_int
from reelgrid.functions.geometry import bounding_box
from reelgrid.operators.proximity import aggregate_by_location
from reelgrid.operators.relational import create_literal_df
from reelgrid.runtime import materialize

# Maximum cells per side of the summary grid, regardless of the number of points.
SUMMARY_GRID_SIDE = 96

_RESULT_SCHEMA = (
    "centre_no int, x double, y double, points bigint, squared_error double"
)


def _summarize_points(locations: DataFrame, count: int) -> np.ndarray:
    """Summarize the locations as ``x, y, weight`` rows, at least ``count`` if there are enough locations."""
    xmin, ymin, xmax, ymax = locations.agg(*bounding_box()).first()
    cell_size = max(xmax - xmin, ymax - ymin) / SUMMARY_GRID_SIDE
    cell_key = [
        floor((col("x") - xmin) / cell_size),
        floor((col("y") - ymin) / cell_size),
    ]
    cells = locations.groupBy(*cell_key).agg(
        *_centroid_aggregates(), F.sum("points").alias("points")
    )
    rows = cells.select("x", "y", "points").collect()
    if len(rows) < count:
        rows += locations.orderBy(desc("points"), "x", "y").take(count)
    return np.array(sorted(rows))


def _centroid_aggregates() -> list[Column]:
    return [
        (F.sum(col(axis) * col("points")) / F.sum("points")).alias(axis)
        for axis in "xy"
    ]


def _init_centres(
    summary: np.ndarray, count: int, seed: int, num_trials: int = 4
) -> np.ndarray:
    """Return the best of several greedy k-means++ initializations, each refined on the summary."""
    # Encode each location as a complex number so that ``abs`` of a difference is the Euclidean distance.
    coords = summary[:, 0] + 1j * summary[:, 1]
    weights = summary[:, 2]
    rng = np.random.default_rng(seed)

    def run_trial() -> np.ndarray:
        centres = []
        min_sq_dists = np.full(len(coords), np.inf)
        sampling_weights = weights
        for _ in range(count):
            candidates = rng.choice(
                coords, size=8, p=sampling_weights / sampling_weights.sum()
            )
            candidate_sq_dists = np.minimum(
                min_sq_dists, np.abs(coords - candidates[:, None]) ** 2
            )
            best = (candidate_sq_dists @ weights).argmin()
            centres.append(candidates[best])
            min_sq_dists = candidate_sq_dists[best]
            sampling_weights = candidate_sq_dists[best] * weights
        centres = np.array(centres)
        for _ in range(20):
            member_weights = (
                np.abs(coords - centres[:, None]).argmin(0) == np.arange(count)[:, None]
            ) * weights
            np.divide(
                member_weights @ coords,
                member_weights.sum(1),
                out=centres,
                where=member_weights.any(1),
            )
        return centres

    def squared_error(centres: np.ndarray) -> float:
        return np.abs(coords - centres[:, None]).min(0) ** 2 @ weights

    return min((run_trial() for _ in range(num_trials)), key=squared_error)


def _assign_to_centres(
    locations: DataFrame, centres: list[tuple[float, float]]
) -> dict[int, tuple]:
    """Return each non-empty cluster's centroid, point count and sum of squared distances to its centre."""
    dx, dy = (
        [col(axis) - centre[i] for centre in centres] for i, axis in enumerate("xy")
    )
    with_sq_dists = locations.withColumn(
        "gaps", array([a * a + b * b for a, b in zip(dx, dy)])
    )
    nearest = array_position("gaps", array_min("gaps")) - 1
    clusters = with_sq_dists.groupBy(nearest).agg(
        *_centroid_aggregates(),
        F.sum("points"),
        F.sum(array_min("gaps") * col("points")),
    )
    return {index: tuple(stats) for index, *stats in clusters.collect()}


def fit_kmeans(
    points: DataFrame,
    count: int = 20,
    tolerance: float = 0.005,
    max_steps: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return ``count`` centres in ascending ``x, y`` order, with their ``points`` and ``squared_error``.

    Each iteration is a single pass over the distinct locations and collects one row per centre.
    Iteration stops when the next update would reduce the error by a fraction below ``tolerance``.
    """
    require_positive_int(count, "the number of centres")
    require_positive_int(max_steps, "the number of steps")
    locations = materialize(aggregate_by_location(points))
    head_rows = locations.take(count + 1)
    if len(head_rows) <= count:
        rows = [
            (index, *location, 0.0) for index, location in enumerate(sorted(head_rows))
        ]
        return create_literal_df(points.sparkSession, rows, _RESULT_SCHEMA)

    initial_centres = _init_centres(_summarize_points(locations, count), count, seed)
    centres = sorted(zip(initial_centres.real.tolist(), initial_centres.imag.tolist()))
    for _ in range(max_steps):
        stats_by_centre = _assign_to_centres(locations, centres)
        clusters = [
            stats_by_centre.get(index, (*centre, 0, 0.0))
            for index, centre in enumerate(centres)
        ]
        rows = [
            (index, *centres[index], *cluster[2:])
            for index, cluster in enumerate(clusters)
        ]
        stats = np.array(clusters)
        error_reduction = ((stats[:, :2] - centres) ** 2).sum(axis=1) @ stats[:, 2]
        if error_reduction <= tolerance * stats[:, 3].sum():
            break
        centres = sorted(cluster[:2] for cluster in clusters)
    return create_literal_df(points.sparkSession, rows, _RESULT_SCHEMA)
