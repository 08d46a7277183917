"""Heavy-hitter detection on exact coordinates, without counting every distinct location."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from reelgrid.runtime import materialize


def find_frequent_locations(points: DataFrame, min_share: float = 0.0001) -> DataFrame:
    """Return ``x, y, points`` for every location with at least ``min_share`` of all points, and none below half that.

    Each task keeps a Misra-Gries summary of ``2 / min_share`` counters, and only the summaries are
    shuffled. The merged counts underestimate the true counts by at most ``min_share / 2`` of all
    points, regardless of input order or partitioning (Agarwal et al., 2012).
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"the share must be above 0 and at most 1, got {min_share!r}")
    max_counters = math.ceil(2 / min_share)

    def summarize_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Encode each location as a complex number so that NumPy can sort and compare it as a single value.
        locations = np.empty(0, complex)
        counts = np.empty(0, int)
        num_points = 0
        for batch in batches:
            num_points += len(batch)
            batch_locations = batch["x"].to_numpy() + 1j * batch["y"].to_numpy()
            locations, indices = np.unique(
                np.concatenate([locations, batch_locations]), return_inverse=True
            )
            counts = np.bincount(
                indices, np.concatenate([counts, np.ones(len(batch))])
            ).astype(int)
            if len(counts) > max_counters:
                counts -= np.partition(counts, -max_counters - 1)[-max_counters - 1]
                locations = locations[counts > 0]
                counts = counts[counts > 0]
        yield pd.DataFrame({"x": locations.real, "y": locations.imag, "points": counts})
        # Emit the discarded count in a row with null coordinates so that the counts sum to the total.
        yield pd.DataFrame(
            {"x": [None], "y": [None], "points": [num_points - counts.sum()]}
        )

    summaries = points.select("x", "y").mapInPandas(
        summarize_partition, "x double, y double, points bigint"
    )
    merged = materialize(
        summaries.groupBy("x", "y").agg(F.sum("points").alias("points"))
    )
    total = merged.agg(F.sum("points")).scalar()
    return merged.where(isnotnull("x") & (col("points") >= total * (min_share / 2)))
