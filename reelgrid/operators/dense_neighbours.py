"""Movie neighbours when so many users rated nearly everything that almost all pairs share raters.

Those users' ratings are dense vectors. A task takes two blocks of movies, multiplies their vectors,
adds the sums of all other raters, and passes on only each movie's best few. The table of all pairs
exists only as one bounded tile in a task's memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# The most movies in a block, and the most ratings in its vectors.
BLOCK_MOVIES = 1024
BLOCK_RATINGS = 2_000_000


def best_in_tiles(
    movies: DataFrame, sums: DataFrame, users: int, min_shared: int, count: int
) -> DataFrame:
    """``movieid, neighbour_id, shared_raters, cosine``: each movie's best ``count`` of every block.

    ``movies`` has ``movieid, length`` and as ``dense`` the ``userid, rating`` of up to ``users`` heavy
    raters. ``sums`` has ``movieid, neighbour_id, shared_raters, dot`` of the others, once per pair.
    """
    blocks = movies.count() // max(min(BLOCK_MOVIES, BLOCK_RATINGS // users), 1) + 1

    def block(movie: str) -> Column:
        return pmod(xxhash64(movie), lit(blocks))

    def tile(one: Column, other: Column) -> Column:
        return least(one, other) * blocks + greatest(one, other)

    def best_per_row(
        ids: np.ndarray, others: np.ndarray, shared: np.ndarray, cosines: np.ndarray
    ) -> pa.Table:
        # Columns are in order of id, so one integer ranks by rounded cosine and then by least id.
        ranks = (
            np.rint(cosines * 1e9).astype(np.int64) * len(others)
            + np.arange(len(others))[::-1]
        )
        ranks[(shared < min_shared) | (ids[:, None] == others)] = -1
        bar = (
            np.partition(ranks, -count, axis=1)[:, -count, None]
            if len(others) > count
            else 0
        )
        rows, columns = np.nonzero(ranks >= np.maximum(bar, 0))
        found = [
            ids[rows],
            others[columns],
            shared[rows, columns].astype(np.int64),
            cosines[rows, columns],
        ]
        return pa.table(found, ["movieid", "neighbour_id", "shared_raters", "cosine"])

    def score(key: tuple[pa.Scalar], members: pa.Table, light: pa.Table) -> pa.Table:
        members = members.sort_by("movieid")
        ids, lengths, homes = (
            members[name].to_numpy() for name in ("movieid", "length", "block")
        )
        dense = members["dense"].combine_chunks()
        raters, places = np.unique(
            dense.flatten().field("userid").to_numpy(), return_inverse=True
        )
        stars, rated = np.zeros((2, len(ids), len(raters)))
        cells = dense.value_parent_indices().to_numpy(), places
        stars[cells], rated[cells] = dense.flatten().field("rating").to_numpy(), 1

        first, second = divmod(key[0].as_py(), blocks)
        left, right = homes == first, homes == second
        shared = rated[left] @ rated[right].T
        dots = stars[left] @ stars[right].T
        ends = light["movieid"].to_numpy(), light["neighbour_id"].to_numpy()
        for one, other in (ends, ends[::-1]):
            fits = np.isin(one, ids[left])
            cells = np.searchsorted(ids[left], one[fits]), np.searchsorted(
                ids[right], other[fits]
            )
            shared[cells] += light["shared_raters"].to_numpy()[fits]
            dots[cells] += light["dot"].to_numpy()[fits]
        cosines = dots / np.outer(lengths[left], lengths[right])
        found = [best_per_row(ids[left], ids[right], shared, cosines)]
        if first != second:
            found.append(best_per_row(ids[right], ids[left], shared.T, cosines.T))
        return pa.concat_tables(found)

    partner = explode(sequence(lit(0), lit(blocks - 1))).alias("partner")
    placed = movies.select("*", block("movieid").alias("block"), partner)
    tiles = placed.withColumn("tile", tile(col("block"), col("partner"))).groupBy(
        "tile"
    )
    pairs = sums.withColumn(
        "tile", tile(block("movieid"), block("neighbour_id"))
    ).groupBy("tile")
    movie_type = dict(movies.dtypes)["movieid"]
    columns = f"movieid {movie_type}, neighbour_id {movie_type}, shared_raters bigint, cosine double"
    return tiles.cogroup(pairs).applyInArrow(score, columns)
