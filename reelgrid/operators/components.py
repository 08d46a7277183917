"""Connected components for graphs whose edges are mostly local, such as spatial graphs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, explode, least

from reelgrid.operators.skew import lookup_join
from reelgrid.runtime import materialize

# Maximum number of edges a task merges in memory at once.
CHUNK_EDGES = 200_000


def _merge_in_chunks(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` per node and edge chunk; the root is the smallest node reachable in that chunk."""
    chunk_size = CHUNK_EDGES

    def iter_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
        buffer = np.empty((0, 2), np.int64)
        for batch in batches:
            buffer = np.concatenate([buffer, batch.to_numpy(np.int64)])
            while len(buffer) >= chunk_size:
                yield buffer[:chunk_size]
                buffer = buffer[chunk_size:]
        yield buffer

    def union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in iter_chunks(batches):
            nodes, endpoints = np.unique(chunk.ravel(), return_inverse=True)
            endpoints = endpoints.reshape(-1, 2)
            root = np.arange(len(nodes))
            while np.ptp(root[endpoints], axis=1).any():
                np.minimum.at(
                    root, root[endpoints].max(axis=1), root[endpoints].min(axis=1)
                )
                while (root != root[root]).any():
                    root = root[root]
            yield pd.DataFrame({"node": nodes, "root": nodes[root]})

    return edges.select("a", "b").mapInPandas(union_find, "node bigint, root bigint")


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node. Input edges must satisfy ``a > b``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which never increase
    the edge count and flatten a chain in a logarithmic number of passes.
    """

    def with_min_neighbour(df: DataFrame) -> DataFrame:
        min_neighbours = df.groupBy("a").agg(least(F.min("b"), "a").alias("least"))
        return lookup_join(df, min_neighbours, ["a"])

    while True:
        symmetric_edges = edges.union(edges.select("b", "a"))
        node_stats = symmetric_edges.groupBy("a").agg(
            count("*").alias("edges"), F.min("b").alias("least")
        )
        if node_stats.where("least < a AND edges > 1").isEmpty():
            return edges.toDF("node", "root")
        large_star = (
            with_min_neighbour(symmetric_edges)
            .where("b > a")
            .select("b", "least")
            .toDF("a", "b")
        )
        small_star = with_min_neighbour(materialize(large_star.distinct()))
        small_star = small_star.select(explode(array("a", "b")), "least").toDF("a", "b")
        edges = materialize(small_star.where("a != b").distinct())


def connected_components(edges: DataFrame, block: Column) -> DataFrame:
    """Return ``node, component`` for each endpoint of the edges ``a, b``; a component's id is its smallest node.

    ``block`` is a partition key that nearby edges should share, such as a grid cell. Tasks merge
    those edges in chunks of bounded size, leaving only cross-chunk links to resolve.
    """
    partitioned_edges = edges.select("a", "b", block.alias("block")).repartition(
        "block"
    )
    local_roots = materialize(
        _merge_in_chunks(partitioned_edges.sortWithinPartitions("block"))
    )
    roots = local_roots.groupBy("node").agg(F.min("root").alias("root"))
    links = materialize(
        lookup_join(local_roots.toDF("node", "a"), roots.toDF("node", "b"), ["node"])
        .where("a != b")
        .select("a", "b")
        .distinct()
    )
    fits_in_one_chunk = links.count() <= CHUNK_EDGES
    merged = (
        _merge_in_chunks(links.coalesce(1))
        if fits_in_one_chunk
        else _contract_stars(links)
    )
    labelled = lookup_join(roots, merged.toDF("root", "component"), ["root"], "left")
    return labelled.select("node", coalesce("component", "root").alias("component"))
