"""Sparse multiplication of the rating matrix with itself, for movies with few raters in common.

Each movie pair is assigned to the movie with fewer raters, so very popular movies own few pairs. Each task owns
a set of movies and receives one compressed copy of their raters' ratings of more popular movies. It sums the
products and drops pairs with too few raters, so each product costs at most a few bytes of shuffle, not a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

# Number of logical tasks that share one shuffle partition and are processed sequentially.
TASKS_PER_PARTITION = 16
# Entry bit flags: the user's last entry, owned by the task, and movie split across several tasks.
_LAST, _OWN, _SPLIT = 1, 2, 4
_ENTRY_DTYPE = np.dtype([("movie", "<i8"), ("rating", "<f8"), ("marks", "u1")])


def _build_task_payloads(ratings_df: DataFrame, num_partitions: int) -> DataFrame:
    """Return ``task, cell``: the compressed user rating lists a task needs, each starting at its first owned movie."""

    def encode_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        sort_keys = [(name, "ascending") for name in ("userid", "raters", "movieid")]
        table = pa.Table.from_batches(batches).sort_by(sort_keys)
        user_ids = table["userid"].to_numpy()
        task_ids = table["task"].to_numpy()
        is_last = np.append(user_ids[1:] != user_ids[:-1], True)
        entries = np.empty(len(table), _ENTRY_DTYPE)
        entries["movie"], entries["rating"] = (
            table["movieid"].to_numpy(),
            table["rating"].to_numpy(),
        )
        entries["marks"] = is_last * _LAST | table["split"].to_numpy() * _SPLIT
        ends = np.flatnonzero(is_last)[np.cumsum(is_last) - is_last] + 1
        task_order = np.argsort(task_ids, kind="stable")
        for owned_idx in np.split(
            task_order, np.flatnonzero(np.diff(task_ids[task_order])) + 1
        ):
            starts = owned_idx[np.diff(ends[owned_idx], prepend=0) > 0]
            sizes = ends[starts] - starts
            entry_idx = np.arange(sizes.sum()) + np.repeat(
                ends[starts] - np.cumsum(sizes), sizes
            )
            task_entries = entries.take(entry_idx)
            task_entries["marks"][np.searchsorted(entry_idx, owned_idx)] |= _OWN
            # Group bytes of equal significance (byte shuffle) to improve compression.
            byte_planes = (
                task_entries.view(np.uint8).reshape(len(task_entries), -1).T.tobytes()
            )
            payload = len(byte_planes).to_bytes(8, "little") + pa.compress(
                byte_planes, "zstd", asbytes=True
            )
            yield pa.record_batch(
                {
                    "task": task_ids[owned_idx[:1]],
                    "cell": pa.array([payload], pa.binary()),
                }
            )

    return ratings_df.repartition(num_partitions, "userid").mapInArrow(
        encode_payloads, "task int, cell binary"
    )


def compute_pair_dot_products(
    ratings_df: DataFrame, min_shared: int, num_tasks: int, num_partitions: int
) -> DataFrame:
    """Return ``movieid, neighbour_id, shared_raters, dot`` once per pair with at least ``min_shared`` common raters.

    ``ratings_df`` has ``userid``, an integer ``movieid``, ``rating``, the movie's number of ``raters``, and ``pieces``,
    the number of tasks the movie is split across. Only split movies emit their partial sums unfiltered.
    """

    def decode_payload(payload: bytes) -> np.ndarray:
        byte_planes = pa.decompress(
            payload[8:], int.from_bytes(payload[:8], "little"), "zstd"
        )
        return (
            np.frombuffer(byte_planes, np.uint8)
            .reshape(_ENTRY_DTYPE.itemsize, -1)
            .T.copy()
        )

    def compute_partial_sums(payloads: pa.Table) -> pa.Table:
        entries = (
            np.concatenate(
                [decode_payload(payload.as_py()) for payload in payloads["cell"]]
            )
            .ravel()
            .view(_ENTRY_DTYPE)
        )
        movie_ids, ratings, flags = (entries[name] for name in _ENTRY_DTYPE.names)
        owned_idx = np.flatnonzero(flags & _OWN)
        last_idx = np.flatnonzero(flags & _LAST)
        ends = last_idx[np.searchsorted(last_idx, owned_idx)] + 1
        sizes = ends - owned_idx - 1
        neighbour_idx = np.arange(sizes.sum()) + np.repeat(
            ends - np.cumsum(sizes), sizes
        )
        products = {
            "movieid": np.repeat(movie_ids[owned_idx], sizes),
            "neighbour_id": movie_ids[neighbour_idx],
            "split": np.repeat(flags[owned_idx] & _SPLIT > 0, sizes),
            "dot": np.repeat(ratings[owned_idx], sizes) * ratings[neighbour_idx],
        }
        by_pair = pa.table(products).group_by(
            ["movieid", "neighbour_id"], use_threads=False
        )
        sums = by_pair.aggregate([("dot", "count"), ("dot", "sum"), ("split", "any")])
        keep_mask = pc.or_(
            sums["split_any"], pc.greater_equal(sums["dot_count"], min_shared)
        )
        return sums.drop_columns("split_any").filter(keep_mask)

    task_id = pmod(
        xxhash64("movieid", pmod(xxhash64("userid"), "pieces")), lit(num_tasks)
    ).cast("int")
    is_split = col("pieces") > 1
    assigned_df = ratings_df.select(
        "userid",
        "movieid",
        "rating",
        "raters",
        task_id.alias("task"),
        is_split.alias("split"),
    )
    payloads_df = _build_task_payloads(assigned_df, num_partitions).repartitionById(
        max(num_partitions, num_tasks // TASKS_PER_PARTITION), "task"
    )
    schema = "movieid bigint, neighbour_id bigint, dot_count bigint, dot_sum double"
    partial_sums_df = payloads_df.groupBy("task").applyInArrow(
        compute_partial_sums, schema
    )
    sums_df = partial_sums_df.groupBy("movieid", "neighbour_id").agg(
        F.sum("dot_count").alias("shared_raters"), F.sum("dot_sum").alias("dot")
    )
    return sums_df.filter(col("shared_raters") >= min_shared)
