"""Item-to-item movie similarity based on shared raters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from reelgrid.operators.dense_neighbours import best_in_tiles
from reelgrid.operators.ordering import top_per_group
from reelgrid.operators.ratings import (
    USER_MOVIE_KEY,
    round_score,
    merge_duplicate_ratings,
    filter_valid_ratings,
)
from reelgrid.operators.skew import lookup_join, many_to_many_join
from reelgrid.operators.sparse_products import compute_pair_dot_products
from reelgrid.runtime import materialize, choose_num_partitions

# Users with at most this many ratings never get special skew handling.
LIST_LENGTH = 1024
# Minimum split size when a movie's raters are distributed across tasks.
PIECE_RATERS = 20_000
# Users above LIST_LENGTH are heavy if they rated at least this fraction of movies; dense products are then cheaper.
HEAVY_SHARE = 0.1
# Approximate limit on the ratings, and on the pairwise rating products, that a task holds at a time.
ROWS_PER_TASK = 1_000_000
# Cost of shuffling and storing a pair as a row, relative to one task-local product.
ROW_COST = 16


def _pieces(movies: DataFrame, width: int) -> DataFrame:
    """Compute the number of splits per movie, so that no split exceeds an eighth of a task's share."""
    split_size = greatest(
        movies.agg(F.sum("raters")).scalar() / (8 * width), lit(PIECE_RATERS)
    )
    return movies.select(
        "movieid", "raters", ceil(col("raters") / split_size).alias("pieces")
    )


def _count_rating_pairs(user_activity: DataFrame) -> float:
    """Return the total number of same-user rating pairs for the users in ``user_activity``."""
    return (
        user_activity.agg(F.sum(col("movies") / 2 * (col("movies") - 1))).first()[0]
        or 0.0
    )


def _cosines(
    dot_products: DataFrame, movies: DataFrame, num_skewed_users: int
) -> DataFrame:
    """Return each pair's cosine similarity in both directions, adding back the skewed users' ratings in ``aside``."""
    profiles = movies.select("movieid", "length", "aside")
    dot_products = lookup_join(dot_products, profiles, ["movieid"])
    dot_products = lookup_join(
        dot_products,
        profiles.toDF("neighbour_id", "other_length", "other_aside"),
        ["neighbour_id"],
    )
    skewed_terms = [
        col("aside")[i] * col("other_aside")[i] for i in range(num_skewed_users)
    ]
    shared_raters = sum(
        (term.isNotNull().cast("int") for term in skewed_terms), col("shared_raters")
    )
    cosine = sum(map(zeroifnull, skewed_terms), col("dot")) / (
        col("length") * col("other_length")
    )
    symmetric_pairs = array(
        struct("movieid", "neighbour_id"),
        struct(
            col("neighbour_id").alias("movieid"), col("movieid").alias("neighbour_id")
        ),
    )
    return dot_products.select(
        inline(symmetric_pairs),
        shared_raters.alias("shared_raters"),
        cosine.alias("cosine"),
    )


def _compute_pair_sums(
    pairs: DataFrame, movies: DataFrame, user_activity: DataFrame, min_shared: int
) -> DataFrame:
    """Run ``compute_pair_dot_products`` on ``movies``; ``user_activity`` has rating counts for the users in ``pairs``."""
    num_ratings = user_activity.agg(F.sum("movies")).first()[0] or 0
    num_partitions = max(
        pairs.sparkSession.sparkContext.defaultParallelism,
        num_ratings // ROWS_PER_TASK + 1,
    )
    num_tasks = max(
        num_partitions, int(_count_rating_pairs(user_activity)) // ROWS_PER_TASK + 1
    )
    movie_splits = _pieces(movies, num_tasks)
    id_type = movies.schema["movieid"].dataType
    id_columns = ["movieid", "neighbour_id"]
    if isinstance(id_type, IntegralType):
        dot_products = compute_pair_dot_products(
            lookup_join(pairs, movie_splits, ["movieid"]),
            min_shared,
            num_tasks,
            num_partitions,
        )
        return dot_products.withColumns(
            {id_column: col(id_column).cast(id_type) for id_column in id_columns}
        )
    indexed_movies = materialize(
        movie_splits.withColumn("number", monotonically_increasing_id())
    )
    indexed_ratings = lookup_join(pairs, indexed_movies, ["movieid"]).withColumn(
        "movieid", col("number")
    )
    dot_products = materialize(
        compute_pair_dot_products(
            indexed_ratings, min_shared, num_tasks, num_partitions
        )
    )
    for id_column in id_columns:
        id_mapping = indexed_movies.select("number", col("movieid").alias(id_column))
        dot_products = lookup_join(
            dot_products.withColumnRenamed(id_column, "number"), id_mapping, ["number"]
        ).drop("number")
    return dot_products


def _find_skewed_users(user_activity: DataFrame, max_users: int) -> list:
    """Return up to ``max_users`` users whose own products cost more than materializing all other users' pairs."""
    top_users = (
        user_activity.filter(col("movies") > LIST_LENGTH)
        .orderBy(desc("movies"), "userid")
        .take(max_users)
    )
    if not top_users:
        return []
    num_other_pairs = _count_rating_pairs(
        user_activity.filter(~col("userid").isin([row.userid for row in top_users]))
    )
    return [
        row.userid
        for row in top_users
        if row.movies * (row.movies - 1) / 2 > ROW_COST * num_other_pairs
    ]


def _sparse_neighbours(
    pairs: DataFrame, movies: DataFrame, user_activity: DataFrame, min_shared: int
) -> DataFrame:
    """Find neighbours with sparse dot products, handling up to ``min_shared - 1`` skewed users separately.

    That few users can't make two movies neighbours on their own, so they are excluded from candidate generation and
    their ratings added back afterwards. Each one lowers the shared-rater threshold, so only extreme outliers are excluded.
    """
    skewed_users = _find_skewed_users(user_activity, max(min_shared - 1, 0))
    is_skewed = col("userid").isin(skewed_users)
    dot_products = materialize(
        _compute_pair_sums(
            pairs.filter(~is_skewed),
            movies,
            user_activity.filter(~is_skewed),
            min_shared - len(skewed_users),
        )
    )
    rating_aggs = [
        F.max(when(col("userid") == user_id, col("rating"))) for user_id in skewed_users
    ]
    skewed_ratings = (
        pairs.filter(is_skewed)
        .groupBy("movieid")
        .agg(array(*rating_aggs).cast("array<double>").alias("aside"))
    )
    profiles = materialize(movies.join(skewed_ratings, "movieid", "left"))
    return _cosines(dot_products, profiles, len(skewed_users)).filter(
        col("shared_raters") >= min_shared
    )


def co_rated_neighbours(
    ratings: DataFrame, min_raters: int = 10, min_shared: int = 5, count: int = 10
) -> DataFrame:
    """Return the nearest neighbours of each frequently rated movie, by cosine similarity of rating vectors.

    A user who rated everything would pair every movie with every other. If there are too few heavy users to
    reach ``min_shared`` on their own, only pairs co-rated by other users are considered. Otherwise their
    ratings are multiplied as dense blocks. Both strategies count every rater and return the same result.
    """
    pairs = materialize(merge_duplicate_ratings(ratings).drop("ts"))
    movies = materialize(
        pairs.groupBy("movieid")
        .agg(
            F.count("*").alias("raters"),
            sqrt(F.sum(col("rating") * col("rating"))).alias("length"),
        )
        .filter((col("raters") >= min_raters) & (col("length") > 0))
    )
    user_activity = materialize(
        pairs.groupBy("userid").agg(F.count("*").alias("movies"))
    )
    is_heavy = (col("movies") > LIST_LENGTH) & (
        col("movies") >= HEAVY_SHARE * movies.count()
    )
    heavy_users = user_activity.filter(is_heavy).select("userid")
    if (num_heavy_users := heavy_users.count()) < max(min_shared, 1):
        neighbours = _sparse_neighbours(pairs, movies, user_activity, min_shared)
    else:
        heavy_users = materialize(heavy_users)
        heavy_ratings, light_ratings = (
            lookup_join(pairs, heavy_users, ["userid"], how)
            for how in ("left_semi", "left_anti")
        )
        vectors = heavy_ratings.groupBy("movieid").agg(
            collect_list(struct("userid", "rating")).alias("dense")
        )
        profiles = materialize(movies.join(vectors, "movieid", "left").drop("raters"))
        light_dot_products = _compute_pair_sums(
            light_ratings, movies, user_activity.filter(~is_heavy), 1
        )
        neighbours = best_in_tiles(
            profiles, light_dot_products, num_heavy_users, max(min_shared, 1), count
        )
    top_neighbours = top_per_group(
        neighbours, ["movieid"], [round_score("cosine").desc(), "neighbour_id"], count
    )
    return top_neighbours.select(
        "movieid", "position", "neighbour_id", "shared_raters", "cosine"
    )


def _group_identical_audiences(audiences: DataFrame, min_audience: int) -> DataFrame:
    """Map each movie with enough raters to its ``delegate``, the lowest movie id with the same set of raters."""
    hash_aggs = [bit_xor(xxhash64(lit(seed), "userid")) for seed in ("low", "high")]
    movies = materialize(
        audiences.groupBy("movieid")
        .agg(F.count("*").alias("audience"), array(hash_aggs).alias("fingerprint"))
        .filter(col("audience") >= min_audience)
    )
    representatives = movies.groupBy("audience", "fingerprint").agg(
        F.min("movieid").alias("delegate")
    )
    return lookup_join(movies, representatives, ["audience", "fingerprint"]).select(
        "movieid", "delegate"
    )


def _minhash_band_buckets(
    audiences: DataFrame, bands: int, band_width: int
) -> DataFrame:
    """Return each movie's MinHash LSH bucket for every band, along with its ``audience`` size.

    Each band uses one-permutation hashing (Li, Owen and Zhang, 2012): users are hashed once into
    ``band_width`` bins and each bin's minimum is kept. The minima come from different users, so a single
    user who rated everything can't put unrelated movies into the same bucket.
    """
    hashed = audiences.withColumn("band", explode(sequence(lit(1), lit(bands))))
    hashed = hashed.withColumn("hash", xxhash64("band", "userid"))
    bin_index = pmod("hash", lit(band_width))
    min_hashes = [F.min(when(bin_index == i, col("hash"))) for i in range(band_width)]
    return (
        hashed.groupBy("movieid", "band")
        .agg(F.count("*").alias("audience"), xxhash64(*min_hashes).alias("bucket"))
        .drop("band")
    )


def _verify_candidate_pairs(
    audiences: DataFrame, buckets: DataFrame, min_jaccard: float
) -> DataFrame:
    """Return ``a, b, jaccard`` for pairs that share a bucket and whose exact similarity is at least ``min_jaccard``."""
    min_size = least("a_size", "b_size")
    max_size = greatest("a_size", "b_size")
    candidates = materialize(
        many_to_many_join(
            buckets.toDF("a", "a_size", "bucket"),
            buckets.toDF("b", "b_size", "bucket"),
            ["bucket"],
        )
        .filter((col("a") < col("b")) & (min_size / max_size >= min_jaccard))
        .drop("bucket")
        .distinct()
    )
    left_raters = many_to_many_join(audiences.toDF("userid", "a"), candidates, ["a"])
    shared_raters = left_raters.join(
        audiences.toDF("userid", "b"), ["userid", "b"], "left_semi"
    )
    jaccard = F.count("*") / (col("a_size") + col("b_size") - F.count("*"))
    similarities = shared_raters.groupBy(*candidates.columns).agg(
        jaccard.alias("jaccard")
    )
    return similarities.filter(col("jaccard") >= min_jaccard).select(
        "a", "b", "jaccard"
    )


def find_similar_audiences(
    ratings: DataFrame,
    min_jaccard: float = 0.5,
    min_audience: int = 10,
    bands: int = 64,
    band_width: int = 3,
) -> DataFrame:
    """Return pairs of movies whose sets of raters have a Jaccard similarity of at least ``min_jaccard``.

    Pairs that share a MinHash bucket are verified exactly, so there are no false positives. A pair
    with similarity ``j`` is missed with probability about ``(1 - j ** band_width) ** bands``, which is
    below 0.2% at the defaults. Movies with identical raters are deduplicated for the search, then expanded.
    """
    # Co-locate each movie's raters so map-side aggregation computes most of its min hashes before the shuffle.
    partitioned = (
        filter_valid_ratings(ratings)
        .select(*USER_MOVIE_KEY)
        .repartitionByRange(choose_num_partitions(ratings), "movieid", "userid")
    )
    audiences = materialize(partitioned.distinct().sortWithinPartitions("movieid"))
    movie_groups = materialize(_group_identical_audiences(audiences, min_audience))
    representatives = movie_groups.filter("movieid = delegate").select("movieid")
    unique_audiences = lookup_join(audiences, representatives, ["movieid"], "left_semi")
    buckets = materialize(_minhash_band_buckets(unique_audiences, bands, band_width))

    self_pairs = representatives.select("movieid", "movieid", lit(1.0))
    pairs = materialize(
        _verify_candidate_pairs(audiences, buckets, min_jaccard).union(self_pairs)
    )
    pairs = many_to_many_join(
        many_to_many_join(pairs, movie_groups.toDF("one", "a"), ["a"]),
        movie_groups.toDF("other", "b"),
        ["b"],
    )
    return pairs.filter("a != b OR one < other").select(
        least("one", "other").alias("left_movieid"),
        greatest("one", "other").alias("right_movieid"),
        "jaccard",
    )
