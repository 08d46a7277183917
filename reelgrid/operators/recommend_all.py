"""Exact top-N item-based recommendations for all users, without a user-movie cross join.

Recommendable movies are indexed in order of mean rating. The movies a user has rated split the
index into segments of unseen movies, and the prediction is monotonic within each segment (see
``recommend.PredictionCurve``). A user's top movies are therefore at the higher-scoring ends of their
top segments, and the cost scales with the number of ratings instead of users times movies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    first,
    floor,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from reelgrid.operators.ordering import SortedRows, top_per_group
from reelgrid.operators.ratings import (
    MAX_RATING,
    MIN_RATING,
    USER_MOVIE_KEY,
    round_score,
    aggregate_movie_ratings,
    filter_valid_ratings,
)
from reelgrid.operators.recommend import (
    CURVE_TERM_COLUMNS,
    DEFAULT_THRESHOLD,
    PredictionCurve,
    compute_curve_terms,
)
from reelgrid.operators.relational import union_by_name
from reelgrid.operators.skew import lookup_join, repartition_if_small
from reelgrid.runtime import materialize

# User histories are summed in sections of this many movies to bound the size of a window partition.
SECTION_MOVIES = 1 << 16
# Half the rounding step of ``round_score``.
_ROUNDING_TOLERANCE = 0.5e-9


class _SortedMovieIndex:
    """All rated movies sorted by ascending mean. Those in the catalog occupy slots ``0 .. size - 1``."""

    def __init__(self, movies: DataFrame, ratings: DataFrame):
        catalog = movies.select("movieid", lit(1).alias("listed"))
        rated = aggregate_movie_ratings(ratings).select(
            "movieid", "average", lit(1).alias("rated")
        )
        rated = rated.join(catalog, "movieid", "left").fillna(0, ["listed"])
        running_counts = SortedRows(rated, "average", "movieid").running_totals(
            "listed", "rated"
        )
        self.rated = materialize(
            running_counts.select(
                "movieid",
                "average",
                col("rated_so_far").alias("rank"),
                (col("listed_so_far") - col("listed")).alias("slots_before"),
                col("listed_so_far").alias("next_slot"),
            )
        )
        self.slots = self.rated.filter("next_slot > slots_before").select(
            col("slots_before").alias("slot"), "movieid", "average"
        )
        self.size, self.at_minimum, self.at_maximum = self.slots.agg(
            F.count("*"),
            count_if(col("average") == MIN_RATING),
            count_if(col("average") == MAX_RATING),
        ).first()

    def predict(self, segments: DataFrame, slot: Column) -> DataFrame:
        """Join each segment to the movie at ``slot`` and add its prediction."""
        return _with_prediction(
            lookup_join(segments.withColumn("slot", slot), self.slots, ["slot"])
        )

    def slots_below(self, df: DataFrame, average: Column) -> DataFrame:
        """Add ``below``, the number of slots whose mean is less than ``average``."""
        probes = df.withColumns({"average": average, "on_shelf": lit(0)})
        combined = union_by_name(
            [probes, self.slots.select("average", lit(1).alias("on_shelf"))]
        )
        running_counts = (
            SortedRows(combined, "average")
            .running_totals("on_shelf")
            .filter("on_shelf = 0")
        )
        return running_counts.select(*df.columns, col("on_shelf_so_far").alias("below"))

    def smallest_ids(self, segments: DataFrame, count: int) -> DataFrame:
        """Return a small candidate set per segment that includes its ``count`` smallest movie ids.

        As in a segment tree, any segment is the union of at most two aligned blocks of each length
        ``2 ** level``. The smallest ids of every block are precomputed once for all users.
        """
        level = explode(sequence(lit(0), lit(self.size.bit_length())))
        block_movies = repartition_if_small(self.slots).withColumn("level", level)
        block_movies = block_movies.withColumn("block", expr("slot >> level"))
        smallest_per_block = materialize(
            top_per_group(block_movies, ["level", "block"], ["movieid"], count).drop(
                "slot", "position"
            )
        )
        first_block = expr("((start - 1) >> level) + 1")
        last_block = expr("(stop >> level) - 1")
        boundary_blocks = array(
            when(first_block % 2 == 1, first_block),
            when(last_block % 2 == 0, last_block),
        )
        blocks = segments.withColumn("level", level).filter(first_block <= last_block)
        blocks = blocks.withColumn("block", explode(boundary_blocks)).filter(
            isnotnull("block")
        )
        return lookup_join(blocks, smallest_per_block, ["level", "block"])


def _with_prediction(df: DataFrame) -> DataFrame:
    df = df.withColumn("prediction", PredictionCurve.columns().at(col("average")))
    return df.withColumn("score", round_score("prediction"))


def _build_user_histories(
    ratings: DataFrame, movie_index: _SortedMovieIndex
) -> DataFrame:
    """Return each user's rated movies in index order, with per-section running sums of ``CURVE_TERM_COLUMNS``.

    ``stop`` is the slot at the user's next rated movie, or null for the last row of a section.
    """
    user_movie_totals = (
        filter_valid_ratings(ratings)
        .groupBy(*USER_MOVIE_KEY)
        .agg(F.count("*").alias("count"), F.sum("rating").alias("stars"))
    )
    terms = compute_curve_terms(col("count"), col("stars"), col("average"))
    indexed = lookup_join(
        user_movie_totals, movie_index.rated, ["movieid"]
    ).withColumns({**terms, "section": floor(col("rank") / SECTION_MOVIES)})
    section_window = Window.partitionBy("userid", "section").orderBy("rank")
    running_window = section_window.rowsBetween(Window.unboundedPreceding, 0)
    return indexed.select(
        "userid",
        "section",
        "next_slot",
        lead("slots_before").over(section_window).alias("stop"),
        first("slots_before").over(running_window).alias("section_start"),
        *(F.sum(term).over(running_window).alias(term) for term in CURVE_TERM_COLUMNS),
    )


def _compute_section_offsets(
    histories: DataFrame, movie_index: _SortedMovieIndex
) -> DataFrame:
    """Compute prefix sums, totals and slot boundaries across a user's sections from the last row of each."""
    user_window = Window.partitionBy("userid").orderBy("section")
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histories.filter(isnull("stop")).select(
        "userid",
        "section",
        when(row_number().over(user_window) == 1, col("section_start")).alias(
            "first_stop"
        ),
        lead("section_start", default=movie_index.size)
        .over(user_window)
        .alias("later_stop"),
        *(
            zeroifnull(F.sum(term).over(preceding_window)).alias(f"{term}_so_far")
            for term in CURVE_TERM_COLUMNS
        ),
        *(
            F.sum(term).over(full_window).alias(f"{term}_total")
            for term in CURVE_TERM_COLUMNS
        ),
    )


def _stretches(ratings: DataFrame, movie_index: _SortedMovieIndex) -> DataFrame:
    """Return each user's segments of unseen slots, ``[start, stop)``, with their curve coefficients."""
    histories = materialize(_build_user_histories(ratings, movie_index))
    section_offsets = materialize(_compute_section_offsets(histories, movie_index))
    leading_segments = section_offsets.withColumns(
        {"start": lit(0), "stop": col("first_stop")}
    )
    following_segments = lookup_join(
        histories, section_offsets, ["userid", "section"]
    ).withColumns(
        {
            "start": col("next_slot"),
            "stop": coalesce("stop", "later_stop"),
            **{
                f"{term}_so_far": col(f"{term}_so_far") + col(term)
                for term in CURVE_TERM_COLUMNS
            },
        }
    )

    # Weights can sum to 0 only at an end of the rating scale. Exclude such movies, which have no prediction.
    curve = PredictionCurve.from_running_totals()
    start = greatest(
        "start", when(curve.weight(MIN_RATING) == 0, movie_index.at_minimum)
    )
    stop = least(
        "stop",
        when(curve.weight(MAX_RATING) == 0, movie_index.size - movie_index.at_maximum),
    )
    columns = {"start": start, "stop": stop, **curve._asdict()}
    return (
        union_by_name([leading_segments.filter(isnotnull("stop")), following_segments])
        .select("userid", *(value.alias(name) for name, value in columns.items()))
        .filter("start < stop")
    )


def _find_cutoff_ties(
    segments: DataFrame,
    provisional_top: DataFrame,
    movie_index: _SortedMovieIndex,
    count: int,
) -> DataFrame:
    """Find movies that tie with a user's ``count``-th score and may win the tie-break on movie id.

    Ties can extend far into a segment: if all of a user's ratings are equal, all movies tie.
    """
    cutoffs = provisional_top.filter(col("position") == count).select(
        "userid", col("score").alias("cutoff")
    )
    eligible_segments = lookup_join(segments, cutoffs, ["userid"]).filter(
        "best >= cutoff"
    )

    # "prediction >= min_score" is linear in the mean, so it holds on one side of a crossing point.
    curve = PredictionCurve.columns()
    min_score = col("cutoff") - _ROUNDING_TOLERANCE
    slope = curve.b - min_score * curve.d
    crossing_mean = zeroifnull(try_divide(min_score * curve.c - curve.a, slope))
    trimmed_segments = movie_index.slots_below(
        eligible_segments, crossing_mean
    ).withColumns(
        {
            "start": greatest("start", when(slope > 0, col("below"))),
            "stop": least("stop", when(slope < 0, col("below"))),
        }
    )
    tie_candidates = _with_prediction(
        movie_index.smallest_ids(
            repartition_if_small(materialize(trimmed_segments)), count
        )
    )
    return top_per_group(
        tie_candidates.filter("score = cutoff"), ["userid"], ["movieid"], count
    )


def recommend_all_users(
    movies: DataFrame,
    ratings: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    count: int = 10,
) -> DataFrame:
    """Return each user's top ``count`` predictions above the threshold, breaking ties by ascending movie id."""
    movie_index = _SortedMovieIndex(movies, ratings)
    segment_columns = ["userid", "start", "stop", *PredictionCurve._fields]

    def get_slot_from_best_end(offset: Column | int) -> Column:
        from_stop = col("stop") - 1 - offset
        from_start = col("start") + offset
        return when(PredictionCurve.columns().rises(), from_stop).otherwise(from_start)

    segments = materialize(
        movie_index.predict(_stretches(ratings, movie_index), get_slot_from_best_end(0))
        .filter(col("score") > threshold)
        .select(*segment_columns, col("score").alias("best"))
    )
    offsets = sequence(lit(0), least(col("stop") - col("start"), lit(count)) - 1)
    probes = top_per_group(segments, ["userid"], [desc("best"), "start"], count)
    probes = probes.select(*segment_columns, explode(offsets).alias("steps"))

    result_columns = ["userid", "movieid", "prediction", "score"]
    order_by = [desc("score"), "movieid"]
    scored = movie_index.predict(probes, get_slot_from_best_end(col("steps"))).filter(
        col("score") > threshold
    )
    provisional_top = materialize(
        top_per_group(scored.select(*result_columns), ["userid"], order_by, count)
    )
    cutoff_ties = _find_cutoff_ties(segments, provisional_top, movie_index, count)
    candidates = (
        provisional_top.select(*result_columns)
        .union(cutoff_ties.select(*result_columns))
        .distinct()
    )
    recommendations = top_per_group(candidates, ["userid"], order_by, count)
    return recommendations.select("userid", "position", "movieid", "prediction")
