"""Reports on movies, genres and tags.

Duplicate links count once, names are matched exactly, and means are over rating rows rather than
movies. ``movie_totals`` is the result of ``ratings.aggregate_movie_ratings`` and can be reused
across reports. The catalog is the ``movies`` table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    sort_array,
    zeroifnull,
)

from reelgrid.operators.ordering import top_per_group
from reelgrid.operators.ratings import round_score, mean, filter_valid_ratings
from reelgrid.operators.skew import lookup_join, cross_join
from reelgrid.runtime import materialize


def _get_distinct_links(links: DataFrame, id_column: str) -> DataFrame:
    return links.select("movieid", id_column).dropna().distinct()


def _get_genre_links(genres: DataFrame, hasagenre: DataFrame, genre: str) -> DataFrame:
    """Return the ids of a genre's movies, with one row per linked genre id that has this name."""
    genre_ids = genres.filter(col("genre_name") == genre).select("genreid")
    return _get_distinct_links(
        lookup_join(hasagenre, genre_ids, ["genreid"], "left_semi"), "genreid"
    ).drop("genreid")


def _sum_rating_totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("stars", "countofratings")]


def _weighted_mean_rating(alias: str = "average") -> Column:
    return mean(F.sum("stars"), F.sum("countofratings")).alias(alias)


def genre_movie_counts(
    genres: DataFrame, hasagenre: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return ``name, moviecount`` for each genre id with at least one catalog movie."""
    catalog_links = _get_distinct_links(hasagenre, "genreid").join(
        movies, "movieid", "left_semi"
    )
    counts = catalog_links.groupBy("genreid").agg(F.count("*").alias("moviecount"))
    return counts.join(genres, "genreid").select(
        col("genre_name").alias("name"), "moviecount"
    )


def genre_avg_rating(
    genres: DataFrame, hasagenre: DataFrame, movie_totals: DataFrame
) -> DataFrame:
    """Return ``name, rating`` per genre name. A rating counts once for each genre id of its movie."""
    rated_links = _get_distinct_links(hasagenre, "genreid").join(
        movie_totals, "movieid"
    )
    genre_totals = (
        rated_links.groupBy("genreid")
        .agg(*_sum_rating_totals())
        .join(genres, "genreid")
    )
    return genre_totals.groupBy(col("genre_name").alias("name")).agg(
        _weighted_mean_rating("rating")
    )


def frequently_rated_movies(
    movies: DataFrame, movie_totals: DataFrame, min_ratings: int = 10
) -> DataFrame:
    """Return ``title, countofratings`` for each catalog movie with at least ``min_ratings`` ratings."""
    frequently_rated = movie_totals.filter(col("countofratings") >= min_ratings)
    return frequently_rated.join(movies, "movieid").select("title", "countofratings")


def movies_in_genre(
    genres: DataFrame, hasagenre: DataFrame, movies: DataFrame, genre: str
) -> DataFrame:
    """Return ``movieid, title`` for the catalog movies in a genre."""
    return (
        _get_genre_links(genres, hasagenre, genre)
        .join(movies, "movieid")
        .select("movieid", "title")
    )


def movie_avg_rating(movies: DataFrame, movie_totals: DataFrame) -> DataFrame:
    """Return ``title, average`` for each catalog movie that has a rating."""
    return movie_totals.join(movies, "movieid").select("title", "average")


def _compute_average_rating(movie_ids: DataFrame, movie_totals: DataFrame) -> DataFrame:
    return movie_totals.join(movie_ids, "movieid").agg(_weighted_mean_rating())


def avg_rating_in_genre(
    genres: DataFrame, hasagenre: DataFrame, movie_totals: DataFrame, genre: str
) -> DataFrame:
    """Return one row with the ``average`` rating of a genre's movies, which is null if none are rated."""
    return _compute_average_rating(
        _get_genre_links(genres, hasagenre, genre), movie_totals
    )


def _flag_genre_membership(
    genres: DataFrame, hasagenre: DataFrame, first_genre: str, second_genre: str
) -> DataFrame:
    """Return one row per movie in either genre, with ``in_first`` and ``in_second`` flags."""
    genre_name = col("genre_name")
    genre_links = lookup_join(
        hasagenre,
        genres.filter(genre_name.isin(first_genre, second_genre)),
        ["genreid"],
    )
    return genre_links.groupBy("movieid").agg(
        bool_or(genre_name == first_genre).alias("in_first"),
        bool_or(genre_name == second_genre).alias("in_second"),
    )


def avg_rating_both_genres(
    genres: DataFrame,
    hasagenre: DataFrame,
    movie_totals: DataFrame,
    first_genre: str,
    second_genre: str,
) -> DataFrame:
    """Return one row with the ``average`` rating of the movies in both genres."""
    membership = _flag_genre_membership(genres, hasagenre, first_genre, second_genre)
    return _compute_average_rating(
        membership.filter("in_first AND in_second"), movie_totals
    )


def avg_rating_genre_except(
    genres: DataFrame,
    hasagenre: DataFrame,
    movie_totals: DataFrame,
    genre: str,
    excluded_genre: str,
) -> DataFrame:
    """Return one row with the ``average`` rating of the movies in ``genre`` but not ``excluded_genre``."""
    membership = _flag_genre_membership(genres, hasagenre, genre, excluded_genre)
    return _compute_average_rating(
        membership.filter("in_first AND NOT in_second"), movie_totals
    )


def user_ratings(ratings: DataFrame, userid: int | None) -> DataFrame:
    """Return ``movieid, rating`` for each of a user's valid ratings."""
    return (
        filter_valid_ratings(ratings)
        .filter(col("userid") == userid)
        .select("movieid", "rating")
    )


def genre_top_movies(
    genres: DataFrame,
    hasagenre: DataFrame,
    movies: DataFrame,
    movie_totals: DataFrame,
    min_ratings: int = 10,
    count: int = 10,
) -> DataFrame:
    """Return the ``count`` top-rated movies per genre id, among those with at least ``min_ratings`` ratings."""
    frequently_rated = movie_totals.filter(col("countofratings") >= min_ratings)
    candidates = frequently_rated.join(movies, "movieid").join(
        _get_distinct_links(hasagenre, "genreid"), "movieid"
    )
    top_movies = top_per_group(
        candidates, ["genreid"], [round_score("average").desc(), "movieid"], count
    )
    return top_movies.join(genres, "genreid", "left_semi").select(
        "genreid", "position", "movieid", "title", "countofratings", "average"
    )


def genre_pair_ratings(
    genres: DataFrame, hasagenre: DataFrame, movie_totals: DataFrame
) -> DataFrame:
    """For each ordered pair of genre names, aggregate the ratings of movies in both and in the first only.

    Movies are pre-aggregated by their set of genre names, so pairs are generated once per set. "First
    only" is the first genre's total minus the intersection.
    """
    genre_set_totals = materialize(
        lookup_join(hasagenre.dropna(), genres, ["genreid"])
        .groupBy("movieid")
        .agg(sort_array(collect_set("genre_name")).alias("names"))
        .join(movie_totals, "movieid")
        .groupBy("names")
        .agg(*_sum_rating_totals())
    ).withColumn("first_genre", explode("names"))
    genre_totals = genre_set_totals.groupBy("first_genre").agg(
        F.sum("stars").alias("first_stars"),
        F.sum("countofratings").alias("first_ratings"),
    )
    pair_totals = (
        genre_set_totals.withColumn("second_genre", explode("names"))
        .groupBy("first_genre", "second_genre")
        .agg(
            F.sum("stars").alias("both_stars"),
            F.sum("countofratings").alias("both_ratings"),
        )
    )
    genre_names = genres.select("genre_name").distinct()
    genre_pairs = cross_join(
        genre_names.toDF("first_genre"), genre_names.toDF("second_genre")
    )
    first_only_count = col("first_ratings") - col("both_ratings")
    return (
        genre_pairs.filter("first_genre != second_genre")
        .join(pair_totals, ["first_genre", "second_genre"], "left")
        .join(genre_totals, "first_genre", "left")
        .fillna(0)
        .select(
            "first_genre",
            "second_genre",
            "both_ratings",
            mean(col("both_stars"), col("both_ratings")).alias("both_average"),
            first_only_count.alias("only_ratings"),
            mean(col("first_stars") - col("both_stars"), first_only_count).alias(
                "only_average"
            ),
        )
    )


def tag_avg_rating(
    taginfo: DataFrame, tags: DataFrame, movie_totals: DataFrame
) -> DataFrame:
    """Return the movie count, rating count and mean rating for each tag in use."""
    tag_stats = (
        _get_distinct_links(tags, "tagid")
        .join(movie_totals, "movieid", "left")
        .groupBy("tagid")
        .agg(
            F.count("*").alias("moviecount"),
            zeroifnull(F.sum("countofratings")).alias("countofratings"),
            _weighted_mean_rating(),
        )
    )
    return taginfo.join(tag_stats, "tagid")


def approx_genre_raters(
    genres: DataFrame, hasagenre: DataFrame, ratings: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Estimate the number of distinct users who rated a movie in each genre.

    Tasks shuffle one HyperLogLog sketch per genre instead of user ids. The standard error is
    ``1.04 / sqrt(2 ** sketch_bits)``, 0.8% by default.
    """
    user_movies = filter_valid_ratings(ratings).select("userid", "movieid")
    rater_counts = (
        lookup_join(user_movies, _get_distinct_links(hasagenre, "genreid"), ["movieid"])
        .groupBy("genreid")
        .agg(hll_sketch_estimate(hll_sketch_agg("userid", sketch_bits)).alias("raters"))
    )
    with_genre_names = rater_counts.join(genres, "genreid")
    return with_genre_names.select("genreid", col("genre_name").alias("name"), "raters")
