"""Report jobs. A rating is valid if it has a user ID, a movie ID and a value from 0 to 5."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelgrid.operators import reports
from reelgrid.operators.ratings import aggregate_movie_ratings
from reelgrid.operators.relational import union_by_name
from reelgrid.plans.parameters import resolve_user_id
from reelgrid.runtime import run_in_parallel, materialize, resolve_output_folder
from reelgrid.sources.sinks import save_named_table, save_view
from reelgrid.sources.tables import read_table, read_tables


def _read_movie_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_movie_ratings(read_table(spark, data_dir, "ratings"))


def _read_genre_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "genres", "hasagenre")


def genre_movie_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies in each genre."""
    return reports.genre_movie_counts(
        *read_tables(spark, data_dir, "genres", "hasagenre", "movies")
    )


def genre_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average rating per genre name."""
    return reports.genre_avg_rating(
        *_read_genre_tables(spark, data_dir), _read_movie_totals(spark, data_dir)
    )


def frequently_rated_movies(
    spark: SparkSession, data_dir: str, *, min_ratings: int = 10
) -> DataFrame:
    """Return the titles with at least ``min_ratings`` ratings, along with their rating counts."""
    movies = read_table(spark, data_dir, "movies")
    return reports.frequently_rated_movies(
        movies, _read_movie_totals(spark, data_dir), min_ratings
    )


def movies_in_genre(
    spark: SparkSession, data_dir: str, *, genre: str = "Comedy"
) -> DataFrame:
    """Return the movies in the given genre."""
    movies = read_table(spark, data_dir, "movies")
    return reports.movies_in_genre(*_read_genre_tables(spark, data_dir), movies, genre)


def movie_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average rating of each rated title."""
    return reports.movie_avg_rating(
        read_table(spark, data_dir, "movies"), _read_movie_totals(spark, data_dir)
    )


def avg_rating_in_genre(
    spark: SparkSession, data_dir: str, *, genre: str = "Comedy"
) -> DataFrame:
    """Compute the average of all ratings for movies in the given genre."""
    return reports.avg_rating_in_genre(
        *_read_genre_tables(spark, data_dir), _read_movie_totals(spark, data_dir), genre
    )


def avg_rating_both_genres(
    spark: SparkSession,
    data_dir: str,
    *,
    first: str = "Comedy",
    second: str = "Romance",
) -> DataFrame:
    """Compute the average rating of movies that belong to both genres."""
    totals = _read_movie_totals(spark, data_dir)
    return reports.avg_rating_both_genres(
        *_read_genre_tables(spark, data_dir), totals, first, second
    )


def avg_rating_genre_except(
    spark: SparkSession,
    data_dir: str,
    *,
    genre: str = "Romance",
    excluded: str = "Comedy",
) -> DataFrame:
    """Compute the average rating of movies that are in ``genre`` but not in ``excluded``."""
    totals = _read_movie_totals(spark, data_dir)
    return reports.avg_rating_genre_except(
        *_read_genre_tables(spark, data_dir), totals, genre, excluded
    )


def user_ratings(
    spark: SparkSession, data_dir: str, *, userid: int | None = None
) -> DataFrame:
    """Return a single user's ratings."""
    ratings = read_table(spark, data_dir, "ratings")
    return reports.user_ratings(ratings, resolve_user_id(spark, data_dir, userid))


def movie_report_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    userid: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Save the nine standard reports as tables ``query1`` to ``query9`` and return the union of their rows.

    Ratings are aggregated per movie once, and the result is reused by every report that needs it.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    genre_tables = _read_genre_tables(spark, data_dir)
    movies = read_table(spark, data_dir, "movies")
    totals = materialize(_read_movie_totals(spark, data_dir))
    report_dfs = {
        "query1": reports.genre_movie_counts(*genre_tables, movies),
        "query2": reports.genre_avg_rating(*genre_tables, totals),
        "query3": reports.frequently_rated_movies(movies, totals),
        "query4": reports.movies_in_genre(*genre_tables, movies, "Comedy"),
        "query5": reports.movie_avg_rating(movies, totals),
        "query6": reports.avg_rating_in_genre(*genre_tables, totals, "Comedy"),
        "query7": reports.avg_rating_both_genres(
            *genre_tables, totals, "Comedy", "Romance"
        ),
        "query8": reports.avg_rating_genre_except(
            *genre_tables, totals, "Romance", "Comedy"
        ),
        "query9": user_ratings(spark, data_dir, userid=userid),
    }

    def save_and_normalize(name: str) -> DataFrame:
        saved_df = save_named_table(report_dfs[name], name, f"{output_folder}/{name}")
        column_mapping = {"name": "label", "title": "label", "movieid": "movieid"}
        renamed_df = saved_df.toDF(
            *(column_mapping.get(column, "figure") for column in saved_df.columns)
        )
        return renamed_df.withColumn("report", lit(name))

    combined_df = union_by_name(run_in_parallel(spark, save_and_normalize, report_dfs))
    return combined_df.select(
        "report", "label", "movieid", col("figure").cast("double")
    )


def save_result(
    spark: SparkSession,
    data_dir: str,
    *,
    min_ratings: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish per-movie statistics for SQL users as the ``movie_stats`` table and a view over it.

    Returns the ``established_movies`` view, which contains movies with at least ``min_ratings`` ratings.
    """
    stats_df = _read_movie_totals(spark, data_dir).join(
        read_table(spark, data_dir, "movies"), "movieid"
    )
    stats_df = stats_df.select("movieid", "title", "countofratings", "average")
    saved_df = save_named_table(
        stats_df,
        "movie_stats",
        f"{resolve_output_folder(spark, output_dir)}/movie_stats",
    )
    return save_view(
        saved_df.filter(col("countofratings") >= min_ratings), "established_movies"
    )


def genre_top_movies(
    spark: SparkSession, data_dir: str, *, min_ratings: int = 10, count: int = 10
) -> DataFrame:
    """Return the top-rated movies per genre, among those with at least ``min_ratings`` ratings."""
    movies = read_table(spark, data_dir, "movies")
    totals = _read_movie_totals(spark, data_dir)
    return reports.genre_top_movies(
        *_read_genre_tables(spark, data_dir), movies, totals, min_ratings, count
    )


def genre_pair_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each genre pair, compare the ratings of movies in both genres with those in only the first."""
    return reports.genre_pair_ratings(
        *_read_genre_tables(spark, data_dir), _read_movie_totals(spark, data_dir)
    )


def tag_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the movie count and average rating per tag."""
    taginfo, tags = read_tables(spark, data_dir, "taginfo", "tags")
    return reports.tag_avg_rating(taginfo, tags, _read_movie_totals(spark, data_dir))


def approx_genre_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated movies in each genre."""
    return reports.approx_genre_raters(
        *read_tables(spark, data_dir, "genres", "hasagenre", "ratings")
    )
