"""Profiling queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.functions.popularity import extract_release_year
from starcast.operators.joins import lookup
from starcast.profiling import genres, popularity
from starcast.profiling.activity import (
    activity_histogram,
    movie_summary,
    count_rows_by,
    value_counts,
)
from starcast.profiling.report import profile_tables
from starcast.sources.scratch import materialise
from starcast.sources.store import open_output
from starcast.sources.tables import RATING_COLUMNS, Tables


def profile_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all profile tables in one run and return the headline metrics."""
    tables = Tables(spark, data_dir)
    store = open_output(spark, output)
    return store.commit(profile_tables(tables.ratings, tables.movies)).read("headline")


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add title, genres and release year to each rating; null if the movie is not in the catalogue."""
    tables = Tables(spark, data_dir)
    enriched = lookup(
        tables.ratings,
        tables.movies.withColumn("year", extract_release_year()),
        "movie_id",
    )
    return enriched.select(*RATING_COLUMNS, "title", "genres", "year")


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each rating value, flagging values that are off the rating scale."""
    return value_counts(Tables(spark, data_dir).ratings)


def movie_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of ratings per movie, with 30 log-scale bins."""
    return activity_histogram(
        count_rows_by(Tables(spark, data_dir).ratings, "movie_id"), "n_movies"
    )


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of ratings per user, with 30 log-scale bins."""
    return activity_histogram(
        count_rows_by(Tables(spark, data_dir).ratings, "user_id"), "n_users"
    )


def genre_combo_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genre combinations by mean rating, with an interval of +/- 3 standard errors."""
    return genres.combination_intervals(_load_movie_summary(spark, data_dir))


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the individual genres of rated movies, with and without the no-genre placeholder."""
    return genres.build_genre_vocabulary(_load_movie_summary(spark, data_dir))


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's rating count and mean rating, both raw and formatted for display."""
    return genres.genre_means(_load_movie_summary(spark, data_dir))


def genre_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most, least, best and worst rated genres."""
    return genres.extremes(genres.genre_means(_load_movie_summary(spark, data_dir)))


def genre_pattern_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and average the ratings whose genre string matches each search pattern."""
    return genres.pattern_means(_load_movie_summary(spark, data_dir))


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users and movies in each genre's ratings."""
    tables = Tables(spark, data_dir)
    return genres.estimate_audience_sizes(tables.ratings, tables.movies)


def ratings_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's mean rating, ratings per year since release, and popularity bucket."""
    return popularity.movie_rates(_load_movie_summary(spark, data_dir))


def rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smoothed trend of movie mean rating on ratings per year, with a 95% confidence band."""
    return popularity.fit_rate_trend(ratings_per_year(spark, data_dir))


def rate_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quartiles, whiskers and outlier counts of movie mean ratings per popularity bucket."""
    box_stats, _ = popularity.compute_box_plot(
        materialise(ratings_per_year(spark, data_dir))
    )
    return box_stats


def rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the movies whose mean rating is a box plot outlier within their popularity bucket."""
    _, outliers = popularity.compute_box_plot(
        materialise(ratings_per_year(spark, data_dir))
    )
    return outliers


def _load_movie_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return movie_summary(tables.ratings, tables.movies)
