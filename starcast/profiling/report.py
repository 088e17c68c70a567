"""Build the full profile of a ratings dataset in two scans."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when, zeroifnull

from starcast.functions.genres import NO_GENRE
from starcast.functions.popularity import AS_OF_YEAR
from starcast.profiling import genres, popularity
from starcast.profiling.activity import activity_histogram, movie_summary, count_rows_by
from starcast.session import run_concurrently
from starcast.sources.scratch import materialise_all


def profile_tables(
    ratings: DataFrame,
    movies: DataFrame,
    as_of_year: int = AS_OF_YEAR,
    min_ratings_to_chart: int = genres.MIN_RATINGS_TO_CHART,
) -> dict[str, DataFrame]:
    """Return the headline metrics and the data for every chart, keyed by output table name."""
    summary, user_counts = materialise_all(
        movie_summary(ratings, movies), count_rows_by(ratings, "user_id")
    )
    means = genres.genre_means(summary)
    rates = popularity.movie_rates(summary, as_of_year)
    compute_intervals = partial(
        genres.combination_intervals, summary, min_ratings_to_chart
    )
    chart_tasks = {
        "movie_histogram": lambda: activity_histogram(summary, "n_movies"),
        "user_histogram": lambda: activity_histogram(user_counts, "n_users"),
        "combination_intervals": lambda: compute_intervals().filter("charted"),
        "rate_trend": lambda: popularity.fit_rate_trend(rates),
        "box_plot": lambda: popularity.compute_box_plot(rates),
    }
    charts = dict(
        zip(chart_tasks, run_concurrently(ratings.sparkSession, chart_tasks.values()))
    )
    charts["rate_boxes"], charts["rate_outliers"] = charts.pop("box_plot")
    return {
        "headline": _headline_metrics(summary, user_counts),
        "genre_means": means,
        "genre_extremes": genres.extremes(means),
        "movie_rates": rates,
        **charts,
    }


def _headline_metrics(summary: DataFrame, user_counts: DataFrame) -> DataFrame:
    def count_rows(df: DataFrame):
        return df.agg(count("*")).scalar()

    no_genre_count = when(col("genres") == NO_GENRE, col("n_rows"))
    totals = summary.agg(
        zeroifnull(F.sum("n_rows")).alias("n_ratings"),
        count("*").alias("n_movies"),
        try_divide(F.sum("total"), F.sum("n")).alias("mean_rating"),
        zeroifnull(F.sum(no_genre_count)).alias("n_no_genre"),
    )
    return totals.select(
        "n_ratings",
        count_rows(user_counts).alias("n_users"),
        "n_movies",
        "mean_rating",
        count_rows(summary.select("genres").distinct()).alias("n_combinations"),
        count_rows(genres.combinations_per_genre(summary)).alias("n_genres"),
        "n_no_genre",
    )
