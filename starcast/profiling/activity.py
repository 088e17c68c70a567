"""Rating counts per movie and per user, and the distribution of rating values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, var_pop

from starcast.functions.ratings import RATING_SCALE, finite_rating, filter_valid_ratings
from starcast.operators.histogram import log_histogram


def movie_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate `ratings` to one row per movie, the input to the genre and popularity profiles.

    `n_rows` counts all of a movie's rows. `n`, `total` and `scatter` are the count, sum and sum of
    squared deviations of its finite ratings. `title` and `genres` are null for movies missing from
    the catalogue. Aggregating before the join avoids processing strings for every rating.
    """
    rating = finite_rating()
    summary = ratings.groupBy("movie_id").agg(
        count("*").alias("n_rows"),
        count(rating).alias("n"),
        F.sum(rating).alias("total"),
        (var_pop(rating) * count(rating)).alias("scatter"),
    )
    return summary.join(movies, "movie_id", "left")


def count_rows_by(ratings: DataFrame, key: str) -> DataFrame:
    """Return `n_rows` per user or movie `key`, including duplicates and rows without a rating."""
    return ratings.groupBy(key).agg(count("*").alias("n_rows"))


def activity_histogram(counts: DataFrame, count_col: str, bins: int = 30) -> DataFrame:
    """Build a log-scale histogram of `n_rows`, with the bin counts in `count_col`."""
    return log_histogram(counts, "n_rows", bins).withColumnRenamed("n", count_col)


def value_counts(ratings: DataFrame) -> DataFrame:
    """Return `n_ratings`, `share` of the total and an `on_scale` flag per finite `rating`."""
    counts = (
        filter_valid_ratings(ratings)
        .groupBy("rating")
        .agg(count("*").alias("n_ratings"))
    )
    share = col("n_ratings") / counts.agg(F.sum("n_ratings")).scalar()
    return counts.withColumns(
        {"share": share, "on_scale": col("rating").isin(*RATING_SCALE)}
    )
