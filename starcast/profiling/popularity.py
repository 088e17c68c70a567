"""Relationship between a movie's popularity (ratings per year) and its mean rating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from starcast.functions.popularity import (
    AS_OF_YEAR,
    rate_bucket,
    extract_release_year,
    yearly_rate,
)
from starcast.operators.quantiles import box_statistics, with_quartiles_and_outliers
from starcast.operators.smoothing import local_linear_trend


def movie_rates(summary: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Return mean rating, age, ratings per year and bucket per rated movie in a `movie_summary`."""
    n, years = col("n"), col("years")
    return (
        summary.filter(n > 0)
        .select("movie_id", n, (col("total") / n).alias("mean_rating"), "title")
        .withColumn("year", extract_release_year())
        .withColumn("years", as_of_year - col("year"))
        .withColumns({"yrate": yearly_rate(n, years), "bucket": rate_bucket(n, years)})
        .drop("title")
    )


def fit_rate_trend(rates: DataFrame) -> DataFrame:
    """Fit a local linear trend of mean rating on ratings per year, weighting movies equally."""
    return local_linear_trend(rates, "yrate", "mean_rating")


def compute_box_plot(rates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return box plot statistics of movie mean ratings per bucket, and the outliers.

    Outliers are movies beyond their bucket's whiskers, with `side` set to "above" or "below".
    """
    flagged = with_quartiles_and_outliers(rates, "mean_rating", "bucket")
    box_stats = box_statistics(flagged, "mean_rating", "bucket").withColumnRenamed(
        "n", "n_movies"
    )
    side = (
        when(col("mean_rating") > col("median"), "above")
        .otherwise("below")
        .alias("side")
    )
    return box_stats, flagged.filter("is_outlier").select(
        "bucket", "movie_id", "n", "mean_rating", side
    )
