"""Sparse user-movie matrix, with duplicate ratings aggregated into one cell per pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from starcast.functions.numbers import FLOAT_TOLERANCE
from starcast.functions.ratings import filter_valid_ratings
from starcast.models.baseline import Baseline
from starcast.sources.tables import PAIR_KEYS


def mean_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """Return the mean (`value`) and count (`repeats`) of each pair's finite ratings."""
    by_pair = filter_valid_ratings(ratings).groupBy(PAIR_KEYS)
    return by_pair.agg(avg("rating").alias("value"), count("*").alias("repeats"))


def mean_residual_per_pair(
    ratings: DataFrame, baseline: Baseline, penalty: float
) -> DataFrame:
    """Return each pair's mean baseline residual (`value`) and its user's count (`user_n`)."""
    residual = col("value") - baseline.prediction(penalty)
    value = when(F.abs(residual) < FLOAT_TOLERANCE, 0.0).otherwise(residual)
    cells = baseline.attach_training(mean_rating_per_pair(ratings))
    return cells.select(*PAIR_KEYS, value.alias("value"), "user_n")


def distinct_pairs(df: DataFrame) -> DataFrame:
    """Return the distinct (user, movie) pairs in `df`."""
    return df.select(PAIR_KEYS).distinct()
