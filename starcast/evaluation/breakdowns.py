"""Baseline error analysis: support, genre, cold start, calibration and error quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    percentile_approx,
    sqrt,
)

from starcast.functions.genres import parse_genres
from starcast.functions.numbers import FLOAT_TOLERANCE, root_mean_square
from starcast.functions.ratings import RATING_SCALE, filter_valid_ratings
from starcast.models.baseline import DEFAULT_PENALTY, fit_baseline
from starcast.models.saved import SavedModel
from starcast.operators.reshape import struct_of, summary_rows

ERROR_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


def evaluate_by_support(
    train: DataFrame, test: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Compute unregularized and regularized RMSE by the movie's or user's training rating count.

    Counts are bucketed by powers of two: each `band` covers the range [band, 2 * band).
    """
    baseline = fit_baseline(train, [0.0, penalty])
    support_buckets = [
        struct_of(side=side, band=_floor_power_of_two(f"{side}_n"))
        for side in ("movie", "user")
    ]
    return (
        baseline.attach_known(filter_valid_ratings(test))
        .select("*", inline(array(*support_buckets)))
        .groupBy("side", "band")
        .agg(
            F.count("*").alias("n_scored"),
            root_mean_square(baseline.error(0)).alias("rmse_plain"),
            root_mean_square(baseline.error(penalty)).alias("rmse_reg"),
        )
    )


def evaluate_by_genre(
    train: DataFrame,
    test: DataFrame,
    movies: DataFrame,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Compute `n_scored`, `bias` (mean error), `mae` (mean absolute error) and `rmse` per genre."""
    baseline = fit_baseline(train, [penalty])
    error = baseline.error(penalty)
    n_scored = F.sum("n")
    return (
        baseline.attach_known(filter_valid_ratings(test))
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n"),
            F.sum(error).alias("signed"),
            F.sum(F.abs(error)).alias("absolute"),
            F.sum(error * error).alias("squared"),
        )
        .join(movies, "movie_id")
        .withColumn("genre", explode(parse_genres()))
        .groupBy("genre")
        .agg(
            n_scored.alias("n_scored"),
            (F.sum("signed") / n_scored).alias("bias"),
            (F.sum("absolute") / n_scored).alias("mae"),
            sqrt(F.sum("squared") / n_scored).alias("rmse"),
        )
    )


def evaluate_cold_start(
    train: DataFrame, test: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Compute rating counts and RMSE by cold-start status (known, or unseen user or movie).

    Missing effects default to 0. `rmse_mean_only` is the RMSE of predicting the global mean, which
    the remaining effects should improve on.
    """
    baseline = fit_baseline(train, [penalty])
    rating = col("rating")
    status_metrics = (
        SavedModel.of(baseline, penalty)
        .score(filter_valid_ratings(test), fallback=True)
        .replace("scored", "known", "status")
        .groupBy("status")
        .agg(
            F.count("*").alias("n"),
            root_mean_square(rating - col("pred")).alias("rmse"),
            root_mean_square(rating - baseline.mu).alias("rmse_mean_only"),
        )
    )
    share = col("n") / filter_valid_ratings(test).agg(F.count("*")).scalar()
    return status_metrics.select(
        "status", "n", share.alias("share"), "rmse", "rmse_mean_only"
    )


def evaluate_calibration(
    train: DataFrame, test: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Compare mean predicted and actual ratings per half-star prediction bucket.

    `band` is the bucket's lower bound. `rmse_clipped` is the RMSE after clipping predictions to
    the rating scale; the models themselves do not clip.
    """
    baseline = fit_baseline(train, [penalty])
    rating, pred = col("rating"), col("pred")
    clipped_pred = greatest(lit(min(RATING_SCALE)), least(lit(max(RATING_SCALE)), pred))
    return (
        baseline.predict(filter_valid_ratings(test), penalty)
        .dropna(subset="pred")
        .groupBy((floor(2 * (pred + FLOAT_TOLERANCE)) / 2).alias("band"))
        .agg(
            F.count("*").alias("n_scored"),
            avg(pred).alias("mean_pred"),
            avg(rating).alias("mean_rating"),
            root_mean_square(rating - pred).alias("rmse"),
            root_mean_square(rating - clipped_pred).alias("rmse_clipped"),
        )
    )


def absolute_error_quantiles(
    train: DataFrame,
    test: DataFrame,
    probabilities: Sequence[float] = ERROR_QUANTILES,
    penalty: float = DEFAULT_PENALTY,
    accuracy: int = 10_000,
) -> DataFrame:
    """Return `n_scored` and the approximate `abs_error` quantile for each probability `p`.

    The relative rank error is at most 1 / `accuracy`.
    """
    baseline = fit_baseline(train, [penalty])
    quantiles = percentile_approx(
        F.abs(baseline.error(penalty)), list(probabilities), accuracy
    )
    return summary_rows(
        baseline.attach_known(filter_valid_ratings(test)),
        (
            struct_of(p=p, n_scored=F.count("*"), abs_error=quantiles[index])
            for index, p in enumerate(probabilities)
        ),
    )


def _floor_power_of_two(count: str) -> Column:
    """Round the `count` column down to a power of two.

    Uses the bit length because floating-point log2 can be slightly low at exact powers of two.
    """
    return F.pow(2.0, length(F.bin(count)) - 1).cast("long")
