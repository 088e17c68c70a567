"""Queries that compute effect tables and predictions from a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from starcast.evaluation.tuning import (
    BASELINE_GRID,
    tune,
    fit_tuned_baseline,
    fit_tuned_rate_model,
)
from starcast.functions.ratings import filter_valid_ratings
from starcast.models.audiences import fit_audience_regression
from starcast.models.baseline import (
    DEFAULT_PENALTY,
    fit_baseline,
    fit_movie_effects,
    mean_column,
    movie_effect,
    movie_totals,
    user_effect,
)
from starcast.models.blends import fit_boosted_blend, linear_blend_report
from starcast.models.cells import distinct_pairs
from starcast.models.genre import (
    add_genre_effects,
    fit_genre_model,
    genre_effect,
    genre_offset,
    genre_feature,
    filter_rows_with_genres,
)
from starcast.models.implicit_offsets import fit_implicit_offsets
from starcast.models.joint import fit_joint_model
from starcast.models.rate import DEFAULT_RATE_PENALTY, fit_rate_model, rate_effect
from starcast.operators.reshape import union_with_label
from starcast.sources.store import open_output
from starcast.sources.tables import PAIR_KEYS, Tables

UNREGULARISED_AND_DEFAULT_PENALTIES = (0.0, DEFAULT_PENALTY)

# A user effect smaller than this is rounding noise and is reported as 0.
NEGLIGIBLE_EFFECT = 1e-9


def movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each movie's deviation from the mean rating, with and without regularisation."""
    totals = movie_totals(Tables(spark, data_dir).ratings)
    movies, mean = fit_movie_effects(totals, UNREGULARISED_AND_DEFAULT_PENALTIES)
    return movies.select(
        "movie_id",
        col("movie_n").alias("n"),
        mean_column(mean).alias("mu"),
        movie_effect(0).alias("b_i"),
        movie_effect(DEFAULT_PENALTY).alias("b_i_reg"),
    )


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's rating bias net of movie effects, with and without regularisation."""

    def zero_if_negligible(effect: Column) -> Column:
        return when(F.abs(effect) < NEGLIGIBLE_EFFECT, 0.0).otherwise(effect)

    return fit_baseline(
        Tables(spark, data_dir).ratings, UNREGULARISED_AND_DEFAULT_PENALTIES
    ).users.select(
        "user_id",
        col("user_n").alias("n"),
        zero_if_negligible(user_effect(0)).alias("b_u"),
        zero_if_negligible(user_effect(DEFAULT_PENALTY)).alias("b_u_reg"),
    )


def genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate genre effects on the unregularised baseline, with and without regularisation."""
    tables = Tables(spark, data_dir)
    return fit_genre_model(
        tables.ratings, tables.movies, UNREGULARISED_AND_DEFAULT_PENALTIES
    ).genres.select(
        "genre",
        "n",
        genre_effect(0).alias("beta"),
        genre_effect(DEFAULT_PENALTY).alias("beta_reg"),
    )


def genre_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the genre effects of each genre combination, with and without regularisation."""
    tables = Tables(spark, data_dir)
    return fit_genre_model(
        tables.ratings, tables.movies, UNREGULARISED_AND_DEFAULT_PENALTIES
    ).offsets.select(
        "genres",
        "n_genres",
        genre_offset(0).alias("sum_beta"),
        genre_offset(DEFAULT_PENALTY).alias("sum_beta_reg"),
    )


def genre_indicator_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each genre combination's unregularised effects into one column per standard genre."""
    tables = Tables(spark, data_dir)
    return fit_genre_model(tables.ratings, tables.movies, [0.0]).indicator_matrix(0.0)


def rate_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's popularity bucket effect, with and without regularisation."""
    tables = Tables(spark, data_dir)
    return fit_rate_model(
        tables.ratings, tables.movies, [0.0, DEFAULT_RATE_PENALTY]
    ).movies.select(
        "movie_id",
        "bucket",
        "n_bucket",
        rate_effect(0).alias("b_y"),
        rate_effect(DEFAULT_RATE_PENALTY).alias("b_y_reg"),
    )


def joint_ridge_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjusted mean rating of each movie and user from a joint ridge fit."""
    model = fit_joint_model(Tables(spark, data_dir).ratings)
    adjusted_mean = (mean_column(model.mean) + col("effect")).alias("adjusted_mean")
    return (
        model.coefficients()
        .filter("kind != 'mean'")
        .select("kind", "id", "n", adjusted_mean)
    )


def predict_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the test ratings from the mean and unregularised movie and user effects."""
    tables = Tables(spark, data_dir)
    return fit_baseline(tables.ratings, [0.0]).predict(tables.probe, 0.0)


def predict_baseline_reg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the test ratings from movie and user effects with the tuned penalty."""
    tables = Tables(spark, data_dir)
    return fit_tuned_baseline(tables.ratings, tables.probe).predict(tables.probe)


def predict_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the test ratings of movies with genres from the unregularised genre model."""
    tables = Tables(spark, data_dir)
    model = fit_genre_model(tables.ratings, tables.movies, [0.0])
    return model.predict(filter_rows_with_genres(tables.probe, tables.movies), 0.0)


def predict_genre_reg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict like `predict_genre`, regularising genre effects with the tuned baseline penalty."""
    tables = Tables(spark, data_dir)
    baseline = fit_baseline(
        tables.ratings, [0.0, *BASELINE_GRID], tables.movies, [genre_feature()]
    )
    penalty = tune(baseline, tables.probe, BASELINE_GRID).penalty
    rows = filter_rows_with_genres(tables.probe, tables.movies).withColumn(
        "lam", lit(penalty)
    )
    return add_genre_effects(baseline, tables.ratings, [penalty]).predict(rows, penalty)


def predict_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the test ratings from unregularised movie, user and popularity effects."""
    tables = Tables(spark, data_dir)
    return fit_rate_model(tables.ratings, tables.movies, [0.0]).predict(
        tables.probe, 0.0
    )


def predict_rate_reg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the test ratings from movie, user and popularity effects with the tuned penalty."""
    tables = Tables(spark, data_dir)
    return fit_tuned_rate_model(tables.ratings, tables.probe, tables.movies).predict(
        tables.probe
    )


def joint_genre_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the known test pairs from jointly fitted movie, user and genre effects."""
    tables = Tables(spark, data_dir)
    scored = fit_joint_model(tables.ratings, tables.movies).score(
        distinct_pairs(tables.probe)
    )
    return scored.filter("status = 'scored'").drop("status")


def movie_centric_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the known test pairs with a per-movie ridge regression on user preferences."""
    tables = Tables(spark, data_dir)
    model = fit_audience_regression(tables.ratings, tables.movies)
    return model.predict(distinct_pairs(tables.probe))


def predict_implicit_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the known test pairs from implicit and explicit feedback on related movies."""
    tables = Tables(spark, data_dir)
    return fit_implicit_offsets(tables.ratings).predict(distinct_pairs(tables.probe))


def blend_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares blend of three predictors on the test set; evaluate on the hold-out."""
    tables = Tables(spark, data_dir)
    return linear_blend_report(
        fit_baseline(tables.ratings), tables.probe, tables.holdout
    )


def blend_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a boosted-tree blend on the test set and predict the test and hold-out pairs."""
    tables = Tables(spark, data_dir)
    sources = {"probe_ratings": tables.probe, "holdout_ratings": tables.holdout}
    pairs = union_with_label(
        {
            name: distinct_pairs(filter_valid_ratings(rows))
            for name, rows in sources.items()
        },
        "source",
    )
    return fit_boosted_blend(fit_baseline(tables.ratings), tables.probe).predict(pairs)
