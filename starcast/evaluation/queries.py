"""Tuning and evaluation queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.evaluation import breakdowns, folds, scores, tuning
from starcast.models.baseline import DEFAULT_PENALTY, fit_baseline
from starcast.models.genre import fit_genre_model
from starcast.models.rate import fit_rate_model
from starcast.sources.tables import Tables


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unregularized baseline's test RMSE and its scored and unscored row counts."""
    tables = Tables(spark, data_dir)
    return scores.score(fit_baseline(tables.ratings, [0.0]), tables.probe, 0.0)


def tune_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of the movie and user model over its penalty grid."""
    tables = Tables(spark, data_dir)
    return tuning.compute_tuning_curve(
        fit_baseline(tables.ratings, tuning.BASELINE_GRID), tables.probe
    )


def tune_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of the movie, user and popularity model over its penalty grid."""
    tables = Tables(spark, data_dir)
    model = fit_rate_model(tables.ratings, tables.movies, tuning.THREE_EFFECT_GRID)
    return tuning.compute_tuning_curve(model, tables.probe)


def tune_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the genre model's test RMSE over a grid, with one penalty shared by all effects."""
    tables = Tables(spark, data_dir)
    model = fit_genre_model(
        tables.ratings, tables.movies, tuning.THREE_EFFECT_GRID, shrink_baseline=True
    )
    return tuning.compute_tuning_curve(model, tables.probe)


def tune_separate_lambdas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over separate movie and user penalties."""
    tables = Tables(spark, data_dir)
    return tuning.compute_two_way_curve(tables.ratings, tables.probe)


def search_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the baseline's best penalty between 0 and 20 without a predefined grid."""
    tables = Tables(spark, data_dir)
    return tuning.search_penalty(tables.ratings, tables.probe)


def cross_validate_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the baseline's penalty by five-fold cross-validation."""
    return folds.cross_validate(Tables(spark, data_dir).ratings)


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline by predicting each year from all earlier years."""
    return folds.backtest_by_year(Tables(spark, data_dir).ratings)


def effect_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the final model's RMSE with the value that target leakage would produce."""
    tables = Tables(spark, data_dir)
    tuned = tuning.fit_tuned_rate_model(tables.ratings, tables.probe, tables.movies)
    sources = {"probe_ratings": tables.probe, "holdout_ratings": tables.holdout}
    return scores.check_target_leakage(tuned.model, sources, tuned.penalty)


def refit_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the holdout improvement from refitting on the combined train and test sets."""
    tables = Tables(spark, data_dir)
    return scores.evaluate_refit_gain(tables.ratings, tables.probe, tables.holdout)


def compare_models_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the pairwise differences between five nested models for statistical significance."""
    tables = Tables(spark, data_dir)
    return scores.run_paired_comparisons(tables.ratings, tables.probe)


def rmse_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 95% confidence interval for the baseline's holdout RMSE by resampling users."""
    tables = Tables(spark, data_dir)
    return scores.bootstrap_interval(
        fit_baseline(tables.ratings), tables.holdout, DEFAULT_PENALTY
    )


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare RMSE with and without regularization, by movie or user rating count."""
    tables = Tables(spark, data_dir)
    return breakdowns.evaluate_by_support(tables.ratings, tables.probe)


def error_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's bias, MAE and RMSE per genre."""
    tables = Tables(spark, data_dir)
    return breakdowns.evaluate_by_genre(tables.ratings, tables.probe, tables.movies)


def cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the share of holdout ratings with an unseen user or movie, and their RMSE."""
    tables = Tables(spark, data_dir)
    return breakdowns.evaluate_cold_start(tables.ratings, tables.holdout)


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check prediction calibration and the effect on RMSE of clipping to the rating scale."""
    tables = Tables(spark, data_dir)
    return breakdowns.evaluate_calibration(tables.ratings, tables.probe)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the baseline's absolute test errors."""
    tables = Tables(spark, data_dir)
    return breakdowns.absolute_error_quantiles(tables.ratings, tables.probe)
