"""Model evaluation metrics, leakage checks, significance tests and confidence intervals."""

from __future__ import annotations

import math
from functools import partial
from itertools import accumulate, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    sqrt,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from starcast.functions.numbers import Z_95, root_mean_square, standard_error
from starcast.functions.ratings import filter_valid_ratings
from starcast.models.baseline import (
    DEFAULT_PENALTY,
    AdditiveModel,
    fit_baseline,
    movie_effect,
    user_effect,
)
from starcast.models.rate import RateModel, rate_effect
from starcast.operators.reshape import struct_of, union_with_label, summary_rows
from starcast.session import run_concurrently


def score(model: AdditiveModel, ratings: DataFrame, penalty: float) -> DataFrame:
    """Evaluate `model` on `ratings` and return the metrics from `summarize_errors`."""
    return summarize_errors(model.attach(ratings), model.error(penalty))


def summarize_errors(df: DataFrame, error: Column) -> DataFrame:
    """Return a single row with `n_scored`, `n_unscored` and `rmse`.

    Rows with a null error (missing rating or prediction) are counted as unscored rather than
    silently dropped.
    """
    return df.agg(
        count(error).alias("n_scored"),
        count_if(error.isNull()).alias("n_unscored"),
        root_mean_square(error).alias("rmse"),
    )


def check_target_leakage(
    model: RateModel, sources: dict[str, DataFrame], penalty: float
) -> DataFrame:
    """Return the actual `rmse` and the `magnitude` (RMS of the summed effects) per source.

    If a prediction mistakenly adds the effects to the true rating instead of the global mean, its
    RMSE equals the magnitude. A score that matches the magnitude therefore indicates target leakage.
    """
    total_effect = movie_effect(penalty) + user_effect(penalty) + rate_effect(penalty)

    def build_source_metrics(source: str) -> Column:
        when_source = partial(when, col("source") == source)
        return struct_of(
            source=source,
            lam=penalty,
            n_scored=count(when_source(total_effect)),
            magnitude=root_mean_square(when_source(total_effect)),
            rmse=root_mean_square(when_source(model.error(penalty))),
        )

    return summary_rows(
        model.attach(filter_valid_ratings(union_with_label(sources, "source"))),
        map(build_source_metrics, sources),
    )


def evaluate_refit_gain(
    train: DataFrame,
    test: DataFrame,
    holdout: DataFrame,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Compare holdout coverage and RMSE of baselines fitted on `train` and on `train` plus `test`.

    `rmse_common` covers only the rows scored by both fits, so it is directly comparable.
    """
    training_sets = {"train": train, "development": train.unionByName(test)}
    baselines = run_concurrently(
        train.sparkSession,
        (partial(fit_baseline, df, [penalty]) for df in training_sets.values()),
    )
    scored = filter_valid_ratings(holdout)
    for name, baseline in zip(training_sets, baselines):
        error = baseline.error(penalty).alias(name)
        scored = baseline.attach(scored).select(*scored.columns, error)
    return summary_rows(
        scored,
        (
            struct_of(
                fitted_on=name,
                n_scored=count(name),
                n_unscored=count_if(isnull(name)),
                rmse=root_mean_square(col(name)),
                rmse_common=root_mean_square(when(isnotnull("train"), col(name))),
            )
            for name in training_sets
        ),
    )


def run_paired_comparisons(
    train: DataFrame,
    test: DataFrame,
    penalty: float = DEFAULT_PENALTY,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Compare five nested models pairwise by mean difference in squared error on the same rows.

    `better` names the model with the lower error if the difference exceeds `z_threshold` standard
    errors, and is null otherwise.
    """
    baseline = fit_baseline(train, [0.0, penalty])
    predictions = {
        "mean": baseline.mu,
        "movie": baseline.mu + movie_effect(0),
        "movie_reg": baseline.mu + movie_effect(penalty),
        "baseline": baseline.prediction(0),
        "baseline_reg": baseline.prediction(penalty),
    }
    squared_errors = baseline.attach_known(filter_valid_ratings(test)).select(
        *(
            ((col("rating") - pred) ** 2).alias(name)
            for name, pred in predictions.items()
        )
    )

    def compare_pair(a: str, b: str) -> Column:
        difference = col(a) - col(b)
        mean = avg(difference)
        se = standard_error(difference)
        better = when(mean < -z_threshold * se, a).when(mean > z_threshold * se, b)
        return struct_of(
            model_a=a, model_b=b, n=count("*"), mean_diff=mean, se=se, better=better
        )

    return summary_rows(
        squared_errors,
        (compare_pair(*pair) for pair in combinations(sorted(predictions), 2)),
    )


def bootstrap_interval(
    model: AdditiveModel,
    ratings: DataFrame,
    penalty: float,
    num_resamples: int = 200,
    seed: int = 1,
) -> DataFrame:
    """Return `n_scored`, `n_users`, `rmse`, its standard error `se` and a 95% CI in a single row.

    Resamples users rather than rows because each user's errors are correlated. Uses the Poisson
    bootstrap: a user's weight in each resample is derived from a hash, so all resamples are
    aggregated in one pass without reshuffling users.
    """
    error = model.error(penalty)
    resample = col("resample")
    is_original = resample == 0
    weight = when(is_original, 1).otherwise(
        _poisson_from_hash(xxhash64(lit(seed), resample, "user_id"))
    )
    weighted_n = F.sum(col("times") * col("n"))
    weighted_sse = F.sum(col("times") * col("squares"))
    resample_metrics = (
        model.attach(filter_valid_ratings(ratings))
        .filter(error.isNotNull())
        .groupBy("user_id")
        .agg(count("*").alias("n"), F.sum(error * error).alias("squares"))
        .withColumn("resample", explode(sequence(lit(0), lit(num_resamples))))
        .withColumn("times", weight)
        .groupBy("resample")
        .agg(
            weighted_n.alias("n_scored"),
            F.sum("times").alias("n_users"),
            sqrt(try_divide(weighted_sse, weighted_n)).alias("rmse"),
        )
    )

    def get_original_metric(name: str) -> Column:
        return F.max(when(is_original, col(name)))

    rmse = get_original_metric("rmse")
    se = stddev_samp(when(~is_original, col("rmse")))
    return resample_metrics.agg(
        zeroifnull(get_original_metric("n_scored")).alias("n_scored"),
        zeroifnull(get_original_metric("n_users")).alias("n_users"),
        rmse.alias("rmse"),
        se.alias("se"),
        (rmse - Z_95 * se).alias("lo"),
        (rmse + Z_95 * se).alias("hi"),
    )


def _poisson_from_hash(hash_col: Column) -> Column:
    """Map a 64-bit hash to a Poisson(1) sample using inverse transform sampling."""
    uniform = hash_col / 2.0**64 + 0.5
    cdf = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))
    sample = when(uniform < cdf[0], 0)
    for k, bound in enumerate(cdf[1:], start=1):
        sample = sample.when(uniform < bound, k)
    return sample.otherwise(len(cdf))
