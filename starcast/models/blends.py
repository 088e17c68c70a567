"""Ensemble models that blend simple predictors, trained on held-out ratings."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from starcast.functions.numbers import root_mean_square
from starcast.functions.ratings import filter_valid_ratings
from starcast.models.baseline import Baseline
from starcast.operators.reshape import struct_of, union_with_label, summary_rows
from starcast.sources.scratch import materialise_with_aggregates

# Singular values of the normal equations below this fraction of the largest are treated as zero.
COLLINEARITY_TOLERANCE = 1e-12


def simple_predictors(baseline: Baseline) -> dict[str, Column]:
    """Return the baseline, movie mean and user mean predictors for `Baseline.attach` output."""
    return {
        "baseline": baseline.prediction(baseline.penalties[0]),
        "movie_mean": col("movie_total") / col("movie_n"),
        "user_mean": col("user_total") / col("user_n"),
    }


def linear_blend_report(
    baseline: Baseline, test: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Fit a least-squares blend on `test`, and report its and each predictor's RMSE on both sets.

    `weight` is the predictor's coefficient, or the intercept in the `blend` row.
    """
    predictors = simple_predictors(baseline)
    rating = col("rating")
    is_test = col("source") == "test"
    intercept, *slopes = _solve_least_squares(
        baseline.attach_known(filter_valid_ratings(test)),
        [lit(1.0), *predictors.values()],
        rating,
    )
    weights = {**dict(zip(predictors, slopes)), "blend": intercept}
    predictors["blend"] = sum(
        (weights[name] * x for name, x in predictors.items()), intercept
    )
    return summary_rows(
        baseline.attach_known(
            filter_valid_ratings(
                union_with_label({"test": test, "holdout": holdout}, "source")
            )
        ),
        (
            struct_of(
                model=name,
                weight=weights[name],
                n_scored=count_if(~is_test),
                probe_rmse=root_mean_square(when(is_test, rating - pred)),
                holdout_rmse=root_mean_square(when(~is_test, rating - pred)),
            )
            for name, pred in predictors.items()
        ),
    )


def _solve_least_squares(
    df: DataFrame, features: list[Column], target: Column
) -> list[float]:
    """Aggregate the normal equations in Spark and return their minimum-norm solution."""
    sums = df.agg(
        *(zeroifnull(F.sum(x * y)) for x in features for y in (*features, target))
    )
    equations = np.reshape(sums.first(), (len(features), -1))
    return np.linalg.lstsq(
        equations[:, :-1], equations[:, -1], rcond=COLLINEARITY_TOLERANCE
    )[0].tolist()


@dataclass(frozen=True)
class BoostedBlend:
    """A baseline corrected by gradient-boosted trees. `trees` is None without training examples."""

    baseline: Baseline
    trees: GBTRegressionModel | None

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `pred` column, dropping rows with an unknown user or movie."""
        known_df = self.baseline.attach_known(df)
        pred = simple_predictors(self.baseline)["baseline"]
        if self.trees is not None:
            features = _tree_features(self.baseline)
            known_df = self.trees.transform(
                _assemble_features(known_df.withColumns(features), list(features))
            )
            pred += col("correction")
        return known_df.select(*df.columns, pred.alias("pred"))


def fit_boosted_blend(
    baseline: Baseline,
    test: DataFrame,
    n_trees: int = 8,
    max_depth: int = 3,
    seed: int = 1,
) -> BoostedBlend:
    """Fit trees to the baseline residuals on `test`, using simple predictors and rating counts."""
    features = _tree_features(baseline)
    examples, stats = materialise_with_aggregates(
        baseline.attach_known(filter_valid_ratings(test))
        .withColumns({**features, "error": baseline.error(baseline.penalties[0])})
        .select(*features, "error"),
        n=count("*"),
    )
    if not stats["n"]:
        return BoostedBlend(baseline, None)
    regressor = GBTRegressor(
        labelCol="error",
        predictionCol="correction",
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=0.2,
        # Residuals are mostly noise, so use a large minimum leaf size that grows with the data.
        minInstancesPerNode=int(3 * stats["n"] ** 0.5),
        seed=seed,
    )
    return BoostedBlend(
        baseline, regressor.fit(_assemble_features(examples, list(features)))
    )


def _tree_features(baseline: Baseline) -> dict[str, Column]:
    """Return features in single precision, so summation order cannot move one across a split."""
    rating_counts = {"movie_n": col("movie_n"), "user_n": col("user_n")}
    columns = {**simple_predictors(baseline), **rating_counts}
    return {f"feature_{name}": column.cast("float") for name, column in columns.items()}


def _assemble_features(df: DataFrame, input_cols: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=input_cols, outputCol="features").transform(df)
