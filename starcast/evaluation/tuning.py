"""Tune the regularisation penalty on held-out ratings, scoring a whole grid in a single scan."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import Generic, TypeVar

import numpy as np
from numpy.polynomial import Chebyshev
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, when

from starcast.functions.numbers import root_mean_square
from starcast.functions.popularity import AS_OF_YEAR
from starcast.functions.ratings import filter_valid_ratings
from starcast.models.baseline import (
    AdditiveModel,
    Baseline,
    fit_baseline,
    fit_from_totals,
    movie_effect,
    user_effect,
)
from starcast.models.rate import RateModel, fit_rate_model
from starcast.operators.reshape import ranked_summary_rows, struct_of
from starcast.sources.tables import PAIR_KEYS

# Default penalty grids for each model.
BASELINE_GRID = (4.75, 4.77, 4.79, 4.81, 4.83, 4.85)
THREE_EFFECT_GRID = (4.0, 4.2, 4.4, 4.6, 4.8, 5.0)
TWO_WAY_GRID = (0.0, 2.0, 4.0, 6.0, 8.0, 10.0)

Model = TypeVar("Model", bound=AdditiveModel)


@dataclass(frozen=True)
class TuningResult(Generic[Model]):
    """A fitted model, its tuning curve, and the penalty with the lowest RMSE."""

    model: Model
    curve: DataFrame
    penalty: float

    def predict(self, df: DataFrame) -> DataFrame:
        """Return `df` with the selected penalty as `lam` and the prediction as `pred`."""
        penalty_col = {"lam": lit(self.penalty)}
        predictions_df = self.model.predict(df, self.penalty).withColumns(penalty_col)
        return predictions_df.select(*df.withColumns(penalty_col).columns, "pred")


def compute_tuning_curve(
    model: AdditiveModel, test_df: DataFrame, grid: Iterable[float] | None = None
) -> DataFrame:
    """Return `lam`, `n_scored`, `rmse` and `is_best` per penalty. Ties go to the smaller one."""
    candidates = (({"lam": float(p)}, model.error(p)) for p in grid or model.penalties)
    return _score_candidates(model.attach(filter_valid_ratings(test_df)), candidates)


def tune(
    model: Model, test_df: DataFrame, grid: Iterable[float] | None = None
) -> TuningResult[Model]:
    """Compute the tuning curve, one row per penalty, and select the best penalty."""
    curve = compute_tuning_curve(model, test_df, grid).toArrow()
    best_penalty = curve.filter(curve["is_best"])["lam"][0].as_py()
    return TuningResult(
        model, test_df.sparkSession.createDataFrame(curve), best_penalty
    )


def fit_tuned_baseline(
    train_df: DataFrame, test_df: DataFrame, grid: Iterable[float] = BASELINE_GRID
) -> TuningResult[Baseline]:
    """Fit the movie and user effects model and tune its penalty."""
    return tune(fit_baseline(train_df, grid), test_df)


def fit_tuned_rate_model(
    train_df: DataFrame,
    test_df: DataFrame,
    movies: DataFrame,
    grid: Iterable[float] = THREE_EFFECT_GRID,
    as_of_year: int = AS_OF_YEAR,
) -> TuningResult[RateModel]:
    """Fit the movie, user and popularity effects model and tune its penalty."""
    return tune(fit_rate_model(train_df, movies, grid, as_of_year), test_df)


def compute_two_way_curve(
    train_df: DataFrame,
    test_df: DataFrame,
    movie_grid: Sequence[float] = TWO_WAY_GRID,
    user_grid: Sequence[float] = TWO_WAY_GRID,
) -> DataFrame:
    """Compute the tuning curve over every combination of `lam_movie` and `lam_user`.

    The user penalty only changes a denominator, so one fit per movie penalty is enough.
    """
    baseline = fit_baseline(train_df, movie_grid)
    user_n = col("user_n")
    residuals = {p: col("rating") - baseline.mu - movie_effect(p) for p in movie_grid}
    user_totals = {p: user_effect(p) * (user_n + p) for p in movie_grid}
    candidates = (
        (
            {"lam_movie": float(m), "lam_user": float(u)},
            residuals[m] - user_totals[m] / (user_n + u),
        )
        for m, u in product(movie_grid, user_grid)
    )
    return _score_candidates(
        baseline.attach_known(filter_valid_ratings(test_df)), candidates
    )


def search_penalty(
    train_df: DataFrame,
    test_df: DataFrame,
    low: float = 0.0,
    high: float = 20.0,
    n_nodes: int = 13,
) -> DataFrame:
    """Find the best baseline penalty in [`low`, `high`] and return `n_scored`, `lam` and `rmse`.

    The MSE is a very smooth function of log(1 + penalty). Interpolating it at a few Chebyshev
    nodes, all evaluated from one fit, is accurate to about eight digits. The search therefore
    needs one sweep instead of a fit per step, and finds the global minimum. The reported RMSE
    comes from refitting at the selected penalty.
    """
    test_df = test_df.select(*PAIR_KEYS, "rating")
    log_bounds = np.log1p([low, high])
    log_nodes = np.interp(
        np.polynomial.chebyshev.chebpts2(n_nodes), [-1, 1], log_bounds
    )
    sweep = fit_tuned_baseline(train_df, test_df, np.expm1(log_nodes).tolist())
    curve = sweep.curve.collect()

    best_lam = low
    if curve[0].n_scored:
        mse_values = [row.rmse**2 for row in curve]
        mse_poly = Chebyshev.fit(
            np.log1p([row.lam for row in curve]), mse_values, len(curve) - 1
        )
        log_grid = np.linspace(*log_bounds, 100_001)
        best_lam = float(
            np.clip(np.expm1(log_grid[np.argmin(mse_poly(log_grid))]), low, high)
        )

    totals_df = sweep.model.movies.select("movie_id", "movie_n", "movie_total")
    result_df = compute_tuning_curve(
        fit_from_totals(train_df, totals_df, [best_lam], blocks=sweep.model.blocks),
        test_df,
    )
    return result_df.select(
        "n_scored", when(col("n_scored") > 0, best_lam).alias("lam"), "rmse"
    )


def _score_candidates(
    joined_df: DataFrame, candidates: Iterable[tuple[Mapping[str, float], Column]]
) -> DataFrame:
    """Compute each (hyperparameters, error) candidate's RMSE. All must score the same rows."""
    params, errors = zip(*candidates)
    error_cols = [f"error_{index}" for index in range(len(errors))]
    n_scored = count(error_cols[0])
    scores = [root_mean_square(col(name)) for name in error_cols]
    ranked_df = ranked_summary_rows(
        joined_df.select(*errors).toDF(*error_cols),
        (
            (rmse, struct_of(**p, n_scored=n_scored, rmse=rmse))
            for p, rmse in zip(params, scores)
        ),
    )
    return ranked_df.withColumn("is_best", col("rank") == 1).drop("rank")
