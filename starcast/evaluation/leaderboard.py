"""Tune the six additive models and rank them on the same test set."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count

from starcast.evaluation.tuning import BASELINE_GRID, THREE_EFFECT_GRID
from starcast.functions.numbers import root_mean_square
from starcast.functions.popularity import AS_OF_YEAR
from starcast.functions.ratings import filter_valid_ratings
from starcast.models.baseline import AdditiveModel, fit_baseline
from starcast.models.genre import add_genre_effects, genre_feature
from starcast.models.rate import add_rate_effect, user_bucket_counts, bucket_feature
from starcast.session import run_concurrently
from starcast.sources.tables import PAIR_KEYS

MODEL_NAMES = ("baseline", "baseline_reg", "genre", "genre_reg", "rate", "rate_reg")

# RMSE is rounded to this many decimals for ranking; ties are broken by model name.
TIE_DECIMALS = 6

_SCORE_FIELDS = {"lam": pa.float64(), "n_scored": pa.int64(), "rmse": pa.float64()}
_CURVE_SCHEMA = pa.schema({**_SCORE_FIELDS, "is_best": pa.bool_()})
_RANKING_SCHEMA = pa.schema({"model": pa.string(), **_SCORE_FIELDS, "rank": pa.int32()})


@dataclass(frozen=True)
class Leaderboard:
    """Results of a model comparison.

    `entrants` maps each model name to its fitted model and penalty. `tables` holds `leaderboard`
    (`model`, `lam`, `n_scored`, `rmse`, `rank`) and the tuning curves `baseline_curve` and
    `rate_curve`.
    """

    entrants: Mapping[str, tuple[AdditiveModel, float]]
    tables: Mapping[str, DataFrame]


def rank_models(
    train: DataFrame,
    test: DataFrame,
    movies: DataFrame,
    baseline_grid: Sequence[float] = BASELINE_GRID,
    rate_grid: Sequence[float] = THREE_EFFECT_GRID,
    as_of_year: int = AS_OF_YEAR,
) -> Leaderboard:
    """Fit baseline, genre and rate models with and without regularization, and rank them on `test`.

    Scans `train` three times and `test` once. The regularized genre model reuses the baseline's
    best penalty for its genre effects. Genre models skip movies without genres, which is reflected
    in `n_scored`.
    """
    spark = train.sparkSession
    train, test = (df.select(*PAIR_KEYS, "rating") for df in (train, test))
    features = [bucket_feature(as_of_year), genre_feature()]
    penalties = [0.0, *baseline_grid, *rate_grid]
    baseline = fit_baseline(train, penalties, movies, features, [user_bucket_counts()])
    rate_model, genre_model = run_concurrently(
        spark,
        [
            lambda: add_rate_effect(baseline, [0.0, *rate_grid]),
            lambda: add_genre_effects(baseline, train, [0.0, *baseline_grid]),
        ],
    )
    models = {"baseline": baseline, "genre": genre_model, "rate": rate_model}
    grids = {"baseline": baseline_grid, "genre": baseline_grid, "rate": rate_grid}
    scores = _score_models(
        genre_model.attach_offsets(rate_model.attach(filter_valid_ratings(test))),
        models,
        grids,
    )

    def to_dataframe(rows: list[dict], schema: pa.Schema) -> DataFrame:
        return spark.createDataFrame(pa.Table.from_pylist(rows, schema)).coalesce(1)

    best_penalties, tables = {}, {}
    for family in ("baseline", "rate"):
        curve = [scores[family, p] for p in sorted(set(grids[family]))]
        best_penalties[family] = min(curve, key=_rmse_or_inf)["lam"]
        curve_rows = [
            point | {"is_best": point["lam"] == best_penalties[family]}
            for point in curve
        ]
        tables[f"{family}_curve"] = to_dataframe(curve_rows, _CURVE_SCHEMA)
    best_penalties["genre"] = best_penalties["baseline"]

    configs = {family: (family, 0.0) for family in models}
    configs |= {f"{family}_reg": (family, best_penalties[family]) for family in models}
    rows = [scores[config] | {"model": name} for name, config in configs.items()]
    rows.sort(key=lambda row: (round(_rmse_or_inf(row), TIE_DECIMALS), row["model"]))
    tables["leaderboard"] = to_dataframe(
        [row | {"rank": i} for i, row in enumerate(rows, 1)], _RANKING_SCHEMA
    )
    return Leaderboard(
        {name: (models[family], p) for name, (family, p) in configs.items()}, tables
    )


def _score_models(
    test_with_effects: DataFrame,
    models: Mapping[str, AdditiveModel],
    grids: Mapping[str, Sequence[float]],
) -> dict[tuple[str, float], dict]:
    """Compute `lam`, `n_scored` and `rmse` per model and penalty (including 0) in one pass."""
    candidates = [(family, float(p)) for family in models for p in (0, *grids[family])]
    error_cols = [f"error_{index}" for index in range(len(candidates))]
    errors = test_with_effects.select(
        *(models[family].error(p) for family, p in candidates)
    ).toDF(*error_cols)
    counts, rmses = errors.agg(
        array(*map(count, error_cols)),
        array(*(root_mean_square(col(name)) for name in error_cols)),
    ).first()
    return {
        (family, p): {"lam": p, "n_scored": n, "rmse": rmse}
        for (family, p), n, rmse in zip(candidates, counts, rmses)
    }


def _rmse_or_inf(score: dict) -> float:
    return math.inf if score["rmse"] is None else score["rmse"]
