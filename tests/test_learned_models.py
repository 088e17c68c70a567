"""Check models that have no SQL reference against dense linear algebra or by held-out accuracy."""

import numpy as np
import pandas as pd
import pytest

from starcast.models import queries
from starcast.models.cells import distinct_pairs
from starcast.models.joint import fit_joint_model
from starcast.sources.tables import PAIR_KEYS, Tables
from tests.datasets import write_tables
from tests.support import (
    build_genre_indicators,
    read_finite_ratings,
    read_table,
    rmse,
    with_baseline,
)

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["sample_dir", "odd_dir"], indirect=True
)


def get_predictable_pairs(data_dir):
    """Return the distinct test pairs a model must predict, with their baseline predictions."""
    pairs = read_table(data_dir, "probe_ratings")[PAIR_KEYS].drop_duplicates()
    return with_baseline(read_finite_ratings(data_dir), pairs.sort_values(PAIR_KEYS))


def collect_predictions(pairs, predictions_df):
    actual = predictions_df.toPandas().sort_values(PAIR_KEYS, ignore_index=True)
    assert list(actual.columns) == [*PAIR_KEYS, "pred"]
    assert actual[PAIR_KEYS].equals(pairs[PAIR_KEYS])
    assert np.isfinite(actual.pred).all()
    return actual.pred.to_numpy()


def solve_ridge(design, target, penalty):
    return np.linalg.solve(
        design.T @ design + penalty * np.eye(design.shape[1]), design.T @ target
    )


def one_hot_encode_ids(train, df):
    indicators = [
        df[[key]].to_numpy() == np.unique(train[key]) for key in ("movie_id", "user_id")
    ]
    return np.hstack(indicators).astype(float)


def reference_genre_predictions(data_dir, pairs):
    def build_design_matrix(df):
        return np.hstack(
            [
                one_hot_encode_ids(train, df),
                build_genre_indicators(data_dir, df.movie_id),
            ]
        )

    train = read_finite_ratings(data_dir)
    mean = train.rating.mean()
    return mean + build_design_matrix(pairs) @ solve_ridge(
        build_design_matrix(train), train.rating - mean, 4.75
    )


@parametrize_datasets
def test_joint_effects_match_ridge_solution(spark, data_dir):
    train = read_finite_ratings(data_dir)
    design = one_hot_encode_ids(train, train)
    mean = train.rating.mean()
    actual = (
        queries.joint_ridge_effects(spark, data_dir)
        .toPandas()
        .sort_values(["kind", "id"])
    )
    assert list(actual.n) == list(design.sum(axis=0))
    expected = mean + solve_ridge(design, train.rating - mean, 4.75)
    np.testing.assert_allclose(actual.adjusted_mean, expected, rtol=0, atol=1e-3)
    np.testing.assert_allclose(actual.adjusted_mean, expected, rtol=1e-3)


def test_adjusted_means_near_zero_keep_relative_accuracy(spark, odd_dir, tmp_path):
    train = read_finite_ratings(odd_dir).assign(
        rating=lambda df: (df.rating - 3) / 100, rated_at=0
    )
    data_dir = write_tables(tmp_path, ratings=list(train.itertuples(index=False)))
    mean = train.rating.mean()
    expected = mean + solve_ridge(
        one_hot_encode_ids(train, train), train.rating - mean, 4.75
    )
    actual = (
        queries.joint_ridge_effects(spark, data_dir)
        .toPandas()
        .sort_values(["kind", "id"])
    )
    np.testing.assert_allclose(actual.adjusted_mean, expected, rtol=1e-3)


@parametrize_datasets
def test_joint_genre_model_matches_ridge_solution(spark, data_dir):
    pairs = get_predictable_pairs(data_dir)
    actual = collect_predictions(pairs, queries.joint_genre_model(spark, data_dir))
    np.testing.assert_allclose(
        actual, reference_genre_predictions(data_dir, pairs), rtol=0, atol=2e-3
    )


def test_genre_vocabulary_too_large_to_collect_uses_distributed_solver(spark, tmp_path):
    rows = [
        (1, 1, 5.0, 0),
        (1, 2, 2.0, 0),
        (1, 3, 4.5, 0),
        (1, 3, 3.0, 0),
        (1, 4, 1.0, 0),
    ]
    movies = [(1, None, "War|Drama"), (2, None, "Drama"), (3, None, "War")]
    data_dir = write_tables(tmp_path, ratings=rows, probe_ratings=rows, movies=movies)
    tables = Tables(spark, data_dir)
    pairs = get_predictable_pairs(data_dir)
    model = fit_joint_model(
        tables.ratings, tables.movies, tolerance=1e-6, max_dense_genres=0
    )
    actual = collect_predictions(
        pairs, model.score(distinct_pairs(tables.probe)).drop("status")
    )
    np.testing.assert_allclose(
        actual, reference_genre_predictions(data_dir, pairs), rtol=1e-6
    )


def build_blend_inputs(data_dir, table):
    train = read_finite_ratings(data_dir)
    scored = with_baseline(train, read_finite_ratings(data_dir, table))
    means = [
        scored[key].map(train.groupby(key).rating.mean())
        for key in ("movie_id", "user_id")
    ]
    return (
        np.column_stack([scored.base, *means, np.ones(len(scored))]),
        scored.rating.to_numpy(),
    )


def check_linear_blend(spark, data_dir):
    def compute_rmses(design, ratings):
        predictions = np.column_stack([design[:, :3], design @ weights])
        return np.sqrt(((predictions - ratings[:, None]) ** 2).mean(axis=0))

    probe, holdout = (
        build_blend_inputs(data_dir, t) for t in ("probe_ratings", "holdout_ratings")
    )
    weights = np.linalg.lstsq(*probe, rcond=1e-10)[0]
    actual = queries.blend_linear(spark, data_dir).toPandas().set_index("model")
    actual = actual.loc[["baseline", "movie_mean", "user_mean", "blend"]]
    assert (actual.n_scored == len(holdout[1])).all()
    np.testing.assert_allclose(actual.weight, weights, rtol=1e-7)
    np.testing.assert_allclose(actual.probe_rmse, compute_rmses(*probe), rtol=1e-9)
    np.testing.assert_allclose(actual.holdout_rmse, compute_rmses(*holdout), rtol=1e-9)


@parametrize_datasets
def test_linear_blend_matches_least_squares(spark, data_dir):
    check_linear_blend(spark, data_dir)


def test_collinear_predictors_get_minimum_norm_weights(spark, tmp_path):
    single_user_ratings = [(1, movie, movie / 2, 0) for movie in range(1, 9)]
    probe = [(1, movie, 1.0 + movie % 3, 0) for movie in range(1, 9)]
    tables = {
        "ratings": single_user_ratings,
        "probe_ratings": probe,
        "holdout_ratings": probe[:3],
    }
    check_linear_blend(spark, write_tables(tmp_path, **tables))


@pytest.mark.parametrize("data_dir", ["sample_dir", "larger_sample_dir"], indirect=True)
def test_boosted_trees_learn_without_overfitting(spark, data_dir):
    predictions = queries.blend_boosted_trees(spark, data_dir).toPandas()
    rmse_ratios = {}
    for source, source_predictions in predictions.groupby("source"):
        baseline = with_baseline(
            read_finite_ratings(data_dir), read_finite_ratings(data_dir, source)
        )
        assert len(source_predictions) == len(baseline[PAIR_KEYS].drop_duplicates())
        scored = pd.merge(baseline, source_predictions, how="left")
        rmse_ratios[source] = rmse(scored, "pred") / rmse(scored, "base")
    assert rmse_ratios["probe_ratings"] < 1
    assert rmse_ratios["holdout_ratings"] < 1.02


def test_linear_blend_returns_zero_weights_and_null_rmse_for_empty_input(
    spark, empty_dir
):
    rows = queries.blend_linear(spark, empty_dir).collect()
    assert [row[1:] for row in rows] == [(0.0, 0, None, None)] * 4
