"""Check implicit offsets and their regressions against brute force. All data is synthetic."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from starcast.models import queries
from starcast.sources.tables import PAIR_KEYS
from tests.datasets import write_tables
from tests.support import read_finite_ratings, read_table, with_baseline
from tests.test_learned_models import get_predictable_pairs, solve_ridge


def assert_equals_brute_force(result, data_dir, n_neighbours):
    train = with_baseline(read_finite_ratings(data_dir), read_finite_ratings(data_dir))
    train["error"] = train.rating - train.base
    mean_residuals = defaultdict(float, train.groupby(PAIR_KEYS).error.mean())
    viewers = (
        read_table(data_dir, "ratings").groupby("movie_id").user_id.agg(set).to_dict()
    )
    actual = result.toPandas().merge(
        get_predictable_pairs(data_dir), how="outer", validate="1:1"
    )

    def build_features(user, neighbours):
        seen = np.array([user in viewers[other] for other in neighbours], float)
        residuals = [mean_residuals[user, other] for other in neighbours]
        return np.append(seen, residuals) / np.sqrt(max(seen.sum(), 1))

    for movie, rows in actual.groupby("movie_id"):
        overlaps = (
            (-len(viewers[movie] & users), other) for other, users in viewers.items()
        )
        neighbours = [other for n, other in sorted(overlaps) if n and other != movie][
            :n_neighbours
        ]
        movie_train = train[train.movie_id == movie]
        train_features = np.array(
            [build_features(user, neighbours) for user in movie_train.user_id]
        )
        test_features = np.array(
            [build_features(user, neighbours) for user in rows.user_id]
        )
        assert (
            rows.n_seen.tolist()
            == (test_features[:, : len(neighbours)] > 0).sum(axis=1).tolist()
        )
        expected = rows.base + test_features @ solve_ridge(
            train_features, movie_train.error.to_numpy(), 20
        )
        np.testing.assert_allclose(rows.pred, expected, rtol=1e-10, equal_nan=False)


def test_predictions_match_brute_force(spark, sample_dir):
    assert_equals_brute_force(
        queries.predict_implicit_offsets(spark, sample_dir), sample_dir, 20
    )


def test_null_rating_counts_as_implicit_feedback(spark, tmp_path):
    """Viewers of movie 2 rate movie 1 highly. Users 100 and 101 differ only in viewing movie 2."""
    ratings = [(user, 1, 5.0 if user % 2 else 1.0, 0) for user in range(80)]
    ratings += [(user, 2, None, 0) for user in [*range(1, 80, 2), 101]]
    ratings += [(100, 3, 3.0, 0), (101, 3, 3.0, 0)]
    probe = [(100, 1, 5.0, 0), (101, 1, 1.0, 0), (101, 2, 1.0, 0)]
    data_dir = write_tables(tmp_path, ratings=ratings, probe_ratings=probe)
    offset = 40 * (2 - 2 / 5.75) / (40 + 20)
    assert sorted(queries.predict_implicit_offsets(spark, data_dir).collect()) == [
        (100, 1, 0, 3.0),
        (101, 1, 1, pytest.approx(3 + offset)),
    ]


def test_empty_input_returns_no_predictions(spark, empty_dir):
    assert queries.predict_implicit_offsets(spark, empty_dir).collect() == []
