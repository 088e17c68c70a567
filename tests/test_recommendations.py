"""Test the learned recommender and similar-user search against brute-force references."""

import logging

import numpy as np
import pandas as pd
import pytest
from starcast.recommend import queries
from starcast.sources.tables import PAIR_KEYS
from tests.datasets import write_tables
from tests.support import build_genre_indicators, read_finite_ratings, read_table


def build_interaction_matrix(data_dir):
    ratings = read_table(data_dir, "ratings")
    return ratings.groupby(PAIR_KEYS).size().unstack(fill_value=0) > 0


def collect_movie_factors(model):
    return np.stack(model.movies.sort("movie_id").toPandas().factors)


@pytest.mark.parametrize("data_dir", ["larger_sample_dir", "odd_dir"], indirect=True)
def test_similar_users_approximate_exact_nearest_neighbours(spark, data_dir):
    ratings = read_finite_ratings(data_dir)
    genres = pd.DataFrame(build_genre_indicators(data_dir, ratings.movie_id))
    rating_sums = genres.mul(ratings.rating, axis=0).groupby(ratings.user_id).sum()
    profiles = (
        (rating_sums / genres.groupby(ratings.user_id).sum())
        .dropna(how="all")
        .fillna(0)
    )

    actual = (
        queries.similar_users(spark, data_dir)
        .toPandas()
        .sort_values(["user_id", "rank"])
    )
    assert list(actual.user_id) == list(profiles.index.repeat(5))
    assert list(actual["rank"]) == [1, 2, 3, 4, 5] * len(profiles)
    assert (actual.user_id != actual.neighbour_id).all()
    assert not actual.duplicated(["user_id", "neighbour_id"]).any()
    diffs = (
        profiles.loc[actual.user_id].to_numpy()
        - profiles.loc[actual.neighbour_id].to_numpy()
    )
    np.testing.assert_allclose(
        actual.distance, np.linalg.norm(diffs, axis=1), atol=1e-9
    )

    distances = actual.distance.to_numpy().reshape(-1, 5)
    vectors = profiles.to_numpy()
    assert (np.diff(distances) >= 0).all()
    exact_distances = [
        np.sort(np.linalg.norm(vectors - vector, axis=1))[1:6].copy()
        for vector in vectors
    ]
    assert (distances <= 1.1 * np.array(exact_distances) + 1e-6).mean() >= 0.95


@pytest.mark.parametrize("query", [queries.similar_users])
def test_empty_ratings_return_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
