"""Test genre-affinity models and recommendations against dense brute-force references."""

import numpy as np
import pandas as pd
import pytest

from starcast.models import queries
from starcast.models.audiences import fit_audience_regression
from starcast.models.cells import distinct_pairs
from starcast.recommend.hybrid import recommend_hybrid
from starcast.recommend.sql import HYBRID_RECOMMENDATIONS
from starcast.sources.tables import PAIR_KEYS, Tables
from tests.datasets import write_tables
from tests.support import (
    assert_matches_sql,
    build_genre_indicators,
    read_finite_ratings,
    with_baseline,
)
from tests.test_learned_models import (
    get_predictable_pairs,
    collect_predictions,
    solve_ridge,
)


def compute_residuals_and_preferences(data_dir):
    train = with_baseline(read_finite_ratings(data_dir), read_finite_ratings(data_dir))
    train["error"] = train.rating - train.base
    genres = pd.DataFrame(build_genre_indicators(data_dir, train.movie_id))
    residual_sums = genres.mul(train.error, axis=0).groupby(train.user_id).sum()
    return train, residual_sums / (genres.groupby(train.user_id).sum() + 4.75)


@pytest.mark.parametrize("data_dir", ["sample_dir", "odd_dir"], indirect=True)
def test_per_movie_ridge_regression_matches_reference_with_or_without_chunking(
    spark, data_dir
):
    (train, preferences), pairs = compute_residuals_and_preferences(
        data_dir
    ), get_predictable_pairs(data_dir)
    weights = {
        movie: solve_ridge(
            preferences.loc[rows.user_id].to_numpy(), rows.error.to_numpy(), 20
        )
        for movie, rows in train.groupby("movie_id")
    }
    genre_contributions = preferences.loc[pairs.user_id].to_numpy() * np.stack(
        pairs.movie_id.map(weights)
    )
    tables = Tables(spark, data_dir)
    model = fit_audience_regression(
        tables.ratings, tables.movies, ratings_per_piece=100
    )
    actual = collect_predictions(pairs, model.predict(distinct_pairs(tables.probe)))
    np.testing.assert_allclose(
        actual, pairs.base + genre_contributions.sum(axis=1), rtol=1e-10
    )


def check_and_compute_distance_ratios(data_dir, result_df):
    """Validate neighbours and predictions, and return each row's ratio of actual to optimal total distance."""
    (train, preferences), pairs = compute_residuals_and_preferences(
        data_dir
    ), get_predictable_pairs(data_dir)
    actual = result_df.toPandas().merge(pairs, how="outer", validate="1:1")
    residuals = train.groupby(PAIR_KEYS[::-1]).error.mean()
    ratios = []
    for row in actual.itertuples():
        candidates = residuals[row.movie_id].drop(row.user_id, errors="ignore")
        neighbour_ids = row.neighbour_ids
        assert list(neighbour_ids) == sorted(set(neighbour_ids))
        assert len(neighbour_ids) == row.n_neighbours == min(20, len(candidates))
        assert row.pred == pytest.approx(
            row.base + candidates[neighbour_ids].sum() / (len(neighbour_ids) + 20)
        )
        distances = np.linalg.norm(
            preferences.loc[candidates.index] - preferences.loc[row.user_id].to_numpy(),
            axis=1,
        )
        actual_total = distances[candidates.index.isin(neighbour_ids)].sum()
        optimal_total = np.sort(distances)[:20].sum()
        ratios.append((actual_total + 1e-7) / (optimal_total + 1e-7))
    return np.array(ratios)


def test_hybrid_recommendations_are_exact_across_genre_set_partitions(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    recommendations_df = recommend_hybrid(
        tables.ratings, tables.movies, shelves_per_task=4
    )
    assert_matches_sql(recommendations_df, HYBRID_RECOMMENDATIONS, odd_dir)


@pytest.mark.parametrize("shelves_per_task", [5_000, 40])
def test_hybrid_recommender_prunes_most_genre_sets(spark, tmp_path, shelves_per_task):
    rng = np.random.default_rng(0)
    num_genre_sets = 2**11
    num_users = 150
    movies = [
        (movie, "", "|".join(f"g{bit}" for bit in range(11) if movie >> bit & 1))
        for movie in range(num_genre_sets + 500)
    ]
    movie_ids = rng.integers(0, len(movies), 6000)
    ratings = rng.normal(3.5, 0.8, len(movies))[movie_ids] + rng.normal(
        0, 0.4, len(movie_ids)
    )
    rows = [
        (i % num_users, movie, rating, 0)
        for i, (movie, rating) in enumerate(zip(movie_ids, ratings))
    ]
    data_dir = write_tables(tmp_path, ratings=rows, movies=movies)
    tables = Tables(spark, data_dir)
    scored_count = spark.sparkContext.accumulator(0)
    recommendations_df = recommend_hybrid(
        tables.ratings,
        tables.movies,
        shelves_per_task=shelves_per_task,
        shelves_scored=scored_count,
    )
    assert_matches_sql(recommendations_df, HYBRID_RECOMMENDATIONS, data_dir)
    assert 0 < scored_count.value / num_users < num_genre_sets / 10
