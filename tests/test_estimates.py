"""Check that searches, sketches and resampling match exact results within their tolerances."""

import numpy as np
import pytest

from starcast.evaluation import queries
from starcast.evaluation.folds import cross_validate
from starcast.profiling.queries import approx_genre_audience
from starcast.sources.tables import Tables
from tests.support import (
    read_finite_ratings,
    read_table,
    rmse,
    collect_sorted_rows,
    with_baseline,
)

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["larger_sample_dir", "odd_dir"], indirect=True
)


@parametrize_datasets
def test_penalty_search_is_no_worse_than_fine_grid_search(spark, data_dir):
    train = read_finite_ratings(data_dir)
    test = read_finite_ratings(data_dir, "probe_ratings")

    def compute_rmse(penalty):
        return rmse(with_baseline(train, test, penalty), "base")

    result = queries.search_lambda(spark, data_dir).first()
    assert result.n_scored == len(with_baseline(train, test))
    assert 0 <= result.lam <= 20
    assert result.rmse == pytest.approx(compute_rmse(result.lam), rel=1e-10)
    assert result.rmse <= min(map(compute_rmse, np.linspace(0, 20, 401))) * (1 + 1e-9)


def test_cross_validation_supports_custom_grid_and_fold_count(spark, sample_dir):
    ratings = read_finite_ratings(sample_dir)
    fold_ids = (ratings.user_id + ratings.movie_id) % 3
    results = cross_validate(
        Tables(spark, sample_dir).ratings, [0, 9], folds=3
    ).collect()
    assert len(results) == 6
    for row in results:
        scored = with_baseline(
            ratings[fold_ids != row.fold], ratings[fold_ids == row.fold], row.lam
        )
        assert (row.n_scored, row.rmse) == pytest.approx(
            (len(scored), rmse(scored, "base"))
        )


@parametrize_datasets
def test_approx_error_quantiles_are_within_rank_tolerance(spark, data_dir):
    scored = with_baseline(
        read_finite_ratings(data_dir), read_finite_ratings(data_dir, "probe_ratings")
    )
    abs_errors = abs(scored.rating - scored.base)
    quantiles = sorted(queries.approx_error_quantiles(spark, data_dir).collect())
    assert [row.p for row in quantiles] == [0.25, 0.5, 0.75, 0.9, 0.95, 0.99]
    for p, n_scored, estimate in quantiles:
        assert n_scored == len(abs_errors)
        assert (abs_errors <= estimate + 1e-9).mean() >= p - 0.001
        assert (abs_errors < estimate - 1e-9).mean() <= p + 0.001


@pytest.mark.parametrize("data_dir", ["sample_dir", "larger_sample_dir"], indirect=True)
def test_bootstrap_matches_clustered_standard_error(spark, data_dir):
    scored = with_baseline(
        read_finite_ratings(data_dir), read_finite_ratings(data_dir, "holdout_ratings")
    )
    base_rmse = rmse(scored, "base")
    user_deviations = (
        ((scored.rating - scored.base) ** 2 - base_rmse**2)
        .groupby(scored.user_id)
        .sum()
    )
    result = queries.rmse_bootstrap_interval(spark, data_dir).first()
    assert result[:3] == pytest.approx((len(scored), len(user_deviations), base_rmse))
    assert result.se == pytest.approx(
        np.linalg.norm(user_deviations) / (2 * base_rmse * len(scored)), rel=0.2
    )
    assert (result.lo, result.hi) == pytest.approx(
        (base_rmse - 1.96 * result.se, base_rmse + 1.96 * result.se)
    )
    assert queries.rmse_bootstrap_interval(spark, data_dir).first().se == pytest.approx(
        result.se
    )


@parametrize_datasets
def test_approx_genre_audience_is_close_to_exact_distinct_counts(spark, data_dir):
    movies = read_table(data_dir, "movies")
    movie_genres = (
        movies.assign(genre=movies.genres.str.split("|"))
        .explode("genre")
        .drop_duplicates()
    )
    by_genre = (
        read_table(data_dir, "ratings")
        .merge(movie_genres[movie_genres.genre != ""])
        .groupby("genre")
    )
    results = approx_genre_audience(spark, data_dir).collect()
    assert {row.genre: row.n_ratings for row in results} == by_genre.size().to_dict()
    for row in results:
        exact_counts = tuple(
            by_genre.get_group(row.genre)[["user_id", "movie_id"]].nunique()
        )
        assert (row.approx_users, row.approx_movies) == pytest.approx(
            exact_counts, rel=0.03
        )


def test_estimates_are_null_for_empty_input(spark, empty_dir):
    assert collect_sorted_rows(queries.search_lambda(spark, empty_dir)) == [
        (0, None, None)
    ]
    assert collect_sorted_rows(queries.rmse_bootstrap_interval(spark, empty_dir)) == [
        (0, 0, *[None] * 4)
    ]
    quantiles = queries.approx_error_quantiles(spark, empty_dir).drop("p")
    assert collect_sorted_rows(quantiles) == [(0, None)] * 6
    assert approx_genre_audience(spark, empty_dir).isEmpty()
