"""Train, store, validate and refresh the models used for serving."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from starcast.evaluation.scores import summarize_errors
from starcast.evaluation.tuning import THREE_EFFECT_GRID, fit_tuned_rate_model
from starcast.functions.popularity import AS_OF_YEAR
from starcast.functions.ratings import finite_rating, filter_valid_ratings
from starcast.models.baseline import (
    DEFAULT_PENALTY,
    Baseline,
    fit_baseline,
    fit_from_totals,
    movie_totals,
)
from starcast.models.saved import SavedModel
from starcast.operators.reshape import merge_totals
from starcast.sources.scratch import materialise_with_aggregates
from starcast.sources.store import Store
from starcast.sources.tables import RATING_COLUMNS


def train_and_store(
    store: Store,
    train: DataFrame,
    test: DataFrame,
    movies: DataFrame,
    grid: Sequence[float] = THREE_EFFECT_GRID,
    as_of_year: int = AS_OF_YEAR,
) -> Store:
    """Tune the movie, user and popularity model, and commit it together with its `rate_curve`."""
    tuned = fit_tuned_rate_model(train, test, movies, grid, as_of_year)
    model = SavedModel.of(tuned.model, tuned.penalty)
    return store.commit({**model.tables(), "rate_curve": tuned.curve})


def final_score(model: SavedModel, holdout: DataFrame) -> DataFrame:
    """Score the holdout set and return one row with `lam`, `n_scored`, `n_unscored` and `rmse`."""
    summary = summarize_errors(model.score(holdout), finite_rating() - col("pred"))
    return summary.select(lit(model.penalty).alias("lam"), "*")


def store_refreshable_baseline(
    store: Store, history: DataFrame, penalty: float = DEFAULT_PENALTY
) -> Store:
    """Fit and commit a baseline with the state `refresh_baseline` needs for exact updates."""
    history = filter_valid_ratings(history).select(RATING_COLUMNS)
    tables = _baseline_tables(fit_baseline(history, [penalty]), penalty)
    return store.commit(
        {**tables, "history": history, "applied_feed": history.limit(0)}
    )


def refresh_baseline(store: Store, feed: DataFrame) -> Store:
    """Incrementally update a stored baseline from `feed`, giving the same result as a full refit.

    The refresh is idempotent: ratings applied in any earlier batch are skipped, and nothing is
    committed if the feed has no new ratings. Movie totals are updated from the new ratings only.
    User effects require one scan of all ratings, because each depends on the global mean and on
    every movie the user has rated.
    """
    applied_ratings = store.read("applied_feed")
    incoming_ratings = filter_valid_ratings(feed).select(RATING_COLUMNS).distinct()
    new_ratings, metrics = materialise_with_aggregates(
        incoming_ratings.subtract(applied_ratings), n=count("*")
    )
    if not metrics["n"]:
        return store

    totals = merge_totals(
        store.read("movie_totals"), movie_totals(new_ratings), ["movie_id"]
    )
    all_ratings = (
        store.read("history").unionByName(applied_ratings).unionByName(new_ratings)
    )
    old_model = SavedModel.read(store)
    tables = _baseline_tables(
        fit_from_totals(all_ratings, totals, [old_model.penalty]), old_model.penalty
    )
    tables |= {
        "applied_feed": new_ratings,
        "earlier_coefficients": old_model.coefficients(),
    }
    return store.commit(tables, append=["applied_feed"])


def get_last_refresh_changes(store: Store) -> DataFrame:
    """Return each coefficient with its `old_effect` from before the last non-empty refresh."""
    current = SavedModel.read(store).coefficients()
    was_refreshed = "earlier_coefficients" in store.tables
    previous = store.read("earlier_coefficients") if was_refreshed else current
    old_effects = previous.select("kind", "id", col("effect").alias("old_effect"))
    return current.join(old_effects, ["kind", "id"], "left")


def _baseline_tables(baseline: Baseline, penalty: float) -> dict[str, DataFrame]:
    totals = baseline.movies.select("movie_id", "movie_n", "movie_total")
    return {**SavedModel.of(baseline, penalty).tables(), "movie_totals": totals}
