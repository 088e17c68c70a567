"""Fold new and existing users into a stored factor model without retraining it.

With the movie factors fixed, a user's normal equations are additive sufficient statistics for their
ratings. Storing them alongside the user's factors allows an exact incremental update from a feed
without rescanning the history. Refitted users are written to a separate small table, so the files
of the originally trained users are not rewritten.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from starcast.functions.numbers import root_mean_square
from starcast.functions.ratings import filter_valid_ratings
from starcast.models.baseline import DEFAULT_PENALTY, mean_column
from starcast.models.factors import (
    FACTOR_PENALTY,
    FactorModel,
    fit_factor_model,
    normal_equations,
    solve_equations,
)
from starcast.operators.blocks import USER_BLOCK_KEYS, BlockedRows
from starcast.operators.joins import Lookup, lookup_batch
from starcast.sources.scratch import materialise_with_aggregates
from starcast.sources.store import Store
from starcast.sources.tables import RATING_COLUMNS

logger = logging.getLogger(__name__)


def train_and_store_factor_model(
    store: Store, history: DataFrame, rank: int = 6, penalty: float = DEFAULT_PENALTY
) -> Store:
    """Train a factor model on `history` and commit it with the state that `fold_in` requires.

    Each user's effect and factors minimise that user's squared error plus an L2 regularisation
    term weighted by `penalty`.
    """
    model = fit_factor_model(history, rank, bias_penalty=penalty)
    # Rescale the movie factors so that the training penalty on user factors is equivalent to
    # `penalty`. Predictions are unchanged.
    scale = math.sqrt(penalty / FACTOR_PENALTY)
    movies = model.movies.withColumn(
        "factors", transform("factors", lambda x: x * scale)
    )
    blocks = BlockedRows(
        filter_valid_ratings(history), "user_id", model.users.select("user_id", "n")
    )
    equations = blocks.per_key(
        blocks.attach(movie_id=movies),
        lambda df: _build_normal_equations(df, USER_BLOCK_KEYS, model.mean, rank),
    )
    users = solve_equations(equations, [penalty] * (rank + 1)).drop("loss", "penalty")
    tables = {
        "movie_factors": movies,
        "user_factors": users.withColumn("refitted", lit(False)),
        "refitted_users": users.withColumn("refitted", lit(True)).limit(0),
        "applied_feed": history.select(RATING_COLUMNS).limit(0),
    }
    properties = {
        "factor_mean": model.mean,
        "folding": {"rank": rank, "penalty": penalty},
    }
    return store.commit(tables, properties=properties)


def fold_in(store: Store, feed: DataFrame) -> Store:
    """Refit new and existing users from the feed's distinct finite ratings of trained movies.

    The ratings are added to those the user was already fitted on. Ratings applied by any earlier
    batch are skipped, and nothing is committed if the feed has no new ratings.
    """
    model = FactorModel.read(store)
    params = store.properties["folding"]
    unapplied = (
        filter_valid_ratings(feed)
        .select(RATING_COLUMNS)
        .distinct()
        .subtract(store.read("applied_feed"))
    )
    new_ratings = lookup_batch(unapplied, Lookup("movie_id", model.movies, "inner"))
    new_ratings, stats = materialise_with_aggregates(new_ratings, n=count("*"))
    if not stats["n"]:
        return store

    new_equations = _build_normal_equations(
        new_ratings, "user_id", model.mean, params["rank"]
    )
    sum_columns = [name for name in new_equations.columns if name != "user_id"]
    stored_equations = model.users.select("user_id", struct(*sum_columns).alias("old"))
    totals = {
        name: coalesce(zip_with(name, f"old.{name}", lambda a, b: a + b), name)
        for name in ("gram", "target")
    }
    totals["squares"] = col("squares") + zeroifnull("old.squares")
    equations = (
        lookup_batch(new_equations, Lookup("user_id", stored_equations))
        .withColumns(totals)
        .drop("old")
    )
    refitted = solve_equations(equations, [params["penalty"]] * (params["rank"] + 1))
    refitted = refitted.drop("loss", "penalty").withColumn("refitted", lit(True))

    unchanged_users = store.read("refitted_users").join(
        new_equations.select("user_id"), "user_id", "anti"
    )
    tables = {
        "refitted_users": unchanged_users.unionByName(refitted),
        "applied_feed": new_ratings.select(RATING_COLUMNS),
    }
    return store.commit(tables, append=["applied_feed"])


def report_score(store: Store, test: DataFrame) -> Store:
    """Log the current model's `n_scored` and `rmse` on `test`, and commit them as `test_score`."""
    error = col("rating") - col("pred")
    predictions = FactorModel.read(store).predict(filter_valid_ratings(test))
    metrics = predictions.agg(
        count("*").alias("n_scored"), root_mean_square(error).alias("rmse")
    )
    store = store.commit({"test_score": metrics})
    logger.info(
        "%d test ratings scored with an RMSE of %s", *store.read("test_score").first()
    )
    return store


def _build_normal_equations(
    df: DataFrame, group_keys: str | list[str], mean: float | None, rank: int
) -> DataFrame:
    centred = df.withColumns(
        {"value": col("rating") - mean_column(mean), "repeats": lit(1)}
    )
    return normal_equations(centred, group_keys, rank)
