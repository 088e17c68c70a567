"""Baseline predictor: the global mean rating plus a movie effect and a user effect.

Effects are fitted sequentially, movies first. Each is the regularised mean of the residuals from
the preceding terms, sum(residual) / (n + penalty), so a penalty of 0 gives plain means.

Any number of penalties can be fitted in the same two scans of the ratings: each penalty gets its
own effect columns, so rating rows are never duplicated. If the movie table is too large to
broadcast, ratings are partitioned into user blocks to avoid shuffling those columns with each row.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide

from starcast.functions.numbers import shrunk_mean
from starcast.functions.ratings import finite_rating, filter_valid_ratings
from starcast.operators.blocks import BLOCK, USER_BLOCK_KEYS, WHOLE, BlockedRows
from starcast.operators.joins import (
    Lookup,
    materialise_with_key_counts,
    fits_broadcast,
    lookup,
    lookup_batch,
    chain_lookups,
)
from starcast.sources.scratch import materialise, materialise_with_aggregates
from starcast.sources.tables import PAIR_KEYS

# Regularisation penalty for jobs that do not tune their own.
DEFAULT_PENALTY = 4.75


def penalty_column_name(term: str, penalty: float) -> str:
    """Return the column name of `term` for the given penalty, e.g. `b_i_4_75`."""
    return re.sub(r"\W", "_", f"{term}_{float(penalty)!r}")


def movie_effect(penalty: float) -> Column:
    """Return the movie effect column of a baseline's movie table or of rows joined to it."""
    return col(penalty_column_name("b_i", penalty))


def user_effect(penalty: float) -> Column:
    """Return the user effect column of a baseline's user table or of rows joined to it."""
    return col(penalty_column_name("b_u", penalty))


class AdditiveModel(ABC):
    """Base class for models that sum effects from lookup tables, for one or more penalties."""

    penalties: tuple[float, ...]

    @abstractmethod
    def attach(self, rows: DataFrame) -> DataFrame:
        """Left-join the effect columns onto `rows`, which must have `user_id` and `movie_id`."""

    @abstractmethod
    def prediction(self, penalty: float) -> Column:
        """Return the unclipped prediction for `attach` output; null if an effect is missing."""

    def error(self, penalty: float) -> Column:
        """Return rating minus prediction for `attach` output; null if either is missing."""
        return finite_rating() - self.prediction(penalty)

    def predict(self, rows: DataFrame, penalty: float) -> DataFrame:
        """Add a `pred` column to `rows`. Any ratings in `rows` are ignored."""
        return self.attach(rows).select(
            *rows.columns, self.prediction(penalty).alias("pred")
        )


@dataclass(frozen=True)
class Baseline(AdditiveModel):
    """A fitted baseline model.

    `movies` holds `movie_id`, `movie_n`, `movie_total` and the movie effects; `users` holds
    `user_id`, `user_n`, `user_total` and the user effects. `mean` is None if there were no ratings.
    `blocks` holds the training ratings partitioned into user blocks, if fitting required them.
    """

    mean: float | None
    penalties: tuple[float, ...]
    movies: DataFrame
    users: DataFrame
    blocks: BlockedRows | None = None

    @cached_property
    def mu(self) -> Column:
        """The global mean rating as a literal column."""
        return mean_column(self.mean)

    @cached_property
    def frequencies(self) -> dict[str, DataFrame]:
        """Training rating counts by `user_id` and by `movie_id`, used to find hot join keys."""
        return {
            "user_id": self.users.select("user_id", "user_n"),
            "movie_id": self.movies.select("movie_id", "movie_n"),
        }

    def attach(self, rows: DataFrame) -> DataFrame:
        return self._attach(rows, "left")

    def attach_known(self, rows: DataFrame, **extra_tables: DataFrame) -> DataFrame:
        """Like `attach`, but drop rows whose user or movie has no fitted effect.

        `extra_tables`, passed as `join_key=table`, are left-joined as well.
        """
        return self._attach(
            rows, "inner", *(Lookup(*item) for item in extra_tables.items())
        )

    def attach_training(self, rows: DataFrame, **extra_tables: DataFrame) -> DataFrame:
        """Like `attach`, but for the training ratings, whose hot keys are already known.

        Movie columns may be null for pairs that were not in the training set. `extra_tables`,
        passed as `join_key=table`, are joined as well.
        """
        if all(map(fits_broadcast, [*self._tables.values(), *extra_tables.values()])):
            return chain_lookups(
                chain_lookups(rows, **self._tables), **extra_tables
            ).withColumns(self._effects)
        joined, blocks = self.attach_in_blocks(rows)
        for key, table in extra_tables.items():
            joined = blocks.lookup(joined, table, key, in_order=True)
        return joined.drop(BLOCK, WHOLE)

    def attach_in_blocks(self, rows: DataFrame) -> tuple[DataFrame, BlockedRows]:
        """Like `attach_training`, but also return the user blocks for aggregating the rows."""
        if self.blocks is None:
            blocks = BlockedRows(rows, "user_id", self.frequencies["user_id"])
        else:
            blocks = self.blocks.holding(rows)
        return blocks.attach(**self._tables).withColumns(self._effects), blocks

    def prediction(self, penalty: float) -> Column:
        return self.mu + movie_effect(penalty) + user_effect(penalty)

    @cached_property
    def _effects(self) -> dict[str, Column]:
        return _movie_effect_columns(self.mean, self.penalties)

    @cached_property
    def _tables(self) -> dict[str, DataFrame]:
        """Lookup tables by join key, in join order.

        Movie effects are derived from the totals, so the movie table stays narrow for any penalty
        grid. It is joined first to keep the wide user table's columns out of an extra shuffle.
        """
        return {"movie_id": self.movies.drop(*self._effects), "user_id": self.users}

    def _attach(self, rows: DataFrame, how: str, *extra_lookups: Lookup) -> DataFrame:
        effect_lookups = (
            Lookup(key, table, how) for key, table in self._tables.items()
        )
        return lookup_batch(rows, *effect_lookups, *extra_lookups).withColumns(
            self._effects
        )


def fit_baseline(
    ratings: DataFrame,
    penalties: Iterable[float] = (DEFAULT_PENALTY,),
    movies: DataFrame | None = None,
    traits: Sequence[Column] = (),
    tallies: Sequence[Column] = (),
) -> Baseline:
    """Fit the baseline on all finite ratings, including duplicates.

    Downstream models can compute their inputs in the same scans. `traits` are feature expressions
    over a movie's totals and its row in the `movies` catalogue, and are added to the movie table.
    `tallies` are aggregates over a user's ratings and those features, added to the user table.
    """
    totals = movie_totals(ratings)
    if traits:
        totals = totals.join(movies, "movie_id", "left").select(
            *totals.columns, *traits
        )
    return fit_from_totals(ratings, totals, penalties, tallies)


def fit_from_totals(
    ratings: DataFrame,
    totals: DataFrame,
    penalties: Iterable[float],
    tallies: Sequence[Column] = (),
    blocks: BlockedRows | None = None,
) -> Baseline:
    """Fit the baseline in one scan of `ratings`, given the output of `movie_totals`.

    Pass `blocks` from an earlier fit on the same ratings to avoid copying and routing them again.
    """
    penalties = tuple(dict.fromkeys(map(float, penalties)))
    movies, mean = fit_movie_effects(totals, penalties)
    n = count("*")
    centred = col("rating") - mean_column(mean)
    user_effects = [
        shrunk_mean(F.sum(centred - movie_effect(p)), n, p).alias(
            penalty_column_name("b_u", p)
        )
        for p in penalties
    ]
    aggs = (
        n.alias("user_n"),
        F.sum("rating").alias("user_total"),
        *user_effects,
        *tallies,
    )
    movie_effects = _movie_effect_columns(mean, penalties)
    rows = filter_valid_ratings(ratings)
    movie_stats = movies.drop(*movie_effects)
    if fits_broadcast(movie_stats):
        users = (
            lookup(rows, movie_stats, "movie_id")
            .withColumns(movie_effects)
            .groupBy("user_id")
            .agg(*aggs)
        )
    else:
        if blocks is None:
            rows = rows if tallies else rows.select(*PAIR_KEYS, "rating")
            rows, user_counts = materialise_with_key_counts(rows, "user_id")
            blocks = BlockedRows(rows, "user_id", user_counts)
        joined = blocks.attach(movie_id=movie_stats).withColumns(movie_effects)
        users = blocks.per_key(
            joined, lambda df: df.groupBy(USER_BLOCK_KEYS).agg(*aggs)
        )
    return Baseline(mean, penalties, movies, materialise(users), blocks)


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Return each movie's count and sum of finite ratings, which suffice to fit its effect."""
    return (
        filter_valid_ratings(ratings)
        .groupBy("movie_id")
        .agg(count("*").alias("movie_n"), F.sum("rating").alias("movie_total"))
    )


def fit_movie_effects(
    totals: DataFrame, penalties: Iterable[float]
) -> tuple[DataFrame, float | None]:
    """Return the `movie_totals` output with movie effects added, and the mean rating."""
    penalties = tuple(penalties)
    if not penalties or min(penalties) < 0:
        raise ValueError(
            f"expected one or more penalties of at least 0, not {penalties}"
        )
    n, total = col("movie_n"), col("movie_total")
    totals, stats = materialise_with_aggregates(
        totals, mean=try_divide(F.sum(total), F.sum(n))
    )
    return (
        totals.withColumns(_movie_effect_columns(stats["mean"], penalties)),
        stats["mean"],
    )


def mean_column(mean: float | None) -> Column:
    """Return `mean` as a literal column, typed as DOUBLE even when it is None."""
    return lit(mean).cast("double")


def _movie_effect_columns(
    mean: float | None, penalties: Iterable[float]
) -> dict[str, Column]:
    mu = "NULL" if mean is None else f"'{mean!r}'"
    residual_sum = f"(movie_total - movie_n * double({mu}))"
    return {
        penalty_column_name("b_i", p): expr(f"{residual_sum} / (movie_n + {float(p)}d)")
        for p in penalties
    }
