"""The baseline model plus one effect per popularity bucket (ratings per year since release)."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, posexplode

from starcast.functions.numbers import shrunk_mean
from starcast.functions.popularity import (
    AS_OF_YEAR,
    BUCKETS,
    rate_bucket,
    extract_release_year,
)
from starcast.models.baseline import (
    AdditiveModel,
    Baseline,
    penalty_column_name,
    fit_baseline,
    movie_effect,
    user_effect,
)
from starcast.operators.reshape import merge_totals
from starcast.sources.scratch import materialise
from starcast.sources.tables import PAIR_KEYS

# The penalty that jobs use for this model when they do not tune one.
DEFAULT_RATE_PENALTY = 4.0

_BUCKET_LABELS = ("NULL", *map(str, BUCKETS))


def rate_effect(penalty: float) -> Column:
    """Return the bucket effect column for `penalty`, as added by `RateModel.attach`."""
    return col(penalty_column_name("b_y", penalty))


def bucket_feature(as_of_year: int = AS_OF_YEAR) -> Column:
    """Return the popularity bucket, the movie feature that `add_rate_effect` requires."""
    return rate_bucket(col("movie_n"), as_of_year - extract_release_year()).alias(
        "bucket"
    )


def user_bucket_counts() -> Column:
    """Return the rating count per bucket, the user aggregate that `add_rate_effect` requires."""
    counts = ", ".join(f"count_if(bucket <=> {label})" for label in _BUCKET_LABELS)
    return expr(f"array({counts}) AS bucket_counts")


@dataclass(frozen=True)
class RateModel(AdditiveModel):
    """A baseline model with popularity bucket effects.

    `buckets` holds `rate_bucket`, `n_bucket` and the bucket effects. Movies without a release
    year, including those missing from the catalogue, share the null bucket, which gets its own
    effect.
    """

    baseline: Baseline
    penalties: tuple[float, ...]
    buckets: DataFrame

    @property
    def movies(self) -> DataFrame:
        """The baseline's movie table with each movie's `bucket` and that bucket's effects."""
        return with_bucket_effects(self.baseline.movies, self.buckets)

    def attach(self, rows: DataFrame) -> DataFrame:
        return with_bucket_effects(self.baseline.attach(rows), self.buckets)

    def prediction(self, penalty: float) -> Column:
        return self.baseline.prediction(penalty) + rate_effect(penalty)


def with_bucket_effects(rows: DataFrame, buckets: DataFrame) -> DataFrame:
    """Left join `buckets` to `rows` on a null-safe match of `bucket` and `rate_bucket`."""
    # Safe to broadcast: there are at most 17 buckets, regardless of data size.
    join_condition = col("bucket").eqNullSafe(col("rate_bucket"))
    return rows.join(broadcast(buckets), join_condition, "left").drop("rate_bucket")


def fit_rate_model(
    ratings: DataFrame,
    movies: DataFrame,
    penalties: Iterable[float] = (DEFAULT_RATE_PENALTY,),
    as_of_year: int = AS_OF_YEAR,
) -> RateModel:
    """Fit movie, user and bucket effects sequentially, all regularised with the same penalty."""
    # Titles can be thousands of characters long, so extract the year before the join.
    ages = movies.select("movie_id", (as_of_year - extract_release_year()).alias("age"))
    bucket = rate_bucket(col("movie_n"), col("age")).alias("bucket")
    rows = ratings.select(*PAIR_KEYS, "rating")
    baseline = fit_baseline(rows, penalties, ages, [bucket], [user_bucket_counts()])
    return add_rate_effect(baseline, baseline.penalties)


def add_rate_effect(baseline: Baseline, penalties: Iterable[float]) -> RateModel:
    """Fit bucket effects on top of a baseline, without rescanning the ratings.

    `baseline` must have been fitted with these penalties, `bucket_feature` and
    `user_bucket_counts`. A bucket's residual sum is its movies' residuals after shrinkage, minus
    each user's effect times their rating count in the bucket.
    """
    residual_cols = {float(p): penalty_column_name("residual", p) for p in penalties}
    n = col("n_bucket")
    movie_residuals = baseline.movies.select(
        "bucket",
        lit(0).alias("n_bucket"),
        *((p * movie_effect(p)).alias(name) for p, name in residual_cols.items()),
    )
    user_adjustments = (
        baseline.users.select(
            "*", posexplode("bucket_counts").alias("index", "n_bucket")
        )
        .filter(n > 0)
        .select(
            expr(f"array({', '.join(_BUCKET_LABELS)})[index] AS bucket"),
            n,
            *((-n * user_effect(p)).alias(name) for p, name in residual_cols.items()),
        )
    )
    buckets = merge_totals(movie_residuals, user_adjustments, ["bucket"]).select(
        col("bucket").alias("rate_bucket"),
        n,
        *(
            shrunk_mean(col(name), n, p).alias(penalty_column_name("b_y", p))
            for p, name in residual_cols.items()
        ),
    )
    return RateModel(baseline, tuple(residual_cols), materialise(buckets))
