"""Storage and serving format for an additive model with a single penalty."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from starcast.models.baseline import Baseline, mean_column, movie_effect, user_effect
from starcast.models.genre import GenreModel, genre_offset
from starcast.models.rate import RateModel, rate_effect, with_bucket_effects
from starcast.operators.joins import Lookup, lookup_batch
from starcast.operators.reshape import union_with_label
from starcast.sources.store import Store


@dataclass(frozen=True)
class SavedModel:
    """The model parameters needed to predict without the training ratings.

    `movies` holds `movie_id`, `n` and `b_i`; `users` holds `user_id`, `n` and `b_u`. A model
    with a popularity effect also has each movie's `bucket`, and `rates`: `rate_bucket`,
    `n_bucket` and `b_y`. A genre model has `b_g` instead: the sum of a movie's genre effects, or
    null if it has no genre string.
    """

    mean: float | None
    penalty: float
    movies: DataFrame
    users: DataFrame
    rates: DataFrame | None = None

    @classmethod
    def of(cls, model: Baseline | RateModel | GenreModel, penalty: float) -> SavedModel:
        """Build a saved model for one of the penalties that `model` was fitted with."""
        rates, feature_cols = None, []
        if isinstance(model, RateModel):
            b_y = rate_effect(penalty).alias("b_y")
            rates = model.buckets.select("rate_bucket", "n_bucket", b_y)
            feature_cols = ["bucket"]
        baseline = model if isinstance(model, Baseline) else model.baseline
        movies = baseline.movies
        baseline_penalty = penalty
        if isinstance(model, GenreModel):
            movies = model.attach_offsets(movies)
            feature_cols = [genre_offset(penalty).alias("b_g")]
            baseline_penalty = penalty if model.shrink_baseline else 0.0
        movies = movies.select(
            "movie_id",
            col("movie_n").alias("n"),
            movie_effect(baseline_penalty).alias("b_i"),
            *feature_cols,
        )
        users = baseline.users.select(
            "user_id",
            col("user_n").alias("n"),
            user_effect(baseline_penalty).alias("b_u"),
        )
        return cls(baseline.mean, float(penalty), movies, users, rates)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SavedModel:
        """Load the latest committed model from `path`."""
        return cls.read(Store.open(spark, path))

    @classmethod
    def read(cls, store: Store, prefix: str = "") -> SavedModel:
        """Read the model from one store version, using the tables named with `prefix`."""
        mean, penalty, has_rates = store.read(f"{prefix}model").first()
        movies = store.read(f"{prefix}movie_effects")
        users = store.read(f"{prefix}user_effects")
        rates = store.read(f"{prefix}rate_effects") if has_rates else None
        return cls(mean, penalty, movies, users, rates)

    def tables(self, prefix: str = "") -> dict[str, DataFrame]:
        """Return the tables to commit to a store. One commit publishes the model atomically."""
        metadata = self.movies.sparkSession.range(1, numPartitions=1).select(
            mean_column(self.mean).alias("mu"),
            lit(self.penalty).alias("lam"),
            lit(self.rates is not None).alias("has_rates"),
        )
        tables = {
            "model": metadata,
            "movie_effects": self.movies,
            "user_effects": self.users,
        }
        if self.rates is not None:
            tables["rate_effects"] = self.rates
        return {prefix + name: table for name, table in tables.items()}

    def score(self, rows: DataFrame, fallback: bool = False) -> DataFrame:
        """Add `status` and `pred` columns to `rows`.

        The status is 'scored', 'unknown_user', 'unknown_movie' or 'unknown_both', or for a genre
        model 'no_genres'. Unless it is 'scored', the prediction is null, or with `fallback` the
        mean plus the available effects.

        `rows` is evaluated once. If the model is too large to broadcast, only the users and movies
        referenced in `rows` are shuffled, and hot keys come from `rows` rather than from the
        training ratings.
        """
        users = self.users.drop("n")
        movies = self.movies.drop("n")
        joined = lookup_batch(
            rows, Lookup("user_id", users), Lookup("movie_id", movies)
        )
        user_bias, movie_bias = col("b_u"), col("b_i")
        genre_bias = col("b_g") if "b_g" in self.movies.columns else lit(0.0)
        if self.rates is not None:
            joined = with_bucket_effects(joined, self.rates)
            movie_bias = movie_bias + col("b_y")
        status = (
            when(user_bias.isNull() & movie_bias.isNull(), "unknown_both")
            .when(user_bias.isNull(), "unknown_user")
            .when(movie_bias.isNull(), "unknown_movie")
            .when(genre_bias.isNull(), "no_genres")
            .otherwise("scored")
        )
        effects = [movie_bias, user_bias, genre_bias]
        pred = mean_column(self.mean) + sum(
            map(zeroifnull, effects) if fallback else effects
        )
        return joined.select(*rows.columns, status.alias("status"), pred.alias("pred"))

    def coefficients(self) -> DataFrame:
        """Return the coefficients as one table of `kind`, `id`, `n` (rating count) and `effect`."""

        def select_coefficients(table: DataFrame, *columns: Column | str) -> DataFrame:
            return table.select(*columns).toDF("id", "n", "effect")

        zero = lit(0).cast("long")
        n_ratings = zeroifnull(F.sum("n"))
        tables_by_kind = {
            "mean": select_coefficients(
                self.movies, zero, n_ratings, mean_column(self.mean)
            ),
            "movie": select_coefficients(self.movies, "movie_id", "n", "b_i"),
            "user": select_coefficients(self.users, "user_id", "n", "b_u"),
        }
        if self.rates is not None:
            per_movie = with_bucket_effects(self.movies, self.rates)
            tables_by_kind["rate"] = select_coefficients(
                per_movie, "movie_id", "n_bucket", "b_y"
            )
        return union_with_label(tables_by_kind, "kind")
