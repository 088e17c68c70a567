"""Genre model: the baseline plus the sum of a movie's genre effects.

Each genre effect is fitted independently from the baseline residuals of the movies in that
genre. Residuals are pre-aggregated by genre combination, so the ratings are scanned once and
never exploded by genre.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    lit,
    when,
)

from starcast.functions.genres import (
    STANDARD_GENRES,
    has_genre_string,
    parse_model_genres,
)
from starcast.functions.numbers import shrunk_mean
from starcast.functions.ratings import filter_valid_ratings
from starcast.models.baseline import (
    DEFAULT_PENALTY,
    AdditiveModel,
    Baseline,
    penalty_column_name,
    fit_baseline,
)
from starcast.operators.joins import fits_broadcast, lookup
from starcast.sources.scratch import materialise


def genre_effect(penalty: float) -> Column:
    """Return the per-genre effect column of a genre model's `genres` table."""
    return col(penalty_column_name("beta", penalty))


def genre_offset(penalty: float) -> Column:
    """Return the summed genre effect column of the `offsets` table or of rows joined to it."""
    return col(penalty_column_name("sum_beta", penalty))


def genre_feature() -> Column:
    """Return the movie feature required by `add_genre_effects`.

    It is null for movies that the genre model does not score: those missing from the catalogue,
    and those whose genres are null or only the no-genre placeholder.
    """
    return when(has_genre_string(), col("genres")).alias("movie_genres")


@dataclass(frozen=True)
class GenreModel(AdditiveModel):
    """A fitted genre model.

    `combinations` lists the rated genre strings; `genres` holds `genre`, `n` and the effects.

    If `shrink_baseline` is set, the penalty applies to movie, user and genre effects. Otherwise it
    applies only to the genre effects, and the movie and user effects are plain means.
    """

    baseline: Baseline
    penalties: tuple[float, ...]
    shrink_baseline: bool
    combinations: DataFrame
    genres: DataFrame

    @cached_property
    def offsets(self) -> DataFrame:
        """Each combination's `n_genres` and summed genre effects (0 if it has no genres)."""
        effect_sums = [
            coalesce(F.sum(genre_effect(p)), lit(0.0)).alias(
                penalty_column_name("sum_beta", p)
            )
            for p in self.penalties
        ]
        n_genres = count("genre").cast("int").alias("n_genres")
        return materialise(
            self._members().groupBy("genres").agg(n_genres, *effect_sums)
        )

    def indicator_matrix(
        self, penalty: float, vocabulary: Sequence[str] = STANDARD_GENRES
    ) -> DataFrame:
        """Pivot each combination's effects into a column per genre (0 if absent), plus `total`."""
        columns = {re.sub(r"\W", "_", genre.lower()): genre for genre in vocabulary}
        effect = genre_effect(penalty)
        genre_col = col("genre")
        aggs = [
            F.sum(when(genre_col == genre, effect).otherwise(0.0)).alias(column)
            for column, genre in columns.items()
        ]
        matrix = self._members().groupBy("genres").agg(*aggs)
        return matrix.withColumn("total", sum(map(col, columns)))

    def borrowing(self, aliases: Mapping[str, str]) -> GenreModel:
        """Return a copy in which each key of `aliases` uses the effect of the genre it maps to.

        For example, `{'drama': 'Drama'}` gives a rare misspelling the canonical genre's effect.
        """
        genre = col("genre")
        genres = self.genres.filter(~genre.isin(list(aliases)))
        for alias, canonical in aliases.items():
            alias_effects = self.genres.filter(genre == canonical).withColumn(
                "genre", lit(alias)
            )
            genres = genres.unionByName(alias_effects)
        return replace(self, genres=genres)

    def attach(self, rows: DataFrame) -> DataFrame:
        return self.attach_offsets(self.baseline.attach(rows))

    def attach_offsets(self, with_baseline: DataFrame) -> DataFrame:
        """Join the genre offsets onto rows that already have the baseline columns."""
        offsets = self.offsets.withColumnRenamed("genres", "movie_genres").drop(
            "n_genres"
        )
        counts = self.combinations.select(col("genres").alias("movie_genres"), "n")
        return lookup(with_baseline, offsets, "movie_genres", frequency=counts)

    def prediction(self, penalty: float) -> Column:
        baseline = self.baseline.prediction(penalty if self.shrink_baseline else 0.0)
        return baseline + genre_offset(penalty)

    def _members(self) -> DataFrame:
        exploded = self.combinations.select(
            "genres", explode_outer(parse_model_genres()).alias("genre")
        )
        return lookup(
            exploded, self.genres, "genre", frequency=self.genres.select("genre", "n")
        )


def fit_genre_model(
    ratings: DataFrame,
    movies: DataFrame,
    penalties: Iterable[float] = (DEFAULT_PENALTY,),
    shrink_baseline: bool = False,
) -> GenreModel:
    """Fit movie, user and genre effects sequentially."""
    penalties = tuple(penalties)
    baseline_penalties = penalties if shrink_baseline else [0.0]
    baseline = fit_baseline(ratings, baseline_penalties, movies, [genre_feature()])
    return add_genre_effects(baseline, ratings, penalties, shrink_baseline)


def add_genre_effects(
    baseline: Baseline,
    ratings: DataFrame,
    penalties: Iterable[float],
    shrink_baseline: bool = False,
) -> GenreModel:
    """Fit genre effects on top of a baseline that was fitted with `genre_feature`."""
    baseline_penalties = {
        float(p): float(p) if shrink_baseline else 0.0 for p in penalties
    }
    sums = [
        F.sum(baseline.error(p)).alias(penalty_column_name("residual", p))
        for p in {*baseline_penalties.values()}
    ]
    combinations = materialise(
        baseline.attach_training(filter_valid_ratings(ratings))
        .groupBy(col("movie_genres").alias("genres"))
        .agg(count("*").alias("n"), *sums)
        .dropna(subset="genres")
    )
    n = F.sum("n")
    genres = (
        combinations.withColumn("genre", explode(parse_model_genres()))
        .groupBy("genre")
        .agg(
            n.alias("n"),
            *(
                shrunk_mean(F.sum(penalty_column_name("residual", base_p)), n, p).alias(
                    penalty_column_name("beta", p)
                )
                for p, base_p in baseline_penalties.items()
            ),
        )
    )
    return GenreModel(
        baseline,
        tuple(baseline_penalties),
        shrink_baseline,
        combinations,
        materialise(genres),
    )


def filter_rows_with_genres(rows: DataFrame, movies: DataFrame) -> DataFrame:
    """Keep the rows whose movie has a genre string, i.e. those a genre model can score.

    The excluded movies are usually few enough to broadcast, even when the catalogue is not.
    """
    included_ids = movies.filter(has_genre_string()).select("movie_id")
    if fits_broadcast(included_ids) or rows.isStreaming:
        return lookup(rows, included_ids, "movie_id", "semi").select(rows.columns)
    excluded_ids = materialise(
        rows.select("movie_id").distinct().join(included_ids, "movie_id", "anti")
    )
    return lookup(
        rows.dropna(subset="movie_id"), excluded_ids, "movie_id", "anti"
    ).select(rows.columns)
