"""Audience model: a per-movie ridge regression on the genre affinities of the movie's raters."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    col,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    nvl,
    posexplode,
    sequence,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starcast.functions.ratings import filter_valid_ratings
from starcast.models.baseline import DEFAULT_PENALTY, movie_effect, user_effect
from starcast.models.user_genres import DEFAULT_WEIGHT_PENALTY, Tastes, fit_tastes
from starcast.operators import arrays
from starcast.operators.blocks import BlockedRows
from starcast.operators.joins import lookup
from starcast.operators.parcels import pack_by_shard, unpack
from starcast.operators.reshape import union_with_label
from starcast.operators.shards import Shards, hash_bucket
from starcast.sources.scratch import COMPACT_WRITE_OPTIONS, materialise
from starcast.sources.tables import PAIR_KEYS

RATINGS_PER_SHARD = 2_500_000
MOVIES_PER_BATCH = 2_000

# If `gram` is null, `values` holds the movie's weights for the genres in `dims`. Otherwise the row
# is a partial fit, and `values` holds the right-hand side of its normal equations.
_FIT_RESULT_SCHEMA = pa.schema(
    {
        "movie_id": pa.int64(),
        "movie_base": pa.float64(),
        "dims": pa.list_(pa.int64()),
        "values": pa.list_(pa.float64()),
        "gram": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class AudienceRegression:
    """A fitted audience regression model.

    `weights` has one row per movie, with a map from the 64-bit hash of each genre name to its
    weight, and `movie_base`, the global mean rating plus the movie effect.
    """

    tastes: Tastes
    weights: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `pred` column, dropping rows with an unknown user or movie."""
        blocks = BlockedRows(materialise(df, COMPACT_WRITE_OPTIONS), "user_id")
        joined = blocks.lookup(blocks.attach(), self.weights, "movie_id", in_order=True)
        joined = blocks.lookup(joined, self.tastes.users.drop("labels"), "user_id")
        base = col("movie_base") + user_effect(self.tastes.baseline.penalties[0])
        terms = transform(
            "vector", lambda entry: col("weights")[entry["dim"]] * entry["value"]
        )
        genre_score = aggregate(
            terms, lit(0.0), lambda acc, term: acc + nvl(term, lit(0))
        )
        return joined.where(base.isNotNull()).select(
            *df.columns, (base + genre_score).alias("pred")
        )


def fit_audience_regression(
    ratings: DataFrame,
    movies: DataFrame,
    weight_penalty: float = DEFAULT_WEIGHT_PENALTY,
    penalty: float = DEFAULT_PENALTY,
    ratings_per_piece: int = 20_000,
) -> AudienceRegression:
    """Regress each movie's baseline residuals on the genre affinities of its raters.

    Most movies are solved within a single task. A movie with more than `ratings_per_piece` ratings
    is salted across several tasks, and Spark sums the partial normal equations. Ratings are
    shuffled without the user vectors; each vector is sent once to every task that needs it.
    """
    valid_ratings = (
        filter_valid_ratings(ratings)
        .dropna(subset="movie_id")
        .select(*PAIR_KEYS, "rating")
    )
    n_shards = Shards.of_size(
        ratings.sparkSession, valid_ratings.count(), RATINGS_PER_SHARD
    ).count
    n_salts = nvl(ceil(col("movie_n") / ratings_per_piece), lit(1))

    def shard_for_salt(salt: Column) -> Column:
        return hash_bucket(n_shards, "movie_id", salt.cast("long")).cast("int")

    shard = shard_for_salt(hash_bucket(n_salts, "user_id"))
    tastes = fit_tastes(ratings, movies, penalty, label=shard)
    counts = tastes.baseline.frequencies["movie_id"]
    valid_ratings = lookup(
        valid_ratings,
        materialise(counts.where(n_salts > 1)),
        "movie_id",
        frequency=counts,
    )
    user_features = tastes.users.select(
        "user_id",
        user_effect(penalty).alias("b_u"),
        "vector",
        col("labels").alias("shards"),
    )
    movie_features = tastes.baseline.movies.select(
        "movie_id",
        (tastes.baseline.mu + movie_effect(penalty)).alias("movie_base"),
        (n_salts == 1).alias("is_whole"),
        array_distinct(transform(sequence(lit(0), n_salts - 1), shard_for_salt)).alias(
            "shards"
        ),
    )
    packed_inputs = {
        "cells": pack_by_shard(
            valid_ratings.select(*PAIR_KEYS, "rating", array(shard).alias("shards")),
            _cells,
        ),
        "raters": pack_by_shard(user_features),
        "movies": pack_by_shard(movie_features),
    }

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = _fit_shard(batches, weight_penalty, ratings_per_piece)
        for chunk in batched(results, MOVIES_PER_BATCH):
            yield pa.record_batch(
                list(map(list, zip(*chunk))), schema=_FIT_RESULT_SCHEMA
            )

    by_shard = (
        union_with_label(packed_inputs, "kind")
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
    )
    fitted = materialise(
        by_shard.applyInArrow(fit, from_arrow_schema(_FIT_RESULT_SCHEMA))
    )
    merged = materialise(
        _merge_partial_fits(fitted.where(isnotnull("gram")), weight_penalty)
    )
    solved = fitted.where(isnull("gram")).union(merged)
    weights = map_from_arrays("dims", "values").alias("weights")
    return AudienceRegression(tastes, solved.select("movie_id", "movie_base", weights))


def _merge_partial_fits(partial_fits: DataFrame, weight_penalty: float) -> DataFrame:
    def solve(equations: pa.Table) -> pa.Table:
        diagonal = equations.filter(pc.equal(equations["dim"], equations["other"]))
        j, k = (
            pc.index_in(equations[name], diagonal["dim"]) for name in ("dim", "other")
        )
        gram = np.zeros((len(diagonal), len(diagonal)))
        gram[arrays.values(j), arrays.values(k)] = arrays.values(equations["value"])
        weights = _solve_ridge(gram, arrays.values(diagonal["target"]), weight_penalty)
        movie_fields = (
            equations[name][0].as_py() for name in ("movie_id", "movie_base")
        )
        row = *movie_fields, arrays.values(diagonal["dim"]), weights, None
        return pa.table([[value] for value in row], schema=_FIT_RESULT_SCHEMA)

    gram_entries = partial_fits.select("*", posexplode("gram")).selectExpr(
        "movie_id",
        "movie_base",
        "dims[pos % size(dims)] AS dim",
        "dims[int(pos DIV size(dims))] AS other",
        "col AS value",
        "values[pos % size(dims)] AS target",
    )
    return (
        gram_entries.groupBy("movie_id", "movie_base", "dim", "other")
        .agg(F.sum("value").alias("value"), F.sum("target").alias("target"))
        .groupBy("movie_id")
        .applyInArrow(solve, from_arrow_schema(_FIT_RESULT_SCHEMA))
    )


def _solve_ridge(gram: np.ndarray, target: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(gram + penalty * np.eye(len(gram)), target)


def _cells(ratings: pa.Table) -> pa.Table:
    """Pre-aggregate ratings by (user, movie) so a heavily duplicated pair cannot skew a shard."""
    aggregations = [("rating", "mean"), ("rating", "count")]
    return (
        ratings.group_by(PAIR_KEYS, use_threads=False)
        .aggregate(aggregations)
        .combine_chunks()
    )


def _unpack_shard(
    batches: Iterator[pa.RecordBatch],
) -> tuple[dict[str, list], np.ndarray]:
    """Deserialise a shard, returning its tables grouped by kind and its distinct genre hashes.

    To save memory, user vectors are flattened into `genres` (dictionary-encoded) and `values`.
    """
    by_kind, dim_to_code = defaultdict(list), {}
    for batch in batches:
        for kind, table in zip(batch["kind"].to_pylist(), map(unpack, batch["parcel"])):
            if kind == "raters":
                vectors = table["vector"]
                indices, dims = arrays.encode(arrays.elements(vectors, "dim"))
                codes = [
                    dim_to_code.setdefault(dim, len(dim_to_code))
                    for dim in dims.tolist()
                ]
                by_kind["genres"].append(
                    np.array(codes, np.min_scalar_type(len(dim_to_code)))[indices]
                )
                by_kind["values"].append(
                    np.nan_to_num(arrays.elements(vectors, "value"))
                )
                table = table.append_column(
                    "n", [arrays.list_lengths(vectors)]
                ).drop_columns("vector")
            by_kind[kind].append(table)
    return by_kind, np.array(list(dim_to_code), np.int64)


def _fit_shard(
    batches: Iterator[pa.RecordBatch], weight_penalty: float, ratings_per_piece: int
) -> Iterator[tuple]:
    """Yield `_FIT_RESULT_SCHEMA` rows: weights for unsalted movies, partial fits for the rest."""
    by_kind, dims = _unpack_shard(batches)
    if not by_kind["cells"]:
        return
    cells, users, movies = (
        pa.concat_tables(by_kind[k]) for k in ("cells", "raters", "movies")
    )
    genres, values = (
        np.concatenate(by_kind.pop(name)) for name in ("genres", "values")
    )
    user_indices = arrays.values(pc.index_in(cells["user_id"], users["user_id"]))
    movie_indices = arrays.values(pc.index_in(cells["movie_id"], movies["movie_id"]))
    base = arrays.values(movies["movie_base"])
    is_unsalted = arrays.values(movies["is_whole"])
    vector_sizes = arrays.values(users["n"])
    rating_counts = arrays.values(cells["rating_count"])
    residuals = (
        arrays.values(cells["rating_mean"])
        - base[movie_indices]
        - arrays.values(users["b_u"])[user_indices]
    )
    vector_offsets = arrays.offsets(vector_sizes)
    movie_ids = movies["movie_id"].to_pylist()
    for group in arrays.group_indices(movie_indices):
        movie_index = movie_indices[group[0]]
        for rows in np.array_split(group, math.ceil(len(group) / ratings_per_piece)):
            lengths = vector_sizes[user_indices[rows]]
            entries = arrays.concat_ranges(vector_offsets[user_indices[rows]], lengths)
            is_used = np.bincount(genres[entries], minlength=len(dims)) > 0
            design = np.zeros((len(rows), is_used.sum()))
            design[
                arrays.parent_indices(lengths), is_used.cumsum()[genres[entries]] - 1
            ] = values[entries]
            weighted = design.T * rating_counts[rows]
            gram = weighted @ design
            target = weighted @ residuals[rows]
            movie_fields = movie_ids[movie_index], base[movie_index], dims[is_used]
            if is_unsalted[movie_index]:
                yield *movie_fields, _solve_ridge(gram, target, weight_penalty), None
            else:
                yield *movie_fields, target, gram.ravel()
