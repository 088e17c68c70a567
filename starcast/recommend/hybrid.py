"""Hybrid recommendations that combine baseline movie effects with per-user genre affinities.

Movies with the same genres form a genre group (the `shelf` column). They get the same per-user
offset, so the order within a group is the same for all users. A user's candidates are therefore
limited to the top movies of each group, plus one more for each movie they have seen.

The score of a movie in a group with k genres is bounded by the group's best effect plus the mean
of the user's k highest affinities. Groups are scanned in descending order of best effect, and a
user's scan stops once their top-N list beats that bound for all remaining groups. This pruning is
exact.

Work is sharded by user hash bucket (the `crowd` column) and catalogue partition (the `aisle`
column), where a partition is a run of consecutive genre groups.
"""

from __future__ import annotations

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    nvl,
    sequence,
    sort_array,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starcast.functions.genres import hash_genres
from starcast.functions.numbers import RANKING_DECIMALS, round_for_ranking
from starcast.models.baseline import DEFAULT_PENALTY, movie_effect, user_effect
from starcast.models.cells import distinct_pairs
from starcast.models.user_genres import fit_tastes
from starcast.operators import arrays
from starcast.operators.joins import lookup
from starcast.operators.ranking import add_row_number, top_per_group
from starcast.operators.shards import Shards, hash_bucket
from starcast.recommend.lists import LIST_LENGTH
from starcast.sources.scratch import materialise, materialise_with_aggregates

RATINGS_PER_SHARD = 500_000
MAX_SCORES_PER_BATCH = 2**20
# Scores within this margin may tie after rounding for ranking.
TIE_MARGIN = 10.0 ** (1 - RANKING_DECIMALS)
# Check the upper bound after this many genre groups, then each time the number scored grows by 50%.
INITIAL_MOVIE_GROUPS = 32
# Each pass multiplies the number of catalogue partitions covered for active users by this factor.
GROWTH_FACTOR = 4

_SCORED_SCHEMA = pa.schema(
    {
        "user_id": pa.int64(),
        "movie_id": pa.int64(),
        "score": pa.float64(),
        "rank": pa.int32(),
    }
)
# `user` and `movie` are row indices into a task's tables, not ids.
_CANDIDATE_DTYPE = np.dtype(
    [("user", np.int64), ("movie", np.int64), ("score", np.float64)]
)


def recommend_hybrid(
    ratings: DataFrame,
    movies: DataFrame,
    count: int = LIST_LENGTH,
    penalty: float = DEFAULT_PENALTY,
    shelves_per_task: int = 5_000,
    shelves_scored: Accumulator | None = None,
) -> DataFrame:
    """Return each user's top `count` unseen movies as `user_id`, `rank`, `movie_id`, `score`.

    The score is the baseline prediction (with a zero effect for unrated catalogue movies) plus
    the user's mean affinity to the movie's genres. Any row in `ratings` marks a movie as seen,
    even without a rating. Each task processes one user bucket and one catalogue partition of
    `shelves_per_task` genre groups. Only users whose results may still change are scored beyond
    the first partition. `shelves_scored` counts the (user, genre group) pairs that were not pruned.
    """
    taste_model = fit_tastes(ratings, movies, penalty)
    baseline = taste_model.baseline
    effects = baseline.movies.select(
        "movie_id", "movie_n", movie_effect(penalty).alias("effect")
    )
    catalogue, totals = _partition_catalogue(movies, effects, shelves_per_task)
    n_buckets = Shards.of_size(
        ratings.sparkSession, totals["ratings"], RATINGS_PER_SHARD
    ).count
    n_partitions = math.ceil(totals["shelves"] / shelves_per_task)

    movie_groups = catalogue.select("movie_id", "aisle", "shelf")
    movie_counts = baseline.frequencies["movie_id"]
    seen = lookup(
        distinct_pairs(ratings),
        movie_groups,
        "movie_id",
        "inner",
        frequency=movie_counts,
    )
    active_users = baseline.users.join(taste_model.vectors, "user_id", "left").select(
        "user_id",
        "vector",
        (baseline.mu + user_effect(penalty)).alias("start"),
        lit(-math.inf).alias("floor"),
    )

    rank_fn = partial(_rank_block, count, shelves_scored)
    completed, pending, partitions = [], [], range(1)
    while True:
        seen = materialise(seen)
        candidates = _cells(active_users, seen, catalogue, partitions, n_buckets, count)
        top_n = candidates.applyInArrow(rank_fn, from_arrow_schema(_SCORED_SCHEMA))
        # The first pass ranks each user in a single task, so there are no partial results to merge.
        if pending:
            candidates = reduce(DataFrame.unionByName, pending, top_n.drop("rank"))
            order = [round_for_ranking("score").desc(), "movie_id"]
            top_n = top_per_group(candidates, "user_id", order, count)
        if partitions.stop >= n_partitions:
            break
        top_n = materialise(top_n)
        remaining_movies = catalogue.where(col("aisle") >= partitions.stop)
        active_users, stats = materialise_with_aggregates(
            _filter_active_users(active_users, top_n, remaining_movies, count),
            n=F.count("*"),
        )
        if not stats["n"]:
            break
        join_active_users = partial(
            lookup, table=active_users.select("user_id"), on="user_id"
        )
        completed.append(join_active_users(top_n, how="anti"))
        pending = [join_active_users(top_n, how="semi").drop("rank")]
        seen = join_active_users(seen, how="semi")
        partitions = range(
            partitions.stop, min(partitions.stop * GROWTH_FACTOR, n_partitions)
        )
    top_n = reduce(DataFrame.unionByName, completed, top_n)
    return top_n.select("user_id", "rank", "movie_id", "score")


def _partition_catalogue(
    movies: DataFrame, effects: DataFrame, groups_per_partition: int
) -> tuple[DataFrame, dict[str, int]]:
    """Assign each movie a genre group (`shelf`) and a catalogue partition (`aisle`).

    Return the movies with their `dims`, `effect` and zero-based position in the group (`place`),
    along with the total numbers of groups and ratings.
    """
    movie_effects = materialise(
        movies.select("movie_id", sort_array(hash_genres()).alias("dims"))
        .join(effects, "movie_id", "left")
        .fillna({"effect": 0.0, "movie_n": 0})
        .withColumn("shelf", xxhash64("dims"))
    )
    order = ["shelf", round_for_ranking("effect").desc(), "movie_id"]
    numbered = materialise(add_row_number(movie_effects, order, "position"))
    groups, totals = materialise_with_aggregates(
        numbered.groupBy("shelf").agg(
            F.min("position").alias("first"),
            F.max("effect").alias("best"),
            F.count("*").alias("n"),
            F.sum("movie_n").alias("rated"),
        ),
        shelves=F.count("*"),
        ratings=zeroifnull(F.sum("rated")),
    )
    partition_id = lit(0).cast("long")
    if totals["shelves"] > groups_per_partition:
        groups = materialise(add_row_number(groups, [desc("best"), "shelf"], "number"))
        partition_id = expr(f"(number - 1) DIV {groups_per_partition}")
    group_offsets = groups.select("shelf", "first", "best", partition_id.alias("aisle"))
    partitioned = lookup(
        numbered, group_offsets, "shelf", frequency=groups.select("shelf", "n")
    )
    index_in_group = (col("position") - col("first")).alias("place")
    columns = ["movie_id", "dims", "effect", "best", "aisle", "shelf", index_in_group]
    return materialise(partitioned.select(columns)), totals


def _filter_active_users(
    users: DataFrame, top_n: DataFrame, remaining_movies: DataFrame, count: int
) -> DataFrame:
    """Keep users whose top N a remaining movie could enter, setting `floor` to their Nth score."""
    max_effect = remaining_movies.agg(F.max("effect")).first()[0]
    upper_bound = (
        col("start") + max_effect + greatest(array_max("vector.value"), lit(0.0))
    )
    cutoffs = top_n.where(col("rank") == count).select("user_id", "score")
    with_cutoffs = users.join(cutoffs, "user_id", "left").withColumn(
        "floor", nvl("score", "floor")
    )
    return with_cutoffs.where(upper_bound + TIE_MARGIN >= col("floor")).drop("score")


def _cells(
    active_users: DataFrame,
    seen: DataFrame,
    catalogue: DataFrame,
    partitions: range,
    n_buckets: int,
    count: int,
):
    """Cogroup users and their seen movies with candidates, by user bucket and catalogue partition."""

    def explode_range(values: range) -> Column:
        return explode(sequence(lit(values[0]).cast("long"), lit(values[-1])))

    in_range = col("aisle").between(partitions[0], partitions[-1])
    bucket = hash_bucket(n_buckets, "user_id")
    seen = seen.where(in_range).withColumn("crowd", bucket)
    catalogue = catalogue.where(in_range)
    seen_counts = (
        seen.groupBy("crowd", "shelf", "user_id").count().groupBy("crowd", "shelf")
    )
    extra_range = sequence(lit(count), F.max("count") + count - 1)
    extra_positions = seen_counts.agg(explode(extra_range).alias("place"))
    top_movies = catalogue.where(col("place") < count).withColumn(
        "crowd", explode_range(range(n_buckets))
    )
    movie_rows = top_movies.unionByName(
        extra_positions.join(catalogue, ["shelf", "place"])
    )

    users = active_users.withColumn("crowd", bucket).withColumn(
        "aisle", explode_range(partitions)
    )
    user_rows = users.unionByName(seen.drop("shelf"), allowMissingColumns=True)
    shards = Shards(n_buckets * len(partitions))
    shard_id = (col("aisle") - partitions[0]) * n_buckets + col("crowd")
    user_rows, movie_rows = (
        shards.group(df.withColumn("shard", shard_id)) for df in (user_rows, movie_rows)
    )
    return user_rows.cogroup(movie_rows)


def _rank_block(
    count: int, shelves_scored: Accumulator | None, people: pa.Table, offered: pa.Table
) -> pa.Table:
    users, seen = (
        people.filter(people[name].is_valid()) for name in ("start", "movie_id")
    )
    if not len(users) or not len(offered):
        return _SCORED_SCHEMA.empty_table()
    order = [("best", "descending"), ("shelf", "ascending"), ("place", "ascending")]
    offered = offered.sort_by(order)
    top_n, n_scored = _BlockScorer(users, seen, offered, count).walk()
    if shelves_scored is not None:
        shelves_scored.add(n_scored)
    user_idx, movie_idx, score = (top_n[name].copy() for name in _CANDIDATE_DTYPE.names)
    sizes = np.bincount(arrays.encode(user_idx)[0])
    rank = arrays.concat_ranges(np.ones_like(sizes), sizes)
    columns = [
        users["user_id"].take(user_idx),
        offered["movie_id"].take(movie_idx),
        score,
        rank,
    ]
    return pa.table(columns, schema=_SCORED_SCHEMA)


class _BlockScorer:
    """Score a block of users against the top movies of genre groups sorted by best effect."""

    def __init__(self, users: pa.Table, seen: pa.Table, offered: pa.Table, count: int):
        self._count = count
        self._movie_ids, self._effects = (
            arrays.values(offered[c]) for c in ("movie_id", "effect")
        )
        self._heads = np.flatnonzero(arrays.values(offered["place"]) == 0)
        self._lengths = np.diff(self._heads, append=len(offered))
        genres = offered["dims"].take(self._heads)
        self._n_genres = arrays.list_lengths(genres)

        dims = np.union1d(
            arrays.elements(genres), arrays.elements(users["vector"], "dim")
        )
        group_idx = arrays.parent_indices(self._n_genres)
        genre_idx = np.searchsorted(dims, arrays.elements(genres))
        self._shares = np.zeros((len(dims), len(genres)))
        self._shares[genre_idx, group_idx] = 1 / self._n_genres[group_idx]
        self._tastes = arrays.dense(users["vector"], dims)
        self._starts = arrays.values(users["start"])
        self._floors = arrays.values(users["floor"]) - TIE_MARGIN

        # Column k holds each user's upper bound for a group of k genres, excluding the movie effect.
        top_affinities = np.sort(self._tastes)[:, ::-1][:, : self._n_genres.max()]
        means = top_affinities.cumsum(axis=1) / np.arange(
            1, top_affinities.shape[1] + 1
        )
        self._ceilings = self._starts[:, None] + np.pad(means, [(0, 0), (1, 0)])

        def find_row_indices(name: str, table: pa.Table) -> np.ndarray:
            return arrays.values(
                pc.index_in(seen[name], table[name]).fill_null(-1)
            ).astype(int)

        user_idx = find_row_indices("user_id", users)
        movie_idx = find_row_indices("movie_id", offered)
        in_block = (user_idx >= 0) & (movie_idx >= 0)
        self._seen = np.sort(
            np.append(user_idx[in_block] * len(offered) + movie_idx[in_block], -1)
        )
        self._needed = count + np.bincount(user_idx[in_block], minlength=len(users))

    def walk(self) -> tuple[np.ndarray, int]:
        """Return the concatenated top-N lists, each best first, and the (user, group) pairs scored."""
        active, top_n, completed = (
            np.arange(len(self._starts)),
            np.empty(0, _CANDIDATE_DTYPE),
            [],
        )
        start = n_scored = 0
        while start < len(self._heads) and len(active := self._hopeful(active, start)):
            stop = min(start + max(INITIAL_MOVIE_GROUPS, start // 2), len(self._heads))
            is_active = np.isin(top_n["user"], active)
            completed.append(top_n[~is_active])
            max_candidates = np.minimum(
                self._needed[active] ** 2, self._lengths[start:stop].sum()
            )
            batches = arrays.group_indices(
                np.cumsum(stop - start + max_candidates) // MAX_SCORES_PER_BATCH
            )
            candidates = [
                self._browse(active[batch], np.arange(start, stop)) for batch in batches
            ]
            top_n = self._shortlist(np.concatenate([top_n[is_active], *candidates]))
            start, n_scored = stop, n_scored + len(active) * (stop - start)
        return np.concatenate([*completed, top_n]), n_scored

    def _hopeful(self, users: np.ndarray, start: int) -> np.ndarray:
        """Return the users whose score cutoff is reachable by a group at or after `start`."""
        max_effects = np.full(self._ceilings.shape[1], -np.inf)
        np.maximum.at(
            max_effects, self._n_genres[start:], self._effects[self._heads[start:]]
        )
        return users[
            (self._ceilings[users] + max_effects).max(axis=1) >= self._floors[users]
        ]

    def _browse(self, users: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Return each user's top unseen movies in `groups` that meet their score cutoff."""
        group_starts = self._heads[groups]
        n_needed = self._needed[users]
        offsets = (
            self._starts[users, None] + self._tastes[users] @ self._shares[:, groups]
        )
        max_scores = offsets + self._effects[group_starts]
        # Enough groups have a top movie at or above this bound that at least `count` are unseen.
        lower_bounds = np.sort(max_scores)[
            np.arange(len(users)), -np.minimum(n_needed, len(group_starts))
        ]
        lower_bounds = np.where(
            n_needed <= len(group_starts), lower_bounds - TIE_MARGIN, -np.inf
        )
        cutoffs = np.maximum(self._floors[users], lower_bounds)

        user_idx, group_idx = np.nonzero(max_scores >= cutoffs[:, None])
        n_movies = np.minimum(self._lengths[groups[group_idx]], n_needed[user_idx])
        movie_idx = arrays.concat_ranges(group_starts[group_idx], n_movies)
        score = (
            np.repeat(offsets[user_idx, group_idx], n_movies) + self._effects[movie_idx]
        )
        user_idx = np.repeat(user_idx, n_movies)
        candidates = np.rec.fromarrays(
            [users[user_idx], movie_idx, score], _CANDIDATE_DTYPE
        )[score >= cutoffs[user_idx]]
        pair_keys = candidates["user"] * len(self._effects) + candidates["movie"]
        is_unseen = (
            self._seen[np.searchsorted(self._seen, pair_keys, side="right") - 1]
            != pair_keys
        )
        return self._shortlist(candidates[is_unseen])

    def _shortlist(self, candidates: np.ndarray) -> np.ndarray:
        """Return each user's top N candidates, and update the cutoff of users with a full list."""
        rounded = candidates["score"].round(RANKING_DECIMALS)
        ranked = candidates[
            np.lexsort(
                (self._movie_ids[candidates["movie"]], -rounded, candidates["user"])
            )
        ]
        rank = np.arange(len(ranked)) - np.searchsorted(ranked["user"], ranked["user"])
        cutoff_rows = ranked[rank == self._count - 1]
        self._floors[cutoff_rows["user"]] = cutoff_rows["score"] - TIE_MARGIN
        return ranked[rank < self._count]
