"""Select each user's top N unseen movies from a global ranking.

A cross join of users and movies is too expensive, and a fixed candidate list is too short for
users who have seen most of it. Instead, the ranking is split into pages of 64 movies, and a user's
seen movies on each page are encoded as a 64-bit mask, which Spark can aggregate before the shuffle.
The first page is enough for almost all users; the rest scan only as many pages as they need.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    floor,
    getbit,
    least,
    lit,
    sequence,
    zeroifnull,
)

from starcast.operators.joins import lookup, chain_lookups
from starcast.operators.ranking import add_row_number, top_per_group
from starcast.sources.scratch import materialise, materialise_with_aggregates
from starcast.sources.tables import PAIR_KEYS

PAGE_SIZE = 64


def top_n_unseen(
    users: DataFrame,
    seen: DataFrame,
    movies: DataFrame,
    order: Sequence[Column | str],
    count: int,
) -> DataFrame:
    """Return up to `count` unseen movies per user: user columns, a 1-based `rank`, movie columns.

    `users` and `movies` must be unique by id, and `order` must sort the movies without ties.
    `seen` lists the (user, movie) pairs to exclude and may contain duplicates.
    """
    seen = seen.select(PAIR_KEYS)
    top_movies = movies.orderBy(*order).limit(PAGE_SIZE).toArrow()
    first_page = movies.sparkSession.createDataFrame(
        top_movies.append_column("place", [np.arange(len(top_movies))])
    )
    masks = _build_page_bitmasks(
        lookup(seen, first_page.select("movie_id", "place"), "movie_id", "inner")
    )
    user_masks = users.join(masks.drop("page"), "user_id", "left").fillna({"mask": 0})
    has_enough_unseen = PAGE_SIZE - bit_count("mask") >= count
    user_masks, stats = materialise_with_aggregates(
        user_masks, reading_on=count_if(~has_enough_unseen)
    )

    first_page_users = user_masks.filter(has_enough_unseen).withColumns(
        {"page": lit(0), "listed": lit(0)}
    )
    # Safe to broadcast: the first page has at most PAGE_SIZE rows.
    result = _unseen_positions(first_page_users, count).join(
        broadcast(first_page), "place"
    )
    if stats["reading_on"]:
        remaining_users = user_masks.filter(~has_enough_unseen).drop("mask")
        result = result.unionByName(
            _scan_remaining_pages(remaining_users, seen, movies, order, count)
        )
    return result.select(*users.columns, "rank", *movies.columns)


def _scan_remaining_pages(
    users: DataFrame,
    seen: DataFrame,
    movies: DataFrame,
    order: Sequence[Column | str],
    count: int,
) -> DataFrame:
    """Find unseen movies, scanning the first s + count positions for a user who has seen s."""
    numbered = add_row_number(movies, order, "place")
    ranked_movies = materialise(numbered.withColumn("place", col("place") - 1))
    users = materialise(users)
    seen_positions = chain_lookups(
        seen,
        "inner",
        user_id=users.select("user_id"),
        movie_id=ranked_movies.select("movie_id", "place"),
    )
    masks = materialise(_build_page_bitmasks(seen_positions))
    seen_counts = masks.groupBy("user_id").agg(F.sum(bit_count("mask")).alias("n_seen"))
    last_page = floor((zeroifnull("n_seen") + count - 1) / PAGE_SIZE)
    n_unseen = PAGE_SIZE - bit_count("mask")
    pages = (
        users.join(seen_counts, "user_id", "left")
        .select(*users.columns, explode(sequence(lit(0), last_page)).alias("page"))
        .join(masks, ["user_id", "page"], "left")
        .fillna({"mask": 0})
        .filter(n_unseen > 0)
    )
    candidate_pages = top_per_group(pages, "user_id", ["page"], count).drop("rank")
    rank_offset = (
        F.sum(n_unseen).over(Window.partitionBy("user_id").orderBy("page")) - n_unseen
    )
    positions = _unseen_positions(
        candidate_pages.withColumn("listed", rank_offset), count
    )
    return lookup(positions, ranked_movies, "place", "inner")


def _build_page_bitmasks(seen_positions: DataFrame) -> DataFrame:
    page = floor(col("place") / PAGE_SIZE).alias("page")
    bit = expr(f"shiftleft(1L, int(place % {PAGE_SIZE}))")
    return seen_positions.groupBy("user_id", page).agg(bit_or(bit).alias("mask"))


def _unseen_positions(pages: DataFrame, count: int) -> DataFrame:
    """Explode each page's unset bits into `place` and `rank` rows, offsetting ranks by `listed`."""
    last_bit = least(lit(PAGE_SIZE), count + bit_count("mask")) - 1
    n_seen_before = expr("bit_count(mask & ~shiftleft(-1L, bit))")
    rank = (col("listed") + col("bit") - n_seen_before + 1).cast("int")
    return (
        pages.withColumn("bit", explode(sequence(lit(0), last_bit)))
        .filter((getbit("mask", "bit") == 0) & (rank <= count))
        .withColumns(
            {"rank": rank, "place": col("page").cast("long") * PAGE_SIZE + col("bit")}
        )
        .drop("page", "mask", "listed", "bit")
    )
