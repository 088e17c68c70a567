"""User similarity based on mean rating per genre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, collect_list, explode, sort_array, struct

from starcast.functions.genres import hash_genres
from starcast.functions.ratings import filter_valid_ratings
from starcast.operators.joins import lookup
from starcast.operators.nearest import SearchSettings, nearest_neighbours


def find_similar_users(
    ratings: DataFrame,
    movies: DataFrame,
    count: int = 5,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each user's nearest neighbours as `user_id`, `rank`, `neighbour_id`, `distance`.

    Each user is represented by a vector of mean ratings per genre, with 0 for unrated genres.
    Distance is Euclidean. Users with no rated genres are excluded. The search is approximate.
    """
    catalogue = movies.select("movie_id", hash_genres().alias("dims"))
    profiles = (
        lookup(filter_valid_ratings(ratings), catalogue, "movie_id", "inner")
        .select(col("user_id").alias("id"), explode("dims").alias("dim"), "rating")
        .groupBy("id", "dim")
        .agg(avg("rating").alias("value"))
        # collect_list gains nothing from map-side aggregation, so shuffle the rows first.
        .repartition("id")
        .groupBy("id")
        .agg(sort_array(collect_list(struct("dim", "value"))).alias("vector"))
    )
    neighbours = nearest_neighbours(profiles, count, settings)
    return neighbours.select(
        col("id").alias("user_id"), "rank", "neighbour_id", "distance"
    )
