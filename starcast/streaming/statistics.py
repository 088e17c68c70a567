"""Streaming jobs that maintain statistics incrementally.

Each job stores counts and sums and adds every micro-batch to them, so results are independent of
batch boundaries and arrival order, and a late rating updates the day it belongs to. A batch writes
only the movies or days that it contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sqrt, try_divide
from pyspark.sql.streaming import StreamingQuery

from starcast.functions.genres import parse_genres
from starcast.functions.ratings import filter_valid_ratings, rating_date, received_date
from starcast.models.baseline import (
    DEFAULT_PENALTY,
    fit_movie_effects,
    movie_effect,
    movie_totals,
)
from starcast.models.saved import SavedModel
from starcast.operators.joins import Lookup, lookup_batch
from starcast.sources.store import Store
from starcast.sources.tables import FEED_SCHEMA
from starcast.streaming.loading import read_deduplicated_feed
from starcast.streaming.runtime import Pace, read_landing_stream, write_stream_to_store
from starcast.streaming.totals import AggregateTable

MOVIE_TOTALS = AggregateTable(
    "movie_totals",
    ["movie_id"],
    "movie_id BIGINT, movie_n BIGINT, movie_total DOUBLE, n_new BIGINT",
)
DAILY_GENRE_TOTALS = AggregateTable(
    "genre_days",
    ["rated_on", "genre"],
    "rated_on DATE, genre STRING, n_ratings BIGINT, total DOUBLE",
)
DAILY_ERROR_TOTALS = AggregateTable(
    "error_days",
    ["received_on"],
    "received_on DATE, n_scored BIGINT, n_unscored BIGINT, error DOUBLE, squared_error DOUBLE",
)


def start_movie_effects(
    spark: SparkSession,
    landing: str,
    output: str,
    history: DataFrame,
    penalty: float = DEFAULT_PENALTY,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Incrementally update regularized movie effects. `history` is read on the first start only.

    Every batch shifts the global mean and therefore every movie's effect. Effects are thus derived
    on read from the stored penalty and each movie's totals, which only its own ratings change.
    """

    def update_totals(store: Store, batch_df: DataFrame) -> Store:
        increments_df = movie_totals(batch_df).withColumn("n_new", col("movie_n"))
        return MOVIE_TOTALS.add(store, increments_df, penalty=penalty)

    store = Store.open(spark, output)
    if MOVIE_TOTALS.name not in store.tables:
        history_totals_df = movie_totals(history).withColumn(
            "n_new", lit(0).cast("long")
        )
        MOVIE_TOTALS.add(store, history_totals_df, penalty=penalty)
    return write_stream_to_store(
        read_deduplicated_feed(spark, landing, pace),
        landing,
        output,
        pace,
        update_totals,
    )


def read_movie_effects(spark: SparkSession, output: str) -> DataFrame:
    """Return each movie's rating count `n` (`n_new` from the feed), `mean_rating` and effect `b_i`."""
    store = Store.open(spark, output)
    rating_count = col("movie_n")
    penalty = store.properties.get("penalty", DEFAULT_PENALTY)
    effects_df, _ = fit_movie_effects(MOVIE_TOTALS.read(store), [penalty])
    return effects_df.select(
        "movie_id",
        rating_count.alias("n"),
        "n_new",
        (col("movie_total") / rating_count).alias("mean_rating"),
        movie_effect(penalty).alias("b_i"),
    )


def start_genre_days(
    spark: SparkSession,
    landing: str,
    output: str,
    movies: DataFrame,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Incrementally update the rating count and sum per genre and rating date."""
    genre_lookup = Lookup("movie_id", movies.select("movie_id", "genres"))

    def update_totals(store: Store, batch_df: DataFrame) -> Store:
        daily_movie_totals_df = (
            batch_df.groupBy(rating_date().alias("rated_on"), "movie_id")
            .agg(count("*").alias("n_ratings"), F.sum("rating").alias("total"))
            .dropna(subset="rated_on")
        )
        increments_df = lookup_batch(daily_movie_totals_df, genre_lookup).select(
            "rated_on", explode(parse_genres()).alias("genre"), "n_ratings", "total"
        )
        return DAILY_GENRE_TOTALS.add(store, increments_df)

    return write_stream_to_store(
        read_deduplicated_feed(spark, landing, pace),
        landing,
        output,
        pace,
        update_totals,
    )


def read_daily_genre_stats(spark: SparkSession, output: str) -> DataFrame:
    """Return `n_ratings` and `mean_rating` per `rated_on` and `genre`."""
    totals_df = DAILY_GENRE_TOTALS.read(Store.open(spark, output))
    return totals_df.withColumn("mean_rating", col("total") / col("n_ratings")).drop(
        "total"
    )


def start_error_monitor(
    spark: SparkSession,
    landing: str,
    output: str,
    model: SavedModel,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Track a fixed model's prediction errors on the feed per arrival date, without deduplicating."""

    def update_totals(store: Store, batch_df: DataFrame) -> Store:
        error = col("rating") - col("pred")
        increments_df = model.score(batch_df).select(
            received_date().alias("received_on"),
            error.isNotNull().cast("long").alias("n_scored"),
            error.isNull().cast("long").alias("n_unscored"),
            error.alias("error"),
            (error * error).alias("squared_error"),
        )
        return DAILY_ERROR_TOTALS.add(store, increments_df)

    feed_df = filter_valid_ratings(
        read_landing_stream(spark, landing, "parquet", FEED_SCHEMA, pace)
    )
    return write_stream_to_store(feed_df, landing, output, pace, update_totals)


def read_daily_errors(spark: SparkSession, output: str) -> DataFrame:
    """Return `n_scored`, `n_unscored`, `bias` (mean error) and `rmse` per `received_on`."""
    totals_df = DAILY_ERROR_TOTALS.read(Store.open(spark, output))
    return totals_df.select(
        "received_on",
        "n_scored",
        "n_unscored",
        try_divide("error", "n_scored").alias("bias"),
        sqrt(try_divide("squared_error", "n_scored")).alias("rmse"),
    )
