"""Rating statistics by genre and genre combination. `summary` is the output of `movie_summary`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from starcast.functions.genres import NO_GENRE, parse_genres
from starcast.functions.numbers import (
    FLOAT_TOLERANCE,
    round_for_ranking,
    format_count,
    format_mean,
)
from starcast.operators.joins import lookup
from starcast.operators.ranking import add_row_number
from starcast.operators.reshape import struct_of, summary_rows

# Minimum number of ratings for a genre combination to be included in a chart.
MIN_RATINGS_TO_CHART = 50_000

# Default regular expressions to match against genre strings.
GENRE_PATTERNS = (
    "Drama",
    "War",
    "Action",
    "Sci-Fi|Fantasy",
    "^Comedy$",
    "Horror.*IMAX",
)


def combination_intervals(
    summary: DataFrame, charted_from: int = MIN_RATINGS_TO_CHART, z: float = 3.0
) -> DataFrame:
    """Return each genre string's mean rating, +/- `z` standard errors, and `rank` by mean."""
    n, total = F.sum("n"), F.sum("total")
    # Total sum of squares = within-movie + between-movie. The between-movie term is forced to
    # exactly 0 when all movie means are equal.
    movie_mean = col("total") / col("n")
    ss_between = greatest(
        F.sum(col("total") * movie_mean) - total * total / n, lit(0.0)
    )
    means_differ = F.max(movie_mean) - F.min(movie_mean) > FLOAT_TOLERANCE
    ss_total = F.sum("scatter") + when(means_differ, ss_between).otherwise(0)
    mean = total / n
    se = sqrt(try_divide(ss_total, n - 1) / n)
    intervals = (
        summary.filter("n > 0")
        .groupBy("genres")
        .agg(
            n.alias("n"),
            mean.alias("mean_rating"),
            se.alias("se"),
            (mean - z * se).alias("lo"),
            (mean + z * se).alias("hi"),
            (n >= charted_from).alias("charted"),
        )
    )
    order_by = [round_for_ranking("mean_rating"), asc_nulls_last("genres")]
    return add_row_number(intervals, order_by, "rank").withColumn(
        "rank", col("rank").cast("int")
    )


def combinations_per_genre(summary: DataFrame) -> DataFrame:
    """Count the distinct genre strings that contain each individual `genre`."""
    exploded = (
        summary.select("genres")
        .distinct()
        .select(explode(parse_genres()).alias("genre"))
    )
    return exploded.groupBy("genre").agg(count("*").alias("n_combinations"))


def build_genre_vocabulary(summary: DataFrame) -> DataFrame:
    """Index genres in code point order: `position` includes `NO_GENRE`, `model_position` omits it."""
    genre = col("genre")
    position = col("position")
    indexed = add_row_number(combinations_per_genre(summary), ["genre"], "position")
    n_placeholders = indexed.agg(count_if(genre == NO_GENRE)).scalar()
    model_position = when(genre < NO_GENRE, position).when(
        genre > NO_GENRE, position - n_placeholders
    )
    return indexed.select(
        "genre",
        position.cast("int").alias("position"),
        model_position.cast("int").alias("model_position"),
        "n_combinations",
    )


def genre_means(summary: DataFrame) -> DataFrame:
    """Return `n_ratings` and `mean_rating` per genre, both raw and formatted for display.

    A rating counts once for each genre of its movie.
    """
    n = F.sum("n")
    mean = F.sum("total") / n
    return (
        summary.filter("n > 0")
        .withColumn("genre", explode(parse_genres()))
        .groupBy("genre")
        .agg(
            n.alias("n_ratings"),
            mean.alias("mean_rating"),
            format_mean(mean).alias("mean_shown"),
            format_count(n).alias("n_shown"),
        )
    )


def extremes(means: DataFrame) -> DataFrame:
    """Return the most, least, best and worst rated genres from the output of `genre_means`.

    Ties are broken by genre name. The `NO_GENRE` placeholder is excluded from the two minima,
    where it would otherwise be selected just because it is rare.
    """

    def argmin(measure: str, column: str, sign: int, is_eligible: Column) -> Column:
        value = col(column).cast("double")
        row = struct_of(measure=measure, genre=col("genre"), value=value)
        return F.min(when(is_eligible, struct_of(key=sign * value, row=row)))["row"]

    include_all = lit(True)
    has_genre = col("genre") != NO_GENRE
    aggregates = [
        argmin("most_rated", "n_ratings", -1, include_all),
        argmin("least_rated", "n_ratings", 1, has_genre),
        argmin("best_rated", "mean_rating", -1, include_all),
        argmin("worst_rated", "mean_rating", 1, has_genre),
    ]
    return summary_rows(means, aggregates).dropna(subset="genre")


def pattern_means(
    summary: DataFrame, patterns: Sequence[str] = GENRE_PATTERNS
) -> DataFrame:
    """Return rating count, movie count and mean rating for the genre strings matching each regex."""

    def aggregate_pattern(pattern: str) -> Column:
        is_match = col("genres").rlike(pattern)
        n, total = (F.sum(when(is_match, col(name))) for name in ("n", "total"))
        return struct_of(
            pattern=pattern,
            n_ratings=zeroifnull(n),
            n_movies=count_if(is_match),
            mean_rating=total / n,
        )

    return summary_rows(summary.filter("n > 0"), map(aggregate_pattern, patterns))


def estimate_audience_sizes(
    ratings: DataFrame, movies: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """Return exact `n_ratings` and HyperLogLog estimates of distinct users and movies per genre.

    Only the sketches are shuffled. With `lg_config_k=14` the standard error is 0.8%.
    """

    def approx_distinct(column: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, lg_config_k))

    catalogue = movies.select("movie_id", parse_genres().alias("genre_list"))
    return (
        lookup(ratings, catalogue, "movie_id", "inner")
        .withColumn("genre", explode("genre_list"))
        .groupBy("genre")
        .agg(
            count("*").alias("n_ratings"),
            approx_distinct("user_id").alias("approx_users"),
            approx_distinct("movie_id").alias("approx_movies"),
        )
    )
