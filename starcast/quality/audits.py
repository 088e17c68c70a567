"""Count the data quality issues that the loaders and models have to handle."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    count_if,
    explode,
    isnull,
    lit,
    size,
    trim,
    when,
    zeroifnull,
)

from starcast.functions.genres import STANDARD_GENRES, parse_model_genres
from starcast.functions.popularity import AS_OF_YEAR, extract_release_year
from starcast.functions.ratings import RATING_SCALE, finite_rating
from starcast.operators.joins import lookup
from starcast.operators.reshape import struct_of, union_with_label, summary_rows
from starcast.sources.delivery import parse_rating_lines
from starcast.sources.tables import PAIR_KEYS, RATING_COLUMNS


def summarise_line_validation(lines: DataFrame) -> DataFrame:
    """Return `n_lines` and `first_line_no` per `file_name` and `verdict` (first failed check)."""
    validation_status = (
        when(trim("line") == "", "blank")
        .when(col("n_fields") != len(RATING_COLUMNS), "field_count")
        .when(~col("accepted"), "bad_id")
        .when(isnull("rating"), "bad_rating")
        .when(isnull("rated_at"), "bad_time")
        .otherwise("ok")
    )
    return (
        parse_rating_lines(lines)
        .groupBy("file_name", validation_status.alias("verdict"))
        .agg(F.count("*").alias("n_lines"), F.min("line_no").alias("first_line_no"))
    )


def count_rating_set_issues(
    rating_sets: Mapping[str, DataFrame], movies: DataFrame
) -> DataFrame:
    """Count invalid values, duplicates and rows that leak into other sets, per `source`."""
    ratings = union_with_label(rating_sets, "source")
    issue_counts = _count_invalid_values(ratings, list(rating_sets), movies).join(
        _count_duplicates(ratings, list(rating_sets)), "source"
    )
    return issue_counts.select(
        "source",
        "n_rows",
        "n_unrated",
        "n_off_scale",
        "n_undated",
        "n_copies",
        "n_repeated_pairs",
        "n_unlisted",
        "n_shared_pairs",
    )


def _count_invalid_values(
    ratings: DataFrame, sources: list[str], movies: DataFrame
) -> DataFrame:
    checks = {
        "n_rows": lit(True),
        "n_unrated": finite_rating().isNull(),
        "n_off_scale": ~finite_rating().isin(*RATING_SCALE),
        "n_undated": zeroifnull("rated_at") <= 0,
        "n_unlisted": isnull("listed"),
    }
    catalogue_ids = movies.select("movie_id", lit(True).alias("listed"))

    def aggregate_source(source: str) -> Column:
        in_source = col("source") == source
        return struct_of(
            source=source, **{name: count_if(in_source & col(name)) for name in checks}
        )

    return summary_rows(
        lookup(ratings, catalogue_ids, "movie_id").withColumns(checks),
        map(aggregate_source, sources),
    )


def _count_duplicates(ratings: DataFrame, sources: list[str]) -> DataFrame:
    """Count duplicate rows, duplicate user-movie pairs and pairs shared with other sources.

    All sources are aggregated together, first by full row and then by pair, to avoid a join.
    """
    indexes = range(len(sources))
    pair_counts = (
        ratings.groupBy(RATING_COLUMNS)
        .agg(
            *(count_if(col("source") == sources[i]).alias(f"rows_{i}") for i in indexes)
        )
        .groupBy(PAIR_KEYS)
        .agg(
            *(F.sum(f"rows_{i}").alias(f"rows_{i}") for i in indexes),
            *(count_if(col(f"rows_{i}") > 0).alias(f"distinct_{i}") for i in indexes),
        )
    )
    total_count = sum(col(f"rows_{i}") for i in indexes)

    def aggregate_source(index: int) -> Column:
        source_count = col(f"rows_{index}")
        duplicate_counts = {
            "n_copies": source_count - col(f"distinct_{index}"),
            "n_repeated_pairs": when(source_count > 0, source_count - 1),
            "n_shared_pairs": when(total_count > source_count, source_count),
        }
        totals = {
            name: zeroifnull(F.sum(count)) for name, count in duplicate_counts.items()
        }
        return struct_of(source=sources[index], **totals)

    return summary_rows(pair_counts, map(aggregate_source, indexes))


def find_catalogue_issues(
    ratings: DataFrame, movies: DataFrame, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Return one row per movie and `problem`, with the number of affected rows in `n_ratings`."""
    year, genres = col("year"), col("genre_list")
    checks = {
        "no_year": year.isNull(),
        "too_recent": year >= as_of_year,
        "no_genre": size(genres) == 0,
        "odd_genre": size(array_except(genres, lit(list(STANDARD_GENRES)))) > 0,
    }
    failed_checks = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return (
        movies.withColumns(
            {"year": extract_release_year(), "genre_list": parse_model_genres()}
        )
        .select("movie_id", failed_checks.alias("problems"))
        .join(ratings.groupBy("movie_id").count(), "movie_id", "full")
        .select(
            "movie_id",
            explode(coalesce("problems", lit(["unlisted"]))).alias("problem"),
            zeroifnull("count").alias("n_ratings"),
        )
    )
