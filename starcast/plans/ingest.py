"""Ingest raw text files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.joins import lookup
from starcast.sources.delivery import (
    accepted_ratings,
    parse_movie_lines,
    read_lines,
    rejected_lines,
)
from starcast.sources.scratch import materialise
from starcast.sources.store import Store
from starcast.sources.tables import RATING_COLUMNS


def load_ratings(spark: SparkSession, rating_files: str, output: str) -> Store:
    """Write valid lines to `ratings` and malformed lines, unchanged, to `quarantine`."""
    return Store.open(spark, output).commit(rating_tables(spark, rating_files))


def load_movies(spark: SparkSession, movie_files: str, output: str) -> Store:
    """Write every catalogue line to `movies`, with a null id where the id cannot be parsed."""
    movies = parse_movie_lines(read_lines(spark, movie_files)).drop("line")
    return Store.open(spark, output).commit({"movies": movies})


def load_delivery(
    spark: SparkSession, rating_files: str, movie_files: str, output: str
) -> Store:
    """Write `ratings` enriched with title and genres, along with the `quarantine` table.

    Ratings are left-joined to the catalogue on movie id, so each appears once per matching
    catalogue line, or once with nulls if there is no match.
    """
    tables = rating_tables(spark, rating_files)
    joined = lookup(
        tables["ratings"], read_catalogue_entries(spark, movie_files), "movie_id"
    )
    tables["ratings"] = joined.select(*RATING_COLUMNS, "title", "genres")
    return Store.open(spark, output).commit(tables)


def rating_tables(spark: SparkSession, rating_files: str) -> dict[str, DataFrame]:
    """Return the typed `ratings` and a `quarantine` of rejected lines with their source files."""
    lines = read_lines(spark, rating_files).select("_metadata.file_path", "line")
    return {"ratings": accepted_ratings(lines), "quarantine": rejected_lines(lines)}


def read_catalogue_entries(spark: SparkSession, movie_files: str) -> DataFrame:
    """Return `movie_id`, `title` and `genres` for the catalogue lines that have a valid id."""
    parsed = parse_movie_lines(read_lines(spark, movie_files))
    return materialise(parsed.drop("line").dropna(subset="movie_id"))
