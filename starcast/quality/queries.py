"""Data quality queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.quality.audits import (
    find_catalogue_issues,
    summarise_line_validation,
    count_rating_set_issues,
)
from starcast.sources.tables import Tables


def audit_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each raw rating file by first failed check, before ingestion."""
    return summarise_line_validation(Tables(spark, data_dir).rating_lines)


def audit_rating_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid values, duplicates, unknown movies and leaked pairs in the three rating sets."""
    tables = Tables(spark, data_dir)
    rating_sets = {
        "ratings": tables.ratings,
        "probe_ratings": tables.probe,
        "holdout_ratings": tables.holdout,
    }
    return count_rating_set_issues(rating_sets, tables.movies)


def audit_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the movies whose title or genres violate the models' assumptions."""
    tables = Tables(spark, data_dir)
    return find_catalogue_issues(tables.ratings, tables.movies)
