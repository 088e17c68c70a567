"""Column expressions for release year and popularity (ratings per year since release)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import ceil, length, rint, substring, try_divide, when

# Reference year for computing a movie's age.
AS_OF_YEAR = 2018

# Bucket labels: 50, then 100 to 1400 in steps of 100, then 1500 for everything above.
MIN_BUCKET = 50
BUCKET_STEP = 100
MAX_BUCKET = 1500
BUCKETS = (MIN_BUCKET, *range(BUCKET_STEP, MAX_BUCKET + 1, BUCKET_STEP))


def extract_release_year() -> Column:
    """Parse the four digits before the last character of `title`, as in 'Alpha (1995)', or null."""
    suffix = substring("title", -5, 5)
    digits = substring(suffix, 1, 4)
    return when(
        (length(suffix) == 5) & digits.rlike("[0-9]{4}"), digits.try_cast("int")
    )


def yearly_rate(n_ratings: Column, age_years: Column) -> Column:
    """Return ratings per year, rounded half-even to an integer, or null if the age is zero."""
    return rint(try_divide(n_ratings, age_years)).cast("long")


def rate_bucket(n_ratings: Column, age_years: Column) -> Column:
    """Return a movie's popularity bucket by ratings per year, or null if its age is null.

    An age of zero is treated as an infinite rate and falls into the highest bucket.
    """
    rate = yearly_rate(n_ratings, age_years)
    return (
        when((age_years == 0) | (rate > MAX_BUCKET - BUCKET_STEP), MAX_BUCKET)
        .when(rate <= MIN_BUCKET, MIN_BUCKET)
        .otherwise(ceil(rate / BUCKET_STEP) * BUCKET_STEP)
        .cast("int")
    )
