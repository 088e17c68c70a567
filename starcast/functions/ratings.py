"""Validate rating values and timestamps."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_from_unix_date, lit, pmod, unix_micros, when

SECONDS_PER_DAY = 86_400
FIRST_SECOND_OF_YEAR_10000 = 253_402_300_800

# 0.5 to 5 stars in half-star steps.
RATING_SCALE = tuple(step / 2 for step in range(1, 11))


def has_rating() -> Column:
    """Return true if `rating` is finite. Uses a range check to allow predicate pushdown."""
    return col("rating").between(-sys.float_info.max, sys.float_info.max)


def finite_rating() -> Column:
    """Return `rating` with NaN and infinite values set to null so that aggregates skip them."""
    return when(has_rating(), col("rating"))


def filter_valid_ratings(df: DataFrame) -> DataFrame:
    """Keep the rows that have a finite rating."""
    return df.filter(has_rating())


def valid_rated_at() -> Column:
    """Return `rated_at`, or null if it is unset (zero or negative) or after the year 9999."""
    epoch_seconds = col("rated_at")
    return when(epoch_seconds.between(1, FIRST_SECOND_OF_YEAR_10000 - 1), epoch_seconds)


def rating_date() -> Column:
    """Return the UTC date of `rated_at` regardless of the session time zone, or null if invalid."""
    return _to_utc_date(valid_rated_at(), SECONDS_PER_DAY)


def received_date() -> Column:
    """Return the UTC date of `received_at` regardless of the session time zone."""
    return _to_utc_date(unix_micros("received_at"), SECONDS_PER_DAY * 1_000_000)


def _to_utc_date(epoch_time: Column, units_per_day: int) -> Column:
    day_start = epoch_time - pmod(epoch_time, lit(units_per_day))
    return date_from_unix_date((day_start / units_per_day).cast("int"))
