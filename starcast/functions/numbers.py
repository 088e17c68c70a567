"""Estimators, error metrics and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bround,
    count,
    format_number,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    zip_with,
)

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96

# Scores are rounded to this many decimals for ranking, so that summation order cannot break a tie.
RANKING_DECIMALS = 9

# Rating differences this small are floating-point error, so their sign is meaningless.
FLOAT_TOLERANCE = 1e-12


def shrunk_mean(total: Column, n: Column, penalty: float) -> Column:
    """Return the mean of `n` values, shrunk towards zero by a pseudo-count of `penalty`."""
    return total / (n + float(penalty))


def dot_product(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two equal-length arrays, or null if either is null."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def root_mean_square(value: Column) -> Column:
    """Aggregate to the RMS (the RMSE for errors). Nulls are skipped, so count them separately."""
    return sqrt(avg(value * value))


def standard_error(value: Column) -> Column:
    """Aggregate to the standard error of the mean, or null for fewer than two values."""
    return try_divide(stddev_samp(value), sqrt(count(value)))


def round_for_ranking(score: Column | str) -> Column:
    """Round a score so that floating-point noise does not affect its rank."""
    return F.round(score, RANKING_DECIMALS)


def format_count(n: Column | str) -> Column:
    """Format a count with thousands separators, such as '12,345'."""
    return format_number(n, 0)


def format_mean(mean: Column | str) -> Column:
    """Round a mean to two decimals for display, using half-even rounding."""
    return bround(mean, 2)
