"""Exact quantiles and box plots. Spark's `percentile` would hold a whole group in memory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    floor,
    lit,
    percentile,
    struct,
    when,
)

from starcast.operators.joins import fits_broadcast, lookup
from starcast.operators.ranking import running_total
from starcast.sources.scratch import materialise

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Whisker length in interquartile ranges. The tolerance keeps a value on the fence an inlier.
WHISKER_IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9


def quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute linearly interpolated quantiles of each group's non-null values, one column each.

    Values are first aggregated to counts, which leaves only a few rows for a rating scale. If the
    counts are too large for one task, the quantiles are selected from a distributed sort. `weight`
    optionally names a column of frequency weights.
    """
    grouped = df.dropna(subset=value_col).groupBy(*by, col(value_col).alias("value"))
    counts = materialise(grouped.agg(F.sum(weight or lit(1)).alias("count")))
    if not fits_broadcast(counts):
        return _quantiles_by_position(counts, probabilities, by)
    return counts.groupBy(*by).agg(
        *(
            percentile("value", p, col("count")).alias(name)
            for name, p in probabilities.items()
        )
    )


def _quantiles_by_position(
    counts: DataFrame, probabilities: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    # A struct equals itself even when its fields are null, which makes the join key null-safe.
    grouped = counts.withColumn("group", struct(lit(0).alias("_all"), *by))
    cumulative = materialise(
        running_total(grouped, [*by, "value"], col("count"), "end")
    )
    value_start = col("end") - col("count")
    group_bounds = cumulative.groupBy("group").agg(
        F.min(value_start).alias("start"), F.sum("count").alias("size")
    )

    def value_at(index: Column) -> Column:
        position = col("start") + index
        return F.max(
            when((value_start <= position) & (position < col("end")), col("value"))
        )

    def quantile(p: float) -> Column:
        index = (col("size") - 1) * p
        lower = value_at(floor(index))
        upper = value_at(ceil(index))
        return lower + (upper - lower) * F.max(index - floor(index))

    return (
        lookup(cumulative, materialise(group_bounds), "group")
        .groupBy(*by)
        .agg(*(quantile(p).alias(name) for name, p in probabilities.items()))
    )


def with_quartiles_and_outliers(df: DataFrame, value_col: str, by: str) -> DataFrame:
    """Add the quartiles of each row's group, including the null group, and an `is_outlier` flag."""
    group_key = struct(by).alias("_group")
    quartiles = materialise(
        quantiles(df, value_col, QUARTILES, [by]).select(group_key, *QUARTILES)
    )
    fence_offset = WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1")) + FENCE_TOLERANCE
    is_inlier = col(value_col).between(
        col("q1") - fence_offset, col("q3") + fence_offset
    )
    joined = lookup(df.select("*", group_key), quartiles, "_group")
    return joined.withColumn("is_outlier", ~is_inlier).drop("_group")


def box_statistics(df: DataFrame, value_col: str, by: str) -> DataFrame:
    """Aggregate `with_quartiles_and_outliers` output to `n`, quartiles, whiskers, `n_outliers`."""
    inlier = when(~col("is_outlier"), col(value_col))
    return df.groupBy(by).agg(
        count(value_col).alias("n"),
        *(F.max(name).alias(name) for name in QUARTILES),
        F.min(inlier).alias("whisker_lo"),
        F.max(inlier).alias("whisker_hi"),
        count_if("is_outlier").alias("n_outliers"),
    )
