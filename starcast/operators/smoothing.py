"""Local linear regression with tricube weights (Cleveland, 1979), computed from grouped sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    percentile,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from starcast.functions.numbers import Z_95
from starcast.sources.scratch import materialise_with_aggregates


def local_linear_trend(
    df: DataFrame, x: str, y: str, points: int = 80, span: float = 0.75
) -> DataFrame:
    """Smooth `y` against a discrete `x`, returning `point_no`, `x`, `fit`, `lo` and `hi`.

    The curve is evaluated at evenly spaced points, each using the nearest `span` fraction of the
    distinct x values. `lo` and `hi` bound a 95% confidence band based on the pooled within-group
    variance of y. Values that cannot be estimated from the data are null.

    The input is first aggregated to one row per distinct x, so each point's task processes only
    those rows. Integer rates derived from N ratings have at most about 2 * sqrt(N) distinct values.
    """
    if points < 2:
        raise ValueError("a trend needs at least two points")
    n = col("n")
    levels, stats = materialise_with_aggregates(
        df.dropna(subset=[x, y])
        .groupBy(col(x).cast("double").alias("level"))
        .agg(count("*").alias("n"), avg(y).alias("mean"), var_pop(y).alias("variance")),
        low=F.min("level"),
        high=F.max("level"),
        pooled=try_divide(F.sum(n * col("variance")), F.sum(n - 1)),
    )
    x_min, x_max, pooled_var = (
        lit(stats[name]).cast("double") for name in ("low", "high", "pooled")
    )

    point_window = Window.partitionBy("point_no")
    offset = col("level") - col("at")
    bandwidth = col("reach")
    weight = col("weight")
    distance, level_weight = F.abs(offset), n * weight
    centred = col("centred")

    def weighted_mean(value: Column) -> Column:
        return try_divide(F.sum(level_weight * value).over(point_window), "total_mass")

    tricube = when(
        distance < bandwidth, (1 - (distance / bandwidth) ** 3) ** 3
    ).otherwise(0.0)
    weighted = (
        levels.withColumn("point_no", explode(sequence(lit(0), lit(points - 1))))
        .withColumn("at", x_min + (x_max - x_min) * col("point_no") / (points - 1))
        .withColumn("reach", percentile(distance, span).over(point_window))
        .withColumn("weight", tricube)
        .withColumn("total_mass", F.sum(level_weight).over(point_window))
        .withColumn("centre", weighted_mean(offset))
        .withColumn("centred", offset - col("centre"))
        # Centre twice to avoid precision loss in the slope when one level dominates the weights.
        .withColumn("centred", centred - weighted_mean(centred))
        .withColumn(
            "spread", F.sum(level_weight * centred * centred).over(point_window)
        )
    )

    # Influence of a single observation at each level on the fitted value at the evaluation point.
    influence = try_divide(weight, "total_mass") - try_divide(
        weight * col("centre") * centred, "spread"
    )
    fit = when(count_if(weight > 0) >= 2, F.sum(n * influence * col("mean")))
    margin = Z_95 * sqrt(pooled_var * F.sum(n * influence * influence))
    return weighted.groupBy("point_no").agg(
        F.max("at").alias(x),
        fit.alias("fit"),
        (fit - margin).alias("lo"),
        (fit + margin).alias("hi"),
    )
