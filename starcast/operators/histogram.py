"""Histograms on a logarithmic scale."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, log10

from starcast.sources.scratch import materialise_with_aggregates

# Keeps a value that lies exactly on an edge in the lower bin despite rounding.
BIN_EDGE_TOLERANCE = 1e-10


def log_histogram(df: DataFrame, value_col: str, bins: int = 30) -> DataFrame:
    """Count positive values in `bins` bins of equal width in log10: `bin`, `lo`, `hi`, `n`.

    Bins are centred on multiples of their width and closed on the right. Empty bins are kept.
    A constant column yields a single zero-width bin, and empty input yields no bins.
    """
    if bins < 2:
        raise ValueError("a histogram needs at least two bins")
    value_counts, stats = materialise_with_aggregates(
        df.groupBy(value_col).agg(count("*").alias("n")),
        low=F.min(value_col),
        high=F.max(value_col),
    )
    if stats["low"] == stats["high"]:
        edge = col(value_col).cast("double")
        return value_counts.select(
            lit(0).alias("bin"), edge.alias("lo"), edge.alias("hi"), "n"
        )

    log_min = math.log10(stats["low"])
    width = (math.log10(stats["high"]) - log_min) / (bins - 1)
    first_bin = math.ceil(log_min / width - 0.5 - BIN_EDGE_TOLERANCE)
    bin_index = ceil(log10(value_col) / width - 0.5 - BIN_EDGE_TOLERANCE) - first_bin
    empty_bins = df.sparkSession.range(bins, numPartitions=1).select(
        "id", lit(0).alias("n")
    )
    centre = col("id") + first_bin
    return (
        value_counts.select(bin_index.alias("id"), "n")
        .unionByName(empty_bins)
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
        .select(
            col("id").cast("int").alias("bin"),
            F.pow(10.0, (centre - 0.5) * width).alias("lo"),
            F.pow(10.0, (centre + 0.5) * width).alias("hi"),
            "n",
        )
    )
