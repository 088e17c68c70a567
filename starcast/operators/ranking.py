"""Ranks and running totals that never sort a whole table, or a whole group, in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from starcast.operators.joins import lookup
from starcast.sources.scratch import materialise_with_aggregates


def running_total(
    frame: DataFrame, order: Sequence[Column | str], weight: Column, output_col: str
) -> DataFrame:
    """Add `output_col`: the cumulative sum of the integer `weight`, including the current row.

    Ties in `order` are broken arbitrarily. The rows are range-partitioned, each range is summed
    independently, and one total per range is collected to compute the ranges' starting offsets.
    The ranges are materialised first because their sampled bounds would differ between evaluations.
    """
    ranged, n_ranges = _partition_by_range(frame, order)
    totals = dict(ranged.groupBy("_range").agg(F.sum(weight)).collect())
    offsets = accumulate((totals.get(i, 0) for i in range(n_ranges - 1)), initial=0)
    offset = lit(list(offsets))[col("_range")]
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned = ranged.repartitionById(n_ranges, "_range")
    return partitioned.withColumn(
        output_col, offset + F.sum(weight).over(running_window)
    ).drop("_range")


def add_row_number(
    frame: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add `output_col`: the 1-based row number in `order`."""
    return running_total(frame, order, lit(1), output_col)


def running_total_within(
    frame: DataFrame,
    key: str,
    order: Sequence[Column | str],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Like `running_total`, but restarting for each `key`. Groups may be of any size."""
    return running_totals_within(frame, key, order, {output_col: weight})


def running_totals_within(
    frame: DataFrame,
    key: str,
    order: Sequence[Column | str],
    weights: Mapping[str, Column],
) -> DataFrame:
    """Add a `running_total_within` column for each of the named `weights`, using a single sort."""
    ranged, n_ranges = _partition_by_range(frame, [key, *order])
    preceding_ranges = (
        Window.partitionBy(key)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = struct(
        *(F.sum(name).over(preceding_ranges).alias(name) for name in weights)
    )
    # Only a range's first group can start in an earlier range, so there is at most one row each.
    range_offsets = (
        ranged.groupBy(key, "_range")
        .agg(*(F.sum(weight).alias(name) for name, weight in weights.items()))
        .withColumn("_starts", when(F.count("*").over(preceding_ranges) > 0, offsets))
        .select("_range", col(key).alias("_begun"), "_starts")
        .dropna(subset="_starts")
    )
    offset = when(col(key).eqNullSafe(col("_begun")), col("_starts"))
    range_window = Window.partitionBy("_range", key).orderBy(*order)
    running_window = range_window.rowsBetween(Window.unboundedPreceding, 0)
    totals = {
        name: zeroifnull(offset[name]) + F.sum(weight).over(running_window)
        for name, weight in weights.items()
    }
    partitioned = ranged.repartitionById(n_ranges, "_range").join(
        broadcast(range_offsets), "_range", "left"
    )
    return partitioned.withColumns(totals).drop(*range_offsets.columns)


def add_row_number_within(
    frame: DataFrame,
    key: str,
    order: Sequence[Column | str],
    output_col: str,
    rows_per_task: int = 10_000,
) -> DataFrame:
    """Add `output_col`: the 1-based row number within each `key`, which must not be null.

    Groups of more than `rows_per_task` rows are range-partitioned and numbered by several tasks.
    """
    key_counts = frame.groupBy(key).count()
    hot_keys, stats = materialise_with_aggregates(
        key_counts.filter(col("count") > rows_per_task), n=F.count("*")
    )
    row_number = (
        F.row_number().over(Window.partitionBy(key).orderBy(*order)).cast("long")
    )
    if not stats["n"]:
        return frame.withColumn(output_col, row_number)
    skew_hints = {
        "frequency": hot_keys,
        "spread_by": [name for name in order if isinstance(name, str)],
    }
    small_groups, large_groups = (
        lookup(frame, hot_keys, key, how, **skew_hints) for how in ("anti", "semi")
    )
    numbered_large_groups = running_total_within(
        large_groups, key, order, lit(1), output_col
    )
    return small_groups.withColumn(output_col, row_number).unionByName(
        numbered_large_groups
    )


def top_per_group(
    frame: DataFrame, by: str | Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows of each group, with a 1-based `rank`.

    Spark also applies the limit before the shuffle, so a group of any size shuffles at most
    `count` rows per input partition.
    """
    rank = F.row_number().over(Window.partitionBy(by).orderBy(*order))
    return frame.withColumn("rank", rank).filter(col("rank") <= count)


def _partition_by_range(
    frame: DataFrame, order: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Return the materialised rows with their `_range` partition id, and the number of ranges."""
    ranged = frame.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    ranged, stats = materialise_with_aggregates(
        ranged, last=zeroifnull(F.max("_range"))
    )
    return ranged, stats["last"] + 1
