"""Deterministic, exact-size stratified sampling that depends only on the rows and the seed.

`sampleBy` and `randomSplit` only approximate the requested size and vary with the partitioning.
Here each row is hashed to a sample key (`ticket`), and the lowest keys in each stratum are
selected. The threshold key is found from histograms, so the rows are never sorted.
"""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from starcast.operators.quantiles import QUARTILES, quantiles
from starcast.session import shuffle_partitions
from starcast.sources.scratch import materialise, materialise_with_aggregates

# A row with more duplicates than this is expanded in chunks, across several tasks.
COPIES_PER_RUN = 100_000

SAMPLE_KEY_BITS = 63
HISTOGRAM_BITS = 12


def add_row_id(df: DataFrame, copies_per_run: int = COPIES_PER_RUN) -> DataFrame:
    """Add `row_id`, a row hash that also distinguishes exact duplicates.

    Duplicates are counted and then expanded again with sequence numbers. Numbering them with a
    window would put all duplicates of a row into one task.
    """
    columns, n_copies = df.columns, col("_copies")

    def expand_with_ids(chunks: DataFrame, start: Column) -> DataFrame:
        end = least(n_copies, start + (copies_per_run - 1))
        exploded = chunks.withColumn(
            "_copy", explode(sequence(start.cast("long"), end))
        )
        # xxhash64 skips nulls, so hash each column's null flag as well.
        return exploded.withColumn(
            "row_id", xxhash64(*columns, *map(isnull, columns), "_copy")
        )

    row_counts = df.groupBy(columns).agg(count("*").alias("_copies"))
    has_more_chunks = (n_copies > copies_per_run) & (col("_copy") == 1)
    first_chunks, stats = materialise_with_aggregates(
        expand_with_ids(row_counts, lit(1))
        .withColumn("_copies", when(has_more_chunks, n_copies))
        .drop("_copy"),
        unfinished=count(n_copies),
    )
    with_ids = first_chunks.select(*columns, "row_id")
    if not stats["unfinished"]:
        return with_ids

    chunk_starts = sequence(lit(copies_per_run + 1), n_copies, lit(copies_per_run))
    remaining_chunks = (
        first_chunks.dropna(subset="_copies")
        .withColumn("_first", explode(chunk_starts))
        .repartition(shuffle_partitions(df.sparkSession), "row_id", "_first")
    )
    return with_ids.union(
        expand_with_ids(remaining_chunks, col("_first")).select(with_ids.columns)
    )


def mark_stratified_sample(
    df: DataFrame, target: str, fraction: float, seed: int
) -> DataFrame:
    """Add `stratum`, and mark ceil(fraction * n) of each stratum's n rows as `drawn`.

    The stratum is the number of distinct quartiles of `target`, above its minimum, that a row
    exceeds. `df` must come from `add_row_id`, and is read twice regardless of its size. Samples
    with different seeds are independent.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction to draw must be from 0 to 1, not {fraction}")
    sample_key = shiftrightunsigned(xxhash64(lit(seed), "row_id"), 64 - SAMPLE_KEY_BITS)
    shift = SAMPLE_KEY_BITS - HISTOGRAM_BITS
    binned_key = shiftleft(shiftright(sample_key, shift), shift).alias("ticket")
    coarse_counts = materialise(df.groupBy(target, binned_key).count())

    minimum, *cuts = quantiles(
        coarse_counts, target, {"lowest": 0.0, **QUARTILES}, weight="count"
    ).first()
    exceeds_cut = [
        (col(target) > cut).cast("int") for cut in set(cuts) if cut != minimum
    ]
    stratum = sum(exceeds_cut, lit(0))
    stratified = df.withColumn("stratum", stratum)
    sample_keys = stratified.select(
        "stratum", sample_key.alias("ticket"), lit(1).alias("count")
    )
    # Parse as an exact decimal: 0.1 of 30 rows is 3, but the nearest double would round up to 4.
    share = Fraction(str(fraction))
    thresholds = _find_sample_thresholds(
        coarse_counts.withColumn("stratum", stratum), sample_keys, share
    )
    return stratified.withColumn("drawn", sample_key <= _value_for_stratum(thresholds))


def _find_sample_thresholds(
    coarse_counts: DataFrame, sample_keys: DataFrame, share: Fraction
) -> dict[int, int]:
    """Radix-select each stratum's threshold, narrowing each pass to the bin where its quota ends."""
    thresholds: dict[int, int] = {}
    quotas: dict[int, int] = {}
    counts = coarse_counts
    shift = SAMPLE_KEY_BITS - HISTOGRAM_BITS
    while True:
        prefix = shiftright("ticket", shift)
        histograms = defaultdict(list)
        for stratum, bin_number, n in (
            counts.groupBy("stratum", prefix).sum("count").collect()
        ):
            histograms[stratum].append((bin_number, n))

        boundary_bins, max_bin_size = {}, 0
        for stratum, bins in histograms.items():
            quota = quotas.get(stratum, math.ceil(share * sum(n for _, n in bins)))
            for bin_number, n in sorted(bins):
                if quota <= 0:
                    break
                if quota < n and shift:
                    boundary_bins[stratum], quotas[stratum] = bin_number, quota
                    max_bin_size = max(max_bin_size, n)
                    break
                quota -= n
                thresholds[stratum] = ((bin_number + 1) << shift) - 1
        if not boundary_bins:
            return thresholds
        sample_keys = sample_keys.filter(prefix == _value_for_stratum(boundary_bins))
        # Once fewer keys remain than a histogram has bins, each key can have its own bin.
        shift = (
            max(shift - HISTOGRAM_BITS, 0) if max_bin_size > 2**HISTOGRAM_BITS else 0
        )
        counts = sample_keys = materialise(sample_keys) if shift else sample_keys


def _value_for_stratum(values: dict[int, int]) -> Column:
    """Map each row's stratum to its value, defaulting to -1, which is below every sample key."""
    expr = lit(-1)
    for stratum, value in values.items():
        expr = when(col("stratum") == stratum, value).otherwise(expr)
    return expr
