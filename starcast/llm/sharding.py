"""Stable shard assignment using jump consistent hashing (Lamping and Veach, 2014).

A key's shard depends only on the key and the number of shards, so no lookup table is needed.
Growing from n to n + 1 shards moves 1 / (n + 1) of the keys, all of them to the new shard.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from starcast.operators import arrays
from starcast.operators.ranking import add_row_number
from starcast.session import shuffle_partitions
from starcast.sources.scratch import materialise_with_aggregates

# The multiplier of the published algorithm's linear congruential generator.
JUMP_HASH_MULTIPLIER = 2862933555777941757
# A range is skewed if it exceeds twice the mean partition size by more than this many rows.
SPARE_ROWS = 1000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard for each unsigned 64-bit key, using about ln(`shards`) jumps per key."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    next_shard = np.zeros(len(keys))
    while len(active_indices):
        shard_ids[active_indices] = next_shard
        keys = keys * np.uint64(JUMP_HASH_MULTIPLIER) + np.uint64(1)
        next_shard = np.floor(
            (next_shard + 1) * (2.0**31 / ((keys >> np.uint64(33)) + 1.0))
        )
        in_range = next_shard < shards
        active_indices = active_indices[in_range]
        keys = keys[in_range]
        next_shard = next_shard[in_range]
    return shard_ids


def shard_for_key(key: str, shards: int) -> Column:
    """Return the shard for a key column, from the XXH64 of its string value. Nulls share a shard."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(arrays.values(hashes).view(np.uint64), shards))

    return jump_hash_udf(xxhash64(col(key).cast("string")))


def assign_shards(
    docs: DataFrame, shards: int, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add `shard` and `slot`, the row's 0-based position in a deterministic shuffle of its shard.

    All rows are kept, including nulls and duplicates, and existing `shard` and `slot` columns are
    overwritten. Rows are ordered by a seeded hash of `doc_id`, then by a hash of `text`. Each shard
    is numbered in ranges of the first hash, which are counted without reading `text`. Ranges skewed
    by a hot key, duplicate or null ids, or duplicate rows are split further, with the same result.
    Text length has no effect, and empty input produces empty output.
    """
    num_partitions = shuffle_partitions(docs.sparkSession)
    ranges_per_shard = math.ceil(2 * num_partitions / max(shards, 1))
    id_hash = xxhash64(lit(seed), "doc_id")
    sharded = docs.select(
        struct("*").alias("row"),
        shard_for_key(key, shards).alias("shard"),
        struct(id_hash, "doc_id", xxhash64("text")).alias("order"),
        shiftright((shiftright(id_hash, 32) + 2**31) * ranges_per_shard, 32).alias(
            "range"
        ),
    )
    # Bounded by `shards` rows plus two per shuffle partition, regardless of the input.
    range_counts, stats = materialise_with_aggregates(
        sharded.groupBy("shard", "range").count(),
        total=zeroifnull(F.sum("count")),
        most=zeroifnull(F.max("count")),
    )
    skew_threshold = 2 * stats["total"] / num_partitions + SPARE_ROWS
    range_offsets = range_counts.withColumn(
        "crowded", col("count") > skew_threshold
    ).withColumns(
        {"start": _range_offset("shard"), "crowd_start": _range_offset("crowded")}
    )
    sharded = sharded.join(broadcast(range_offsets), ["shard", "range"], "left")

    row_number = F.row_number().over(
        Window.partitionBy("shard", "range").orderBy("order")
    )
    if stats["most"] <= skew_threshold:
        return _assign_slots(sharded, row_number)
    # Duplicate rows are interchangeable, so the input partition id can serve as a tiebreaker.
    skewed = sharded.filter("crowded").withColumn("reader", spark_partition_id())
    skewed = add_row_number(skewed, ["shard", "order", "reader"], "place")
    return _assign_slots(sharded.filter("NOT crowded"), row_number).union(
        _assign_slots(skewed, col("place") - col("crowd_start"))
    )


def write_shards(
    docs: DataFrame, path: str, shards: int, key: str = "doc_id"
) -> DataFrame:
    """Shard `docs`, write them to the new directory `path` partitioned by shard, and read them back."""
    sharded = assign_shards(docs, shards, key)
    ordered = sharded.sortWithinPartitions("shard", "slot")
    ordered.write.parquet(path, partitionBy="shard", compression="zstd")
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def find_rows_to_reshard(
    sharded: DataFrame, shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding to `shards` shards, with their `new_shard`."""
    return sharded.withColumn("new_shard", shard_for_key(key, shards)).filter(
        "new_shard != shard"
    )


def _range_offset(partition_col: str) -> Column:
    """Return the number of rows in preceding ranges with the same value of `partition_col`."""
    window = Window.partitionBy(partition_col).orderBy("shard", "range")
    return F.sum("count").over(window) - col("count")


def _assign_slots(sharded: DataFrame, row_number: Column) -> DataFrame:
    """Return the original rows with `shard` and `slot`, given a 1-based `row_number` per range."""
    with_slots = sharded.withColumn("slot", col("start") + row_number - 1)
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    return with_slots.select(row.alias("row")).select("row.*")
