"""Split numpy workloads into bounded-size shards that Spark partitions, shuffles and retries."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from starcast.session import shuffle_partitions

# Grouping keys that avoid another shuffle after `Shards.place`.
TASK_SHARD_KEYS = ["_task", "shard"]


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash `keys` to a deterministic bucket id in [0, `n_buckets`)."""
    return pmod(xxhash64(*keys), lit(n_buckets))


@dataclass(frozen=True)
class Shards:
    """A set of evenly sized shards. The count scales with the data to keep shard size bounded."""

    count: int

    @classmethod
    def of_size(cls, spark: SparkSession, work: float, work_per_shard: float) -> Shards:
        """Create enough shards for `work`, rounded up so that the last wave of tasks is full."""
        parallelism = min(
            shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        return cls(parallelism * max(1, math.ceil(work / work_per_shard / parallelism)))

    def assign(self, df: DataFrame, *keys: Column | str) -> DataFrame:
        """Add `shard` by hashing `keys`. The number of rows per key must be bounded."""
        return df.withColumn("shard", hash_bucket(self.count, *keys))

    def place(self, df: DataFrame) -> DataFrame:
        """Assign each `shard` to a `_task` partition round-robin, as hashing would cause skew."""
        n_tasks = min(self.count, shuffle_partitions(df.sparkSession))
        with_task_id = df.withColumn("_task", (col("shard") % n_tasks).cast("int"))
        return with_task_id.repartitionById(n_tasks, "_task")

    def group(self, df: DataFrame) -> GroupedData:
        """Repartition the rows with `place` and group them by `shard`."""
        return self.place(df).groupBy(TASK_SHARD_KEYS)
