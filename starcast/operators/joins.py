"""Joins from a large, possibly skewed table to tables with few rows per key."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from contextvars import copy_context
from functools import reduce
from operator import or_
from typing import NamedTuple

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starcast.session import shuffle_partitions
from starcast.sources.scratch import (
    COMPACT_WRITE_OPTIONS,
    materialise,
    materialise_all,
    materialise_with_aggregates,
)

# Fraction of rows sampled to detect hot keys. It affects load balance, never the result.
HOT_KEY_SAMPLE_FRACTION = 0.01
# Salt buckets are hash-partitioned, so fewer, larger buckets would overload some tasks.
SALT_BUCKETS_PER_TASK = 8
# Target rows sorted per task for a large batch, even if there are few shuffle partitions.
ROWS_PER_TASK = 500_000
# Maximum hot keys reported by a sketch. Kept small because every task sends one to the driver.
MAX_SKETCH_KEYS = 2048
# Bloom filter size in 64-bit words, and the key count at which it still rejects most rows.
SCREEN_WORDS, SCREEN_KEYS = 2**20, 2**24
# Lower bound on the bytes per value in a scratch table, averaged over a row.
MIN_VALUE_BYTES = 2


class Lookup(NamedTuple):
    """A lookup table with few rows per `key`, and the join type to use."""

    key: str
    table: DataFrame
    how: str = "left"


def estimate_stored_bytes(table: DataFrame) -> int:
    """Return the file size of a stored table or its projection. Other plans are overestimated."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(table: DataFrame) -> bool:
    """Whether `table` is within the session's `spark.sql.autoBroadcastJoinThreshold`.

    The size is that of the files behind the table, so pass a stored or materialised table or
    a projection of one. Spark overstates the size of a pending join, which is then shuffled.
    """
    return _fits_in_memory(table, pieces=1)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    frequency: DataFrame | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join `rows` to `table` without sending all rows of a hot key to one task.

    The table is broadcast if it fits the threshold. Otherwise both sides are shuffled, and each
    hot key is salted into a number of buckets proportional to its share of `rows`. `how` is
    'left', 'inner', 'semi' or 'anti'.

    `frequency` has one row per key: the key columns, followed by a count roughly proportional
    to the key's row count. Pass it when available, since otherwise `rows` is computed an extra
    time for sampling. A stream cannot be sampled, so without `frequency` its skew is handled only
    by adaptive query execution.

    A row's salt is derived from its id columns and its input partition. If the ids are all the
    same, use `spread_by` to name additional columns that distinguish the rows.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return _lookup(rows, table, keys, how, frequency, rows, spread_by)


def chain_lookups(
    rows: DataFrame,
    how: str = "left",
    frequencies: Mapping[str, DataFrame] | None = None,
    **tables: DataFrame,
) -> DataFrame:
    """Chain lookups, each given as `key=table`. Hot keys are detected without running any join."""
    joined = rows
    for key, table in tables.items():
        joined = _lookup(joined, table, [key], how, (frequencies or {}).get(key), rows)
    return joined


def lookup_batch(rows: DataFrame, *lookups: Lookup) -> DataFrame:
    """Chain lookups for rows without precomputed key counts, such as scoring requests.

    If all tables can be broadcast, this is a plain lazy join. Otherwise `rows` is evaluated
    exactly once and written to scratch, and its keys are sketched in the same pass:

    - The most frequent keys are salted, so a new release or a bot is spread across tasks even
      if it does not appear in the tables.
    - Unless key cardinality is very high, a large table is pruned to the batch's keys during the
      scan. The data broadcast or shuffled then scales with the batch, not with the table.
    - The task count scales with the row count, so memory per task stays bounded.
    """
    large_indices = [
        i for i, spec in enumerate(lookups) if not fits_broadcast(spec.table)
    ]
    frequencies, pruned, tasks = {}, {}, 0
    if large_indices and not rows.isStreaming:
        rows, sketches = _materialise_with_sketches(
            rows, {lookups[i].key for i in large_indices}
        )
        frequencies = {
            key: _sketch_to_frequency_table(rows, key, sketch)
            for key, sketch in sketches.items()
        }
        tasks = math.ceil(
            max(sketch.total for sketch in sketches.values()) / ROWS_PER_TASK
        )
        prunable_indices = [
            i for i in large_indices if sketches[lookups[i].key].keys <= SCREEN_KEYS
        ]
        pruned = {i: _prune_lookup_table(lookups[i], rows) for i in prunable_indices}
        # A pruned table is materialised only to find out whether it can be broadcast.
        if small_indices := [
            i for i in prunable_indices if _may_fit_broadcast(lookups[i], sketches)
        ]:
            pruned.update(
                zip(small_indices, materialise_all(*(pruned[i] for i in small_indices)))
            )
    joined = rows
    for i, (key, table, how) in enumerate(lookups):
        right = pruned.get(i, table)
        joined = _lookup(
            joined, right, [key], how, frequencies.get(key), rows, tasks=tasks
        )
    return joined


def materialise_with_key_counts(
    rows: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Materialise `rows` and return them with approximate counts of their most frequent keys.

    The counts come from a fixed-size sketch built during the write. The null key represents all
    remaining keys.
    """
    sketch = struct(F.count("*").alias("total"), _heavy_hitters(key, MAX_SKETCH_KEYS))
    rows, stats = materialise_with_aggregates(
        rows, COMPACT_WRITE_OPTIONS, sketch=sketch
    )
    return rows, _sketch_to_frequency_table(rows, key, stats["sketch"])


def prefilter_by_hash(
    rows: DataFrame, members: DataFrame, key_hash: Column, how: str
) -> DataFrame:
    """Keep rows that may be in `members` ('semi') or are definitely not ('anti'), with no shuffle.

    `key_hash` is a 64-bit hash evaluated on both sides. The members are broadcast as a Bloom filter
    of at most SCREEN_WORDS words, whose false positive rate keeps rising beyond SCREEN_KEYS keys.
    """

    def bit_mask(shift: int) -> Column:
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), bit_index)

    word_index = pmod(shiftright(key_hash, 18), lit(SCREEN_WORDS))
    mask = bit_mask(0).bitwiseOR(bit_mask(6)).bitwiseOR(bit_mask(12))
    bloom_filter = members.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        bitwise_not("_bits").bitwiseAND(mask) == 0
    )
    return rows.join(broadcast(bloom_filter), might_contain, how)


class IterativeJoiner(AbstractContextManager):
    """Joins materialised rows to new tables on every iteration, moving only those tables.

    The first time a table is too large to broadcast, the rows are partitioned by its join key,
    with hot keys salted, and cached on executor disks until the context exits. Lost partitions
    are recomputed from the materialised rows.
    """

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._pinned: dict[str, tuple[_SaltedJoin, DataFrame]] = {}
        # The hot key tables must outlive the scratch space of the step that first needs them.
        self._scope = copy_context()

    def lookup(self, table: DataFrame, key: str) -> DataFrame:
        """Left-join the rows to `table` on `key`, like the module-level `lookup`."""
        if fits_broadcast(table):
            return lookup(self._rows, table, key)
        if key not in self._pinned:
            salted_join = self._scope.run(
                _SaltedJoin, self._rows, [key], self._rows.groupBy(key).count()
            )
            partitioned = salted_join.spread().repartition(
                salted_join.partitions, key, "_slice"
            )
            self._pinned[key] = salted_join, partitioned.persist(StorageLevel.DISK_ONLY)
            # The planner only knows a cache's partitioning once the cache is populated.
            partitioned.count()
        salted_join, partitioned = self._pinned[key]
        return salted_join.join(partitioned, table, "left")

    def __exit__(self, *error: object) -> None:
        for _, partitioned in self._pinned.values():
            partitioned.unpersist()


class _SaltedJoin:
    """A shuffle join that salts each hot key to spread its rows across tasks.

    If more `tasks` are needed than can run concurrently, the partition count is fixed instead of
    being left to adaptive query execution, which coalesces partitions by their compressed size.
    """

    def __init__(
        self, rows: DataFrame, keys: list[str], frequency: DataFrame, tasks: int = 0
    ):
        self._rows, self._keys = rows, keys
        default_partitions = shuffle_partitions(rows.sparkSession)
        schema = rows.schema.toNullable()
        self.partitions = max(default_partitions, tasks)
        self._is_fixed = tasks > min(
            default_partitions, rows.sparkSession.sparkContext.defaultParallelism
        )
        self._key_hash = xxhash64(
            *(col(key).try_cast(schema[key].dataType) for key in keys)
        )
        self._hot = broadcast(find_hot_keys(frequency, self._key_hash, self.partitions))
        self._slices = coalesce("_slices", lit(1))

    def spread(self, by: Sequence[str] = ()) -> DataFrame:
        """Return the rows with a salt column, `_slice`."""
        # The other id columns vary the salt within a partition, and the partition id spreads even
        # identical rows. Unlike a random salt, both are deterministic across task retries.
        id_cols = [name for name in self._rows.columns if name.endswith("_id")]
        has_null_key = reduce(or_, (col(key).isNull() for key in self._keys))
        n_buckets = when(has_null_key, 2 * self.partitions).otherwise(self._slices)
        row_hash = F.hash(lit(0), *id_cols, *by).cast("long") + spark_partition_id()
        return self._sliced(self._rows, pmod(row_hash, n_buckets))

    def join(self, salted: DataFrame, table: DataFrame, how: str) -> DataFrame:
        """Join the `salted` rows to `table`, replicating its rows for every salt of their key."""
        replicated = self._sliced(table, explode(sequence(lit(0), self._slices - 1)))
        keys = [*self._keys, "_slice"]
        if self._is_fixed:
            # Mismatched join key types would cause a second shuffle of the table.
            replicated = replicated.withColumn("_slice", col("_slice").cast("long"))
            salted, replicated = (
                side.repartition(self.partitions, *keys)
                for side in (salted, replicated)
            )
        # A hash join avoids sorting the rows, but unlike a sort-merge join it cannot spill.
        strategy = (
            "shuffle_hash"
            if _fits_in_memory(table, pieces=self.partitions)
            else "merge"
        )
        return salted.join(replicated.hint(strategy), keys, how).drop("_slice")

    def _sliced(self, side: DataFrame, salt: Column) -> DataFrame:
        joined = side.withColumn("_key", self._key_hash).join(self._hot, "_key", "left")
        return joined.select(*side.columns, salt.alias("_slice"))


def _lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    frequency: DataFrame | None,
    key_source: DataFrame,
    spread_by: Sequence[str] = (),
    tasks: int = 0,
) -> DataFrame:
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how!r} join")
    if fits_broadcast(table):
        return rows.join(broadcast(table), keys, how)
    if frequency is None and rows.isStreaming:
        return rows.join(table, keys, how)
    if frequency is None:
        frequency = (
            key_source.select(*keys)
            .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
            .groupBy(*keys)
            .count()
        )
    salted_join = _SaltedJoin(rows, keys, frequency, tasks)
    return salted_join.join(salted_join.spread(spread_by), table, how)


def _materialise_with_sketches(
    rows: DataFrame, keys: set[str]
) -> tuple[DataFrame, dict[str, Row]]:
    """Materialise `rows` and sketch each key column: `total` rows, distinct `keys`, `heaviest`."""
    top_k = min(2 * shuffle_partitions(rows.sparkSession), MAX_SKETCH_KEYS)

    def build_sketch(key: str) -> Column:
        distinct_count = approx_count_distinct(key).alias("keys")
        return struct(
            F.count("*").alias("total"), distinct_count, _heavy_hitters(key, top_k)
        )

    return materialise_with_aggregates(
        rows, COMPACT_WRITE_OPTIONS, **{key: build_sketch(key) for key in keys}
    )


def _heavy_hitters(key: str, top_k: int) -> Column:
    """Return an aggregate of the `top_k` most frequent keys and their approximate counts."""
    max_items_tracked = lit(8 * top_k)
    return call_function("approx_top_k", col(key), lit(top_k), max_items_tracked).alias(
        "heaviest"
    )


def _sketch_to_frequency_table(rows: DataFrame, key: str, sketch: Row) -> DataFrame:
    """Convert a sketch to a table of counts, where the null key represents all infrequent keys."""
    counts = {item: count for item, count in sketch.heaviest if item is not None}
    counts[None] = max(0, sketch.total - sum(counts.values()))
    arrow_table = pa.table({key: list(counts), "count": list(counts.values())})
    schema = rows.select(key).schema.toNullable().add("count", "long")
    return rows.sparkSession.createDataFrame(arrow_table, schema).coalesce(1)


def _prune_lookup_table(spec: Lookup, rows: DataFrame) -> DataFrame:
    """Filter the lookup table to the keys that may occur in `rows`."""
    key_hash = xxhash64(col(spec.key).try_cast(rows.schema[spec.key].dataType))
    return prefilter_by_hash(spec.table, rows, key_hash, "semi")


def _may_fit_broadcast(spec: Lookup, sketches: Mapping[str, Row]) -> bool:
    """Return whether one table row per sketched key could fit the broadcast threshold."""
    min_bytes = sketches[spec.key].keys * len(spec.table.columns) * MIN_VALUE_BYTES
    return min_bytes <= spec.table.sparkSession._jconf.autoBroadcastJoinThreshold()


def _fits_in_memory(table: DataFrame, pieces: int) -> bool:
    return (
        estimate_stored_bytes(table)
        <= pieces * table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def find_hot_keys(frequency: DataFrame, key_hash: Column, partitions: int) -> DataFrame:
    """Find keys that would fill over half a shuffle partition (fewer than two per partition)."""
    count = col(frequency.columns[-1])
    share = try_divide(count, frequency.agg(F.sum(count)).scalar())
    n_buckets = ceil(share * SALT_BUCKETS_PER_TASK * partitions).cast("int")
    bucket_counts = frequency.select(key_hash.alias("_key"), n_buckets.alias("_slices"))
    return materialise(
        bucket_counts.filter(col("_slices") > SALT_BUCKETS_PER_TASK // 2)
    )
