"""Joins and aggregations on rows that stay partitioned into blocks by one key, such as the user.

Joining ratings to a movie table that is too large to broadcast would scatter each user across
tasks, and aggregating by user would then shuffle a wide row for nearly every rating. Here the
narrow rows are shuffled once, by user. A movie's row is replicated once to each block that holds a
rating of it, so per-user aggregates need no further shuffle. Only hot keys that are too large for
one block are salted, and only their partial aggregates are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from contextvars import copy_context
from copy import copy

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    getbit,
    isnotnull,
    least,
    lit,
    nvl,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from starcast.operators.joins import fits_broadcast, find_hot_keys, lookup
from starcast.operators.shards import Shards
from starcast.sources.scratch import materialise, materialise_with_aggregates

ROWS_PER_BLOCK = 2_000_000
# Maximum table rows per block for a hash join. Above this, use sort-merge, which can spill.
MAX_HASHED_ROWS = 6_000_000
BLOCKS_PER_WORD = 64

# Columns added to each row: its block id, and whether that block holds all rows of its key.
BLOCK, WHOLE = "_block", "_whole"
# Grouping keys for rows that are blocked by user.
USER_BLOCK_KEYS = [BLOCK, "user_id"]

SummaryFn = Callable[[DataFrame], DataFrame]
# The blocks that contain each key, and the total number of table rows after replication.
RoutingTable = tuple[DataFrame, int]


class BlockedRows(AbstractContextManager):
    """`rows` partitioned into blocks by `key`. The block count scales to keep block size bounded.

    The rows are read several times, so pass a materialised DataFrame. `key_counts`, if available,
    has the key column followed by its approximate row count. Inside a `with` statement the blocks
    are cached on executor disks, and lost partitions are recomputed. Rows that are small enough to
    broadcast are not repartitioned. Operations that hold only a value or two per key can use
    blocks that are `stretch` times larger, which reduces the replication of lookup tables.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        key_counts: DataFrame | None = None,
        stretch: int = 1,
    ):
        self.key = key
        self.keys = [BLOCK, key]
        self._source = rows
        self._key_hash = xxhash64(col(key).try_cast(rows.schema[key].dataType))
        self._count, self._hot, self._routes = 0, None, {}
        # Routing tables must outlive the scratch space of the step that first needs them.
        self._scope = copy_context()
        if not fits_broadcast(rows):
            key_counts = rows.groupBy(key).count() if key_counts is None else key_counts
            count_col = key_counts.columns[-1]
            # In counts from a sketch, the null key represents all infrequent keys.
            max_count_expr = F.max(when(isnotnull(key), col(count_col)))
            total, max_count = key_counts.agg(
                zeroifnull(F.sum(count_col)), zeroifnull(max_count_expr)
            ).first()
            self._count = Shards.of_size(
                rows.sparkSession, total, stretch * ROWS_PER_BLOCK
            ).count
            if 2 * max_count * self._count > total:
                self._hot = broadcast(
                    find_hot_keys(key_counts, self._key_hash, self._count)
                )
        self._rows = self._placed(self._marked(rows))

    def __enter__(self) -> BlockedRows:
        if self._count:
            # The planner only knows a cache's partitioning once the cache is populated.
            self._rows.persist(StorageLevel.DISK_ONLY).count()
        return self

    def __exit__(self, *error: object) -> None:
        if self._count:
            self._rows.unpersist()

    def holding(self, rows: DataFrame) -> BlockedRows:
        """Reuse these blocks and routes for other `rows`, each with the ids of a source row."""
        other = copy(self)
        other._rows = self._placed(self._marked(rows))
        return other

    def attach(self, **tables: DataFrame) -> DataFrame:
        """Return the blocked rows left-joined to each table, given as `key=table`."""
        rows = self._rows
        for key, table in tables.items():
            rows = self.lookup(rows, table, key)
        return rows

    def lookup(
        self,
        rows: DataFrame,
        table: DataFrame,
        on: str | Sequence[str],
        in_order: bool = False,
        known: RoutingTable | None = None,
    ) -> DataFrame:
        """Left-join `rows` from `attach` to a table that is unique on `on`, moving only the table.

        `in_order` uses a sort-merge join for a shuffled table, so copies of its rows are adjacent
        and compress well. `known` takes a precomputed `find_routes` result for these rows and keys.
        """
        keys = [on] if isinstance(on, str) else list(on)
        if not self._count or fits_broadcast(table):
            return lookup(rows, table, keys)
        strategy = "merge" if in_order else "shuffle_hash"
        if keys == [self.key]:
            salts = explode(sequence(lit(0), col("_slices") - 1))
            replicated = self._sliced(table).withColumn("_turn", salts)
            block = self._block()
        else:
            routes, n_replicas = known or self._routes_for(rows, keys)
            if n_replicas > self._count * MAX_HASHED_ROWS:
                strategy = "merge"
            bits = explode(sequence(lit(0), lit(min(self._count, BLOCKS_PER_WORD) - 1)))
            replicated = table.join(routes, keys).withColumn("_bit", bits)
            replicated = replicated.filter(getbit("_mask", "_bit") == 1)
            block = zeroifnull(col("_first") + col("_bit"))
        replicated = self._placed(replicated.select(*table.columns, block.alias(BLOCK)))
        return rows.join(replicated.hint(strategy), [BLOCK, *keys], "left")

    def per_key(self, rows: DataFrame, summary_fn: SummaryFn) -> DataFrame:
        """Aggregate `rows` from `attach`. Every grouping in `summary_fn` must include `keys`."""
        if self._hot is None:
            return summary_fn(rows).drop(BLOCK)
        return (
            summary_fn(rows.filter(WHOLE))
            .unionByName(summary_fn(_salted_rows(rows)))
            .drop(BLOCK)
        )

    def with_summary(
        self, rows: DataFrame, summary_fn: SummaryFn, onto: DataFrame | None = None
    ) -> DataFrame:
        """Join each of the `rows` from `attach` to the single `per_key` result row for its key.

        If a table is only needed for the aggregation, pass the same rows without it as `onto`.
        """
        onto = rows if onto is None else onto
        if not self._count:
            return lookup(onto, materialise(self.per_key(rows, summary_fn)), self.key)
        unsalted_summary = summary_fn(rows.filter(WHOLE)).hint("shuffle_hash")
        joined = onto.filter(WHOLE).join(unsalted_summary, self.keys, "left")
        if self._hot is None:
            return joined
        # Safe to broadcast: there are fewer than two hot keys per block.
        salted_summary = broadcast(
            materialise(summary_fn(_salted_rows(rows)).drop(BLOCK))
        )
        return joined.unionByName(
            _salted_rows(onto).join(salted_summary, self.key, "left")
        )

    def per_match(
        self, rows: DataFrame, right: DataFrame, on: str, summary_fn: SummaryFn
    ) -> DataFrame:
        """Like `per_key`, after an inner join to `right`, which has one row per key and `on`.

        The `key_counts` used to size the blocks must also include the rows of `right`.
        """
        keys = [self.key, on]
        if not self._count:
            return self.per_key(lookup(rows, right, keys, "inner"), summary_fn)
        blocked_right = self._marked(right)
        unsalted_right = self._placed(blocked_right.filter(WHOLE).drop(WHOLE)).hint(
            "shuffle_hash"
        )
        result = summary_fn(rows.filter(WHOLE).join(unsalted_right, [BLOCK, *keys]))
        if self._hot is not None:
            salted_right = materialise(_salted_rows(blocked_right).drop(BLOCK, WHOLE))
            result = result.unionByName(
                summary_fn(lookup(_salted_rows(rows), salted_right, keys, "inner"))
            )
        return result.drop(BLOCK)

    def group(
        self, rows: DataFrame, shards: Shards, *keys: Column | str
    ) -> GroupedData:
        """Group `rows` from `attach` into about `shards.count` shards, by `keys` in each block."""
        if not self._count:
            return shards.group(shards.assign(rows, *keys))
        block_shards = Shards(math.ceil(shards.count / self._count))
        return block_shards.assign(rows, BLOCK, *keys).groupBy(BLOCK, "shard")

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add `_slices`, the key's number of salt buckets, which map to consecutive blocks."""
        if self._hot is None:
            return df.withColumn("_slices", lit(1))
        joined = df.withColumn("_key", self._key_hash).join(self._hot, "_key", "left")
        return joined.withColumn(
            "_slices", least(nvl("_slices", lit(1)), lit(self._count))
        )

    def _block(self) -> Column:
        """Return the block id for a key and its salt, `_turn`."""
        n_blocks = lit(self._count)
        salt = col("_turn")
        # With a nullable key, each join would add its own filter, which prevents shuffle reuse.
        return zeroifnull(
            ((pmod(self._key_hash, n_blocks) + salt) % n_blocks).cast("int")
        )

    def _marked(self, rows: DataFrame) -> DataFrame:
        if not self._count:
            return rows.withColumns({BLOCK: lit(0), WHOLE: lit(True)})
        id_cols = sorted(name for name in rows.columns if name.endswith("_id"))
        salted = self._sliced(rows).withColumn(
            "_turn", pmod(F.hash(lit(0), *id_cols), "_slices")
        )
        is_unsalted = col("_slices") == 1
        return salted.select(
            *rows.columns, self._block().alias(BLOCK), is_unsalted.alias(WHOLE)
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._count, BLOCK) if self._count else df

    def _routes_for(self, rows: DataFrame, keys: list[str]) -> RoutingTable:
        """Return the routing table for `keys`, cached only if they are all source columns."""
        if not set(keys) <= set(self._source.columns):
            return find_routes(rows, keys)
        if tuple(keys) not in self._routes:
            routing_table = self._scope.copy().run(
                find_routes, self._marked(self._source), keys
            )
            self._routes[tuple(keys)] = routing_table
        return self._routes[tuple(keys)]


def _salted_rows(rows: DataFrame) -> DataFrame:
    """Return the rows of salted keys, all with block id 0 so that grouping merges their buckets."""
    return rows.filter(~col(WHOLE)).withColumn(BLOCK, lit(0))


def find_routes(rows: DataFrame, keys: list[str]) -> RoutingTable:
    """Return each key's blocks as bitmasks offset by `_first`, and the total replica count."""
    bit = col(BLOCK) % BLOCKS_PER_WORD
    mask = bit_or(call_function("shiftleft", lit(1).cast("long"), bit)).alias("_mask")
    routes, stats = materialise_with_aggregates(
        rows.groupBy(*keys, (col(BLOCK) - bit).alias("_first")).agg(mask),
        copies=zeroifnull(F.sum(bit_count("_mask"))),
    )
    return routes, stats["copies"]
