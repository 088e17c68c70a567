"""SimHash near-duplicate detection with pigeonring filtering (Qin and Xiao, 2018).

A fingerprint is split into m segments arranged in a ring. If two fingerprints differ in at most t
bits, there is a start segment from which every chain of l consecutive segments differs in at most
l * t / m bits. The short chains force whole segments to be equal, which provides the bucket keys.
The longer chains prune candidate pairs within a bucket before the full Hamming distance check.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, batched, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    size,
    struct,
)

from starcast.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from starcast.llm.documents import document_key, apply_copy_plan, text_or_empty
from starcast.operators import arrays
from starcast.operators.joins import lookup
from starcast.sources.scratch import materialise, materialise_with_aggregates

HASH_SEED = 42
UINT64_MASK = 2**64 - 1
SHINGLE_BATCH_SIZE = 50_000
EDGE_BATCH_SIZE = 500_000


@dataclass(frozen=True)
class PigeonringFilter:
    """Candidate filter for fingerprint pairs within Hamming distance `distance`.

    Fingerprints are split into `segments` segments, and the first `keyed` from each start form the
    bucket keys. The defaults give each fingerprint 24 keys of 32 bits, so unrelated fingerprints
    rarely collide even among billions. `segments` and `keyed` do not affect the result.
    """

    distance: int = 3
    segments: int = 8
    keyed: int = 5

    def __post_init__(self):
        if not (
            0 <= self.distance < self.segments <= 64
            and 1 <= self.keyed <= self.segments
        ):
            raise ValueError(
                "a ring needs 0 <= distance < segments <= 64, 1 <= keyed <= segments"
            )

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of `length` segments."""
        return length * self.distance // self.segments

    def rotations(self, bits: int = UINT64_MASK) -> list[list[int]]:
        """Split the set bits of `bits` into segment masks and return every rotation of them."""
        segment_positions = np.array_split(
            [i for i in range(64) if bits >> i & 1], self.segments
        )
        masks = [sum(1 << int(i) for i in segment) for segment in segment_positions]
        return [masks[start:] + masks[:start] for start in range(self.segments)]

    def keys(self, bits: int = UINT64_MASK) -> list[tuple[int, int]]:
        """Return the (start segment, signed mask) pairs that define the bucket keys.

        Two fingerprints whose chains from a start are within budget match on one of its masks.
        """
        mismatch_patterns = [
            mismatched
            for mismatched in combinations(range(self.keyed), self.budget(self.keyed))
            if all(
                num_mismatches <= self.budget(segment + 1)
                for num_mismatches, segment in enumerate(mismatched, 1)
            )
        ]
        return [
            (
                start,
                _to_signed_int64(
                    sum(masks[i] for i in range(self.keyed) if i not in mismatched)
                ),
            )
            for start, masks in enumerate(self.rotations(bits))
            for mismatched in mismatch_patterns
        ]

    def chains(self) -> list[tuple[np.ndarray, int]]:
        """Return (masks by start, budget) for the longest chain of each budget below `distance`."""
        masks = np.array(
            [list(accumulate(ring)) for ring in self.rotations()], np.uint64
        )
        max_length_by_budget = {
            self.budget(length): length for length in range(1, self.segments)
        }
        return [
            (masks[:, length - 1], budget)
            for budget, length in max_length_by_budget.items()
        ]


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a non-null text's word shingles as a signed 64-bit integer.

    Only ASCII letters are lowercased, and words are split on ASCII whitespace. A bit is set if it
    is set in the XXH64 of more than half of the shingles, including duplicates. A text shorter
    than `shingle_words` words is a single shingle, and a text with no words has fingerprint 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    ring: PigeonringFilter = PigeonringFilter(),
    bucket_limit: int = 1024,
) -> DataFrame:
    """Return edges with the same connected components as the graph of all near-duplicate pairs.

    The input holds distinct `fingerprint` values. Tasks emit a spanning forest rather than every
    pair. A bucket with more than `bucket_limit` fingerprints is split by reapplying the filter to
    the bits that vary within it, so no pair is missed.
    """
    bucket_cols = ["start", "mask", "value"]
    keys = [struct(lit(start), lit(mask).cast("long")) for start, mask in ring.keys()]
    members = fingerprints.select(
        "fingerprint", inline(array(*keys)).alias("start", "mask")
    )

    @arrow_udf("array<long>")
    def refine_masks(varying_bits: pa.Array) -> pa.Array:
        masks = [
            [~bits | mask for _, mask in ring.keys(bits)]
            for bits in varying_bits.to_pylist()
        ]
        return pa.array(masks, pa.list_(pa.int64()))

    finalised_dfs = []
    while True:
        members = members.withColumn("value", expr("fingerprint & mask"))
        varying_bits = expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias(
            "varying"
        )
        bucket_stats = members.groupBy(*bucket_cols).agg(
            varying_bits, count("*").alias("size")
        )
        needs_split = (col("size") > bucket_limit) & (
            bit_count("varying") >= ring.segments
        )
        oversized, metrics = materialise_with_aggregates(
            bucket_stats.filter(needs_split), buckets=count("*")
        )
        if not metrics["buckets"]:
            break
        splits = materialise(
            oversized.select(*bucket_cols, refine_masks("varying").alias("finer"))
        )
        with_splits = lookup(
            members, splits, bucket_cols, frequency=oversized.drop("varying")
        )
        finalised_dfs.append(with_splits.filter("finer IS NULL").drop("finer"))
        refined = with_splits.select(
            "fingerprint", "start", explode("finer").alias("mask")
        )
        members = materialise(refined.distinct())

    buckets = (
        reduce(DataFrame.unionByName, finalised_dfs, members)
        .repartition(*bucket_cols)
        .groupBy(*bucket_cols)
        .agg(collect_list("fingerprint").alias("members"))
        .filter(size("members") > 1)
    )
    return buckets.select("start", "members").mapInArrow(
        partial(_build_bucket_edges, ring), EDGE_SCHEMA
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    ring: PigeonringFilter = PigeonringFilter(),
    bucket_limit: int = 1024,
) -> DataFrame:
    """Group documents whose fingerprints are transitively within `ring.distance` bits.

    Returns one row per input row, including duplicates, with `key`, `doc_id`, `fingerprint`,
    `component_id` (the smallest id in the group) and `leader` (that document's key). Null and
    empty texts have fingerprint 0 and are grouped like any other. Null ids sort last, texts are
    never truncated, and other columns are ignored. Empty input produces empty output.
    """
    fingerprint_col = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    doc_fingerprints = materialise(docs.select(document_key(), fingerprint_col))
    unique_fingerprints = materialise(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("first"), count("*").alias("rows")
        )
    )
    parents = connected_components(
        find_near_duplicate_edges(unique_fingerprints, ring, bucket_limit)
    )
    with_parent = unique_fingerprints.join(
        parents.toDF("fingerprint", "parent"), "fingerprint", "left"
    )
    with_root = materialise(
        with_parent.withColumn("root", coalesce("parent", "fingerprint"))
    )
    groups = with_root.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("rows").alias("size")
    )
    groups = materialise(groups.filter("size > 1"))
    leader_lookup = lookup(
        with_root, groups, "root", "inner", frequency=groups.select("root", "size")
    )
    leader_lookup = materialise(leader_lookup.select("fingerprint", "leader", "rows"))

    with_leader = lookup(
        doc_fingerprints,
        leader_lookup,
        "fingerprint",
        frequency=leader_lookup.drop("leader"),
    )
    leader = coalesce("leader", "key")
    component_id = leader["doc_id"].alias("component_id")
    return with_leader.select(
        "key", "key.doc_id", "fingerprint", component_id, leader.alias("leader")
    )


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, per `group_near_duplicates` group."""
    groups = group_near_duplicates(docs, **kwargs)
    num_copies = F.max(col("key") == col("leader")).cast("long")
    plan = groups.groupBy("key").agg(
        count("*").alias("rows"), num_copies.alias("copies")
    )
    return apply_copy_plan(docs, document_key(), plan, few_changes=True)


def _to_signed_int64(bits: int) -> int:
    return bits - 2**64 if bits >= 2**63 else bits


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    votes = np.zeros(64, np.int64)
    for batch in batched(shingles, SHINGLE_BATCH_SIZE):
        digests = b"".join(
            [xxhash.xxh64_digest(shingle, HASH_SEED) for shingle in batch]
        )
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(batch)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def _build_bucket_edges(
    ring: PigeonringFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer a partition's near-duplicate pairs and emit a spanning forest per full buffer."""
    chains = ring.chains()
    buffer, num_buffered = [], 0

    def build_spanning_forest() -> pa.RecordBatch:
        node, parent = contract_edges(*np.concatenate(buffer, axis=1))
        return pa.record_batch({"node": node, "parent": parent})

    for batch in batches:
        for pairs in _iter_near_pairs(batch, chains, ring.distance):
            buffer.append(pairs)
            num_buffered += pairs.shape[1]
            if num_buffered > EDGE_BATCH_SIZE:
                yield build_spanning_forest()
                buffer, num_buffered = [], 0
    if num_buffered:
        yield build_spanning_forest()


def _iter_near_pairs(
    buckets: pa.RecordBatch, chains: list[tuple[np.ndarray, int]], max_distance: int
) -> Iterator[np.ndarray]:
    """Yield each bucket's near-duplicate pairs by comparing its members at increasing offsets."""
    sizes = arrays.list_lengths(buckets["members"])
    members = arrays.elements(buckets["members"])
    start_segments = np.repeat(arrays.values(buckets["start"]), sizes)
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    indices = np.arange(len(members))
    for offset in range(1, sizes.max(initial=0)):
        left = indices = indices[indices + offset < bucket_ends[indices]]
        diff_bits = (members[left] ^ members[left + offset]).view(np.uint64)
        for masks, budget in chains:
            within_budget = (
                np.bitwise_count(diff_bits & masks[start_segments[left]]) <= budget
            )
            left = left[within_budget]
            diff_bits = diff_bits[within_budget]
        left = left[np.bitwise_count(diff_bits) <= max_distance]
        if len(left):
            yield np.stack([members[left], members[left + offset]])
