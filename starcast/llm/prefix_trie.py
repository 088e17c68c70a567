"""Build a trie of conversation prefixes to measure savings from prefix caching or shared packing.

1. Each turn is replaced by a 128-bit digest, so no text is shuffled. Conversations are sorted by
   their digests and range-partitioned into shards of equal weight, regardless of prefix skew.
2. Each shard dictionary-encodes its distinct turns and builds a ternary search tree over the ids.
   A single traversal aggregates the conversation, child, leaf and saved-token counts.
3. Only nodes on a shard's first or last path can span shards. Spark merges these boundary nodes.
   Each shard also receives the next shard's first conversation, so once-per-node counts come
   only from the last shard containing the node, and partial counts can simply be summed.

Conversations are split into segments with a bounded number of turns, so no task holds an entire
long conversation. Each later segment starts from a digest of its prefix. The subtree under such a
start node is aggregated first, then attached to the earlier segments of its minimum `conv_id`.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b, sha256
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    isnull,
    lit,
    md5,
    nvl,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starcast.llm.documents import text_or_empty, word_count
from starcast.llm.ternary import NONE, TernaryTree
from starcast.operators import arrays
from starcast.operators.joins import lookup
from starcast.operators.ranking import (
    add_row_number_within,
    running_total,
    running_totals_within,
)
from starcast.operators.shards import Shards
from starcast.sources.scratch import materialise, materialise_with_aggregates

DIGEST_BYTES = 16
# Prefix digest (`origin`) of every conversation's first segment.
ROOT_DIGEST = bytes(DIGEST_BYTES)
SHARD_TURNS = 200_000
# Minimum shard size in full-length segments, so each shard can overlap with the next.
MIN_SEGMENTS = 2
NODE = ["conv_id", "depth"]
SEGMENT = ["conv_id", "start"]
# Counts aggregated from a node's descendants, and all counts that are additive across shards.
SUBTREE_COLUMNS = ["n_children", "n_leaves", "saved_tokens"]
COUNT_COLUMNS = ["n_convs", *SUBTREE_COLUMNS]

# Per-shard partial result for a node. `boundary` is the merge key for nodes that may span shards.
_PARTIAL_NODE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            [*NODE, "parent_conv_id", *COUNT_COLUMNS, "n_tokens"], pa.int64()
        ),
        "is_start": pa.bool_(),
        "boundary": pa.binary(),
        "parent_boundary": pa.binary(),
        "ending": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix, keyed by its minimum `conv_id` and its `depth`.

    `nodes` has `conv_id`, `depth`, `parent_conv_id` (null for the root), `n_convs` (conversations
    sharing the prefix), `n_children`, `n_leaves` (leaves in the subtree), `saved_tokens` and
    `n_tokens`. Tokens are words. `n_tokens` counts those in the node's last turn; `saved_tokens`
    counts those in every turn of the subtree, once per conversation sharing it beyond the first.

    `endings` lists the conversations that end at each node as `conv_id`, `depth` and a bounded,
    ascending array `ending`. A node may have several rows, whose id ranges do not overlap.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_last_turns(self, messages: DataFrame) -> DataFrame:
        """Return `nodes` with the `role` and `text` of each node's last turn (null for the root).

        `messages` must be the input the trie was built from. The text is fetched once per node,
        from its minimum `conv_id`, regardless of how many conversations share it.
        """
        turns = _number_turns(messages, SHARD_TURNS, "role", "text")
        turns = turns.selectExpr("conv_id", "place AS depth", "role", "text")
        return self.nodes.join(turns, NODE, "left")

    def with_ending_digests(self) -> DataFrame:
        """Return `nodes` with `ends_sha256`, the hash of the sorted, comma-joined ids ending there.

        Partial hashes cannot be merged, so a node's ids are streamed through in bounded chunks.
        """
        digest_schema = pa.schema(
            {"conv_id": pa.int64(), "depth": pa.int64(), "ends_sha256": pa.string()}
        )

        def hash_ending_ids(batches):
            rows = (row for batch in batches for row in batch.to_pylist())
            buffer = []
            for _, chunks in groupby(rows, lambda row: (row["conv_id"], row["depth"])):
                hasher = sha256()
                for i, chunk in enumerate(chunks):
                    hasher.update(("," * bool(i) + chunk["ids"]).encode())
                buffer.append({**chunk, "ids": None, "ends_sha256": hasher.hexdigest()})
                if len(buffer) == 10_000:
                    yield pa.RecordBatch.from_pylist(buffer, digest_schema)
                    buffer = []
            yield pa.RecordBatch.from_pylist(buffer, digest_schema)

        ids = array_join(col("ending").cast("array<string>"), ",").alias("ids")
        sorted_endings = self.endings.repartition(*NODE).sortWithinPartitions(
            *NODE, col("ending")[0]
        )
        digests = sorted_endings.select(*NODE, ids).mapInArrow(
            hash_ending_ids, from_arrow_schema(digest_schema)
        )
        return self.nodes.join(digests, NODE, "left").fillna(
            {"ends_sha256": sha256().hexdigest()}
        )


def build_prefix_trie(
    messages: DataFrame,
    conversations: DataFrame | None = None,
    shard_turns: int = SHARD_TURNS,
    segment_turns: int = 256,
) -> PrefixTrie:
    """Build a prefix trie from messages with `conv_id`, `turn`, `role` and `text` columns.

    Turns are equal if their role and full text match, treating null as empty. Messages are ordered
    by `turn`, nulls first, with ties broken by digest; duplicate rows are separate turns. Every
    `conv_id` in `conversations` counts towards the root, even without messages. Rows with a null
    id and extra columns are ignored, and empty input produces no nodes. Each task holds about
    `shard_turns` turns. Neither `shard_turns` nor `segment_turns` affects the result.
    """
    segments = _build_segments(messages, conversations, segment_turns, shard_turns)
    aggregates = {"weight": F.sum(_turn_weight()), "deepest": F.max("start")}
    segments, stats = materialise_with_aggregates(
        segments, **{k: zeroifnull(v) for k, v in aggregates.items()}
    )
    shards = Shards.of_size(messages.sparkSession, stats["weight"], shard_turns)
    shard_weight = max(
        math.ceil(stats["weight"] / shards.count), MIN_SEGMENTS * segment_turns
    )
    build_nodes = partial(
        _build_partial_nodes, shards=shards, shard_weight=shard_weight
    )

    zero_subtree_counts = dict.fromkeys(SUBTREE_COLUMNS, lit(0).cast("long"))
    single_segment_columns = {"origin": lit(ROOT_DIGEST), "goes_on": lit(False)}
    if stats["deepest"]:
        segments = materialise(_add_prefix_digests(segments, segment_turns))
        continuation_nodes = build_nodes(
            segments.where("start > 0").withColumns(zero_subtree_counts)
        )
        start_nodes = _merge_partial_nodes(
            materialise(continuation_nodes.where("is_start"))
        )
        segments = _add_subtree_counts(segments, start_nodes, segment_turns)
    else:
        segments = segments.withColumns(single_segment_columns | zero_subtree_counts)
    partial_nodes = materialise(build_nodes(segments))

    boundary_nodes = materialise(
        partial_nodes.dropna(subset="boundary")
        .groupBy("boundary")
        .agg(F.min("conv_id").alias("smallest"), F.sum("n_children").alias("n"))
    )

    def resolve_boundary_ids(
        rows: DataFrame, id_col: str, boundary_col: str
    ) -> DataFrame:
        """Replace a boundary node's shard-local minimum `conv_id` with the global minimum."""
        lookup_df = boundary_nodes.withColumnRenamed("boundary", boundary_col)
        counts = lookup_df.drop("smallest")
        joined = lookup(
            rows,
            lookup_df.drop("n"),
            boundary_col,
            frequency=counts,
            spread_by=["depth"],
        )
        return joined.withColumn(id_col, nvl("smallest", id_col))

    nodes = _merge_partial_nodes(partial_nodes.where("depth = 0 OR NOT is_start"))
    nodes = resolve_boundary_ids(nodes, "parent_conv_id", "parent_boundary")
    endings = resolve_boundary_ids(
        partial_nodes.where(size("ending") > 0), "conv_id", "boundary"
    )
    return PrefixTrie(
        nodes.select(*NODE, "parent_conv_id", *COUNT_COLUMNS, "n_tokens"),
        endings.select(*NODE, "ending"),
    )


def _turn_weight() -> Column:
    return size("tokens") + 1


def _number_turns(
    messages: DataFrame, turns_per_task: int, *extra_columns: str
) -> DataFrame:
    """Return each turn's `conv_id`, 1-based position `place` and `digest`.

    `extra_columns` may include any of `role`, `text` and `tokens`.
    """
    conv_id = col("conv_id").cast("long")
    role = text_or_empty("role")
    text = text_or_empty()
    digest = sha2(concat_ws(":", octet_length(role), role, text), 256)
    optional_columns = {"role": role, "text": text, "tokens": word_count(text)}
    turns = messages.where(conv_id.isNotNull()).select(
        conv_id,
        "turn",
        substring(digest, 1, 2 * DIGEST_BYTES).alias("digest"),
        *(optional_columns[name].alias(name) for name in extra_columns),
    )
    return add_row_number_within(
        turns, "conv_id", ["turn", "digest"], "place", turns_per_task
    )


def _build_segments(
    messages: DataFrame,
    conversations: DataFrame | None,
    segment_turns: int,
    turns_per_task: int,
) -> DataFrame:
    """Group turns into segments with `conv_id`, the turn offset `start`, `digests` and `tokens`."""
    sorted_turns = sort_array(collect_list(struct("place", "digest", "tokens")))
    segments = (
        _number_turns(messages, turns_per_task, "tokens")
        .groupBy(
            "conv_id",
            expr(f"(place - 1) DIV {segment_turns} * {segment_turns}").alias("start"),
        )
        .agg(unhex(array_join(sorted_turns["digest"], "")), sorted_turns["tokens"])
        .toDF(*SEGMENT, "digests", "tokens")
    )
    if conversations is None:
        return segments
    ids = conversations.select(col("conv_id").cast("long")).dropna().distinct()
    return _join_segments_or_empty(
        segments, ids.withColumn("start", lit(0).cast("long"))
    )


def _join_segments_or_empty(segments: DataFrame, required_df: DataFrame) -> DataFrame:
    """Full outer join `segments` with `required_df`, filling in missing segments as empty."""
    defaults = {
        "digests": expr("nvl(digests, X'')"),
        "tokens": expr("nvl(tokens, array())"),
    }
    return segments.join(required_df, SEGMENT, "full").withColumns(defaults)


def _add_prefix_digests(segments: DataFrame, segment_turns: int) -> DataFrame:
    """Add `origin`, a digest of the preceding segments, and the continuation flag `goes_on`.

    The digest is built from running sums of hashes, so one conversation can span several tasks.
    An empty segment is appended after a full last segment, so that every start node includes all
    of its conversations.
    """
    is_full = size("tokens") == segment_turns
    hash_columns = {
        h: xxhash64(lit(h), "start", "digests").cast("decimal(20, 0)") for h in "ab"
    }
    hashed = (
        segments.where(is_full)
        .withColumns(hash_columns)
        .select(*SEGMENT, *hash_columns)
    )
    hash_sums = running_totals_within(
        hashed, "conv_id", ["start"], {h: col(h) for h in hash_columns}
    )
    prefix_digests = hash_sums.select(
        "conv_id",
        (col("start") + segment_turns).alias("start"),
        unhex(md5(concat_ws(":", *hash_columns))).alias("origin"),
    )
    origin = nvl("origin", lit(ROOT_DIGEST))
    return _join_segments_or_empty(segments, prefix_digests).withColumns(
        {"origin": origin, "goes_on": is_full}
    )


def _add_subtree_counts(
    segments: DataFrame, start_nodes: DataFrame, segment_turns: int
) -> DataFrame:
    """Add counts for the subtree below each segment, attributed only to its minimum `conv_id`."""
    start_nodes = start_nodes.selectExpr("conv_id", "depth AS start", *SUBTREE_COLUMNS)
    continuations = (
        segments.where("start > 0")
        .select(SEGMENT)
        .join(start_nodes, SEGMENT, "left")
        .fillna(0)
    )
    cumulative_columns = {name: col(name) for name in ("n_leaves", "saved_tokens")}
    subtree_counts = running_totals_within(
        continuations, "conv_id", [desc("start")], cumulative_columns
    )
    subtree_counts = subtree_counts.withColumn("start", col("start") - segment_turns)
    return segments.join(subtree_counts, SEGMENT, "left").fillna(0, SUBTREE_COLUMNS)


def _merge_partial_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge into one row per node. The parent id stays shard-local if the parent is a boundary node."""
    group_keys = ["boundary", "parent_boundary", "depth", "n_tokens"]
    min_ids = [F.min(name).alias(name) for name in ("conv_id", "parent_conv_id")]
    sums = [F.sum(name).alias(name) for name in COUNT_COLUMNS]
    merged = (
        partial_nodes.dropna(subset="boundary").groupBy(group_keys).agg(*min_ids, *sums)
    )
    return partial_nodes.where(isnull("boundary")).select(merged.columns).union(merged)


def _build_partial_nodes(
    segments: DataFrame, shards: Shards, shard_weight: int
) -> DataFrame:
    """Range-partition the segments into shards and build each shard's partial nodes.

    Each shard's first segment is also copied to the end of the previous shard.
    """
    paths = segments.withColumn("path", concat("origin", "digests")).drop(
        "origin", "digests"
    )
    with_offsets = running_total(
        paths, ["path", "goes_on", "conv_id"], _turn_weight(), "end"
    )
    end_offsets = col("end"), col("end") - _turn_weight()
    own_shard, previous_shard = (
        call_function("div", end - 1, lit(shard_weight)) for end in end_offsets
    )
    sharded = with_offsets.withColumn(
        "shard", explode(sequence(previous_shard, own_shard))
    )
    sharded = sharded.withColumn("is_own", col("shard") == own_shard)
    return shards.group(sharded).applyInArrow(
        _build_shard_nodes, from_arrow_schema(_PARTIAL_NODE_SCHEMA)
    )


def _build_shard_nodes(rows: pa.Table) -> pa.Table:
    """Build the partial nodes for one shard.

    Each path begins with its `origin` digest, so the root and all segment starts are nodes too.
    """
    rows = rows.sort_by("end")
    paths = rows["path"].to_pylist()
    path_lengths = arrays.list_lengths(rows["tokens"]) + 1
    offsets = arrays.offsets(path_lengths)
    row_indices = arrays.parent_indices(path_lengths)
    _, symbol_ids = np.unique(
        np.frombuffer(b"".join(paths), f"V{DIGEST_BYTES}"), return_inverse=True
    )
    tree = TernaryTree()
    node_paths = tree.insert_sorted(
        pa.ListArray.from_arrays(offsets, symbol_ids).to_pylist()
    )
    node_ids = np.fromiter(chain.from_iterable(node_paths), np.int64)
    num_nodes = len(tree)

    conv_ids, is_own, has_next_segment = (
        arrays.values(rows[c]) for c in ("conv_id", "is_own", "goes_on")
    )
    depths, tokens = np.zeros((2, num_nodes), np.int64)
    depths[node_ids] = arrays.concat_ranges(arrays.values(rows["start"]), path_lengths)
    tokens[np.delete(node_ids, offsets[:-1])] = arrays.elements(rows["tokens"])
    is_last_shard = np.ones(num_nodes, bool)
    is_last_shard[node_ids[~is_own[row_indices]]] = False

    end_nodes = node_ids[offsets[1:] - 1]
    counts = {name: np.zeros(num_nodes, np.int64) for name in COUNT_COLUMNS}
    for name, totals in counts.items():
        np.add.at(
            totals,
            end_nodes,
            is_own * (arrays.values(rows[name]) if name in SUBTREE_COLUMNS else 1),
        )
    counts["conv_id"] = np.full(num_nodes, np.iinfo(np.int64).max)
    np.minimum.at(counts["conv_id"], end_nodes[is_own], conv_ids[is_own])
    has_child = np.isin(np.arange(num_nodes), end_nodes[has_next_segment])
    columns = _accumulate(
        tree, counts, tokens.tolist(), is_last_shard.tolist(), has_child.tolist()
    )

    boundary_keys = [None] * num_nodes
    for row in (0, -1):
        for length, node in enumerate(node_paths[row], 1):
            boundary_keys[node] = blake2b(
                paths[row][: length * DIGEST_BYTES], digest_size=16
            ).digest()
    parents = pa.array(
        columns["parent"], pa.int64(), mask=np.equal(columns["parent"], NONE)
    )
    ending_rows = np.flatnonzero(is_own & ~has_next_segment)
    ending_rows = ending_rows[np.argsort(end_nodes[ending_rows], kind="stable")]
    ending_offsets = arrays.offsets(
        np.bincount(end_nodes[ending_rows], minlength=num_nodes)
    )
    columns |= {
        "depth": depths,
        "parent_conv_id": pa.array(columns["conv_id"]).take(parents),
        "n_tokens": tokens,
        "is_start": parents.is_null(),
        "boundary": boundary_keys,
        "parent_boundary": pa.array(boundary_keys).take(parents),
        "ending": pa.ListArray.from_arrays(ending_offsets, conv_ids[ending_rows]),
    }
    return pa.table(columns, _PARTIAL_NODE_SCHEMA).filter(
        np.greater(columns["n_convs"], 0)
    )


def _accumulate(
    tree: TernaryTree,
    end_node_stats: dict[str, np.ndarray],
    tokens: list[int],
    is_last_shard: list[bool],
    has_child: list[bool],
) -> dict[str, list[int]]:
    """Aggregate statistics bottom-up from each path's end node, visiting children before parents."""
    columns = {name: values.tolist() for name, values in end_node_stats.items()}
    min_ids, n_convs, n_children, n_leaves, saved_tokens = (
        columns[name] for name in ("conv_id", *COUNT_COLUMNS)
    )
    parents = columns["parent"] = [NONE] * len(tree)
    for node, parent, _ in reversed(list(tree.traverse())):
        n_leaves[node] += is_last_shard[node] and not has_child[node]
        saved_tokens[node] += (n_convs[node] - is_last_shard[node]) * tokens[node]
        if parent != NONE:
            parents[node], has_child[parent] = parent, True
            min_ids[parent] = min(min_ids[parent], min_ids[node])
            n_convs[parent] += n_convs[node]
            n_children[parent] += is_last_shard[node]
            n_leaves[parent] += n_leaves[node]
            saved_tokens[parent] += saved_tokens[node]
    return columns
