"""Tests for the prefix trie against a dictionary-based reference, using synthetic conversations."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starcast.llm.prefix_trie import build_prefix_trie
from starcast.llm.ternary import NONE, TernaryTree
from starcast.sources.scratch import materialise
from tests.llm.support import create_df, with_conflicting_columns
from tests.support import collect_sorted_rows, shuffle_loads

MESSAGE_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    internal_nodes = {prefix[:-1] for prefix in ids_by_prefix if prefix}
    nodes = []
    for prefix, conv_ids in ids_by_prefix.items():
        depth = len(prefix)
        subtree = [other for other in ids_by_prefix if other[:depth] == prefix]
        ending_ids = ",".join(
            str(c) for c in conv_ids if len(conversations[c]) == depth
        )
        savings = (
            (len(ids_by_prefix[p]) - 1) * len(p[-1][1].encode().split())
            for p in subtree
            if p
        )
        nodes.append(
            (
                conv_ids[0],
                depth,
                ids_by_prefix[prefix[:-1]][0] if prefix else None,
                len(conv_ids),
                sum(len(other) == depth + 1 for other in subtree),
                sum(other not in internal_nodes for other in subtree),
                sum(savings),
                hashlib.sha256(ending_ids.encode()).hexdigest(),
            )
        )
    return sorted(nodes, key=repr)


def collect_trie_rows(trie):
    return collect_sorted_rows(trie.with_ending_digests().drop("n_tokens"))


@given(st.lists(st.lists(st.integers(0, 3), max_size=5)).map(sorted))
def test_tree_has_one_node_per_prefix_and_visits_parents_first(sequences):
    tree, nodes = TernaryTree(), {(): NONE}
    for sequence, path in zip(sequences, tree.insert_sorted(sequences), strict=True):
        for length, node in enumerate(path, 1):
            assert nodes.setdefault(tuple(sequence[:length]), node) == node
    parents = {NONE: None} | {node: parent for node, parent, _ in tree.traverse()}
    assert len(tree) + 1 == len(nodes) == len(parents)
    for prefix, node in list(nodes.items())[1:]:
        assert parents[node] == nodes[prefix[:-1]]
        assert list(parents).index(parents[node]) < list(parents).index(node)


def test_median_insertion_balances_tree_and_deep_paths_avoid_recursion():
    tree = TernaryTree()
    tree.insert_sorted([[symbol] for symbol in range(1023)])
    assert max(steps for _, _, steps in tree.traverse()) == 9
    tree.insert([0] * 50_000)
    assert sum(1 for _ in tree.traverse()) == 1022 + 50_000


@pytest.mark.parametrize(
    ("shard_turns", "segment_turns"), [(200_000, 256), (30, 12), (9, 2)]
)
def test_trie_matches_reference_for_any_shard_and_segment_size(
    spark, shard_turns, segment_turns
):
    rng = random.Random(segment_turns)
    turns = [
        ("user", "hi there"),
        ("assistant", "hi there"),
        ("user", " one\ttwo  three\n"),
    ]
    conversations = {
        c: rng.choices(turns, [6, 1, 1], k=rng.randrange(10)) for c in range(-20, 180)
    }
    rows = [
        (c, 2 * i, *turn)
        for c, conv in conversations.items()
        for i, turn in enumerate(conv)
    ]
    messages = create_df(spark, rng.sample(rows, len(rows)), MESSAGE_SCHEMA)
    conv_ids_df = spark.range(-20, 180).toDF("conv_id")
    trie = build_prefix_trie(messages, conv_ids_df, shard_turns, segment_turns)
    assert collect_trie_rows(trie) == reference_trie(conversations)


def test_duplicate_and_long_conversations_do_not_skew_shuffles(spark):
    messages = spark.range(6000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, -1, id) AS conv_id",
        "id AS turn",
        "'user' AS role",
        "if(id % 3 = 1, 'the same', string(id)) AS text",
    )
    with shuffle_loads(spark, tasks=8) as loads:
        trie = build_prefix_trie(messages, shard_turns=1000, segment_turns=50)
        shared_nodes = materialise(trie.nodes.filter("n_convs > 1"))
    assert max(map(max, loads)) < 1500
    root, common = collect_sorted_rows(shared_nodes)
    assert root == (-1, 0, None, 4001, 2002, 2002, 3998, 0)
    assert common == (1, 1, -1, 2000, 0, 1, 3998, 2)


def test_segments_of_one_conversation_are_distributed_across_tasks(spark):
    columns = "7L AS conv_id", "id AS turn", "'user' AS role", "'again' AS text"
    messages = spark.range(3000, numPartitions=4).selectExpr(*columns)
    with shuffle_loads(spark, tasks=8) as loads:
        trie = build_prefix_trie(messages, messages, shard_turns=400, segment_turns=2)
        nodes = materialise(trie.nodes)
    assert all(max(load) < sum(load) / 3 for load in loads if sum(load) > 500)
    expected = [
        (7, d, 7 if d else None, 1, int(d < 3000), 1, 0, int(d > 0))
        for d in range(3001)
    ]
    assert collect_sorted_rows(nodes) == sorted(expected, key=repr)


def test_with_last_turns_adds_role_and_text_to_each_node(spark):
    rows = [(c, 0, "system", "Be brief.") for c in (3, 4)] + [
        (4, 1, None, "Hi"),
        (4, 1, "x", None),
    ]
    messages = create_df(spark, rows, MESSAGE_SCHEMA)
    turns = build_prefix_trie(messages).with_last_turns(messages).sort("depth")
    root, shared, *tied = map(tuple, turns.select("n_convs", "role", "text").collect())
    assert (root, shared) == ((2, None, None), (2, "system", "Be brief."))
    assert sorted(tied) == [(1, "", "Hi"), (1, "x", "")]


def test_handles_edge_case_messages(spark):
    long_text = "word " * 200_000
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", long_text),
        (2, 1, "user", long_text),
        (3, 0, "a:b", "c"),
        (4, 0, "a", "b:c"),
        (None, 0, "user", "nobody"),
    ]
    trie = build_prefix_trie(
        with_conflicting_columns(create_df(spark, rows, MESSAGE_SCHEMA))
    )
    conversations = {
        1: [("", ""), ("user", long_text)],
        3: [("a:b", "c")],
        4: [("a", "b:c")],
    }
    assert collect_trie_rows(trie) == reference_trie(
        conversations | {2: [*conversations[1], ("user", long_text)]}
    )
    assert (
        collect_trie_rows(build_prefix_trie(create_df(spark, [], MESSAGE_SCHEMA))) == []
    )
