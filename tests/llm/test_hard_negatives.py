"""Tests for threshold joins and hard-negative mining against brute-force pairwise scoring."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm.hard_negatives import mine_hard_negatives
from starcast.llm.neighbours.cones import MIN_WIDTH
from starcast.llm.threshold_join import (
    InvertedIndex,
    PartitionedVectors,
    top_k_per_window,
)
from starcast.sources.scratch import materialise
from tests.llm.support import create_df, with_conflicting_columns
from tests.support import collect_sorted_rows, shuffle_loads

VECTOR_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def reference_triplets(rows, anchor_ids):
    rows = {
        i: ([math.floor(256 * x) for x in vector], label) for i, vector, label in rows
    }
    triplets = []
    for anchor_id in anchor_ids:
        anchor, anchor_label = rows[anchor_id]
        scores = {
            i: sum(map(int.__mul__, anchor, vector)) for i, (vector, _) in rows.items()
        }
        ranked_ids = sorted(set(rows) - {anchor_id}, key=lambda i: (-scores[i], i))
        for positive_id in [i for i in ranked_ids if rows[i][1] == anchor_label][:5]:
            positive_score = scores[positive_id]
            candidate_ids = (
                i
                for i in ranked_ids
                if 80 * positive_score <= 100 * scores[i] <= 100 * positive_score
            )
            negative_ids = [i for i in candidate_ids if rows[i][1] != anchor_label]
            for rank, i in enumerate(negative_ids[:5], 1):
                triplets.append(
                    (anchor_id, positive_id, rank, i, positive_score, scores[i])
                )
    return sorted(triplets, key=repr)


def build_index(anchors, candidates):
    dim_order = np.arange(candidates.shape[1])
    return InvertedIndex(
        PartitionedVectors(anchors, dim_order),
        PartitionedVectors(candidates, dim_order),
    )


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 10**6), st.integers(0, 13), st.sampled_from([2, 300, 2**28]))
def test_top_k_per_window_matches_brute_force(seed, num_dims, max_abs_value):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-max_abs_value, max_abs_value, (46, num_dims)) * (
        rng.random((46, num_dims)) < 0.7
    )
    anchors, candidates = vectors[:6], vectors[6:]
    scores = anchors @ candidates.T
    windows = []
    expected = []
    for anchor_scores in scores:
        bounds = np.sort(rng.choice(anchor_scores, (3, 2))).tolist()
        windows.append(
            [{"low": a, "high": b, "is_full": rng.random() < 0.3} for a, b in bounds]
        )
        for low, high in bounds:
            in_window = np.flatnonzero((low <= anchor_scores) & (anchor_scores <= high))
            expected.append(
                sorted(in_window.tolist(), key=lambda i: -anchor_scores[i])[:4]
            )
    window_ids, row_ids, top_scores = top_k_per_window(
        build_index(anchors, candidates), pa.chunked_array([windows]), 4
    )
    assert [
        row_ids[window_ids == window_id].tolist() for window_id in range(18)
    ] == expected
    assert (top_scores == scores[window_ids // 3, row_ids]).all()


def test_high_threshold_prunes_most_dimensions_and_pairs():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(200, 64)), 10, axis=0)
    vectors = (vectors + rng.normal(0, 0.1, vectors.shape)) * 0.95 ** np.arange(64)
    vectors = (256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.int64
    )
    index = build_index(vectors[::100], vectors)
    unbounded_windows = pa.chunked_array(
        [[[{"low": -(2**62), "high": 2**62, "is_full": False}]] * 20]
    )
    window_ids, row_ids, _ = top_k_per_window(index, unbounded_windows, 5)
    assert (row_ids // 10 == window_ids * 10).all() and len(row_ids) == 100
    assert index.indexed.max() <= 3 and index.pending.mean() > 0.6


@pytest.mark.parametrize("block_values", [2**20, MIN_WIDTH * 100])
def test_triplets_match_brute_force_with_single_or_multiple_blocks(spark, block_values):
    rng = np.random.default_rng(0)
    # Coarse values produce many ties, and label 9 is so rare that its positives score below zero.
    embeddings = rng.integers(-2, 3, (700, 6)) / 2 * rng.choice([0.1, 1, 3], (700, 1))
    embeddings[::45] = 0
    labels = np.where(np.arange(700) % 200 == 0, 9, rng.integers(0, 3, 700))
    rows = list(zip(range(700), embeddings.tolist(), labels.tolist()))
    vectors_df = create_df(spark, rows, VECTOR_SCHEMA)
    anchors_df = vectors_df.filter("vec_id % 10 = 0")
    triplets_df = mine_hard_negatives(vectors_df, anchors_df, block_values=block_values)
    assert collect_sorted_rows(triplets_df) == reference_triplets(
        rows, range(0, 700, 10)
    )


def test_skewed_vector_and_label_are_spread_across_tasks(spark):
    rows = [
        (i, [1.0, 0.0], 0) if i % 10 else (i, [0.9, i / 4000], 1)
        for i in range(1, 4001)
    ]
    vectors_df = create_df(spark, rows, VECTOR_SCHEMA)
    with shuffle_loads(spark, tasks=8) as loads:
        anchors_df = vectors_df.filter("vec_id < 4")
        triplets_df = materialise(
            mine_hard_negatives(vectors_df, anchors_df, block_values=MIN_WIDTH * 450)
        )
    assert max(map(max, loads)) < 1000 and collect_sorted_rows(
        triplets_df
    ) == reference_triplets(rows, [1, 2, 3])


def test_mining_prunes_other_clusters_and_excess_duplicates(spark):
    rng = np.random.default_rng(0)
    embeddings = np.tile(rng.normal(size=(60, 16)), (50, 1)) + rng.normal(
        0, 0.1, (3000, 16)
    )
    embeddings[::3] = embeddings[0]
    embeddings /= np.linalg.norm(embeddings, axis=1, keepdims=True)
    rows = list(
        zip(range(3000), embeddings.tolist(), rng.integers(0, 2, 3000).tolist())
    )
    vectors_df = create_df(spark, rows, VECTOR_SCHEMA)
    examined = spark.sparkContext.accumulator(0)
    triplets_df = mine_hard_negatives(
        vectors_df,
        vectors_df.filter("vec_id % 49 = 0"),
        block_values=MIN_WIDTH * 200,
        examined=examined,
    )
    anchor_ids = range(0, 3000, 49)
    expected = reference_triplets(rows, anchor_ids)
    assert collect_sorted_rows(triplets_df) == expected and len(expected) == 25 * len(
        anchor_ids
    )
    assert examined.value < len(anchor_ids) * len(rows) / 8


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1, 0], 1),
        (1, [1, 1], 1),
        (2, [0.9, 5], 2),
        (3, [0, 0], 2),
        (4, [0, 1e6], 2),
    ]
    edge_case_rows = [
        *valid_rows[:3],
        (2, [1, 5], 2),
        (None, [1, 0], 2),
        (5, None, 2),
        (6, [1, 0], None),
        (7, [1, None], 2),
        (8, [1, math.nan], 2),
        (9, [1, -math.inf], 2),
        (10, [1, 1e300], 2),
        (11, [1, 0, 0], 2),
        (12, [], 2),
        (13, [], 2),
    ]
    vectors_df = with_conflicting_columns(
        create_df(spark, valid_rows + edge_case_rows, VECTOR_SCHEMA)
    )
    assert collect_sorted_rows(
        mine_hard_negatives(vectors_df, vectors_df)
    ) == reference_triplets(valid_rows, range(5))
    assert (
        mine_hard_negatives(create_df(spark, [], VECTOR_SCHEMA), vectors_df).collect()
        == []
    )
