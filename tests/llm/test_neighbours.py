"""Tests for collision-counting nearest-neighbour search against brute force."""

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm import queries
from starcast.llm.neighbours import (
    CollisionIndex,
    Hashing,
    VectorIndex,
    build_index,
    measure_recall,
    nearest_neighbours,
    search_index,
)
from starcast.sources.store import Store
from tests.llm.support import create_df, with_conflicting_columns
from tests.support import read_table

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def recall(neighbours, ids, vectors, query_ids, count):
    """Return mean recall@`count` against brute force, asserting that scores and ranks are correct."""
    hits = 0
    for query_id in query_ids:
        scores = dict(zip(ids, vectors @ vectors[list(ids).index(query_id)]))
        del scores[query_id]
        rows = neighbours[neighbours.query_id == query_id].sort_values("rank")
        assert rows["rank"].tolist() == list(range(1, count + 1))
        assert rows.score.is_monotonic_decreasing
        np.testing.assert_allclose(
            rows.score, [scores[i] for i in rows.vec_id], 1e-12, 1e-12
        )
        hits += len(set(rows.vec_id) & set(sorted(scores, key=scores.get)[-count:]))
    return hits / count / len(query_ids)


def test_embedding_neighbours_query_meets_recall_target(spark, sample_dir):
    table = read_table(sample_dir, "embeddings")
    neighbours = queries.embedding_neighbours(spark, sample_dir).toPandas()
    query_ids = table.vec_id[table.vec_id % 20 == 0]
    assert set(neighbours.query_id) == set(query_ids)
    vectors = np.stack(table.embedding).astype(float)
    assert recall(neighbours, table.vec_id, vectors, query_ids, 20) >= 0.95


@pytest.mark.parametrize("width", [2, 24, 200])
def test_meets_recall_target_across_blocks_with_varying_norms(spark, width):
    rng = np.random.default_rng(width)
    embeddings = rng.normal(0.3, 1, (1500, width)) * rng.lognormal(0, 0.7, (1500, 1))
    embeddings = embeddings.astype(np.float32)
    vectors_df = create_df(spark, enumerate(embeddings), VECTOR_SCHEMA)
    query_df = vectors_df.where("vec_id < 40")
    neighbours_df = nearest_neighbours(vectors_df, query_df, 10, block_values=40_000)
    measured_recall = recall(
        neighbours_df.toPandas(), range(1500), embeddings.astype(float), range(40), 10
    )
    assert measured_recall >= 0.95
    assert measure_recall(neighbours_df, vectors_df, query_df, 10) == pytest.approx(
        measured_recall
    )


def test_collision_index_verifies_few_candidates_on_clustered_data():
    rng = np.random.default_rng(0)
    centres = np.repeat(rng.normal(size=(100, 64)), 40, axis=0)
    vectors = centres + rng.normal(0, 0.2, centres.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    candidate_indices, _ = CollisionIndex(Hashing(), 10, vectors)(
        vectors[0], np.arange(4000) == 0
    )
    assert 10 <= len(candidate_indices) < 40
    assert candidate_indices.max() < 40


def test_saved_index_prunes_most_blocks_on_clustered_data(spark, tmp_path):
    rng = np.random.default_rng(0)
    centres = np.repeat(rng.normal(size=(250, 32)), 32, axis=0)
    embeddings = (centres + rng.normal(0, 0.15, centres.shape)).astype(np.float32)
    vectors_df = create_df(spark, enumerate(embeddings), VECTOR_SCHEMA)
    examined = spark.sparkContext.accumulator(0)
    store = build_index(vectors_df, block_values=64 * 150).save(
        Store.open(spark, str(tmp_path))
    )
    index = VectorIndex.read(store)
    assert index.depth > 1 and index.entries.count() == len(embeddings)

    neighbours = search_index(
        index, vectors_df.where("vec_id % 100 = 0"), 10, examined
    ).toPandas()
    assert (
        recall(
            neighbours, range(8000), embeddings.astype(float), range(0, 8000, 100), 10
        )
        >= 0.95
    )
    assert examined.value < 0.1 * 80 * 8000


def test_prunes_large_blocks_containing_many_clusters(spark):
    rng = np.random.default_rng(0)
    centres = np.repeat(rng.normal(size=(400, 64)), 50, axis=0)
    embeddings = (centres + rng.normal(0, 0.2, centres.shape)).astype(np.float32)
    vectors_df = create_df(spark, enumerate(embeddings), VECTOR_SCHEMA)
    examined = spark.sparkContext.accumulator(0)
    index = build_index(vectors_df, block_values=64 * 4000)
    neighbours = search_index(
        index, vectors_df.where("vec_id % 500 = 0"), 10, examined
    ).toPandas()
    assert (
        recall(
            neighbours,
            range(20_000),
            embeddings.astype(float),
            range(0, 20_000, 500),
            10,
        )
        >= 0.95
    )
    assert examined.value < 0.2 * 40 * 20_000


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    vectors_df = create_df(
        spark, [(i, [0.1, 0.7, -0.3]) for i in range(900)], VECTOR_SCHEMA
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 2"), 4, block_values=10_000
    )
    assert [row.vec_id for row in neighbours_df.orderBy("rank").collect()] == [
        0,
        1,
        3,
        4,
    ]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, [-3, 0]),
        (2, [2, 2]),
        (2, [1, 1]),
        (3, None),
        (4, [0, -0.0]),
        (5, [1, None]),
        (6, [np.nan, 1]),
        (7, [-np.inf, 1]),
        (8, []),
        (9, [5, 5, 5]),
        (None, [9, 9]),
    ]
    vectors_df = with_conflicting_columns(create_df(spark, rows, VECTOR_SCHEMA))
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 0 OR vec_id > 2")
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 2, 2.0),
        (0, 2, 1, -3.0),
    ]
    assert (
        nearest_neighbours(create_df(spark, [], VECTOR_SCHEMA), vectors_df).collect()
        == []
    )
    assert (
        nearest_neighbours(vectors_df, create_df(spark, [], VECTOR_SCHEMA)).collect()
        == []
    )


def test_duplicate_id_is_spread_across_blocks_and_returned_once(spark):
    # ID 7 has 498 distinct vectors, plus 500 duplicates of the one with the largest norm.
    vectors_df = spark.range(1, 1001).selectExpr(
        "if(id < 3, id, 7) AS vec_id", "array(double(least(id, 500)), 1d) AS embedding"
    )
    query_df = spark.range(1).selectExpr("id AS vec_id", "array(1d, 0d) AS embedding")
    index = build_index(vectors_df, block_values=64 * 100)
    assert (
        max(size for _, size in index.entries.groupBy("node").count().collect()) <= 100
    )
    neighbours = search_index(index, query_df, 3).collect()
    assert sorted(map(tuple, neighbours)) == [
        (0, 1, 7, 500),
        (0, 2, 2, 2),
        (0, 3, 1, 1),
    ]
