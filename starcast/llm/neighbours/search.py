"""Two-pass nearest-neighbour search over the vector index.

The first pass routes each query through the nearest centroids to its home block. The k-th best
score in that block becomes a lower bound (`floor`). The second pass traverses the tree again,
visiting only nodes whose cone bound reaches that score. This pruning is lossless, so recall
depends only on the collision counting.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    nvl,
    sequence,
    try_divide,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starcast.llm.neighbours.collisions import (
    CollisionIndex,
    ScoredCandidates,
    Hashing,
    ProjectionIndex,
    inner_products,
)
from starcast.llm.neighbours.cones import (
    ConeTree,
    to_vector_matrix,
    apply_queries_to_nodes,
    weight,
)
from starcast.llm.neighbours.index import VectorIndex, build_index, filter_valid_vectors
from starcast.operators import arrays
from starcast.operators.joins import lookup
from starcast.operators.ranking import top_per_group
from starcast.operators.shards import hash_bucket
from starcast.sources.scratch import materialise

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
# Takes a query, an exclusion mask and a minimum score; returns row positions and their scores.
SearchFn = Callable[..., ScoredCandidates]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 20,
    hashing: Hashing = Hashing(),
    block_values: int = 2**20,
) -> DataFrame:
    """Index `vectors` and search them for `queries`; see `build_index` and `search_index`."""
    return search_index(build_index(vectors, hashing, block_values), queries, count)


def search_index(
    index: VectorIndex,
    queries: DataFrame,
    count: int = 20,
    examined: Accumulator | None = None,
) -> DataFrame:
    """Return the top `count` matches per query: `query_id`, `rank` (1-based), `vec_id`, `score`.

    Queries and vectors need `vec_id` and `embedding`; other columns are ignored. The score is the
    double-precision inner product, with ties broken by the smaller id. A query never matches its
    own id or vectors of a different dimension. Rows with a null id, or with a null, zero or
    non-finite vector, are dropped. Duplicate ids keep their highest score. If either input is
    empty, so is the result. Each task holds one block and a smaller batch of queries, and
    `examined` accumulates the number of query-vector pairs across tasks.
    """
    if count < 1:
        raise ValueError("at least one neighbour must be asked for")
    tree = ConeTree(index.edges, index.block_values, index.depth)
    search = partial(
        _search_block, partial(_load_block_index, index.hashing, count), count, examined
    )

    def search_nodes(visits: DataFrame) -> DataFrame:
        return apply_queries_to_nodes(
            index.block_values,
            visits,
            index.entries,
            search,
            from_arrow_schema(_RESULT_SCHEMA),
        )

    home_visits = tree.homes(
        filter_valid_vectors(queries).withColumn("floor", lit(-math.inf))
    )
    first_pass = _select_top_k(search_nodes(home_visits), count)
    if not tree.depth:
        return first_pass

    first_pass = materialise(first_pass)
    kth_scores = first_pass.where(col("rank") == count).select(
        col("query_id").alias("vec_id"), "score"
    )
    bounded_queries = lookup(home_visits, kth_scores, "vec_id").withColumn(
        "floor", nvl("score", "floor")
    )
    second_pass = search_nodes(tree.beyond_home(bounded_queries.drop("score")))
    return _select_top_k(second_pass.unionByName(first_pass.drop("rank")), count)


def measure_recall(
    results: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 20,
    block_values: int = 2**20,
) -> float:
    """Return the recall of `results` against the exact, brute-force neighbours of `queries`.

    Every query is compared with every vector, so pass a sample of the queries for a large search.
    """
    vectors = filter_valid_vectors(vectors).distinct()
    num_blocks = math.ceil(
        (vectors.agg(F.sum(weight())).first()[0] or 1) / block_values
    )
    bucketed = vectors.withColumn(
        "node", hash_bucket(num_blocks, "vec_id", "embedding")
    )
    block_ids = explode(sequence(lit(0).cast("long"), lit(num_blocks - 1)))
    visits = (
        filter_valid_vectors(queries)
        .withColumn("node", block_ids)
        .withColumn("floor", lit(-math.inf))
    )
    search = partial(_search_block, _build_exhaustive_search, count, None)
    exact = _select_top_k(
        apply_queries_to_nodes(
            block_values, visits, bucketed, search, from_arrow_schema(_RESULT_SCHEMA)
        ),
        count,
    )
    hits = results.select("query_id", "vec_id", lit(1).alias("hit"))
    joined = exact.join(hits, ["query_id", "vec_id"], "left")
    return joined.agg(
        coalesce(try_divide(F.count("hit"), F.count("*")), lit(1.0))
    ).first()[0]


def _select_top_k(candidates: DataFrame, count: int) -> DataFrame:
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = top_per_group(deduplicated, "query_id", [desc("score"), "vec_id"], count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _load_block_index(
    hashing: Hashing, count: int, block: pa.Table
) -> tuple[np.ndarray, SearchFn]:
    block = block.sort_by("place")
    pages = np.frombuffer(b"".join(block["pages"].to_numpy()), np.uint8).reshape(
        len(block), -1
    )
    keys = np.frombuffer(block["keys"][0].as_py()).reshape(pages.shape[1], -1)
    index = CollisionIndex(
        hashing, count, to_vector_matrix(block), ProjectionIndex(pages.T.copy(), keys)
    )
    return arrays.values(block["vec_id"]), index


def _build_exhaustive_search(block: pa.Table) -> tuple[np.ndarray, SearchFn]:
    vectors = to_vector_matrix(block)

    def search(
        query: np.ndarray, excluded: np.ndarray, floor: float
    ) -> ScoredCandidates:
        return np.flatnonzero(~excluded), inner_products(vectors, query)[~excluded]

    return arrays.values(block["vec_id"]), search


def _search_block(
    load: Callable[[pa.Table], tuple[np.ndarray, SearchFn]],
    count: int,
    examined: Accumulator | None,
    visits: pa.Table,
    block: pa.Table,
) -> pa.Table:
    if not len(block):
        return _RESULT_SCHEMA.empty_table()
    if examined is not None:
        examined.add(len(visits) * len(block))
    (ids, search), results = load(block), [
        (np.empty(0, np.int64),) * 2 + (np.empty(0),)
    ]
    query_ids, floors = (arrays.values(visits[name]) for name in ("vec_id", "floor"))
    for query_id, query, floor in zip(query_ids, to_vector_matrix(visits), floors):
        query_search = partial(search, query, floor=floor)
        for top_ids, scores in _search_distinct_top_k(
            query_search, ids, ids == query_id, count, floor
        ):
            results.append((np.full(len(top_ids), query_id), top_ids, scores))
    return pa.table([*map(np.concatenate, zip(*results))], schema=_RESULT_SCHEMA)


def _search_distinct_top_k(
    search: SearchFn, ids: np.ndarray, excluded: np.ndarray, count: int, floor: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield distinct ids with their best scores.

    If the top results contain duplicate ids, search again, excluding the ids already yielded.
    """
    remaining = count
    while not excluded.all():
        positions, scores = search(excluded)
        if not (k := min(remaining, np.count_nonzero(scores >= floor))):
            return
        top_idx = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        top_idx = top_idx[np.lexsort((ids[positions[top_idx]], -scores[top_idx]))[:k]]
        top_ids, first_idx = np.unique(ids[positions[top_idx]], return_index=True)
        yield top_ids, scores[top_idx[first_idx]]
        if len(top_ids) == len(top_idx):
            return
        remaining -= len(top_ids)
        excluded = excluded | np.isin(ids, top_ids)
