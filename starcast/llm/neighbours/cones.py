"""A cone tree over blocks of vectors, used to prune blocks during search (Ram and Gray, 2012).

Rows start in a root node. Nodes too large for one task are split around centroids fitted on a
sample, level by level, until every leaf fits in a block. Each node stores bounding cones that
contain all of its vectors and give an upper bound on their scores against a query.

Rows and queries have `vec_id`, `embedding` and `node`; other columns are passed through. Vectors
under the same root must have the same non-zero dimension, and root names must not contain '/'.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    nvl,
    sequence,
    struct,
    substring_index,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from starcast.llm.clustering import (
    farthest_first_clustering,
    find_nearest_centroid,
    spherical_kmeans,
)
from starcast.llm.neighbours.collisions import norms
from starcast.operators import arrays
from starcast.operators.joins import lookup
from starcast.operators.shards import hash_bucket
from starcast.sources.scratch import materialise, materialise_with_aggregates

# Maximum number of children per node and of bounding cones per block.
FANOUT, BLOCK_CONES = 64, 256
# A node's centroids are fitted on a sample of about one block, but at least this many vectors.
MIN_SAMPLE_SIZE = 256
# Minimum dimension for size estimates: a short vector's projections take more space than it does.
MIN_WIDTH = 64
# Cones are widened by this angle, which comfortably exceeds floating-point rounding error.
ANGLE_TOLERANCE = 1e-6
# Query batch size as a fraction of the block size, chosen to keep tasks short.
BATCH_FRACTION = 1 / 4
BOUND_BATCH_SIZE = 64

# A cone is defined by a unit `axis`, the `cosine` of its half-angle and a range of vector norms.
CONE_TYPE = pa.struct(
    {
        "axis": pa.list_(pa.float64()),
        "cosine": pa.float64(),
        "shortest": pa.float64(),
        "longest": pa.float64(),
    }
)
_CHILD_SCHEMA = pa.schema(
    {"node": pa.string(), "child": pa.string(), "centre": pa.list_(pa.float64())}
)
_NODE_CONES_SCHEMA = pa.schema({"node": pa.string(), "cones": pa.list_(CONE_TYPE)})


@dataclass(frozen=True)
class ConeTree:
    """A tree with `depth` levels above leaf blocks of at most `block_values` values.

    `edges` has one row per `node` and `child` pair, with the child's `centre` and `cones`.
    """

    edges: DataFrame
    block_values: int
    depth: int

    @classmethod
    def link(
        cls, levels: list[DataFrame], block_cones: DataFrame, block_values: int
    ) -> ConeTree:
        """Build the tree from `partition_into_blocks` levels and each block's `node` and `cones`."""
        if not levels:
            empty_edges = _CHILD_SCHEMA.append(
                _NODE_CONES_SCHEMA.field("cones")
            ).empty_table()
            return cls(
                block_cones.sparkSession.createDataFrame(empty_edges), block_values, 0
            )
        default_cones = array(struct(col("centre").alias("axis"), *CONE_TYPE.names[1:]))
        block_cones = block_cones.selectExpr("node AS child", "cones")
        edges = reduce(DataFrame.unionByName, levels).join(block_cones, "child", "left")
        edges = edges.select(
            *_CHILD_SCHEMA.names, nvl("cones", default_cones).alias("cones")
        )
        return cls(materialise(edges), block_values, len(levels))

    def homes(self, queries: DataFrame) -> DataFrame:
        """Route each query from its root to its home block by following the nearest centroids."""
        return (
            self._descend(queries, _route_to_nearest_child) if self.depth else queries
        )

    def beyond_home(self, routed_queries: DataFrame) -> DataFrame:
        """Replicate each query to every non-home block whose score bound reaches its `floor`."""
        root_columns = {"home": col("node"), "node": substring_index("node", "/", 1)}
        visits = self._descend(
            materialise(routed_queries.withColumns(root_columns)),
            _route_to_candidate_children,
        )
        return visits.where("node != home")

    def _descend(self, visits: DataFrame, route_fn: Callable) -> DataFrame:
        """Apply `route_fn` at each level and return the visits that reach a leaf block."""
        visits_by_level = [visits]
        for _ in range(self.depth):
            routed = apply_queries_to_nodes(
                self.block_values,
                visits_by_level[-1],
                self.edges,
                route_fn,
                visits.schema,
            )
            visits_by_level.append(materialise(routed))
        return lookup(
            reduce(DataFrame.union, visits_by_level),
            self.edges.select("node"),
            "node",
            "anti",
        )


def partition_into_blocks(
    rows: DataFrame, block_values: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split oversized nodes. Return the rows with their leaf `node`, and the edges of each level."""
    capacity = greatest(floor(block_values / F.max(weight())), lit(2)).alias("room")
    size = count("*").alias("size")
    is_oversized = col("size") > col("room")
    node_stats, oversized_stats = materialise_with_aggregates(
        rows.groupBy("node").agg(capacity, size), n=count_if(is_oversized)
    )

    leaf_dfs, levels, columns = [], [], rows.columns
    while oversized_stats["n"]:
        oversized_nodes = node_stats.where(is_oversized).select("node", "room", "size")
        joined = lookup(
            rows.select(columns),
            oversized_nodes,
            "node",
            frequency=node_stats.select("node", "size"),
        )
        leaf_dfs.append(joined.where("size IS NULL").select(columns))
        children, rows = _split_nodes(joined.where("size IS NOT NULL"), oversized_nodes)
        cone_aggs = F.min("cosine"), F.min("length"), F.max("length")
        cone_aggs = [
            column.alias(name) for column, name in zip(cone_aggs, CONE_TYPE.names[1:])
        ]
        node_stats = rows.groupBy("node").agg(capacity, size, *cone_aggs)
        node_stats, oversized_stats = materialise_with_aggregates(
            node_stats, n=count_if(is_oversized)
        )
        levels.append(
            children.join(node_stats.withColumnRenamed("node", "child"), "child")
        )
    return reduce(DataFrame.unionByName, leaf_dfs, rows.select(columns)), levels


def build_cone_tree(rows: DataFrame, block_values: int) -> tuple[DataFrame, ConeTree]:
    """Partition materialised `rows` into blocks of at most `block_values` values and build the tree."""

    def compute_block_cones(block: pa.Table) -> pa.Table:
        return pa.table(
            [block["node"][:1], [compute_bounding_cones(to_vector_matrix(block))]],
            schema=_NODE_CONES_SCHEMA,
        )

    blocks, levels = partition_into_blocks(rows, block_values)
    non_root_rows = blocks.where(col("node").contains("/")).select("node", "embedding")
    block_cones = non_root_rows.groupBy("node").applyInArrow(
        compute_block_cones, from_arrow_schema(_NODE_CONES_SCHEMA)
    )
    return blocks, ConeTree.link(levels, block_cones, block_values)


def apply_queries_to_nodes(
    block_values: int,
    visits: DataFrame,
    node_data: DataFrame,
    func: Callable,
    schema: StructType,
) -> DataFrame:
    """Cogroup each node's queries with its `node_data` and apply `func` in size-bounded batches."""
    num_batches = ceil(F.sum(weight()) / (block_values * BATCH_FRACTION)).alias(
        "batches"
    )
    query_stats = materialise(
        visits.groupBy("node").agg(num_batches, count("*").alias("size"))
    )
    visits_with_batches = lookup(
        visits, query_stats.drop("size"), "node", frequency=query_stats.drop("batches")
    )
    return _cogroup_by_node(
        visits_with_batches,
        node_data,
        query_stats.drop("size"),
        func,
        schema.toNullable(),
    )


def weight() -> Column:
    """Return the number of values a row contributes to the size of a block."""
    return greatest(F.size("embedding"), lit(MIN_WIDTH))


def to_vector_matrix(
    rows: pa.Table | pa.StructArray, column: str = "embedding"
) -> np.ndarray:
    """Convert a non-empty column of vectors of equal dimension to a float64 matrix."""
    list_array = rows[column] if isinstance(rows, pa.Table) else rows.field(column)
    return arrays.matrix(list_array, len(list_array[0])).astype(np.float64, copy=False)


def compute_score_upper_bounds(
    queries: np.ndarray, cones: pa.ChunkedArray
) -> np.ndarray:
    """For each query and list of cones, return an upper bound on the score of any enclosed vector."""
    flat_cones, (query_norms, directions) = cones.combine_chunks().flatten(), _to_polar(
        queries
    )
    cosine, min_norm, max_norm = (
        arrays.values(flat_cones.field(name)) for name in CONE_TYPE.names[1:]
    )
    angle_to_axis = np.arccos(
        (directions @ to_vector_matrix(flat_cones, "axis").T).clip(-1, 1)
    )
    min_angle = np.maximum(angle_to_axis - np.arccos(cosine.clip(-1, 1)), 0)
    max_cosine = np.cos(min_angle) + ANGLE_TOLERANCE
    bounds = (
        query_norms[:, None] * max_cosine * np.where(max_cosine > 0, max_norm, min_norm)
    )
    return np.maximum.reduceat(
        bounds, arrays.offsets(arrays.list_lengths(cones))[:-1], axis=1
    )


def compute_bounding_cones(vectors: np.ndarray) -> list[tuple]:
    """Compute one bounding cone per cluster in a block. A single wide cone would prune no queries."""
    vector_norms, directions = _to_polar(vectors)
    num_cones = min(2 * math.isqrt(len(vectors)), BLOCK_CONES)
    cones = []
    for members in arrays.group_indices(
        farthest_first_clustering(directions.astype(np.float32), num_cones)
    ):
        direction_sum = directions[members].sum(axis=0, keepdims=True)
        axis = (
            direction_sum[0] / norms(direction_sum)
            if direction_sum.any()
            else directions[members[0]]
        )
        cones.append(
            (
                axis,
                (directions[members] @ axis).min(),
                vector_norms[members].min(),
                vector_norms[members].max(),
            )
        )
    return cones


def _cogroup_by_node(
    rows: DataFrame,
    node_data: DataFrame,
    batch_counts: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply `func` to each batch of a node's `rows`, replicating its `node_data` to every batch.

    `batch_counts` gives the number of `batches` per `node`. `rows` must also have that column.
    """
    salted = rows.withColumn(
        "batch", hash_bucket(col("batches"), "vec_id", "embedding")
    )
    replicated = lookup(
        node_data, batch_counts, "node", "inner", frequency=batch_counts
    ).withColumn("batch", explode(sequence(lit(0).cast("long"), col("batches") - 1)))
    left, right = (
        df.drop("batches").groupBy("node", "batch") for df in (salted, replicated)
    )
    arrow_schema = to_arrow_schema(schema)
    return left.cogroup(right).applyInArrow(
        lambda batch, node_rows: func(batch, node_rows)
        .select(arrow_schema.names)
        .cast(arrow_schema),
        schema,
    )


def _split_nodes(rows: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `nodes`. Return the children and the reassigned rows with `length` and `cosine` added."""
    rows = rows.withColumn("ticket", xxhash64("node", "vec_id", "embedding"))
    is_sampled = hash_bucket(col("size"), "ticket") < greatest(
        "room", lit(MIN_SAMPLE_SIZE)
    )
    samples = rows.where(is_sampled).groupBy("node")
    children = materialise(
        samples.applyInArrow(_fit_children, from_arrow_schema(_CHILD_SCHEMA))
    )

    num_batches = ceil(col("size") / col("room")).alias("batches")
    schema = rows.drop("room", "size", "ticket").schema.toNullable()
    schema = schema.add("length", "double").add("cosine", "double")
    rows = rows.select("*", num_batches)
    nodes = nodes.select("node", num_batches)
    return children, materialise(
        _cogroup_by_node(rows, children, nodes, _assign_to_children, schema)
    )


def _fit_children(sample: pa.Table) -> pa.Table:
    """Fit child centroids. A dominant centroid is shared by several children so every node shrinks."""
    node, size, capacity = (
        sample[name][0].as_py() for name in ("node", "size", "room")
    )
    _, directions = _to_polar(to_vector_matrix(sample.sort_by("ticket")))
    num_clusters = min(math.ceil(2 * size / capacity), FANOUT)
    centroids = spherical_kmeans(directions, num_clusters)
    fractions = np.bincount(
        find_nearest_centroid(directions, centroids), minlength=len(centroids)
    ) / len(sample)
    is_skewed = (fractions > 1 / 2) & (fractions * size > capacity)
    centroids = np.repeat(
        centroids,
        np.where(is_skewed, np.ceil(fractions * num_clusters), 1).astype(int),
        0,
    )
    child_names = [f"{node}/{child}" for child in range(len(centroids))]
    return pa.table(
        [[node] * len(child_names), child_names, arrays.to_list_array(centroids)],
        schema=_CHILD_SCHEMA,
    )


def _assign_to_children(rows: pa.Table, children: pa.Table) -> pa.Table:
    children = children.sort_by("child")
    vectors = to_vector_matrix(rows)
    centroids, centroid_ids = np.unique(
        to_vector_matrix(children, "centre"), axis=0, return_inverse=True
    )
    (vector_norms, directions), children_per_centroid = _to_polar(vectors), np.bincount(
        centroid_ids
    )
    nearest = find_nearest_centroid(directions, centroids)
    salt = arrays.values(rows["ticket"]) % children_per_centroid[nearest]
    child_indices = np.argsort(centroid_ids, kind="stable")[
        arrays.offsets(children_per_centroid)[nearest] + salt
    ]
    columns = dict(zip(rows.column_names, rows.columns))
    columns |= {"node": children["child"].take(child_indices), "length": vector_norms}
    return pa.table(columns | {"cosine": np.vecdot(directions, centroids[nearest])})


def _route_to_nearest_child(visits: pa.Table, edges: pa.Table) -> pa.Table:
    if not len(edges):
        return visits[:0]
    edges = edges.sort_by("child")
    nearest = find_nearest_centroid(
        to_vector_matrix(visits), to_vector_matrix(edges, "centre")
    )
    return _replace_node_column(visits, edges["child"].take(nearest))


def _route_to_candidate_children(visits: pa.Table, edges: pa.Table) -> pa.Table:
    if not len(edges):
        return visits[:0]
    query_batches = np.array_split(
        to_vector_matrix(visits), math.ceil(len(visits) / BOUND_BATCH_SIZE)
    )
    bounds = np.concatenate(
        [compute_score_upper_bounds(batch, edges["cones"]) for batch in query_batches]
    )
    query_indices, child_indices = np.nonzero(
        ~(bounds < arrays.values(visits["floor"])[:, None])
    )
    return _replace_node_column(
        visits.take(query_indices), edges["child"].take(child_indices)
    )


def _replace_node_column(visits: pa.Table, nodes: pa.ChunkedArray) -> pa.Table:
    return visits.set_column(visits.schema.get_field_index("node"), "node", nodes)


def _to_polar(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return norms and unit directions. Zero vectors are arbitrarily assigned the first axis."""
    vector_norms = norms(vectors)
    directions = vectors / np.where(vector_norms > 0, vector_norms, 1)[:, None]
    directions[vector_norms == 0, 0] = 1
    return vector_norms, directions
