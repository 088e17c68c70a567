"""Build the vector index: sorted projections for each block, and a cone tree over the blocks."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, exists, forall, size
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from starcast.llm.neighbours.collisions import Hashing, ProjectionIndex
from starcast.llm.neighbours.cones import (
    CONE_TYPE,
    ConeTree,
    compute_bounding_cones,
    partition_into_blocks,
    to_vector_matrix,
)
from starcast.operators import arrays
from starcast.sources.scratch import materialise
from starcast.sources.store import Store


@dataclass(frozen=True)
class VectorIndex:
    """Vectors partitioned into blocks, with a cone tree of `depth` levels over the blocks.

    `entries` has `vec_id`, `embedding`, the block's `node`, the vector's position in the block
    (`place`) and its `pages` in the block's sorted arrays. Page `keys` are stored only in the row
    where `place` is 0. `edges` has one row per `node` and `child` pair in the tree, with the
    child's `centre` and `cones`.
    """

    entries: DataFrame
    edges: DataFrame
    hashing: Hashing
    block_values: int
    depth: int

    @classmethod
    def read(cls, store: Store) -> VectorIndex:
        """Load the index from the given store version."""
        hashing_params, *settings = store.properties["vector_index"]
        tables = store.read("index_entries"), store.read("index_edges")
        return cls(*tables, Hashing(**hashing_params), *settings)

    def save(self, store: Store) -> Store:
        """Commit the index to `store` so that later jobs can search it."""
        settings = [asdict(self.hashing), self.block_values, self.depth]
        tables = {"index_entries": self.entries, "index_edges": self.edges}
        return store.commit(tables, properties={"vector_index": settings})


def build_index(
    vectors: DataFrame, hashing: Hashing = Hashing(), block_values: int = 2**20
) -> VectorIndex:
    """Index the rows that pass `filter_valid_vectors`, in blocks of at most `block_values` values.

    The tree is fitted on samples of about one block per node, and each level shuffles the vectors
    of its oversized nodes once. Identical vectors are spread across as many blocks as needed. The
    index does not depend on row order or partitioning.
    """
    rows = filter_valid_vectors(vectors)
    has_duplicate_ids = rows.agg(count_distinct("vec_id") < count("*")).first()[0]
    rows = materialise(rows.distinct()) if has_duplicate_ids else rows
    blocks, levels = partition_into_blocks(rows, block_values)
    cones_type = from_arrow_type(pa.list_(CONE_TYPE))
    schema = blocks.schema.toNullable().add("place", "long").add("pages", "binary")
    schema = schema.add("keys", "binary").add("cones", cones_type)
    arrow_schema = to_arrow_schema(schema)
    entries = materialise(
        blocks.groupBy("node").applyInArrow(
            lambda block: _index_block(hashing, arrow_schema, block), schema
        )
    )
    tree = ConeTree.link(levels, entries.where("place = 0"), block_values)
    return VectorIndex(
        entries.drop("cones"), tree.edges, hashing, block_values, tree.depth
    )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with an id and a finite, non-zero vector, and assign a root `node` by dimension."""
    is_float32 = dict(vectors.select("embedding").dtypes)["embedding"] == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = exists("embedding", lambda x: x != 0)
    return (
        vectors.select(col("vec_id").cast("long"), embedding)
        .where(col("vec_id").isNotNull() & is_finite & is_nonzero)
        .withColumn("node", size("embedding").cast("string"))
    )


def _index_block(hashing: Hashing, arrow_schema: pa.Schema, rows: pa.Table) -> pa.Table:
    vectors = to_vector_matrix(rows)
    # Sort rows by their raw bytes so the result does not depend on input order.
    sort_keys = np.column_stack([arrays.values(rows["vec_id"]), vectors.view(np.int64)])
    order = np.argsort(sort_keys.view(f"V{sort_keys[0].nbytes}").ravel())
    rows, vectors = rows.take(order), vectors[order]
    projection_index = ProjectionIndex.build(hashing, vectors)
    null_padding = [None] * (len(rows) - 1)
    index_columns = {
        "place": pa.array(np.arange(len(rows))),
        "pages": pa.array(
            [pages.tobytes() for pages in projection_index.pages.T.copy()]
        ),
        "keys": pa.array([projection_index.keys.tobytes(), *null_padding]),
        "cones": pa.array(
            [compute_bounding_cones(vectors), *null_padding], pa.list_(CONE_TYPE)
        ),
    }
    return pa.table(
        [*rows.columns, *index_columns.values()], [*rows.column_names, *index_columns]
    ).cast(arrow_schema)
