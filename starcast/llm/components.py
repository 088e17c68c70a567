"""Distributed connected components for graphs too large for a single task or machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from starcast.operators import arrays
from starcast.operators.joins import lookup
from starcast.operators.shards import Shards
from starcast.sources.scratch import IterationScratch, materialise_with_aggregates

EDGE_SCHEMA = "node BIGINT, parent BIGINT"


def contract_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a spanning forest that links each node to its component's minimum node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    is_child = nodes[root] != nodes
    return nodes[is_child], nodes[root[is_child]]


def connected_components(
    links: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each node to its component's minimum node, given edges from `node` to a smaller `parent`.

    The minimum node itself has no output row. This alternates the large-star and small-star steps
    of Kiveris et al. (2014), with each task contracting all of its local edges. The edge count
    never grows, and the number of iterations is logarithmic in practice.
    """
    spark = links.sparkSession
    scratch = IterationScratch(links.sparkSession)
    while True:
        with scratch.next():
            links, edge_stats = materialise_with_aggregates(links, count=count("*"))
            min_parent_df = (
                links.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
            )
            min_parent_df, child_stats = materialise_with_aggregates(
                min_parent_df, count=count("*")
            )
            joined_df = lookup(links, min_parent_df, "parent")
        if (
            child_stats == edge_stats
            and joined_df.filter("grandparent IS NOT NULL").isEmpty()
        ):
            return links
        compressed_df = joined_df.select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )
        shards = Shards.of_size(spark, edge_stats["count"], edges_per_task)
        links = shards.group(shards.assign(compressed_df, "node")).applyInArrow(
            _contract_edge_table, EDGE_SCHEMA
        )


def _contract_edge_table(links: pa.Table) -> pa.Table:
    node, parent = contract_edges(
        arrays.values(links["node"]), arrays.values(links["parent"])
    )
    return pa.table({"node": node, "parent": parent})
