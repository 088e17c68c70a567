"""Top-k inner product search within score windows, using threshold joins based on L2AP.

For a threshold t, an anchor's suffix dimensions are omitted from the inverted index as long as
their norm times any row's suffix norm stays below t (Anastasiu and Karypis, 2014). Partial scores
are accumulated over the indexed dimensions. A pair is pruned if the suffix norms cannot bring it
into a window, and the remaining pairs are scored exactly. Each threshold starts near its window's
upper bound and is lowered, indexing more dimensions, until the window has k matches or is exhausted.

Rows are partitioned into blocks by direction. Each anchor is first joined with its home block, and
any window that gets k matches has its lower bound raised to the k-th score. The anchor is then
joined only with blocks whose cone bounds reach its lowest window, so no match is missed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    desc,
    isnotnull,
    lit,
    nvl,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starcast.llm.neighbours.cones import build_cone_tree, apply_queries_to_nodes
from starcast.operators import arrays
from starcast.operators.ranking import top_per_group
from starcast.sources.scratch import materialise

# Dimensions per posting list, so that one matrix product scans a list for all rows.
LIST_WIDTH = 4
# Fraction of the window's width by which the threshold is below the upper bound at each step.
THRESHOLD_REDUCTION_STEPS = (1 / 8, 1 / 4, 3 / 8, 1 / 2, 1)
PAIRS_AT_ONCE, VERIFIED_AT_ONCE = 2**19, 2**11
# Partial scores are doubles, so bounds allow for this error relative to the maximum score.
ROUNDING_TOLERANCE = 1e-9

WINDOW_KEYS = ["anchor_id", "window_id"]
_MATCH_SCHEMA = pa.schema(dict.fromkeys([*WINDOW_KEYS, "vec_id", "score"], pa.int64()))


def best_in_windows(
    rows: DataFrame,
    anchors: DataFrame,
    windows: DataFrame,
    same_label: bool,
    count: int,
    block_values: int,
    examined: Accumulator | None = None,
) -> DataFrame:
    """Return each window's top `count` rows, other than the anchor, scoring in [`low`, `high`].

    `rows` and `anchors` must be materialised and have a unique `vec_id`, a `label` and an integer
    `embedding`. `windows` has a few rows per `anchor_id`, identified by `window_id`. The result has
    both ids, a 1-based `rank`, `vec_id` and `score`, ranked by descending score, then ascending id.

    Candidates must have the anchor's dimensionality, and the same or a different label depending
    on `same_label`. A block holds at most `block_values` vector elements. `examined` counts the
    anchor-row pairs considered across all blocks.
    """
    blocks, tree = build_cone_tree(_assign_root_nodes(rows, same_label), block_values)
    routed_anchors = tree.homes(_assign_root_nodes(anchors, same_label))
    join_fn = partial(_join_block, same_label, count, examined)
    take_top_k = partial(
        top_per_group, by=WINDOW_KEYS, order=[desc("score"), "vec_id"], count=count
    )

    def build_queries(search_windows: DataFrame) -> DataFrame:
        windows_by_anchor = search_windows.groupBy(
            col("anchor_id").alias("vec_id")
        ).agg(
            collect_list(struct("window_id", "low", "high", "is_full")).alias(
                "windows"
            ),
            F.min("low").cast("double").alias("floor"),
        )
        return routed_anchors.join(windows_by_anchor, "vec_id")

    def find_matches(queries: DataFrame) -> DataFrame:
        return apply_queries_to_nodes(
            block_values, queries, blocks, join_fn, from_arrow_schema(_MATCH_SCHEMA)
        )

    home_matches = take_top_k(
        find_matches(build_queries(windows.withColumn("is_full", lit(False))))
    )
    if not tree.depth:
        return home_matches
    home_matches = materialise(home_matches)
    kth_scores = home_matches.where(col("rank") == count).select(*WINDOW_KEYS, "score")
    window_updates = {"low": nvl("score", "low"), "is_full": isnotnull("score")}
    refined_queries = build_queries(
        windows.join(kth_scores, WINDOW_KEYS, "left").withColumns(window_updates)
    )
    return take_top_k(
        find_matches(tree.beyond_home(refined_queries)).unionByName(
            home_matches.drop("rank")
        )
    )


def _assign_root_nodes(rows: DataFrame, per_label: bool) -> DataFrame:
    """Assign a root `node` by dimensionality and optionally label. Empty vectors become `[0]`."""
    num_dims = size("embedding")
    label_cols = [F.hex("label")] * per_label
    embedding = when(num_dims > 0, col("embedding")).otherwise(
        array(lit(0).cast("long"))
    )
    return rows.withColumns(
        {"node": concat_ws(":", num_dims, *label_cols), "embedding": embedding}
    )


class PartitionedVectors:
    """Integer vectors with their dimensions permuted by `order` and split into posting lists.

    `values[k]` holds each vector's components in list k, and `rest[k]` its suffix norm from list k.
    """

    def __init__(self, vectors: np.ndarray, order: np.ndarray):
        self.exact = vectors
        padded = np.pad(
            vectors[:, order].astype(float), [(0, 0), (0, -len(order) % LIST_WIDTH)]
        )
        subvectors = padded.reshape(
            len(vectors), padded.shape[1] // LIST_WIDTH, LIST_WIDTH
        )
        self.values = subvectors.transpose(1, 0, 2).copy()
        squared_norms = np.pad(np.square(self.values).sum(axis=2), [(0, 1), (0, 0)])
        self.rest = np.sqrt(squared_norms[::-1].cumsum(axis=0)[::-1])


class InvertedIndex:
    """An index over a batch of anchors' prefix dimensions, with partial scores against a block.

    `indexed` is the number of posting lists indexed so far for each anchor. `pending` is a mask of
    the pairs not yet scored exactly; clear an entry up front to exclude that pair.
    """

    def __init__(self, anchors: PartitionedVectors, rows: PartitionedVectors):
        self._anchors, self._rows = anchors, rows
        self._suffix_bounds = anchors.rest * rows.rest.max(axis=1, keepdims=True)
        self._slack = ROUNDING_TOLERANCE * self._suffix_bounds[0]
        self._partial = np.zeros((len(anchors.exact), len(rows.exact)))
        self.reach = np.ceil(self._suffix_bounds[0] + self._slack).astype(np.int64)
        self.indexed = np.zeros(len(anchors.exact), int)
        self.pending = np.ones(self._partial.shape, bool)

    def join(
        self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return stacked anchor indices, row indices and exact scores for the candidate pairs.

        The result includes every pending pair scoring in [`low`, `high`], and may include others.
        """
        slack = self._slack[anchors]
        self._accumulate(
            anchors, (self._suffix_bounds[:-1, anchors] + slack >= low).sum(axis=0)
        )
        num_indexed = self.indexed[anchors]
        residual_bounds = (
            self._rows.rest[num_indexed]
            * self._anchors.rest[num_indexed, anchors, None]
        )
        min_distances = (
            np.abs(self._partial[anchors] - (low / 2 + high / 2)[:, None])
            - residual_bounds
        )
        is_candidate = self.pending[anchors] & (
            min_distances <= (high / 2 - low / 2 + slack)[:, None]
        )
        anchor_pos, row_idx = np.nonzero(is_candidate)
        self.pending[anchors[anchor_pos], row_idx] = False
        return np.stack(
            [anchors[anchor_pos], row_idx, self._verify(anchors[anchor_pos], row_idx)]
        )

    def _accumulate(self, anchors: np.ndarray, num_required: np.ndarray) -> None:
        """Index each anchor's first `num_required` lists, adding new postings to partial scores."""
        num_indexed = self.indexed[anchors]
        for k in range(num_indexed.min(), num_required.max()):
            values = self._anchors.values[k]
            new_postings = anchors[
                (num_indexed <= k) & (k < num_required) & values[anchors].any(axis=1)
            ]
            self._partial[new_postings] += values[new_postings] @ self._rows.values[k].T
        self.indexed[anchors] = np.maximum(num_indexed, num_required)

    def _verify(self, anchor_idx: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
        scores = np.empty(len(row_idx), np.int64)
        for start in range(0, len(row_idx), VERIFIED_AT_ONCE):
            batch_slice = slice(start, start + VERIFIED_AT_ONCE)
            pairs = (
                self._anchors.exact[anchor_idx[batch_slice]],
                self._rows.exact[row_idx[batch_slice]],
            )
            scores[batch_slice] = np.einsum("ij,ij->i", *pairs)
        return scores


def top_k_per_window(
    index: InvertedIndex, windows: pa.ChunkedArray, count: int
) -> np.ndarray:
    """Return stacked window indices, row indices and scores for each window's top `count` matches.

    `windows` holds one list per anchor, and window indices refer to the flattened lists. Ties are
    broken by the lower row index.
    """
    sizes = arrays.list_lengths(windows)
    anchor_idx = arrays.parent_indices(sizes)
    starts = arrays.offsets(sizes)[:-1]
    low = np.maximum(arrays.elements(windows, "low"), -index.reach[anchor_idx])
    high = np.minimum(arrays.elements(windows, "high"), index.reach[anchor_idx])
    threshold_range = np.where(
        arrays.elements(windows, "is_full"), 0, high.astype(float) - low
    )
    is_active = low <= high
    top_k = np.empty((3, 0), np.int64)
    for fraction in THRESHOLD_REDUCTION_STEPS:
        if not is_active.any():
            break
        threshold = low + (threshold_range * is_active * (1 - fraction)).astype(
            np.int64
        )
        anchors, group_starts = np.unique(anchor_idx[is_active], return_index=True)
        min_thresholds = np.minimum.reduceat(threshold[is_active], group_starts)
        pairs = index.join(
            anchors, min_thresholds, np.maximum.reduceat(high[is_active], group_starts)
        )

        matches = np.repeat(pairs, sizes[pairs[0]], axis=1)
        matches[0] = arrays.concat_ranges(starts[pairs[0]], sizes[pairs[0]])
        matches = matches[
            :, (low[matches[0]] <= matches[2]) & (matches[2] <= high[matches[0]])
        ]
        top_k = np.hstack([top_k, matches])
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        rank = np.arange(1, top_k.shape[1] + 1) - np.searchsorted(top_k[0], top_k[0])
        window_idx, _, kth_score = top_k[:, rank == count]
        is_active[window_idx[kth_score >= threshold[window_idx]]] = False
        is_active &= threshold > low
        top_k = top_k[:, rank <= count]
    return top_k


def _join_block(
    same_label: bool,
    count: int,
    examined: Accumulator | None,
    anchors: pa.Table,
    rows: pa.Table,
) -> pa.Table:
    def extract_ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        vectors = arrays.matrix(table["embedding"], len(table["embedding"][0]))
        return arrays.values(table["vec_id"]), vectors

    if not len(rows) or not len(anchors):
        return _MATCH_SCHEMA.empty_table()
    if examined is not None:
        examined.add(len(anchors) * len(rows))
    rows = rows.sort_by("vec_id")
    (ids, vectors), (anchor_ids, anchor_vectors) = extract_ids_and_vectors(
        rows
    ), extract_ids_and_vectors(anchors)
    labels, _ = arrays.encode(np.concatenate([anchors["label"], rows["label"]]))
    anchor_keys, row_keys = (
        (anchor_ids, ids) if same_label else np.split(labels, [len(anchors)])
    )
    # Sort dimensions by descending sum of squares to maximise the suffix that can stay unindexed.
    order = np.argsort(-np.square(vectors, dtype=float).sum(axis=0), kind="stable")
    block = PartitionedVectors(vectors, order)
    batch_size = max(1, PAIRS_AT_ONCE // len(ids))
    matches = []
    for batch_slice in (
        slice(start, start + batch_size) for start in range(0, len(anchors), batch_size)
    ):
        index = InvertedIndex(
            PartitionedVectors(anchor_vectors[batch_slice], order), block
        )
        index.pending &= anchor_keys[batch_slice, None] != row_keys
        windows = anchors["windows"][batch_slice]
        window_idx, row_idx, scores = top_k_per_window(index, windows, count)
        anchor_idx = arrays.parent_indices(arrays.list_lengths(windows))[window_idx]
        window_ids = arrays.elements(windows, "window_id")[window_idx]
        matches.append(
            np.stack(
                [anchor_ids[batch_slice][anchor_idx], window_ids, ids[row_idx], scores]
            )
        )
    return pa.table(list(np.hstack(matches)), schema=_MATCH_SCHEMA)
