"""Conversions between Arrow batches and numpy arrays, for use inside tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def values(column: ArrowColumn) -> np.ndarray:
    """A flat column; null floats become NaN."""
    return column.to_numpy(zero_copy_only=False)


def list_lengths(lists: ArrowColumn) -> np.ndarray:
    """The length of each list; 0 for a null one."""
    return values(pc.list_value_length(lists).fill_null(0)).astype(np.int64)


def elements(lists: ArrowColumn, field: str | None = None) -> np.ndarray:
    """The elements of all lists end to end, or one `field` of them if they are structs."""
    flat = pc.list_flatten(lists)
    return values(pc.struct_field(flat, field) if field else flat)


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For lists of these sizes laid end to end, the list that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def offsets(sizes: np.ndarray) -> np.ndarray:
    """For lists of these sizes laid end to end, where each starts, and then where all end."""
    return np.concatenate([[0], np.cumsum(sizes)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """`range(start, start + size)` for each start and size, end to end."""
    shifts = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    return np.arange(len(shifts)) + shifts


def encode(ids: ArrowColumn | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number ids from 0 in order of first appearance: each id's code, and each code's id."""
    return pd.factorize(np.asarray(ids))


def matrix(lists: ArrowColumn, width: int) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return elements(lists).reshape(-1, width)


def dense(vectors: ArrowColumn, dims: np.ndarray | None = None) -> np.ndarray:
    """Sparse vectors, lists of `dim` and `value`, as rows over sorted `dims` that cover theirs."""
    used = elements(vectors, "dim")
    dims = np.unique(used) if dims is None else dims
    rows = np.zeros((len(vectors), len(dims)))
    rows[parent_indices(list_lengths(vectors)), np.searchsorted(dims, used)] = elements(
        vectors, "value"
    )
    return rows


def group_indices(ids: ArrowColumn | np.ndarray) -> list[np.ndarray]:
    """The positions of each distinct id, in order."""
    codes, _ = encode(ids)
    return np.split(np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes)))[
        :-1
    ]


def to_list_array(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a list column."""
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * rows.shape[1], rows.ravel()
    )


def top_k_per_group(
    groups: np.ndarray, scores: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """The positions and ranks of each numbered group's `count` highest scores.

    The earlier position wins a tie.
    """
    order = np.lexsort((-scores, groups))
    sizes = np.bincount(groups)
    ranks = concat_ranges(np.ones_like(sizes), sizes)
    return order[ranks <= count], ranks[ranks <= count]
