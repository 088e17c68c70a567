"""Arrow batch helpers that bound a Python task's memory use regardless of partition size."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from starcast.operators import arrays

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batches at about BATCH_BYTES, unless a limit is already set.

    By default Spark sends 10,000 documents per batch, and holds two copies off-heap and another
    in the Python worker. Rows are never split, so this setting does not affect results.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def release_memory() -> None:
    """Release unused Arrow and C allocator memory to the OS, as neither can reuse the other's."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts from a batch, each at most `max_bytes` plus one text."""
    byte_offsets = arrays.offsets(arrays.values(pc.binary_length(texts)))[:-1]
    boundaries = np.flatnonzero(np.diff(byte_offsets // max_bytes, prepend=-1)).tolist()
    for start, end in pairwise([*boundaries, len(texts)]):
        yield slice(start, end)
    # Workers are reused, so freed memory would otherwise stay unavailable to later tasks.
    release_memory()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word is processed once.

    Returns the distinct words, the dictionary index of every word in order, and the word count
    of each text.
    """
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = arrays.values(encoded.indices)
    counts = arrays.list_lengths(tokens)
    empty_idx = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    if len(empty_idx):
        text_idx = np.searchsorted(np.cumsum(counts), empty_idx, side="right")
        codes = np.delete(codes, empty_idx)
        counts = counts - np.bincount(text_idx, minlength=len(texts))
    return encoded.dictionary, codes, counts
