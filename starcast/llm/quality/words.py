"""Vectorised word-level features of a batch of texts, for labeling functions and feature hashing."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.batches import split_words, iter_text_slices
from starcast.operators import arrays

PUNCTUATION = string.punctuation + "‘’“”«»¿¡…–—·•。、！？"
SENTENCE_TERMINATORS = ".?!…。！？"
# Categories of a word after stripping leading and trailing punctuation.
NOTHING, LOWER, TITLE, UPPER, NUMBER, OTHER = range(6)
MAX_SLICE_BYTES = 2**21


class WordBatch:
    """The flattened words of a batch of non-null texts. Feature arrays have one entry per word."""

    def __init__(self, texts: pa.Array):
        vocabulary, self._codes, self.counts = split_words(texts)
        self.owner = arrays.parent_indices(self.counts)
        self._cores = pc.utf8_trim(vocabulary, PUNCTUATION)
        length = _lengths(vocabulary)
        stripped_length = _lengths(self._cores)
        form_masks = {
            NOTHING: stripped_length == 0,
            LOWER: arrays.values(pc.utf8_is_lower(self._cores)),
            TITLE: arrays.values(pc.utf8_is_title(self._cores)),
            UPPER: arrays.values(pc.utf8_is_upper(self._cores)),
            NUMBER: _lengths(pc.utf8_ltrim(self._cores, PUNCTUATION + string.digits))
            == 0,
        }
        form = np.select(list(form_masks.values()), list(form_masks), OTHER).astype(
            np.int8
        )
        terminator_counts = length - _lengths(
            pc.utf8_rtrim(vocabulary, SENTENCE_TERMINATORS)
        )

        self.form, self.length = form[self._codes], length[self._codes]
        self.marks = (length - stripped_length)[self._codes]
        self.ends_sentence = (terminator_counts == 1)[self._codes]
        lag1_codes = self.earlier(self._codes, 1)
        lag2_codes = self.earlier(self._codes, 2)
        self.stutters, self.echoes = (
            self._codes == lag1_codes,
            self._codes == lag2_codes,
        )
        trigram_hashes = _hash_combine(self.owner, self._codes, lag1_codes, lag2_codes)
        self.repeats_phrase = pd.Series(trigram_hashes).duplicated().to_numpy()

    @classmethod
    def in_slices(cls, texts: pa.Array) -> Iterator[WordBatch]:
        """Yield a `WordBatch` for every few megabytes of input, without splitting any text."""
        return (
            cls(texts[text_slice])
            for text_slice in iter_text_slices(texts, MAX_SLICE_BYTES)
        )

    def earlier(self, values: np.ndarray, lag: int) -> np.ndarray:
        """Return the value `lag` words earlier in the same text, or -1 if there is none."""
        shifted = np.full(len(values), -1, values.dtype)
        same_text = self.owner[lag:] == self.owner[:-lag]
        shifted[lag:] = np.where(same_text, values[:-lag], -1)
        return shifted

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Return the mean of the per-word `values` for each text, or 0 if it has no words."""
        return np.bincount(self.owner, values, len(self.counts)) / np.maximum(
            self.counts, 1
        )

    def hashed_features(self, num_buckets: int) -> list[np.ndarray]:
        """Return four hash buckets per word: normalised word, shape, shape bigram and repetition."""
        word_hashes = pd.util.hash_array(
            arrays.values(pc.utf8_lower(self._cores)), categorize=False
        )
        shape = (self.form * 4 + np.minimum(self.marks, 3)) * 2 + self.ends_sentence
        shape_bigram = shape * 64 + self.earlier(shape, 1) + 1
        repetition = self.stutters * 4 + self.echoes * 2 + self.repeats_phrase

        def to_bucket(hashes: np.ndarray) -> np.ndarray:
            return (hashes % np.uint64(num_buckets)).astype(np.int32)

        all_codes = np.arange(64 * 64)
        feature_groups = enumerate([shape, shape_bigram, repetition])
        return [
            to_bucket(word_hashes)[self._codes],
            *(to_bucket(_hash_combine(all_codes, i))[v] for i, v in feature_groups),
        ]


def _lengths(texts: pa.Array) -> np.ndarray:
    return arrays.values(pc.utf8_length(texts))


def _hash_combine(first: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    """Combine integer arrays or scalars element-wise into 64-bit hashes."""
    combined = first.astype(np.uint64)
    for values in others:
        combined = pd.util.hash_array(combined) + np.asarray(values).astype(np.uint64)
    return pd.util.hash_array(combined)
