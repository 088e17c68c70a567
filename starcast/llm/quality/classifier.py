"""Train and apply a linear classifier on hashed features, using label model posteriors as targets."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from starcast.llm.documents import text_or_empty
from starcast.llm.quality.labels import (
    GOOD,
    JUNK,
    LABELING_FUNCTIONS,
    LabelingFunction,
    LabelModel,
    sigmoid,
)
from starcast.llm.quality.words import WordBatch
from starcast.operators import arrays
from starcast.sources.scratch import materialise

# Minimum number of gradient steps. Small samples are trained for extra epochs to reach it.
LEAST_STEPS = 50_000
LEARNING_RATE = 1.0


@dataclass(frozen=True)
class QualityModel:
    """A linear model over hashed features, with its labeling functions' estimated `accuracies`."""

    weights: np.ndarray
    bias: float
    accuracies: Mapping[str, float]

    def probability(self) -> Column:
        """Return the probability that `text` is good, to six decimals, or 0 if null or blank."""

        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            scores = [np.empty(0)]
            for words in WordBatch.in_slices(texts):
                word_scores = sum(
                    self.weights[s] for s in words.hashed_features(len(self.weights))
                )
                scores.append(
                    sigmoid(self.bias + words.mean(word_scores)) * (words.counts > 0)
                )
            return pa.array(np.concatenate(scores).round(6))

        return score(text_or_empty())

    def classify(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `quality_score` and `keep` columns, overwriting them if they already exist."""
        scored = docs.withColumn("quality_score", self.probability())
        return scored.withColumn("keep", col("quality_score") >= threshold)


def fit_quality_model(
    docs: DataFrame,
    labeling_functions: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    slots: int = 2**16,
    sample_documents: int = 10_000,
    sample_words: int = 4_000_000,
    epochs: int = 5,
) -> QualityModel:
    """Fit a quality classifier using only the `text` column of a corpus.

    The label model is fitted on the votes for all documents, aggregated into counts of at most
    3 ** len(labeling_functions) patterns. The classifier is trained for at least `epochs` epochs
    on a hash-based sample of distinct, untruncated texts. The sample is limited to
    `sample_documents` texts and `sample_words` words in total, with each text's word count capped
    at `slots`, the number of hash buckets. Texts without words are ignored; if none remain, the
    model accepts any text that has words. The result is independent of row order and partitioning.
    """
    text_hash = xxhash64(text_or_empty()).alias("ticket")
    votes_df = docs.select(
        text_hash, _apply_labeling_functions(labeling_functions).alias("poll")
    ).select("ticket", "poll.*")
    votes_df = materialise(votes_df).filter("words > 0")
    patterns = votes_df.groupBy("votes").count().collect()
    patterns.sort()
    label_model = LabelModel.fit(
        np.array([row.votes for row in patterns], int).reshape(
            -1, len(labeling_functions)
        ),
        np.array([row["count"] for row in patterns], float),
    )

    candidates = votes_df.distinct().orderBy("ticket").limit(sample_documents).toArrow()
    cumulative_words = np.minimum(arrays.values(candidates["words"]), slots).cumsum()
    sample = candidates.slice(
        0, np.searchsorted(cumulative_words, sample_words, side="right")
    )
    labels = label_model.posterior(
        arrays.matrix(sample["votes"], len(labeling_functions))
    )
    is_sampled = (
        col("ticket") <= sample["ticket"][-1].as_py() if len(sample) else lit(False)
    )
    texts = docs.select(text_hash, "text").filter(is_sampled).dropDuplicates(["ticket"])
    feature_table = texts.select(
        "ticket", _term_frequencies(slots).alias("features")
    ).toArrow()
    features = feature_table.sort_by("ticket")["features"]
    features = features.filter(arrays.list_lengths(features) > 0)

    bias = float(np.log(label_model.classes[GOOD] / label_model.classes[JUNK]))
    accuracies = dict(
        zip((lf.name for lf in labeling_functions), label_model.accuracies.tolist())
    )
    return QualityModel(
        _train_logistic_regression(features, labels, bias, slots, epochs),
        bias,
        accuracies,
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return the rows scoring at least `threshold`, fitting a model on `docs` if none is given.

    Null and blank texts score 0 and are dropped. Duplicate rows are kept or dropped together.
    """
    return docs.filter((model or fit_quality_model(docs)).probability() >= threshold)


def _apply_labeling_functions(labeling_functions: Sequence[LabelingFunction]) -> Column:
    """Return a struct of each text's word count (`words`) and the labeling functions' `votes`."""

    @arrow_udf("words BIGINT, votes ARRAY<TINYINT>")
    def compute_votes(texts: pa.Array) -> pa.Array:
        counts, votes = [], []
        for words in WordBatch.in_slices(texts):
            counts.append(words.counts)
            votes.append(np.column_stack([lf.vote(words) for lf in labeling_functions]))
        fields = [
            pa.array(np.concatenate(counts)),
            arrays.to_list_array(np.concatenate(votes)),
        ]
        return pa.StructArray.from_arrays(fields, names=["words", "votes"])

    return compute_votes(text_or_empty())


def _term_frequencies(slots: int) -> Column:
    """Return each text's sparse vector of hash bucket (`slot`) and count per word (`share`)."""

    @arrow_udf("ARRAY<STRUCT<slot INT, share FLOAT>>")
    def vectorize(texts: pa.Array) -> pa.Array:
        vectors = []
        for words in WordBatch.in_slices(texts):
            flat_indices = [
                words.owner * slots + bucket for bucket in words.hashed_features(slots)
            ]
            flat_indices, counts = np.unique(
                np.concatenate(flat_indices), return_counts=True
            )
            text_index, bucket = np.divmod(flat_indices, slots)
            fields = [
                bucket.astype(np.int32),
                (counts / words.counts[text_index]).astype(np.float32),
            ]
            offsets = np.searchsorted(text_index, np.arange(len(words.counts) + 1))
            entries = pa.StructArray.from_arrays(fields, names=["slot", "share"])
            vectors.append(pa.ListArray.from_arrays(offsets, entries))
        return pa.concat_arrays(vectors)

    return vectorize(text_or_empty())


def _train_logistic_regression(
    features: pa.ChunkedArray, labels: np.ndarray, bias: float, slots: int, epochs: int
) -> np.ndarray:
    """Fit logistic regression weights to soft labels using AdaGrad."""
    buckets = arrays.elements(features, "slot")
    frequencies = arrays.elements(features, "share")
    bounds = pairwise(arrays.offsets(arrays.list_lengths(features)))
    examples = [
        (buckets[a:b], frequencies[a:b], y)
        for (a, b), y in zip(bounds, labels, strict=True)
    ]
    weights = np.zeros(slots)
    squared_gradients = np.full(slots, 1e-2)
    epochs = max(epochs, math.ceil(LEAST_STEPS / max(len(examples), 1)))
    for indices, values, label in examples * epochs:
        gradient = (sigmoid(bias + weights[indices] @ values) - label) * values
        squared_gradients[indices] += gradient**2
        weights[indices] -= (
            LEARNING_RATE * gradient / np.sqrt(squared_gradients[indices])
        )
    return weights
