"""Hard negative mining for contrastive training.

The most informative negatives are nearly as similar to the anchor as a positive is, while those
that are even more similar are often mislabelled positives. Each positive therefore defines a score
window just below its own score, and its negatives are the top-scoring rows with a different label
in that window.
"""

from __future__ import annotations

from decimal import Decimal
from functools import partial

from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit, struct, transform, xxhash64

from starcast.functions.numbers import dot_product
from starcast.llm.threshold_join import best_in_windows
from starcast.operators.ranking import top_per_group
from starcast.sources.scratch import (
    materialise,
    materialise_all,
    materialise_with_aggregates,
)

# Capping the squared norm keeps the inner product of any two vectors well within 64 bits.
MAX_SQUARED_NORM = 2**61


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    window: tuple[float, float] = (0.8, 1.0),
    scale: int = 256,
    block_values: int = 2**20,
    examined: Accumulator | None = None,
) -> DataFrame:
    """Mine triplets of `anchor_id`, `positive_id` and `negative_id`, with `rank` and both scores.

    `vectors` has `vec_id`, `embedding` and `label`, and `anchors` lists the anchor `vec_id`s. Each
    component x is quantized to floor(`scale` * x), and the score is the exact inner product with
    the anchor. Rows are ranked from 1 by descending score, with ties broken by ascending id. An
    anchor's positives are the top `positives` other rows with the same label. Each positive gets
    the top `negatives` rows with a different label whose score lies within `window`, given as
    inclusive fractions of the positive's score. A positive that scores below zero gets none.

    Rows are dropped if they have a null id, label or vector, a null or non-finite component, or a
    norm too large for 64-bit scores. Vectors of different dimensions are never compared. Duplicate
    ids are resolved by keeping the smallest (label, vector). Other columns are ignored, and the
    result is empty if either input is empty. Each task holds about `block_values` values per side,
    regardless of label or vector skew. Blocks that cannot score within an anchor's windows are
    pruned, and `examined` counts the (anchor, row) pairs that are actually compared.
    """
    if min(positives, negatives) < 1 or not 0 <= window[0] <= window[1] <= 2:
        raise ValueError("expected counts of at least 1, and a window within 0 to 2")
    quantized = _quantize_vectors(vectors, scale)
    anchor_vectors = quantized.join(
        anchors.select(col("vec_id").cast("long")).distinct(), "vec_id", "semi"
    )
    quantized, anchors = materialise_all(
        _limit_duplicates(quantized, max(positives + 1, negatives)), anchor_vectors
    )
    search = partial(
        best_in_windows,
        quantized,
        anchors,
        block_values=block_values,
        examined=examined,
    )

    bounds = {
        "window_id": 0,
        "low": -2 * MAX_SQUARED_NORM,
        "high": 2 * MAX_SQUARED_NORM,
    }
    bounds = (lit(value).cast("long").alias(name) for name, value in bounds.items())
    unbounded_windows = anchors.select(col("vec_id").alias("anchor_id"), *bounds)
    top_positives = search(unbounded_windows, same_label=True, count=positives)
    low, high = (col("score") * lit(Decimal(str(fraction))) for fraction in window)
    windows = materialise(
        top_positives.select(
            "anchor_id",
            col("vec_id").alias("window_id"),
            col("score").alias("positive_score"),
            ceil(low).cast("long").alias("low"),
            floor(high).cast("long").alias("high"),
        ).filter("low <= high")
    )
    hard_negatives = search(windows, same_label=False, count=negatives)
    return hard_negatives.join(windows, ["anchor_id", "window_id"]).selectExpr(
        "anchor_id",
        "window_id AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantize_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    embedding = col("embedding").cast("array<double>")
    # The norm check also rejects vectors with a null, NaN or infinite component.
    has_valid_norm = dot_product(embedding, embedding) <= MAX_SQUARED_NORM / scale**2
    quantized = vectors.filter(has_valid_norm).select(
        col("vec_id").cast("long"),
        col("label").cast("string"),
        transform(embedding, lambda x: floor(x * scale)).alias("embedding"),
    )
    quantized, stats = materialise_with_aggregates(
        quantized.dropna(subset=["vec_id", "label"]), rows=F.count("*")
    )
    if quantized.select("vec_id").distinct().count() == stats["rows"]:
        return quantized
    deduplicated = quantized.groupBy("vec_id").agg(
        F.min(struct("label", "embedding")).alias("least")
    )
    return materialise(deduplicated.select("vec_id", "least.*"))


def _limit_duplicates(vectors: DataFrame, count: int) -> DataFrame:
    """Keep the `count` smallest ids per (label, vector).

    Such rows have identical scores and ties are broken by id, so the rest can never be selected.
    """
    hashed = vectors.withColumn("digest", xxhash64("embedding"))
    top_rows = top_per_group(
        hashed, ["digest", "label", "embedding"], ["vec_id"], count
    )
    return top_rows.select(vectors.columns)
