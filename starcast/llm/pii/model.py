"""Gradient-boosted trees over span features, calibrated and compiled to one SQL expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    exists,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from starcast.llm.documents import text_or_empty
from starcast.llm.pii.candidates import (
    PII_KINDS,
    LOOSE_GENERATORS,
    features,
    find_pii_candidates,
)

LEARNING_RATE = 0.4
LEAF_PENALTY = 1.0
MIN_SPLIT_GAIN = 0.5
# One fold of the texts is held out from training, for calibration and threshold selection.
CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class Split:
    """An internal node of a decision tree. Leaves are plain floats holding log-odds."""

    feature: str
    at_most: int
    low: Split | float
    high: Split | float


@dataclass(frozen=True)
class SpanModel:
    """A tree ensemble with its Platt scaling parameters and per-kind decision thresholds."""

    trees: Sequence[Split | float]
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def probabilities(self, features_col: str) -> Column:
        """Return each span's PII probability, given the name of an array column of feature structs."""
        margin = " + ".join(_tree_to_sql(tree, "span") for tree in self.trees)
        log_odds = f"{self.slope!r}D * ({margin}) + {self.intercept!r}D"
        return expr(f"transform({features_col}, span -> 1 / (1 + exp(-({log_odds}))))")

    def threshold(self, kind: Column) -> Column:
        """Return the minimum probability at which a span of `kind` is redacted."""
        return create_map(*(lit(x) for pair in self.thresholds.items() for x in pair))[
            kind
        ]


def fit_span_model(
    examples: DataFrame,
    trees: int = 40,
    depth: int = 5,
    miss_cost: float = 2.0,
    max_spans: int = 100_000,
) -> SpanModel:
    """Train a candidate classifier from `text` and its ground-truth `spans` (kind, start and end).

    Training uses a hash-based sample of at most `max_spans` candidates. Thresholds minimise the
    cost on held-out texts, where a false negative costs `miss_cost` times a false positive.
    """
    span = col("span")
    candidates = examples.select(
        "*",
        explode(find_pii_candidates(text_or_empty(), LOOSE_GENERATORS)).alias("_span"),
    )
    candidates = candidates.select("text", "spans", col("_span").alias("span"))
    is_positive = exists(
        "spans",
        lambda true_span: (true_span["kind"] == span["kind"])
        & (true_span["start"] == span["start"])
        & (true_span["end"] == span["end"]),
    )
    feature_cols = features(span)
    labelled = candidates.select(
        xxhash64("text", span).alias("ticket"),
        array(*feature_cols.values()).alias("features"),
        coalesce(is_positive, lit(False)).alias("label"),
        (pmod(F.hash("text"), lit(CALIBRATION_FOLDS)) == 0).alias("held_out"),
    )
    rows = labelled.orderBy("ticket").limit(max_spans).collect()
    labels = np.array([row.label for row in rows], float)
    held_out = np.array([row.held_out for row in rows], bool)
    if min(len(set(labels[held_out])), len(set(labels[~held_out]))) < 2:
        raise ValueError("the examples must yield both right and wrong proposals")
    columns = dict(zip(feature_cols, np.array([row.features for row in rows]).T))

    ensemble, margins = [], np.zeros(len(rows))
    for _ in range(trees):
        probs = _sigmoid(margins)
        gradient = ~held_out * (labels - probs)
        hessian = ~held_out * probs * (1 - probs)
        ensemble.append(
            _grow_tree(columns, gradient, hessian, np.arange(len(rows)), depth, margins)
        )

    slope, intercept = _fit_platt_scaling(margins[held_out], labels[held_out])
    probs = _sigmoid(slope * margins + intercept)
    kind_masks = {kind: held_out & (columns[f"is_{kind}"] == 1) for kind in PII_KINDS}
    thresholds = {
        k: _find_min_cost_threshold(
            probs[kind_masks[k]], labels[kind_masks[k]], miss_cost
        )
        for k in PII_KINDS
    }
    return SpanModel(ensemble, slope, intercept, thresholds)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _grow_tree(
    columns: Mapping[str, np.ndarray],
    gradient: np.ndarray,
    hessian: np.ndarray,
    rows: np.ndarray,
    depth: int,
    margins: np.ndarray,
) -> Split | float:
    """Fit one Newton-boosted tree on `rows` and add its leaf values to `margins` in place."""
    grad, hess = gradient[rows], hessian[rows]
    best_gain = grad.sum() ** 2 / (hess.sum() + LEAF_PENALTY) + MIN_SPLIT_GAIN
    best_split = None
    for name, values in columns.items() if depth else ():
        left_grad, left_hess = (
            np.bincount(values[rows], weights).cumsum() for weights in (grad, hess)
        )
        gain = left_grad**2 / (left_hess + LEAF_PENALTY)
        gain += (left_grad[-1] - left_grad) ** 2 / (
            left_hess[-1] - left_hess + LEAF_PENALTY
        )
        if gain.max() > best_gain:
            best_gain = gain.max()
            best_split = (name, int(gain.argmax()))
    if best_split is None:
        leaf = round(float(LEARNING_RATE * grad.sum() / (hess.sum() + LEAF_PENALTY)), 4)
        margins[rows] += leaf
        return leaf
    is_left = columns[best_split[0]][rows] <= best_split[1]
    children = (rows[is_left], rows[~is_left])
    return Split(
        *best_split,
        *(
            _grow_tree(columns, gradient, hessian, child, depth - 1, margins)
            for child in children
        ),
    )


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic curve to Laplace-smoothed labels and return its slope and intercept."""
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = np.where(
        labels > 0, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = _sigmoid(design @ coefs)
        hessian = design.T @ (design * (probs * (1 - probs))[:, None]) + 1e-6 * np.eye(
            2
        )
        coefs += np.linalg.solve(hessian, design.T @ (targets - probs))
    return round(float(coefs[0]), 6), round(float(coefs[1]), 6)


def _find_min_cost_threshold(
    probs: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Grid-search for the threshold with the lowest misclassification cost.

    Ties go to the threshold closest to the optimum for a perfectly calibrated model.
    """

    def cost(threshold: float) -> tuple[float, float]:
        predicted = probs >= threshold
        error_cost = (
            miss_cost * labels[~predicted].sum() + (1 - labels[predicted]).sum()
        )
        return error_cost, abs(threshold - 1 / (1 + miss_cost))

    return min((step / 20 for step in range(2, 19)), key=cost)


def _tree_to_sql(tree: Split | float, struct_name: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    left = _tree_to_sql(tree.low, struct_name)
    right = _tree_to_sql(tree.high, struct_name)
    return f"IF({struct_name}.`{tree.feature}` <= {tree.at_most}, {left}, {right})"
