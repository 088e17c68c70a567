"""A weakly supervised document quality classifier that needs no manual labels.

Overlapping heuristic labeling functions vote on every document. Expectation-maximisation estimates
their accuracies from their agreement, and the resulting soft labels train a linear classifier on
hashed features, which also scores documents where the labeling functions abstain or disagree.
"""

from starcast.llm.quality.classifier import (
    QualityModel,
    drop_low_quality,
    fit_quality_model,
)

__all__ = ["QualityModel", "drop_low_quality", "fit_quality_model"]
