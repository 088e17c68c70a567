"""PII detection and redaction using regex candidates and gradient-boosted trees.

Strict patterns match definite PII. Loose patterns generate many more, overlapping candidate spans,
which boosted trees score from format and context features; calibrated thresholds then filter
them. Patterns, features and trees are all Spark SQL expressions, so a corpus is redacted in one
pass without a shuffle or a Python worker.
"""

from starcast.llm.pii.examples import synthetic_examples
from starcast.llm.pii.model import SpanModel, fit_span_model
from starcast.llm.pii.redaction import find_personal_data, redact

__all__ = [
    "SpanModel",
    "find_personal_data",
    "fit_span_model",
    "redact",
    "synthetic_examples",
]
