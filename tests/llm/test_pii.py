"""Tests for PII detection and redaction. All addresses and numbers in this file are synthetic."""

import hashlib
import math
import random
import re

import pyarrow as pa
import pytest

from starcast.llm import queries
from starcast.llm.pii import (
    find_personal_data,
    fit_span_model,
    redact,
    synthetic_examples,
)
from starcast.llm.pii.model import Split
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import read_table


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    )
    return sum(terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 13 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(extract_digits(v)) <= 15),
}


def reference_rule_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(synthetic_examples(spark))


def detect_spans(spark, model, texts):
    rows = find_personal_data(documents(spark, enumerate(texts)), model).collect()
    return [row.spans for row in sorted(rows, key=lambda row: row.doc_id)]


def test_compiled_trees_match_reference_traversal(spark, model):
    def predict_tree(tree, span):
        while isinstance(tree, Split):
            tree = tree.low if span[tree.feature] <= tree.at_most else tree.high
        return tree

    nodes, boundary_values, rng = list(model.trees), {}, random.Random(0)
    for node in (node for node in nodes if isinstance(node, Split)):
        nodes += node.low, node.high
        boundary_values.setdefault(node.feature, []).extend(
            [node.at_most, node.at_most + 1]
        )
    spans = [
        {feature: rng.choice(values) for feature, values in boundary_values.items()}
        for _ in range(500)
    ]
    margins = [sum(predict_tree(tree, span) for tree in model.trees) for span in spans]
    expected = [
        1 / (1 + math.exp(-model.slope * margin - model.intercept))
        for margin in margins
    ]
    features_df = spark.createDataFrame(pa.table({"described": [spans]}))
    [actual] = features_df.select(model.probabilities("described")).first()
    assert actual == pytest.approx(expected) and min(actual) < 0.1 and max(actual) > 0.9


def test_rule_spans_match_reference_regexes_on_fuzzed_text(spark, model):
    fragments = (
        "a b.c @ @x.y . - + +1 (555) 0 00255 256 12.7 1.2.3.4 4111111111111111 😀 é _ %"
    )
    tokens = [*fragments.split(), " ", " ", "\n", "9" * 30]
    rng = random.Random(0)
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 40))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "+1 (555) 010-0000 1.2.3.4",
    ]
    for text, spans in zip(texts, detect_spans(spark, model, texts)):
        rule_spans = [
            (span.kind, span.start, span.end) for span in spans if span.certain
        ]
        assert sorted(rule_spans) == sorted(reference_rule_spans(text)), text


def test_model_is_accurate_on_held_out_examples(spark, model):
    examples_df = synthetic_examples(spark, 1500, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = find_personal_data(examples_df, model).collect()
    positives = [row for row in rows if row.truth]
    negatives = [row for row in rows if not row.truth]
    true_positives = sum(
        tuple(row.truth[0]) in [tuple(s)[:3] for s in row.spans] for row in positives
    )
    false_positives = sum(
        any(not span.certain for span in row.spans) for row in negatives
    )
    assert true_positives >= 0.97 * len(positives) > 0
    assert false_positives <= 0.03 * len(negatives)


def test_context_disambiguates_spans_with_same_format(spark, model):
    expected = {
        "You can call 4155550134 tomorrow.": "You can call [PHONE] tomorrow.",
        "The order 4155550134 left today.": None,
        "Write to jo.doe [at] example [dot] org soon": "Write to [EMAIL] soon",
        "The code is available at example.org now": None,
        "SSN 219-09-9999, née Doe": "SSN [SSN], née Doe",
        "We met on 2019-03-14 at 12:30:45, version 4.0.": None,
        "😀 renée.7@mail.example.com﻿, 10.0.0.1": "😀 [EMAIL]﻿, [IP]",
        "4111 1111 1111 1111 5500 0000 0000 0004": "[CARD] [CARD]",
        generate_text(0, 3000): None,
    }
    rows = redact(documents(spark, enumerate(expected)), model).collect()
    assert [row.text for row in sorted(rows)] == [
        redacted or original for original, redacted in expected.items()
    ]


def test_long_runs_and_many_spans_take_linear_time(spark, model):
    texts = [
        "a" * 400_000 + " @",
        "7" * 400_000,
        "a@" + "b." * 100_000,
        "é a@b.co " * 20_000,
    ]
    letter_spans, digit_spans, long_domain_spans, repeated_email_spans = detect_spans(
        spark, model, texts
    )
    assert letter_spans == digit_spans == []
    assert [(span.start, span.end) for span in long_domain_spans] == [(0, 200_001)]
    expected = [(i + 2, i + 8) for i in range(0, 180_000, 9)]
    assert [(span.start, span.end) for span in repeated_email_spans] == expected


def test_edge_case_rows_and_extra_columns_pass_through(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows())
    ).selectExpr("*", "1 AS spans")
    assert sorted(redact(docs_df, model).collect(), key=repr) == sorted(
        docs_df.collect(), key=repr
    )
    assert find_personal_data(documents(spark, []), model).collect() == []


def test_fit_raises_without_positive_and_negative_candidates(spark):
    with pytest.raises(ValueError, match="right and wrong"):
        fit_span_model(synthetic_examples(spark, 0))


def test_personal_data_query_hashes_rule_spans_without_python_udfs(spark, sample_dir):
    result_df = queries.personal_data(spark, sample_dir)
    assert not uses_python_udf(result_df)
    texts = read_table(sample_dir, "documents").set_index("doc_id").text
    rows = result_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_rule_spans(texts[row.doc_id])
        labels = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(labels).encode()).hexdigest()
        assert [label for label in row.spans.split(",") if label in labels] == labels
        assert [row[f"n_{k}"] for k in REFERENCE_RULES] == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert re.search("[0-9@]", texts[row.doc_id]) or row.spans == ""
