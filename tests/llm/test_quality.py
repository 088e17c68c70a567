"""Tests for the weakly supervised quality classifier, using deliberately corrupted text as junk."""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm import queries
from starcast.llm.quality import classifier, drop_low_quality, fit_quality_model
from starcast.llm.quality.labels import (
    ABSTAIN,
    GOOD,
    JUNK,
    LABELING_FUNCTIONS,
    PRIOR_VOTES,
    LabelModel,
)
from starcast.llm.quality.words import PUNCTUATION, SENTENCE_TERMINATORS, WordBatch
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_table, collect_sorted_rows

CORRUPTIONS = [
    lambda words: " ".join(f"{word.upper()}!!!" for word in words),
    lambda words: " ".join(f"~~{word}^^" for word in words),
    lambda words: " > ".join(word.strip(".") for word in words),
    lambda words: " ".join(word for word in words[:5] for _ in range(25)),
]


def junk(seed):
    return CORRUPTIONS[seed % len(CORRUPTIONS)](generate_text(seed).split())


def reference_signals(text):
    """Return the per-word signal values that each labeling function averages, keyed by name."""
    words = text.split()
    stripped_words = [word.strip(PUNCTUATION) for word in words]
    punct_counts = [
        len(word) - len(stripped) for word, stripped in zip(words, stripped_words)
    ]
    is_all_caps = [
        stripped.isupper() and not stripped.istitle() for stripped in stripped_words
    ]
    has_no_letters = [
        not stripped.strip(PUNCTUATION + "0123456789") for stripped in stripped_words
    ]
    is_plain = [
        not (a or b) and n <= 1
        for a, b, n in zip(is_all_caps, has_no_letters, punct_counts)
    ]
    trigrams = list(zip([None, None, *words], [None, *words], words))
    return {
        "plain_words": is_plain,
        "running_text": [a and b for a, b in zip([True, *is_plain], is_plain)],
        "capitals": is_all_caps,
        "mark_runs": [n >= 2 for n in punct_counts],
        "symbols": [n / len(word) for n, word in zip(punct_counts, words)],
        "no_letters": has_no_letters,
        "stutter": [b == c for _, b, c in trigrams],
        "echo": [a == c for a, _, c in trigrams],
        "repeated_phrases": [
            trigram in trigrams[:i] for i, trigram in enumerate(trigrams)
        ],
        "sentences": [
            len(word) - len(word.rstrip(SENTENCE_TERMINATORS)) == 1 for word in words
        ],
    }


def test_votes_and_label_model_match_reference():
    texts = [
        f"{generate_text(i, 1 + 4 * i)} {junk(i) if i % 3 == 0 else '3.5 -- OK'}"
        for i in range(60)
    ]
    words = WordBatch(pa.array(texts))
    votes = np.column_stack([lf.vote(words) for lf in LABELING_FUNCTIONS])
    for text, row in zip(texts, votes):
        for lf, vote in zip(LABELING_FUNCTIONS, row):
            fraction = np.mean(reference_signals(text)[lf.name])
            sign = np.sign(lf.junk - lf.good)
            conditions = [
                sign * fraction >= sign * lf.junk,
                sign * fraction <= sign * lf.good,
            ]
            expected = np.select(conditions, [JUNK, GOOD], ABSTAIN)
            assert vote == (expected if len(text.split()) >= lf.min_words else ABSTAIN)

    posteriors = np.zeros((len(texts), 2))
    for _ in range(60):
        joint = np.tile(np.array([2, 8]) + posteriors.sum(axis=0), (len(texts), 1))
        for lf_votes, label in product(votes.T, (JUNK, GOOD)):
            counts = [
                PRIOR_VOTES[label, v] + posteriors[lf_votes == v, label].sum()
                for v in (JUNK, GOOD)
            ]
            joint[:, label] *= [
                1 if v == ABSTAIN else counts[v] / sum(counts) for v in lf_votes
            ]
        posteriors = joint / joint.sum(axis=1, keepdims=True)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(model.posterior(votes), posteriors[:, GOOD], atol=1e-6)


def test_classify_matches_reference_scores_and_overwrites_existing_columns(spark):
    model = classifier.QualityModel(np.random.default_rng(0).normal(size=101), -0.2, {})
    docs = documents(
        spark, [(i, junk(i) if i % 2 else generate_text(i, 1 + i)) for i in range(20)]
    )
    scored = model.classify(
        docs.selectExpr("*", "'old' AS keep", "'old' AS quality_score")
    )
    assert scored.columns == [*docs.columns, "keep", "quality_score"]
    for row in scored.collect():
        feature_indices = np.concatenate(
            WordBatch(pa.array([row.text])).hashed_features(101)
        )
        logit = -0.2 + sum(model.weights[index] for index in feature_indices) / len(
            row.text.split()
        )
        assert row.quality_score == pytest.approx(1 / (1 + math.exp(-logit)), abs=1e-6)
        assert row.keep == (logit >= 0)


def test_training_uses_every_sampled_text_regardless_of_sample_size(spark, monkeypatch):
    monkeypatch.setattr(classifier, "LEAST_STEPS", 10)
    texts = [f"{generate_text(i, 9)} only{i}" for i in range(60)]
    model = fit_quality_model(documents(spark, enumerate(texts)), epochs=1)
    assert model.weights[
        WordBatch(pa.array(texts)).hashed_features(len(model.weights))[0]
    ].all()


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    y_true = rng.random((50_000, 1)) < 0.7
    votes = np.where(rng.random((50_000, 5)) < accuracies, y_true, ~y_true).astype(int)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(model.accuracies, accuracies, atol=0.015)
    assert model.classes[1] == pytest.approx(0.7, abs=0.015)
    majority = (votes == 1).sum(axis=1) >= (votes == 0).sum(axis=1)
    assert np.mean((model.posterior(votes) > 0.5) == y_true.T) > np.mean(
        majority == y_true.T
    )


def test_quality_scores_query_agrees_with_held_out_labels(spark, larger_sample_dir):
    scores = queries.quality_scores(spark, larger_sample_dir).toPandas()
    assert len(scores) == len(read_table(larger_sample_dir, "documents"))
    keep_rates = (
        scores.merge(read_table(larger_sample_dir, "labels"))
        .groupby("quality")
        .keep.mean()
    )
    assert keep_rates[1] >= 0.99
    assert keep_rates[0] <= 0.05


def test_model_fit_on_sample_is_partition_independent_and_generalizes(spark):
    docs = documents(
        spark, [(i, junk(i) if i % 5 == 0 else generate_text(i)) for i in range(400)]
    )
    model = fit_quality_model(docs, sample_documents=150)
    repartitioned_model = fit_quality_model(docs.repartition(5), sample_documents=150)
    np.testing.assert_array_equal(model.weights, repartitioned_model.weights)
    unseen_docs = documents(
        spark,
        [(i, junk(i) if i < 1040 else generate_text(i)) for i in range(1000, 1100)],
    )
    retained_rows = drop_low_quality(unseen_docs, model).collect()
    assert sorted(row.doc_id for row in retained_rows) == list(range(1040, 1100))


@pytest.mark.parametrize("spoiled", [0, 1])
def test_drops_only_junk_from_mostly_clean_corpus(spark, spoiled):
    rows = [(i, generate_text(i, 1 + 3 * i)) for i in range(150)] + [
        (-1, junk(0))
    ] * spoiled
    retained_rows = drop_low_quality(documents(spark, rows)).collect()
    assert sorted(row.doc_id for row in retained_rows) == list(range(150))


def test_drops_only_texts_without_words_from_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    docs_with_words = docs.where("doc_id IS NULL OR doc_id NOT IN (2, 3, 4)")
    assert collect_sorted_rows(drop_low_quality(docs)) == collect_sorted_rows(
        docs_with_words
    )
    assert drop_low_quality(docs.where("doc_id IN (2, 3, 4)")).collect() == []
    assert drop_low_quality(documents(spark, [])).collect() == []
