"""Tests for language identification, using synthetic languages built from different syllable sets."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm import ngrams, queries
from starcast.llm.languages import LanguageModel, fit_language_model, filter_by_language
from starcast.llm.ngrams import NgramHasher
from starcast.sources.store import Store
from tests.llm.support import (
    documents,
    create_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import read_table, collect_sorted_rows

LABELLED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
)
# One language uses two scripts. The last is unlabelled, so the model is never trained on it.
DIALECTS = [
    ("soft", "la le li mo mu na ni so su ve"),
    ("hard", "kra tok grz brk dat pft sko na"),
    ("both", "же щу ры ко ми ла"),
    ("both", "zhe shu ry ko mi la"),
    (None, "qwx yyj ĥöw xüq ccë"),
]


def sentence(seed, words=40):
    (lang, syllables), rng = DIALECTS[seed % len(DIALECTS)], random.Random(seed)
    tokens = (
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(words)
    )
    return seed, " ".join(tokens).capitalize() + ".", lang


TRAINING_ROWS = [sentence(seed, 3 + seed % 77) for seed in range(400)] + [
    (400, "1 2", "digits")
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        create_df(spark, TRAINING_ROWS, LABELLED_SCHEMA), centroids_per_language=2
    )


def reference_ngram_counts(text):
    if not regex.search(r"\p{L}", text):
        return {}
    padded = f" {' '.join(regex.findall(r'[\p{L}\p{M}]+', text.lower()))} "
    char_ngrams = (
        padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
    )

    def hash_ngram(ngram):
        state = 0
        for character in ngram:
            state = (state ^ state >> 15 ^ ord(character)) * 0x9E3779B1 % 2**32
        return state >> 16

    return Counter(hash_ngram(ngram) for ngram in char_ngrams if ngram != " ")


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÉßж字́😀 \n.1", max_size=30), max_size=6),
    st.sampled_from([8, 999]),
)
def test_ngram_counts_match_reference_regardless_of_chunk_size(texts, chunk_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ngrams, "CHARACTERS_AT_ONCE", chunk_size)
        actual = [
            dict(zip(*sparse_counts))
            for sparse_counts in NgramHasher().counts(pa.array(texts, pa.string()))
        ]
    assert actual == [reference_ngram_counts(text) for text in texts]


def test_scores_match_reference_tf_idf_cosine_similarity(spark, model):
    training_counts = [
        counts
        for _, text, lang in TRAINING_ROWS
        if lang and (counts := reference_ngram_counts(text))
    ]
    doc_freqs = Counter(bucket for counts in training_counts for bucket in counts)
    assert model.languages == ["both", "hard", "soft"] and model.firsts.tolist() == [
        0,
        2,
        4,
    ]
    np.testing.assert_allclose(np.linalg.norm(model.centroids, axis=0), 1, 1e-5)
    for row in model.identify(
        create_df(spark, map(sentence, range(1000, 1020)), LABELLED_SCHEMA)
    ).collect():
        vector = np.zeros(2**16)
        for bucket, count in reference_ngram_counts(row.text).items():
            idf = 1 + np.log((1 + len(training_counts)) / (1 + doc_freqs[bucket]))
            vector[bucket] = (1 + np.log(count)) * idf
        cosines = (
            (vector @ model.centroids / np.linalg.norm(vector))
            .reshape(3, 2)
            .max(axis=1)
        )
        assert row.lang_pred == model.languages[cosines.argmax()]
        second_best, best = np.sort(cosines)[-2:]
        assert (row.score, row.margin) == pytest.approx(
            (best, best - second_best), abs=1e-4
        )


def test_single_centroid_is_normalised_mean_of_distinct_untruncated_texts(spark):
    rows = [
        sentence(seed, num_words)
        for seed, num_words in [(0, 1), (5, 30), (5, 30), (10, 40_000)]
    ]
    training_counts = [reference_ngram_counts(text) for _, text, _ in rows]
    doc_freqs = Counter(bucket for counts in training_counts for bucket in counts)
    vectors = np.zeros((len(training_counts), 2**16))
    for vector, counts in zip(vectors, training_counts):
        for bucket, count in counts.items():
            vector[bucket] = (1 + np.log(count)) * (
                1 + np.log(5 / (1 + doc_freqs[bucket]))
            )
    vector_sum = sum(vector / np.linalg.norm(vector) for vector in vectors[[0, 1, 3]])
    docs_df = create_df(
        spark, [*rows, (None, "42", "soft"), (11, None, "soft")], LABELLED_SCHEMA
    )
    [centroid] = fit_language_model(docs_df, centroids_per_language=1).centroids.T
    np.testing.assert_allclose(
        centroid, vector_sum / np.linalg.norm(vector_sum), atol=1e-6
    )


def test_classifies_unseen_texts_and_rejects_unknown_language(spark, model):
    test_df = create_df(
        spark,
        (sentence(seed, 5 + seed % 200) for seed in range(1000, 1300)),
        LABELLED_SCHEMA,
    )
    for row in model.identify(test_df).collect():
        assert row.lang == (None if row.rejected else row.lang_pred)
    assert collect_sorted_rows(
        filter_by_language(test_df, model, ["both"])
    ) == collect_sorted_rows(test_df.where("lang = 'both'"))


def test_sampled_fit_learns_one_centroid_per_script_regardless_of_partitioning(spark):
    def fit(df, num_centroids):
        return fit_language_model(
            df, centroids_per_language=num_centroids, sample_per_language=30
        )

    docs_df = create_df(spark, TRAINING_ROWS, LABELLED_SCHEMA).where("lang = 'both'")
    two_centroid_model = fit(docs_df, 2)
    test_df = create_df(
        spark, [sentence(1002, 99), sentence(1003, 99)], LABELLED_SCHEMA
    )
    np.testing.assert_array_equal(
        two_centroid_model.centroids, fit(docs_df.repartition(5), 2).centroids
    )
    assert (
        min(row.score for row in two_centroid_model.identify(test_df).collect()) > 0.9
    )
    assert min(row.score for row in fit(docs_df, 1).identify(test_df).collect()) < 0.75


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    model.save(Store.open(spark, str(tmp_path)))
    loaded_model = LanguageModel.read(Store.open(spark, str(tmp_path)))
    test_df = create_df(spark, map(sentence, range(1000, 1020)), LABELLED_SCHEMA)
    assert collect_sorted_rows(loaded_model.identify(test_df)) == collect_sorted_rows(
        model.identify(test_df)
    )


def test_breaks_ties_by_language_name_and_enforces_max_languages(spark):
    tied_df = create_df(
        spark, [(1, "one text", "b"), (1, "one text", "a")], LABELLED_SCHEMA
    )
    predictions_df = (
        fit_language_model(tied_df)
        .identify(tied_df)
        .select("lang_pred", "score", "margin")
    )
    assert collect_sorted_rows(predictions_df) == [("a", 1.0, 0.0)] * 2
    with pytest.raises(ValueError, match="2 languages"):
        fit_language_model(tied_df, max_languages=1)


def test_handles_edge_case_rows(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), (7, "12 + 😀 ́", "a")])
    )
    predictions_df = model.identify(docs_df.selectExpr("*", "'old' AS score"))
    assert collect_sorted_rows(
        predictions_df.drop("lang_pred", "score", "margin", "rejected")
    ) == collect_sorted_rows(docs_df)
    for row in predictions_df.collect():
        if row.doc_id in (2, 3, 4, 7):
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
        else:
            assert row.lang_pred in model.languages and 0 <= row.score <= 1
    assert model.identify(documents(spark, [])).collect() == []

    empty_model = fit_language_model(create_df(spark, [], LABELLED_SCHEMA))
    assert {row.lang_pred for row in empty_model.identify(docs_df).collect()} == {"und"}


def test_document_languages_query_is_accurate_on_held_out_documents(
    spark, larger_sample_dir
):
    docs = read_table(larger_sample_dir, "documents")
    predictions = (
        queries.document_languages(spark, larger_sample_dir).toPandas().merge(docs)
    )
    assert len(predictions) == len(docs) and predictions.score.between(0, 1).all()
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % i) % 3 == 1 for i in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out]
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() >= 0.98 and held_out.rejected.mean() < 0.02
