"""Tests for n-gram containment search, checked against a brute-force all-pairs comparison."""

import random
from contextlib import nullcontext
from itertools import islice

import pyarrow as pa
import pytest
import regex

from starcast.llm import queries
from starcast.llm.decontamination import drop_leaks, find_contamination, flag_leaks
from starcast.sources.scratch import materialise
from tests.llm.support import (
    documents,
    create_df,
    make_edge_case_rows,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import (
    read_table,
    collect_sorted_rows,
    shuffle_loads,
    disable_broadcast_joins,
)

ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def split_words(text):
    unspaced_char_pattern = (
        r"(?=[\p{L}\p{N}])[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}ー]\p{M}*"
    )
    spaced_text = regex.sub(unspaced_char_pattern, r" \g<0> ", (text or "").lower())
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", spaced_text)


def brute_force_contamination(docs, items):
    """Return document-item pairs with 5-gram containment of at least 0.8. Shorter items must match in full."""
    matches = {}
    normalized_docs = [
        (doc_id, f" {' '.join(split_words(text))} ") for doc_id, text in docs
    ]
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        ngrams = {
            " ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
        for doc_id, text in normalized_docs if ngrams else ():
            missing_ngrams = (ngram for ngram in ngrams if f" {ngram} " not in text)
            num_missing = len(list(islice(missing_ngrams, len(ngrams) // 5 + 1)))
            if 5 * num_missing <= len(ngrams):
                matches[doc_id, item_id] = (len(ngrams) - num_missing) / len(ngrams)
    return matches


@pytest.mark.parametrize("broadcasts", [True, False])
def test_matches_brute_force_near_threshold_across_item_lengths(spark, broadcasts):
    rng = random.Random(0)
    shared_prefix = "Answer the following question with one word only:"
    items = [
        (i, generate_text(i, size))
        for i, size in enumerate([3, 5, 6, 9, 14, 24, 44, 80, 300] * 2)
    ]
    items += [
        (100 + i, f"{shared_prefix} {generate_text(100 + i, i)}") for i in range(12)
    ] + [(200, items[4][1])]
    docs = [
        (-1, items[0][1].upper()),
        (-2, generate_text(-2, 20_000) + " " + items[4][1]),
    ]
    for doc_id in range(300):
        words = rng.choice(items)[1].split()
        words = words[: round(len(words) * rng.uniform(0.7, 1.1))]
        words.insert(rng.randrange(len(words)), rng.choice(["", "\n", "--", "aside"]))
        docs.append(
            (
                doc_id,
                f"{generate_text(1000 + doc_id)} {' '.join(words)} {generate_text(2000 + doc_id)}",
            )
        )
    with nullcontext() if broadcasts else disable_broadcast_joins(spark):
        actual = find_contamination(
            documents(spark, docs), create_df(spark, items, ITEM_SCHEMA)
        ).collect()
    expected = brute_force_contamination(docs, items)
    assert {(-1, 0), (-2, 4), (-2, 200)} <= set(expected) and min(
        expected.values()
    ) == 0.8
    assert len(actual) == len(expected)
    assert {(row.doc_id, row.item_id): row.containment for row in actual} == expected


def test_finds_short_and_unspaced_items_in_long_documents(spark):
    """The questions are synthetic."""
    questions = [
        "Photosynthesis?",
        "Define entropy.",
        "Name three moons.",
        "Who wrote Silas Marner?",
        "世界上最高的山峰位于哪两个国家的边界上？",
        "何年",
        "コーヒーの原産地はどこですか",
        "เมืองหลวงของประเทศไทยคืออะไร",
        "DNA由几条链组成",
    ]
    docs = [
        (
            i,
            f"{generate_text(i, 3000)}（前文）所以{question.upper()}然后 {generate_text(50 + i)}",
        )
        for i, question in enumerate(questions)
    ]
    near_misses = [
        "Who wrote Silas",
        "Marner wrote who Silas",
        "nonphotosynthesis",
        "最高的山峰",
    ]
    docs += [
        (100 + i, f"{generate_text(i)} {text}") for i, text in enumerate(near_misses)
    ]
    matches_df = find_contamination(
        documents(spark, docs), create_df(spark, enumerate(questions), ITEM_SCHEMA)
    )
    actual = {
        (row.doc_id, row.item_id): row.containment for row in matches_df.collect()
    }
    assert actual == {
        (i, i): 1.0 for i in range(len(questions))
    } and not uses_python_udf(matches_df)
    assert actual == brute_force_contamination(docs, enumerate(questions))


@pytest.mark.parametrize("operator", [flag_leaks, drop_leaks])
def test_heavily_duplicated_leak_does_not_skew_shuffle(spark, operator):
    docs_df = spark.range(8000, numPartitions=16).selectExpr(
        "if(id % 4 = 0, id, -1) AS doc_id",
        "if(id = 0, 'clean', 'so who wrote it then') AS text",
    )
    with shuffle_loads(spark, tasks=8) as loads:
        result_df = materialise(
            operator(docs_df, create_df(spark, [(1, "Who wrote it?")], ITEM_SCHEMA))
        )
    assert max(map(max, loads)) < 3000
    clean_df = (
        result_df.filter("NOT contaminated") if operator is flag_leaks else result_df
    )
    assert [row.doc_id for row in clean_df.collect()] == [0]


def test_benchmark_leaks_query_matches_brute_force_without_python_udfs(
    spark, larger_sample_dir
):
    docs = read_table(larger_sample_dir, "documents")[["doc_id", "text"]].values
    expected = brute_force_contamination(
        docs, read_table(larger_sample_dir, "benchmark").values
    )
    result_df = queries.benchmark_leaks(spark, larger_sample_dir)
    rows = result_df.collect()
    assert expected and len(rows) == len(docs) and not uses_python_udf(result_df)
    assert {row.doc_id for row in rows if row.contaminated} == {
        pair[0] for pair in expected
    }


def test_filters_edge_case_rows_by_text_regardless_of_id(spark):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    item_rows = [
        (1, generate_text(7, 30)),
        (1, generate_text(7, 30)),
        (None, generate_text(8, 20)),
        (2, None),
        (3, "?!"),
    ]
    items_df = with_conflicting_columns(create_df(spark, item_rows, ITEM_SCHEMA))
    expected = [
        row
        for row in collect_sorted_rows(docs_df)
        if row[1] not in (generate_text(7), generate_text(8))
    ]
    assert collect_sorted_rows(drop_leaks(docs_df, items_df)) == expected


def test_handles_empty_tables(spark):
    flags = flag_leaks(
        documents(spark, make_edge_case_rows()), create_df(spark, [], ITEM_SCHEMA)
    ).collect()
    assert [tuple(row)[1:] for row in flags] == [(False, 0, 0.0)] * len(
        make_edge_case_rows()
    )
    assert (
        drop_leaks(
            documents(spark, []), create_df(spark, [(1, generate_text(1))], ITEM_SCHEMA)
        ).collect()
        == []
    )
