"""Tests for the wavelet matrix against NumPy arrays, and for token shards against the tokenizer."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starcast.llm import queries
from starcast.llm.tokens import TokenShards
from starcast.llm.tokens.encoding import TextEncoder
from starcast.llm.tokens.wavelet import BLOCK_BITS, WaveletMatrix
from tests.llm.support import (
    documents,
    make_skewed_docs,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_table

EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\x85",
    " ",
    "́",
    "Σ",
    "İ",
    "'s",
    "<|endoftext|>",
]
BASIC_FRAGMENTS = ["a", "The", "thing", "É", "ß", "í", "Þ", "×", ".", ",", "!", "7"]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS + BASIC_FRAGMENTS) | st.text(max_size=3)
).map("".join)


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, tokenizer):
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


@pytest.mark.parametrize(
    ("length", "ids"),
    [(1, 1), (9, 2), (BLOCK_BITS, 256), (3 * BLOCK_BITS + 5, 200_000)],
)
def test_wavelet_access_rank_and_select_match_numpy(length, ids):
    rng = np.random.default_rng(length)
    skewed = np.minimum(rng.zipf(1.3, length), ids)
    sequence = np.where(rng.random(length) < 0.5, skewed, rng.integers(0, ids, length))
    matrix = WaveletMatrix.build(sequence)
    np.testing.assert_array_equal(matrix.decode(), sequence)
    for position in [0, length - 1, *rng.integers(0, length, 20).tolist()]:
        token = sequence[position]
        assert matrix.access(position) == token
        assert matrix.count(token, position // 2, position) == sum(
            sequence[position // 2 : position] == token
        )
        np.testing.assert_array_equal(
            matrix.positions(token), np.flatnonzero(sequence == token)
        )
    assert matrix.count(ids + 1) == len(matrix.positions(ids + 1)) == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_on_arbitrary_text(name):
    tokenizer_json = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=400, deadline=None)
    @given(st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
    def assert_ids_match(texts):
        ids, lengths = encoder.encode(pa.array(texts), 1)
        actual = [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(lengths)[:-1])
        ]
        assert actual == reference_token_ids(texts, reference_tokenizer)

    assert_ids_match()


def test_shards_support_lookups_and_are_smaller_than_raw_ids(
    spark, tmp_path, tokenizer
):
    texts = [generate_text(i, 4000) for i in range(40)]
    docs = documents(spark, reversed(list(enumerate(texts))))
    path = str(tmp_path / "out")
    shards = TokenShards.write(docs, path, tokenizer_file(), 1, shard_tokens=20_000)
    ids_per_doc = reference_token_ids(texts, tokenizer)
    stream = np.concatenate(ids_per_doc)
    files = list((tmp_path / "out" / "shards").glob("*/*.parquet"))
    assert (
        8
        < len(files)
        == spark.read.parquet(f"{path}/shards").count()
        == shards.index.count()
    )
    assert sum(file.stat().st_size for file in files) < 1.5 * len(stream)

    positions = [0, 777, len(stream) // 2, len(stream) - 1]
    actual = dict(shards.tokens_at([*positions, len(stream)]).collect())
    assert actual == {position: stream[position] for position in positions}
    assert len(shards.tokens_at(positions).inputFiles()) == 3
    assert shards.tokens_at([-1]).collect() == []
    token = int(stream[3])
    counts = dict(shards.counts([0, 1, token]).collect())
    assert counts == {0: 0, 1: 40, token: sum(stream == token)}
    locations = [
        (i, j)
        for i, ids in enumerate(ids_per_doc)
        for j, token_id in enumerate(ids)
        if token_id == token
    ]
    expected = [
        (p, *location)
        for p, location in zip(np.flatnonzero(stream == token), locations)
    ]
    assert sorted(map(tuple, shards.occurrences(token).collect())) == expected


def test_edge_case_rows_round_trip_in_id_order(spark, tmp_path, tokenizer):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    shards = TokenShards.write(
        docs, str(tmp_path / "odd"), tokenizer_file(), 1, shard_tokens=100
    )
    rows = sorted(shards.documents().collect(), key=lambda row: row.start)
    assert [row.doc_id for row in rows] == [-9, 1, 1, 2, 3, 4, 5, 6, 6, None]
    assert np.diff([row.start for row in rows]).tolist() == [
        row.n_tokens for row in rows[:-1]
    ]
    assert rows[0].start == 0
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    expected = [
        (doc_id, *reference_token_ids([text], tokenizer))
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    empty_shards = TokenShards.write(
        documents(spark, []), str(tmp_path / "empty"), tokenizer_file(), 1
    )
    assert empty_shards.documents().collect() == []


def test_duplicate_rows_are_encoded_across_multiple_tasks(spark, tmp_path):
    path = str(tmp_path / "out")
    shards = TokenShards.write(make_skewed_docs(spark, 4000), path, tokenizer_file(), 1)
    rows = shards.documents().sort("start").collect()
    assert [row.doc_id for row in rows] == [*range(0, 4000, 4), *[None] * 3000]
    assert [row.start for row in rows] == list(range(0, 3 * 4000, 3))
    tokens_per_task = shards.index.groupBy("part").sum("n_tokens").collect()
    assert max(n_tokens for _, n_tokens in tokens_per_task) < 3 * 2500


def test_token_index_query_matches_tokenizer(spark, sample_dir, tokenizer):
    docs = read_table(sample_dir, "documents").sort_values("doc_id")
    start, expected = 0, []
    for doc_id, ids in zip(docs.doc_id, reference_token_ids(docs.text, tokenizer)):
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        start += len(ids)
    assert (
        sorted(map(tuple, queries.token_index(spark, sample_dir).collect())) == expected
    )
