"""End-to-end pipeline tests on a corpus with injected low-quality text, duplicates and benchmark passages."""

import os
import shutil
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starcast.llm.stages import PRODUCTION_SETTINGS
from starcast.llm.tokens import TokenShards
from starcast.sources.scratch import materialise
from starcast.sources.store import Store
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_TEXT = generate_text(999, 30)


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_TEXT]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_removes_only_expected_documents(spark, folder):
    clean_rows = [(i, generate_text(i, 1500), "abc"[i % 3]) for i in range(100, 160)]
    injected_rows = [
        # Deliberately corrupted so that it fails the quality filter.
        (
            200,
            " ".join(f"{word.upper()}!!" for word in generate_text(200).split()),
            "a",
        ),
        (201, clean_rows[0][1], "b"),
        (202, clean_rows[1][1] + " indeed", "b"),
        (203, f"{generate_text(203)} {BENCHMARK_TEXT} {generate_text(204)}", "c"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + clean_rows + injected_rows)
    )
    columns = docs_df.columns
    ids_by_stage = {"documents": [row.doc_id for row in docs_df.collect()]}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialise(stage(spark, docs_df, folder))
        ids_by_stage[name] = [row.doc_id for row in docs_df.select("doc_id").collect()]

    assert set(ids_by_stage["documents"]) - set(ids_by_stage["quality"]) == {
        2,
        3,
        4,
        200,
    }
    assert set(ids_by_stage["quality"]) - set(ids_by_stage["near_duplicates"]) == {
        201,
        202,
    }
    assert (
        ids_by_stage["quality"].count(1) == 2
        and ids_by_stage["near_duplicates"].count(1) == 1
    )
    assert set(ids_by_stage["near_duplicates"]) - set(
        ids_by_stage["decontamination"]
    ) == {203}
    assert set(ids_by_stage["mixing"]) < set(ids_by_stage["decontamination"])
    assert max(map(ids_by_stage["mixing"].count, range(100, 160))) in (2, 3)
    assert sorted(ids_by_stage["tokens"], key=repr) == sorted(
        ids_by_stage["mixing"], key=repr
    )


def test_interrupted_run_resumes_and_writes_token_shards(
    spark, sample_dir, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)
    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:3])
    corpus_pipeline.run(spark, sample_dir, output_dir)
    completed_stages = [(name, pytest.fail) for name, _ in stages[:3]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", completed_stages + stages[3:])
    index_df = corpus_pipeline.run(spark, sample_dir, output_dir)
    store = Store.open(spark, output_dir)
    shards = TokenShards(spark, store.read("token_shards").first().path)
    assert (
        shards.documents().count()
        == index_df.count()
        == store.read("mixing").count()
        > 0
    )


def test_recomputes_only_stages_downstream_of_changed_input(spark, folder, tmp_path):
    docs = {
        "doc_id": range(12),
        "text": [generate_text(i) for i in range(12)],
        "source": ["a"] * 12,
    }
    pq.write_table(pa.table(docs), tmp_path / "documents.parquet")
    output_dir = str(tmp_path / "out")
    tokenizer_path = str(tmp_path / "tokenizer.json")
    settings = replace(
        PRODUCTION_SETTINGS,
        tokenizer=shutil.copy(PRODUCTION_SETTINGS.tokenizer_file, tokenizer_path),
    )

    def run_pipeline(settings):
        tables_before = Store.open(spark, output_dir).tables
        index_df = corpus_pipeline.run(spark, folder, output_dir, settings)
        tables_after = Store.open(spark, output_dir).tables
        recomputed = [
            name
            for name, _ in corpus_pipeline.STAGES
            if tables_before.get(name) != tables_after[name]
        ]
        return recomputed, sum(row.n_tokens for row in index_df.collect())

    _, initial_token_count = run_pipeline(settings)
    assert run_pipeline(settings) == ([], initial_token_count)
    shutil.copyfile(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), tokenizer_path
    )
    recomputed, new_token_count = run_pipeline(settings)
    assert recomputed == ["tokens"] and new_token_count != initial_token_count
    double_budget_settings = replace(settings, budget=2.0)
    assert run_pipeline(double_budget_settings) == (
        ["mixing", "tokens"],
        2 * new_token_count,
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [generate_text(0)]}),
        tmp_path / "benchmark.parquet",
    )
    recomputed, decontaminated_token_count = run_pipeline(double_budget_settings)
    assert (
        recomputed == ["decontamination", "mixing", "tokens"]
        and decontaminated_token_count < 2 * new_token_count
    )


def test_empty_corpus_yields_no_tokens(spark, folder):
    pq.write_table(DOCUMENT_SCHEMA.empty_table(), f"{folder}/documents.parquet")
    result_df = corpus_pipeline.run(spark, folder)
    assert result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert result_df.collect() == []
