"""Tests for per-source mixing targets and balanced, unbiased sampling with the cube method."""

import random
from collections import Counter

import numpy as np
import pytest

from starcast.llm import mixing, queries
from starcast.llm.mixing import (
    assign_cyclic_weights,
    run_flight_phase,
    mix_sources,
    plan_mix,
)
from tests.llm.support import (
    documents,
    make_skewed_docs,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import read_table, collect_sorted_rows, disable_broadcast_joins


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = np.sort(rng.integers(0, 500, 30))[::-1]
    initial_probs, final_probs = rng.random(30), []
    for seed in range(3000):
        probs = initial_probs.tolist()
        assert len(run_flight_phase(sizes.tolist(), probs, random.Random(seed))) <= 2
        final_probs.append(probs)
    np.testing.assert_allclose(np.array(final_probs) @ sizes, initial_probs @ sizes)
    np.testing.assert_allclose(np.sum(final_probs, axis=1), initial_probs.sum())
    np.testing.assert_allclose(np.mean(final_probs, axis=0), initial_probs, atol=0.035)


def test_redistributes_shortfall_from_capped_sources(spark):
    sizes = {"B": 600, "a": 300, "z": 10, "é": 60, None: 30}
    docs_df = documents(
        spark, [(i, "w " * n, source) for i, (source, n) in enumerate(sizes.items())]
    )
    weights_df = assign_cyclic_weights(docs_df, (1, 2, 3))
    assert dict(weights_df.collect()) == {"B": 1, "a": 2, "z": 3, "é": 1, None: 2}
    # z and null hit the epoch cap first. That raises the share of é to 220, so it is capped too.
    targets = {
        row.source: row.target for row in plan_mix(docs_df, weights_df).collect()
    }
    assert targets == pytest.approx(
        {"B": 700 / 3, "a": 1400 / 3, "z": 30, "é": 180, None: 90}
    )


def test_plan_is_deterministic_and_balances_skewed_source_across_blocks(spark):
    rng = random.Random(0)
    rows = [
        (i, "w " * rng.randint(1, 60), "hot" if i % 3 else f"s{i % 4}")
        for i in range(2400)
    ]
    docs_df = documents(spark, rows)
    weights_df = assign_cyclic_weights(docs_df, (3, 2, 1))
    plan_df = plan_mix(docs_df, weights_df, block_rows=40)
    for _, group in plan_df.drop("key").toPandas().groupby("source"):
        target = group.target.iloc[0]
        rate = group.target.iloc[0] / group["size"].sum()
        assert abs((group["size"] * group.copies).sum() - target) <= 30
        assert abs(group.copies.sum() - rate * len(group)) < 2
        assert set(group.copies) <= {np.floor(rate), np.ceil(rate)}
    with disable_broadcast_joins(spark):
        assert collect_sorted_rows(
            plan_mix(docs_df.repartition(5), weights_df, block_rows=40)
        ) == collect_sorted_rows(plan_df)


def test_mix_matches_planned_copy_counts_for_edge_case_rows(spark):
    rows = make_edge_case_rows() + [(10, "the same row", "a")] * 7
    docs_df = with_conflicting_columns(documents(spark, rows))
    weights_df = spark.createDataFrame(
        [("a", 1.0), (None, 1.0)], "source string, weight double"
    )
    planned_copies = Counter()
    for row in plan_mix(docs_df, weights_df, budget=0.0085).collect():
        planned_copies[row.doc_id, row.source] += row.copies
    mixed_df = mix_sources(docs_df, weights_df, budget=0.0085)
    sampled_rows = collect_sorted_rows(mixed_df)
    assert mixed_df.columns == docs_df.columns and set(sampled_rows) <= set(
        collect_sorted_rows(docs_df)
    )
    assert Counter((row[0], row[2]) for row in sampled_rows) == +planned_copies
    assert 0 < planned_copies[10, "a"] < 7 and {row[2] for row in sampled_rows} == {
        "a",
        None,
    }


def test_duplicate_rows_are_sampled_and_replicated_across_tasks(spark, monkeypatch):
    original_fly_block = mixing._fly_block

    def fly_block_with_size_check(block):
        assert len(block) < 6_000
        return original_fly_block(block)

    monkeypatch.setattr(mixing, "_fly_block", fly_block_with_size_check)
    monkeypatch.setattr("starcast.llm.documents.COPIES_PER_RUN", 100)
    docs_df = make_skewed_docs(spark, 20_000)
    mixed_df = mix_sources(docs_df, assign_cyclic_weights(docs_df, (1,)), budget=0.9)
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in mixed_df.selectExpr("spark_partition_id()").collect()
    )
    assert partition_sizes.total() == 18_000 and max(partition_sizes.values()) < 4_000


def test_empty_or_blank_input_yields_empty_mix(spark):
    for rows in ([], [(1, None, "a"), (2, " ", None)]):
        docs_df = documents(spark, rows)
        assert (
            mix_sources(docs_df, assign_cyclic_weights(docs_df, (1, 2))).collect() == []
        )


def reference_targets(sizes):
    """Allocate the word budget by weight, capping sources at three epochs and redistributing the excess."""
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted(sizes))}
    capped_targets = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


def test_source_mix_query_meets_targets_within_tolerance(spark, larger_sample_dir):
    docs = read_table(larger_sample_dir, "documents")
    result = (
        queries.source_mix(spark, larger_sample_dir)
        .toPandas()
        .merge(docs, validate="1:1")
    )
    assert result["size"].tolist() == [
        len(text.encode().split()) for text in result.text
    ]
    assert len(result) == len(docs) and (result.taken <= 3 * result["size"]).all()
    by_source = result.groupby("source")
    assert by_source.target.first().sum() == pytest.approx(result["size"].sum())
    np.testing.assert_allclose(
        by_source.taken.sum(), by_source.target.first(), rtol=0.005
    )
    for source, target in reference_targets(by_source["size"].sum().to_dict()).items():
        group = by_source.get_group(source)
        epochs = target / group["size"].sum()
        assert group.target.tolist() == pytest.approx([target] * len(group))
        assert (group.taken == group.copies * group["size"]).all()
        assert set(group.copies) <= {np.floor(epochs), np.ceil(epochs)}
        assert abs(group.taken.sum() - target) <= group["size"].max() / 2
        assert abs(group.copies.sum() - epochs * len(group)) <= 2
