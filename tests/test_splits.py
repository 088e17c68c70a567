"""Test that splits have exact sizes, preserve rows, hold out no cold-start rows and are reproducible."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, rand, when

from starcast.functions.ratings import filter_valid_ratings
from starcast.operators import sampling
from starcast.operators.sampling import add_row_id, mark_stratified_sample
from starcast.plans import queries
from starcast.plans.splits import (
    HOLDOUT_LABELS,
    TEST_LABELS,
    Draw,
    load_development,
    load_split,
    split_off_test,
    split_three_ways,
)
from starcast.sources.store import Store
from starcast.sources.tables import RATING_COLUMNS, Tables
from tests.support import collect_sorted_rows, disable_broadcast_joins


def assign_strata(ratings):
    cut_points = {
        cut for cut in np.quantile(ratings, [0.25, 0.5, 0.75]) if cut > ratings.min()
    }
    return np.searchsorted(sorted(cut_points), ratings)


def is_warm(rows, train):
    return rows.user_id.isin(train.user_id) & rows.movie_id.isin(train.movie_id)


@pytest.mark.parametrize("data_dir", ["sample_dir", "odd_dir"], indirect=True)
@pytest.mark.parametrize(
    ("query", "one_in", "labels"),
    [
        (queries.holdout_split, 10, HOLDOUT_LABELS),
        (queries.train_test_split, 5, TEST_LABELS),
    ],
)
def test_split_preserves_rows_stratifies_and_separates_cold_start_rows(
    spark, data_dir, query, one_in, labels
):
    split_df = query(spark, data_dir)
    assert split_df.columns == [*RATING_COLUMNS, "stratum", "split"]
    assert collect_sorted_rows(split_df.select(RATING_COLUMNS)) == collect_sorted_rows(
        filter_valid_ratings(Tables(spark, data_dir).ratings)
    )

    rows = split_df.toPandas()
    unsampled, warm, cold = (rows[rows.split == label] for label in labels)
    assert len(unsampled) + len(warm) + len(cold) == len(rows)
    assert (rows.stratum == assign_strata(rows.rating)).all()
    for _, stratum in rows.groupby("stratum"):
        assert (stratum.split != labels[0]).sum() == math.ceil(len(stratum) / one_in)
    assert is_warm(warm, unsampled).all()
    assert not is_warm(cold, unsampled).any()


@pytest.mark.parametrize("query", [queries.holdout_split, queries.train_test_split])
def test_empty_input_returns_empty_split(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_split_depends_on_seed_but_not_on_partitioning(spark, odd_dir):
    ratings_df = Tables(spark, odd_dir).ratings
    original_split = collect_sorted_rows(split_off_test(ratings_df))
    assert (
        collect_sorted_rows(
            split_off_test(ratings_df.repartition(5).sortWithinPartitions(rand(1)))
        )
        == original_split
    )
    assert (
        collect_sorted_rows(split_off_test(ratings_df, Draw(0.2, seed=2)))
        != original_split
    )


def test_holdout_reloads_by_split_and_is_independent_of_join_strategy(
    spark, odd_dir, tmp_path
):
    with disable_broadcast_joins(spark):
        queries.holdout_split(spark, odd_dir, str(tmp_path))
    store = Store.open(spark, str(tmp_path))
    labelled_rows = collect_sorted_rows(queries.holdout_split(spark, odd_dir))
    validation_rows = [row[:-1] for row in labelled_rows if row[-1] == "validation"]
    assert collect_sorted_rows(load_split(store, "validation")) == validation_rows
    assert collect_sorted_rows(load_development(store)) == [
        r[:-1] for r in labelled_rows if r[-1] != "validation"
    ]
    assert 0 < len(validation_rows) < len(labelled_rows) / 9


def test_duplicate_rows_are_sampled_independently(spark):
    is_duplicate = col("id") < 3000
    df = spark.range(9000).select(
        when(~is_duplicate, col("id")).alias("x"), lit(3.0).alias("y")
    )
    marked = mark_stratified_sample(
        add_row_id(df, copies_per_run=700), "y", 0.1, seed=1
    ).toPandas()
    assert marked.row_id.nunique() == len(marked) == 9000
    assert marked.drawn.sum() == 900
    assert marked[marked.x.isna()].drawn.sum() == pytest.approx(300, abs=60)


@pytest.mark.parametrize(
    ("fraction", "expected"), [(0, 0), (0.1, 3), (0.101, 4), (1, 30)]
)
def test_sample_size_is_exact(spark, fraction, expected):
    df = add_row_id(spark.range(30).withColumn("y", lit(1.0)))
    assert (
        mark_stratified_sample(df, "y", fraction, seed=1).where("drawn").count()
        == expected
    )


def test_sample_is_independent_of_histogram_pass_count(spark, monkeypatch):
    df = add_row_id(spark.range(2000).withColumn("y", col("id") % 5 / 2))
    expected = collect_sorted_rows(mark_stratified_sample(df, "y", 0.3, seed=1))
    monkeypatch.setattr(sampling, "HISTOGRAM_BITS", 2)
    assert collect_sorted_rows(mark_stratified_sample(df, "y", 0.3, seed=1)) == expected


def test_validation_and_test_samples_with_same_seed_are_independent(spark, sample_dir):
    ratings_df = Tables(spark, sample_dir).ratings
    rows = split_three_ways(ratings_df, Draw(0.1, 5), Draw(0.2, 5)).toPandas()
    assert len(rows) == filter_valid_ratings(ratings_df).count()
    development = rows[rows.split != "validation"]
    train = rows[rows.split == "train"]
    assert is_warm(rows[rows.split == "validation"], development).all()
    assert is_warm(rows[rows.split == "test"], train).all()
    assert not is_warm(rows[rows.split == "dropped"], train).any()
    stratum_sizes = Counter(assign_strata(development.rating)).values()
    assert len(development) - len(train) == sum(
        math.ceil(size / 5) for size in stratum_sizes
    )


def test_saved_splits_round_trip(spark, odd_dir, tmp_path):
    queries.saved_split(spark, odd_dir, str(tmp_path))
    store = Store.open(spark, str(tmp_path))
    probe_df = Tables(spark, odd_dir).probe
    reloaded_df = load_split(store, "test")
    assert reloaded_df.schema == probe_df.schema
    assert repr(collect_sorted_rows(reloaded_df)) == repr(collect_sorted_rows(probe_df))
    partition_dirs = {path.name for path in tmp_path.glob("splits/*/split=*")}
    assert partition_dirs == {"split=train", "split=test", "split=validation"}


def test_moving_cold_start_rows_to_development_preserves_all_rows(
    spark, odd_dir, tmp_path
):
    development_df = queries.return_cold_rows(spark, odd_dir, str(tmp_path)).drop(
        "returned"
    )
    validation_df = Store.open(spark, str(tmp_path)).read("validation")
    tables = Tables(spark, odd_dir)
    original_df = tables.ratings.union(tables.holdout)
    assert repr(collect_sorted_rows(development_df.union(validation_df))) == repr(
        collect_sorted_rows(original_df)
    )
