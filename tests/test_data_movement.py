"""Shuffle and disk usage of jobs when broadcast joins are disabled. All data is synthetic."""

from collections import Counter
from pathlib import Path
from time import sleep

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import count, expr, spark_partition_id

from starcast.evaluation import queries as evaluation
from starcast.models import queries as models
from starcast.models.baseline import fit_baseline
from starcast.models.genre import filter_rows_with_genres
from starcast.models.implicit_offsets import fit_implicit_offsets
from starcast.models.joint import fit_joint_model
from starcast.models.rate import fit_rate_model
from starcast.operators import joins
from starcast.operators.blocks import USER_BLOCK_KEYS, BlockedRows
from starcast.plans import queries as plans
from starcast.plans.folding import train_and_store_factor_model
from starcast.recommend import queries as recommend
from starcast.session import overridden
from starcast.sources.scratch import (
    SHUFFLE_CLEANUP_SETTING,
    materialise,
    materialise_all,
)
from starcast.sources.store import Store
from starcast.sources.tables import PAIR_KEYS, Tables
from tests.datasets import write_tables
from tests.support import (
    assert_same_rows,
    planned_shuffles,
    shuffle_loads,
    disable_broadcast_joins,
)

N_RATINGS = 800


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Create 100 users with eight ratings each, so that every user fits in a single block."""
    rows = [
        (
            i % 100,
            (i // 100 * 3 + i % 100) % 31,
            1 + i * i % 17 / 4,
            (1 + i % 7) * 10**8,
        )
        for i in range(N_RATINGS + 200)
    ]
    genres = ["Drama", "Comedy|Drama", "Action|War", "Action|Comedy|Horror"]
    data_dir = write_tables(
        tmp_path_factory.mktemp("even"),
        ratings=rows[:N_RATINGS],
        probe_ratings=rows[N_RATINGS:],
        holdout_ratings=rows[-100:],
        movies=[(i, f"Film ({1980 + i})", genres[i % 4]) for i in range(31)],
    )
    return Tables(spark, data_dir)


def find_user_sum_shuffles(spark, job):
    """Run `job` and return its shuffles of per-user partial sums (up to one row per rating)."""
    with planned_shuffles(spark) as shuffles:
        job()
    assert shuffles
    user_shuffles = [
        s for s in shuffles if "user_id" in s.columns and "movie_id" not in s.columns
    ]
    return [s for s in user_shuffles if "Aggregate" in s.source and "double" in s.types]


def test_materialise_cleans_up_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    materialised_dfs = materialise_all(
        *(spark.range(n).repartition(3) for n in (10, 20))
    )
    # Executors delete the files asynchronously.
    for _ in range(20):
        if list_shuffle_files() - existing_files:
            sleep(0.25)
    assert not list_shuffle_files() - existing_files
    assert [df.count() for df in materialised_dfs] == [10, 20]
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting


def test_blocked_aggregation_matches_plain_join_and_balances_skewed_user(
    spark, monkeypatch
):
    # Force more blocks than a single bitmask can represent.
    monkeypatch.setattr("starcast.operators.blocks.ROWS_PER_BLOCK", 90)
    id_exprs = (
        "if(id % 3 = 0, -1, id % 700) AS user_id",
        "nullif(id % 1001, 5) AS movie_id",
    )
    pairs = spark.range(6000, numPartitions=2).selectExpr(*id_exprs)
    movies = spark.range(900, numPartitions=1).selectExpr(
        "id AS movie_id", "id * id AS a"
    )
    users = spark.range(-1, 600, numPartitions=1).selectExpr(
        "id AS user_id", "id + 3 AS b"
    )
    agg_exprs = count("*").alias("n"), expr("sum(a * b) AS total")
    joined = pairs.join(movies, "movie_id", "left").join(users, "user_id", "left")
    expected = joined.groupBy("user_id").agg(*agg_exprs).collect()

    def aggregate_by_user(df):
        return df.groupBy(USER_BLOCK_KEYS).agg(*agg_exprs)

    with disable_broadcast_joins(spark), BlockedRows(pairs, "user_id") as blocks:
        enriched = blocks.attach(movie_id=movies, user_id=users)
        assert Counter(
            blocks.per_key(enriched, aggregate_by_user).collect()
        ) == Counter(expected)
        with_totals = blocks.with_summary(enriched, aggregate_by_user)
        actual = with_totals.select(
            "user_id", "n", "total", spark_partition_id()
        ).collect()
    assert Counter(row[:3] for row in actual) == {tuple(row): row.n for row in expected}
    assert max(Counter(row[3] for row in actual).values()) < 6000 / 20


def test_factor_model_training_avoids_user_sum_shuffle(spark, tables, tmp_path):
    store = Store.open(spark, str(tmp_path))
    assert not find_user_sum_shuffles(
        spark, lambda: train_and_store_factor_model(store, tables.ratings, 2)
    )


def test_implicit_offsets_fit_shuffles_at_most_one_row_per_rating(spark, tables):
    with shuffle_loads(spark, tasks=4) as loads:
        fit_implicit_offsets(tables.ratings)
    assert max(map(sum, loads)) <= N_RATINGS


def assert_no_user_sum_shuffle(query, tables):
    spark = tables.spark
    assert not find_user_sum_shuffles(
        spark, lambda: materialise(query(spark, tables.folder))
    )


def test_cross_validation_avoids_user_sum_shuffle(tables):
    assert_no_user_sum_shuffle(evaluation.cross_validate_baseline, tables)


def test_movie_centric_regression_avoids_user_sum_shuffle(tables):
    assert_no_user_sum_shuffle(models.movie_centric_regression, tables)


def test_joint_fit_with_genres_avoids_user_sum_shuffle(spark, tables):
    inputs = tables.ratings, tables.movies
    assert not find_user_sum_shuffles(
        spark, lambda: fit_joint_model(*inputs, tolerance=0.1)
    )


def test_joint_fit_avoids_user_sum_shuffle(spark, tables):
    assert not find_user_sum_shuffles(
        spark, lambda: fit_joint_model(tables.ratings, tolerance=0.1)
    )


def test_backtest_avoids_user_sum_shuffle(tables):
    assert_no_user_sum_shuffle(evaluation.yearly_backtest, tables)


def test_genre_tuning_avoids_user_sum_shuffle(tables):
    assert_no_user_sum_shuffle(evaluation.tune_genre, tables)


def test_hybrid_recommendations_do_not_shuffle_scores(spark, tables):
    with planned_shuffles(spark) as shuffles:
        recommendations = materialise(
            recommend.hybrid_recommendations(spark, tables.folder)
        )
    assert not any("score" in s.columns for s in shuffles)
    assert Counter(row.rank for row in recommendations.collect()) == dict.fromkeys(
        range(1, 11), 100
    )


def test_leaderboard_avoids_user_sum_shuffle(tables):
    assert_no_user_sum_shuffle(plans.model_leaderboard, tables)


def test_effect_magnitude_avoids_user_sum_shuffle(tables):
    assert_no_user_sum_shuffle(evaluation.effect_magnitude, tables)


def test_final_validation_avoids_user_sum_shuffle(tables):
    assert_no_user_sum_shuffle(plans.validate_final, tables)


def test_final_model_training_avoids_user_sum_shuffle(tables):
    assert_no_user_sum_shuffle(plans.train_final_model, tables)


def test_rate_tuning_avoids_user_sum_shuffle(tables):
    assert_no_user_sum_shuffle(evaluation.tune_rate, tables)


def test_regularised_rate_prediction_avoids_user_sum_shuffle(tables):
    assert_no_user_sum_shuffle(models.predict_rate_reg, tables)


def test_regularised_genre_prediction_avoids_user_sum_shuffle(tables):
    assert_no_user_sum_shuffle(models.predict_genre_reg, tables)


def test_penalty_search_avoids_user_sum_shuffle(tables):
    assert_no_user_sum_shuffle(evaluation.search_lambda, tables)


@pytest.fixture
def written(monkeypatch):
    """Record the columns of every Parquet write, keyed by output path."""
    columns_by_path = {}
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        columns_by_path[path] = writer._df.columns
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return columns_by_path


def test_movie_centric_regression_does_not_shuffle_per_pair_vectors(spark, tables):
    with planned_shuffles(spark) as shuffles:
        actual = materialise(models.movie_centric_regression(spark, tables.folder))
    pair_shuffles = [
        s
        for s in shuffles
        if set(PAIR_KEYS) <= set(s.columns) or "repeats" in s.columns
    ]
    assert pair_shuffles and not any(
        {"array", "map"} & set(s.types) for s in pair_shuffles
    )
    expected = models.movie_centric_regression(spark, tables.folder)
    assert_same_rows(actual.toArrow(), expected.toArrow())


def test_joint_fit_writes_user_table_once(spark, tables, written):
    with disable_broadcast_joins(spark):
        fit_joint_model(tables.ratings)
    assert (
        sum(
            "user_id" in columns and "movie_id" not in columns
            for columns in written.values()
        )
        == 1
    )


def test_joint_fit_is_exact_for_isolated_pairs_with_many_duplicates(spark):
    duplicate_counts = [100, 1000, 10_000, 100_000]
    pairs = spark.createDataFrame(
        list(enumerate(duplicate_counts)), "user_id BIGINT, n INT"
    )
    columns = (
        "user_id",
        "user_id AS movie_id",
        "1d + user_id AS rating",
        "explode(sequence(1, n))",
    )
    model = fit_joint_model(pairs.selectExpr(*columns), tolerance=1e-6)
    expected = {
        i: n * (1 + i - model.mean) / (2 * n + 4.75)
        for i, n in enumerate(duplicate_counts)
    }
    assert dict(model.users.drop("n").collect()) == pytest.approx(expected, abs=1e-6)


def test_backtest_does_not_shuffle_per_user_years(spark, tables):
    with planned_shuffles(spark) as shuffles:
        evaluation.yearly_backtest(spark, tables.folder)
    user_shuffles = [
        s for s in shuffles if "user_id" in s.columns and "movie_id" not in s.columns
    ]
    assert shuffles and not any(
        {"part", "parts"} & set(s.columns) for s in user_shuffles
    )


def find_rating_level_files(columns_by_path):
    """Return the Parquet files of each written table that has one row per rating."""
    paths = [
        path
        for path, columns in columns_by_path.items()
        if {*PAIR_KEYS, "rating"} <= set(columns)
    ]
    return [list(Path(path.removeprefix("file:")).glob("*.parquet")) for path in paths]


def test_scratch_tables_use_few_bytes_per_rating(spark, written):
    ratings = spark.range(50_000, numPartitions=1).selectExpr(
        "id DIV 7 AS user_id",
        "hash(id) % 500L AS movie_id",
        "pmod(hash(-id), 10) / 2 AS rating",
    )
    with disable_broadcast_joins(spark):
        fit_baseline(ratings).attach(ratings)
    sizes = [
        sum(file.stat().st_size for file in files)
        for files in find_rating_level_files(written)
    ]
    assert len(sizes) == 2 and max(sizes) < 3.5 * 50_000


def test_leaderboard_writes_user_effects_once_and_omits_timestamps(
    spark, tables, written
):
    with disable_broadcast_joins(spark):
        plans.model_leaderboard(spark, tables.folder)
    write_counts = Counter(name for columns in written.values() for name in columns)
    assert (write_counts["b_u_4_75"], write_counts["rated_at"]) == (1, 0)


def test_scoring_large_batch_bounds_rows_per_task(spark, tables, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 200, raising=False)
    baseline = fit_baseline(tables.ratings)
    batch = spark.range(4000, numPartitions=2).selectExpr(
        "id AS user_id", "id % 997 AS movie_id"
    )
    with shuffle_loads(spark, tasks=2) as loads:
        scored = materialise(baseline.predict(batch, 4.75))
    batch_loads = [load for load in loads if sum(load) == 4000]
    assert len(batch_loads) == 2 and max(map(max, batch_loads)) < 400
    assert [len(load) for load in loads].count(20) == 4
    assert_same_rows(scored.toArrow(), baseline.predict(batch, 4.75).toArrow())


def test_final_validation_does_not_shuffle_titles(spark, tables):
    with planned_shuffles(spark) as shuffles:
        plans.validate_final(spark, tables.folder)
    assert shuffles and not any("title" in s.columns for s in shuffles)


def test_baseline_fit_balances_skewed_user_without_counting_all_users(spark):
    ratings = spark.range(9000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, -1, id) AS user_id",
        "id % 499 AS movie_id",
        "1d + id % 5 AS rating",
    )
    with shuffle_loads(spark) as loads:
        users = fit_baseline(ratings).users
    assert Counter(row.user_n for row in users.collect()) == {1: 6000, 3000: 1}
    skewed_load, regular_load = sorted(
        (load for load in loads if sum(load) in (3000, 6000)), key=sum
    )
    assert (
        max(skewed_load) < 2 * 3000 / len(regular_load) and max(map(sum, loads)) == 6000
    )


def test_rate_model_caps_rows_per_file_and_omits_timestamps(spark, tables, written):
    ratings = spark.range(600_000, numPartitions=1).selectExpr(
        "id % 100 AS user_id",
        "id % 31 AS movie_id",
        "1d + id % 5 AS rating",
        "id AS rated_at",
    )
    with disable_broadcast_joins(spark):
        fit_rate_model(ratings, tables.movies)
    (files,) = find_rating_level_files(written)
    assert sorted(pq.read_metadata(file).num_rows for file in files) == [
        100_000,
        500_000,
    ]
    assert pq.read_schema(files[0]).names == [*PAIR_KEYS, "rating"]


def test_tuned_predictions_do_not_shuffle_penalty_column(spark, tables):
    with planned_shuffles(spark) as shuffles:
        predictions = materialise(models.predict_rate_reg(spark, tables.folder))
    assert shuffles and not any("lam" in s.columns for s in shuffles)
    assert predictions.columns == [*tables.probe.columns, "lam", "pred"]


def test_filter_rows_with_genres_avoids_shuffle(spark, capsys):
    movies = spark.range(100_000).selectExpr(
        "id AS movie_id", "if(id = 3, NULL, 'War') AS genres"
    )
    pairs = spark.range(-2, 6).selectExpr("id AS user_id", "nullif(id, 1) AS movie_id")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        filtered = filter_rows_with_genres(pairs, materialise(movies))
        filtered.explain()
        assert sorted(filtered.collect()) == [(i, i) for i in (0, 2, 4, 5)]
    assert "hashpartitioning" not in capsys.readouterr().out


def test_penalty_search_partitions_ratings_into_blocks_once(spark, tables, written):
    with disable_broadcast_joins(spark):
        actual = evaluation.search_lambda(spark, tables.folder).toArrow()
    assert sum("_mask" in columns for columns in written.values()) == 1
    assert_same_rows(actual, evaluation.search_lambda(spark, tables.folder).toArrow())
