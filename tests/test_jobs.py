"""Check that jobs account for every input line, are idempotent, and resume after a failure.

The input files are synthetic and include malformed lines.
"""

from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import dayofmonth

from starcast.cli import main
from starcast.evaluation import folds
from starcast.evaluation.scores import score
from starcast.evaluation.sql import YEARLY_BACKTEST
from starcast.models import sql as fits
from starcast.models.genre import fit_genre_model
from starcast.models.saved import SavedModel
from starcast.plans import merges, queries, sql, study, training
from starcast.plans.ingest import load_delivery, load_movies, load_ratings
from starcast.plans.splits import Draw, split_delivery
from starcast.plans.stages import StagedRun
from starcast.session import overridden
from starcast.sources import files
from starcast.sources.delivery import read_numbered_lines
from starcast.sources.store import Store
from starcast.sources.tables import FEED_SCHEMA, Tables
from starcast.streaming.loading import start_file_loader
from tests.datasets import write_tables
from tests.support import (
    assert_matches_sql,
    read_table,
    collect_sorted_rows,
    write_lines,
)


class Stopped(Exception):
    """Raised to simulate a job failing partway through."""


def stop(*args, **kwargs):
    raise Stopped


@pytest.fixture
def delivery(tmp_path, sample_dir):
    return [
        write_lines(tmp_path / f"{table}.dat", read_table(sample_dir, table).line)
        for table in ("rating_lines", "movie_lines")
    ]


def test_every_rating_line_is_loaded_or_quarantined(spark, tmp_path):
    write_lines(tmp_path / "in" / "a.dat", ["1::2::3.5::4", "", "1::2::3.5::4", " x "])
    write_lines(tmp_path / "in" / "late" / "b.dat", ['"5::6::7::8', "5::6::NA::"])
    store = load_ratings(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert collect_sorted_rows(store.read("ratings")) == [
        (1, 2, 3.5, 4),
        (1, 2, 3.5, 4),
        (5, 6, None, None),
    ]
    quarantined = {
        row.line: row.file_path[-5:] for row in store.read("quarantine").collect()
    }
    assert quarantined == {"": "a.dat", " x ": "a.dat", '"5::6::7::8': "b.dat"}


@pytest.mark.parametrize("name", ["_b.dat", ".c.dat", "late/_d.dat", "_e/f.dat"])
def test_loaders_reject_and_name_files_spark_would_skip(spark, tmp_path, name):
    for file_name in ("a.dat", "_SUCCESS", name):
        write_lines(tmp_path / "in" / file_name, ["1::2::3::4"])
    for loader in (load_ratings, start_file_loader):
        with pytest.raises(ValueError, match=name.removesuffix("/f.dat")) as exc_info:
            loader(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        assert "_SUCCESS" not in str(exc_info.value)


def test_load_movies_preserves_special_characters_in_titles(spark, tmp_path):
    path = write_lines(tmp_path / "movies.dat", ['1::"Ζεύς" \\ 🎬 (2001) ::War|', ""])
    movies = load_movies(spark, path, str(tmp_path / "out")).read("movies")
    assert collect_sorted_rows(movies) == [
        (1, '"Ζεύς" \\ 🎬 (2001) ', "War|"),
        (None, "", ""),
    ]


def test_ratings_left_join_to_every_matching_catalogue_row(spark, tmp_path):
    ratings_path = write_lines(tmp_path / "ratings.dat", ["1::1::4::9", "1::2::3::9"])
    movies_path = write_lines(
        tmp_path / "movies.dat", ["1::A::War", "01::B", "x::C::Drama"]
    )
    store = load_delivery(spark, ratings_path, movies_path, str(tmp_path / "out"))
    assert collect_sorted_rows(store.read("ratings")) == [
        (1, 1, 4.0, 9, "A", "War"),
        (1, 1, 4.0, 9, "B", ""),
        (1, 2, 3.0, 9, None, None),
    ]


def test_lines_are_numbered_in_file_order_across_splits(spark, tmp_path):
    write_lines(tmp_path / "a.dat", map(str, range(1, 301)))
    write_lines(tmp_path / "b.dat", map(str, range(301, 2001)))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines = read_numbered_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 2000
    assert all(row.line_no == int(row.line) for row in lines)


def test_split_delivery_preserves_all_non_null_ratings(spark, delivery, tmp_path):
    joined = load_delivery(spark, *delivery, str(tmp_path / "joined")).read("ratings")
    store = split_delivery(spark, *delivery, str(tmp_path / "out"))
    splits = store.read("splits")
    assert collect_sorted_rows(splits.drop("split")) == collect_sorted_rows(
        joined.dropna(subset="rating")
    )
    sizes = dict(store.read("split_sizes").select("split", "n_rows").collect())
    assert sizes == Counter(row.split for row in splits.collect())
    assert sizes.keys() == {"train", "test", "validation", "dropped"}


def test_split_delivery_resumes_after_failure(spark, delivery, tmp_path, monkeypatch):
    output = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "create_once", stop)
        split_delivery(spark, *delivery, output)
    resumed = split_delivery(spark, *delivery, output)
    uninterrupted = split_delivery(spark, *delivery, str(tmp_path / "undisturbed"))
    assert collect_sorted_rows(resumed.read("splits")) == collect_sorted_rows(
        uninterrupted.read("splits")
    )
    assert split_delivery(spark, *delivery, output) == resumed


def test_job_reruns_when_settings_or_input_files_change(spark, delivery, tmp_path):
    output = str(tmp_path / "out")
    sample_spec = Draw(0.3, 2)
    first_run = split_delivery(spark, *delivery, output)
    assert (
        split_delivery(spark, *delivery, output, test=sample_spec).version
        > first_run.version
    )
    write_lines(tmp_path / "rating_lines.dat", ["1::2::3::4"])
    assert (
        split_delivery(spark, *delivery, output, test=sample_spec)
        .read("splits")
        .count()
        == 1
    )


def test_changed_inputs_invalidate_stage_and_downstream_stages(spark, tmp_path):
    def run_stages(**inputs):
        executed_stages = []
        job = StagedRun(spark, str(tmp_path), {})
        for name, value in inputs.items():
            tables = {f"{name}{value}": spark.range(1, numPartitions=1)}
            job.stage(
                name,
                lambda: executed_stages.append(name) or tables,
                inputs={"value": value},
            )
        return executed_stages, sorted(Store.open(spark, str(tmp_path)).tables)

    assert run_stages(a=1, b=1, c=1) == (["a", "b", "c"], ["a1", "b1", "c1"])
    assert run_stages(a=1, b=1, c=1) == ([], ["a1", "b1", "c1"])
    assert run_stages(a=1, b=2) == (["b"], ["a1", "b2"])
    assert run_stages(a=1, b=2, c=1) == (["c"], ["a1", "b2", "c1"])


def test_study_resumes_after_failure_and_scores_stored_splits(
    spark, delivery, tmp_path, monkeypatch
):
    output = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(study, "rank_models", stop)
        study.run_study(spark, *delivery, output)
    for completed_step in ("rating_tables", "split_three_ways", "profile_tables"):
        monkeypatch.setattr(study, completed_step, stop)
    store = study.run_study(spark, *delivery, output)

    split_by_table = {
        "ratings": "train",
        "probe_ratings": "test",
        "holdout_ratings": "validation",
    }
    tables = {
        table: collect_sorted_rows(study.load_split(store, split))
        for table, split in split_by_table.items()
    }
    data_dir = write_tables(
        tmp_path, movies=collect_sorted_rows(store.read("movies")), **tables
    )
    assert_matches_sql(store.read("leaderboard"), sql.LEADERBOARD, data_dir)
    assert_matches_sql(store.read("final_score"), sql.FINAL_SCORE, data_dir)
    n_development_rows = store.read("splits").count() - len(tables["holdout_ratings"])
    assert store.read("headline").first().n_ratings == n_development_rows
    results_per_split = Counter(
        row.scored_on for row in study.get_study_results(store).collect()
    )
    assert results_per_split == {"test": 6, "validation": 1}


def test_study_applies_cli_options_and_drops_stale_tables(
    spark, delivery, tmp_path, monkeypatch
):
    output = str(tmp_path / "out")
    input_args = ["--ratings", delivery[0], "--movies", delivery[1]]
    options = "--as-of-year 2030 --charted-from 40 --baseline-grid 1 9 --final-model genre_reg"
    main(["study", *input_args, "--output", output, *options.split()])
    store = Store.open(spark, output)
    assert {
        row.year + row.years for row in store.read("movie_rates").dropna().collect()
    } == {2030}
    assert min(row.n for row in store.read("combination_intervals").collect()) >= 40
    assert sorted(row.lam for row in store.read("baseline_curve").collect()) == [1, 9]
    result = study.get_study_results(store).filter("scored_on = 'validation'").first()
    refitted = fit_genre_model(
        study.load_split(store, "train"), store.read("movies"), [result.lam]
    )
    expected = score(
        refitted, study.load_split(store, "validation"), result.lam
    ).first()
    assert (result.model, result.n_scored) == ("genre_reg", expected.n_scored)
    assert result.rmse == pytest.approx(expected.rmse)

    monkeypatch.setattr(study, "split_three_ways", stop)
    with pytest.raises(Stopped):
        study.run_study(spark, *delivery, output)
    ingested_tables = {"ratings", "quarantine", "movies", "movie_quarantine"}
    assert Store.open(spark, output).tables.keys() == ingested_tables


def test_baseline_and_rate_tuning_curves_are_stored(spark, odd_dir, tmp_path):
    baseline_sql = (
        f"WITH {fits.baseline_fit_ctes(fits.BASELINE_GRID)} FROM {fits.BASELINE_CURVE}"
    )
    rate_sql = (
        f"WITH {fits.rate_fit_ctes(fits.THREE_EFFECT_GRID)} FROM {fits.RATE_CURVE}"
    )
    for job, curves in [
        (
            queries.model_leaderboard,
            {"baseline_curve": baseline_sql, "rate_curve": rate_sql},
        ),
        (queries.train_final_model, {"rate_curve": rate_sql}),
    ]:
        output = str(tmp_path / job.__name__)
        job(spark, odd_dir, output)
        for table, expected_sql in curves.items():
            assert_matches_sql(
                Store.open(spark, output).read(table), expected_sql, odd_dir
            )


def test_both_stored_genre_models_are_scored_on_holdout(spark, odd_dir, tmp_path):
    queries.serve_genre_model(spark, odd_dir, str(tmp_path))
    scores = (
        Store.open(spark, str(tmp_path))
        .read("holdout_scores")
        .drop("model", "n_unscored")
    )
    expected_sql = f"""
        WITH {fits.baseline_fit_ctes("0")}, {fits.genre_fit_ctes("0, 4.75")}
        SELECT genre_lam AS lam, count(pred) AS n_scored, sqrt(avg(pow(rating - pred, 2))) AS rmse
        FROM {fits.with_genres("holdout")} GROUP BY genre_lam
    """
    assert_matches_sql(scores, expected_sql, odd_dir)


def test_merging_small_batch_does_not_rewrite_base_table(spark, sample_dir, tmp_path):
    tables = Tables(spark, sample_dir)
    initial = merges.store_history(Store.open(spark, str(tmp_path)), tables.ratings)
    user, movie, *_ = merges.latest_ratings(initial).first()
    received_at = datetime(2030, 1, 1, tzinfo=UTC)
    batch = spark.createDataFrame(
        [(user, movie, 0.25, 2**40, received_at)], FEED_SCHEMA
    )
    merged = merges.merge_feed(initial, batch)
    assert merged.tables["latest_ratings"] == initial.tables["latest_ratings"]
    changed = merges.latest_ratings(merged).filter("status != 'kept'")
    assert collect_sorted_rows(changed) == [(user, movie, 0.25, 2**40, "updated")]
    assert merges.merge_feed(merged, batch) == merged


def test_later_catalogue_merge_appends_to_quarantine(spark, odd_dir, tmp_path):
    queries.merge_catalogue(spark, odd_dir, str(tmp_path))
    store, lines = Store.open(spark, str(tmp_path)), spark.sql(
        "SELECT 1L line_no, 'bad' line"
    )
    for _ in range(2):
        store = merges.merge_movie_lines(store, lines)
    quarantined = sorted(row.line[:4] for row in store.read("quarantine").collect())
    assert quarantined == ["", "::No", "bad", "m21:"]


def test_repeated_refresh_reports_same_old_effects(spark, odd_dir, tmp_path):
    for _ in range(2):
        refreshed = queries.refresh_effects(spark, odd_dir, str(tmp_path))
        assert_matches_sql(refreshed, sql.REFRESHED_COEFFICIENTS, odd_dir)


def test_backtest_over_500_years_bounds_intermediate_table_size(
    spark, tmp_path, monkeypatch
):
    year_seconds = 31_556_952
    materialised_dfs = []
    original_materialise = folds.materialise_all
    rows = [
        (i // 3, i % 40, 1.0 + i % 9 / 2, (i % 500) * year_seconds + year_seconds // 2)
        for i in range(1000)
    ]
    data_dir = write_tables(tmp_path, ratings=rows)

    def record_materialise(*dfs):
        materialised_dfs.extend(original_materialise(*dfs))
        return materialised_dfs[-len(dfs) :]

    monkeypatch.setattr(folds, "materialise_all", record_materialise)
    result = folds.backtest_by_year(Tables(spark, data_dir).ratings)
    assert_matches_sql(result, YEARLY_BACKTEST, data_dir)
    assert max(df.count() for df in materialised_dfs) <= 2 * len(rows)


def make_overlapping_batches(feed):
    """Split the feed into out-of-order batches that overlap on day 3, with one batch replayed."""
    day = dayofmonth("received_at")
    return [feed.filter(day >= 3), feed.filter(day <= 3), feed.filter(day >= 3)]


def test_merge_result_is_independent_of_batching(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    store = merges.store_history(Store.open(spark, str(tmp_path)), tables.ratings)
    for batch in make_overlapping_batches(tables.feed):
        store = merges.merge_feed(store, batch)
    assert_matches_sql(merges.latest_ratings(store), sql.LATEST_RATINGS, odd_dir)


def test_replaying_batch_after_compaction_commits_nothing(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    store = merges.store_history(
        Store.open(spark, str(tmp_path)), tables.ratings.limit(3)
    )
    store = merges.merge_feed(store, tables.feed)
    assert store.version == 3 and store.read("rating_changes").isEmpty()
    assert merges.merge_feed(store, tables.feed).version == 3


def test_failed_merge_leaves_table_unchanged(spark, odd_dir, tmp_path, monkeypatch):
    tables = Tables(spark, odd_dir)
    store = merges.store_history(Store.open(spark, str(tmp_path)), tables.ratings)
    before = collect_sorted_rows(merges.latest_ratings(store))
    monkeypatch.setattr(files, "create_once", stop)
    with pytest.raises(Stopped):
        merges.merge_feed(store, tables.feed)
    assert (
        collect_sorted_rows(merges.latest_ratings(Store.open(spark, str(tmp_path))))
        == before
    )


def test_catalogue_merge_is_idempotent(spark, odd_dir, tmp_path):
    first, second = (
        queries.merge_catalogue(spark, odd_dir, str(tmp_path)) for _ in range(2)
    )
    assert collect_sorted_rows(second.drop("status")) == collect_sorted_rows(
        first.drop("status")
    )
    assert {row.status for row in second.collect()} == {"kept", "unchanged"}
    quarantine = Store.open(spark, str(tmp_path)).read("quarantine").collect()
    assert {row.line[:4] for row in quarantine} == {"", "m21:", "::No"}


def test_incremental_refresh_matches_full_refit(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    store = training.store_refreshable_baseline(
        Store.open(spark, str(tmp_path)), tables.ratings
    )
    for batch in make_overlapping_batches(tables.feed):
        store = training.refresh_baseline(store, batch)
    refit_sql = f"SELECT * EXCLUDE (old_effect) FROM ({sql.REFRESHED_COEFFICIENTS})"
    assert_matches_sql(SavedModel.read(store).coefficients(), refit_sql, odd_dir)
    assert training.refresh_baseline(store, tables.feed).version == store.version == 3


def test_failed_training_keeps_previous_model(
    spark, odd_dir, sample_dir, tmp_path, monkeypatch
):
    before = collect_sorted_rows(
        queries.train_final_model(spark, odd_dir, str(tmp_path)).drop("lam")
    )
    monkeypatch.setattr(files, "create_once", stop)
    with pytest.raises(Stopped):
        queries.train_final_model(spark, sample_dir, str(tmp_path))
    assert (
        collect_sorted_rows(
            SavedModel.load(spark, str(tmp_path)).coefficients().drop("n")
        )
        == before
    )
