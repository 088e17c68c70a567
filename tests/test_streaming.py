"""Test that streaming results are consistent across batches, restarts and replays. All data is synthetic."""

import math
import os
from datetime import UTC, date, datetime
from functools import partial
from types import SimpleNamespace

import pytest

from starcast.models.baseline import fit_baseline
from starcast.models.rate import fit_rate_model
from starcast.models.saved import SavedModel
from starcast.sources import files
from starcast.sources.delivery import UnreadableFilesError
from starcast.sources.scratch import materialise
from starcast.sources.store import Store
from starcast.sources.tables import (
    FEED_SCHEMA,
    MOVIE_SCHEMA,
    RATING_SCHEMA,
    REQUEST_SCHEMA,
)
from starcast.streaming import loading, scoring, statistics, totals
from starcast.streaming.landing import check_no_stranded_files
from starcast.streaming.runtime import Pace
from tests.support import (
    collect_sorted_rows,
    shuffle_loads,
    disable_broadcast_joins,
    write_lines,
)

SECONDS_PER_DAY = 86_400
EARLY = datetime(2019, 1, 1, 23, tzinfo=UTC)
LATE = datetime(2021, 6, 1, tzinfo=UTC)

FIRST_DELIVERY = [
    (1, 1, 4.0, SECONDS_PER_DAY, EARLY),
    (1, 1, 4.0, SECONDS_PER_DAY, EARLY),
    (2, 1, 2.0, None, EARLY),
    (2, 2, math.nan, SECONDS_PER_DAY, EARLY),
]
# Two redelivered duplicates, a late re-rating for an earlier day, and a rating of an unknown movie.
SECOND_DELIVERY = [
    (1, 1, 4.0, SECONDS_PER_DAY, LATE),
    (2, 1, 2.0, None, LATE),
    (1, 1, 5.0, SECONDS_PER_DAY, LATE),
    (3, 3, 1.0, 2 * SECONDS_PER_DAY, LATE),
]
HISTORICAL_RATINGS = [(1, 1, 5.0, 0), (2, 2, 1.0, 0)]


@pytest.fixture(scope="module")
def model(spark):
    """Return a baseline model with mean 3, movie effects of +/-1 and user effects of +/-0.5."""
    return SavedModel.of(
        fit_baseline(spark.createDataFrame(HISTORICAL_RATINGS, RATING_SCHEMA), [1]), 1
    )


def delete_last_checkpoint_commit(output_dir):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_with_replays(
    spark,
    base_dir,
    start_query,
    deliveries=(FIRST_DELIVERY, SECOND_DELIVERY),
    schema=FEED_SCHEMA,
):
    """Write each delivery, run the query, then replay its last batch after a simulated crash."""
    landing_dir = str(base_dir / "landing")
    output_dir = base_dir / "output"
    for delivery in deliveries:
        spark.createDataFrame(delivery, schema).write.parquet(
            landing_dir, mode="append"
        )
        start_query(spark, landing_dir, str(output_dir)).awaitTermination()
        delete_last_checkpoint_commit(output_dir)
        start_query(spark, landing_dir, str(output_dir)).awaitTermination()
    return str(output_dir)


def test_each_file_is_loaded_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    single_file_trigger = Pace(max_bytes_per_batch=1)
    start_query = partial(
        loading.start_file_loader,
        spark,
        str(landing_dir),
        str(output_dir),
        single_file_trigger,
    )
    write_lines(landing_dir / "a.dat", ["1::2::3::4", "1::2::3::4", "x::2::3::4"])
    write_lines(landing_dir / "b c+%.dat", ["", "5::6::::"])
    start_query().awaitTermination()
    delete_last_checkpoint_commit(output_dir)
    # Simulate a file copied in with its original, years-old modification time.
    os.utime(write_lines(landing_dir / "old.dat", ["7::8::1.5::"]), (1e9, 1e9))
    start_query().awaitTermination()

    assert collect_sorted_rows(loading.read_load_summary(spark, str(output_dir))) == [
        ("a.dat", 2, 1, 2, 2, 6.0),
        ("b c+%.dat", 1, 1, 0, 0, 0.0),
        ("old.dat", 1, 0, 1, 0, 1.5),
    ]
    assert loading.read_loaded_ratings(spark, str(output_dir)).count() == 4
    quarantined_df = loading.read_quarantined_lines(spark, str(output_dir))
    assert collect_sorted_rows(quarantined_df) == [
        ("a.dat", "x::2::3::4"),
        ("b c+%.dat", ""),
    ]


def test_idle_loader_reports_hidden_file_and_loads_it_after_rename(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    write_lines(landing_dir / "a.dat", ["1::2::3::4"])
    query = loading.start_file_loader(
        spark, str(landing_dir), output_dir, Pace("1 second")
    )
    query.processAllAvailable()
    write_lines(landing_dir / "late" / "_b.dat", ["5::6::4::8"])
    with pytest.raises(UnreadableFilesError, match="late/_b.dat"):
        query.awaitTermination(60)
    assert not query.isActive and len(query.exception().paths) == 1

    (landing_dir / "late" / "_b.dat").rename(landing_dir / "late" / "b.dat")
    loading.start_file_loader(spark, str(landing_dir), output_dir).awaitTermination()
    loaded_df = loading.read_loaded_ratings(spark, output_dir)
    assert collect_sorted_rows(loaded_df) == [
        ("a.dat", 1, 2, 3.0, 4),
        ("b.dat", 5, 6, 4.0, 8),
    ]


def test_scoring_and_feed_loader_report_hidden_files(spark, tmp_path, model):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = scoring.start_scoring(
        spark, str(landing_dir), f"{tmp_path}/a", model, Pace("1 second")
    )
    write_lines(landing_dir / ".requests.parquet", [])
    with pytest.raises(UnreadableFilesError, match="requests.parquet"):
        query.processAllAvailable()
    with pytest.raises(UnreadableFilesError, match="requests.parquet"):
        loading.start_feed_loader(spark, str(landing_dir), f"{tmp_path}/b")
    assert not spark.streams.active


def test_marker_files_and_in_progress_copies_are_ignored(spark, tmp_path, monkeypatch):
    def simulate_copy_progress(seconds):
        write_lines(tmp_path / ".a.dat.Xq7", ["1::2::3::4"])
        (tmp_path / ".b.dat.Xq7").rename(tmp_path / "b.dat")

    for name in ("_SUCCESS", ".c.dat.tmp", ".a.dat.Xq7", ".b.dat.Xq7"):
        write_lines(tmp_path / name, [])
    monkeypatch.setattr(
        "starcast.streaming.landing.time", SimpleNamespace(sleep=simulate_copy_progress)
    )
    check_no_stranded_files(spark, str(tmp_path))
    assert (tmp_path / "b.dat").exists()


def test_redelivered_ratings_are_deduplicated(spark, tmp_path):
    output_dir = run_with_replays(spark, tmp_path, loading.start_feed_loader)
    assert collect_sorted_rows(loading.read_daily_ratings(spark, output_dir)) == [
        (1, 1, 4.0, SECONDS_PER_DAY, date(1970, 1, 2)),
        (1, 1, 5.0, SECONDS_PER_DAY, date(1970, 1, 2)),
        (2, 1, 2.0, None, None),
        (3, 3, 1.0, 2 * SECONDS_PER_DAY, date(1970, 1, 3)),
    ]
    assert (tmp_path / "output" / "table" / "rated_on=1970-01-02").is_dir()


@pytest.mark.parametrize("summed_after", [totals.SUMMED_AFTER_BATCHES, 2])
def test_movie_effects_use_updated_global_mean(
    spark, tmp_path, monkeypatch, summed_after
):
    monkeypatch.setattr(totals, "SUMMED_AFTER_BATCHES", summed_after)
    history_df = spark.createDataFrame(HISTORICAL_RATINGS, RATING_SCHEMA)
    start_query = partial(statistics.start_movie_effects, history=history_df, penalty=1)
    output_dir = run_with_replays(spark, tmp_path, start_query)
    effects_df = statistics.read_movie_effects(spark, output_dir)
    assert collect_sorted_rows(effects_df) == [
        (1, 4, 3, 4.0, 0.8),
        (2, 1, 0, 1.0, -1.0),
        (3, 1, 1, 1.0, -1.0),
    ]
    assert len(Store.open(spark, output_dir).folders("movie_totals")) <= summed_after


def test_small_batch_does_not_shuffle_or_rewrite_unaffected_movies(spark, tmp_path):
    history_df = spark.range(1, 20_001).selectExpr("id AS movie_id", "3d AS rating")
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "output")
    start_query = partial(
        statistics.start_movie_effects,
        spark,
        landing_dir,
        output_dir,
        history_df,
        penalty=0,
    )
    spark.createDataFrame([], FEED_SCHEMA).write.parquet(landing_dir)
    start_query().awaitTermination()
    spark.createDataFrame(
        [(1, 1, 5.0, SECONDS_PER_DAY, LATE)], FEED_SCHEMA
    ).write.parquet(landing_dir, "append")
    start_query().awaitTermination()

    store = Store.open(spark, output_dir)
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/{store.folders('movie_totals')[-1]}")
    ) == [(1, 1, 5.0, 1)]
    unaffected_movie = (
        statistics.read_movie_effects(spark, output_dir).filter("movie_id = 2").first()
    )
    assert unaffected_movie.b_i == pytest.approx(-2 / 20_001)
    with shuffle_loads(spark, tasks=4) as loads:
        statistics.MOVIE_TOTALS.add(
            store, store.read("movie_totals").filter("n_new > 0")
        )
    assert max(map(sum, loads)) == 1


def test_late_rating_updates_stats_for_its_event_date(spark, tmp_path):
    movies_df = spark.createDataFrame([(1, "A", "War|Drama|War")], MOVIE_SCHEMA)
    output_dir = run_with_replays(
        spark, tmp_path, partial(statistics.start_genre_days, movies=movies_df)
    )
    assert collect_sorted_rows(
        statistics.read_daily_genre_stats(spark, output_dir)
    ) == [
        (date(1970, 1, 2), "Drama", 2, 4.5),
        (date(1970, 1, 2), "War", 2, 4.5),
    ]


def test_uncommitted_batch_is_reprocessed_on_restart(spark, tmp_path, monkeypatch):
    def raise_disk_full(*args):
        raise OSError("the disk is full")

    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "output")
    movies_df = spark.createDataFrame([(1, "A", "War")], MOVIE_SCHEMA)
    spark.createDataFrame(FIRST_DELIVERY, FEED_SCHEMA).write.parquet(landing_dir)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="the disk is full"
    ):
        patch.setattr(files, "create_once", raise_disk_full)
        statistics.start_genre_days(
            spark, landing_dir, output_dir, movies_df
        ).awaitTermination()
    statistics.start_genre_days(
        spark, landing_dir, output_dir, movies_df
    ).awaitTermination()
    daily_stats_df = statistics.read_daily_genre_stats(spark, output_dir)
    assert collect_sorted_rows(daily_stats_df) == [(date(1970, 1, 2), "War", 1, 4.0)]


def test_daily_errors_count_every_delivered_row(spark, tmp_path, model):
    output_dir = run_with_replays(
        spark, tmp_path, partial(statistics.start_error_monitor, model=model)
    )
    early, late = collect_sorted_rows(statistics.read_daily_errors(spark, output_dir))
    assert (early[0], late[0]) == (EARLY.date(), LATE.date())
    assert early[1:] == pytest.approx((3, 0, -2.5 / 3, math.sqrt(2.75 / 3)))
    assert late[1:] == pytest.approx((3, 1, -1.5 / 3, math.sqrt(2.75 / 3)))


def test_error_monitor_applies_three_effect_model_to_every_batch(spark, tmp_path):
    history_df = spark.createDataFrame(HISTORICAL_RATINGS, RATING_SCHEMA)
    movies_df = spark.createDataFrame([(1, "A (2018)", "War")], MOVIE_SCHEMA)
    model = SavedModel.of(fit_rate_model(history_df, movies_df, [1]), 1)
    output_dir = run_with_replays(
        spark, tmp_path, partial(statistics.start_error_monitor, model=model)
    )
    biases = [
        day.bias
        for day in sorted(statistics.read_daily_errors(spark, output_dir).collect())
    ]
    assert biases == pytest.approx([-2.5 / 3 - 0.25, -1.5 / 3 - 0.25])


def test_each_request_is_scored_exactly_once(spark, tmp_path, model):
    deliveries = [
        [(1, 1, 2, EARLY), (2, None, 1, EARLY)],
        [(3, 2, 9, LATE), (4, 9, 9, LATE)],
    ]
    start_query = partial(scoring.start_scoring, model=model)
    with disable_broadcast_joins(spark):
        output_dir = run_with_replays(
            spark, tmp_path, start_query, deliveries, REQUEST_SCHEMA
        )
    assert collect_sorted_rows(scoring.read_responses(spark, output_dir)) == [
        (1, 1, 2, "scored", 2.5),
        (2, None, 1, "unknown_user", 4.0),
        (3, 2, 9, "unknown_movie", 2.5),
        (4, 9, 9, "unknown_both", 3.0),
    ]


@pytest.mark.parametrize(
    ("start", "wave", "schema"),
    [
        (
            scoring.start_scoring,
            [(1, 1, 2, EARLY), (2, None, -1, EARLY)],
            REQUEST_SCHEMA,
        ),
        (statistics.start_error_monitor, FIRST_DELIVERY, FEED_SCHEMA),
    ],
)
def test_small_batch_does_not_shuffle_large_model(spark, tmp_path, start, wave, schema):
    user_effects_df = materialise(
        spark.range(200_000).selectExpr("id AS user_id", "1L AS n", "0.5d AS b_u")
    )
    large_model = SavedModel(
        3.0, 1.0, user_effects_df.toDF("movie_id", "n", "b_i"), user_effects_df
    )
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "output")
    spark.createDataFrame(wave, schema).write.parquet(landing_dir)
    with shuffle_loads(spark, tasks=4) as loads:
        start(spark, landing_dir, output_dir, large_model).awaitTermination()
    assert 0 < max(map(sum, loads)) < 50
