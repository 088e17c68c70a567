"""Jobs that read from a data directory and persist their results.

Each job commits its tables to the store at `output` and returns its main result, read back from the
store. If `output` is omitted, it writes to the shared scratch directory, where tables persist for
the lifetime of the application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starcast.evaluation.leaderboard import rank_models
from starcast.evaluation.tuning import fit_tuned_rate_model
from starcast.models.baseline import DEFAULT_PENALTY
from starcast.models.genre import fit_genre_model
from starcast.models.rate import DEFAULT_RATE_PENALTY, fit_rate_model
from starcast.models.saved import SavedModel
from starcast.operators.reshape import union_with_label
from starcast.plans import folding, merges, splits, training
from starcast.sources.store import open_output
from starcast.sources.tables import Tables


def holdout_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Hold out a stratified 10% sample of the ratings, and store the rows partitioned by split."""
    labelled = splits.split_off_holdout(Tables(spark, data_dir).ratings)
    store = open_output(spark, output)
    return store.commit(
        {"splits": labelled}, partition_by=splits.SPLIT_PARTITIONING
    ).read("splits")


def train_test_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the ratings 80/20, stratified by rating, and log the size of each split."""
    labelled = splits.split_off_test(Tables(spark, data_dir).ratings)
    store = open_output(spark, output).commit(
        {"splits": labelled},
        partition_by=splits.SPLIT_PARTITIONING,
        derived={
            "split_sizes": lambda staged: splits.count_splits(staged.read("splits"))
        },
    )
    splits.log_split_sizes(store)
    return store.read("splits")


def saved_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the three rating sets as one partitioned table, then reload and summarise each."""
    tables = Tables(spark, data_dir)
    datasets = {
        "train": tables.ratings,
        "test": tables.probe,
        "validation": tables.holdout,
    }
    store = open_output(spark, output)
    store = store.commit(
        {"splits": union_with_label(datasets, "split")},
        partition_by=splits.SPLIT_PARTITIONING,
    )
    return splits.describe_splits(store, datasets)


def return_cold_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Move cold-start hold-out rows to `development`, and store the rest as `validation`."""
    tables = Tables(spark, data_dir)
    datasets = splits.move_cold_start_rows(tables.ratings, tables.holdout)
    return open_output(spark, output).commit(datasets).read("development")


def merge_rating_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into `latest_ratings`, initialising it from the history on the first run."""
    tables = Tables(spark, data_dir)
    store = open_output(spark, output)
    if "latest_ratings" not in store.tables:
        store = merges.store_history(store, tables.ratings)
    return merges.latest_ratings(merges.merge_feed(store, tables.feed))


def merge_catalogue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming lines into `movies`, initialising it from the catalogue on the first run."""
    tables = Tables(spark, data_dir)
    store = open_output(spark, output)
    if "movies" not in store.tables:
        store = store.commit({"movies": tables.movies})
    return merges.merge_movie_lines(store, tables.movie_lines).read("movies")


def model_leaderboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the six additive models by test error, storing the ranking and both tuning curves."""
    tables = Tables(spark, data_dir)
    leaderboard = rank_models(tables.ratings, tables.probe, tables.movies)
    return open_output(spark, output).commit(leaderboard.tables).read("leaderboard")


def train_final_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune and store the movie, user and popularity model, and return its stored coefficients."""
    tables = Tables(spark, data_dir)
    store = open_output(spark, output)
    store = training.train_and_store(store, tables.ratings, tables.probe, tables.movies)
    model = SavedModel.load(spark, store.root)
    return model.coefficients().select(
        "kind", "id", "effect", lit(model.penalty).alias("lam")
    )


def validate_final(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate the tuned final model on the hold-out set, which is not used to fit or tune it."""
    tables = Tables(spark, data_dir)
    tuned = fit_tuned_rate_model(tables.ratings, tables.probe, tables.movies)
    metrics = training.final_score(
        SavedModel.of(tuned.model, tuned.penalty), tables.holdout
    )
    return (
        open_output(spark, output).commit({"final_score": metrics}).read("final_score")
    )


def score_with_saved_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the three-effect model, then reload it and score the requests."""
    tables = Tables(spark, data_dir)
    model = SavedModel.of(
        fit_rate_model(tables.ratings, tables.movies), DEFAULT_RATE_PENALTY
    )
    store = open_output(spark, output).commit(model.tables())
    predictions = SavedModel.load(spark, store.root).score(
        tables.requests.drop("requested_at")
    )
    return store.commit({"predictions": predictions}).read("predictions")


def serve_genre_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the plain and regularised genre models, then reload them to validate and predict."""
    tables = Tables(spark, data_dir)
    penalties = {"genre": 0.0, "genre_reg": DEFAULT_PENALTY}
    fitted = fit_genre_model(tables.ratings, tables.movies, penalties.values())
    model_tables = {}
    for name, penalty in penalties.items():
        model_tables |= SavedModel.of(fitted, penalty).tables(f"{name}_")
    store = open_output(spark, output).commit(model_tables)

    models = {name: SavedModel.read(store, f"{name}_") for name in penalties}
    metrics = {
        name: training.final_score(model, tables.holdout)
        for name, model in models.items()
    }
    requests = tables.requests.drop("requested_at")
    reg_predictions = (
        models["genre_reg"]
        .score(requests)
        .selectExpr(*requests.columns, "pred AS pred_reg")
    )
    predictions = (
        models["genre"]
        .score(reg_predictions)
        .select(*requests.columns, "status", "pred", "pred_reg")
    )
    store = store.commit(
        {
            "holdout_scores": union_with_label(metrics, "model"),
            "predictions": predictions,
        }
    )
    return store.read("predictions")


def refresh_effects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update a stored baseline from the feed, and return each coefficient with its previous value.

    The first run fits the baseline on the history.
    """
    tables = Tables(spark, data_dir)
    store = open_output(spark, output)
    if "applied_feed" not in store.tables:
        store = training.store_refreshable_baseline(store, tables.ratings)
    return training.get_last_refresh_changes(
        training.refresh_baseline(store, tables.feed)
    )
