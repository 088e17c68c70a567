"""End-to-end study pipeline, from raw files to the final holdout score."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starcast.evaluation.leaderboard import MODEL_NAMES, rank_models
from starcast.evaluation.tuning import BASELINE_GRID, THREE_EFFECT_GRID
from starcast.functions.popularity import AS_OF_YEAR
from starcast.models.saved import SavedModel
from starcast.operators.reshape import union_with_label
from starcast.plans.ingest import rating_tables
from starcast.plans.merges import deduplicate_catalogue, invalid_movie_lines
from starcast.plans.splits import (
    SPLIT_PARTITIONING,
    HOLDOUT_SAMPLE_SPEC,
    TEST_SAMPLE_SPEC,
    Draw,
    count_splits,
    delivery_inputs,
    load_development,
    load_split,
    log_split_sizes,
    split_three_ways,
)
from starcast.plans.stages import StagedRun
from starcast.plans.training import final_score
from starcast.profiling.genres import MIN_RATINGS_TO_CHART
from starcast.profiling.report import profile_tables
from starcast.sources.delivery import read_numbered_lines
from starcast.sources.store import Store


@dataclass(frozen=True)
class StudySettings:
    """Study configuration, excluding the sampling specs.

    `as_of_year` is the reference year for movie ages. `charted_from` is the minimum number of
    ratings a genre combination needs to be charted. `final_model` is the leaderboard name of the
    model to store and validate.
    """

    as_of_year: int = AS_OF_YEAR
    charted_from: int = MIN_RATINGS_TO_CHART
    baseline_grid: Sequence[float] = BASELINE_GRID
    rate_grid: Sequence[float] = THREE_EFFECT_GRID
    final_model: str = "rate_reg"

    def __post_init__(self):
        if self.final_model not in MODEL_NAMES:
            raise ValueError(f"the final model must be one of {MODEL_NAMES}")


def run_study(
    spark: SparkSession,
    rating_files: str,
    movie_files: str,
    output: str,
    holdout: Draw = HOLDOUT_SAMPLE_SPEC,
    test: Draw = TEST_SAMPLE_SPEC,
    settings: StudySettings = StudySettings(),
) -> Store:
    """Run the load, split, profile, model and validate stages, committing each to `output`.

    A rerun with the same files and settings resumes after the last committed stage. Only the
    final stage reads the validation set.
    """
    inputs = delivery_inputs(spark, rating_files, movie_files, holdout, test)
    run = StagedRun(spark, output, {"job": "study", **inputs, **asdict(settings)})

    def load_inputs() -> dict[str, DataFrame]:
        movie_lines = read_numbered_lines(spark, movie_files)
        return {
            **rating_tables(spark, rating_files),
            "movies": deduplicate_catalogue(movie_lines),
            "movie_quarantine": invalid_movie_lines(movie_lines),
        }

    def split_ratings() -> dict[str, DataFrame]:
        return {"splits": split_three_ways(run.read("ratings"), holdout, test)}

    def profile_ratings() -> dict[str, DataFrame]:
        development = load_development(run.store)
        movies = run.read("movies")
        profiles = profile_tables(
            development, movies, settings.as_of_year, settings.charted_from
        )
        return {**profiles, "split_sizes": count_splits(run.read("splits"))}

    def train_models() -> dict[str, DataFrame]:
        splits = [load_split(run.store, name) for name in ("train", "test")]
        grids = settings.baseline_grid, settings.rate_grid
        leaderboard = rank_models(
            *splits, run.read("movies"), *grids, settings.as_of_year
        )
        return {
            **leaderboard.tables,
            **SavedModel.of(*leaderboard.entrants[settings.final_model]).tables(),
        }

    def validate_model() -> dict[str, DataFrame]:
        validation = load_split(run.store, "validation")
        return {"final_score": final_score(SavedModel.read(run.store), validation)}

    run.stage("load", load_inputs)
    run.stage("split", split_ratings, SPLIT_PARTITIONING)
    run.stage("profile", profile_ratings)
    run.stage("model", train_models)
    run.stage("validate", validate_model)
    log_split_sizes(run.store)
    return run.store


def get_study_results(store: Store) -> DataFrame:
    """Return the leaderboard and the final model's holdout score, labelled by `scored_on`."""
    model_name = StagedRun.inputs_of(store)["final_model"]
    holdout_score = store.read("final_score").withColumns(
        {"model": lit(model_name), "rank": lit(None).cast("int")}
    )
    scores = {
        "test": store.read("leaderboard"),
        "validation": holdout_score.drop("n_unscored"),
    }
    return union_with_label(scores, "scored_on")
