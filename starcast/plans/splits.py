"""Split ratings into training, test and validation sets.

A held-out rating is only useful if both its user and its movie appear in the training data. The
remaining (cold-start) rows are moved from the final hold-out back to the development set, and are
dropped from the test set.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    posexplode,
    when,
    xxhash64,
)

from starcast.functions.numbers import format_count
from starcast.functions.ratings import finite_rating, filter_valid_ratings
from starcast.operators.joins import fits_broadcast, lookup, chain_lookups
from starcast.operators.reshape import union_with_label
from starcast.operators.sampling import add_row_id, mark_stratified_sample
from starcast.operators.warmth import mark_warm
from starcast.plans.ingest import read_catalogue_entries
from starcast.plans.stages import StagedRun
from starcast.sources.delivery import accepted_ratings, fingerprint, read_lines
from starcast.sources.scratch import materialise
from starcast.sources.store import Store
from starcast.sources.tables import PAIR_KEYS, RATING_COLUMNS

logger = logging.getLogger(__name__)

# Partition column of the stored `splits` table.
SPLIT_PARTITIONING = {"splits": "split"}


@dataclass(frozen=True)
class Draw:
    """The fraction of each rating stratum to hold out, and the sampling seed."""

    fraction: float
    seed: int


HOLDOUT_SAMPLE_SPEC = Draw(0.1, 1)
TEST_SAMPLE_SPEC = Draw(0.2, 395914)

# Split labels for unsampled rows, sampled warm-start rows and sampled cold-start rows, in order.
HOLDOUT_LABELS = ("development", "validation", "returned")
TEST_LABELS = ("train", "test", "dropped")


def split_off_holdout(
    ratings: DataFrame, spec: Draw = HOLDOUT_SAMPLE_SPEC
) -> DataFrame:
    """Label finite ratings with a `stratum` and a `split`: development, validation or returned."""
    return _assign_split_labels(
        add_row_id(filter_valid_ratings(ratings)), spec, HOLDOUT_LABELS
    ).drop("row_id")


def split_off_test(ratings: DataFrame, spec: Draw = TEST_SAMPLE_SPEC) -> DataFrame:
    """Label finite ratings with a `stratum` and a `split`: train, test or dropped."""
    return _assign_split_labels(
        add_row_id(filter_valid_ratings(ratings)), spec, TEST_LABELS
    ).drop("row_id")


def split_three_ways(
    ratings: DataFrame,
    holdout: Draw = HOLDOUT_SAMPLE_SPEC,
    test: Draw = TEST_SAMPLE_SPEC,
) -> DataFrame:
    """Sample the hold-out, then the test set. `split` is validation, train, test or dropped."""
    holdout_split = _assign_split_labels(
        add_row_id(filter_valid_ratings(ratings)), holdout, HOLDOUT_LABELS
    )
    holdout_split = materialise(holdout_split.drop("stratum"))
    is_validation = col("split") == "validation"
    # Rehash the row ids so that the two samples are independent even if their seeds are equal.
    development = holdout_split.filter(~is_validation).withColumn(
        "row_id", xxhash64("row_id")
    )
    test_split = _assign_split_labels(
        development.drop("split"), test, TEST_LABELS
    ).drop("stratum")
    return holdout_split.filter(is_validation).unionByName(test_split).drop("row_id")


def _assign_split_labels(
    ratings_with_ids: DataFrame, spec: Draw, labels: tuple[str, str, str]
) -> DataFrame:
    unsampled_label, warm_label, cold_label = labels
    marked = mark_stratified_sample(
        ratings_with_ids, "rating", spec.fraction, spec.seed
    )
    is_sampled = col("drawn")
    # A user or movie is cold-start if all its rows were sampled. Find both kinds in a single pass.
    ids = marked.select(posexplode(array(*PAIR_KEYS)).alias("kind", "id"), "drawn")
    aggregates = bool_and("drawn").alias("drawn"), count("*").alias("n")
    cold_ids = materialise(
        ids.groupBy("kind", "id").agg(*aggregates).filter(is_sampled).drop("drawn")
    )
    cold_lookups = {
        key: cold_ids.filter(col("kind") == kind)
        .select("id", "n")
        .toDF(key, f"_cold_{kind}")
        for kind, key in enumerate(PAIR_KEYS)
    }
    is_cold = isnotnull("_cold_0") | isnotnull("_cold_1")
    split = (
        when(~is_sampled, unsampled_label)
        .when(is_cold, cold_label)
        .otherwise(warm_label)
        .alias("split")
    )

    def add_split_label(df: DataFrame) -> DataFrame:
        return chain_lookups(df, "left", cold_lookups, **cold_lookups).select(
            *marked.columns, split
        )

    if all(map(fits_broadcast, cold_lookups.values())):
        return add_split_label(marked).drop("drawn")
    # Scanning the input twice is cheaper than shuffling the unsampled rows.
    unsampled = marked.filter(~is_sampled).withColumn("split", lit(unsampled_label))
    return unsampled.unionByName(add_split_label(marked.filter(is_sampled))).drop(
        "drawn"
    )


def move_cold_start_rows(
    development: DataFrame, holdout: DataFrame
) -> dict[str, DataFrame]:
    """Move cold-start hold-out rows to `development`, and return the rest as `validation`.

    Moved rows are flagged as `returned`. All rows are preserved, including duplicates.
    """
    marked = mark_warm(holdout, development)
    cold_rows = (
        marked.filter(~col("warm")).drop("warm").withColumn("returned", lit(True))
    )
    return {
        "development": development.withColumn("returned", lit(False)).unionByName(
            cold_rows
        ),
        "validation": marked.filter("warm").drop("warm"),
    }


def load_split(store: Store, name: str) -> DataFrame:
    """Load one split, reading only its partition. A missing split yields an empty DataFrame."""
    return store.read("splits").filter(col("split") == name).drop("split")


def load_development(store: Store) -> DataFrame:
    """Load every split except validation. This includes the `returned` cold-start rows."""
    return store.read("splits").filter(col("split") != "validation").drop("split")


def count_splits(splits: DataFrame) -> DataFrame:
    """Return each split's row count as `n_rows`, and formatted for display as `n_shown`."""
    n = count("*")
    return splits.groupBy("split").agg(
        n.alias("n_rows"), format_count(n).alias("n_shown")
    )


def log_split_sizes(store: Store) -> None:
    """Log the row counts stored in `split_sizes`."""
    for row in store.read("split_sizes").collect():
        logger.info("split %s has %s rows", row.split, row.n_shown)


def describe_splits(store: Store, names: Iterable[str]) -> DataFrame:
    """Reload each named split and return its row, user and movie counts and its mean rating."""
    aggregates = [
        count("*").alias("n_rows"),
        format_count(count("*")).alias("n_shown"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("movie_id").alias("n_movies"),
        count(finite_rating()).alias("n_rated"),
        avg(finite_rating()).alias("mean_rating"),
        count("rated_at").alias("n_dated"),
    ]
    return union_with_label(
        {name: load_split(store, name).agg(*aggregates) for name in names}, "split"
    )


def split_delivery(
    spark: SparkSession,
    rating_files: str,
    movie_files: str,
    output: str,
    holdout: Draw = HOLDOUT_SAMPLE_SPEC,
    test: Draw = TEST_SAMPLE_SPEC,
) -> Store:
    """Build and store `splits`, enriched with title and genres, and `split_sizes` from raw files."""

    def build_splits() -> dict[str, DataFrame]:
        # Replace title and genres with a hash until the final join to avoid shuffling text columns.
        entry_hash = xxhash64("title", "genres")
        catalogue = read_catalogue_entries(spark, movie_files).withColumn(
            "entry", entry_hash
        )
        ratings = accepted_ratings(read_lines(spark, rating_files))
        ratings_with_hash = lookup(
            ratings, catalogue.select("movie_id", "entry"), "movie_id"
        )
        labelled = split_three_ways(ratings_with_hash, holdout, test)
        enriched = lookup(labelled, catalogue.distinct(), ["movie_id", "entry"])
        return {"splits": enriched.select(*RATING_COLUMNS, "title", "genres", "split")}

    inputs = delivery_inputs(spark, rating_files, movie_files, holdout, test)
    run = StagedRun(spark, output, {"job": "split", **inputs})
    run.stage("split", build_splits, SPLIT_PARTITIONING)
    run.stage("count", lambda: {"split_sizes": count_splits(run.read("splits"))})
    log_split_sizes(run.store)
    return run.store


def delivery_inputs(
    spark: SparkSession, rating_files: str, movie_files: str, holdout: Draw, test: Draw
) -> dict[str, object]:
    """Return the file fingerprints and sample specs that determine the splits, for `StagedRun`."""
    return {
        "rating_files": fingerprint(spark, rating_files),
        "movie_files": fingerprint(spark, movie_files),
        "holdout": asdict(holdout),
        "test": asdict(test),
    }
