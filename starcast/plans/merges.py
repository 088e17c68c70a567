"""Upserts into the stored ratings and catalogue tables.

Each merge commits a new table version, so the previous version stays readable if the job is
interrupted. Merges are idempotent: replaying the same input produces the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from starcast.functions.ratings import filter_valid_ratings
from starcast.operators.joins import estimate_stored_bytes
from starcast.sources.delivery import parse_movie_lines
from starcast.sources.scratch import materialise_with_aggregates
from starcast.sources.store import Store
from starcast.sources.tables import PAIR_KEYS, RATING_COLUMNS

# Compact once the change log exceeds this fraction of the base table's size, or this many batches.
COMPACT_AT_SHARE, COMPACT_AT_BATCHES = 0.25, 100
# Number of recent batches tracked for replay detection. Older replays are reprocessed harmlessly.
MAX_TRACKED_BATCHES = 1000


def store_history(store: Store, history: DataFrame) -> Store:
    """Initialise `latest_ratings` from a history that may have duplicate (user, movie) pairs."""
    ratings = filter_valid_ratings(history).withColumns(
        {"received_at": lit(None).cast("timestamp"), "in_history": lit(True)}
    )
    return _commit_full_snapshot(store, _latest_per_pair(ratings), applied_batches=[])


def merge_feed(store: Store, feed: DataFrame) -> Store:
    """Upsert a batch of incoming ratings. Batches may arrive out of order or more than once.

    The deduplicated batch is appended to a change log, so the base table is neither scanned nor
    rewritten until enough changes accumulate to justify compaction. Each batch's digest is
    committed with it, so a replay is a no-op even after its changes have been compacted.
    """
    base_table = store.read("latest_ratings")
    batch = _latest_per_pair(
        filter_valid_ratings(feed).withColumn("in_history", lit(False))
    )
    digest = bit_xor(xxhash64(isnull("rated_at"), *batch.columns))
    batch, batch_stats = materialise_with_aggregates(batch, digest=digest)
    applied_digests = store.properties.get("applied_batches", [])
    if batch_stats["digest"] in applied_digests:
        return store
    changes, change_stats = materialise_with_aggregates(
        batch.subtract(store.read("rating_changes")), n=count("*")
    )
    if not change_stats["n"]:
        return store
    properties = {
        "applied_batches": [*applied_digests, batch_stats["digest"]][
            -MAX_TRACKED_BATCHES:
        ]
    }
    store = store.commit(
        {"rating_changes": changes}, append=["rating_changes"], properties=properties
    )
    over_size_limit = estimate_stored_bytes(
        store.read("rating_changes")
    ) > COMPACT_AT_SHARE * estimate_stored_bytes(base_table)
    over_batch_limit = len(store.folders("rating_changes")) > COMPACT_AT_BATCHES
    return (
        _commit_full_snapshot(store, _apply_changes(store))
        if over_size_limit or over_batch_limit
        else store
    )


def latest_ratings(store: Store) -> DataFrame:
    """Return the latest rating for each (user, movie) pair.

    `status` is relative to the history: inserted, updated or kept.
    """
    status = (
        when(~col("in_history"), "inserted")
        .when(isnotnull("received_at"), "updated")
        .otherwise("kept")
    )
    return _apply_changes(store).select(*RATING_COLUMNS, status.alias("status"))


def _apply_changes(store: Store) -> DataFrame:
    """Merge the change log into the base table.

    Unchanged rows are not shuffled as long as Spark can broadcast the changed keys.
    """
    base_table = store.read("latest_ratings")
    changes = store.read("rating_changes")
    candidates = base_table.join(changes, PAIR_KEYS, "semi").unionByName(changes)
    return base_table.join(changes, PAIR_KEYS, "anti").unionByName(
        _latest_per_pair(candidates)
    )


def _commit_full_snapshot(
    store: Store, snapshot: DataFrame, **properties: object
) -> Store:
    tables = {"latest_ratings": snapshot, "rating_changes": snapshot.limit(0)}
    return store.commit(tables, properties=properties)


def _latest_per_pair(df: DataFrame) -> DataFrame:
    """Deduplicate by (user, movie), keeping the greatest `rated_at`, `received_at`, then `rating`.

    Nulls sort first, so an undated rating counts as the oldest, and a history row, which has no
    `received_at`, loses a tie to a feed row. Taking a maximum makes the result independent of how
    the rows are batched.
    """
    latest_record = F.max(struct("rated_at", "received_at", "rating")).alias("winner")
    deduplicated = df.groupBy(PAIR_KEYS).agg(
        latest_record, bool_or("in_history").alias("in_history")
    )
    return deduplicated.select(*PAIR_KEYS, "winner.*", "in_history")


def merge_movie_lines(store: Store, lines: DataFrame) -> Store:
    """Upsert numbered catalogue lines into `movies`, and append invalid lines to `quarantine`.

    `status` records the outcome for each movie: inserted, updated, unchanged, or kept if it is
    absent from the input. Movies are never deleted. Quarantined lines are tagged with a digest of
    their `delivery`, so replaying a delivery does not append them again.
    """
    stored = store.read("movies").select(
        "movie_id", struct("title", "genres").alias("old")
    )
    incoming = deduplicate_catalogue(lines).select(
        "movie_id", struct("title", "genres").alias("new")
    )
    old, new = col("old"), col("new")
    status = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    movies = (
        stored.join(incoming, "movie_id", "full")
        .select("movie_id", coalesce(new, old).alias("entry"), status.alias("status"))
        .select("movie_id", "entry.*", "status")
    )
    digest = lines.agg(bit_xor(xxhash64("line_no", "line"))).first()[0] or 0
    rejected = invalid_movie_lines(lines).withColumn(
        "delivery", lit(digest).cast("long")
    )
    if "quarantine" in store.tables:
        rejected = rejected.subtract(
            store.read("quarantine").filter(col("delivery") == digest)
        )
    return store.commit(
        {"movies": movies, "quarantine": rejected}, append=["quarantine"]
    )


def deduplicate_catalogue(lines: DataFrame) -> DataFrame:
    """Parse catalogue lines and deduplicate by `movie_id`, keeping the last line for each id."""
    return (
        parse_movie_lines(lines)
        .dropna(subset="movie_id")
        .groupBy("movie_id")
        .agg(max_by(struct("title", "genres"), "line_no").alias("entry"))
        .select("movie_id", "entry.*")
    )


def invalid_movie_lines(lines: DataFrame) -> DataFrame:
    """Return the raw catalogue lines whose id cannot be parsed."""
    return parse_movie_lines(lines).filter(isnull("movie_id")).select(lines.columns)
