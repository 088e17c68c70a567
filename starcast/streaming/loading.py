"""Streaming ingestion of ratings: raw files as they land, and the deduplicated live feed."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from starcast.functions.ratings import filter_valid_ratings, rating_date
from starcast.session import shuffle_partitions
from starcast.sources.delivery import parse_rating_lines, source_file_name
from starcast.sources.tables import FEED_SCHEMA, RATING_COLUMNS, RATING_SCHEMA
from starcast.streaming.runtime import (
    Pace,
    append_to_table,
    read_committed_batches,
    read_landing_stream,
)

LOADED_SCHEMA = f"file_name STRING, {RATING_SCHEMA}, line STRING, outcome STRING"
DAILY_SCHEMA = f"{RATING_SCHEMA}, rated_on DATE"


def start_file_loader(
    spark: SparkSession,
    landing: str,
    output: str,
    pace: Pace = Pace(),
    file_name: Column | None = None,
) -> StreamingQuery:
    """Start a stream that ingests rating files from the landing directory.

    Parsed rows go to the `outcome=loaded` partition and malformed lines to `outcome=quarantined`.
    They share one sink, so each file is read once and both are committed atomically. `file_name`
    is an expression over `_metadata` for deliveries whose files are split into multiple parts.
    """
    file_name_col = source_file_name() if file_name is None else file_name
    lines_df = read_landing_stream(spark, landing, "text", "line STRING", pace)
    is_accepted = col("accepted")
    parsed_df = parse_rating_lines(
        lines_df.select(file_name_col.alias("file_name"), "line")
    ).select(
        "file_name",
        *(when(is_accepted, col(column)).alias(column) for column in RATING_COLUMNS),
        when(~is_accepted, col("line")).alias("line"),
        when(is_accepted, "loaded").otherwise("quarantined").alias("outcome"),
    )
    return append_to_table(parsed_df, landing, output, pace, partition_by="outcome")


def read_loaded_ratings(spark: SparkSession, output: str) -> DataFrame:
    """Return the parsed ratings written by the file loader, with their `file_name`."""
    df = read_committed_batches(spark, output, LOADED_SCHEMA)
    return df.filter("outcome = 'loaded'").select("file_name", *RATING_COLUMNS)


def read_quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    """Return the lines quarantined by the file loader, with their `file_name`."""
    df = read_committed_batches(spark, output, LOADED_SCHEMA)
    return df.filter("outcome = 'quarantined'").select("file_name", "line")


def read_load_summary(spark: SparkSession, output: str) -> DataFrame:
    """Return per-file row counts and rating sums for reconciling a delivery with its source."""
    return (
        read_committed_batches(spark, output, LOADED_SCHEMA)
        .groupBy("file_name")
        .agg(
            count_if(col("outcome") == "loaded").alias("n_loaded"),
            count_if(col("outcome") == "quarantined").alias("n_quarantined"),
            count("rating").alias("n_rated"),
            count("rated_at").alias("n_dated"),
            zeroifnull(F.sum("rating")).alias("rating_sum"),
        )
    )


def start_feed_loader(
    spark: SparkSession, landing: str, output: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a stream that appends the deduplicated feed to a table partitioned by `rated_on`."""
    # Live batches are skewed toward one day, so salt each day across a quarter of the tasks:
    # enough to write it in parallel, without every task opening a file for every late-arriving day.
    writers_per_day = max(2, shuffle_partitions(spark) // 4)
    salt = pmod(xxhash64(*RATING_COLUMNS), lit(writers_per_day))
    ratings_df = read_deduplicated_feed(spark, landing, pace).withColumn(
        "rated_on", rating_date()
    )
    return append_to_table(
        ratings_df.repartition("rated_on", salt), landing, output, pace, "rated_on"
    )


def read_daily_ratings(spark: SparkSession, output: str) -> DataFrame:
    """Return the ratings written by the feed loader."""
    return read_committed_batches(spark, output, DAILY_SCHEMA)


def read_deduplicated_feed(spark: SparkSession, landing: str, pace: Pace) -> DataFrame:
    """Return a stream of the feed's finite ratings, deduplicated across all micro-batches.

    There is deliberately no watermark: it would drop late ratings and let late duplicates through.
    """
    feed_df = filter_valid_ratings(
        read_landing_stream(spark, landing, "parquet", FEED_SCHEMA, pace)
    )
    # Adding zero normalizes -0.0 to 0.0, which the state store would otherwise treat as distinct keys.
    ratings_df = feed_df.select(RATING_COLUMNS).withColumn(
        "rating", col("rating") + 0.0
    )

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Deduplicate each Arrow batch, since Spark has no map-side step to absorb a retry storm."""
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return ratings_df.mapInArrow(
        deduplicate_arrow_batches, RATING_SCHEMA
    ).dropDuplicates()
