"""Readers for the Parquet tables in a data folder, with explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

PAIR_KEYS = ["user_id", "movie_id"]
RATING_COLUMNS = [*PAIR_KEYS, "rating", "rated_at"]

RATING_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at BIGINT"
MOVIE_SCHEMA = "movie_id BIGINT, title STRING, genres STRING"
FEED_SCHEMA = f"{RATING_SCHEMA}, received_at TIMESTAMP"
REQUEST_SCHEMA = (
    "request_id BIGINT, user_id BIGINT, movie_id BIGINT, requested_at TIMESTAMP"
)
RATING_LINE_SCHEMA = "line_no BIGINT, file_name STRING, line STRING"
MOVIE_LINE_SCHEMA = "line_no BIGINT, line STRING"


@dataclass(frozen=True)
class Tables:
    """The tables in a data folder, each stored as a file or folder named `<name>.parquet`."""

    spark: SparkSession
    folder: str

    @property
    def ratings(self) -> DataFrame:
        """The rating history used for profiling, splitting and training."""
        return self._read("ratings", RATING_SCHEMA)

    @property
    def probe(self) -> DataFrame:
        """The test ratings, for tuning and comparing models."""
        return self._read("probe_ratings", RATING_SCHEMA)

    @property
    def holdout(self) -> DataFrame:
        """The hold-out ratings, reserved for final evaluation."""
        return self._read("holdout_ratings", RATING_SCHEMA)

    @property
    def movies(self) -> DataFrame:
        """The catalogue, one row per movie."""
        return self._read("movies", MOVIE_SCHEMA)

    @property
    def feed(self) -> DataFrame:
        """Incoming ratings with their arrival time."""
        return self._read("rating_feed", FEED_SCHEMA)

    @property
    def requests(self) -> DataFrame:
        """Prediction requests for (user, movie) pairs."""
        return self._read("score_requests", REQUEST_SCHEMA)

    @property
    def rating_lines(self) -> DataFrame:
        """The numbered lines of the raw rating files."""
        return self._read("rating_lines", RATING_LINE_SCHEMA)

    @property
    def movie_lines(self) -> DataFrame:
        """The numbered lines of the raw catalogue file."""
        return self._read("movie_lines", MOVIE_LINE_SCHEMA)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
