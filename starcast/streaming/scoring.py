"""Streaming inference: score prediction requests with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starcast.models.saved import SavedModel
from starcast.sources.store import Store
from starcast.sources.tables import REQUEST_SCHEMA
from starcast.streaming.runtime import Pace, read_landing_stream, write_stream_to_store

RESPONSE_SCHEMA = (
    "request_id BIGINT, user_id BIGINT, movie_id BIGINT, status STRING, pred DOUBLE"
)


def start_scoring(
    spark: SparkSession,
    landing: str,
    output: str,
    model: SavedModel,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Score each request exactly once. Unknown users and movies fall back to the average.

    Each micro-batch is scored separately and appended to the store's `answers` table. Unlike a
    stream-static join, this transfers only the rows of a large model that the batch needs.
    """

    def score_batch(store: Store, batch_df: DataFrame) -> Store:
        return store.commit(
            {"answers": model.score(batch_df, fallback=True)}, append=["answers"]
        )

    requests_df = read_landing_stream(
        spark, landing, "parquet", REQUEST_SCHEMA, pace
    ).drop("requested_at")
    return write_stream_to_store(requests_df, landing, output, pace, score_batch)


def read_responses(spark: SparkSession, output: str) -> DataFrame:
    """Return the committed responses: each request's IDs, `status` and `pred`."""
    return Store.open(spark, output).read_or_empty("answers", RESPONSE_SCHEMA)
