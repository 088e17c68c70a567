"""Shared streaming utilities: a landing directory source and two exactly-once sinks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starcast.session import overridden
from starcast.sources.scratch import scratch_scope
from starcast.sources.store import Store
from starcast.streaming.landing import MonitoredQuery, check_no_stranded_files

# A rating can be redelivered at any time, so deduplication state never expires. Keep state of
# that size in RocksDB on the executors' disks and checkpoint only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Landing directory polling interval: the default without a trigger interval, and the minimum for any job.
WATCH_INTERVAL = "1 minute"
SHORTEST_WATCH_SECONDS = 0.5


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size limit for a stream.

    With an `interval` such as '1 minute' the job runs until it is stopped. Without one it
    processes the available files and exits, which suits scheduled runs.
    """

    interval: str | None = None
    max_bytes_per_batch: int = 16 * 2**30


def read_landing_stream(
    spark: SparkSession,
    landing: str,
    file_format: str,
    schema: str,
    trigger_config: Pace,
) -> DataFrame:
    """Read the files under `landing` recursively as a stream with a fixed schema."""
    return spark.readStream.load(
        landing,
        format=file_format,
        schema=schema,
        recursiveFileLookup=True,
        maxBytesPerTrigger=trigger_config.max_bytes_per_batch,
        # By default Spark skips a file whose timestamp is a week older than the newest it has seen.
        maxFileAge="36500d",
    )


def append_to_table(
    stream_df: DataFrame,
    landing: str,
    output: str,
    trigger_config: Pace,
    partition_by: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet table whose metadata log hides files from uncommitted batches."""
    writer = stream_df.writeStream.format("parquet").option("path", f"{output}/table")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return _start_query(stream_df.sparkSession, writer, landing, output, trigger_config)


def read_committed_batches(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """Read the committed batches of a table written by `append_to_table`."""
    return spark.read.schema(schema).parquet(f"{output}/table")


def write_stream_to_store(
    stream_df: DataFrame,
    landing: str,
    output: str,
    trigger_config: Pace,
    update_fn: Callable[[Store, DataFrame], Store],
) -> StreamingQuery:
    """Write each micro-batch with `update_fn`, which must evaluate it exactly once and commit once.

    The batch ID is recorded in that commit, which makes the write idempotent: a batch that Spark
    replays after a restart is detected and not applied again.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store.open(batch_df.sparkSession, output)
        if batch_id <= store.properties.get("batch_id", -1):
            # Upstream stateful operators must still process the batch to commit their own state.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(batch_df.sparkSession):
            update_fn(
                replace(store, properties={**store.properties, "batch_id": batch_id}),
                batch_df,
            )

    writer = stream_df.writeStream.foreachBatch(process_batch)
    return _start_query(stream_df.sparkSession, writer, landing, output, trigger_config)


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    landing: str,
    output: str,
    trigger_config: Pace,
) -> StreamingQuery:
    check_no_stranded_files(spark, landing)
    trigger_kwargs = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    # A query copies the session config at startup, so a temporary override is enough.
    with overridden(spark, STATE_SETTINGS):
        query = writer.trigger(**trigger_kwargs).start(
            checkpointLocation=f"{output}/checkpoint"
        )
    jvm_trigger = spark._jvm.org.apache.spark.sql.streaming.Trigger
    poll_seconds = (
        jvm_trigger.ProcessingTime(
            trigger_config.interval or WATCH_INTERVAL
        ).intervalMs()
        / 1000
    )
    return MonitoredQuery(
        query, spark, landing, max(poll_seconds, SHORTEST_WATCH_SECONDS)
    )
