"""Spark session configuration and helpers for running actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Performance tuning only; these settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # A rating takes only a few bytes in Parquet, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # Concurrent writers let a task skip the sort by partition column before writing.
    "spark.sql.maxConcurrentOutputFileWriters": "6",
    # Recording a call site for every column expression slows down wide tuning plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs reuse hundreds of plans; a larger cache avoids repeated compilation and JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Per-session class loaders make executors request classes from the driver during codegen.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    name: str = "starcast",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName(name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions in a thread pool to improve cluster utilisation."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]
