"""Intermediate tables in the cluster's shared checkpoint folder.

Materialising a table truncates its lineage, protects it from executor loss, and gives the planner
a measured size for deciding whether to broadcast it in later joins.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starcast.session import run_concurrently, overridden
from starcast.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Disabling dictionary encoding speeds up writes and makes file size a better estimate of data size.
PLAIN_WRITE_OPTIONS = {"parquet.enable.dictionary": False}
# For large tables of ids and ratings, which are scanned but never broadcast. Spark sizes scan tasks
# by bytes plus a per-file open cost, so capping rows per file limits the keys one task aggregates.
COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "maxRecordsPerFile": 500_000,
}

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)

_writers_lock = threading.Lock()
_writer_counts: Counter[SparkSession] = Counter()
_cleanups: dict[SparkSession, ExitStack] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, falling back to a temp folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="starcast-")
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    sc.setCheckpointDir(folder)
    fs.deleteOnExit(hadoop_path)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, cleaned up with the enclosing `scratch_scope` or at application exit."""
    folder = _scope_folder.get()
    if folder is None:
        parent = get_shared_folder(spark)
        key = (spark.sparkContext.applicationId, parent)
        if key not in _application_folders:
            _application_folders[key] = _make_folder(spark, parent)
        folder = _application_folders[key]
    return f"{folder}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit. Write any results before leaving the block."""
    folder = _make_folder(spark, get_shared_folder(spark))
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


class IterationScratch:
    """Scratch space for loops in which each iteration reads only the previous iteration's tables."""

    def __init__(self, spark: SparkSession):
        self._spark, self._last = spark, None

    @contextmanager
    def next(self) -> Iterator[None]:
        """Run one iteration, then delete the previous iteration's scratch tables."""
        folder = scratch_path(self._spark, "step")
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)
        if self._last:
            fs, hadoop_path = files.resolve_hadoop_path(self._spark, self._last)
            fs.delete(hadoop_path, True)
        self._last = folder


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup as soon as each write in the block completes.

    Otherwise shuffle files remain until the driver runs garbage collection, and iterative jobs
    fill the disks. Blocks may overlap across threads; the last one to exit restores the setting.
    """
    with _writers_lock:
        if not _writer_counts[spark]:
            _cleanups[spark] = ExitStack()
            _cleanups[spark].enter_context(
                overridden(spark, {SHUFFLE_CLEANUP_SETTING: "true"})
            )
        _writer_counts[spark] += 1
    try:
        yield
    finally:
        with _writers_lock:
            _writer_counts[spark] -= 1
            if not _writer_counts[spark]:
                del _writer_counts[spark]
                _cleanups.pop(spark).close()


def materialise(
    frame: DataFrame, layout: Mapping[str, Any] = PLAIN_WRITE_OPTIONS
) -> DataFrame:
    """Write `frame` to a scratch Parquet table and return a DataFrame that reads it back."""
    spark = frame.sparkSession
    path = scratch_path(spark, "table")
    with freeing_shuffles(spark):
        frame.write.options(**layout).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialise_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialise independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, (partial(materialise, df) for df in frames)
    )


def materialise_with_aggregates(
    frame: DataFrame,
    layout: Mapping[str, Any] = PLAIN_WRITE_OPTIONS,
    /,
    **aggregates: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise `frame` and compute global aggregates in the same pass."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialise(frame.observe(observation, *metrics), layout), observation.get


def _make_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique subfolder of `parent` and register it for deletion at application exit."""
    folder = f"{parent}/starcast-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder
