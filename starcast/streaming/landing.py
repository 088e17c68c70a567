"""Detect files in a landing folder that Spark would silently skip.

Spark's file source ignores names that start with '_' or '.'. Such files never trigger a
micro-batch, so the query itself cannot detect them. A background thread polls the folder instead.
"""

from __future__ import annotations

import logging
import threading
import time

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from starcast.sources.delivery import UnreadableFilesError, find_unreadable_files

logger = logging.getLogger(__name__)

# Copy tools write under a hidden name first. A file unchanged for this long is considered stranded.
STRANDED_FILE_GRACE_SECONDS = 2.0


def check_no_stranded_files(spark: SparkSession, landing: str) -> None:
    """Raise `UnreadableFilesError` if `landing` has hidden data files no longer being written."""
    if hidden := find_unreadable_files(spark, landing):
        time.sleep(STRANDED_FILE_GRACE_SECONDS)
        if unchanged := hidden.items() & find_unreadable_files(spark, landing).items():
            raise UnreadableFilesError(dict(unchanged))


class MonitoredQuery(StreamingQuery):
    """A streaming query that polls its landing folder every `poll_seconds`, even when idle.

    A stranded file stops the query and is reported as an `UnreadableFilesError`, like any other
    query failure. Once the file is renamed, a restart ingests it along with the remaining backlog.
    """

    def __init__(
        self,
        query: StreamingQuery,
        spark: SparkSession,
        landing: str,
        poll_seconds: float,
    ):
        super().__init__(query._jsq)
        self._spark, self._landing = spark, landing
        self._failure: UnreadableFilesError | None = None
        self._ended = threading.Event()
        threading.Thread(target=self._watch, args=[poll_seconds], daemon=True).start()

    def awaitTermination(self, timeout: int | None = None) -> bool | None:
        terminated = super().awaitTermination(timeout)
        if not self.isActive:
            self._ended.set()
            self._raise_if_incomplete()
        return terminated

    def processAllAvailable(self) -> None:
        super().processAllAvailable()
        self._raise_if_incomplete()

    def exception(self) -> Exception | None:
        return self._failure or super().exception()

    def stop(self) -> None:
        self._ended.set()
        super().stop()
        self._inspect()

    def _raise_if_incomplete(self) -> None:
        self._inspect()
        if self._failure:
            raise self._failure

    def _inspect(self) -> None:
        if self._failure:
            return
        try:
            check_no_stranded_files(self._spark, self._landing)
        except UnreadableFilesError as error:
            logger.error("stopping the stream on %s: %s", self._landing, error)
            self._failure = error
            super().stop()

    def _watch(self, poll_seconds: float) -> None:
        while not self._ended.wait(poll_seconds) and self.isActive:
            try:
                self._inspect()
            except Py4JJavaError:
                logger.exception("could not list %s; trying again", self._landing)
