"""Resume a multi-stage job from its last committed stage."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starcast.sources.scratch import scratch_scope
from starcast.sources.store import Store

logger = logging.getLogger(__name__)


class StagedRun:
    """A resumable job run that commits each stage to a store along with its inputs.

    A rerun skips committed stages as long as the job's `inputs` and each stage's own inputs are
    unchanged. The first changed stage and all later stages are recomputed, and their stale tables
    are excluded from every version that the rerun commits.
    """

    def __init__(self, spark: SparkSession, output: str, inputs: Mapping[str, Any]):
        self.store = Store.open(spark, output)
        self._inputs = json.dumps(inputs, sort_keys=True)
        can_resume = self.store.properties.get("inputs") == self._inputs
        self._finished = self.store.properties.get("finished", []) if can_resume else []
        self._reached = 0

    @staticmethod
    def inputs_of(store: Store) -> dict[str, Any]:
        """Return the job inputs that a store's tables were computed from."""
        return json.loads(store.properties["inputs"])

    def read(self, table: str) -> DataFrame:
        """Read a table committed by an earlier stage."""
        return self.store.read(table)

    def stage(
        self,
        name: str,
        build: Callable[[], Mapping[str, DataFrame]],
        partition_by: Mapping[str, str] | None = None,
        inputs: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit the tables from `build`, unless the stage already completed with these `inputs`."""
        stage_entry = {"name": name, "inputs": json.dumps(inputs, sort_keys=True)}
        upstream = self._finished[: self._reached]
        remaining = self._finished[self._reached :]
        self._reached += 1
        if remaining and stage_entry.items() <= remaining[0].items():
            logger.info("stage %s is done already", name)
            return
        upstream_tables = {
            table: self.store.tables[table]
            for entry in upstream
            for table in entry["tables"]
        }
        with scratch_scope(self.store.spark):
            tables = build()
            finished = [*upstream, stage_entry | {"tables": list(tables)}]
            progress = {"inputs": self._inputs, "finished": finished}
            store = replace(self.store, tables=upstream_tables)
            self.store = store.commit(
                tables, partition_by=partition_by, properties=progress
            )
        self._finished = finished
        logger.info("stage %s committed as version %d", name, self.store.version)
