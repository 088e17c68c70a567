"""Versioned job outputs with atomic commits.

A store is a folder of Parquet tables. Every write goes to a new subfolder and becomes visible
once a numbered commit file under `_commits/` references it:

    <root>/<table>/<version>-<token>/part-*.parquet
    <root>/_commits/<version>.json

Nothing is overwritten or deleted. A job that fails midway leaves the previous version current.
Concurrency is optimistic: if two jobs start from the same version, the second commit fails.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starcast.session import run_concurrently
from starcast.sources import files
from starcast.sources.scratch import scratch_path

# Maximum folders a commit lists per table. Older ones are reached through the `continues` version.
FOLDERS_PER_COMMIT = 256


@dataclass(frozen=True)
class Store:
    """A snapshot of a store at one committed version. Version 0 is the empty store."""

    spark: SparkSession
    root: str
    version: int = 0
    tables: Mapping[str, dict[str, Any]] = field(default_factory=dict)
    properties: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, root: str, version: int | None = None) -> Store:
        """Open a committed version of the store at `root`, defaulting to the latest."""
        version = version or _latest_version(spark, root)
        if not version:
            return cls(spark, root)
        return cls(spark, root, version, **_read_commit(spark, root, version))

    def read(self, name: str) -> DataFrame:
        """Read a table as of this version, using the schema it was written with."""
        if name not in self.tables:
            raise FileNotFoundError(
                f"no table {name!r} has been committed to {self.root}"
            )
        reader = self.spark.read.schema(
            StructType.fromJson(self.tables[name]["schema"])
        )
        return reader.parquet(
            *(f"{self.root}/{folder}" for folder in self.folders(name))
        )

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders relative to `root`, oldest first."""
        entries = [self.tables[name]] if name in self.tables else []
        while entries and (previous_version := entries[-1].get("continues")):
            entries.append(
                Store.open(self.spark, self.root, previous_version).tables[name]
            )
        return [folder for entry in reversed(entries) for folder in entry["folders"]]

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        """Read a table, or return an empty DataFrame with `schema` if it is not committed yet."""
        return (
            self.read(name)
            if name in self.tables
            else self.spark.read.schema(schema).parquet()
        )

    def commit(
        self,
        frames: Mapping[str, DataFrame],
        *,
        append: Collection[str] = (),
        partition_by: Mapping[str, str] | None = None,
        derived: Mapping[str, Callable[[Store], DataFrame]] | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> Store:
        """Write `frames` in one atomic commit and return the new version.

        Each DataFrame replaces the table of the same name, or is appended if the name is in
        `append`. `partition_by` maps a replaced table to its partition column. `derived` tables
        are computed from the store after `frames` are staged, and are part of the same commit.
        All other tables and properties carry over unchanged.
        """
        staged = self._write(frames, append, partition_by or {})
        staged = staged._write(
            {name: build(staged) for name, build in (derived or {}).items()}, (), {}
        )
        version = self.version + 1
        commit = {
            "tables": staged.tables,
            "properties": {**self.properties, **(properties or {})},
        }
        files.create_once(
            self.spark, _commit_path(self.root, version), json.dumps(commit)
        )
        return Store(self.spark, self.root, version, **commit)

    def expired_folders(self, keep: int = 1) -> list[str]:
        """List the folders that the last `keep` versions do not reference, without deleting them."""
        expired = set()
        for version in range(1, self.version + 1):
            store = Store.open(self.spark, self.root, version)
            for name, table in store.tables.items():
                if version > self.version - max(keep, 1):
                    expired.difference_update(store.folders(name))
                else:
                    expired.update(table["folders"])
        return sorted(f"{self.root}/{folder}" for folder in expired)

    def _write(
        self,
        frames: Mapping[str, DataFrame],
        append: Collection[str],
        partition_by: Mapping[str, str],
    ) -> Store:
        tables, writes = dict(self.tables), []
        for name, df in frames.items():
            folder = f"{name}/{self.version + 1:06d}-{uuid.uuid4().hex[:12]}"
            entry = (
                tables[name] if name in append and name in tables else {"folders": []}
            )
            if len(entry["folders"]) >= FOLDERS_PER_COMMIT:
                entry = {"folders": [], "continues": self.version}
            folders = [*entry["folders"], folder]
            tables[name] = entry | {"schema": df.schema.jsonValue(), "folders": folders}
            path = f"{self.root}/{folder}"
            writes.append(
                partial(df.write.parquet, path, partitionBy=partition_by.get(name))
            )
        run_concurrently(self.spark, writes)
        return replace(self, tables=tables)


def open_output(spark: SparkSession, output: str | None) -> Store:
    """Open the store at `output`, or a new one in the shared scratch folder if none is given."""
    return Store.open(spark, output or scratch_path(spark, "output"))


def _commit_path(root: str, version: int) -> str:
    return f"{root}/_commits/{version:06d}.json"


def _read_commit(spark: SparkSession, root: str, version: int) -> dict[str, Any]:
    return json.loads(files.read_text(spark, _commit_path(root, version)))


def _latest_version(spark: SparkSession, root: str) -> int:
    """Find the latest version by binary search. Versions are contiguous, so no listing is needed."""

    def is_committed(version: int) -> bool:
        return files.exists(spark, _commit_path(root, version))

    low, high = 0, 1
    while is_committed(high):
        low, high = high, 2 * high
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (mid, high) if is_committed(mid) else (low, mid)
    return low
