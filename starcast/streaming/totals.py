"""Additive aggregates that can be updated per batch without reading or rewriting existing data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from starcast.operators.reshape import merge_totals, sum_by
from starcast.sources.store import Store

# Reads aggregate one directory per batch, so compact them into one after this many batches.
SUMMED_AFTER_BATCHES = 100


@dataclass(frozen=True)
class AggregateTable:
    """A store table in which every column of `schema` except the `keys` is an additive measure."""

    name: str
    keys: list[str]
    schema: str

    def add(self, store: Store, rows: DataFrame, **properties: object) -> Store:
        """Add the per-key sums of `rows` to the stored totals and commit, compacting when due."""
        if len(store.folders(self.name)) < SUMMED_AFTER_BATCHES:
            increments = {self.name: sum_by(rows, self.keys)}
            return store.commit(increments, append=[self.name], properties=properties)
        compacted = {self.name: merge_totals(store.read(self.name), rows, self.keys)}
        return store.commit(compacted, properties=properties)

    def read(self, store: Store) -> DataFrame:
        """Return the current totals, one row per key."""
        return sum_by(store.read_or_empty(self.name, self.schema), self.keys)
