"""Readers for the Parquet tables in a corpus directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Corpus:
    """A directory that stores each table as `<name>.parquet`, either a file or a subdirectory."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """Training texts: `doc_id`, `text`, `source` and any other columns."""
        return self._read("documents")

    @property
    def benchmark(self) -> DataFrame:
        """Evaluation items that must be excluded from the training data: `item_id` and `text`."""
        return self._read("benchmark")

    @property
    def embeddings(self) -> DataFrame:
        """Embedding vectors: `vec_id` and `embedding`."""
        return self._read("embeddings")

    @property
    def pages(self) -> DataFrame:
        """Raw web pages: `page_id`, `url` and `html`."""
        return self._read("pages")

    @property
    def conversations(self) -> DataFrame:
        """Chat messages: `conv_id`, `turn`, `role` and `text`."""
        return self._read("conversations")

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table_name}.parquet")
