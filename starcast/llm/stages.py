"""Pipeline stages that turn raw documents into training tokens, and their production settings.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All but
the last preserve the input columns, regardless of their names. Any column may be null, texts are
never truncated, and empty input produces empty output. Stages that send text to Python workers
limit the session's Arrow batch size; see `limit_arrow_batch_size`.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from starcast.llm.batches import limit_arrow_batch_size
from starcast.llm.decontamination import drop_leaks
from starcast.llm.mixing import assign_cyclic_weights, mix_sources
from starcast.llm.quality import drop_low_quality
from starcast.llm.simhash import PigeonringFilter, drop_near_duplicates
from starcast.llm.tables import Corpus
from starcast.llm.tokens import TokenShards
from starcast.sources.delivery import fingerprint
from starcast.sources.scratch import scratch_path

DEFAULT_TOKENIZER = "word_bpe_49k.json"


@dataclass(frozen=True)
class PipelineSettings:
    """Configuration for the pipeline stages.

    `source_weights` are assigned round-robin to the sources, sorted by name. If `tokenizer` is not
    set, the default tokenizer file is read from the directory in the TOKENIZER_DIR environment
    variable.
    """

    quality_threshold: float = 0.5
    simhash_words: int = 3
    simhash_distance: int = 3
    leak_words: int = 5
    leak_threshold: float = 0.8
    source_weights: tuple[float, ...] = (1.0, 2.0, 3.0)
    budget: float = 1.0
    max_epochs: int = 3
    tokenizer: str = ""
    end_id: int = 1

    @property
    def tokenizer_file(self) -> str:
        return self.tokenizer or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
        )


PRODUCTION_SETTINGS = PipelineSettings()


def get_stage_inputs(
    spark: SparkSession, data_dir: str, settings: PipelineSettings
) -> dict[str, Any]:
    """Return everything each stage's output depends on, other than its input documents."""

    def select_settings(*names: str) -> dict[str, Any]:
        return {name: getattr(settings, name) for name in names}

    benchmark_fingerprint = fingerprint(spark, f"{data_dir}/benchmark.parquet")
    tokenizer_hash = hashlib.sha256(
        Path(settings.tokenizer_file).read_bytes()
    ).hexdigest()
    return {
        "quality": select_settings("quality_threshold"),
        "near_duplicates": select_settings("simhash_words", "simhash_distance"),
        "decontamination": select_settings("leak_words", "leak_threshold")
        | {"benchmark": benchmark_fingerprint},
        "mixing": select_settings("source_weights", "budget", "max_epochs"),
        "tokens": select_settings("end_id") | {"tokenizer": tokenizer_hash},
    }


def filter_quality(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    settings: PipelineSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Drop low-quality documents using a classifier fitted on `docs`.

    Null and blank texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    limit_arrow_batch_size(spark)
    return drop_low_quality(docs, threshold=settings.quality_threshold)


def deduplicate(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    settings: PipelineSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Keep one row, the one with the smallest id, per group of exact or near-duplicate texts."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(
        docs,
        shingle_words=settings.simhash_words,
        ring=PigeonringFilter(settings.simhash_distance),
    )


def decontaminate(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    settings: PipelineSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `data_dir`.

    Null texts never match. Duplicate rows are either all kept or all dropped.
    """
    benchmark_items = Corpus(spark, data_dir).benchmark
    return drop_leaks(
        docs,
        benchmark_items,
        shingle_words=settings.leak_words,
        threshold=settings.leak_threshold,
    )


def mix(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    settings: PipelineSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Downsample and upsample documents to match the source weights, leaving ids unchanged.

    Each copy of a duplicate row is sampled as a separate document.
    """
    weights = assign_cyclic_weights(docs, settings.source_weights)
    return mix_sources(
        docs, weights, budget=settings.budget, max_epochs=settings.max_epochs
    )


def tokenize(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    settings: PipelineSettings = PRODUCTION_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Write token shards, then read them back to summarise each input row, including duplicates.

    The result has `doc_id`, `start`, `n_tokens` and `ids_crc32`. A null text is encoded as just
    the end id. Shards are written to the new directory `output`, or to a scratch path by default.
    """
    limit_arrow_batch_size(spark)
    path = output or scratch_path(spark, "tokens")
    shards = TokenShards.write(docs, path, settings.tokenizer_file, settings.end_id)
    checksum = crc32("ids").alias("ids_crc32")
    return shards.documents().select("doc_id", "start", "n_tokens", checksum)
