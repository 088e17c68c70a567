"""Write a corpus as token shards and query them with Spark."""

from __future__ import annotations

import os
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    exists,
    format_string,
    get,
    lit,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starcast.llm.batches import BATCH_BYTES, release_memory, iter_text_slices
from starcast.llm.documents import text_or_empty
from starcast.llm.tokens.encoding import TextEncoder
from starcast.llm.tokens.wavelet import BitPlane, WaveletMatrix
from starcast.operators import arrays
from starcast.operators.joins import estimate_stored_bytes
from starcast.operators.ranking import running_total
from starcast.operators.shards import Shards
from starcast.session import overridden, shuffle_partitions

# A shard is a single-row Parquet file. `part` identifies the `doc_id` range partition written by
# one task, and `offset` is the number of tokens in that partition's preceding shards.
BIT_PLANE_TYPE = pa.struct(
    {
        "length": pa.int64(),
        "blocks": pa.list_(pa.binary()),
        "ones": pa.list_(pa.int64()),
    }
)
SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
        "alphabet": pa.list_(pa.int64()),
        "planes": pa.list_(BIT_PLANE_TYPE),
    }
)
INDEX_SCHEMA = "file STRING, part INT, start BIGINT, n_tokens BIGINT"
STORED_BYTES_PER_TASK = 2**27


@dataclass(frozen=True)
class Shard:
    """A shard loaded in a task: its corpus offset, document ids and boundaries, and token ids."""

    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix


@dataclass(frozen=True)
class TokenShards:
    """A directory of shards that store the token ids of all documents, ordered by `doc_id`.

    Shards are stored under `shards/part=<n>/`. The `index` table lists each shard's `file`
    (relative to `shards/`), `part`, `start` offset in the corpus and `n_tokens`.
    """

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_file: str,
        end_id: int,
        shard_tokens: int = 2**22,
    ) -> TokenShards:
        """Encode every `text`, append `end_id`, and write the ids to the new directory `path`.

        A null or empty text is encoded as just `end_id`. Duplicate rows are all written. Ties on
        `doc_id` are broken by a hash of the text, and null ids sort last. A shard is flushed after
        the document that brings it to `shard_tokens`, so documents are never split. Other columns
        are ignored, and empty input produces no shards. Only the driver reads `tokenizer_file`.
        """
        spark = docs.sparkSession
        # Larger tasks get more reuse from the encoder's word cache.
        num_tasks = Shards.of_size(
            spark, estimate_stored_bytes(docs), STORED_BYTES_PER_TASK
        ).count
        # Duplicate rows can be in any order, so use the input partition id as the tiebreaker.
        sort_keys = [asc_nulls_last("doc_id"), "digest", "reader"]
        sorted_docs = (
            docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
            .withColumns({"digest": xxhash64("text"), "reader": spark_partition_id()})
            .repartitionByRange(min(num_tasks, shuffle_partitions(spark)), *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select(spark_partition_id().alias("part"), "doc_id", "text")
        )
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        build_fn = partial(_build_shards, definition, end_id, shard_tokens)
        options = {"maxRecordsPerFile": 1, "parquet.enable.dictionary": False}
        shards = sorted_docs.mapInArrow(build_fn, from_arrow_schema(SHARD_SCHEMA))
        # Each task writes one partition, but Spark buffers and sorts it unless it allows two writers.
        with overridden(spark, {"spark.sql.maxConcurrentOutputFileWriters": "2"}):
            shards.write.options(**options).parquet(
                f"{path}/shards", partitionBy="part"
            )
        token_shards = cls(spark, path)
        token_shards._write_index()
        return token_shards

    @property
    def index(self) -> DataFrame:
        """The index table, with one row per shard."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.path}/index")

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` offset in the corpus, `n_tokens` and `ids`.

        `ids` is a binary column of little-endian uint32 values, the layout a data loader maps.
        """

        def decode(shard: Shard) -> list:
            buffers = [
                None,
                pa.py_buffer(4 * shard.bounds),
                pa.py_buffer(shard.matrix.decode()),
            ]
            ids = pa.Array.from_buffers(pa.large_binary(), len(shard.doc_ids), buffers)
            starts = shard.start + shard.bounds[:-1]
            token_counts = np.diff(shard.bounds)
            return [shard.doc_ids, starts, token_counts, ids.cast(pa.binary())]

        column_types = {
            "doc_id": "long",
            "start": "long",
            "n_tokens": "long",
            "ids": "binary",
        }
        return _map_shards(self._shards(), decode, column_types)

    def tokens_at(self, positions: Collection[int]) -> DataFrame:
        """Return the `token` at each in-range `position`, reading only the relevant shards."""
        unique_positions = sorted(set(positions))

        def read_tokens(shard: Shard) -> list:
            shard_positions = [
                p for p in unique_positions if 0 <= p - shard.start < len(shard.matrix)
            ]
            return _to_int64_arrays(
                shard_positions,
                [shard.matrix.access(p - shard.start) for p in shard_positions],
            )

        start = col("start")
        end = col("start") + col("n_tokens")
        contains_position = exists(
            lit(unique_positions).cast("array<long>"),
            lambda p: (start <= p) & (p < end),
        )
        shards = self._shards(
            [shard.file for shard in self.index.where(contains_position).collect()]
        )
        return _map_shards(shards, read_tokens, {"position": "long", "token": "long"})

    def counts(self, tokens: Collection[int]) -> DataFrame:
        """Return the `count` of each `token`, using two rank queries per bit plane.

        An empty corpus produces no rows.
        """
        unique_tokens = sorted(set(tokens))

        def count_tokens(shard: Shard) -> list:
            return _to_int64_arrays(
                unique_tokens, [shard.matrix.count(token) for token in unique_tokens]
            )

        shard_counts = _map_shards(
            self._shards(), count_tokens, {"token": "long", "count": "long"}
        )
        return shard_counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return each corpus `position` of `token`, with its `doc_id` and in-document `offset`."""

        def find_occurrences(shard: Shard) -> list:
            positions = shard.matrix.positions(token)
            doc_idx = np.searchsorted(shard.bounds, positions, side="right") - 1
            return [
                shard.start + positions,
                shard.doc_ids.take(doc_idx),
                positions - shard.bounds[doc_idx],
            ]

        column_types = {"position": "long", "doc_id": "long", "offset": "long"}
        return _map_shards(self._shards(), find_occurrences, column_types)

    def _files(self, files: Iterable[str] = ("",)) -> DataFrame:
        shards_dir = f"{self.path}/shards"
        reader = self.spark.read.schema(from_arrow_schema(SHARD_SCHEMA)).option(
            "basePath", shards_dir
        )
        return reader.parquet(*(f"{shards_dir}/{file}" for file in files))

    def _shards(self, files: Iterable[str] = ("",)) -> DataFrame:
        """Read shards and add their `start` in the corpus, collecting one offset per partition."""
        start_by_part = dict(self.index.groupBy("part").min("start").collect())
        starts = [
            start_by_part.get(part, 0)
            for part in range(max(start_by_part, default=0) + 1)
        ]
        part_start = get(lit(starts).cast("array<long>"), "part")
        return self._files(files).withColumn("start", part_start + col("offset"))

    def _write_index(self) -> None:
        relative_path = format_string(
            "part=%d/%s", "part", "_metadata.file_name"
        ).alias("file")
        shard_metadata = self._files().select(
            relative_path, "part", "offset", "n_tokens"
        )
        with_end_offset = running_total(
            shard_metadata, ["part", "offset"], col("n_tokens"), "end"
        )
        index = with_end_offset.selectExpr(
            "file", "part", "end - n_tokens AS start", "n_tokens"
        )
        index.write.parquet(f"{self.path}/index")


def _to_int64_arrays(*columns: list[int]) -> list[pa.Array]:
    return [pa.array(column, pa.int64()) for column in columns]


def _map_shards(
    shards: DataFrame, shard_fn: Callable[[Shard], list], column_types: dict[str, str]
) -> DataFrame:
    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                [row] = batch.slice(row_idx, 1).to_pylist()
                matrix = WaveletMatrix(
                    row["alphabet"], [BitPlane(**p) for p in row["planes"]]
                )
                bounds = arrays.offsets(row["doc_tokens"])
                shard = Shard(
                    row["start"], pa.array(row["doc_ids"], pa.int64()), bounds, matrix
                )
                yield pa.record_batch(shard_fn(shard), names=list(column_types))

    return shards.mapInArrow(
        process_partition,
        ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items()),
    )


def _build_shards(
    definition: str, end_id: int, shard_tokens: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Each task has one core, but `tokenizers` would otherwise start a thread per machine core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = TextEncoder(definition)
    part, offset, n_tokens, doc_ids, token_buffer = 0, 0, 0, [], []

    def flush_shard() -> pa.RecordBatch:
        row = {"part": part, "offset": offset, "n_tokens": n_tokens, "doc_ids": doc_ids}
        row["doc_tokens"], tokens = [*map(len, token_buffer)], np.concatenate(
            token_buffer
        )
        token_buffer.clear()
        release_memory()
        return pa.RecordBatch.from_pylist(
            [row | asdict(WaveletMatrix.build(tokens))], SHARD_SCHEMA
        )

    for batch in batches:
        for rows in (
            batch[text_slice]
            for text_slice in iter_text_slices(batch["text"], BATCH_BYTES)
        ):
            part = rows["part"][0].as_py()
            ids, token_counts = encoder.encode(rows["text"], end_id)
            for doc_id, token_ids in zip(
                rows["doc_id"].to_pylist(), np.split(ids, np.cumsum(token_counts))
            ):
                doc_ids.append(doc_id)
                token_buffer.append(token_ids)
                n_tokens += len(token_ids)
                if n_tokens >= shard_tokens:
                    yield flush_shard()
                    offset, n_tokens, doc_ids = offset + n_tokens, 0, []
    if token_buffer:
        yield flush_shard()
    # The Python worker is reused after this task, so free the vocabulary and the word cache.
    del encoder
    release_memory()
