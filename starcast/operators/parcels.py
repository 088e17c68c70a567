"""Serialise rows as compressed Arrow tables to shuffle them for processing in numpy.

A shuffled row takes eight bytes per value, more for nested values, and compresses poorly.
Instead, each task sends each shard a few small serialised Arrow tables, in the `parcel` column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from starcast.operators import arrays

# A task buffers about this many bytes of rows before serialising them.
MAX_BUFFER_BYTES = 2**25

_PACKED_SCHEMA = pa.schema({"shard": pa.int32(), "parcel": pa.binary()})


def pack_by_shard(
    df: DataFrame, combine: Callable[[pa.Table], pa.Table] | None = None
) -> DataFrame:
    """Serialise `df` into (`shard`, `parcel`) rows, copying each row to each of its `shards`.

    `combine` optionally pre-aggregates the rows of each payload before serialisation.
    """

    def serialise_shards(table: pa.Table) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        shard_lists = table["shards"]
        table = table.drop_columns("shards").combine_chunks()
        shard_ids = arrays.elements(shard_lists)
        row_indices = arrays.parent_indices(arrays.list_lengths(shard_lists))
        for positions in arrays.group_indices(shard_ids):
            shard_table = table.take(row_indices[positions])
            sink = pa.BufferOutputStream()
            shard_table = combine(shard_table) if combine else shard_table
            with pa.ipc.new_stream(sink, shard_table.schema, options=options) as stream:
                stream.write_table(shard_table)
            shard = int(shard_ids[positions[0]])
            payload = sink.getvalue().to_pybytes()
            yield pa.record_batch([[shard], [payload]], schema=_PACKED_SCHEMA)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= MAX_BUFFER_BYTES:
                yield from serialise_shards(pa.Table.from_batches(buffer))
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from serialise_shards(pa.Table.from_batches(buffer))

    return df.mapInArrow(pack_partition, "shard INT, parcel BINARY")


def unpack(parcel: pa.BinaryScalar) -> pa.Table:
    """Deserialise a `parcel` value into an Arrow table."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(parcel.as_py(), options=options).read_all()
