"""Compressed blocks for shuffling one record per corpus word at a few bytes per record.

As Spark rows, these records would be many times larger than the corpus. Instead, each task emits all its records for
a shard as a single row containing a compressed block of integer columns.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from panelmill.llm.arrays import find_runs
from panelmill.sources.scratch import materialize

BLOCK_SCHEMA = "shard int, block binary"

# Above this shard count, tasks process multiple shards sequentially.
MAX_TASKS = 200_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shard_count(total_size: int, shard_size: int) -> int:
    """Return the number of shards needed to hold ``total_size``, with a minimum of one."""
    return max(1, -(-total_size // shard_size))


def group_by_shard(df: DataFrame, num_shards: int) -> GroupedData:
    """Group by the int column ``shard`` with one task per shard, keeping task sizes even as well as bounded.

    Hash partitioning would cause skew by assigning several shards to some tasks and none to others.
    """
    return df.repartitionById(min(num_shards, MAX_TASKS), "shard").groupBy("shard")


def make_block_batch(
    shard_ids: Sequence[int], blocks: Sequence[bytes]
) -> pa.RecordBatch:
    """Build a record batch matching ``BLOCK_SCHEMA``."""
    return pa.record_batch(
        {
            "shard": pa.array(shard_ids, pa.int32()),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def partition_records(
    keys: np.ndarray, num_shards: int, columns: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Partition records into blocks by ``key % num_shards``. Input sorted by the first column compresses best."""
    shard_ids = (keys % np.uint64(num_shards)).astype(np.min_scalar_type(num_shards))
    order = np.argsort(shard_ids, kind="stable")
    records = np.stack(
        [column[order].astype(np.int64, copy=False) for column in columns]
    )
    starts, lengths = find_runs(shard_ids[order])
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = [
        _encode_block(records[:, start : start + length], compressor)
        for start, length in zip(starts, lengths)
    ]
    return make_block_batch(shard_ids[order[starts]], blocks)


def unpack_blocks(table: pa.Table, width: int) -> np.ndarray:
    """Decode all blocks in a ``BLOCK_SCHEMA`` table into ``width`` int64 columns."""
    blocks = [_decode_block(block.as_py(), width) for block in table["block"]]
    return np.concatenate([np.empty((width, 0), np.int64), *blocks], axis=1)


def materialize_and_clean_shuffle(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` and have Spark delete its shuffle files immediately instead of deferring cleanup."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _encode_block(records: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Encode a header of column byte widths, followed by each column's byte planes, entropy-coded separately."""
    values = records.astype("<u8")
    values[0, 1:] = np.diff(values[0])
    byte_widths = [
        max(1, (int(max_value).bit_length() + 7) // 8)
        for max_value in values.max(axis=1)
    ]
    stream = compressor.compressobj(size=sum(byte_widths) * values.shape[1])
    chunks = [bytes(byte_widths)]
    for column, byte_width in zip(values, byte_widths):
        for plane in column.view(np.uint8).reshape(-1, 8).T[:byte_width]:
            chunks += [
                stream.compress(plane.tobytes()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*chunks, stream.flush()])


def _decode_block(block: bytes, width: int) -> np.ndarray:
    byte_widths = list(block[:width])
    planes = np.frombuffer(zstandard.decompress(block[width:]), np.uint8).reshape(
        sum(byte_widths), -1
    )
    value_bytes = np.zeros((width, planes.shape[1], 8), np.uint8)
    plane_indices = (
        (col_idx, byte_idx)
        for col_idx, byte_width in enumerate(byte_widths)
        for byte_idx in range(byte_width)
    )
    for (col_idx, byte_idx), plane in zip(plane_indices, planes):
        value_bytes[col_idx, :, byte_idx] = plane
    values = value_bytes.view("<i8")[:, :, 0]
    np.cumsum(values[0], out=values[0])
    return values
