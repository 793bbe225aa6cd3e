"""Lookup tables from 64-bit hashes to a few counts, stored as sorted arrays that workers memory-map.

A table has one Arrow file per shard; hash ``h`` belongs to shard ``h % num_shards``. Within a shard, the leading bits
of a hash select a small bucket of the sorted array, so only the following bits are stored. The counts are
dictionary-encoded because most entries share them with many others.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from panelmill.llm.arrays import to_list_array, hash_rows, lengths_to_offsets, find_runs

_ENTRIES_PER_BUCKET = 16

# Well below the operating system's per-process limit on memory mappings.
_SHARD_CACHE_SIZE = 8192


def write_shard(
    folder: str, hashes: np.ndarray, counts: np.ndarray, stored_bits: int
) -> str:
    """Write sorted, distinct hashes and their count columns to a new file and return its URI.

    With 32 ``stored_bits``, the false positive rate is below 1 in 2 ** 28 lookups; with 64, lookups are exact. Each
    task attempt writes its own file, and only the URI returned by the successful attempt is ever read.
    """
    num_buckets = 1 << max(1, (len(hashes) // _ENTRIES_PER_BUCKET).bit_length())
    bucket_ids, remainders = _split_hashes(
        hashes, num_buckets, np.dtype(f"uint{stored_bits}")
    )
    encoded = pa.array(hash_rows(counts)).dictionary_encode()
    codes = encoded.indices.to_numpy()
    entry_by_code = np.empty(len(encoded.dictionary), np.int64)
    entry_by_code[codes] = np.arange(len(codes))
    arrays = {
        "bounds": lengths_to_offsets(
            np.bincount(bucket_ids, minlength=num_buckets)
        ).astype(np.int32),
        "hashes": remainders,
        "codes": codes.astype(np.min_scalar_type(len(entry_by_code))),
        "counts": counts[:, entry_by_code].ravel(),
    }
    shard = pa.record_batch(
        {
            name: to_list_array(array, np.array([0, len(array)]))
            for name, array in arrays.items()
        }
    )
    address = f"{folder}/{uuid.uuid4().hex}.arrow"
    filesystem, path = _resolve_filesystem(address)
    with filesystem.open_output_stream(path) as stream, pa.ipc.new_file(
        stream, shard.schema
    ) as writer:
        writer.write_batch(shard)
    return address


def write_arrays(folder: str, arrays: dict[str, np.ndarray]) -> str:
    """Write 1-D arrays to a new file that can be distributed and memory-mapped like a shard, and return its URI."""
    batch = pa.record_batch(
        {
            name: to_list_array(array, np.array([0, len(array)]))
            for name, array in arrays.items()
        }
    )
    address = f"{folder}/{uuid.uuid4().hex}.arrow"
    filesystem, path = _resolve_filesystem(address)
    with filesystem.open_output_stream(path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)
    return address


def mmap_arrays(address: str) -> dict[str, np.ndarray]:
    """Memory-map a file written by ``write_arrays`` and return its arrays, read-only."""
    return _mmap_shard(address)


def distribute_shards(spark: SparkSession, addresses: Sequence[str | None]) -> None:
    """Have Spark download remote shards to the executors, since only mounted files can be memory-mapped."""
    for address in addresses:
        if address and not _is_mounted(address):
            spark.sparkContext.addFile(address)


class MappedTable:
    """Per-task view of a lookup table, built from each shard's URI (None for an empty shard).

    Shards are memory-mapped lazily, and only the pages accessed by lookups are read.
    """

    def __init__(self, addresses: Sequence[str | None], width: int):
        self._addresses, self._width = addresses, width
        self._mapped = lru_cache(_SHARD_CACHE_SIZE)(_mmap_shard)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the count columns for the given hashes, returning zeros for missing ones.

        Lookups are sorted by shard so that each shard reads and fills one slice. Results are returned in input order.
        """
        num_shards = len(self._addresses)
        shard_ids = (hashes % np.uint64(num_shards)).astype(
            np.min_scalar_type(num_shards)
        )
        order = np.argsort(shard_ids, kind="stable")
        shard_ids = shard_ids.take(order)
        hashes = hashes.take(order)
        counts = np.zeros((self._width, len(hashes)), np.int64)
        for start, length in zip(*find_runs(shard_ids)):
            address = self._addresses[shard_ids[start]]
            shard_slice = slice(start, start + length)
            if address is None:
                continue
            arrays = self._mapped(address)
            found, entries = _binary_search(
                arrays["bounds"], arrays["hashes"], hashes[shard_slice]
            )
            codes = arrays["codes"].take(entries, mode="clip")
            np.multiply(
                arrays["counts"].reshape(self._width, -1).take(codes, axis=1),
                found,
                out=counts[:, shard_slice],
            )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        for column in counts:
            column[:] = column.take(inverse_order)
        return counts


def _binary_search(
    bounds: np.ndarray, stored_remainders: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a vectorized binary search in each hash's bucket. Return a found mask and indices, valid only where found."""
    bucket_ids, remainders = _split_hashes(
        hashes, len(bounds) - 1, stored_remainders.dtype
    )
    low = bounds.take(bucket_ids)
    size = bounds.take(bucket_ids + 1) - low
    for _ in range(int(size.max() - 1).bit_length()):
        half = size >> 1
        low += half * (stored_remainders.take(low + half, mode="clip") <= remainders)
        size -= half
    return (size > 0) & (stored_remainders.take(low, mode="clip") == remainders), low


def _split_hashes(
    hashes: np.ndarray, num_buckets: int, stored_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    bucket_bits = num_buckets.bit_length() - 1
    remainders = (
        hashes << np.uint64(bucket_bits) >> np.uint64(64 - 8 * stored_dtype.itemsize)
    )
    return (hashes >> np.uint64(64 - bucket_bits)).astype(np.int64), remainders.astype(
        stored_dtype
    )


def _mmap_shard(address: str) -> dict[str, np.ndarray]:
    with pa.memory_map(
        _strip_file_scheme(address)
        if _is_mounted(address)
        else SparkFiles.get(address.rpartition("/")[2])
    ) as file:
        shard = pa.ipc.open_file(file.read_buffer()).get_batch(0)
    return {name: shard[name].values.to_numpy() for name in shard.schema.names}


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    if _is_mounted(address):
        return fs.LocalFileSystem(), _strip_file_scheme(address)
    # Arrow supports Hadoop's URI schemes, except for s3a://.
    return fs.FileSystem.from_uri(address.replace("s3a://", "s3://", 1))


def _is_mounted(address: str) -> bool:
    return urlparse(address).scheme == "file"


def _strip_file_scheme(address: str) -> str:
    return address.removeprefix("file:")
