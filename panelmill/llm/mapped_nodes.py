"""Per-node graph arrays, stored in size-bounded files that workers memory-map.

Nodes are indexed from 0 in id order, and each file holds a contiguous index range. A task reads only the nodes it
needs, so node indices can be shuffled instead of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelmill.llm.arrays import flatten, lengths_to_offsets, find_runs
from panelmill.llm.blocks import materialize_and_clean_shuffle, shard_count
from panelmill.llm.hash_arrays import distribute_shards, mmap_arrays, write_arrays
from panelmill.sources.files import make_folder
from panelmill.sources.scratch import create_scratch_folder

_NODES_PER_TASK = 1 << 16

# Well below the operating system's per-process limit on memory mappings.
_FILE_CACHE_SIZE = 8192


class NodeFiles(NamedTuple):
    """Manifest of each node file's path, first node index and first id. ``offsets`` ends with the total node count."""

    addresses: Sequence[str]
    offsets: np.ndarray
    first_ids: Sequence[int] = ()

    @property
    def nodes(self) -> int:
        """The total number of nodes across all files."""
        return int(self.offsets[-1])


class MappedNodes:
    """Task-local reader for ``NodeFiles`` that memory-maps each file on first use."""

    def __init__(self, files: NodeFiles):
        self._files = files
        self._mapped = lru_cache(_FILE_CACHE_SIZE)(
            lambda file_idx: mmap_arrays(files.addresses[file_idx])
        )

    def parts(
        self, nodes: np.ndarray
    ) -> Iterator[tuple[dict[str, np.ndarray], slice, np.ndarray]]:
        """Group sorted ``nodes`` by file, yielding the file's arrays, its slice of ``nodes`` and their row indices."""
        bounds = np.searchsorted(nodes, self._files.offsets)
        for file_idx in np.flatnonzero(np.diff(bounds)):
            node_slice = slice(bounds[file_idx], bounds[file_idx + 1])
            yield self._mapped(file_idx), node_slice, nodes[
                node_slice
            ] - self._files.offsets[file_idx]

    def take(self, name: str, nodes: np.ndarray) -> np.ndarray:
        """Return the values for sorted ``nodes`` from the array ``name``, which holds one scalar per node."""
        chunks = [arrays[name][rows] for arrays, _, rows in self.parts(nodes)]
        return np.concatenate(chunks) if chunks else nodes

    def vectors(self, nodes: np.ndarray) -> np.ndarray:
        """Return the vectors of sorted ``nodes`` as float64, zero-padding shorter ones."""
        chunks = [
            (load_vector_matrix(arrays), node_slice, rows)
            for arrays, node_slice, rows in self.parts(nodes)
        ]
        vectors = np.zeros(
            (len(nodes), max((matrix.shape[1] for matrix, _, _ in chunks), default=0))
        )
        for matrix, node_slice, rows in chunks:
            vectors[node_slice, : matrix.shape[1]] = matrix.take(rows, axis=0)
        return vectors

    def ids(self, nodes: np.ndarray) -> np.ndarray:
        """Map node indices to ids. ``nodes`` need not be sorted."""
        unique_nodes, inverse = np.unique(nodes, return_inverse=True)
        return self.take("ids", unique_nodes)[inverse]

    def numbers(self, ids: np.ndarray) -> np.ndarray:
        """Map ids to node indices, returning -1 for unknown ids."""
        unique_ids, inverse = np.unique(ids, return_inverse=True)
        file_indices = np.searchsorted(self._files.first_ids, unique_ids, "right") - 1
        node_indices = np.full(len(unique_ids), -1)
        for start, length in zip(*find_runs(file_indices)):
            if (file_idx := file_indices[start]) >= 0:
                stored_ids = self._mapped(file_idx)["ids"]
                lookup_ids = unique_ids[start : start + length]
                rows = np.searchsorted(stored_ids, lookup_ids)
                is_match = stored_ids.take(rows, mode="clip") == lookup_ids
                node_indices[start : start + length] = np.where(
                    is_match, self._files.offsets[file_idx] + rows, -1
                )
        return node_indices[inverse]


def store_vectors(vectors: DataFrame) -> NodeFiles:
    """Write ``vec_id`` and ``embedding`` to node files from the executors.

    ``vec_id`` must be unique. The driver collects only one metadata row per file.
    """
    spark = vectors.sparkSession
    folder = create_node_folder(spark)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            path = write_arrays(
                folder,
                {"ids": ids, "vectors": to_padded_matrix(batch["embedding"]).ravel()},
            )
            yield pa.record_batch(
                {"first_id": ids[:1], "nodes": [len(ids)], "address": [path]}
            )

    num_partitions = max(
        shard_count(vectors.count(), _NODES_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    partitioned = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding"
    ).repartitionByRange(num_partitions, "vec_id")
    manifest = partitioned.sortWithinPartitions("vec_id").mapInArrow(
        write_batches, "first_id bigint, nodes bigint, address string"
    )
    files = sorted(materialize_and_clean_shuffle(manifest, "vector-files").collect())
    paths = [file.address for file in files]
    distribute_shards(spark, paths)
    first_ids = np.array([file.first_id for file in files], np.int64)
    return NodeFiles(
        paths, lengths_to_offsets([file.nodes for file in files]), first_ids
    )


def create_node_folder(spark: SparkSession) -> str:
    """Create a scratch folder for tasks to write node files to, and return its fully qualified path."""
    return make_folder(spark, create_scratch_folder(spark, "nodes"))


def load_vector_matrix(arrays: dict[str, np.ndarray]) -> np.ndarray:
    """Return the vectors in one ``store_vectors`` file as a matrix with one row per node."""
    return arrays["vectors"].reshape(len(arrays["ids"]), -1)


def to_padded_matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Stack vectors as the rows of a matrix, preserving their dtype and zero-padding shorter ones."""
    values, offsets = flatten(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
