"""Greedy beam search over a nearest-neighbour graph that is too large for a single task.

Each query keeps a beam of the best nodes visited and expands the best unexpanded ones until none remain. The graph is
written once, to files that workers memory-map. Queries are hash-partitioned into blocks and read only the nodes they
visit, so search steps need no shuffle and hubs cause no skew.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, xxhash64

from panelmill.llm.arrays import (
    flatten,
    mix_hash64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from panelmill.llm.blocks import group_by_shard, materialize_and_clean_shuffle
from panelmill.llm.hash_arrays import distribute_shards, write_arrays
from panelmill.llm.mapped_nodes import (
    MappedNodes,
    NodeFiles,
    to_padded_matrix,
    create_node_folder,
    store_vectors,
    load_vector_matrix,
)
from panelmill.llm.neighbour_graph import block_count, filter_valid_vectors

log = logging.getLogger(__name__)

_ENTRY_NODES = 32
_QUERIES_PER_BLOCK = 256
_LISTS_PER_TASK = 1 << 16

# The queries in a block are searched in batches of 2 ** _QUERY_BITS.
_QUERY_BITS = 6

# Each step expands up to beam // _STRIDES_PER_BEAM nodes per query, with that limit clipped to _STRIDE_BOUNDS.
_STRIDES_PER_BEAM, _STRIDE_BOUNDS = 8, (32, 512)

# Vector components per scoring batch, sized to fit in the CPU cache.
_BATCH_COMPONENTS = 1 << 15


class _GraphIndex(NamedTuple):
    """The files holding a graph's vectors and its adjacency lists of node indices."""

    vectors: NodeFiles
    links: NodeFiles


def nearest_neighbours(
    graph: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam: int = 256,
    min_recall: float = 0.95,
    sample_size: int = 200,
) -> DataFrame:
    """Find each query's ``k`` approximate nearest neighbours in a graph from ``build_graph``.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the float64 inner product of the original
    vectors. Ranks start at 1, and ties go to the lower id. Queries need a ``vec_id`` and an ``embedding``, and are
    filtered by ``filter_valid_vectors``. A node with the query's own id is excluded from its results. If there are
    fewer than ``k`` candidates, all are returned.

    Recall is measured against brute force on up to ``sample_size`` queries. The beam width is doubled until recall
    reaches ``min_recall``, or a warning is logged if a wider beam cannot help. All queries then use the final width.
    """
    queries = materialize_and_clean_shuffle(filter_valid_vectors(queries), "queries")
    sample_queries = materialize_and_clean_shuffle(
        _sample_by_hash(queries, sample_size), "probes"
    )
    exact_df = materialize_and_clean_shuffle(
        exact_neighbours(graph, sample_queries.toArrow(), k), "exact-neighbours"
    )
    index = _write_graph_index(graph)
    beam = max(beam, k + 1)
    while True:
        approx_df = _search_graph(index, sample_queries, k, beam)
        sample_recall = recall(approx_df, exact_df)
        log.info("Recall %.3f with a beam of %d.", sample_recall, beam)
        if sample_recall >= min_recall:
            break
        if approx_df.filter("beam_is_full").isEmpty():
            log.warning(
                "Recall stays at %.3f: the searches have seen all nodes that they can reach.",
                sample_recall,
            )
            break
        beam *= 2
    return _search_graph(index, queries, k, beam).drop("beam_is_full")


def exact_neighbours(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Compute exact ``nearest_neighbours`` results for one block of queries by brute force."""
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = to_padded_matrix(queries["embedding"])

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            matrix = to_padded_matrix(batch["embedding"]).astype(np.float64)
            for query_id, query_vector in zip(query_ids, query_vectors):
                scores = _inner_products(matrix, query_vector)
                top_idx = _rank_top_k(ids, scores, k + 1)
                top_idx = top_idx[ids[top_idx] != query_id]
                columns = {
                    "query_id": np.full(len(top_idx), query_id),
                    "vec_id": ids[top_idx],
                    "score": scores[top_idx],
                }
                yield pa.record_batch(columns)

    schema = "query_id bigint, vec_id bigint, score double"
    rank = (
        row_number()
        .over(Window.partitionBy("query_id").orderBy(desc("score"), "vec_id"))
        .alias("rank")
    )
    candidates = vectors.select("vec_id", "embedding").mapInArrow(
        search_batches, schema
    )
    return candidates.select("query_id", rank, "vec_id", "score").filter(
        col("rank") <= k
    )


def recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours found in ``approx_df``, or 1.0 if ``exact_df`` is empty."""
    hits = approx_df.join(exact_df, ["query_id", "vec_id"], "left_semi").count()
    total = exact_df.count()
    return hits / total if total else 1.0


def _sample_by_hash(df: DataFrame, sample_size: int) -> DataFrame:
    return df.orderBy(xxhash64("vec_id"), "vec_id").limit(sample_size)


def _write_graph_index(graph: DataFrame) -> _GraphIndex:
    """Write the graph's vector and adjacency files from the executors, dropping links to ids not in the graph."""
    vector_files = store_vectors(graph)
    folder = create_node_folder(graph.sparkSession)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector_store = MappedNodes(vector_files)
        for batch in batches:
            ids, offsets = flatten(batch["neighbours"])
            node_indices = vector_store.numbers(ids)
            links = node_indices[node_indices >= 0].astype(
                np.min_scalar_type(vector_files.nodes)
            )
            path = write_arrays(
                folder,
                {
                    "links": links,
                    "offsets": lengths_to_offsets(node_indices >= 0)[offsets],
                },
            )
            yield pa.record_batch(
                {
                    "first": vector_store.numbers(batch["vec_id"].to_numpy()[:1]),
                    "address": [path],
                }
            )

    num_partitions = block_count(graph, vector_files.nodes, _LISTS_PER_TASK)
    adjacency_lists = (
        graph.select("vec_id", "neighbours")
        .repartitionByRange(num_partitions, "vec_id")
        .sortWithinPartitions("vec_id")
    )
    files = sorted(
        materialize_and_clean_shuffle(
            adjacency_lists.mapInArrow(write_batches, "first bigint, address string"),
            "link-files",
        ).collect()
    )
    link_files = NodeFiles(
        [file.address for file in files],
        np.array([*(file.first for file in files), vector_files.nodes]),
    )
    distribute_shards(graph.sparkSession, link_files.addresses)
    return _GraphIndex(vector_files, link_files)


def _search_graph(
    index: _GraphIndex, queries: DataFrame, k: int, beam: int
) -> DataFrame:
    """Run every query's search to completion. ``beam_is_full`` marks queries that visited at least ``beam`` nodes."""
    num_blocks = block_count(queries, queries.count(), _QUERIES_PER_BLOCK)
    sharded_queries = group_by_shard(
        queries.selectExpr("*", f"int(pmod(xxhash64(vec_id), {num_blocks})) AS shard"),
        num_blocks,
    )
    schema = (
        "query_id bigint, rank int, vec_id bigint, score double, beam_is_full boolean"
    )
    return materialize_and_clean_shuffle(
        sharded_queries.applyInArrow(
            lambda table: _search_block(index, table, k, beam), schema
        ),
        "neighbours",
    )


def _search_block(index: _GraphIndex, queries: pa.Table, k: int, beam: int) -> pa.Table:
    vector_store = MappedNodes(index.vectors)
    link_store = MappedNodes(index.links)
    num_nodes = index.vectors.nodes
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = to_padded_matrix(queries["embedding"]).astype(np.float64)
    entry_nodes = np.arange(min(num_nodes, _ENTRY_NODES))
    if num_nodes > _ENTRY_NODES:
        entry_nodes = (mix_hash64(entry_nodes) % np.uint64(num_nodes)).astype(np.int64)
    query_nodes = vector_store.numbers(query_ids)
    results = []
    for batch_start in range(0, len(query_ids), 1 << _QUERY_BITS):
        batch = slice(batch_start, batch_start + (1 << _QUERY_BITS))
        start_nodes = [
            np.append(entry_nodes, query_node) if query_node >= 0 else entry_nodes
            for query_node in query_nodes[batch]
        ]
        for query_node, (nodes, scores) in zip(
            query_nodes[batch],
            _beam_search(
                vector_store, link_store, query_vectors[batch], start_nodes, beam
            ),
        ):
            top_idx = _rank_top_k(nodes, scores, k + 1)
            top_idx = top_idx[nodes[top_idx] != query_node][:k]
            results.append(
                (nodes[top_idx], scores[top_idx], len(top_idx), len(nodes) >= beam)
            )
    nodes, scores, counts, is_full = zip(*results)
    return pa.table(
        {
            "query_id": np.repeat(query_ids, counts),
            "rank": concat_ranges(1, np.array(counts)).astype(np.int32),
            "vec_id": vector_store.ids(np.concatenate(nodes)),
            "score": np.concatenate(scores),
            "beam_is_full": np.repeat(is_full, counts),
        }
    )


def _beam_search(
    vector_store: MappedNodes,
    link_store: MappedNodes,
    query_vectors: np.ndarray,
    start_nodes: list[np.ndarray],
    beam: int,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Run beam search for a batch of queries and return the nodes and scores in each final beam.

    Each visit packs a node index into the high bits and a query index into the low bits, so sorting groups them by file.
    """
    stride = np.clip(beam // _STRIDES_PER_BEAM, *_STRIDE_BOUNDS)
    query_mask = (1 << _QUERY_BITS) - 1
    beams = [(np.empty(0, np.int64), np.empty(0), np.empty(0, bool))] * len(
        query_vectors
    )
    thresholds = np.full(len(query_vectors), -np.inf)
    to_visit = [
        nodes << _QUERY_BITS | query_idx for query_idx, nodes in enumerate(start_nodes)
    ]
    while to_visit:
        packed_keys = np.sort(np.concatenate(to_visit))
        packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
        nodes, query_indices = packed_keys >> _QUERY_BITS, packed_keys & query_mask
        pair_scores = _pair_inner_products(
            vector_store, nodes, query_vectors, query_indices
        )
        eligible_idx = np.flatnonzero(pair_scores >= thresholds[query_indices])
        eligible_idx = eligible_idx[
            np.argsort(query_indices[eligible_idx].astype(np.uint8), kind="stable")
        ]
        split_points = np.searchsorted(
            query_indices[eligible_idx], np.arange(1, len(query_vectors))
        )
        frontier = []
        for query_idx, candidate_idx in enumerate(np.split(eligible_idx, split_points)):
            prev_nodes, scores, is_open = beams[query_idx]
            if not len(candidate_idx) and not is_open.any():
                continue
            beam_nodes, unique_idx = np.unique(
                np.append(prev_nodes, nodes[candidate_idx]), return_index=True
            )
            scores = np.append(scores, pair_scores[candidate_idx])[unique_idx]
            top_idx = _top_k_positions(scores, beam)
            beam_nodes, scores = beam_nodes[top_idx], scores[top_idx]
            is_open = np.append(is_open, np.ones(len(candidate_idx), bool))[
                unique_idx[top_idx]
            ]
            expand_idx = np.flatnonzero(is_open)[
                _top_k_positions(scores[is_open], stride)
            ]
            is_open[expand_idx] = False
            beams[query_idx], thresholds[query_idx] = (beam_nodes, scores, is_open), (
                scores.min() if len(top_idx) == beam else -np.inf
            )
            frontier.append(beam_nodes[expand_idx] << _QUERY_BITS | query_idx)
        frontier = np.sort(np.concatenate([packed_keys[:0], *frontier]))
        to_visit = []
        for arrays, node_slice, rows in link_store.parts(frontier >> _QUERY_BITS):
            lengths = arrays["offsets"][rows + 1] - arrays["offsets"][rows]
            neighbours = arrays["links"][
                concat_ranges(arrays["offsets"][rows], lengths)
            ].astype(np.int64)
            to_visit.append(
                neighbours << _QUERY_BITS
                | np.repeat(frontier[node_slice] & query_mask, lengths)
            )
    return [(beam_nodes, scores) for beam_nodes, scores, _ in beams]


def _pair_inner_products(
    vector_store: MappedNodes,
    nodes: np.ndarray,
    query_vectors: np.ndarray,
    query_indices: np.ndarray,
) -> np.ndarray:
    """Compute the row-wise float64 inner product of each of the sorted ``nodes`` with its paired query vector."""
    products = np.empty(len(nodes))
    for arrays, node_slice, rows in vector_store.parts(nodes):
        matrix = load_vector_matrix(arrays)
        file_query_indices = query_indices[node_slice]
        scores = products[node_slice]
        common_dim = min(matrix.shape[1], query_vectors.shape[1])
        batch_size = max(1, _BATCH_COMPONENTS // matrix.shape[1])
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            left = matrix.take(rows[batch], axis=0).astype(np.float64)
            right = query_vectors.take(file_query_indices[batch], axis=0)
            np.vecdot(left[:, :common_dim], right[:, :common_dim], out=scores[batch])
    return products


def _top_k_positions(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the positions of the top ``k`` scores, in ascending position order. Ties go to the earlier position."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    is_selected = scores > threshold
    is_selected[
        np.flatnonzero(scores == threshold)[: k - np.count_nonzero(is_selected)]
    ] = True
    return np.flatnonzero(is_selected)


def _inner_products(matrix: np.ndarray, query_vector: np.ndarray) -> np.ndarray:
    """Compute float64 inner products row by row, so that identical vectors score identically at any position."""
    common_dim = min(matrix.shape[1], len(query_vector))
    return (matrix[:, :common_dim] * query_vector[:common_dim].astype(np.float64)).sum(
        axis=1
    )


def _rank_top_k(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the positions of the top ``k`` scores, highest score first. Ties go to the lower id."""
    threshold = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    candidate_idx = np.flatnonzero(scores >= threshold)
    return candidate_idx[np.lexsort((ids[candidate_idx], -scores[candidate_idx]))][:k]
