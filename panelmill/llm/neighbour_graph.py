"""Build a nearest-neighbour graph with NN-descent (Dong, Charikar and Li, WWW 2011), using inner-product similarity.

A neighbour of a neighbour is likely to be a neighbour. Each pass groups forward and reverse edges by their shared node
(the pivot), scores pairs of their other endpoints, and merges improving candidates into each node's neighbour list.
Edges and candidates are shuffled as packed node indices. Vectors are written once, and tasks read them on demand.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelmill.llm.arrays import (
    to_list_array,
    hash_rows,
    mix_hash64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from panelmill.llm.blocks import (
    BLOCK_SCHEMA,
    group_by_shard,
    partition_records,
    unpack_blocks,
    materialize_and_clean_shuffle,
    shard_count,
)
from panelmill.llm.hash_arrays import distribute_shards, write_arrays
from panelmill.llm.mapped_nodes import (
    MappedNodes,
    NodeFiles,
    create_node_folder,
    store_vectors,
)
from panelmill.sources.scratch import scratch_relay

log = logging.getLogger(__name__)

# Between passes, a row holds either a block of edges in one direction, or a shard's threshold file path (``floors``)
# and new edge count (``gained``).
_EDGE_DDL = f"{BLOCK_SCHEMA}, inward boolean, floors string, gained bigint"
_EDGE_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "block": pa.binary(),
        "inward": pa.bool_(),
        "floors": pa.string(),
        "gained": pa.int64(),
    }
)

_NODES_PER_SHARD = 16_384
_SCORE_BATCH_SIZE = 1 << 18
_MAX_PENDING_PAIRS = 1 << 19

# Graph initialization: the number of random node groupings, and the group size as a multiple of the degree.
_RANDOM_GROUPINGS, _GROUP_DEGREES = 2, 32

# Random neighbours added to each node, so that a search can reach any cluster from any other.
_LONG_RANGE_LINKS = 4

# Parallel arrays: source node, destination node and similarity score.
ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with a non-null id and a finite, non-zero vector without nulls.

    Rows are deduplicated by id, keeping the vector that sorts last.
    """
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = embeddings.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_df.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )


def build_graph(
    embeddings: DataFrame,
    degree: int = 32,
    min_change: float = 0.05,
    max_passes: int = 30,
) -> DataFrame:
    """Return each valid vector with its ``neighbours``: the ``degree`` nearest found, plus a few long-range links.

    Input is filtered by ``filter_valid_vectors``. The graph has converged once a pass replaces at most ``min_change``
    of the edges; a warning is logged if ``max_passes`` is reached first. Shorter vectors are treated as zero-padded.
    Empty input produces an empty graph.
    """
    spark = embeddings.sparkSession
    vectors = materialize_and_clean_shuffle(filter_valid_vectors(embeddings), "vectors")
    vector_files = store_vectors(vectors)
    if vector_files.nodes < 2:
        return vectors.selectExpr("*", "array()::array<bigint> AS neighbours")
    num_shards = min(
        block_count(vectors, vector_files.nodes, _NODES_PER_SHARD), vector_files.nodes
    )
    bounds = np.arange(num_shards + 1) * vector_files.nodes // num_shards
    folder = create_node_folder(spark)

    def update_edges(candidates: DataFrame, seed: int) -> DataFrame:
        def merge_shard(table: pa.Table) -> pa.Table:
            return _merge_candidates(table, bounds, degree, seed, folder)

        return materialize_and_clean_shuffle(
            group_by_shard(candidates, num_shards).applyInArrow(merge_shard, _EDGE_DDL),
            "edges",
        )

    def generate_candidates(
        edges: DataFrame, threshold_files: NodeFiles, seed: int
    ) -> DataFrame:
        def join_shard(table: pa.Table) -> pa.Table:
            return _local_join(table, vector_files, threshold_files, degree, seed)

        distribute_shards(spark, threshold_files.addresses)
        candidates = group_by_shard(
            edges.filter("block IS NOT NULL"), num_shards
        ).applyInArrow(join_shard, BLOCK_SCHEMA)
        return candidates.union(edges.filter("NOT inward").select(candidates.columns))

    with scratch_relay(spark) as drop_stale_scratch:
        edges = update_edges(
            _initial_candidates(vectors, vector_files, bounds, degree), 0
        )
        for num_passes in range(max_passes + 1):
            shard_stats = sorted(
                edges.filter("floors IS NOT NULL")
                .select("shard", "floors", "gained")
                .collect()
            )
            change_rate = sum(stats.gained for stats in shard_stats) / (
                vector_files.nodes * degree
            )
            log.info(
                "After %d passes, %.3f of the edges are new.", num_passes, change_rate
            )
            if num_passes and change_rate <= min_change:
                break
            if num_passes < max_passes:
                threshold_files = NodeFiles(
                    [stats.floors for stats in shard_stats], bounds
                )
                edges = update_edges(
                    generate_candidates(edges, threshold_files, num_passes),
                    num_passes + 1,
                )
                drop_stale_scratch()
        else:
            log.warning(
                "The neighbour graph was still changing after %d passes.", max_passes
            )
    schema = "vec_id bigint, near array<bigint>, far array<bigint>"
    adjacency_lists = group_by_shard(
        edges.filter("NOT inward"), num_shards
    ).applyInArrow(lambda table: _build_adjacency_lists(table, vector_files), schema)
    joined = vectors.join(adjacency_lists, "vec_id")
    return materialize_and_clean_shuffle(
        joined.selectExpr(
            "vec_id", "embedding", "array_union(near, far) AS neighbours"
        ),
        "graph",
    )


def block_count(df: DataFrame, num_rows: int, rows_per_block: int) -> int:
    """Return the number of blocks needed at ``rows_per_block``, rounded up to a multiple of the default parallelism."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return parallelism * shard_count(num_rows, parallelism * rows_per_block)


def _initial_candidates(
    vectors: DataFrame, vector_files: NodeFiles, bounds: np.ndarray, degree: int
) -> DataFrame:
    """Assign nodes to random groups and return each node's nearest neighbours within each of its groups."""

    def score_groups(table: pa.Table) -> pa.Table:
        table = table.sort_by([("pivot", "ascending"), ("id", "ascending")])
        vector_store = MappedNodes(vector_files)
        pairs = []
        for members in np.split(
            table["id"].to_numpy(), find_runs(table["pivot"].to_numpy())[0][1:]
        ):
            member_vectors = vector_store.vectors(members)
            scores = member_vectors @ member_vectors.T
            np.fill_diagonal(scores, -np.inf)
            k = min(degree, len(members) - 1)
            top_idx = np.argpartition(scores, -k, axis=1)[:, len(members) - k :]
            top_scores = np.take_along_axis(scores, top_idx, axis=1)
            pairs.append(
                (np.repeat(members, k), members[top_idx].ravel(), top_scores.ravel())
            )
        return pa.table(_pack_candidates(_concat_pairs(pairs), bounds))

    num_groups = shard_count(vector_files.nodes, _GROUP_DEGREES * degree)
    num_shards = len(bounds) - 1
    pivot_exprs = ", ".join(
        f"pmod(xxhash64({n}, id), {num_groups}) + {n * num_groups}"
        for n in range(_RANDOM_GROUPINGS)
    )
    members = vectors.sparkSession.range(vector_files.nodes).selectExpr(
        "id", f"explode(array({pivot_exprs})) AS pivot"
    )
    return group_by_shard(
        members.selectExpr("*", f"int(pivot % {num_shards}) AS shard"), num_shards
    ).applyInArrow(score_groups, BLOCK_SCHEMA)


def _build_neighbourhoods(
    edges: pa.Table, degree: int, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build each pivot's neighbourhood: the pivot itself, its neighbours and its reverse neighbours.

    Returns the sorted pivots, the members, and whether each member may be new to its neighbourhood. A hub resamples
    ``degree`` of its reverse neighbours on every pass, so those always count as new.
    """
    out_src, out_dst, _, out_is_new = unpack_blocks(
        edges.filter(~edges["inward"].to_numpy()), 4
    )
    in_dst, in_src, in_is_new = unpack_blocks(edges.filter(edges["inward"]), 3)
    sample_idx, is_hub = _sample_reverse_edges(in_dst, in_src, degree, seed)
    shard_nodes = out_src[find_runs(out_src)[0]]
    pivots = np.concatenate([out_src, in_dst[sample_idx], shard_nodes])
    members = np.concatenate([out_dst, in_src[sample_idx], shard_nodes])
    is_old = 1 - np.concatenate(
        [out_is_new, in_is_new[sample_idx] | is_hub, np.zeros_like(shard_nodes)]
    )
    packed_keys = np.sort((pivots - shard_nodes[0]) << 41 | members << 1 | is_old)
    packed_keys = packed_keys[find_runs(packed_keys >> 1)[0]]
    return packed_keys >> 41, packed_keys >> 1 & (1 << 40) - 1, packed_keys & 1 == 0


def _sample_reverse_edges(
    dst: np.ndarray, src: np.ndarray, degree: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Randomly sample up to ``degree`` incoming edges per destination node.

    Returns the sampled positions and, for each, whether the destination's in-degree exceeds ``degree``.
    """
    random_keys = (hash_rows([dst + (seed << 40), src]) >> np.uint64(41)).astype(
        np.int64
    )
    order = np.argsort(dst << 23 | random_keys)
    in_degrees = find_runs(dst[order])[1]
    is_sampled = concat_ranges(0, in_degrees) < degree
    return order[is_sampled], np.repeat(in_degrees > degree, in_degrees)[is_sampled]


def _local_join(
    edges: pa.Table,
    vector_files: NodeFiles,
    threshold_files: NodeFiles,
    degree: int,
    seed: int,
) -> pa.Table:
    """Return the new pairs in a shard's neighbourhoods that outrank their source node's worst current neighbour."""
    vector_store = MappedNodes(vector_files)
    threshold_store = MappedNodes(threshold_files)
    pivots, members, is_new = _build_neighbourhoods(edges, degree, seed)
    starts, sizes = find_runs(pivots)
    changed = np.flatnonzero(np.logical_or.reduceat(is_new, starts))
    changed = changed[np.argsort(sizes[changed], kind="stable")]
    unique_nodes, members = np.unique(members, return_inverse=True)
    thresholds = threshold_store.take("floors", unique_nodes)
    worst_neighbours = threshold_store.take("lasts", unique_nodes)

    batch_size = max(1, _SCORE_BATCH_SIZE // sizes.max() ** 2)
    blocks, pending = [_pack_candidates(_concat_pairs([]), threshold_files.offsets)], []
    for batch_start in range(0, len(changed), batch_size):
        batch = changed[batch_start : batch_start + batch_size]
        width = sizes[batch[-1]]
        is_valid = np.arange(width) < sizes[batch, None]
        positions = starts[batch, None] + np.arange(width) * is_valid
        batch_members = members[positions].ravel()
        batch_is_new = is_new[positions].ravel()
        unique_members, inverse = np.unique(batch_members, return_inverse=True)
        member_vectors = vector_store.vectors(unique_nodes[unique_members]).take(
            inverse.reshape(positions.shape), axis=0
        )
        scores = member_vectors @ member_vectors.transpose(0, 2, 1)
        flat_idx = np.flatnonzero(
            scores
            >= np.where(is_valid, thresholds[members[positions]], np.inf)[:, :, None]
        )
        src = flat_idx // width
        dst = flat_idx // width**2 * width + flat_idx % width
        is_candidate = (
            (src != dst)
            & is_valid.ravel()[dst]
            & (batch_is_new[src] | batch_is_new[dst])
        )
        src = batch_members[src[is_candidate]]
        dst = unique_nodes[batch_members[dst[is_candidate]]]
        pair_scores = scores.ravel()[flat_idx[is_candidate]]
        is_better = (pair_scores > thresholds[src]) | (dst < worst_neighbours[src])
        pending.append(
            (unique_nodes[src[is_better]], dst[is_better], pair_scores[is_better])
        )
        if (
            batch_start + batch_size >= len(changed)
            or sum(len(chunk[0]) for chunk in pending) > _MAX_PENDING_PAIRS
        ):
            pairs, pending = _concat_pairs(pending), []
            top_idx = _top_k_pairs(*pairs, degree)
            blocks.append(
                _pack_candidates(
                    tuple(column[top_idx] for column in pairs), threshold_files.offsets
                )
            )
    return pa.Table.from_batches(blocks)


def _merge_candidates(
    blocks: pa.Table, bounds: np.ndarray, degree: int, seed: int, folder: str
) -> pa.Table:
    """Merge a shard's current edges and candidates, returning the top ``degree`` per node as ``_EDGE_DDL`` rows.

    Also writes each node's score threshold (``floors``): its worst neighbour's score, once it has ``degree`` of them.
    """
    pending = [np.empty((4, 0), np.int64)]
    for block_idx in range(len(blocks)):
        pending.append(unpack_blocks(blocks.slice(block_idx, 1), 4))
        if (
            block_idx == len(blocks) - 1
            or sum(chunk.shape[1] for chunk in pending[1:]) > 2 * _MAX_PENDING_PAIRS
        ):
            records, pending = np.concatenate(pending, axis=1), []
            pending.append(
                records[
                    :,
                    _top_k_pairs(
                        *records[:2], records[2].view(np.float64), degree, records[3]
                    ),
                ]
            )
    src, dst, score_bits, status = pending[0]
    scores, is_new, (starts, counts) = (
        score_bits.view(np.float64),
        status >> 1,
        find_runs(src),
    )
    min_scores = np.minimum.reduceat(scores, starts)
    worst_neighbours = np.maximum.reduceat(
        np.where(scores == np.repeat(min_scores, counts), dst, -1), starts
    )

    shard = blocks["shard"][0].as_py()
    num_nodes = bounds[shard + 1] - bounds[shard]
    thresholds = {
        "floors": np.full(num_nodes, -np.inf),
        "lasts": np.zeros(num_nodes, np.int64),
    }
    is_full = counts == degree
    rows = src[starts[is_full]] - bounds[shard]
    thresholds["floors"][rows], thresholds["lasts"][rows] = (
        min_scores[is_full],
        worst_neighbours[is_full],
    )

    sample_idx, is_hub = _sample_reverse_edges(dst, src, degree, seed)
    columns_by_direction = {
        False: [src, dst, score_bits, is_new],
        True: [dst[sample_idx], src[sample_idx], is_new[sample_idx] | is_hub],
    }
    edges = [
        {
            "shard": shard,
            "floors": write_arrays(folder, thresholds),
            "gained": is_new.sum(),
        }
    ]
    for inward, columns in columns_by_direction.items():
        edges += [
            block | {"inward": inward}
            for block in _partition_by_node(columns, bounds).to_pylist()
        ]
    return pa.Table.from_pylist(edges, _EDGE_SCHEMA)


def _build_adjacency_lists(edges: pa.Table, vector_files: NodeFiles) -> pa.Table:
    """Return the id, neighbour ids (nearest first) and random long-range link ids of each node in a shard."""
    vector_store, (src, dst, score_bits, _) = MappedNodes(vector_files), unpack_blocks(
        edges, 4
    )
    starts, counts = find_runs(src)
    near_nodes = dst[np.lexsort((-score_bits.view(np.float64), src))]
    nodes = src[starts, None]
    random_offsets = mix_hash64(
        nodes * _LONG_RANGE_LINKS + np.arange(_LONG_RANGE_LINKS)
    ) % np.uint64(vector_files.nodes - 1)
    far_nodes = (
        (nodes + 1 + random_offsets.astype(np.int64)) % vector_files.nodes
    ).ravel()
    near_ids = to_list_array(vector_store.ids(near_nodes), lengths_to_offsets(counts))
    far_ids = to_list_array(
        vector_store.ids(far_nodes), np.arange(len(nodes) + 1) * _LONG_RANGE_LINKS
    )
    return pa.table(
        {"vec_id": vector_store.ids(src[starts]), "near": near_ids, "far": far_ids}
    )


def _concat_pairs(chunks: Sequence[ScoredPairs]) -> ScoredPairs:
    empty = np.empty(0, np.int64)
    return tuple(map(np.concatenate, zip((empty, empty, np.empty(0)), *chunks)))


def _pack_candidates(pairs: ScoredPairs, bounds: np.ndarray) -> pa.RecordBatch:
    """Pack pairs in the edge format. The last column is the status: 0 (old edge), 1 (new edge) or 2 (candidate)."""
    src, dst, scores = pairs
    return _partition_by_node(
        [src, dst, scores.view(np.int64), np.full(len(src), 2)], bounds
    )


def _partition_by_node(
    columns: Sequence[np.ndarray], bounds: np.ndarray
) -> pa.RecordBatch:
    """Range-partition records into shards by the node index in their first column."""
    return partition_records(
        (np.searchsorted(bounds, columns[0], "right") - 1).astype(np.uint64),
        len(bounds) - 1,
        columns,
    )


def _top_k_pairs(
    src: np.ndarray,
    dst: np.ndarray,
    scores: np.ndarray,
    k: int,
    status: np.ndarray | int = 0,
) -> np.ndarray:
    """Return the positions of the top ``k`` distinct pairs per source node, ordered by ``src`` and ``dst``.

    Ties go to the lower ``dst``. Duplicate pairs keep the position with the lowest ``status``, which must be below 4.
    """
    packed_keys = (src << 32 | dst).astype(np.uint64) << np.uint64(2) | np.uint64(
        status
    )
    order = np.argsort(packed_keys)
    unique_idx = order[find_runs(packed_keys[order] >> np.uint64(2))[0]]
    counts = find_runs(src[unique_idx])[1]
    over_limit_idx = np.flatnonzero(np.repeat(counts > k, counts))
    _, score_ranks = np.unique(-scores[unique_idx[over_limit_idx]], return_inverse=True)
    ranked_idx = over_limit_idx[
        np.argsort(src[unique_idx[over_limit_idx]] << 32 | score_ranks, kind="stable")
    ]
    return np.delete(unique_idx, ranked_idx[concat_ranges(0, counts[counts > k]) >= k])
