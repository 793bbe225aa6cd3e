"""Pack document pieces into training sequences using hierarchical residual best-fit bin packing.

Groups of pieces are packed independently by best-fit decreasing (Ding et al., "Fewer truncations improve language
modeling", ICML 2024). Nearly full sequences are closed. The rest move up a tree of groups, each as a single item, and
are repacked with those of sibling groups. The root closes all remaining sequences.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from panelmill.llm.blocks import materialize_and_clean_shuffle, shard_count


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    full_share: float = 0.995,
    group_pieces: int = 30_000,
    fan_in: int = 8,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` so that sequences are contiguous and fit in ``capacity``.

    ``pieces`` must have a ``length`` column; other columns are passed through. A sequence is closed once its fill ratio
    reaches ``full_share``. Groups hold about ``group_pieces`` pieces at every level, because each of the ``fan_in``
    children forwards only its quota, least-filled sequences first, and closes the rest as they are.

    Every row is placed exactly once, including duplicates, and ties are broken by input order. A length that is null,
    below 1 or above ``capacity`` raises an error.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2.")
    validated_length = f"if(length BETWEEN 1 AND {capacity}, length, raise_error('A piece must have 1 to {capacity} tokens.'))"
    # Each piece starts in its own sequence. Materialize the ids so they stay stable across task retries.
    singletons = pieces.drop("sequence_id", "offset").selectExpr(
        "struct(*) AS piece",
        f"{validated_length} AS length",
        "monotonically_increasing_id() AS sequence_id",
        "0L AS offset",
    )
    singletons = materialize_and_clean_shuffle(singletons, "pieces")
    num_groups = shard_count(singletons.count(), group_pieces)
    open_df = singletons.withColumn(
        "group", expr(f"pmod(xxhash64(sequence_id), {num_groups})")
    )
    closed_dfs = []
    while True:
        max_open_pieces = group_pieces // fan_in if num_groups > 1 else 0
        packed_df = materialize_and_clean_shuffle(
            _pack_level(open_df, capacity, full_share * capacity, max_open_pieces),
            "packed",
        )
        closed_dfs.append(packed_df.filter("NOT is_open"))
        if num_groups == 1:
            return reduce(DataFrame.unionByName, closed_dfs).select(
                "piece.*", "sequence_id", "offset"
            )
        num_groups = shard_count(num_groups, fan_in)
        open_df = (
            packed_df.filter("is_open")
            .drop("is_open")
            .withColumn("group", col("group") % num_groups)
        )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id``, with its ``length``, ``ids`` and ordered ``pieces``.

    The piece offsets mark the boundaries that attention must not cross.
    """
    parts = expr(
        "array_sort(collect_list(struct(offset, length, doc_id, piece, ids))) AS parts"
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    return sequences.selectExpr(
        "sequence_id",
        "length",
        "aggregate(parts, X'', (joined, part) -> concat(joined, part.ids)) AS ids",
        "transform(parts, part -> struct(part.doc_id, part.piece, part.offset, part.length)) AS pieces",
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Place each item, largest first, in the fullest bin that can hold it.

    Return each item's bin id (the index of the bin's first item) and its offset within the bin.
    """
    bin_ids = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    free_capacities: list[int] = []
    bins_by_free_capacity: dict[int, list[int]] = defaultdict(list)
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        index = bisect_left(free_capacities, size)
        free_capacity, bin_id = capacity, item
        if index < len(free_capacities):
            free_capacity = free_capacities[index]
            bin_id = bins_by_free_capacity[free_capacity].pop()
            if not bins_by_free_capacity[free_capacity]:
                del free_capacities[index]
        bin_ids[item], offsets[item] = bin_id, capacity - free_capacity
        if not bins_by_free_capacity[free_capacity - size]:
            insort(free_capacities, free_capacity - size)
        bins_by_free_capacity[free_capacity - size].append(bin_id)
    return bin_ids, offsets


def _pack_level(
    open_df: DataFrame, capacity: int, fill_threshold: float, max_open_pieces: int
) -> DataFrame:
    """Merge the sequences in each group, leaving underfilled ones open up to ``max_open_pieces`` pieces per group."""

    def pack_group(table: pa.Table) -> pa.Table:
        sequence_ids, item_indices = np.unique(
            table["sequence_id"].to_numpy(), return_inverse=True
        )
        lengths = table["length"].to_numpy()
        bin_ids, item_offsets = best_fit_decreasing(
            np.bincount(item_indices, lengths).astype(np.int64), capacity
        )
        piece_bins = bin_ids[item_indices]
        token_counts = np.bincount(piece_bins, lengths)
        piece_counts = np.bincount(piece_bins)
        fill_order = np.argsort(token_counts, kind="stable")
        is_open = token_counts < fill_threshold
        is_open[fill_order[np.cumsum(piece_counts[fill_order]) > max_open_pieces]] = (
            False
        )
        offsets = table["offset"].to_numpy() + item_offsets[item_indices]
        updated_columns = {
            "sequence_id": sequence_ids[piece_bins],
            "offset": offsets,
            "is_open": is_open[piece_bins],
        }
        return pa.table(dict(zip(table.column_names, table.columns)) | updated_columns)

    return open_df.groupBy("group").applyInArrow(
        pack_group, open_df.withColumn("is_open", lit(True)).schema
    )
