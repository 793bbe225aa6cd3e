"""Near-duplicate detection using SimHash fingerprints and bit-sliced Hamming distance.

Fingerprints within Hamming distance ``radius`` match on at least one of ``radius + 1`` bands (Manku, Jain and Das
Sarma, "Detecting near-duplicates for web crawling", WWW 2007), so only those that share a band are compared. They are
stored as 64 bit planes: each machine word holds the same bit of 64 fingerprints, so a few bitwise operations update
64 distances at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched, repeat, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, map_from_arrays
from xxhash import xxh64_intdigest

from panelmill.llm.arrays import lengths_to_offsets, concat_ranges, find_runs
from panelmill.llm.blocks import shard_count
from panelmill.llm.identity import ROW_KEY, unique_column_name
from panelmill.llm.texts import append_text_columns, to_utf8_bytes
from panelmill.operators.graph import connected_components
from panelmill.operators.skew import skew_join
from panelmill.sources.scratch import materialize

HASH_SEED = 42

_ALL_LANES = np.uint64(2**64 - 1)
_PLANES_BETWEEN_CHECKS = 8
_VOTE_BATCH_SIZE = _COMPARISONS_AT_ONCE = 1 << 15
_FINGERPRINTS_PER_GROUP = 20_000


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    bucket_rows: int = 4096,
) -> DataFrame:
    """Return each row's ``doc_id``, bigint ``fingerprint`` and ``component_id`` (lowest id in its connected component).

    Two fingerprints are connected if they differ in at most ``radius`` bits; no such pair is missed. Fingerprints are
    deduplicated first, and buckets larger than ``bucket_rows`` are split recursively, so task size does not grow with
    group size.

    Null or empty text has fingerprint 0 and is matched like any other. Duplicate rows are preserved. A row with a null
    id is assigned to its group but never supplies the component id. Other columns are ignored.
    """
    fingerprints_df, groups_df = _cluster_fingerprints(
        documents, shingle_words, radius, bucket_rows
    )
    component_ids_df = groups_df.selectExpr(
        "fingerprint", "keeper.doc_id AS component_id"
    )
    return skew_join(fingerprints_df, component_ids_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    bucket_rows: int = 4096,
) -> DataFrame:
    """Keep exactly one row with the lowest id per ``near_duplicate_groups`` group, preserving all columns."""
    _, groups_df = _cluster_fingerprints(documents, shingle_words, radius, bucket_rows)
    key_col = unique_column_name(documents, "row_key")
    canonical_df = groups_df.filter("fingerprint = keeper.fingerprint").select(
        col("keeper.row_key").alias(key_col)
    )
    deduplicated_df = documents.withColumn(key_col, expr(ROW_KEY)).dropDuplicates(
        [key_col]
    )
    return deduplicated_df.join(canonical_df, key_col, "left_semi").drop(key_col)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the word shingles. ASCII letters are lowercased.
    A text shorter than ``shingle_words`` is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bit_counts += _unpack_bits(hashes[start : start + _VOTE_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
        "little",
        signed=True,
    )


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all pairs ``i < j < ends[i]`` whose unsigned fingerprints differ in at most ``radius`` bits."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % 64))
    planes = np.packbits(_unpack_bits(padded).T.copy(), axis=1, bitorder="little").view(
        "<u8"
    )
    probes = np.flatnonzero(ends > np.arange(len(ends)) + 1)
    first_blocks = (probes + 1) // 64
    block_counts = (ends[probes] - 1) // 64 - first_blocks + 1
    for start, length in zip(
        *find_runs(lengths_to_offsets(block_counts)[:-1] // _COMPARISONS_AT_ONCE)
    ):
        batch = slice(start, start + length)
        probe_idx = np.repeat(probes[batch], block_counts[batch])
        block_idx = concat_ranges(first_blocks[batch], block_counts[batch])
        lane_masks = _lane_mask_from(probe_idx + 1 - 64 * block_idx) & ~_lane_mask_from(
            ends[probe_idx] - 64 * block_idx
        )
        matches, lane_masks = _lanes_within_radius(
            planes, block_idx, fingerprints[probe_idx], lane_masks, radius
        )
        match_idx, lane_idx = np.nonzero(_unpack_bits(lane_masks))
        yield probe_idx[matches[match_idx]], 64 * block_idx[
            matches[match_idx]
        ] + lane_idx


def _lanes_within_radius(
    planes: np.ndarray,
    blocks: np.ndarray,
    probes: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the selected lanes of one block; return the matching comparison indices and lane masks.

    ``counters[d]`` holds bit ``d`` of 64 Hamming distances. The counters are biased so that they overflow as soon as a
    distance exceeds ``radius``. A block is pruned once all of its lanes have overflowed.
    """
    counter_bits = radius.bit_length()
    bias = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(blocks), _ALL_LANES if bias >> d & 1 else 0, np.uint64)
        for d in range(counter_bits)
    ]
    comparison_idx = np.arange(len(blocks))
    for bits in batched(range(len(planes)), _PLANES_BETWEEN_CHECKS):
        carries = [
            planes[bit][blocks] ^ (probes >> np.uint64(bit) & np.uint64(1)) * _ALL_LANES
            for bit in bits
        ]
        for digit, counter in enumerate(counters):
            counters[digit], carries = _carry_save_add(counter, carries)
        lane_masks = lane_masks & ~reduce(np.bitwise_or, carries)
        active_idx = np.flatnonzero(lane_masks)
        state = (comparison_idx, blocks, probes, lane_masks, *counters)
        comparison_idx, blocks, probes, lane_masks, *counters = (
            column[active_idx] for column in state
        )
        if not len(active_idx):
            break
    return comparison_idx, lane_masks


def _carry_save_add(
    counter: np.ndarray, addends: list[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add ``addends`` to one counter bit, two per full adder. Return the sum bit and the carries for the next bit."""
    carries = []
    for first, second in zip_longest(
        addends[::2], addends[1::2], fillvalue=np.uint64(0)
    ):
        partial_sum = first ^ second
        carries.append(first & second | partial_sum & counter)
        counter = counter ^ partial_sum
    return counter, carries


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return np.where(
        first_lane < 64,
        _ALL_LANES << np.clip(first_lane, 0, 63).astype(np.uint64),
        np.uint64(0),
    )


def _cluster_fingerprints(
    documents: DataFrame, shingle_words: int, radius: int, bucket_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and each distinct fingerprint with its group's canonical row (``keeper``)."""
    if shingle_words < 1 or radius < 0 or bucket_rows < 2**radius:
        raise ValueError(
            "Needs shingle_words >= 1, radius >= 0 and bucket_rows >= 2 ** radius."
        )

    def compute_fingerprints(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [fingerprint(text, shingle_words) for text in to_utf8_bytes(texts)],
                pa.int64(),
            )
        ]

    fingerprints_df = append_text_columns(
        documents.select("doc_id", "text"), compute_fingerprints, "fingerprint bigint"
    )
    fingerprints_df = materialize(
        fingerprints_df.selectExpr("doc_id", f"{ROW_KEY} AS row_key", "fingerprint"),
        "fingerprints",
    )
    canonical_row = expr(
        "min(struct(doc_id IS NULL AS unnamed, doc_id, row_key, fingerprint)) AS keeper"
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(canonical_row),
        "distinct-fingerprints",
    )

    components_df = connected_components(
        _build_edges(distinct_df.select("fingerprint"), radius, bucket_rows)
    )
    members_df = materialize(
        distinct_df.join(components_df.toDF("fingerprint", "component"), "fingerprint"),
        "linked",
    )
    canonical_df = members_df.groupBy("component").agg(F.min("keeper").alias("keeper"))
    clustered_df = skew_join(members_df.drop("keeper"), canonical_df, "component").drop(
        "component"
    )
    return fingerprints_df.drop("row_key"), distinct_df.join(
        members_df, "fingerprint", "left_anti"
    ).unionByName(clustered_df)


def _build_edges(
    fingerprints_df: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Build edges with the same connectivity as all close pairs, using at most one per fingerprint and bucket."""

    def build_spanning_edges(buckets: pa.Table) -> pa.Table:
        buckets = buckets.sort_by(
            [("mask", "ascending"), ("part", "ascending"), ("fingerprint", "ascending")]
        )
        values = buckets["fingerprint"].to_numpy()
        starts, sizes = find_runs(
            buckets["mask"].to_numpy(), buckets["part"].to_numpy()
        )
        roots = np.arange(len(values))
        for left, right in find_close_pairs(
            values.view(np.uint64), np.repeat(starts + sizes, sizes), radius
        ):
            roots = _union_sets(roots, left, right)
        is_non_root = values != values[roots]
        return pa.table(
            {"fingerprint": values[is_non_root], "other": values[roots[is_non_root]]}
        )

    num_groups = shard_count(fingerprints_df.count(), _FINGERPRINTS_PER_GROUP)
    buckets_df = reduce(
        DataFrame.unionByName, _bounded_buckets(fingerprints_df, radius, bucket_rows)
    )
    grouped = buckets_df.withColumn(
        "group", expr(f"pmod(xxhash64(mask, part), {num_groups})")
    ).groupBy("group")
    return grouped.applyInArrow(
        build_spanning_edges, "fingerprint bigint, other bigint"
    )


def _bounded_buckets(
    fingerprints_df: DataFrame, radius: int, bucket_rows: int
) -> Iterator[DataFrame]:
    """Yield size-bounded buckets, keyed by ``mask`` and masked value ``part``, such that every close pair shares one.

    Fingerprints in an oversized bucket differ only outside its mask, so the pigeonhole principle applies again to the
    remaining bits and the bucket can be split recursively.
    """
    pending_df, masks = fingerprints_df.withColumn("coarse", lit(0).cast("bigint")), [0]
    while masks:
        refined_masks = map_from_arrays(
            lit(masks), lit([_refine_masks(mask, radius + 1) for mask in masks])
        )
        exploded_df = pending_df.withColumn(
            "mask",
            explode(refined_masks.cast("map<bigint, array<bigint>>")[col("coarse")]),
        )
        keyed_df = exploded_df.selectExpr(
            "fingerprint", "mask", "fingerprint & mask AS part"
        )
        sizes_df = keyed_df.groupBy("part", "mask").count()
        oversized_df = materialize(
            sizes_df.filter(col("count") > bucket_rows).drop("count"), "crowded-buckets"
        )
        yield skew_join(keyed_df, oversized_df, ["part", "mask"], "left_anti")
        pending_df = skew_join(
            keyed_df, oversized_df, ["part", "mask"], "left_semi"
        ).selectExpr("fingerprint", "mask AS coarse")
        pending_df, masks = pending_df.distinct(), [
            row.mask for row in oversized_df.select("mask").distinct().collect()
        ]


def _refine_masks(mask: int, num_bands: int) -> list[int]:
    """Split the unmasked bits into bands round-robin and return ``mask`` extended by each. Bit 63 is the sign bit."""
    unmasked_bits = [
        weight
        for weight in (*(1 << bit for bit in range(63)), -(1 << 63))
        if not mask & weight
    ]
    return [mask + sum(unmasked_bits[band::num_bands]) for band in range(num_bands)]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each index pair (vectorized union-find). The root of a set is its lowest index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
