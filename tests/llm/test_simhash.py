from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from panelmill.llm.queries import simhash_groups
from panelmill.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    ascii_lower,
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    words_of,
)
from tests.support import to_multiset, data_folder


def reference_fingerprint(text: str | None) -> int:
    words = words_of(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & 1).sum()) > len(hashes)
    )


def brute_force_clusters(rows: list[tuple], radius: int = 2) -> list[tuple]:
    """Return each row's ID, unsigned fingerprint and cluster ID using an all-pairs comparison."""
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    clusters = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(list(clusters), 2):
        if (left ^ right).bit_count() <= radius:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    docs = [(doc_id, fp) for (doc_id, _), fp in zip(rows, fingerprints)]
    cluster_ids = {
        fp: min(
            (i for i, v in docs if v in clusters[fp] and i is not None), default=None
        )
        for fp in clusters
    }
    return [(doc_id, fp, cluster_ids[fp]) for doc_id, fp in docs]


@pytest.fixture(scope="module")
def drifting() -> list[tuple]:
    """Build a corpus of near-duplicate chains (successive one-word edits), many exact duplicates and edge cases."""
    rng = random.Random(0)
    words = generate_text(0, 1500).split()
    rows = []
    for doc_id in rng.sample(range(1000), 150):
        words[rng.randrange(len(words))] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    return [
        *rows,
        *((2000 + n, generate_text(5, 30)) for n in range(100)),
        (None, generate_text(5, 30).title()),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_search_matches_brute_force_hamming_distance(radius):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(4)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(333)
    )
    fingerprints = [rng.choice(centres) ^ mask for mask in flip_masks]
    bucket_ends = [1] + [64] * 63 + [70] * 6 + [333] * 263
    batches = find_close_pairs(
        np.array(fingerprints, np.uint64), np.array(bucket_ends), radius
    )
    candidate_pairs = ((i, j) for i in range(333) for j in range(i + 1, bucket_ends[i]))
    expected = [
        (i, j)
        for i, j in candidate_pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    assert (
        sorted(pair for left, right in batches for pair in zip(left, right)) == expected
    )


@pytest.mark.parametrize("bucket_rows", [20, 4096])
def test_clusters_match_brute_force_with_and_without_bucket_splitting(
    large_scale, drifting, bucket_rows
):
    actual = near_duplicate_groups(
        create_documents_df(large_scale, drifting), bucket_rows=bucket_rows
    ).collect()
    expected = brute_force_clusters(drifting)
    assert to_multiset(
        (doc_id, fp % 2**64, cluster_id) for doc_id, fp, cluster_id in actual
    ) == to_multiset(expected)
    assert len({fp for _, fp, _ in expected}) > 2 * len(
        {cluster_id for _, _, cluster_id in expected}
    )


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark, drifting):
    conflicting_columns = {
        name: lit("mine") for name in ("row_key", "fingerprint", "keeper")
    }
    deduped_df = drop_near_duplicates(
        create_documents_df(spark, drifting).withColumns(conflicting_columns)
    )
    clusters = {
        (cluster_id, fp if cluster_id == 8999 else None)
        for _, fp, cluster_id in brute_force_clusters(drifting)
    }
    assert deduped_df.columns == ["doc_id", "text", *conflicting_columns]
    assert to_multiset(deduped_df.select("doc_id", "row_key")) == to_multiset(
        (cluster_id, "mine") for cluster_id, _ in clusters
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark):
    expected = brute_force_clusters(
        read_sample_rows("sf0.01", "documents", "doc_id", "text")
    )
    assert to_multiset(simhash_groups(spark, data_folder("sf0.01"))) == to_multiset(
        (i, f"{v:016x}", c) for i, v, c in expected
    )
