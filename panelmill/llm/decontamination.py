"""Detect benchmark contamination in documents, including near-duplicate copies of benchmark items.

Items are grouped into a few window sizes. Sliding windows of those sizes over every document are embedded and hashed
as in ``edit_distance``, using enough random walks to reach the target recall. Each LSH candidate is verified by its
exact edit distance to the whole item. A lossless prefilter skips windows that contain too few benchmark bigrams to be
within the allowed distance of any item.

A copy at the start or end of a text, or in a text shorter than the window, may not align with any window. Text
boundaries are therefore compared exactly against every item with which they share enough bigrams.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, pmod, xxhash64

from panelmill.llm.arrays import (
    to_list_array,
    flatten,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from panelmill.llm.blocks import group_by_shard, shard_count
from panelmill.llm.edit_distance import (
    KEYS_PER_WALK,
    infix_distance,
    lsh_keys,
    walks_for_recall,
)
from panelmill.llm.hash_arrays import distribute_shards, mmap_arrays, write_arrays
from panelmill.llm.identity import ROW_KEY, unique_column_name
from panelmill.llm.texts import TokenizedTexts, split_batches, get_texts
from panelmill.operators.ordering import bucket_offsets
from panelmill.operators.skew import skew_join
from panelmill.sources.files import make_folder
from panelmill.sources.literals import create_literal_table
from panelmill.sources.scratch import materialize, create_scratch_folder

_LEAK_SCHEMA = "doc_id bigint, row_key string, item_id bigint, item_words bigint, edit_distance bigint, end_word bigint"

# Window sizes in words, each about 25% larger than the previous one. Each item is covered by windows of the largest
# size that does not exceed its length.
_WINDOW_SIZES = (1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 19, 24, 30, 38, 48, 60, 75, 95, 120)

_ITEM_BUCKETS = 1024
_PAIR_FILTER_BITS = 22
_EMBED_BATCH_WORDS = 1 << 19
_PAIR_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class LeakSettings:
    """Match thresholds, target recall and index size for leak detection."""

    # Maximum fraction of an item's words that may be inserted, deleted or substituted.
    edit_rate: float = 0.2
    # Probability of detecting a copy at the maximum allowed edit distance. Recall is higher for closer copies.
    recall: float = 0.99
    # Shorter items are ignored because they occur in clean texts by chance.
    min_item_words: int = 5
    # The benchmark is indexed in blocks of this many words, each requiring its own pass over the corpus.
    words_per_index: int = 250_000

    def allowed_edits(self, item_words: int) -> int:
        """Return the maximum edit distance that counts as a leak for an item of the given length."""
        return int(self.edit_rate * item_words + 1e-9)


class _WindowIndex(NamedTuple):
    """LSH index for one window size: each window's item and offset, plus sorted keys and their windows per walk."""

    size: int
    edits: int
    items: np.ndarray
    offsets: np.ndarray
    keys: np.ndarray
    windows: np.ndarray


class _BigramIndex(NamedTuple):
    """Inverted index from distinct bigrams to items, with each item's length and minimum number of shared bigrams.

    Keys are sorted. Each packs a filter slot with, in the low 32 bits, the maximum bigram count of a copy of the item.
    """

    keys: np.ndarray
    items: np.ndarray
    lengths: np.ndarray
    needed: np.ndarray


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row for each document and each benchmark item (``item_id``, ``text``) it contains.

    Columns: ``doc_id``, ``item_id``, ``item_words``, the minimum word-level ``edit_distance``, and the ``end_word`` of
    the first match at that distance. Case, punctuation and whitespace are ignored. There are no false positives. Exact
    copies are always found, as are edited copies at the start or end of a text, however short the text is.

    Null and empty texts match nothing. Duplicate documents are each reported, while items are deduplicated. Null ids
    are reported as null. Other columns are ignored.
    """
    return _find_leak_rows(documents, benchmark, settings).drop("row_key")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the documents in which ``find_leaks`` finds a match, leaving the other rows unchanged."""
    join_key = unique_column_name(documents, "row_key")
    leak_keys = materialize(
        _find_leak_rows(documents, benchmark, settings)
        .select("row_key")
        .distinct()
        .toDF(join_key),
        "leaking",
    )
    return skew_join(
        documents.withColumn(join_key, expr(ROW_KEY)), leak_keys, join_key, "left_anti"
    ).drop(join_key)


def _find_leak_rows(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings
) -> DataFrame:
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", f"{ROW_KEY} AS row_key", "text"
    )
    block_leaks = [
        _search_index_block(texts, uri, settings)
        for uri in _build_index_blocks(benchmark, settings)
    ]
    return reduce(
        DataFrame.unionByName,
        block_leaks,
        create_literal_table(documents.sparkSession, [], _LEAK_SCHEMA),
    )


def _hash_benchmark_items(benchmark: DataFrame, settings: LeakSettings) -> DataFrame:
    """Return the ``item_id``, number of ``words`` and word ``hashes`` of each distinct item that is long enough."""

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = TokenizedTexts.of(get_texts(batch)).folded()
            hashes = to_list_array(words.hashes().view(np.int64), words.offsets)
            yield pa.record_batch(
                {"item_id": batch["item_id"], "words": words.lengths, "hashes": hashes}
            )

    items = benchmark.selectExpr("bigint(item_id) AS item_id", "text").distinct()
    hashed = items.mapInArrow(
        hash_words, "item_id bigint, words bigint, hashes array<bigint>"
    )
    return materialize(
        hashed.filter(col("words") >= max(1, settings.min_item_words)),
        "benchmark-items",
    )


def _build_index_blocks(benchmark: DataFrame, settings: LeakSettings) -> list[str]:
    """Build the index blocks on the executors and return their file URIs.

    Items are never split, so a block can exceed ``words_per_index`` by the remainder of its last item.
    """
    spark = benchmark.sparkSession
    folder = make_folder(spark, create_scratch_folder(spark, "benchmark-index"))
    bucket = pmod(xxhash64("item_id", "hashes"), _ITEM_BUCKETS)
    items = _hash_benchmark_items(benchmark, settings).withColumn("bucket", bucket)
    with_offsets = items.join(
        broadcast(bucket_offsets(items, [], "bucket", "words")), "bucket"
    )
    running_window = (
        Window.partitionBy("bucket")
        .orderBy("item_id", "hashes")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    word_offset = (
        col("rows_before") + F.sum("words").over(running_window) - col("words")
    )
    blocks = with_offsets.select(
        "item_id",
        "hashes",
        (word_offset / settings.words_per_index).cast("int").alias("shard"),
    )

    def write_block(block: pa.Table) -> pa.Table:
        return pa.table({"address": [_write_index_block(folder, block, settings)]})

    num_shards = shard_count(
        items.agg(F.sum("words")).first()[0] or 0, settings.words_per_index
    )
    uris = [
        uri
        for (uri,) in group_by_shard(blocks, num_shards)
        .applyInArrow(write_block, "address string")
        .collect()
    ]
    distribute_shards(spark, uris)
    return uris


def _write_index_block(folder: str, block: pa.Table, settings: LeakSettings) -> str:
    hashes, offsets = flatten(block["hashes"])
    items = np.split(hashes.view(np.uint64), offsets[1:-1])
    window_indexes = list(_build_window_indexes(items, settings))
    arrays = {
        "ids": block["item_id"].fill_null(0).to_numpy(),
        "null_ids": block["item_id"].is_null().to_numpy().view(np.uint8),
        "hashes": hashes.view(np.uint64),
        "offsets": offsets,
        "sizes": np.array([index.size for index in window_indexes]),
        **{
            f"pair_{name}": array
            for name, array in _build_bigram_index(items, settings)._asdict().items()
        },
    }
    for index in window_indexes:
        arrays |= {
            f"{name}_{index.size}": np.ravel(value)
            for name, value in index._asdict().items()
        }
    return write_arrays(folder, arrays)


def _load_window_indexes(block: dict[str, np.ndarray]) -> Iterator[_WindowIndex]:
    for size in block["sizes"].tolist():
        _, edits, items, offsets, *per_walk = (
            block[f"{name}_{size}"] for name in _WindowIndex._fields
        )
        keys, windows = (
            array.reshape(-1, len(items) * KEYS_PER_WALK) for array in per_walk
        )
        yield _WindowIndex(size, edits.item(), items, offsets, keys, windows)


def _search_index_block(
    texts: DataFrame, uri: str, settings: LeakSettings
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = mmap_arrays(uri)
        item_ids = pa.array(block["ids"], mask=block["null_ids"].view(bool))
        item_hashes = np.split(block["hashes"], block["offsets"][1:-1])
        window_indexes = list(_load_window_indexes(block))
        bigram_index = _BigramIndex(
            *(block[f"pair_{name}"] for name in _BigramIndex._fields)
        )
        bigram_filter = np.zeros(1 << _PAIR_FILTER_BITS, bool)
        bigram_filter[bigram_index.keys >> 32] = True
        for batch in split_batches(batches):
            words = TokenizedTexts.of(get_texts(batch)).folded()
            hashes = words.hashes()
            cumulative_hits = lengths_to_offsets(
                bigram_filter[_bigram_filter_slots(hashes)]
            )
            candidates = [
                _find_lsh_candidates(words, hashes, cumulative_hits, index)
                for index in window_indexes
            ]
            candidates.append(
                _find_boundary_candidates(words, hashes, bigram_filter, bigram_index)
            )
            verified = _verify_candidates(
                np.concatenate(candidates), words, hashes, item_hashes, settings
            )
            text_idx, item_idx, *metrics = (
                np.array(list(verified), np.int64).reshape(-1, 5).T
            )
            columns = [
                batch["doc_id"].take(text_idx),
                batch["row_key"].take(text_idx),
                item_ids.take(item_idx),
                *metrics,
            ]
            yield pa.record_batch(
                columns, names=[column.split()[0] for column in _LEAK_SCHEMA.split(",")]
            )

    return texts.mapInArrow(search_partition, _LEAK_SCHEMA)


def _build_window_indexes(
    items: list[np.ndarray], settings: LeakSettings
) -> Iterator[_WindowIndex]:
    """Split each item into windows and yield one LSH index per window size.

    By the pigeonhole principle, at least one of an item's n non-overlapping windows has at most 1/n of the edits.
    """
    by_size = defaultdict(list)
    for i, hashes in enumerate(items):
        size = max(size for size in _WINDOW_SIZES if size <= len(hashes))
        edits = settings.allowed_edits(len(hashes)) // (len(hashes) // size)
        by_size[size] += [
            (i, offset, edits)
            for offset in (*range(0, len(hashes) - size, size), len(hashes) - size)
        ]
    for size, entries in sorted(by_size.items()):
        item_idx, offsets, edits = np.array(entries).T
        windows = np.stack(
            [items[i][offset : offset + size] for i, offset in zip(item_idx, offsets)]
        )
        num_walks = walks_for_recall(size, int(edits.max()), settings.recall)
        keys = np.stack([lsh_keys(windows, walk).ravel() for walk in range(num_walks)])
        order = np.argsort(keys).astype(np.int32)
        yield _WindowIndex(
            size,
            int(edits.max()),
            item_idx,
            offsets,
            np.sort(keys),
            order // KEYS_PER_WALK,
        )


def _find_lsh_candidates(
    words: TokenizedTexts,
    hashes: np.ndarray,
    cumulative_hits: np.ndarray,
    index: _WindowIndex,
) -> np.ndarray:
    """Return (text index, item index, expected item start in ``hashes``) rows for windows with an LSH collision."""
    size = index.size
    # Each edit changes at most two of a window's bigrams.
    bigram_hits = (
        cumulative_hits[size - 1 :]
        - cumulative_hits[: max(0, len(cumulative_hits) - size + 1)]
    )
    starts = np.flatnonzero(bigram_hits[: len(hashes)] >= size - 1 - 2 * index.edits)
    text_idx = np.searchsorted(words.offsets, starts, "right") - 1
    in_bounds = np.flatnonzero(starts + size <= words.offsets[text_idx + 1])

    candidates = [np.empty((0, 3), np.int64)]
    for low, high in pairwise(
        [*range(0, len(in_bounds), _EMBED_BATCH_WORDS // size), len(in_bounds)]
    ):
        batch_starts = starts[in_bounds[low:high]]
        batch_text_idx = text_idx[in_bounds[low:high]]
        windows = hashes[batch_starts[:, None] + np.arange(size)]
        hits = []
        for walk, (keys, window_ids) in enumerate(zip(index.keys, index.windows)):
            query_keys = lsh_keys(windows, walk).ravel()
            first = np.searchsorted(keys, query_keys)
            matched = np.flatnonzero(keys.take(first, mode="clip") == query_keys)
            counts = (
                np.searchsorted(keys, query_keys[matched], "right") - first[matched]
            )
            hits.append(
                np.repeat(matched // KEYS_PER_WALK, counts) << 32
                | window_ids[concat_ranges(first[matched], counts)]
            )
        query_idx, window_id = np.divmod(np.unique(np.concatenate(hits)), 1 << 32)
        candidates.append(
            np.column_stack(
                [
                    batch_text_idx[query_idx],
                    index.items[window_id],
                    batch_starts[query_idx] - index.offsets[window_id],
                ]
            )
        )
    return np.concatenate(candidates)


def _build_bigram_index(
    items: list[np.ndarray], settings: LeakSettings
) -> _BigramIndex:
    lengths, max_edits = np.array(
        [(len(item), settings.allowed_edits(len(item))) for item in items]
    ).T
    slots = [np.unique(_bigram_filter_slots(item)) for item in items]
    item_idx = np.repeat(
        np.arange(len(items)), [len(item_slots) for item_slots in slots]
    )
    keys = np.concatenate(slots) << 32 | (lengths + max_edits - 1)[item_idx]
    order = np.argsort(keys)
    return _BigramIndex(
        keys[order], item_idx[order], lengths, lengths - 1 - 2 * max_edits
    )


def _find_boundary_candidates(
    words: TokenizedTexts,
    hashes: np.ndarray,
    bigram_filter: np.ndarray,
    index: _BigramIndex,
) -> np.ndarray:
    """Return candidates at both ends of each text whose boundaries share enough bigrams with an item.

    Rows have the same layout as those of ``_find_lsh_candidates``.
    """
    slots = _bigram_filter_slots(hashes)
    positions = np.flatnonzero(bigram_filter[slots])
    hit_texts = np.searchsorted(words.offsets, positions, "right") - 1
    # Distance in bigrams to the nearest text boundary, or -1 if the bigram spans two texts.
    distances = np.minimum(
        positions - words.offsets[hit_texts],
        words.offsets[hit_texts + 1] - positions - 2,
    )
    near_boundary = np.flatnonzero(
        (distances >= 0) & (distances < (index.keys & 2**32 - 1).max(initial=0))
    )
    hit_texts = hit_texts[near_boundary]
    query_slots = slots[positions[near_boundary]]
    first = np.searchsorted(
        index.keys, query_slots << 32 | distances[near_boundary], "right"
    )
    counts = np.searchsorted(index.keys, query_slots + 1 << 32) - first

    # If an item allows enough edits that a copy may share no bigrams with it, compare it against every text.
    candidates = [
        (
            np.flatnonzero(words.lengths)[:, None] << 32
            | np.flatnonzero(index.needed <= 0)
        ).ravel()
    ]
    text_hit_offsets = lengths_to_offsets(counts)[np.repeat(*find_runs(hit_texts))]
    for start, length in zip(*find_runs(text_hit_offsets // _PAIR_BATCH_SIZE)):
        batch = slice(start, start + length)
        hits = (
            np.repeat(hit_texts[batch], counts[batch]) << 32
            | index.items[concat_ranges(first[batch], counts[batch])]
        )
        hits, shared_counts = np.unique(hits, return_counts=True)
        candidates.append(hits[shared_counts >= index.needed[hits & 2**32 - 1]])
    text_idx, item_idx = np.divmod(np.concatenate(candidates), 1 << 32)
    starts = (
        words.offsets[text_idx],
        words.offsets[text_idx + 1] - index.lengths[item_idx],
    )
    return np.concatenate(
        [np.column_stack([text_idx, item_idx, start]) for start in starts]
    )


def _verify_candidates(
    candidates: np.ndarray,
    words: TokenizedTexts,
    hashes: np.ndarray,
    items: list[np.ndarray],
    settings: LeakSettings,
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (text index, item index, item length, edit distance, end offset) for each confirmed leak.

    Overlapping candidate regions are merged so that no word is compared against the same item twice.
    """
    for (text_idx, item_idx), hits in groupby(
        sorted(candidates.tolist()), key=lambda hit: hit[:2]
    ):
        pattern, text_start, text_end = (
            items[item_idx].tolist(),
            words.offsets[text_idx],
            words.offsets[text_idx + 1],
        )
        max_edits = settings.allowed_edits(len(pattern))
        regions: list[list[int]] = []
        for _, _, start in hits:
            low, high = max(text_start, start - 2 * max_edits), min(
                text_end, start + len(pattern) + 2 * max_edits
            )
            if regions and low <= regions[-1][1]:
                regions[-1][1] = high
            else:
                regions.append([low, high])
        matches = (
            (infix_distance(pattern, hashes[low:high].tolist()), low)
            for low, high in regions
        )
        distance, end = min(
            (distance, low + end - text_start) for (distance, end), low in matches
        )
        if distance <= max_edits:
            yield text_idx, item_idx, len(pattern), distance, end


def _bigram_filter_slots(hashes: np.ndarray) -> np.ndarray:
    """Hash each bigram to a filter slot. The rare false positives only let extra windows pass the prefilter."""
    return (hashes[:-1] >> np.uint64(32) ^ hashes[1:]).view(np.int64) & (
        1 << _PAIR_FILTER_BITS
    ) - 1
