"""Exact substring deduplication using sharded Aho-Corasick automata.

1. **Find duplicates.** Hash every sliding window of words and shuffle by hash. Adjacent windows that duplicate the
   same earlier text form a repeated passage, which is covered by phrases of one window each.
2. **Build per-shard automata.** Extract each phrase from its earlier occurrence and send it to the shards whose
   documents may repeat it. Automaton size is therefore bounded by the shard's own text, regardless of corpus size or
   phrase frequency.
3. **Scan all documents** with their shard's automaton to find every occurrence of every phrase.

Matches are verified word by word before removal. A 64-bit hash collision can therefore cause a missed duplicate, but
never the removal of a unique window.
"""

from __future__ import annotations

from collections.abc import Iterator, Set
from itertools import batched, chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from panelmill.llm.arrays import (
    to_list_array,
    hash_windows,
    mix_hash64,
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
from panelmill.llm.texts import (
    TokenizedTexts,
    to_utf8_bytes,
    split_batches,
    prepare_output_schema,
    total_text_bytes,
    get_texts,
)
from panelmill.operators.skew import SALT_COLUMN, hot_keys, skew_join, with_salt

_ADDED_SCHEMA = "kept_text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: bigint, end: bigint>>"

# The automaton scans a node's edges linearly, so each word is mapped to one letter of a small alphabet.
_ALPHABET_SIZE = 16
_MATCH_BATCH_SIZE = 50_000


def remove_repeated_passages(
    documents: DataFrame, window_words: int = 20, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every window of ``window_words`` words that duplicates a window starting earlier in the input.

    Windows are ordered by ``doc_id``, then by position. Words are split on ASCII whitespace and compared without
    normalization. Returns the documents with ``kept_text``, ``n_words``, ``n_removed`` and ``removed_spans``
    (zero-based word positions, end exclusive). Whitespace in the remaining text is preserved.

    Null text has no words and stays null. Null ids sort last. Windows with the same id and position are tied and
    don't remove each other, so duplicate rows all get the same result.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1.")
    documents, schema = prepare_output_schema(documents, _ADDED_SCHEMA)
    num_shards = shard_count(total_text_bytes(documents), shard_bytes)
    ranked_df = _assign_identities(documents)
    texts_df = ranked_df.select("rank", "identity", "document.text")
    duplicates_df = materialize_and_clean_shuffle(
        _find_repeated_windows(texts_df, window_words, num_shards), "repeats"
    )
    skewed_keys = hot_keys(ranked_df, "identity")
    phrases_df = materialize_and_clean_shuffle(
        _extract_phrases(texts_df, duplicates_df, window_words, skewed_keys), "phrases"
    )

    shard_expr = f"int(pmod(xxhash64(identity, {SALT_COLUMN}), {num_shards})) AS shard"
    phrase_keys_df = (
        with_salt(duplicates_df, "identity", copy=skewed_keys)
        .selectExpr(shard_expr, "source", "source_start")
        .distinct()
    )
    shard_phrases_df = skew_join(
        phrase_keys_df,
        phrases_df,
        ["source", "source_start"],
        skewed_like=duplicates_df,
    )
    shard_documents_df = with_salt(
        ranked_df, "identity", scatter=skewed_keys
    ).selectExpr(shard_expr, "rank", "document")

    def deduplicate_shard(rows: pa.Table, phrases: pa.Table) -> pa.Table:
        document = rows["document"].combine_chunks()
        added_columns = _remove_phrases(
            rows["rank"].to_numpy(), document.field("text"), phrases, window_words
        )
        return pa.table([*document.flatten(), *added_columns], names=schema.names)

    return (
        group_by_shard(shard_documents_df, num_shards)
        .cogroup(group_by_shard(shard_phrases_df, num_shards))
        .applyInArrow(deduplicate_shard, schema)
    )


def _assign_identities(documents: DataFrame) -> DataFrame:
    """Return each ``document`` with an id-based sort key ``rank`` and an ``identity`` shared only by its duplicates.

    The identity equals the rank, XORed with a hash of the text in the rare case that several rows share that rank.
    """
    ranked_df = documents.selectExpr(
        f"coalesce(bigint(doc_id), {2**63 - 1}L) AS rank", "struct(*) AS document"
    )
    duplicate_ranks_df = materialize_and_clean_shuffle(
        ranked_df.groupBy("rank").count().filter("count > 1"), "shared-ids"
    )
    identity_expr = (
        "rank ^ if(count IS NULL, 0L, xxhash64(rank, document.text)) AS identity"
    )
    return skew_join(ranked_df, duplicate_ranks_df, "rank", "left").selectExpr(
        "rank", identity_expr, "document"
    )


def _find_repeated_windows(
    texts_df: DataFrame, width: int, num_shards: int
) -> DataFrame:
    """Map each ``identity`` to the earlier windows (``source`` identity, ``source_start``) covering its duplicate text.

    Each chunk emits every distinct hash once. Duplicates within a chunk are matched map-side, flagged as ``paired``
    and passed through the cross-chunk stage.
    """

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_id, chunk in enumerate(
            split_batches(batches), TaskContext.get().partitionId() << 32
        ):
            words = TokenizedTexts.of(get_texts(chunk))
            starts = words.window_starts(width)
            text_idx = words.text_numbers()[starts]
            rank = chunk["rank"].to_numpy()
            identity = chunk["identity"].to_numpy()
            hashes = hash_windows(words.hashes(), width)[starts]
            first_windows, pairs = _pair_with_first_occurrence(
                hashes,
                rank[text_idx],
                starts - words.offsets[text_idx],
                (rank ^ identity)[text_idx],
            )
            covering_windows = _select_covering_windows(pairs, width)
            passthrough = partition_records(
                mix_hash64(np.full(covering_windows.shape[1], chunk_id)),
                num_shards,
                covering_windows,
            )
            for is_paired, blocks in (
                (False, partition_records(first_windows[0], num_shards, first_windows)),
                (True, passthrough),
            ):
                yield blocks.append_column("paired", pa.repeat(is_paired, len(blocks)))

    def pair_across_chunks(blocks: pa.Table) -> pa.Table:
        _, pairs = _pair_with_first_occurrence(
            *unpack_blocks(blocks.filter(pc.invert(blocks["paired"])), 4)
        )
        passthrough = blocks.filter(blocks["paired"]).select(["shard", "block"])
        matched = pa.table(partition_records(mix_hash64(pairs[0]), num_shards, pairs))
        return pa.concat_tables([passthrough.cast(matched.schema), matched])

    def select_source_windows(blocks: pa.Table) -> pa.Table:
        identity, _, source, source_start = _select_covering_windows(
            unpack_blocks(blocks, 4), width
        )
        covering_windows = pa.table(
            {"identity": identity, "source": source, "source_start": source_start}
        )
        return covering_windows.group_by(
            covering_windows.column_names, use_threads=False
        ).aggregate([])

    by_hash = group_by_shard(
        texts_df.mapInArrow(hash_chunks, f"{BLOCK_SCHEMA}, paired boolean"), num_shards
    )
    by_document = group_by_shard(
        by_hash.applyInArrow(pair_across_chunks, BLOCK_SCHEMA), num_shards
    )
    return by_document.applyInArrow(
        select_source_windows, "identity bigint, source bigint, source_start bigint"
    )


def _pair_with_first_occurrence(
    hashes: np.ndarray,
    ranks: np.ndarray,
    starts: np.ndarray,
    identity_deltas: np.ndarray,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the first window per hash, and (identity, start, source, source_start) linking each later window to it.

    ``identity_deltas`` is ``rank ^ identity``. It is almost always 0, so its shuffle cost is negligible.
    """
    order = np.argsort(hashes)
    run_starts, counts = find_runs(hashes[order])
    duplicate_positions = np.flatnonzero(np.repeat(counts > 1, counts))
    tied = order[duplicate_positions]
    order[duplicate_positions] = tied[
        np.lexsort((identity_deltas[tied], starts[tied], ranks[tied], hashes[tied]))
    ]
    first_idx = order[run_starts]
    identities = ranks ^ identity_deltas
    window_idx = order[duplicate_positions]
    source_idx = np.repeat(first_idx[counts > 1], counts[counts > 1])
    is_later = (ranks[window_idx] > ranks[source_idx]) | (
        starts[window_idx] > starts[source_idx]
    )
    pairs = np.stack(
        [
            identities[window_idx],
            starts[window_idx],
            identities[source_idx],
            starts[source_idx],
        ]
    )[:, is_later]
    return [
        column[first_idx] for column in (hashes, ranks, starts, identity_deltas)
    ], pairs[:, find_runs(*pairs)[0]]


def _select_covering_windows(pairs: np.ndarray, width: int) -> np.ndarray:
    """Reduce each run of consecutive windows with consecutive sources to a minimal subset covering the same words."""
    pairs = pairs[:, np.lexsort(pairs[1::-1])]
    identity, start, source, source_start = pairs
    _, run_lengths = find_runs(
        identity, start - np.arange(len(start)), source, source_start - start
    )
    offset_in_run = concat_ranges(0, run_lengths)
    return pairs[
        :,
        (offset_in_run % width == 0)
        | (offset_in_run == np.repeat(run_lengths - 1, run_lengths)),
    ]


def _extract_phrases(
    texts_df: DataFrame, duplicates_df: DataFrame, width: int, skewed_keys: Set
) -> DataFrame:
    """Look up the ``phrase`` and ``rank`` for each ``source`` and ``source_start``.

    The set of start positions collected per source is bounded by that document's word count.
    """

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            words = TokenizedTexts.of(get_texts(chunk))
            text_idx = np.repeat(np.arange(len(chunk)), chunk["starts"].value_lengths())
            starts = chunk["starts"].flatten().to_numpy()
            in_bounds = starts + width <= words.lengths[text_idx]
            text_idx = text_idx[in_bounds]
            starts = starts[in_bounds]
            phrase_words = words.vocabulary.take(
                words.ids[
                    concat_ranges(
                        words.offsets[text_idx] + starts, np.full(len(text_idx), width)
                    )
                ]
            )
            phrases = pc.binary_join(
                to_list_array(phrase_words, np.arange(len(text_idx) + 1) * width), " "
            )
            locations = (
                chunk.select(["source", "rank"])
                .take(text_idx)
                .append_column("source_start", pa.array(starts))
            )
            yield locations.append_column("phrase", phrases)

    starts_df = duplicates_df.groupBy("source").agg(
        collect_set("source_start").alias("starts")
    )
    sources_df = skew_join(
        texts_df.withColumnRenamed("identity", "source"),
        starts_df,
        "source",
        skewed_like=skewed_keys,
    )
    return sources_df.mapInArrow(
        extract_from_batches,
        "source bigint, rank bigint, source_start bigint, phrase string",
    ).distinct()


def _remove_phrases(
    ranks: np.ndarray, texts: pa.Array, phrases: pa.Table, width: int
) -> list[pa.Array]:
    """Remove later occurrences of ``phrases`` from one shard's texts and return the ``_ADDED_SCHEMA`` columns."""
    phrases = phrases.sort_by([("rank", "ascending"), ("source_start", "ascending")])
    tokenized = TokenizedTexts.of(
        pa.concat_arrays([texts.fill_null(""), phrases["phrase"].combine_chunks()])
    )
    offsets = tokenized.offsets[: len(texts) + 1]
    word_ids = tokenized.ids[: offsets[-1]]
    patterns = tokenized.ids[offsets[-1] :].reshape(-1, width)
    positions, phrase_idx = _find_occurrences(word_ids, patterns)

    text_idx = np.searchsorted(offsets, positions, "right") - 1
    start = positions - offsets[text_idx]
    source_rank = phrases["rank"].to_numpy()[phrase_idx]
    is_later = np.where(
        ranks[text_idx] == source_rank,
        start > phrases["source_start"].to_numpy()[phrase_idx],
        ranks[text_idx] > source_rank,
    )
    is_duplicate = is_later & (positions + width <= offsets[text_idx + 1])
    text_idx = text_idx[is_duplicate]
    start = start[is_duplicate]

    run_starts, run_lengths = find_runs(
        text_idx, np.cumsum(np.diff(start, prepend=0) > width)
    )
    text_idx, start, end = (
        text_idx[run_starts],
        start[run_starts],
        start[run_starts + run_lengths - 1] + width,
    )
    span_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    output_texts = to_utf8_bytes(texts)
    for row in np.unique(text_idx):
        row_spans = slice(span_offsets[row], span_offsets[row + 1])
        output_texts[row] = _remove_word_spans(
            output_texts[row], start[row_spans], end[row_spans]
        )
    return [
        pa.array(output_texts, pa.binary()).cast(pa.string()),
        pa.array(np.diff(offsets)),
        pa.array(np.bincount(text_idx, end - start, len(texts)).astype(np.int64)),
        to_list_array(
            pa.StructArray.from_arrays([start, end], ["start", "end"]), span_offsets
        ),
    ]


def _find_occurrences(word_ids: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """Return the sorted start positions of all matches in ``word_ids``, each with its first matching pattern index."""
    verified_matches = [np.empty((2, 0), np.int64)]
    if not len(patterns):
        return verified_matches[0]
    width = patterns.shape[1]
    encoded_patterns = _encode_as_letters(patterns.ravel())
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    # Different patterns can encode to the same key, so chain the collisions in a linked list.
    next_pattern = np.full(len(patterns), -1)
    for pattern_idx in reversed(range(len(patterns))):
        key = encoded_patterns[pattern_idx * width : (pattern_idx + 1) * width]
        next_pattern[pattern_idx] = automaton.get(key, -1)
        automaton.add_word(key, pattern_idx)
    automaton.make_automaton()

    for matches in batched(
        automaton.iter(_encode_as_letters(word_ids)), _MATCH_BATCH_SIZE
    ):
        candidates = np.fromiter(chain.from_iterable(matches), np.int64).reshape(
            -1, 2
        ).T - [[width - 1], [0]]
        while candidates.size:
            positions, pattern_idx = candidates
            is_match = (
                word_ids[positions[:, None] + np.arange(width)] == patterns[pattern_idx]
            ).all(axis=1)
            verified_matches.append(candidates[:, is_match])
            candidates = np.stack([positions, next_pattern[pattern_idx]])[
                :, ~is_match & (next_pattern[pattern_idx] >= 0)
            ]
    occurrences = np.concatenate(verified_matches, axis=1)
    return occurrences[:, np.argsort(occurrences[0])]


def _encode_as_letters(word_ids: np.ndarray) -> str:
    return (
        (word_ids % _ALPHABET_SIZE + ord("a"))
        .astype(np.uint8)
        .tobytes()
        .decode("ascii")
    )


def _remove_word_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove word spans and their trailing whitespace. A span that ends the text also loses its leading whitespace."""
    characters = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (characters == ord(" ")) | (
        (characters >= ord("\t")) & (characters <= ord("\r"))
    )
    word_offsets = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )
    remaining_text = b"".join(
        text[start:end]
        for start, end in zip(
            [0, *word_offsets[ends]], [*word_offsets[starts], len(text)]
        )
    )
    return (
        remaining_text.rstrip()
        if word_offsets[ends[-1]] == len(text)
        else remaining_text
    )
