"""Interpolated modified Kneser-Ney language model, trained with Spark and scored from memory-mapped hash arrays.

Smoothing follows Chen and Goodman, "An empirical study of smoothing techniques for language modeling", 1998.
No pruning is applied. Each n-gram order takes one shuffle: a task aggregates a shard of n-grams, writes it as a sorted
hash array, and emits the statistics for the next lower order. N-grams are partitioned by the hash of all their words
and every statistic is additive, so frequent words and contexts do not cause partition skew.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from panelmill.llm.arrays import hash_rows, mix_hash64, find_runs
from panelmill.llm.blocks import (
    BLOCK_SCHEMA,
    make_block_batch,
    group_by_shard,
    partition_records,
    unpack_blocks,
    materialize_and_clean_shuffle,
    shard_count,
)
from panelmill.llm.hash_arrays import MappedTable, distribute_shards, write_shard
from panelmill.llm.texts import (
    TokenizedTexts,
    split_batches,
    hash_strings,
    prepare_output_schema,
    total_text_bytes,
    get_texts,
)
from panelmill.sources.files import join_path, make_folder, read_text, write_text
from panelmill.sources.scratch import create_scratch_folder

SCORE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double, perplexity double"

# Token ids. Frequent words get low ids, which take fewer bits to shuffle.
_START, _UNKNOWN, _FIRST_WORD = 0, 1, 2

# An n-gram below the highest order stores its own count plus four context statistics over the n-grams that extend it:
# the sum of all counts, the sum of counts above 1, the number with count 2, and the number with a count above 2.
_NUM_STATISTICS = 5

# Discounts for counts 1, 2 and 3+, used when the corpus is too small or too uniform to estimate them.
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]

# Pseudocount for add-k smoothing of the unigram baseline.
_BASE_PSEUDOCOUNT = 0.1

# Reserved shard id that carries the manifest entries of written files through later shuffles.
_MANIFEST_SHARD = -1

# A corpus has far fewer distinct words than n-grams.
_VOCABULARY_SHARD_RATIO = 4


@dataclass(frozen=True)
class NgramModel:
    """Shard addresses and global statistics of a trained model. ``tables`` and ``discounts`` list unigrams first."""

    vocabulary: list[str | None]
    tables: list[list[str | None]]
    discounts: list[list[float]]
    empty_context: list[int]
    train_tokens: int
    distinct_tokens: int


def train_ngram_model(
    documents: DataFrame,
    order: int = 3,
    folder: str | None = None,
    shard_bytes: int = 4 << 20,
) -> NgramModel:
    """Count all n-grams in the documents and write the model to ``folder``.

    ``folder`` must be new and accessible to every executor. It defaults to a scratch folder.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Initial contexts are padded
    with start tokens. Null texts are treated as empty, and rows are not deduplicated. Only the ``text`` column is
    read. Empty input produces a model that maps every token to the unknown token.
    """
    if order < 2:
        raise ValueError("order must be at least 2.")
    spark = documents.sparkSession
    texts = documents.select("text")
    folder = make_folder(spark, folder or create_scratch_folder(spark, "ngram-model"))
    num_shards = shard_count(total_text_bytes(texts), shard_bytes)
    num_vocabulary_shards = shard_count(num_shards, _VOCABULARY_SHARD_RATIO)
    vocabulary_manifest = _collect_manifest(
        _count_words(texts, num_vocabulary_shards, folder)
    )
    vocabulary = _addresses(vocabulary_manifest, num_vocabulary_shards)
    distribute_shards(spark, vocabulary)

    blocks = _count_highest_order(texts, vocabulary, order, num_shards)
    for ngram_order in range(order, 0, -1):
        blocks = _write_ngram_order(
            blocks, ngram_order, ngram_order == order, num_shards, folder
        )
    manifest = _collect_manifest(blocks)
    entries_by_order = [
        [entry for entry in manifest if entry["length"] == n]
        for n in range(1, order + 1)
    ]
    model = NgramModel(
        vocabulary,
        [_addresses(entries, num_shards) for entries in entries_by_order],
        [
            estimate_discounts(*_sum_manifest_field(entries, "seen_times", 4))
            for entries in entries_by_order
        ],
        _sum_manifest_field(entries_by_order[0], "as_extensions", _NUM_STATISTICS - 1),
        *_sum_manifest_field(vocabulary_manifest, "tokens", 2),
    )
    write_text(spark, join_path(folder, "model.json"), json.dumps(asdict(model)))
    return model


def load_ngram_model(spark: SparkSession, folder: str) -> NgramModel:
    """Load the model that ``train_ngram_model`` wrote to ``folder``."""
    return NgramModel(**json.loads(read_text(spark, join_path(folder, "model.json"))))


def score_documents(documents: DataFrame, model: NgramModel) -> DataFrame:
    """Append the ``SCORE_SCHEMA`` columns to the documents, without a shuffle or broadcast.

    ``score`` is the log10 probability of the full text including its end token, and ``perplexity`` is per token.
    ``base_score`` is the log10 probability under an add-0.1 unigram model, and ``n_known`` counts the tokens seen in
    training. Out-of-vocabulary words map to a single unknown token. A null or empty text contains only the end token.
    Rows are scored independently.
    """
    distribute_shards(
        documents.sparkSession, [*model.vocabulary, *chain.from_iterable(model.tables)]
    )
    documents, schema = prepare_output_schema(documents, SCORE_SCHEMA)
    base_total = model.train_tokens + _BASE_PSEUDOCOUNT * (model.distinct_tokens + 1)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = MappedTable(model.vocabulary, 2)
        tables = [
            *(MappedTable(table, _NUM_STATISTICS) for table in model.tables[:-1]),
            MappedTable(model.tables[-1], 1),
        ]
        for batch in split_batches(batches):
            tokens = _tokenize(batch)
            word_ids, counts = _lookup_vocabulary(tokens, vocabulary)
            word_metrics = (
                np.sign(counts),
                np.log10((counts + _BASE_PSEUDOCOUNT) / base_total),
            )
            log_probabilities = np.log10(
                _token_probabilities(tokens, word_ids, tables, model)
            )
            token_metrics = (
                *(values.take(tokens.ids) for values in word_metrics),
                log_probabilities,
            )
            num_known, base_scores, scores = (
                np.add.reduceat(values, tokens.offsets[:-1]) for values in token_metrics
            )
            score_columns = [
                tokens.lengths,
                num_known,
                base_scores,
                scores,
                10 ** (-scores / tokens.lengths),
            ]
            yield pa.record_batch([*batch.columns, *score_columns], names=schema.names)

    return documents.mapInArrow(score_batches, schema)


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Estimate the discounts for counts 1, 2 and 3+ from the number of n-grams of one order with counts 1 to 4."""
    if not (n1 and n2 and n3):
        return _FALLBACK_DISCOUNTS
    scale = n1 / (n1 + 2 * n2)
    discounts = [
        1 - 2 * scale * n2 / n1,
        2 - 3 * scale * n3 / n2,
        3 - 4 * scale * n4 / n3,
    ]
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _tokenize(rows: pa.RecordBatch) -> TokenizedTexts:
    """Split each text into words and append the end token, which is a space so it cannot collide with a word."""
    words = TokenizedTexts.of(pc.ascii_lower(get_texts(rows)))
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([" "], words.vocabulary.type)]
    )
    ids = np.insert(words.ids, words.offsets[1:], len(words.vocabulary))
    return TokenizedTexts(
        vocabulary, ids, words.offsets + np.arange(len(words.offsets))
    )


def _lookup_vocabulary(
    tokens: TokenizedTexts, vocabulary: MappedTable
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary id and training count of each distinct word in ``tokens``."""
    ids, counts = vocabulary.find(hash_strings(tokens.vocabulary))
    return np.where(counts > 0, ids, _UNKNOWN), counts


def _build_ngrams(
    token_ids: np.ndarray, tokens: TokenizedTexts, order: int
) -> list[np.ndarray]:
    """Return the n-gram ending at each token, with one column per position."""
    columns = [token_ids]
    while len(columns) < order:
        columns.insert(0, _lag_tokens(columns[0], tokens, _START))
    return columns


def _token_probabilities(
    tokens: TokenizedTexts,
    word_ids: np.ndarray,
    tables: list[MappedTable],
    model: NgramModel,
) -> np.ndarray:
    """Compute each token's probability, interpolating from the uniform distribution up to the highest order.

    Unigram probabilities are computed once per distinct word. At higher orders, the n-gram ending at a token is the
    next token's context, so its hash and weights are reused.
    """
    hashes = hash_rows([word_ids])
    probability = np.full(len(hashes), 1 / (model.distinct_tokens + 1))
    weights = _context_weights(model.empty_context, model.discounts[0])
    for ngram_order, table in enumerate(tables[:-1], start=1):
        statistics = table.find(hashes)
        _interpolate(
            probability, statistics[0], *weights, model.discounts[ngram_order - 1]
        )
        context = [
            hashes,
            *_context_weights(statistics[1:], model.discounts[ngram_order]),
        ]
        if ngram_order == 1:
            probability, *context = (
                values.take(tokens.ids) for values in (probability, *context)
            )
        start_hash = hash_rows(np.full((ngram_order, 1), _START))
        start_context = [
            start_hash,
            *_context_weights(table.find(start_hash)[1:], model.discounts[ngram_order]),
        ]
        hashes, *weights = (
            _lag_tokens(values, tokens, default)
            for values, default in zip(context, start_context)
        )
        del statistics, context
        hashes = mix_hash64(hashes ^ word_ids.astype(np.uint64).take(tokens.ids))
    _interpolate(probability, tables[-1].find(hashes)[0], *weights, model.discounts[-1])
    return probability


def _lag_tokens(
    values: np.ndarray, tokens: TokenizedTexts, default: np.ndarray | int
) -> np.ndarray:
    """Lag ``values`` by one token within each text, using ``default`` for the first token."""
    shifted = np.roll(values, 1)
    shifted[tokens.offsets[:-1]] = default
    return shifted


def _context_weights(
    statistics: np.ndarray | list[int], discounts: list[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a context's total count and the mass discounted for the lower order, given its four statistics."""
    total, repeated_total, n2, n3_plus = statistics
    return (
        total,
        discounts[0] * (total - repeated_total)
        + discounts[1] * n2
        + discounts[2] * n3_plus,
    )


def _interpolate(
    probability: np.ndarray,
    count: np.ndarray,
    total: np.ndarray,
    backoff_mass: np.ndarray,
    discounts: list[float],
) -> None:
    """Interpolate ``probability`` with the next higher order, in place. Unseen contexts keep the lower-order value."""
    discounted_count = count - np.array([0, *discounts]).take(np.minimum(count, 3))
    np.divide(
        discounted_count + backoff_mass * probability,
        total,
        out=probability,
        where=total > 0,
    )


def _count_words(texts: DataFrame, num_shards: int, folder: str) -> DataFrame:
    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tokens in map(_tokenize, split_batches(batches)):
            counts = np.bincount(tokens.ids)
            hashes = hash_strings(tokens.vocabulary)[counts > 0]
            counts = counts[counts > 0]
            order = np.argsort(hashes)
            yield partition_records(
                hashes[order], num_shards, [hashes[order], counts[order]]
            )

    def write_vocabulary_shard(blocks: pa.Table) -> pa.Table:
        hashes, counts = unpack_blocks(blocks, 2)
        hashes, _, (counts,) = _sum_by_hash(hashes.view(np.uint64), [], [counts])
        ids = (
            np.argsort(np.argsort(-counts, kind="stable")) * num_shards
            + blocks["shard"][0].as_py()
            + _FIRST_WORD
        )
        address = write_shard(folder, hashes, np.stack([ids, counts]), stored_bits=64)
        return pa.table(
            _make_manifest_entry(
                blocks, address, tokens=[int(counts.sum()), len(hashes)]
            )
        )

    return group_by_shard(
        texts.mapInArrow(compute_partial_counts, BLOCK_SCHEMA), num_shards
    ).applyInArrow(write_vocabulary_shard, BLOCK_SCHEMA)


def _count_highest_order(
    texts: DataFrame, vocabulary: list[str | None], order: int, num_shards: int
) -> DataFrame:
    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        table = MappedTable(vocabulary, 2)
        for tokens in map(_tokenize, split_batches(batches)):
            word_ids, _ = _lookup_vocabulary(tokens, table)
            token_ids = _downcast(word_ids).take(tokens.ids)
            yield _aggregate_and_partition(
                _build_ngrams(token_ids, tokens, order),
                [np.ones(len(token_ids), np.int8)],
                num_shards,
            )

    return texts.mapInArrow(compute_partial_counts, BLOCK_SCHEMA)


def _write_ngram_order(
    blocks: DataFrame,
    ngram_order: int,
    is_highest_order: bool,
    num_shards: int,
    folder: str,
) -> DataFrame:
    """Aggregate and write one n-gram order. Return all manifest entries so far and the next lower order's blocks."""

    def write_ngram_shard(rows: pa.Table) -> pa.Table:
        if rows["shard"][0].as_py() == _MANIFEST_SHARD:
            return rows
        records = unpack_blocks(
            rows, ngram_order + (1 if is_highest_order else _NUM_STATISTICS)
        )
        hashes, words, statistics = _sum_by_hash(
            hash_rows(records[:ngram_order]),
            records[:ngram_order],
            records[ngram_order:],
        )
        del records
        count = statistics[0]
        manifest_entry = _make_manifest_entry(
            rows,
            write_shard(folder, hashes, np.stack(statistics), stored_bits=32),
            length=ngram_order,
            seen_times=[int((count == frequency).sum()) for frequency in (1, 2, 3, 4)],
            as_extensions=[
                int(column.sum()) for column in _extension_statistics(count)
            ],
        )
        lower_order_blocks = _lower_order_statistics(
            [word[count > 0] for word in words],
            count[count > 0],
            is_highest_order,
            num_shards,
        )
        return pa.Table.from_batches(
            [manifest_entry, *(lower_order_blocks if ngram_order > 1 else ())]
        )

    return group_by_shard(blocks, num_shards).applyInArrow(
        write_ngram_shard, BLOCK_SCHEMA
    )


def _lower_order_statistics(
    words: list[np.ndarray], count: np.ndarray, is_highest_order: bool, num_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield the contributions of distinct n-grams to their suffix and context statistics.

    A suffix uses its continuation count (the number of distinct preceding words), except at the start of a text,
    where nothing precedes it and the raw count is used. At the highest order, an (n-1)-gram occurs as a context as
    often as it occurs as a suffix, so its context total is emitted on the suffix record. This avoids a second record
    for singletons, which are the vast majority of n-grams.
    """
    continuation_counts = np.where(words[1] == _START, count, 1)
    yield _aggregate_and_partition(
        words[1:],
        [continuation_counts, count if is_highest_order else None, None, None, None],
        num_shards,
    )
    total, *repeat_statistics = _extension_statistics(count)
    if is_highest_order:
        total = np.where(words[-2] == _START, total, 0)
    needs_context_record = (total > 0) | (count > 1)
    statistics = [
        None,
        *(column[needs_context_record] for column in (total, *repeat_statistics)),
    ]
    yield _aggregate_and_partition(
        [word[needs_context_record] for word in words[:-1]], statistics, num_shards
    )


def _extension_statistics(count: np.ndarray) -> list[np.ndarray]:
    return [count, np.where(count > 1, count, 0), count == 2, count > 2]


def _aggregate_and_partition(
    words: list[np.ndarray], statistics: list[np.ndarray | None], num_shards: int
) -> pa.RecordBatch:
    """Sum the statistics by n-gram and hash-partition the result. A None column is treated as all zeros.

    Both steps share one sort: by the first word, which compresses best, then by the hash scaled to a fraction. If
    rounding gives two n-grams the same sort key, each may be emitted as several partial sums. These are merged after
    the shuffle like any other partial sums.
    """
    hashes = hash_rows(words)
    hashes, words, sums = _sum_runs(
        np.argsort(words[0] + hashes / 2.0**64), hashes, words, statistics
    )
    return partition_records(hashes, num_shards, [*words, *sums])


def _sum_by_hash(
    hashes: np.ndarray, keys, values
) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Group by hash and return the sorted distinct hashes, their key columns and their summed value columns."""
    return _sum_runs(np.argsort(hashes), hashes, keys, values)


def _sum_runs(
    order: np.ndarray, hashes: np.ndarray, keys, values
) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Reorder the rows by ``order`` and return the hash, key columns and sums for each run of equal hashes."""
    hashes = hashes.take(order)
    starts, _ = find_runs(hashes)
    hashes = hashes.take(starts)
    first_indices = order.take(starts)

    def sum_column(column: np.ndarray | None) -> np.ndarray:
        if column is None:
            return np.zeros(len(starts), np.int8)
        return _downcast(
            np.add.reduceat(_downcast(column).take(order), starts, dtype=np.int64)
        )

    return (
        hashes,
        [_downcast(column).take(first_indices) for column in keys],
        [sum_column(column) for column in values],
    )


def _downcast(column: np.ndarray) -> np.ndarray:
    """Cast non-negative ids or counts to the smallest signed type that fits, which makes reordering faster."""
    return column.astype(
        np.min_scalar_type(-1 - int(column.max(initial=0))), copy=False
    )


def _make_manifest_entry(blocks: pa.Table, address: str, **metadata) -> pa.RecordBatch:
    entry = {"shard": blocks["shard"][0].as_py(), "address": address, **metadata}
    return make_block_batch([_MANIFEST_SHARD], [json.dumps(entry).encode()])


def _collect_manifest(blocks: DataFrame) -> list[dict]:
    """Run the job and collect its manifest, which has one small entry per written file."""
    return [
        json.loads(row.block)
        for row in materialize_and_clean_shuffle(blocks, "receipts").collect()
    ]


def _addresses(manifest: list[dict], num_shards: int) -> list[str | None]:
    address_by_shard = {entry["shard"]: entry["address"] for entry in manifest}
    return [address_by_shard.get(shard) for shard in range(num_shards)]


def _sum_manifest_field(manifest: list[dict], field: str, width: int) -> list[int]:
    return [sum(entry[field][i] for entry in manifest) for i in range(width)]
