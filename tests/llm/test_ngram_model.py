from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from panelmill.llm import hash_arrays, ngram_model
from panelmill.llm.blocks import unpack_blocks
from panelmill.llm.ngram_model import (
    estimate_discounts,
    load_ngram_model,
    score_documents,
    train_ngram_model,
)
from panelmill.llm.queries import language_model_scores
from tests.llm.corpora import (
    VOCABULARY,
    ascii_lower,
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    words_of,
)
from tests.support import data_folder

START, END = 0, 1


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter()
            for ngram, count in self.counts[length + 1].items():
                self.counts[length][ngram[1:]] += count if ngram[1] == START else 1
        self.discounts = {}
        self.totals = Counter()
        self.freed = defaultdict(float)
        for length, counts in self.counts.items():
            count_of_counts = Counter(counts.values())
            self.discounts[length] = [
                0,
                *estimate_discounts(
                    *(count_of_counts[count] for count in (1, 2, 3, 4))
                ),
            ]
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[length][min(count, 3)]

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [START] * (self.order - 1) + words_of(ascii_lower(text)) + [END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        backoff_prob = self.probability(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        context = ngram[:-1]
        if not self.totals[context]:
            return backoff_prob
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + self.freed[context] * backoff_prob
        ) / self.totals[context]

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


def test_discounts_use_closed_form_or_fall_back_to_defaults():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx([0.5, 1.4, 2.0])
    assert (
        estimate_discounts(5, 0, 0, 0)
        == estimate_discounts(10, 1, 100, 1)
        == [0.5, 1.0, 1.5]
    )


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_normalized_reference_model(large_scale, tmp_path, order):
    skewed_vocab = [
        word for rank, word in enumerate(VOCABULARY, 1) for _ in range(90 // rank)
    ]
    train_rows = [
        *((n, generate_text(n % 150, n % 70, skewed_vocab)) for n in range(200)),
        *edge_case_rows(),
    ]
    eval_rows = [
        *train_rows,
        (1, "never SEEN bad"),
        (2, generate_text(777, 300, skewed_vocab).upper()),
    ]
    reference = ReferenceKneserNeyModel([text for _, text in train_rows], order)
    for ngram in reference.grams(eval_rows[-2][1]) + reference.grams(train_rows[9][1]):
        next_words = [*(word for (word,) in reference.counts[1]), "unknown"]
        assert sum(
            reference.probability((*ngram[:-1], word)) for word in next_words
        ) == pytest.approx(1)

    train_ngram_model(
        create_documents_df(large_scale, train_rows).repartition(3),
        order,
        str(tmp_path / "a b"),
        shard_bytes=20_000,
    )
    model = load_ngram_model(large_scale, str(tmp_path / "a b"))
    rows = score_documents(
        create_documents_df(large_scale, eval_rows).withColumn("score", lit("mine")),
        model,
    ).collect()
    assert [(row.doc_id, row.text) for row in rows] == eval_rows
    assert [row.score for row in rows] == pytest.approx(
        [reference.score(text) for _, text in eval_rows], rel=1e-9
    )
    assert [row.perplexity for row in rows] == pytest.approx(
        [10 ** (-row.score / row.n_tokens) for row in rows]
    )


def test_unigram_lookups_are_deduplicated_and_context_resets_per_document(
    spark, monkeypatch
):
    texts = [None, "a b c " * 1000, "", " \n", "b a", "b a", None, "c"]
    docs_df = create_documents_df(spark, [(1, text) for text in texts])
    model = train_ngram_model(docs_df)
    reference = ReferenceKneserNeyModel(texts, 3)
    original_find = hash_arrays.MappedTable.find
    lookup_counts = []

    def spy_find(table, hashes):
        lookup_counts.append(len(hashes))
        return original_find(table, hashes)

    # Run the mapInArrow function in this process so its lookups can be counted.
    monkeypatch.setattr(hash_arrays.MappedTable, "find", spy_find)
    monkeypatch.setattr(type(docs_df), "mapInArrow", lambda df, func, schema: func)
    texts += ["unseen a b unseen"]
    (scored_batch,) = score_documents(docs_df, model)(
        [pa.record_batch({"doc_id": [1] * len(texts), "text": texts})]
    )
    assert scored_batch["score"].to_pylist() == pytest.approx(
        [reference.score(text) for text in texts], rel=1e-9
    )
    assert sum(lookup_counts) < 2.1 * sum(scored_batch["n_tokens"].to_pylist())


@pytest.mark.parametrize("first_id", [0, 2**60])
def test_ngram_aggregation_sorts_once_and_preserves_counts_on_ties(
    monkeypatch, first_id
):
    word_ids = list(np.random.default_rng(1).integers(0, 6, (3, 5000)) + first_id)
    original_argsort, sort_keys = np.argsort, []
    monkeypatch.setattr(
        np,
        "argsort",
        lambda keys, **kwargs: sort_keys.append(keys)
        or original_argsort(keys, **kwargs),
    )
    records = unpack_blocks(
        pa.table(
            ngram_model._aggregate_and_partition(word_ids, [np.ones(5000, np.int64)], 4)
        ),
        4,
    )
    counts = Counter()
    for *ngram, count in records.T.tolist():
        counts[tuple(ngram)] += count
    assert counts == Counter(zip(*word_ids))
    assert first_id or records.shape[1] == len(counts)
    assert sum(keys.itemsize == 8 for keys in sort_keys) == 1


@pytest.mark.parametrize(
    ("largest", "size"),
    [(0, 1), (127, 1), (128, 2), (2**15, 4), (2**31 - 1, 4), (2**61 + 1, 8)],
)
def test_sum_by_hash_downcasts_without_overflow(largest, size):
    column = np.array([largest, 0, largest, largest])
    _, (ids,), (sums,) = ngram_model._sum_by_hash(
        np.array([7, 9, 7, 7], np.uint64), [column], [column]
    )
    assert np.stack([ids, sums]).tolist() == [[largest, 0], [3 * largest, 0]]
    assert ids.itemsize == size


def test_model_on_unmounted_storage_is_fetched_by_spark(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(hash_arrays, "_is_mounted", lambda uri: False)
    docs_df = create_documents_df(spark, [(1, generate_text(1, 300))])
    score = (
        score_documents(docs_df, train_ngram_model(docs_df, folder=str(tmp_path)))
        .first()
        .score
    )
    assert score == pytest.approx(
        ReferenceKneserNeyModel([generate_text(1, 300)], 3).score(generate_text(1, 300))
    )


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    model = train_ngram_model(create_documents_df(spark, []))
    assert tuple(
        score_documents(create_documents_df(spark, [(1, "a b")]), model).first()
    ) == (1, "a b", 3, 0, 0.0, 0.0, 1.0)
    assert score_documents(create_documents_df(spark, []), model).collect() == []


def test_query_returns_exact_counts_and_beats_baseline_on_held_out_documents(spark):
    texts = dict(read_sample_rows("sf0.01", "documents", "doc_id", "text"))
    tokens = {
        doc_id: [*words_of(ascii_lower(text)), END] for doc_id, text in texts.items()
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token for doc_id in texts.keys() - held_out_ids for token in tokens[doc_id]
    )
    total_tokens = counts.total()
    rows = language_model_scores(spark, data_folder("sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        token_counts = [counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(token_counts),
            sum(map(bool, token_counts)),
            total_tokens,
        )
        smoothed_probs = [
            (count + 0.1) / (total_tokens + 0.1 * (len(counts) + 1))
            for count in token_counts
        ]
        assert row.base_score == pytest.approx(sum(map(math.log10, smoothed_probs)))
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
