from __future__ import annotations

import random
import re
from hashlib import sha256

import duckdb
import pytest
from pyspark.sql.functions import create_map, lit

from panelmill.llm.queries import repeated_passages
from panelmill.llm.substring_dedup import remove_repeated_passages
from panelmill.plans.statements import load_sql
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    words_of,
)
from tests.support import to_multiset, data_folder, executed_plan


def brute_force_dedup(rows: list[tuple], width: int) -> list[tuple]:
    """Return each row's ID, word count, removed word count and kept text by indexing each n-gram's first occurrence."""
    tokenized = [
        (doc_id, float("inf") if doc_id is None else doc_id, words_of(text))
        for doc_id, text in rows
    ]
    first_seen: dict[tuple, tuple] = {}
    for _, rank, words in tokenized:
        for start in range(len(words) - width + 1):
            ngram = tuple(words[start : start + width])
            first_seen[ngram] = min(first_seen.get(ngram, (rank, start)), (rank, start))
    results = []
    for doc_id, rank, words in tokenized:
        starts = [
            s
            for s in range(len(words) - width + 1)
            if first_seen[tuple(words[s : s + width])] < (rank, s)
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                " ".join(w for i, w in enumerate(words) if i not in removed),
            )
        )
    return results


def collect_dedup_results(deduped_df) -> list[tuple]:
    return [
        (row.doc_id, row.n_words, row.n_removed, " ".join(words_of(row.kept_text)))
        for row in deduped_df.collect()
    ]


@pytest.mark.parametrize("width", [1, 6, 20])
def test_dedup_handles_overlapping_periodic_and_edge_case_texts_across_shards(
    large_scale, width
):
    rng = random.Random(width)
    shared_words = generate_text(1, 200).split()
    rows = [
        (doc_id, generate_text(doc_id, rng.randrange(80), ["a", "b", "c"]))
        for doc_id in range(60)
    ]
    for doc_id in range(60, 120):
        start = rng.randrange(150)
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 9)}\n{' '.join(shared_words[start : start + rng.randrange(70)])}\tend",
            )
        )
    rows += [
        (120, "la " * 500),
        (121, "la di " * 90),
        (None, " ".join(shared_words)),
        *edge_case_rows(),
    ]
    rng.shuffle(rows)
    deduped_df = remove_repeated_passages(
        create_documents_df(large_scale, rows).repartition(5), width, shard_bytes=10_000
    )
    assert to_multiset(collect_dedup_results(deduped_df)) == to_multiset(
        brute_force_dedup(rows, width)
    )


def test_dedup_handles_skewed_ids_and_passages(large_scale):
    rows = [
        (0, generate_text(0, 50)),
        *[
            (7, f"{generate_text(n % 40 + 1, 25)} {generate_text(0, 50)}")
            for n in range(300)
        ],
    ]
    deduped_df = remove_repeated_passages(
        create_documents_df(large_scale, rows), shard_bytes=5000
    )
    assert to_multiset(collect_dedup_results(deduped_df)) == to_multiset(
        brute_force_dedup(rows, 20)
    )
    assert not re.search(
        r"hashpartitioning\(shard#\d+, \d+\)", executed_plan(deduped_df)
    )


def test_dedup_handles_many_distinct_texts_with_null_ids(large_scale):
    rows = [
        (None, f"{generate_text(n, n % 7)} {generate_text(1000 + n % 50, 30)}")
        for n in range(400)
    ]
    deduped_df = remove_repeated_passages(
        create_documents_df(large_scale, rows), shard_bytes=5000
    )
    assert to_multiset(collect_dedup_results(deduped_df)) == to_multiset(
        brute_force_dedup(rows, 20)
    )


def test_dedup_reports_spans_and_preserves_whitespace_and_extra_columns(spark):
    rows = [(1, "a b c"), (2, " x\ty\n\na  b c\nz\n"), (3, "q r\na b c \n"), (4, None)]
    conflicting_columns = {
        name: lit("mine")
        for name in ("rank", "shard", "document", "join_salt", "N_WORDS", "odd.name")
    }
    conflicting_columns["count"] = create_map(lit("kind"), lit("mine"))
    actual = (
        remove_repeated_passages(
            create_documents_df(spark, rows).withColumns(conflicting_columns), 3
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept_text for row in actual] == ["a b c", " x\ty\n\nz\n", "q r", None]
    assert [list(map(tuple, row.removed_spans)) for row in actual] == [
        [],
        [(2, 5)],
        [(2, 5)],
        [],
    ]
    assert [row.n_words for row in actual] == [3, 6, 5, 0]
    assert {
        (row["rank"], row.shard, row.document, row["odd.name"]) for row in actual
    } == {("mine",) * 4}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force_and_reference_sql(spark):
    expected = brute_force_dedup(
        read_sample_rows("sf0.01", "documents", "doc_id", "text"), 20
    )
    digests = [
        (*fields, sha256(kept_text.encode()).hexdigest())
        for *fields, kept_text in expected
    ]
    assert to_multiset(repeated_passages(spark, data_folder("sf0.01"))) == to_multiset(
        digests
    )
    with duckdb.connect() as connection:
        connection.read_parquet(
            f"{data_folder('sf0.01')}/documents.parquet"
        ).create_view("documents")
        assert to_multiset(
            connection.sql(load_sql("repeated_passages")).fetchall()
        ) == to_multiset(digests)
