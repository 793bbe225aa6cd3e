from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from panelmill.llm.decontamination import LeakSettings, drop_contaminated, find_leaks
from panelmill.llm.edit_distance import infix_distance, walks_for_recall
from panelmill.llm.queries import benchmark_leaks
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import to_multiset, data_folder


def reference_substring_edit_distance(pattern: list, text: list) -> tuple[int, int]:
    """Return the minimum substring edit distance and its earliest end position, using dynamic programming."""
    row = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_word != text_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row), row.index(min(row))


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([[], ["other"], ["extra", words[pos]]])
    return " ".join(words)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=80),
)
def test_bit_vector_edit_distance_matches_reference(pattern, text):
    assert infix_distance(pattern, text) == reference_substring_edit_distance(
        pattern, text
    )


def test_walk_count_increases_with_edits_and_recall():
    assert (
        1
        == walks_for_recall(30, 0, 0.99)
        < walks_for_recall(30, 2, 0.99)
        < walks_for_recall(30, 7, 0.99)
    )
    assert walks_for_recall(30, 7, 0.5) < walks_for_recall(30, 7, 0.99)


@pytest.mark.parametrize("words_per_index", [1000, 250_000])
def test_meets_recall_target_at_edit_limit_with_exact_distances(spark, words_per_index):
    rng = random.Random(4)
    items = [
        (n, generate_text(n, length))
        for n, length in enumerate([*range(5, 65), 130, 300])
    ]
    rows, expected = [], set()
    for doc_id in range(500):
        item_id, text = items[doc_id % len(items)]
        max_edits = len(text.split()) // 5
        edited_text = apply_random_edits(
            text, max_edits * (3 if doc_id % 5 == 0 else 1), rng
        )
        prefix = generate_text(doc_id + 100, rng.randrange(3) * 9)
        suffix = generate_text(doc_id + 900, doc_id % 3 * 9)
        rows.append((doc_id, f"{prefix} {edited_text} {suffix}"))
        distance, end = reference_substring_edit_distance(
            text.split(), rows[-1][1].split()
        )
        if distance <= max_edits:
            expected.add((doc_id, item_id, len(text.split()), distance, end))
    leak_settings = LeakSettings(words_per_index=words_per_index)
    actual = set(
        to_multiset(
            find_leaks(
                create_documents_df(spark, rows),
                create_documents_df(spark, items, "item_id"),
                leak_settings,
            )
        )
    )
    assert actual <= expected
    assert 400 <= len(expected) < 500 and len(actual) >= 0.98 * len(expected)


@pytest.mark.parametrize(("before", "after"), [(0, 0), (200, 0), (0, 200)])
def test_detects_items_with_deletions_as_full_text_prefix_or_suffix(
    spark, before, after
):
    rng = random.Random(5)
    items = [
        (n, generate_text(n, length))
        for n, length in enumerate([5, 6, 10, 15, 24, 30, 50, 59, 130])
    ]
    rows, expected = [], []
    for item_id, text in items:
        words = text.split()
        for num_deleted in range(1, len(words) // 5 + 1):
            sampled_words = [
                words[pos]
                for pos in sorted(
                    rng.sample(range(len(words)), len(words) - num_deleted)
                )
            ]
            for variant in (sampled_words, words[num_deleted:], words[:-num_deleted]):
                doc_words = [
                    *generate_text(100, before).split(),
                    *variant,
                    *generate_text(101, after).split(),
                ]
                expected.append(
                    (
                        len(rows),
                        item_id,
                        len(words),
                        *reference_substring_edit_distance(words, doc_words),
                    )
                )
                rows.append((len(rows), " ".join(doc_words)))
    docs_df = create_documents_df(spark, rows)
    benchmark_df = create_documents_df(spark, items, "item_id")
    actual = find_leaks(docs_df, benchmark_df).collect()
    assert len(actual) == len(expected) and to_multiset(actual) == to_multiset(expected)
    assert drop_contaminated(docs_df, benchmark_df).count() == 0


def test_detects_short_match_with_no_shared_bigrams(spark):
    docs_df = create_documents_df(spark, [(1, "a c e"), (2, "a e"), (3, "")])
    benchmark_df = create_documents_df(spark, [(7, "a b c d e")], "item_id")
    assert to_multiset(
        find_leaks(docs_df, benchmark_df, LeakSettings(edit_rate=0.4))
    ) == to_multiset([(1, 7, 5, 2, 3)])


def test_handles_edge_cases_and_ignores_case_and_punctuation(large_scale):
    item = generate_text(1, 30)
    items = [
        (1, item),
        (1, item),
        (None, generate_text(2, 8)),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    benchmark_df = create_documents_df(large_scale, items, "item_id")
    contaminated_rows = [
        (1, item.upper().replace(" ", ",\n- ")),
        (2, item),
        (2, item),
        (None, item),
        (8999, generate_text(2, 8)),
    ]
    contaminated_rows.append((3, f"{generate_text(3, 50_000)} {item}"))
    partial_matches = [(4, item[:60]), (5, item[60:])]
    docs_df = create_documents_df(
        large_scale, [*contaminated_rows, *partial_matches, *edge_case_rows()]
    ).withColumn("row_key", lit("mine"))
    leaks_df = find_leaks(docs_df, benchmark_df).select(
        "doc_id", "item_id", "edit_distance"
    )
    assert to_multiset(leaks_df) == to_multiset(
        [(1, 1, 0), (2, 1, 0), (2, 1, 0), (None, 1, 0), (8999, None, 0), (3, 1, 0)]
    )
    assert to_multiset(drop_contaminated(docs_df, benchmark_df)) == to_multiset(
        (*row, "mine") for row in [*partial_matches, *edge_case_rows()]
    )


def test_indexes_items_in_blocks_without_collecting_them_to_driver(spark, monkeypatch):
    rows = [(n, generate_text(n, 20)) for n in range(100)]
    docs_df = create_documents_df(spark, rows)
    benchmark_df = create_documents_df(spark, rows, "item_id")
    original_collect = type(benchmark_df).collect
    collected_counts = []

    def spy_collect(df):
        result = original_collect(df)
        collected_counts.append(len(result))
        return result

    with monkeypatch.context() as patch:
        for action in ("collect", "toLocalIterator", "toArrow", "toPandas"):
            patch.setattr(type(benchmark_df), action, spy_collect)
        leaks_df = find_leaks(docs_df, benchmark_df, LeakSettings(words_per_index=500))
    assert max(collected_counts) == 100 * 20 // 500
    assert to_multiset(leaks_df) == to_multiset((n, n, 20, 0, 20) for n in range(100))


def test_finds_no_leaks_for_empty_null_or_short_input(spark):
    benchmark_df = create_documents_df(spark, [(1, generate_text(1, 20))], "item_id")
    assert find_leaks(create_documents_df(spark, []), benchmark_df).collect() == []
    assert (
        find_leaks(
            create_documents_df(spark, [(1, None), (2, "one")]), benchmark_df
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            create_documents_df(spark, [(1, "one")]), benchmark_df.limit(0)
        ).count()
        == 1
    )


def test_query_finds_all_exact_matches_without_false_positives(spark):
    texts = dict(read_sample_rows("sf0.01", "documents", "doc_id", "text"))
    items = dict(read_sample_rows("sf0.01", "benchmark", "item_id", "text"))
    leaks = benchmark_leaks(spark, data_folder("sf0.01")).collect()
    verbatim = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    }
    assert verbatim and verbatim <= {leak[:2] for leak in leaks}
    for leak in leaks:
        item_words, doc_words = (
            re.sub(r"[^\w\s]", "", raw.lower()).split()
            for raw in (items[leak.item_id], texts[leak.doc_id])
        )
        assert (
            reference_substring_edit_distance(item_words, doc_words)[0]
            == leak.edit_distance
            <= len(item_words) / 5
        )
