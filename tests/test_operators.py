"""Tests comparing the operators with brute-force reference implementations on generated data."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import batched, groupby, product
from math import ceil

import numpy as np
import pytest
from hypothesis import HealthCheck, Phase, example, given, settings
from hypothesis import strategies as st

from panelmill.operators import spelling
from panelmill.operators.clustering import k_means
from panelmill.operators.graph import connected_components
from panelmill.operators.groups import (
    group_mode,
    latest_with_ties,
    sorted_string_agg,
    top_one_per_group,
)
from panelmill.operators.ordering import exact_quantiles, global_row_number
from panelmill.operators.pivot import (
    coerce_types,
    count_pivot,
    collect_pivot_values,
    with_dense_counts,
)
from panelmill.operators.sets import find_missing_pairs, set_fingerprints
from panelmill.operators.timelines import (
    find_consecutive_day_ranges,
    asof_join_next_event,
    sessionize,
    build_state_periods,
)
from panelmill.sources.literals import create_literal_table
from tests.brute_force import components, edit_distance
from tests.support import at, to_multiset

# Each example runs Spark jobs, so limit the number of examples and disable shrinking.
few_examples = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)

KEYS = st.integers(0, 2)
TEXTS = st.sampled_from([None, "", "a", "B", "é", "～", "📱"])
TIMES = st.integers(0, 40).map(
    lambda steps: at("2022-03-25") + timedelta(hours=3 * steps)
)


def rows_strategy(*columns):
    return st.lists(st.tuples(*columns), min_size=30, max_size=80)


def nulls_first(value):
    return value is not None, value


@few_examples
@given(
    rows_strategy(
        KEYS,
        st.integers(-30, 30).map(lambda steps: steps * 10_800),
        st.sampled_from([1, 2, 3, None]),
    )
)
@example(
    [(0, second, second % 5) for second in range(0, 300_000, 21_600)]
    + [(1, 86_399, 1), (1, 107_999, 1)]
)
@example(
    [
        (0, 64_800, 1),
        (0, 86_400, 1),
        (1, 64_799, 1),
        (1, 86_400, 1),
        (2, 86_399, 1),
        (2, 108_000, 1),
    ]
)
def test_sessionize_matches_sequential_scan(large_scale, rows):
    max_gap, sessions = 21_600, []
    for key, second, item in sorted(rows, key=lambda row: row[:2]):
        if (
            not sessions
            or sessions[-1][0] != key
            or second - sessions[-1][1][-1] > max_gap
        ):
            sessions.append((key, [], set()))
        sessions[-1][1].append(second)
        sessions[-1][2].add(item)
    expected = [
        (key, seconds[0], seconds[-1], len(seconds), len(items - {None}))
        for key, seconds, items in sessions
    ]
    df = create_literal_table(large_scale, rows, "k int, t bigint, item int")
    assert to_multiset(sessionize(df, "k", "t", "item", max_gap)) == to_multiset(
        expected
    )


@few_examples
@given(
    st.dictionaries(
        st.tuples(KEYS, TIMES), st.sampled_from(["on", "on", "ON", None]), min_size=30
    )
)
def test_state_periods_match_sequential_scan(large_scale, changes):
    expected = []
    for key, rows in groupby(sorted(changes), key=lambda change: change[0]):
        starts = [
            (next(run)[1], state) for state, run in groupby(rows, key=changes.get)
        ]
        ends = [start for start, _ in starts[1:]] + [None]
        expected += [
            (key, start, end, state) for (start, state), end in zip(starts, ends)
        ]
    rows = [(*change, state) for change, state in changes.items()]
    df = create_literal_table(large_scale, rows, "k int, t timestamp_ntz, s string")
    assert to_multiset(build_state_periods(df, "k", "t", "s")) == to_multiset(expected)


@few_examples
@given(rows_strategy(KEYS, st.integers(-70, 70)))
@example([(0, day) for day in range(-130, 130)])
def test_consecutive_day_ranges_cover_each_distinct_day_once(large_scale, rows):
    days = {(key, date(1970, 1, 1) + timedelta(offset)) for key, offset in rows}
    ranges_df = find_consecutive_day_ranges(
        create_literal_table(large_scale, [*days, *days, (0, None)], "k int, d date"),
        "k",
        "d",
    )
    covered = [
        (key, start + timedelta(n))
        for key, start, length in ranges_df.collect()
        for n in range(length)
    ]
    assert to_multiset(covered) == to_multiset(days)


@few_examples
@given(
    rows_strategy(KEYS, TIMES),
    st.lists(st.tuples(KEYS, TIMES), min_size=5, max_size=12),
)
def test_asof_join_next_event_matches_brute_force(large_scale, starts, events):
    expected = {
        (
            key,
            start,
            min((t for k, t in events if k == key and t >= start), default=None),
        )
        for key, start in starts
    }
    starts_df = create_literal_table(
        large_scale,
        [*starts, (0, None), (None, starts[0][1])],
        "k int, asked timestamp_ntz",
    )
    events_df = create_literal_table(
        large_scale, [*events, (0, None)], "k int, answered timestamp_ntz"
    )
    assert to_multiset(
        asof_join_next_event(starts_df, events_df, ["k"], "asked", "answered")
    ) == to_multiset(expected)


@few_examples
@given(rows_strategy(TEXTS, st.integers(0, 200) | st.none()))
@example(
    [("full", item) for item in range(128)] + [(None, 63), ("", 64), ("none", None)]
)
@example([("no items", None)])
def test_missing_pairs_equal_cross_join_minus_existing_pairs(large_scale, pairs):
    all_pairs = set(
        product({group for group, _ in pairs}, {item for _, item in pairs} - {None})
    )
    df = create_literal_table(large_scale, pairs, "g string, item int")
    assert to_multiset(
        find_missing_pairs(df.select("g"), df.select("item"), df)
    ) == to_multiset(all_pairs - set(pairs))


@few_examples
@given(rows_strategy(TEXTS, TEXTS))
def test_group_aggregates_ignore_row_order_and_use_binary_collation(large_scale, rows):
    df = create_literal_table(large_scale, rows, "g string, v string").repartition(3)
    groups = defaultdict(list)
    for group, value in rows:
        groups[group].append(value)
    frequencies = {
        group: Counter(value for value in values if value is not None)
        for group, values in groups.items()
    }

    min_by_group = {
        group: min(values, key=nulls_first) for group, values in groups.items()
    }
    assert dict(top_one_per_group(df, ["g"], ["v"]).collect()) == min_by_group
    assert to_multiset(group_mode(df, ["g"], "v")) == to_multiset(
        (group, *min(counts.items(), key=lambda kv: (-kv[1], kv[0])))
        for group, counts in frequencies.items()
        if counts
    )
    assert dict(df.groupBy("g").agg(sorted_string_agg("v")).collect()) == {
        group: ", ".join(sorted("NA" if value is None else value for value in values))
        for group, values in groups.items()
    }


def test_latest_with_ties_keeps_duplicates_and_drops_null_keys_and_times(spark):
    rows = [
        ("a", 2, "x"),
        ("a", 2, "x"),
        ("a", 2, "y"),
        ("a", 1, "z"),
        ("b", None, "x"),
        (None, 5, "x"),
    ]
    latest_df = latest_with_ties(
        create_literal_table(spark, rows, "k string, t int, v string"), "k", "t"
    )
    assert to_multiset(latest_df) == {("a", 2, "x"): 2, ("a", 2, "y"): 1}


def test_global_row_number_is_consecutive_across_partitions(large_scale):
    session = large_scale.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    numbered_df, count = global_row_number(
        session.range(1000).selectExpr("id * 7919 % 1000 AS x"), ["x"], "place"
    )
    assert count == 1000
    assert to_multiset(numbered_df) == to_multiset((x, x + 1) for x in range(1000))


@few_examples
@given(
    rows_strategy(KEYS, st.integers(0, 20_000) | st.sampled_from([4095, 4096, None]))
)
@example([(0, value * 4096) for value in range(10)] + [(1, 7), (2, None)])
def test_exact_quantiles_match_sort_based_reference(large_scale, rows):
    histogram_df = create_literal_table(
        large_scale,
        [(*row, n) for row, n in Counter(rows).items()],
        "k int, v bigint, n bigint",
    )
    values = {
        key: sorted(v for k, v in rows if k == key and v is not None) for key, _ in rows
    }
    expected = [
        (key, *(v[ceil(len(v) * percent / 100) - 1] for percent in (50, 90)))
        for key, v in values.items()
        if v
    ]
    assert to_multiset(
        exact_quantiles(histogram_df, ["k"], "v", "n", {"median": 50, "high": 90})
    ) == to_multiset(expected)


def test_fingerprints_match_if_and_only_if_sets_are_equal(spark):
    sets = [
        [("a", 1), ("b", 2)],
        [("b", 2), ("a", 1), ("a", 1)],
        [("a", 2), ("b", 1)],
        [("a", 1)],
        [("a1", None)],
        [(None, 1)],
        [("", 1)],
        [("1", None)],
        [(None, None)],
    ]
    rows = [
        (key, *element) for key, elements in enumerate(sets) for element in elements
    ]
    df = create_literal_table(spark, rows, "k int, s string, n int")
    fingerprints = {
        row.k: row.fingerprint
        for row in set_fingerprints(df, "k", ["s", "n"]).collect()
    }
    assert fingerprints[0] == fingerprints[1]
    assert len(set(fingerprints.values())) == len(sets) - 1


def test_connected_components_on_path_star_and_random_edges(large_scale):
    rng = random.Random(1)
    chain = rng.sample(range(-200, 200), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((2**40, 1000 + n) for n in range(100)),
        (5000, 5000),
        (7, None),
    ]
    edges += [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(80)]
    nodes_by_label = defaultdict(set)
    edges_df = create_literal_table(large_scale, edges, "a bigint, b bigint")
    for node, label in connected_components(edges_df).collect():
        nodes_by_label[label].add(node)
    assert all(label in nodes for label, nodes in nodes_by_label.items())
    assert set(map(frozenset, nodes_by_label.values())) == components(
        (a, b) for a, b in edges if b not in (a, None)
    )


@pytest.mark.parametrize(
    ("bucket_entries", "frame"),
    [(16, "{}"), (1, "{}"), (2, "one_long_start_{}_middle_{}_end")],
)
def test_fuzzy_join_finds_nearest_entry_regardless_of_bucket_size(
    spark, monkeypatch, bucket_entries, frame
):
    monkeypatch.setattr(spelling, "BUCKET_ENTRIES", bucket_entries)
    rng = random.Random(2)
    num_fields = frame.count("{}")
    fragments = (
        "".join(rng.choices("abé📱", k=rng.randrange(9 // num_fields)))
        for _ in range(250 * num_fields)
    )
    texts = sorted({frame.format(*args) for args in batched(fragments, num_fields)})
    entries = list(enumerate(rng.sample(texts, 30)))
    nearest = {
        word: min((edit_distance(word, entry), rank) for rank, entry in entries)
        for word in texts
    }

    words_df = create_literal_table(spark, [(text,) for text in texts], "word string")
    matches_df = spelling.fuzzy_join(
        words_df,
        create_literal_table(spark, entries, "rank int, entry string"),
        ["rank"],
        2,
    )
    actual_df = top_one_per_group(
        matches_df.select("word", "distance", "rank"), ["word"], ["distance", "rank"]
    )
    assert to_multiset(actual_df) == to_multiset(
        (word, *best) for word, best in nearest.items() if best[0] <= 2
    )


def test_candidate_pairs_grow_linearly_for_long_names_with_common_prefix(spark):
    name_expr = "'household_income_before_taxes_question_' || left(md5(string(id)), 8)"
    for count in (5_000, 20_000):
        names_df = spark.range(count).selectExpr(name_expr)
        candidates_df = spelling.generate_candidate_pairs(
            names_df.toDF("word"), names_df.toDF("entry"), ["entry"], 2
        )
        assert count <= candidates_df.count() < 60 * count


def test_pivot_fills_zeros_skips_nulls_and_raises_on_too_many_values(spark):
    pairs = [("a", "x.1"), ("a", "x.1"), ("b", "z"), ("c", None), (None, "y`")]
    df = create_literal_table(spark, pairs, "k string, v string")
    assert collect_pivot_values(df, "v") == ["x.1", "y`", "z"]
    assert to_multiset(
        count_pivot(df, "k", "v", {"x.1": "x", "y`": "y"})
    ) == to_multiset([("a", 2, 0), ("b", 0, 0)])

    limited_session = spark.newSession()
    limited_session.conf.set("spark.sql.pivotMaxValues", "2")
    with pytest.raises(ValueError, match="over 2 values"):
        collect_pivot_values(limited_session.range(3), "id")


@pytest.mark.parametrize("listed", [[1, 2, 3, 7, 8, 30], [8, 9, 2, 1], [5], []])
def test_dense_counts_align_with_requested_dates_in_any_order(spark, listed):
    sparse_counts = [
        {},
        {1: 4},
        {30: 1, 2: 2, 8: 3},
        {day: day for day in range(1, 31)},
    ]
    rows = [
        ([{"day": date(2022, 6, day), "count": n} for day, n in counts.items()],)
        for counts in sparse_counts
    ]
    df = create_literal_table(
        spark, rows, "counts array<struct<day date, count bigint>>"
    )
    dense_df = with_dense_counts(df, "counts", [date(2022, 6, day) for day in listed])
    assert [row.counts for row in dense_df.collect()] == [
        [counts.get(day, 0) for day in listed] for counts in sparse_counts
    ]


def test_coerce_types_returns_only_strings_and_doubles(spark):
    df = create_literal_table(
        spark,
        [("7", 7, True, date(1970, 1, 3))],
        "text string, n int, flag boolean, day date",
    )
    assert coerce_types(df).collect() == [("7", 7.0, 1.0, 2.0)]


def test_k_means_handles_fewer_distinct_points_than_clusters(spark):
    points_df = create_literal_table(
        spark, [(1, 0.0), (2, 0.0), (3, 1.0)], "k int, x double"
    )
    result = k_means(points_df, "k", ["x"], 4)
    assert sorted(result.means.values()) == [[0.0], [1.0]]
    assert np.allclose([row.distance for row in result.points.collect()], 0)


def test_k_means_finds_small_clusters_in_imbalanced_data(spark):
    coordinate_expr = "if(id < 60, double(id % 3 = {}), xxhash64(id, {}) % 100 / 1e5D)"
    points_df = spark.range(300_000).selectExpr(
        "id", *(f"{coordinate_expr.format(n, n)} AS x{n}" for n in range(3))
    )
    result = k_means(points_df, "id", ["x0", "x1", "x2"], 4)
    assert result.converged and sorted(result.sizes.values()) == [20, 20, 20, 299_940]


def test_k_means_reports_non_convergence(spark, caplog):
    assert not k_means(
        spark.range(100).selectExpr("id", "sqrt(id) AS x"), "id", ["x"], 2, max_passes=1
    ).converged
    assert "did not converge" in caplog.text
