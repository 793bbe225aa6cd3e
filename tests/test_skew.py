"""Tests that skew handling distributes hot keys across tasks without changing results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import expr, monotonically_increasing_id

from panelmill.operators import skew
from panelmill.operators.groups import latest_with_ties, with_group_totals
from panelmill.operators.joins import (
    skew_left_join_with_counts,
    with_orphan_flag,
    skew_left_join,
    with_presence_flag,
    join_lookups,
)
from panelmill.operators.sizing import task_count
from panelmill.operators.sketches import find_heavy_hitters
from panelmill.operators.skew import (
    equi_join,
    hot_keys,
    find_hot_keys_per_column,
    replicate_rows,
    skew_join,
    with_salt,
)
from panelmill.sources.literals import create_literal_table
from tests.support import to_multiset, executed_plan, rows_per_task

NUM_ROWS = 60_000


@pytest.fixture
def many_tasks(large_scale):
    """Return a session with 16 shuffle partitions and AQE disabled so it cannot mask unhandled skew."""
    session = large_scale.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def create_skewed_df(session, hot_key: str):
    """Create a DataFrame in which a third of the rows are duplicates with the hot key."""
    return session.range(0, NUM_ROWS, 1, 32).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id % 5000) AS key", "1 AS value"
    )


def assert_balanced(df, expected_count: int) -> None:
    task_sizes = rows_per_task(df)
    assert sum(task_sizes) == expected_count
    assert max(task_sizes) < expected_count / 5


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_skew_join_distributes_hot_key(many_tasks, hot_key):
    names_df = many_tasks.range(5000).selectExpr("id AS key", "id AS name")
    assert (
        max(
            rows_per_task(
                create_skewed_df(many_tasks, hot_key).join(names_df, "key", "left")
            )
        )
        > NUM_ROWS / 3
    )
    assert_balanced(
        skew_join(create_skewed_df(many_tasks, hot_key), names_df, "key", "left"),
        NUM_ROWS,
    )


def test_skew_left_join_stays_balanced_through_lookup_joins(many_tasks, monkeypatch):
    monkeypatch.setattr(skew, "COPIES_PER_CHUNK", 100)
    base_df = many_tasks.range(5010).toDF("key")
    assert_balanced(
        skew_left_join(
            base_df, "key", [create_skewed_df(many_tasks, "7")], lookups=[base_df]
        ),
        NUM_ROWS + 10,
    )
    distinct_df = create_skewed_df(many_tasks, "7").withColumn(
        "value", monotonically_increasing_id()
    )
    assert_balanced(
        skew_left_join_with_counts(base_df, "key", [distinct_df], lookups=[base_df]),
        NUM_ROWS + 10,
    )


def test_small_file_with_millions_of_duplicates_is_preaggregated_and_balanced(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    duplicates_path = f"{tmp_path}/repeats"
    base_df = session.range(10**6).toDF("key").filter("key < 10")
    session.range(0, 4_000_000, 1, 1).selectExpr(
        "if(id < 10, id, 7) AS key", "1 AS value"
    ).write.save(duplicates_path)
    joined_df = skew_left_join(base_df, "key", [session.read.load(duplicates_path)])
    assert re.search(
        r"Join(?s:.*)HashAggregate.*count\(1\)(?s:.*)FileScan", executed_plan(joined_df)
    )
    assert_balanced(joined_df, 4_000_000)


def test_skew_left_join_keeps_rows_when_hot_keys_are_missing_from_right_side(
    large_scale,
):
    base_df = create_df_with_key_counts(large_scale, "a", absent=1, present=1)
    right_df = create_df_with_key_counts(large_scale, "b", present=9)
    present_hot_keys = skew.find_present_keys(
        right_df, "key", {"absent", "present", None}
    )
    joined_df = skew_left_join(
        base_df, "key", [right_df], hot=[frozenset(), present_hot_keys]
    )
    assert to_multiset(joined_df) == to_multiset(join_lookups(base_df, "key", right_df))


def test_task_count_is_max_of_shuffle_partitions_and_default_parallelism(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    assert task_count(session) == spark.sparkContext.defaultParallelism
    session.conf.unset("spark.sql.shuffle.partitions")
    assert task_count(session) == 200


def test_group_totals_and_latest_with_ties_distribute_hot_key(many_tasks):
    assert_balanced(
        with_group_totals(
            create_skewed_df(many_tasks, "NULL"), ["key"], expr("count(*) AS n")
        ),
        NUM_ROWS,
    )
    assert_balanced(
        latest_with_ties(create_skewed_df(many_tasks, "7"), "key", "value"), NUM_ROWS
    )


def test_replicate_rows_distributes_copies_across_tasks(many_tasks, monkeypatch):
    monkeypatch.setattr(skew, "COPIES_PER_CHUNK", 100)
    counts = {"once": 1, "one chunk": 100, "just over": 101, "flood": 30_000}
    replicated_df = replicate_rows(
        create_literal_table(many_tasks, counts.items(), "name string, copies bigint"),
        "copies",
    )
    assert dict(replicated_df.groupBy("name").count().collect()) == counts
    assert_balanced(replicated_df, sum(counts.values()))


def create_df_with_key_counts(session, value_col: str, **key_counts: int):
    """Create a DataFrame with the given row count per key, including duplicates. ``none`` denotes the null key."""
    rows = [
        (None if key == "none" else key, i % 7)
        for key, count in key_counts.items()
        for i in range(count)
    ]
    return create_literal_table(session, rows, f"key string, {value_col} int")


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(large_scale, how, null_safe):
    left_df = create_df_with_key_counts(
        large_scale, "a", hot=20, hot_alone=20, none=20, cold=2, cold_alone=1
    )
    right_df = create_df_with_key_counts(
        large_scale, "b", hot=2, none=2, cold=2, unused=1
    )
    salted_df = skew_join(left_df, right_df, "key", how, null_safe)
    assert "join_salt" in executed_plan(salted_df)
    assert to_multiset(salted_df) == to_multiset(
        equi_join(left_df, right_df, ["key"], how, null_safe)
    )


def test_skew_left_join_shuffles_each_table_once_and_matches_unsalted_join(many_tasks):
    base_df = create_df_with_key_counts(
        many_tasks,
        "a",
        in_base=40,
        none=40,
        everywhere=9,
        in_first=1,
        in_second=2,
        in_lists=1,
        cold=1,
    )
    first_df = create_df_with_key_counts(
        many_tasks,
        "b",
        in_first=40,
        none=40,
        everywhere=9,
        in_lists=9,
        in_base=1,
        unused=40,
    )
    second_df = create_df_with_key_counts(
        many_tasks, "c", in_second=40, everywhere=9, in_lists=9, cold=1
    )
    lookup_df = create_df_with_key_counts(
        many_tasks, "d", in_base=1, in_second=2, cold=1
    )
    enriched_df = skew_left_join(base_df, "key", [first_df, second_df], [lookup_df])
    assert to_multiset(enriched_df) == to_multiset(
        join_lookups(base_df, "key", first_df, second_df, lookup_df)
    )
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(key#\d+, join_salt",
                executed_plan(enriched_df),
            )
        )
        == 4
    )


def test_salts_are_deterministic_on_retry_regardless_of_row_order(large_scale):
    df = large_scale.range(0, 300, 1, 3).selectExpr("7 AS key", "id % 40 AS value")
    first_attempt_df, retry_df = (
        df.sortWithinPartitions("value", ascending=ascending)
        for ascending in (True, False)
    )
    assert to_multiset(with_salt(first_attempt_df, "key", scatter={7})) == to_multiset(
        with_salt(retry_df, "key", scatter={7})
    )


def test_skew_join_broadcasts_small_table_without_salting(spark):
    joined_df = skew_join(
        spark.range(10**9).toDF("key"), spark.range(10).toDF("key"), "key"
    )
    assert "BroadcastHashJoin" in executed_plan(joined_df)
    assert "salt" not in executed_plan(joined_df)


def test_hot_keys_returns_only_keys_that_would_overload_a_task(many_tasks):
    assert hot_keys(create_skewed_df(many_tasks, "7"), "key") == {7}
    assert hot_keys(create_skewed_df(many_tasks, "id"), "key") == set()
    assert hot_keys(create_skewed_df(many_tasks, "7").filter("key < 0"), "key") == set()
    assert find_hot_keys_per_column(
        create_skewed_df(many_tasks, "NULL"), "key", "value"
    ) == [{None}, {1}]


def test_hot_key_threshold_scales_with_partition_count(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8000")
    assert hot_keys(
        session.range(400_000).selectExpr("if(id < 100, -1, id) AS key"), "key"
    ) == {-1}


def test_heavy_hitters_stay_within_error_bound_at_high_cardinality(spark):
    df = spark.range(0, 400_000, 1, 7).selectExpr(
        "if(id < 8000, -1, if(id % 90 = 0, -2, id)) AS x"
    )
    heavy_hitters = {
        row.x: row
        for row in find_heavy_hitters(
            df, "x", min_share=0.01, max_error=0.001
        ).collect()
    }
    assert {value: row.total_rows for value, row in heavy_hitters.items()} == {
        -1: 400_000,
        -2: 400_000,
    }
    assert [
        heavy_hitters[-1].estimated_rows,
        heavy_hitters[-2].estimated_rows,
    ] == pytest.approx([8000, 4356], abs=400)


def test_skew_left_join_fans_out_rows_and_suffixes_conflicting_columns(spark):
    base_df = create_literal_table(spark, [("a",), ("b",), (None,)], "key string")
    first_df = create_literal_table(
        spark, [("a", 1), ("a", 1), (None, 9)], "key string, n int"
    )
    second_df = create_literal_table(spark, [("a", 2), ("a", 3)], "key string, n int")
    joined_df = skew_left_join(base_df, "key", [first_df, second_df])
    assert joined_df.columns == ["key", "n_x", "n_y"]
    assert to_multiset(joined_df) == {
        ("a", 1, 2): 2,
        ("a", 1, 3): 2,
        ("b", None, None): 1,
        (None, None, None): 1,
    }


def test_presence_flag_fans_out_rows_unless_deduplicated(spark):
    base_df, matches_df = (
        create_literal_table(spark, [(key,) for key in keys], "key string")
        for keys in ("ab", "aa")
    )
    assert to_multiset(with_presence_flag(base_df, matches_df, "key", "hit")) == {
        ("a", 1): 2,
        ("b", None): 1,
    }
    assert to_multiset(
        with_presence_flag(base_df, matches_df, "key", "hit", default=0, dedupe=True)
    ) == {("a", 1): 1, ("b", 0): 1}


@pytest.mark.parametrize("session", ["spark", "large_scale"])
def test_orphan_flag_preserves_duplicates_and_does_not_flag_nulls(request, session):
    session = request.getfixturevalue(session)
    df = create_literal_table(session, [(1,), (2,), (2,), (None,)], "key int")
    flagged_df = with_orphan_flag(
        df,
        "key",
        create_literal_table(session, [(1,), (1,), (None,)], "id int"),
        "dangles",
    )
    assert to_multiset(flagged_df) == {(1, False): 1, (2, True): 2, (None, False): 1}
