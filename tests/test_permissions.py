"""Tests for daily sharing counts by effective location permission."""

from __future__ import annotations

import random
from collections.abc import Iterator
from datetime import date, timedelta

from panelmill import PanelTables
from panelmill.plans.sharing.permissions import count_sharing_by_permission
from panelmill.plans.statements import load_sql
from tests.support import (
    assert_same_table,
    at,
    to_multiset,
    create_panel_tables,
    run_sql,
    write_tables,
)


def shuffle_row_counts(node) -> Iterator[int]:
    """Yield the number of rows written by each shuffle in an executed physical plan."""
    if node.nodeName() == "Exchange":
        yield node.metrics().apply("shuffleRecordsWritten").value()
    if node.nodeName().endswith("QueryStage"):
        yield from shuffle_row_counts(node.plan())
    for index in range(node.children().size()):
        yield from shuffle_row_counts(node.children().apply(index))


def test_consecutive_sharing_days_are_aggregated_before_shuffle(large_scale):
    days = [date(2022, 3, 1) + timedelta(n) for n in range(100)]
    records = [(str(code), day) for day in days for code in range(100)]
    counts_df = count_sharing_by_permission(
        create_panel_tables(large_scale, daily_records=records)
    )
    assert to_multiset(counts_df) == to_multiset(
        (day, False, None, 100) for day in days
    )
    assert (
        0
        < sum(
            shuffle_row_counts(
                counts_df._jdf.queryExecution().executedPlan().executedPlan()
            )
        )
        < len(records) / 5
    )


def test_permission_changes_before_within_and_between_day_ranges_match_sql(
    large_scale, tmp_path
):
    rng = random.Random(5)
    start = at("1969-11-01 00:00")
    states = ["ALWAYS", "always", "DENIED", None]
    records = [
        (str(code), start.date() + timedelta(rng.randrange(150)))
        for code in range(30)
        for _ in range(20 * code)
    ]
    changes = [
        (
            geo_id,
            str(rng.randrange(28)),
            rng.choice(states),
            start + timedelta(hours=12 * rng.randrange(-20, 320)),
        )
        for geo_id in range(600)
    ]
    folder = write_tables(tmp_path, {"daily_records": records, "geoloc_state": changes})
    expected = run_sql(folder, load_sql("sharing_by_geoloc_state"))
    assert_same_table(
        count_sharing_by_permission(PanelTables(large_scale, folder)), expected
    )


def test_handles_nulls_duplicates_and_max_date(large_scale):
    day1 = date(2022, 3, 26)
    day2 = date(2022, 3, 27)
    noon = at("2022-03-27 12:00")
    tables = create_panel_tables(
        large_scale,
        daily_records=[
            ("a", day1),
            ("a", day2),
            ("a", day2),
            ("a", None),
            (None, day2),
            ("", date.max),
        ],
        geoloc_state=[
            (1, "a", "OFF", noon),
            *[(2, "a", None, noon)] * 2,
            (3, None, "OFF", noon),
            (4, "", "OFF"),
        ],
    )
    expected = [
        (day1, False, None, 1),
        (day2, True, None, 1),
        (day2, True, "OFF", 1),
        (date.max, False, None, 1),
    ]
    assert to_multiset(count_sharing_by_permission(tables)) == to_multiset(expected)
    assert count_sharing_by_permission(
        tables.replacing(daily_records=tables.daily_records.limit(0))
    ).isEmpty()
