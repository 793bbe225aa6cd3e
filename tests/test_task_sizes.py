"""Tests that task count scales with row count, even when the session has few shuffle partitions."""

from __future__ import annotations

import pytest

from panelmill.operators import sizing, timelines
from panelmill.plans.intake import validation
from panelmill.plans.meter.usage import build_meter_sessions
from panelmill.sources.scratch import materialize
from tests.support import at, to_multiset, create_panel_tables, rows_per_task

ROWS_PER_TASK = 100


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)


def record_task_sizes(monkeypatch, module) -> dict[str, list[int]]:
    """Return a dict that is updated with the rows per task of each scratch table the module writes."""
    task_sizes = {}

    def materialize_spy(df, label):
        task_sizes[label] = rows_per_task(df)
        return materialize(df, label)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return task_sizes


def test_sessionization_has_bounded_task_size(large_scale, monkeypatch):
    task_sizes = record_task_sizes(monkeypatch, timelines)
    # Interleave duplicates of one row so they appear in every input partition.
    activity = [
        (key, 1, 20220301, 120000)
        for member_key in range(1, 1001)
        for key in (member_key, 0)
    ]
    sessions_df = build_meter_sessions(
        create_panel_tables(large_scale, behav_activity_ft=activity)
    )
    noon = at("2022-03-01 12:00")
    assert to_multiset(sessions_df) == to_multiset(
        (key, noon, noon, 1 if key else 1000, 1) for key in range(1001)
    )
    assert max(task_sizes["session-pieces"]) <= ROWS_PER_TASK


def test_erased_member_row_count_has_bounded_task_size(large_scale):
    tables = create_panel_tables(
        large_scale,
        panelistas=[{"p_id": 0, "p_codigo": "1", "panelist_key": 2}],
        eventos_panelista=[{"evt_p_id": member_id} for member_id in range(1500)],
        daily_records=[{"panelist_code": code} for code in ("0", "0", "1")],
    )
    orphan_counts_df = validation.count_erased_member_rows(tables)
    expected_event_counts = [
        ("eventos_panelista", "p_id", str(member_id), 1) for member_id in range(1, 1500)
    ]
    assert to_multiset(orphan_counts_df) == to_multiset(
        [*expected_event_counts, ("daily_records", "p_codigo", "0", 2)]
    )
    assert max(rows_per_task(orphan_counts_df)) <= 2 * ROWS_PER_TASK


@pytest.mark.parametrize("copies", [1, 700])
def test_answers_join_has_bounded_task_size(large_scale, monkeypatch, copies):
    task_sizes = record_task_sizes(monkeypatch, validation)
    tables = create_panel_tables(
        large_scale,
        panelistas=[{"p_id": member_id, "p_pais": "ES"} for member_id in range(1500)],
        panelistas_variables_select=[(member_id, 101, 1) for member_id in range(1500)]
        + [(0, 101, 2)] * copies,
    )
    assert to_multiset(validation.compute_profile_coverage(tables)) == to_multiset(
        [("ES", 101, None, 1500, 1, 1.0, 1)]
    )
    assert max(task_sizes["answers"]) <= 2 * ROWS_PER_TASK
