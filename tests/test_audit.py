"""Tests for audit checks on injected data errors, and for audit job reruns and failure recovery."""

from __future__ import annotations

import string
from collections import defaultdict
from dataclasses import replace
from datetime import date

import pytest

from panelmill import PanelTables
from panelmill.plans.audit import checks, runs
from panelmill.plans.audit.connectors import find_source_variable_misspellings
from panelmill.plans.audit.repair import (
    MAPPING_COPY_SCHEMA,
    apply_repairs,
    find_repairs,
    repair_mappings,
)
from panelmill.plans.extracts.summaries import sorted_link_counts
from panelmill.plans.statements import load_sql
from panelmill.settings import AS_OF, AUDIT
from panelmill.sources import stored_table
from panelmill.sources.literals import create_literal_table
from panelmill.sources.stored_table import StoredTable
from tests.brute_force import edit_distance
from tests.support import (
    Stopped,
    at,
    to_multiset,
    read_csv_export,
    create_panel_tables,
    fetch_sql_rows,
    inject_failure,
)

SNAPSHOT_SCHEMA = (
    "comp_source_var_name string, vd_nombre string, pa_nombre string, cam_nombre string"
)
CLEAN_ROWS = [
    (variable, variable, "panel_esp", campaign)
    for variable in ("age", "kids")
    for campaign in "ABC"
]


@pytest.fixture
def faulty_panel(spark) -> PanelTables:
    """Build a panel where campaign C starts recruiting on 29 June, maps ``kids`` to the wrong target and omits ``age``."""
    signups = {1: "2022-06-10", 2: "2022-06-10", 3: "2022-06-29"}
    member_defaults = {"p_pais": "ES", "p_estado": 70, "pa_nombres": ["panel_esp"]}
    return create_panel_tables(
        spark,
        panelistas=[
            {
                "p_id": n,
                "p_codigo": f"m{n}",
                "p_cam_id": n,
                "p_fecha_registro": at(day),
                **member_defaults,
            }
            for n, day in signups.items()
        ],
        campanyas=[(n, name, n, "FIRST_ACTIVITY") for n, name in enumerate("ABC", 1)],
        connector_mappings=[
            (1, "age", 1),
            (2, "age", 1),
            (1, "kids", 2),
            (2, "kids", 2),
            (3, "kids", 3),
        ],
        catalogos=[
            (1, "variable", "age"),
            (2, "variable", "kids"),
            (3, "variable", "kids2"),
        ],
    )


def test_all_checks_return_expected_findings(spark):
    rows = [
        *CLEAN_ROWS[:5],
        ("kids", "kids2", "panel_MX", "C"),
        (None, None, "panel_MX", "D"),
    ]
    rows += [("zip", "zip_a", "panel_esp", "A"), ("zip", "zip_b", "panel_esp", "B")]
    snapshot_df = create_literal_table(spark, rows, SNAPSHOT_SCHEMA)
    assert to_multiset(checks.count_mismatch(snapshot_df, AUDIT)) == to_multiset(
        [("zip", 2, "A"), ("zip", 2, "B"), (None, 1, "D")]
    )
    assert to_multiset(checks.missing_links(snapshot_df)) == to_multiset(
        [("age", "D"), ("kids", "D"), ("zip", "C, D")]
    )
    assert to_multiset(checks.majority_deviations(snapshot_df)) == to_multiset(
        [("kids", "kids2", "C"), ("zip", "zip_b", "B")]
    )
    corrections = [("C", "panel_MX", "panel_esp"), ("B", "panel_esp", "panel_esp")]
    assert to_multiset(checks.panel_corrections(snapshot_df, AUDIT)) == to_multiset(
        corrections
    )
    assert checks.compute_baseline_count(
        snapshot_df, replace(AUDIT, baseline_variable="zip")
    ).collect() == [("zip", 2)]


def test_clean_snapshot_has_no_findings(spark):
    snapshot_df = create_literal_table(spark, CLEAN_ROWS, SNAPSHOT_SCHEMA)
    assert checks.count_mismatch(snapshot_df, AUDIT).isEmpty()
    assert checks.missing_links(snapshot_df).isEmpty()
    assert checks.majority_deviations(snapshot_df).isEmpty()
    assert all(
        row.clean
        for row in checks.build_campaign_scorecard(snapshot_df, AUDIT).collect()
    )


def test_wrong_panel_with_correct_targets_appears_in_scorecard_but_not_corrections(
    spark,
):
    snapshot_df = create_literal_table(
        spark, [*CLEAN_ROWS[:5], ("kids", "kids", "panel_MX", "C")], SNAPSHOT_SCHEMA
    )
    assert checks.panel_corrections(snapshot_df, AUDIT).isEmpty()
    assert checks.build_campaign_scorecard(snapshot_df, AUDIT).filter(
        "NOT clean"
    ).collect() == [("C", 2, 0, 0, 0, 1, False)]


def test_count_mismatch_flags_all_rows_when_expected_panel_is_missing(spark):
    snapshot_df = create_literal_table(spark, CLEAN_ROWS, SNAPSHOT_SCHEMA)
    assert checks.count_mismatch(
        snapshot_df, replace(AUDIT, expected_panel="panel_MX")
    ).count() == len(CLEAN_ROWS)


def test_audit_rerun_overwrites_only_its_run_date(faulty_panel, tmp_path):
    runs.run_mapping_audit(faulty_panel, AUDIT, date(2022, 6, 30), tmp_path)
    run = runs.run_mapping_audit(faulty_panel, AUDIT, at("2022-07-01 08:00"), tmp_path)
    assert run.count_mismatch.count() == 3
    assert read_csv_export(tmp_path / "missing_campaigns_df_.csv")[1] == to_multiset(
        [("age", "C")]
    )

    assert (
        runs.run_mapping_audit(
            faulty_panel, replace(AUDIT, country="PT"), AS_OF, tmp_path
        )
        .exported_rows()
        .isEmpty()
    )
    deviation_columns = [
        "source_variable",
        "wrong_target",
        "Campaign_change_connection",
    ]
    assert read_csv_export(tmp_path / "output_df1_2022_07_01.csv") == (
        deviation_columns,
        {},
    )
    assert read_csv_export(tmp_path / "output_df1_2022_06_30.csv") == (
        deviation_columns,
        to_multiset([("kids", "kids2", "C")]),
    )
    link_columns = ["Variable_Name", "Campaign_with_UnconnectedVariables"]
    assert read_csv_export(tmp_path / "missing_campaigns_df_.csv") == (link_columns, {})


def test_backfill_restart_resumes_incomplete_dates_and_skips_completed_ones(
    faulty_panel, tmp_path, monkeypatch
):
    run_dates = date(2022, 6, 29), date(2022, 6, 30)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_failure(
            patch,
            runs,
            "write_csv",
            lambda _, folder: folder.endswith("output_df2_2022_06_30.csv"),
        )
        runs.backfill_audits(faulty_panel, AUDIT, *run_dates, tmp_path)
    completed_files = set(tmp_path.glob("*_2022_06_29.csv/part-*"))
    assert len(completed_files) >= 3

    summary_df = runs.backfill_audits(faulty_panel, AUDIT, *run_dates, tmp_path)
    assert summary_df.collect() == [
        (run_dates[0], 4, 2, 0, 0, 0),
        (run_dates[1], 5, 3, 1, 1, 1),
    ]
    assert set(tmp_path.glob("*_2022_06_29.csv/part-*")) == completed_files
    assert read_csv_export(tmp_path / "output_df2_2022_06_30.csv")[1] == to_multiset(
        [("C", "panel_esp", "panel_esp")]
    )


def test_finding_status_transitions_from_new_to_known_to_gone(
    spark, faulty_panel, tmp_path
):
    first_date = date(2022, 6, 30)
    second_date = date(2022, 7, 1)
    no_signups_date = date(2022, 9, 1)
    history = []
    for run_dates in (
        [first_date],
        [first_date, second_date],
        [second_date],
        [no_signups_date],
    ):
        registry = runs.FindingsRegistry(spark, tmp_path)
        registry.record_runs(faulty_panel, AUDIT, run_dates)
        history += (
            registry.read().select("last_seen", "runs_seen", "standing").collect()
        )
    assert history == [
        (first_date, 1, "new"),
        (second_date, 2, "known"),
        (second_date, 2, "known"),
        (second_date, 2, "gone"),
    ]


def test_repair_is_atomic_and_idempotent(spark, faulty_panel, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_failure(
            patch, stored_table, "create_marker", lambda _, path: ".repair_" in path
        )
        repair_mappings(faulty_panel, AUDIT, AS_OF, tmp_path)
    assert to_multiset(
        StoredTable(spark, tmp_path, MAPPING_COPY_SCHEMA).read().select("change_kind")
    ) == {("kept",): 5}

    repaired_df = repair_mappings(faulty_panel, AUDIT, AS_OF, tmp_path)
    assert to_multiset(repaired_df.filter("change_kind != 'kept'")) == to_multiset(
        [(3, "kids", 2, "updated"), (3, "age", 1, "inserted")]
    )
    assert to_multiset(
        apply_repairs(
            repaired_df, find_repairs(faulty_panel, AUDIT, AS_OF), faulty_panel
        )
    ) == to_multiset(repaired_df)


def test_misspellings_match_brute_force(large_scale):
    long_name = "household_" * 9
    usage_counts = {
        "income": 9,
        "incomes": 9,
        "incom": 3,
        "INCOME ": 1,
        "íncome": 1,
        "ÍNCOME": 1,
        "inocme": 1,
        "ncoms": 1,
    }
    usage_counts |= {
        "ab": 3,
        "": 1,
        "  ": 1,
        "X": 1,
        "📱b": 1,
        long_name: 3,
        f"{long_name[1:]}x": 1,
        long_name[3:]: 1,
    }
    usage_counts |= {long_name[:41]: 3, long_name[:39]: 1, "z" * 40: 3, "z" * 42: 1}
    mappings = [
        (connector, name, 1)
        for name, count in usage_counts.items()
        for connector in range(count)
    ]

    def normalise(name: str) -> str:
        return name.strip(" ").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )

    candidates = defaultdict(list)
    for name in usage_counts:
        for candidate in usage_counts:
            if (
                usage_counts[candidate] >= 3 * usage_counts[name]
                and (distance := edit_distance(normalise(name), normalise(candidate)))
                <= 2
            ):
                candidates[name].append((distance, -usage_counts[candidate], candidate))
    best_matches = {name: min(matches) for name, matches in candidates.items()}
    tables = create_panel_tables(
        large_scale,
        connector_mappings=[*mappings, *mappings, (None, "incomx", 1), (1, None, 1)],
    )
    expected = [
        (name, usage_counts[name], candidate, usage_counts[candidate], distance)
        for name, (distance, _, candidate) in best_matches.items()
    ]
    assert to_multiset(find_source_variable_misspellings(tables)) == to_multiset(
        expected
    )


def test_link_counts_are_sorted(spark, awkward):
    assert sorted_link_counts(spark, awkward).collect() == fetch_sql_rows(
        awkward, load_sql("sorted_link_counts")
    )
