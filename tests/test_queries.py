"""Tests comparing each query with its reference SQL and checking its physical plans for scalability."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest

from panelmill.catalog import JOBS, QUERIES
from panelmill.plans.statements import load_sql, statement_files
from panelmill.sources.scratch import materialize
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_table,
    executed_plan,
    record_plans,
    run_sql,
)

QUERIES_WITH_SQL = [name for name in QUERIES if name in statement_files()]

# The edge-case ("awkward") tables are joined with broadcasts disabled to mimic large tables.
CASES = [
    *(("sample", name) for name in QUERIES_WITH_SQL),
    *(("awkward", name) for name in QUERIES_WITH_SQL),
    *(("empty", name) for name in QUERIES_WITH_SQL if name in JOBS),
]

# Matches Cartesian products, forced broadcasts, Python UDFs, single-partition stages and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|Broadcast\w+Join|EvalPython|InArrow|InPandas|Coalesce 1\b|SinglePartition, REPARTITION"
    r"|windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) )"
)

# Streaming micro-batches run in a cloned session, so a config key identifies which query a plan belongs to.
QUERY_SETTING = "panelmill.tests.query"


class QueryResult(NamedTuple):
    """A query's output rows and the physical plans of all its writes and actions."""

    rows: pa.Table
    plans: str


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield result futures for the selected cases, run concurrently because planning dominates their runtime."""
    plans: dict[str, list[str]] = {}

    def run_query(tables: str, folder: str, name: str) -> QueryResult:
        if tables != "awkward":
            return QueryResult(QUERIES[name](spark, folder).toArrow(), "")
        session = spark.newSession()
        for key, value in {**LARGE_SCALE_CONF, QUERY_SETTING: name}.items():
            session.conf.set(key, value)
        plans[name] = []
        return QueryResult(
            QUERIES[name](session, folder).toArrow(), "\n".join(plans[name])
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(8)
    with pytest.MonkeyPatch.context() as patch:
        record_plans(
            patch, spark, lambda session: plans.get(session.conf.get(QUERY_SETTING, ""))
        )
        yield {
            (tables, name): pool.submit(
                run_query, tables, request.getfixturevalue(tables), name
            )
            for tables, name in dict.fromkeys(
                (case["tables"], case["name"]) for case in selected_cases
            )
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_reference_sql(request, outcomes, tables, name):
    expected = run_sql(request.getfixturevalue(tables), load_sql(name))
    assert_same_table(outcomes[tables, name].result().rows, expected)
    if tables == "awkward" and name != "deviations_after_redirect":
        assert expected.num_rows > 0, "the awkward tables give this query nothing to do"


@pytest.mark.parametrize(
    ("tables", "name"),
    [("empty", name) for name in QUERIES if name not in QUERIES_WITH_SQL],
)
def test_query_without_sql_returns_no_rows_for_empty_input(outcomes, tables, name):
    assert outcomes[tables, name].result().rows.num_rows == 0


@pytest.mark.parametrize(("tables", "name"), [("awkward", name) for name in QUERIES])
def test_plans_contain_no_unscalable_operators(outcomes, tables, name):
    assert not UNSCALABLE_PLAN_PATTERN.search(outcomes[tables, name].result().plans)


@pytest.mark.parametrize(
    "step",
    [lambda df: df.coalesce(1), lambda df: df.mapInArrow(lambda b: b, "id long")],
)
def test_unscalable_operator_is_detected_upstream_of_materialization(
    spark, monkeypatch, step
):
    plans: list[str] = []
    session = spark.newSession()
    record_plans(
        monkeypatch,
        spark,
        lambda active_session: plans if active_session is session else None,
    )
    assert not UNSCALABLE_PLAN_PATTERN.search(
        executed_plan(materialize(step(session.range(9)), "hidden"))
    )
    assert UNSCALABLE_PLAN_PATTERN.search("\n".join(plans))


@pytest.mark.parametrize(
    ("tables", "name", "pushed", "unread"),
    [
        (
            "awkward",
            "primary_device",
            "GreaterThan(activity_date_key,20220301)",
            "activity_time_key",
        ),
        ("awkward", "invited_cohort", "EqualTo(evt_tipo,20)", "pa_nombres"),
        ("awkward", "recruitment_report", "In(event_type, [Click,Open])", "pa_nombres"),
        ("awkward", "mapping_snapshot", "EqualTo(p_pais,ES)", "p_codigo"),
        (
            "awkward",
            "mail_engagement_flags",
            "In(event_type, [Click,Open])",
            "click_link",
        ),
        ("awkward", "sharing_streaks", "LessThan(record_date,2022-07-01)", "load_date"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    outcomes, tables, name, pushed, unread
):
    plans = outcomes[tables, name].result().plans
    assert pushed in plans
    assert unread not in plans


@pytest.mark.parametrize(
    ("tables", "name", "step"),
    [
        ("awkward", "invited_cohort", r"\[max\(pdev_creation_timestamp"),
        (
            "awkward",
            "recruitment_report",
            r"ReadSchema: struct<evt_p_id[^>]*evt_fecha_creacion",
        ),
        (
            "awkward",
            "recruitment_report",
            r"ReadSchema: struct<p_id:bigint,p_codigo[^>]*meter_status:string>",
        ),
        ("awkward", "metered_activity_extract", r"posexplode\(array\(panelist_key"),
    ],
)
def test_expensive_operator_runs_once(outcomes, tables, name, step):
    assert len(re.findall(step, outcomes[tables, name].result().plans)) == 1
