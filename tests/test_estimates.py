"""Tests comparing sketch estimates with exact results, and device groups with brute-force connected components."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from panelmill import PanelTables
from panelmill.plans.mail.queries import approx_open_delay_quantiles
from panelmill.plans.meter.queries import (
    approx_heavy_devices,
    approx_meter_reach,
    shared_device_groups,
)
from panelmill.plans.meter.usage import (
    build_daily_reach_summaries,
    estimate_reach_by_period,
)
from panelmill.plans.statements import load_sql
from panelmill.sources.sinks import publish
from tests.brute_force import components
from tests.support import to_multiset, data_folder, fetch_sql_rows


@pytest.fixture(params=["sf0.1", "awkward"])
def folder(request, awkward) -> str:
    return awkward if request.param == "awkward" else data_folder(request.param)


def expected_reach(folder: str, date_filter: str = "true") -> dict[tuple, tuple]:
    rows = fetch_sql_rows(
        folder,
        f"""SELECT device_type, coalesce(strftime(activity_date, '%Y-%m'), 'ALL'), count(*),
                   count(DISTINCT panelist_key), count(DISTINCT device_key)
            FROM ({load_sql("dated_activity")}) LEFT JOIN device_dm USING (device_key) WHERE {date_filter}
            GROUP BY device_type, ROLLUP (strftime(activity_date, '%Y-%m'))""",
    )
    return {
        row[:2]: (row[2], *(pytest.approx(count, rel=0.05, abs=2) for count in row[3:]))
        for row in rows
    }


def test_reach_is_within_five_percent(spark, folder):
    assert {
        row[:2]: row[2:] for row in approx_meter_reach(spark, folder).collect()
    } == expected_reach(folder)


def test_persisted_summaries_support_arbitrary_date_ranges(
    large_scale, sample, tmp_path
):
    publish(build_daily_reach_summaries(PanelTables(large_scale, sample)), tmp_path)
    reach_df = estimate_reach_by_period(
        large_scale.read.parquet(str(tmp_path)), date(2022, 3, 30), date(2022, 4, 2)
    )
    expected = expected_reach(
        sample, "activity_date BETWEEN '2022-03-30' AND '2022-04-02'"
    )
    assert {row[:2]: row[2:] for row in reach_df.collect()} == expected


def test_heavy_hitter_devices_are_within_error_bounds(spark, folder):
    exact_counts = dict(
        fetch_sql_rows(
            folder, "SELECT device_key, count(*) FROM behav_activity_ft GROUP BY 1"
        )
    )
    exact_counts.pop(None)
    total = sum(exact_counts.values())
    actual = approx_heavy_devices(spark, folder).collect()
    assert {
        device for device, count in exact_counts.items() if count >= 0.005 * total
    } <= {row.device_key for row in actual}
    for device, estimate, total_rows in actual:
        assert exact_counts[device] >= 0.004 * total
        assert abs(estimate - exact_counts[device]) <= 0.001 * total
        assert total_rows == total


def test_delay_quantiles_are_observed_values_within_rank_error(large_scale, folder):
    sorted_delays_sql = """
        SELECT mail_tags_project, list_sort(list((epoch_us(open_timestamp) - epoch_us(mail_timestamp)) // 1000000))
        FROM mail_log WHERE event_type = 'Open' AND open_timestamp >= mail_timestamp GROUP BY 1"""
    exact_delays = dict(fetch_sql_rows(folder, sorted_delays_sql))
    actual = approx_open_delay_quantiles(large_scale, folder).collect()
    assert {row[0]: row.opens for row in actual} == {
        project: len(delays) for project, delays in exact_delays.items()
    }
    for project, opens, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank, max_rank = bisect_left(
                exact_delays[project], estimate
            ) + 1, bisect_right(exact_delays[project], estimate)
            assert any(
                abs(rank - quantile * opens) <= 0.01 * opens + 1
                for rank in range(min_rank, max_rank + 1)
            )


@pytest.mark.parametrize("tables", ["sf0.01", "awkward"])
def test_device_groups_match_brute_force_connected_components(
    large_scale, awkward, tables
):
    folder = awkward if tables == "awkward" else data_folder(tables)
    edges = fetch_sql_rows(
        folder, "SELECT DISTINCT panelist_key, device_key FROM behav_activity_ft"
    )
    expected = []
    for component in components(
        (("key", key), ("device", device))
        for key, device in edges
        if None not in (key, device)
    ):
        panelist_keys = [
            node_id for node_type, node_id in component if node_type == "key"
        ]
        expected += [
            (
                key,
                min(panelist_keys),
                len(panelist_keys),
                len(component) - len(panelist_keys),
            )
            for key in panelist_keys
        ]
    assert max(row[2] for row in expected) > 2
    assert to_multiset(shared_device_groups(large_scale, folder)) == to_multiset(
        expected
    )
