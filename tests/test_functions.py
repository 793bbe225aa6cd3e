"""Boundary-value tests for the column expressions."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from panelmill.functions import conditions, dates, members
from panelmill.settings import STUDY
from panelmill.sources.literals import create_literal_table
from tests.support import at


@pytest.fixture
def check(large_scale):
    """Return a helper asserting that an expression on column ``x`` maps each key of ``expected`` to its value."""

    def assert_expression(expression, data_type: str, expected: dict) -> None:
        df = create_literal_table(
            large_scale, [(value,) for value in expected], f"x {data_type}"
        )
        assert (
            dict(zip(expected, (row[0] for row in df.select(expression).collect())))
            == expected
        )

    return assert_expression


def test_parse_date_accepts_only_valid_full_iso_dates(check):
    invalid = [
        "1987-02-30",
        "0000-00-00",
        "0000-01-01",
        "14/03/1991",
        "1990-1-1",
        "1990",
        " 1990-01-01",
    ]
    invalid += ["1990-01-01\n", "1990-01-01 00:00", "١٩٩٠-٠١-٠١", "", None]
    check(
        dates.parse_date("x"),
        "string",
        {"2000-02-29": date(2000, 2, 29), **dict.fromkeys(invalid)},
    )


def test_parse_timestamp_preserves_fractional_seconds_and_ignores_session_time_zone(
    check,
):
    valid = ["2022-03-27 02:30:00", "2022-03-27T02:30:00.000001", "2022-03-27 02:30"]
    invalid = [
        "never",
        "now",
        "2022",
        "12:00",
        "2022-03-27 25:00:00",
        "2022-02-30 00:00:00",
        None,
    ]
    check(
        dates.parse_timestamp("x"),
        "string",
        {**{text: at(text) for text in valid}, **dict.fromkeys(invalid)},
    )


def test_date_from_key_matches_python_dates(large_scale):
    def expected_date(key: int) -> date | None:
        try:
            return (
                date(key // 10_000, key // 100 % 100, key % 100)
                if key >= 10_000_000
                else None
            )
        except ValueError:
            return None

    keys = [
        year * 10_000 + month_day
        for year in (999, 1900, 2000, 2022, 2024, 9999)
        for month_day in range(1340)
    ]
    keys += [0, -20220301, 99999999, 2**31 - 1, -(2**31)]
    actual = (
        create_literal_table(large_scale, [(key,) for key in keys], "x int")
        .select(dates.date_from_key("x"))
        .collect()
    )
    assert [row[0] for row in actual] == [expected_date(key) for key in keys]


def test_second_of_day(check):
    expected = {
        0: 0,
        59: 59,
        100: 60,
        235959: 86399,
        **dict.fromkeys([-1, 60, 126100, 240000, None]),
    }
    check(dates.second_of_day("x"), "int", expected)


def test_age_uses_365_25_days_per_year(check):
    ages = {
        date(1997, 6, 1): 24,
        date(1997, 5, 31): 25,
        date(2022, 6, 1): 0,
        date(2022, 6, 2): -1,
        None: None,
    }
    check(dates.age_years("x", date(2022, 6, 1)), "date", ages)


def test_calendar_month_diff_ignores_day_of_month(check):
    months = {
        date(2021, 11, 30): 4,
        date(2022, 3, 31): 0,
        date(2022, 4, 1): -1,
        None: None,
    }
    check(
        dates.calendar_month_diff("x", dates.day_literal(date(2022, 3, 1))),
        "date",
        months,
    )


def test_timestamp_truncation_and_difference_ignore_dst(check):
    dst_gap_time = at("2022-03-27 02:59:59.999999")
    check(
        dates.hour_start("x"),
        "timestamp_ntz",
        {dst_gap_time: at("2022-03-27 02:00"), None: None},
    )
    check(
        dates.week_start("x"),
        "timestamp_ntz",
        {dst_gap_time: date(2022, 3, 21), at("2022-03-28"): date(2022, 3, 28)},
    )
    check(
        dates.seconds_between("x", dates.timestamp_ntz_literal(at("2022-03-27 04:00"))),
        "timestamp_ntz",
        {dst_gap_time: 3600},
    )


def test_trailing_months_preserve_time_of_day_and_have_no_upper_bound(check):
    expected = {
        at("2022-02-28 11:59:59"): False,
        at("2022-02-28 12:00"): True,
        at("2030-01-01"): True,
        None: None,
    }
    check(
        dates.within_trailing_months("x", 1, datetime(2022, 3, 31, 12)),
        "timestamp_ntz",
        expected,
    )
    assert dates.months_before(date(2022, 1, 15), 13) == datetime(2020, 12, 15)


def test_dated_filename(check):
    check(
        dates.dated_filename("a_", "x"),
        "date",
        {date(2022, 7, 1): "a_2022_07_01.csv", None: None},
    )


def test_age_bands(check):
    bands = {
        15: None,
        16: "16_24",
        24: "16_24",
        25: "25_34",
        44: "35_44",
        45: "45_54",
        64: "55_64",
        65: "65+",
    }
    check(members.age_band("x"), "int", {**bands, -1: None, None: None})


def test_seniority_tiers(check):
    check(
        members.seniority_tier("x"),
        "int",
        {-1: 1, 3: 1, 4: 2, 11: 2, 12: 3, 35: 3, 36: 4, 71: 4, 72: 5, None: None},
    )


def test_android_version_parses_only_plain_decimals(check):
    known = {
        "31": "12",
        "30.0": "11",
        " 29 ": "10",
        "028": "9",
        "27": "Other",
        "15.4": "Other",
        "-1": "Other",
    }
    unknown = [
        "32",
        "28.5",
        "15.4.1",
        "3e1",
        "30d",
        "0x1E",
        "NaN",
        "-Infinity",
        "\t29",
        "29\n",
        ".",
        "",
        None,
    ]
    check(members.android_version("x"), "string", {**known, **dict.fromkeys(unknown)})


def test_launch_phase(check):
    phases = {
        at("2022-03-02 00:03:14.999999"): "soft",
        at("2022-03-02 00:03:15"): "full",
        None: None,
    }
    check(members.launch_phase("x", STUDY.full_launch), "timestamp_ntz", phases)


def test_meter_class_allows_one_missed_day(check):
    check(
        members.meter_class("x", date(2022, 3, 2), date(2022, 7, 1)),
        "bigint",
        {120: 1, 119: 2, 0: 2, None: None},
    )


def test_cutoff_flags_use_first_matching_wave(large_scale):
    cases = {
        ("MX", "app_MX", at("2022-03-02 00:00:00"), at("2022-03-02 00:00:00")): (1, 0),
        ("BR", "app_BR", at("2022-03-02 00:00:01"), at("2022-03-02 00:00:01")): (0, 1),
        ("MX", "app_MX_AB", at("2022-04-01"), at("2022-04-02")): (1, 0),
        (None, "app_MX_AB", at("2022-04-01"), at("2022-04-02")): (1, 0),
        ("ES", "app_MX_AB", at("2022-04-01"), at("2022-04-02")): (0, 1),
        ("CL", "app_MX", at("2022-01-01"), None): (None, 0),
        ("es", "app_ES", None, at("2022-04-02")): (0, None),
    }
    df = create_literal_table(
        large_scale,
        cases,
        "country string, name string, created timestamp_ntz, used timestamp_ntz",
    )
    flags = members.cutoff_flags(
        "created", "used", members.wave_start("country", "name", STUDY.waves)
    )
    assert df.select(*flags.values()).collect() == list(cases.values())


def test_conditional_update_applies_last_match_and_ignores_null_conditions(check):
    x = col("x")
    check(
        conditions.conditional_update(x, [(x > 0, 10), (x > 5, 20)]),
        "int",
        {0: 0, 1: 10, 6: 20, None: None},
    )
    check(conditions.conditional_update(None, [(x > 0, 10)]), "int", {0: None, 1: 10})
    check(conditions.conditional_update(x, []), "int", {3: 3})


def test_equality_flag_blank_to_null_and_isin_exact(check):
    check(conditions.equality_flag("x", 81), "int", {81: 1, 70: 0, None: 0})
    check(
        conditions.equality_flag("x", 81, null_as=None),
        "int",
        {81: 1, 70: 0, None: None},
    )
    check(conditions.blank_to_null("x"), "string", {"": None, " ": " ", "NA": "NA"})
    check(
        conditions.isin_exact("x", ["MX"]),
        "string",
        {"MX": True, "MX ": False, "mx": False, None: None},
    )
