"""Date and TIMESTAMP_NTZ helpers that are independent of the session time zone."""

from __future__ import annotations

import calendar
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    datediff,
    expr,
    floor,
    hour,
    lit,
    make_dt_interval,
    translate,
    trunc,
    when,
)

from panelmill.functions import ColumnOrName, as_column

DAYS_PER_YEAR = 365.25

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?"


def to_datetime(day: date) -> datetime:
    """Convert a date to a datetime at midnight, or return a datetime unchanged."""
    return day if isinstance(day, datetime) else datetime.combine(day, time.min)


def months_before(reference_date: date, months: int) -> datetime:
    """Subtract calendar months, keeping the time and clamping the day to the end of the target month."""
    year, month = divmod(
        reference_date.year * 12 + reference_date.month - 1 - months, 12
    )
    day = min(reference_date.day, calendar.monthrange(year, month + 1)[1])
    return to_datetime(reference_date).replace(year=year, month=month + 1, day=day)


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days) for days in range((end_date - start_date).days + 1)
    ]


def date_key(day: date) -> int:
    """Convert a date to the warehouse's yyyymmdd key. Filtering on keys instead of dates allows predicate pushdown."""
    return day.year * 10_000 + day.month * 100 + day.day


def timestamp_ntz_literal(timestamp: date) -> Column:
    """Return a TIMESTAMP_NTZ literal. ``F.lit`` would interpret a ``datetime`` in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{to_datetime(timestamp).isoformat(' ')}'")


def day_literal(day: date) -> Column:
    """Return a DATE literal, discarding any time component."""
    return expr(f"DATE '{to_datetime(day).date().isoformat()}'")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if it is invalid."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO date and time as TIMESTAMP_NTZ, returning null if it is invalid."""
    text = as_column(text)
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}[ T]{_TIME_PATTERN}Z?\z"),
        text.try_cast("timestamp_ntz"),
    )


def is_date_key(key: str) -> Column:
    """Check whether column ``key`` holds a valid eight-digit yyyymmdd date key.

    This runs on every row of the largest table, so it uses integer arithmetic instead of a parse that may fail.
    """
    year, month, day = _split_date_key(key)
    is_leap_year = f"{year} % 4 = 0 AND ({year} % 100 != 0 OR {year} % 400 = 0)"
    days_in_month = f"CASE WHEN {month} = 2 THEN if({is_leap_year}, 29, 28) WHEN {month} IN (4, 6, 9, 11) THEN 30 ELSE 31 END"
    return expr(
        f"{key} >= 10000101 AND {key} <= 99991231 AND {month} >= 1 AND {month} <= 12"
        f" AND {day} >= 1 AND {day} <= {days_in_month}"
    )


def date_from_key(key: str) -> Column:
    """Convert the yyyymmdd integer in column ``key`` to a date, or null if it is invalid."""
    return when(is_date_key(key), expr(f"make_date({', '.join(_split_date_key(key))})"))


def _split_date_key(key: str) -> tuple[str, str, str]:
    return f"int({key} DIV 10000)", f"int({key} DIV 100 % 100)", f"int({key} % 100)"


def second_of_day(key: str) -> Column:
    """Convert the hhmmss integer in column ``key`` to seconds since midnight, or null if it is invalid."""
    return expr(
        f"""CASE WHEN {key} BETWEEN 0 AND 235959 AND {key} DIV 100 % 100 < 60 AND {key} % 100 < 60
            THEN CAST({key} DIV 10000 * 3600 + {key} DIV 100 % 100 * 60 + {key} % 100 AS int) END"""
    )


def age_years(birth_date: ColumnOrName, as_of: date) -> Column:
    """Return the age at ``as_of`` in whole 365.25-day years. The result can lag by a day on a birthday."""
    return floor(datediff(day_literal(as_of), birth_date) / DAYS_PER_YEAR).cast("int")


def calendar_month_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count month boundaries from ``start`` to ``end``, ignoring the day: 30 November to 1 March is 4."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds elapsed from one TIMESTAMP_NTZ value to a later one."""
    return (as_column(end) - as_column(start)).cast("long")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a TIMESTAMP_NTZ value to the hour."""
    midnight = as_column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(as_column(timestamp).cast("date"), "week")


def within_trailing_months(timestamp: ColumnOrName, months: int, as_of: date) -> Column:
    """Check whether ``timestamp`` is at or after ``as_of`` minus ``months`` calendar months, with no upper bound."""
    return as_column(timestamp) >= timestamp_ntz_literal(months_before(as_of, months))


def dated_filename(prefix: str, day: ColumnOrName, extension: str = ".csv") -> Column:
    """Build a dated file name such as ``records_2022_07_01.csv``, or null if the date is null."""
    return concat(
        lit(prefix),
        translate(as_column(day).cast("date").cast("string"), "-", "_"),
        lit(extension),
    )
