"""Derived member, invitation and device columns used in reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import when

from panelmill.functions import ColumnOrName, as_column
from panelmill.functions.conditions import bucketize, first_match, lookup_by_key
from panelmill.functions.dates import timestamp_ntz_literal
from panelmill.settings import Wave

# Age bands, keyed by minimum age.
AGE_BANDS = {16: "16_24", 25: "25_34", 35: "35_44", 45: "45_54", 55: "55_64", 65: "65+"}

# Seniority tiers above tier 1, keyed by minimum panel tenure in months.
SENIORITY_TIERS = {4: 2, 12: 3, 36: 4, 72: 5}

# Android releases by API level. Lower levels are "Other"; higher ones have no label.
ANDROID_RELEASES = {28: "9", 29: "10", 30: "11", 31: "12"}

_DECIMAL_PATTERN = r"\A *[+-]?(\d+\.?\d*|\.\d+) *\z"


def age_band(age: ColumnOrName) -> Column:
    """Return the age band, or null if the age is null or below 16."""
    return bucketize(age, AGE_BANDS)


def seniority_tier(tenure_months: ColumnOrName) -> Column:
    """Map panel tenure to a tier from 1 to 5. Members who registered after the invitation are in tier 1."""
    return bucketize(tenure_months, SENIORITY_TIERS, below=1)


def android_version(os_version: ColumnOrName) -> Column:
    """Parse an OS version string as an API level and return its Android release. The platform is not checked."""
    os_version = as_column(os_version)
    api_level = os_version.try_cast("double")
    release = lookup_by_key(
        api_level, ANDROID_RELEASES, when(api_level < min(ANDROID_RELEASES), "Other")
    )
    return when(os_version.rlike(_DECIMAL_PATTERN), release)


def launch_phase(invited_at: ColumnOrName, full_launch: datetime) -> Column:
    """Return ``soft`` before the full launch, ``full`` from then on, or null if ``invited_at`` is null."""
    is_soft_launch = as_column(invited_at) < timestamp_ntz_literal(full_launch)
    return when(is_soft_launch, "soft").when(~is_soft_launch, "full")


def wave_start(
    country: ColumnOrName, survey: ColumnOrName, waves: Sequence[Wave]
) -> Column:
    """Return the start of the first wave matching an invitation's country or survey, or null if none matches."""
    country, survey = as_column(country), as_column(survey)
    rules = [
        (
            country.isin(*wave.countries) | survey.isin(*wave.surveys),
            timestamp_ntz_literal(wave.start),
        )
        for wave in waves
    ]
    return first_match(rules)


def cutoff_flags(
    created_at: ColumnOrName, last_login: ColumnOrName, cutoff: Column
) -> dict[str, Column]:
    """Flag app installs before the cutoff (``installed_before``) and logins at or after it (``logged_in_after``).

    A null timestamp yields 0, since the app was never installed or used. Otherwise, a null cutoff yields null.
    """
    created_at = as_column(created_at)
    last_login = as_column(last_login)
    return {
        "installed_before": (created_at.isNotNull() & (created_at < cutoff)).cast(
            "int"
        ),
        "logged_in_after": (last_login.isNotNull() & (last_login >= cutoff)).cast(
            "int"
        ),
    }


def meter_class(activity_count: ColumnOrName, invited_on: date, as_of: date) -> Column:
    """Return 1 if the activity row count is at least the days since the invitation minus one, else 2. Preserve nulls."""
    return bucketize(
        activity_count, {as_of.toordinal() - invited_on.toordinal() - 1: 1}, below=2
    )
