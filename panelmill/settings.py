"""Study and audit configuration. Jobs take these values as arguments instead of hardcoding them."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from datetime import date, datetime
from pathlib import Path


@dataclass(frozen=True)
class Wave:
    """A recruitment wave. It matches an invitation if it lists the member's country or the invitation's survey."""

    start: datetime
    countries: tuple[str, ...] = ()
    surveys: tuple[str, ...] = ()


@dataclass(frozen=True)
class StudySettings:
    """Settings for a study that invites panel members to share data through an app. Defaults match the 2022 study."""

    surveys: tuple[str, ...] = (
        "app_BR",
        "app_MX",
        "app_PE",
        "app_CO",
        "app_AR",
        "app_ES",
        "app_MX_AB",
    )
    control_survey: str = "app_MX"
    test_survey: str = "app_MX_AB"
    countries: tuple[str, ...] = ("BR", "MX", "PE", "CO", "AR", "ES")
    mail_projects: tuple[str, ...] = (
        "study_1",
        "study_2",
        "study_3",
        "study_4",
        "study_5",
        "study_6",
    )

    # Panel database codes for event types, completed-survey subtypes and member statuses.
    invitation_type: int = 20
    answer_type: int = 21
    activation_subtypes: tuple[str, ...] = ("CO_0", "CO_1", "CO_2", "CO_3")
    active_status: int = 70
    frozen_status: int = 81

    # Profile variable IDs for interest in the app and socio-economic level (SEL).
    interest_variables: tuple[int, ...] = (101, 102, 103, 104)
    sel_variables: tuple[int, ...] = (201, 202, 203, 204, 205)

    # Metered activity filters: daily summary rows from smartphones after this yyyymmdd date key.
    activity_after_key: int = 20220301
    activity_types: tuple[str, ...] = ("all",)
    device_type: str = "smartphone"

    # Study schedule. If several waves match an invitation, the first one listed takes precedence.
    start: date = date(2022, 3, 2)
    full_launch: datetime = datetime(2022, 3, 2, 0, 3, 15)
    waves: tuple[Wave, ...] = (
        Wave(datetime(2022, 3, 27, 0, 0, 1), countries=("AR", "PE", "CO", "ES")),
        Wave(datetime(2022, 5, 16, 0, 0, 1), surveys=("app_MX_AB",)),
        Wave(datetime(2022, 3, 2, 0, 0, 1), countries=("MX", "BR")),
    )


@dataclass(frozen=True)
class AuditSettings:
    """Settings for a mapping audit: the sign-up campaigns to check and the expected panel for their members."""

    country: str = "ES"
    member_status: int = 70
    lookback_months: int = 1
    # SQL LIKE pattern for the title of a campaign's first survey, so the underscore matches any single character.
    title_pattern: str = "FIRST_ACTIVITY%"
    expected_panel: str = "panel_esp"
    # The variable whose count the others should match. If None, use the expected panel's first variable by name.
    baseline_variable: str | None = None


STUDY = StudySettings()
AUDIT = AuditSettings()

# End date of the 2022 study. Jobs never read the system clock, so reruns are deterministic.
AS_OF = date(2022, 7, 1)


def load_settings(path: str) -> tuple[StudySettings, AuditSettings]:
    """Load a TOML file whose ``[study]`` and ``[audit]`` tables override the defaults. Unknown keys raise TypeError."""

    def convert_lists_to_tuples(section: dict) -> dict:
        return {
            key: tuple(value) if isinstance(value, list) else value
            for key, value in section.items()
        }

    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    study = convert_lists_to_tuples(config.pop("study", {}))
    audit = convert_lists_to_tuples(config.pop("audit", {}))
    if config:
        raise TypeError(f"Unknown settings: {', '.join(config)}")
    if "waves" in study:
        study["waves"] = tuple(
            Wave(**convert_lists_to_tuples(wave)) for wave in study["waves"]
        )
    return StudySettings(**study), AuditSettings(**audit)
