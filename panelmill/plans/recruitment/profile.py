"""Attributes of invited members: profile answers, app device, demographics and region."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from panelmill.functions.conditions import equality_flag
from panelmill.functions.dates import age_years, calendar_month_diff, parse_date
from panelmill.functions.members import (
    age_band,
    android_version,
    cutoff_flags,
    launch_phase,
    seniority_tier,
    wave_start,
)
from panelmill.operators.groups import latest_with_ties
from panelmill.operators.joins import (
    COPIES_COLUMN,
    skew_left_join_with_counts,
    skew_left_join,
)
from panelmill.operators.skew import find_present_keys, replicate_rows, skew_join
from panelmill.plans.recruitment.cohort import get_invitations, get_member_invitations
from panelmill.settings import StudySettings
from panelmill.sources.tables import PanelTables

# Source join keys for invitations, answers and devices.
EVENT_MEMBER_KEY = "eventos_panelista.evt_p_id"
ANSWER_MEMBER_KEY = "panelistas_variables_select.pv_p_id"
DEVICE_MEMBER_KEY = "panelistas_devices.pdev_p_id"
PROFILE_KEYS = (EVENT_MEMBER_KEY, ANSWER_MEMBER_KEY, DEVICE_MEMBER_KEY)

# The countries that have a region list in the catalog.
REGION_COUNTRIES = ("CL", "AR", "BR", "MX", "ES")

INVITED_COHORT_COLUMNS = """
    p_codigo enc_nombre evt_fecha_creacion SEL p_pais p_sexo p_fecha_nacimiento p_fecha_registro p_estado pdev_p_id
    pdev_creation_timestamp pdev_last_login_timestamp pdev_session_status pdev_platform pdev_os pv_valor
    pdev_version_code pdev_version_name""".split()

LATEST_DEVICE_COLUMNS = """
    pdev_p_id pdev_creation_timestamp pdev_last_login_timestamp pdev_platform pdev_os pdev_version_code
    Android_vers last_login_any""".split()

CUTOFF_FLAG_COLUMNS = """
    p_codigo enc_nombre p_pais pdev_creation_timestamp pdev_last_login_timestamp
    installed_before logged_in_after""".split()

DEMOGRAPHIC_COLUMNS = """
    p_codigo enc_nombre evt_fecha_creacion p_fecha_nacimiento p_fecha_registro age age_range number_of_months
    seniority Launch frozen Additional_test""".split()


def get_profile_answers(
    tables: PanelTables, variable_ids: Sequence[int], output_column: str
) -> DataFrame:
    """Return ``p_id`` and the value of each answer for one attribute, which may span several variable IDs."""
    return (
        tables.answers.filter(col("pv_vd_id").isin(*variable_ids))
        .select("pv_p_id", "pv_valor")
        .toDF("p_id", output_column)
    )


def get_latest_devices(tables: PanelTables) -> DataFrame:
    """Return each member's most recently created app devices, including ties, keyed by ``p_id``."""
    (hot_keys,) = tables.hot_keys(DEVICE_MEMBER_KEY)
    latest_devices = latest_with_ties(
        tables.app_devices, "pdev_p_id", "pdev_creation_timestamp", hot=hot_keys
    )
    return latest_devices.selectExpr("pdev_p_id AS p_id", "*")


def get_latest_app_device_details(tables: PanelTables) -> DataFrame:
    """Return the latest app devices with their Android version and the member's last login on any device."""
    last_login = expr("max(pdev_last_login_timestamp) AS last_login_any")
    latest_devices = latest_with_ties(
        tables.app_devices, "pdev_p_id", "pdev_creation_timestamp", also=[last_login]
    )
    return latest_devices.withColumn("Android_vers", android_version("pdev_os")).select(
        LATEST_DEVICE_COLUMNS
    )


def invited_cohort(tables: PanelTables, study: StudySettings) -> DataFrame:
    """Build one row per member invitation, interest answer, SEL answer and latest device, without deduplication."""
    return replicate_rows(
        build_profiles_with_counts(
            tables, study, get_invitations(tables, study), tables.members
        ),
        COPIES_COLUMN,
    )


def build_profiles_with_counts(
    tables: PanelTables,
    study: StudySettings,
    invitations: DataFrame,
    members: DataFrame,
) -> DataFrame:
    """Build the cohort for the given invitations and members, counting duplicate answers and devices in ``copies``."""
    event_hot_keys, answer_hot_keys, _ = tables.hot_keys(*PROFILE_KEYS)
    answer_dfs = [
        get_profile_answers(tables, study.interest_variables, "pv_valor"),
        get_profile_answers(tables, study.sel_variables, "SEL"),
    ]
    hot_keys = [
        event_hot_keys,
        *(find_present_keys(df, "p_id", answer_hot_keys) for df in answer_dfs),
        _find_latest_device_hot_keys(tables),
    ]
    profiles = skew_left_join_with_counts(
        invitations,
        "p_id",
        [*answer_dfs, get_latest_devices(tables)],
        [members],
        hot=hot_keys,
    )
    return profiles.filter("p_codigo IS NOT NULL").select(
        *INVITED_COHORT_COLUMNS, COPIES_COLUMN
    )


def with_device_flags(df: DataFrame, study: StudySettings) -> DataFrame:
    """Add ``installed_before``, ``logged_in_after`` and ``Android_vers`` to invitations joined with devices."""
    cutoff = wave_start("p_pais", "enc_nombre", study.waves)
    flags = cutoff_flags("pdev_creation_timestamp", "pdev_last_login_timestamp", cutoff)
    return df.withColumns({**flags, "Android_vers": android_version("pdev_os")})


def get_invitation_devices(tables: PanelTables, study: StudySettings) -> DataFrame:
    """Return one row per invitation and latest device, with device flags. Invitations without a device are kept."""
    event_hot_keys, _ = tables.hot_keys(EVENT_MEMBER_KEY, DEVICE_MEMBER_KEY)
    hot_keys = [event_hot_keys, _find_latest_device_hot_keys(tables)]
    joined = skew_left_join(
        get_invitations(tables, study),
        "p_id",
        [get_latest_devices(tables)],
        [tables.members],
        hot=hot_keys,
    )
    return with_device_flags(joined.filter("p_codigo IS NOT NULL"), study)


def build_install_cutoff_flags(tables: PanelTables, study: StudySettings) -> DataFrame:
    """Flag whether the app was installed before, and used after, the start of each invitation's wave."""
    return get_invitation_devices(tables, study).select(CUTOFF_FLAG_COLUMNS)


def with_demographics(df: DataFrame, study: StudySettings, as_of: date) -> DataFrame:
    """Add age, seniority, launch phase and flags to invitations, converting birth and registration to dates."""
    parsed = df.withColumns(
        {
            "p_fecha_nacimiento": parse_date("p_fecha_nacimiento"),
            "p_fecha_registro": expr("date(p_fecha_registro)"),
        }
    )
    enriched = parsed.withColumns(
        {
            "age": age_years("p_fecha_nacimiento", as_of),
            "number_of_months": calendar_month_diff(
                "p_fecha_registro", "evt_fecha_creacion"
            ),
        }
    )
    return enriched.withColumns(
        {
            "age_range": age_band("age"),
            "seniority": seniority_tier("number_of_months"),
            "Launch": launch_phase("evt_fecha_creacion", study.full_launch),
            "frozen": equality_flag("p_estado", study.frozen_status),
            "Additional_test": equality_flag("enc_nombre", study.test_survey),
        }
    )


def build_invitation_demographics(
    tables: PanelTables, study: StudySettings, as_of: date
) -> DataFrame:
    """Return age, age band, seniority, launch phase, and the frozen and A/B flags for each invitation."""
    return with_demographics(
        get_member_invitations(tables, study), study, as_of
    ).select(DEMOGRAPHIC_COLUMNS)


def with_age(members: DataFrame, as_of: date) -> DataFrame:
    """Add ``age`` and ``age_range``, in two steps to avoid reparsing the birth date for each band."""
    members_with_age = members.withColumn(
        "age", age_years(parse_date("p_fecha_nacimiento"), as_of)
    )
    return members_with_age.withColumn("age_range", age_band("age"))


def with_region(members: DataFrame, tables: PanelTables) -> DataFrame:
    """Add each member's ``region``. Region IDs are reused across countries, so the join key includes the country."""
    locations = tables.catalog.filter("cat_tipo = 'ubicacion'").selectExpr(
        "cat_id AS p_ub_id", "ub_nivel_1"
    )
    regions = tables.catalog.filter(
        col("cat_tipo").isin([f"region_{country}" for country in REGION_COUNTRIES])
    )
    region_lookup = regions.selectExpr(
        "cat_id AS ub_nivel_1",
        "split_part(cat_tipo, '_', 2) AS p_pais",
        "cat_nombre AS region",
    )
    member_locations = skew_join(members, locations, "p_ub_id", "left")
    return skew_join(
        member_locations, region_lookup, ["ub_nivel_1", "p_pais"], "left"
    ).drop("ub_nivel_1")


def member_region(tables: PanelTables) -> DataFrame:
    """Return each member's region, or null if the country has no region list or a lookup has no match."""
    return with_region(tables.members, tables).select("p_codigo", "p_pais", "region")


def _find_latest_device_hot_keys(tables: PanelTables) -> frozenset:
    dated_devices = tables.app_devices.filter("pdev_creation_timestamp IS NOT NULL")
    return find_present_keys(
        dated_devices, "pdev_p_id", *tables.hot_keys(DEVICE_MEMBER_KEY)
    )
