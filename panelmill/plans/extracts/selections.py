"""Extracts that filter, project and clean a single table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit

from panelmill.functions.conditions import blank_to_null, conditional_update
from panelmill.functions.dates import (
    date_range,
    timestamp_ntz_literal,
    within_trailing_months,
)
from panelmill.operators.pivot import coerce_types
from panelmill.operators.skew import skew_join
from panelmill.plans.audit.checks import majority_deviations, get_majority_targets
from panelmill.plans.audit.snapshot import (
    SNAPSHOT_COLUMNS,
    SOURCE_VARIABLE_COLUMN,
    get_audited_campaigns,
    materialize_snapshot,
)
from panelmill.plans.mail.lists import mail_lists
from panelmill.plans.run import DEFAULT_RUN_CONTEXT, Run
from panelmill.plans.sharing.matrix import activity_matrix
from panelmill.sources.tables import PanelTables


def member_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Return each member's country, code and meter status with human-readable column names."""
    members = PanelTables(spark, folder).members
    return members.selectExpr(
        "p_pais AS country", "p_codigo AS code", "meter_status AS `meter status`"
    )


def permission_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the permission changes with columns renamed to match the report."""
    changes = PanelTables(spark, folder).geoloc
    return changes.withColumnsRenamed(
        {"panelist_code": "p_codigo", "geo_state": "geoloc_state"}
    )


def mail_log_without_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mail log without its long, personalised links."""
    return PanelTables(spark, folder).mail_log.drop("click_link", "click_link_tags")


def flagged_opens(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Return the study's open events with the constant ``opened`` flag that is joined into the report."""
    return mail_lists(PanelTables(spark, folder), run.study).opens.withColumn(
        "opened", lit(1)
    )


def dormant_installs(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Return pre-study installs that are not closed and whose last login is null or before the study start."""
    study_start = timestamp_ntz_literal(run.study.start)
    last_login = col("pdev_last_login_timestamp")
    pre_study_installs = PanelTables(spark, folder).app_devices.filter(
        col("pdev_creation_timestamp") < study_start
    )
    return pre_study_installs.filter(
        (col("pdev_session_status") != "CLOSED")
        & (last_login.isNull() | (last_login < study_start))
    )


def completion_events(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Return events with a completion subtype, across all surveys."""
    is_completed = col("evt_subtipo_participacion").isin(*run.study.activation_subtypes)
    return PanelTables(spark, folder).events.filter(is_completed)


def first_activity_campaigns(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Return the campaigns whose title matches the audit pattern."""
    return get_audited_campaigns(PanelTables(spark, folder), run.audit)


def new_members(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Return the members registered since ``lookback_months`` calendar months before the as-of date."""
    members = PanelTables(spark, folder).members.select(
        "p_codigo", "p_pais", "p_fecha_registro"
    )
    return members.filter(
        within_trailing_months("p_fecha_registro", run.audit.lookback_months, run.as_of)
    )


def activity_since_study_start(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Return all metered activity after the study's first date key."""
    return PanelTables(spark, folder).activity.filter(
        col("activity_date_key") > run.study.activity_after_key
    )


def effective_meter_status(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Return each member's meter status, overridden by ``unlinked`` (no warehouse key) or ``frozen`` (takes precedence)."""
    overrides = [
        (isnull("panelist_key"), "unlinked"),
        (col("p_estado") == run.study.frozen_status, "frozen"),
    ]
    status = conditional_update(col("meter_status"), overrides)
    return PanelTables(spark, folder).members.select(
        "p_codigo", status.alias("meter_status")
    )


def members_with_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Return each member's sex and meter status, filling nulls with 0 (unstated) and ``none`` respectively."""
    members = PanelTables(spark, folder).members.select(
        "p_codigo", "p_sexo", "meter_status"
    )
    return members.fillna({"p_sexo": 0, "meter_status": "none"})


def app_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Return each install's app version, converting blank version names to null."""
    version_name = blank_to_null("pdev_version_name").alias("pdev_version_name")
    return PanelTables(spark, folder).app_devices.select(
        "pdev_p_id", "pdev_version_code", version_name
    )


def complete_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mappings with a non-null connector, variable and target."""
    return PanelTables(spark, folder).mappings.dropna()


def numeric_recent_matrix(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Build the activity matrix for the last three full days, with values cast to double for statistical software."""
    days = date_range(run.as_of - timedelta(3), run.as_of - timedelta(1))
    return coerce_types(activity_matrix(PanelTables(spark, folder), run.study, days))


def deviations_after_redirect(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Dry-run remapping incorrect targets to the majority target and return the remaining deviations (none expected)."""
    snapshot = materialize_snapshot(PanelTables(spark, folder), run.audit, run.as_of)
    with_majority = skew_join(
        snapshot, get_majority_targets(snapshot), SOURCE_VARIABLE_COLUMN, "left"
    )
    remapped = with_majority.withColumn(
        "vd_nombre",
        expr("if(vd_nombre != majority_target, majority_target, vd_nombre)"),
    )
    return majority_deviations(remapped.select(SNAPSHOT_COLUMNS).distinct())
