"""Extracts that aggregate, rank and sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, desc, expr

from panelmill.operators.groups import (
    group_mode,
    latest_with_ties,
    sorted_string_agg,
    top_one_per_group,
    with_group_totals,
)
from panelmill.operators.pivot import count_pivot, row_total
from panelmill.plans.audit.checks import compute_baseline_count
from panelmill.plans.audit.snapshot import (
    SOURCE_VARIABLE_COLUMN,
    mapping_snapshot,
    with_target_names,
)
from panelmill.plans.meter.devices import get_study_activity
from panelmill.plans.recruitment.cohort import is_activation
from panelmill.plans.run import DEFAULT_RUN_CONTEXT, Run
from panelmill.sources.tables import PanelTables

# Maps each mail event type to the name of its count column.
MAIL_EVENT_COLUMNS = {
    event_type: f"{event_type.lower()}s"
    for event_type in ("Send", "Open", "Click", "Bounce", "Complaint")
}


def last_app_use(spark: SparkSession, folder: str) -> DataFrame:
    """Return each member's latest install and login timestamps, which may come from different devices."""
    per_member = PanelTables(spark, folder).app_devices.groupBy("pdev_p_id")
    return per_member.agg(
        expr("max(pdev_creation_timestamp) AS last_install"),
        expr("max(pdev_last_login_timestamp) AS last_login"),
    )


def device_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count activity rows per device and activity type, including null grouping keys."""
    return (
        PanelTables(spark, folder)
        .activity.groupBy("device_key", "activity_type")
        .agg(expr("count(*) AS N"))
    )


def device_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct pairs of member key and device key."""
    return (
        PanelTables(spark, folder)
        .activity.select("panelist_key", "device_key")
        .distinct()
    )


def completed_survey_count(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Return a single row with the number of completion events across all surveys."""
    return PanelTables(spark, folder).events.agg(
        count_if(is_activation(run.study)).alias("completed")
    )


def mail_event_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot mail event counts per recipient on the five known event types, ignoring other types."""
    return count_pivot(
        PanelTables(spark, folder).mail_log,
        "mail_tags_panelist",
        "event_type",
        MAIL_EVENT_COLUMNS,
    )


def mail_event_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the ``mail_event_matrix`` counts for each recipient. Unknown event types are excluded."""
    total = row_total(list(MAIL_EVENT_COLUMNS.values()))
    return mail_event_matrix(spark, folder).select(
        "mail_tags_panelist", total.alias("events")
    )


def usual_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each variable's most frequent target id across all mappings."""
    return group_mode(
        PanelTables(spark, folder).mappings,
        [SOURCE_VARIABLE_COLUMN],
        "comp_destination_vd_id",
    )


def first_campaign_per_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the campaign that recruited each panel's earliest member."""
    signups = PanelTables(spark, folder).members.dropna(
        subset=["p_fecha_registro", "p_cam_id"]
    )
    memberships = signups.selectExpr(
        "explode(pa_nombres) AS pa_nombre", "p_cam_id", "p_fecha_registro"
    )
    return top_one_per_group(
        memberships, ["pa_nombre"], ["p_fecha_registro", "p_cam_id"]
    )


def targets_per_variable(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct target ids per variable across all mappings, counting null as a value."""
    distinct_pairs = (
        PanelTables(spark, folder)
        .mappings.select(SOURCE_VARIABLE_COLUMN, "comp_destination_vd_id")
        .distinct()
    )
    return distinct_pairs.groupBy(SOURCE_VARIABLE_COLUMN).agg(
        expr("count(*) AS targets")
    )


def latest_permission_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest permission changes per member code, keeping ties to expose conflicting states."""
    return latest_with_ties(
        PanelTables(spark, folder).geoloc, "panelist_code", "geo_date"
    )


def activity_with_device_totals(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Return each study activity row with the count of study activity rows for its device."""
    activity = get_study_activity(PanelTables(spark, folder), run.study)
    activity_keys = activity.select("panelist_key", "device_key", "activity_date_key")
    return with_group_totals(activity_keys, ["device_key"], expr("count(*) AS N"))


def most_used_devices(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """For each member key, return the device with the most study activity by that member, regardless of device type."""
    activity = get_study_activity(PanelTables(spark, folder), run.study).filter(
        "device_key IS NOT NULL"
    )
    counts = activity.groupBy("panelist_key", "device_key").agg(expr("count(*) AS N"))
    return top_one_per_group(counts, ["panelist_key"], ["-N", "device_key"])


def sorted_link_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count mappings per variable and target id, sorted by variable (byte order, nulls first), then count descending."""
    per_pair = PanelTables(spark, folder).mappings.groupBy(
        SOURCE_VARIABLE_COLUMN, "comp_destination_vd_id"
    )
    return per_pair.agg(expr("count(*) AS N")).orderBy(
        SOURCE_VARIABLE_COLUMN, desc("N"), "comp_destination_vd_id"
    )


def audit_baseline(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Return a single row with the audit's baseline variable and expected count."""
    return compute_baseline_count(
        mapping_snapshot(PanelTables(spark, folder), run.audit, run.as_of), run.audit
    )


def target_name_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenate each variable's target names, using NA for unknown targets. List length is bounded by the catalog size."""
    tables = PanelTables(spark, folder)
    distinct_pairs = (
        with_target_names(tables.mappings, tables)
        .select(SOURCE_VARIABLE_COLUMN, "vd_nombre")
        .distinct()
    )
    return distinct_pairs.groupBy(SOURCE_VARIABLE_COLUMN).agg(
        sorted_string_agg("vd_nombre").alias("targets")
    )
