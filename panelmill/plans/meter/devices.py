"""Metered device usage by panel member."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, datediff, expr

from panelmill.functions.dates import date_from_key, date_key, day_literal, is_date_key
from panelmill.functions.members import meter_class
from panelmill.operators.graph import connected_components
from panelmill.operators.groups import top_one_per_group, with_group_totals
from panelmill.operators.sketches import find_heavy_hitters
from panelmill.operators.skew import find_hot_keys_per_column, skew_join
from panelmill.plans.recruitment.cohort import get_cohort_members
from panelmill.settings import StudySettings
from panelmill.sources.scratch import materialize
from panelmill.sources.tables import PanelTables

EXTRACT_COLUMNS = """
    p_codigo panelist_state device_key activity_date_key activity_time_key activity_type device_type
    device_installation_status device_activity_status device_first_activity_at_date_key""".split()


def get_summary_activity(tables: PanelTables, study: StudySettings) -> DataFrame:
    """Return rows with one of the study's activity types and a non-null member key, regardless of date."""
    return tables.activity.filter(
        col("activity_type").isin(*study.activity_types)
    ).filter("panelist_key IS NOT NULL")


def get_study_activity(tables: PanelTables, study: StudySettings) -> DataFrame:
    """Return summary activity since the study began. Date keys are compared numerically, without validation."""
    return get_summary_activity(tables, study).filter(
        f"activity_date_key > {study.activity_after_key}"
    )


def filter_to_smartphones(
    per_device: DataFrame, tables: PanelTables, study: StudySettings
) -> DataFrame:
    """Filter to devices of the study's device type. Aggregate per device first to avoid joining raw rows."""
    smartphones = tables.meter_devices.filter(
        col("device_type") == study.device_type
    ).select("device_key")
    return skew_join(per_device, smartphones, "device_key", "left_semi", costly=True)


def metered_activity_extract(
    tables: PanelTables, study: StudySettings, members: DataFrame | None = None
) -> DataFrame:
    """Return study activity for ``members`` (default: the cohort), enriched with member and device attributes.

    Rows with an unknown device are retained. Test accounts and malfunctioning meters can skew the join keys,
    so each join is salted when its dimension is too large to broadcast.
    """
    members = get_cohort_members(tables, study) if members is None else members
    activity = get_study_activity(tables, study)
    hot_member_keys, hot_device_keys = find_hot_keys_per_column(
        activity, "panelist_key", "device_key"
    )
    member_dim = members.select("panelist_key", "p_codigo", "panelist_state")
    member_activity = skew_join(
        activity, member_dim, "panelist_key", skewed_like=hot_member_keys
    )
    return skew_join(
        member_activity,
        tables.meter_devices,
        "device_key",
        "left",
        skewed_like=hot_device_keys,
    ).select(EXTRACT_COLUMNS)


def compute_smartphone_usage(tables: PanelTables, study: StudySettings) -> DataFrame:
    """Count the study's ``activity_rows`` per member key and smartphone."""
    per_device = get_study_activity(tables, study).groupBy("panelist_key", "device_key")
    return filter_to_smartphones(
        per_device.agg(expr("count(*) AS activity_rows")), tables, study
    )


def get_cohort_usage(cohort: DataFrame, usage: DataFrame) -> DataFrame:
    """Restrict smartphone usage to the cohort, weighting counts by the number of members sharing each key."""
    members_per_key = cohort.groupBy("panelist_key").agg(expr("count(*) AS holders"))
    cohort_usage = skew_join(usage, members_per_key, "panelist_key")
    return cohort_usage.selectExpr(
        "panelist_key", "device_key", "activity_rows * holders AS activity_rows"
    )


def find_most_active_devices(usage: DataFrame) -> DataFrame:
    """Return the device with the highest ``N`` for each member key, breaking ties by lowest device key.

    ``N`` is the device's total row count across all of its users.
    """
    totals = with_group_totals(
        materialize(usage, "cohort-usage"),
        ["device_key"],
        expr("sum(activity_rows) AS N"),
    )
    return top_one_per_group(
        totals.select("panelist_key", "device_key", "N"),
        ["panelist_key"],
        ["-N", "device_key"],
    )


def with_primary_device(
    members: DataFrame, usage: DataFrame, cohort: DataFrame
) -> DataFrame:
    """Add ``device_key`` and ``N`` for each member's most active smartphone, or nulls if there is none.

    ``members`` must have one row per member of the materialized ``cohort``.
    """
    return skew_join(
        members,
        find_most_active_devices(get_cohort_usage(cohort, usage)),
        "panelist_key",
        "left",
        skewed_like=cohort,
    )


def get_cohort_keys(tables: PanelTables, study: StudySettings) -> DataFrame:
    """Return each cohort member's ``p_codigo`` and warehouse ``panelist_key``, which may be null or shared."""
    return materialize(
        get_cohort_members(tables, study).select("p_codigo", "panelist_key"), "cohort"
    )


def get_cohort_devices(tables: PanelTables, study: StudySettings) -> DataFrame:
    """Return every cohort member with their primary device, or nulls if they have none."""
    cohort = get_cohort_keys(tables, study)
    return with_primary_device(
        cohort, compute_smartphone_usage(tables, study), cohort
    ).select("p_codigo", "device_key", "N")


def primary_device(tables: PanelTables, study: StudySettings) -> DataFrame:
    """Return each invited member's most active metered smartphone, excluding members without one."""
    return get_cohort_devices(tables, study).filter("N IS NOT NULL")


def classify_meter_coverage(
    tables: PanelTables, study: StudySettings, as_of: date
) -> DataFrame:
    """Classify invited members by whether their primary device was metered roughly every day of the study."""
    return get_cohort_devices(tables, study).withColumn(
        "meter_class", meter_class("N", study.start, as_of)
    )


def get_primary_devices_by_month(
    tables: PanelTables, study: StudySettings
) -> DataFrame:
    """Return each member key's top smartphone per month, by that key's own row count, and flag device switches."""
    valid_activity = get_summary_activity(tables, study).filter(
        is_date_key("activity_date_key")
    )
    per_month = valid_activity.groupBy(
        "panelist_key", "device_key", expr("int(activity_date_key DIV 100) AS month")
    )
    counts = filter_to_smartphones(
        per_month.agg(expr("count(*) AS activity_rows")), tables, study
    )
    primary_devices = top_one_per_group(
        counts, ["panelist_key", "month"], ["-activity_rows", "device_key"]
    ).selectExpr(
        "panelist_key",
        "make_date(int(month DIV 100), month % 100, 1) AS month_start",
        "device_key",
        "activity_rows",
        "lag(device_key) OVER (PARTITION BY panelist_key ORDER BY month) AS previous_device_key",
    )
    return primary_devices.withColumn(
        "switched", expr("(previous_device_key != device_key) IS TRUE")
    )


def find_inactive_meters(
    tables: PanelTables, as_of: date, lookback_days: int = 7
) -> DataFrame:
    """Find members with meter status ``running`` but no activity in the ``lookback_days`` before ``as_of``."""
    prior_activity = tables.activity.filter(
        f"activity_date_key < {date_key(as_of)}"
    ).filter(is_date_key("activity_date_key"))
    per_device = prior_activity.groupBy("panelist_key", "device_key").agg(
        expr("max(activity_date_key) AS last_key")
    )
    latest_activity = top_one_per_group(
        per_device, ["panelist_key"], ["-last_key", "device_key IS NULL", "device_key"]
    )

    running_meters = tables.members.filter("meter_status = 'running'").select(
        "p_codigo", "panelist_key"
    )
    is_inactive = (
        f"last_key IS NULL OR last_key < {date_key(as_of - timedelta(lookback_days))}"
    )
    inactive = materialize(
        skew_join(running_meters, latest_activity, "panelist_key", "left").filter(
            is_inactive
        ),
        "silent",
    )
    enriched = skew_join(inactive, tables.meter_devices, "device_key", "left")
    inactive_days = (datediff(day_literal(as_of), "last_active") - 1).alias(
        "silent_days"
    )
    return enriched.withColumn("last_active", date_from_key("last_key")).select(
        "p_codigo",
        "last_active",
        inactive_days,
        "device_key",
        "device_type",
        "device_installation_status",
    )


def find_shared_device_groups(tables: PanelTables) -> DataFrame:
    """Group member keys linked directly or transitively by shared devices, such as households and duplicate accounts.

    Each device's users are linked to its lowest member key (``anchor``), giving one edge per user instead of one
    per pair. Single-user devices, the vast majority, are excluded from the graph.
    """
    device_users = materialize(
        tables.activity.select("panelist_key", "device_key").dropna().distinct(),
        "device-users",
    )
    anchor_expr = expr("min(panelist_key) AS anchor")
    edges = materialize(
        with_group_totals(device_users, ["device_key"], anchor_expr), "anchored"
    )
    components = connected_components(edges.select("panelist_key", "anchor")).toDF(
        "panelist_key", "component"
    )

    vertices = edges.groupBy("panelist_key").agg(
        expr("count_if(panelist_key = anchor) AS anchored_devices")
    )
    labelled_vertices = vertices.join(components, "panelist_key", "left")
    groups = with_group_totals(
        materialize(
            labelled_vertices.withColumn(
                "component", coalesce("component", "panelist_key")
            ),
            "labelled-keys",
        ),
        ["component"],
        expr("min(panelist_key) AS group_id"),
        expr("count(*) AS group_members"),
        expr("sum(anchored_devices) AS group_devices"),
    )
    return groups.select("panelist_key", "group_id", "group_members", "group_devices")


def find_heavy_hitter_devices(
    tables: PanelTables, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find every device with at least ``share`` of all rows. No device below ``share - tolerance`` is returned."""
    activity = tables.activity.filter("device_key IS NOT NULL")
    return find_heavy_hitters(
        activity, "device_key", share - tolerance / 2, max_error=tolerance / 4
    )
