"""Extracts that join or union tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from panelmill.operators.joins import skew_left_join, with_presence_flag
from panelmill.operators.sets import find_missing_pairs, union_all
from panelmill.operators.skew import skew_join
from panelmill.plans.audit.snapshot import (
    SOURCE_VARIABLE_COLUMN,
    get_campaign_panels,
    build_snapshot_for_panels,
)
from panelmill.plans.mail.lists import mail_lists
from panelmill.plans.meter.devices import metered_activity_extract
from panelmill.plans.recruitment.cohort import (
    activations,
    get_cohort_members,
    get_member_invitations,
)
from panelmill.plans.recruitment.profile import get_profile_answers, with_region
from panelmill.plans.run import DEFAULT_RUN_CONTEXT, Run
from panelmill.sources.tables import PanelTables


def member_states(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Join each invited member to their app sessions (``state_x``) and permission changes (``state_y``)."""
    tables = PanelTables(spark, folder)
    sessions = tables.app_devices.selectExpr(
        "pdev_p_id AS p_id", "pdev_session_status AS state"
    )
    permissions = tables.geoloc.selectExpr(
        "panelist_code AS p_codigo", "geo_state AS state"
    )
    cohort = get_cohort_members(tables, run.study).select("p_id", "p_codigo")
    member_sessions = skew_left_join(cohort, "p_id", [sessions], even_base=True)
    return skew_left_join(member_sessions.drop("p_id"), "p_codigo", [permissions])


def invitation_log(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Return the member code, survey name and timestamp of each study invitation."""
    invitations = get_member_invitations(PanelTables(spark, folder), run.study)
    return invitations.select("p_codigo", "enc_nombre", "evt_fecha_creacion")


def member_attributes(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Return each member's app interest and SEL, null if unanswered. Multiple answers produce multiple rows."""
    tables = PanelTables(spark, folder)
    attributes = {
        "interest": run.study.interest_variables,
        "SEL": run.study.sel_variables,
    }
    answers = [
        get_profile_answers(tables, variables, name)
        for name, variables in attributes.items()
    ]
    return skew_left_join(tables.members, "p_id", answers, even_base=True).select(
        "p_codigo", *attributes
    )


def cohort_permission_changes(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Return the permission changes of invited members."""
    tables = PanelTables(spark, folder)
    cohort_codes = get_cohort_members(tables, run.study).selectExpr(
        "p_codigo AS panelist_code"
    )
    return skew_join(tables.geoloc, cohort_codes, "panelist_code", "left_semi")


def cohort_regions(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Return the region of each invited member."""
    tables = PanelTables(spark, folder)
    return with_region(get_cohort_members(tables, run.study), tables).select(
        "p_codigo", "p_pais", "region"
    )


def sharer_meter_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the meter status for each member code in ``daily_records``, or null for erased members."""
    tables = PanelTables(spark, folder)
    member_codes = tables.daily_records.select("panelist_code").distinct()
    accounts = member_codes.join(
        tables.members, expr("panelist_code = p_codigo"), "left"
    )
    return accounts.select("panelist_code", "meter_status")


def panel_activity(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Return panel-wide metered activity since the study began, with member and device attributes."""
    tables = PanelTables(spark, folder)
    return metered_activity_extract(tables, run.study, tables.members)


def response_flags(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Flag invited members as ``activated`` (else 0) and ``opened`` (else null). Members repeat once per activation."""
    tables = PanelTables(spark, folder)
    members = get_cohort_members(tables, run.study).select("p_id", "p_codigo")
    with_opened = with_presence_flag(
        members, mail_lists(tables, run.study).opens, "p_codigo", "opened", dedupe=True
    )
    flagged = with_presence_flag(
        with_opened, activations(tables, run.study), "p_id", "activated", default=0
    )
    return flagged.select("p_codigo", "activated", "opened")


def all_time_snapshot(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Build the audit snapshot for all matching campaigns that ever had a sign-up, regardless of country or status."""
    tables = PanelTables(spark, folder)
    return build_snapshot_for_panels(
        tables, run.audit, get_campaign_panels(tables.members)
    )


def contested_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Return all mappings whose source variable (including null) maps to more than one target id."""
    mappings = PanelTables(spark, folder).mappings
    has_multiple_targets = expr(
        "min(comp_destination_vd_id) < max(comp_destination_vd_id) AS is_contested"
    )
    conflicts = (
        mappings.groupBy(SOURCE_VARIABLE_COLUMN)
        .agg(has_multiple_targets, expr("count(*) AS N"))
        .filter("is_contested")
    )
    return skew_join(mappings, conflicts, SOURCE_VARIABLE_COLUMN, null_safe=True).drop(
        "is_contested"
    )


def unsent_study_mails(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """For each invited member, return the study mailings that were sent only to other recipients."""
    tables = PanelTables(spark, folder)
    in_study = col("mail_tags_project").isin(*run.study.mail_projects)
    send_events = tables.mail_log.filter("event_type = 'Send'").filter(in_study)
    sent_pairs = send_events.selectExpr(
        "mail_tags_panelist AS p_codigo", "mail_tags_project"
    )
    return find_missing_pairs(
        get_cohort_members(tables, run.study).select("p_codigo"),
        sent_pairs.select("mail_tags_project"),
        sent_pairs,
    )


def mail_responses(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Union the open and click lists, filling missing columns with null."""
    return union_all(mail_lists(PanelTables(spark, folder), run.study))
