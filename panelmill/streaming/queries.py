"""Entry points that run each streaming job from scratch over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelmill.plans.run import DEFAULT_RUN_CONTEXT, Run
from panelmill.sources.tables import PanelTables
from panelmill.streaming import audit, mail, meter, recruitment, sharing


def stream_recruitment_status(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Stream the event log and return each member's invitation and activation status."""
    return recruitment.RecruitmentStatus(
        PanelTables(spark, folder), run.study, run.output(spark, "status")
    ).catch_up()


def stream_invitation_matches(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Stream the event log and match each invitation to the first activation within a week."""
    return recruitment.InvitationMatches(
        PanelTables(spark, folder), run.study, run.output(spark, "matches")
    ).catch_up()


def stream_daily_sharing(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Stream the daily records and return the cohort's daily totals per country."""
    return sharing.DailySharing(
        PanelTables(spark, folder), run.study, run.output(spark, "daily-sharing")
    ).catch_up()


def stream_sharing_lapses(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Stream the daily records and return data-sharing lapses of a week or more."""
    return sharing.SharingLapses(
        PanelTables(spark, folder), run.as_of, run.output(spark, "lapses")
    ).catch_up()


def stream_primary_device(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Stream the metered activity and return each invited member's most active smartphone."""
    return meter.PrimaryDevices(
        PanelTables(spark, folder), run.study, run.output(spark, "primary-devices")
    ).catch_up()


def stream_mail_opens_hourly(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Stream the mail log and return open and opener counts per project and hour."""
    return mail.HourlyOpens(
        PanelTables(spark, folder), run.output(spark, "hourly-opens")
    ).catch_up()


def stream_signup_alarm(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Stream the sign-ups and return the open wrong-target findings."""
    return audit.SignupAuditMonitor(
        PanelTables(spark, folder), run.audit, run.as_of, run.output(spark, "alarm")
    ).catch_up()
