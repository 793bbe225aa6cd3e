"""Panel-wide extracts that each return a derived report column alongside its input columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from panelmill.functions.conditions import equality_flag, lookup_by_key
from panelmill.functions.dates import (
    calendar_month_diff,
    dated_filename,
    day_literal,
    timestamp_ntz_literal,
    parse_date,
)
from panelmill.functions.members import (
    android_version,
    cutoff_flags,
    launch_phase,
    seniority_tier,
)
from panelmill.plans.recruitment.cohort import get_invitations
from panelmill.plans.recruitment.profile import with_age
from panelmill.plans.run import DEFAULT_RUN_CONTEXT, Run
from panelmill.sources.tables import PanelTables


def member_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each member's birth and registration dates. Unparseable birth dates become null."""
    date_columns = [
        parse_date("p_fecha_nacimiento").alias("born_on"),
        expr("date(p_fecha_registro) AS registered_on"),
    ]
    return PanelTables(spark, folder).members.select("p_codigo", *date_columns)


def member_ages(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Return each member's age on the as-of date."""
    return with_age(PanelTables(spark, folder).members, run.as_of).select(
        "p_codigo", "p_fecha_nacimiento", "age"
    )


def member_age_bands(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Return each member's age band on the as-of date."""
    return with_age(PanelTables(spark, folder).members, run.as_of).select(
        "p_codigo", "age", "age_range"
    )


def months_in_panel(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Count the calendar month boundaries between each member's registration and the as-of date."""
    months = calendar_month_diff("p_fecha_registro", day_literal(run.as_of)).alias(
        "number_of_months"
    )
    return PanelTables(spark, folder).members.select(
        "p_codigo", "p_fecha_registro", months
    )


def member_seniority(spark: SparkSession, folder: str) -> DataFrame:
    """Return each member's seniority tier on the as-of date."""
    tier = seniority_tier("number_of_months").alias("seniority")
    return months_in_panel(spark, folder).select("p_codigo", "number_of_months", tier)


def install_android_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Android version of each install."""
    version = android_version("pdev_os").alias("Android_vers")
    return PanelTables(spark, folder).app_devices.select(
        "pdev_p_id", "pdev_os", version
    )


def installs_at_full_launch(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Flag whether each install was created before the study's full launch and used after it."""
    timestamp_columns = ["pdev_creation_timestamp", "pdev_last_login_timestamp"]
    installs = PanelTables(spark, folder).app_devices.select(
        "pdev_p_id", *timestamp_columns
    )
    return installs.withColumns(
        cutoff_flags(*timestamp_columns, timestamp_ntz_literal(run.study.full_launch))
    )


def invitation_phases(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Return the launch phase of each invitation, including invitations to erased members."""
    phase = launch_phase("evt_fecha_creacion", run.study.full_launch).alias("Launch")
    return get_invitations(PanelTables(spark, folder), run.study).select(
        "p_id", "enc_nombre", "evt_fecha_creacion", phase
    )


def mail_event_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return each mail event's timestamp from the column for its event type, or null if the type has none."""
    timestamp_by_type = {"Send": col("mail_timestamp"), "Open": col("open_timestamp")}
    mail_log = PanelTables(spark, folder).mail_log
    return mail_log.select(
        "mail_tags_panelist",
        "event_type",
        lookup_by_key("event_type", timestamp_by_type).alias("happened_at"),
    )


def member_flags(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Flag whether each member is ``frozen`` (0 if the status is null) and ``metering`` (null without a meter account)."""
    return PanelTables(spark, folder).members.select(
        "p_codigo",
        equality_flag("p_estado", run.study.frozen_status).alias("frozen"),
        equality_flag("meter_status", "running", null_as=None).alias("metering"),
    )


def load_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dated file name and record count for each load date in ``daily_records``."""
    file_name = dated_filename("daily_records_", "load_date").alias("file_name")
    load_counts = (
        PanelTables(spark, folder)
        .daily_records.groupBy("load_date")
        .agg(expr("count(*) AS records"))
    )
    return load_counts.select(file_name, "records")
