"""Entry points for the data-sharing jobs, which read from a folder of Parquet tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from panelmill.functions.dates import date_range
from panelmill.plans.run import DEFAULT_RUN_CONTEXT, Run
from panelmill.plans.sharing import habits, matrix, permissions
from panelmill.sources.sinks import publish
from panelmill.sources.tables import PanelTables


def activity_matrix(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Publish the member-by-date matrix and return it with its date columns concatenated into one."""
    wide_df = matrix.activity_matrix(PanelTables(spark, folder), run.study)
    return matrix.concat_date_columns(publish(wide_df, run.output(spark, "matrix")))


def activity_matrix_for_dates(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Build the activity matrix for the seven days ending on the as-of date."""
    week_dates = date_range(run.as_of - timedelta(6), run.as_of)
    return matrix.activity_matrix(PanelTables(spark, folder), run.study, week_dates)


def sharing_retention(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Compute weekly data-sharing retention for each activation-week cohort."""
    return habits.compute_sharing_retention(
        PanelTables(spark, folder), run.study, run.as_of
    )


def sharing_streaks(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Compute each member's streaks of consecutive sharing days."""
    return habits.sharing_streaks(PanelTables(spark, folder), run.as_of)


def sharing_survival(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Run a survival analysis of how long members keep sharing data, per country."""
    return habits.compute_sharing_survival(PanelTables(spark, folder), run.as_of)


def rolling_active_members(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Count members who shared data in rolling 1-, 7- and 28-day windows, per country and study day."""
    return habits.count_rolling_active_members(
        PanelTables(spark, folder), run.study.start, run.as_of - timedelta(1)
    )


def sharing_meter_agreement(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Measure the agreement between app and meter activity days for each invited member."""
    return habits.compute_sharing_meter_agreement(
        PanelTables(spark, folder), run.study, run.as_of
    )


def geoloc_current_upsert(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Upsert the permission log in batches into a new table of current permissions."""
    current_permissions = permissions.CurrentPermissions(
        spark, run.output(spark, "permissions")
    )
    current_permissions.catch_up(PanelTables(spark, folder).geoloc)
    return current_permissions.read()


def geoloc_state_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the permission log into validity periods per member."""
    return permissions.build_permission_periods(PanelTables(spark, folder))


def sharing_by_geoloc_state(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily sharing members by end-of-day permission state."""
    return permissions.count_sharing_by_permission(PanelTables(spark, folder))
