"""Entry points for running the meter jobs on a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelmill.plans.meter import daily_counts, devices, usage
from panelmill.plans.run import DEFAULT_RUN_CONTEXT, Run
from panelmill.sources.sinks import publish
from panelmill.sources.tables import PanelTables


def metered_activity_extract(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Extract the cohort's metered activity since the study began, with member and device attributes."""
    return devices.metered_activity_extract(PanelTables(spark, folder), run.study)


def primary_device(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Return each invited member's most active metered smartphone."""
    return devices.primary_device(PanelTables(spark, folder), run.study)


def meter_class(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Classify invited members by whether their primary smartphone was metered roughly every day."""
    return devices.classify_meter_coverage(
        PanelTables(spark, folder), run.study, run.as_of
    )


def primary_device_by_month(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Return each metered member's primary smartphone per month."""
    return devices.get_primary_devices_by_month(PanelTables(spark, folder), run.study)


def silent_meters(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Find running meters with no activity in the week before the as-of date."""
    return devices.find_inactive_meters(PanelTables(spark, folder), run.as_of)


def shared_device_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of members linked through shared devices."""
    return devices.find_shared_device_groups(PanelTables(spark, folder))


def approx_heavy_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter devices that account for roughly 0.5% or more of all rows."""
    return devices.find_heavy_hitter_devices(PanelTables(spark, folder))


def meter_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each member's activity across all their devices."""
    return usage.build_meter_sessions(PanelTables(spark, folder))


def approx_meter_reach(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Publish daily summaries and use them to estimate distinct members and devices per month."""
    summaries = publish(
        usage.build_daily_reach_summaries(PanelTables(spark, folder)),
        run.output(spark, "reach"),
    )
    return usage.estimate_reach_by_period(summaries)


def activity_incremental_load(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Incrementally merge activity loads into a new table of daily counts per device."""
    counts = daily_counts.DailyActivityCounts(spark, run.output(spark, "daily-counts"))
    counts.catch_up(PanelTables(spark, folder))
    return counts.read()
