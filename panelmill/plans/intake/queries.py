"""Entry points for running source data quality checks on a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelmill.plans.intake import validation
from panelmill.plans.run import DEFAULT_RUN_CONTEXT, Run
from panelmill.sources.tables import PanelTables


def source_validation(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Quarantine rows with orphaned foreign keys or unparseable dates, and count them per column."""
    return validation.validate_sources(
        PanelTables(spark, folder), run.output(spark, "quarantine")
    )


def profile_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute answer completeness and consistency per profile variable and country."""
    return validation.compute_profile_coverage(PanelTables(spark, folder))


def load_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distribution of warehouse load delays, which shows when a day's figures are final."""
    return validation.compute_load_lateness(PanelTables(spark, folder))


def erased_member_residue(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in other tables that still reference erased members."""
    return validation.count_erased_member_rows(PanelTables(spark, folder))
