"""Entry points that run the audit jobs on a folder of Parquet tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from panelmill.functions.dates import months_before
from panelmill.plans.audit import checks, connectors, repair, runs, snapshot
from panelmill.plans.run import DEFAULT_RUN_CONTEXT, Run
from panelmill.sources.tables import PanelTables


def mapping_audit(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Run the audit, export its three dated reports and return the exported rows."""
    run = runs.run_mapping_audit(
        PanelTables(spark, folder), run.audit, run.as_of, run.output(spark, "audit")
    )
    return run.exported_rows()


def mapping_snapshot(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Return the source-to-profile variable mappings per panel and recently active campaign."""
    return snapshot.mapping_snapshot(PanelTables(spark, folder), run.audit, run.as_of)


def count_mismatch(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Find variables whose mapping count differs from that of the baseline variable."""
    return checks.count_mismatch(
        _materialize_run_snapshot(spark, folder, run), run.audit
    )


def missing_links(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """For each variable, list the campaigns that don't map it."""
    return checks.missing_links(_materialize_run_snapshot(spark, folder, run))


def missing_link_pairs(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Return the missing links as one row per variable and campaign."""
    return checks.find_missing_link_pairs(_materialize_run_snapshot(spark, folder, run))


def majority_deviations(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Find campaigns that map a variable to a non-majority target."""
    return checks.majority_deviations(_materialize_run_snapshot(spark, folder, run))


def panel_corrections(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """For each panel with a wrong target, return one campaign to move to the expected panel."""
    return checks.panel_corrections(
        _materialize_run_snapshot(spark, folder, run), run.audit
    )


def variable_target_counts(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Count how often each variable is mapped to each target."""
    return checks.count_variable_targets(mapping_snapshot(spark, folder, run))


def campaign_scorecard(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Summarize all audit checks per campaign."""
    return checks.build_campaign_scorecard(
        _materialize_run_snapshot(spark, folder, run), run.audit
    )


def campaigns_outside_panel(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Find audited campaigns with recent sign-ups outside the expected panel."""
    return checks.find_campaigns_outside_panel(
        PanelTables(spark, folder), run.audit, run.as_of
    )


def deviations_all_countries(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Find deviations from each country's own majority targets."""
    return checks.deviations_all_countries(
        PanelTables(spark, folder), run.audit, run.as_of
    )


def audit_daily_backfill(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Backfill the exports for the last seven days and count each day's findings."""
    output_folder = run.output(spark, "backfill")
    return runs.backfill_audits(
        PanelTables(spark, folder),
        run.audit,
        run.as_of - timedelta(6),
        run.as_of,
        output_folder,
    )


def audit_findings_upsert(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Upsert the findings of the last three monthly audits into a new registry."""
    registry = runs.FindingsRegistry(spark, run.output(spark, "register"))
    run_dates = [
        months_before(run.as_of, month_offset).date() for month_offset in range(3)
    ]
    registry.record_runs(PanelTables(spark, folder), run.audit, run_dates)
    return registry.read()


def wrong_mapping_members(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Find members who signed up through a campaign with a wrong mapping."""
    return repair.find_wrong_mapping_members(
        PanelTables(spark, folder), run.audit, run.as_of
    )


def mapping_repair_merge(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Apply the audit's repairs to a new copy of the mapping table."""
    return repair.repair_mappings(
        PanelTables(spark, folder), run.audit, run.as_of, run.output(spark, "mappings")
    )


def target_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find connectors in which multiple variables write to the same target."""
    return connectors.find_target_collisions(PanelTables(spark, folder))


def connector_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Group connectors with identical mappings."""
    return connectors.group_connector_variants(PanelTables(spark, folder))


def source_variable_misspellings(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest corrections for rare variable names that look like typos."""
    return connectors.find_source_variable_misspellings(PanelTables(spark, folder))


def _materialize_run_snapshot(spark: SparkSession, folder: str, run: Run) -> DataFrame:
    return snapshot.materialize_snapshot(
        PanelTables(spark, folder), run.audit, run.as_of
    )
