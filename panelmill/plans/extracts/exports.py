"""Extracts that write to storage. Each returns a DataFrame that reads its output back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelmill.plans.audit.snapshot import mapping_snapshot
from panelmill.plans.recruitment.profile import member_region
from panelmill.plans.run import DEFAULT_RUN_CONTEXT, Run
from panelmill.sources.csv_files import write_dated_export, read_csv, write_csv
from panelmill.sources.sinks import publish
from panelmill.sources.tables import PanelTables


def campaign_export(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Export the campaigns as CSV with a header row."""
    campaigns = PanelTables(spark, folder).campaigns
    output_path = run.output(spark, "campaigns")
    write_csv(campaigns, output_path)
    return read_csv(spark, output_path, campaigns.schema)


def snapshot_export(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Write the audit snapshot as a dated export and return it with each row's directory name as ``export_name``."""
    snapshot = mapping_snapshot(PanelTables(spark, folder), run.audit, run.as_of)
    exported = write_dated_export(
        snapshot, run.output(spark, "exports"), "mapping_snapshot", run.as_of
    )
    return exported.selectExpr(
        "split_part(_metadata.file_path, '/', -2) AS export_name", "*"
    )


def published_regions(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Publish member regions as an ORC table."""
    return publish(
        member_region(PanelTables(spark, folder)), run.output(spark, "regions"), "orc"
    )
