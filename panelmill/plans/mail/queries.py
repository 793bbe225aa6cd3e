"""Entry points for running the mail jobs on a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelmill.plans.mail import engagement, lists
from panelmill.plans.run import DEFAULT_RUN_CONTEXT, Run
from panelmill.sources.tables import PanelTables


def mail_events(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Export the study's opens and clicks as two CSV lists, and return them with their original mail log values."""
    tables = PanelTables(spark, folder)
    lists.export_mail_lists(tables, run.study, run.output(spark, "mail-exports"))
    return lists.get_mail_events(tables, run.study)


def mail_engagement_flags(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Flag whether each invited member opened or clicked a study mail."""
    return engagement.mail_engagement_flags(PanelTables(spark, folder), run.study)


def cohort_mail_detail(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Left join the cohort to the open and click lists."""
    return engagement.build_cohort_mail_detail(PanelTables(spark, folder), run.study)


def approx_open_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate send-to-open delay quantiles per project."""
    return engagement.estimate_open_delay_quantiles(PanelTables(spark, folder))


def mail_deliverability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute open, click, bounce and complaint rates per project and week."""
    return engagement.compute_mail_deliverability(PanelTables(spark, folder))
