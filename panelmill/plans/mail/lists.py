"""Open and click events for the study's mailings, as DataFrames and CSV lists."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from panelmill.settings import StudySettings
from panelmill.sources.csv_files import (
    DEFAULT_DIALECT,
    SEMICOLON_NA,
    CsvDialect,
    read_csv,
    write_exports,
)
from panelmill.sources.files import join_path
from panelmill.sources.tables import PanelTables

OPENS_EXPORT = "open.csv"
CLICKS_EXPORT = "click.csv"
CODE_LIST_SCHEMA = "p_codigo string"


class MailLists(NamedTuple):
    """Open and click DataFrames with one row per event, holding the member's ``p_codigo`` and any additional columns."""

    opens: DataFrame
    clicks: DataFrame


def get_mail_events(tables: PanelTables, study: StudySettings) -> DataFrame:
    """Return open and click events for the study's projects, keeping duplicates and rows with no matching member."""
    events = tables.mail_log.filter("event_type IN ('Open', 'Click')")
    return events.filter(
        col("mail_tags_project").isin(*study.mail_projects)
    ).selectExpr(
        "event_type",
        "mail_tags_panelist AS panelist_code",
        "mail_tags_project",
        "mail_timestamp",
        "if(event_type = 'Open', open_timestamp, NULL) AS open_timestamp",
        "if(event_type = 'Click', click_link, NULL) AS click_link",
        "if(event_type = 'Click', click_link_tags, NULL) AS click_link_tags",
    )


def mail_lists(tables: PanelTables, study: StudySettings) -> MailLists:
    """Split the result of ``get_mail_events`` into opens and clicks, each with only the columns for its event type."""
    events = get_mail_events(tables, study).withColumnRenamed(
        "panelist_code", "p_codigo"
    )
    return MailLists(
        events.filter("event_type = 'Open'").drop(
            "event_type", "click_link", "click_link_tags"
        ),
        events.filter("event_type = 'Click'").drop("event_type", "open_timestamp"),
    )


def count_mail_events(tables: PanelTables, study: StudySettings) -> DataFrame:
    """Aggregate study opens and clicks per ``p_codigo`` into ``open_rows``, ``click_rows`` and the ``first_open`` time."""
    per_member = get_mail_events(tables, study).groupBy(
        expr("panelist_code AS p_codigo")
    )
    return per_member.agg(
        expr("count_if(event_type = 'Open') AS open_rows"),
        expr("count_if(event_type = 'Click') AS click_rows"),
        expr("min(open_timestamp) AS first_open"),
    )


def export_mail_lists(
    tables: PanelTables, study: StudySettings, output_dir: str
) -> None:
    """Overwrite the open and click exports in ``output_dir`` as semicolon-delimited CSV with NA for null."""
    opens, clicks = (
        df.withColumnRenamed("p_codigo", "panelist_code")
        for df in mail_lists(tables, study)
    )
    write_exports(
        tables.spark,
        {OPENS_EXPORT: opens, CLICKS_EXPORT: clicks},
        output_dir,
        SEMICOLON_NA,
    )


def read_code_lists(
    spark: SparkSession,
    opens: str,
    clicks: str,
    dialect: CsvDialect = DEFAULT_DIALECT,
    opens_schema: str = CODE_LIST_SCHEMA,
    clicks_schema: str = CODE_LIST_SCHEMA,
) -> MailLists:
    """Read the report's open and click CSV lists. Pass wider schemas to include additional columns in the report."""
    return MailLists(
        read_csv(spark, opens, opens_schema, dialect),
        read_csv(spark, clicks, clicks_schema, dialect),
    )


def read_delivered_lists(spark: SparkSession, opens: str, clicks: str) -> MailLists:
    """Read the open and click CSV lists as string columns, taking column names from the headers.

    The member code column must be ``p_codigo`` or ``panelist_code``. Each list is either comma-delimited, or
    semicolon-delimited with NA for null as written by ``export_mail_lists``.
    """

    def read_list(path: str) -> DataFrame:
        for dialect in (DEFAULT_DIALECT, SEMICOLON_NA):
            schema = spark.read.csv(
                str(path), header=True, sep=dialect.separator, escape='"'
            ).schema
            for code_column in ("p_codigo", "panelist_code"):
                if code_column in schema.names:
                    return read_csv(spark, path, schema, dialect).withColumnRenamed(
                        code_column, "p_codigo"
                    )
        raise ValueError(f"{path} has no column p_codigo or panelist_code.")

    return MailLists(read_list(opens), read_list(clicks))


def stage_code_lists(
    tables: PanelTables, study: StudySettings, staging_dir: str
) -> MailLists:
    """Stage the member codes of the study's opens and clicks as CSV lists for the report, and read them back."""
    opens, clicks = (
        df.select("p_codigo").filter("p_codigo IS NOT NULL")
        for df in mail_lists(tables, study)
    )
    write_exports(
        tables.spark, {OPENS_EXPORT: opens, CLICKS_EXPORT: clicks}, staging_dir
    )
    return read_code_lists(
        tables.spark,
        join_path(staging_dir, OPENS_EXPORT),
        join_path(staging_dir, CLICKS_EXPORT),
    )
