"""Ingestion of delivered CSV lists of mail opens and clicks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from panelmill.functions.dates import parse_timestamp
from panelmill.operators.sets import union_all
from panelmill.session import run_concurrently
from panelmill.sources.csv_files import CsvDialect, read_csv
from panelmill.sources.scratch import materialize, scratch_scope
from panelmill.sources.sinks import publish

# Read the timestamp as a string so that a record with an unparseable timestamp keeps its other fields.
DELIVERY_SCHEMA = """
    p_codigo string, mail_tags_project string, mail_timestamp string, click_link string, click_link_tags string"""

RECORD_COLUMNS = "list_name p_codigo mail_tags_project mail_timestamp click_link click_link_tags verdict".split()


class Delivery(NamedTuple):
    """The name, file or directory path, and CSV dialect of a delivered list."""

    list_name: str
    path: str
    dialect: CsvDialect


class IngestResult(NamedTuple):
    """Accepted and quarantined records, read back from storage. Quarantined records include the raw unparsed text."""

    accepted: DataFrame
    quarantined: DataFrame

    def all_records(self) -> DataFrame:
        """Union the accepted and quarantined records, returning each once with its ``verdict``."""
        return self.accepted.unionByName(self.quarantined.select(RECORD_COLUMNS))


def read_delivery(spark: SparkSession, delivery: Delivery) -> DataFrame:
    """Read all records in a delivery and add their validation status as ``verdict``.

    The first match applies: ``bad_record`` (wrong number of fields), ``bad_time``, ``no_code``, otherwise ``ok``.
    """
    schema = f"{DELIVERY_SCHEMA}, raw_record string"
    raw = read_csv(
        spark, delivery.path, schema, delivery.dialect, unparsed="raw_record"
    )
    parsed = raw.withColumnRenamed("mail_timestamp", "raw_time").withColumns(
        {
            "list_name": lit(delivery.list_name),
            "mail_timestamp": parse_timestamp("raw_time"),
        }
    )
    status_expr = """CASE WHEN raw_record IS NOT NULL THEN 'bad_record' WHEN mail_timestamp IS NULL THEN 'bad_time'
        WHEN p_codigo IS NULL THEN 'no_code' ELSE 'ok' END"""
    return parsed.withColumn("verdict", expr(status_expr)).select(
        *RECORD_COLUMNS, "raw_time", "raw_record"
    )


def ingest_mail_lists(
    spark: SparkSession,
    deliveries: Sequence[Delivery],
    output_path: str,
    quarantine_path: str,
) -> IngestResult:
    """Ingest the deliveries, overwriting the accepted and quarantine outputs so that reruns are idempotent."""
    with scratch_scope(spark):
        records = materialize(
            union_all(read_delivery(spark, delivery) for delivery in deliveries),
            "mail-records",
        )
        writes = [
            partial(
                publish,
                records.filter("verdict = 'ok'").select(RECORD_COLUMNS),
                output_path,
            ),
            partial(publish, records.filter("verdict != 'ok'"), quarantine_path),
        ]
        return IngestResult(*run_concurrently(spark, writes))
