"""Run the daily audit, backfill exports for missed days and track findings across runs."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from panelmill.functions.dates import date_range, day_literal
from panelmill.operators.sets import union_all
from panelmill.plans.audit.checks import (
    count_mismatch,
    get_findings,
    majority_deviations,
    missing_links,
    panel_corrections,
)
from panelmill.plans.audit.snapshot import (
    get_campaign_panels,
    get_signups_by_run,
    build_snapshot_for_panels,
    materialize_snapshot,
)
from panelmill.session import run_concurrently
from panelmill.settings import AuditSettings
from panelmill.sources.csv_files import (
    write_dated_export,
    format_dated_filename,
    write_csv,
)
from panelmill.sources.files import exists, join_path, read_text, write_text
from panelmill.sources.literals import create_literal_table
from panelmill.sources.scratch import materialize, scratch_scope
from panelmill.sources.stored_table import (
    StoredTable,
    build_sum_merge_exprs,
    highest,
    lowest,
)
from panelmill.sources.tables import PanelTables

AUDIT_SOURCES = ("campanyas", "connector_mappings", "catalogos", "panelistas")

# The alert email relies on these names to find the three reports and the undated missing-links file.
MISSING_LINKS_EXPORT = "variable_missing_campaign_df"
DEVIATIONS_EXPORT = "output_df1"
CORRECTIONS_EXPORT = "output_df2"
LATEST_MISSING_LINKS = "missing_campaigns_df_.csv"

EXPORTED_ROW_COLUMNS = [
    "export_name",
    "source_variable",
    "wrong_target",
    "campaigns",
    "current_panel",
    "correct_panel",
]
SUMMARY_COUNTS = [
    "snapshot_rows",
    "campaigns",
    "missing_link_rows",
    "deviation_rows",
    "correction_rows",
]

FINDING_KEYS = ["source_variable", "wrong_target", "cam_nombre"]
FINDING_SCHEMA = "source_variable string, wrong_target string, cam_nombre string"

AuditCheck = Callable[[DataFrame], DataFrame]


class AuditRun(NamedTuple):
    """DataFrames that read one run's three exports, plus the count mismatches, which are not exported."""

    as_of: date
    missing_links: DataFrame
    deviations: DataFrame
    corrections: DataFrame
    count_mismatch: DataFrame

    def exported_rows(self) -> DataFrame:
        """Union the three exports into one DataFrame for alerting."""
        exports = {
            MISSING_LINKS_EXPORT: self.missing_links.toDF(
                "source_variable", "campaigns"
            ),
            DEVIATIONS_EXPORT: self.deviations.toDF(
                "source_variable", "wrong_target", "campaigns"
            ),
            CORRECTIONS_EXPORT: self.corrections.toDF(
                "campaigns", "current_panel", "correct_panel"
            ),
        }
        tagged_exports = [
            df.withColumn("export_name", lit(format_dated_filename(name, self.as_of)))
            for name, df in exports.items()
        ]
        return union_all(tagged_exports).select(EXPORTED_ROW_COLUMNS)


def run_mapping_audit(
    tables: PanelTables, audit: AuditSettings, as_of: date, folder: str
) -> AuditRun:
    """Audit the recently active campaigns and export the three exception reports to ``folder``.

    ``as_of`` may be a date or a datetime. A same-day rerun overwrites only that day's exports and the undated
    missing-links file. Fails fast if a source doesn't match its declared schema.
    """
    tables.check_schemas(AUDIT_SOURCES)
    snapshot = materialize_snapshot(tables, audit, as_of)

    def export_report(name: str, check: AuditCheck) -> DataFrame:
        exported = write_dated_export(check(snapshot), folder, name, as_of)
        if name == MISSING_LINKS_EXPORT:
            write_csv(exported, join_path(folder, LATEST_MISSING_LINKS))
        return exported

    exports = run_concurrently(
        tables.spark,
        [
            partial(export_report, *report)
            for report in _get_checks_by_export(audit).items()
        ],
    )
    return AuditRun(as_of, *exports, count_mismatch(snapshot, audit))


def backfill_audits(
    tables: PanelTables, audit: AuditSettings, first: date, last: date, folder: str
) -> DataFrame:
    """Write the exports for every day from ``first`` to ``last`` and return one row of counts per day.

    Each day includes only sign-ups registered before it began. A completion marker is written after each day's
    exports, so a restart reprocesses only the days without one. All pending days share one scan of the sources.
    """
    spark = tables.spark
    days = date_range(first, last)
    marker_paths = {
        day: join_path(folder, "_receipts", f"{day.isoformat()}.json") for day in days
    }
    pending_markers = {
        day: path for day, path in marker_paths.items() if not exists(spark, path)
    }
    if pending_markers:
        tables.check_schemas(AUDIT_SOURCES)
        with scratch_scope(spark):
            _write_daily_exports(tables, audit, pending_markers, folder)
    counts = {
        day: json.loads(read_text(spark, path)) for day, path in marker_paths.items()
    }
    rows = [(day, *(counts[day][name] for name in SUMMARY_COUNTS)) for day in days]
    return create_literal_table(
        spark,
        rows,
        ", ".join(["as_of date", *(f"{name} bigint" for name in SUMMARY_COUNTS)]),
    )


class FindingsRegistry:
    """History of all wrong mappings found, so that alerts can distinguish new findings from known ones."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{FINDING_SCHEMA}, first_seen date, last_seen date, runs_seen bigint"
        self.table = StoredTable(spark, folder, schema, FINDING_KEYS)

    def record_runs(
        self, tables: PanelTables, audit: AuditSettings, days: Sequence[date]
    ) -> None:
        """Run the audit as of each day and upsert each run's findings. Days already in the registry are skipped."""
        pending_days = sorted(set(days) - set(self._run_dates()))
        if not pending_days:
            return
        merge_exprs = (
            lowest("first_seen")
            | highest("last_seen")
            | build_sum_merge_exprs("runs_seen")
        )
        with scratch_scope(tables.spark):
            findings = materialize(
                get_findings(_build_snapshots_by_run(tables, audit, pending_days)),
                "findings",
            )
            updates = findings.selectExpr(
                "*", "as_of AS first_seen", "as_of AS last_seen", "1L AS runs_seen"
            )
            for day in pending_days:
                self.table.merge(
                    day.isoformat(),
                    updates.filter(col("as_of") == day_literal(day)),
                    merge_exprs,
                )

    def read(self) -> DataFrame:
        """Return the findings with their status (``standing``) after the latest run: ``new``, ``known`` or ``gone``."""
        latest_run_date = day_literal(max(self._run_dates(), default=date.min))
        status = when(col("first_seen") == latest_run_date, "new").when(
            col("last_seen") < latest_run_date, "gone"
        )
        return self.table.read().withColumn("standing", status.otherwise("known"))

    def _run_dates(self) -> list[date]:
        return [date.fromisoformat(batch_id) for batch_id in self.table.batches()]


def _get_checks_by_export(audit: AuditSettings) -> dict[str, AuditCheck]:
    return {
        MISSING_LINKS_EXPORT: missing_links,
        DEVIATIONS_EXPORT: majority_deviations,
        CORRECTIONS_EXPORT: partial(panel_corrections, audit=audit),
    }


def _build_snapshots_by_run(
    tables: PanelTables, audit: AuditSettings, days: Sequence[date]
) -> DataFrame:
    panels = get_campaign_panels(get_signups_by_run(tables, audit, days), ["as_of"])
    return materialize(build_snapshot_for_panels(tables, audit, panels), "snapshots")


def _write_daily_exports(
    tables: PanelTables,
    audit: AuditSettings,
    marker_paths: dict[date, str],
    folder: str,
) -> None:
    spark = tables.spark
    checks = _get_checks_by_export(audit)
    snapshots = _build_snapshots_by_run(tables, audit, list(marker_paths))

    def materialize_report(check: AuditCheck) -> DataFrame:
        return materialize(check(snapshots).sortWithinPartitions("as_of"), "report")

    reports = run_concurrently(
        spark, [partial(materialize_report, check) for check in checks.values()]
    )
    metric_inputs = zip(
        SUMMARY_COUNTS,
        [snapshots, snapshots.select("as_of", "cam_nombre").distinct(), *reports],
    )
    tagged = union_all(
        df.select("as_of", lit(name).alias("counted")) for name, df in metric_inputs
    )
    counts = {
        (day, name): count
        for day, name, count in tagged.groupBy("as_of", "counted").count().collect()
    }

    def export_day(day: date) -> None:
        for name, report in zip(checks, reports):
            daily_report = report.filter(col("as_of") == day_literal(day)).drop("as_of")
            write_csv(daily_report, join_path(folder, format_dated_filename(name, day)))
        write_text(
            spark,
            marker_paths[day],
            json.dumps({name: counts.get((day, name), 0) for name in SUMMARY_COUNTS}),
        )

    run_concurrently(spark, [partial(export_day, day) for day in marker_paths])
