"""The command line: ``python -m panelmill <command>``, or ``spark-submit`` with ``panelmill/__main__.py``."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from panelmill.catalog import QUERIES, run_query
from panelmill.plans.audit.repair import repair_mappings
from panelmill.plans.audit.runs import (
    FindingsRegistry,
    backfill_audits,
    run_mapping_audit,
)
from panelmill.plans.intake.database import (
    NORMALISED_TABLES,
    assemble_tables,
    extract_members,
    stage_table,
)
from panelmill.plans.intake.mail_files import Delivery, ingest_mail_lists
from panelmill.plans.intake.validation import validate_sources
from panelmill.plans.mail.lists import export_mail_lists, read_delivered_lists
from panelmill.plans.meter.daily_counts import DailyActivityCounts
from panelmill.plans.recruitment.report import run_recruitment_report
from panelmill.plans.run import Run
from panelmill.plans.sharing.matrix import activity_matrix
from panelmill.plans.sharing.permissions import CurrentPermissions
from panelmill.session import build_session
from panelmill.settings import AS_OF, AUDIT, STUDY, load_settings
from panelmill.sources.csv_files import COMMA_NA, SEMICOLON_NA
from panelmill.sources.jdbc import Database, read_database
from panelmill.sources.schemas import SCHEMAS
from panelmill.sources.sinks import publish
from panelmill.sources.tables import PanelTables
from panelmill.streaming.audit import SignupAuditMonitor
from panelmill.streaming.live_table import LiveTable
from panelmill.streaming.mail import HourlyOpens
from panelmill.streaming.meter import PrimaryDevices
from panelmill.streaming.recruitment import InvitationMatches, RecruitmentStatus
from panelmill.streaming.sharing import DailySharing, SharingLapses

PASSWORD_ENV_VAR = "PANELMILL_DB_PASSWORD"
DEFAULT_CONNECTIONS = 8

STREAMS: dict[str, Callable[[PanelTables, Namespace], LiveTable]] = {
    "recruitment-status": lambda tables, given: RecruitmentStatus(
        tables, given.study, given.folder
    ),
    "invitation-matches": lambda tables, given: InvitationMatches(
        tables, given.study, given.folder
    ),
    "daily-sharing": lambda tables, given: DailySharing(
        tables, given.study, given.folder
    ),
    "sharing-lapses": lambda tables, given: SharingLapses(
        tables, given.as_of, given.folder
    ),
    "primary-devices": lambda tables, given: PrimaryDevices(
        tables, given.study, given.folder
    ),
    "hourly-opens": lambda tables, given: HourlyOpens(tables, given.folder),
    "signup-alarm": lambda tables, given: SignupAuditMonitor(
        tables, given.audit, given.as_of, given.folder
    ),
}


def report(tables: PanelTables, given: Namespace) -> None:
    """Publish the recruitment report."""
    mail = (
        read_delivered_lists(tables.spark, *given.mail_lists)
        if given.mail_lists
        else None
    )
    run_recruitment_report(
        tables, given.study, given.as_of, given.target, mail, given.csv_copy
    )


def matrix(tables: PanelTables, given: Namespace) -> None:
    """Publish the activity matrix, with a column per date."""
    tables.check_schemas(
        ["panelistas", "eventos_panelista", "catalogos", "daily_records"]
    )
    publish(activity_matrix(tables, given.study), given.target)


def audit(tables: PanelTables, given: Namespace) -> DataFrame:
    """Export the mapping audit's three dated reports and show the count mismatches."""
    return run_mapping_audit(
        tables, given.audit, given.as_of, given.folder
    ).count_mismatch


def backfill(tables: PanelTables, given: Namespace) -> DataFrame:
    """Export the audits of a range of days."""
    return backfill_audits(tables, given.audit, given.first, given.last, given.folder)


def register(tables: PanelTables, given: Namespace) -> DataFrame:
    """Add one audit to the register of findings and show the new ones."""
    findings = FindingsRegistry(tables.spark, given.folder)
    findings.record_runs(tables, given.audit, [given.as_of.date()])
    return findings.read().filter("standing = 'new'")


def repair(tables: PanelTables, given: Namespace) -> DataFrame:
    """Repair a stored copy of the mapping table and count the changes."""
    return (
        repair_mappings(tables, given.audit, given.as_of, given.folder)
        .groupBy("change_kind")
        .count()
    )


def validate(tables: PanelTables, given: Namespace) -> DataFrame:
    """Check the sources and quarantine their bad rows."""
    return validate_sources(tables, given.quarantine)


def extract(tables: PanelTables, given: Namespace) -> None:
    """Stage the members of the study's countries from a database."""
    source = _database_from_args(given), given.source
    extract_members(
        tables.spark,
        *source,
        given.study.countries,
        given.target,
        _resolve_connection_count(given),
        given.split_by,
    )


def stage(tables: PanelTables, given: Namespace) -> None:
    """Replace one source table, or one normalised table, by a table or query of a database."""
    scan = read_database(
        tables.spark,
        _database_from_args(given),
        given.source,
        given.split_by,
        _resolve_connection_count(given),
    )
    stage_table(scan, given.name, given.tables)


def assemble(tables: PanelTables, given: Namespace) -> None:
    """Build the member table and the catalog from staged normalised tables."""
    assemble_tables(tables.spark, given.normalised, given.tables)


def export_mail(tables: PanelTables, given: Namespace) -> None:
    """Export the study's opens and clicks as CSV."""
    export_mail_lists(tables, given.study, given.folder)


def ingest_mail(tables: PanelTables, given: Namespace) -> DataFrame:
    """Take in delivered opens (commas) and clicks (semicolons) and count the verdicts."""
    deliveries = [
        Delivery("opens", given.opens, COMMA_NA),
        Delivery("clicks", given.clicks, SEMICOLON_NA),
    ]
    intake = ingest_mail_lists(tables.spark, deliveries, given.target, given.quarantine)
    return intake.all_records().groupBy("list_name", "verdict").count()


def load_activity(tables: PanelTables, given: Namespace) -> None:
    """Merge new activity files into the per-device daily counts."""
    DailyActivityCounts(tables.spark, given.folder).catch_up(tables)


def load_permissions(tables: PanelTables, given: Namespace) -> None:
    """Merge the permission log into the table of current permissions."""
    CurrentPermissions(tables.spark, given.folder).catch_up(tables.geoloc)


def stream(tables: PanelTables, given: Namespace) -> None:
    """Keep a table current from arriving files."""
    STREAMS[given.name](tables, given).start(
        given.inbox, given.every
    ).awaitTermination()


def query(tables: PanelTables, given: Namespace) -> DataFrame:
    """Run any listed query, and show or publish it."""
    rows = run_query(
        given.name,
        tables.spark,
        given.tables,
        Run(given.study, given.audit, given.as_of, given.outputs),
    )
    return publish(rows, given.target) if given.target else rows


def _resolve_connection_count(given: Namespace) -> int:
    return given.connections or (DEFAULT_CONNECTIONS if given.split_by else 1)


def _database_from_args(given: Namespace) -> Database:
    return Database(given.url, given.user, os.environ.get(PASSWORD_ENV_VAR))


def build_parser() -> ArgumentParser:
    """One sub-command per job function, named and described by it."""
    shared = {
        "--tables": {
            "required": True,
            "help": "folder with one NAME.parquet per source table",
        },
        "--as-of": {
            "required": True,
            "type": datetime.fromisoformat,
            "help": "date or time that counts as now",
        },
        "--target": {"required": True, "help": "folder, or table:NAME, to replace"},
        "--quarantine": {
            "required": True,
            "help": "folder, or table:NAME, for rejected rows",
        },
        "--folder": {
            "required": True,
            "help": "folder in which the job keeps its output from run to run",
        },
        "--first": {"required": True, "type": date.fromisoformat},
        "--last": {"required": True, "type": date.fromisoformat},
        "--settings": {"help": "TOML file that overrides the study and audit settings"},
    }
    parser = ArgumentParser(
        prog="panelmill", description="Spark jobs for running a research panel."
    )
    parser.set_defaults(run=None, tables=None, settings=None)
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="List the queries.")

    def command(run: Callable, *options: str) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for option in options:
            added.add_argument(option, **shared[option])
        return added

    queried = command(query, "--tables", "--settings")
    queried.add_argument("name", choices=QUERIES, metavar="name")
    queried.add_argument("--target", help=shared["--target"]["help"])
    queried.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=AS_OF,
        help="date that counts as today",
    )
    queried.add_argument(
        "--outputs",
        help="folder in which to keep what the query writes besides its result",
    )
    command(matrix, "--tables", "--target", "--settings")
    reported = command(report, "--tables", "--as-of", "--target", "--settings")
    reported.add_argument(
        "--mail-lists",
        nargs=2,
        metavar=("OPENS", "CLICKS"),
        help="CSV lists for the mail flags",
    )
    reported.add_argument("--csv-copy", help="folder for a copy with semicolons and NA")
    for run in (audit, register, repair):
        command(run, "--tables", "--as-of", "--folder", "--settings")
    command(backfill, "--tables", "--first", "--last", "--folder", "--settings")
    command(validate, "--tables", "--quarantine")
    staged = command(stage, "--tables")
    staged.add_argument("name", choices=[*SCHEMAS, *NORMALISED_TABLES])
    for reading, split_by in (
        (staged, None),
        (command(extract, "--target", "--settings"), "p_id"),
    ):
        reading.add_argument("url", help="JDBC address without credentials")
        reading.add_argument("source", help="table name or SQL query")
        reading.add_argument(
            "--user", help=f"the password is read from {PASSWORD_ENV_VAR}"
        )
        reading.add_argument(
            "--split-by",
            default=split_by,
            help="integer column whose ranges the connections share",
        )
        reading.add_argument(
            "--connections",
            type=int,
            help=f"{DEFAULT_CONNECTIONS} with a column to split by, else 1",
        )
    command(assemble, "--tables").add_argument(
        "normalised", help="folder with the staged normalised tables"
    )
    command(export_mail, "--tables", "--folder", "--settings")
    ingested = command(ingest_mail, "--target", "--quarantine")
    ingested.add_argument("opens")
    ingested.add_argument("clicks")
    for run in (load_activity, load_permissions):
        command(run, "--tables", "--folder")
    streamed = command(stream, "--tables", "--as-of", "--folder", "--settings")
    streamed.add_argument("name", choices=STREAMS)
    streamed.add_argument(
        "--inbox", help="folder in which files arrive, if not the source table's own"
    )
    streamed.add_argument(
        "--every", help="keep running at this interval, like '10 minutes'"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and show the first rows of its result if it has one."""
    given = build_parser().parse_args(arguments)
    if given.run is None:
        for name, function in QUERIES.items():
            print(f"{name:30} {function.__doc__}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("panelmill").setLevel(logging.INFO)
    given.study, given.audit = (
        load_settings(given.settings) if given.settings else (STUDY, AUDIT)
    )
    shown = given.run(PanelTables(build_session(), given.tables), given)
    if shown is not None:
        shown.show()
