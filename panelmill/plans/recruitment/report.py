"""The recruitment report: invitations enriched with member attributes and daily sharing counts."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit

from panelmill.operators.groups import top_one_per_group
from panelmill.operators.joins import (
    COPIES_COLUMN,
    skew_left_join_with_counts,
    join_lookups,
)
from panelmill.operators.skew import replicate_rows
from panelmill.plans.mail.lists import MailLists, count_mail_events, stage_code_lists
from panelmill.plans.meter.devices import compute_smartphone_usage, with_primary_device
from panelmill.plans.recruitment.cohort import (
    get_cohort_history,
    summarize_events,
    get_invitations,
    get_invitations_and_activations,
    is_invitation,
)
from panelmill.plans.recruitment.profile import (
    PROFILE_KEYS,
    build_profiles_with_counts,
    get_latest_devices,
    with_demographics,
    with_device_flags,
    with_region,
)
from panelmill.plans.sharing.matrix import (
    DAY_COUNTS_COLUMN,
    count_records_per_code,
    sparse_matrix,
    with_date_columns,
)
from panelmill.plans.sharing.permissions import get_latest_permissions
from panelmill.session import run_concurrently
from panelmill.settings import StudySettings
from panelmill.sources.csv_files import SEMICOLON_NA, write_csv
from panelmill.sources.scratch import materialize, create_scratch_folder, scratch_scope
from panelmill.sources.sinks import publish
from panelmill.sources.tables import PanelTables

REPORT_SOURCES = """
    panelistas eventos_panelista catalogos panelistas_variables_select panelistas_devices geoloc_state
    behav_activity_ft device_dm daily_records""".split()

# The report's fixed columns. They are followed by mail list passthrough columns, one column per date and ``Days``.
REPORT_COLUMNS = """
    p_codigo enc_nombre SEL p_pais p_sexo p_fecha_nacimiento p_fecha_registro p_estado pdev_p_id
    pdev_creation_timestamp pdev_last_login_timestamp pdev_session_status pdev_platform pdev_os pv_valor
    pdev_version_code pdev_version_name installed_before logged_in_after activated geoloc_state frozen age_range
    Launch device_key N meter_status region age number_of_months seniority Android_vers opened clicked
    Additional_test""".split()

MEMBER_REPORT_COLUMNS = """
    p_codigo p_pais region enc_nombre first_invited invitations opened clicked activated geoloc_state meter_status
    device_key N Days""".split()

FANOUT_FACTORS = """
    invitations activations app_answers sel_answers latest_devices geoloc_rows open_rows click_rows""".split()


def member_facts(
    tables: PanelTables, study: StudySettings, cohort: DataFrame | None = None
) -> DataFrame:
    """Return study history, region and primary device, one row per member of a materialized ``get_cohort_history``."""
    cohort = (
        materialize(get_cohort_history(tables, study), "cohort")
        if cohort is None
        else cohort
    )
    members_with_region = with_region(cohort, tables).select(
        "p_id",
        "p_codigo",
        "p_pais",
        "panelist_key",
        "meter_status",
        "region",
        "invitations",
        "activations",
    )
    facts = with_primary_device(
        members_with_region, compute_smartphone_usage(tables, study), cohort
    )
    return facts.withColumn("activated", expr("int(activations > 0)"))


def build_report(
    tables: PanelTables,
    study: StudySettings,
    as_of: date,
    mail: MailLists | None = None,
) -> DataFrame:
    """Return each ``invited_cohort`` row once per activation, permission change, open and click of its member.

    These four sources fan out, so a member can have many rows. Each source is pre-aggregated to counts per
    distinct value, so the joins process one row with a copy count and rows are replicated only in the last step.

    ``mail`` holds the open and click lists, usually from ``read_code_lists``; their columns other than ``p_codigo``
    are passed through. If omitted, the lists are exported from the mail log.
    """

    def materialize_events_and_cohort() -> tuple[DataFrame, DataFrame]:
        study_events = materialize(
            get_invitations_and_activations(tables, study), "study-events"
        )
        history = summarize_events(study_events, study).filter("invitations > 0")
        return study_events, materialize(
            tables.members.drop("pa_nombres").join(history, "p_id"), "cohort"
        )

    source_tasks = [
        materialize_events_and_cohort,
        partial(_get_permission_and_mail_lists, tables, study, mail),
        partial(tables.hot_keys, *PROFILE_KEYS),
    ]
    (events, cohort), event_lists, _ = run_concurrently(tables.spark, source_tasks)

    def materialize_invitations() -> DataFrame:
        profiles = build_profiles_with_counts(
            tables, study, events.filter(is_invitation(study)), cohort
        )
        enriched = with_demographics(with_device_flags(profiles, study), study, as_of)
        return materialize(enriched.drop("evt_fecha_creacion"), "invitations")

    transform_tasks = [
        materialize_invitations,
        partial(member_facts, tables, study, cohort),
        partial(sparse_matrix, tables, cohort),
    ]
    invitations, facts, (matrix, dates) = run_concurrently(
        tables.spark, transform_tasks
    )
    facts = facts.select(
        "p_codigo",
        "activated",
        "activations",
        "meter_status",
        "region",
        "device_key",
        "N",
    )
    joined = skew_left_join_with_counts(
        invitations, "p_codigo", event_lists, lookups=[facts, matrix]
    )

    reserved_columns = {
        *REPORT_COLUMNS,
        "activations",
        COPIES_COLUMN,
        DAY_COUNTS_COLUMN,
    }
    passthrough_columns = [
        f"`{name}`" for name in joined.columns if name not in reserved_columns
    ]
    copies_sql = (
        f"{_build_fanout_sql([COPIES_COLUMN, 'activations'])} AS {COPIES_COLUMN}"
    )
    compact_report = joined.selectExpr(
        *REPORT_COLUMNS, *passthrough_columns, DAY_COUNTS_COLUMN, copies_sql
    )
    return with_date_columns(replicate_rows(compact_report, COPIES_COLUMN), dates)


def run_recruitment_report(
    tables: PanelTables,
    study: StudySettings,
    as_of: date,
    target: str,
    mail: MailLists | None = None,
    csv_copy: str | None = None,
) -> DataFrame:
    """Build and publish the report, replacing the previous one, and return a DataFrame that reads the output.

    Sources are first validated against their declared schemas. ``csv_copy`` is an optional folder for a
    semicolon-delimited CSV export, with nulls written as NA.
    """
    tables.check_schemas(REPORT_SOURCES if mail else (*REPORT_SOURCES, "mail_log"))
    with scratch_scope(tables.spark):
        published = publish(build_report(tables, study, as_of, mail), target)
    if csv_copy:
        write_csv(published, csv_copy, SEMICOLON_NA)
    return published


def build_member_report(tables: PanelTables, study: StudySettings) -> DataFrame:
    """Build the report with exactly one row per invited member, so join fan-out doesn't inflate sums and rates."""
    invitations = get_invitations(tables, study).selectExpr(
        "p_id", "enc_nombre", "evt_fecha_creacion AS first_invited"
    )
    first_invitations = top_one_per_group(
        invitations, ["p_id"], ["first_invited IS NULL", "first_invited", "enc_nombre"]
    )
    latest_permissions = get_latest_permissions(tables.geoloc).selectExpr(
        "panelist_code AS p_codigo", "geo_state AS geoloc_state"
    )
    lookups = [
        latest_permissions,
        count_mail_events(tables, study),
        count_records_per_code(tables),
    ]
    joined = join_lookups(
        member_facts(tables, study).join(first_invitations, "p_id"),
        "p_codigo",
        *lookups,
    )
    flags = {
        "opened": expr("if(open_rows > 0, 1, 0)"),
        "clicked": expr("if(click_rows > 0, 1, 0)"),
    }
    return joined.withColumns(flags).select(MEMBER_REPORT_COLUMNS)


def compute_report_fanout(tables: PanelTables, study: StudySettings) -> DataFrame:
    """Compute each member's report row count and join fan-out factors without building the report."""
    is_interest_answer = col("pv_vd_id").isin(*study.interest_variables)
    is_sel_answer = col("pv_vd_id").isin(*study.sel_variables)
    answers_by_member = tables.answers.filter(
        is_interest_answer | is_sel_answer
    ).groupBy(expr("pv_p_id AS p_id"))
    answer_counts = answers_by_member.agg(
        count_if(is_interest_answer).alias("app_answers"),
        count_if(is_sel_answer).alias("sel_answers"),
    )
    device_counts = (
        get_latest_devices(tables)
        .groupBy("p_id")
        .agg(expr("count(*) AS latest_devices"))
    )
    permission_counts = tables.geoloc.groupBy(expr("panelist_code AS p_codigo")).agg(
        expr("count(*) AS geoloc_rows")
    )

    profile_counts = join_lookups(
        get_cohort_history(tables, study), "p_id", answer_counts, device_counts
    )
    counts = join_lookups(
        profile_counts, "p_codigo", permission_counts, count_mail_events(tables, study)
    )
    factors = counts.select("p_codigo", *FANOUT_FACTORS).fillna(0)
    return factors.withColumn("report_rows", expr(_build_fanout_sql(FANOUT_FACTORS)))


def _get_permission_and_mail_lists(
    tables: PanelTables, study: StudySettings, mail: MailLists | None
) -> list[DataFrame]:
    """Return the permission, open and click DataFrames."""
    opens, clicks = mail or stage_code_lists(
        tables, study, create_scratch_folder(tables.spark, "mail-lists")
    )
    conflicting_columns = {*opens.columns, *clicks.columns} & {
        *REPORT_COLUMNS[1:],
        "Days",
        "activations",
        COPIES_COLUMN,
        DAY_COUNTS_COLUMN,
    }
    if conflicting_columns:
        raise ValueError(
            f"The mail lists must not have report columns: {', '.join(sorted(conflicting_columns))}"
        )
    permissions = tables.geoloc.selectExpr(
        "panelist_code AS p_codigo", "geo_state AS geoloc_state"
    )
    return [
        permissions,
        opens.withColumn("opened", lit(1)),
        clicks.withColumn("clicked", lit(1)),
    ]


def _build_fanout_sql(count_columns: list[str]) -> str:
    """Build SQL for the left join fan-out: the product of the match counts, treating zero or null as one."""
    return " * ".join(f"greatest({column}, 1L)" for column in count_columns)
