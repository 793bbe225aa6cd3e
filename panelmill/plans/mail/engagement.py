"""Mail engagement and deliverability metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from panelmill.functions.dates import seconds_between, week_start
from panelmill.operators.joins import skew_left_join
from panelmill.plans.mail.lists import count_mail_events, mail_lists
from panelmill.plans.recruitment.cohort import get_cohort_members
from panelmill.settings import StudySettings
from panelmill.sources.tables import PanelTables

# Accuracy for percentile_approx: the rank error is at most the number of opens divided by this value.
QUANTILE_ACCURACY = 2_000


def mail_engagement_flags(tables: PanelTables, study: StudySettings) -> DataFrame:
    """Return each invited member's open and click flags, counts (0 if none) and first open time for study mails."""
    members = get_cohort_members(tables, study).join(
        count_mail_events(tables, study), "p_codigo", "left"
    )
    return members.selectExpr(
        "p_codigo",
        "if(open_rows > 0, 1, 0) AS opened",
        "if(click_rows > 0, 1, 0) AS clicked",
        "coalesce(open_rows, 0) AS open_rows",
        "coalesce(click_rows, 0) AS click_rows",
        "first_open",
    )


def build_cohort_mail_detail(tables: PanelTables, study: StudySettings) -> DataFrame:
    """Left join the cohort to both mail lists, producing one row per combination of member, open and click.

    Columns present in both lists are suffixed with ``_x`` for opens and ``_y`` for clicks.
    """
    opens, clicks = mail_lists(tables, study)
    event_dfs = [
        opens.withColumn("opened", lit(1)),
        clicks.drop("click_link_tags").withColumn("clicked", lit(1)),
    ]
    return skew_left_join(
        get_cohort_members(tables, study).select("p_codigo"),
        "p_codigo",
        event_dfs,
        even_base=True,
    )


def estimate_open_delay_quantiles(tables: PanelTables) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the send-to-open delay in seconds, per project."""
    opens = tables.mail_log.filter(
        "event_type = 'Open' AND open_timestamp >= mail_timestamp"
    )
    delays = opens.withColumn(
        "delay", seconds_between("mail_timestamp", "open_timestamp")
    )
    summary = delays.groupBy("mail_tags_project").agg(
        expr("count(*) AS opens"),
        expr(
            f"percentile_approx(delay, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS delays"
        ),
    )
    return summary.selectExpr(
        "mail_tags_project",
        "opens",
        "delays[0] AS p50_seconds",
        "delays[1] AS p90_seconds",
        "delays[2] AS p99_seconds",
    )


def compute_mail_deliverability(tables: PanelTables) -> DataFrame:
    """Compute the mail count and the open, click, bounce and complaint rates per project and send week.

    Mails are keyed by recipient, project and send time, so duplicate events count once and a mail with a missing
    Send event still counts. Events with a null recipient or send time are excluded from mail counts and rates.
    They are reported as ``unattributed_events``, under a null week if the send time is null.
    """
    rate_columns = {
        "Open": "open_rate",
        "Click": "click_rate",
        "Bounce": "bounce_rate",
        "Complaint": "complaint_rate",
    }
    mails = tables.mail_log.groupBy(
        "mail_tags_panelist", "mail_tags_project", "mail_timestamp"
    ).agg(
        expr("count(*) AS events"),
        *(
            expr(f"max(int(event_type <=> '{event_type}')) AS {column}")
            for event_type, column in rate_columns.items()
        ),
    )
    is_attributed = "mail_tags_panelist IS NOT NULL AND mail_timestamp IS NOT NULL"
    return mails.groupBy(
        "mail_tags_project", week_start("mail_timestamp").alias("week")
    ).agg(
        expr(f"count_if({is_attributed}) AS mails"),
        *(
            expr(f"avg({column}) FILTER (WHERE {is_attributed}) AS {column}")
            for column in rate_columns.values()
        ),
        expr(f"sum(if({is_attributed}, 0, events)) AS unattributed_events"),
    )
