"""Recruitment metrics: funnel, activation rates by segment, time to activation and mail attribution."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from panelmill.functions.dates import timestamp_ntz_literal, seconds_between
from panelmill.functions.members import launch_phase
from panelmill.operators.groups import top_one_per_group
from panelmill.operators.joins import skew_left_join, join_lookups
from panelmill.operators.ordering import exact_quantiles
from panelmill.operators.sets import union_all
from panelmill.plans.mail.lists import count_mail_events, mail_lists
from panelmill.plans.recruitment.cohort import (
    get_activated_ids,
    activations,
    get_cohort_history,
    get_first_activations,
    get_invitations,
    get_study_history,
)
from panelmill.plans.recruitment.profile import get_invitation_devices, with_age
from panelmill.plans.sharing.matrix import count_records_per_code
from panelmill.settings import StudySettings
from panelmill.sources.literals import create_literal_table
from panelmill.sources.scratch import materialize
from panelmill.sources.tables import PanelTables

ALL_SURVEYS_LABEL = "ALL"


def build_recruitment_funnel(tables: PanelTables, study: StudySettings) -> DataFrame:
    """Count the invited members who opened, clicked, activated and shared data, per survey name and overall.

    Stages are counted independently, regardless of event order. The overall row is returned even when there are
    no invitations.
    """
    members = join_lookups(
        get_cohort_history(tables, study),
        "p_codigo",
        count_mail_events(tables, study),
        count_records_per_code(tables),
    )
    member_surveys = get_invitations(tables, study).selectExpr(
        "p_id", f"explode(array(enc_nombre, '{ALL_SURVEYS_LABEL}')) AS enc_nombre"
    )
    member_stages = member_surveys.distinct().join(
        members.select("p_id", "open_rows", "click_rows", "activations", "Days"), "p_id"
    )
    funnel_rows = union_all(
        [
            member_stages,
            create_literal_table(
                tables.spark, [(ALL_SURVEYS_LABEL,)], "enc_nombre string"
            ),
        ]
    )
    funnel = funnel_rows.groupBy("enc_nombre").agg(
        expr("count(p_id) AS invited"),
        expr("count_if(open_rows > 0) AS opened"),
        expr("count_if(click_rows > 0) AS clicked"),
        expr("count_if(activations > 0) AS activated"),
        expr("count(Days) AS sharing"),
    )
    return _with_activation_rate(funnel)


def compute_activation_by_segment(
    tables: PanelTables, study: StudySettings, as_of: date
) -> DataFrame:
    """Compute activation rates by country, sex and age band, including all subtotals.

    ``totalled`` is the grouping ID, which distinguishes subtotals from real nulls: country = 4, sex = 2, age = 1.
    """
    segment_columns = ["p_pais", "p_sexo", "age_range"]
    by_segment = with_age(get_cohort_history(tables, study), as_of).groupBy(
        segment_columns
    )
    # Pre-aggregate by segment because the cube expands each input row into eight.
    segment_counts = by_segment.agg(
        expr("count(*) AS invited"), expr("count_if(activations > 0) AS activated")
    )
    totals = segment_counts.cube(segment_columns).agg(
        expr("int(grouping_id()) AS totalled"),
        expr("sum(invited) AS invited"),
        expr("sum(activated) AS activated"),
    )
    return _with_activation_rate(
        totals.filter("invited > 0").select(
            "totalled", *segment_columns, "invited", "activated"
        )
    )


def evaluate_activation_ab_test(
    tables: PanelTables, study: StudySettings, as_of: date, window_days: int = 14
) -> DataFrame:
    """Compare test and control activation rates within ``window_days`` using a two-proportion z-test.

    Members are assigned to the arm of their first invitation (ties go to control) and are included only if their
    observation window ended before ``as_of``. Always returns one row; undefined statistics are null.
    """
    ab_invitations = get_invitations(tables, study).filter(
        col("enc_nombre").isin(study.control_survey, study.test_survey)
    )
    exposures = ab_invitations.select(
        "p_id",
        expr("evt_fecha_creacion AS entered"),
        (col("enc_nombre") == study.test_survey).alias("in_test"),
    ).filter(col("entered") < timestamp_ntz_literal(as_of - timedelta(window_days)))
    assignments = top_one_per_group(exposures, ["p_id"], ["entered", "in_test"]).join(
        tables.members, "p_id", "left_semi"
    )

    activation_events = activations(tables, study).select("p_id", "evt_fecha_creacion")
    activated_in_window = expr(
        f"any(evt_fecha_creacion BETWEEN entered AND entered + INTERVAL {window_days} DAYS) AS succeeded"
    )
    outcomes = (
        skew_left_join(assignments, "p_id", [activation_events], even_base=True)
        .groupBy("p_id", "in_test")
        .agg(activated_in_window)
    )
    counts = outcomes.selectExpr(
        "count_if(NOT in_test) AS control_members",
        "count_if(NOT in_test AND succeeded) AS control_successes",
        "count_if(in_test) AS test_members",
        "count_if(in_test AND succeeded) AS test_successes",
    )
    rate_difference = "try_divide(test_successes, test_members) - try_divide(control_successes, control_members)"
    pooled_rate = (
        "try_divide(control_successes + test_successes, control_members + test_members)"
    )
    standard_error = f"sqrt({pooled_rate} * (1 - {pooled_rate}) * (try_divide(1, control_members) + try_divide(1, test_members)))"
    return counts.selectExpr(
        "*",
        f"{rate_difference} AS rate_difference",
        f"try_divide({rate_difference}, {standard_error}) AS z_score",
    )


def compute_time_to_activation(tables: PanelTables, study: StudySettings) -> DataFrame:
    """Compute the exact median, 90th percentile and mean seconds from first invitation to activation.

    Returns one row per survey name and launch phase. An activation counts only if it has the same survey name
    and occurs at or after the invitation.
    """
    dated_invitations = get_invitations(tables, study).filter(
        "evt_fecha_creacion IS NOT NULL"
    )
    first_invitations = dated_invitations.groupBy("p_id", "enc_nombre").agg(
        expr("min(evt_fecha_creacion) AS invited_at")
    )
    activation_events = activations(tables, study).selectExpr(
        "p_id", "enc_nombre AS answered", "evt_fecha_creacion AS answered_at"
    )
    joined = skew_left_join(
        first_invitations.join(tables.members, "p_id", "left_semi"),
        "p_id",
        [activation_events],
        even_base=True,
    )
    activation_times = joined.groupBy("p_id", "enc_nombre", "invited_at").agg(
        expr(
            "min(answered_at) FILTER (WHERE answered = enc_nombre AND answered_at >= invited_at) AS activated_at"
        )
    )

    group_columns = ["enc_nombre", "Launch"]
    phase = launch_phase("invited_at", study.full_launch).alias("Launch")
    wait_seconds = seconds_between("invited_at", "activated_at").alias("wait")
    histogram = materialize(
        activation_times.groupBy("enc_nombre", phase, wait_seconds).agg(
            expr("count(*) AS members")
        ),
        "waits",
    )
    totals = histogram.groupBy(group_columns).agg(
        expr("sum(members) AS invited"),
        expr("sum(if(wait IS NULL, 0, members)) AS activated"),
        expr("sum(double(wait) * members) AS total_wait"),
    )
    quantiles = exact_quantiles(
        histogram,
        group_columns,
        "wait",
        "members",
        {"median_seconds": 50, "p90_seconds": 90},
    )
    stats = totals.join(quantiles, group_columns, "left")
    return stats.selectExpr(
        "* EXCEPT (total_wait)", "try_divide(total_wait, activated) AS mean_seconds"
    )


def attribute_activations_to_mail(
    tables: PanelTables, study: StudySettings, lookback_days: int = 7
) -> DataFrame:
    """Attribute each member's first activation to the last study mail opened in the preceding ``lookback_days``."""
    opens = (
        mail_lists(tables, study)
        .opens.select("p_codigo", "mail_tags_project", "open_timestamp")
        .distinct()
    )
    joined = skew_left_join(
        get_first_activations(tables, study), "p_codigo", [opens], even_base=True
    )
    in_window = f"open_timestamp BETWEEN activated_at - INTERVAL {lookback_days} DAYS AND activated_at"
    open_struct = "struct(activated_at - open_timestamp AS lead_time, mail_tags_project, open_timestamp)"
    attributed = joined.groupBy("p_codigo", "activated_at").agg(
        expr(f"min(if({in_window}, {open_struct}, NULL)) AS credit"),
        expr(f"count_if({in_window}) AS opens_before"),
    )
    return attributed.select(
        "p_codigo", "activated_at", "credit.*", "opens_before"
    ).drop("lead_time")


def compute_activation_by_app_readiness(
    tables: PanelTables, study: StudySettings
) -> DataFrame:
    """Compute activation rates by survey name, Android version, and app install and login flags."""
    segment_columns = [
        "enc_nombre",
        "Android_vers",
        "installed_before",
        "logged_in_after",
    ]
    members = (
        get_invitation_devices(tables, study)
        .select("p_id", *segment_columns)
        .distinct()
    )
    flagged = members.join(
        get_activated_ids(tables, study).withColumn("has_activated", lit(True)),
        "p_id",
        "left",
    )
    counts = flagged.groupBy(segment_columns).agg(
        expr("count(*) AS invited"), expr("count(has_activated) AS activated")
    )
    return _with_activation_rate(counts)


def compute_campaign_yield(tables: PanelTables, study: StudySettings) -> DataFrame:
    """Count the total, still active, invited, activated and sharing members per sign-up campaign.

    Used to evaluate campaign spend. Campaigns without sign-ups have zero counts.
    """
    members = join_lookups(tables.members, "p_id", get_study_history(tables, study))
    by_campaign = join_lookups(
        members, "p_codigo", count_records_per_code(tables)
    ).groupBy(expr("p_cam_id AS cam_id"))
    counts = by_campaign.agg(
        expr("count(*) AS members"),
        expr(f"count_if(p_estado = {study.active_status}) AS still_active"),
        expr("count(invitations) AS invited"),
        expr("count_if(activations > 0) AS activated"),
        expr("count_if(activations > 0 AND Days > 0) AS sharing"),
    )
    return _with_activation_rate(
        join_lookups(
            tables.campaigns.select("cam_id", "cam_nombre"), "cam_id", counts
        ).fillna(0)
    )


def _with_activation_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn("activation_rate", expr("try_divide(activated, invited)"))
