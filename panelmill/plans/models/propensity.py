"""Activation propensity model, trained on members' pre-invitation features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, coalesce, col, datediff, expr, lit

from panelmill.functions.dates import timestamp_ntz_literal
from panelmill.operators.joins import join_lookups
from panelmill.operators.skew import skew_join
from panelmill.plans.models.logistic import (
    ScoringResult,
    fit_logistic,
    compute_auc_metrics,
)
from panelmill.plans.recruitment.cohort import get_study_history, get_study_surveys
from panelmill.plans.recruitment.profile import with_age
from panelmill.settings import StudySettings
from panelmill.sources.scratch import materialize
from panelmill.sources.tables import PanelTables

HOLDOUT_CONDITION = "p_id % 5 = 0"

FEATURES = {
    "age": "if(age BETWEEN 10 AND 100, (age - 40) / 15, 0)",
    "sex": "p_sexo = 1",
    "seniority": "log1p(greatest(days_in_panel, 0) / 365)",
    "other_invitations": "log1p(other_invitations)",
    "other_answers": "log1p(other_answers)",
    "other_events": "log1p(other_events)",
    "has_app": "installs > 0",
    "has_android_app": "android_installs > 0",
}


def predict_activation_propensity(
    tables: PanelTables, study: StudySettings, as_of: date, lookback_days: int = 180
) -> ScoringResult:
    """Predict each member's activation probability. ``label`` is null for members who were never invited.

    The model is trained on invited members who aren't ``held_out`` and evaluated on those who are. Events are
    counted over ``lookback_days`` so that features are comparable between early invitees and uninvited members.
    """
    members = materialize(
        _build_pre_invitation_features(tables, study, as_of, lookback_days),
        "propensity-features",
    )
    country_features = {
        f"country_{position}": f"country_place = {position}"
        for position in range(1, len(study.countries) + 1)
    }
    model = fit_logistic(
        members.filter("label IS NOT NULL AND NOT held_out"),
        {**FEATURES, **country_features},
    )
    scored = members.select(
        "p_codigo", "label", "held_out", model.probability().alias("score")
    )
    metrics = compute_auc_metrics(
        scored.filter("label IS NOT NULL AND held_out"), {"roc_area": "score"}
    )
    return ScoringResult(scored, metrics | {"iterations": model.iterations})


def _build_pre_invitation_features(
    tables: PanelTables, study: StudySettings, as_of: date, lookback_days: int
) -> DataFrame:
    """Build each member's label and point-in-time features.

    Events and installs count only if strictly before the member's first dated invitation, or ``as_of`` without one.
    """
    history = materialize(
        get_study_history(tables, study).select("p_id", "first_invited", "activations"),
        "history",
    )
    cutoff = coalesce("first_invited", timestamp_ntz_literal(as_of))

    def filter_before_cutoff(df: DataFrame, timestamp_col: str) -> DataFrame:
        return (
            skew_join(df, history, "p_id", "left")
            .withColumn("cutoff", cutoff)
            .filter(f"{timestamp_col} < cutoff")
        )

    non_study_events = skew_join(
        tables.events, get_study_surveys(tables, study), "evt_enc_id", "left_anti"
    )
    prior_events = filter_before_cutoff(
        non_study_events.withColumnRenamed("evt_p_id", "p_id"), "evt_fecha_creacion"
    )
    recent_events = prior_events.filter(
        f"evt_fecha_creacion >= cutoff - INTERVAL {lookback_days} DAYS"
    )
    event_counts = recent_events.groupBy("p_id").agg(
        expr(f"count_if(evt_tipo = {study.invitation_type}) AS other_invitations"),
        expr(f"count_if(evt_tipo = {study.answer_type}) AS other_answers"),
        expr(
            f"count_if(evt_tipo NOT IN ({study.invitation_type}, {study.answer_type})) AS other_events"
        ),
    )
    prior_installs = filter_before_cutoff(
        tables.app_devices.withColumnRenamed("pdev_p_id", "p_id"),
        "pdev_creation_timestamp",
    )
    install_counts = prior_installs.groupBy("p_id").agg(
        expr("count(*) AS installs"),
        expr("count_if(pdev_platform RLIKE '(?i)android') AS android_installs"),
    )
    members = join_lookups(
        with_age(tables.members, as_of), "p_id", history, event_counts, install_counts
    )
    return members.select(
        "p_codigo",
        "p_sexo",
        "age",
        *event_counts.columns[1:],
        *install_counts.columns[1:],
        array_position(lit(list(study.countries)), col("p_pais")).alias(
            "country_place"
        ),
        datediff(cutoff, "p_fecha_registro").alias("days_in_panel"),
        expr("int(activations > 0) AS label"),
        expr(f"{HOLDOUT_CONDITION} AS held_out"),
    )
