"""The study's invitations and activations, and the cohort of members they define."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from panelmill.operators.skew import skew_join
from panelmill.settings import StudySettings
from panelmill.sources.tables import PanelTables


def is_invitation(study: StudySettings) -> Column:
    """Return a predicate matching invitation events for any survey."""
    return col("evt_tipo") == study.invitation_type


def is_activation(study: StudySettings) -> Column:
    """Return a predicate matching survey completions.

    Completing a study survey activates the app. Screened-out and over-quota responses have other subtypes.
    """
    is_completed = col("evt_subtipo_participacion").isin(*study.activation_subtypes)
    return (col("evt_tipo") == study.answer_type) & is_completed


def get_study_surveys(tables: PanelTables, study: StudySettings) -> DataFrame:
    """Return ``evt_enc_id`` and ``enc_nombre`` for the study's surveys, including all IDs that share a name."""
    return tables.names("encuesta", "evt_enc_id", "enc_nombre").filter(
        col("enc_nombre").isin(*study.surveys)
    )


def get_study_events(
    tables: PanelTables, study: StudySettings, condition: Column
) -> DataFrame:
    """Return study survey events matching ``condition``, with ``enc_nombre`` and ``p_id``, even for deleted members."""
    events = (
        tables.events.filter(condition)
        .filter("evt_p_id IS NOT NULL")
        .withColumnRenamed("evt_p_id", "p_id")
    )
    return skew_join(events, get_study_surveys(tables, study), "evt_enc_id")


def get_invitations(tables: PanelTables, study: StudySettings) -> DataFrame:
    """Return the study's invitation events."""
    return get_study_events(tables, study, is_invitation(study))


def activations(tables: PanelTables, study: StudySettings) -> DataFrame:
    """Return the study's activation events."""
    return get_study_events(tables, study, is_activation(study))


def get_invitations_and_activations(
    tables: PanelTables, study: StudySettings
) -> DataFrame:
    """Return the study's invitation and activation events in a single scan."""
    return get_study_events(tables, study, is_invitation(study) | is_activation(study))


def get_member_invitations(tables: PanelTables, study: StudySettings) -> DataFrame:
    """Return all invitations of known members, joined with the member columns."""
    return skew_join(get_invitations(tables, study), tables.members, "p_id").filter(
        "p_codigo IS NOT NULL"
    )


def get_study_activations(tables: PanelTables, study: StudySettings) -> DataFrame:
    """Return all activations of known members, invited or not, without deduplication."""
    members = tables.members.select("p_id", "p_codigo", "p_estado")
    member_activations = skew_join(activations(tables, study), members, "p_id")
    return member_activations.select(
        "p_codigo", "p_estado", "evt_subtipo_participacion"
    )


def get_invited_ids(tables: PanelTables, study: StudySettings) -> DataFrame:
    """Return the distinct ``p_id`` values with an invitation."""
    return get_invitations(tables, study).select("p_id").distinct()


def get_activated_ids(tables: PanelTables, study: StudySettings) -> DataFrame:
    """Return the distinct ``p_id`` values with an activation."""
    return activations(tables, study).select("p_id").distinct()


def get_cohort_members(tables: PanelTables, study: StudySettings) -> DataFrame:
    """Return one row per member with at least one invitation."""
    return tables.members.join(get_invited_ids(tables, study), "p_id", "left_semi")


def summarize_events(events: DataFrame, study: StudySettings) -> DataFrame:
    """Aggregate invitations and activations per ``p_id``: counts, first and last invitation, and first activation."""
    invitation_filter = f"evt_tipo = {study.invitation_type}"
    return events.groupBy("p_id").agg(
        expr(f"count_if({invitation_filter}) AS invitations"),
        expr(f"count_if(NOT {invitation_filter}) AS activations"),
        expr(
            f"min(evt_fecha_creacion) FILTER (WHERE {invitation_filter}) AS first_invited"
        ),
        expr(
            f"max(evt_fecha_creacion) FILTER (WHERE {invitation_filter}) AS last_invited"
        ),
        expr(
            f"min(evt_fecha_creacion) FILTER (WHERE NOT {invitation_filter}) AS first_activated"
        ),
    )


def get_study_history(tables: PanelTables, study: StudySettings) -> DataFrame:
    """Summarize the events of each invited ``p_id`` in a single scan of the event log."""
    return summarize_events(
        get_invitations_and_activations(tables, study), study
    ).filter("invitations > 0")


def get_cohort_history(tables: PanelTables, study: StudySettings) -> DataFrame:
    """Return cohort members joined with their study history."""
    return tables.members.join(get_study_history(tables, study), "p_id")


def get_first_activations(tables: PanelTables, study: StudySettings) -> DataFrame:
    """Return ``p_codigo`` and the earliest ``activated_at`` for each member with a dated activation."""
    dated_activations = activations(tables, study).filter(
        "evt_fecha_creacion IS NOT NULL"
    )
    first_activations = dated_activations.groupBy("p_id").agg(
        expr("min(evt_fecha_creacion) AS activated_at")
    )
    return tables.members.join(first_activations, "p_id").select(
        "p_codigo", "activated_at"
    )
