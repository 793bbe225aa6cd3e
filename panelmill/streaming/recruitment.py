"""Streaming recruitment tables built from the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelmill.operators.skew import skew_join
from panelmill.operators.timelines import asof_join_next_event
from panelmill.plans.recruitment.cohort import (
    summarize_events,
    get_invitations_and_activations,
    is_invitation,
)
from panelmill.settings import StudySettings
from panelmill.sources.scratch import materialize
from panelmill.sources.stored_table import build_sum_merge_exprs, highest, lowest
from panelmill.sources.tables import PanelTables
from panelmill.streaming.live_table import LiveTable, deduplicate_stream


class RecruitmentStatus(LiveTable):
    """Maintain each member's running invitation and activation totals. Redelivered events are deduplicated."""

    source = "eventos_panelista"
    schema = """
        p_codigo string, invitations bigint, activations bigint, first_invited timestamp_ntz,
        last_invited timestamp_ntz, first_activated timestamp_ntz, activated int"""
    keys = ("p_codigo",)

    def __init__(self, tables: PanelTables, study: StudySettings, folder: str):
        super().__init__(tables, folder)
        self.study = study

    def transform(self, stream_tables: PanelTables) -> DataFrame:
        return deduplicate_stream(
            get_invitations_and_activations(stream_tables, self.study).drop(
                "enc_nombre"
            )
        )

    def update(self, batch_df: DataFrame, batch_id: str) -> None:
        event_summary = materialize(
            summarize_events(batch_df, self.study), "new-events"
        )
        member_summary = event_summary.join(
            self.tables.members.select("p_id", "p_codigo"), "p_id"
        )
        updates = member_summary.withColumn("activated", expr("int(activations > 0)"))
        sum_exprs = build_sum_merge_exprs("invitations", "activations")
        min_exprs = lowest("first_invited", "first_activated")
        self.result.merge(
            batch_id,
            updates,
            sum_exprs | min_exprs | highest("last_invited", "activated"),
        )


class InvitationMatches(LiveTable):
    """Match each invitation to the first activation with the same survey name within ``days``, or null if none.

    Either event may arrive first. Activations are kept in a state table, and each batch recomputes matches only
    for the (member, survey name) pairs it contains.
    """

    source = "eventos_panelista"
    schema = "p_codigo string, enc_nombre string, invited_at timestamp_ntz, activated_at timestamp_ntz"
    keys = ("p_codigo", "enc_nombre", "invited_at")

    def __init__(
        self, tables: PanelTables, study: StudySettings, folder: str, days: int = 7
    ):
        super().__init__(tables, folder)
        self.study = study
        self.days = days
        self.activations = self.stored(
            "activations",
            "p_codigo string, enc_nombre string, activated_at timestamp_ntz",
            ["p_codigo", "enc_nombre", "activated_at"],
        )

    def transform(self, stream_tables: PanelTables) -> DataFrame:
        dated_events = get_invitations_and_activations(
            stream_tables, self.study
        ).filter("evt_fecha_creacion IS NOT NULL")
        return dated_events.select(
            "p_id",
            "enc_nombre",
            "evt_fecha_creacion",
            is_invitation(self.study).alias("invites"),
        )

    def update(self, batch_df: DataFrame, batch_id: str) -> None:
        join_keys = ["p_codigo", "enc_nombre"]
        events = materialize(
            skew_join(batch_df, self.tables.members.select("p_id", "p_codigo"), "p_id"),
            "events",
        )
        new_invitations = events.filter("invites").selectExpr(
            *join_keys, "evt_fecha_creacion AS invited_at"
        )
        new_activations = events.filter("NOT invites").selectExpr(
            *join_keys, "evt_fecha_creacion AS activated_at"
        )
        self.activations.upsert(batch_id, new_activations.distinct())

        affected_keys = events.select(join_keys).distinct()
        invitations = materialize(
            new_invitations.unionByName(
                self.result.read(affected_keys).drop("activated_at")
            ),
            "invitations",
        )
        activations = materialize(self.activations.read(affected_keys), "activations")
        activation_in_window = expr(
            f"if(activated_at <= invited_at + INTERVAL {self.days} DAYS, activated_at, NULL)"
        )
        matches = asof_join_next_event(
            invitations, activations, join_keys, "invited_at", "activated_at"
        ).withColumn("activated_at", activation_in_window)
        self.result.sync(batch_id, matches, affected_keys)
