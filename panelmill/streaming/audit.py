"""Streaming wrong-target audit of incoming sign-ups."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelmill.operators.skew import equi_join
from panelmill.plans.audit.checks import get_findings
from panelmill.plans.audit.runs import FINDING_KEYS, FINDING_SCHEMA
from panelmill.plans.audit.snapshot import (
    get_audited_campaigns,
    get_campaign_panels,
    get_recent_signups,
    build_snapshot_for_panels,
)
from panelmill.session import run_concurrently
from panelmill.settings import AuditSettings
from panelmill.sources.scratch import materialize
from panelmill.sources.stored_table import build_sum_merge_exprs, lowest
from panelmill.sources.tables import PanelTables
from panelmill.streaming.live_table import LiveTable


class SignupAuditMonitor(LiveTable):
    """Maintain open findings, with the sign-up count and first sign-up time of each flagged campaign name.

    Only per-campaign totals and panels are stored, not individual sign-ups. A new campaign can change the majority,
    so each batch recomputes the majority vote from that state and inserts, updates or deletes the changed findings.
    """

    source = "panelistas"
    schema = f"{FINDING_SCHEMA}, signups bigint, first_signup timestamp_ntz"
    keys = FINDING_KEYS

    def __init__(
        self, tables: PanelTables, audit: AuditSettings, as_of: date, folder: str
    ):
        super().__init__(tables, folder)
        self.audit = audit
        self.as_of = as_of
        self.panels = self.stored(
            "panels", "cam_id bigint, pa_nombre string", ["cam_id", "pa_nombre"]
        )
        self.totals = self.stored(
            "totals",
            "cam_id bigint, signups bigint, first_signup timestamp_ntz",
            ["cam_id"],
        )

    def transform(self, stream_tables: PanelTables) -> DataFrame:
        return get_recent_signups(stream_tables, self.audit, self.as_of).select(
            "p_cam_id", "pa_nombres", "p_fecha_registro"
        )

    def update(self, batch_df: DataFrame, batch_id: str) -> None:
        batch_totals = batch_df.groupBy(expr("p_cam_id AS cam_id")).agg(
            expr("count(*) AS signups"), expr("min(p_fecha_registro) AS first_signup")
        )
        write_tasks = [
            partial(self.panels.upsert, batch_id, get_campaign_panels(batch_df)),
            partial(
                self.totals.merge,
                batch_id,
                batch_totals,
                build_sum_merge_exprs("signups") | lowest("first_signup"),
            ),
        ]
        run_concurrently(batch_df.sparkSession, write_tasks)

        snapshot = materialize(
            build_snapshot_for_panels(self.tables, self.audit, self.panels.read()),
            "snapshot",
        )
        by_campaign_name = (
            self.totals.read()
            .join(get_audited_campaigns(self.tables, self.audit), "cam_id")
            .groupBy("cam_nombre")
        )
        signup_totals = by_campaign_name.agg(
            expr("sum(signups) AS signups"), expr("min(first_signup) AS first_signup")
        )
        self.result.sync(
            batch_id,
            equi_join(
                get_findings(snapshot), signup_totals, ["cam_nombre"], null_safe=True
            ),
        )
