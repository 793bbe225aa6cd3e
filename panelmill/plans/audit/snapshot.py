"""Build the audit snapshot of source-to-profile variable mappings per panel and campaign.

Multiple snapshots can share one table and query plan, distinguished by scope columns such as country or run
date. The link and target checks treat every column not in ``SNAPSHOT_COLUMNS`` as a scope column.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, isnotnull

from panelmill.functions.dates import (
    day_literal,
    timestamp_ntz_literal,
    within_trailing_months,
)
from panelmill.operators.joins import skew_left_join_with_counts
from panelmill.operators.skew import skew_join
from panelmill.session import run_concurrently
from panelmill.settings import AuditSettings
from panelmill.sources.scratch import materialize
from panelmill.sources.tables import PanelTables

SOURCE_VARIABLE_COLUMN = "comp_source_var_name"
SNAPSHOT_COLUMNS = [SOURCE_VARIABLE_COLUMN, "vd_nombre", "pa_nombre", "cam_nombre"]


def get_scope_columns(snapshot: DataFrame) -> list[str]:
    """Return the columns that distinguish snapshots within one table, or an empty list for a single snapshot."""
    return [name for name in snapshot.columns if name not in SNAPSHOT_COLUMNS]


def get_recent_signups(
    tables: PanelTables, audit: AuditSettings, as_of: date, any_country: bool = False
) -> DataFrame:
    """Return the members who qualify their campaign as recently active. The registration date has no upper bound."""
    country_filter = (
        isnotnull("p_pais") if any_country else col("p_pais") == audit.country
    )
    is_recent = within_trailing_months("p_fecha_registro", audit.lookback_months, as_of)
    return tables.members.filter(f"p_estado = {audit.member_status}").filter(
        country_filter & is_recent
    )


def get_signups_by_run(
    tables: PanelTables, audit: AuditSettings, run_dates: Sequence[date]
) -> DataFrame:
    """Return each sign-up once per run date (``as_of``) whose lookback window contains it at the start of that day."""
    signups = get_recent_signups(tables, audit, min(run_dates)).filter(
        col("p_fecha_registro") < timestamp_ntz_literal(max(run_dates))
    )
    signups_by_run = signups.withColumn(
        "as_of", explode(array(*map(day_literal, run_dates)))
    )
    return signups_by_run.filter(
        f"date(p_fecha_registro) BETWEEN add_months(as_of, -{audit.lookback_months}) AND as_of - 1"
    )


def get_audited_campaigns(tables: PanelTables, audit: AuditSettings) -> DataFrame:
    """Return ``cam_id``, ``cam_nombre`` and the connector ID ``comp_co_id`` of campaigns matching the title pattern."""
    matching_campaigns = tables.campaigns.filter(
        col("cam_primera_encuesta_sm2_desk_title").like(audit.title_pattern)
    )
    return matching_campaigns.selectExpr(
        "cam_id", "cam_nombre", "cam_primera_encuesta_co_id AS comp_co_id"
    )


def get_active_campaigns(
    tables: PanelTables, audit: AuditSettings, as_of: date
) -> DataFrame:
    """Return the audited campaigns that have a recent sign-up."""
    active_campaign_ids = (
        get_recent_signups(tables, audit, as_of)
        .selectExpr("p_cam_id AS cam_id")
        .distinct()
    )
    return get_audited_campaigns(tables, audit).join(
        active_campaign_ids, "cam_id", "left_semi"
    )


def get_campaign_panels(
    signups: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct panels of each campaign's sign-ups. A sign-up without a panel yields a null panel."""
    return signups.selectExpr(
        *scope_cols, "p_cam_id AS cam_id", "explode_outer(pa_nombres) AS pa_nombre"
    ).distinct()


def with_target_names(mappings: DataFrame, tables: PanelTables) -> DataFrame:
    """Add ``vd_nombre``, the name of each mapping's target profile variable, or null if it is unknown."""
    target_names = tables.names("variable", "comp_destination_vd_id", "vd_nombre")
    return skew_join(mappings, target_names, "comp_destination_vd_id", "left")


def build_snapshot_for_panels(
    tables: PanelTables, audit: AuditSettings, panels: DataFrame
) -> DataFrame:
    """Build a snapshot from ``get_campaign_panels`` output. Campaigns without mappings get a null variable and target.

    Before the join, members are reduced to campaigns and panels, and mappings to the distinct links of those
    campaigns. This prevents join fan-out from large campaigns or duplicate mappings.
    """
    scope_cols = [
        name for name in panels.columns if name not in ("cam_id", "pa_nombre")
    ]
    jobs = [
        partial(
            materialize,
            panels.join(get_audited_campaigns(tables, audit), "cam_id"),
            "campaign-panels",
        ),
        partial(
            tables.hot_keys,
            "campanyas.cam_primera_encuesta_co_id",
            "connector_mappings.comp_co_id",
        ),
    ]
    campaigns, hot_keys = run_concurrently(tables.spark, jobs)
    connectors = campaigns.select("comp_co_id").distinct()
    active_mappings = skew_join(
        tables.mappings, connectors, "comp_co_id", "left_semi", skewed_like=hot_keys[1]
    )
    links = with_target_names(active_mappings, tables).select(
        "comp_co_id", SOURCE_VARIABLE_COLUMN, "vd_nombre"
    )
    campaign_links = skew_left_join_with_counts(
        campaigns, "comp_co_id", [links], hot=hot_keys
    )
    return campaign_links.select(*scope_cols, *SNAPSHOT_COLUMNS).distinct()


def mapping_snapshot(
    tables: PanelTables, audit: AuditSettings, as_of: date
) -> DataFrame:
    """Return the distinct (variable, target name, panel, campaign name) rows for recently active campaigns."""
    return build_snapshot_for_panels(
        tables, audit, get_campaign_panels(get_recent_signups(tables, audit, as_of))
    )


def materialize_snapshot(
    tables: PanelTables, audit: AuditSettings, as_of: date
) -> DataFrame:
    """Materialize the mapping snapshot so that every check reads the same rows even if the sources change."""
    return materialize(mapping_snapshot(tables, audit, as_of), "snapshot")
