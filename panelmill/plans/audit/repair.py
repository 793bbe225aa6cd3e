"""Find the members affected by wrong mappings and build a repaired copy of the mapping table."""

from __future__ import annotations

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from panelmill.operators.sets import find_missing_pairs
from panelmill.operators.skew import skew_join
from panelmill.plans.audit.checks import find_common_variables, get_majority_targets
from panelmill.plans.audit.snapshot import (
    SOURCE_VARIABLE_COLUMN,
    get_active_campaigns,
    materialize_snapshot,
    with_target_names,
)
from panelmill.session import run_concurrently
from panelmill.settings import AuditSettings
from panelmill.sources.scratch import materialize, scratch_scope
from panelmill.sources.stored_table import StoredTable
from panelmill.sources.tables import PanelTables

MAPPING_COPY_SCHEMA = f"comp_co_id bigint, {SOURCE_VARIABLE_COLUMN} string, comp_destination_vd_id bigint, change_kind string"


class RepairPlan(NamedTuple):
    """The ``connectors`` to repair, and each variable's ``majority_target``, ``right_id`` and ``is_common``."""

    connectors: DataFrame
    targets: DataFrame


def find_wrong_mapping_members(
    tables: PanelTables, audit: AuditSettings, as_of: date
) -> DataFrame:
    """Find members who ever signed up through a wrongly mapped campaign and count their answers in the wrong target."""
    majority_targets = get_majority_targets(materialize_snapshot(tables, audit, as_of))
    enriched = skew_join(
        with_target_names(tables.mappings, tables),
        majority_targets,
        SOURCE_VARIABLE_COLUMN,
        skewed_like=tables.mappings,
    )
    wrong_mappings = enriched.filter("vd_nombre != majority_target").selectExpr(
        "comp_co_id",
        f"{SOURCE_VARIABLE_COLUMN} AS source_variable",
        "comp_destination_vd_id AS wrong_target_id",
        "vd_nombre AS wrong_target",
        "majority_target",
    )
    campaigns = materialize(
        get_active_campaigns(tables, audit, as_of).select("cam_id", "comp_co_id"),
        "campaigns",
    )
    campaign_deviations = materialize(
        skew_join(campaigns, wrong_mappings.distinct(), "comp_co_id"), "wrong-mappings"
    )

    answers = tables.answers.selectExpr(
        "pv_p_id AS p_id", "pv_vd_id AS wrong_target_id"
    )
    wrong_target_answers = skew_join(
        answers,
        campaign_deviations.select("wrong_target_id").distinct(),
        "wrong_target_id",
        "left_semi",
    )
    answer_counts = wrong_target_answers.groupBy("p_id", "wrong_target_id").agg(
        expr("count(*) AS stored_answers")
    )
    affected_members = skew_join(
        tables.members.selectExpr("p_id", "p_codigo", "p_cam_id AS cam_id"),
        campaign_deviations,
        "cam_id",
    )
    with_answer_count = affected_members.join(
        answer_counts, ["p_id", "wrong_target_id"], "left"
    ).fillna({"stored_answers": 0})
    return with_answer_count.select(
        "p_codigo",
        "source_variable",
        "wrong_target_id",
        "cam_id",
        "wrong_target",
        "majority_target",
        "stored_answers",
    )


def find_repairs(tables: PanelTables, audit: AuditSettings, as_of: date) -> RepairPlan:
    """Build the repair plan for the active campaigns' connectors. If target IDs share a name, use the lowest ID."""
    snapshot = materialize_snapshot(tables, audit, as_of)
    variables = tables.names("variable", "id", "majority_target")
    target_ids = variables.groupBy("majority_target").agg(expr("min(id) AS right_id"))
    common_variables = find_common_variables(snapshot).withColumn(
        "is_common", lit(True)
    )
    targets = (
        get_majority_targets(snapshot)
        .join(target_ids, "majority_target")
        .join(common_variables, SOURCE_VARIABLE_COLUMN, "left")
    )
    connectors = (
        get_active_campaigns(tables, audit, as_of)
        .select("comp_co_id")
        .dropna()
        .distinct()
    )
    write_jobs = [
        partial(materialize, connectors, "connectors"),
        partial(materialize, targets, "targets"),
    ]
    return RepairPlan(*run_concurrently(tables.spark, write_jobs))


def apply_repairs(
    mappings: DataFrame, repairs: RepairPlan, tables: PanelTables
) -> DataFrame:
    """Update wrong targets in a copy of the mappings and insert missing common links. No rows are deleted.

    This is idempotent: a repaired copy has no wrong targets or missing common links left to fix.
    """
    flagged = skew_join(
        mappings,
        repairs.connectors.withColumn("is_repaired", lit(True)),
        "comp_co_id",
        "left",
    )
    enriched = skew_join(
        with_target_names(flagged, tables),
        repairs.targets,
        SOURCE_VARIABLE_COLUMN,
        "left",
        skewed_like=mappings,
    )
    needs_update = "is_repaired AND vd_nombre != majority_target"
    existing_links = enriched.selectExpr(
        "comp_co_id",
        SOURCE_VARIABLE_COLUMN,
        f"if({needs_update}, right_id, comp_destination_vd_id) AS comp_destination_vd_id",
        f"if({needs_update}, 'updated', change_kind) AS change_kind",
    )
    common_targets = repairs.targets.filter("is_common")
    missing_links = skew_join(
        find_missing_pairs(
            repairs.connectors, common_targets.select(SOURCE_VARIABLE_COLUMN), mappings
        ),
        common_targets,
        SOURCE_VARIABLE_COLUMN,
    )
    return existing_links.union(
        missing_links.selectExpr(
            "comp_co_id", SOURCE_VARIABLE_COLUMN, "right_id", "'inserted'"
        )
    )


def repair_mappings(
    tables: PanelTables, audit: AuditSettings, as_of: date, folder: str
) -> DataFrame:
    """Merge the audit's repairs into a stored copy of the mapping table, created on first use, and return the copy.

    The source is never modified. Repairs commit atomically, so an interruption leaves the copy unchanged or fully repaired.
    """
    mapping_copy = StoredTable(tables.spark, folder, MAPPING_COPY_SCHEMA)
    batch_id = f"repair_{as_of:%Y_%m_%d}"
    if batch_id not in mapping_copy.batches():
        source = tables.mappings.withColumn("change_kind", lit("kept"))
        jobs = [
            partial(mapping_copy.replace, "source", source),
            partial(find_repairs, tables, audit, as_of),
        ]
        with scratch_scope(tables.spark):
            _, repairs = run_concurrently(tables.spark, jobs)
            mapping_copy.replace(
                batch_id, apply_repairs(mapping_copy.read(), repairs, tables)
            )
    return mapping_copy.read()
