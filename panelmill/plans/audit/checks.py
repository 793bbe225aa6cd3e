"""Mapping audit checks. Most take a snapshot, ideally materialized. Empty results keep their schema."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, expr, isnotnull, lit

from panelmill.operators.groups import sorted_string_agg, top_one_per_group
from panelmill.operators.ordering import global_row_number
from panelmill.operators.sets import find_missing_pairs, union_all
from panelmill.operators.skew import skew_join
from panelmill.plans.audit.snapshot import (
    SOURCE_VARIABLE_COLUMN,
    get_audited_campaigns,
    get_campaign_panels,
    get_recent_signups,
    get_scope_columns,
    build_snapshot_for_panels,
)
from panelmill.settings import AuditSettings
from panelmill.sources.scratch import materialize
from panelmill.sources.tables import PanelTables


def compute_baseline_count(snapshot: DataFrame, audit: AuditSettings) -> DataFrame:
    """Return one row with the baseline variable and its ``expected`` row count in the expected panel (0 if absent)."""
    baseline_filter = (
        isnotnull(SOURCE_VARIABLE_COLUMN)
        if audit.baseline_variable is None
        else col(SOURCE_VARIABLE_COLUMN) == audit.baseline_variable
    )
    counts = (
        snapshot.filter((col("pa_nombre") == audit.expected_panel) & baseline_filter)
        .groupBy(SOURCE_VARIABLE_COLUMN)
        .count()
    )
    expected_expr = f"coalesce(min_by(count, {SOURCE_VARIABLE_COLUMN}), 0) AS expected"
    return counts.selectExpr(
        f"min({SOURCE_VARIABLE_COLUMN}) AS baseline_variable", expected_expr
    )


def count_mismatch(snapshot: DataFrame, audit: AuditSettings) -> DataFrame:
    """Return the rows of every variable whose count ``N`` across all panels differs from the baseline count."""
    expected_count = compute_baseline_count(snapshot, audit).select("expected").scalar()
    mismatches = (
        snapshot.groupBy(SOURCE_VARIABLE_COLUMN)
        .agg(expr("count(*) AS N"))
        .filter(col("N") != expected_count)
    )
    return skew_join(
        snapshot, mismatches, SOURCE_VARIABLE_COLUMN, null_safe=True
    ).select(SOURCE_VARIABLE_COLUMN, "N", "cam_nombre")


def find_missing_link_pairs(snapshot: DataFrame) -> DataFrame:
    """Return the (variable, campaign) pairs missing from a snapshot. A row with a null target counts as a link."""
    scope_cols = get_scope_columns(snapshot)
    missing_pairs = find_missing_pairs(
        snapshot.select(*scope_cols, "cam_nombre"),
        snapshot.select(*scope_cols, SOURCE_VARIABLE_COLUMN),
        snapshot,
    )
    return missing_pairs.select(*scope_cols, SOURCE_VARIABLE_COLUMN, "cam_nombre")


def missing_links(snapshot: DataFrame) -> DataFrame:
    """Return a sorted, human-readable list of the campaigns that don't map each variable.

    Each list is a single string and is never truncated. If it is too long to read, use ``find_missing_link_pairs``.
    """
    by_variable = find_missing_link_pairs(snapshot).groupBy(
        *get_scope_columns(snapshot), col(SOURCE_VARIABLE_COLUMN).alias("Variable_Name")
    )
    campaign_lists = by_variable.agg(
        sorted_string_agg("cam_nombre").alias("Campaign_with_UnconnectedVariables")
    )
    return campaign_lists.filter("Campaign_with_UnconnectedVariables != ''")


def count_target_votes(snapshot: DataFrame) -> DataFrame:
    """Count ``votes`` per non-null variable and target, and add ``majority_target`` and ``majority_votes``.

    Each snapshot row is one vote, so a campaign in two panels counts twice. Ties go to the name that sorts first.
    Each window partition has one row per target, so its size is bounded by the number of catalog variables.
    """
    variable_keys = [*get_scope_columns(snapshot), SOURCE_VARIABLE_COLUMN]
    mapped_rows = snapshot.filter(
        f"{SOURCE_VARIABLE_COLUMN} IS NOT NULL AND vd_nombre IS NOT NULL"
    )
    vote_counts = mapped_rows.groupBy(*variable_keys, "vd_nombre").agg(
        expr("count(*) AS votes")
    )
    rank_window = (
        f"OVER (PARTITION BY {', '.join(variable_keys)} ORDER BY votes DESC, vd_nombre)"
    )
    return vote_counts.selectExpr(
        "*",
        f"first(vd_nombre) {rank_window} AS majority_target",
        f"first(votes) {rank_window} AS majority_votes",
    )


def get_majority_targets(snapshot: DataFrame) -> DataFrame:
    """Return each variable with its ``majority_target``."""
    majority_targets = count_target_votes(snapshot).filter(
        "vd_nombre = majority_target"
    )
    return majority_targets.select(
        *get_scope_columns(snapshot), SOURCE_VARIABLE_COLUMN, "majority_target"
    )


def find_deviating_rows(snapshot: DataFrame) -> DataFrame:
    """Return snapshot rows whose non-null target differs from the majority, with the ``count_target_votes`` columns."""
    minority_targets = count_target_votes(snapshot).filter(
        "vd_nombre != majority_target"
    )
    return skew_join(
        snapshot,
        minority_targets,
        [SOURCE_VARIABLE_COLUMN, "vd_nombre", *get_scope_columns(snapshot)],
    )


def get_findings(snapshot: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return the distinct ``source_variable``, ``wrong_target`` and ``cam_nombre`` of the deviating rows."""
    columns = [
        f"{SOURCE_VARIABLE_COLUMN} AS source_variable",
        "vd_nombre AS wrong_target",
        "cam_nombre",
        *extra_exprs,
    ]
    return (
        find_deviating_rows(snapshot)
        .selectExpr(*get_scope_columns(snapshot), *columns)
        .distinct()
    )


def majority_deviations(snapshot: DataFrame) -> DataFrame:
    """Return the campaigns that map a variable to a non-majority target, using the export's column names."""
    return get_findings(snapshot).withColumnRenamed(
        "cam_nombre", "Campaign_change_connection"
    )


def panel_corrections(snapshot: DataFrame, audit: AuditSettings) -> DataFrame:
    """Return the first deviating campaign in each panel, to be moved to the expected panel.

    Only targets are checked, so the expected panel can appear too. ``find_campaigns_outside_panel`` checks panels.
    """
    scope_cols = get_scope_columns(snapshot)
    deviations = find_deviating_rows(snapshot).select(
        *scope_cols, "pa_nombre", SOURCE_VARIABLE_COLUMN, "cam_nombre"
    )
    first_per_panel = top_one_per_group(
        deviations, [*scope_cols, "pa_nombre"], [SOURCE_VARIABLE_COLUMN, "cam_nombre"]
    )
    corrections = first_per_panel.selectExpr(
        *scope_cols, "cam_nombre AS Change_panel_campaign", "pa_nombre AS current_panel"
    )
    return corrections.withColumn("correct_panel", lit(audit.expected_panel))


def count_variable_targets(snapshot: DataFrame) -> DataFrame:
    """Count rows per (variable, target) pair and targets per variable, and number the results in sorted order."""
    pair_counts = snapshot.groupBy(SOURCE_VARIABLE_COLUMN, "vd_nombre").agg(
        expr("count(*) AS N")
    )
    with_target_count = pair_counts.selectExpr(
        "*", f"count(*) OVER (PARTITION BY {SOURCE_VARIABLE_COLUMN}) AS times_connected"
    )
    return global_row_number(
        with_target_count, [SOURCE_VARIABLE_COLUMN, "vd_nombre"], "sort_position"
    )[0]


def find_common_variables(snapshot: DataFrame) -> DataFrame:
    """Return the variables mapped by more than half of the snapshot's campaigns, counted by distinct name."""
    campaign_count = (
        snapshot.select("cam_nombre").distinct().selectExpr("count(*)").scalar()
    )
    links = (
        snapshot.filter(isnotnull(SOURCE_VARIABLE_COLUMN))
        .select(SOURCE_VARIABLE_COLUMN, "cam_nombre")
        .distinct()
    )
    return (
        links.groupBy(SOURCE_VARIABLE_COLUMN)
        .count()
        .filter(col("count") * 2 > campaign_count)
        .select(SOURCE_VARIABLE_COLUMN)
    )


def build_campaign_scorecard(snapshot: DataFrame, audit: AuditSettings) -> DataFrame:
    """Summarize all checks per campaign name. ``clean`` is true if every check passes.

    Missing common variables are counted by subtracting the campaign's from the total, without enumerating them.
    """
    common_variables = find_common_variables(snapshot)
    enriched = skew_join(
        snapshot, get_majority_targets(snapshot), SOURCE_VARIABLE_COLUMN, "left"
    )
    enriched = skew_join(
        enriched,
        common_variables.withColumn("is_common", lit(True)),
        SOURCE_VARIABLE_COLUMN,
        "left",
        skewed_like=snapshot,
    )
    link_flags = enriched.groupBy("cam_nombre", SOURCE_VARIABLE_COLUMN).agg(
        expr("any(is_common) AS is_common"),
        expr("any(vd_nombre != majority_target) AS is_wrong"),
        expr(
            f"any(vd_nombre IS NULL AND {SOURCE_VARIABLE_COLUMN} IS NOT NULL) AS lacks_target"
        ),
    )
    other_panels = snapshot.filter(
        ~col("pa_nombre").eqNullSafe(audit.expected_panel)
    ).select("cam_nombre", "pa_nombre")
    all_flags = union_all(
        [
            link_flags,
            other_panels.distinct().selectExpr("cam_nombre", "true AS is_other_panel"),
        ]
    )
    counts = all_flags.groupBy("cam_nombre").agg(
        expr(f"count({SOURCE_VARIABLE_COLUMN}) AS linked"),
        expr("count_if(is_common) AS linked_common"),
        expr("count_if(is_wrong) AS wrongly_linked"),
        expr("count_if(lacks_target) AS without_target"),
        expr("count_if(is_other_panel) AS other_panels"),
    )
    issue_cols = ["missing_common", "wrongly_linked", "without_target", "other_panels"]
    scorecard = counts.withColumn(
        "missing_common",
        common_variables.selectExpr("count(*)").scalar() - col("linked_common"),
    )
    return scorecard.selectExpr(
        "cam_nombre", "linked", *issue_cols, f"{' + '.join(issue_cols)} = 0 AS clean"
    )


def deviations_all_countries(
    tables: PanelTables, audit: AuditSettings, as_of: date
) -> DataFrame:
    """Find deviations from each country's own majority targets, with vote counts, in a single query plan."""
    panels = get_campaign_panels(
        get_recent_signups(tables, audit, as_of, any_country=True), ["p_pais"]
    )
    snapshots = materialize(
        build_snapshot_for_panels(tables, audit, panels), "snapshots"
    )
    return get_findings(
        snapshots, "majority_target", "votes AS wrong_votes", "majority_votes"
    )


def find_campaigns_outside_panel(
    tables: PanelTables, audit: AuditSettings, as_of: date
) -> DataFrame:
    """Count recent sign-ups per audited campaign and unexpected panel, regardless of the campaign's targets.

    ``members_misplaced`` counts the members who are not also in the expected panel.
    """
    expected_panel = lit(audit.expected_panel)
    memberships = get_recent_signups(tables, audit, as_of).select(
        expr("p_cam_id AS cam_id"),
        array_contains("pa_nombres", expected_panel).alias("also_expected"),
        expr("explode_outer(array_distinct(pa_nombres)) AS current_panel"),
    )
    unexpected_memberships = memberships.filter(
        ~expected_panel.eqNullSafe(col("current_panel"))
    )
    counts = unexpected_memberships.groupBy("cam_id", "current_panel").agg(
        expr("count(*) AS members"),
        expr("count_if(also_expected IS NOT TRUE) AS members_misplaced"),
    )
    return counts.join(get_audited_campaigns(tables, audit), "cam_id").select(
        "cam_id",
        "cam_nombre",
        "current_panel",
        expected_panel.alias("correct_panel"),
        "members",
        "members_misplaced",
    )
