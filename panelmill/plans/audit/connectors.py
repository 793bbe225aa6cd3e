"""Checks on the whole mapping table, including connectors with no active campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelmill.operators.groups import (
    sorted_string_agg,
    top_one_per_group,
    with_group_totals,
)
from panelmill.operators.sets import set_fingerprints
from panelmill.operators.skew import skew_join
from panelmill.operators.spelling import fuzzy_join, normalize_text
from panelmill.plans.audit.snapshot import SOURCE_VARIABLE_COLUMN, with_target_names
from panelmill.sources.scratch import materialize
from panelmill.sources.tables import PanelTables


def find_target_collisions(tables: PanelTables) -> DataFrame:
    """Find connectors in which multiple source variables write to one profile variable and overwrite each other."""
    links = tables.mappings.dropna().distinct()
    sources_per_target = links.groupBy("comp_co_id", "comp_destination_vd_id").agg(
        expr("count(*) AS source_count"),
        sorted_string_agg(SOURCE_VARIABLE_COLUMN).alias("source_variables"),
    )
    collisions = with_target_names(
        materialize(sources_per_target.filter("source_count > 1"), "collisions"), tables
    )
    by_connector = tables.campaigns.groupBy(
        expr("cam_primera_encuesta_co_id AS comp_co_id")
    )
    with_campaign_count = skew_join(
        collisions,
        by_connector.agg(expr("count(*) AS campaigns")),
        "comp_co_id",
        "left",
    )
    return with_campaign_count.fillna({"campaigns": 0}).select(
        "comp_co_id",
        "comp_destination_vd_id",
        "vd_nombre",
        "source_count",
        "source_variables",
        "campaigns",
    )


def group_connector_variants(tables: PanelTables) -> DataFrame:
    """Group connectors with identical mapping sets, so each variant is checked once and outliers are easy to spot."""
    mappings = tables.mappings.filter("comp_co_id IS NOT NULL")
    fingerprints = set_fingerprints(
        mappings, "comp_co_id", [SOURCE_VARIABLE_COLUMN, "comp_destination_vd_id"]
    )
    variant_aggs = [
        expr("min(comp_co_id) AS variant_id"),
        expr("count(*) AS variant_size"),
    ]
    variants = with_group_totals(
        materialize(fingerprints, "fingerprints"), ["fingerprint"], *variant_aggs
    )
    return variants.selectExpr(
        "comp_co_id", "set_size AS links", "variant_id", "variant_size"
    )


def find_source_variable_misspellings(
    tables: PanelTables, max_distance: int = 2, min_ratio: int = 3
) -> DataFrame:
    """Suggest the nearest name within ``max_distance`` edits used by at least ``min_ratio`` times as many connectors.

    Edit distance ignores case and surrounding spaces. Ties go to the more frequent name, then the one that sorts first.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must be above 1, or every name would suggest itself."
        )
    connector_variables = (
        tables.mappings.select("comp_co_id", SOURCE_VARIABLE_COLUMN).dropna().distinct()
    )
    connector_counts = connector_variables.groupBy(SOURCE_VARIABLE_COLUMN).agg(
        expr("count(*) AS connectors")
    )
    names = materialize(
        connector_counts.withColumn("word", normalize_text(SOURCE_VARIABLE_COLUMN)),
        "names",
    )
    dictionary = names.filter(f"connectors >= {min_ratio}").toDF(
        "suggested_name", "suggested_connectors", "entry"
    )

    tie_breakers = ["-suggested_connectors", "suggested_name"]
    candidates = fuzzy_join(names, dictionary, tie_breakers, max_distance).drop(
        "word", "entry"
    )
    frequent_candidates = candidates.filter(
        f"suggested_connectors >= {min_ratio} * connectors"
    )
    best_matches = top_one_per_group(
        frequent_candidates,
        [SOURCE_VARIABLE_COLUMN, "connectors"],
        ["distance", *tie_breakers],
    )
    return best_matches.select(
        SOURCE_VARIABLE_COLUMN,
        "connectors",
        "suggested_name",
        "suggested_connectors",
        "distance",
    )
