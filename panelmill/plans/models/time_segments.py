"""Segmentation of metered members by hourly device usage, for scheduling invitations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull

from panelmill.functions.dates import second_of_day
from panelmill.operators.clustering import k_means
from panelmill.sources.literals import create_literal_table
from panelmill.sources.scratch import materialize
from panelmill.sources.sinks import publish
from panelmill.sources.tables import PanelTables

HOUR_COLUMNS = [f"hour_{hour:02d}" for hour in range(24)]


def build_hourly_profiles(tables: PanelTables, min_rows: int) -> DataFrame:
    """Compute the hourly activity distribution of each member key that has at least ``min_rows`` valid-time rows."""
    valid_activity = tables.activity.filter(
        isnotnull("panelist_key") & second_of_day("activity_time_key").isNotNull()
    )
    per_key = valid_activity.selectExpr(
        "panelist_key", "activity_time_key DIV 10000 AS hour"
    ).groupBy("panelist_key")
    shares_sql = ", ".join(
        f"count_if(hour = {hour}) / count(*) AS {name}"
        for hour, name in enumerate(HOUR_COLUMNS)
    )
    profiles = per_key.agg(
        expr("count(*) AS activity_rows"), expr(f"struct({shares_sql}) AS shares")
    )
    return profiles.filter(f"activity_rows >= {min_rows}").select(
        "panelist_key", "activity_rows", "shares.*"
    )


def cluster_hourly_profiles(
    tables: PanelTables, profiles_path: str, num_segments: int = 4, min_rows: int = 20
) -> DataFrame:
    """Run k-means on the hourly profiles, weighting keys equally, and publish each segment's size and centroid.

    Return each key's ``segment`` and its ``distance`` to the centroid.
    """
    clusters = k_means(
        materialize(build_hourly_profiles(tables, min_rows), "profiles"),
        "panelist_key",
        HOUR_COLUMNS,
        num_segments,
    )
    centroid_rows = [
        (segment, clusters.sizes[segment], *centroid)
        for segment, centroid in sorted(clusters.means.items())
    ]
    schema = ", ".join(
        ["segment int", "members bigint", *(f"{name} double" for name in HOUR_COLUMNS)]
    )
    publish(create_literal_table(tables.spark, centroid_rows, schema), profiles_path)
    return clusters.points.selectExpr(
        "panelist_key", "activity_rows", "cluster AS segment", "distance"
    )
