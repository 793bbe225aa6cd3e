"""Sessionization and reach estimation for metered activity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, unix_date

from panelmill.functions.dates import (
    date_from_key,
    day_literal,
    is_date_key,
    second_of_day,
)
from panelmill.operators.skew import skew_join
from panelmill.operators.timelines import SECONDS_PER_DAY, sessionize
from panelmill.sources.tables import PanelTables

# HyperLogLog sketches of 2^14 buckets: at most 16 KB each, with a standard error of 0.8%.
SKETCH_BITS = 14

ALL_PERIODS_LABEL = "ALL"


def build_meter_sessions(tables: PanelTables, gap_seconds: int = 1800) -> DataFrame:
    """Sessionize activity per member key across all devices, ignoring rows with an invalid date or time."""
    seconds = second_of_day("activity_time_key")
    valid_activity = tables.activity.filter(
        isnotnull("panelist_key")
        & is_date_key("activity_date_key")
        & seconds.isNotNull()
    )
    midnight_epoch = (
        unix_date(date_from_key("activity_date_key")).cast("long") * SECONDS_PER_DAY
    )
    events = valid_activity.select(
        "panelist_key", "device_key", (midnight_epoch + seconds).alias("epoch_second")
    )
    epoch = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    return sessionize(
        events, "panelist_key", "epoch_second", "device_key", gap_seconds
    ).selectExpr(
        "panelist_key",
        f"{epoch} + first_second * INTERVAL 1 SECOND AS session_start",
        f"{epoch} + last_second * INTERVAL 1 SECOND AS session_end",
        "row_count AS activity_rows",
        "item_count AS devices",
    )


def build_daily_reach_summaries(tables: PanelTables) -> DataFrame:
    """Compute row counts and mergeable HLL sketches of members and devices per day and device type.

    Publish these once so that ``estimate_reach_by_period`` can query any date range without rescanning activity.
    """
    activity = tables.activity.select("panelist_key", "device_key", "activity_date_key")
    device_types = tables.meter_devices.select("device_key", "device_type")
    enriched = skew_join(
        activity.filter(is_date_key("activity_date_key")),
        device_types,
        "device_key",
        "left",
    )
    summaries = enriched.groupBy("activity_date_key", "device_type").agg(
        expr("count(*) AS activity_rows"),
        expr(f"hll_sketch_agg(panelist_key, {SKETCH_BITS}) AS member_sketch"),
        expr(f"hll_sketch_agg(device_key, {SKETCH_BITS}) AS device_sketch"),
    )
    return summaries.withColumn(
        "activity_date", date_from_key("activity_date_key")
    ).drop("activity_date_key")


def estimate_reach_by_period(
    summaries: DataFrame, start_date: date = date.min, end_date: date = date.max
) -> DataFrame:
    """Estimate distinct members and devices per device type over an inclusive date range, by month and overall."""
    in_range = summaries.filter(
        col("activity_date").between(day_literal(start_date), day_literal(end_date))
    )
    periods = in_range.selectExpr(
        "*",
        f"explode(array(left(string(activity_date), 7), '{ALL_PERIODS_LABEL}')) AS period",
    )
    return periods.groupBy("device_type", "period").agg(
        expr("sum(activity_rows) AS activity_rows"),
        expr("hll_sketch_estimate(hll_union_agg(member_sketch)) AS members"),
        expr("hll_sketch_estimate(hll_union_agg(device_sketch)) AS devices"),
    )
