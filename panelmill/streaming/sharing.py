"""Streaming data-sharing metrics from the daily records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, least, lit, when

from panelmill.functions.dates import day_literal
from panelmill.operators.skew import hot_keys, is_in_null_safe
from panelmill.plans.recruitment.cohort import get_cohort_members
from panelmill.plans.sharing.matrix import get_dated_records
from panelmill.settings import StudySettings
from panelmill.sources.scratch import materialize
from panelmill.sources.stored_table import build_sum_merge_exprs
from panelmill.sources.tables import PanelTables
from panelmill.streaming.live_table import LiveTable


class DailySharing(LiveTable):
    """Count the cohort's records, distinct members and late records per day and country.

    A state table tracks which batch contained each cohort member's first record for each day.
    """

    source = "daily_records"
    schema = "record_date date, p_pais string, records bigint, members bigint, late_records bigint"
    keys = ("record_date", "p_pais")

    def __init__(self, tables: PanelTables, study: StudySettings, folder: str):
        super().__init__(tables, folder)
        self.study = study
        schema = "p_codigo string, record_date date, first_batch string"
        self.member_days = self.stored(
            "member-days", schema, ["p_codigo", "record_date"]
        )

    def prepare(self) -> None:
        self.cohort = materialize(
            get_cohort_members(self.tables, self.study).select("p_codigo", "p_pais"),
            "cohort",
        )

    def transform(self, stream_tables: PanelTables) -> DataFrame:
        return get_dated_records(stream_tables)

    def update(self, batch_df: DataFrame, batch_id: str) -> None:
        join_keys = self.member_days.keys
        cohort_records = materialize(
            _aggregate_records_by_code(batch_df).join(self.cohort, "p_codigo"),
            "new-records",
        )
        batch_days = cohort_records.filter("opens_day").select(join_keys)
        # This read precedes the merge, so it includes this batch's own rows only on a replay. Filter those out.
        existing_days = self.member_days.read(batch_days).filter(
            col("first_batch") != batch_id
        )
        self.member_days.merge(
            batch_id,
            batch_days.withColumn("first_batch", lit(batch_id)),
            {"first_batch": "old.first_batch"},
        )

        grouped = cohort_records.join(existing_days, join_keys, "left").groupBy(
            *self.keys
        )
        new_member_count = expr(
            "count_if(opens_day AND first_batch IS NULL) AS members"
        )
        totals = grouped.agg(
            F.sum("records").alias("records"),
            new_member_count,
            F.sum("late_records").alias("late_records"),
        )
        self.result.merge(
            batch_id,
            materialize(totals, "new-totals"),
            build_sum_merge_exprs("records", "members", "late_records"),
        )


class SharingLapses(LiveTable):
    """Track lapses: gaps of at least ``days`` days after a record. ``resumed_on`` is null for an ongoing lapse.

    The state holds each panelist's distinct dates, so it is bounded by the number of calendar days. Each batch
    recomputes the gaps of the panelists it contains, so a late record can shorten, split or remove a lapse. The table
    also stores each panelist's latest date, so ongoing lapses are detected even when no new records arrive.
    """

    source = "daily_records"
    schema = "panelist_code string, last_shared date, resumed_on date"
    keys = ("panelist_code", "last_shared")

    def __init__(self, tables: PanelTables, as_of: date, folder: str, days: int = 7):
        super().__init__(tables, folder)
        self.as_of = as_of
        self.days = days

    def transform(self, stream_tables: PanelTables) -> DataFrame:
        by_panelist = stream_tables.daily_records.filter(
            "record_date IS NOT NULL"
        ).groupBy("panelist_code")
        return by_panelist.agg(expr("sort_array(collect_set(record_date)) AS dates"))

    def update(self, batch_df: DataFrame, batch_id: str) -> None:
        exploded_dates = batch_df.selectExpr(
            "*", "posexplode(dates) AS (place, last_shared)"
        )
        gaps = exploded_dates.selectExpr(
            "panelist_code", "last_shared", "get(dates, place + 1) AS resumed_on"
        )
        lapse_condition = (
            f"resumed_on IS NULL OR datediff(resumed_on, last_shared) > {self.days}"
        )
        lapses = materialize(gaps.filter(lapse_condition), "silences")
        self.result.sync(
            batch_id,
            lapses,
            lapses.filter("resumed_on IS NULL").select("panelist_code"),
        )

    def read(self) -> DataFrame:
        """Return the lapses at the start of the ``as_of`` date, with their duration in ``silent_days``."""
        as_of_date = day_literal(self.as_of)
        gaps = self.result.read().filter(col("last_shared") < as_of_date)
        lapses = gaps.withColumns(
            {
                "resumed_on": when(col("resumed_on") < as_of_date, col("resumed_on")),
                "silent_days": datediff(least("resumed_on", as_of_date), "last_shared")
                - 1,
            }
        )
        return lapses.filter(f"silent_days >= {self.days}")


def _aggregate_records_by_code(records: DataFrame) -> DataFrame:
    """Return partial ``records`` and ``late_records`` counts; ``opens_day`` flags exactly one row per code and date.

    A member sends about one record a day, so grouping by code and date would add a shuffle while barely reducing
    the row count. The window shares its shuffle and sort with a join on the code. Only hot keys are pre-aggregated,
    reducing each to one row per day.
    """
    late_expr = "if(datediff(load_date, record_date) > 1, 1L, 0L) AS late_records"
    counts = records.selectExpr("p_codigo", "record_date", "1L AS records", late_expr)
    if hot_codes := hot_keys(records, "p_codigo"):
        is_hot_key = is_in_null_safe("p_codigo", hot_codes)
        hot_key_counts = (
            counts.filter(is_hot_key)
            .groupBy("p_codigo", "record_date")
            .sum("records", "late_records")
        )
        counts = counts.filter(~is_hot_key).union(hot_key_counts)
    previous_date = "lag(record_date) OVER (PARTITION BY p_codigo ORDER BY record_date)"
    return counts.selectExpr("*", f"NOT record_date <=> {previous_date} AS opens_day")
