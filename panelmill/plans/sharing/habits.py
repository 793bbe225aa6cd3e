"""Metrics for the frequency and duration of members' data sharing.

Records are pre-aggregated to days, weeks or consecutive-day ranges before any window or join, so those steps
process at most one row per member per calendar day, regardless of record volume.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    greatest,
    lead,
    least,
    product,
    row_number,
    when,
)

from panelmill.functions.dates import date_from_key, date_key, day_literal, week_start
from panelmill.operators.skew import skew_join
from panelmill.operators.timelines import find_consecutive_day_ranges
from panelmill.plans.meter.devices import (
    get_cohort_keys,
    filter_to_smartphones,
    get_summary_activity,
)
from panelmill.plans.recruitment.cohort import get_first_activations
from panelmill.plans.sharing.matrix import get_dated_records
from panelmill.settings import StudySettings
from panelmill.sources.tables import PanelTables

_BITS_PER_WORD = 64


def get_records_before(tables: PanelTables, as_of: date) -> DataFrame:
    """Return the records dated strictly before ``as_of``."""
    return get_dated_records(tables).filter(col("record_date") < day_literal(as_of))


def compute_sharing_retention(
    tables: PanelTables, study: StudySettings, as_of: date
) -> DataFrame:
    """Compute weekly sharing retention for each activation-week cohort, starting with the activation week."""
    last_week = week_start(day_literal(as_of - timedelta(1)))
    cohorts = get_first_activations(tables, study).select(
        "p_codigo", week_start("activated_at").alias("start_week")
    )
    cohorts = cohorts.filter(col("start_week") <= last_week)
    active_weeks = (
        get_dated_records(tables)
        .select("p_codigo", week_start("record_date").alias("week"))
        .distinct()
    )

    weeks_since = expr("int(datediff(week, start_week) DIV 7) AS weeks_since")
    retained = (
        active_weeks.join(cohorts, "p_codigo")
        .groupBy("start_week", weeks_since)
        .agg(expr("count(*) AS retained"))
    )
    cohort_sizes = (
        cohorts.groupBy("start_week")
        .agg(expr("count(*) AS members"))
        .withColumn("last_week", last_week)
    )
    week_spine = cohort_sizes.selectExpr(
        "*",
        "explode(sequence(0, int(datediff(last_week, start_week) DIV 7))) AS weeks_since",
    )
    counts = week_spine.join(retained, ["start_week", "weeks_since"], "left").fillna(
        {"retained": 0}
    )
    return counts.selectExpr(
        "start_week",
        "weeks_since",
        "members",
        "retained",
        "retained / members AS retention",
    )


def sharing_streaks(tables: PanelTables, as_of: date) -> DataFrame:
    """Summarize consecutive-day sharing streaks per member code, with the longest gap and the streak at ``as_of``."""
    window_sql = "OVER (PARTITION BY p_codigo ORDER BY first_day)"
    # Gaps and islands: the running count of days without a record only grows between streaks, so it is the streak ID.
    day_ranges = find_consecutive_day_ranges(
        get_records_before(tables, as_of), "p_codigo", "record_date"
    ).selectExpr(
        "*",
        f"unix_date(first_day) + days - sum(days) {window_sql} AS streak",
        f"datediff(first_day, lag(first_day + days) {window_sql}) AS silent_days",
    )
    streaks = day_ranges.groupBy("p_codigo", "streak").agg(
        expr("sum(days) AS days"),
        expr("min(first_day) AS first_day"),
        expr("max(silent_days) AS silent_days"),
        (expr("max(first_day + days)") == day_literal(as_of)).alias("is_current"),
    )
    summary = streaks.groupBy("p_codigo").agg(
        expr("sum(days) AS shared_days"),
        expr("count(*) AS streaks"),
        expr("max(days) AS longest_streak"),
        expr("min_by(first_day, struct(-days, first_day)) AS longest_start"),
        expr("bigint(coalesce(max(silent_days), 0)) AS longest_gap"),
        expr("max(if(is_current, days, 0)) AS current_streak"),
    )
    return summary.withColumnRenamed("p_codigo", "panelist_code")


def compute_sharing_survival(
    tables: PanelTables, as_of: date, inactivity_days: int = 14
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of sharing duration per country.

    Members with no record in the last ``inactivity_days`` have churned; the rest are right-censored.
    """
    by_member = get_records_before(tables, as_of).groupBy("p_codigo")
    durations = by_member.agg(
        expr("datediff(max(record_date), min(record_date)) + 1 AS duration_days"),
        (F.max("record_date") < day_literal(as_of - timedelta(inactivity_days))).alias(
            "has_stopped"
        ),
    )
    by_duration = durations.join(tables.members, "p_codigo").groupBy(
        "p_pais", "duration_days"
    )
    outcome_counts = by_duration.agg(
        expr("count_if(has_stopped) AS stopped"),
        expr("count_if(NOT has_stopped) AS censored"),
    )
    at_risk = "sum(stopped + censored) OVER (PARTITION BY p_pais ORDER BY duration_days DESC) AS at_risk"
    risk_table = outcome_counts.selectExpr(
        "p_pais", "duration_days", at_risk, "stopped", "censored"
    )
    cumulative_window = Window.partitionBy("p_pais").orderBy("duration_days")
    return risk_table.withColumn(
        "survival", product(expr("1 - stopped / at_risk")).over(cumulative_window)
    )


def count_rolling_active_members(
    tables: PanelTables,
    start_date: date,
    end_date: date,
    periods: tuple[int, ...] = (1, 7, 28),
) -> DataFrame:
    """Compute exact active member counts per country and day for each trailing window in ``periods`` (in days).

    A range of sharing days keeps a member active until one period after it ends or until their next range starts,
    whichever comes first. Each range emits a +1 and a -1 delta to the country's count, so a running sum by date
    replaces a distinct count per day.
    """
    period_by_column = {f"active_{period}d": period for period in periods}
    next_start_sql = "lead(first_day) OVER (PARTITION BY p_codigo ORDER BY first_day) AS next_stretch"
    day_ranges = find_consecutive_day_ranges(
        get_dated_records(tables), "p_codigo", "record_date"
    ).selectExpr("*", next_start_sql)
    stack_args = ", ".join(
        f"{period}, first_day, 1, {period}, least(first_day + days + {period - 1}, next_stretch), -1"
        for period in periods
    )
    deltas = day_ranges.join(tables.members, "p_codigo").selectExpr(
        "p_pais", f"stack({2 * len(periods)}, {stack_args}) AS (period, day, step)"
    )
    daily_deltas = deltas.groupBy("p_pais", "day").agg(
        *(
            expr(f"sum(if(period = {period}, step, 0)) AS {name}")
            for name, period in period_by_column.items()
        )
    )

    # Forward-fill each count until the country's next delta. Days before the first delta are filled with zeros.
    window = Window.partitionBy("p_pais").orderBy("day")
    fill_start = greatest(
        when(row_number().over(window) > 1, col("day")), day_literal(start_date)
    )
    fill_end = least(lead("day").over(window) - 1, day_literal(end_date))
    running_counts = daily_deltas.withColumns(
        {
            "start": fill_start,
            "end": fill_end,
            **{name: F.sum(name).over(window) for name in period_by_column},
        }
    )
    daily_counts = running_counts.filter("start <= end").selectExpr(
        "*", "explode(sequence(start, end)) AS report_date"
    )
    return daily_counts.selectExpr(
        "p_pais",
        "report_date",
        *(f"if(report_date < day, 0, {name}) AS {name}" for name in period_by_column),
    )


def compute_sharing_meter_agreement(
    tables: PanelTables, study: StudySettings, as_of: date
) -> DataFrame:
    """Count each invited member's study days recorded by the app only, the smartphone meter only, or both.

    Low agreement suggests a failing source. Each source is aggregated to bitmaps with one bit per day before any
    join, so the two large tables are never joined directly.
    """
    study_days = as_of.toordinal() - study.start.toordinal()
    word_indices = range(max(study_days - 1, 0) // _BITS_PER_WORD + 1)

    def build_day_bitmaps(
        df: DataFrame, keys: list[str], day: Column, prefix: str
    ) -> DataFrame:
        indexed = df.withColumn("place", datediff(day, day_literal(study.start)))
        bit_mask = f"shiftleft(1L, place % {_BITS_PER_WORD})"
        return indexed.groupBy(keys).agg(
            *(
                expr(
                    f"bit_or(if(place DIV {_BITS_PER_WORD} = {word}, {bit_mask}, 0L)) AS {prefix}_{word}"
                )
                for word in word_indices
            )
        )

    def build_day_count_sql(bitmap_template: str) -> str:
        return " + ".join(
            f"bigint(bit_count({bitmap_template.format(word)}))"
            for word in word_indices
        )

    records = get_records_before(tables, as_of).filter(
        col("record_date") >= day_literal(study.start)
    )
    app_bitmaps = build_day_bitmaps(records, ["p_codigo"], col("record_date"), "app")
    in_study_period = f"activity_date_key >= {date_key(study.start)} AND activity_date_key < {date_key(as_of)}"
    activity = get_summary_activity(tables, study).filter(in_study_period)
    device_bitmaps = build_day_bitmaps(
        activity,
        ["panelist_key", "device_key"],
        date_from_key("activity_date_key"),
        "meter",
    )
    by_panelist = filter_to_smartphones(device_bitmaps, tables, study).groupBy(
        "panelist_key"
    )
    meter_bitmaps = by_panelist.agg(
        *(expr(f"bit_or(meter_{word}) AS meter_{word}") for word in word_indices)
    )

    joined = skew_join(
        get_cohort_keys(tables, study), meter_bitmaps, "panelist_key", "left"
    ).join(app_bitmaps, "p_codigo", "left")
    counts = joined.fillna(0).selectExpr(
        "p_codigo",
        f"{build_day_count_sql('app_{0} & meter_{0}')} AS both_days",
        f"{build_day_count_sql('app_{0} & ~meter_{0}')} AS app_only_days",
        f"{build_day_count_sql('meter_{0} & ~app_{0}')} AS meter_only_days",
    )
    total_days = "both_days + app_only_days + meter_only_days"
    return counts.filter(f"{total_days} > 0").selectExpr(
        "*", f"both_days / ({total_days}) AS agreement"
    )
