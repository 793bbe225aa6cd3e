"""Activity matrix: the number of app records shared per cohort member and date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from panelmill.functions.dates import day_literal
from panelmill.operators.pivot import (
    collect_pivot_values,
    row_total,
    expand_array_to_columns,
    with_dense_counts,
)
from panelmill.plans.recruitment.cohort import get_cohort_members
from panelmill.settings import StudySettings
from panelmill.sources.scratch import materialize
from panelmill.sources.tables import PanelTables

DAY_COUNTS_COLUMN = "day_counts"


def format_date_column_name(day: date) -> str:
    """Format a date as a column name that needs no quoting, e.g. ``d_2022_03_02``."""
    return "d_" + day.isoformat().replace("-", "_")


def get_dated_records(tables: PanelTables) -> DataFrame:
    """Return daily records with a non-null date, renaming ``panelist_code`` to ``p_codigo``."""
    return tables.daily_records.filter("record_date IS NOT NULL").withColumnRenamed(
        "panelist_code", "p_codigo"
    )


def count_records_per_code(tables: PanelTables) -> DataFrame:
    """Count dated records per member code as ``Days``, giving the row totals without building the matrix."""
    return get_dated_records(tables).groupBy("p_codigo").agg(expr("count(*) AS Days"))


def compute_daily_counts(
    tables: PanelTables, cohort: DataFrame, dates: Sequence[date] | None = None
) -> DataFrame:
    """Count the cohort's records per member code and ``day`` in long format, which scales to any number of dates.

    If ``dates`` is given, each member's records on all other dates are grouped under a null ``day``.
    """
    day_col = col("record_date")
    if dates is not None:
        day_col = when(day_col.isin([day_literal(day) for day in dates]), day_col)
    counts = get_dated_records(tables).groupBy("p_codigo", day_col.alias("day")).count()
    return counts.join(cohort, "p_codigo", "left_semi")


def sparse_matrix(
    tables: PanelTables, cohort: DataFrame, dates: Sequence[date] | None = None
) -> tuple[DataFrame, list[date]]:
    """Return each member's non-zero counts as a ``day_counts`` array, along with the dates to pivot on."""
    # Each member has at most one entry per day, so the array size is bounded by the date range.
    day_counts_expr = expr(f"collect_list(struct(day, count)) AS {DAY_COUNTS_COLUMN}")
    member_counts = (
        compute_daily_counts(tables, cohort, dates)
        .groupBy("p_codigo")
        .agg(day_counts_expr)
    )
    if dates is None:
        member_counts = materialize(member_counts, "day-counts")
        dates = collect_pivot_values(
            member_counts.selectExpr(f"inline({DAY_COUNTS_COLUMN})"), "day"
        )
    return member_counts, list(dict.fromkeys(dates))


def with_date_columns(df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Expand the last column, a ``sparse_matrix`` array, into one count column per date and a ``Days`` total."""
    dense_df = with_dense_counts(df, DAY_COUNTS_COLUMN, dates).withColumn(
        "Days", row_total(DAY_COUNTS_COLUMN)
    )
    return expand_array_to_columns(
        dense_df, DAY_COUNTS_COLUMN, [format_date_column_name(day) for day in dates]
    )


def activity_matrix(
    tables: PanelTables, study: StudySettings, dates: Sequence[date] | None = None
) -> DataFrame:
    """Build one row per cohort member with a dated record: ``p_codigo``, a count per date and a ``Days`` total.

    By default, every date with a cohort record becomes a column, so the schema grows daily. Passing ``dates``
    keeps the schema fixed and skips the extra pass that collects the pivot values.
    """
    return with_date_columns(
        *sparse_matrix(tables, get_cohort_members(tables, study), dates)
    )


def concat_date_columns(matrix: DataFrame) -> DataFrame:
    """Concatenate the date columns into one string, e.g. ``2,0,1``, for consumers that need a fixed schema."""
    counts_sql = f"CAST(array({', '.join(matrix.columns[1:-1])}) AS array<string>)"
    return matrix.selectExpr(
        "p_codigo", f"array_join({counts_sql}, ',') AS {DAY_COUNTS_COLUMN}", "Days"
    )
