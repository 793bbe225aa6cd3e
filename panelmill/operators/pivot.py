"""Pivot tables of counts, with one column per value."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import groupby
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, unix_date
from pyspark.sql.types import DateType, StringType


def collect_pivot_values(df: DataFrame, column: str) -> list:
    """Collect a column's distinct non-null values in sorted order.

    The values become column names, so they must be known at planning time. Raises ``ValueError`` instead of
    silently truncating if there are more than ``spark.sql.pivotMaxValues``.
    """
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    values = (
        df.select(column)
        .filter(isnotnull(column))
        .distinct()
        .orderBy(column)
        .take(max_values + 1)
    )
    if len(values) > max_values:
        raise ValueError(
            f"{column} has over {max_values} values. List the wanted ones or raise spark.sql.pivotMaxValues."
        )
    return [row[0] for row in values]


def count_pivot(
    df: DataFrame, key: str, pivot_col: str, output_cols: Mapping[Any, str]
) -> DataFrame:
    """Pivot to one row per key and one count column per value in ``output_cols``, which maps values to column names.

    Rows with a null key or value are dropped. Missing counts are 0, so a key with only unlisted values gets a row of
    zeros. Spark's pivot shuffles every partial aggregate at full width, so use ``with_dense_counts`` for many dates.
    """
    pivoted_df = (
        df.dropna(subset=[key, pivot_col])
        .groupBy(key)
        .pivot(pivot_col, list(output_cols))
        .count()
    )
    return pivoted_df.toDF(key, *output_cols.values()).fillna(0)


def with_dense_counts(
    df: DataFrame, counts_col: str, dates: Sequence[date]
) -> DataFrame:
    """Convert a sparse array of ``(day, count)`` entries to a dense array of counts for the distinct ``dates``.

    Entries for other days are dropped. Each entry's index is computed from its offset within a range of consecutive
    dates, and the gap before it is zero-filled, so the work per row is linear in the number of dates.
    """
    date_ranges = [
        list(run)
        for _, run in groupby(
            enumerate(dates), lambda pair: pair[1].toordinal() - pair[0]
        )
    ]
    cases = [
        f"WHEN e.day >= DATE '{first}' AND e.day <= DATE '{last}' THEN {start} + datediff(e.day, DATE '{first}')"
        for (start, first), (_, last) in ((run[0], run[-1]) for run in date_ranges)
    ]
    index_expr = f"CASE {' '.join(cases)} END" if cases else "int(NULL)"
    entries_expr = f"filter(transform({counts_col}, e -> struct({index_expr} AS place, e.count AS count)), e -> e.place IS NOT NULL)"
    with_sentinel = f"array_append(sort_array({entries_expr}), struct({len(dates)} AS place, 0L AS count))"
    gap_expr = f"e.place - coalesce(get({counts_col}, i - 1).place, -1) - 1"
    dense_expr = f"flatten(transform({counts_col}, (e, i) -> array_append(array_repeat(0L, {gap_expr}), e.count)))"
    return df.withColumn(counts_col, F.expr(with_sentinel)).withColumn(
        counts_col, F.expr(f"slice({dense_expr}, 1, {len(dates)})")
    )


def expand_array_to_columns(
    df: DataFrame, array_col: str, output_cols: Sequence[str]
) -> DataFrame:
    """Replace an array column with one column per element, preserving column order. A null array yields nulls.

    Spark disables whole-stage code generation above 100 columns, so jobs keep the array through their joins
    and expand it last.
    """
    element_exprs = [
        f"{array_col}[{i}] AS {_quote_identifier(name)}"
        for i, name in enumerate(output_cols)
    ]
    return df.selectExpr(
        *(
            expr
            for name in df.columns
            for expr in (
                element_exprs if name == array_col else [_quote_identifier(name)]
            )
        )
    )


def row_total(counts: str | Sequence[str]) -> Column:
    """Return the row-wise sum of an array column or of several count columns, or null if any count is null."""
    array_expr = (
        counts
        if isinstance(counts, str)
        else f"array({', '.join(map(_quote_identifier, counts))})"
    )
    return F.expr(f"aggregate({array_expr}, 0L, (total, cell) -> total + cell)")


def coerce_types(df: DataFrame) -> DataFrame:
    """Cast non-string columns to double, for tools that support only those two types. Dates become days since 1970."""

    def coerce_field(field) -> Column:
        column = col(_quote_identifier(field.name))
        if isinstance(field.dataType, StringType):
            return column
        number = unix_date(column) if isinstance(field.dataType, DateType) else column
        return number.cast("double").alias(field.name)

    return df.select([coerce_field(field) for field in df.schema])


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
