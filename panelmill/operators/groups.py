"""Top rows and totals per group.

These operators use aggregations instead of windows, because partial aggregation reduces a skewed group before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence, Set

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_list,
    isnotnull,
    lit,
    sort_array,
)

from panelmill.operators.skew import skew_join


def top_one_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    last: bool = False,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return the first (or ``last``) row of each group, in ascending order of the ``order_by`` SQL expressions.

    Nulls sort first and strings sort in binary order; negate a number to sort it descending. The remaining columns
    break ties, so the result never depends on row order. ``also`` adds aggregates over the whole group.
    """
    value_cols = [name for name in df.columns if name not in keys]
    fields = [
        *(f"{expr} AS order_{i}" for i, expr in enumerate(order_by)),
        *(f"`{name}`" for name in value_cols),
    ]
    top_row_agg = F.expr(
        f"{'max' if last else 'min'}(struct({', '.join(fields)})) AS winner"
    )
    grouped_df = df.groupBy(*keys).agg(top_row_agg, *also)
    return grouped_df.selectExpr(
        "* EXCEPT (winner)", *(f"winner.`{name}`" for name in value_cols)
    )


def with_group_totals(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Add group-level aggregates to each row. Null keys are grouped like any other value."""
    return skew_join(df, df.groupBy(*keys).agg(*aggs), keys, null_safe=True)


def latest_with_ties(
    df: DataFrame,
    key: str,
    time_col: str,
    also: Sequence[Column] = (),
    hot: Set | None = None,
) -> DataFrame:
    """Return the latest rows for each key, including ties. Rows with a null key or time are excluded.

    ``also`` adds aggregates over all of the key's input rows. ``hot`` supplies the hot keys, if already known.
    """
    latest_df = df.groupBy(key).agg(F.max(time_col).alias(time_col), *also)
    return skew_join(
        df,
        latest_df,
        [key, time_col],
        "inner" if also else "left_semi",
        skewed_like=hot,
    )


def group_mode(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's most frequent non-null value, with its count in ``votes``. Ties go to the lowest value.

    Counting first keeps the work distributed, whereas ``F.mode`` holds all of a group's values in one map.
    """
    counts_df = (
        df.filter(isnotnull(column))
        .groupBy(*keys, column)
        .agg(F.expr("count(*) AS votes"))
    )
    return top_one_per_group(counts_df, keys, ["-votes", column])


def sorted_string_agg(
    column: str, separator: str = ", ", null_replacement: str = "NA"
) -> Column:
    """Build an aggregate that concatenates a group's values in binary order, using ``null_replacement`` for nulls.

    The whole group must fit in a single value, so use this only for the final formatting step of a report.
    """
    return array_join(
        sort_array(collect_list(coalesce(column, lit(null_replacement)))), separator
    )
