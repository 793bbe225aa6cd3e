"""Ranks and exact quantiles without sorting a whole table or group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, monotonically_increasing_id

from panelmill.operators.skew import equi_join
from panelmill.sources.scratch import materialize

# Number of low bits in which monotonically_increasing_id() stores a row's offset within its partition.
_ROW_OFFSET_BITS = 33

# Number of consecutive integer values in each quantile bucket.
_VALUES_PER_BUCKET = 4096


def global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Add a 1-based global row number and return the DataFrame and its row count.

    The order is arbitrary if ``order_by`` is empty. A distributed sort gives each row a partition and an offset within
    it. The result is materialized because the range boundaries are resampled on every evaluation. Only one count per
    partition is collected, to compute each partition's first row number.
    """
    sorted_df = df.orderBy(*order_by) if order_by else df
    indexed_df = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id()), "numbered"
    )
    partition_expr = f"CAST(shiftright({output_col}, {_ROW_OFFSET_BITS}) AS int)"
    sizes = dict(indexed_df.groupBy(expr(partition_expr)).count().collect())
    starts = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    start_expr = (
        f"array({', '.join(f'{start}L' for start in starts)})[{partition_expr}]"
    )
    return indexed_df.withColumn(
        output_col, expr(f"{start_expr} + {output_col} % {1 << _ROW_OFFSET_BITS}")
    ), sum(sizes.values())


def bucket_offsets(
    df: DataFrame, keys: Sequence[str], bucket_col: str, weight_expr: str = "1"
) -> DataFrame:
    """Compute each bucket's size (``bucket_rows``), offset in its group (``rows_before``) and group size (``group_rows``).

    Buckets are ranges of the group's sort order. A rank within a bucket plus ``rows_before`` is the rank within
    the group, so buckets can be sorted independently and only a group's bucket counts go to a single task.
    """
    window = Window.partitionBy(*keys)
    counts_df = df.groupBy(*keys, bucket_col).agg(
        expr(f"sum({weight_expr}) AS bucket_rows")
    )
    total = F.sum("bucket_rows")
    return counts_df.withColumns(
        {
            "rows_before": total.over(window.orderBy(bucket_col)) - col("bucket_rows"),
            "group_rows": total.over(window),
        }
    )


def exact_quantiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute exact discrete percentiles per group, with one output column per entry in ``percentiles``.

    Each result is the smallest value whose cumulative share of the group reaches the given percentage.
    ``histogram_df`` has one row per group and integer value, with the value's count in ``weight_col``. Null values
    are ignored. Only buckets that contain a quantile are sorted.
    """
    non_null_df = histogram_df.filter(isnotnull(value_col))
    bucketed_df = non_null_df.selectExpr(
        *keys, value_col, weight_col, f"{value_col} DIV {_VALUES_PER_BUCKET} AS bucket"
    )
    target_ranks = {
        name: f"(group_rows * {percent} + 99) DIV 100"
        for name, percent in percentiles.items()
    }
    target_buckets_df = bucket_offsets(bucketed_df, keys, "bucket", weight_col).filter(
        " OR ".join(
            f"{rank} BETWEEN rows_before AND rows_before + bucket_rows"
            for rank in target_ranks.values()
        )
    )
    running_count = col("rows_before") + F.sum(weight_col).over(
        Window.partitionBy(*keys, "bucket").orderBy(value_col)
    )
    ranked_df = equi_join(
        bucketed_df, target_buckets_df, [*keys, "bucket"], null_safe=True
    ).withColumn("reached", running_count)
    return ranked_df.groupBy(*keys).agg(
        *(
            expr(f"min({value_col}) FILTER (WHERE reached >= {rank}) AS {name}")
            for name, rank in target_ranks.items()
        )
    )
