"""Single-pass heavy hitter detection that uses sketches to avoid shuffling the raw values."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

# Sketches are pre-merged into at most this many groups before the final merge, regardless of the input partition count.
MERGE_LANES = 512

# A frequent-items sketch that tracks m values has a count error of at most _ERROR_FACTOR / m of the total rows.
_ERROR_FACTOR = 3.5


def find_heavy_hitters(
    df: DataFrame,
    column: str,
    min_share: float,
    max_error: float,
    per: Sequence[str] = (),
) -> DataFrame:
    """Find the values of ``column``, including null, whose estimated share of the rows is at least ``min_share``.

    Returns the column, ``estimated_rows`` and the exact ``total_rows``. The estimation error is at most
    ``max_error * total_rows``, so no more than ``1 / (min_share - max_error)`` values are returned. ``per`` lists
    low-cardinality grouping columns; each group is counted separately.
    """
    top_k = ceil(1 / (min_share - max_error))
    max_tracked = max(top_k, ceil(_ERROR_FACTOR / max_error))
    partial_sketches_df = df.groupBy(
        *per, expr(f"spark_partition_id() % {MERGE_LANES} AS lane")
    ).agg(
        expr(f"approx_top_k_accumulate(`{column}`, {max_tracked}) AS sketch"),
        expr("count(*) AS lane_rows"),
    )
    # Group by a constant so that empty input yields no rows; a global aggregate would fail with no sketches to merge.
    merged_df = partial_sketches_df.groupBy(*per, lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        expr("sum(lane_rows) AS total_rows"),
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {top_k})) AS (`{column}`, estimated_rows)"
    return merged_df.selectExpr(*per, top_k_expr, "total_rows").filter(
        f"estimated_rows >= {min_share} * total_rows"
    )
