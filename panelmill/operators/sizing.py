"""Helpers for choosing partition counts and checking whether Spark will broadcast a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Sorting or grouping this many narrow rows takes about 100 MB.
ROWS_PER_TASK = 750_000


def task_count(spark: SparkSession) -> int:
    """Return the task count for manual partitioning: the larger of shuffle partitions and default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def bounded_task_count(df: DataFrame) -> int:
    """Count ``df`` and return the number of tasks needed at ``ROWS_PER_TASK`` rows each, with at least one per core.

    Adaptive query execution sizes tasks by compressed bytes and never adds partitions. Rows of a few key columns take
    over ten times that size in each sort and hash table, so stages with several of these are better sized by row count.
    """
    return max(
        -(-df.count() // ROWS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's own size estimate is within ``spark.sql.autoBroadcastJoinThreshold``, so that it broadcasts."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(estimated_bytes)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
