"""Joins and row replication that keep partitions balanced under key skew.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and never on the
nullable side of an outer join. These operators don't depend on it: they detect hot keys with a sketch and
salt only those keys. The detected keys affect performance, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence, Set
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    when,
)

from panelmill.operators.sizing import fits_broadcast, task_count
from panelmill.operators.sketches import find_heavy_hitters
from panelmill.sources.scratch import materialize

# Smallest share of rows that Spark's largest sketch can distinguish from zero. Only matters above 30,000 tasks.
MIN_HOT_KEY_SHARE = 1.5e-5

# Maximum number of copies of a row generated in one chunk.
COPIES_PER_CHUNK = 50_000

SALT_COLUMN = "join_salt"


def equi_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on columns of the same name. With ``null_safe``, null keys match."""
    if not null_safe:
        return left.join(right, list(on), how)
    right_keys = {key: f"{key}_right" for key in on}
    condition = expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def skew_join(
    many: DataFrame,
    few: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    skewed_like: DataFrame | Set | None = None,
    costly: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Perform an ``equi_join`` between ``many``, which may be skewed, and ``few``, which has few rows per key.

    If ``few`` is small enough, Spark broadcasts it and avoids a shuffle. Otherwise, hot keys are detected with an
    extra scan of the first join key of ``many``, so list the most selective column first. Set ``costly`` to
    materialize ``many`` before that scan. To avoid scanning ``many``, pass ``skewed_like``: either a cheaper table
    with the same hot keys, or the hot keys themselves. A shuffle join that is not ``null_safe`` runs in at least
    ``tasks`` tasks.
    """
    on = [on] if isinstance(on, str) else list(on)
    if many.isStreaming or fits_broadcast(few):
        return equi_join(many, few, on, how, null_safe)
    if skewed_like is None:
        skewed_like = many = materialize(many, "skewed") if costly else many
    skewed_keys = (
        skewed_like if isinstance(skewed_like, Set) else hot_keys(skewed_like, on[0])
    )
    if skewed_keys:
        many = with_salt(many, on[0], scatter=skewed_keys)
        few = with_salt(few, on[0], copy=skewed_keys)
        on = [*on, SALT_COLUMN]
    if tasks:
        many = many.repartition(tasks, *on)
        few = few.repartition(tasks, *on)
    joined_df = equi_join(many, few, on, how, null_safe)
    return joined_df.drop(SALT_COLUMN) if skewed_keys else joined_df


def hot_keys(df: DataFrame, key: str) -> frozenset:
    """Return the values of ``key`` estimated to fill at least half an average task; at most four keys per task."""
    return find_hot_keys_per_table(df.select(key))[0]


def find_hot_keys_per_table(*key_dfs: DataFrame) -> list[frozenset]:
    """Find the ``hot_keys`` of several single-column DataFrames of the same type in one job."""
    tagged_dfs = (
        df.toDF("key").withColumn("origin", lit(source_id))
        for source_id, df in enumerate(key_dfs)
    )
    return (
        _find_hot_keys_by_source(reduce(DataFrame.union, tagged_dfs), len(key_dfs))
        if key_dfs
        else []
    )


def find_hot_keys_per_column(df: DataFrame, *keys: str) -> list[frozenset]:
    """Find the ``hot_keys`` of several columns of the same type in one scan."""
    return _find_hot_keys_by_source(
        df.select(posexplode(array(*keys)).alias("origin", "key")), len(keys)
    )


def find_present_keys(df: DataFrame, key: str, candidates: Set) -> frozenset:
    """Return the non-null ``candidates`` that occur in the ``key`` column of ``df``.

    Use this to narrow a table's hot keys to a subset of its rows. Usually there are no candidates and no job runs.
    """
    non_null_keys = candidates - {None}
    rows = (
        df.filter(col(key).isin(*non_null_keys)).select(key).distinct().collect()
        if non_null_keys
        else []
    )
    return frozenset(row[0] for row in rows)


def _find_hot_keys_by_source(tagged_df: DataFrame, num_sources: int) -> list[frozenset]:
    min_share = max(MIN_HOT_KEY_SHARE, 0.5 / task_count(tagged_df.sparkSession))
    rows = find_heavy_hitters(
        tagged_df, "key", min_share, min_share / 2, per=["origin"]
    ).collect()
    return [
        frozenset(row.key for row in rows if row.origin == source_id)
        for source_id in range(num_sources)
    ]


def with_salt(
    df: DataFrame, key: str, scatter: Set = frozenset(), copy: Set = frozenset()
) -> DataFrame:
    """Add a salt column that distributes ``scatter`` keys across salts and replicates ``copy`` keys to every salt.

    All other keys get salt 0. The salt is derived from the row hash and partition ID, so identical rows in different
    partitions are still distributed and, unlike a random salt, it is deterministic across task retries.
    """
    num_salts = task_count(df.sparkSession)
    hashed_salt = expr(
        f"int(pmod(bigint(hash({_get_hashable_columns_sql(df)})) + spark_partition_id(), {num_salts}))"
    )
    salt = (
        when(is_in_null_safe(key, scatter), hashed_salt).otherwise(0)
        if scatter
        else lit(0)
    )
    if copy:
        salt = explode(
            when(
                is_in_null_safe(key, copy), expr(f"sequence(0, {num_salts - 1})")
            ).otherwise(array(salt))
        )
    return df.withColumn(SALT_COLUMN, salt)


def is_in_null_safe(key: str, values: Set) -> Column:
    """Test whether ``key`` is in ``values``, which may contain ``None``. The result is never null."""
    in_values = col(key).isin([value for value in values if value is not None])
    return when(isnull(key), None in values).otherwise(in_values)


def repartition_for_explode(df: DataFrame) -> DataFrame:
    """Repartition rows across all tasks before an explode.

    The partition count is explicit because adaptive query execution would see only the small pre-explode size
    and coalesce the partitions.
    """
    hashed_df = df.selectExpr(
        "*",
        f"xxhash64(spark_partition_id(), {_get_hashable_columns_sql(df)}) AS row_hash",
    )
    return hashed_df.repartition(task_count(df.sparkSession), "row_hash").drop(
        "row_hash"
    )


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by its value in ``count_col``, which must be at least 1, and drop that column.

    Jobs represent duplicates as a count during their joins and expand them here as the last step. Large counts are
    split into chunks that are distributed across tasks.
    """
    chunks_df = df.selectExpr(
        "*",
        f"explode(sequence(0L, {count_col} - 1L, {COPIES_PER_CHUNK}L)) AS first_copy",
    )
    chunk_size = f"CAST(least({count_col} - first_copy, {COPIES_PER_CHUNK}) AS int)"
    replicated_df = repartition_for_explode(chunks_df).selectExpr(
        "*", f"explode(array_repeat(true, {chunk_size})) AS is_copy"
    )
    return replicated_df.drop(count_col, "first_copy", "is_copy")


def _get_hashable_columns_sql(df: DataFrame) -> str:
    """Return SQL that selects all columns except those containing a map or variant, which Spark cannot hash."""
    unhashable_cols = [
        f"`{name}`"
        for name, dtype in df.dtypes
        if "map<" in dtype or "variant" in dtype
    ]
    return f"* EXCEPT ({', '.join(unhashable_cols)})" if unhashable_cols else "*"
