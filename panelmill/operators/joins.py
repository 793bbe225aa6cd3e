"""Joins that enrich a base table with one-to-many data, flags and lookup attributes."""

from __future__ import annotations

from collections.abc import Sequence, Set

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, isnotnull, lit

from panelmill.operators.skew import (
    SALT_COLUMN,
    find_hot_keys_per_table,
    is_in_null_safe,
    replicate_rows,
    skew_join,
    with_salt,
)
from panelmill.sources.scratch import materialize

# Column holding the number of identical rows that each row represents.
COPIES_COLUMN = "copies"


def join_lookups(base_df: DataFrame, key: str, *lookups: DataFrame) -> DataFrame:
    """Left-join lookup tables without skew handling. Every table, including ``base_df``, should have few rows per key.

    Non-key columns present on both sides of a join get the suffixes ``_x`` and ``_y``.
    """
    for lookup_df in lookups:
        base_df = _left_join(base_df, lookup_df, [key])
    return base_df


def skew_left_join(
    base_df: DataFrame,
    key: str,
    lists: Sequence[DataFrame] = (),
    lookups: Sequence[DataFrame] = (),
    even_base: bool = False,
    hot: Sequence[Set] | None = None,
) -> DataFrame:
    """Run ``skew_left_join_with_counts`` and expand the resulting counts into duplicate rows."""
    joined_df = skew_left_join_with_counts(base_df, key, lists, lookups, even_base, hot)
    return replicate_rows(joined_df, COPIES_COLUMN) if lists else joined_df


def skew_left_join_with_counts(
    base_df: DataFrame,
    key: str,
    lists: Sequence[DataFrame] = (),
    lookups: Sequence[DataFrame] = (),
    even_base: bool = False,
    hot: Sequence[Set] | None = None,
) -> DataFrame:
    """Left-join like ``join_lookups``, handling skew in ``base_df`` and in the one-to-many tables in ``lists``.

    ``lists`` are joined before ``lookups``. Multiple matches fan out, and unmatched base rows are kept with nulls.
    Duplicate rows in ``lists`` are collapsed before the join, so they are neither broadcast nor shuffled. Their counts
    are multiplied into the ``copies`` column, which ``base_df`` may already have.

    A hot key is salted in the first table where it is hot and replicated in all others, so all joins share one salt
    and one partitioning. A single job detects the hot keys of ``base_df`` and of each table in ``lists``, unless
    ``hot`` supplies them. Each table in ``lists`` must contain its own hot keys (see ``find_present_keys``).
    ``lookups`` are assumed to have few rows per key, as is ``base_df`` when ``even_base`` is set.
    """
    lists = [df.filter(isnotnull(key)) for df in lists]
    if hot is None:
        dfs_to_scan = lists if even_base else [base_df, *lists]
        hot = [frozenset()] * even_base + find_hot_keys_per_table(
            *(df.select(key) for df in dfs_to_scan)
        )

    count_cols = [f"{COPIES_COLUMN}_{i}" for i in range(len(lists))]
    deduped_dfs = [
        _distinct_with_count(df, name) for df, name in zip(lists, count_cols)
    ]
    joined_df = _salted_left_joins(
        base_df, key, [*deduped_dfs, *lookups], [*hot, *[frozenset()] * len(lookups)]
    )
    if not lists:
        return joined_df
    factors = [
        f"coalesce({name}, 1L)"
        for name in (COPIES_COLUMN, *count_cols)
        if name in joined_df.columns
    ]
    return joined_df.withColumn(COPIES_COLUMN, expr(" * ".join(factors))).drop(
        *count_cols
    )


def with_presence_flag(
    base_df: DataFrame,
    matches_df: DataFrame,
    key: str,
    flag_col: str,
    default: int | None = None,
    dedupe: bool = False,
) -> DataFrame:
    """Add a flag column that is 1 where the key exists in ``matches_df`` and ``default`` otherwise.

    A base row is repeated for each match, unless ``dedupe`` is set.
    """
    keys_df = matches_df.select(key)
    if dedupe:
        flagged_df = skew_left_join(
            base_df, key, lookups=[keys_df.distinct().withColumn(flag_col, lit(1))]
        )
    else:
        flagged_df = skew_left_join(
            base_df, key, lists=[keys_df.withColumn(flag_col, lit(1))]
        )
    return flagged_df if default is None else flagged_df.fillna({flag_col: default})


def with_orphan_flag(
    df: DataFrame, key: str, reference_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a flag column that is true where ``key`` is non-null and missing from the single-column ``reference_df``.

    Only distinct keys are shuffled to find the orphans. There are normally few, so Spark can broadcast them
    and avoid shuffling ``df``.
    """
    reference_df = reference_df.toDF(key).distinct()
    orphans_df = materialize(
        df.select(key).dropna().distinct().join(reference_df, key, "left_anti"),
        "unknown-keys",
    )
    return skew_join(
        df, orphans_df.withColumn(flag_col, lit(True)), key, "left"
    ).fillna({flag_col: False})


def _distinct_with_count(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy([f"`{column}`" for column in df.columns]).agg(
        count("*").alias(count_col)
    )


def _salted_left_joins(
    base_df: DataFrame, key: str, right_dfs: Sequence[DataFrame], hot: Sequence[Set]
) -> DataFrame:
    """Left-join each of ``right_dfs`` to ``base_df`` using a shared salt column.

    ``hot`` lists the hot keys of ``base_df``, then those of each right table. A right table must contain its own hot keys.
    """
    salted_keys = hot[0]
    all_hot_keys = frozenset().union(*hot)
    if not all_hot_keys:
        return join_lookups(base_df, key, *right_dfs)
    joined_df = with_salt(base_df, key, salted_keys, all_hot_keys - salted_keys)
    for right_df, right_hot_keys in zip(right_dfs, hot[1:], strict=True):
        new_hot_keys = right_hot_keys - salted_keys
        salted_df = with_salt(
            right_df, key, new_hot_keys, all_hot_keys - new_hot_keys
        ).withColumn("join_matched", lit(True))
        joined_df = _left_join(joined_df, salted_df, [key, SALT_COLUMN])
        if new_hot_keys:
            # These keys match under at least one salt, so their unmatched replicas are spurious and must be dropped.
            joined_df = joined_df.filter(
                isnotnull("join_matched") | ~is_in_null_safe(key, new_hot_keys)
            )
        joined_df = joined_df.drop("join_matched")
        salted_keys = salted_keys | new_hot_keys
    return joined_df.drop(SALT_COLUMN)


def _left_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    overlapping_cols = set(left.columns) & set(right.columns) - set(on)
    if overlapping_cols:
        left = left.withColumnsRenamed({name: f"{name}_x" for name in overlapping_cols})
        right = right.withColumnsRenamed(
            {name: f"{name}_y" for name in overlapping_cols}
        )
    return left.join(right, on, "left")
