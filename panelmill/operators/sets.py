"""Per-group set operations that avoid collecting a group's set or cross-joining groups and items."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, sha2, struct, to_json

from panelmill.operators.ordering import global_row_number
from panelmill.operators.skew import skew_join, repartition_for_explode

_WORD_BITS = 64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def find_missing_pairs(
    groups_df: DataFrame, items_df: DataFrame, present_df: DataFrame
) -> DataFrame:
    """Return the distinct (group, item) pairs from ``groups_df`` and ``items_df`` that are missing from ``present_df``.

    The last column of ``items_df`` is the item; null items are ignored. Any preceding columns are group columns that
    restrict the item to matching groups. ``present_df`` has the columns of both tables. All three inputs may contain
    duplicates, and group columns are compared with null-safe equality.

    Items are indexed, and each group's present items are encoded as a bitmap of 64-bit words. Only unset bits produce
    output rows, so the work scales with the input and output sizes, and a group with many items can be distributed
    over as many tasks as it has words.
    """
    keys, (*scope_cols, item_col) = groups_df.columns, items_df.columns
    item_index_df, num_items = global_row_number(
        items_df.select(item_col).dropna().distinct(), [], "item_number"
    )
    item_index_df = item_index_df.withColumn("item_number", expr("item_number - 1"))

    def encode_bits(df: DataFrame, columns: Sequence[str], mask_col: str) -> DataFrame:
        word = f"item_number DIV {_WORD_BITS} AS word"
        bit = f"shiftleft(1L, int(item_number % {_WORD_BITS})) AS {mask_col}"
        return skew_join(
            df.select(*columns, item_col), item_index_df, item_col
        ).selectExpr(*columns, word, bit)

    if scope_cols:
        scope_masks_df = (
            encode_bits(items_df, scope_cols, "offered")
            .groupBy(*scope_cols, "word")
            .agg(expr("bit_or(offered) AS offered"))
        )
        expected_df = skew_join(
            groups_df.distinct(), scope_masks_df, scope_cols, null_safe=True
        )
    else:
        words_df = groups_df.distinct().selectExpr(
            "*", f"explode(sequence(0L, {num_items // _WORD_BITS}L)) AS word"
        )
        last_word_mask = (1 << num_items % _WORD_BITS) - 1
        expected_df = words_df.selectExpr(
            "*",
            f"if(word < {num_items // _WORD_BITS}, -1L, {last_word_mask}L) AS offered",
        )
    grouped_by_word = union_all(
        [encode_bits(present_df, keys, "taken"), expected_df]
    ).groupBy(*keys, "word")
    masks_df = grouped_by_word.agg(
        expr("bit_or(offered) & ~coalesce(bit_or(taken), 0L) AS bits")
    )

    item_numbers_expr = f"explode(sequence(word * {_WORD_BITS}, word * {_WORD_BITS} + {_WORD_BITS - 1})) AS item_number"
    exploded_df = repartition_for_explode(masks_df.filter("bits != 0")).selectExpr(
        *keys, "bits", item_numbers_expr
    )
    missing_df = exploded_df.filter(
        f"getbit(bits, int(item_number % {_WORD_BITS})) = 1"
    )
    return skew_join(missing_df.drop("bits"), item_index_df, "item_number").select(
        *keys, item_col
    )


def set_fingerprints(df: DataFrame, key: str, member_cols: Sequence[str]) -> DataFrame:
    """Compute the ``set_size`` and ``fingerprint`` of each key's set of distinct ``member_cols`` tuples.

    The fingerprint is the XOR of 240 bits of each tuple's SHA-256, so it is order-independent and supports partial
    aggregation. Two different sets collide with probability 2^-240. Tuples are hashed as JSON, which distinguishes
    nulls from empty strings and preserves column boundaries.
    """
    members_df = df.select(key, *member_cols).distinct()
    digests_df = members_df.select(
        key, sha2(to_json(struct(*member_cols)), 256).alias("digest")
    )
    xor_exprs = [
        f"hex(bit_xor(CAST(conv(substr(digest, {start}, 15), 16, 10) AS bigint)))"
        for start in (1, 16, 31, 46)
    ]
    return digests_df.groupBy(key).agg(
        expr("count(*) AS set_size"),
        expr(f"concat_ws('-', count(*), {', '.join(xor_exprs)}) AS fingerprint"),
    )
