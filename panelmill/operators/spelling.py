"""Exact edit-distance matching of words against a dictionary, without a cross join.

If an entry is split into ``max_distance + 1`` segments, any word within that distance contains at least one of them
unchanged, so segments serve as blocking keys. Oversized buckets, such as names with a common prefix, are split again on
the remaining text. If that text is too short to split, it is expanded into wildcard patterns that serve as join keys.
This avoids all-pairs comparison within oversized buckets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    levenshtein,
    lit,
    translate,
    trim,
)

from panelmill.operators.groups import top_one_per_group, with_group_totals
from panelmill.operators.sets import union_all
from panelmill.operators.skew import skew_join, repartition_for_explode
from panelmill.sources.scratch import materialize

# Maximum number of dictionary entries in a bucket for all-pairs comparison.
BUCKET_ENTRIES = 16

# Normalized text has no uppercase ASCII letters, so one serves as the single-character wildcard and the others as
# placeholders for the shared segments removed from a bucket's strings.
_WILDCARD, *_MARKS = ascii_uppercase


def normalize_text(text: str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters. Accented characters are unchanged."""
    return translate(trim(text), ascii_uppercase, ascii_lowercase)


def fuzzy_join(
    words: DataFrame, dictionary: DataFrame, order_by: Sequence[str], max_distance: int
) -> DataFrame:
    """Join ``words`` to the dictionary rows whose ``entry`` is within ``max_distance`` edits of their ``word``.

    Both columns must be normalized with ``normalize_text``. The result includes the Levenshtein ``distance`` and may
    contain duplicates. Not every match is returned, but for each distance the result includes the word's top-ranked
    entry within that distance, according to the ``order_by`` expressions. This is sufficient for a nearest-match search,
    and allows dense groups of candidates to be reduced to one entry before the join.
    """
    pairs_df = generate_candidate_pairs(words, dictionary, order_by, max_distance)
    return pairs_df.withColumn(
        "distance", levenshtein("word", "entry", max_distance)
    ).filter("distance >= 0")


def generate_candidate_pairs(
    words: DataFrame, dictionary: DataFrame, order_by: Sequence[str], max_distance: int
) -> DataFrame:
    """Generate the candidate (word, entry) pairs for which ``fuzzy_join`` computes the edit distance."""
    queries_df = words.selectExpr("struct(*) AS asker", "word AS rest")
    combined_df = union_all(
        [queries_df, dictionary.selectExpr("struct(*) AS listing", "entry AS rest")]
    )
    return union_all(
        _generate_pairs_by_level(
            combined_df.withColumn("bucket", lit("")), order_by, max_distance
        )
    )


def _generate_pairs_by_level(
    df: DataFrame, order_by: Sequence[str], max_distance: int
) -> Iterator[DataFrame]:
    """Yield candidate pairs at each blocking level, splitting oversized buckets further at the next level.

    ``df`` holds the words (``asker``) and entries (``listing``) of each ``bucket``. ``rest`` is the text that remains
    after removing the parts shared by the bucket.
    """
    count_aggs = [count("asker").alias("askers"), count("listing").alias("listings")]
    for marker in _MARKS:
        segments_df = with_group_totals(
            materialize(_bucket_by_segment(df, max_distance, marker), "segments"),
            ["bucket"],
            *count_aggs,
        )
        segments_df = materialize(
            segments_df.filter("askers > 0 AND listings > 0"), "buckets"
        )
        is_oversized = (col("listings") > BUCKET_ENTRIES) & lit(marker != _MARKS[-1])
        small_df = segments_df.filter(~is_oversized)
        oversized_df = segments_df.filter(is_oversized)
        yield skew_join(
            _select_side(small_df, "asker", "bucket"),
            _select_side(small_df, "listing", "bucket"),
            "bucket",
        ).drop("bucket")
        if oversized_df.isEmpty():
            return
        trimmed_df = materialize(_strip_common_affixes(oversized_df), "crowded")
        is_short = col("longest") < 3 * (max_distance + 1)
        yield _match_wildcard_patterns(
            trimmed_df.filter(is_short), order_by, max_distance
        )
        df = trimmed_df.filter(~is_short)


def _select_side(df: DataFrame, side: str, *columns: str) -> DataFrame:
    return df.filter(isnotnull(side)).select(*columns, f"{side}.*")


def _bucket_by_segment(df: DataFrame, max_distance: int, marker: str) -> DataFrame:
    """Bucket each entry by its segments, and each word by every segment it could share with a matching entry."""
    max_offset = f"if(asker IS NULL, 0, {max_distance})"
    lengths_expr = f"explode(sequence(greatest(length(rest) - {max_offset}, 0), length(rest) + {max_offset})) AS size"
    segments_df = df.selectExpr("*", lengths_expr).selectExpr(
        "*", f"explode(sequence(0, {max_distance})) AS part"
    )
    # Edits before a segment shift its position; edits after it account for the remaining length difference.
    shifted_df = segments_df.selectExpr(
        "*", f"explode(sequence(-{max_offset}, {max_offset})) AS shift"
    ).filter(f"abs(shift) + abs(length(rest) - size - shift) <= {max_distance}")
    boundary_template = f"int(({{}}) * size DIV {max_distance + 1}) + shift"
    return (
        shifted_df.selectExpr(
            "*",
            f"{boundary_template.format('part')} AS low",
            f"{boundary_template.format('part + 1')} AS high",
        )
        .filter("low >= 0 AND high <= length(rest)")
        .selectExpr(
            "asker",
            "listing",
            "md5(concat_ws(' ', bucket, size, part, substr(rest, low + 1, high - low))) AS bucket",
            f"overlay(rest, '{marker}', low + 1, high - low) AS rest",
        )
        .distinct()
    )


def _strip_common_affixes(df: DataFrame) -> DataFrame:
    """Strip the prefix and suffix common to all strings in a bucket. This preserves their edit distances."""

    def build_prefix_length_expr(text: str) -> str:
        mismatches = f"zip_with(split(min({text}), ''), split(max({text}), ''), (one, other) -> NOT one <=> other)"
        return f"int(array_position(array_append({mismatches}, true), true)) - 1"

    prefix_length = f"least({build_prefix_length_expr('rest')}, min(length(rest)))"
    suffix_length = f"least({build_prefix_length_expr('reverse(rest)')}, min(length(rest)) - {prefix_length})"
    length_aggs = [
        expr(f"{prefix_length} AS head"),
        expr(f"{suffix_length} AS tail"),
        expr("max(length(rest)) AS longest"),
    ]
    stripped_expr = "substr(rest, head + 1, length(rest) - head - tail) AS rest"
    lengths_df = with_group_totals(df, ["bucket"], *length_aggs)
    return lengths_df.selectExpr(
        "asker", "listing", "bucket", stripped_expr, "longest - head - tail AS longest"
    )


def _match_wildcard_patterns(
    df: DataFrame, order_by: Sequence[str], max_distance: int
) -> DataFrame:
    """Join words to the top-ranked entry for each wildcard pattern in their bucket.

    A word's edit pattern equals an entry's masked pattern only if those edits can transform the word into the entry.
    """
    deletion = ("", 1)
    substitution = (_WILDCARD, 1)
    insertion = (_WILDCARD, 0)
    word_patterns_df = _generate_edit_patterns(
        _select_side(df, "asker", "bucket", "rest"),
        [deletion, substitution, insertion],
        max_distance,
    )
    entry_patterns_df = _generate_edit_patterns(
        _select_side(df, "listing", "bucket", "rest"), [substitution], max_distance
    )
    keys = ["pattern", "bucket"]
    # Materialize to prevent an accidental broadcast: Spark's size estimate ignores the hundreds of patterns per string.
    top_entries_df = materialize(
        top_one_per_group(entry_patterns_df, keys, order_by), "entry-patterns"
    )
    return (
        skew_join(materialize(word_patterns_df, "word-patterns"), top_entries_df, keys)
        .drop(*keys)
        .distinct()
    )


def _generate_edit_patterns(
    df: DataFrame, edit_ops: Sequence[tuple[str, int]], max_distance: int
) -> DataFrame:
    """Generate all variants of ``rest`` with up to ``max_distance`` edits, applied left to right, keeping markers intact.

    Each edit operation is a tuple of the text to insert and the number of characters to delete.
    """
    edit_exprs = [
        f"""transform(
            filter(
                sequence(place, length(pattern) + 1),
                i -> i + {num_deleted} <= length(pattern) + 1 AND substr(pattern, i, {num_deleted}) NOT BETWEEN 'A' AND 'Z'),
            i -> struct(overlay(pattern, '{inserted}', i, {num_deleted}) AS pattern, i + {len(inserted)} AS place, done + 1 AS done))"""
        for inserted, num_deleted in edit_ops
    ]
    passthrough_cols = df.drop("rest").columns
    patterns_df = repartition_for_explode(df).selectExpr(
        *passthrough_cols, "rest AS pattern", "1 AS place", "0 AS done"
    )
    unchanged_expr = "array(struct(pattern, place, done))"
    for num_edits in range(max_distance):
        variants_expr = f"if(done = {num_edits}, concat({unchanged_expr}, {', '.join(edit_exprs)}), {unchanged_expr})"
        patterns_df = patterns_df.selectExpr(
            *passthrough_cols, f"inline({variants_expr})"
        )
    return patterns_df.drop("place", "done")
