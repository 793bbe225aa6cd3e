"""Helpers that build flags, buckets and rule lists as single CASE expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, when

from panelmill.functions import ColumnOrName, as_column

Rule = tuple[Column, Any]


def first_match(rules: Iterable[Rule], otherwise: Any = None) -> Column:
    """Return the value of the first matching rule. A null condition is treated as false."""
    case_expr = None
    for condition, value in rules:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    if case_expr is None:
        return lit(otherwise)
    return case_expr if otherwise is None else case_expr.otherwise(otherwise)


def conditional_update(existing: Column | None, rules: Sequence[Rule]) -> Column:
    """Apply rules in order, with the last match taking precedence. Unmatched rows keep ``existing``."""
    return first_match(reversed(rules), existing)


def lookup_by_key(
    key: ColumnOrName, mapping: Mapping[Any, Any], otherwise: Any = None
) -> Column:
    """Look up each row's key in ``mapping`` and return the corresponding literal or column."""
    key = as_column(key)
    return first_match(
        ((key == map_key, map_value) for map_key, map_value in mapping.items()),
        otherwise,
    )


def bucketize(
    value: ColumnOrName, lower_bounds: Mapping[int, Any], below: Any = None
) -> Column:
    """Return the label of the highest lower bound <= ``value``, or ``below`` if there is none. Preserve nulls."""
    value = as_column(value)
    rules = [
        (value >= bound, lower_bounds[bound])
        for bound in sorted(lower_bounds, reverse=True)
    ]
    return first_match(rules if below is None else [*rules, (value.isNotNull(), below)])


def equality_flag(column: ColumnOrName, value: Any, null_as: int | None = 0) -> Column:
    """Return 1 if the column equals ``value``, 0 if it differs and ``null_as`` if it is null."""
    flag = (as_column(column) == value).cast("int")
    return flag if null_as is None else coalesce(flag, lit(null_as))


def blank_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null. Whitespace is not trimmed."""
    return nullif(text, lit(""))


def isin_exact(text: ColumnOrName, values: Iterable[str]) -> Column:
    """Test membership by binary comparison, avoiding pushdown to a database that may ignore case or padding."""
    return (
        as_column(text)
        .cast("binary")
        .isin([bytearray(value, "utf-8") for value in values])
    )
