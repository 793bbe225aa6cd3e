"""Format conversation turns as training text with a loss mask, and parse both back, using only Spark SQL functions.

Each turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Every ``<|`` in a role
or text is escaped with a trailing backslash, so message content cannot inject turn delimiters.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    lit,
    log2,
    octet_length,
    replace,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
)

from panelmill.llm.identity import unique_column_name

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_OPENER = "<|"
_ESCAPED_OPENER = "<|\\"
_ESCAPED_LINE_BREAK = "<|n"


def format_chats(
    conversations: DataFrame, trained_role: str = "assistant"
) -> DataFrame:
    """Render each row's ``turns`` as ``formatted`` text and add ``loss_spans`` marking the ``trained_role`` messages.

    Each span has a zero-based ``start`` and a ``length`` in both code points and UTF-8 bytes, since tokenizers report
    one or the other. A null role or text is treated as empty, and an empty text gets a zero-length span. Empty
    ``turns`` produce an empty string; null ``turns`` produce null. Rows are formatted independently. Existing columns
    are preserved, except that ``formatted`` and ``loss_spans`` are overwritten.
    """

    def render_turn(turn: Column) -> Column:
        role = replace(_escape(turn.role), lit("\n"), lit(_ESCAPED_LINE_BREAK))
        header = concat(lit(TURN_START), role, lit("\n"))
        is_trained = turn.role.eqNullSafe(trained_role)
        return struct(
            header.alias("header"),
            _escape(turn.text).alias("body"),
            is_trained.alias("trained"),
        )

    parts_col = unique_column_name(conversations, "parts")
    formatted = array_join(
        transform(
            parts_col, lambda turn: concat(turn.header, turn.body, lit(TURN_END))
        ),
        "",
    )
    rendered = conversations.withColumn(parts_col, transform("turns", render_turn))
    return rendered.withColumns(
        {"formatted": formatted, "loss_spans": _loss_spans(col(parts_col))}
    ).drop(parts_col)


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into the exact turns it was rendered from."""

    def parse_turn(rendered: Column) -> Column:
        role = substring_index(rendered, "\n", 1)
        body = substr(
            rendered,
            F.length(role) + 2,
            F.length(rendered) - F.length(role) - 1 - len(TURN_END),
        )
        role = replace(role, lit(_ESCAPED_LINE_BREAK), lit("\n"))
        return struct(_unescape(role).alias("role"), _unescape(body).alias("text"))

    return transform(
        array_remove(split(formatted, re.escape(TURN_START)), ""), parse_turn
    )


def extract_span_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by each span."""

    def slice_spans(encoded: Column) -> Column:
        return transform(
            loss_spans,
            lambda span: _unescape(
                substr(encoded, span.byte_start + 1, span.byte_length).cast("string")
            ),
        )

    # The one-element array makes Spark encode the text once instead of once per span.
    return transform(array(formatted.cast("binary")), slice_spans)[0]


def audit_columns() -> list[Column]:
    """Return counts and checksums of ``formatted`` and ``loss_spans`` for reconciliation with the source turns."""
    turns = parse_turns(col("formatted"))
    serialized = array_join(
        transform(turns, lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))),
        "",
    )
    loss_text = array_join(extract_span_texts(col("formatted"), col("loss_spans")), "")
    return [
        size(turns).cast("bigint").alias("n_turns"),
        sha2(serialized, 256).alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    ]


def _loss_spans(parts: Column) -> Column:
    """Compute the span of each trained turn's body within the concatenated text."""

    def end_offsets(length_fn: Callable[[Column], Column]) -> Column:
        sizes = transform(
            parts,
            lambda turn: length_fn(turn.header) + length_fn(turn.body) + len(TURN_END),
        )
        return _prefix_sums(sizes)

    def to_span(entry: Column) -> Column:
        length = F.length(entry.turn.body)
        byte_length = octet_length(entry.turn.body)
        return struct(
            (entry.end - len(TURN_END) - length).alias("start"),
            length.alias("length"),
            (entry.byte_end - len(TURN_END) - byte_length).alias("byte_start"),
            byte_length.alias("byte_length"),
        )

    turns = arrays_zip(
        parts.alias("turn"),
        end_offsets(F.length).alias("end"),
        end_offsets(octet_length).alias("byte_end"),
    )
    return transform(F.filter(turns, lambda entry: entry.turn.trained), to_span)


def _prefix_sums(sizes: Column) -> Column:
    """Compute inclusive prefix sums with a Hillis-Steele scan, doubling the stride on each pass.

    Appending one total at a time would copy the array for every element, which is quadratic in the number of turns.
    """

    def add_shifted(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda total, i: total + coalesce(get(acc, i - stride), lit(0))
        )

    passes = sequence(lit(0), log2(greatest(size(sizes), lit(1))).cast("int"))
    return aggregate(
        transform(passes, lambda exponent: F.pow(2, exponent).cast("int")),
        sizes,
        add_shifted,
    )


def _escape(text: Column) -> Column:
    return replace(coalesce(text, lit("")), lit(_OPENER), lit(_ESCAPED_OPENER))


def _unescape(text: Column) -> Column:
    return replace(text, lit(_ESCAPED_OPENER), lit(_OPENER))
