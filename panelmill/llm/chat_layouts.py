"""Normalize JSON records in various chat layouts to canonical turns using only Spark SQL.

A record's nested field paths are hashed into a schema fingerprint, which selects its layout mapping. Layouts are
declarative: supporting a new one only requires another ``Layout`` definition.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    isnull,
    least,
    lit,
    ltrim,
    map_entries,
    size,
    sort_array,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from panelmill.llm.identity import unique_column_name

TURNS_SCHEMA = "array<struct<role: string, text: string>>"

# Maximum nesting depth of objects and arrays to search for field paths.
MAX_PATH_DEPTH = 5


@dataclass(frozen=True)
class Turn:
    """A single turn with a fixed role, whose text is the non-empty ``fields`` joined by blank lines.

    The turn is omitted if all its fields are missing or null. Nested fields use dot notation: ``outer.inner``.
    """

    role: str
    fields: tuple[str, ...]

    def paths(self) -> list[str]:
        """Return the field paths that this part reads."""
        return list(self.fields)

    def turns(self, record: Column) -> Column:
        """Extract this part's canonical turns from ``record``."""
        values = array_compact(
            F.array(*(_get_string(record, name) for name in self.fields))
        )
        turn = _turn_struct(lit(self.role), _join_paragraphs(values))
        return F.slice(F.array(turn), 1, least(size(values), lit(1)))


@dataclass(frozen=True)
class TurnList:
    """An array with one object per turn. ``roles`` maps the layout's speaker names to canonical roles.

    If ``part_text`` is set, a turn's text may also be an array of objects. The non-empty values of that field are
    joined by blank lines, and objects without it, such as images, are skipped.
    """

    array: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)
    part_text: str | None = None

    def paths(self) -> list[str]:
        """Return the field paths that this part reads."""
        part_paths = [f"{self.text}[].{self.part_text}"] if self.part_text else []
        return [
            f"{self.array}[].{path}" for path in (self.role, self.text, *part_paths)
        ]

    def turns(self, record: Column) -> Column:
        """Extract this part's canonical turns from ``record``."""

        def normalize_turn(element: Column) -> Column:
            raw_role = role = _get_string(element, self.role)
            for source_role, canonical_role in self.roles.items():
                role = when(raw_role == source_role, canonical_role).otherwise(role)
            return _turn_struct(role, self._text_of(element))

        return transform(_get_array(record, self.array), normalize_turn)

    def _text_of(self, element: Column) -> Column:
        raw_text = _get_string(element, self.text)
        if not self.part_text:
            return raw_text
        parts = transform(
            _get_array(element, self.text),
            lambda part: _get_string(part, self.part_text),
        )
        return coalesce(_join_paragraphs(parts), raw_text)


@dataclass(frozen=True)
class Layout:
    """A chat format, defined by the ordered parts that produce its turns and the field paths that are optional."""

    name: str
    parts: tuple[Turn | TurnList, ...]
    optional: tuple[str, ...] = ()

    def path_sets(self) -> Iterator[list[str]]:
        """Yield the sorted field paths for every combination of optional fields."""
        paths = {path for part in self.parts for path in part.paths()}
        for num_omitted in range(len(self.optional) + 1):
            yield from (
                sorted(paths - set(omitted))
                for omitted in combinations(self.optional, num_omitted)
            )


_SYSTEM_TURN = Turn("system", ("system",))

LAYOUTS = (
    Layout(
        "messages", (_SYSTEM_TURN, TurnList("messages", "role", "content")), ("system",)
    ),
    Layout(
        "message_parts",
        (_SYSTEM_TURN, TurnList("messages", "role", "content", part_text="text")),
        ("system", "messages[].content"),
    ),
    Layout(
        "speakers",
        (
            _SYSTEM_TURN,
            TurnList(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ),
        ("system",),
    ),
    Layout("dialogue", (TurnList("dialogue.turns", "role", "text"),)),
    Layout(
        "instruction",
        (
            _SYSTEM_TURN,
            Turn("user", ("instruction", "input")),
            Turn("assistant", ("output",)),
        ),
        ("system", "input"),
    ),
    Layout(
        "completion",
        (_SYSTEM_TURN, Turn("user", ("prompt",)), Turn("assistant", ("completion",))),
        ("system",),
    ),
    Layout(
        "response",
        (_SYSTEM_TURN, Turn("user", ("prompt",)), Turn("assistant", ("response",))),
        ("system",),
    ),
    Layout(
        "question",
        (Turn("user", ("context", "question")), Turn("assistant", ("answer",))),
        ("context",),
    ),
)


def normalize_turns(
    df: DataFrame, json_col: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse the JSON in ``json_col`` and add ``fingerprint``, ``layout`` and ``turns`` (``role``/``text`` structs).

    The fingerprint hashes the record's distinct field paths, ignoring their order and values. Layouts are matched
    using the same hash, restricted to the paths that any layout reads, so unrelated fields don't affect matching. If
    two layouts have the same paths, the first takes precedence.

    Null roles and texts in a turn list become empty strings. Null, malformed and unrecognized records are kept with a
    null layout and null turns; group them by fingerprint to find missing layouts. Rows are converted independently.
    Existing columns are preserved unless they share a name with one of the three output columns.
    """
    parsed_col, paths_col, layout_key_col = (
        unique_column_name(df, name) for name in ("parsed", "paths", "selector")
    )
    known_paths = lit(
        sorted(
            {
                path
                for layout in layouts
                for part in layout.parts
                for path in part.paths()
            }
        )
    )

    name, turns = lit(None).cast("string"), lit(None).cast(TURNS_SCHEMA)
    for layout in reversed(layouts):
        is_match = col(layout_key_col).isin(
            [_schema_fingerprint(lit(path_set)) for path_set in layout.path_sets()]
        )
        name = when(is_match, layout.name).otherwise(name)
        turns = when(
            is_match, concat(*(part.turns(col(parsed_col)) for part in layout.parts))
        ).otherwise(turns)

    field_paths = transform(
        _leaf_paths(col(parsed_col), MAX_PATH_DEPTH), lambda path: ltrim(path, lit("."))
    )
    parsed_df = df.withColumn(parsed_col, try_parse_json(json_col)).withColumn(
        paths_col, field_paths
    )
    parsed_df = parsed_df.withColumn(
        layout_key_col, _schema_fingerprint(array_intersect(paths_col, known_paths))
    )
    output_columns = {
        "fingerprint": _schema_fingerprint(col(paths_col)),
        "layout": name,
        "turns": turns,
    }
    return parsed_df.withColumns(output_columns).drop(
        parsed_col, paths_col, layout_key_col
    )


def collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate rows of ``turn``, ``role`` and ``text`` into an array of canonical ``turns`` per ``conv_id``.

    Each conversation becomes one training text, so it must fit in one row. Null roles and texts become empty strings.
    Null turn numbers sort last, and role and text break ties. Duplicates are kept, and null ids form one conversation.
    """
    message = _turn_struct(col("role"), col("text")).alias("said")
    sorted_turns = sort_array(collect_list(struct(isnull("turn"), "turn", message)))
    return df.groupBy("conv_id").agg(sorted_turns.said.alias("turns"))


def _leaf_paths(value: Column, depth: int) -> Column:
    """Return a variant's distinct leaf paths, such as ``.messages[].role``. A leaf itself has an empty path."""
    leaf_path = F.array(lit(""))
    if depth == 0:
        return leaf_path
    entries = map_entries(try_variant_get(value, "$", "map<string, variant>"))
    elements = try_variant_get(value, "$", "array<variant>")
    children = coalesce(
        transform(
            entries,
            lambda entry: _child_struct(concat(lit("."), entry.key), entry.value),
        ),
        transform(elements, lambda element: _child_struct(lit("[]"), element)),
    )
    child_paths = transform(
        children,
        lambda child: transform(
            _leaf_paths(child.value, depth - 1), lambda path: concat(child.step, path)
        ),
    )
    return coalesce(array_distinct(flatten(child_paths)), leaf_path)


def _child_struct(path_segment: Column, value: Column) -> Column:
    return struct(path_segment.alias("step"), value.alias("value"))


def _schema_fingerprint(paths: Column) -> Column:
    return xxhash64(sort_array(paths))


def _get_string(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "string")


def _get_array(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "array<variant>")


def _join_paragraphs(texts: Column) -> Column:
    return array_join(array_remove(texts, ""), "\n\n")


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )
