"""Tests for chat layouts and the chat template. All conversations are synthetic."""

from __future__ import annotations

import json
import random
import re
from hashlib import sha256

from pyspark.sql.functions import col, lit, struct, to_json

from panelmill.llm.chat_layouts import (
    TURNS_SCHEMA,
    Layout,
    Turn,
    TurnList,
    normalize_turns,
    collect_turns,
)
from panelmill.llm.chat_template import (
    audit_columns,
    format_chats,
    extract_span_texts,
    parse_turns,
)
from panelmill.sources.literals import create_literal_table
from tests.support import executed_plan

EXCHANGE = [("user", "Q"), ("assistant", "A")]


def convert_records(spark, records: list, **options) -> list:
    rows = [
        (json.dumps(record) if isinstance(record, dict) else record,)
        for record in records
    ]
    return normalize_turns(
        create_literal_table(spark, rows, "record string"), **options
    ).collect()


def create_conversations_df(spark, conversations: list):
    rows = [
        (turns and [{"role": role, "text": text} for role, text in turns],)
        for turns in conversations
    ]
    return create_literal_table(spark, rows, f"turns {TURNS_SCHEMA}")


def test_all_layouts_normalize_to_same_turns(spark):
    cases = [
        (
            "messages",
            {
                "messages": [
                    {"role": "user", "content": "Q"},
                    {"content": "A", "role": "assistant", "w": 1},
                ]
            },
        ),
        (
            "speakers",
            {
                "id": 3,
                "conversations": [
                    {"from": "human", "value": "Q"},
                    {"from": "gpt", "value": "A"},
                ],
            },
        ),
        (
            "dialogue",
            {
                "dialogue": {
                    "turns": [
                        {"role": "user", "text": "Q"},
                        {"role": "assistant", "text": "A"},
                    ]
                }
            },
        ),
        ("instruction", {"instruction": "Q", "input": "", "output": "A"}),
        ("instruction", {"output": "A", "instruction": "Q", "system": None}),
        ("completion", {"prompt": "Q", "completion": "A", "meta": {"output": ["x"]}}),
        ("response", {"prompt": "Q", "response": "A"}),
        ("question", {"question": "Q", "answer": "A"}),
    ]
    converted = convert_records(spark, [record for _, record in cases])
    assert [(row.layout, list(map(tuple, row.turns))) for row in converted] == [
        (name, EXCHANGE) for name, _ in cases
    ]


def test_handles_optional_concatenated_and_null_fields(spark):
    full_record = {"system": "S", "instruction": "Do", "input": "this", "output": 42}
    record_with_nulls = {
        "messages": [{"role": None, "content": "Q"}, {"role": "assistant"}, None]
    }
    assert [
        list(map(tuple, row.turns))
        for row in convert_records(spark, [full_record, record_with_nulls])
    ] == [
        [("system", "S"), ("user", "Do\n\nthis"), ("assistant", "42")],
        [("", "Q"), ("assistant", ""), ("", "")],
    ]


def test_extracts_text_from_multipart_content(spark):
    parts = [
        {"type": "text", "text": "Look"},
        {"type": "image", "file": "a.png"},
        {"type": "text", "text": "here"},
    ]
    prompt = {"role": "user", "content": parts}
    records = [
        {"messages": [prompt, {"role": "assistant", "content": answer}]}
        for answer in ("A", [{"text": "A"}])
    ]
    converted = [
        (row.layout, row.turns and list(map(tuple, row.turns)))
        for row in convert_records(spark, records)
    ]
    assert (
        converted
        == [("message_parts", [("user", "Look\n\nhere"), ("assistant", "A")])] * 2
    )


def test_fingerprint_depends_on_nested_paths_only(spark):
    same_paths = [
        {"a": [{"b": 1}, {"c": 2}], "d": "x"},
        {"d": None, "a": [{"c": "y", "b": False}]},
    ]
    different_paths = [{"a": {"b": 1, "c": 2}, "d": "x"}, {"a": [{"b": 1}], "d": "x"}]
    different_paths.append({"a": [{"b": 1, "c": {"e": 1}}], "d": "x"})
    fingerprints = [
        row.fingerprint for row in convert_records(spark, same_paths + different_paths)
    ]
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 4


def test_unknown_and_malformed_records_are_kept_with_null_turns(spark):
    converted = convert_records(
        spark,
        [
            None,
            "",
            "{broken",
            "[1]",
            "7",
            {},
            {"prompt": "alone"},
            {"messages": "text"},
        ],
    )
    assert [(row.layout, row.turns) for row in converted] == [(None, None)] * 8


def test_supports_declarative_custom_layout(spark):
    parts = Turn("user", ("ticket.body",)), TurnList(
        "replies", "by.kind", "body", {"agent": "assistant"}
    )
    record = {
        "ticket": {"body": "Q"},
        "replies": [{"by": {"kind": "agent"}, "body": "A"}],
    }
    (row,) = convert_records(spark, [record], layouts=[Layout("ticket", parts)])
    assert list(map(tuple, row.turns)) == EXCHANGE


def test_collect_turns_orders_rows_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "late"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
        (1, 0, None, "Q"),
    ]
    df = create_literal_table(
        spark,
        [*rows, (None,) * 4],
        "conv_id bigint, turn bigint, role string, text string",
    )
    actual = {
        row.conv_id: list(map(tuple, row.turns)) for row in collect_turns(df).collect()
    }
    assert actual == {
        1: [("", "Q"), *(("user", text) for text in ("a", "a", "b", "late"))],
        None: [("", "")],
    }


def test_adversarial_texts_and_roles_round_trip(spark):
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        "<",
        "|",
        "<|",
        "\\",
        "n",
        "<|n",
        "<|\\",
        "\n",
        "assistant",
        "é😀",
        " ",
    ]
    rng = random.Random(0)

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [
            (rng.choice(["assistant", random_text()]), random_text())
            for _ in range(n % 6)
        ]
        for n in range(400)
    ]
    chats.append([("assistant", "long é " * 100)] * 3000)
    formatted_df = format_chats(create_conversations_df(spark, chats))
    text_col = col("formatted")
    parsed_cols = {
        "parsed": parse_turns(text_col),
        "masked": extract_span_texts(text_col, col("loss_spans")),
    }
    for turns, row in zip(
        chats, formatted_df.withColumns(parsed_cols).collect(), strict=True
    ):
        assistant_texts = [text for role, text in turns if role == "assistant"]
        assert list(map(tuple, row.parsed)) == turns and row.masked == assistant_texts
        assert (
            row.formatted.count("<|im_start|>")
            == row.formatted.count("<|im_end|>")
            == len(turns)
        )
        span_texts = [
            row.formatted[span.start : span.start + span.length]
            for span in row.loss_spans
        ]
        assert span_texts == [text.replace("<|", "<|\\") for text in assistant_texts]


def test_loss_mask_covers_all_assistant_turns_in_long_conversation(spark):
    role_expr = "if(id % 2 = 0, 'user', 'assistant') AS role"
    turns_df = spark.range(100_000).selectExpr(
        "1 AS conv_id", "id AS turn", role_expr, "concat('é ', id) AS text"
    )
    audit_row = format_chats(collect_turns(turns_df)).select(*audit_columns()).first()
    assistant_text = "".join(f"é {turn}" for turn in range(1, 100_000, 2))
    assert (audit_row.n_turns, audit_row.loss_sha256) == (
        100_000,
        sha256(assistant_text.encode()).hexdigest(),
    )


def test_handles_nulls_and_empty_input(spark):
    rows = format_chats(
        create_conversations_df(spark, [None, [], [(None, "Q"), ("assistant", None)]])
    ).collect()
    expected_text = "<|im_start|>\nQ<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    assert [row.formatted for row in rows] == [None, "", expected_text]
    assert [row.loss_spans and list(map(tuple, row.loss_spans)) for row in rows] == [
        None,
        [],
        [(47, 0, 47, 0)],
    ]
    assert (
        convert_records(spark, [])
        == format_chats(create_conversations_df(spark, [])).collect()
        == []
    )


def test_pipeline_preserves_colliding_columns_and_avoids_python_udfs_and_shuffles(
    spark,
):
    record = to_json(
        struct(lit("Q").alias("prompt"), col("id").cast("string").alias("completion"))
    )
    colliding_cols = ["parsed", "paths", "selector", "parts"]
    df = spark.range(1).select(
        record.alias("record"),
        *(lit("mine").alias(name) for name in [*colliding_cols, "turns"]),
    )
    result_df = format_chats(normalize_turns(df)).select(
        *colliding_cols, *audit_columns()
    )
    digests = [sha256(text).hexdigest() for text in (b"user\nQ\nassistant\n0\n", b"0")]
    assert tuple(result_df.collect()[0]) == (
        *["mine"] * 4,
        2,
        digests[0],
        1,
        digests[1],
        63,
    )
    assert not re.search("Python|Pandas|Arrow|Exchange", executed_plan(result_df))
