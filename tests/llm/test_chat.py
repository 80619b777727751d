"""Tests for chat parsing and formatting. All conversations are synthetic."""

from __future__ import annotations

import json
import random
import re

import pytest
from pyspark.sql.functions import col

from hearthlake.llm import chat
from hearthlake.llm.chat_layouts import (
    COMMON_LAYOUTS,
    TURNS_SCHEMA,
    Layout,
    MessageList,
    SingleTurn,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    generate_text,
    table,
    with_conflicting_columns,
)

EXCHANGE = [("user", "q"), ("assistant", "a")]
RECORDS = [
    ({"prompt": "q", "completion": "a"}, "prompt_completion", EXCHANGE),
    (
        {"completion": "a", "meta": {"prompt": [1]}, "prompt": "q"},
        "prompt_completion",
        EXCHANGE,
    ),
    (
        {"system": "s", "prompt": "q", "response": "a"},
        "prompt_response",
        [("system", "s"), *EXCHANGE],
    ),
    (
        {"system": None, "question": 12, "answer": None},
        "question_answer",
        [("user", "12"), ("assistant", "")],
    ),
    ({"instruction": "q", "input": "", "output": "a"}, "instruction", EXCHANGE),
    (
        {"instruction": "q", "context": "c", "response": "a"},
        "with_context",
        [("user", "q\n\nc"), EXCHANGE[1]],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "q"},
                {"from": "gpt", "value": "a"},
            ]
        },
        "speakers",
        EXCHANGE,
    ),
    (
        {"prompt": "q", "messages": [{"role": "user", "content": "q"}, {"x": 1}]},
        "messages",
        [EXCHANGE[0], ("", "")],
    ),
    (
        {
            "messages": [
                {"role": "user", "content": [{"text": "q"}, {"text": "r"}]},
                {"role": "bot", "content": "a"},
            ]
        },
        "message_parts",
        [("user", "qr"), EXCHANGE[1]],
    ),
    ({"messages[].role": "user", "messages[].content": "q"}, None, None),
    ({"messages": {"role": "user", "content": "q"}}, None, None),
    ({"prompt": "q"}, None, None),
    ([], None, None),
]


def test_detects_each_layout_by_fingerprint(spark):
    texts = [
        *(json.dumps(record) for record, _, _ in RECORDS),
        None,
        "",
        '{"prompt": "cut off',
    ]
    records_df = with_conflicting_columns(
        table(spark, enumerate(texts), "n long, record string"), "parsed", "layout"
    )
    rows = chat.with_turns(records_df).orderBy("n").collect()
    actual = [(row.layout, row.turns and list(map(tuple, row.turns))) for row in rows]
    assert (
        actual == [(layout, turns) for _, layout, turns in RECORDS] + [(None, None)] * 3
    )
    assert rows[1].field_paths == ["completion", "meta.prompt[]", "prompt"]
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint
    assert rows[0].parsed == "parsed"


def test_supports_custom_layouts_and_rejects_ambiguous_ones(spark):
    record = {"data": {"intro": "s", "log": [{"by": {"kind": "human"}, "said": "q"}]}}
    layout = Layout(
        "log",
        (
            SingleTurn("system", "data.intro"),
            MessageList("data.log", "by.kind", "said"),
        ),
    )
    records_df = table(spark, [(json.dumps(record),)], "record string")
    assert chat.with_turns(records_df, layouts=[layout]).first().turns == [
        ("system", "s"),
        ("user", "q"),
    ]
    with pytest.raises(ValueError, match="told apart"):
        chat.with_turns(
            records_df,
            layouts=[*COMMON_LAYOUTS, Layout("twin", COMMON_LAYOUTS[-1].parts)],
        )


def test_formatting_escapes_turn_delimiters_and_round_trips(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        ">",
        "$1",
        "%",
        "+",
        "\U0001f9ea",
        "assistant",
        chat.TURN_START,
        chat.TURN_END,
    ]

    def fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    chats = [
        [
            (rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
            for _ in range(n % 6)
        ]
        for n in range(300)
    ]
    chats.append(
        [
            ("assistant", text or "")
            for text in [
                *EDGE_CASE_TEXTS,
                generate_text(1, 100_000),
                "<" + "\\" * 50_000 + "|",
            ]
        ]
    )
    df = with_conflicting_columns(
        spark.createDataFrame(
            [(turns,) for turns in chats], f"turns {TURNS_SCHEMA}"
        ).coalesce(1),
        "pieces",
    )
    text_col = col("formatted")
    parsed_cols = {
        "read": chat.parse_turns(text_col),
        "trained": chat.extract_loss_text(text_col, col("loss_spans")),
    }
    for row in chat.with_formatted(df).withColumns(parsed_cols).collect():
        assert row.read == row.turns
        assert row.formatted.count("<|") == 2 * len(row.turns)
        assert row.trained == "".join(
            text for role, text in row.turns if role == "assistant"
        )


def test_formats_rows_in_turn_order_without_python_udfs(spark):
    rows = [
        (1, None, None, None),
        *[(1, 1, "assistant", "é")] * 2,
        (1, 0, "user", "q"),
        (None, 0, "user", "z"),
    ]
    turns_df = with_conflicting_columns(
        table(spark, rows, "conv_id long, turn long, role string, text string"),
        "record",
    )
    formatted_df = chat.with_formatted(
        chat.with_turns(chat.records_from_rows(turns_df)), train_on_end=True
    )
    null_id_row, row = formatted_df.orderBy("conv_id").collect()
    turns = [("user", "q"), ("assistant", "é"), ("assistant", "é"), ("", "")]
    assert row.formatted == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["é<|im_end|>"] * 2
    assert (null_id_row.conv_id, null_id_row.loss_spans) == (None, [])
    assert not re.search(
        "Python|Pandas|InArrow", get_physical_plan(chat.audit_formatted(formatted_df))
    )
    assert (
        chat.with_formatted(
            chat.with_turns(chat.records_from_rows(turns_df.limit(0)))
        ).collect()
        == []
    )


def test_audit_returns_nulls_for_unknown_layout(spark):
    records_df = table(spark, [(1, "{}")], "conv_id long, record string")
    assert tuple(
        chat.audit_formatted(chat.with_formatted(chat.with_turns(records_df))).first()
    ) == (1, *[None] * 5)


def test_loss_masks_are_correct_for_any_turn_count(spark):
    sizes = [1, 2, 3, 4, 5, 8, 9, 17, 1024, 1025, 20_000]
    texts = [f"{turn} <|\U0001f9ea é\n" * (turn % 41) for turn in range(max(sizes))]
    rows = [
        (size, turn, ("user", "assistant")[turn % 2], texts[turn])
        for size in sizes
        for turn in range(size)
    ]
    records_df = chat.records_from_rows(
        table(spark, rows, "conv_id long, turn long, role string, text string")
    )
    formatted_df = chat.with_formatted(
        with_conflicting_columns(chat.with_turns(records_df), "ends")
    )
    loss_text = chat.extract_loss_text(col("formatted"), col("loss_spans"))
    actual = (
        formatted_df.select("conv_id", "formatted", "loss_spans", loss_text, "ends")
        .orderBy("conv_id")
        .collect()
    )
    assert [row.conv_id for row in actual] == sizes
    for size, formatted, spans, text, passthrough in actual:
        responses = texts[1:size:2]
        assert [
            formatted[start : start + length].replace("<\\|", "<|")
            for start, length in spans
        ] == responses
        assert (text, passthrough) == ("".join(responses), "ends")
