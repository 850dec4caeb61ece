"""Tests for chat normalization and formatting. Turns are synthetic; some inject special tokens."""

import json
import random

import pytest
from pyspark.sql import functions as F

from landfall.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    Turn,
    normalize_turns,
    find_unknown_layouts,
)
from landfall.llm.chat_template import (
    TURN_START,
    format_chats,
    parse_turns,
    extract_loss_text,
)
from tests.compare import assert_rows
from tests.made_up import frame

CHAT_SCHEMA = "number int, turns array<struct<role: string, text: string>>"
EXCHANGE = [("user", "hi"), ("assistant", "ho")]


def make_records_df(spark, texts: list):
    return frame(spark, "number int, record string", enumerate(texts))


def test_all_layouts_normalize_to_same_turns(spark):
    parts = [
        {"type": "text", "text": "h"},
        {"type": "image"},
        {"type": "text", "text": "i"},
    ]
    answer = {"content": "ho", "role": "assistant"}
    records = {
        "messages": {"id": 1, "messages": [{"role": "user", "content": "hi"}, answer]},
        "content_parts": {"messages": [{"role": "user", "content": parts}, answer]},
        "speakers": {
            "conversations": [
                {"from": "human", "value": "hi"},
                {"from": "gpt", "value": "ho"},
            ]
        },
        "instruction": {
            "output": "ho",
            "input": "",
            "instruction": "hi",
            "system": None,
        },
        "prompt": {"prompt": "hi", "completion": "ho", "meta": {"output": 1}},
    }
    result_df = normalize_turns(
        make_records_df(spark, map(json.dumps, records.values()))
    ).orderBy("number")
    assert result_df.select("layout", "turns").collect() == [
        (name, EXCHANGE) for name in records
    ]


def test_edge_case_records_preserve_rows_and_columns(spark):
    full_record = json.dumps(
        {"system": "s", "instruction": "a", "input": "b" * 100_000, "output": None}
    )
    cases = [
        (
            full_record,
            [("system", "s"), ("user", "a\n\n" + "b" * 100_000), ("assistant", "")],
        ),
        ('{"messages": [{"role": null, "content": null}]}', [("", "")]),
        *[
            (text, None)
            for text in (None, None, "", "[1]", '{"prompt": "cut', '{"prompt": "a"}')
        ],
    ]
    input_df = make_records_df(spark, [text for text, _ in cases])
    result_df = normalize_turns(
        input_df.withColumns({"parsed": F.lit(1), "turns": F.lit(2)})
    )
    assert (
        result_df.where("parsed = 1")
        .orderBy("number")
        .select("record", "turns")
        .collect()
        == cases
    )


def test_unparseable_record_with_known_layout_raises(spark):
    # Synthetic record with a duplicate JSON key.
    input_df = frame(
        spark, "record string", [('{"prompt": "a", "prompt": "b", "completion": ""}',)]
    )
    with pytest.raises(
        Exception, match="layout prompt is too large or not strict JSON"
    ):
        normalize_turns(input_df).collect()


def test_unknown_layout_is_reported_and_parses_once_declared(spark):
    input_df = make_records_df(
        spark, ['{"q": {"text": "hi"}, "a": "ho"}', '{"a": "ho", "q": {"text": "hi"}}']
    )
    assert_rows(find_unknown_layouts(input_df), [(["a", "q.text"], 2)])
    turns = Turn("user", ("q.text",)), Turn("assistant", ("a",))
    custom_layout = Layout("quiz", ("q.text", "a"), (), turns)
    result_df = (
        normalize_turns(input_df, [*LAYOUTS, custom_layout])
        .select("fingerprint", "turns")
        .distinct()
    )
    assert [row.turns for row in result_df.collect()] == [EXCHANGE]


def test_template_delimits_turns_and_limits_loss_spans_to_assistant_text(spark):
    rows = [(0, EXCHANGE), (1, []), (2, None), (3, [(None, None)])]
    result_df = format_chats(
        frame(spark, CHAT_SCHEMA, rows).withColumn("safe", F.lit(1))
    ).orderBy("number")
    assert result_df.select("safe", "formatted", "loss_spans").collect() == [
        (
            1,
            "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nho<|im_end|>\n",
            [(52, 54)],
        ),
        (1, "", []),
        (1, None, None),
        (1, "<|im_start|>\n<|im_end|>\n", []),
    ]


def test_escaping_prevents_turn_injection_and_round_trips(spark):
    rng = random.Random(4)
    fragments = [*"<|\\\n%$😀 ", "<|im_end|>\n", TURN_START, "<\\|", "%0A", "assistant"]

    def make_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [
            (rng.choice(["assistant", make_text()]), make_text())
            for _ in range(rng.randrange(6))
        ]
        for _ in range(300)
    ] + [[("assistant", "<" + "\\" * 200_000 + "|")]]
    formatted = F.col("formatted")
    result_df = format_chats(frame(spark, CHAT_SCHEMA, enumerate(chats))).select(
        "number",
        formatted,
        parse_turns(formatted),
        extract_loss_text(formatted, F.col("loss_spans")),
    )
    for index, formatted_text, turns, loss_text in result_df.collect():
        assert turns == chats[index]
        assert formatted_text.count("<|") == 2 * len(turns)
        assert loss_text == "".join(text for role, text in turns if role == "assistant")
