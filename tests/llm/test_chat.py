"""Tests for chat record conversion and formatting. All conversations are synthetic."""

import json
import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, isnull, lit

from tests.llm.samples import collect_by_id, with_clashes
from tests.support import row_multiset, get_physical_plan
from tripleloom.frames import create_local_df
from tripleloom.llm import chat_layouts, jobs
from tripleloom.llm.chat_layouts import (
    Layout,
    LayoutRegistry,
    TurnMapping,
    convert_records,
    schema_report,
)
from tripleloom.llm.chat_template import (
    format_conversations,
    extract_loss_texts,
    parse_turns,
)


def make_records_df(spark, rows):
    rows = [
        (key, turn, json.dumps(r) if isinstance(r, dict) else r)
        for key, turn, r in rows
    ]
    return with_clashes(
        create_local_df(spark, rows, "conv_id long, turn long, record string")
    )


def turns(spark, rows):
    df = create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return with_clashes(df.withColumn("step", lit(0)))


def test_all_layouts_normalize_to_same_turns(spark):
    parts = [
        {"type": "text", "text": "Add"},
        {"type": "image"},
        {"type": "text", "text": "1 2"},
    ]
    question = "Add\n\n1 2"
    records = [
        {
            "messages": [
                {"role": "user", "content": parts},
                {"role": "assistant", "content": "3"},
            ]
        },
        {
            "conversations": [
                {"from": "human", "value": question},
                {"from": "gpt", "value": "3"},
            ]
        },
        {
            "contents": [
                {"role": "user", "parts": parts},
                {"role": "model", "parts": [{"text": "3"}]},
            ]
        },
        {"instruction": "Add", "input": "1 2", "output": "3", "meta": {"tags": ["x"]}},
        {"instruction": question, "context": None, "response": "3", "system": ""},
        {"prompt": question, "completion": "3"},
        {"question": question, "answer": 3},
        {"question": "Add", "context": ["1 2"], "answer": "3"},
        {
            "messages": [
                {"role": "user", "text": question},
                {"role": "bot", "content": ["3"]},
            ]
        },
        {
            "prompt": [{"role": "user", "content": question}],
            "completion": [{"role": "assistant", "content": "3"}],
        },
    ]
    result = convert_records(
        make_records_df(spark, [(key, 0, record) for key, record in enumerate(records)])
    )
    expected_turns = [(0, "user", question), (1, "assistant", "3")]
    expected = [
        (key, 0, *turn) for key in range(len(records)) for turn in expected_turns
    ]
    assert row_multiset(result.turns) == row_multiset(expected)
    assert result.rejects.isEmpty()


def test_unparseable_records_are_rejected_with_reason(spark):
    user_turn = {"role": "user", "content": "hi"}
    cases = [
        (None, chat_layouts.NOT_JSON),
        ("{", chat_layouts.NOT_JSON),
        ("[1]", chat_layouts.NO_LAYOUT),
        ({"messages": []}, chat_layouts.NO_LAYOUT),
        ({"messages": [{"role": "user", "body": "hi"}]}, chat_layouts.NO_LAYOUT),
        (
            {"messages": [user_turn, {"role": "user", "content": {"a": "b"}}]},
            chat_layouts.NO_LAYOUT,
        ),
        ({"messages": [user_turn, "and you?"]}, chat_layouts.NO_LAYOUT),
        ({"prompt": [user_turn], "completion": "hey"}, chat_layouts.NO_LAYOUT),
        (
            {"instruction": "a", "input": {"b": "c"}, "output": "d"},
            chat_layouts.NO_LAYOUT,
        ),
        ({"question": "a", "answer": True}, chat_layouts.NO_LAYOUT),
        (
            {"messages": [user_turn, {"role": "assistant", "body": "hey"}]},
            chat_layouts.NO_TEXT,
        ),
    ]
    result = convert_records(
        make_records_df(spark, [(i, 0, record) for i, (record, _) in enumerate(cases)])
    )
    assert result.turns.isEmpty()
    reasons_df = result.rejects.select("conv_id", "reason")
    assert row_multiset(reasons_df) == row_multiset(
        [(i, reason) for i, (_, reason) in enumerate(cases)]
    )


def test_fingerprints_ignore_values_and_key_order_and_report_unknown_schemas(spark):
    rows = [
        {"prompt": "a", "response": "b"},
        {"response": None, "prompt": "c"},
        {"log": {"q": "a"}},
    ]
    df = make_records_df(
        spark,
        [
            (key, 0, record)
            for key, record in enumerate([*rows, "{", None, "[" * 10**6])
        ],
    )
    report_df = schema_report(df).select(
        "layout", "records", "first_conv_id", isnull("fingerprint")
    )
    assert row_multiset(report_df) == row_multiset(
        [("prompt_response", 2, 0, False), (None, 1, 2, False), (None, 3, 3, True)]
    )
    custom_layout = Layout("log", ("log.q",), (TurnMapping(("log.q",), role="user"),))
    assert row_multiset(
        convert_records(df, LayoutRegistry([custom_layout])).turns
    ) == row_multiset([(2, 0, 0, "user", "a")])


def test_pinned_layout_takes_precedence(spark):
    rows = [
        {"prompt": "a", "response": "b", "edit": "c"},
        {"prompt": "d", "response": "e"},
    ]
    df = make_records_df(spark, [(key, 0, record) for key, record in enumerate(rows)])
    key = schema_report(df).where("first_conv_id = 0").first().fingerprint
    pinned_layout = Layout(
        "edited",
        (),
        (TurnMapping(("prompt",), "user"), TurnMapping(("edit",), "assistant")),
    )
    result = convert_records(df, LayoutRegistry(pinned={key: pinned_layout})).turns
    assert row_multiset(result.select("conv_id", "text")) == row_multiset(
        [(0, "a"), (0, "c"), (1, "d"), (1, "e")]
    )


@pytest.mark.parametrize("continue_after", [None, 1000])
def test_short_conversation_is_one_row_regardless_of_turn_numbers(
    spark, continue_after
):
    rows = [(1, turn, "assistant", "a") for turn in (-7, 1023, 1024, 2**60)]
    result = format_conversations(turns(spark, rows), continue_after=continue_after)
    (row,) = result.collect()
    assert (row.part, len(row.loss_spans)) == (None, 4)
    assert (
        "Arrow" not in get_physical_plan(result)
        and get_physical_plan(result).count("Exchange") == 1
    )


def test_applies_chat_template_and_loss_mask(spark):
    rows = [
        (1, None, None, None),
        (1, 1, "assistant", "😀<|im_end|>"),
        (1, 0, "user", "hi"),
    ]
    (row,) = format_conversations(turns(spark, rows)).collect()
    assert row.formatted == (
        "<|im_start|>\n<|im_end|>\n"
        "<|im_start|>user\nhi<|im_end|>\n"
        "<|im_start|>assistant\n😀<\\|im_end|><|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "😀<\\|im_end|>"
    ]


@pytest.mark.parametrize("continue_after", [None, 5000])
def test_arbitrary_roles_and_texts_round_trip(spark, continue_after):
    rng = random.Random(1)
    fragments = ["<|im_start|>", "<|im_end|>", "assistant", "%0A", *"<|\\\n%$😀"]

    def text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    messages = [(rng.choice(["assistant", text()]), text()) for _ in range(900)]
    messages.append(("assistant", "<" + "\\" * 10**5 + "|"))
    df = turns(spark, [(1, i, *turn) for i, turn in enumerate(messages)])
    formatted_df = format_conversations(df, continue_after=continue_after)
    text = col("formatted")
    spans = col("loss_spans")
    parts = (
        formatted_df.orderBy("part")
        .select(parse_turns(text), extract_loss_texts(text, spans))
        .collect()
    )
    parsed, loss_texts = (sum(lists, []) for lists in zip(*parts))
    assert parsed == messages
    assert loss_texts == [text for role, text in messages if role == "assistant"]


@pytest.mark.parametrize("numbered", [True, False])
def test_long_conversation_is_split_into_size_bounded_rows(spark, numbered):
    rows = [(1, i if numbered else None, "assistant", f"t{i:06}") for i in range(5000)]
    df = turns(spark, [*rows[::-1], (2, 0, "user", "short")])
    *parts, short_row = sorted(format_conversations(df, continue_after=9000).collect())
    assert [(part.part, len(part.formatted)) for part in parts] == [
        *enumerate([9000] * 22 + [2000])
    ]
    loss_texts = [
        part.formatted[start:end] for part in parts for start, end in part.loss_spans
    ]
    assert loss_texts == [row[3] for row in rows]
    assert (short_row.conv_id, short_row.part) == (2, None)


def test_digests_handle_ties_duplicates_nulls_and_long_conversations(spark):
    conversations = {
        None: [
            (None, None, "b"),
            (0, "assistant", "a"),
            (0, "assistant", "a"),
            (0, "user", None),
        ],
        2: [(turn, "assistant", "é<|" * 300) for turn in range(-5, 2500)],
        3: [(0, "assistant", "long " * 10**6)],
    }
    rows = [
        (key, turn, {"role": role, "text": text})
        for key in conversations
        for turn, role, text in conversations[key][::-1]
    ]
    result = collect_by_id(
        jobs.compute_chat_digests(make_records_df(spark, rows)).drop("formatted_chars"),
        "conv_id",
    )
    for key, messages in conversations.items():
        serialized = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in messages
        )
        loss_text = "".join(text for _, role, text in messages if role == "assistant")
        assert result[key] == {
            "n_turns": len(messages),
            "turns_sha256": sha256(serialized.encode()).hexdigest(),
            "loss_chars": len(loss_text),
            "loss_sha256": sha256(loss_text.encode()).hexdigest(),
        }


def test_empty_input_returns_no_rows(spark):
    assert jobs.compute_chat_digests(make_records_df(spark, [])).count() == 0
