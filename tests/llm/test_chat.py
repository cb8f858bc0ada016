"""Example-based chat layout tests and template round-trip tests. All conversations are synthetic."""

import json
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendwright.llm.chat_layouts import (
    TURNS_SCHEMA,
    Layout,
    TurnSpec,
    normalize_chat_records,
    field_paths,
    fingerprint,
)
from spendwright.llm.chat_template import ChatTemplate, format_chats, parse_chats
from spendwright.llm.queries import chat_digests
from tests.builders import make_df
from tests.llm.corpora import index_by_id

RECORD_SCHEMA = "conv_id long, record string"
EXCHANGE = [("user", "Hi"), ("assistant", "Yo")]
SPECIAL_TOKENS = ["<s>", "</s>", "<|", "|>", "[INST]", "[/INST]"]
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*SPECIAL_TOKENS, *"<|>/s\\\n é😀", "assistant"])
).map("".join)


def test_fingerprint_depends_only_on_field_paths():
    paths = field_paths({"b": [{"x": 1}, {"y": None}], "a": {"c": "text"}})
    assert paths == {"a", "a.c", "b", "b[]", "b[].x", "b[].y"}
    equivalent_paths = field_paths({"a": {"c": 0}, "b": [{"y": "", "x": ""}]})
    assert (
        fingerprint(paths)
        == fingerprint(equivalent_paths)
        != fingerprint(paths - {"b[].y"})
    )


def test_all_layouts_normalize_to_same_turns(spark):
    multipart_messages = [
        {"role": role, "content": [{"text": c} for c in text]}
        for role, text in EXCHANGE
    ]
    speakers = [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Yo"}]
    records = {
        "message parts": {"messages": multipart_messages},
        "messages": {
            "id": 1,
            "messages": [{"role": r, "content": t} for r, t in EXCHANGE],
        },
        "speakers": {"conversations": speakers},
        "exchanges": {"history": [{"prompt": "Hi", "response": "Yo"}], "system": None},
        "instruction": {"instruction": "Hi", "input": "", "output": "Yo"},
        "prompt": {"completion": "Yo", "prompt": "Hi"},
        "question": {"question": "Hi", "answer": "Yo"},
    }
    df = make_df(spark, RECORD_SCHEMA, enumerate(map(json.dumps, records.values())))
    actual = index_by_id(normalize_chat_records(df), "layout", "turns")
    assert actual == {conv_id: (name, EXCHANGE) for conv_id, name in enumerate(records)}


def test_normalize_handles_malformed_records_and_pinned_layouts(spark):
    records = [
        None,
        "{cut off",
        '{"other": 1}',
        '{"say": {"it": "Hi"}}',
        '{"system": "Be brief", "instruction": "Add", "input": "1 2", "output": 3}',
        '{"messages": [{"role": null}, null, {"role": "x", "content": "\\ud800"}]}',
    ]
    pinned = {
        fingerprint({"say", "say.it"}): Layout(
            "own", [], [TurnSpec(["say.it"], "user")]
        )
    }
    df = make_df(spark, RECORD_SCHEMA, enumerate(records)).selectExpr(
        "*", "1 AS text", "2 AS turns"
    )
    actual = normalize_chat_records(df, pinned=pinned).selectExpr(
        "*", "isnull(fingerprint) AS unread"
    )
    assert index_by_id(actual, "unread", "turns") == {
        0: (True, None),
        1: (True, None),
        2: (False, None),
        3: (False, [("user", "Hi")]),
        4: (
            False,
            [("system", "Be brief"), ("user", "Add\n\n1 2"), ("assistant", "3")],
        ),
        5: (False, [("", ""), ("x", "?")]),
    }
    assert (
        normalize_chat_records(
            make_df(spark, RECORD_SCHEMA, [(None, records[4])] * 2)
        ).count()
        == 2
    )


@settings(max_examples=500, database=None, deadline=None)
@given(
    st.lists(
        st.tuples(st.just("assistant") | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4
    )
)
def test_escaping_prevents_turn_injection(turns):
    template = ChatTemplate()
    text, spans = template.render(turns)
    assert template.parse(text) == turns
    assert (text.count("</s>"), text.count("<s>"), text.count("[INST]")) == (
        len(turns),
        0,
        0,
    )
    loss_texts = [template.unescape(text[start:stop]) for start, stop in spans]
    assert loss_texts == [content for role, content in turns if role == "assistant"]


def test_format_and_parse_chats_round_trip(spark):
    long_turns = [("assistant", "😀</s>" * 100_000)] * 3
    chats = [(1, EXCHANGE), (2, None), (3, []), (4, [(None, None)]), (5, long_turns)]
    df = make_df(spark, f"conv_id long, turns {TURNS_SCHEMA}", chats)
    formatted = format_chats(df.selectExpr("*", "0 AS text"))
    assert index_by_id(formatted.filter("conv_id < 4"), "text", "loss_spans") == {
        1: ("<|user|>\nHi</s>\n<|assistant|>\nYo</s>\n", [(30, 32)]),
        2: (None, None),
        3: ("", []),
    }
    assert index_by_id(parse_chats(formatted), "turns", "loss_text") == {
        1: (EXCHANGE, "Yo"),
        2: (None, None),
        3: ([], ""),
        4: ([("", "")], ""),
        5: (long_turns, long_turns[0][1] * 3),
    }


def test_split_and_unsplit_conversations_have_same_digests(spark):
    turns = [
        (role, f"{text} {number}") for number in range(1500) for role, text in EXCHANGE
    ]

    def to_json_record(chunk: list[tuple]) -> str:
        return json.dumps(
            {"messages": [{"role": role, "content": text} for role, text in chunk]}
        )

    parts = [
        (1, offset, to_json_record(turns[offset : offset + 2]))
        for offset in reversed(range(0, len(turns), 2))
    ]
    parts += [(1, 7, None), (None, 0, to_json_record(turns))]
    actual = chat_digests(
        make_df(spark, "conv_id long, part long, record string", parts)
    )
    conversation_bytes = "".join(f"{role}\n{text}\n" for role, text in turns).encode()
    loss_bytes = "".join(text for _, text in turns[1::2]).encode()
    rendered_length = len(ChatTemplate().render(turns)[0])
    expected = (
        3000,
        sha256(conversation_bytes).hexdigest(),
        len(loss_bytes),
        sha256(loss_bytes).hexdigest(),
        rendered_length,
    )
    assert index_by_id(actual, *actual.columns[1:]) == {1: expected, None: expected}


def test_template_rejects_unescapable_special_tokens():
    with pytest.raises(ValueError, match="two or more"):
        ChatTemplate(end="#")
