"""Tests for tool call formatting, using synthetic conversations and hand-written expected records."""

import json

import pytest
from pyspark.sql.functions import col, parse_json

from cohort_audit.llm.tool_calls import matches_schema, format_conversations
from cohort_audit.runtime import create_literal_df
from tests.llm.corpus import with_clashing_columns

MESSAGES_SCHEMA = """conv_id bigint, turn bigint, role string, text string, tool_call_id string,
    tool_calls array<struct<id string, name string, arguments string, depends_on array<string>>>"""
ORDER_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "item": {"type": "string"},
        "count": {"type": "integer", "minimum": 1, "maximum": 9},
        "size": {"enum": ["small", 2, None]},
        "extras": {
            "type": "array",
            "items": {
                "type": ["object", "null"],
                "additionalProperties": {"type": "number"},
            },
        },
    },
    "required": ["item"],
    "additionalProperties": False,
}
TOOL_SCHEMAS = {"order": ORDER_TOOL_SCHEMA, "any": {}}


def make_tool_call(call_id, *dependencies, name="any", arguments="{}"):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(dependencies) or None,
    }


def make_tool_call_message(turn, *calls):
    return turn, "assistant", None, None, list(calls)


def make_tool_result_message(turn, call_id, text="done"):
    return turn, "tool", text, call_id, None


def make_text_message(turn, text, role="user"):
    return turn, role, text, None, None


def collect_formatted_conversations(spark, conversations, **options):
    rows = [
        (conv_id, *message)
        for conv_id, messages in conversations.items()
        for message in messages
    ]
    messages_df = with_clashing_columns(
        create_literal_df(spark, rows[::-1], MESSAGES_SCHEMA).repartition(3),
        "message",
        "link",
        "json",
    )
    return sorted(
        format_conversations(messages_df, TOOL_SCHEMAS, **options).collect(),
        key=lambda row: (row[0] or 0, row.part),
    )


def test_validates_arguments_against_nested_schema(spark):
    valid = [{}, {"count": 9}, {"count": 2.0}, {"size": 2}, {"size": None}]
    valid += [{"extras": [{"x": 1.5}, None]}, {"extras": []}]
    invalid = [
        {"item": 1},
        {"item": None},
        {"count": 0},
        {"count": 10},
        {"count": 1.5},
        {"count": "2"},
        {"size": "2"},
    ]
    invalid += [
        {"extras": {}},
        {"extras": [1]},
        {"extras": [{"x": "y"}]},
        {"Item": "tea"},
    ]
    expected = {
        json.dumps({"item": "tea"} | override): override in valid
        for override in valid + invalid
    }
    expected |= dict.fromkeys(["{}", "[]", "null", '"item"'], False)
    arguments_df = create_literal_df(
        spark, [(text,) for text in expected], "text string"
    )
    assert (
        dict(
            arguments_df.select(
                "text", matches_schema(parse_json("text"), ORDER_TOOL_SCHEMA)
            ).collect()
        )
        == expected
    )
    with pytest.raises(ValueError, match="oneOf"):
        matches_schema(col("text"), {"oneOf": []})


def test_sorts_calls_by_dependency_and_attaches_results(spark):
    arguments = ' { "item": "thé", "extras": [ {"z": 1, "a": 2} ] } '
    order_call = make_tool_call("a", name="order", arguments=arguments)
    calls = [
        make_tool_call("d", "c", "b"),
        make_tool_call("c", "a"),
        make_tool_call("b", "a", "early"),
        order_call,
    ]
    results = [
        make_tool_result_message(9 - index, name, f"of {name}")
        for index, name in enumerate("abcd")
    ]
    initial_messages = [
        make_text_message(0, 'say "hi"\n'),
        make_tool_call_message(1, make_tool_call("early")),
        make_tool_result_message(2, "early", None),
    ]
    (record,) = collect_formatted_conversations(
        spark,
        {
            1: [
                *initial_messages,
                *initial_messages,
                make_tool_call_message(3, *calls),
                *results,
            ]
        },
    )

    def make_expected_call(name, *dependencies):
        return {
            "arguments": {},
            "depends_on": list(dependencies),
            "id": name,
            "name": "any",
            "result": f"of {name}",
        }

    expected_order_call = {
        "arguments": json.loads(arguments),
        "id": "a",
        "name": "order",
        "result": "of a",
    }
    expected_messages = [
        {"content": 'say "hi"\n', "role": "user"},
        {
            "role": "assistant",
            "tool_calls": [{"arguments": {}, "id": "early", "name": "any"}],
        },
        {
            "role": "assistant",
            "tool_calls": [
                expected_order_call,
                make_expected_call("c", "a"),
                make_expected_call("b", "a", "early"),
                make_expected_call("d", "b", "c"),
            ],
        },
    ]
    canonical_json = json.dumps(
        {"messages": expected_messages},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    assert record == (1, 0, 3, canonical_json, [], True)


def test_reports_all_faults_without_dropping_messages(spark):
    result_message = make_tool_result_message(2, "a")
    cases = [
        (
            ["unknown_tool"],
            [
                make_tool_call_message(1, make_tool_call("a", name="Order")),
                result_message,
            ],
        ),
        (
            ["unknown_tool"],
            [make_tool_call_message(1, make_tool_call("a", name=None)), result_message],
        ),
        (
            ["malformed_arguments"],
            [
                make_tool_call_message(
                    1, make_tool_call("a", arguments='{"x": 1, "x": 2}')
                ),
                result_message,
            ],
        ),
        (
            ["invalid_arguments"],
            [
                make_tool_call_message(1, make_tool_call("a", name="order")),
                result_message,
            ],
        ),
        (["missing_result"], [make_tool_call_message(1, make_tool_call("a"))]),
        (["orphan_result"], [result_message, make_tool_result_message(3, None)]),
        (
            ["duplicate_result"],
            [
                make_tool_call_message(1, make_tool_call("a")),
                make_tool_result_message(3, "a", "again"),
                result_message,
            ],
        ),
        (
            ["early_result"],
            [make_tool_call_message(3, make_tool_call("a")), result_message],
        ),
        (
            ["duplicate_id"],
            [
                make_tool_call_message(1, make_tool_call("a"), make_tool_call("a")),
                result_message,
            ],
        ),
        (
            ["unknown_dependency"],
            [
                make_tool_call_message(1, make_tool_call("a", "never", None)),
                result_message,
            ],
        ),
        (
            ["unknown_dependency"],
            [
                make_tool_call_message(1, make_tool_call("a", "b")),
                result_message,
                make_tool_call_message(3, make_tool_call("b")),
                make_tool_result_message(4, "b"),
            ],
        ),
        (
            ["malformed_arguments", "missing_id", "missing_result", "unknown_tool"],
            [make_tool_call_message(1, None)],
        ),
        (
            ["dependency_cycle", "missing_result"],
            [
                make_tool_call_message(
                    1,
                    make_tool_call("w", "x"),
                    make_tool_call("x", "y"),
                    make_tool_call("y", "x"),
                    make_tool_call("z"),
                )
            ],
        ),
    ]
    records = collect_formatted_conversations(
        spark, {conv_id: messages for conv_id, (_, messages) in enumerate(cases)}
    )
    assert [(row.faults, row.valid) for row in records] == [
        (faults, False) for faults, _ in cases
    ]
    messages = [json.loads(row.json)["messages"] for row in records]
    assert messages[2][0]["tool_calls"][0]["arguments"] == '{"x": 1, "x": 2}'
    orphan_result = {"content": "done", "role": "tool"}
    assert messages[5] == [orphan_result | {"tool_call_id": "a"}, orphan_result]
    assert (messages[6][0]["tool_calls"][0]["result"], messages[6][1]["content"]) == (
        "done",
        "again",
    )
    assert [call["id"] for call in messages[-1][0]["tool_calls"]] == list("zwxy")


def test_splits_long_conversations_and_preserves_edge_case_messages(
    spark, as_on_a_cluster
):
    edge_cases = [
        make_text_message(None, None, None),
        make_text_message(0, ""),
        make_text_message(0, "a" * 1_000_000),
        make_text_message(0, "b"),
        make_tool_call_message(1),
    ]
    edge_case_record, *parts = collect_formatted_conversations(
        spark,
        {
            None: edge_cases,
            1: [make_text_message(turn, str(turn)) for turn in range(1_050)],
        },
        max_messages=100,
    )
    assert [
        message.get("content")
        for message in json.loads(edge_case_record.json)["messages"]
    ] == [message[2] for message in edge_cases]
    assert [(row.part, row.n_messages) for row in parts] == [
        *((part, 100) for part in range(10)),
        (10, 50),
    ]
    assert [
        int(message["content"])
        for row in parts
        for message in json.loads(row.json)["messages"]
    ] == list(range(1_050))


def test_empty_input_returns_no_records(spark):
    assert collect_formatted_conversations(spark, {}) == []
