"""Tests for chat transcript formatting. All chat turns and tool calls are synthetic."""

import json
import random
from graphlib import TopologicalSorter

import pytest
from pyspark.sql import functions as F

from letterlake.llm.chat.arguments import parse_json, schema_violations
from letterlake.llm.chat.transcripts import TOOL_CALLS_TYPE, format_conversations
from letterlake.operators.bounded import create_small_frame
from tests.helpers import get_query_plan
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    column,
    make_documents,
    prose,
    with_conflicting_columns,
)

MESSAGES_SCHEMA = f"conv_id bigint, turn bigint, role string, text string, tool_calls {TOOL_CALLS_TYPE}, tool_call_id string"
SEARCH_TOOL_SCHEMA = {
    "type": "object",
    "required": ["q"],
    "additionalProperties": False,
    "properties": {
        "q": {"type": "string", "minLength": 1, "pattern": "^[a-zé]*$"},
        "n": {"type": ["integer", "null"], "minimum": 1, "exclusiveMaximum": 10},
        "tags": {"type": "array", "maxItems": 2, "items": {"enum": ["a", 1]}},
        "flags": {"type": "object", "additionalProperties": {"type": "boolean"}},
    },
}
TOOL_SCHEMAS = {"search": SEARCH_TOOL_SCHEMA, "anything": {}}


def make_tool_call(call_id, *depends_on, name="anything", arguments="{}") -> dict:
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def make_message(turn, text, *tool_calls, role="assistant", conversation=1) -> tuple:
    return conversation, turn, role, text, list(tool_calls) or None, None


def make_tool_response(turn, call_id, text="done", conversation=1) -> tuple:
    return conversation, turn, "tool", text, None, call_id


def format_and_collect(spark, rows, **options) -> list:
    result_df = format_conversations(
        create_small_frame(spark, rows, MESSAGES_SCHEMA), TOOL_SCHEMAS, **options
    )
    return sorted(result_df.collect(), key=lambda row: (row.conv_id or 0, row.part))


def parse_messages(row) -> list[dict]:
    return json.loads(row.transcript)["messages"]


def test_tool_calls_are_linked_ordered_and_serialised_canonically(spark):
    search_call = make_tool_call(
        "s", name="search", arguments='{ "q": "caf\\u00e9",\n "n": 2.0 }'
    )
    rows = [
        make_tool_response(3, "s", "found"),
        make_message(4, "Here."),
        make_tool_response(2, "r"),
        make_message(1, "Wait.", make_tool_call("r", "s"), search_call),
    ]
    (result,) = format_and_collect(
        spark, [*rows, make_message(0, 'Find "it"', role="user"), *rows]
    )
    expected = [
        {"role": "user", "content": 'Find "it"'},
        {
            "role": "assistant",
            "content": "Wait.",
            "tool_calls": [
                {"id": "s", "name": "search", "arguments": {"q": "café", "n": 2}}
            ],
        },
        {"role": "tool", "content": "found", "tool_call_id": "s"},
        {
            "role": "assistant",
            "tool_calls": [{"id": "r", "name": "anything", "arguments": {}}],
        },
        {"role": "tool", "content": "done", "tool_call_id": "r"},
        {"role": "assistant", "content": "Here."},
    ]
    canonical_json = json.dumps(
        {"messages": expected},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    assert tuple(result) == (1, 0, canonical_json, 6, 2, [], True)


def test_random_dependency_graphs_are_ordered_by_topological_level(spark, many_slices):
    rng, rows, expected = random.Random(6), [], []
    for conversation in range(1, 40):
        call_ids = [f"c{i}" for i in range(rng.randint(1, 9))]
        dependencies = {
            call_id: rng.sample(call_ids[:i], rng.randint(0, min(i, 2)))
            for i, call_id in enumerate(call_ids)
        }
        rng.shuffle(call_ids)
        rows.append(
            make_message(
                5,
                None,
                *[
                    make_tool_call(call_id, *dependencies[call_id])
                    for call_id in call_ids
                ],
                conversation=conversation,
            )
        )
        rows += [
            make_tool_response(rng.randrange(12), call_id, conversation=conversation)
            for call_id in call_ids
        ]
        sorter = TopologicalSorter(dependencies)
        order = []
        sorter.prepare()
        while ready_ids := sorted(sorter.get_ready(), key=call_ids.index):
            order += [ready_ids, *ready_ids]
            sorter.done(*ready_ids)
        expected.append(order)

    results = format_and_collect(spark, rows)
    assert all(row.valid for row in results)
    assert expected == [
        [
            message.get("tool_call_id")
            or [call["id"] for call in message["tool_calls"]]
            for message in parse_messages(row)
        ]
        for row in results
    ]


def test_reports_issues_without_dropping_calls_or_responses(spark):
    rows = [
        make_message(
            0,
            None,
            make_tool_call("a", name="nothing"),
            make_tool_call("b", arguments='{"cut'),
            make_tool_call(None),
            make_tool_call("c", "later", "a"),
        ),
        make_message(
            1,
            None,
            make_tool_call("x", "y"),
            make_tool_call("y", "x"),
            make_tool_call("a"),
            make_tool_call("later", "c", name="search"),
        ),
        *[
            make_tool_response(2, call_id)
            for call_id in ("a", "b", "c", "x", "later", "ghost")
        ],
        make_tool_response(3, "a", "again"),
    ]
    (result,) = format_and_collect(spark, rows)
    assert [tuple(issue) for issue in result.issues] == [
        *[
            (0, None, "missing_id"),
            (0, "a", "unknown_tool"),
            (0, "b", "invalid_json"),
            (0, "c", "unmet_dependency"),
        ],
        *[
            (1, "a", "duplicate_id"),
            (1, "later", "$: required q"),
            (1, "x", "dependency_cycle"),
        ],
        *[
            (1, "y", "dependency_cycle"),
            (1, "y", "no_result"),
            (2, "ghost", "orphan_result"),
        ],
        (3, "a", "duplicate_result"),
    ]
    assert (result.n_calls, result.valid, result.transcript.count("tool_call_id")) == (
        8,
        False,
        7,
    )
    assert parse_messages(result)[0]["tool_calls"][1]["arguments"] == '{"cut'


def test_validates_json_schema_keywords(spark):
    cases = {
        '{"q": "a", "n": null, "tags": ["a", 1.0], "flags": {"x": true}}': [],
        '{"q": "a", "n": 9e0}': [],
        "[]": ["$: type"],
        '{"Q": 1}': ["$: required q", "$: additionalProperties"],
        '{"q": null, "n": "1"}': ["$.q: type", "$.n: type"],
        '{"q": "", "n": 0.5}': ["$.q: minLength", "$.n: type", "$.n: minimum"],
        '{"q": "A", "n": 10}': ["$.q: pattern", "$.n: exclusiveMaximum"],
        '{"q": "a", "tags": ["1", {}, 1]}': ["$.tags: maxItems", "$.tags[*]: enum"],
        '{"q": "a", "flags": {"x": 1}}': ["$.flags.*: type"],
    }
    validated_df = make_documents(spark, list(cases)).withColumn(
        "found", schema_violations(parse_json(F.col("text")), SEARCH_TOOL_SCHEMA)
    )
    assert column(validated_df, "found") == list(cases.values())
    with pytest.raises(ValueError, match="oneOf"):
        schema_violations(F.col("text"), {"properties": {"a": {"oneOf": []}}})


def test_parse_json_requires_exactly_one_valid_value(spark):
    invalid_inputs = [None, "", "{} x", "{}{}", '{},"x"]', '{"a":1,"a":2}', "{'a':1}"]
    parsed_df = make_documents(spark, [*invalid_inputs, " {} "]).withColumn(
        "parsed", F.to_json(parse_json(F.col("text")))
    )
    assert column(parsed_df, "parsed") == [*[None] * len(invalid_inputs), "{}"]


def test_splits_large_conversation_into_bounded_parts(spark, many_slices, monkeypatch):
    monkeypatch.setattr(
        type(spark.range(0)),
        "rdd",
        property(lambda _: pytest.fail("left the DataFrame API")),
    )
    rows = [
        make_message(turn, f"m{turn}", make_tool_call(f"c{turn}"))
        for turn in range(450)
    ]
    rows += [make_tool_response(1_000 + turn, f"c{turn}") for turn in range(450)]
    tied_rows = [
        make_message(None, f"m{i}", make_tool_call("reused"), conversation=None)
        for i in range(700)
    ]
    results = format_and_collect(
        spark,
        [*rows, *rows[:50], *tied_rows, make_message(0, "short", conversation=2)],
        max_part_messages=100,
    )
    assert [(row.conv_id, row.part, row.n_messages) for row in results] == [
        *[(None, part, 100) for part in range(7)],
        *[(1, part, 200) for part in range(4)],
        *[(1, 4, 100), (2, 0, 1)],
    ]
    contents = [
        message["content"]
        for row in results
        if row.conv_id == 1
        for message in parse_messages(row)
    ]
    assert contents == [text for turn in range(450) for text in (f"m{turn}", "done")]
    assert (
        sum(issue.problem == "duplicate_id" for row in results for issue in row.issues)
        == 699
    )


def test_preserves_nulls_ties_and_long_texts_in_deterministic_order(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1, 100_000)]
    rows = [
        make_message(None, "last", None, role=None),
        *[make_message(1, text) for text in texts],
        make_message(0, "first"),
    ]
    (result,) = format_and_collect(spark, rows)
    assert [result] == format_and_collect(spark, rows[::-1])
    first, *tied_messages, last = parse_messages(result)
    assert (first["content"], last) == ("first", {"content": "last"})
    assert {message.get("content") for message in tied_messages} == set(texts)


def test_handles_plain_logs_empty_input_and_conflicting_columns_without_python_udfs(
    spark,
):
    assert format_and_collect(spark, []) == []
    plain_log_df = create_small_frame(
        spark, [(1, 0, "user", "hi")], "conv_id int, turn int, role string, text string"
    )
    result_df = format_conversations(
        with_conflicting_columns(plain_log_df, "part", "content", "calls", "logged"), {}
    )
    assert [row.transcript for row in result_df.collect()] == [
        '{"messages":[{"content":"hi","role":"user"}]}'
    ]
    assert "Python" not in get_query_plan(result_df)
