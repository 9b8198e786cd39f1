"""Tests for tool-call formatting. All chat turns, tools and calls are synthetic."""

import json
import random

from pyspark.sql import functions as F

from lendlake.llm import jobs
from lendlake.llm.json_schema import find_schema_errors
from lendlake.llm.tool_calls import format_conversations, format_messages
from tests.llm.corpora import with_clashing_columns
from tests.support import make_df, load, rows

LOG_SCHEMA = """
    conv_id long, turn long, role string, text string, call_id string, tool string, arguments string
"""
TRIP_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": ["string", "null"]},
        "days": {"type": "integer", "minimum": 1, "maximum": 30},
        "by": {"enum": ["rail", 2]},
        "stops": {"type": "array", "items": {"type": "object", "required": ["name"]}},
    },
}


def tools(spark):
    records = [
        ("trip", json.dumps(TRIP_SCHEMA)),
        *[("any", None)] * 2,
        ("broken", "{"),
        (None, "{}"),
    ]
    return make_df(spark, "name string, parameters string", records)


def log(spark, records):
    return with_clashing_columns(make_df(spark, LOG_SCHEMA, records).repartition(3))


def text_message(conv_id, turn, role, content):
    return conv_id, turn, role, content, None, None, None


def call(conv_id, turn, call_id, *dependencies, tool="any", arguments=None):
    references = json.dumps({"inputs": [{"$ref": dep_id} for dep_id in dependencies]})
    return conv_id, turn, "assistant", None, call_id, tool, arguments or references


def result(conv_id, turn, call_id, content="done"):
    return conv_id, turn, "tool", content, call_id, None, None


def canonical(value) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_validates_arguments_against_json_schema(spark):
    cases = [
        (
            {"city": "Oslo", "days": 3.0, "by": 2, "stops": [{"name": 1}]},
            TRIP_SCHEMA,
            [],
        ),
        ({"city": None}, TRIP_SCHEMA, []),
        ({}, TRIP_SCHEMA, ["$.city: missing"]),
        ([], TRIP_SCHEMA, ["$: wrong type"]),
        (
            {"city": 5, "days": "3"},
            TRIP_SCHEMA,
            ["$.city: wrong type", "$.days: wrong type"],
        ),
        (
            {"city": "", "days": 0.5},
            TRIP_SCHEMA,
            ["$.days: wrong type", "$.days: too small"],
        ),
        ({"city": "", "days": 31}, TRIP_SCHEMA, ["$.days: too large"]),
        ({"city": "", "days": True}, TRIP_SCHEMA, ["$.days: wrong type"]),
        ({"city": "", "by": "2"}, TRIP_SCHEMA, ["$.by: not among the choices"]),
        ({"city": "", "x": None}, TRIP_SCHEMA, ["$.x: not allowed"]),
        (
            {"city": "", "stops": [{"name": 1}, {}]},
            TRIP_SCHEMA,
            ["$.stops[1].name: missing"],
        ),
        (
            [[[1]]],
            {"items": {"items": {"items": {}}}},
            ["$[0][0][0]: nested too deeply to check"],
        ),
    ]
    records = [(n, *map(json.dumps, case[:2])) for n, case in enumerate(cases)]
    df = make_df(spark, "n int, value string, schema string", records)
    actual = df.select(
        "n", find_schema_errors(F.parse_json("value"), F.parse_json("schema"), 2)
    )
    assert rows(actual) == [(n, errors) for n, (_, _, errors) in enumerate(cases)]


def test_serializes_conversation_as_canonical_json(spark):
    arguments = '{ "stops": [{"z": 1, "name": "Å"}],\n "city": "\\u00c5s" }'
    records = [
        result(1, 9, "c1", "booked"),
        text_message(1, 2, "assistant", 'It\'s "done".\n'),
        call(1, 1, "c1", tool="trip", arguments=arguments),
        text_message(1, 0, " User", "Book a trip"),
        text_message(1, 0, "system", None),
    ]
    tool_call = {"id": "c1", "name": "trip", "arguments": json.loads(arguments)}
    messages = [
        {"role": "system", "content": ""},
        {"role": "user", "content": "Book a trip"},
        {"role": "assistant", "content": "", "tool_calls": [tool_call]},
        {"role": "tool", "content": "booked", "tool_call_id": "c1"},
        {"role": "assistant", "content": 'It\'s "done".\n'},
    ]
    formatted = format_conversations(log(spark, records * 2), tools(spark))
    assert rows(formatted) == [(1, 0, 5, [], canonical({"messages": messages}))]


def test_orders_calls_after_their_dependencies_with_skewed_conversations(cluster):
    rng = random.Random(0)
    records = []
    dependencies = {}
    for conv_id, size in enumerate((160, 12, 12, 8, 4)):
        call_ids = [f"c{n}" for n in rng.sample(range(size), size)]
        for index, call_id in enumerate(call_ids):
            earlier_layers = call_ids[: index // (size // 4) * (size // 4)]
            dependencies[conv_id, call_id] = rng.sample(
                earlier_layers, min(2, len(earlier_layers))
            )
            records.append(
                call(
                    conv_id, rng.randrange(9), call_id, *dependencies[conv_id, call_id]
                )
            )
            records.append(result(conv_id, rng.randrange(9), call_id))
    parts = rows(
        format_conversations(
            log(cluster, records), tools(cluster), messages_per_part=100
        )
    )
    assert [part[:4] for part in parts[:5]] == [
        *((0, part_no, size, []) for part_no, size in enumerate((100, 100, 100, 20))),
        (1, 0, 24, []),
    ]
    messages = [
        (part[0], message)
        for part in parts
        for message in json.loads(part[4])["messages"]
    ]
    completed = set()
    for (conv_id, request), (_, response) in zip(messages[::2], messages[1::2]):
        call_id = request["tool_calls"][0]["id"]
        assert response["tool_call_id"] == call_id
        assert all(
            (conv_id, dep_id) in completed for dep_id in dependencies[conv_id, call_id]
        )
        completed.add((conv_id, call_id))
    assert completed == set(dependencies)


def test_reports_errors_without_dropping_messages(spark):
    cases = {
        "call without result": [call(0, 1, "a"), call(0, 2, None)],
        "result without call": [result(1, 1, "a"), result(1, 2, None)],
        "several results": [
            call(2, 1, "a"),
            result(2, 2, "a"),
            result(2, 3, "a", "again"),
        ],
        "identifier used twice": [call(3, 1, "a"), call(3, 2, "a"), result(3, 3, "a")],
        "unknown tool": [call(4, 1, "a", tool="fly"), result(4, 2, "a")],
        "arguments are not JSON": [
            call(5, 1, "a", arguments="{oops"),
            result(5, 2, "a"),
        ],
        "reference to unknown call": [call(6, 1, "a", "gone"), result(6, 2, "a")],
        "circular reference": [
            *(
                call(7, 1, call_id, dep_id)
                for call_id, dep_id in ("ab", "bc", "ca", "dd", "ea")
            ),
            *(result(7, 2, call_id) for call_id in "abcde"),
        ],
        "unknown role": [
            text_message(8, 1, None, "who"),
            text_message(8, 2, "narrator", "me"),
        ],
        "$.city: missing": [
            call(9, 1, "a", tool="trip", arguments="{}"),
            result(9, 2, "a"),
        ],
        "schema is not JSON": [call(10, 1, "a", tool="broken"), result(10, 2, "a")],
    }
    formatted = format_conversations(log(spark, sum(cases.values(), [])), tools(spark))
    for actual, (error, records) in zip(rows(formatted), cases.items(), strict=True):
        assert actual[2:4] == (len(records), [error])
        assert actual[4] == canonical(json.loads(actual[4]))


def test_handles_null_keys_tied_turns_and_long_messages(spark):
    long_text = "word " * 400_000
    records = [
        text_message(1, None, "user", "last"),
        text_message(1, 5, "user", "b"),
        text_message(1, 5, "user", "a"),
    ]
    records += [
        text_message(1, 6, "assistant", long_text),
        text_message(None, 1, "user", "lost"),
    ]
    formatted = rows(format_messages(log(spark, records), tools(spark).limit(0)))
    assert [(*row[:2], json.loads(row[2])["content"]) for row in formatted] == [
        (1, position, content)
        for position, content in enumerate(["a", "b", long_text, "last"], 1)
    ]


def test_empty_log_returns_no_rows(spark):
    assert rows(format_conversations(log(spark, []), tools(spark))) == []


def test_job_preserves_conversations_without_tool_calls(spark, sample_dir, tmp_path):
    (tmp_path / "conversations.parquet").symlink_to(
        f"{sample_dir}/conversations.parquet"
    )
    tools(spark).write.parquet(str(tmp_path / "tools.parquet"))
    actual = [
        (conv_id, turn, message["role"], message["content"])
        for conv_id, *_, document in rows(jobs.chat_formatting(spark, str(tmp_path)))
        for turn, message in enumerate(json.loads(document)["messages"])
    ]
    assert actual == rows(load(sample_dir, "conversations"))
