"""Tests for recovering payments from malformed messages. All messages are synthetic and deliberately corrupted."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardwatch.operators import messages, repair
from cardwatch.plans import messages as jobs
from tests import brute_force
from tests.builders import (
    as_message,
    make_dataframe,
    make_message,
    make_edge_case_payments,
)

JSON = st.recursive(
    st.none() | st.integers() | st.text("ab "),
    lambda inner: st.lists(inner)
    | st.dictionaries(st.text(), inner)
    | inner.map(json.dumps),
    max_leaves=10,
)


@pytest.mark.parametrize(
    ("text", "fault", "objects"),
    [
        (
            '{"a": 1.50}\n{"b": {"c": 1}} {"cut',
            "glued",
            ['{"a": 1.50}', '{"b": {"c": 1}}'],
        ),
        ('{"a": 1}, {"b": 2}', "glued", ['{"a": 1}']),
        ('1 {"a": 1}', "glued", []),
        (
            ' [{}, [], [1, [{"a": []}]], "{} {}", null] ',
            "wrapped",
            ["{}", '{"a": []}', "{}", "{}"],
        ),
        ("[{}] [{}, {}", "glued", ["{}"]),
        ("[{},]", "glued", []),
        ("[" * 50_000 + "{}" + "]" * 50_000, "wrapped", ["{}"]),
        (json.dumps(json.dumps('{"a": 1} junk')), "double_encoded", ['{"a": 1}']),
        ('"{}" "{}"', "glued", ["{}", "{}"]),
        ("\N{NO-BREAK SPACE}{}", "glued", []),
        ("", "glued", []),
    ],
    ids=range(11),
)
def test_extract_json_objects(text, fault, objects):
    assert repair.extract_json_objects(text) == (fault, objects)


@given(JSON, st.data())
@settings(deadline=None)
def test_extract_json_objects_matches_python_parser_and_ignores_truncated_json(
    value, data
):
    def find_objects(node: object) -> list[dict]:
        if isinstance(node, str) and node.startswith(("{", "[", '"')):
            return find_objects(json.loads(node))
        return (
            sum(map(find_objects, node), [])
            if isinstance(node, list)
            else [node] * isinstance(node, dict)
        )

    text = json.dumps(value, indent=1)
    assert list(map(json.loads, repair.extract_json_objects(text)[1])) == find_objects(
        value
    )
    assert (
        repair.extract_json_objects(text[: data.draw(st.integers(0, len(text) - 1))])[1]
        == []
    )


def test_positions_are_assigned_only_to_objects_accepted_by_topic_decoder(spark):
    text = '[{"transaction_id": "a", "location": "here"}, {"card_id": 7}, "{\\"card_id\\": \\"\\ud800\\"}"]'
    raw_df = make_dataframe(
        spark,
        "transaction_messages",
        [
            make_message(1, text),
            make_message(2, None),
            make_message(3, '{"location": 1}'),
        ],
    )
    recovered_df = repair.recover_messages(
        messages.get_rejected_payments(raw_df).union(
            messages.get_rejected_scored(raw_df)
        )
    )
    actual_df = recovered_df.select(
        "source", "position", "transaction_id", "transaction_value", "repaired_value"
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        ("input", 1, None, 0.0, '{"card_id": 7}'),
        ("input", 2, None, 0.0, '{"card_id": "\\ud800"}'),
        ("scored", 1, "a", None, '{"transaction_id": "a", "location": "here"}'),
    ]


def test_corrections_match_brute_force(spark):
    rows, raw_messages, rows_with_position = (
        make_edge_case_payments(240, seed=5),
        [],
        [],
    )
    for index, row in enumerate(rows):
        message = as_message(row)
        copies = 2 * (index % 8 == 3)
        raw_messages.append(
            message | {"msg_value": message["msg_value"] * max(copies, 1)}
        )
        rows_with_position += [
            (row, position) for position in range(min(copies, 1), copies + 1)
        ]
    old_types = brute_force.evaluate_rules_by_seq(
        [row for row, position in rows_with_position if not position]
    )
    new_types = brute_force.evaluate_rules(row for row, _ in rows_with_position)
    expected = {
        (row["seq"], position): (
            "recovered" if position else "revised",
            old_types.get(row["seq"]),
            detected_types,
        )
        for (row, position), detected_types in zip(rows_with_position, new_types)
        if old_types.get(row["seq"]) != detected_types
    }
    actual = repair.corrections(
        make_dataframe(spark, "transaction_messages", raw_messages)
    ).collect()
    assert {
        (row.seq, row.position): (row.change, row.old_types, row.detected_types)
        for row in actual
    } == expected
    assert len(actual) == len(expected) > 60


def test_repair_and_replay_jobs_recover_same_payments(spark, data_dir):
    columns = ("msg_offset", "position", "transaction_id")
    repaired_df = (
        jobs.repair_quarantined_messages(spark, data_dir)
        .filter("source = 'input'")
        .select(*columns)
    )
    replayed_df = (
        jobs.replay_recovered_payments(spark, data_dir)
        .filter("change = 'recovered'")
        .select(*columns)
    )
    assert set(repaired_df.collect()) == set(replayed_df.collect()) != set()
