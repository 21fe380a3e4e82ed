"""Fuzz the decoders against Python's JSON parser with thousands of synthetic and randomly corrupted messages."""

from __future__ import annotations

import json
import math
import random
import re
from collections import Counter

import pytest

from cardwatch.operators import messages
from cardwatch.schemas import PAYMENT_COLUMNS, SCORED_COLUMNS
from tests.builders import make_dataframe, logged, make_message, make_payment
from tests.support import index_by, collect_rows

INVALID = object()
NUMERIC_TEXT = re.compile(
    r" *(nan|inf|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *"
)
SCALARS = (
    None,
    True,
    False,
    0,
    -1,
    10**30,
    0.5,
    1e-300,
    1e300,
    "",
    "x",
    "7",
    " 1.5",
    "1e400",
    "nan",
    'q"\\\n\0ä😀',
)
TYPE_NAMES = {
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}


def any_value(rng: random.Random, depth: int = 0) -> object:
    size, type_draw = rng.randrange(3), rng.random()
    if depth > 2 or type_draw < 0.7:
        return rng.choice(SCALARS)
    items = [any_value(rng, depth + 1) for _ in range(size)]
    return (
        items
        if type_draw < 0.85
        else dict(
            zip(rng.sample(["latitude", "longitude", "", "a.b", "Ä"], size), items)
        )
    )


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(6)
    nested_array = "[" * 990 + "]" * 990
    payloads = [
        f'{{"{name}": {nested_array}}}'
        for name in ("location", "transaction_value", "extra")
    ] + ["[" * 100_000]
    for _ in range(8000):
        row, columns = rng.choice(
            [
                (make_payment(1, 1000), PAYMENT_COLUMNS),
                (logged(1, 1, "id"), SCORED_COLUMNS),
            ]
        )
        body = {
            name: any_value(rng) if rng.random() < 0.15 else row[name]
            for name in columns
        }
        text = json.dumps(
            body, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, None, 1])
        )
        if rng.random() < 0.5:
            position = rng.choice([rng.randrange(len(text)), len(text)])
            text = (
                text[:position]
                + rng.choice(['"', *"{}[],:\\0-.e \t", ""])
                + text[position + rng.randrange(2) :]
            )
        payloads.append(text)
    return payloads


@pytest.fixture(scope="module")
def topic(spark, texts):
    return make_dataframe(
        spark,
        "transaction_messages",
        [make_message(offset, text) for offset, text in enumerate(texts)],
    )


@pytest.fixture(scope="module")
def values(texts) -> list:
    def parse(text: str) -> object:
        try:
            return json.loads(text)
        except (ValueError, RecursionError):
            return INVALID

    return [parse(text) for text in texts]


def coerce_float(value: object, default: float | None) -> float | None:
    is_numeric = (
        isinstance(value, (int, float))
        or isinstance(value, str)
        and NUMERIC_TEXT.fullmatch(value)
    )
    return float(value) if is_numeric else default


def value_if_type_matches(value: object, *allowed_types: type) -> object:
    return value if type(value) in allowed_types else None


def test_parse_payments_matches_python_parser(topic, values):
    valid_rows = index_by("seq", messages.parse_payments(topic))
    rejection_reasons = index_by(
        "msg_offset", messages.get_rejected_payments(topic), "reason"
    )
    assert len(valid_rows) + len(rejection_reasons) == len(values)
    for offset, value in enumerate(values):
        if not isinstance(value, dict):
            assert rejection_reasons[offset] == (
                "invalid_json" if value is INVALID else "not_object"
            )
        elif not isinstance(location := value.get("location") or {}, dict):
            assert rejection_reasons[offset] == "bad_location"
        else:
            row = valid_rows[offset]
            card_id = value.get("card_id")
            producer_ts_ms = coerce_float(value.get("producer_ts_ms"), 0)
            actual = [row["transaction_value"], (row["location"] or {}).get("latitude")]
            expected = [
                coerce_float(value.get("transaction_value"), 0),
                coerce_float(location.get("latitude"), None),
            ]
            assert actual == pytest.approx(expected, abs=0, nan_ok=True)
            assert row["producer_ts_ms"] == (
                math.trunc(producer_ts_ms) if abs(producer_ts_ms) < 2**63 else 0
            )
            assert card_id == (
                row["card_id"]
                if card_id is None or isinstance(card_id, str)
                else json.loads(row["card_id"])
            )


def test_decode_scored_matches_python_parser(topic, values):
    valid_rows = index_by("msg_offset", messages.decode_scored(topic))
    objects = (
        (offset, value)
        for offset, value in enumerate(values)
        if isinstance(value, dict)
    )
    objects_with_id = {
        offset: value
        for offset, value in objects
        if value_if_type_matches(value.get("transaction_id"), str)
    }
    assert (
        set(valid_rows)
        == set(objects_with_id)
        == set(range(len(values)))
        - set(index_by("msg_offset", messages.get_rejected_scored(topic)))
    )
    for offset, value in objects_with_id.items():
        row, rules = valid_rows[offset], value_if_type_matches(
            value.get("detected_types"), list
        )
        assert row["card_id"] == value_if_type_matches(value.get("card_id"), str)
        assert row["anomaly"] == value_if_type_matches(value.get("anomaly"), bool)
        assert row["spending_limit"] == coerce_float(
            value_if_type_matches(value.get("spending_limit"), int, float), None
        )
        assert row["detected_types"] == (
            rules if all(type(rule) is str for rule in rules or []) else None
        )


def test_profile_fields_matches_python_parser(topic, values):
    fields = (
        item for value in values if isinstance(value, dict) for item in value.items()
    )
    expected = Counter(
        (name, TYPE_NAMES.get(type(field_value), "null"))
        for name, field_value in fields
    )
    actual = {
        (row["member"], row["json_type"]): row["messages"]
        for row in collect_rows(messages.profile_fields(topic))
    }
    assert actual == expected
