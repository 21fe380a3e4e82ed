"""Recover payments from concatenated, array-wrapped or double-encoded JSON messages."""

from __future__ import annotations

import contextlib
import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.config import RuleConfig
from cardwatch.operators import messages, rules
from cardwatch.operators.joins import prefilter_by_batch_keys
from cardwatch.sources.folders import materialize
from cardwatch.sources.versioned import append_missing_rows, publish

MESSAGE_KEY = ("source", "msg_offset")
RECOVERED_KEY = ("msg_offset", "position")

_WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]*")
_FAULT_BY_FIRST_CHAR = {"[": "wrapped", '"': "double_encoded"}


def extract_json_objects(text: str) -> tuple[str, list[str]]:
    """Return a message's fault type and the original text of each JSON object in it.

    Parses complete objects, arrays and strings from the start of the text, stopping at anything else. Objects are
    extracted recursively from array elements and string contents.
    """
    objects = []
    opening_chars = ""
    pos = _WHITESPACE_PATTERN.match(text).end()
    with contextlib.suppress(ValueError, RecursionError):
        while text.startswith(("{", "[", '"'), pos):
            extracted, end = _read_value(text, pos)
            objects += extracted
            opening_chars, pos = opening_chars[:1] + text[pos], end
    return (
        _FAULT_BY_FIRST_CHAR.get(opening_chars if pos == len(text) else "", "glued"),
        objects,
    )


def _read_value(text: str, pos: int) -> tuple[list[str], int]:
    """Return the objects in the JSON value at `pos` and the next value's start index. Arrays may nest to any depth."""
    decoder = json.JSONDecoder(parse_int=str)
    objects = []
    depth = 0
    while True:
        if text.startswith("[", pos):
            depth = depth + 1
            pos = _WHITESPACE_PATTERN.match(text, pos + 1).end()
            if not text.startswith("]", pos):
                continue
        else:
            value, end = decoder.raw_decode(text, pos)
            if text[pos] in '{"':
                objects += (
                    [text[pos:end]]
                    if isinstance(value, dict)
                    else extract_json_objects(value)[1]
                )
            pos = _WHITESPACE_PATTERN.match(text, end).end()
        while depth and text.startswith("]", pos):
            depth = depth - 1
            pos = _WHITESPACE_PATTERN.match(text, pos + 1).end()
        if not depth:
            return objects, pos
        if not text.startswith(",", pos):
            raise ValueError("an array is not closed")
        pos = _WHITESPACE_PATTERN.match(text, pos + 1).end()


def _extract_json_objects_batch(values: pa.Array) -> pa.Array:
    """Extract objects from an Arrow batch. Decoding can yield lone surrogates, which are invalid UTF-8, so re-escape them."""
    results = (
        extract_json_objects((value or b"").decode(errors="replace"))
        for value in values.to_pylist()
    )
    rows = [
        (fault, [text.encode(errors="backslashreplace") for text in objects])
        for fault, objects in results
    ]
    return pa.array(
        rows, pa.struct({"fault": pa.string(), "objects": pa.list_(pa.string())})
    )


def recover_messages(quarantined: DataFrame) -> DataFrame:
    """Explode quarantined messages into one row per object that the topic's parser accepts, numbered by `position`."""
    extracted = F.arrow_udf(
        _extract_json_objects_batch, "fault string, objects array<string>"
    )(F.col("msg_value").cast("binary"))
    parts = materialize(
        quarantined.withColumn("found", extracted).select(
            *MESSAGE_KEY,
            "msg_ts",
            "found.fault",
            F.posexplode_outer("found.objects").alias("part", "msg_value"),
        )
    )
    passthrough_cols = ("source", "fault", "part", "msg_value")
    parsed_cols = ("transaction_id", "card_id", "transaction_value")
    payments = messages.parse_payments(
        parts.filter("source = 'input'"), "msg_offset", "msg_ts", *passthrough_cols
    )
    scored = messages.decode_scored(
        parts.filter("source = 'scored'"), *passthrough_cols
    )
    payments, scored = (
        df.select("msg_offset", "msg_ts", *passthrough_cols, *parsed_cols)
        for df in (payments, scored)
    )
    position = (
        F.row_number()
        .over(Window.partitionBy(*MESSAGE_KEY).orderBy("part"))
        .alias("position")
    )
    repaired_value = F.col("msg_value").alias("repaired_value")
    return materialize(
        payments.union(scored).select(
            *MESSAGE_KEY, position, "msg_ts", "fault", *parsed_cols, repaired_value
        )
    )


def recover_and_publish(quarantined: DataFrame, output_dir: str) -> DataFrame:
    """Publish and return the recoverable messages. `quarantined` should already be persisted.

    Recovered messages are appended to the `input` and `scored` folder topics under `output_dir`, skipping any
    already present. Unrecoverable messages are published to the `remaining` table.
    """
    recovered = recover_messages(quarantined)
    key = F.when(F.col("source") == "input", F.col("card_id"))
    value = F.col("repaired_value")
    output_messages = recovered.select(
        "source",
        *RECOVERED_KEY,
        "msg_ts",
        key.alias("msg_key"),
        value.alias("msg_value"),
    )
    for source in ("input", "scored"):
        append_missing_rows(
            output_messages.filter(F.col("source") == source).drop("source"),
            f"{output_dir}/{source}",
            RECOVERED_KEY,
        )
    publish(
        quarantined.join(recovered, list(MESSAGE_KEY), "left_anti"),
        f"{output_dir}/remaining",
    )
    return recovered


def corrections(
    raw_messages: DataFrame, config: RuleConfig = RuleConfig()
) -> DataFrame:
    """Return scored records for the recovered payments and for other payments whose detection results they change.

    A recovered payment takes its malformed message's position in the card's history. Only affected cards are rescored.
    """
    recovered_messages = recover_messages(
        messages.get_rejected_payments(raw_messages)
    ).withColumnRenamed("repaired_value", "msg_value")
    recovered_payments = materialize(
        rules.with_key_and_clock(
            messages.parse_payments(recovered_messages, "position")
        )
    )
    valid_payments = rules.with_key_and_clock(
        messages.parse_payments(
            raw_messages.withColumn("position", F.lit(0)), "position"
        )
    )
    affected_payments = materialize(
        prefilter_by_batch_keys(
            valid_payments, recovered_payments, rules.CARD, recovered_payments.count()
        )
    )

    order_cols = (*messages.CLOCK_ORDER, "position")
    detected_types = F.col("detected_types")
    baseline = rules.detect(affected_payments, config, order_cols).select(
        "seq", "position", detected_types.alias("old_types")
    )
    rescored = rules.detect(
        affected_payments.union(recovered_payments), config, order_cols
    ).join(baseline, ["seq", "position"], "left")
    change_type = F.when(F.col("position") > 0, "recovered").otherwise("revised")
    changed = rescored.filter(
        ~detected_types.eqNullSafe(F.col("old_types"))
    ).withColumn("change", change_type)
    return rules.to_scored_records(
        changed, "position", "change", "card_key", "old_types", "arrival_us"
    )


def publish_corrections(
    raw_messages: DataFrame, topic: str, config: RuleConfig = RuleConfig()
) -> DataFrame:
    """Idempotently append the `corrections` to a folder topic as scored messages, and return them."""
    corrected_records = materialize(corrections(raw_messages, config))
    output_messages = messages.encode_scored(
        corrected_records, "position", "detected_types"
    )
    append_missing_rows(output_messages, topic, [*RECOVERED_KEY, "detected_types"])
    return corrected_records
