"""Tests for message decoding and encoding. All messages are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import json
import math
import time

from pyspark.sql import functions as F

from cardwatch.operators import messages, rules
from cardwatch.plans import messages as jobs
from cardwatch.schemas import PAYMENT_COLUMNS, SCORED_COLUMNS
from cardwatch.sources import topics
from cardwatch.sources.segments import ROWS_SETTING
from cardwatch.sources.tables import load
from tests.builders import (
    as_message,
    at,
    make_dataframe,
    logged,
    make_message,
    make_edge_case_payments,
    payments,
    to_json,
)
from tests.support import assert_same_rows, index_by, collect_rows


def make_messages_df(spark, texts):
    return make_dataframe(
        spark,
        "transaction_messages",
        [make_message(offset, text, 5.9) for offset, text in enumerate(texts)],
    )


def parsed(spark, field: str, json_literals) -> list:
    messages_df = make_messages_df(
        spark, [f'{{"{field}": {text}}}' for text in json_literals]
    )
    values_by_offset = index_by("seq", messages.parse_payments(messages_df), field)
    return [values_by_offset[offset] for offset in range(len(values_by_offset))]


def test_input_messages_are_parsed_or_quarantined_with_reason(spark):
    texts_by_reason = {
        None: [
            "{}",
            " {}\n",
            *(
                f'{{"location": {falsy}}}'
                for falsy in ("null", '""', "0", "0.0", "false", "[]", "{}")
            ),
        ],
        "empty": [None, "", " \t\r\n"],
        "invalid_json": [
            "{bad",
            "{}{}",
            "{} x",
            "{},{}",
            "{}]",
            "{},1]",
            "{'a': 1}",
            '{"a": 1,}',
            "\f",
            '"\t"',
        ],
        "not_object": ["null", "7", "[]", '[{"card_id": "c"}]', '"{}"', "true"],
        "bad_location": [
            f'{{"location": {truthy}}}'
            for truthy in ('"x"', '"0"', '"[]"', "5", "1e-9", "true", "[0]")
        ],
    }
    expected = [reason for reason, texts in texts_by_reason.items() for _ in texts]
    messages_df = make_messages_df(
        spark, [text for texts in texts_by_reason.values() for text in texts]
    )
    rejection_reasons = index_by(
        "msg_offset", messages.get_rejected_payments(messages_df), "reason"
    )
    assert [
        rejection_reasons.get(offset) for offset in range(len(expected))
    ] == expected
    assert sorted(index_by("seq", messages.parse_payments(messages_df))) == list(
        range(len(texts_by_reason[None]))
    )


def test_amounts_are_coerced_or_defaulted(spark):
    numeric = {"12": 12, "1e3": 1000, "true": 1, "false": 0}
    numeric |= {'" 12.5 "': 12.5, '"-.5e1"': -5, '"+5."': 5, '"inf"': math.inf}
    non_numeric = ["null", '"abc"', '"12d"', '"0x10"', '"1,5"', '""', "[1]", "{}"]
    *limits, nan_limit = parsed(
        spark, "spending_limit", [*numeric, *non_numeric, '"nan"']
    )
    assert limits == [*numeric.values(), *[1e12] * len(non_numeric)]
    assert math.isnan(nan_limit)


def test_producer_timestamps_are_truncated_or_default_to_arrival_time(spark):
    cases = {
        "7.9": 7,
        "-7.9": -7,
        '"8.5"': 8,
        "true": 1,
        str(2**53 + 1): 2**53 + 1,
        '"nan"': 5,
        '"inf"': 5,
        "null": 5,
    }
    assert parsed(spark, "producer_ts_ms", cases) == list(cases.values())


def test_non_string_ids_are_serialized_as_json(spark):
    ids = {
        "12": "12",
        "true": "true",
        "[1]": "[1]",
        '"null"': "null",
        "null": None,
        r'"ä\n"': "ä\n",
    }
    assert parsed(spark, "user_id", ids) == list(ids.values())


def test_fast_path_matches_general_parser(spark):
    rows = make_edge_case_payments(200)
    scored = [
        logged(0, 0, "id") | row | {"anomaly": True, "detected_types": ["a", "b"]}
        for row in rows
    ]
    for decode, texts in (
        (messages.parse_payments, [as_message(row)["msg_value"] for row in rows]),
        (
            messages.decode_scored,
            [to_json({name: row[name] for name in SCORED_COLUMNS}) for row in scored],
        ),
    ):
        assert_same_rows(
            decode(make_messages_df(spark, texts)),
            decode(make_messages_df(spark, [f" {text}" for text in texts])),
        )


def test_decode_scored_requires_string_id_and_nulls_only_mistyped_fields(spark):
    bodies = [
        {
            "transaction_id": "a",
            "timestamp": 5.9,
            "anomaly": 1,
            "detected_types": ["x", None],
            "card_id": 7,
        },
        {
            "transaction_id": " ",
            "timestamp": 5,
            "producer_ts_ms": None,
            "transaction_value": "1",
            "spending_limit": 2,
        },
        *({"transaction_id": invalid_id} for invalid_id in (None, "", 5, ["a"])),
        {"Transaction_ID": "a"},
    ]
    messages_df = make_messages_df(spark, map(json.dumps, bodies))
    non_null_fields = {
        offset: {
            name: value
            for name, value in row.items()
            if value is not None and not name.startswith("msg_")
        }
        for offset, row in index_by(
            "msg_offset", messages.decode_scored(messages_df)
        ).items()
    }
    assert non_null_fields == {
        0: {"transaction_id": "a", "producer_ts_ms": 5, "migrated": True},
        1: {"transaction_id": " ", "spending_limit": 2.0, "migrated": False},
    }
    assert index_by(
        "msg_offset", messages.get_rejected_scored(messages_df), "reason"
    ) == dict.fromkeys(range(2, 7), "missing_id")


def test_published_messages_round_trip_and_preserve_order_per_card(
    spark, odd_dir, slicing, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    published = index_by("seq", jobs.publish_keyed(spark, odd_dir))
    archive = collect_rows(
        load(spark, odd_dir, "card_transactions").orderBy("arrival_ts_ms", "seq")
    )
    assert len(published) == len(archive)

    def parse_non_finite(fields: dict) -> dict:
        return {
            name: float(value) if value in ("NaN", "Infinity") else value
            for name, value in fields.items()
        }

    counts = {}
    for row in archive:
        message = published[row["seq"]]
        counts[row["card_id"]] = counts.get(row["card_id"], 0) + 1
        assert (message["msg_key"], message["key_position"]) == (
            row["card_id"],
            counts[row["card_id"]],
        )
        decoded = json.loads(message["msg_value"], object_hook=parse_non_finite)
        assert repr(decoded) == repr({name: row[name] for name in PAYMENT_COLUMNS})


def test_kafka_uri_is_parsed_into_connector_options():
    topic = topics.open_topic(
        "kafka://one:9092,two:9092/transactions?security.protocol=SSL"
    )
    client_options = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.security.protocol": "SSL",
    }
    read_options = {
        "subscribe": "transactions",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    assert topic.source_options(500) == client_options | read_options
    assert topic.sink_options() == client_options | {
        "topic": "transactions",
        "kafka.acks": "all",
    }
    assert topics.open_topic("hdfs://cluster/topic") == topics.FolderTopic(
        "hdfs://cluster/topic"
    )


def test_kafka_records_get_unique_offsets_and_round_trip(spark):
    records = [
        ("ä".encode(), b"{}", "topic", 0, 7, at(1)),
        (None, "€".encode(), "topic", 1, 7, at(1)),
    ]
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = topics.from_kafka(spark.createDataFrame(records, schema))
    assert list(index_by("msg_offset", messages_df, "msg_value").values()) == [
        "{}",
        "€",
    ]
    assert [tuple(row) for row in topics.to_kafka(messages_df).collect()] == [
        record[:2] for record in records
    ]


def test_kafka_writes_use_bounded_batches_and_preserve_order_per_key(
    spark, configure, monkeypatch
):
    configure(ROWS_SETTING, 50)
    rows, batches = make_edge_case_payments(150), []
    monkeypatch.setattr(
        topics.KafkaTopic,
        "send",
        lambda _, batch_df: batches.append(batch_df.collect()),
    )
    topics.KafkaTopic("broker:9092", "transactions").send_payments(
        payments(spark, rows)
    )
    assert len(batches) == 3
    for card_id in {row["card_id"] for row in rows}:
        sent_offsets = [
            record.msg_offset
            for batch in batches
            for record in batch
            if record.msg_key == card_id
        ]
        assert sent_offsets == [row["seq"] for row in rows if row["card_id"] == card_id]


def test_timestamps_are_truncated_or_defaulted_and_processing_time_uses_given_clock(
    spark,
):
    texts = [
        '{"producer_ts_ms": 7.9}',
        '{"producer_ts_ms": -7.9}',
        '{"producer_ts_ms": "8"}',
        "{}",
    ]
    raw_df = make_dataframe(
        spark,
        "transaction_messages",
        [make_message(offset, text, 99.999) for offset, text in enumerate(texts)],
    )
    timestamped_df = rules.add_timestamps(
        messages.parse_payments(raw_df), now=F.lit(1234)
    )
    timestamps = (
        timestamped_df.orderBy("seq")
        .select("producer_ts_ms", "arrival_ts_ms", "proc_ts_ms")
        .collect()
    )
    assert list(map(tuple, timestamps)) == [
        (7, 99, 1234),
        (-7, 99, 1234),
        (8, 99, 1234),
        (99, 99, 1234),
    ]


def test_timestamp_job_uses_wall_clock(spark, odd_dir):
    start_time = time.time()
    (proc_ts_ms,) = set(
        index_by("msg_offset", jobs.stamp_times(spark, odd_dir), "proc_ts_ms").values()
    )
    assert int(1000 * start_time) <= proc_ts_ms <= 1000 * time.time()


def test_encode_json_preserves_transaction_id_per_row(spark, odd_dir):
    ids = index_by("seq", load(spark, odd_dir, "card_transactions"), "transaction_id")
    encoded = index_by("msg_offset", jobs.encode_json(spark, odd_dir), "msg_value")
    assert {
        offset: json.loads(text)["transaction_id"] for offset, text in encoded.items()
    } == ids
