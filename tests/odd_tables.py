"""Generate a full data directory of synthetic edge-case rows that still satisfy each table's data contract."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq

from cardwatch.config import DAY_MS, RULES
from cardwatch.operators import panels
from cardwatch.plans.backtesting import TEST_FROM_MS
from cardwatch.plans.streams import HANDOVER_MS
from cardwatch.schemas import PAYMENT_COLUMNS, SCORED_COLUMNS
from tests.builders import (
    INF,
    NAN,
    EDGE_CASE_IDS,
    make_arrow_table,
    at,
    logged,
    make_message,
    make_edge_case_payments,
    make_stored_transaction,
    to_json,
)

# Intentionally malformed messages and JSON field values of the wrong type.
_MALFORMED_MESSAGES = (
    None,
    "",
    " \n",
    "{",
    "{}",
    "[]",
    "7",
    "null",
    '"text"',
    "{} {}",
    "{}]",
    "{},{}",
    "{'a': 1}",
)
_MISTYPED_VALUES = (
    None,
    True,
    False,
    0,
    12,
    -7.9,
    "",
    " 12.5 ",
    "1e3",
    "n/a",
    [],
    [1],
    ["a", None],
    {},
)


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    archive_rows = _make_archive_rows(seed)
    store_rows = _make_store_rows(rng, archive_rows)
    log_rows = _make_log_rows(rng, store_rows)
    tables = {
        "card_transactions": archive_rows,
        "transaction_messages": [
            _make_edge_case_message(rng, row, PAYMENT_COLUMNS, row["arrival_ts_ms"])
            for row in archive_rows
        ],
        "stored_transactions": store_rows,
        "scored_transactions": log_rows,
        "scored_messages": [
            _make_edge_case_message(rng, row, SCORED_COLUMNS, rng.randrange(DAY_MS))
            for row in log_rows
        ],
        "cards": _make_card_rows(rng),
        "metric_samples": _make_metric_samples(rng),
        "rule_settings": _make_settings_rows(),
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(name, rng.sample(rows, len(rows))),
            output_dir / f"{name}.parquet",
        )


def _make_archive_rows(seed: int) -> list[dict]:
    """Generate payments spanning the Unix epoch, the cutover to the live detector, and the start of the test period."""
    boundaries_ms = (0, HANDOVER_MS, TEST_FROM_MS)
    return [
        row | {"seq": 3 * row["seq"] + i}
        for i, boundary_ms in enumerate(boundaries_ms)
        for row in make_edge_case_payments(200, 3 * seed + i, boundary_ms - 100_000)
    ]


def _make_store_rows(rng: random.Random, archive_rows: list[dict]) -> list[dict]:
    transaction_ids = [id_ for id_ in EDGE_CASE_IDS if id_ is not None] + [
        f"s{i}" for i in range(len(archive_rows))
    ]
    return [
        make_stored_transaction(
            transaction_id,
            rng.randrange(-8, 16) * DAY_MS // 8 + rng.choice([0, 0, 0.001, -0.001, 5]),
            **{name: row[name] for name in PAYMENT_COLUMNS[1:-1]},
            proc_ts_ms=rng.choice([row["arrival_ts_ms"]] * 5 + [None]),
            ground_truth_anomaly=row["anomaly"],
            anomaly=rng.choice([True, False, None]),
        )
        for transaction_id, row in zip(transaction_ids, archive_rows[:400])
    ]


def _make_log_rows(rng: random.Random, store_rows: list[dict]) -> list[dict]:
    rule_lists = (
        None,
        [],
        [],
        [RULES[0]],
        [RULES[1], RULES[1]],
        [None, RULES[2]],
        list(RULES),
        ["other", ""],
    )
    overrides = (
        {},
        {},
        {"anomaly": None},
        {"location": None},
        {"transaction_value": NAN},
        {"proc_ts_ms": 900_000},
    )
    rows = []
    for seq in rng.sample(range(2000), 400):
        fields = {
            name: value
            for name, value in rng.choice(store_rows[:120]).items()
            if name != "ingest_ts"
        }
        existing_id = fields.pop("transaction_id")
        batch_id = rng.randrange(-3, 90)
        transaction_id = rng.choice(
            [existing_id] * 3 + ["flood"] * 2 + [f"new {existing_id}", None]
        )
        rule_details = {
            "anomaly_type": rng.choice([None, *RULES]),
            "detected_types": rng.choice(rule_lists),
        }
        row = logged(
            seq,
            batch_id,
            transaction_id,
            **fields,
            **rule_details,
            batch_ts=at(batch_id * DAY_MS / 30 + 0.007),
        )
        rows.append(row | rng.choice(overrides))
    return rows


def _make_edge_case_message(
    rng: random.Random, row: dict, columns: tuple[str, ...], time_ms: int
) -> dict:
    body = {name: row[name] for name in columns}
    if rng.random() < 0.3:
        body[rng.choice([*columns, "timestamp", "Card_ID"])] = rng.choice(
            _MISTYPED_VALUES
        )
    if rng.random() < 0.1:
        body["timestamp"] = body.pop("producer_ts_ms")
    if rng.random() < 0.1:
        body.pop(rng.choice(columns), None)
    payload = (
        rng.choice([*_MALFORMED_MESSAGES, to_json(body) * 2, to_json(body)[:-1]])
        if rng.random() < 0.1
        else to_json(body)
    )
    return make_message(row["seq"], payload, time_ms + rng.choice([0, 0.25, 0.5]))


def _make_card_rows(rng: random.Random) -> list[dict]:
    return [
        {
            "card_id": card_id,
            "user_id": rng.choice(["hot", *EDGE_CASE_IDS]),
            "home_latitude": rng.choice([0.0, 0.0, 89.0, None, NAN]),
            "home_longitude": rng.choice([0.0, 180.0, -179.0, None]),
            "spending_limit": rng.choice([1000.0, 1000.0, 40.0, None, NAN, INF]),
        }
        for card_id in ("hot", "unused", *EDGE_CASE_IDS[1:-2])
    ]


def _make_metric_samples(rng: random.Random) -> list[dict]:
    mongodb_labels = {
        "job": "mongodb",
        "database": panels.DATABASE,
        "collection": panels.COLLECTION,
    }
    postgres_labels = {"job": "postgres", "datname": panels.DATABASE}
    series_specs = [
        (panels.DOCUMENT_WRITES, mongodb_labels),
        (panels.DOCUMENT_WRITE_MICROS, mongodb_labels),
        (panels.SQL_COMMITS, postgres_labels),
        (panels.SQL_STATEMENT_SECONDS, postgres_labels),
        (panels.CPU_SECONDS, {"a": "1", "a-b": "2"}),
        (panels.MEMORY_BYTES, {"job": "detector"}),
        (panels.TOPIC_OFFSET, {"topic": "in"}),
        (panels.CONSUMER_OFFSET, {"topic": "in", "consumergroup": "one"}),
        (panels.CONSUMER_OFFSET, {"topic": "in"}),
        ("up", {}),
    ]
    rows = []
    for metric, labels in series_specs:
        for extra_labels in (
            {"instance": "x"},
            {"instance": "x", "shard": ""},
            {"instance": None},
        ):
            ts_ms, value = -400_000, 0.0
            for _ in range(70):
                ts_ms += rng.choice(
                    [10_000] * 14 + [0, 0, 1, 4999, 15_000, 60_000, 300_000]
                )
                value = rng.choice(
                    [value + rng.randrange(2000)] * 6 + [value, value, 3.0, -1.0]
                )
                sample_value = rng.choice(
                    [1.0, 1.0, 0.0, NAN]
                    if metric == "up"
                    else [value] * 20 + [NAN, INF]
                )
                label_entries = list((labels | extra_labels).items())
                rng.shuffle(label_entries)
                rows.append(
                    {
                        "metric": metric,
                        "labels": label_entries,
                        "ts_ms": ts_ms,
                        "value": sample_value,
                    }
                )
    return rows


def _make_settings_rows() -> list[dict]:
    columns = (
        "setting_id",
        "freq_window_sec",
        "freq_threshold",
        "loc_window_min",
        "loc_distance_km",
    )
    settings = [
        (1, 60, 6, 15, 1500.0),
        (2, 60, 6, 15, 1500.0),
        (-3, 1, 1, 0, 1.0),
        (4, 900, 40, 1, 3000.0),
        (5, 0, -1, 9, 0.0),
    ]
    return [dict(zip(columns, setting)) for setting in settings]
