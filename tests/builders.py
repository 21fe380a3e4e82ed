"""Test data builders. All IDs, locations and messages are synthetic."""

from __future__ import annotations

import datetime
import json
import math
import random
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cardwatch.config import RULES
from cardwatch.schemas import PAYMENT_COLUMNS, TABLE_SCHEMAS
from cardwatch.sources.tables import stream_table

EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.UTC)
NAN, INF = math.nan, math.inf

# IDs that differ only in case, whitespace or Unicode normalization, or that sort differently in UTF-16 and by code point.
EDGE_CASE_IDS = (
    None,
    "",
    "UNKNOWN",
    "a",
    "A",
    "a ",
    "ä",
    "ä",
    "～",
    "\U0001f600",
    "long" * 100,
)


def at(time_ms: float) -> datetime.datetime:
    return EPOCH + datetime.timedelta(microseconds=round(time_ms * 1000))


def place(latitude: float | None, longitude: float | None) -> dict:
    return {"latitude": latitude, "longitude": longitude}


def make_payment(seq: int, time_ms: int, **overrides) -> dict:
    return {
        "seq": seq,
        "arrival_ts_ms": time_ms,
        "transaction_id": f"t{seq}",
        "producer_ts_ms": time_ms,
        "card_id": "card",
        "user_id": "user",
        "location": place(0.0, 0.0),
        "transaction_value": 10.0,
        "spending_limit": 1000.0,
        "anomaly": None,
    } | overrides


def make_stored_transaction(
    transaction_id: str, ingest_ts_ms: float = 0, **overrides
) -> dict:
    return {
        "transaction_id": transaction_id,
        "producer_ts_ms": 1,
        "proc_ts_ms": 2,
        "card_id": "card",
        "user_id": "user",
        "location": place(0.0, 0.0),
        "transaction_value": 10.0,
        "spending_limit": 1000.0,
        "ground_truth_anomaly": None,
        "anomaly": False,
        "ingest_ts": at(ingest_ts_ms),
    } | overrides


def logged(seq: int, batch_id: int, transaction_id: str | None, **overrides) -> dict:
    fields = {
        name: value
        for name, value in make_stored_transaction(transaction_id).items()
        if name != "ingest_ts"
    }
    metadata = {"seq": seq, "batch_id": batch_id, "batch_ts": at(1000 * batch_id)}
    return metadata | fields | {"anomaly_type": None, "detected_types": []} | overrides


def make_message(offset: int, value: str | None, time_ms: float = 0) -> dict:
    return {
        "msg_offset": offset,
        "topic": "topic",
        "msg_ts": at(time_ms),
        "msg_key": None,
        "msg_value": value,
    }


def as_message(row: dict) -> dict:
    return make_message(
        row["seq"],
        to_json({name: row[name] for name in PAYMENT_COLUMNS}),
        row["arrival_ts_ms"],
    )


def to_json(value: object) -> str:
    """Serialize to JSON. NaN and Infinity become strings and -Infinity becomes null, as JSON has no literals for them."""
    text = json.dumps(value, ensure_ascii=False)
    return (
        text.replace("NaN", '"nan"')
        .replace("-Infinity", "null")
        .replace("Infinity", '"inf"')
    )


def make_arrow_table(kind: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[kind]))
    )


def make_dataframe(spark: SparkSession, kind: str, rows: Iterable[dict]) -> DataFrame:
    table = make_arrow_table(kind, rows)
    return spark.createDataFrame(table if table.num_rows else [], TABLE_SCHEMAS[kind])


def payments(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_dataframe(spark, "card_transactions", rows)


def make_edge_case_payments(
    count: int, seed: int = 0, start_ms: int = -200_000
) -> list[dict]:
    """Generate payments with timestamp ties, exact window boundaries, nulls and non-finite values, half on one hot card."""
    rng = random.Random(seed)
    gaps_ms = [0] * 6 + [1, 1, 1000, 1000, 5000, 10_000, 29_999, 30_000]
    locations = [
        place(0.0, 0.0),
        place(0.0, 20.0),
        place(0.3, 179.9),
        place(0.3, -179.9),
        place(95.0, 400.0),
    ] * 2
    locations += [
        place(0.0, 180.0),
        place(1.0, None),
        place(None, None),
        place(NAN, 5.0),
        place(5.0, INF),
        None,
    ]
    rows, time_ms = [], start_ms
    for seq in rng.sample(range(-count, 4 * count), count):
        time_ms += (
            rng.choice([60_000, 900_000, 3_600_000])
            if rng.random() < 0.03
            else rng.choice(gaps_ms)
        )
        rows.append(
            make_payment(
                seq,
                time_ms,
                transaction_id=rng.choice(
                    [f"t{seq}", f"t{seq}", "flood", rng.choice(EDGE_CASE_IDS)]
                ),
                producer_ts_ms=rng.choice(
                    [time_ms] * 4
                    + [None, time_ms - 60_000, time_ms - 900_001, time_ms + 70_000]
                ),
                card_id=rng.choice(["hot", "hot", "warm", rng.choice(EDGE_CASE_IDS)]),
                user_id=rng.choice(["hot", rng.choice(EDGE_CASE_IDS)]),
                location=rng.choice(locations),
                transaction_value=rng.choice(
                    [50.0] * 30 + [0.1, 0.0, -50.0, 1000.0, 1000.01, None, NAN, INF]
                ),
                spending_limit=rng.choice([1000.0] * 8 + [None, NAN, 0.0, INF]),
                anomaly=rng.choice([None] * 12 + [*RULES, "", "HIGH_VALUE"]),
            )
        )
    return sorted(rows, key=lambda row: (row["arrival_ts_ms"], row["seq"]))


def cut(rows: Sequence[dict], num_batches: int, seed: int = 0) -> list[Sequence[dict]]:
    """Split rows into consecutive, non-empty batches of random size."""
    boundaries = [
        0,
        *sorted(random.Random(seed).sample(range(1, len(rows)), num_batches - 1)),
        len(rows),
    ]
    return [rows[start:end] for start, end in zip(boundaries, boundaries[1:])]


class FileStreamInput:
    """A file-based streaming source that tests populate with one Parquet file per batch."""

    def __init__(
        self, spark: SparkSession, folder: Path, kind: str = "card_transactions"
    ) -> None:
        folder.mkdir()
        self.folder = folder
        self._kind = kind
        self._files = 0
        self.stream = stream_table(spark, str(folder), kind)

    def put(self, rows: Iterable[dict]) -> None:
        self._files += 1
        pq.write_table(
            make_arrow_table(self._kind, rows), self.folder / f"{self._files}.parquet"
        )

    def feed(
        self,
        batches: Iterable[Iterable[dict]],
        start_query: Callable[[DataFrame], StreamingQuery],
    ) -> None:
        """Write each batch, then restart the streaming query and wait for it to finish."""
        for batch in batches:
            self.put(batch)
            start_query(self.stream).awaitTermination()
