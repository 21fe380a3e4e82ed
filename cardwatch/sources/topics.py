"""Message topics backed by Kafka or by a folder of Parquet files.

In both backends, a message has `msg_offset`, `msg_ts`, `msg_key` and `msg_value`. The key and value are UTF-8 strings.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar
from urllib.parse import parse_qsl, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators.messages import encode_payments
from cardwatch.schemas import ARRIVAL_ORDER, MESSAGE_SCHEMA
from cardwatch.sources.folders import scratch_scope
from cardwatch.sources.segments import get_default_segment_rows, in_segments
from cardwatch.sources.tables import stream_table
from cardwatch.sources.versioned import VersionedTable

_CARD_ORDER = ("card_id", *ARRIVAL_ORDER)
_MAX_KAFKA_PARTITIONS = 100_000


@dataclass(frozen=True)
class FolderTopic:
    path: str
    is_partitioned: ClassVar[bool] = False

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def read_stream(
        self, spark: SparkSession, max_messages: int | None = None
    ) -> DataFrame:
        """Stream all messages. The file source cannot enforce `max_messages`; `Run.each_batch` applies the limit."""
        return stream_table(spark, self.path, "transaction_messages")

    def send(self, messages: DataFrame, batch_id: int | None = None) -> None:
        """Append messages atomically. Resending a micro-batch with the same `batch_id` is idempotent."""
        VersionedTable(messages.sparkSession, self.path).append(messages, batch_id)

    def send_payments(self, payments: DataFrame) -> None:
        """Append payments sorted by card and arrival order. A high-volume card may span consecutive files."""
        self.send(encode_payments(payments.orderBy(*_CARD_ORDER)))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector on the classpath.

    Offsets are not comparable across partitions, so messages must be ordered by timestamp first.
    """

    servers: str
    name: str
    client_settings: Mapping[str, str] = field(default_factory=dict)
    is_partitioned: ClassVar[bool] = True

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.read.format("kafka").options(**self.source_options()).load()
        )

    def read_stream(
        self, spark: SparkSession, max_messages: int | None = None
    ) -> DataFrame:
        """Stream all messages from the earliest offset, at most `max_messages` per trigger."""
        options = self.source_options(max_messages or get_default_segment_rows(spark))
        return from_kafka(spark.readStream.format("kafka").options(**options).load())

    def send(self, messages: DataFrame, batch_id: int | None = None) -> None:
        to_kafka(messages).write.format("kafka").options(**self.sink_options()).save()

    def send_payments(self, payments: DataFrame) -> None:
        """Send each card's payments in order.

        Preserving order allows only one task per card at a time, so payments are sent in batches of bounded size.
        """
        with scratch_scope():
            for _, batch_df in in_segments(
                payments, ARRIVAL_ORDER, get_default_segment_rows(payments.sparkSession)
            ):
                self.send(
                    encode_payments(
                        batch_df.repartition("card_id").sortWithinPartitions(
                            *_CARD_ORDER
                        )
                    )
                )

    def source_options(self, max_messages: int | None = None) -> dict[str, str]:
        rate_limit = {"maxOffsetsPerTrigger": str(max_messages)} if max_messages else {}
        return {
            **self._client_options(),
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **rate_limit,
        }

    def sink_options(self) -> dict[str, str]:
        return {"kafka.acks": "all", **self._client_options(), "topic": self.name}

    def _client_options(self) -> dict[str, str]:
        settings = {"bootstrap.servers": self.servers, **self.client_settings}
        return {f"kafka.{name}": value for name, value in settings.items()}


Topic = FolderTopic | KafkaTopic


def open_topic(address: str) -> Topic:
    """Return the topic for a `kafka://host:port[,host:port]/topic[?client.setting=value]` URL or a folder path."""
    parsed_url = urlparse(address)
    if parsed_url.scheme != "kafka":
        return FolderTopic(address)
    return KafkaTopic(
        parsed_url.netloc,
        parsed_url.path.lstrip("/"),
        dict(parse_qsl(parsed_url.query)),
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Map Kafka records to the message schema. `msg_offset` ends in the partition number to make it unique."""
    return records.select(
        (F.col("offset") * _MAX_KAFKA_PARTITIONS + F.col("partition")).alias(
            "msg_offset"
        ),
        "topic",
        F.col("timestamp").alias("msg_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    return messages.select(
        *(F.col(f"msg_{name}").cast("binary").alias(name) for name in ("key", "value"))
    )
