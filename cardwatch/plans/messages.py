"""Jobs that process raw messages on the input and scored topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.payments import (
    card_key,
    flatten_location,
    flatten_column_names,
)
from cardwatch.operators import messages, repair, rules, timeline
from cardwatch.plans import inputs
from cardwatch.sources.folders import new_work_path
from cardwatch.sources.topics import FolderTopic
from cardwatch.sources.versioned import publish


def _read_parsed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    payments = messages.parse_payments(inputs.raw_messages(spark, data_dir))
    return payments.withColumnsRenamed({"seq": "msg_offset", "anomaly": "label"}).drop(
        "arrival_us"
    )


def parse_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw input topic as a typed table, with the detector's validation, coercions and defaults."""
    parsed = publish(
        _read_parsed_payments(spark, data_dir), new_work_path(spark, "parsed")
    )
    return parsed.select(
        "msg_offset",
        "arrival_ts_ms",
        card_key().alias("card_key"),
        *flatten_column_names(parsed.columns[2:]),
    )


def coerce_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each accepted message's amount and spending limit to numbers, regardless of input type."""
    return _read_parsed_payments(spark, data_dir).select(
        "msg_offset", "transaction_value", "spending_limit"
    )


def extract_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each accepted message's coordinates, or null if they are missing."""
    return _read_parsed_payments(spark, data_dir).select("msg_offset", "location.*")


def key_by_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the card partition key for each accepted message."""
    return _read_parsed_payments(spark, data_dir).select(
        "msg_offset", "card_id", card_key().alias("card_key")
    )


def stamp_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the producer, arrival and processing timestamps of each accepted message."""
    with_timestamps = rules.add_timestamps(_read_parsed_payments(spark, data_dir))
    return with_timestamps.select(
        "msg_offset", "producer_ts_ms", "arrival_ts_ms", "proc_ts_ms"
    )


def read_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the scored topic, dropping messages without an ID and migrating the legacy timestamp field."""
    decoded = messages.decode_scored(inputs.scored_messages(spark, data_dir)).drop(
        "msg_ts"
    )
    return flatten_location(decoded)


def migrate_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored message's producer timestamp and whether it came from the legacy field."""
    return read_scored(spark, data_dir).select(
        "msg_offset", "producer_ts_ms", "migrated"
    )


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages rejected by the detector or store writer, recording the reason for later repair."""
    rejected_payments = messages.get_rejected_payments(
        inputs.raw_messages(spark, data_dir)
    )
    rejected_scored = messages.get_rejected_scored(
        inputs.scored_messages(spark, data_dir)
    )
    return publish(
        rejected_payments.union(rejected_scored), new_work_path(spark, "quarantine")
    )


def repair_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover payments from concatenated, wrapped or double-encoded messages and write them for replay."""
    return repair.recover_and_publish(
        quarantine_messages(spark, data_dir), new_work_path(spark, "repaired")
    )


def replay_recovered_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recovered payments into their card histories and publish new or changed predictions."""
    corrections = repair.publish_corrections(
        inputs.raw_messages(spark, data_dir), new_work_path(spark, "corrections")
    )
    return corrections.withColumnsRenamed(
        {"seq": "msg_offset", "detected_types": "new_types"}
    ).select(
        "msg_offset",
        "position",
        "change",
        "transaction_id",
        "card_key",
        "old_types",
        "new_types",
        "anomaly",
    )


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the daily frequency and JSON types of input fields to detect schema drift."""
    return messages.profile_fields(inputs.raw_messages(spark, data_dir))


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each archived payment as the JSON message that a terminal would send."""
    return messages.encode_payments(inputs.archive(spark, data_dir))


def publish_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive as messages keyed by card, and read them back numbered per key in topic order."""
    topic = FolderTopic(new_work_path(spark, "topic"))
    topic.send_payments(inputs.archive(spark, data_dir))
    published = topic.read(spark).select(
        "*", "_metadata.file_name", "_metadata.row_index"
    )
    with_partition = published.withColumn(
        "part", F.regexp_extract("file_name", r"^part-(\d+)", 1).cast("bigint")
    )
    file_order = ["part", "file_name", "row_index"]
    numbered = timeline.scan(
        with_partition, ["msg_key"], file_order, key_position=timeline.row_number()
    )
    return numbered.select(
        F.col("msg_offset").alias("seq"), "msg_key", "key_position", "msg_value"
    )
