"""Convert between raw JSON messages and typed rows. Malformed messages never fail a job."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwatch.functions import json_values as js
from cardwatch.functions.geo import position
from cardwatch.functions.payments import default_columns
from cardwatch.functions.times import utc_date
from cardwatch.schemas import (
    PAYMENT_SCHEMA,
    PAYMENT_COLUMNS,
    SCORED_SCHEMA,
    SCORED_COLUMNS,
)
from cardwatch.sources.folders import materialize

# Sort order in which the rules process parsed payments.
CLOCK_ORDER = ("clock_ms", "arrival_us", "seq")

_LEGACY_TIMESTAMP_FIELD = "timestamp"
_BLANK_PATTERN = r"\A[ \t\r\n]*+\z"
_SCORED_WITH_REQUIRED_ID = SCORED_SCHEMA.replace(
    "transaction_id string", "transaction_id string not null"
)


def _is_regular(schema: str) -> Column:
    return js.is_canonical_json(F.col("msg_value"), StructType.fromDDL(schema))


def _parse_body(field_names: Sequence[str]) -> Column:
    """Extract the given fields from the message, or return null if it is not a single JSON object."""
    return js.extract_fields(js.parse_json_strict(F.col("msg_value")), field_names)


def _pushdown_barrier(value: Column) -> Column:
    """Wrap the value in a generator to block predicate pushdown, which would parse the JSON again."""
    return F.explode(F.array(value))


def _decode_messages(
    messages: DataFrame,
    schema: str,
    field_names: Sequence[str],
    fallback_record: Column,
) -> DataFrame:
    """Decode messages into a `record` column, using a fast path for canonical JSON (nearly all messages).

    For the rest, `fallback_record` builds the record from `body`, or evaluates to null to drop the message.
    """
    canonical_record = F.col("regular")
    return (
        messages.withColumn(
            "regular", F.when(_is_regular(schema), F.from_json("msg_value", schema))
        )
        .withColumn("body", F.when(canonical_record.isNull(), _parse_body(field_names)))
        .withColumn(
            "record", _pushdown_barrier(F.coalesce(canonical_record, fallback_record))
        )
        .filter(F.col("record").isNotNull())
    )


def _body_field(name: str) -> Column:
    return F.col(f"body.{name}")


def _string_field(name: str) -> Column:
    return js.cast_if_json_type("string", _body_field(name), "string")


def _field_as_string(name: str) -> Column:
    """Return strings and nulls unchanged, and any other value as JSON text with its original key order."""
    is_non_null = js.json_type(_body_field(name)) != "null"
    return F.coalesce(
        _string_field(name),
        F.when(is_non_null, F.get_json_object("msg_value", f"$.{name}")),
    )


def _has_invalid_location() -> Column:
    return js.is_truthy_non_object(_body_field("location"))


def _is_missing_id() -> Column:
    return F.coalesce(_string_field("transaction_id"), F.lit("")) == ""


def _parse_location(parse_coordinate: Callable[[Column], Column]) -> Column:
    location = js.extract_fields(_body_field("location"), ("latitude", "longitude"))
    return F.when(
        location.isNotNull(),
        position(
            parse_coordinate(location["latitude"]),
            parse_coordinate(location["longitude"]),
        ),
    )


def _build_record(
    fields: Mapping[str, Column],
    field_names: Sequence[str],
    parse_string: Callable[[str], Column],
) -> Column:
    """Build a struct of `field_names`, using `parse_string` for any that have no expression in `fields`."""
    return F.struct(
        *(
            (fields[name] if name in fields else parse_string(name)).alias(name)
            for name in field_names
        )
    )


def parse_payments(messages: DataFrame, *keep: str) -> DataFrame:
    """Parse the payments that the detector accepts into the archive schema, with the offset as `seq`.

    Decoding is lenient: numbers may arrive as strings or booleans, and missing amounts and timestamps get defaults.
    A message is dropped only if it is not a JSON object, or if its location is a truthy non-object value.
    `arrival_us` breaks ties within a millisecond. The `keep` columns are passed through at the end.
    """
    producer_ts = _body_field("producer_ts_ms")
    fields = {
        "producer_ts_ms": F.coalesce(
            js.cast_if_json_type("number", producer_ts, "bigint"),
            js.as_number(producer_ts).try_cast("bigint"),
        ),
        "location": _parse_location(js.as_number),
        "transaction_value": js.as_number(_body_field("transaction_value")),
        "spending_limit": js.as_number(_body_field("spending_limit")),
    }
    is_valid = F.col("body").isNotNull() & ~_has_invalid_location()
    return (
        _decode_messages(
            messages,
            PAYMENT_SCHEMA,
            PAYMENT_COLUMNS,
            F.when(is_valid, _build_record(fields, PAYMENT_COLUMNS, _field_as_string)),
        )
        .select(
            F.col("msg_offset").alias("seq"),
            F.unix_millis("msg_ts").alias("arrival_ts_ms"),
            "record.*",
            F.unix_micros("msg_ts").alias("arrival_us"),
            *keep,
        )
        .withColumns(default_columns())
    )


def decode_scored(messages: DataFrame, *keep: str) -> DataFrame:
    """Decode the scored records that the store's writers accept: JSON objects with a non-empty string ID.

    Decoding is strict: a field of the wrong JSON type becomes null. Legacy producers send their timestamp as
    `timestamp`; it is used, and the row marked `migrated`, only if the `producer_ts_ms` key is absent.
    JSON cannot represent non-finite numbers, so the detector publishes them as strings, which also become null.
    The `keep` columns are passed through at the end.
    """

    def parse_number(value: Column) -> Column:
        return js.cast_if_json_type("number", value, "double")

    producer_ts = _body_field("producer_ts_ms")
    legacy_ts = _body_field(_LEGACY_TIMESTAMP_FIELD)
    fields = {
        "producer_ts_ms": js.cast_if_json_type(
            "number", F.coalesce(producer_ts, legacy_ts), "bigint"
        ),
        "proc_ts_ms": js.cast_if_json_type(
            "number", _body_field("proc_ts_ms"), "bigint"
        ),
        "location": _parse_location(parse_number),
        "transaction_value": parse_number(_body_field("transaction_value")),
        "spending_limit": parse_number(_body_field("spending_limit")),
        "anomaly": js.cast_if_json_type("boolean", _body_field("anomaly"), "boolean"),
        "detected_types": js.as_string_array(_body_field("detected_types")),
    }
    record = _build_record(fields, SCORED_COLUMNS, _string_field)
    decoded = _decode_messages(
        messages,
        _SCORED_WITH_REQUIRED_ID,
        (*SCORED_COLUMNS, _LEGACY_TIMESTAMP_FIELD),
        F.when(~_is_missing_id(), record),
    )
    is_migrated = (producer_ts.isNull() & legacy_ts.isNotNull()).alias("migrated")
    return decoded.select("msg_offset", "msg_ts", "record.*", is_migrated, *keep)


def _select_rejected_messages(
    messages: DataFrame,
    source: str,
    field_name: str,
    is_invalid: Column,
    invalid_reason: str,
) -> DataFrame:
    payload = F.col("msg_value")
    reason = (
        F.when(F.col("body").isNotNull(), invalid_reason)
        .when(payload.isNull() | payload.rlike(_BLANK_PATTERN), "empty")
        .when(js.parse_json_strict(payload).isNull(), "invalid_json")
        .otherwise("not_object")
    )
    return (
        messages.withColumn("body", _pushdown_barrier(_parse_body([field_name])))
        .filter(F.col("body").isNull() | is_invalid)
        .select(
            F.lit(source).alias("source"),
            "msg_offset",
            "msg_ts",
            reason.alias("reason"),
            "msg_value",
        )
    )


def get_rejected_payments(messages: DataFrame) -> DataFrame:
    """Return the messages that `parse_payments` drops, with their raw payload and rejection reason."""
    return _select_rejected_messages(
        messages.filter(~_is_regular(PAYMENT_SCHEMA)),
        "input",
        "location",
        _has_invalid_location(),
        "bad_location",
    )


def get_rejected_scored(messages: DataFrame) -> DataFrame:
    """Return the messages that `decode_scored` drops, with their raw payload and rejection reason."""
    return _select_rejected_messages(
        messages.filter(~_is_regular(_SCORED_WITH_REQUIRED_ID)),
        "scored",
        "transaction_id",
        _is_missing_id(),
        "missing_id",
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Count how often each top-level field appears in JSON object messages, by day and JSON type."""
    body = js.parse_json_strict(F.col("msg_value")).try_cast("map<string, variant>")
    fields = F.transform(
        F.map_entries(body),
        lambda field: F.struct(
            field["key"].alias("member"),
            js.json_type(field["value"]).alias("json_type"),
        ),
    )
    # Append a null sentinel field to each object so that the same aggregation also counts the objects.
    field_counts = materialize(
        messages.select(
            "msg_offset",
            "msg_ts",
            F.explode(F.concat(fields, F.array(F.lit(None)))).alias("field"),
        )
        .groupBy(
            utc_date(F.unix_millis("msg_ts")).alias("day"),
            "field.member",
            "field.json_type",
        )
        .agg(F.count("*").alias("messages"), F.min("msg_offset").alias("first_offset"))
    )
    object_counts = field_counts.filter(F.col("member").isNull()).select(
        "day", F.col("messages").alias("objects")
    )
    share = (F.col("messages") / F.col("objects")).alias("share")
    return (
        field_counts.filter(F.col("member").isNotNull())
        .join(object_counts, "day")
        .select("day", "member", "json_type", "messages", share, "first_offset")
    )


def encode_payments(payments: DataFrame) -> DataFrame:
    """Serialize payments as detector input messages, keyed by card, with `seq` as the offset."""
    return payments.select(
        F.col("seq").alias("msg_offset"),
        F.timestamp_millis("arrival_ts_ms").alias("msg_ts"),
        F.col("card_id").alias("msg_key"),
        js.encode_json(PAYMENT_COLUMNS).alias("msg_value"),
    )


def encode_scored(records: DataFrame, *keep: str) -> DataFrame:
    """Serialize scored records as unkeyed messages, preserving the input message's offset and timestamp."""
    return records.select(
        F.col("seq").alias("msg_offset"),
        F.timestamp_micros("arrival_us").alias("msg_ts"),
        F.lit(None).cast("string").alias("msg_key"),
        js.encode_json(SCORED_COLUMNS).alias("msg_value"),
        *keep,
    )


def decode_trusted_scored(messages: DataFrame) -> DataFrame:
    """Losslessly decode messages known to come from `encode_scored`, including non-finite numbers."""
    return messages.withColumn(
        "record", F.from_json("msg_value", SCORED_SCHEMA)
    ).select("msg_offset", "record.*")
