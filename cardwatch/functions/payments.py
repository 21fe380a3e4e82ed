"""Expressions over the columns common to all payment schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.config import DEFAULT_LIMIT, DEFAULT_VALUE, UNKNOWN_CARD
from cardwatch.functions.numbers import is_finite


def card_key() -> Column:
    """Return the grouping key for card history. Payments with a null card ID share one key."""
    return F.coalesce("card_id", F.lit(UNKNOWN_CARD))


def amount() -> Column:
    return F.coalesce("transaction_value", F.lit(DEFAULT_VALUE))


def limit() -> Column:
    return F.coalesce("spending_limit", F.lit(DEFAULT_LIMIT))


def event_time() -> Column:
    """Return the producer timestamp, falling back to the arrival timestamp."""
    return F.coalesce("producer_ts_ms", "arrival_ts_ms")


def default_columns() -> dict[str, Column]:
    """Return columns that fill in a payment's missing producer timestamp, amount and limit."""
    return {
        "producer_ts_ms": event_time(),
        "transaction_value": amount(),
        "spending_limit": limit(),
    }


def delivery_delay() -> Column:
    return F.try_subtract("arrival_ts_ms", "producer_ts_ms")


def ingest_ms() -> Column:
    """Return the time a stored row was first written, in epoch milliseconds."""
    return F.unix_millis("ingest_ts")


def is_non_empty(column_name: str) -> Column:
    """Return whether an ID column is neither null nor empty."""
    return F.col(column_name).isNotNull() & (F.col(column_name) != "")


def is_card_spend() -> Column:
    """Return whether the payment has a card ID and a finite, positive amount."""
    value = F.col("transaction_value")
    return F.col("card_id").isNotNull() & is_finite(value) & (value > 0)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in mapping order."""
    empty_array = F.array().cast("array<string>")
    return F.concat(
        *(
            F.when(condition, F.array(F.lit(name))).otherwise(empty_array)
            for name, condition in conditions.items()
        )
    )


def flatten_column_names(columns: Iterable[str]) -> list[str]:
    """Return the column names with `location` replaced by its two coordinate fields."""
    coordinates = ("location.latitude", "location.longitude")
    return [
        flat_name
        for name in columns
        for flat_name in (coordinates if name == "location" else (name,))
    ]


def flatten_location(df: DataFrame) -> DataFrame:
    return df.select(*flatten_column_names(df.columns))
