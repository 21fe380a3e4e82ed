"""Arithmetic on epoch milliseconds, always in UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwatch.config import DAY_MS

MAX_TIMESTAMP = 2**63 - 1


def floor_to(time_ms: Column, period: Column | int) -> Column:
    """Round `time_ms` down to a multiple of `period`."""
    return time_ms - F.pmod(time_ms, F.lit(period))


def ceil_to(time_ms: Column, period: Column | int) -> Column:
    """Round `time_ms` up to a multiple of `period`."""
    return time_ms + F.pmod(-time_ms, F.lit(period))


def saturating_add(time_ms: Column, delay: Column | int) -> Column:
    """Return `time_ms + delay`, capped at the int64 maximum so a faulty producer clock cannot overflow it."""
    return F.when(time_ms > MAX_TIMESTAMP - delay, MAX_TIMESTAMP).otherwise(
        time_ms + delay
    )


def utc_date(time_ms: Column) -> Column:
    return F.date_from_unix_date(F.floor(time_ms / DAY_MS).cast("int"))


def now_ms() -> Column:
    return F.unix_millis(F.current_timestamp())
