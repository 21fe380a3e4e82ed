"""Expressions for doubles and monetary amounts. Spark orders NaN above every number, so comparisons need guards."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38, 2)"
# Up to 1e12 amounts below this bound can be summed without overflowing MONEY_TYPE.
MAX_AMOUNT = 1e24


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and positive or negative infinity, and true otherwise."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def finite_or_null(value: Column) -> Column:
    return F.when(F.abs(value) < math.inf, value)


def exceeds(value: Column, limit: Column) -> Column:
    """Return `value > limit`, or false if either side is null or NaN."""
    return F.coalesce((value > limit) & ~F.isnan(value), F.lit(False))


def to_money(value: Column) -> Column:
    """Cast the amount to a decimal rounded to the nearest cent, so that sums are exact.

    Null and non-finite amounts become 0. A finite amount of magnitude `MAX_AMOUNT` or more raises an error.
    """
    overflow_error = F.raise_error(
        F.concat(
            F.lit("an amount is too large to add up exactly: "), value.cast("string")
        )
    )
    validated_amount = (
        F.when(F.abs(value) < MAX_AMOUNT, value)
        .when(is_finite(value), overflow_error)
        .otherwise(0)
    )
    return validated_amount.cast(MONEY_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0 or either side is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to `[low, high]`, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
