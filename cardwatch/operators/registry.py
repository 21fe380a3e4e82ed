"""Enrich and validate payments against the card registry.

The registry grows with the business, so it has no broadcast hint. Spark broadcasts it automatically while its
measured size allows. Skewed card IDs are handled by salting in batch and by adaptive execution in streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.geo import haversine_km, position
from cardwatch.functions.numbers import exceeds, is_finite
from cardwatch.functions.payments import matching_condition_names
from cardwatch.operators.joins import (
    SALT,
    add_salt,
    salt_count_per_key,
    replicate_per_salt,
)


def home_location() -> Column:
    """Return the registered home location of an enriched payment's card."""
    return position(F.col("home_latitude"), F.col("home_longitude"))


def enrich_cards(
    payments: DataFrame, cards: DataFrame, salt_counts: Column | None = None
) -> DataFrame:
    """Add `known_card`, the card's `owner_id`, home location and `card_limit`, and the payment's distance from home.

    If `payments` is expensive to compute, pass its source table's `salt_count_per_key` by `card_id` as `salt_counts`.
    """
    registry = cards.select(
        "card_id",
        F.lit(True).alias("known_card"),
        F.col("user_id").alias("owner_id"),
        "home_latitude",
        "home_longitude",
        F.col("spending_limit").alias("card_limit"),
    )
    if salt_counts is None:
        salt_counts = (
            F.lit(1)
            if payments.isStreaming
            else salt_count_per_key(payments, ["card_id"])
        )
    joined = add_salt(payments, salt_counts, ["seq"]).join(
        replicate_per_salt(registry, salt_counts), ["card_id", SALT], "left"
    )
    return joined.drop(SALT).withColumns(
        {
            "known_card": F.col("known_card").isNotNull(),
            "home_distance_km": haversine_km(F.col("location"), home_location()),
        }
    )


def find_registry_mismatches(payments: DataFrame, cards: DataFrame) -> DataFrame:
    """Validate each payment's card, user and limit against the registry, returning one row per failed check."""
    card_limit = F.col("card_limit")
    mismatch_conditions = {
        "unknown_card": ~F.col("known_card"),
        "other_user": F.col("user_id") != F.col("owner_id"),
        "limit_mismatch": is_finite(card_limit)
        & ~card_limit.eqNullSafe(F.col("spending_limit")),
        "over_registered_limit": exceeds(F.col("transaction_value"), card_limit),
    }
    return enrich_cards(payments, cards).select(
        "seq",
        F.explode(matching_condition_names(mismatch_conditions)).alias("finding"),
        "card_id",
    )
