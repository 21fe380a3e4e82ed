"""Model features for a payment: amount, card transaction velocity and location.

Features use no longer a lookback than the rules do. They can therefore be computed from the streaming
detector's state, which avoids training-serving skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.config import RuleConfig
from cardwatch.functions.geo import haversine_km
from cardwatch.functions.numbers import finite_or_null
from cardwatch.functions.payments import amount, delivery_delay, limit
from cardwatch.operators import registry, rules, timeline
from cardwatch.operators.joins import salt_count_per_key

RULE_CONFIG = RuleConfig()
MISSING_VALUE = -1.0

FEATURES = (
    "amount",
    "share_of_limit",
    "over_limit",
    "recent_payments",
    "pause_ms",
    "delay_ms",
    "travel_ms",
    "travel_km",
    "jumped",
    "from_home_km",
    "outward_km",
)


def with_history(df: DataFrame) -> DataFrame:
    """Add the history aggregates that `features` needs. The input must have a `clock_ms` column."""
    return rules.with_history_aggregates(
        df, RULE_CONFIG, last_payment_ms=timeline.previous(F.col("clock_ms"))
    )


def features(history: DataFrame, cards: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each payment's `FEATURES` (all finite), ground truth (`labelled`) and rule verdict (`rule_flag`).

    `payments` is the input that `history` was computed from. It is used to find hot card keys for join salting.
    """
    since_last_payment_ms = F.try_subtract("clock_ms", "last_payment_ms")
    home_distance_km = F.col("home_distance_km")

    def if_recently_located(value: Column) -> Column:
        return rules.if_recently_located(value, RULE_CONFIG)

    feature_exprs = {
        "amount": amount(),
        "share_of_limit": F.try_divide(amount(), limit()),
        "over_limit": rules.is_high_value(),
        "recent_payments": F.col("window_count"),
        "pause_ms": F.when(
            since_last_payment_ms <= RULE_CONFIG.freq_window_ms, since_last_payment_ms
        ),
        "delay_ms": delivery_delay(),
        "travel_ms": if_recently_located(rules.gap_ms()),
        "travel_km": F.col("travel_km"),
        "jumped": rules.is_location_change(RULE_CONFIG, F.col("travel_km")),
        "from_home_km": home_distance_km,
        "outward_km": if_recently_located(
            home_distance_km - haversine_km(F.col("previous"), registry.home_location())
        ),
    }
    rule_flag = (
        feature_exprs["over_limit"]
        | rules.is_frequent(RULE_CONFIG)
        | feature_exprs["jumped"]
    )
    return (
        registry.enrich_cards(history, cards, salt_count_per_key(payments, ["card_id"]))
        .withColumn("travel_km", if_recently_located(rules.distance_km()))
        .withColumns(
            {
                "rule_flag": rule_flag,
                **{name: feature_exprs[name].cast("double") for name in FEATURES},
            }
        )
        .select(
            "seq",
            "arrival_ts_ms",
            F.col("anomaly").isNotNull().alias("labelled"),
            "rule_flag",
            *(
                F.coalesce(finite_or_null(F.col(name)), F.lit(MISSING_VALUE)).alias(
                    name
                )
                for name in FEATURES
            ),
        )
    )


def build_batch_features(payments: DataFrame, cards: DataFrame) -> DataFrame:
    return features(with_history(rules.with_key_and_clock(payments)), cards, payments)
