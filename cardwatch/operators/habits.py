"""Behavioural rules: payment velocity across a user's cards, and spend outliers over a card's full history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.config import RuleConfig
from cardwatch.functions.payments import is_card_spend, is_non_empty
from cardwatch.operators import rules, timeline
from cardwatch.schemas import ARRIVAL_ORDER
from cardwatch.sources.folders import materialize

# Without this floor, any increase on a card that always spends the same amount would be an outlier.
MIN_LOG_STDDEV = 0.1


def find_user_velocity_alerts(
    payments: DataFrame, config: RuleConfig = RuleConfig()
) -> DataFrame:
    """Return payments that trigger the frequency rule when counted per user, across all of the user's cards.

    Distinct cards are counted by sessionizing each card's payments instead of building sets. A card enters the
    user's sliding window with the first payment of a session and leaves when the session's last payment expires.
    """
    window_ms = config.freq_window_ms
    clock = F.col("clock_ms")
    keyed_payments = rules.with_key_and_clock(payments).select(
        "user_id", "card_key", *rules.CLOCK_ORDER
    )
    lag_lead = timeline.scan(
        keyed_payments.filter(is_non_empty("user_id")),
        ["user_id", "card_key"],
        rules.CLOCK_ORDER,
        before_ms=timeline.previous(clock),
        after_ms=timeline.upcoming(clock),
    )
    starts = F.when(rules.is_recent(F.col("before_ms"), window_ms), 0).otherwise(1)
    ends = F.when(F.try_subtract("after_ms", clock) <= window_ms, 0).otherwise(1)
    sessions = materialize(
        lag_lead.select(
            "user_id", *rules.CLOCK_ORDER, starts.alias("opens"), ends.alias("closes")
        )
    )
    bursts = timeline.scan_sliding_window(
        sessions,
        ["user_id"],
        rules.CLOCK_ORDER,
        window_ms,
        user_count=timeline.window_count(),
        distinct_cards=timeline.window_sum(F.col("opens"), on_leave=F.col("closes")),
    ).filter(F.col("user_count") >= config.freq_threshold)

    card_alerts = (
        timeline.scan(
            keyed_payments,
            rules.CARD,
            rules.CLOCK_ORDER,
            start_ms=rules.burst_start(config),
        )
        .filter(rules.is_recent(F.col("start_ms"), window_ms))
        .select("seq", "start_ms")
    )
    rule_fired = F.col("start_ms").isNotNull().alias("card_rule_fired")
    return bursts.join(card_alerts, "seq", "left").select(
        "seq", "user_id", "user_count", "distinct_cards", rule_fired
    )


def find_spend_outliers(
    payments: DataFrame, min_history: int = 10, min_z: float = 3.0
) -> DataFrame:
    """Return payments whose log amount has a z-score above `min_z`, relative to the card's earlier payments."""
    log_value = F.log("transaction_value")
    count = F.col("history_rows")
    history = timeline.scan(
        payments.filter(is_card_spend()),
        ["card_id"],
        ARRIVAL_ORDER,
        history_rows=timeline.running_sum(F.lit(1), inclusive=False),
        log_sum=timeline.running_sum(log_value, inclusive=False),
        log_squares=timeline.running_sum(log_value * log_value, inclusive=False),
    )
    mean = F.col("log_sum") / count
    variance = F.try_divide(F.col("log_squares") - count * mean * mean, count - 1)
    z_score = (log_value - mean) / F.sqrt(
        F.greatest(variance, F.lit(MIN_LOG_STDDEV**2))
    )
    return history.filter((count >= min_history) & (z_score > min_z)).select(
        "seq",
        "card_id",
        "transaction_value",
        "history_rows",
        F.exp(mean).alias("typical_value"),
        z_score.alias("z"),
        rules.is_high_value().alias("over_limit"),
    )
