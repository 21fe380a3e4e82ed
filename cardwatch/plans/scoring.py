"""Jobs that apply the detection rules to the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.config import STRICT_RULES, RuleConfig
from cardwatch.functions.payments import amount, event_time, flatten_location, limit
from cardwatch.operators import card_state, cooldown, habits, rules, timeline
from cardwatch.plans import inputs
from cardwatch.sources.folders import materialize, new_work_path
from cardwatch.sources.versioned import publish

_DEFAULTS = RuleConfig()


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill: score every archived payment as the streaming detector would have, and write the scored table."""
    scored = publish(
        rules.score_transactions(inputs.archive(spark, data_dir)),
        new_work_path(spark, "scored"),
    )
    return flatten_location(scored).drop("proc_ts_ms")


def score_by_producer_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score by producer event time, so that late-arriving payments are evaluated as of when they occurred."""
    history = rules.with_history_aggregates(
        rules.with_key_and_clock(inputs.archive(spark, data_dir), event_time()),
        _DEFAULTS,
    )
    verdicts = rules.verdict_columns()
    scored = (
        rules.with_verdicts(history, _DEFAULTS)
        .withColumns(verdicts)
        .withColumnRenamed("clock_ms", "event_ts_ms")
    )
    return scored.select(
        "seq", "card_key", "event_ts_ms", "window_count", *verdicts, "detected_types"
    )


def combine_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only each payment's verdict: the triggered rules, the anomaly flag and the first triggered rule."""
    scored = rules.score_transactions(inputs.archive(spark, data_dir))
    return scored.select("seq", "detected_types", "anomaly", "anomaly_type")


def rule_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the high-value rule, returning each payment's flag, amount and spending limit."""
    rule_inputs = (amount().alias("transaction_value"), limit().alias("spending_limit"))
    return inputs.archive(spark, data_dir).select(
        "seq", *rule_inputs, rules.is_high_value().alias("flagged")
    )


def rule_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the frequency rule, returning each payment's flag and its card's rolling payment count."""
    window_start = timeline.window_first(F.col("clock_ms"))
    history = rules.with_history_aggregates(
        rules.with_key_and_clock(inputs.archive(spark, data_dir)),
        _DEFAULTS,
        window_start_ms=window_start,
    )
    flagged = rules.is_frequent(_DEFAULTS).alias("flagged")
    return history.select("seq", "card_key", "window_count", "window_start_ms", flagged)


def frequent_min_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the strict frequency rule: return all bursts, flagging those that reach the minimum total amount."""
    history = rules.with_history_aggregates(
        rules.with_key_and_clock(inputs.archive(spark, data_dir)), STRICT_RULES
    )
    total = F.col("window_total").cast("double")
    flagged = rules.is_frequent(STRICT_RULES).alias("flagged")
    return history.filter(rules.is_frequent(_DEFAULTS)).select(
        "seq", "card_key", "window_count", total, flagged
    )


def rule_location_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the location rule, returning the flag with the card's previous location, elapsed time and distance."""
    payments = rules.with_key_and_clock(inputs.archive(spark, data_dir))
    return (
        timeline.scan(
            payments,
            rules.CARD,
            rules.CLOCK_ORDER,
            previous=rules.previous_position("seq"),
        )
        .withColumn("distance_km", rules.distance_km())
        .select(
            "seq",
            "card_key",
            *(
                F.col("previous")[name].alias(f"prev_{name}")
                for name in ("seq", "latitude", "longitude")
            ),
            rules.gap_ms().alias("gap_ms"),
            "distance_km",
            rules.is_location_change(_DEFAULTS, F.col("distance_km")).alias("flagged"),
        )
    )


def previous_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous location of each payment's card and the time elapsed since then."""
    return rule_location_change(spark, data_dir).drop("distance_km", "flagged")


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppress repeated alerts for the same card and rule during the cooldown after each emitted alert."""
    alerts = rules.alerts(
        rules.detect(rules.with_key_and_clock(inputs.archive(spark, data_dir)))
    )
    throttled = cooldown.apply_cooldown(
        materialize(alerts.select(*cooldown.COOLDOWN_KEY, *rules.CLOCK_ORDER))
    )
    return throttled.select(
        "seq",
        "rule",
        "card_key",
        F.col("clock_ms").alias("arrival_ts_ms"),
        "emitted",
        "covered_by",
    )


def card_state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot of per-card rule state to warm-start a detector."""
    return publish(
        card_state.snapshot(inputs.archive(spark, data_dir)),
        new_work_path(spark, "card-state"),
    )


def user_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the frequency rule per user to detect bursts spread across a user's cards."""
    return habits.find_user_velocity_alerts(inputs.archive(spark, data_dir))


def spend_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts far above a card's historical baseline, which the fixed spending limit often misses."""
    return habits.find_spend_outliers(inputs.archive(spark, data_dir))
