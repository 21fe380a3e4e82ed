"""Per-card anomaly rules: amount over the limit, high payment frequency, and rapid location change.

`with_key_and_clock` adds the partition key and ordering timestamp, and `detect` evaluates the rules. Callers that
also need the aggregates use `with_history_aggregates` and `with_verdicts` instead of `detect`.
Batch and streaming jobs share all of these.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.config import FREQUENT, HIGH_VALUE, LOCATION_CHANGE, RuleConfig
from cardwatch.functions.geo import haversine_km, has_finite_coordinates
from cardwatch.functions.numbers import exceeds, to_money
from cardwatch.functions.payments import (
    amount,
    card_key,
    default_columns,
    event_time,
    limit,
    matching_condition_names,
)
from cardwatch.functions.times import now_ms
from cardwatch.operators import timeline
from cardwatch.schemas import SCORED_COLUMNS

CARD = ("card_key",)
CLOCK_ORDER = ("clock_ms", "seq")
JUDGED_COLUMNS = (
    "card_key",
    "clock_ms",
    "location",
    "transaction_value",
    "spending_limit",
)


def with_key_and_clock(payments: DataFrame, clock: Column | None = None) -> DataFrame:
    """Add `card_key` and `clock_ms`, the timestamp used to evaluate the rules (arrival time by default)."""
    clock_ms = F.col("arrival_ts_ms") if clock is None else clock
    return payments.withColumns({"card_key": card_key(), "clock_ms": clock_ms})


def previous_position(
    *extra_columns: str, among: Column | bool = True
) -> timeline.Fold:
    """Return a measure for the coordinates, `clock_ms` and `extra_columns` of the card's previous geolocated payment."""
    position = F.struct(
        "location.latitude", "location.longitude", "clock_ms", *extra_columns
    )
    return timeline.previous(
        F.when(has_finite_coordinates(F.col("location")) & among, position)
    )


def history_aggregates(
    config: RuleConfig, among: Column | bool = True
) -> dict[str, timeline.Fold]:
    """Return the aggregates for the frequency and location rules, over payments matching `among` (default: all)."""
    is_included = F.lit(among)
    measures = {
        "window_count": timeline.window_sum(is_included.cast("int")),
        "previous": previous_position(among=among),
    }
    if config.freq_min_total is not None:
        measures["window_total"] = timeline.window_sum(
            to_money(F.when(is_included, F.col("transaction_value")))
        )
    return measures


def burst_start(config: RuleConfig) -> timeline.Lag:
    """Return a lag for the `clock_ms` of the first of `freq_threshold` payments ending at the current row."""
    return timeline.Lag(F.col("clock_ms"), config.freq_threshold - 1)


def with_history_aggregates(
    df: DataFrame,
    config: RuleConfig,
    order: Sequence[str] = CLOCK_ORDER,
    key_stats: timeline.KeyStats | None = None,
    **extra_measures: timeline.Fold,
) -> DataFrame:
    """Add `history_aggregates` and any `extra_measures`, computed over the frequency rule's window."""
    return timeline.scan_sliding_window(
        df,
        CARD,
        order,
        config.freq_window_ms,
        key_stats,
        **(history_aggregates(config) | extra_measures),
    )


def gap_ms() -> Column:
    """Return the time elapsed since the `previous` position."""
    return F.try_subtract("clock_ms", "previous.clock_ms")


def distance_km() -> Column:
    """Return the haversine distance from the `previous` position."""
    return haversine_km(F.col("previous"), F.col("location"))


def is_recent(time_ms: Column, window_ms: int) -> Column:
    """Check whether `time_ms` is at most `window_ms` before the row's `clock_ms`. False for null."""
    return F.coalesce(F.try_subtract("clock_ms", time_ms) <= window_ms, F.lit(False))


def if_recently_located(value: Column, config: RuleConfig) -> Column:
    """Return `value` if the `previous` position is within the location rule's time window, otherwise null."""
    return F.when(gap_ms() <= config.loc_window_ms, value)


def is_high_value() -> Column:
    return exceeds(amount(), limit())


def is_frequent(config: RuleConfig) -> Column:
    if not config.frequency_on:
        return F.lit(False)
    meets_threshold = F.col("window_count") >= config.freq_threshold
    return (
        meets_threshold
        if config.freq_min_total is None
        else meets_threshold & (F.col("window_total") >= config.freq_min_total)
    )


def is_location_change(config: RuleConfig, distance: Column | None = None) -> Column:
    """Check whether a payment is far from a recent previous position. Speed is ignored, so a quick trip home counts."""
    if not config.location_on:
        return F.lit(False)
    is_far = (distance_km() if distance is None else distance) >= config.loc_distance_km
    return F.coalesce(if_recently_located(is_far, config), F.lit(False))


def fired_rules(
    config: RuleConfig, frequency_condition: Column | None = None
) -> Column:
    """Return the names of the rules that fire on a row, in priority order. Requires the history aggregates."""
    return matching_condition_names(
        {
            HIGH_VALUE: is_high_value(),
            FREQUENT: (
                is_frequent(config)
                if frequency_condition is None
                else frequency_condition
            ),
            LOCATION_CHANGE: is_location_change(config),
        }
    )


def with_verdicts(history: DataFrame, config: RuleConfig) -> DataFrame:
    return history.withColumn("detected_types", fired_rules(config))


def detect(
    df: DataFrame,
    config: RuleConfig = RuleConfig(),
    order: Sequence[str] = CLOCK_ORDER,
    **extra_measures: timeline.Fold,
) -> DataFrame:
    """Add `detected_types` and any `extra_measures` (`timeline.previous` only) to rows with `card_key` and `clock_ms`.

    A window contains at least n payments exactly when the (n-1)th previous payment falls inside it. Unless a
    minimum total is configured, a lag can therefore replace the count, and one sorted pass is enough.
    """
    if config.frequency_on and config.freq_min_total is not None:
        history = with_history_aggregates(df, config, order, **extra_measures)
        frequency_condition = is_frequent(config)
    else:
        measures = {"previous": previous_position()}
        frequency_condition = F.lit(False)
        if config.frequency_on:
            measures["burst_start_ms"] = burst_start(config)
            frequency_condition = is_recent(
                F.col("burst_start_ms"), config.freq_window_ms
            )
        history = timeline.scan(df, CARD, order, **(measures | extra_measures))
    return history.select(
        *df.columns,
        *extra_measures,
        fired_rules(config, frequency_condition).alias("detected_types"),
    )


def any_fired() -> Column:
    return F.size("detected_types") > 0


def verdict_columns() -> dict[str, Column]:
    """Return columns that move the input label to `ground_truth_anomaly` and replace it with the prediction."""
    first_rule = F.get("detected_types", 0)
    return {
        "ground_truth_anomaly": F.col("anomaly"),
        "anomaly": any_fired(),
        "anomaly_type": first_rule,
    }


def add_timestamps(payments: DataFrame, now: Column | None = None) -> DataFrame:
    """Add `proc_ts_ms` (`now`, or the wall clock by default) and fill null `producer_ts_ms` with the arrival time."""
    return payments.withColumns(
        {"producer_ts_ms": event_time(), "proc_ts_ms": now_ms() if now is None else now}
    )


def to_scored_records(
    detected: DataFrame, *extra_columns: str, now: Column | None = None
) -> DataFrame:
    """Select `seq`, any `extra_columns` and the twelve published `SCORED_COLUMNS`, with defaults filled in."""
    return (
        add_timestamps(detected, now)
        .withColumns(default_columns() | verdict_columns())
        .select("seq", *extra_columns, *SCORED_COLUMNS)
    )


def score_transactions(
    payments: DataFrame,
    config: RuleConfig = RuleConfig(),
    clock: Column | None = None,
    now: Column | None = None,
) -> DataFrame:
    """Score payments as the live detector would, returning one record per payment with processing time `now`."""
    return to_scored_records(
        detect(with_key_and_clock(payments, clock), config), now=now
    )


def alerts(detected: DataFrame) -> DataFrame:
    """Explode `detected_types` into one row per payment and fired `rule`."""
    return detected.withColumn("rule", F.explode("detected_types")).drop(
        "detected_types"
    )
