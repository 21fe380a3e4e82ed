"""Diagnose false positives and false negatives caused by time semantics, redeliveries and label placement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.config import (
    FREQUENT,
    HIGH_VALUE,
    LOCATION_CHANGE,
    MINUTE_MS,
    RULES,
    UNKNOWN_CARD,
    RuleConfig,
)
from cardwatch.functions.payments import delivery_delay, event_time
from cardwatch.operators import rules, timeline
from cardwatch.operators.joins import join_skewed
from cardwatch.operators.upserts import filter_valid_ids
from cardwatch.schemas import ARRIVAL_ORDER
from cardwatch.sources.folders import materialize


def _first_deliveries(payments: DataFrame) -> DataFrame:
    """Return the arrival sort key of the first delivery of each duplicated transaction ID."""
    return materialize(
        filter_valid_ids(payments)
        .groupBy("transaction_id")
        .agg(
            F.min(F.struct(*ARRIVAL_ORDER)).alias("first_delivery"),
            F.count("*").alias("deliveries"),
        )
        .filter(F.col("deliveries") > 1)
        .drop("deliveries")
    )


def _mark_redeliveries(df: DataFrame, first_deliveries: DataFrame) -> DataFrame:
    is_redelivery = F.coalesce(
        F.struct(*ARRIVAL_ORDER) > F.col("first_delivery"), F.lit(False)
    )
    joined = join_skewed(df, first_deliveries, ["transaction_id"], "left")
    return joined.select(*df.columns, is_redelivery.alias("redelivery"))


def find_clock_disagreements(
    payments: DataFrame, config: RuleConfig = RuleConfig()
) -> DataFrame:
    """Return alerts that fire under arrival time or producer event time, but not both."""
    by_arrival, by_producer = (
        rules.detect(rules.with_key_and_clock(payments, clock), config).withColumn(
            "on_arrival", F.lit(clock is None)
        )
        for clock in (None, event_time())
    )
    return (
        rules.alerts(by_arrival.unionByName(by_producer))
        .filter(F.col("rule") != HIGH_VALUE)
        .groupBy("seq", "rule", "card_key", delivery_delay().alias("delay_ms"))
        .agg(F.count("*").alias("clocks"), F.bool_or("on_arrival").alias("on_arrival"))
        .filter(F.col("clocks") == 1)
        .withColumn(
            "fires_on", F.when(F.col("on_arrival"), "arrival").otherwise("producer")
        )
        .select("seq", "rule", "card_key", "fires_on", "delay_ms")
    )


def redelivery_alert_changes(
    payments: DataFrame, config: RuleConfig = RuleConfig()
) -> DataFrame:
    """Report how deduplicating redelivered payments would change the alerts for each card and rule."""
    marked = _mark_redeliveries(
        rules.with_key_and_clock(payments), _first_deliveries(payments)
    )
    is_redelivery = F.col("redelivery")
    in_all = F.col("in_all")
    in_clean = F.col("in_clean")
    df = materialize(marked.select(*rules.JUDGED_COLUMNS, "seq", is_redelivery))
    # Evaluate both variants in one scan. The deduplicated one has its own aggregates, which exclude redeliveries.
    clean_aggs = rules.history_aggregates(config, among=~is_redelivery)
    history = rules.with_history_aggregates(
        df, config, **{f"clean_{name}": agg for name, agg in clean_aggs.items()}
    )
    fired_rules = rules.fired_rules(config)
    return (
        history.withColumn("all", fired_rules)
        .withColumns({name: F.col(f"clean_{name}") for name in clean_aggs})
        .withColumn("clean", F.when(is_redelivery, F.array()).otherwise(fired_rules))
        .withColumn("rule", F.explode(F.array_union("all", "clean")))
        .withColumns(
            {
                f"in_{variant}": F.array_contains(variant, F.col("rule"))
                for variant in ("all", "clean")
            }
        )
        .groupBy("card_key", "rule")
        .agg(
            F.count_if(in_all).alias("alerts_all"),
            F.count_if(in_clean).alias("alerts_clean"),
            F.count_if(is_redelivery).alias("on_redeliveries"),
            F.count_if(~is_redelivery & ~in_clean).alias("induced"),
            F.count_if(~in_all).alias("hidden"),
        )
        .filter("on_redeliveries + induced + hidden > 0")
    )


def classify_false_alerts(
    payments: DataFrame, config: RuleConfig = RuleConfig()
) -> DataFrame:
    """Classify each alert on an unlabelled payment by the first known false positive cause that matches."""
    label, rule = F.col("anomaly"), F.col("rule")
    detected = rules.detect(
        rules.with_key_and_clock(payments),
        config,
        previous=rules.previous_position("anomaly"),
        last_burst_ms=timeline.previous(F.when(label == FREQUENT, F.col("clock_ms"))),
    )
    false_alerts = rules.alerts(detected.filter(label.isNull()))
    cause = (
        F.when(F.col("redelivery"), "redelivery")
        .when(
            (rule != HIGH_VALUE) & (F.col("card_key") == UNKNOWN_CARD), "unknown_card"
        )
        .when(
            (rule == FREQUENT)
            & rules.is_recent(F.col("last_burst_ms"), config.freq_window_ms),
            "burst_tail",
        )
        .when(
            (rule == LOCATION_CHANGE) & (F.col("previous.anomaly") == LOCATION_CHANGE),
            "trip_home",
        )
        .otherwise("unexplained")
    )
    marked = _mark_redeliveries(false_alerts, _first_deliveries(payments))
    return marked.select("seq", "rule", "card_key", cause.alias("cause"))


def episode_recall(
    payments: DataFrame, config: RuleConfig = RuleConfig(), within_ms: int = MINUTE_MS
) -> DataFrame:
    """Compute recall per label, counting a case as detected if its rule fires on the card within `within_ms`.

    A burst is labelled on its first payment but cannot be flagged before its sixth, so row-level recall
    is near zero for bursts even when every burst raises an alert.
    """
    label, delay = F.col("label"), F.col("delay_ms")
    relevant_rules = F.array_intersect(
        F.lit(list(RULES)), F.array_append("detected_types", F.col("anomaly"))
    )
    events = materialize(
        rules.detect(rules.with_key_and_clock(payments), config)
        .withColumn("label", F.explode(relevant_rules))
        .select(
            "card_key",
            label,
            *rules.CLOCK_ORDER,
            label.eqNullSafe(F.col("anomaly")).alias("is_case"),
            F.array_contains("detected_types", label).alias("fires"),
        )
    )
    next_alert = timeline.upcoming(
        F.when(F.col("fires"), F.col("clock_ms")), inclusive=True
    )
    time_to_alert = F.try_subtract("alert_ms", "clock_ms")
    return (
        timeline.scan(
            events, ["card_key", "label"], rules.CLOCK_ORDER, alert_ms=next_alert
        )
        .filter("is_case")
        .withColumn("delay_ms", F.when(time_to_alert <= within_ms, time_to_alert))
        .groupBy(label)
        .agg(
            F.count("*").alias("cases"),
            F.count(delay).alias("caught"),
            F.count_if("fires").alias("caught_at_once"),
            (F.count(delay) / F.count("*")).alias("recall"),
            F.avg(delay).alias("mean_delay_ms"),
            F.max(delay).alias("max_delay_ms"),
        )
    )
