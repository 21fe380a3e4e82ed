"""Backtest alternative rule settings on labelled payments.

Scanning each card's history is the expensive step. Each backtest runs that scan once and evaluates its
candidates against the same history aggregates.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.config import FREQUENT, LOCATION_CHANGE, InjectionConfig, RuleConfig
from cardwatch.functions import confusion
from cardwatch.functions.confusion import SCORES
from cardwatch.functions.numbers import safe_divide
from cardwatch.operators import injection, rules, timeline
from cardwatch.sources.folders import materialize

CANDIDATE_THRESHOLDS = range(2, 21)
CANDIDATE_DISTANCES_KM = range(500, 4001, 100)

_SETTINGS_PER_PASS = 32
_PERIODS = ("train", "test")


def _is_labelled() -> Column:
    return F.col("anomaly").isNotNull()


def backtest_settings(payments: DataFrame, settings: DataFrame) -> DataFrame:
    """Return alert counts, accuracy metrics and the F1 rank for each row of `settings`."""
    rows = (row.asDict() for row in settings.toLocalIterator())
    candidates = ((row.pop("setting_id"), RuleConfig(**row)) for row in rows)
    batch_counts = []
    while configs := dict(itertools.islice(candidates, _SETTINGS_PER_PASS)):
        batch_counts.append(_count_outcomes(payments, configs))
    counts = functools.reduce(
        DataFrame.union,
        batch_counts or [_count_outcomes(payments, {0: RuleConfig()}).limit(0)],
    )

    results = materialize(counts.withColumns(confusion.ratios(SCORES)))
    f1_counts = results.groupBy("f1").count().withColumn("shortfall", -F.col("f1"))
    ranks = timeline.scan(
        f1_counts,
        [],
        ["shortfall"],
        better=timeline.running_sum(F.col("count"), inclusive=False),
    )
    rank = (F.coalesce("better", F.lit(0)) + 1).cast("int")
    return results.join(ranks, "f1").select(*results.columns, rank.alias("f1_rank"))


def _count_outcomes(
    payments: DataFrame, configs: Mapping[int, RuleConfig]
) -> DataFrame:
    """Count alerts and confusion outcomes for each setting.

    Each payment is encoded as one bitmask per rule, with one bit per setting. Few distinct masks occur,
    so they are aggregated before being exploded by setting.
    """

    def is_frequent(config: RuleConfig) -> Column:
        if not config.frequency_on:
            return F.lit(False)
        return rules.is_recent(
            F.col(f"start_{config.freq_threshold}"), config.freq_window_ms
        )

    def build_bitmask(predicate) -> Column:
        return sum(
            F.shiftleft(predicate(config).cast("bigint"), bit)
            for bit, config in enumerate(configs.values())
        )

    starts = {
        f"start_{c.freq_threshold}": rules.burst_start(c)
        for c in configs.values()
        if c.frequency_on
    }
    history = timeline.scan(
        rules.with_key_and_clock(payments),
        rules.CARD,
        rules.CLOCK_ORDER,
        previous=rules.previous_position(),
        **starts,
    )
    mask_counts = (
        history.withColumn("distance_km", rules.distance_km())
        .groupBy(
            _is_labelled().alias("labelled"),
            rules.is_high_value().alias("high"),
            build_bitmask(is_frequent).alias("frequent"),
            build_bitmask(
                lambda config: rules.is_location_change(config, F.col("distance_km"))
            ).alias("moved"),
        )
        .agg(F.count("*").alias("payments"))
    )
    freq_hit, loc_hit = (F.bit_get(name, "bit") == 1 for name in ("frequent", "moved"))
    weight = F.col("payments")
    return (
        _with_zero_count_row(mask_counts)
        .select(
            "*",
            F.posexplode(F.lit(list(configs)).cast("array<bigint>")).alias(
                "bit", "setting_id"
            ),
        )
        .groupBy("setting_id")
        .agg(
            F.sum(F.when(freq_hit, weight).otherwise(0)).alias("frequent_alerts"),
            F.sum(F.when(loc_hit, weight).otherwise(0)).alias("location_alerts"),
            *confusion.outcome_counts(
                confusion.outcome(
                    F.col("labelled"), F.col("high") | freq_hit | loc_hit
                ),
                weight,
            ),
        )
    )


def _with_zero_count_row(counts: DataFrame) -> DataFrame:
    """Append a zero-count row so that every candidate gets a row of zeros when the input is empty."""
    zero_row = counts.sparkSession.range(1, numPartitions=1).toDF("payments")
    return counts.unionByName(zero_row, allowMissingColumns=True)


def _recent_distance_km(config: RuleConfig) -> Column:
    return rules.if_recently_located(F.floor(rules.distance_km()), config)


def threshold_curves(
    payments: DataFrame, config: RuleConfig = RuleConfig()
) -> DataFrame:
    """Compute precision and recall at every observed threshold for the frequency and location rules.

    Each rule is evaluated against its own label.
    """
    levels = F.create_map(
        F.lit(FREQUENT),
        "window_count",
        F.lit(LOCATION_CHANGE),
        _recent_distance_km(config),
    )
    threshold_counts = materialize(
        rules.with_history_aggregates(rules.with_key_and_clock(payments), config)
        .select("anomaly", F.explode(levels).alias("rule", "level"))
        .groupBy("rule", F.coalesce("level", F.lit(0)).alias("threshold"))
        .agg(
            F.count("*").alias("payments"),
            F.count_if(F.col("anomaly") == F.col("rule")).alias("cases"),
        )
    )
    cumulative_counts = timeline.scan(
        threshold_counts.withColumn("descent", -F.col("threshold")),
        ["rule"],
        ["descent"],
        alerts=timeline.running_sum(F.col("payments")),
        hits=timeline.running_sum(F.col("cases")),
        misses=timeline.running_sum(F.col("cases"), inclusive=False).reversed(),
    )
    hits = F.col("hits")
    return cumulative_counts.filter(F.col("threshold") >= 1).select(
        "rule",
        "threshold",
        "alerts",
        "hits",
        (hits / F.col("alerts")).alias("precision"),
        safe_divide(hits, hits + F.coalesce("misses", F.lit(0))).alias("recall"),
    )


def tune_thresholds(payments: DataFrame, test_from_ms: int) -> DataFrame:
    """Grid search the count and distance thresholds for the best training F1, with a time-based train/test split.

    The test period starts at `test_from_ms`, inclusive. Ties go to the stricter setting. The result compares
    the tuned thresholds with the defaults in both periods.
    """
    default = RuleConfig()
    candidates = materialize(_count_candidate_outcomes(payments, test_from_ms, default))
    train_f1 = confusion.ratios(["f1"], within="train")["f1"]
    tuned = candidates.orderBy(
        train_f1.desc(), F.desc("freq_threshold"), F.desc("loc_distance_km")
    ).limit(1)
    baseline = candidates.filter(
        (F.col("freq_threshold") == default.freq_threshold)
        & (F.col("loc_distance_km") == default.loc_distance_km)
    )
    return (
        baseline.withColumn("setting", F.lit("default"))
        .union(tuned.withColumn("setting", F.lit("tuned")))
        .select(
            "*",
            F.explode(
                F.map_from_arrays(F.lit(list(_PERIODS)), F.array(*_PERIODS))
            ).alias("period", "counts"),
        )
        .select("setting", "period", "freq_threshold", "loc_distance_km", "counts.*")
        .withColumns(confusion.ratios(["f1"]))
    )


def _count_candidate_outcomes(
    payments: DataFrame, test_from_ms: int, config: RuleConfig
) -> DataFrame:
    """Return train and test confusion counts for each candidate pair of thresholds.

    Payments are first bucketed by the strictest thresholds that flag them, so the size of the aggregate
    is bounded by the grid rather than the input.
    """
    distance = F.least(
        F.coalesce(_recent_distance_km(config), F.lit(0)),
        F.lit(CANDIDATE_DISTANCES_KM[-1]),
    )
    bucket_counts = (
        rules.with_history_aggregates(rules.with_key_and_clock(payments), config)
        .groupBy(
            F.when(F.col("arrival_ts_ms") < test_from_ms, "train")
            .otherwise("test")
            .alias("period"),
            _is_labelled().alias("labelled"),
            rules.is_high_value().alias("high"),
            F.least("window_count", F.lit(CANDIDATE_THRESHOLDS[-1])).alias(
                "count_level"
            ),
            (
                F.floor(distance / CANDIDATE_DISTANCES_KM.step)
                * CANDIDATE_DISTANCES_KM.step
            ).alias("distance_level"),
        )
        .agg(F.count("*").alias("payments"))
    )
    is_flagged = F.expr(
        "high or count_level >= freq_threshold or distance_level >= loc_distance_km"
    )
    outcome = confusion.outcome(F.col("labelled"), is_flagged)
    period_counts = (
        F.struct(
            *confusion.outcome_counts(
                F.when(F.col("period") == period, outcome), F.col("payments")
            )
        ).alias(period)
        for period in _PERIODS
    )
    return (
        _with_zero_count_row(bucket_counts)
        .withColumn("freq_threshold", F.explode(F.lit(list(CANDIDATE_THRESHOLDS))))
        .withColumn("loc_distance_km", F.explode(F.lit(list(CANDIDATE_DISTANCES_KM))))
        .groupBy("freq_threshold", "loc_distance_km")
        .agg(*period_counts)
    )


def backtest_injected(
    payments: DataFrame,
    injection_config: InjectionConfig = InjectionConfig(),
    config: RuleConfig = RuleConfig(),
) -> DataFrame:
    """Clear existing labels, inject anomalies and score the result, adding a prediction and `outcome` to each row."""
    injected = injection.inject_anomalies(
        payments.withColumn("anomaly", F.lit(None).cast("string")), injection_config
    )
    scored = rules.detect(rules.with_key_and_clock(injected), config).withColumns(
        rules.verdict_columns()
    )
    return scored.withColumn("outcome", confusion.recorded_outcome())
