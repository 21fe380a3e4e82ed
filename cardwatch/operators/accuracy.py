"""Accuracy metrics that compare recorded predictions with ground truth labels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.config import HOUR_MS, RULES
from cardwatch.functions import confusion
from cardwatch.functions.confusion import OUTCOMES, RATIOS, SCORES
from cardwatch.functions.payments import card_key, ingest_ms
from cardwatch.functions.times import floor_to
from cardwatch.operators.upserts import compact_log

_PROFILES_PER_DRAW = 256


class EmptyStoreError(ValueError):
    def __init__(self) -> None:
        super().__init__(
            "the store holds no transactions, so there is no accuracy to report"
        )


def _require_non_empty(scored: DataFrame) -> DataFrame:
    if scored.isEmpty():
        raise EmptyStoreError
    return scored


def binarize_labels(scored: DataFrame) -> DataFrame:
    """Add the ground truth and the prediction as 0/1 columns `y_true` and `y_pred`."""
    actual = confusion.is_labelled()
    predicted = confusion.is_flagged()
    return scored.withColumns(
        {"y_true": actual.cast("int"), "y_pred": predicted.cast("int")}
    )


def confusion_matrix(scored: DataFrame, *group_cols) -> DataFrame:
    """Return the four confusion matrix counts, overall or grouped by `group_cols`."""
    return scored.groupBy(*group_cols).agg(
        *confusion.outcome_counts(confusion.recorded_outcome())
    )


def accuracy_report(scored: DataFrame) -> DataFrame:
    """Return one row of confusion counts and five metrics. Raise `EmptyStoreError` on empty input."""
    total = sum(map(F.col, OUTCOMES)).alias("total")
    return (
        confusion_matrix(_require_non_empty(scored))
        .select(total, *OUTCOMES)
        .withColumns(confusion.ratios())
    )


def accuracy_by_scope(scored: DataFrame) -> DataFrame:
    """Return confusion counts and metrics, overall and per known label. Raise `EmptyStoreError` on empty input."""
    label = F.col("ground_truth_anomaly")
    scopes = F.array_compact(F.array(F.lit("all"), F.when(label.isin(*RULES), label)))
    scoped = _require_non_empty(scored).withColumn("scope", F.explode(scopes))
    return confusion_matrix(scoped, "scope").withColumns(confusion.ratios())


def recall_by_type(scored: DataFrame) -> DataFrame:
    """Compute recall per known label. A case counts as detected if any rule flagged it."""
    label = F.col("ground_truth_anomaly")
    report_order = F.array_position(F.lit(list(RULES)), label).cast("int")
    return (
        scored.where(label.isin(*RULES))
        .groupBy(label.alias("label"), report_order.alias("report_order"))
        .agg(F.count("*").alias("cases"), F.count_if("anomaly").alias("detected"))
        .withColumn("recall", F.col("detected") / F.col("cases"))
    )


def accuracy_trend(stored: DataFrame, trailing_hours: int = 24) -> DataFrame:
    """Compute hourly accuracy by ingestion time, with a rolling F1 over the last `trailing_hours` hours."""
    hourly = confusion_matrix(stored, floor_to(ingest_ms(), HOUR_MS).alias("hour_ms"))
    age = F.col("age")
    return (
        hourly.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(trailing_hours - 1)))
        )
        .groupBy((F.col("hour_ms") + age.cast("bigint") * HOUR_MS).alias("hour_ms"))
        .agg(
            *(F.sum(F.when(age == 0, F.col(name))).alias(name) for name in OUTCOMES),
            F.struct(*(F.sum(name).alias(name) for name in OUTCOMES)).alias("trailing"),
        )
        .where(F.col("tp").isNotNull())
        .withColumns(
            {
                **confusion.ratios(SCORES),
                "f1_24h": confusion.ratios(["f1"], within="trailing")["f1"],
            }
        )
        .drop("trailing")
    )


def rule_label_matrix(log: DataFrame) -> DataFrame:
    """Count the latest version of each transaction by ground truth label and combination of fired rules."""
    ground_truth = F.col("ground_truth_anomaly")
    count = F.col("transactions")
    label = (
        F.when(ground_truth.isNull(), "none")
        .when(ground_truth.isin(*RULES), ground_truth)
        .otherwise("other")
    )
    rule_flags = (
        F.array_contains("detected_types", rule).eqNullSafe(True).alias(rule)
        for rule in RULES
    )
    return (
        compact_log(log, last=["ground_truth_anomaly", "detected_types"])
        .groupBy(label.alias("label"), *rule_flags)
        .agg(F.count("*").alias("transactions"))
        .withColumn(
            "share_of_label", count / F.sum(count).over(Window.partitionBy("label"))
        )
        .withColumn(
            "share_of_combination",
            count / F.sum(count).over(Window.partitionBy(*RULES)),
        )
    )


def accuracy_intervals(
    scored: DataFrame, replicates: int = 2000, seed: int = 42
) -> DataFrame:
    """Estimate each metric and its 95% confidence interval using a Poisson bootstrap clustered by card.

    Cards with the same profile (the four confusion counts) are interchangeable, and a sum of Poisson weights is
    also Poisson. Each distinct profile therefore needs one draw per replicate, however many cards share it.
    """

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Replicate 0 gives every card a weight of 1, which yields the point estimate.
        totals = np.zeros((replicates + 1, len(OUTCOMES)), dtype=np.int64)
        for batch in batches:
            for start in range(0, len(batch), _PROFILES_PER_DRAW):
                chunk = batch.iloc[start : start + _PROFILES_PER_DRAW]
                counts, cards = (
                    chunk[list(OUTCOMES)].to_numpy(),
                    chunk["cards"].to_numpy(),
                )
                weights = [
                    np.random.default_rng([seed, *row]).poisson(n, replicates)
                    for row, n in zip(counts, cards)
                ]
                totals += np.column_stack([cards, weights]).T @ counts
        yield pd.DataFrame(totals, columns=OUTCOMES).assign(
            replicate=np.arange(replicates + 1)
        )

    is_estimate = F.col("replicate") == 0
    value = F.col("value")
    return (
        confusion_matrix(_require_non_empty(scored), card_key())
        .groupBy(*OUTCOMES)
        .agg(F.count("*").alias("cards"))
        .mapInPandas(
            resample, "tp bigint, fp bigint, tn bigint, fn bigint, replicate bigint"
        )
        .groupBy("replicate")
        .agg(*(F.sum(name).alias(name) for name in OUTCOMES))
        .withColumns(confusion.ratios())
        .unpivot("replicate", list(RATIOS), "metric", "value")
        .groupBy("metric")
        .agg(
            F.max(F.when(is_estimate, value)).alias("estimate"),
            F.percentile(F.when(~is_estimate, value), 0.025).alias("ci_low"),
            F.percentile(F.when(~is_estimate, value), 0.975).alias("ci_high"),
        )
    )
