"""Jobs that backtest the rules and their settings against the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.functions.payments import flatten_column_names
from cardwatch.operators import accuracy, backtests, diagnostics
from cardwatch.plans import inputs
from cardwatch.sources.folders import new_work_path
from cardwatch.sources.versioned import publish

# Train/test split at 2025-03-06 00:00 UTC. Training uses only earlier arrivals; the rest form the test set.
TEST_FROM_MS = 1_741_219_200_000


def backtest_rule_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest and rank every candidate detector configuration on the labelled archive."""
    return backtests.backtest_settings(
        inputs.archive(spark, data_dir), inputs.rule_settings(spark, data_dir)
    )


def backtest_injected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest without trusted labels: inject synthetic anomalies, score the data, and write the results and metrics."""
    output_dir = new_work_path(spark, "backtest")
    payment_columns = [
        "seq",
        "added_no",
        "arrival_ts_ms",
        "card_id",
        "location",
        "transaction_value",
        "spending_limit",
    ]
    evaluation_columns = ["ground_truth_anomaly", "detected_types", "outcome"]
    results = backtests.backtest_injected(inputs.archive(spark, data_dir)).select(
        *payment_columns, *evaluation_columns, "anomaly"
    )
    scored = publish(results, f"{output_dir}/scored")
    publish(accuracy.accuracy_report(scored), f"{output_dir}/accuracy")
    publish(accuracy.recall_by_type(scored), f"{output_dir}/recall")
    return scored.select(
        *flatten_column_names(payment_columns), *evaluation_columns
    ).withColumnRenamed("ground_truth_anomaly", "label")


def rule_threshold_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the frequency and location rules at every count and distance threshold."""
    return backtests.threshold_curves(inputs.archive(spark, data_dir))


def tune_rule_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune count and distance thresholds on the training set, and compare them with the defaults on the test set."""
    return backtests.tune_thresholds(inputs.archive(spark, data_dir), TEST_FROM_MS)


def clock_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts caused only by a delivery backlog, and alerts missed because of late delivery."""
    return diagnostics.find_clock_disagreements(inputs.archive(spark, data_dir))


def redelivery_alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how double-counting redelivered payments changes each card's alerts."""
    return diagnostics.redelivery_alert_changes(inputs.archive(spark, data_dir))


def false_alert_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each false positive (an alert on an unlabelled payment) to a known limitation of the rules."""
    return diagnostics.classify_false_alerts(inputs.archive(spark, data_dir))


def episode_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall and time to detection per label. An episode is detected if its rule fires within a minute."""
    return diagnostics.episode_recall(inputs.archive(spark, data_dir))
