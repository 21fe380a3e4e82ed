"""Jobs that evaluate recorded predictions against ground-truth labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.functions.confusion import ERROR_RATES, SCORES
from cardwatch.operators import accuracy
from cardwatch.plans import inputs


def binarize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each stored transaction's ground-truth label and prediction as 0 or 1."""
    return accuracy.binarize_labels(inputs.stored_transactions(spark, data_dir)).select(
        "transaction_id", "y_true", "y_pred"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true and false positives and negatives across stored transactions."""
    return accuracy.confusion_matrix(inputs.stored_transactions(spark, data_dir))


def accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, precision, recall, F1, FPR and FNR. Fails if the store is empty."""
    return accuracy.accuracy_report(inputs.stored_transactions(spark, data_dir))


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for the stored alerts."""
    return accuracy_report(spark, data_dir).select(*SCORES)


def error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the false positive and false negative rates."""
    return accuracy_report(spark, data_dir).select(*ERROR_RATES)


def recall_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall for each known anomaly type."""
    return accuracy.recall_by_type(inputs.stored_transactions(spark, data_dir))


def accuracy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly accuracy with a trailing 24-hour window to detect drift."""
    return accuracy.accuracy_trend(inputs.stored_transactions(spark, data_dir))


def accuracy_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for the five metrics, resampling by card as a card's alerts are correlated."""
    return accuracy.accuracy_intervals(inputs.stored_transactions(spark, data_dir))


def rule_label_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate ground-truth labels against fired rule combinations to show which rules detect each type."""
    return accuracy.rule_label_matrix(inputs.scored_log(spark, data_dir))
