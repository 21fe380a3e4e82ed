"""Evaluation jobs in DuckDB SQL."""

from cardwatch.plans import common_sql
from cardwatch.plans.common_sql import (
    F1,
    INGEST_MS,
    LATEST_LOG_ROWS,
    RULE_NAMES,
    SCORES,
    confusion_counts,
    floor_to_period,
)

BINARIZE_LABELS = """
    SELECT transaction_id, (ground_truth_anomaly IS NOT NULL)::INTEGER AS y_true, (anomaly IS TRUE)::INTEGER AS y_pred
    FROM stored_transactions"""

CONFUSION_MATRIX = f"SELECT {confusion_counts()} FROM stored_transactions"
PRECISION_RECALL_F1 = f"SELECT {SCORES} FROM ({CONFUSION_MATRIX})"
ERROR_RATES = f"SELECT {common_sql.ERROR_RATES} FROM ({CONFUSION_MATRIX})"
ACCURACY_REPORT = f"SELECT tp + fp + tn + fn AS total, *, {SCORES}, {common_sql.ERROR_RATES} FROM ({CONFUSION_MATRIX})"

RECALL_BY_TYPE = f"""
    SELECT ground_truth_anomaly AS label, list_position(list_value{RULE_NAMES}, ground_truth_anomaly) AS report_order,
        count(*) AS cases, count(*) FILTER (anomaly) AS detected, detected / cases AS recall
    FROM stored_transactions WHERE ground_truth_anomaly IN {RULE_NAMES} GROUP BY ground_truth_anomaly"""

ACCURACY_TREND = f"""
    WITH hourly AS (
        SELECT {floor_to_period(INGEST_MS, 3_600_000)} AS hour_ms, {confusion_counts()} FROM stored_transactions GROUP BY ALL)
    SELECT *, {SCORES}, (
        SELECT {F1} FROM (
            SELECT sum(tp) AS tp, sum(fp) AS fp, sum(fn) AS fn FROM hourly earlier
            WHERE hourly.hour_ms - earlier.hour_ms BETWEEN 0 AND 23 * 3600000)) AS f1_24h
    FROM hourly"""

RULE_LABEL_MATRIX = f"""
    SELECT *, transactions / sum(transactions) OVER (PARTITION BY label) AS share_of_label,
        transactions / sum(transactions) OVER (PARTITION BY high_value, frequent_transaction, location_change)
            AS share_of_combination
    FROM (
        SELECT CASE WHEN ground_truth_anomaly IS NULL THEN 'none'
                WHEN ground_truth_anomaly IN {RULE_NAMES} THEN ground_truth_anomaly ELSE 'other' END AS label,
            list_contains(detected_types, 'high_value') IS TRUE AS high_value,
            list_contains(detected_types, 'frequent_transaction') IS TRUE AS frequent_transaction,
            list_contains(detected_types, 'location_change') IS TRUE AS location_change,
            count(*) AS transactions
        FROM {LATEST_LOG_ROWS} GROUP BY ALL)"""
