from __future__ import annotations

import numpy as np
import pytest

from cardwatch.config import FREQUENT, HIGH_VALUE, LOCATION_CHANGE
from cardwatch.functions.payments import card_key
from cardwatch.operators import accuracy, backtests
from cardwatch.plans import evaluation
from cardwatch.sources.tables import load
from tests import brute_force
from tests.builders import (
    make_dataframe,
    make_edge_case_payments,
    payments,
    make_stored_transaction,
)
from tests.support import assert_same_rows, index_by


def make_store_df(spark, labelled_predictions):
    rows = [
        make_stored_transaction(f"t{i}", ground_truth_anomaly=label, anomaly=prediction)
        for i, (label, prediction) in enumerate(labelled_predictions)
    ]
    return make_dataframe(spark, "stored_transactions", rows)


def test_report_matches_hand_computed_metrics(spark):
    positives = [
        (HIGH_VALUE, True),
        ("", True),
        (FREQUENT, None),
        (LOCATION_CHANGE, True),
        (LOCATION_CHANGE, False),
    ]
    store_df = make_store_df(
        spark, [*positives, (None, True), (None, None), *[(None, False)] * 3]
    )
    assert tuple(accuracy.accuracy_report(store_df).first()) == (
        10,
        3,
        1,
        4,
        2,
        0.75,
        0.6,
        2 / 3,
        0.2,
        0.4,
    )
    assert index_by("label", accuracy.recall_by_type(store_df), "recall") == {
        HIGH_VALUE: 1,
        FREQUENT: 0,
        LOCATION_CHANGE: 0.5,
    }


def test_undefined_ratios_are_zero(spark):
    assert tuple(
        accuracy.accuracy_report(make_store_df(spark, [(None, False)])).first()
    ) == (1, 0, 0, 1, 0, 0, 0, 0, 0, 0)


@pytest.mark.parametrize(
    "report",
    [accuracy.accuracy_report, accuracy.accuracy_by_scope, accuracy.accuracy_intervals],
)
def test_empty_store_raises_error(spark, report):
    with pytest.raises(accuracy.EmptyStoreError):
        report(make_store_df(spark, []))


def test_confidence_intervals_match_card_level_bootstrap(spark, data_dir):
    store_df = load(spark, data_dir, "stored_transactions")
    card_counts = np.array(
        [row[1:] for row in accuracy.confusion_matrix(store_df, card_key()).collect()]
    )
    bootstrap_weights = np.random.default_rng(0).multinomial(
        len(card_counts), np.full(len(card_counts), 1 / len(card_counts)), 10_000
    )
    tp, fp, tn, fn = (bootstrap_weights @ card_counts).T
    bootstrap_metrics = {
        "precision": tp / (tp + fp),
        "recall": tp / (tp + fn),
        "f1": 2 * tp / (2 * tp + fp + fn),
        "fpr": fp / (fp + tn),
        "fnr": fn / (tp + fn),
    }
    intervals_df = evaluation.accuracy_intervals(spark, data_dir)
    point_estimates = accuracy.accuracy_report(store_df).first()
    intervals = index_by("metric", intervals_df)
    for metric, values in bootstrap_metrics.items():
        row, bounds = intervals[metric], np.percentile(values, [0.5, 6, 94, 99.5])
        assert row["estimate"] == point_estimates[metric]
        assert (
            bounds[0] <= row["ci_low"] <= bounds[1]
            and bounds[2] <= row["ci_high"] <= bounds[3]
        )
    assert_same_rows(accuracy.accuracy_intervals(store_df.repartition(3)), intervals_df)


def test_tuning_reports_empty_period_and_breaks_ties_toward_strict_settings(spark):
    rows = backtests.tune_thresholds(
        payments(spark, make_edge_case_payments(50)), test_from_ms=-(10**9)
    ).collect()
    totals = {(*row[:4], row.tp + row.fp + row.tn + row.fn) for row in rows}
    assert totals == {
        ("default", "train", 6, 1500, 0),
        ("default", "test", 6, 1500, 50),
        ("tuned", "train", 20, 4000, 0),
        ("tuned", "test", 20, 4000, 50),
    }


def test_backtest_evaluates_all_settings_across_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(backtests, "_SETTINGS_PER_PASS", 2)
    rows = make_edge_case_payments(200)
    base_settings = {
        "freq_window_sec": 60,
        "loc_window_min": 15,
        "loc_distance_km": 1500.0,
    }
    settings_df = make_dataframe(
        spark,
        "rule_settings",
        [base_settings | {"setting_id": n, "freq_threshold": n} for n in range(1, 6)],
    )
    actual = index_by(
        "setting_id",
        backtests.backtest_settings(payments(spark, rows), settings_df),
        "frequent_alerts",
    )
    configs = {n: backtests.RuleConfig(freq_threshold=n) for n in range(1, 6)}
    assert actual == {
        n: sum(
            FREQUENT in fired_rules
            for fired_rules in brute_force.evaluate_rules(rows, config)
        )
        for n, config in configs.items()
    }
