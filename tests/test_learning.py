"""Evaluate the models on held-out payments, using the rules as a baseline."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from cardwatch.learning import classifier, features, outliers, segments
from cardwatch.plans import models
from cardwatch.plans.backtesting import TEST_FROM_MS
from cardwatch.plans.common_sql import SCORED_ARCHIVE
from cardwatch.sources.tables import load
from cardwatch.sources.versioned import VersionedTable
from tests.builders import make_edge_case_payments, make_payment, payments
from tests.support import assert_same_rows, index_by, run_sql


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def f1(predictions: pd.Series, labels: pd.Series) -> float:
    return 2 * (predictions & labels).sum() / (predictions.sum() + labels.sum())


@pytest.fixture(scope="module")
def verdicts(data_dir) -> pd.DataFrame:
    sql = f"SELECT seq, arrival_ts_ms, anomaly IS NOT NULL AS truth, flagged FROM {SCORED_ARCHIVE}"
    return run_sql(data_dir, sql).to_pandas()


@pytest.fixture(scope="module")
def cards(spark, odd_dir):
    return load(spark, odd_dir, "cards")


def join_with_verdicts(result_df, verdicts: pd.DataFrame) -> pd.DataFrame:
    rows = result_df.toPandas().merge(
        verdicts, how="outer", on="seq", validate="one_to_one"
    )
    assert (rows.labelled == rows.truth).all()
    return rows


def assert_auc_exceeds_rules(rows: pd.DataFrame) -> None:
    assert (
        rows.score.between(0, 1).all() and (rows.predicted == (rows.score >= 0.5)).all()
    )
    assert f1(rows.predicted, rows.truth) > f1(rows.flagged, rows.truth)
    assert area_under_roc(rows.score, rows.truth) > area_under_roc(
        rows.flagged, rows.truth
    )


def test_classifier_outperforms_rules_on_held_out_payments(spark, data_dir, verdicts):
    rows = join_with_verdicts(
        models.learn_anomaly_classifier(spark, data_dir),
        verdicts[verdicts.arrival_ts_ms >= TEST_FROM_MS],
    )
    assert (rows.rule_flag == rows.flagged).all()
    assert_auc_exceeds_rules(rows)


def test_streaming_scores_match_batch_scores(spark, data_dir, verdicts):
    rows = join_with_verdicts(
        models.stream_model_scoring(spark, data_dir),
        verdicts[verdicts.arrival_ts_ms >= TEST_FROM_MS],
    )
    assert (rows.score == rows.batch_score).all()
    assert_auc_exceeds_rules(rows)


def test_saved_model_scores_edge_cases_without_label_or_temporal_leakage(
    spark, cards, tmp_path
):
    rows = make_edge_case_payments(400)
    test_from_ms = rows[200]["arrival_ts_ms"]
    predictions_df = classifier.learn_and_evaluate(
        payments(spark, rows), cards, test_from_ms, str(tmp_path)
    )
    held_out_scores = index_by("seq", predictions_df, "score")
    assert set(
        index_by("detector", VersionedTable(spark, str(tmp_path / "accuracy")).read())
    ) == {"model", "rules"}

    unlabelled_df = features.build_batch_features(
        payments(spark, [row | {"anomaly": None} for row in rows[:300]]), cards
    )
    reloaded_scores = index_by(
        "seq",
        classifier.predict(PipelineModel.load(str(tmp_path / "model")), unlabelled_df),
        "score",
    )
    assert all(
        reloaded_scores[row["seq"]] == held_out_scores[row["seq"]]
        for row in rows[200:300]
    )


def test_model_trained_without_anomalies_scores_zero(spark, cards):
    features_df = features.build_batch_features(
        payments(spark, [make_payment(seq, seq) for seq in range(9)]), cards
    )
    assert set(
        index_by(
            "seq",
            classifier.predict(classifier.train(features_df), features_df),
            "score",
        ).values()
    ) == {0.0}


def test_outlier_detection_flags_top_five_percent_with_auc_comparable_to_rules(
    spark, data_dir, verdicts
):
    rows = join_with_verdicts(models.unsupervised_outliers(spark, data_dir), verdicts)
    ranked = rows.sort_values(["score", "seq"], ascending=[False, True])
    outlier_count = math.ceil(len(rows) / 20)
    assert ranked.outlier.tolist() == [True] * outlier_count + [False] * (
        len(rows) - outlier_count
    )
    assert (
        area_under_roc(rows.score, rows.truth)
        >= area_under_roc(rows.flagged, rows.truth) - 0.05
    )


def test_outlier_scores_are_finite_and_ignore_labels(spark, cards, slicing):
    rows = make_edge_case_payments(201)
    result_df = outliers.detect_outliers(payments(spark, rows), cards).drop("labelled")
    relabelled_df = payments(spark, [row | {"anomaly": "other"} for row in rows])
    assert_same_rows(
        outliers.detect_outliers(relabelled_df, cards).drop("labelled"), result_df
    )
    scores = result_df.toPandas()
    assert np.isfinite(scores.score).all() and scores.outlier.sum() == 11


def test_cluster_inertia_is_close_to_best_reference_kmeans_run(spark, data_dir):
    actual = models.card_segments(spark, data_dir).toPandas().sort_values("card_id")
    sql = """
        SELECT ln(count(*)), avg(ln(transaction_value)), stddev_pop(ln(transaction_value)) FROM card_transactions
        WHERE card_id IS NOT NULL AND isfinite(transaction_value) AND transaction_value > 0
        GROUP BY card_id HAVING count(*) >= 5 ORDER BY card_id"""
    profiles = run_sql(data_dir, sql).to_pandas().to_numpy()
    assert actual[list(segments.PROFILE_FEATURES)].to_numpy() == pytest.approx(profiles)
    points = (profiles - profiles.mean(axis=0)) / profiles.std(axis=0)

    def compute_squared_distances(assignments: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [
                points[assignments == segment].mean(axis=0)
                for segment in np.unique(assignments)
            ]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_inertia(seed: int) -> float:
        initial_centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        assignments = (
            ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        )
        for _ in range(30):
            assignments = compute_squared_distances(assignments).argmin(axis=1)
        return compute_squared_distances(assignments).min(axis=1).sum()

    labels = actual.segment.to_numpy()
    assert (
        set(labels) == {0, 1, 2, 3}
        and (compute_squared_distances(labels).argmin(axis=1) == labels).mean() >= 0.95
    )
    assert compute_squared_distances(labels)[
        np.arange(len(labels)), labels
    ].sum() <= 1.25 * min(map(compute_kmeans_inertia, range(100)))


@pytest.mark.parametrize("cards_in_use", [0, 2])
def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark, cards_in_use):
    rows = [
        make_payment(seq, 0, card_id=f"card {seq // 5}")
        for seq in range(5 * cards_in_use + 1)
    ]
    assert (
        list(
            index_by(
                "card_id", segments.cluster_cards(payments(spark, rows)), "segment"
            ).values()
        )
        == [0] * cards_in_use
    )
