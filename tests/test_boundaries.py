"""Boundary tests with hand-computed expected values and a row on either side of each threshold."""

from __future__ import annotations

import pytest

from cardwatch.config import DAY_MS, FREQUENT, HIGH_VALUE
from cardwatch.operators import diagnostics, habits, networks, panels, review, traffic
from tests.builders import (
    NAN,
    make_dataframe,
    make_payment,
    payments,
    make_stored_transaction,
)
from tests.support import index_by


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def sample(metric: str, time_ms: int, value: float, **labels: str) -> dict:
    return {"metric": metric, "labels": labels, "ts_ms": time_ms, "value": float(value)}


def test_card_history_includes_only_strictly_earlier_rows_within_one_day(spark):
    rows = [
        make_stored_transaction("too old", -0.001, transaction_value=900.0),
        make_stored_transaction("oldest", 0, transaction_value=1.006, anomaly=True),
        make_stored_transaction("B", DAY_MS - 0.001, transaction_value=2.004),
        make_stored_transaction("a", DAY_MS - 0.001, transaction_value=NAN),
        make_stored_transaction("tied", DAY_MS, transaction_value=800.0),
        make_stored_transaction("alert", DAY_MS, anomaly=True),
        make_stored_transaction("alone", DAY_MS, anomaly=True, card_id="other"),
        make_stored_transaction("no card", DAY_MS, anomaly=True, card_id=None),
    ]
    history_df = review.alert_card_history(
        make_dataframe(spark, "stored_transactions", rows)
    )
    columns = (
        "transaction_id",
        "prior_rows",
        "prior_alerts",
        "prior_value",
        "prior_max",
        "previous_id",
    )
    assert collect_sorted_tuples(history_df, *columns) == [
        ("alert", 3, 1, 3.01, 2.004, "a"),
        ("alone", 0, 0, 0.0, None, None),
        ("oldest", 1, 0, 900.0, 900.0, "too old"),
    ]


def test_user_velocity_window_is_inclusive_and_requires_six_payments(spark):
    events = [
        (0, "a"),
        (1, "b"),
        (2, None),
        (3, "UNKNOWN"),
        (4, None),
        (60_000, None),
        (60_001, None),
        (60_003, None),
    ]
    rows = [
        make_payment(seq, time_ms, card_id=card_id)
        for seq, (time_ms, card_id) in enumerate(events)
    ]
    rows += [
        make_payment(20, 5, card_id=None, user_id=None),
        *(make_payment(seq, 0, user_id="") for seq in range(30, 36)),
    ]
    alerts_df = habits.find_user_velocity_alerts(payments(spark, rows))
    assert collect_sorted_tuples(
        alerts_df, "seq", "user_count", "distinct_cards", "card_rule_fired"
    ) == [
        (5, 6, 3, False),
        (6, 6, 2, True),
    ]


def test_risk_propagates_one_hop_per_iteration_for_ten_iterations(spark):
    # A chain of 13 cards, each sharing a user with the next. Only the first has an alert.
    edges = [(user + offset, user) for user in range(12) for offset in (0, 1)]
    rows = [
        make_stored_transaction(
            f"{card} {user}", card_id=str(card), user_id=str(user), anomaly=card == 0
        )
        for card, user in edges
    ]
    rows += [
        make_stored_transaction(
            "unknown", card_id="UNKNOWN", user_id="11", anomaly=True
        ),
        make_stored_transaction("", card_id="0", user_id=""),
    ]
    risk_by_card = index_by(
        "card_id",
        networks.risk_propagation(make_dataframe(spark, "stored_transactions", rows)),
        "risk",
    )
    # Each hop to a new card halves the risk three times: in the user mean, the card mean and the blending step.
    assert (len(risk_by_card), risk_by_card["10"], risk_by_card["11"]) == (
        13,
        8.0**-10,
        0,
    )
    assert sum(risk_by_card[str(card)] for card, _ in edges) == pytest.approx(1)


def test_consumer_lag_requires_head_offset_under_five_minutes_old(spark):
    head_samples = [(1000, 50), (1000, 70), (2000, NAN)]
    rows = [
        sample(panels.TOPIC_OFFSET, *head_sample, topic="t", partition="0")
        for head_sample in head_samples
    ]
    rows.append(sample(panels.TOPIC_OFFSET, 900, 5000, topic="t", partition="1"))
    commits = [(999, 10), (1000, 20), (300_999, 80), (301_000, 90)]
    rows += [
        sample(
            panels.CONSUMER_OFFSET, *commit, topic="t", partition="0", consumergroup="g"
        )
        for commit in commits
    ]
    assert collect_sorted_tuples(
        panels.consumer_lag(make_dataframe(spark, "metric_samples", rows)),
        "ts_ms",
        "head",
        "lag_messages",
    ) == [
        (999, None, None),
        (1000, 70, 50),
        (300_999, 70, -10),
        (301_000, None, None),
    ]


def test_detects_outage_on_failed_scrape_or_gap_over_fifteen_seconds(spark):
    scrapes = [
        (-5, 0),
        (0, 1),
        (0, 0),
        (15_000, 1),
        (30_001, 1),
        (30_002, NAN),
        (30_002, 0),
        (30_003, 1),
        (30_004, 2),
    ]
    outages_df = panels.scrape_outages(
        make_dataframe(
            spark, "metric_samples", [sample("up", *scrape) for scrape in scrapes]
        )
    )
    assert collect_sorted_tuples(
        outages_df, "start_ms", "end_ms", "duration_ms", "failed_scrapes"
    ) == [
        (-5, 0, 5, 1),
        (15_000, 30_001, 15_001, 0),
        (30_001, 30_003, 2, 1),
        (30_003, None, None, 1),
    ]


def test_episode_recall_requires_matching_rule_within_one_minute(spark):
    over_limit = {"transaction_value": 1000.01}
    rows = [
        make_payment(1, 0, card_id="at once", anomaly=HIGH_VALUE, **over_limit),
        make_payment(2, 0, card_id="at once", anomaly=HIGH_VALUE),
        make_payment(3, 0, card_id="just", anomaly=HIGH_VALUE),
        make_payment(4, 60_000, card_id="just", anomaly=FREQUENT, **over_limit),
        make_payment(5, 0, card_id="late", anomaly=HIGH_VALUE),
        make_payment(6, 60_001, card_id="late", anomaly="other", **over_limit),
    ]
    recall_df = diagnostics.episode_recall(payments(spark, rows))
    assert collect_sorted_tuples(recall_df, *recall_df.columns) == [
        (FREQUENT, 1, 0, 0, 0.0, None, None),
        (HIGH_VALUE, 4, 2, 1, 0.5, 30_000.0, 60_000),
    ]


def test_write_backlog_interval_includes_scoring_time_and_excludes_write_time(
    spark, slicing
):
    intervals = [
        (10, 20),
        (20, 30.9),
        (25, 240_000),
        (59_999, 60_000),
        (50, 60_005),
        (7, 7.5),
        (None, 5),
        (9, 8),
    ]
    rows = [
        make_stored_transaction(str(i), written_ms, proc_ts_ms=scored_ms)
        for i, (scored_ms, written_ms) in enumerate(intervals)
    ]
    backlog_df = traffic.write_backlog(
        make_dataframe(spark, "stored_transactions", rows)
    )
    assert collect_sorted_tuples(backlog_df, *backlog_df.columns) == [
        (0, 5, 2, 3, 59_999, 3, 59_974),
        (60_000, 0, 2, 2, 60_000, 1, 119_974),
        (240_000, 0, 1, 0, 240_000, 0, None),
    ]
