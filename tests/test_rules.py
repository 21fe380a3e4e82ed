from __future__ import annotations

import math
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cardwatch.config import (
    FREQUENT,
    HIGH_VALUE,
    LOCATION_CHANGE,
    RULES,
    STRICT_RULES,
    RuleConfig,
)
from cardwatch.functions.geo import haversine_km
from cardwatch.functions.numbers import to_money
from cardwatch.functions.payments import event_time
from cardwatch.operators import cooldown, rules
from cardwatch.schemas import LOCATION_TYPE
from cardwatch.sources.tables import load
from tests import brute_force
from tests.builders import (
    INF,
    NAN,
    make_edge_case_payments,
    make_payment,
    payments,
    place,
)
from tests.support import index_by, get_query_plan, collect_rows


def get_flagged_row_numbers(
    spark, rule: str, cases: dict[str, list[dict]]
) -> dict[str, list[int]]:
    """Score each case as a separate card and return the 1-based row numbers that trigger the rule."""
    numbered_rows = [
        (name, row_number, row)
        for name, case in cases.items()
        for row_number, row in enumerate(case, 1)
    ]
    rows = [
        row | {"seq": seq, "card_id": name}
        for seq, (name, _, row) in enumerate(numbered_rows)
    ]
    detected_by_seq = index_by(
        "seq", rules.score_transactions(payments(spark, rows)), "detected_types"
    )
    flagged_by_case = {name: [] for name in cases}
    for seq, (name, row_number, _) in enumerate(numbered_rows):
        flagged_by_case[name] += [row_number] if rule in detected_by_seq[seq] else []
    return flagged_by_case


def test_high_value_rule_requires_amount_strictly_above_limit(spark):
    pairs = [
        (1000.01, 1000.0),
        (INF, None),
        (None, -1.0),
        (1000.0, 1000.0),
        (5e6, None),
        (NAN, 1.0),
        (5.0, NAN),
    ]
    rows = [
        make_payment(0, 0, transaction_value=value, spending_limit=limit)
        for value, limit in pairs
    ]
    assert get_flagged_row_numbers(spark, HIGH_VALUE, {"card": rows}) == {
        "card": [1, 2, 3]
    }


def test_frequency_rule_boundaries(spark):
    cases = {
        "five are too few": ([0, 50, 100, 150, 200], []),
        "the edge is included": ([0, 12_000, 24_000, 36_000, 48_000, 60_000], [6]),
        "just past the edge": ([0, 12_000, 24_000, 36_000, 48_000, 60_001], []),
        "ties count one by one": ([0] * 6, [6]),
        "there is no cooldown": (range(0, 400, 50), [6, 7, 8]),
    }
    rows_by_case = {
        name: [make_payment(0, time) for time in times]
        for name, (times, _) in cases.items()
    }
    assert get_flagged_row_numbers(spark, FREQUENT, rows_by_case) == {
        name: flagged for name, (_, flagged) in cases.items()
    }


def test_location_rule_boundaries(spark):
    cases = {
        "just short": ([(0, 0, 0), (1000, 0, 13.48)], []),
        "just far enough": ([(0, 0, 0), (1000, 0, 13.5)], [2]),
        "the edge is included": ([(0, 0, 0), (900_000, 0, 20)], [2]),
        "too old": ([(0, 0, 0), (900_001, 0, 20)], []),
        "half a position is skipped": (
            [(0, 0, 0), (1000, 5, None), (1500, NAN, 5), (2000, 0, 20)],
            [4],
        ),
        "a skipped row does not refresh the time": (
            [(0, 0, 0), (800_000, None, None), (1_000_000, 0, 20)],
            [],
        ),
        "the trip home counts": ([(0, 0, 0), (1000, 0, 20), (2000, 0, 0)], [2, 3]),
        "across the date line": ([(0, 0, 179.5), (1000, 0, -179.5)], []),
        "degrees are short in the north": ([(0, 60, 0), (50, 70, 10)], []),
    }
    rows_by_case = {
        name: [make_payment(0, time, location=place(*coords)) for time, *coords in rows]
        for name, (rows, _) in cases.items()
    }
    assert get_flagged_row_numbers(spark, LOCATION_CHANGE, rows_by_case) == {
        name: flagged for name, (_, flagged) in cases.items()
    }


def test_scoring_orders_rules_by_priority_and_fills_defaults(spark):
    null_fields = {
        "card_id": None,
        "producer_ts_ms": None,
        "transaction_value": None,
        "spending_limit": None,
    }
    last_payment = make_payment(
        5,
        7,
        card_id="UNKNOWN",
        transaction_value=2e3,
        location=place(0.0, 20.0),
        anomaly="",
    )
    rows = [*(make_payment(seq, 7, **null_fields) for seq in range(5)), last_payment]
    scored_by_seq = index_by("seq", rules.score_transactions(payments(spark, rows)))
    assert [scored_by_seq[0][name] for name in null_fields] == [None, 7, 0.0, 1e12]
    result_columns = (
        "ground_truth_anomaly",
        "anomaly",
        "anomaly_type",
        "detected_types",
    )
    assert [scored_by_seq[0][name] for name in result_columns] == [
        None,
        False,
        None,
        [],
    ]
    assert [scored_by_seq[5][name] for name in result_columns] == [
        "",
        True,
        HIGH_VALUE,
        list(RULES),
    ]


@pytest.mark.parametrize(
    "config",
    [
        RuleConfig(),
        STRICT_RULES,
        RuleConfig(1, 1, 0, 9.0),
        RuleConfig(3600, 25, 1, 10.0),
        RuleConfig(0, 6, 15, -1.0),
    ],
)
def test_scoring_matches_brute_force(spark, slicing, config):
    rows = make_edge_case_payments(400)
    scored_df = rules.score_transactions(payments(spark, reversed(rows)), config)
    assert index_by(
        "seq", scored_df, "detected_types"
    ) == brute_force.evaluate_rules_by_seq(rows, config)


def test_extreme_producer_timestamps_do_not_overflow(spark):
    times = [-(2**63), 2**63 - 2, 2**63 - 1]
    df = payments(
        spark,
        [make_payment(seq, 0, producer_ts_ms=time) for seq, time in enumerate(times)],
    )
    history_df = rules.with_history_aggregates(
        rules.with_key_and_clock(df, event_time()), RuleConfig()
    )
    assert index_by(
        "seq", rules.with_verdicts(history_df, RuleConfig()), "window_count"
    ) == {0: 1, 1: 1, 2: 2}


def test_antipodal_distance_is_half_earth_circumference(spark):
    pairs = [(place(i / 7, 10.0), place(-i / 7, -170.0)) for i in range(600)]
    df = spark.createDataFrame(pairs, f"one {LOCATION_TYPE}, other {LOCATION_TYPE}")
    distances = [
        row[0]
        for row in df.select(haversine_km(F.col("one"), F.col("other"))).collect()
    ]
    assert distances == pytest.approx([math.pi * 6371] * len(pairs), abs=0.001)


def test_scoring_plan_has_one_shuffle_one_sort_and_no_python_udfs(spark, data_dir):
    plan = get_query_plan(
        rules.score_transactions(load(spark, data_dir, "card_transactions")).select(
            "seq", "anomaly"
        )
    )
    assert (plan.count("Exchange"), plan.count("Sort ")) == (1, 1)
    assert "Python" not in plan and "user_id" not in plan


@pytest.mark.parametrize(
    "config", [RuleConfig(), RuleConfig(freq_cooldown_sec=1, loc_cooldown_sec=0)]
)
def test_cooldown_matches_brute_force_across_many_blocks(spark, config):
    rng = random.Random(2)
    gaps_by_card = {
        "dense": [0, 1, 700, 3000],
        "steady": [30_000],
        "edges": [89_999, 90_000, 1, 120_000],
        "sparse": [50, 10**7],
    }
    alerts = []
    for card, gaps in gaps_by_card.items():
        time = -5_000_000
        for _ in range(3000 if card == "dense" else 300):
            time += rng.choice(gaps)
            alerts += [(card, rule, time, -len(alerts)) for rule in RULES]
    alerts_df = spark.createDataFrame(
        alerts, "card_key string, rule string, clock_ms bigint, seq bigint"
    )
    result_rows = collect_rows(cooldown.apply_cooldown(alerts_df, config))
    assert len(result_rows) == len(alerts)
    assert {
        (row["seq"], row["rule"]): row["covered_by"] for row in result_rows
    } == brute_force.covering(alerts, config)


def test_cooldown_resolves_entire_chain_of_continuous_alerts(spark, slicing):
    alerts = [("card", RULES[1], time, time) for time in range(0, 100 * 90_000, 45_000)]
    alerts_df = spark.createDataFrame(
        alerts, "card_key string, rule string, clock_ms bigint, seq bigint"
    )
    result_df = cooldown.apply_cooldown(alerts_df)
    assert set(index_by("seq", result_df.filter("emitted"))) == set(
        range(0, 100 * 90_000, 90_000)
    )


def test_large_amounts_are_summed_or_rejected_but_never_zeroed(spark):
    def sum_amounts(*amounts: float | None) -> float:
        df = spark.createDataFrame([(amount,) for amount in amounts], "amount double")
        return float(df.select(F.sum(to_money(F.col("amount")))).first()[0])

    assert sum_amounts(9e23, 9e23, None, math.nan, -math.inf) == pytest.approx(1.8e24)
    with pytest.raises(PySparkException, match="too large to add up"):
        sum_amounts(1.0, -1e36)
    history_df = rules.with_history_aggregates(
        rules.with_key_and_clock(
            payments(spark, [make_payment(1, 0, transaction_value=1e36)])
        ),
        RuleConfig(),
    )
    assert rules.with_verdicts(history_df, RuleConfig()).first().detected_types == [
        RULES[0]
    ]
