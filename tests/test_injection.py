from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from cardwatch.config import FREQUENT, HIGH_VALUE, LOCATION_CHANGE, InjectionConfig
from cardwatch.operators import injection
from cardwatch.plans import backtesting, preparation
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
from tests.support import assert_same_rows, index_by, get_query_plan, collect_rows


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    return make_edge_case_payments(6000)


def assert_plausible(count: int, expected: float) -> None:
    assert abs(count - expected) <= 5 * math.sqrt(expected) + 1


def group_by_original_row(
    injected_df, rows: list[dict]
) -> list[tuple[dict, dict, list[dict]]]:
    """Return (original row, its output row, added rows in order) for each input row."""
    rows_by_seq = defaultdict(list)
    for row in sorted(collect_rows(injected_df), key=lambda row: row["added_no"]):
        assert row["added_no"] == len(rows_by_seq[row["seq"]])
        rows_by_seq[row["seq"]].append(row)
    assert len(rows_by_seq) == len(rows)
    return [
        (row, rows_by_seq[row["seq"]][0], rows_by_seq[row["seq"]][1:]) for row in rows
    ]


def changed_fields(original: dict, row: dict) -> set[str]:
    return {name for name in original if repr(original[name]) != repr(row[name])}


def assert_follows(previous: dict, added_row: dict, original: dict) -> None:
    delay = added_row["arrival_ts_ms"] - previous["arrival_ts_ms"]
    parent_id = original["transaction_id"]
    assert 20 <= delay <= 80
    producer_ts_ms = previous["producer_ts_ms"]
    assert added_row["producer_ts_ms"] == (
        None if producer_ts_ms is None else producer_ts_ms + delay
    )
    assert added_row["transaction_id"] == (
        None if parent_id is None else f"{parent_id}#{added_row['added_no']}"
    )
    assert (
        1
        <= added_row["transaction_value"]
        == round(added_row["transaction_value"], 2)
        <= 1000
    )
    assert not changed_fields(original, added_row) & {
        "card_id",
        "user_id",
        "spending_limit",
    }


def can_be_raised(row: dict) -> bool:
    return (
        row["anomaly"] is None
        and brute_force.is_finite(row["spending_limit"])
        and row["spending_limit"] > 0
    )


def test_normalize_coordinates_clamps_wraps_and_is_idempotent(spark):
    cases = [
        ((95, 180), (89.9, 180, True)),
        ((-89.9, -180), (-89.9, -180, False)),
        ((NAN, 540), (None, -180, True)),
        ((1, -190), (1, 170, True)),
        ((-INF, None), (None, None, False)),
    ]
    input_df = payments(
        spark,
        [
            make_payment(seq, 0, location=place(*coords))
            for seq, (coords, _) in enumerate(cases)
        ],
    )
    normalized_df = injection.normalize_coordinates(input_df)
    actual = normalized_df.orderBy("seq").select("location.*", "changed").collect()
    assert list(map(tuple, actual)) == [expected for _, expected in cases]
    assert_same_rows(
        injection.normalize_coordinates(normalized_df).drop("changed"),
        normalized_df.drop("changed"),
    )


def test_jitter_adds_independent_gaussian_noise_to_finite_coordinates(spark, rows):
    jittered = index_by("seq", injection.jitter_coordinates(payments(spark, rows)))
    noise = []
    for row in rows:
        result = jittered[row["seq"]]
        assert result["located"] == brute_force.is_located(row)
        if not result["located"]:
            assert (
                result["location"] is result["lat_noise"] is result["lon_noise"] is None
            )
            continue
        noise.append((result["lat_noise"], result["lon_noise"]))
        lat, lon = np.add(list(row["location"].values()), noise[-1])
        assert result["location"] == pytest.approx(
            place(min(lat, 89.9), (lon + 180) % 360 - 180)
        )
    error_scale = 1 / math.sqrt(len(noise))
    assert np.abs(np.mean(noise, axis=0)).max() < 0.5 * error_scale
    assert np.abs(np.std(noise, axis=0) - 0.1).max() < 0.4 * error_scale
    assert abs(np.corrcoef(np.transpose(noise))[0, 1]) < 5 * error_scale


def test_high_values_are_injected_only_into_eligible_rows(spark, rows):
    injected = index_by("seq", injection.inject_high_value(payments(spark, rows)))
    for row in rows:
        result = injected[row["seq"]]
        if result["raised"]:
            assert can_be_raised(row) and result["anomaly"] == HIGH_VALUE
            assert (
                1000
                <= result["transaction_value"]
                == round(result["transaction_value"], 2)
                <= 1500
            )
        assert changed_fields(row, result) <= (
            {"anomaly", "transaction_value"} if result["raised"] else set()
        )
    assert_plausible(
        sum(row["raised"] for row in injected.values()),
        0.05 * sum(map(can_be_raised, rows)),
    )


def test_location_jump_adds_distant_payment_after_row_with_coordinates(spark, rows):
    direction_counts = Counter()
    for original, output_row, added_rows in group_by_original_row(
        injection.inject_location_jump(payments(spark, rows)), rows
    ):
        assert not changed_fields(original, output_row) and len(
            added_rows
        ) <= brute_force.is_located(original)
        for jump in added_rows:
            assert_follows(original, jump, original)
            lat_delta, lon_delta = np.subtract(
                list(jump["location"].values()), list(original["location"].values())
            )
            lon_delta = (lon_delta + 180) % 360 - 180
            assert (
                jump["anomaly"] == LOCATION_CHANGE
                and abs(jump["location"]["longitude"]) <= 180
            )
            assert 10 <= abs(lon_delta) <= 25 and (
                10 <= abs(lat_delta) <= 25 or jump["location"]["latitude"] == 89.9
            )
            direction_counts[lat_delta > 0, lon_delta > 0] += 1
    assert len(direction_counts) == 4
    assert_plausible(
        direction_counts.total(), sum(map(brute_force.is_located, rows)) / 60
    )


def test_burst_labels_only_first_payment(spark, rows):
    size_counts = Counter()
    for original, output_row, added_rows in group_by_original_row(
        injection.inject_burst(payments(spark, rows)), rows
    ):
        assert changed_fields(original, output_row) == (
            {"anomaly"} if added_rows else set()
        )
        for previous, added_row in zip([original, *added_rows], added_rows):
            assert_follows(previous, added_row, original)
            assert (
                original["anomaly"],
                output_row["anomaly"],
                added_row["anomaly"],
            ) == (None, FREQUENT, None)
            assert (added_row["location"] is not None) == brute_force.is_located(
                original
            )
        if added_rows:
            assert len({added_row["transaction_value"] for added_row in added_rows}) > 1
            size_counts[len(added_rows)] += 1
    assert set(size_counts) == {4, 5, 6, 7}
    assert_plausible(
        size_counts.total(), sum(row["anomaly"] is None for row in rows) / 60
    )


def test_injection_matches_configured_rates_and_preserves_existing_labels(spark, rows):
    config = InjectionConfig(high_value_rate=0.2, jump_rate=0.1, burst_rate=0.3)
    injected_df = injection.inject_anomalies(payments(spark, rows), config)
    pattern_counts = Counter()
    for original, output_row, added_rows in group_by_original_row(injected_df, rows):
        assert {row["pattern"] for row in added_rows} == {output_row["pattern"]} - {
            "none"
        }
        if original["anomaly"] is not None:
            assert not added_rows and not changed_fields(original, output_row)
        elif brute_force.is_located(original):
            pattern_counts[output_row["pattern"]] += 1
    assert_plausible(pattern_counts["jump"], 0.1 * pattern_counts.total())
    assert_plausible(pattern_counts["burst"], 0.3 * pattern_counts.total())
    raised_flags = [
        row["raised"]
        for row in collect_rows(injected_df)
        if row["raised"] or can_be_raised(row)
    ]
    assert_plausible(sum(raised_flags), 0.2 * len(raised_flags))


def test_injection_depends_on_seed_but_not_row_order_or_partitioning(spark, rows):
    injected_df = injection.inject_anomalies(payments(spark, rows))
    assert "Exchange" not in get_query_plan(injected_df)
    assert_same_rows(
        injection.inject_anomalies(payments(spark, reversed(rows)).repartition(5)),
        injected_df,
    )
    reseeded_df = injection.inject_anomalies(
        payments(spark, rows), InjectionConfig(seed=7)
    )
    assert set(index_by("seq", reseeded_df.filter("added_no = 1"))) != set(
        index_by("seq", injected_df.filter("added_no = 1"))
    )


def test_config_rejects_invalid_rates():
    with pytest.raises(ValueError, match="between 0 and 1"):
        InjectionConfig(jump_rate=0.6, burst_rate=0.6)


@pytest.mark.parametrize(
    "name",
    [name for name in vars(preparation) if name.startswith(("jitter_", "inject_"))],
)
def test_jobs_preserve_all_archived_payments(spark, odd_dir, name):
    result_df = getattr(preparation, name)(spark, odd_dir)
    assert {row["seq"] for row in collect_rows(result_df)} == set(
        index_by("seq", load(spark, odd_dir, "card_transactions"))
    )


def test_backtest_on_injected_data_matches_brute_force(spark, odd_dir):
    result = collect_rows(
        backtesting.backtest_injected(spark, odd_dir).orderBy(
            "arrival_ts_ms", "seq", "added_no"
        )
    )
    expected_types = brute_force.evaluate_rules(
        row | {"location": place(row["latitude"], row["longitude"])} for row in result
    )
    assert [row["detected_types"] for row in result] == expected_types
    assert {row["label"] for row in result} == {
        None,
        HIGH_VALUE,
        FREQUENT,
        LOCATION_CHANGE,
    }
    outcomes = {
        (row["label"] is not None, bool(row["detected_types"]), row["outcome"])
        for row in result
    }
    assert outcomes == {
        (True, True, "tp"),
        (False, True, "fp"),
        (False, False, "tn"),
        (True, False, "fn"),
    }
