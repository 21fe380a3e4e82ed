from __future__ import annotations

import math

import pytest

from cardwatch.operators import panels, series
from cardwatch.plans import traffic, traffic_sql
from cardwatch.plans.common_sql import CARD_KEY, INGEST_MS, floor_to_period, utc_day
from tests.builders import NAN, make_dataframe
from tests.support import index_by, collect_rows, run_sql

COLLECTION_LABELS = {
    "job": "mongodb",
    "instance": "a",
    "database": panels.DATABASE,
    "collection": panels.COLLECTION,
}


def make_metric_samples(metric: str, values, labels: dict | None = None) -> list[dict]:
    """Build metric samples at 10-second intervals, starting at 10 seconds."""
    return [
        {
            "metric": metric,
            "labels": labels or {},
            "ts_ms": 10_000 * step,
            "value": float(value),
        }
        for step, value in enumerate(values, 1)
    ]


def test_counter_rates_match_hand_computed_values(spark):
    counters = {
        "steady_total": [100, 150, 200, 250, 300, 350],
        "reset_total": [100, 150, 200, 20, 70, 120],
        "new_total": [0, 50, 100, 150, 200, 250],
        "ended_total": [100, 150],
        "single_total": [100, NAN],
        "gauge": [1, 2, 3],
    }
    samples_df = make_dataframe(
        spark,
        "metric_samples",
        [row for item in counters.items() for row in make_metric_samples(*item)],
    )
    rates_df = series.counter_rates(
        series.points(samples_df, series.is_counter())
    ).filter("step_ms = 60000")
    expected = {
        "steady_total": 5,
        "reset_total": 4.4,
        "new_total": 25 / 6,
        "ended_total": 25 / 12,
    }
    assert index_by("metric", rates_df, "rate") == pytest.approx(expected)


def test_write_latency_is_time_per_write_and_null_while_idle(spark):
    writes = [100, 150, 200] + [200] * 6
    rows = make_metric_samples(panels.DOCUMENT_WRITES, writes, COLLECTION_LABELS)
    rows += make_metric_samples(
        panels.DOCUMENT_WRITE_MICROS,
        [2000 * count for count in writes],
        COLLECTION_LABELS,
    )
    latency_by_step = index_by(
        "step_ms",
        panels.latency_panel(make_dataframe(spark, "metric_samples", rows)),
        "latency_ms",
    )
    assert (
        latency_by_step[60_000] == pytest.approx(2.0)
        and latency_by_step[90_000] is None
    )


def test_gauge_becomes_stale_five_minutes_after_last_sample(spark):
    samples_df = make_dataframe(
        spark,
        "metric_samples",
        make_metric_samples(
            panels.SQL_STATEMENT_SECONDS, [0.5], {"datname": panels.DATABASE}
        ),
    )
    latency_by_step = index_by(
        "step_ms", panels.latency_panel(samples_df), "latency_ms"
    )
    assert latency_by_step == dict.fromkeys(range(10_000, 310_000, 10_000), 500)


@pytest.mark.parametrize(
    ("gauge_steps", "fit"),
    [(range(6, 50), (0.0, 500.0, None)), ([6], (None, None, None))],
)
def test_undefined_regression_statistics_are_null_for_constant_load_or_latency(
    spark, gauge_steps, fit
):
    labels = {"job": "postgres", "instance": "a", "datname": panels.DATABASE}
    gauge = make_metric_samples(panels.SQL_STATEMENT_SECONDS, [0.5] * 50, labels)
    rows = make_metric_samples(panels.SQL_COMMITS, range(1000, 1500, 10), labels) + [
        gauge[step] for step in gauge_steps
    ]
    assert tuple(
        panels.latency_load_fit(make_dataframe(spark, "metric_samples", rows)).first()
    )[2:] == pytest.approx(fit)


@pytest.fixture(params=["ordinary", "odd"])
def tables(request, data_root, odd_dir) -> str:
    return str(data_root / "sf0.1") if request.param == "ordinary" else odd_dir


def test_approximate_percentiles_are_within_rank_tolerance(spark, tables):
    sql = f"""
        SELECT {utc_day(INGEST_MS)} AS day, stage, list(latency_ms) AS all FROM {traffic_sql.LATENCIES} GROUP BY 1, 2"""
    exact = {
        (row["day"], row["stage"]): sorted(row["all"])
        for row in collect_rows(run_sql(tables, sql))
    }
    for row in collect_rows(traffic.approx_latency_percentiles(spark, tables)):
        values = exact.pop((row["day"], row["stage"]))
        assert row["n"] == len(values)
        for quantile in (0.5, 0.95, 0.99):
            low = math.floor((quantile - 0.002) * len(values))
            high = math.ceil((quantile + 0.002) * len(values))
            assert (
                values[max(low, 1) - 1]
                <= row[f"p{quantile * 100:.0f}_ms"]
                <= values[min(high, len(values)) - 1]
            )
    assert not exact


def test_approximate_distinct_counts_are_within_tolerance(spark, tables):
    sql = f"""
        SELECT grain, period_ms, count(*) AS transactions, count(DISTINCT card_id) AS cards,
            count(DISTINCT user_id) AS users, count(DISTINCT card_id) FILTER (anomaly) AS alerted_cards
        FROM (
            SELECT *, unnest(['hour', 'day', 'all']) AS grain,
                unnest([{floor_to_period(INGEST_MS, 3_600_000)}, {floor_to_period(INGEST_MS, 86_400_000)}, 0]) AS period_ms
            FROM stored_transactions)
        GROUP BY ALL"""
    exact = {
        (row["grain"], row["period_ms"]): row
        for row in collect_rows(run_sql(tables, sql))
    }
    for row in collect_rows(traffic.approx_active_cards(spark, tables)):
        expected = exact.pop((row["grain"], row["period_ms"]))
        assert row["transactions"] == expected["transactions"]
        for name in ("cards", "users", "alerted_cards"):
            assert row[name] == pytest.approx(expected[name], rel=0.03)
    assert not exact


def test_heavy_hitters_include_frequent_cards_and_exclude_infrequent_cards(
    spark, tables
):
    sql = f"""
        SELECT {utc_day("arrival_ts_ms")} AS day, {CARD_KEY} AS card_key, count(*) AS n,
            (sum(n) OVER (PARTITION BY day))::BIGINT AS day_rows
        FROM card_transactions GROUP BY 1, 2"""
    heavy_hitters = {
        (row["day"], row["card_key"]): row
        for row in collect_rows(traffic.heavy_hitter_cards(spark, tables))
    }
    for expected in collect_rows(run_sql(tables, sql)):
        row, total = (
            heavy_hitters.pop((expected["day"], expected["card_key"]), None),
            expected["day_rows"],
        )
        if row is None:
            assert expected["n"] < 0.005 * total
        else:
            assert row["day_rows"] == total and expected["n"] >= 0.0025 * total >= abs(
                row["est_rows"] - expected["n"]
            )
    assert not heavy_hitters
