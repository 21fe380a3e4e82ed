"""Brute-force reference implementation of the rules: compare each payment with all earlier payments on its card."""

from __future__ import annotations

import math
from collections.abc import Iterable
from decimal import Decimal

from cardwatch.config import FREQUENT, LOCATION_CHANGE, RULES, RuleConfig


def get_card_key(row: dict) -> str:
    return "UNKNOWN" if row["card_id"] is None else row["card_id"]


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def is_located(row: dict) -> bool:
    return row["location"] is not None and all(map(is_finite, row["location"].values()))


def distance_km(origin: dict, destination: dict) -> float:
    """Compute great-circle distance from the 3D chord length, to stay independent of the haversine formula."""

    def to_unit_vector(location: dict) -> tuple[float, float, float]:
        lat = math.radians(location["latitude"])
        lon = math.radians(location["longitude"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(
            min(1, math.dist(to_unit_vector(origin), to_unit_vector(destination)) / 2)
        )
    )


def evaluate_rules(
    rows: Iterable[dict], config: RuleConfig = RuleConfig()
) -> list[list[str]]:
    """Return the rules that fire on each payment. `rows` must be in arrival order."""
    history_by_card: dict[str, list[dict]] = {}
    result = []
    for row in rows:
        history = history_by_card.setdefault(get_card_key(row), [])

        def get_recent_payments(window_ms: int) -> list[dict]:
            return [
                payment
                for payment in history
                if row["arrival_ts_ms"] - payment["arrival_ts_ms"] <= window_ms
            ]

        window_payments = [*get_recent_payments(config.freq_window_sec * 1000), row]
        amounts = filter(
            is_finite, (payment["transaction_value"] for payment in window_payments)
        )
        total = sum(Decimal(str(amount)) for amount in amounts)
        recent_locations = [
            payment["location"]
            for payment in get_recent_payments(config.loc_window_min * 60_000)
            if is_located(payment)
        ]
        rule_results = (
            (row["transaction_value"] or 0)
            > (1e12 if row["spending_limit"] is None else row["spending_limit"]),
            config.freq_window_sec > 0
            and len(window_payments) >= config.freq_threshold > 0
            and (config.freq_min_total is None or total >= config.freq_min_total),
            config.loc_window_min > 0
            and is_located(row)
            and recent_locations
            and distance_km(recent_locations[-1], row["location"])
            >= config.loc_distance_km
            > 0,
        )
        result.append([rule for rule, fired in zip(RULES, rule_results) if fired])
        history.append(row)
    return result


def evaluate_rules_by_seq(
    rows: list[dict], config: RuleConfig = RuleConfig()
) -> dict[int, list[str]]:
    return {
        row["seq"]: fired_rules
        for row, fired_rules in zip(rows, evaluate_rules(rows, config))
    }


def covering(
    alerts: Iterable[tuple], config: RuleConfig = RuleConfig()
) -> dict[tuple[int, str], int]:
    """Map each alert's `(seq, rule)` to the `seq` of the alert that suppresses it, or to its own if it is emitted.

    Alerts are given as `(card, rule, time_ms, seq)` tuples.
    """
    cooldown_ms_by_rule = {
        FREQUENT: config.freq_cooldown_sec * 1000,
        LOCATION_CHANGE: config.loc_cooldown_sec * 1000,
    }
    last_emitted: dict[tuple, tuple] = {}
    result = {}
    for card, rule, time_ms, seq in sorted(alerts):
        if (card, rule) not in last_emitted or time_ms - last_emitted[card, rule][
            0
        ] >= cooldown_ms_by_rule.get(rule, 0):
            last_emitted[card, rule] = time_ms, seq
        result[seq, rule] = last_emitted[card, rule][1]
    return result
