"""The batch scoring jobs, in DuckDB SQL."""

from cardwatch.plans.common_sql import (
    CARD_KEY,
    EVENT_MS,
    HAS_LOCATION,
    OVER_LIMIT,
    SCORED_ARCHIVE,
    scored,
)

SCORE_TRANSACTIONS = f"""
    SELECT seq, transaction_id, {EVENT_MS} AS producer_ts_ms, card_id, user_id, location.latitude, location.longitude,
        coalesce(transaction_value, 0) AS transaction_value, coalesce(spending_limit, 1e12) AS spending_limit,
        anomaly AS ground_truth_anomaly, flagged AS anomaly, fired[1] AS anomaly_type, fired AS detected_types
    FROM {SCORED_ARCHIVE}"""

SCORE_BY_PRODUCER_TIME = f"""
    SELECT seq, card_key, clock_ms AS event_ts_ms, window_count, anomaly AS ground_truth_anomaly,
        flagged AS anomaly, fired[1] AS anomaly_type, fired AS detected_types
    FROM {scored(clock=EVENT_MS)}"""

COMBINE_VERDICTS = (
    f"SELECT seq, detected_types, anomaly, anomaly_type FROM ({SCORE_TRANSACTIONS})"
)

RULE_HIGH_VALUE = f"""
    SELECT seq, coalesce(transaction_value, 0) AS transaction_value, coalesce(spending_limit, 1e12) AS spending_limit,
        {OVER_LIMIT} AS flagged
    FROM card_transactions"""

RULE_FREQUENT = f"SELECT seq, card_key, window_count, window_start_ms, frequent AS flagged FROM {SCORED_ARCHIVE}"

FREQUENT_MIN_TOTAL = f"""
    SELECT seq, card_key, window_count, window_total::DOUBLE AS window_total, window_total >= 300 AS flagged
    FROM {SCORED_ARCHIVE} WHERE frequent"""

RULE_LOCATION_CHANGE = f"""
    SELECT seq, card_key, prev.seq AS prev_seq, prev.location.latitude AS prev_latitude,
        prev.location.longitude AS prev_longitude, gap_ms, distance_km, moved AS flagged
    FROM {SCORED_ARCHIVE}"""

PREVIOUS_LOCATION = (
    f"SELECT * EXCLUDE (distance_km, flagged) FROM ({RULE_LOCATION_CHANGE})"
)


def alerts_with_cooldown(condition: str = "true") -> str:
    """Build a subquery of alerts matching `condition`, each joined to the emitted alert that started its cooldown."""
    return f"""(
    WITH RECURSIVE alerts AS MATERIALIZED (
        SELECT seq, rule, card_key, arrival_ts_ms, place,
            CASE rule WHEN 'frequent_transaction' THEN 90000 WHEN 'location_change' THEN 120000 ELSE 0 END AS cooldown
        FROM (SELECT *, unnest(fired) AS rule FROM {SCORED_ARCHIVE}) WHERE {condition}),
    emitted AS (
        SELECT card_key, rule, min(place) AS place, min(arrival_ts_ms) AS at_ms, arg_min(seq, place) AS seq
        FROM alerts GROUP BY ALL
        UNION ALL
        SELECT a.card_key, a.rule, min(a.place), min(a.arrival_ts_ms), arg_min(a.seq, a.place)
        FROM emitted e JOIN alerts a USING (card_key, rule)
        WHERE a.place > e.place AND a.arrival_ts_ms >= e.at_ms + a.cooldown GROUP BY ALL)
    SELECT a.seq, a.rule, a.card_key, a.arrival_ts_ms, a.seq = e.seq AS emitted, e.seq AS covered_by
    FROM alerts a ASOF JOIN emitted e ON a.card_key = e.card_key AND a.rule = e.rule AND a.place >= e.place)"""


ALERT_COOLDOWN = f"SELECT * FROM {alerts_with_cooldown()}"

CARD_STATE_SNAPSHOT = f"""
    SELECT card_key, arg_max(seq, place) AS last_seq, max(clock_ms) AS clock_ms,
        list(clock_ms ORDER BY place) FILTER (clock_ms >= last_ms - 60000) AS recent_times,
        arg_max(location.latitude, place) FILTER ({HAS_LOCATION}) AS last_latitude,
        arg_max(location.longitude, place) FILTER ({HAS_LOCATION}) AS last_longitude,
        max(clock_ms) FILTER ({HAS_LOCATION}) AS last_located_ms
    FROM (SELECT *, max(clock_ms) OVER (PARTITION BY card_key) AS last_ms FROM {SCORED_ARCHIVE})
    GROUP BY card_key"""

USER_VELOCITY = f"""
    SELECT own.seq, own.user_id, count(*) AS user_count, count(DISTINCT other.card_key) AS distinct_cards,
        own.frequent AS card_rule_fired
    FROM {SCORED_ARCHIVE} own JOIN (SELECT *, {CARD_KEY} AS card_key FROM card_transactions) other USING (user_id)
    WHERE user_id <> '' AND other.arrival_ts_ms BETWEEN own.arrival_ts_ms - 60000 AND own.arrival_ts_ms
        AND (other.arrival_ts_ms < own.arrival_ts_ms OR other.seq <= own.seq)
    GROUP BY ALL HAVING count(*) >= 6"""

SPEND_OUTLIERS = f"""
    SELECT seq, card_id, transaction_value, count(*) OVER earlier AS history_rows,
        exp(avg(ln(transaction_value)) OVER earlier) AS typical_value,
        (ln(transaction_value) - avg(ln(transaction_value)) OVER earlier)
            / greatest(0.1, stddev_samp(ln(transaction_value)) OVER earlier) AS z,
        {OVER_LIMIT} AS over_limit
    FROM card_transactions WHERE card_id IS NOT NULL AND isfinite(transaction_value) AND transaction_value > 0
    WINDOW earlier AS (
        PARTITION BY card_id ORDER BY arrival_ts_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY history_rows >= 10 AND z > 3"""
