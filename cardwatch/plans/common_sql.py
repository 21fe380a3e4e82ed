"""DuckDB SQL fragments shared by the jobs' reference queries. They favour clarity over speed."""

RULE_NAMES = "('high_value', 'frequent_transaction', 'location_change')"
CARD_KEY = "coalesce(card_id, 'UNKNOWN')"
HAS_LOCATION = (
    "coalesce(isfinite(location.latitude) AND isfinite(location.longitude), false)"
)
DECIMAL_AMOUNT = "CASE WHEN isfinite(transaction_value) THEN transaction_value ELSE 0 END::DECIMAL(18, 2)"
OVER_LIMIT = """(
    coalesce(transaction_value, 0) > coalesce(spending_limit, 1e12) AND isnan(transaction_value) IS NOT TRUE)"""

F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"
SCORES = f"""
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall, {F1} AS f1"""
ERROR_RATES = "coalesce(fp / nullif(fp + tn, 0), 0) AS fpr, coalesce(fn / nullif(tp + fn, 0), 0) AS fnr"

REVISABLE_COLUMNS = """
    producer_ts_ms, proc_ts_ms, card_id, user_id, location.latitude, location.longitude,
    transaction_value, spending_limit, ground_truth_anomaly, anomaly"""

LATEST_LOG_ROWS = """(
    SELECT *, first_value(batch_ts) OVER in_order AS first_ts,
        count(*) OVER (PARTITION BY transaction_id) AS deliveries,
        first_value(anomaly_type) OVER in_order AS first_type, first_value(detected_types) OVER in_order AS first_types
    FROM scored_transactions WHERE transaction_id <> ''
    WINDOW in_order AS (PARTITION BY transaction_id ORDER BY batch_id, seq)
    QUALIFY row_number() OVER in_order = deliveries)"""


def floor_to_period(time_expr: str, period: int) -> str:
    return f"(({time_expr}) - (({time_expr}) % {period} + {period}) % {period})"


def epoch_millis(timestamp: str) -> str:
    return f"({floor_to_period(f'epoch_us({timestamp})', 1000)} // 1000)"


def utc_day(time_ms: str) -> str:
    return f"(DATE '1970-01-01' + ({floor_to_period(time_ms, 86_400_000)} // 86400000)::INTEGER)"


def distance_km(from_prefix: str, to_prefix: str) -> str:
    """Build the haversine distance between two points, given their `latitude` and `longitude` column prefixes."""
    lat1, lon1, lat2, lon2 = (
        prefix + name
        for prefix in (from_prefix, to_prefix)
        for name in ("latitude", "longitude")
    )
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    all_finite = " AND ".join(f"isfinite({name})" for name in (lat1, lon1, lat2, lon2))
    return f"CASE WHEN {all_finite} THEN 2 * 6371 * asin(sqrt(least(1, greatest(0, {haversine})))) END"


def confusion_counts(
    actual: str = "ground_truth_anomaly IS NOT NULL", predicted: str = "anomaly IS TRUE"
) -> str:
    return f"""
        count(*) FILTER (({actual}) AND ({predicted})) AS tp, count(*) FILTER (NOT ({actual}) AND ({predicted})) AS fp,
        count(*) FILTER (NOT ({actual}) AND NOT ({predicted})) AS tn,
        count(*) FILTER (({actual}) AND NOT ({predicted})) AS fn"""


def scored(
    payments: str = "card_transactions",
    clock: str = "arrival_ts_ms",
    tiebreak: str = "seq",
) -> str:
    """Build a subquery that adds the default rules' features and predictions to each payment."""
    return f"""(
    WITH timed AS (SELECT *, {CARD_KEY} AS card_key, {clock} AS clock_ms, {DECIMAL_AMOUNT} AS money FROM {payments}),
    history AS (
        SELECT *,
            count(*) OVER last_minute + count(*) OVER same_instant AS window_count,
            coalesce(sum(money) OVER last_minute, 0) + sum(money) OVER same_instant AS window_total,
            coalesce(min(clock_ms) OVER last_minute, clock_ms) AS window_start_ms,
            row_number() OVER in_order AS place,
            last_value(CASE WHEN {HAS_LOCATION} THEN timed END IGNORE NULLS) OVER earlier AS prev
        FROM timed
        WINDOW last_minute AS (PARTITION BY card_key ORDER BY clock_ms RANGE BETWEEN 60000 PRECEDING AND 1 PRECEDING),
            same_instant AS (PARTITION BY card_key, clock_ms ORDER BY {tiebreak}),
            in_order AS (PARTITION BY card_key ORDER BY clock_ms, {tiebreak}),
            earlier AS (
                PARTITION BY card_key ORDER BY clock_ms, {tiebreak} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
    travelled AS (
        SELECT *, clock_ms - prev.clock_ms AS gap_ms, {distance_km("prev.location.", "location.")} AS distance_km
        FROM history),
    judged AS (
        SELECT *, {OVER_LIMIT} AS high, window_count >= 6 AS frequent,
            coalesce(gap_ms <= 900000 AND distance_km >= 1500, false) AS moved
        FROM travelled)
    SELECT *, list_where(['high_value', 'frequent_transaction', 'location_change'], [high, frequent, moved]) AS fired,
        high OR frequent OR moved AS flagged
    FROM judged)"""


INGEST_MS = epoch_millis("ingest_ts")
EVENT_MS = "coalesce(producer_ts_ms, arrival_ts_ms)"
SCORED_ARCHIVE = scored()
