"""Expected output of each streaming job after processing its full input table, in DuckDB SQL."""

from cardwatch.plans import messages_sql, monitoring_sql, scoring_sql, storage_sql
from cardwatch.plans.common_sql import (
    CARD_KEY,
    ERROR_RATES,
    EVENT_MS,
    LATEST_LOG_ROWS,
    REVISABLE_COLUMNS,
    RULE_NAMES,
    SCORED_ARCHIVE,
    SCORES,
    confusion_counts,
    floor_to_period,
    epoch_millis,
    scored,
    utc_day,
)

_SCORED_MESSAGES_SQL = scored(
    messages_sql.ACCEPTED_PAYMENTS, tiebreak="msg_ts, msg_offset"
)
_CARD_MAX_EVENT_MS = (
    f"max({EVENT_MS}) OVER (PARTITION BY {CARD_KEY} ORDER BY arrival_ts_ms, seq)"
)

# The streaming detector's output, excluding the scoring timestamp because it uses wall-clock time.
DETECTOR_OUTPUT_WITHOUT_SCORING_TIME = f"""
    SELECT msg_offset, transaction_id, producer_ts_ms, card_id, user_id, location.latitude, location.longitude,
        transaction_value, spending_limit, label AS ground_truth_anomaly, flagged AS anomaly,
        fired[1] AS anomaly_type, fired AS detected_types
    FROM {_SCORED_MESSAGES_SQL}"""

DETECT_STORE_EVALUATE = f"""
    WITH held AS (
        SELECT label, flagged FROM {_SCORED_MESSAGES_SQL} WHERE transaction_id <> ''
        QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY msg_ts DESC, msg_offset DESC) = 1),
    scoped AS (SELECT 'all' AS scope, * FROM held UNION ALL SELECT label, * FROM held WHERE label IN {RULE_NAMES})
    SELECT *, {SCORES}, {ERROR_RATES}
    FROM (SELECT scope, {confusion_counts("label IS NOT NULL", "flagged")} FROM scoped GROUP BY scope)"""

STREAM_SCORE = scoring_sql.SCORE_TRANSACTIONS
STREAM_RESUME = scoring_sql.COMBINE_VERDICTS
STREAM_FREQUENT = (
    f"SELECT seq, card_key, window_count, frequent AS flagged FROM {SCORED_ARCHIVE}"
)

STREAM_LOCATION_CHANGE = (
    f"SELECT seq, card_key, gap_ms, distance_km, moved AS flagged FROM {SCORED_ARCHIVE}"
)

STREAM_DETECTOR_LOG = f"""
    SELECT msg_offset, 'detect' AS kind, card_id, fired AS detected, window_count, gap_ms
    FROM {_SCORED_MESSAGES_SQL} WHERE flagged
    UNION ALL BY NAME
    SELECT msg_offset, 'rule_error' AS kind, reason FROM ({messages_sql.QUARANTINE_MESSAGES})
    WHERE source = 'input' AND reason IN ('not_object', 'bad_location')"""

ALERT_FEED = (
    f"SELECT seq, card_id, fired AS detected FROM {SCORED_ARCHIVE} WHERE flagged"
)

BACKFILL_THEN_STREAM = f"""
    SELECT seq, card_key, window_count, flagged AS anomaly, fired AS detected_types
    FROM {SCORED_ARCHIVE} WHERE arrival_ts_ms >= 1741111800000"""

STREAM_SCORE_EVENT_TIME = f"""
    SELECT seq, card_key, clock_ms, {EVENT_MS} < clock_ms AS late, window_count, fired AS detected_types
    FROM {scored(clock=_CARD_MAX_EVENT_MS, tiebreak="arrival_ts_ms, seq")}"""

STREAM_ALERT_COOLDOWN = f"""
    SELECT covered_by AS seq, rule, card_key, min(arrival_ts_ms) AS arrival_ts_ms,
        lag(count(*) - 1, 1, 0) OVER (PARTITION BY card_key, rule ORDER BY min(arrival_ts_ms), covered_by)
            AS suppressed_before
    FROM {scoring_sql.alerts_with_cooldown("rule <> 'frequent_transaction' OR window_total >= 300")}
    GROUP BY card_key, rule, covered_by"""

STREAM_DEDUPLICATE = """
    SELECT seq, arrival_ts_ms, transaction_id, card_id, transaction_value FROM card_transactions
    QUALIFY (
        transaction_id <> ''
        AND arrival_ts_ms - lag(arrival_ts_ms) OVER (PARTITION BY transaction_id ORDER BY arrival_ts_ms, seq) <= 3600000
    ) IS NOT TRUE"""

STREAM_REGISTRY_CHECKS = """
    SELECT seq,
        unnest(list_where(
            ['unknown_card', 'other_user', 'limit_mismatch', 'over_registered_limit'],
            [
                cards.card_id IS NULL,
                (paid.user_id <> cards.user_id) IS TRUE,
                (isfinite(cards.spending_limit) AND paid.spending_limit IS DISTINCT FROM cards.spending_limit) IS TRUE,
                (transaction_value > cards.spending_limit AND NOT isnan(transaction_value)) IS TRUE
            ])) AS finding,
        paid.card_id
    FROM card_transactions paid LEFT JOIN cards ON cards.card_id = paid.card_id"""

STREAM_BURST_SESSIONS = f"""
    SELECT card_key, min(clock_ms) AS start_ms, max(clock_ms) AS end_ms, count(*) AS transactions,
        sum(money)::DOUBLE AS total_value
    FROM (
        SELECT *, count(*) FILTER (window_count = 1) OVER (PARTITION BY card_key ORDER BY place) AS session_no
        FROM {SCORED_ARCHIVE})
    GROUP BY card_key, session_no HAVING count(*) >= 6"""

STREAM_ANOMALY_COUNTS = f"""
    WITH alerts AS (
        SELECT unnest(list_distinct(detected_types)) AS rule, coalesce(proc_ts_ms, {epoch_millis("batch_ts")}) AS received_ms,
            (abs(producer_ts_ms - received_ms) <= 900000) IS TRUE AS timely,
            CASE WHEN timely THEN producer_ts_ms ELSE received_ms END AS at_ms
        FROM scored_transactions)
    SELECT window_start_ms, rule, count(*) FILTER (timely) AS alerts, count(*) FILTER (NOT timely) AS late_alerts
    FROM (SELECT *, {floor_to_period("at_ms", 60_000)} - 60000 * unnest(range(5)) AS window_start_ms FROM alerts)
    GROUP BY ALL"""

STREAM_ACCURACY = f"""
    SELECT *, {SCORES}
    FROM (SELECT {utc_day(epoch_millis("first_ts"))} AS day, {confusion_counts()} FROM {LATEST_LOG_ROWS} GROUP BY ALL)"""

STREAM_THROUGHPUT_PANEL = f"SELECT *, round(ops_per_sec, 6) >= 80 AS red FROM ({monitoring_sql.THROUGHPUT_PANEL})"

STORE_SCORED_STREAM = storage_sql.merge_into_store(
    f"""(
    SELECT *, first_value(msg_ts) OVER (PARTITION BY transaction_id ORDER BY msg_offset) AS first_ts
    FROM {messages_sql.ACCEPTED_SCORED} QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY transaction_id))"""
)

_BATCHED_MESSAGES_SQL = f"""(
    SELECT *, msg_offset AS seq, (row_number() OVER (ORDER BY msg_offset) + 499) // 500 AS batch_id
    FROM {messages_sql.ACCEPTED_SCORED})"""

STREAM_FLUSH_REPORT = f"""
    SELECT batch_id AS flush_no, min(seq) AS first_offset, max(seq) AS last_offset, {storage_sql.WRITE_COUNTS}
    FROM {storage_sql.rows_with_change_flags(_BATCHED_MESSAGES_SQL)} WHERE batch_id IS NOT NULL GROUP BY batch_id"""

STREAM_UPSERT = f"SELECT transaction_id, {REVISABLE_COLUMNS}, first_ts AS ingest_ts FROM {LATEST_LOG_ROWS}"

WRITE_RELATIONAL = f"""
    SELECT * REPLACE (
        CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
        CASE WHEN isfinite(longitude) THEN longitude END AS longitude,
        CASE WHEN isfinite(transaction_value) THEN transaction_value END AS transaction_value,
        CASE WHEN isfinite(spending_limit) THEN spending_limit END AS spending_limit)
    FROM ({STREAM_UPSERT})"""
