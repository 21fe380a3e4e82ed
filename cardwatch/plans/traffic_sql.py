"""The exact traffic metrics, in DuckDB SQL."""

from cardwatch.plans.common_sql import (
    CARD_KEY,
    INGEST_MS,
    LATEST_LOG_ROWS,
    floor_to_period,
    epoch_millis,
)

LATENCIES = f"""(
    SELECT * FROM (
        SELECT ingest_ts, unnest(['detect', 'write', 'total']) AS stage,
            unnest([proc_ts_ms - producer_ts_ms, {INGEST_MS} - proc_ts_ms, {INGEST_MS} - producer_ts_ms]) AS latency_ms
        FROM stored_transactions)
    WHERE latency_ms IS NOT NULL)"""

STORE_THROUGHPUT = f"""
    SELECT {floor_to_period(INGEST_MS, 60_000)} AS minute_ms, count(*) AS writes, count(*) / 60 AS writes_per_sec
    FROM stored_transactions GROUP BY ALL"""

STAGE_LATENCY = f"""
    SELECT stage, count(*) AS n, count(*) FILTER (latency_ms < 0) AS negatives, avg(latency_ms) AS mean_ms,
        quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms, max(latency_ms) AS max_ms
    FROM {LATENCIES} GROUP BY stage"""

LATE_ARRIVAL_PROFILE = f"""
    SELECT {floor_to_period("arrival_ts_ms", 3_600_000)} AS hour_ms, count(*) AS deliveries,
        count(*) FILTER (producer_ts_ms IS NULL) AS untimed, count(*) FILTER (delay_ms < 0) AS early,
        count(*) FILTER (delay_ms > 60000) AS over_1m, count(*) FILTER (delay_ms > 900000) AS over_15m,
        max(delay_ms) AS max_delay_ms, count(*) FILTER (producer_ts_ms < newest_ms) AS out_of_order
    FROM (
        SELECT *, arrival_ts_ms - producer_ts_ms AS delay_ms,
            max(producer_ts_ms) OVER (PARTITION BY {CARD_KEY} ORDER BY arrival_ts_ms, seq) AS newest_ms
        FROM card_transactions)
    GROUP BY ALL"""

ANOMALY_COUNTS = f"""
    WITH latest AS (
        SELECT *, {floor_to_period(f"coalesce(producer_ts_ms, {epoch_millis('batch_ts')})", 3_600_000)} AS hour_ms,
            count(*) OVER (PARTITION BY hour_ms) AS transactions
        FROM {LATEST_LOG_ROWS})
    SELECT hour_ms, rule, count(*) AS alerts, count(DISTINCT card_id) AS cards,
        count(*) / max(transactions) AS alert_rate
    FROM (SELECT *, unnest(list_distinct(detected_types)) AS rule FROM latest) GROUP BY ALL"""

WRITE_BACKLOG = f"""
    WITH waits AS (SELECT proc_ts_ms AS since, {INGEST_MS} AS until FROM stored_transactions WHERE since < until),
    events AS (SELECT unnest([since, until]) AS time, unnest([true, false]) AS enters FROM waits),
    minutes AS (
        SELECT {floor_to_period("time", 60_000)} AS minute_ms, count(*) FILTER (enters) AS entered,
            count(*) FILTER (NOT enters) AS written, list(time) AS times
        FROM events GROUP BY ALL),
    levels AS (
        SELECT minute_ms, entered, written, time, count(since) AS backlog, time - min(since) AS wait_ms
        FROM (SELECT DISTINCT * EXCLUDE (times), unnest(times || [minute_ms, minute_ms + 59999]) AS time FROM minutes)
        LEFT JOIN waits ON since <= time AND time < until GROUP BY minute_ms, entered, written, time)
    SELECT minute_ms, entered, written, max(backlog) AS peak_backlog,
        first(time ORDER BY backlog DESC, time) AS peak_at_ms, last(backlog ORDER BY time) AS end_backlog,
        last(wait_ms ORDER BY time) AS oldest_wait_ms
    FROM levels GROUP BY ALL"""
