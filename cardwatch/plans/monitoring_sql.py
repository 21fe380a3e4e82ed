"""Monitoring dashboard jobs in DuckDB SQL."""

from cardwatch.plans.common_sql import floor_to_period


def _series_name(condition: str = "true") -> str:
    entries = f"list_sort(list_filter(map_entries(labels), lambda e: e.value IS NOT NULL AND {condition}))"
    return f"coalesce(array_to_string(list_transform({entries}, lambda e: e.key || '=' || e.value), ','), '')"


def _unnest_steps(lookback_ms: int) -> str:
    return f"unnest(range({floor_to_period('ts_ms + 9999', 10_000)}, ts_ms + {lookback_ms}, 10000))"


_POINTS = f"""(
    SELECT metric, {_series_name()} AS series, ts_ms, any_value(labels) AS labels, max(value) AS value
    FROM metric_samples WHERE isfinite(value) GROUP BY ALL)"""

_RATES = f"""(
    WITH members AS (
        SELECT *, lag(value) OVER (PARTITION BY metric, series, step_ms ORDER BY ts_ms) AS before
        FROM (SELECT *, {_unnest_steps(60_000)} AS step_ms FROM {_POINTS})),
    windows AS (
        SELECT metric, series, step_ms, any_value(labels) AS labels, count(*) AS samples,
            sum(CASE WHEN value < before THEN value ELSE value - before END) AS increase,
            arg_min(value, ts_ms) AS opening, max(ts_ms) - min(ts_ms) AS span, span / (samples - 1) AS mean,
            min(ts_ms) - (step_ms - 60000) AS gap_before, step_ms - max(ts_ms) AS gap_after
        FROM members GROUP BY metric, series, step_ms HAVING count(*) >= 2)
    SELECT *,
        least(
            CASE WHEN gap_before >= 1.1 * mean THEN mean / 2 ELSE gap_before END,
            CASE WHEN increase > 0 AND opening >= 0 THEN span * opening / increase END) AS added_before,
        CASE WHEN gap_after >= 1.1 * mean THEN mean / 2 ELSE gap_after END AS added_after,
        increase * (span + added_before + added_after) / span / 60 AS rate
    FROM windows)"""

_WRITES_METRIC = "'mongodb_collstats_latencyStats_writes_ops'"
_IN_COLLECTION = "labels['database'] = 'fraud_detection' AND labels['collection'] = 'processed_transactions'"
_STORE = f"""CASE
    WHEN metric = {_WRITES_METRIC} AND labels['job'] = 'mongodb' AND {_IN_COLLECTION} THEN 'mongodb'
    WHEN metric = 'pg_stat_database_xact_commit'
        AND labels['job'] = 'postgres' AND labels['datname'] = 'fraud_detection'
    THEN 'postgres' END"""

_THROUGHPUT = f"""(
    SELECT {_STORE} AS store, series, step_ms, rate AS ops_per_sec, labels['instance'] AS instance
    FROM {_RATES} WHERE store IS NOT NULL)"""

_LATENCY = f"""(
    SELECT 'mongodb' AS store, series, step_ms, rate / nullif(writes, 0) / 1000 AS latency_ms,
        labels['instance'] AS instance
    FROM {_RATES}
    JOIN (SELECT series, step_ms, rate AS writes FROM {_RATES} WHERE metric = {_WRITES_METRIC}) USING (series, step_ms)
    WHERE metric = 'mongodb_collstats_latencyStats_writes_latency' AND {_IN_COLLECTION}
    UNION ALL
    SELECT 'postgres', series, step_ms, 1000 * arg_max(value, ts_ms), labels['instance']
    FROM (SELECT *, {_unnest_steps(300_000)} AS step_ms FROM {_POINTS})
    WHERE metric = 'pg_stat_statements_mean_time_seconds' AND labels['datname'] = 'fraud_detection' GROUP BY ALL)"""

SELECT_SERIES = f"SELECT metric, series, {_STORE} AS store, ts_ms, value FROM {_POINTS} WHERE store IS NOT NULL"

COUNTER_RATE = f"""
    SELECT metric, series, step_ms, samples, rate FROM {_RATES}
    WHERE regexp_matches(metric, '_(total|ops|latency|commit)$')"""

THROUGHPUT_PANEL = f"SELECT * EXCLUDE (instance) FROM {_THROUGHPUT}"
LATENCY_PANEL = f"SELECT * EXCLUDE (instance) FROM {_LATENCY}"
SCALE_GAUGE = (
    f"SELECT series, step_ms, latency_ms FROM {_LATENCY} WHERE store = 'postgres'"
)
MEAN_WRITE_LATENCY = (
    f"SELECT series, step_ms, latency_ms FROM {_LATENCY} WHERE store = 'mongodb'"
)

COMPARE_STORES = f"""
    WITH minutes AS (
        SELECT {floor_to_period("step_ms", 60_000)} AS minute_ms, measure, store, count(DISTINCT series) AS series_count,
            count(*) AS points, avg(value) AS mean_value, max(value) AS max_value
        FROM (
            SELECT store, series, step_ms, 'ops_per_sec' AS measure, ops_per_sec AS value FROM {_THROUGHPUT}
            UNION ALL SELECT store, series, step_ms, 'latency_ms', latency_ms FROM {_LATENCY})
        WHERE value IS NOT NULL GROUP BY ALL)
    SELECT own.*, other.mean_value AS other_mean FROM minutes own
    LEFT JOIN minutes other
        ON other.minute_ms = own.minute_ms AND other.measure = own.measure AND other.store <> own.store"""

LATENCY_LOAD_FIT = f"""
    SELECT store, count(*) AS points,
        CASE WHEN min(ops_per_sec) < max(ops_per_sec) THEN regr_slope(latency_ms, ops_per_sec) END AS slope,
        avg(latency_ms) - slope * avg(ops_per_sec) AS intercept_ms,
        CASE WHEN slope IS NOT NULL AND min(latency_ms) < max(latency_ms)
            THEN regr_r2(latency_ms, ops_per_sec) END AS r2
    FROM {_THROUGHPUT} JOIN {_LATENCY} USING (store, step_ms, instance) WHERE latency_ms IS NOT NULL GROUP BY store"""

RESOURCE_USAGE = f"""
    SELECT coalesce(labels['job'], '') AS job, resource, {floor_to_period("ts_ms", 60_000)} AS minute_ms,
        count(*) AS points, avg(value) AS mean_value, max(value) AS peak_value
    FROM (
        SELECT labels, 'memory_bytes' AS resource, ts_ms, value
        FROM {_POINTS} WHERE metric = 'process_resident_memory_bytes'
        UNION ALL SELECT labels, 'cpu_cores', step_ms, rate FROM {_RATES} WHERE metric = 'process_cpu_seconds_total')
    GROUP BY ALL"""

CONSUMER_LAG = f"""
    SELECT own.series, own.ts_ms, own.labels['consumergroup'] AS consumer_group, own.labels['topic'] AS topic,
        own.value AS committed, CASE WHEN newest.ts_ms > own.ts_ms - 300000 THEN newest.value END AS head,
        head - own.value AS lag_messages
    FROM (
        SELECT *, {_series_name("e.key <> 'consumergroup'")} AS followed
        FROM {_POINTS} WHERE metric = 'kafka_consumergroup_current_offset') own
    ASOF LEFT JOIN (SELECT * FROM {_POINTS} WHERE metric = 'kafka_topic_partition_current_offset') newest
        ON newest.series = own.followed AND own.ts_ms >= newest.ts_ms"""

SCRAPE_OUTAGES = f"""
    WITH scrapes AS (
        SELECT {_series_name()} AS series, ts_ms, bool_or(value = 1) AS good
        FROM metric_samples WHERE metric = 'up' GROUP BY ALL),
    stretches AS (
        SELECT series, min(ts_ms) AS start_ms, count(*) FILTER (NOT good) AS failed_scrapes
        FROM (SELECT *, sum(good::INTEGER) OVER (PARTITION BY series ORDER BY ts_ms) AS stretch FROM scrapes)
        GROUP BY series, stretch)
    SELECT series, start_ms, lead(start_ms) OVER (PARTITION BY series ORDER BY start_ms) AS end_ms,
        end_ms - start_ms AS duration_ms, failed_scrapes
    FROM stretches QUALIFY failed_scrapes > 0 OR duration_ms > 15000"""
