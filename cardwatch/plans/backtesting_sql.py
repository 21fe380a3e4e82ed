"""Backtesting and alert diagnostics in DuckDB SQL. Every candidate setting is evaluated against every payment."""

from cardwatch.plans.common_sql import (
    EVENT_MS,
    F1,
    RULE_NAMES,
    SCORED_ARCHIVE,
    SCORES,
    confusion_counts,
    scored,
)

_REDELIVERIES = """(
    SELECT seq FROM card_transactions WHERE transaction_id <> ''
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrival_ts_ms, seq) > 1)"""


def _alerts_sql(scored_table: str) -> str:
    return f"(SELECT *, unnest(fired) AS rule FROM {scored_table})"


BACKTEST_RULE_SETTINGS = f"""
    WITH judged AS MATERIALIZED {SCORED_ARCHIVE},
    candidates AS (SELECT *, unnest((SELECT list(rule_settings) FROM rule_settings), recursive := true) FROM judged),
    tried AS (
        SELECT setting_id, own.anomaly, own.high,
            least(freq_window_sec, freq_threshold) > 0
                AND (own.clock_ms - opener.clock_ms <= freq_window_sec * 1000) IS TRUE AS frequent,
            least(loc_window_min, loc_distance_km) > 0
                AND (own.gap_ms <= loc_window_min * 60000 AND own.distance_km >= loc_distance_km) IS TRUE AS moved
        FROM candidates own
        LEFT JOIN judged opener ON opener.card_key = own.card_key AND opener.place = own.place - freq_threshold + 1),
    counted AS (
        SELECT setting_id, count(*) FILTER (frequent) AS frequent_alerts, count(*) FILTER (moved) AS location_alerts,
            {confusion_counts("anomaly IS NOT NULL", "high OR frequent OR moved")}
        FROM tried GROUP BY setting_id)
    SELECT *, {SCORES}, (rank() OVER (ORDER BY {F1} DESC))::INTEGER AS f1_rank FROM counted"""

RULE_THRESHOLD_CURVES = f"""
    WITH levels AS (
        SELECT anomaly, unnest(['frequent_transaction', 'location_change']) AS rule,
            unnest([window_count, CASE WHEN gap_ms <= 900000 THEN floor(distance_km)::BIGINT END]) AS level
        FROM {SCORED_ARCHIVE})
    SELECT DISTINCT rule, level AS threshold, count(*) OVER at_least AS alerts,
        count(*) FILTER (anomaly = rule) OVER at_least AS hits, hits / alerts AS precision,
        coalesce(hits / nullif(count(*) FILTER (anomaly = rule) OVER (PARTITION BY rule), 0), 0) AS recall
    FROM levels WINDOW at_least AS (PARTITION BY rule ORDER BY level DESC NULLS LAST) QUALIFY level >= 1"""

TUNE_RULE_SETTINGS = f"""
    WITH counted AS (
        SELECT CASE WHEN arrival_ts_ms < 1741219200000 THEN 'train' ELSE 'test' END AS period,
            freq_threshold, loc_distance_km,
            {confusion_counts("anomaly IS NOT NULL", "high OR window_count >= freq_threshold OR recent_km >= loc_distance_km")}
        FROM (
            SELECT *, unnest(range(500, 4001, 100))::INTEGER AS loc_distance_km FROM (
                SELECT arrival_ts_ms, anomaly, high, window_count, unnest(range(2, 21))::INTEGER AS freq_threshold,
                    coalesce(CASE WHEN gap_ms <= 900000 THEN distance_km END, 0) AS recent_km
                FROM {SCORED_ARCHIVE}))
        GROUP BY ALL),
    chosen AS (
        SELECT 'default' AS setting, 6 AS freq_threshold, 1500 AS loc_distance_km
        UNION ALL (
            SELECT 'tuned', freq_threshold, loc_distance_km FROM counted WHERE period = 'train'
            ORDER BY {F1} DESC, freq_threshold DESC, loc_distance_km DESC LIMIT 1))
    SELECT setting, counted.*, {F1} AS f1 FROM chosen JOIN counted USING (freq_threshold, loc_distance_km)"""

CLOCK_DISAGREEMENTS = f"""
    SELECT seq, rule, card_key, min(fires_on) AS fires_on, arrival_ts_ms - producer_ts_ms AS delay_ms
    FROM (
        SELECT *, 'arrival' AS fires_on FROM {_alerts_sql(SCORED_ARCHIVE)}
        UNION ALL SELECT *, 'producer' FROM {_alerts_sql(scored(clock=EVENT_MS))})
    GROUP BY ALL HAVING count(*) = 1"""

REDELIVERY_ALERT_CHANGES = f"""
    WITH compared AS (
        SELECT card_key, rule, every.seq IS NOT NULL AS in_all, clean.seq IS NOT NULL AS in_clean,
            seq IN {_REDELIVERIES} AS repeated
        FROM {_alerts_sql(SCORED_ARCHIVE)} every
        FULL JOIN {_alerts_sql(scored(f"(SELECT * FROM card_transactions WHERE seq NOT IN {_REDELIVERIES})"))} clean
            USING (seq, card_key, rule))
    SELECT card_key, rule, count(*) FILTER (in_all) AS alerts_all, count(*) FILTER (in_clean) AS alerts_clean,
        count(*) FILTER (repeated) AS on_redeliveries, count(*) FILTER (NOT repeated AND NOT in_clean) AS induced,
        count(*) FILTER (NOT in_all) AS hidden
    FROM compared GROUP BY ALL HAVING bool_or(in_all <> in_clean)"""

FALSE_ALERT_CAUSES = f"""
    WITH judged AS MATERIALIZED {SCORED_ARCHIVE}
    SELECT seq, rule, card_key,
        CASE WHEN seq IN {_REDELIVERIES} THEN 'redelivery'
            WHEN rule <> 'high_value' AND card_key = 'UNKNOWN' THEN 'unknown_card'
            WHEN rule = 'frequent_transaction' AND EXISTS (
                SELECT 1 FROM judged opener
                WHERE opener.card_key = alert.card_key AND opener.anomaly = 'frequent_transaction'
                    AND opener.place <= alert.place AND opener.clock_ms >= alert.clock_ms - 60000) THEN 'burst_tail'
            WHEN rule = 'location_change' AND prev.anomaly = 'location_change' THEN 'trip_home'
            ELSE 'unexplained' END AS cause
    FROM {_alerts_sql("judged")} alert WHERE anomaly IS NULL"""

EPISODE_RECALL = f"""
    WITH judged AS MATERIALIZED {SCORED_ARCHIVE},
    followed AS (
        SELECT own.seq, own.anomaly AS label, min(alert.clock_ms - own.clock_ms) AS delay_ms,
            bool_or(alert.seq = own.seq) AS at_once
        FROM judged own LEFT JOIN {_alerts_sql("judged")} alert
            ON alert.card_key = own.card_key AND alert.rule = own.anomaly
            AND alert.place >= own.place AND alert.clock_ms <= own.clock_ms + 60000
        WHERE own.anomaly IN {RULE_NAMES} GROUP BY ALL)
    SELECT label, count(*) AS cases, count(delay_ms) AS caught, count(*) FILTER (at_once) AS caught_at_once,
        caught / cases AS recall, avg(delay_ms) AS mean_delay_ms, max(delay_ms) AS max_delay_ms
    FROM followed GROUP BY label"""
