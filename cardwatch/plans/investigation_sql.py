"""Alert investigation jobs in DuckDB SQL."""

from cardwatch.plans.common_sql import CARD_KEY, INGEST_MS, DECIMAL_AMOUNT, utc_day

ALERT_CASES = f"""
    WITH alerts AS (
        SELECT *, {CARD_KEY} AS card_key, coalesce(producer_ts_ms, {INGEST_MS}) AS at_ms
        FROM stored_transactions WHERE anomaly),
    spaced AS (
        SELECT *, row_number() OVER in_order AS place, at_ms - lag(at_ms) OVER in_order AS pause_ms
        FROM alerts WINDOW in_order AS (PARTITION BY card_key ORDER BY at_ms, transaction_id))
    SELECT card_key, min(at_ms) AS start_ms, max(at_ms) AS end_ms,
        arg_min(transaction_id, place) AS first_transaction_id,
        count(*) AS alerts, count(ground_truth_anomaly) AS confirmed, sum({DECIMAL_AMOUNT})::DOUBLE AS total_value
    FROM (
        SELECT *, count(*) FILTER (pause_ms > 900000) OVER (PARTITION BY card_key ORDER BY place) AS case_no
        FROM spaced)
    GROUP BY card_key, case_no"""

ALERT_CARD_HISTORY = f"""
    SELECT alert.transaction_id, alert.card_id, alert.ingest_ts, count(earlier.transaction_id) AS prior_rows,
        count(*) FILTER (earlier.anomaly) AS prior_alerts, coalesce(sum(money), 0)::DOUBLE AS prior_value,
        max(earlier.transaction_value) FILTER (isfinite(earlier.transaction_value)) AS prior_max,
        last(earlier.transaction_id ORDER BY earlier.ingest_ts, earlier.transaction_id) AS previous_id
    FROM stored_transactions alert
    LEFT JOIN (SELECT *, {DECIMAL_AMOUNT} AS money FROM stored_transactions) earlier ON earlier.card_id = alert.card_id
        AND epoch_us(alert.ingest_ts) - epoch_us(earlier.ingest_ts) BETWEEN 1 AND 86400000000
    WHERE alert.anomaly AND alert.card_id IS NOT NULL GROUP BY ALL"""

CARD_RISK_PROFILE = f"""
    SELECT card_id, cards.card_id IS NOT NULL AS registered, cards.user_id AS owner_id,
        count(transaction_id) AS transactions, count(DISTINCT paid.user_id) AS users,
        count(*) FILTER (anomaly) AS alerts,
        count(ground_truth_anomaly) FILTER (anomaly) AS confirmed,
        count(ground_truth_anomaly) FILTER (anomaly IS NOT TRUE) AS missed,
        coalesce(sum({DECIMAL_AMOUNT}) FILTER (anomaly), 0)::DOUBLE AS alert_value,
        alerts / nullif(transactions, 0) AS alert_rate, max(ingest_ts) FILTER (anomaly) AS last_alert_ts
    FROM cards FULL JOIN stored_transactions paid USING (card_id) WHERE card_id IS NOT NULL GROUP BY 1, 2, 3"""

TOP_ALERTED_USERS = f"""
    SELECT day, (row_number() OVER (PARTITION BY day ORDER BY total DESC, user_id))::INTEGER AS place,
        user_id, alerts, cards, total::DOUBLE AS alert_value
    FROM (
        SELECT {utc_day(INGEST_MS)} AS day, user_id, count(*) AS alerts, count(DISTINCT card_id) AS cards,
            sum({DECIMAL_AMOUNT}) AS total
        FROM stored_transactions WHERE anomaly AND user_id <> '' GROUP BY ALL)
    QUALIFY place <= 10"""

LINKED_CARD_GROUPS = """
    WITH RECURSIVE uses AS (
        SELECT card_id, nullif(user_id, '') AS user_id, count(anomaly) AS labelled
        FROM card_transactions WHERE card_id NOT IN ('', 'UNKNOWN') GROUP BY ALL),
    reached AS (
        SELECT card_id, card_id AS origin FROM uses
        UNION
        SELECT other.card_id, origin FROM reached JOIN uses own USING (card_id) JOIN uses other USING (user_id)
        WHERE other.card_id > origin),
    members AS (SELECT card_id, min(origin) AS group_id FROM reached GROUP BY card_id)
    SELECT * FROM members JOIN (
        SELECT group_id, count(DISTINCT card_id) AS group_cards, count(DISTINCT user_id) AS group_users,
            sum(labelled)::BIGINT AS group_labelled
        FROM members JOIN uses USING (card_id) GROUP BY group_id) USING (group_id)"""

RISK_PROPAGATION = """
    WITH RECURSIVE paid AS (
        SELECT card_id, user_id, (anomaly IS TRUE)::INTEGER AS flagged FROM stored_transactions
        WHERE card_id NOT IN ('', 'UNKNOWN') AND user_id <> ''),
    risks AS (
        SELECT 0 AS pass, card_id, avg(flagged) AS base_risk, avg(flagged) AS risk FROM paid GROUP BY card_id
        UNION ALL
        SELECT pass + 1, card_id, avg(flagged), (avg(flagged) + avg(user_risk)) / 2
        FROM paid JOIN (
            SELECT pass, user_id, avg(risk) AS user_risk
            FROM paid JOIN risks USING (card_id) WHERE pass < 10 GROUP BY ALL
        ) USING (user_id)
        GROUP BY pass, card_id)
    SELECT card_id, base_risk, risk FROM risks WHERE pass = 10"""

ALERT_HOTSPOTS = """
    WITH RECURSIVE mapped AS (
        SELECT *, floor(2 * location.latitude)::INTEGER AS y,
            (floor(2 * location.longitude)::INTEGER % 720 + 720) % 720 AS x
        FROM stored_transactions WHERE location.latitude BETWEEN -90 AND 90 AND isfinite(location.longitude)),
    dense AS (SELECT y, x FROM mapped WHERE anomaly GROUP BY y, x HAVING count(*) >= 3),
    reached AS (
        SELECT y, x, [y, x] AS origin FROM dense
        UNION
        SELECT dense.y, dense.x, origin FROM reached
        JOIN dense ON abs(dense.y - reached.y) <= 1 AND abs(dense.x - reached.x) IN (0, 1, 719))
    SELECT origin[1] AS cell_y, origin[2] AS cell_x, count(DISTINCT [y, x]) AS cells, count(*) AS transactions,
        count(*) FILTER (anomaly) AS alerts, count(DISTINCT card_id) FILTER (anomaly) AS cards,
        alerts / transactions AS alert_rate
    FROM mapped JOIN (SELECT y, x, min(origin) AS origin FROM reached GROUP BY y, x) USING (y, x) GROUP BY origin"""
