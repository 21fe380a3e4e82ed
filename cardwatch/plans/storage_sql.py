"""The document store jobs, in DuckDB SQL."""

from cardwatch.plans.common_sql import (
    INGEST_MS,
    LATEST_LOG_ROWS,
    REVISABLE_COLUMNS,
    scored,
    utc_day,
)

_REVISABLE_FIELDS = [
    name.strip().rpartition(".")[2] for name in REVISABLE_COLUMNS.split(",")
]

REQUIRE_ID = f"""
    SELECT seq, batch_id, batch_ts, transaction_id, {REVISABLE_COLUMNS}, anomaly_type, detected_types
    FROM scored_transactions WHERE transaction_id <> ''"""

SCAN_STORE = """
    SELECT transaction_id, card_id, user_id, transaction_value, spending_limit, ground_truth_anomaly, anomaly
    FROM stored_transactions"""


def merge_into_store(latest: str) -> str:
    """Build a query for the store after upserting `latest`: one row per id, with its first write time as `first_ts`."""
    return f"""
    SELECT latest.* EXCLUDE (first_ts), coalesce(held.ingest_ts, first_ts) AS ingest_ts
    FROM (SELECT transaction_id, {REVISABLE_COLUMNS}, first_ts FROM {latest}) latest
    LEFT JOIN stored_transactions held USING (transaction_id)
    UNION ALL
    SELECT transaction_id, {REVISABLE_COLUMNS}, ingest_ts FROM stored_transactions ANTI JOIN {latest} USING (transaction_id)"""


UPSERT_LATEST = merge_into_store(LATEST_LOG_ROWS)

UPSERT_KEEP_FIRST = f"""
    SELECT transaction_id, {REVISABLE_COLUMNS}, first_ts AS ingest_ts, first_type AS anomaly_type, first_types AS detected_types
    FROM {LATEST_LOG_ROWS}"""


def rows_with_change_flags(log: str = "scored_transactions") -> str:
    """Build a subquery of stored rows then log rows, with `is_new` and `differs` relative to the id's previous row."""
    return f"""(
    SELECT *, row_number() OVER in_order = 1 AS is_new,
        row({REVISABLE_COLUMNS}) IS DISTINCT FROM lag(row({REVISABLE_COLUMNS})) OVER in_order AS differs
    FROM (FROM stored_transactions UNION ALL BY NAME FROM {log} WHERE transaction_id <> '')
    WINDOW in_order AS (PARTITION BY transaction_id ORDER BY batch_id NULLS FIRST, seq))"""


WRITE_COUNTS = """
    count(*) AS docs, count(*) FILTER (is_new) AS inserts, count(*) FILTER (differs AND NOT is_new) AS updates,
    count(*) FILTER (NOT differs) AS unchanged,
    (sum(count(*) FILTER (differs)) OVER (ORDER BY batch_id))::BIGINT AS total_written"""

WRITE_STATS = f"SELECT batch_id, {WRITE_COUNTS} FROM {rows_with_change_flags()} WHERE batch_id IS NOT NULL GROUP BY batch_id"

STORE_HISTORY = f"""
    SELECT transaction_id, row_number() OVER in_order AS version, seq, coalesce(batch_ts, ingest_ts) AS valid_from,
        lead(batch_ts) OVER in_order AS valid_to, {REVISABLE_COLUMNS}
    FROM {rows_with_change_flags()} WHERE differs
    WINDOW in_order AS (PARTITION BY transaction_id ORDER BY batch_id NULLS FIRST, seq)"""

CLUSTER_STORE = f"""
    SELECT transaction_id,
        CASE WHEN producer_ts_ms BETWEEN 0 AND 253402300799999 THEN {utc_day("producer_ts_ms")} END AS day, card_id,
        row_number() OVER (PARTITION BY day, card_id ORDER BY ingest_ts, transaction_id) AS history_position,
        producer_ts_ms, ingest_ts, transaction_value, anomaly
    FROM stored_transactions"""

RECONCILE_STORE = f"""
    WITH compared AS (
        SELECT transaction_id, held.transaction_id IS NOT NULL AS is_held, coalesce(deliveries, 0) AS deliveries,
            list_where({_REVISABLE_FIELDS},
                [{", ".join(f"held.{name} IS DISTINCT FROM latest.{name}" for name in _REVISABLE_FIELDS)}]) AS differing
        FROM (SELECT transaction_id, {REVISABLE_COLUMNS} FROM stored_transactions) held
        FULL JOIN (SELECT transaction_id, {REVISABLE_COLUMNS}, deliveries FROM {LATEST_LOG_ROWS}) latest USING (transaction_id))
    SELECT transaction_id,
        CASE WHEN NOT is_held THEN 'missing' WHEN deliveries = 0 THEN 'store_only'
            WHEN len(differing) > 0 THEN 'stale' ELSE 'current' END AS status,
        CASE WHEN status = 'stale' THEN differing ELSE [] END AS changed_fields, deliveries
    FROM compared"""

RESCORE_STORE = f"""
    SELECT transaction_id, card_id, anomaly AS old_anomaly, flagged AS new_anomaly, fired AS detected_types
    FROM {scored("stored_transactions", f"coalesce(proc_ts_ms, {INGEST_MS})", "transaction_id")}
    WHERE anomaly IS DISTINCT FROM flagged"""
