"""Explicit schemas for the records exchanged between jobs. Schemas are never inferred from data."""

LOCATION_TYPE = "struct<latitude: double, longitude: double>"

# Payment fields sent by a terminal. Here `anomaly` is the ground truth label, if known.
PAYMENT_COLUMNS = (
    "transaction_id",
    "producer_ts_ms",
    "card_id",
    "user_id",
    "location",
    "transaction_value",
    "spending_limit",
    "anomaly",
)
PAYMENT_SCHEMA = f"""
    transaction_id string, producer_ts_ms bigint, card_id string, user_id string, location {LOCATION_TYPE},
    transaction_value double, spending_limit double, anomaly string"""

# Fields overwritten by a later version of a scored transaction. Here `anomaly` is the predicted label.
UPDATABLE_COLUMNS = (
    "producer_ts_ms",
    "proc_ts_ms",
    "card_id",
    "user_id",
    "location",
    "transaction_value",
    "spending_limit",
    "ground_truth_anomaly",
    "anomaly",
)
_UPDATABLE_SCHEMA = f"""
    producer_ts_ms bigint, proc_ts_ms bigint, card_id string, user_id string, location {LOCATION_TYPE},
    transaction_value double, spending_limit double, ground_truth_anomaly string, anomaly boolean"""

RULE_DETAIL_COLUMNS = ("anomaly_type", "detected_types")
RULE_DETAIL_SCHEMA = "anomaly_type string, detected_types array<string>"

SCORED_COLUMNS = ("transaction_id", *UPDATABLE_COLUMNS, *RULE_DETAIL_COLUMNS)
SCORED_SCHEMA = f"transaction_id string, {_UPDATABLE_SCHEMA}, {RULE_DETAIL_SCHEMA}"
STORED_SCHEMA = f"transaction_id string, {_UPDATABLE_SCHEMA}, ingest_ts timestamp"
STORED_VERSION_SCHEMA = f"""
    transaction_id string, version bigint, batch_id bigint, seq bigint, valid_from timestamp, {_UPDATABLE_SCHEMA}"""

MESSAGE_SCHEMA = "msg_offset bigint, topic string, msg_ts timestamp, msg_key string, msg_value string"

# Input tables, each stored in the data directory as NAME.parquet.
TABLE_SCHEMAS = {
    "card_transactions": f"seq bigint, arrival_ts_ms bigint, {PAYMENT_SCHEMA}",
    "transaction_messages": MESSAGE_SCHEMA,
    "scored_messages": MESSAGE_SCHEMA,
    "scored_transactions": f"seq bigint, batch_id bigint, batch_ts timestamp, {SCORED_SCHEMA}",
    "stored_transactions": STORED_SCHEMA,
    "cards": "card_id string, user_id string, home_latitude double, home_longitude double, spending_limit double",
    "metric_samples": "metric string, labels map<string, string>, ts_ms bigint, value double",
    "rule_settings": """
        setting_id bigint, freq_window_sec int, freq_threshold int, loc_window_min int, loc_distance_km double""",
}
# The input tables plus the output-only tables.
SCHEMAS_BY_KIND = TABLE_SCHEMAS | {
    "quarantine": "source string, msg_offset bigint, msg_ts timestamp, reason string, msg_value string"
}

# Sort keys for the order in which payments reached the detector and scored rows reached the store writer.
ARRIVAL_ORDER = ("arrival_ts_ms", "seq")
LOG_ORDER = ("batch_id", "seq")
