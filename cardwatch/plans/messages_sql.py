"""Raw message processing jobs in DuckDB SQL."""

from cardwatch.plans.common_sql import (
    CARD_KEY,
    REVISABLE_COLUMNS,
    epoch_millis,
    utc_day,
)

_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _json_documents(topic: str) -> str:
    return f"(SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value END::JSON AS doc FROM {topic})"


def _extract_lenient_number(path: str) -> str:
    return rf"""CASE
        WHEN json_type(doc, '{path}') = 'BOOLEAN' THEN ((doc ->> '{path}') = 'true')::DOUBLE
        WHEN regexp_full_match(doc ->> '{path}', ' *(nan|inf|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *')
        THEN try_cast(doc ->> '{path}' AS DOUBLE) END"""


def _extract_number(path: str) -> str:
    return f"CASE WHEN json_type(doc, '{path}') IN {_NUMBER_TYPES} THEN try_cast(doc ->> '{path}' AS DOUBLE) END"


def _extract_string(field: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{field}') = 'VARCHAR' THEN doc ->> '$.{field}' END"


_HAS_INVALID_LOCATION = f"""coalesce(CASE json_type(doc, '$.location')
    WHEN 'BOOLEAN' THEN (doc ->> '$.location') = 'true'
    WHEN 'VARCHAR' THEN (doc ->> '$.location') <> ''
    WHEN 'ARRAY' THEN json_array_length(doc, '$.location') > 0
    ELSE {_extract_number("$.location")} <> 0 END, false)"""

ACCEPTED_PAYMENTS = f"""(
    SELECT msg_offset, msg_ts, {epoch_millis("msg_ts")} AS arrival_ts_ms, doc ->> '$.transaction_id' AS transaction_id,
        coalesce(try_cast(trunc({_extract_lenient_number("$.producer_ts_ms")}) AS BIGINT), arrival_ts_ms) AS producer_ts_ms,
        doc ->> '$.card_id' AS card_id, doc ->> '$.user_id' AS user_id,
        struct_pack(
            latitude := {_extract_lenient_number("$.location.latitude")}, longitude := {_extract_lenient_number("$.location.longitude")}
        ) AS location,
        coalesce({_extract_lenient_number("$.transaction_value")}, 0) AS transaction_value,
        coalesce({_extract_lenient_number("$.spending_limit")}, 1e12) AS spending_limit,
        doc ->> '$.anomaly' AS label
    FROM {_json_documents("transaction_messages")} WHERE json_type(doc) = 'OBJECT' AND NOT {_HAS_INVALID_LOCATION})"""

ACCEPTED_SCORED = f"""(
    SELECT msg_offset, msg_ts, {_extract_string("transaction_id")} AS transaction_id,
        NOT json_exists(doc, '$.producer_ts_ms') AND json_exists(doc, '$.timestamp') AS migrated,
        trunc(CASE WHEN migrated THEN {_extract_number("$.timestamp")} ELSE {_extract_number("$.producer_ts_ms")} END)::BIGINT
            AS producer_ts_ms,
        trunc({_extract_number("$.proc_ts_ms")})::BIGINT AS proc_ts_ms,
        {_extract_string("card_id")} AS card_id, {_extract_string("user_id")} AS user_id,
        struct_pack(
            latitude := {_extract_number("$.location.latitude")}, longitude := {_extract_number("$.location.longitude")}
        ) AS location,
        {_extract_number("$.transaction_value")} AS transaction_value, {_extract_number("$.spending_limit")} AS spending_limit,
        {_extract_string("ground_truth_anomaly")} AS ground_truth_anomaly,
        CASE WHEN json_type(doc, '$.anomaly') = 'BOOLEAN' THEN (doc ->> '$.anomaly') = 'true' END AS anomaly,
        {_extract_string("anomaly_type")} AS anomaly_type,
        CASE WHEN json_type(doc, '$.detected_types') = 'ARRAY'
            AND list_has_all(['VARCHAR'], json_type(doc, '$.detected_types[*]'))
            THEN doc ->> '$.detected_types[*]' END AS detected_types
    FROM {_json_documents("scored_messages")} WHERE {_extract_string("transaction_id")} <> '')"""

PARSE_TRANSACTIONS = f"""
    SELECT msg_offset, arrival_ts_ms, {CARD_KEY} AS card_key, transaction_id, producer_ts_ms, card_id, user_id,
        location.latitude, location.longitude, transaction_value, spending_limit, label
    FROM {ACCEPTED_PAYMENTS}"""

COERCE_AMOUNTS = (
    f"SELECT msg_offset, transaction_value, spending_limit FROM ({PARSE_TRANSACTIONS})"
)
EXTRACT_LOCATION = f"SELECT msg_offset, latitude, longitude FROM ({PARSE_TRANSACTIONS})"
KEY_BY_CARD = f"SELECT msg_offset, card_id, card_key FROM ({PARSE_TRANSACTIONS})"

READ_SCORED = f"""
    SELECT msg_offset, transaction_id, {REVISABLE_COLUMNS}, anomaly_type, detected_types, migrated FROM {ACCEPTED_SCORED}"""

MIGRATE_TIMESTAMP = (
    f"SELECT msg_offset, producer_ts_ms, migrated FROM {ACCEPTED_SCORED}"
)

QUARANTINE_MESSAGES = rf"""
    SELECT source, msg_offset, msg_ts,
        CASE WHEN regexp_full_match(coalesce(msg_value, ''), '[ \t\r\n]*') THEN 'empty'
            WHEN doc IS NULL THEN 'invalid_json'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
            WHEN source = 'input' AND {_HAS_INVALID_LOCATION} THEN 'bad_location'
            WHEN source = 'scored' AND coalesce({_extract_string("transaction_id")}, '') = '' THEN 'missing_id' END AS reason,
        msg_value
    FROM (
        SELECT 'input' AS source, * FROM {_json_documents("transaction_messages")}
        UNION ALL SELECT 'scored', * FROM {_json_documents("scored_messages")})
    WHERE reason IS NOT NULL"""

MESSAGE_FIELD_PROFILE = f"""
    WITH objects AS (
        SELECT msg_offset, doc, {utc_day(epoch_millis("msg_ts"))} AS day, count(*) OVER (PARTITION BY day) AS day_objects
        FROM {_json_documents("transaction_messages")} WHERE json_type(doc) = 'OBJECT'),
    members AS (
        SELECT msg_offset, day, day_objects, unnest(json_keys(doc)) AS member, unnest(json_type(doc, '$.*')) AS kind
        FROM objects)
    SELECT day, member,
        CASE WHEN kind IN {_NUMBER_TYPES} THEN 'number' WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END
            AS json_type,
        count(*) AS messages, count(*) / max(day_objects) AS share, min(msg_offset) AS first_offset
    FROM members GROUP BY ALL"""
