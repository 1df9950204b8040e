"""DuckDB SQL equivalents of :mod:`ledgerwind.plans.payments`, run against views named after the input tables."""

# Regexes for hex-encoded UTF-8 payloads: prefixes of three- and four-byte sequences, and one complete character.
_UTF8_3_BYTE_PREFIX = "(?:E0[AB].|ED[89].|E[1-9ABCEF][89AB].)"
_UTF8_4_BYTE_PREFIX = "(?:F0[9AB].|F[1-3][89AB].|F48.)"
_UTF8_CHARACTER = f"[0-7].|(?:C[2-9A-F]|D.)[89AB].|{_UTF8_3_BYTE_PREFIX}[89AB].|{_UTF8_4_BYTE_PREFIX}[89AB].[89AB]."

FIELDS = "Name, Indicator, Amount, DebitAccountNumber, DebitSortCode, CreditAccountNumber, CreditSortCode, DateTime"


def sort_code_sql(expr: str) -> str:
    """Build a SQL expression that parses a sort code as BIGINT, or yields null if it is invalid."""
    return rf"TRY_CAST(regexp_extract({expr}, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS BIGINT)"


LEDGER = f"""
    CASE
        WHEN {sort_code_sql("DebitSortCode")} IS NULL OR {sort_code_sql("CreditSortCode")} IS NULL THEN NULL
        WHEN {sort_code_sql("if(Indicator = 'Credit', CreditSortCode, DebitSortCode)")} % 2 = 0 THEN 'Unisys'
        ELSE 'Sap'
    END"""

WITH_PAYMENTS = rf"""
WITH decoded AS (
    SELECT *, coalesce(try(decode(payload)), decode(unhex(array_to_string(list_transform(
        regexp_extract_all(hex(payload), '{_UTF8_CHARACTER}|{_UTF8_4_BYTE_PREFIX}(?:[89AB].)?|{_UTF8_3_BYTE_PREFIX}|..'),
        lambda part: if(regexp_full_match(part, '{_UTF8_CHARACTER}'), part, 'EFBFBD')), '')))) AS value
    FROM payment_messages
), objects AS (
    SELECT *, CASE WHEN regexp_matches(value, '^\s*\{{') AND json_valid(value) THEN value END AS object
    FROM decoded
), members AS (
    SELECT *,
        list_reverse(json_keys(object)) AS keys,
        list_reverse(json_extract_string(object, '$.*')) AS texts,
        list_reverse(json_type(object, '$.*')) AS kinds
    FROM objects
), all_parsed AS (
    SELECT *,
        texts[list_position(keys, 'NM')] AS Name,
        texts[list_position(keys, 'CDI')] AS Indicator,
        texts[list_position(keys, 'AMT')] AS Amount,
        texts[list_position(keys, 'DAN')] AS DebitAccountNumber,
        texts[list_position(keys, 'DSN')] AS DebitSortCode,
        texts[list_position(keys, 'CAN')] AS CreditAccountNumber,
        texts[list_position(keys, 'CSN')] AS CreditSortCode,
        texts[list_position(keys, 'DT')] AS DateTime
    FROM members
), parsed AS (
    SELECT *, list_count([{FIELDS}]) AS filled FROM all_parsed WHERE topic = 'payments'
), all_routed AS (
    SELECT *, {LEDGER} AS Ledger FROM all_parsed WHERE list_count([{FIELDS}]) = 8
), routed AS (
    SELECT *,
        logged_at::DATE AS log_date,
        floor(epoch(logged_at) / 20)::BIGINT AS batch_id,
        {sort_code_sql("if(Indicator = 'Credit', CreditSortCode, DebitSortCode)")} AS sort_code,
        if(Indicator = 'Credit', CreditAccountNumber, DebitAccountNumber) AS account_number,
        CASE WHEN regexp_full_match(Amount, '-?[0-9]{{1,15}}(\.[0-9]{{1,2}})?')
            THEN TRY_CAST(Amount AS DECIMAL(17, 2)) END AS money,
        CASE WHEN regexp_full_match(DateTime, '(19|2\d)\d\d-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN TRY_CAST(DateTime AS TIMESTAMP) END AS sent_at
    FROM all_routed
    WHERE topic = 'payments'
), gates AS (
    SELECT batch_id, message_id AS gate_message_id, Ledger AS gate_ledger
    FROM routed
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY logged_at, message_id) = 1
)"""

DECODED_PAYLOADS = (
    f"{WITH_PAYMENTS} SELECT message_id, value FROM decoded WHERE topic = 'payments'"
)

WIRE_FIELDS = f"""{WITH_PAYMENTS}
SELECT * FROM (SELECT message_id, topic, {FIELDS} FROM all_parsed)
    AS wire(message_id, topic, NM, CDI, AMT, DAN, DSN, CAN, CSN, DT)
"""

PARSED_PAYMENTS = f"{WITH_PAYMENTS} SELECT message_id, {FIELDS} FROM parsed"

COMPLETE_PAYMENTS = (
    f"{WITH_PAYMENTS} SELECT message_id, {FIELDS} FROM parsed WHERE filled = 8"
)

ROUTED_PAYMENTS = f"{WITH_PAYMENTS} SELECT message_id, {FIELDS}, Ledger FROM routed"

ROUTING_DECISIONS = f"{WITH_PAYMENTS} SELECT message_id, DebitSortCode, CreditSortCode, Indicator, Ledger FROM routed"

FIRST_PAYMENTS = f"""{WITH_PAYMENTS}
SELECT (row_number() OVER (ORDER BY logged_at, message_id))::INT AS place,
    message_id, logged_at, Name, Amount, Ledger
FROM routed
QUALIFY place <= 20
"""

REJECTED_MESSAGES = f"""{WITH_PAYMENTS}
SELECT message_id, partition_no, msg_offset,
    CASE
        WHEN coalesce(octet_length(payload), 0) = 0 THEN 'no_payload'
        WHEN filled = 0 THEN 'unreadable'
        WHEN filled < 8 THEN 'incomplete'
        ELSE 'bad_sort_code'
    END AS reason,
    CASE reason
        WHEN 'incomplete' THEN array_to_string(list_filter(
            ['NM', 'CDI', 'AMT', 'DAN', 'DSN', 'CAN', 'CSN', 'DT'],
            lambda wire_key: texts[list_position(keys, wire_key)] IS NULL), ',')
        WHEN 'bad_sort_code' THEN concat_ws(',',
            if({sort_code_sql("DebitSortCode")} IS NULL, 'DSN', NULL),
            if({sort_code_sql("CreditSortCode")} IS NULL, 'CSN', NULL))
    END AS bad_fields,
    octet_length(payload)::INT AS payload_bytes
FROM parsed
WHERE message_id NOT IN (SELECT message_id FROM routed WHERE Ledger IS NOT NULL)
"""

STRICT_ROUTING_FAILURES = f"""{WITH_PAYMENTS}, stops AS (
    SELECT partition_no, min(msg_offset) AS stop_offset FROM routed WHERE Ledger IS NULL GROUP BY ALL
)
SELECT partition_no, stop_offset,
    count(message_id) FILTER (Ledger IS NULL) AS offenders,
    count(Ledger) FILTER (stop_offset IS NULL OR msg_offset < stop_offset) AS deliverable,
    count(Ledger) FILTER (msg_offset >= stop_offset) AS blocked
FROM (SELECT DISTINCT partition_no FROM parsed)
LEFT JOIN stops USING (partition_no)
LEFT JOIN routed USING (partition_no)
GROUP BY ALL
"""

PAYLOAD_KEY_PROFILE = f"""{WITH_PAYMENTS}, entries AS (
    SELECT logged_at, wire_key,
        texts[list_position(keys, wire_key)] AS text, kinds[list_position(keys, wire_key)] AS kind
    FROM (SELECT logged_at, keys, texts, kinds, unnest(list_distinct(keys)) AS wire_key FROM parsed)
)
SELECT wire_key, wire_key IN ('NM', 'CDI', 'AMT', 'DAN', 'DSN', 'CAN', 'CSN', 'DT') AS declared,
    count(*) AS messages,
    count(*) FILTER (kind = 'NULL') AS null_values,
    count(*) FILTER (text = '') AS empty_values,
    count(*) FILTER (kind NOT IN ('NULL', 'VARCHAR')) AS non_text_values,
    min(logged_at) AS first_seen
FROM entries
GROUP BY wire_key
"""

GATE_ERRORS = f"""{WITH_PAYMENTS}
SELECT message_id, Ledger, make_timestamp(batch_id * 20000000) AS batch_start, gate_message_id,
    if(Ledger = 'Sap', 'lost', 'misfiled') AS problem
FROM routed JOIN gates USING (batch_id)
WHERE (Ledger IS DISTINCT FROM 'Sap') <> (gate_ledger IS DISTINCT FROM 'Sap')
"""

LATENESS_REPORT = f"""{WITH_PAYMENTS}
SELECT log_date,
    CASE
        WHEN delay IS NULL THEN 'unknown'
        WHEN delay < 0 THEN 'early'
        WHEN delay <= 60 THEN 'minute'
        WHEN delay <= 600 THEN 'ten_minutes'
        WHEN delay <= 3600 THEN 'hour'
        WHEN delay <= 86400 THEN 'day'
        ELSE 'longer'
    END AS band,
    count(*) AS payments, max(delay) AS max_delay_seconds
FROM (SELECT log_date, date_diff('second', sent_at, date_trunc('second', logged_at)) AS delay FROM routed)
GROUP BY 1, 2
"""

OFFSET_GAPS = """
SELECT topic, partition_no, previous + 1 AS first_missing, msg_offset - 1 AS last_missing,
    msg_offset - previous - 1 AS missing, logged_at AS resumed_at
FROM (
    SELECT *, lag(msg_offset) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset, logged_at) AS previous
    FROM payment_messages
)
WHERE msg_offset > previous + 1
"""
