"""DuckDB SQL equivalents of :mod:`ledgerwind.plans.streams`, run against views named after the input tables."""

from ledgerwind.plans.payments_sql import FIELDS, WITH_PAYMENTS

ARCHIVED_MESSAGES = """
SELECT * EXCLUDE (payload), md5(payload) AS payload_md5 FROM payment_messages WHERE topic = 'payments'
"""

PAYMENTS_PER_LEDGER = (
    f"{WITH_PAYMENTS} SELECT Ledger, count(*) AS payments FROM routed GROUP BY Ledger"
)

PAYMENT_LINES = f"{WITH_PAYMENTS} SELECT {FIELDS}, Ledger FROM routed"

PAYMENTS_PER_SINK = f"""{WITH_PAYMENTS}
SELECT unnest(['csv', 'console']) AS sink, Ledger, payments
FROM (SELECT Ledger, count(*) AS payments FROM routed GROUP BY Ledger)
"""

GATED_PAYMENTS = f"""{WITH_PAYMENTS}
SELECT {FIELDS}, Ledger FROM routed JOIN gates USING (batch_id) WHERE gate_ledger = 'Sap'
"""

DELIVERED_PAYMENTS = f"""{WITH_PAYMENTS}
SELECT message_id, coalesce(Ledger, 'unrouted') AS destination, {FIELDS}, Ledger FROM routed
"""

PAYMENTS_BY_TOPIC = f"""{WITH_PAYMENTS}
SELECT message_id, topic, {FIELDS}, Ledger FROM all_routed WHERE topic IN ('payments', 'refunds')
"""

BATCH_AUDIT = f"""{WITH_PAYMENTS}, batches AS (
    SELECT floor(epoch(logged_at) / 20)::BIGINT AS batch_id, count(*) AS messages,
        count(*) FILTER (filled = 8) AS payments
    FROM parsed
    GROUP BY 1
)
SELECT batch_id, make_timestamp(batch_id * 20000000) AS batch_start, messages, payments,
    gate_message_id AS first_message_id, gate_ledger AS first_ledger
FROM batches LEFT JOIN gates USING (batch_id)
"""

GATE_AUDIT = f"""
SELECT *, (sum(written) OVER ())::BIGINT AS folder_rows
FROM (SELECT *, CASE WHEN first_ledger = 'Sap' THEN payments ELSE 0 END AS written FROM ({BATCH_AUDIT}))
"""

PAYMENTS_WITHOUT_RETRIES = f"""{WITH_PAYMENTS}
SELECT message_id, logged_at, {FIELDS}, Ledger
FROM routed
QUALIFY coalesce(
    lag(logged_at) OVER (PARTITION BY payload ORDER BY logged_at, message_id) < logged_at - INTERVAL 600 SECONDS,
    true)
"""

HOURLY_TOTALS = f"""{WITH_PAYMENTS}
SELECT date_trunc('hour', sent_at) AS hour_start, Ledger, count(*) AS payments,
    coalesce(sum(money), 0)::DECIMAL(38, 2) AS total
FROM routed
WHERE Ledger IS NOT NULL
GROUP BY 1, 2
"""

ACCOUNT_TOTALS = f"""{WITH_PAYMENTS}
SELECT sort_code, account_number, Ledger, count(*) AS payments,
    coalesce(sum(money) FILTER (Indicator = 'Credit'), 0)::DECIMAL(38, 2) AS credited,
    coalesce(sum(money) FILTER (Indicator <> 'Credit'), 0)::DECIMAL(38, 2) AS debited,
    max(logged_at) AS last_logged_at
FROM routed
WHERE Ledger IS NOT NULL
GROUP BY 1, 2, 3
"""
