"""DuckDB reference queries for :mod:`ledgerwind.plans.ledgers`, over views named after the input tables."""

from ledgerwind.plans.payments_sql import FIELDS, LEDGER, WITH_PAYMENTS

DAILY_TOTALS = f"""{WITH_PAYMENTS}
SELECT log_date, Ledger, if(Indicator = 'Credit', 'Credit', 'Debit') AS side, count(*) AS payments,
    count(*) - count(money) AS unreadable_amounts, coalesce(sum(money), 0)::DECIMAL(38, 2) AS total
FROM routed
GROUP BY 1, 2, 3
"""

FREQUENT_SORT_CODES = f"""{WITH_PAYMENTS}
SELECT Ledger, sort_code, count(*) AS payments,
    (sum(count(*)) OVER (PARTITION BY Ledger))::BIGINT AS ledger_payments
FROM routed
WHERE Ledger IS NOT NULL
GROUP BY Ledger, sort_code
QUALIFY payments * 100 >= ledger_payments
"""

ROUTED_PAYMENTS_AND_REFUNDS = f"""{WITH_PAYMENTS}
SELECT message_id, {FIELDS}, Ledger FROM all_routed WHERE topic IN ('payments', 'refunds')
"""

RECONCILIATION = f"""{WITH_PAYMENTS}
SELECT parsed.logged_at::DATE AS log_date, parsed.partition_no, count(*) AS messages,
    count(*) FILTER (Ledger = 'Sap') AS in_sap,
    count(*) FILTER (Ledger = 'Unisys') AS in_unisys,
    count(routed.message_id) FILTER (Ledger IS NULL) AS in_unrouted,
    count(*) FILTER (filled < 8) AS dropped
FROM parsed LEFT JOIN routed ON parsed.message_id = routed.message_id
GROUP BY 1, 2
"""

REPAIRED_LEDGER = f"""{WITH_PAYMENTS}, corrections AS (
    SELECT message_id, any_value(COLUMNS('^(nm|cdi|amt|dan|dsn|can|csn|dt)$') ORDER BY repaired_at DESC, repair_id DESC)
    FROM (SELECT message_id, repaired_at, repair_id, unnest(new_fields) FROM payment_repairs)
    GROUP BY message_id
), repaired(message_id, {FIELDS}, as_sent) AS (
    SELECT message_id, coalesce(nm, Name), coalesce(cdi, Indicator), coalesce(amt, Amount),
        coalesce(dan, DebitAccountNumber), coalesce(dsn, DebitSortCode), coalesce(can, CreditAccountNumber),
        coalesce(csn, CreditSortCode), coalesce(dt, DateTime), [{FIELDS}]
    FROM parsed LEFT JOIN corrections USING (message_id)
)
SELECT message_id, {FIELDS}, {LEDGER} AS Ledger,
    CASE
        WHEN list_count(as_sent) < 8 THEN 'inserted'
        WHEN as_sent <> [{FIELDS}] THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM repaired
WHERE list_count([{FIELDS}]) = 8
"""
