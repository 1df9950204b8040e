from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from ledgerwind.payments.ledgers import LedgerSink, compact_csv_folder, reconcile
from ledgerwind.payments.repairs import REPAIR_SCHEMA, LedgerTable
from ledgerwind.payments.routing import route_payments
from ledgerwind.payments.totals import (
    estimate_amount_quantiles,
    estimate_distinct_accounts,
)
from ledgerwind.plans.inputs import payment_messages, payment_repairs
from ledgerwind.plans.ledgers import (
    ledger_amount_quantiles,
    ledger_distinct_accounts,
    ledger_hot_sort_codes,
)
from ledgerwind.plans.ledgers_sql import REPAIRED_LEDGER
from ledgerwind.plans.payments_sql import FIELDS, WITH_PAYMENTS
from ledgerwind.storage.csv_files import append_csv
from tests.samples import (
    ABSENT,
    START_TIME,
    create_dataframe,
    make_message,
    payload,
    make_ledger_payload,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    run_sql,
)


def make_repair(repair_id, message_id, offset_hours, **new_fields):
    repaired_at = START_TIME + timedelta(hours=offset_hours)
    return {
        "repair_id": repair_id,
        "message_id": message_id,
        "repaired_at": repaired_at,
        "new_fields": new_fields,
    }


def test_repairs_insert_update_and_reroute_payments(spark, tmp_path):
    messages = create_dataframe(
        spark,
        [
            make_message(1, payload()),
            make_message(2, payload(NM=ABSENT, DT=None)),
            make_message(3, payload()),
        ],
    )
    table = LedgerTable(spark, str(tmp_path))
    table.load(route_payments(messages))

    def merge_and_read(*repairs):
        table.merge(messages, create_dataframe(spark, repairs, REPAIR_SCHEMA))
        return table.read().select("message_id", "Ledger", "outcome")

    first_result = merge_and_read(
        make_repair(1, 1, 1, dsn="12"),
        make_repair(2, 2, 1, nm=""),
        make_repair(3, 3, 1, amt="9"),
        make_repair(4, 99, 1, nm="x"),
    )
    assert_same_rows(first_result, [(1, "Unisys", "updated"), (3, "Sap", "updated")])
    second_result = merge_and_read(
        make_repair(5, 1, 0, dsn="13"),
        make_repair(6, 2, 0, dt="today"),
        make_repair(7, 3, 1, amt="10.50"),
    )
    assert_same_rows(
        second_result,
        [(1, "Unisys", "updated"), (2, "Sap", "inserted"), (3, "Sap", "unchanged")],
    )
    assert_same_rows(
        second_result.where("Ledger = 'Sap'").select("message_id"), [[2], [3]]
    )


def test_merge_handles_out_of_order_and_duplicate_repair_batches(
    spark, odd_dir, tmp_path
):
    messages = payment_messages(spark, odd_dir)
    repairs = payment_repairs(spark, odd_dir)
    table = LedgerTable(spark, str(tmp_path))
    table.load(route_payments(messages))
    for predicate in ("repair_id >= 200", "repair_id < 250", "repair_id >= 200"):
        table.merge(messages, repairs.where(predicate))
    assert_matches_sql(table.read(), REPAIRED_LEDGER, odd_dir)


def test_reconciliation_reports_missing_and_duplicate_payments(spark, tmp_path):
    messages = create_dataframe(
        spark,
        [
            make_message(1, payload()),
            make_message(2, make_ledger_payload("Unisys")),
            make_message(3, make_ledger_payload(None)),
        ],
    )
    payments = route_payments(messages)
    sink = LedgerSink(str(tmp_path))
    sink.write(payments.where("message_id != 2"), 0)
    sink.write(payments.where("message_id = 1"), 1)
    assert reconcile(messages, str(tmp_path)).collect() == [
        (START_TIME.date(), 0, 3, 2, 0, 1, 1)
    ]


def test_compaction_deduplicates_batches_and_is_idempotent(spark, odd_dir, tmp_path):
    payments = route_payments(payment_messages(spark, odd_dir))
    sink_dir = str(tmp_path / "csv")
    append_csv(payments.repartition(12), sink_dir)
    append_csv(payments.where("message_id > 0"), sink_dir)
    expected_sql = f"{WITH_PAYMENTS} SELECT message_id, {FIELDS}, Ledger, if(message_id > 0, 2, 1) AS copies FROM routed"
    for _ in range(2):
        assert_matches_sql(
            compact_csv_folder(spark, sink_dir, str(tmp_path / "table")),
            expected_sql,
            odd_dir,
        )
        partition_dirs = sorted(
            path.parent.name for path in (tmp_path / "table").rglob("*.parquet")
        )
        assert partition_dirs == [
            "destination=Sap",
            "destination=Unisys",
            "destination=unrouted",
        ]


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_amount_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    sorted_amounts_sql = f"""{WITH_PAYMENTS}
        SELECT log_date, Ledger, list(money ORDER BY money) FROM routed
        WHERE Ledger IS NOT NULL AND money IS NOT NULL GROUP BY 1, 2"""
    groups = {
        (day, ledger): amounts
        for day, ledger, amounts in run_sql(sorted_amounts_sql, input_dir).fetchall()
    }
    rows = ledger_amount_quantiles(spark, input_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*group, pct) for group in groups for pct in (25, 50, 75, 95, 99)
    )
    for day, ledger, pct, payment_count, amount in rows:
        amounts, tolerance = groups[day, ledger], 0.001 * payment_count + 1
        assert payment_count == len(amounts) and amount in amounts
        assert (
            bisect_left(amounts, amount) + 1 - tolerance
            <= payment_count * pct / 100
            <= bisect_right(amounts, amount) + tolerance
        )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_distinct_account_estimates_are_close_to_exact_counts(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    counts_sql = f"""{WITH_PAYMENTS}
        SELECT Ledger, log_date, count(*), count(DISTINCT (sort_code, account_number)) FROM routed
        WHERE Ledger IS NOT NULL GROUP BY GROUPING SETS ((Ledger, log_date), (Ledger))"""
    exact = {row[:2]: row[2:] for row in run_sql(counts_sql, input_dir).fetchall()}
    estimated = {
        row[:2]: row[2:] for row in ledger_distinct_accounts(spark, input_dir).collect()
    }
    expected = {
        key: (row_count, pytest.approx(account_count, rel=0.05, abs=2))
        for key, (row_count, account_count) in exact.items()
    }
    assert estimated == expected


def test_sketches_stay_accurate_when_input_exceeds_capacity(spark):
    num_rows = 1_000_000
    payments = spark.range(num_rows).selectExpr(
        "TIMESTAMP_NTZ '2025-03-03 00:00:00' AS logged_at",
        "'Sap' AS Ledger",
        "'Debit' AS Indicator",
        *(
            f"string(id) AS {name}"
            for name in ("Amount", "DebitAccountNumber", "CreditAccountNumber")
        ),
        *(f"'1' AS {name}" for name in ("DebitSortCode", "CreditSortCode")),
    )
    for row in estimate_amount_quantiles(payments).collect():
        assert float(row.amount) == pytest.approx(
            num_rows * row.pct / 100, abs=num_rows / 1000
        )
    assert [row.accounts for row in estimate_distinct_accounts(payments).collect()] == [
        pytest.approx(num_rows, rel=0.03)
    ] * 2


def test_hot_sort_codes_query_parses_json_once(spark, data_dir):
    assert (
        get_executed_plan(ledger_hot_sort_codes(spark, data_dir)).count("from_json")
        == 1
    )
