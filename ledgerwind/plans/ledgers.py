"""Batch queries on the ledgers: totals, traffic, stored outputs and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwind.payments import totals
from ledgerwind.payments.ledgers import reconcile, write_ledgers
from ledgerwind.payments.repairs import LedgerTable
from ledgerwind.payments.routing import ROUTED_SCHEMA, route_payments
from ledgerwind.plans.inputs import (
    message_log,
    new_output_folder,
    payment_messages,
    payment_repairs,
)
from ledgerwind.storage.csv_files import append_csv, read_csv

LEDGER_TOPICS = ("payments", "refunds")


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_payments(payment_messages(spark, data_dir), keep=["logged_at"])


def ledger_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily credit and debit control totals for each ledger."""
    return totals.compute_daily_totals(_payments(spark, data_dir))


def ledger_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment amount percentiles per ledger and day."""
    return totals.estimate_amount_quantiles(_payments(spark, data_dir))


def ledger_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ledger's distinct account count per day and across all days."""
    return totals.estimate_distinct_accounts(_payments(spark, data_dir))


def ledger_hot_sort_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sort codes that route at least 1% of their ledger's payments."""
    return totals.find_frequent_sort_codes(_payments(spark, data_dir))


def ledger_csv_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the routed payments and then the routed refunds to one folder of CSV files with headers."""
    folder = new_output_folder(spark)
    for topic in LEDGER_TOPICS:
        append_csv(
            route_payments(message_log(data_dir).read(spark, topic), topic), folder
        )
    return read_csv(spark, folder, ROUTED_SCHEMA)


def payments_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger outputs and reconcile them with the source messages, by day and partition."""
    messages = payment_messages(spark, data_dir)
    folder = new_output_folder(spark)
    write_ledgers(route_payments(messages), folder)
    return reconcile(messages, folder)


def ledger_repair_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger table and merge the operators' repairs into it."""
    messages = payment_messages(spark, data_dir)
    table = LedgerTable(spark, new_output_folder(spark))
    table.load(route_payments(messages))
    table.merge(messages, payment_repairs(spark, data_dir))
    table.compact()
    return table.read()
