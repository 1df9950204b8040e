"""Totals and traffic metrics for routed payments.

Each uses partial aggregation before the shuffle, so a skewed key, such as a high-volume payer or day,
contributes only one shuffled row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.functions.numbers import sum_money, parse_money
from ledgerwind.functions.times import interval_index, interval_start, parse_timestamp
from ledgerwind.operators.statistics import quantile_sketches
from ledgerwind.payments.routing import (
    routing_account_number,
    routing_sort_code,
    is_credit,
)
from ledgerwind.runtime.tasks import task_group_id
from ledgerwind.storage.keyed_table import KeyedTable

_YEARS_1900_TO_2999 = r"(?:19|2[0-9])[0-9]{2}"
# Gives distinct counts a relative standard error of 0.5%.
_DISTINCT_SKETCH_BITS = 15

_HOURLY_SCHEMA = (
    "hour_start timestamp_ntz, Ledger string, payments bigint, total decimal(38,2)"
)
_ACCOUNT_SCHEMA = (
    "sort_code bigint, account_number string, Ledger string, payments bigint, "
    "credited decimal(38,2), debited decimal(38,2), last_logged_at timestamp_ntz"
)


def log_date() -> Column:
    """Return the UTC date on which the broker received the message."""
    return F.col("logged_at").cast("date").alias("log_date")


def sent_at() -> Column:
    """Parse the sender's event time, returning null if it is malformed or outside the years 1900 to 2999."""
    return parse_timestamp(F.col("DateTime"), _YEARS_1900_TO_2999)


def _with_parsed_amount(payments: DataFrame) -> DataFrame:
    return payments.withColumn("value", parse_money(F.col("Amount")))


def _filter_booked_payments(payments: DataFrame) -> DataFrame:
    return payments.where(F.col("Ledger").isNotNull())


def compute_daily_totals(payments: DataFrame) -> DataFrame:
    """Compute control totals per day, ledger and side. Payments with a null ledger are grouped separately."""
    side = F.when(is_credit(), "Credit").otherwise("Debit").alias("side")
    return (
        _with_parsed_amount(payments)
        .groupBy(log_date(), "Ledger", side)
        .agg(
            F.count("*").alias("payments"),
            F.count_if(F.col("value").isNull()).alias("unreadable_amounts"),
            sum_money(F.col("value")).alias("total"),
        )
    )


def compute_hourly_totals(payments: DataFrame) -> DataFrame:
    """Compute totals per ledger and event-time hour (null for invalid timestamps). Supports streaming input.

    There is no watermark: late payments are always counted, at the cost of one state row per hour and ledger.
    """
    hour_start = interval_start(interval_index(F.col("sent_at"), 3600), 3600).alias(
        "hour_start"
    )
    return (
        _with_parsed_amount(_filter_booked_payments(payments))
        .withColumn("sent_at", sent_at())
        .groupBy(hour_start, "Ledger")
        .agg(F.count("*").alias("payments"), sum_money(F.col("value")).alias("total"))
    )


def hourly_totals_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the keyed table that stores the output of :func:`compute_hourly_totals`."""
    return KeyedTable(spark, folder, _HOURLY_SCHEMA, ["hour_start", "Ledger"])


def compute_account_totals(payments: DataFrame) -> DataFrame:
    """Compute credit and debit totals per account. Supports streaming input.

    Accounts are keyed by numeric sort code and exact account number string. The sort code determines
    the ledger.
    """
    amount = F.col("value")
    return (
        _with_parsed_amount(_filter_booked_payments(payments))
        .groupBy(
            routing_sort_code().alias("sort_code"),
            routing_account_number().alias("account_number"),
            "Ledger",
        )
        .agg(
            F.count("*").alias("payments"),
            sum_money(F.when(is_credit(), amount)).alias("credited"),
            sum_money(F.when(~is_credit(), amount)).alias("debited"),
            F.max("logged_at").alias("last_logged_at"),
        )
    )


def account_totals_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the keyed table that stores the output of :func:`compute_account_totals`."""
    return KeyedTable(spark, folder, _ACCOUNT_SCHEMA, ["sort_code", "account_number"])


def estimate_amount_quantiles(
    payments: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of valid amounts per day and ledger, with a rank error within 0.1%.

    The sketch stores integer cents, so each estimate is an actual payment amount. ``percentile_approx``
    uses doubles, which cannot represent 17 digits exactly.
    """
    cents = (F.col("value") * 100).cast("bigint")
    with_date = _with_parsed_amount(_filter_booked_payments(payments)).select(
        "*", log_date()
    )
    sketches = quantile_sketches(
        with_date, ["log_date", "Ledger"], cents, "bigint"
    ).withColumnRenamed("count", "payments")
    estimates = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([percentile / 100 for percentile in percentiles])
    )
    per_percentile = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), estimates)
    ).alias("pct", "cents")
    return (
        sketches.select("log_date", "Ledger", per_percentile, "payments")
        .withColumn(
            "amount", (F.col("cents").cast("decimal(19,0)") / 100).cast("decimal(17,2)")
        )
        .drop("cents")
    )


def estimate_distinct_accounts(payments: DataFrame) -> DataFrame:
    """Estimate each ledger's distinct account count per day and across all days (null ``log_date``).

    The overall estimate merges the daily HyperLogLog sketches, so the payments are scanned only once.
    """
    account_hash = F.xxhash64(routing_sort_code(), routing_account_number())
    daily_sketches = (
        _filter_booked_payments(payments)
        .groupBy("Ledger", log_date(), task_group_id())
        .agg(
            F.count("*").alias("payments"),
            F.hll_sketch_agg(account_hash, _DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    return daily_sketches.groupingSets(
        [["Ledger", "log_date"], ["Ledger"]], "Ledger", "log_date"
    ).agg(
        F.sum("payments").alias("payments"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("accounts"),
    )


def find_frequent_sort_codes(payments: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return exact counts for the sort codes that route at least ``min_percent`` of their ledger's payments."""
    code_counts = (
        _filter_booked_payments(payments)
        .groupBy("Ledger", routing_sort_code().alias("sort_code"))
        .agg(F.count("*").alias("payments"))
    )
    # Safe to broadcast: two rows, one per ledger.
    ledger_counts = F.broadcast(
        code_counts.groupBy("Ledger").agg(F.sum("payments").alias("ledger_payments"))
    )
    return code_counts.join(ledger_counts, "Ledger").where(
        F.col("payments") * 100 >= F.col("ledger_payments") * min_percent
    )
