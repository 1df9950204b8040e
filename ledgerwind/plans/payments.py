"""Batch queries on the payments topic: individual routing stages and data quality checks."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.operators.ordering import top_n_rows
from ledgerwind.operators.records import decode_text, drop_incomplete
from ledgerwind.operators.rules import apply_rule
from ledgerwind.payments import quality
from ledgerwind.payments.gate import ARRIVAL_ORDER_COLUMNS, find_gate_errors
from ledgerwind.payments.profile import profile_payload_keys
from ledgerwind.payments.routing import CREDIT, EVEN_LEDGER, ODD_LEDGER, route_payments
from ledgerwind.payments.wire import FIELDS, parse_payments, extract_wire_fields
from ledgerwind.plans.inputs import message_log, new_output_folder, payment_messages


def payments_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message's payload to a string."""
    return payment_messages(spark, data_dir).select(
        "message_id", decode_text(F.col("payload")).alias("value")
    )


def payments_wire_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the declared fields from messages on all topics, keeping their wire-format names."""
    return extract_wire_fields(
        message_log(data_dir).read_all(spark), keep=["message_id", "topic"]
    )


def payments_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into eight descriptively named string columns, with nulls for unparseable fields."""
    return parse_payments(payment_messages(spark, data_dir))


def payments_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed messages that have all eight fields."""
    return drop_incomplete(payments_parse(spark, data_dir), FIELDS)


def payments_route_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each complete payment to a ledger based on the parity of its sort code."""
    return route_payments(message_log(data_dir).read_all(spark))


def payments_custom_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each complete payment to a ledger using an example user-defined Python rule."""

    def parse_sort_code(text: str) -> int | None:
        if len(text) < 19 and text.isascii() and text.isdigit():
            return int(text)
        match = re.fullmatch(r"\s*([+-]?)0*([0-9]{1,19})\s*", text, re.ASCII)
        value = int(match[1] + match[2]) if match else None
        return value if match and -(2**63) <= value < 2**63 else None

    def assign_ledger(debit_code: str, credit_code: str, indicator: str) -> str | None:
        debit = parse_sort_code(debit_code)
        credit = parse_sort_code(credit_code)
        if debit is None or credit is None:
            return None
        return (
            ODD_LEDGER
            if (credit if indicator == CREDIT else debit) % 2
            else EVEN_LEDGER
        )

    input_columns = ["DebitSortCode", "CreditSortCode", "Indicator"]
    payments_df = payments_complete(spark, data_dir).select(
        "message_id", *input_columns
    )
    return apply_rule(payments_df, assign_ledger, input_columns, "Ledger")


def payments_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 routed payments as a preview of the topic."""
    payments_df = route_payments(
        payment_messages(spark, data_dir), keep=ARRIVAL_ORDER_COLUMNS
    )
    return top_n_rows(
        payments_df.select("message_id", "logged_at", "Name", "Amount", "Ledger"),
        ARRIVAL_ORDER_COLUMNS,
        20,
    )


def payments_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unroutable messages and return them with their rejection reasons."""
    return quality.quarantine_rejected_messages(
        payment_messages(spark, data_dir), new_output_folder(spark)
    ).drop("payload")


def payments_strict_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset where strict routing would fail in each partition and the number of blocked payments."""
    return quality.find_strict_routing_failures(payment_messages(spark, data_dir))


def payments_wire_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload keys that producers send against the declared schema."""
    return profile_payload_keys(payment_messages(spark, data_dir))


def payments_gate_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the payments that the batch gate drops or routes to the wrong ledger."""
    return find_gate_errors(
        route_payments(payment_messages(spark, data_dir), keep=ARRIVAL_ORDER_COLUMNS)
    )


def payments_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay between payment event time and broker arrival, by day."""
    return quality.build_lateness_report(
        route_payments(payment_messages(spark, data_dir), keep=["logged_at"])
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each topic partition."""
    return quality.find_offset_gaps(message_log(data_dir).read_all(spark))
