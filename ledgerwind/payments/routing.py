"""Ledger assignment and payment routing, shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwind.functions.numbers import parse_bigint
from ledgerwind.operators.records import drop_incomplete
from ledgerwind.payments.wire import FIELDS, TOPIC, parse_payments
from ledgerwind.sources.messages import filter_by_topic

# The indicator value that selects the credit side for routing, and the ledgers for even and odd sort codes.
CREDIT = "Credit"
EVEN_LEDGER = "Unisys"
ODD_LEDGER = "Sap"

PAYMENT_COLUMNS = (*FIELDS, "Ledger")
PAYMENT_SCHEMA = ", ".join(f"{name} string" for name in PAYMENT_COLUMNS)
ROUTED_SCHEMA = f"message_id bigint, {PAYMENT_SCHEMA}"


def is_credit() -> Column:
    """Return whether the indicator is exactly 'Credit'. Any other string is treated as a debit."""
    return F.col("Indicator") == CREDIT


def routing_sort_code() -> Column:
    """Return the credit sort code for credits and the debit sort code otherwise, parsed as a bigint."""
    return parse_bigint(
        F.when(is_credit(), F.col("CreditSortCode")).otherwise(F.col("DebitSortCode"))
    )


def routing_account_number() -> Column:
    """Return the credit account number for credits and the debit account number otherwise."""
    return F.when(is_credit(), F.col("CreditAccountNumber")).otherwise(
        F.col("DebitAccountNumber")
    )


def derive_ledger() -> Column:
    """Derive the ledger from the routing sort code's parity; null if either sort code is invalid, even if unused."""
    other_sort_code = parse_bigint(
        F.when(is_credit(), F.col("DebitSortCode")).otherwise(F.col("CreditSortCode"))
    )
    parity = F.pmod(routing_sort_code(), 2).cast("int")
    return F.when(
        other_sort_code.isNotNull(), F.get(F.lit([EVEN_LEDGER, ODD_LEDGER]), parity)
    )


def assign_ledger(payments: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``Ledger``. An invalid sort code gives null, or fails the job in ``strict`` mode."""
    ledger = derive_ledger()
    if strict:
        error_message = F.format_string(
            "invalid sort code: debit '%s', credit '%s'",
            "DebitSortCode",
            "CreditSortCode",
        )
        ledger = F.coalesce(ledger, F.raise_error(error_message))
    return payments.withColumn("Ledger", ledger)


def route_payments(
    messages: DataFrame,
    topic: str = TOPIC,
    *,
    keep: Sequence[str] = ("message_id",),
    strict: bool = False,
) -> DataFrame:
    """Parse and route a topic's complete messages, returning the ``keep`` columns, the eight fields and ``Ledger``.

    Each payload is parsed once in the JVM, with no shuffle. Payloads are not deduplicated.
    """
    parsed = parse_payments(filter_by_topic(messages, topic), keep)
    return assign_ledger(drop_incomplete(parsed, FIELDS), strict)
