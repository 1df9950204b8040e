"""Parsing for the payment wire format: a flat JSON object with eight string fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwind.operators.records import parse_json

TOPIC = "payments"

# Maps payment message keys to column names, in output order.
FIELD_NAMES = {
    "NM": "Name",
    "CDI": "Indicator",
    "AMT": "Amount",
    "DAN": "DebitAccountNumber",
    "DSN": "DebitSortCode",
    "CAN": "CreditAccountNumber",
    "CSN": "CreditSortCode",
    "DT": "DateTime",
}
WIRE_KEYS = tuple(FIELD_NAMES)
FIELDS = tuple(FIELD_NAMES.values())


def extract_wire_fields(
    messages: DataFrame, keep: Sequence[str] = ("message_id",)
) -> DataFrame:
    """Return one row per message: the ``keep`` columns, then the eight wire fields of ``payload`` as strings.

    A missing key or JSON null yields null, and a payload that is not a JSON object yields eight nulls.
    Strings are never trimmed; other values are returned as JSON text.
    """
    # The JSON parser already decodes invalid bytes as U+FFFD.
    payload_json = F.col("payload").cast("string")
    parsed = parse_json(
        messages, payload_json, WIRE_KEYS, keep=list(dict.fromkeys([*keep, "payload"]))
    )
    return parsed.withColumn("AMT", _recover_original_amount(payload_json)).select(
        *keep, *WIRE_KEYS
    )


def parse_payments(
    messages: DataFrame, keep: Sequence[str] = ("message_id",)
) -> DataFrame:
    """Parse messages with :func:`extract_wire_fields` and rename the wire keys to descriptive column names."""
    return extract_wire_fields(messages, keep).withColumnsRenamed(FIELD_NAMES)


def _recover_original_amount(payload_json: Column) -> Column:
    """Restore the original text of amounts that Spark converted to scientific notation.

    Spark renders the JSON number 12345678.9 as '1.23456789E7', which totals would exclude as invalid.
    In these rare cases the amount is taken from the raw payload, provided it is numerically equal.
    """
    amount = F.col("AMT")
    raw_amount = F.regexp_extract(payload_json, r'"AMT"\s*:\s*(-?[0-9]+\.[0-9]+)', 1)
    is_reformatted = amount.contains("E") & (
        raw_amount.try_cast("double") == amount.try_cast("double")
    )
    return F.when(is_reformatted, raw_amount).otherwise(amount)
