"""Strict numeric parsing and exact aggregates.

Spark's built-in casts accept more than plain numbers ('NaN', '1d', control characters as padding) and throw
an exception internally for every malformed value. Validating with a regex first is both stricter and faster.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
MONEY_PATTERN = r"-?[0-9]{1,15}(?:\.[0-9]{1,2})?"


def double_array(values: Iterable[float]) -> Column:
    """Build a constant array of doubles from one JSON string, since ``lit`` would make a JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<double>")


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. Returns false for NaN and either infinity, and null for null."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def parse_bigint(text: Column) -> Column:
    """Parse a signed 64-bit integer from ASCII digits, ignoring surrounding whitespace."""
    return F.when(matches(text, rf"\s*{INTEGER_PATTERN}\s*"), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Parse a number with an optional sign, decimal point and exponent, ignoring surrounding whitespace.

    Values too large for a double overflow to infinity; see :func:`finite_or_null`.
    """
    # A cheap character check is enough: within this character set, the cast accepts exactly the valid decimals.
    return F.when(matches(text, r"[0-9.eE+\s-]+"), text.try_cast("double"))


def parse_money(text: Column) -> Column:
    """Parse an exact amount, allowing only an optional minus sign, 1 to 15 digits and up to two decimal places."""
    return F.when(matches(text, MONEY_PATTERN), text.try_cast("decimal(17,2)"))


def zero_if_constant(dispersion: Column, value: Column) -> Column:
    """Zero a variance or stddev aggregate if ``value`` is constant, removing the 1e-16 error from partial merges."""
    return dispersion * (F.min(value) < F.max(value)).cast("int")


def sum_money(amount: Column) -> Column:
    """Aggregate amounts into an exact ``decimal(38,2)`` sum, returning 0 if there are none."""
    return F.coalesce(
        F.sum(amount.cast("decimal(28,2)")), F.lit(0).cast("decimal(38,2)")
    )
