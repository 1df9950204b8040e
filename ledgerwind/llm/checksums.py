"""Column expressions for check-digit validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwind.llm.expressions import array_sum

# Lookup table mapping each digit d to the digit sum of 2 * d.
_LUHN_DOUBLED_DIGITS = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _base36_values(text: Column) -> Column:
    """Map digits to 0-9 and uppercase letters to 10-35, skipping all other characters."""
    chars = F.regexp_extract_all(text, F.lit("[0-9A-Z]"), 0)
    return F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))


def passes_luhn(number: Column) -> Column:
    """Validate the Luhn check digit of a payment card number (ISO/IEC 7812)."""
    weighted_digits = F.transform(
        F.reverse(_base36_values(number)),
        lambda digit, index: F.when(index % 2 == 0, digit).otherwise(
            F.get(F.lit(_LUHN_DOUBLED_DIGITS), digit)
        ),
    )
    return array_sum(weighted_digits) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Validate the check digits of an IBAN (ISO 13616), with or without spaces."""
    rotated = F.concat(F.substr(account, F.lit(5)), F.substring(account, 1, 4))
    remainder = F.aggregate(
        _base36_values(rotated),
        F.lit(0),
        lambda acc, value: (acc * F.when(value < 10, 10).otherwise(100) + value) % 97,
    )
    return remainder == 1


def passes_weighted_sum(number: Column, weights: Sequence[int], modulus: int) -> Column:
    """Check whether the weighted sum of the digits is divisible by ``modulus``."""
    return (
        array_sum(
            F.zip_with(
                _base36_values(number),
                F.lit(list(weights)),
                lambda digit, weight: digit * weight,
            )
        )
        % modulus
        == 0
    )
