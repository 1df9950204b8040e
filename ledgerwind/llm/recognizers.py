"""Default recognizers for personal data (PII).

Patterns use Java regex syntax. Quantifiers are possessive or bounded and start only at the beginning of a run, so
very long runs of digits or letters are matched in linear time without overflowing the stack.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwind.llm.checksums import (
    extract_digits,
    passes_luhn,
    passes_mod97,
    passes_weighted_sum,
)


@dataclass(frozen=True)
class Recognizer:
    """A PII detection rule: ``pattern`` finds candidate spans, and those validated by ``confirm`` receive ``score``.

    ``context`` is a regex of lowercase keywords that boost the score when found nearby. ``clue`` is a prefilter:
    every match contains at least one of its characters, so texts with none of them are skipped.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str
    clue: str = "0-9"


_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_HEX_GROUP_PATTERN = "[0-9A-Fa-f]{1,4}"


def _digit_count_between(value: Column, min_digits: int, max_digits: int) -> Column:
    return F.length(extract_digits(value)).between(min_digits, max_digits)


def _with_boundaries(pattern: str) -> str:
    """Wrap the pattern in lookarounds so it cannot match inside a longer word or number."""
    return rf"(?<![0-9A-Za-z+-])(?<![0-9]\.){pattern}(?![0-9A-Za-z])(?![.-][0-9])"


# These score high enough to be reported regardless of context.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        0.9,
        "e-?mail|mailto|contact|courriel|correo",
        clue="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: value.rlike(rf"\A{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}\z"),
        0.75,
        "ip|ipv4|host|client|login|address",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: _digit_count_between(value, 13, 19) & passes_luhn(value),
        0.8,
        "card|visa|mastercard|amex|cvv|expires?|kreditkarte|carte|tarjeta",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: _digit_count_between(value, 9, 15),
        0.75,
        "phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
        clue="+",
    ),
)

# Of these, only an IBAN with valid check digits is reported without a supporting context keyword.
CONTEXTUAL_RECOGNIZERS = (
    Recognizer(
        "iban",
        _with_boundaries(
            r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)"
        ),
        passes_mod97,
        0.7,
        "iban|account|bank|transfer|konto|compte|cuenta",
    ),
    Recognizer(
        "ssn",
        _with_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        lambda value: ~value.rlike(r"\A(?:000|666|9)|-00-|-0000"),
        0.4,
        "ssn|social security|taxpayer",
    ),
    Recognizer(
        "routing",
        _with_boundaries("[0-9]{9}"),
        lambda value: passes_weighted_sum(value, (3, 7, 1) * 3, 10),
        0.3,
        "routing|aba|rtn",
    ),
    Recognizer(
        "local_phone",
        _with_boundaries(
            r"(?<![0-9] )(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|0[1-9](?:[ ./-]?[0-9]){7,10})"
        ),
        lambda value: F.lit(True),
        0.35,
        "phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    ),
    Recognizer(
        "ipv6",
        _with_boundaries(rf"{_HEX_GROUP_PATTERN}(?:::?{_HEX_GROUP_PATTERN}){{2,7}}"),
        lambda value: F.regexp_count(value, F.lit("::"))
        == (F.regexp_count(value, F.lit(":+")) < 7).cast("int"),
        0.4,
        "ip|ipv6|host|client|login|address",
        clue=":",
    ),
)

RECOGNIZERS = HIGH_CONFIDENCE_RECOGNIZERS + CONTEXTUAL_RECOGNIZERS

# Context keywords that suggest a number or address is not PII.
NON_PII_CONTEXT_PATTERN = (
    "example|sample|dummy|test|version|release|isbn|sku|serial|invoice|order"
)
