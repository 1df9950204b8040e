"""All addresses and numbers in these tests are synthetic or are published examples from the relevant standards."""

import hashlib
import re
from random import Random

from ledgerwind.llm.personal_data import find_personal_data, mask_personal_data
from ledgerwind.llm.queries import personal_data_findings
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents
from tests.support import assert_same_rows, get_executed_plan


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 13 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"a@b.c @ _ x . . 1. 0255. 256. 25. 9 4111 1111 0000 +1 + - ( ) 😀 é ٣ test".split(),
    *"  \n",
]


def compute_expected_row(doc_id, text):
    spans = ",".join(
        f"{pii_type}:{match.start()}:{match.end()}"
        for pii_type, (pattern, validator) in REFERENCE_PII_RULES.items()
        if pii_type != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if validator(match[0])
    )
    return (
        doc_id,
        *map(spans.count, REFERENCE_PII_RULES),
        hashlib.sha256(spans.encode()).hexdigest(),
        spans,
    )


def test_high_confidence_pii_matches_reference_regexes(spark, corpus_dir, sample_rows):
    rng = Random(1)
    pathological_texts = [
        "1 " * 50_000,
        "a@b" + ".c" * 50_000,
        "😀 a@b.c" * 5_000,
        "+1" + " " * 50_000,
        "a@b.c_d@e.f",
    ]
    rows = [*sample_rows, *EDGE_CASE_ROWS, *enumerate(pathological_texts)]
    rows += [(i, "".join(rng.choices(TEXT_FRAGMENTS, k=80))) for i in range(1500)]
    result_df = personal_data_findings(spark, corpus_dir(rows))
    actual = [
        (
            *row[:6],
            ",".join(
                span
                for span in row.spans.split(",")
                if span.partition(":")[0] in REFERENCE_PII_RULES
            ),
        )
        for row in result_df.collect()
    ]
    assert_same_rows(actual, [compute_expected_row(*row) for row in rows])
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result_df))


def test_validates_checksums_and_adjusts_score_by_context(spark):
    cases = {
        "4111 1111 1111 1111": [("card", 0, 19, 0.8)],
        "Visa 4111 1111 1111 1111": [("card", 5, 24, 1.0)],
        "4111 1111 1111 1111 is the invoice": [("card", 0, 19, 0.6)],
        "Visa 4111 1111 1111 1112": [],
        "GB82 WEST 1234 5698 7654 32 EUR": [("iban", 0, 27, 0.7)],
        "IBAN DE89370400440532013000.": [("iban", 5, 27, 1.0)],
        "IBAN DE89370400440532013001": [],
        "123-45-6789": [],
        "SSN: 123-45-6789": [("ssn", 5, 16, 0.7)],
        "SSN: 666-45-6789": [],
        "SSN" + " " * 41 + "123-45-6789": [],
        "routing 123456780": [("routing", 8, 17, 0.6)],
        "routing 123456781": [],
        "Call (202) 555-0123": [("local_phone", 5, 19, 0.65)],
        "recall (202) 555-0123": [],
        "Call +1 (202) 555-0123": [("phone", 5, 22, 1.0)],
        "host 2001:db8::7": [("ipv6", 5, 16, 0.7)],
        "login at 10:30:15": [],
    }
    assert_same_rows(
        find_personal_data(make_documents(spark, enumerate(cases))),
        enumerate(cases.values()),
    )


def test_masking_merges_overlapping_spans_and_preserves_other_data(spark):
    masked_by_text = {
        "😀 ann@example.org,\n10.0.0.1 é": "😀 [EMAIL],\n[IP] é",
        "10.0.0.1@example.org": "[EMAIL]",
        "call +1 202 555 0123@example.org now": "call [PHONE] now",
    }
    input_df = make_documents(spark, [*EDGE_CASE_ROWS, *enumerate(masked_by_text)])
    expected = [
        (row.doc_id, masked_by_text.get(row.text, row.text), *row[2:])
        for row in input_df.collect()
    ]
    assert_same_rows(mask_personal_data(input_df), expected)


def test_empty_corpus(spark, corpus_dir):
    assert personal_data_findings(spark, corpus_dir([])).collect() == []
