import csv
import hashlib
from datetime import datetime, timezone
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from ledgerwind.functions.csv_text import header_names, split_cells, split_lines
from ledgerwind.functions.hashing import md5_bucket
from ledgerwind.functions.numbers import parse_bigint, parse_money
from ledgerwind.functions.times import (
    epoch_seconds,
    interval_index,
    interval_start,
    parse_timestamp,
)
from ledgerwind.operators.casts import cast_columns
from ledgerwind.operators.records import decode_text
from ledgerwind.runtime.frames import create_small_dataframe


@pytest.fixture
def results(spark):
    """Return a helper that evaluates a column expression and maps each input value to its result."""

    def evaluate(expression, values, data_type="string"):
        df = create_small_dataframe(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return dict(
            zip(
                values,
                (row[0] for row in df.select(expression(F.col("value"))).collect()),
                strict=True,
            )
        )

    return evaluate


def test_parse_bigint_accepts_only_ascii_integers_within_64_bits(results):
    valid = {
        text: int(text)
        for text in [
            "7",
            " 012\t",
            "+4",
            "-3",
            "0" * 40 + "1",
            str(2**63 - 1),
            str(-(2**63)),
        ]
    }
    invalid = dict.fromkeys(
        [
            None,
            "",
            " ",
            "-",
            "1.0",
            "1e2",
            "1_0",
            "1 2",
            "--1",
            "１２",
            "\x001",
            "1\x7f",
            str(2**63),
        ]
    )
    assert results(parse_bigint, [*valid, *invalid]) == valid | invalid


def test_parse_money_is_exact_and_rejects_malformed_amounts(results):
    valid = {
        text: Decimal(text) for text in ["5", "-0.5", "007.25", "999999999999999.99"]
    }
    invalid = dict.fromkeys(
        ["", "+5", " 5", "5\n", "5.", ".5", "1.234", "1,5", "1e3", "1" * 16]
    )
    assert results(parse_money, [*valid, *invalid]) == valid | invalid


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_casts_truncate_and_return_null_for_invalid_values(spark, ansi):
    valid = {
        "12.7": (12, 12.7),
        "-12.7": (-12, -12.7),
        " +5. ": (5, 5.0),
        ".5e1": (5, 5.0),
        "1e-999": (0, 0.0),
    }
    boundary_cases = {
        "2147483647.9": (2**31 - 1, 2147483647.9),
        "-2147483648": (-(2**31), -(2.0**31)),
        "3e9": (None, 3e9),
    }
    invalid = [
        None,
        "",
        "\x001",
        *"NA NaN Inf -Infinity 1e999 12,5 1d 2f 0x1p3 - . 1.2.3 1- e5 1e".split(),
        "1 2",
    ]
    expected = (
        valid
        | boundary_cases
        | {"2147483648": (None, 2.0**31)}
        | dict.fromkeys(invalid, (None, None))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    df = create_small_dataframe(
        session,
        [(text,) * 3 for text in expected],
        "text string, whole string, `a.b` string",
    )
    cast_df = cast_columns(df, {"whole": "int", "a.b": "double"})
    assert {
        text: (int_value, double_value)
        for text, int_value, double_value in cast_df.collect()
    } == expected


def test_parse_timestamp_requires_valid_datetime_in_exact_format(results):
    valid = {
        text: datetime.fromisoformat(text)
        for text in ["2024-02-29 23:59:59", "2025-03-09 02:30:00"]
    }
    out_of_range = [
        "2025-02-29 00:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01 00:00:60",
        "0000-01-01 00:00:00",
    ]
    malformed = ["2025-01-01", "2025-1-1 0:0:0", "2025-01-01T00:00:00"]
    padded = [" 2025-01-01 00:00:00", "2025-01-01 00:00:00\n"]
    invalid = dict.fromkeys(out_of_range + malformed + padded)
    assert results(parse_timestamp, [*valid, *invalid]) == valid | invalid


def test_time_arithmetic_ignores_session_timezone_and_rounds_down(results):
    expected_starts = {
        datetime(2025, 3, 9, 2, 30, 39, 999999): datetime(2025, 3, 9, 2, 30, 20),
        datetime(2025, 11, 2, 1, 30, 40): datetime(2025, 11, 2, 1, 30, 40),
        datetime(1969, 12, 31, 23, 59, 59, 500000): datetime(1969, 12, 31, 23, 59, 40),
    }
    expected_seconds = {
        ts: ts.replace(microsecond=0, tzinfo=timezone.utc).timestamp()
        for ts in expected_starts
    }
    assert (
        results(epoch_seconds, list(expected_starts), "timestamp_ntz")
        == expected_seconds
    )
    actual_starts = results(
        lambda ts: interval_start(interval_index(ts, 20), 20),
        list(expected_starts),
        "timestamp_ntz",
    )
    assert actual_starts == expected_starts


def test_md5_bucket_matches_hashlib(results):
    keys = [0, 1, -17, 2**63 - 1]
    expected = {
        key: int(hashlib.md5(str(key).encode()).hexdigest()[:8], 16) % 100
        for key in keys
    }
    assert results(lambda key: md5_bucket(key, 100), keys, "bigint") == expected


def test_invalid_bytes_become_replacement_characters(results):
    # Synthetic test data with deliberately invalid UTF-8.
    payloads = [b"caf\xe9", b"\xf0\x9f ok", "Ω".encode()]
    assert results(decode_text, payloads, "binary") == {
        raw: raw.decode(errors="replace") for raw in payloads
    }


def test_split_cells_matches_csv_module(results):
    rng = Random(3)
    cells = ["", " ", "a", " b ", '""', '"c"', '"d,e"', '","', '" , "']
    lines = sorted(
        {",".join(rng.choices(cells, k=rng.randrange(2, 6))) for _ in range(500)}
    )
    assert results(split_cells, lines) == dict(
        zip(lines, csv.reader(lines), strict=True)
    )


def test_malformed_quotes_do_not_affect_other_cells(results):
    expected = {
        '5" disk,b': ['5" disk', "b"],
        '"open,b': ['"open', "b"],
        '"a"x,b': ['"a"x', "b"],
    }
    assert results(split_cells, list(expected)) == expected


def test_split_cells_handles_very_long_lines(results):
    line = ",".join(['"a,b"', '"' + "x" * 100_000 + '"', *['"c"'] * 20_000])
    assert results(lambda text: F.size(split_cells(text)), [line, line[6:]]) == {
        line: 20_002,
        line[6:]: 20_001,
    }


def test_only_lf_and_crlf_end_a_line(results):
    assert results(split_lines, ["a\r\nb\rc\n\nd"]) == {
        "a\r\nb\rc\n\nd": ["a", "b\rc", "", "d"]
    }


def test_header_names_are_normalized(results):
    assert results(header_names, [',"Wind", Speed , ']) == {
        ',"Wind", Speed , ': ["_c0", "wind", "speed", "_c3"]
    }
