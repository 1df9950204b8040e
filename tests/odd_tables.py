"""Generators for small tables of edge-case rows. All values, including the corrupted ones, are synthetic."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from ledgerwind.forecasts.logs import INTENSIFICATION_LOG_SCHEMA, STATUS_LOG_SCHEMA
from ledgerwind.payments.repairs import REPAIR_SCHEMA
from ledgerwind.sources.messages import MESSAGE_SCHEMA
from ledgerwind.storms.deliveries import DELIVERY_SCHEMA
from ledgerwind.storms.observations import FIX_TYPES
from tests.samples import (
    ABSENT,
    OBSERVATION_SCHEMA,
    START_TIME,
    append_parquet_file,
    make_delivery,
    make_forecast,
    make_message,
    make_observation,
    payload,
)

EDGE_CASE_STRINGS = [
    "",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    "\r",
    "#1",
    "\x00",
]
EDGE_CASE_STRINGS += ["\ufeffmark", "null", "007", "Ωμέγα 🌿", "\t", "x" * 5000]

_SORT_CODES = [
    "11",
    "12",
    "0012",
    " 13\t",
    "\v14",
    "-3",
    "+4",
    "9223372036854775807",
    "-9223372036854775808",
]
_INVALID_SORT_CODES = [
    "9223372036854775808",
    "1_0",
    "12-34-56",
    "１２",
    "1.0",
    "",
    "1 2",
    "\x001",
    15,
]
_AMOUNTS = [
    "5",
    "-0.25",
    "999999999999999.99",
    "1" * 16,
    "1.234",
    "1,5",
    "5\n",
    " 5",
    "1e3",
    12.5,
    12345678.9,
]
_TIMESTAMPS = [
    "2025-03-09 02:30:00",
    "2025-03-08 23:59:59",
    "1900-01-01 00:30:00",
    "2999-12-31 23:59:59",
]
_INVALID_TIMESTAMPS = [
    "1899-12-31 23:59:59",
    "2025-02-30 00:00:00",
    "2025-03-09 24:00:00",
    "2025-03-09T02:00:00",
    "2025-3-9",
]
_NON_OBJECT_PAYLOADS = [None, b"", b" ", b"[]", b"42", b"null", b"[" + payload() + b"]"]
_MALFORMED_PAYLOADS = [
    *_NON_OBJECT_PAYLOADS,
    b"{}",
    payload()[:40],
    b'{"NM":"a","DT":"\\x}',
]
_EDGE_CASE_PAYLOADS = [
    payload()[:-1] + b',"DSN":"12"}',
    payload()[:-1] + b',"NM":null}',
    payload(NM="caf?").replace(b"?", b"\xe9"),
    payload(
        amt="1",
        META={"NM": "relay"},
        TAGS=[1, "two"],
        URGENT=True,
        REF=None,
        **{"": ""},
    ),
    payload()[:-1] + b',"META":{"a":1,"a":2}}',
]
_INVALID_NUMBERS = [
    None,
    "",
    "NA",
    " NA",
    "NaN",
    "Inf",
    "1e999",
    "12,5",
    "1d",
    "0x1p3",
    "3000000000",
    "2147483648",
    ".",
    "-",
]
_EDGE_CASE_NUMBERS = [
    "12.7",
    "-12.7",
    " 7 ",
    "+3",
    "1e2",
    ".5",
    "5.",
    "-0",
    "2147483647.9",
    "-2147483648",
    "1.00",
    "2",
]
_STATUSES = ["TS", "TS", "TS", "HU", "HU", "TD", "ts", " TS", "NA", "É"]

SCHEMAS = {
    "payment_messages": MESSAGE_SCHEMA,
    "payment_repairs": REPAIR_SCHEMA,
    "storm_observations": OBSERVATION_SCHEMA,
    "storm_files": DELIVERY_SCHEMA,
    "status_forecasts": STATUS_LOG_SCHEMA,
    "intensification_forecasts": INTENSIFICATION_LOG_SCHEMA,
}


def generate_edge_case_messages(rng: Random, count: int = 600) -> list[dict]:
    """Generate messages in broker order, about a third of which have the same payload."""

    def random_payload() -> bytes | None:
        draw = rng.random()
        if draw < 0.33:
            return payload()
        if draw < 0.5:
            return rng.choice(_MALFORMED_PAYLOADS + _EDGE_CASE_PAYLOADS)
        return payload(
            NM=rng.choice([*EDGE_CASE_STRINGS, None, ABSENT]),
            CDI=rng.choice(["Credit", "Credit", "Debit", "credit", "Credit ", ""]),
            AMT=rng.choice(_AMOUNTS),
            DAN=rng.choice(["001", "1", ""]),
            DSN=rng.choice(_SORT_CODES * 4 + _INVALID_SORT_CODES),
            CSN=rng.choice(_SORT_CODES * 4 + _INVALID_SORT_CODES),
            DT=rng.choice(_TIMESTAMPS + _INVALID_TIMESTAMPS),
        )

    elapsed_seconds, messages = 0.0, []
    for message_id in rng.sample(range(-count, count), count):
        elapsed_seconds += rng.choice([0, 0, 0.000001, 5, 5, 20, 300, 600, 1500])
        topic = rng.choice(["payments"] * 12 + ["refunds", "Payments", "payments "])
        log_position = {
            "partition_no": rng.randrange(3),
            "msg_offset": rng.choice([0, 2**60]) + rng.randrange(150),
        }
        messages.append(
            make_message(
                message_id,
                random_payload(),
                elapsed_seconds,
                topic=topic,
                **log_position,
            )
        )
    return sorted(
        messages, key=lambda record: (record["logged_at"], record["message_id"])
    )


def _generate_repairs(rng: Random) -> list[dict]:
    choices = {
        "nm": EDGE_CASE_STRINGS,
        "cdi": ["Credit", "Debit"],
        "dsn": _SORT_CODES,
        "csn": ["22", "junk"],
        "amt": ["10.50"],
    }
    full_update = dict.fromkeys(
        ["nm", "cdi", "amt", "dan", "dsn", "can", "csn", "dt"], "1"
    )

    def random_update() -> dict | None:
        partial_update = {
            key: rng.choice(values)
            for key, values in choices.items()
            if rng.random() < 0.3
        }
        return rng.choice([partial_update] * 8 + [full_update, None])

    repairs = [
        {
            "repair_id": repair_id,
            "message_id": rng.randrange(-150, 150),
            "repaired_at": START_TIME + timedelta(hours=rng.randrange(3)),
            "new_fields": random_update(),
        }
        for repair_id in range(400)
    ]
    return repairs + repairs[:40]


def _generate_observation(rng: Random, row_no: int) -> dict:
    wind = rng.randrange(20, 120)
    observation = make_observation(
        row_no,
        storm_id=rng.choice(["S1", "S1", "s1", "S2", "S3", "S4", "S5", "S6"]),
        observed_at=START_TIME.replace(year=rng.randrange(2021, 2026)),
        status=rng.choice(_STATUSES),
        latitude=rng.uniform(10, 40),
        maximumwind=wind,
        diff=str(wind - 45),
        speed=repr(rng.uniform(0, 20)),
        rapid_int=str(int(wind + rng.gauss(0, 15) > 85)),
    )
    for name in list(FIX_TYPES)[9:]:
        if rng.random() < 0.08:
            observation[name] = rng.choice(_INVALID_NUMBERS + _EDGE_CASE_NUMBERS)
    if rng.random() < 0.15:
        invalid_fields = [
            ("latitude", math.nan),
            ("longitude", -math.inf),
            ("maximumwind", -99),
        ]
        invalid_fields += [("status", ""), ("storm_id", "")]
        observation.update(
            [
                rng.choice(
                    invalid_fields + [(name, None) for name in list(FIX_TYPES)[:9]]
                )
            ]
        )
    return observation


def _file(rng: Random) -> str:
    columns = rng.sample(list(FIX_TYPES), rng.choice([20, 20, 19])) + rng.sample(
        ["", "remarks", "status"], 2
    )
    quote_probability = rng.choice([0, 0.5])
    line_ending = rng.choice(["\n", "\r\n"])

    def format_line(values: list) -> str:
        cells = ["" if value is None else str(value) for value in values]
        return ",".join(
            f'"{cell}"' if "," in cell or rng.random() < quote_probability else cell
            for cell in cells
        )

    lines = [
        format_line([rng.choice([name, name.upper(), f" {name} "]) for name in columns])
    ]
    for _ in range(rng.randrange(12)):
        observation = {
            **_generate_observation(rng, 0),
            "remarks": rng.choice(["a, b", " ", "99999999999", "9" * 25, "-Inf"]),
        }
        row = [observation.get(name) for name in columns]
        lines.append(
            rng.choice(
                [format_line(row)] * 8
                + [format_line(row[:5]), format_line(row + ["more"]), "", "  ", ","]
            )
        )
    return line_ending.join(lines) + rng.choice([line_ending, ""])


def _generate_forecasts(rng: Random, **column_generators) -> list[dict]:
    timestamps = [
        START_TIME,
        START_TIME.replace(microsecond=1),
        datetime(2024, 12, 31, 23, 59, 59, 999999),
        datetime(2025, 1, 1),
    ]
    model_names = ["a"] * 8 + ["A", " a", "", 'b,"\n']
    forecasts = [
        make_forecast(
            forecast_id,
            model_name=rng.choice(model_names),
            issued_at=rng.choice(timestamps),
            **{name: generate() for name, generate in column_generators.items()},
        )
        for forecast_id in range(300)
    ]
    return [
        *forecasts,
        *forecasts[:20],
        *[forecasts[0]] * 150,
        make_forecast(300, model_name="never verified"),
    ]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    """Write all six tables, each as three Parquet files with rows in random order."""
    rng = Random(seed)

    def random_score() -> float | None:
        return rng.choice(
            [rng.random()] * 6
            + [0.0, -0.0, 0.3, 0.3, 1.0, -2.5, 7.0, None, math.nan, math.inf]
        )

    def one_of(*values):
        return lambda: rng.choice(values)

    csv_texts = [None, "", "\n", "status,speed", *(_file(rng) for _ in range(60))]
    tables = {
        "payment_messages": generate_edge_case_messages(rng),
        "payment_repairs": _generate_repairs(rng),
        "storm_observations": [
            _generate_observation(rng, row_no) for row_no in range(-5, 500)
        ],
        "storm_files": [
            make_delivery(file_id, text, rng.randrange(4))
            for file_id, text in enumerate(csv_texts + csv_texts[-3:])
        ],
        "status_forecasts": _generate_forecasts(
            rng,
            label=one_of(0, 0, 1, 2, 12, -1, None),
            prediction=one_of(0, 1, 2, -1, None),
            probability=lambda: rng.choice(
                [
                    None,
                    [],
                    [random_score()],
                    *[[random_score(), random_score(), random_score()]] * 5,
                ]
            ),
        ),
        "intensification_forecasts": _generate_forecasts(
            rng, label=one_of(0, 0, 1, 1, -1, None), score=random_score
        )
        + [make_forecast(301, model_name="no positives", label=0, score=0.5)],
    }
    for name, records in tables.items():
        rng.shuffle(records)
        for part in range(3):
            append_parquet_file(
                output_dir / f"{name}.parquet", records[part::3], SCHEMAS[name]
            )
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    for name, schema in SCHEMAS.items():
        append_parquet_file(output_dir / f"{name}.parquet", [], schema)
    return str(output_dir)
