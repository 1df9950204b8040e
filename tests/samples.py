"""Builders for small test inputs. All people, accounts and storms are synthetic."""

from __future__ import annotations

import json
import os
import random
import time
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerwind.sources.messages import MESSAGE_SCHEMA, MessageFiles
from ledgerwind.storms.observations import FIX_TYPES
from ledgerwind.streaming.control import CATCH_UP

# Start of the one-hour daylight saving time gap in the test session's time zone.
START_TIME = datetime(2025, 3, 9, 2, 0, 0)
ABSENT = object()

OBSERVATION_SCHEMA = (
    "row_no bigint, storm_id string, observed_at timestamp_ntz, status string, latitude double, longitude double, "
    "maximumwind int, i int, n int, jday int, maximumwind_p string, latitude_p string, longitude_p string, "
    "diff string, persistence string, product string, initialmax string, speed string, speed_z string, "
    "speed_m string, rapid_int string"
)

_DEFAULT_PAYMENT = {
    "NM": "Ada Quill",
    "CDI": "Debit",
    "AMT": "10.50",
    "DAN": "001",
    "DSN": "11",
    "CAN": "002",
    "CSN": "22",
    "DT": "2025-03-09 02:00:00",
}
_DEBIT_SORT_CODES = {"Sap": "11", "Unisys": "12", None: "n/a"}
_DEFAULT_OBSERVATION = (
    "S1",
    START_TIME,
    "TS",
    20.5,
    -60.5,
    50,
    3,
    20,
    68,
    *"45 20.1 -60.2 5 5 250 25 9.5 -8.5 3 0".split(),
)


def payload(**overrides) -> bytes:
    """Build a JSON payment payload, for the Sap ledger by default. Keys set to :data:`ABSENT` are omitted."""
    fields = {
        key: value
        for key, value in {**_DEFAULT_PAYMENT, **overrides}.items()
        if value is not ABSENT
    }
    return json.dumps(fields, ensure_ascii=False).encode()


def make_ledger_payload(ledger: str | None, **overrides) -> bytes:
    return payload(DSN=_DEBIT_SORT_CODES[ledger], **overrides)


def make_message(
    message_id: int, body: bytes | None, elapsed_seconds: float = 0, **overrides
) -> dict:
    """Build a record for the payments topic, logged ``elapsed_seconds`` after :data:`START_TIME`."""
    return {
        "message_id": message_id,
        "topic": "payments",
        "partition_no": 0,
        "msg_offset": message_id,
        "logged_at": START_TIME + timedelta(seconds=elapsed_seconds),
        "payload": body,
        **overrides,
    }


def make_observation(row_no: int, **overrides) -> dict:
    """Build a raw observation with every field populated by default."""
    return {
        "row_no": row_no,
        **dict(zip(FIX_TYPES, _DEFAULT_OBSERVATION, strict=True)),
        **overrides,
    }


def generate_noisy_observations(count: int) -> list[dict]:
    """Generate ten observations per storm. Labels are a noisy function of wind and status, so trees grow deep."""
    rng, rows = random.Random(0), []
    for row_no in range(count):
        measurements = {
            name: rng.randrange(60)
            for name in ("maximumwind", "latitude", "longitude", "n", "jday")
        }
        status = rng.choice("ABCDE")
        label = int(
            measurements["maximumwind"] + 20 * (status in "BD") + rng.randrange(60) > 70
        )
        rows.append(
            make_observation(
                row_no,
                storm_id=f"S{row_no // 10}",
                status=status,
                rapid_int=str(label),
                **measurements,
            )
        )
    return rows


def make_observations_csv(*row_overrides: Mapping, without: Iterable[str] = ()) -> str:
    """Build CSV text with a header and one row per mapping of overrides to the default observation."""
    columns = [name for name in FIX_TYPES if name not in without]
    rows = [
        [str(make_observation(0, **overrides)[name]) for name in columns]
        for overrides in row_overrides
    ]
    return "".join(",".join(cells) + "\n" for cells in [columns, *rows])


def make_delivery(
    file_id: int, csv_text: str | None, elapsed_seconds: float = 0
) -> dict:
    delivered_at = START_TIME + timedelta(seconds=elapsed_seconds)
    return {
        "file_id": file_id,
        "file_name": f"{file_id}.csv",
        "delivered_at": delivered_at,
        "csv_text": csv_text,
    }


def make_forecast(forecast_id: int, **columns) -> dict:
    return {
        "forecast_id": forecast_id,
        "model_name": "m",
        "issued_at": START_TIME,
        **columns,
    }


def _to_arrow_table(records: Iterable[Mapping], schema: str) -> pa.Table:
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(schema))
    )


def create_dataframe(
    spark: SparkSession, records: Iterable[Mapping], schema: str = MESSAGE_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(records, schema), StructType.fromDDL(schema)
    )


def append_parquet_file(
    table_dir: Path, records: Iterable[Mapping], schema: str = MESSAGE_SCHEMA
) -> str:
    """Add a Parquet file with a later modification time than the existing files and return the directory path."""
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{file_index:04}.parquet"
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(_to_arrow_table(records, schema), temp_path)
    os.utime(temp_path, (time.time() + file_index,) * 2)
    temp_path.rename(path)
    return str(table_dir)


class FileBackedTopic:
    """A file-backed message log in which each appended file is read as one micro-batch."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.log = base_dir / "payment_messages.parquet"
        self.source = MessageFiles(str(self.log), files_per_batch=1)
        self.output = str(base_dir / "output")
        self.checkpoint = str(base_dir / "checkpoint")

    def receive(self, *messages):
        append_parquet_file(self.log, messages)

    def catch_up(self, job, **options):
        job(
            self.spark,
            self.source,
            "payments",
            self.output,
            self.checkpoint,
            CATCH_UP,
            **options,
        ).awaitTermination()
