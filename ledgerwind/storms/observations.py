"""Read storm observations (one row per six-hourly fix) and cast them to their declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.operators.casts import cast_columns
from ledgerwind.operators.records import drop_incomplete, flatten_struct
from ledgerwind.sources.headed_csv import read_csv_with_header

# Target type of each column of a fix. The previous position is truncated to whole degrees.
NUMBER_TYPES = {
    "latitude": "double",
    "longitude": "double",
    "maximumwind": "int",
    "i": "int",
    "n": "int",
    "jday": "int",
    "maximumwind_p": "int",
    "latitude_p": "int",
    "longitude_p": "int",
    "diff": "int",
    "persistence": "int",
    "product": "int",
    "initialmax": "int",
    "speed": "double",
    "speed_z": "double",
    "speed_m": "double",
    "rapid_int": "int",
}
FIX_TYPES = {
    "storm_id": "string",
    "observed_at": "timestamp_ntz",
    "status": "string",
    **NUMBER_TYPES,
}
FIX_KEY = ("storm_id", "observed_at")
NUMBER_COLUMNS = tuple(NUMBER_TYPES)
MEASUREMENTS = tuple(name for name in NUMBER_COLUMNS if name != "rapid_int")


def read_observations(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    infer_types: bool = False,
    schema: str | None = None,
) -> DataFrame:
    """Read raw observations from a table, or from CSV files with a header if ``file_format`` is ``csv``.

    Column names are lowercased. An unnamed first CSV column becomes ``row_no``, a row identifier that is
    never used as a feature. If there is no such column, ``row_no`` is a hash of the row.

    CSV types can be inferred or declared as in :func:`~ledgerwind.sources.headed_csv.read_csv_with_header`.
    Both are optional, since :func:`prepare_observations` casts strings to :data:`FIX_TYPES`.
    """
    if file_format == "csv":
        raw_df = read_csv_with_header(spark, path, infer_types, schema)
    else:
        raw_df = spark.read.format(file_format).load(path)
    renamed_df = raw_df.toDF(
        *(name.strip().lower() for name in raw_df.columns)
    ).withColumnRenamed("_c0", "row_no")
    if "row_no" not in renamed_df.columns:
        # With a plain projection, the optimizer would derive the hash for every combination of column aliases.
        renamed_df = flatten_struct(
            renamed_df,
            F.struct(F.xxhash64("*").alias("row_no")),
            keep=renamed_df.columns,
        )
    return renamed_df


def cast_observations(raw_df: DataFrame) -> DataFrame:
    """Cast each known column to its declared type. Invalid values become null; no rows are dropped."""
    column_types = {"row_no": "bigint", **FIX_TYPES}
    return cast_columns(
        raw_df,
        {name: column_types[name] for name in raw_df.columns if name in column_types},
    )


def prepare_observations(raw_df: DataFrame) -> DataFrame:
    """Cast the observations and drop incomplete rows. Fixes are not deduplicated."""
    return drop_incomplete(cast_observations(raw_df))
