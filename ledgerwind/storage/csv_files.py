"""CSV readers and writers that round-trip values losslessly.

By default Spark trims values, escapes quotes with a backslash, reads empty strings as null and truncates timestamps
to milliseconds. This dialect doubles quotes as in RFC 4180, writing null as an empty field and an empty string as ``""``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from ledgerwind.operators.records import quoted_column
from ledgerwind.runtime.folders import exists, overwrite_output
from ledgerwind.runtime.frames import create_small_dataframe

_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def csv_options(header: bool) -> dict[str, str | bool]:
    """Return batch or streaming writer options compatible with :func:`read_csv`."""
    return {**_DIALECT, "header": header}


def append_csv(
    df: DataFrame, path: str, header: bool = True, partition_by: Sequence[str] = ()
) -> None:
    """Append CSV files to a directory, optionally partitioned by ``partition_by``. Existing files are unchanged."""
    df.write.mode("append").partitionBy(*partition_by).options(
        **csv_options(header)
    ).csv(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Export all columns as CSV with a header, one file per task, overwriting the previous export.

    Vectors, arrays, maps and structs are serialized as JSON strings.
    """
    serialized_df = df.select(
        *(_to_csv_column(field).alias(field.name) for field in df.schema)
    )
    overwrite_output(
        df.sparkSession,
        serialized_df.write.format("csv").options(**csv_options(header=True)),
        path,
    )


def _to_csv_column(field: StructField) -> Column:
    column = quoted_column(field.name)
    if isinstance(field.dataType, VectorUDT):
        return F.when(column.isNotNull(), F.to_json(vector_to_array(column)))
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return F.to_json(column)
    return column


def read_csv(
    spark: SparkSession, path: str, schema: str, header: bool = True
) -> DataFrame:
    """Read a CSV directory recursively, or return an empty DataFrame if it does not exist.

    A header or row that does not match the schema fails the read instead of producing misaligned columns.
    """
    if not exists(spark, path):
        return create_small_dataframe(spark, [], schema)
    return read_csv_paths(spark, [path], schema, header)


def read_csv_paths(
    spark: SparkSession, paths: list[str], schema: str, header: bool = True
) -> DataFrame:
    """Read files and directories like :func:`read_csv`, but require every path to exist."""
    reader = spark.read.schema(schema).options(
        **csv_options(header),
        mode="FAILFAST",
        multiLine=True,
        recursiveFileLookup=True,
        # Use a null sentinel that matches no value, so only unquoted empty fields are read as null.
        nullValue=uuid.uuid4().hex,
        # The default is U+0000, which the parser would strip from quoted fields.
        charToEscapeQuoteEscaping='"',
    )
    if header:
        return reader.csv(paths, enforceSchema=False)
    # The parser strips a leading U+FEFF as a BOM, but in a headerless file it is part of the first value.
    # Preserve it by reading with a single-byte encoding and decoding each field afterwards.
    raw_df = reader.csv(paths, encoding="ISO-8859-1")
    string_columns = [name for name, dtype in raw_df.dtypes if dtype == "string"]
    return raw_df.withColumns(
        {
            name: F.encode(quoted_column(name), "ISO-8859-1").cast("string")
            for name in string_columns
        }
    )
