"""Reader for CSV files that share a common header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

_OPTIONS = {"header": True, "escape": '"', "timeZone": "UTC"}


def read_csv_with_header(
    spark: SparkSession, path: str, infer_types: bool = True, schema: str | None = None
) -> DataFrame:
    """Read a CSV file or directory. An unnamed first column becomes ``_c0``, and timestamps default to UTC.

    If given, ``schema`` must list the columns in file order, and values that cannot be parsed become null.
    Otherwise types are inferred, which costs an extra pass, or left as strings if ``infer_types`` is false.

    Large files are split across tasks, so values must not contain line breaks. A file whose header differs
    from the other files or from the schema fails the read instead of producing misaligned columns.
    """
    resolved_schema = (
        spark.read.options(**_OPTIONS).csv(path, schema, inferSchema=infer_types).schema
    )
    # Spark validates each file's header against the schema, so the unnamed column needs an empty name there too.
    header_fields = [
        StructField("" if field.name == "_c0" else field.name, field.dataType)
        for field in resolved_schema
    ]
    return (
        spark.read.options(**_OPTIONS)
        .csv(path, StructType(header_fields), enforceSchema=False)
        .toDF(*resolved_schema.names)
    )
