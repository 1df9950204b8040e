"""Ingest delivered CSV files of storm fixes, which vary in column order, quoting and line endings.

Spark's CSV reader applies one header to all files in a read. This module instead loads each file as a single
row and parses it against its own header with column expressions, so one job handles any mix of layouts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.functions.csv_text import (
    is_non_blank,
    header_names,
    split_cells,
    split_lines,
)
from ledgerwind.functions.times import to_utc_timestamp_ntz
from ledgerwind.operators.casts import cast_columns
from ledgerwind.operators.records import decode_text
from ledgerwind.runtime.tasks import estimate_shuffle_partitions
from ledgerwind.sources.tables import Files
from ledgerwind.storms.observations import FIX_TYPES

DELIVERY_SCHEMA = (
    "file_id bigint, file_name string, delivered_at timestamp_ntz, csv_text string"
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length bigint, content binary"
)
_LINES_PER_CHUNK = 1000
_BYTE_ORDER_MARK = "\ufeff"


class DeliverySource(Files):
    """Source of delivered files: a :data:`DELIVERY_SCHEMA` table, or a directory tree if ``file_format`` is ``csv``.

    For directories, ``delivered_at`` is the file's modification time and ``file_id`` is a hash of its path.
    Each file must be smaller than 2 GB, Spark's limit for a single value.
    """

    def read(self, spark: SparkSession) -> DataFrame:
        return self._deliveries(spark, Files.load)

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._deliveries(spark, Files.follow)

    def _deliveries(
        self, spark: SparkSession, read_fn: Callable[..., DataFrame]
    ) -> DataFrame:
        if self.file_format != "csv":
            return read_fn(self, spark, DELIVERY_SCHEMA)
        binary_source = replace(self, file_format="binaryFile")
        return read_fn(
            binary_source, spark, _BINARY_FILE_SCHEMA, recursiveFileLookup=True
        ).select(
            F.xxhash64("path").alias("file_id"),
            F.col("path").alias("file_name"),
            to_utc_timestamp_ntz(F.col("modificationTime")).alias("delivered_at"),
            F.ltrim(decode_text(F.col("content")), F.lit(_BYTE_ORDER_MARK)).alias(
                "csv_text"
            ),
        )


def _split_into_chunks(files_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per chunk of ``lines``, with its first line number (``start``) and the file's ``header``.

    Each file's first chunk stays in the task that read it. The remaining chunks are repartitioned across tasks.
    """
    chunk_starts = F.sequence(F.lit(1), F.array_size("lines"), F.lit(_LINES_PER_CHUNK))
    chunk_array = F.transform(
        chunk_starts,
        lambda start: F.struct(start, F.slice("lines", start, _LINES_PER_CHUNK)),
    )
    chunks_df = (
        files_df.select(*keep, split_lines(F.col("csv_text")).alias("lines")).select(
            *keep, F.get("lines", 0).alias("header"), chunk_array.alias("pieces")
        )
        # Use an outer generator; otherwise Spark evaluates the array a second time to check whether it is empty.
        .select(*keep, "header", F.inline_outer("pieces").alias("start", "lines"))
    )
    remaining_df = chunks_df.where(F.col("start") > 1).repartition(
        estimate_shuffle_partitions(files_df), "file_id", "start"
    )
    return (
        chunks_df.where(F.col("start") == 1)
        .union(remaining_df)
        .withColumn("header", header_names(F.col("header")))
    )


def split_into_lines(
    files_df: DataFrame, keep: Sequence[str], layout: Column
) -> DataFrame:
    """Return one row per non-blank line after the header, with its ``line_no`` and ``cells``.

    ``layout`` is computed from the ``header`` once per chunk rather than once per line.
    """
    return (
        _split_into_chunks(files_df, keep)
        .withColumn("layout", layout)
        .select(
            *keep,
            "layout",
            "start",
            F.posexplode_outer("lines").alias("offset", "line"),
        )
        .withColumn("line_no", F.col("start") + F.col("offset"))
        .where((F.col("line_no") > 1) & is_non_blank(F.col("line")))
        .select(*keep, "layout", "line_no", split_cells(F.col("line")).alias("cells"))
    )


def parse_delivered_lines(files_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse all files into a typed DataFrame of ``file_id``, the ``keep`` columns, ``line_no`` and the fix columns.

    Header matching ignores order, case and surrounding spaces; for duplicate names, the first is used.
    Missing columns and empty, missing or unparseable values become null. Malformed input never fails the load.
    """
    column_positions = F.array(
        *(F.expr(f"int(array_position(header, '{name}') - 1)") for name in FIX_TYPES)
    )
    lines_df = split_into_lines(files_df, ["file_id", *keep], column_positions)
    column_exprs = [
        f"get(cells, layout[{index}]) AS {name}" for index, name in enumerate(FIX_TYPES)
    ]
    return cast_columns(
        lines_df.selectExpr("file_id", *keep, "line_no", *column_exprs), FIX_TYPES
    )


def count_lines_per_file(files_df: DataFrame) -> DataFrame:
    """Count the rows that :func:`parse_delivered_lines` produces per file; 0 for a null or empty file."""
    data_lines = F.filter(
        split_lines(F.col("csv_text")),
        lambda line, index: (index > 0) & is_non_blank(line),
    )
    return files_df.select(
        "file_id",
        F.coalesce(F.array_size(data_lines), F.lit(0)).cast("bigint").alias("lines"),
    )
