"""Infer the column types of each delivered file, processing all files in a single job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwind.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, matches
from ledgerwind.functions.times import parse_timestamp
from ledgerwind.storms.deliveries import split_into_lines

# Candidate types, narrowest first, mapped to their bit in the compatible-type bitmask.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "timestamp": 8}


def infer_column_types(files_df: DataFrame) -> DataFrame:
    """Infer the narrowest type compatible with all non-empty cells, per file and column."""

    def locate_column(name: Column) -> Column:
        position = (F.array_position("header", name) - 1).cast("int")
        return F.struct(name.alias("column_name"), position.alias("position"))

    cells_df = (
        split_into_lines(
            files_df,
            ["file_id"],
            F.transform(F.array_distinct("header"), locate_column),
        )
        .select("file_id", "cells", F.inline_outer("layout"))
        .select(
            "file_id", "column_name", F.trim(F.get("cells", "position")).alias("cell")
        )
    )
    type_masks_df = cells_df.groupBy("file_id", "column_name").agg(
        F.bit_and(_compatible_type_mask(F.col("cell"))).alias("fits")
    )
    candidates = [
        F.when(F.col("fits").bitwiseAND(bit) != 0, name)
        for name, bit in _TYPE_BITS.items()
    ]
    return type_masks_df.select(
        "file_id",
        "column_name",
        F.coalesce(*candidates, F.lit("string")).alias("inferred_type"),
    )


def _compatible_type_mask(cell: Column) -> Column:
    """Return the bitmask of types compatible with a cell. An empty cell gives null, so it excludes no type."""
    double_mask = _TYPE_BITS["double"]
    bigint_mask = double_mask | _TYPE_BITS["bigint"]
    int_mask = bigint_mask | _TYPE_BITS["int"]
    integral_mask = (
        F.when(cell.try_cast("int").isNotNull(), int_mask)
        .when(cell.try_cast("bigint").isNotNull(), bigint_mask)
        .otherwise(double_mask)
    )
    type_mask = (
        F.when(matches(cell, INTEGER_PATTERN), integral_mask)
        .when(matches(cell, f"{DECIMAL_PATTERN}|NaN|-?Inf"), double_mask)
        .when(parse_timestamp(cell).isNotNull(), _TYPE_BITS["timestamp"])
        .otherwise(0)
    )
    return F.when(cell != "", type_mask)


def count_inferred_types(files_df: DataFrame) -> DataFrame:
    """Count files per column and inferred type. Multiple rows for a column indicate a type conflict between files."""
    return (
        infer_column_types(files_df)
        .groupBy("column_name", "inferred_type")
        .agg(F.count("*").alias("files"))
    )
