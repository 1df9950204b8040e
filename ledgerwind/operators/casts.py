"""Cast columns to declared types, replacing invalid values with null."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwind.functions.numbers import finite_or_null, parse_double
from ledgerwind.functions.times import parse_timestamp, to_utc_timestamp_ntz
from ledgerwind.operators.records import quoted_column, flatten_struct, quoted


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to ``int``, ``bigint``, ``double``, ``timestamp_ntz`` or ``string``, preserving column order.

    Malformed values, empty strings, NaN, infinities and out-of-range integers become null, so a bad value never
    fails the job. Casting to ``int`` truncates toward zero: -12.7 becomes -12.
    """
    parsed_df = parse_string_columns(df, types)
    source_types = dict(parsed_df.dtypes)
    exprs = {
        name: narrow_to_type(quoted_column(name), source_types[name], dtype)
        for name, dtype in types.items()
    }
    return _replace_columns_without_inlining(parsed_df, exprs)


def parse_string_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse string columns declared ``int`` or ``double`` as doubles, and ``timestamp_ntz`` as timestamps.

    This is the first step of :func:`cast_columns`.
    """
    parsers = {
        "int": parse_double,
        "double": parse_double,
        "timestamp_ntz": parse_timestamp,
    }
    string_cols = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and types.get(name) in parsers
    ]
    return _replace_columns_without_inlining(
        df, {name: parsers[types[name]](quoted_column(name)) for name in string_cols}
    )


def narrow_to_type(value: Column, source_type: str, target_type: str) -> Column:
    """Cast a parsed value to its target type, or null if invalid. This is the second step of :func:`cast_columns`."""
    if source_type == "timestamp" and target_type == "timestamp_ntz":
        return to_utc_timestamp_ntz(value)
    if source_type != target_type:
        value = (
            parse_timestamp(value.cast("string"))
            if target_type == "timestamp_ntz"
            else value.try_cast(target_type)
        )
    if target_type == "string":
        return F.when(value != "", value)
    return finite_or_null(value) if target_type == "double" else value


def _replace_columns_without_inlining(
    df: DataFrame, exprs: Mapping[str, Column]
) -> DataFrame:
    """Replace existing columns like ``withColumns``, but keep downstream filters from re-evaluating ``exprs``."""
    if not exprs:
        return df
    struct_col = F.struct(*(expr.alias(name) for name, expr in exprs.items()))
    passthrough_cols = [name for name in df.columns if name not in exprs]
    return flatten_struct(df, struct_col, passthrough_cols).selectExpr(
        *map(quoted, df.columns)
    )
