"""Row-level transformations that parse raw records into columns. All are shuffle-free and support streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CORRUPT_RECORD_COLUMN = "_broken_json"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quoted_column(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots."""
    return F.expr(quoted(name))


def decode_text(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def flatten_struct(
    df: DataFrame, struct_col: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns followed by the fields of a struct, evaluating the struct once per row.

    With ``select("record.*")``, Spark inlines the struct expression into every downstream filter on a field.
    Predicates are not pushed down through a generator, so using one avoids repeated parsing or conversion.
    """
    return df.select(*map(quoted, keep), F.inline(F.array(struct_col)))


def parse_json(
    df: DataFrame, json_col: Column, keys: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the top-level ``keys`` of a JSON object into string columns, placed after the ``keep`` columns.

    Keys are case-sensitive, unlisted keys are ignored, and a duplicate key takes its last value. Malformed or
    non-object input yields null in every parsed column, even if Spark could return a partial result.
    """
    schema = ", ".join(
        f"{quoted(key)} string" for key in [*keys, _CORRUPT_RECORD_COLUMN]
    )
    parsed_df = flatten_struct(
        df,
        F.from_json(
            json_col, schema, {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
        ),
        keep,
    )
    field_exprs = [
        f"IF({_CORRUPT_RECORD_COLUMN} IS NULL, {key}, NULL) AS {key}"
        for key in map(quoted, keys)
    ]
    return parsed_df.selectExpr(*map(quoted, keep), *field_exprs)


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all ``columns`` are non-null."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (default: all). Empty strings do not count as missing.

    ``dropna`` returns the same rows but uses a single predicate over all columns. The optimizer derives a
    variant of that predicate for each subset of converted columns, which takes many seconds with 17 columns.
    """
    dtypes = dict(df.dtypes)
    columns = list(dtypes) if columns is None else columns
    nan_checks = [
        f"NOT isnan({quoted(name)})"
        for name in columns
        if dtypes[name] in ("float", "double")
    ]
    non_null_df = df.where(all_not_null(columns))
    return non_null_df.where(" AND ".join(nan_checks)) if nan_checks else non_null_df
