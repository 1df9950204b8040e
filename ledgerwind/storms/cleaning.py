"""Data quality report on the values truncated and the rows dropped when preparing observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwind.operators.casts import narrow_to_type, parse_string_columns
from ledgerwind.runtime.frames import create_small_dataframe
from ledgerwind.storms.observations import FIX_TYPES, NUMBER_TYPES

_NOT_AVAILABLE = "NA"
_VALID, _TRUNCATED, _MISSING, _INVALID = range(4)


def build_cleaning_report(raw_df: DataFrame) -> DataFrame:
    """Count the values per column that :func:`prepare_observations` truncates or treats as missing or invalid.

    ``sole_cause`` counts the rows dropped only because of that column, which fixing it would recover.
    """
    columns = [name for name in raw_df.columns if name in FIX_TYPES]
    error_count = F.size(F.filter("verdicts", lambda code: code >= _MISSING))
    column_results = F.explode(F.map_from_arrays(F.lit(columns), "verdicts")).alias(
        "column_name", "verdict"
    )
    validation_code = F.col("verdict")
    conditions = {
        "missing": validation_code == _MISSING,
        "invalid": validation_code == _INVALID,
        "truncated": validation_code == _TRUNCATED,
        "sole_cause": (validation_code >= _MISSING) & (F.col("faults") == 1),
    }
    report_df = (
        _count_validation_patterns(raw_df, columns)
        .select("count", error_count.alias("faults"), column_results)
        # Ensure that every column has a report row, even if the input is empty.
        .unionByName(
            create_small_dataframe(
                raw_df.sparkSession, zip(columns), "column_name string"
            ),
            allowMissingColumns=True,
        )
        .groupBy("column_name")
        .agg(
            *(
                F.sum(F.when(condition, F.col("count"))).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    return report_df.fillna(0)


def _count_validation_patterns(raw_df: DataFrame, columns: list[str]) -> DataFrame:
    """Count rows by their per-column validation codes (``verdicts``). Low cardinality keeps later steps cheap."""
    raw_types = dict(raw_df.dtypes)
    flagged_df = raw_df.withColumns(
        {f"no_{name}": _is_missing(name, raw_types[name]) for name in columns}
    )
    parsed_df = parse_string_columns(flagged_df, FIX_TYPES)
    parsed_types = dict(parsed_df.dtypes)
    validation_codes = F.array(
        *(_classify_cell(name, parsed_types[name]) for name in columns)
    )
    return parsed_df.groupBy(validation_codes.alias("verdicts")).count()


def _is_missing(column_name: str, raw_type: str) -> Column:
    value = F.col(column_name)
    if raw_type != "string":
        return value.isNull()
    return value.isNull() | value.isin(
        ["", _NOT_AVAILABLE] if column_name in NUMBER_TYPES else [""]
    )


def _classify_cell(column_name: str, parsed_type: str) -> Column:
    parsed_value = F.col(column_name)
    narrowed_value = narrow_to_type(parsed_value, parsed_type, FIX_TYPES[column_name])
    validation_code = F.when(F.col(f"no_{column_name}"), _MISSING).when(
        narrowed_value.isNull(), _INVALID
    )
    if FIX_TYPES[column_name] == "int":
        validation_code = validation_code.when(
            narrowed_value != parsed_value, _TRUNCATED
        )
    return validation_code.otherwise(_VALID)
