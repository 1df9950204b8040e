"""Columns computed by user-defined Python functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_rule(
    df: DataFrame,
    rule: Callable[..., str | None],
    input_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the string column ``output_col`` by applying ``rule`` to each row's ``input_cols``, in batch or streaming.

    Only the input columns are serialized to Python, in Arrow batches; nulls are passed as ``None``. If the rule
    can be written as a native column expression, that is several times faster.
    """

    def evaluate_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(rule, *(column.to_pylist() for column in columns)), pa.string()
        )

    return df.withColumn(output_col, F.arrow_udf(evaluate_batch, "string")(*input_cols))
