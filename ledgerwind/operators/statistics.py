"""Single-pass statistics over multiple numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwind.functions.numbers import double_array
from ledgerwind.runtime.tasks import task_group_id

# A KLL sketch of this size has a rank error of 0.014% at one standard deviation.
QUANTILE_SKETCH_SIZE = 8192


def unpivot_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns into ``feature`` (the column name) and ``value`` (a nullable double)."""
    return df.unpivot([], list(columns), "feature", "value").withColumn(
        "value", F.col("value").cast("double")
    )


def quantile_sketches(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    dtype: str = "double",
    size: int = QUANTILE_SKETCH_SIZE,
) -> DataFrame:
    """Compute a ``count`` and KLL ``sketch`` of ``double`` or ``bigint`` values per group, omitting all-null groups."""
    partial_df = df.groupBy(*group_cols, task_group_id()).agg(
        F.count(value).alias("count"),
        F.call_function(f"kll_sketch_agg_{dtype}", value, F.lit(size)).alias("sketch"),
    )
    merged_sketch = F.call_function(
        f"kll_merge_agg_{dtype}", F.col("sketch"), F.lit(size)
    )
    return (
        partial_df.where(F.col("count") > 0)
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("count"), merged_sketch.alias("sketch"))
    )


def equal_frequency_boundaries(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> DataFrame:
    """Compute equal-frequency bin boundaries per ``feature``, each within 0.1% of its true rank."""
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", double_array(i / num_bins for i in range(1, num_bins))
    )
    sketches = quantile_sketches(
        unpivot_features(df, columns), ["feature"], F.col("value")
    )
    bounds = sketches.select(
        "feature", F.col("count").alias("observations"), F.posexplode(quantiles)
    )
    return bounds.select(
        "feature",
        (F.col("pos") + 1).alias("cut_no"),
        "observations",
        F.col("col").alias("cut_value"),
    )
