"""Order-dependent operators that scale to groups of any size.

A window partitioned by group sorts each entire group in a single task. These operators split the ordering
column into ranges of similar size, apply the window within each range, and carry one summary row per range
over to the next. Range boundaries affect only the distribution of work, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwind.functions.numbers import double_array
from ledgerwind.runtime.scratch import materialize
from ledgerwind.runtime.tasks import get_shuffle_partitions

RANGE_COLUMN = "_range"

_RANGES_PER_PARTITION = 16
_SAMPLES_PER_RANGE = 16
# Range boundaries are embedded in the query plan, so exceeding this limit slows down planning.
_MAX_RANGES = 16_384


def top_n_rows(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1 in ``place``. Each task emits only its local top ``n``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, using partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*")


def compute_range_boundaries(df: DataFrame, column: str) -> list[float]:
    """Compute boundaries that split a numeric column into similarly sized ranges, several per shuffle partition.

    As in Spark's range partitioning, boundaries come from a random sample whose size depends only on their number.
    """
    row_count = df.count()
    num_ranges = min(
        _RANGES_PER_PARTITION * get_shuffle_partitions(df),
        _MAX_RANGES,
        row_count // _SAMPLES_PER_RANGE,
    )
    if num_ranges < 2:
        return []
    fraction = _SAMPLES_PER_RANGE * num_ranges / row_count
    sample = (
        df.select(F.col(column).cast("double"))
        .sample(fraction, seed=0)
        .toArrow()
        .column(0)
    )
    sorted_values = np.sort(sample.drop_null().to_numpy())
    return np.unique(sorted_values[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]).tolist()


def with_bucket_index(
    df: DataFrame, value: Column, bounds: Column, max_bounds: int, output_col: str
) -> DataFrame:
    """Add the number of entries in the sorted array ``bounds`` below ``value``, using an unrolled binary search."""
    df = df.withColumn(output_col, F.lit(0))
    index = F.col(output_col)
    for power in reversed(range(max_bounds.bit_length())):
        step = 1 << power
        df = df.withColumn(
            output_col,
            F.when(F.get(bounds, index + (step - 1)) < value, index + step).otherwise(
                index
            ),
        )
    return df


def with_range_id(df: DataFrame, column: str, bounds: Sequence[float]) -> DataFrame:
    """Add :data:`RANGE_COLUMN`, a range id that is non-decreasing in ``column`` and equal for equal values."""
    return with_bucket_index(
        df,
        F.col(column).cast("double"),
        double_array(bounds),
        len(bounds),
        RANGE_COLUMN,
    )


def find_rows_after_gaps(
    df: DataFrame, group_cols: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Return the rows that follow a gap in an integer column, with the last value before the gap in ``output_col``.

    Values must be distinct within a group. Adjacent rows are compared within blocks of 2**16 integers, then each
    block's first and last rows are compared within successively larger blocks. No window partition exceeds 2**17
    rows, and after the first pass only gap rows and block boundary rows are shuffled.
    """
    value = F.col(column)
    is_boundary = F.col("_is_end")
    follows_gap = F.col(output_col) + 1 < value
    df = df.withColumns({output_col: F.lit(None), "_is_end": F.lit(True)})
    for block in (*(F.shiftright(value, bits) for bits in (16, 32, 48)), F.lit(0)):
        window = Window.partitionBy(
            *group_cols, is_boundary, F.when(is_boundary, block).otherwise(value)
        ).orderBy(value)
        prev_value = F.lag(value).over(window)
        next_value = F.lead(value).over(window)
        df = df.withColumns(
            {
                output_col: F.coalesce(output_col, prev_value),
                "_is_end": is_boundary & (prev_value.isNull() | next_value.isNull()),
            }
        ).where(is_boundary | follows_gap)
    return df.where(follows_gap).drop("_is_end")


def with_descending_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    bounds: Sequence[float],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add running totals and group totals for ``sum_cols``. ``column`` must be distinct within a group.

    ``running_<name>`` sums the group's rows whose ``column`` is greater than or equal to the current row's.
    ``total_<name>`` sums the entire group.
    """
    ranged_df = with_range_id(df, column, bounds)
    group_window = Window.partitionBy(*group_cols)
    higher_ranges_window = group_window.orderBy(F.desc(RANGE_COLUMN)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_offsets = (
        ranged_df.groupBy(*group_cols, RANGE_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            *group_cols,
            RANGE_COLUMN,
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in sum_cols
            ),
            *(F.sum(name).over(higher_ranges_window).alias(name) for name in sum_cols),
        )
    )
    running_window = (
        Window.partitionBy(*group_cols, RANGE_COLUMN)
        .orderBy(F.desc_nulls_first(column))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{name}": F.sum(name).over(running_window) for name in sum_cols
    }
    group_totals = {
        f"total_{name}": F.max(f"total_{name}").over(running_window)
        for name in sum_cols
    }
    # Seed each range with an offset row that holds the sum of all higher ranges.
    combined_df = ranged_df.unionByName(range_offsets, allowMissingColumns=True)
    return (
        combined_df.withColumns(running_totals | group_totals)
        .where(F.col(column).isNotNull())
        .drop(RANGE_COLUMN)
    )


def with_position(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a zero-based global row index for a total ordering, without moving all rows to a single partition."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy("_part").agg(
        F.count("*").alias("_rows"), F.max("_id").alias("_last_id")
    )
    last_position = F.sum("_rows").over(Window.orderBy("_part")) - 1
    # Safe to broadcast: there is only one row per sorted partition.
    offsets = F.broadcast(
        partition_stats.select(
            "_part", (last_position - F.col("_last_id")).alias("_shift")
        )
    )
    return sorted_df.join(offsets, "_part").select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias(output_col)
    )
