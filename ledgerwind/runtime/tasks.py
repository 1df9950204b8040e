"""Helpers for tuning parallelism when the input partitioning does not suit the cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TASKS_PER_GROUP = 256


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_shuffle_partitions(df: DataFrame) -> int:
    """Return a shuffle partition count that scales with batch input, using the session setting as the minimum."""
    return max(
        get_shuffle_partitions(df), 0 if df.isStreaming else df.rdd.getNumPartitions()
    )


def coalesce_small_partitions(
    df: DataFrame, row_count: int, rows_per_task: int
) -> DataFrame:
    """Coalesce ``row_count`` rows into partitions of about ``rows_per_task`` rows. Large inputs are unchanged."""
    return df.coalesce(1 + row_count // rows_per_task)


def task_group_id() -> Column:
    """Return an ID shared by a few hundred consecutive partitions, for two-stage sketch aggregation.

    Aggregate by the grouping key and this ID first, then by the grouping key alone, so that no single task has to
    merge a sketch from every scan task.
    """
    return F.floor(F.spark_partition_id() / _TASKS_PER_GROUP).alias("team")
