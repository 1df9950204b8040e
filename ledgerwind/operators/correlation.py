"""Compute the correlation matrix of many columns in a single pass."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwind.runtime.frames import create_small_dataframe
from ledgerwind.runtime.tasks import task_group_id

# Per-partition moments for the columns at indices a and b: row count, means, and centred sums of squares
# and cross-products.
_MOMENT_SCHEMA = "a int, b int, n bigint, mean_a double, mean_b double, aa double, bb double, ab double"


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every pair of ``columns``, which must not contain nulls.

    The correlation is null if either column is constant. One ``corr`` per pair would make the aggregation too
    wide for code generation, so each partition is reduced to centred sums of products by matrix multiplication,
    and Spark merges these partial aggregates.
    """
    names = sorted(columns)
    a_indices, b_indices = np.triu_indices(len(names), k=1)

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count, shift, mean, comoments = 0, None, 0.0, 0.0
        for batch in filter(len, batches):
            values = np.column_stack(
                [column.to_numpy() for column in batch.columns]
            ).astype(float)
            # Subtract the partition's first row so that constant columns are exactly zero.
            shift = values[0].copy() if shift is None else shift
            values -= shift
            batch_mean = values.mean(axis=0)
            values -= batch_mean
            delta = batch_mean - mean
            weight = len(values) / (count + len(values))
            comoments = (
                comoments + values.T @ values + np.outer(delta, delta) * count * weight
            )
            count = count + len(values)
            mean = mean + delta * weight
        if count:
            mean = mean + shift
            sum_squares = np.diag(comoments)
            yield pa.record_batch(
                {
                    "a": a_indices.astype("int32"),
                    "b": b_indices.astype("int32"),
                    "n": np.full(len(a_indices), count),
                    "mean_a": mean[a_indices],
                    "mean_b": mean[b_indices],
                    "aa": sum_squares[a_indices],
                    "bb": sum_squares[b_indices],
                    "ab": comoments[a_indices, b_indices],
                }
            )

    partials_df = (
        df.select(*names)
        .mapInArrow(compute_partial_moments, _MOMENT_SCHEMA)
        .select("*", task_group_id())
    )
    moments_df = _merge_moments(
        _merge_moments(partials_df, ["a", "b", "team"]), ["a", "b"]
    )
    ratio = F.try_divide("ab", F.sqrt("aa") * F.sqrt("bb"))
    correlation = F.when(
        ratio.isNotNull() & ~F.isnan(ratio),
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)),
    )
    stats_df = moments_df.select(
        "a", "b", F.col("n").alias("observations"), correlation.alias("correlation")
    )
    pairs_df = create_small_dataframe(
        df.sparkSession,
        [
            (a, b, name_a, name_b)
            for (a, name_a), (b, name_b) in combinations(enumerate(names), 2)
        ],
        "a int, b int, column_a string, column_b string",
    )
    return (
        pairs_df.join(stats_df, ["a", "b"], "left")
        .drop("a", "b")
        .fillna({"observations": 0})
    )


def _merge_moments(partials_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial moments by key, correcting each sum for the difference between partial and pooled means."""
    window, n = Window.partitionBy(*keys), F.col("n")

    def compute_pooled_mean(side: str) -> Column:
        mean = F.col(f"mean_{side}")
        # Prevent rounding error from giving a constant column nonzero variance.
        is_constant = F.min(mean).over(window) == F.max(mean).over(window)
        return F.when(is_constant, mean).otherwise(
            F.sum(n * mean).over(window) / F.sum(n).over(window)
        )

    def sum_comoments(sides: str) -> Column:
        left_delta, right_delta = (
            F.col(f"mean_{side}") - F.col(f"common_{side}") for side in sides
        )
        return F.sum(F.col(sides) + n * left_delta * right_delta).alias(sides)

    pooled_df = partials_df.withColumns(
        {f"common_{side}": compute_pooled_mean(side) for side in "ab"}
    )
    means = (F.first(f"common_{side}").alias(f"mean_{side}") for side in "ab")
    return pooled_df.groupBy(*keys).agg(
        F.sum(n).alias("n"), *means, *map(sum_comoments, ("aa", "bb", "ab"))
    )
