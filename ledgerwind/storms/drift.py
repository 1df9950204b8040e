"""Detect data drift between delivered files and a model's training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwind.functions.numbers import zero_if_constant
from ledgerwind.operators.categories import CategoryIndex
from ledgerwind.operators.records import drop_incomplete
from ledgerwind.operators.statistics import unpivot_features
from ledgerwind.runtime.frames import create_small_dataframe
from ledgerwind.storms.observations import MEASUREMENTS


def compute_status_code_drift(
    delivered_df: DataFrame, status_index: CategoryIndex
) -> DataFrame:
    """Compare each status's frequency-ranked code within each file to its training code.

    ``verdict`` is ``same``, ``shifted`` or ``unseen``, showing how refitting the index on each file would
    affect its scores. Only rows that can be scored are counted.
    """
    scorable_df = drop_incomplete(delivered_df, ["status", *MEASUREMENTS])
    counts_df = scorable_df.groupBy("file_id", "status").agg(
        F.count("*").alias("lines")
    )
    frequency_window = Window.partitionBy("file_id").orderBy(F.desc("lines"), "status")
    encoded_df = counts_df.withColumn(
        "file_code", F.row_number().over(frequency_window) - 1
    )
    drift_category = (
        F.when(F.col("training_code").isNull(), "unseen")
        .when(F.col("training_code") == F.col("file_code"), "same")
        .otherwise("shifted")
    )
    return status_index.encode(encoded_df, "status", "training_code").withColumn(
        "verdict", drift_category
    )


def compute_feature_drift(train_df: DataFrame, delivered_df: DataFrame) -> DataFrame:
    """Compare each measurement's delivered values to its training statistics, in one pass over each input.

    ``out_of_range`` counts delivered values outside the training range, and ``shift`` is the difference
    between the means, in training standard deviations.
    """
    train_stats_df = _profile_training_data(train_df)
    value = F.col("value")
    delivered_stats_df = (
        unpivot_features(delivered_df, MEASUREMENTS)
        .join(F.broadcast(train_stats_df), "feature")
        .groupBy("feature")
        .agg(
            F.count(value).alias("delivered"),
            F.count_if(value.isNull()).alias("missing"),
            F.avg(value).alias("delivered_mean"),
            F.count_if(~value.between(F.col("low"), F.col("high"))).alias(
                "out_of_range"
            ),
        )
    )
    return (
        train_stats_df.drop("low", "high")
        .join(delivered_stats_df, "feature", "left")
        .fillna(0, ["delivered", "missing", "out_of_range"])
        .withColumn(
            "shift",
            F.try_divide(F.col("delivered_mean") - F.col("train_mean"), "train_stddev"),
        )
    )


def _profile_training_data(train_df: DataFrame) -> DataFrame:
    """Return exactly one row of summary statistics per measurement, with nulls if the training set is empty."""
    value = F.col("value")
    grouped_by_feature = unpivot_features(train_df, MEASUREMENTS).groupBy("feature")
    stats_df = grouped_by_feature.agg(
        F.avg(value),
        zero_if_constant(F.stddev_samp(value), value),
        F.min(value),
        F.max(value),
    )
    stats_by_feature = {row.feature: row for row in stats_df.collect()}
    return create_small_dataframe(
        train_df.sparkSession,
        [
            stats_by_feature.get(name, (name, None, None, None, None))
            for name in MEASUREMENTS
        ],
        "feature string, train_mean double, train_stddev double, low double, high double",
    )
