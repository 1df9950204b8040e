"""Deterministic train/test splits.

``randomSplit`` sorts every partition, and its result depends on the partitioning. These splits hash each
row's key instead, so they need no sort and assignments are stable across task retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwind.functions.hashing import md5_bucket, uniform_draw

TRAIN = "train"
TEST = "test"


def keyed_split(df: DataFrame, key: str, train_percent: int = 70) -> DataFrame:
    """Add ``bucket_no`` (0 to 99) and ``subset`` by hashing ``key``. The split is the same across runs and models."""
    bucketed_df = df.withColumn("bucket_no", md5_bucket(F.col(key), 100))
    return bucketed_df.withColumn(
        "subset", _subset_label(F.col("bucket_no") < train_percent)
    )


def random_split(
    df: DataFrame,
    key: str,
    seed: int | Column,
    weights: tuple[float, float] = (0.7, 0.3),
) -> DataFrame:
    """Add ``subset`` using the given train and test weights. Each seed produces an independent split."""
    train_weight, test_weight = weights
    if min(weights) < 0 or train_weight + test_weight <= 0:
        raise ValueError(f"shares must not be negative or both zero, got {weights}")
    return df.withColumn(
        "subset",
        _subset_label(
            uniform_draw(F.col(key), F.lit(seed))
            < train_weight / (train_weight + test_weight)
        ),
    )


def train_and_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into training and test sets by its ``subset`` column."""
    return df.where(F.col("subset") == TRAIN), df.where(F.col("subset") == TEST)


def _subset_label(is_training: Column) -> Column:
    return F.when(is_training, TRAIN).otherwise(TEST)
