"""Materialize intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.runtime.folders import resolve_hadoop_path
from ledgerwind.runtime.session import is_local

BROADCAST_THRESHOLD_BYTES = 64 * 1024 * 1024

Materializer = Callable[[DataFrame], DataFrame]


def _register_cleanup_on_exit(spark: SparkSession, new_folder: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, new_folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return new_folder


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(
        _register_cleanup_on_exit(spark, tempfile.mkdtemp(prefix="ledgerwind-"))
    )
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``. It lasts until the application ends."""
    return _register_cleanup_on_exit(
        spark, join(_get_scratch_root(spark), f"{prefix}-{uuid.uuid4().hex}")
    )


def _materialize(rows: DataFrame, parent_folder: str) -> DataFrame:
    folder = join(parent_folder, uuid.uuid4().hex)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back to avoid recomputing an expensive result on each use."""
    return _materialize(rows, create_scratch_folder(rows.sparkSession, "table"))


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new folder from ``create_scratch_folder`` and delete it when the context exits."""
    folder = create_scratch_folder(spark, "working")
    try:
        yield folder
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    with working_folder(spark) as folder:
        yield lambda rows: _materialize(rows, folder)


def broadcast_if_small(
    materialized_df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its estimated size is at most ``max_bytes``.

    Larger DataFrames use a shuffle join. Because the input is read directly from storage rather than from an
    aggregation, adaptive query execution can split skewed partitions on the other side of the join.
    """
    size_bytes = materialized_df.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()[0]
    return (
        F.broadcast(materialized_df)
        if (size_bytes or 0) <= max_bytes
        else materialized_df
    )


@contextmanager
def reused(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse until the context exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
