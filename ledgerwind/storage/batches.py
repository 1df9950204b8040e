"""Idempotent writes that a stream can retry after a failure without creating duplicates."""

from __future__ import annotations

from collections.abc import Sequence
from posixpath import join

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from ledgerwind.runtime.folders import list_entry_names, exists, resolve_hadoop_path
from ledgerwind.runtime.frames import create_small_dataframe

MICRO_BATCH = "micro_batch"
VERSION = "version"

# Override both session settings: disabled markers or dynamic overwrite would stop Spark from writing _SUCCESS.
_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    "partitionOverwriteMode": "static",
}


def batch_writer(
    df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer that partitions by micro-batch ID, so a retry overwrites only that batch's partitions.

    An empty batch writes no files.
    """
    return (
        df.withColumn(MICRO_BATCH, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, MICRO_BATCH)
    )


def has_batch(spark: SparkSession, path: str, batch_id: int) -> bool:
    """Return whether :func:`batch_writer` has written this micro-batch's partition directly under ``path``."""
    return exists(spark, join(path, f"{MICRO_BATCH}={batch_id}"))


def read_batches(
    spark: SparkSession, path: str, schema: str, batch_column: str | None = None
) -> DataFrame:
    """Read all Parquet batches under ``path``, or return an empty DataFrame if none have been written.

    If ``batch_column`` is given, each row's micro-batch ID is returned in that column.
    """
    if batch_column:
        schema = f"{schema}, {MICRO_BATCH} bigint"
    df = (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else create_small_dataframe(spark, [], schema)
    )
    return (
        df.withColumnRenamed(MICRO_BATCH, batch_column)
        if batch_column
        else df.drop(MICRO_BATCH)
    )


class VersionFolders:
    """Versioned Parquet directories. A version becomes visible only once it is committed."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = base_path
        self._schema = schema
        self._partition_by = partition_by
        self._written_here: set[int] = set()

    def path(self, version: int) -> str:
        return join(self._folder, f"{VERSION}={version}")

    def _is_complete(self, version: int) -> bool:
        return version in self._written_here or exists(
            self._spark, join(self.path(version), "_SUCCESS")
        )

    def begun(self, before: int | None = None) -> list[int]:
        """List committed and uncommitted versions in ascending order, optionally only those below ``before``."""
        entry_names = list_entry_names(self._spark, self._folder)
        versions = (
            int(name.partition("=")[2])
            for name in entry_names
            if name.startswith(f"{VERSION}=")
        )
        return sorted(
            version for version in versions if before is None or version < before
        )

    def versions(self, before: int | None = None, after: int = -1) -> list[int]:
        """List committed versions within the exclusive bounds, in ascending order. Other versions are not checked."""
        return [
            version
            for version in self.begun(before)
            if version > after and self._is_complete(version)
        ]

    def newest(self, before: int | None = None) -> int | None:
        """Return the latest committed version number, optionally the latest below ``before``."""
        return next(filter(self._is_complete, reversed(self.begun(before))), None)

    def read(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, including the ``version`` partition column."""
        schema = f"{self._schema}, {VERSION} bigint"
        if not versions:
            return create_small_dataframe(self._spark, [], schema)
        reader = self._spark.read.schema(schema).option("basePath", self._folder)
        return reader.parquet(*map(self.path, versions))

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest committed version, optionally the latest below ``before``."""
        latest_version = self.newest(before)
        return self.read([] if latest_version is None else [latest_version]).drop(
            VERSION
        )

    def write(self, df: DataFrame, version: int) -> None:
        """Write a version, unless it is already committed."""
        if self._is_complete(version):
            # Stateful streaming operators commit their state only when their output is consumed.
            df.write.format("noop").mode("append").save()
            return
        writer = df.write.mode("overwrite").options(**_SUCCESS_MARKER_OPTIONS)
        writer.partitionBy(*self._partition_by).parquet(self.path(version))
        self._written_here.add(version)

    def discard_before(self, min_version: int) -> None:
        """Delete versions below ``min_version`` written by this instance. Versions from earlier runs are retained."""
        for expired_version in [
            version for version in self._written_here if version < min_version
        ]:
            file_system, hadoop_path = resolve_hadoop_path(
                self._spark, self.path(expired_version)
            )
            file_system.delete(hadoop_path, True)
            self._written_here.remove(expired_version)
