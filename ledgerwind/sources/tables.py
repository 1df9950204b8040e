"""Batch and streaming readers for file-based tables."""

from __future__ import annotations

from dataclasses import dataclass
from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from ledgerwind.runtime.folders import file_size


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return join(data_dir, f"{table_name}.parquet")


@dataclass(frozen=True)
class Files:
    """A source backed by a single file or by a directory that may receive new files.

    Streams process the oldest files first. ``files_per_batch`` or ``bytes_per_batch`` limits the
    micro-batch size; if neither is set, each micro-batch includes all new files.
    """

    path: str
    file_format: str = "parquet"
    files_per_batch: int | None = None
    bytes_per_batch: int | None = None

    def load(self, spark: SparkSession, schema: str, **options) -> DataFrame:
        """Read all existing files as a batch."""
        return spark.read.load(self.path, self.file_format, schema, **options)

    def follow(self, spark: SparkSession, schema: str, **options) -> DataFrame:
        """Read existing and newly arriving files as a stream."""
        rate_limits = {
            "maxFilesPerTrigger": self.files_per_batch,
            "maxBytesPerTrigger": self.bytes_per_batch,
        }
        options |= {name: limit for name, limit in rate_limits.items() if limit}
        # The streaming file source only accepts directories and globs, so convert a single file's path to a glob.
        path = (
            self.path
            if file_size(spark, self.path) is None
            else f"{self.path[:-1]}[{self.path[-1]}]"
        )
        # By default Spark silently skips new files that are more than a week older than the latest file.
        return spark.readStream.load(
            path, self.file_format, schema, maxFileAge="36500d", **options
        )
