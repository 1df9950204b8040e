"""Incremental compaction of small CSV files that have a header but no primary key.

Identical rows are indistinguishable from a row ingested twice, so the table tracks source files instead. Each
compaction first records the new files in a manifest, then writes their rows as a new version with a few large files.
"""

from __future__ import annotations

import re
from posixpath import join
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession

from ledgerwind.runtime.folders import exists, has_data, escape_glob
from ledgerwind.runtime.frames import create_small_dataframe
from ledgerwind.runtime.tasks import coalesce_small_partitions
from ledgerwind.storage.batches import MICRO_BATCH, VERSION, VersionFolders
from ledgerwind.storage.csv_files import read_csv, read_csv_paths

_SOURCES = "_sources"
_SOURCE_SCHEMA = "path string"
_SOURCES_PER_TASK = 100_000
# A retried micro-batch rewrites the same rows under new file names, so its directory is tracked as a single source.
_MICRO_BATCH_FILE_PATTERN = re.compile(rf"(/{MICRO_BATCH}=[0-9]+)/[^/]+$")


class CompactedTable:
    """A Parquet table compacted from a CSV directory. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = path
        self._schema = schema
        self._rows = VersionFolders(spark, path, schema)
        self._sources = VersionFolders(spark, join(path, _SOURCES), _SOURCE_SCHEMA)

    def absorb(self, csv_dir: str) -> None:
        """Complete any interrupted compaction, then ingest the files that have not been compacted yet.

        The CSV directory is not modified. Files that have been ingested can safely be deleted from it.
        """
        spark = self._spark
        if has_data(spark, self._folder) and not exists(
            spark, join(self._folder, _SOURCES)
        ):
            raise FileExistsError(
                f"{self._folder} holds data that is not a compacted table; choose another folder"
            )
        manifest_version = self._sources.newest()
        if manifest_version != self._rows.newest():
            self._copy(
                self._sources.read([manifest_version]).collect(), manifest_version
            )

        input_files = read_csv(spark, csv_dir, self._schema).inputFiles()
        source_paths = {
            _MICRO_BATCH_FILE_PATTERN.sub(r"\1", unquote(file)) for file in input_files
        }
        sources_df = create_small_dataframe(
            spark, [[path] for path in source_paths], _SOURCE_SCHEMA
        )
        new_sources = sources_df.join(
            self._sources.read(self._sources.versions()), "path", "left_anti"
        ).collect()
        if new_sources:
            next_version = 0 if manifest_version is None else manifest_version + 1
            manifest_df = create_small_dataframe(spark, new_sources, _SOURCE_SCHEMA)
            self._sources.write(
                coalesce_small_partitions(
                    manifest_df, len(new_sources), _SOURCES_PER_TASK
                ),
                next_version,
            )
            self._copy(new_sources, next_version)

    def _copy(self, sources: list[Row], version: int) -> None:
        paths = [escape_glob(row.path) for row in sources]
        self._rows.write(
            read_csv_paths(self._spark, paths, self._schema).hint("rebalance"), version
        )

    def read(self) -> DataFrame:
        return self._rows.read(self._rows.versions()).drop(VERSION)
