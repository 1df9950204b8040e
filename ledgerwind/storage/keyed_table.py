"""Upserts on plain Parquet, for clusters without a table format that supports MERGE."""

from __future__ import annotations

from collections.abc import Sequence
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerwind.operators.ordering import last_per_key
from ledgerwind.storage.batches import VERSION, VersionFolders


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus subsequent changes.

    An upsert writes only its input rows, so its cost scales with the batch size rather than the table size.
    After ``changes_per_snapshot`` upserts, the next one compacts the changes into a new snapshot. Key
    matching is null-safe. For duplicate keys, the row with the highest ``precedence`` values is kept, with
    ties resolved by the latest version. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key_columns: Sequence[str],
        *,
        precedence: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        changes_per_snapshot: int = 100,
    ):
        self.folder = path
        self._columns = StructType.fromDDL(schema).names
        self._keys = key_columns
        self._precedence = precedence
        self._changes_per_snapshot = changes_per_snapshot
        self._snapshots = VersionFolders(
            spark, join(path, "snapshots"), schema, partition_by
        )
        self._changes = VersionFolders(spark, join(path, "changes"), schema)

    def exists(self) -> bool:
        """Return whether any upsert has been committed."""
        return self._snapshots.newest() is not None

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or the state prior to version ``before``."""
        snapshot_versions, change_versions = self._live_versions(before)
        df = self._snapshots.read(snapshot_versions)
        if change_versions:
            df = self._merged(df, self._changes.read(change_versions))
        return df.select(*self._columns)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert or replace rows. ``df`` must contain at most one row per key.

        Streams pass their batch ID as ``version``; upserting an already committed version is a no-op.
        """
        snapshot_versions, change_versions = self._live_versions(version)
        if version is None:
            version = max(snapshot_versions + change_versions, default=-1) + 1
        (self._changes if snapshot_versions else self._snapshots).write(
            df.select(*self._columns), version
        )
        if len(change_versions) >= self._changes_per_snapshot:
            self.compact()

    def upserted(self, version: int) -> DataFrame:
        """Return the input rows of an upsert. Only recent versions are available."""
        version_folders = (
            self._changes
            if self._changes.newest(before=version + 1) == version
            else self._snapshots
        )
        return version_folders.read([version]).select(*self._columns)

    def compact(self) -> None:
        """Merge the pending changes into a new snapshot, so that reads become a plain scan."""
        snapshot_versions, change_versions = self._live_versions(before=None)
        if change_versions:
            self._snapshots.write(self.read(), change_versions[-1])
            # Retain the previous snapshot and its changes for retries and in-flight readers.
            self._snapshots.discard_before(snapshot_versions[0])
            self._changes.discard_before(change_versions[0])

    def _live_versions(self, before: int | None) -> tuple[list[int], list[int]]:
        snapshot_version = self._snapshots.newest(before)
        return (
            ([], [])
            if snapshot_version is None
            else (
                [snapshot_version],
                self._changes.versions(before, after=snapshot_version),
            )
        )

    def _merged(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge changes into the snapshot. Only changed keys are deduplicated; other rows bypass the aggregation."""
        join_conditions = [
            snapshot_df[key].eqNullSafe(changes_df[key]) for key in self._keys
        ]
        candidates_df = changes_df
        if self._precedence:
            candidates_df = snapshot_df.join(
                changes_df, join_conditions, "left_semi"
            ).unionByName(changes_df)
        latest_df = last_per_key(
            candidates_df, self._keys, [*self._precedence, VERSION]
        )
        return snapshot_df.join(changes_df, join_conditions, "left_anti").unionByName(
            latest_df
        )


def list_superseded_folders(spark: SparkSession, table_dir: str) -> list[str]:
    """List :class:`KeyedTable` directories that readers and retries no longer need, for a retention job to delete.

    A table only deletes versions that it wrote during the same run, so short runs leave stale versions behind.
    """
    snapshots, changes = (
        VersionFolders(spark, join(table_dir, name), "")
        for name in ("snapshots", "changes")
    )
    previous_version = snapshots.newest(before=snapshots.newest() or 0)
    if previous_version is None:
        return []
    return [
        *map(snapshots.path, snapshots.begun(previous_version)),
        *map(changes.path, changes.begun(previous_version + 1)),
    ]
