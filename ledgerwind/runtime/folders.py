"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
from posixpath import join

from pyspark.sql import DataFrameWriter, SparkSession

_REPLACEABLE_MARKER = "_REPLACEABLE"
_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and authority so that it resolves identically on every node."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def make_folder(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def file_size(spark: SparkSession, path: str) -> int | None:
    """Return a file's size in bytes, or ``None`` for a folder, glob pattern or nonexistent path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else None


def _count_visible_entries(spark: SparkSession, path: str) -> int:
    """Count a folder's entries, excluding the hidden ones that Spark's readers skip. Return 1 for a file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.isFile(hadoop_path):
        return 1
    _, pattern = resolve_hadoop_path(spark, join(escape_glob(path), "[!_.]*"))
    return len(fs.globStatus(pattern) or ())


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a file or contains entries visible to Spark's readers."""
    return _count_visible_entries(spark, path) > 0


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's files and subfolders, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file. Fails if it exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file. Fails if it exists."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def overwrite_output(spark: SparkSession, writer: DataFrameWriter, folder: str) -> None:
    """Write to a folder, overwriting any output from a previous call.

    Each call records the number of entries it wrote in a marker file. To prevent data loss from a mistyped path,
    ``FileExistsError`` is raised if the folder has data but no marker, or more entries than the marker records.
    """
    marker_path = join(folder, _REPLACEABLE_MARKER)
    has_marker = exists(spark, marker_path)
    if _count_visible_entries(spark, folder) > (
        int(read_text(spark, marker_path)) if has_marker else 0
    ):
        raise FileExistsError(
            f"{folder} holds data that is not an earlier output; choose another folder"
        )
    writer.save(
        folder,
        mode="overwrite" if has_marker else "append",
        partitionOverwriteMode="static",
    )
    write_text(spark, marker_path, f"{_count_visible_entries(spark, folder)}\n")
