"""Helpers for tasks that read and write custom-format files on shared storage.

Each task attempt writes to unique file names. Only files from successful attempts are added to the folder's
manifest, so executor loss or speculative execution at worst leaves an orphan file that is never read.
"""

from __future__ import annotations

import uuid
from posixpath import join
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from ledgerwind.runtime.folders import qualify_path, has_data, make_folder

_MANIFEST = "manifest"


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder for task output and return its fully qualified URI. Raise if it already contains data."""
    if has_data(spark, folder):
        raise FileExistsError(f"{folder} is not empty; choose another folder")
    return qualify_path(spark, make_folder(spark, folder))


def manifest_path(folder: str) -> str:
    """Return the path of the manifest, a Parquet table whose ``file`` column names the folder's valid files."""
    return join(folder, _MANIFEST)


def attempt_file_name(file_index: int, suffix: str) -> str:
    """Return a file name unique to this task attempt that sorts by partition ID, then by ``file_index``."""
    return f"{TaskContext.get().partitionId():07d}-{file_index:05d}-{uuid.uuid4().hex[:12]}{suffix}"


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe=":/@"))


def create_file(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_uri(uri)
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Use as many partitions as there are files, since the listing's size does not reflect the cost of reading them."""
    return files.repartition(max(1, files.count()))
