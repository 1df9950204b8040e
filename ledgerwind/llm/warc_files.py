"""Read and write WARC files as DataFrames of records.

Each row has ``headers``, an ordered array of ``name``/``value`` structs, and ``block``, the record's content.
Files are streamed, so memory use scales with the largest record rather than the file size.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from posixpath import join

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.llm.task_files import (
    attempt_file_name,
    create_file,
    manifest_path,
    create_output_folder,
    repartition_by_file,
    open_file,
)
from ledgerwind.llm.warc_records import Record, parse_records
from ledgerwind.llm.workers import (
    SLICE_BYTES,
    rows_to_columns,
    map_batches,
    slice_batches,
)
from ledgerwind.runtime.folders import exists, qualify_path

HEADERS_TYPE = "array<struct<name: string, value: string>>"
TARGET_FILE_BYTES = 1 << 30

_GZIP_MAGIC = b"\x1f\x8b"
_HEADER_BYTES = 512


def header_value(name: str, headers: str = "headers") -> Column:
    """Return the first value of the named header (case-insensitive), or null if it is absent."""
    return F.get(
        F.filter(headers, lambda field: F.lower(field["name"]) == name.lower()), 0
    )["value"]


def batches_to_records(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    """Yield a record per row. Null headers and blocks become empty; fields with a null name or value are dropped."""
    for batch in slice_batches(batches, "block"):
        fields = batch["headers"].flatten()
        pairs = zip(
            *(
                fields.field(name).to_numpy(zero_copy_only=False)
                for name in ("name", "value")
            ),
            strict=True,
        )
        for count, block in zip(
            batch["headers"].value_lengths().to_pylist(),
            batch["block"].to_pylist(),
            strict=True,
        ):
            yield Record(
                [pair for pair in islice(pairs, count or 0) if None not in pair],
                block or b"",
            )


def _read_archive_rows(path: str, strict: bool) -> Iterator[tuple]:
    with open_file(path) as file:
        stream = io.BufferedReader(file, 1 << 20)
        if stream.peek(2).startswith(_GZIP_MAGIC):
            stream = gzip.GzipFile(fileobj=stream, mode="rb")
        try:
            for record in parse_records(stream):
                yield *record, path, None
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            if strict:
                raise ValueError(f"{path}: {error}") from error
            yield [], b"", path, str(error)


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read plain or gzipped WARC files from a file, folder or glob, tagging each record with its source ``file``.

    For a folder written by ``write_archives``, only files listed in the manifest are read. A corrupt file fails the
    job unless ``strict`` is false, in which case it yields the records before the corruption, followed by one empty
    record with ``error`` set.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rows, buffered_bytes = [], 0
        for file_path in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            for row in _read_archive_rows(file_path, strict):
                rows.append(row)
                buffered_bytes += _HEADER_BYTES + len(row[1])
                if buffered_bytes >= SLICE_BYTES:
                    yield rows_to_columns(rows)
                    rows, buffered_bytes = [], 0
        yield rows_to_columns(rows)

    if exists(spark, manifest_path(path)):
        full_path = F.concat_ws("/", F.lit(qualify_path(spark, path)), "file")
        files_df = spark.read.parquet(manifest_path(path)).select(
            full_path.alias("path")
        )
    else:
        files_df = spark.read.format("binaryFile").load(path).select("path")
    schema = f"headers {HEADERS_TYPE}, block binary, file string, error string"
    return map_batches(repartition_by_file(files_df), read_files, schema)


def write_archives(
    records: DataFrame,
    folder: str,
    file_bytes: int = TARGET_FILE_BYTES,
    gzip_level: int = 3,
) -> None:
    """Write records to WARC files in a new or empty folder, with one gzip member per record.

    Rows are not deduplicated. Each task rolls over to a new file once the current one reaches ``file_bytes``.
    """
    output_folder = create_output_folder(records.sparkSession, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        record_iter = batches_to_records(batches)
        for file_index, first_record in enumerate(record_iter):
            name = attempt_file_name(file_index, ".warc.gz")
            record_count = 0
            with create_file(join(output_folder, name)) as stream:
                for record in chain([first_record], record_iter):
                    stream.write(gzip.compress(record.to_bytes(), gzip_level, mtime=0))
                    record_count += 1
                    if stream.tell() >= file_bytes:
                        break
            yield [[name], [record_count]]

    manifest_df = map_batches(
        records.select("headers", "block"), write_files, "file string, n_records long"
    )
    manifest_df.write.parquet(manifest_path(output_folder))
