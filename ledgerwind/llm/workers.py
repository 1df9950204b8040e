"""Run Python functions over text on Spark executors, in size-bounded Arrow batches."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from posixpath import join
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerwind.runtime.folders import write_bytes
from ledgerwind.runtime.scratch import create_scratch_folder

SLICE_BYTES = 512 * 1024

_PACKAGE = Path(__file__).resolve().parents[1]
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 1024 * 1024
_shipped_contexts = WeakSet()


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, unless it was already supplied via ``--py-files``."""
    if spark.sparkContext in _shipped_contexts or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.write(source, source.relative_to(_PACKAGE.parent))
    path = join(
        create_scratch_folder(spark, "code"), f"{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
    )
    write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and lower the Arrow batch size unless it is already configured.

    With Spark's default batch size, each task holds several copies of tens of megabytes of text off-heap.
    """
    _ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields each output batch as a sequence of columns."""
    prepare_workers(df.sparkSession)
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            if len(columns) and len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def rows_to_columns(rows: Iterable[Sequence]) -> list[tuple]:
    return list(zip(*rows, strict=True))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` in ``column``, not counting each slice's last value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        _, starts = np.unique(
            (np.cumsum(sizes) - sizes) // max_bytes, return_index=True
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace the ``text`` column with the columns ``func`` derives from it, one output row per input row."""
    passthrough_schema = df.drop("text").schema

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_batches(batches, "text", slice_bytes):
            yield [*batch.drop_columns("text").columns, *func(batch["text"])]

    return map_batches(
        df,
        process_partition,
        StructType(passthrough_schema.fields + StructType.fromDDL(schema).fields),
    )
