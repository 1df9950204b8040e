"""Store a corpus as a single stream of token IDs in ascending ``doc_id`` order, sharded across plane files.

Each task sorts, tokenizes and writes one ``doc_id`` range. The manifest lists the files in order with their start
offsets in the stream, so a training job can locate any token without Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise
from posixpath import join

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.llm.documents import ROW_KEY, select_keyed_texts
from ledgerwind.llm.plane_files import PlaneLayout, PlaneReader, PlaneWriter
from ledgerwind.llm.task_files import (
    attempt_file_name,
    create_file,
    manifest_path,
    create_output_folder,
    repartition_by_file,
    open_file,
)
from ledgerwind.llm.tokens import (
    ENCODING_SLICE_BYTES,
    build_id_column,
    make_text_encoder,
)
from ledgerwind.llm.workers import map_batches, slice_batches
from ledgerwind.runtime.folders import qualify_path
from ledgerwind.runtime.frames import create_small_dataframe
from ledgerwind.runtime.tasks import estimate_shuffle_partitions

MAX_TOKENS_PER_FILE = 1 << 28

_FILE_SCHEMA = "file string, n_documents long, n_tokens long"
_READ_BATCH_TOKENS = 1 << 21


def _sort_in_stream_order(documents: DataFrame) -> DataFrame:
    """Range-partition and sort the documents. Duplicate rows are interchangeable, so they may span partitions."""
    df = select_keyed_texts(documents).withColumn("read_by", F.spark_partition_id())
    return (
        df.repartitionByRange(estimate_shuffle_partitions(df), *ROW_KEY, "read_by")
        .sortWithinPartitions(*ROW_KEY)
        .drop("read_by")
    )


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    layout: PlaneLayout = PlaneLayout(),
    file_ids: int = MAX_TOKENS_PER_FILE,
) -> None:
    """Tokenize each document, append ``end_id`` and write the result to a new or empty folder.

    Null or empty text is stored as ``end_id`` alone. Null document IDs sort first, and rows with duplicate IDs are
    all stored, ordered by text hash. A task rolls over to a new file once it has written ``file_ids`` tokens.
    """
    spark = documents.sparkSession
    output_uri = create_output_folder(spark, folder)
    encode = make_text_encoder(spark, tokenizer_path, end_id)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        sliced_batches = slice_batches(
            batches, "text", min(ENCODING_SLICE_BYTES, file_ids)
        )
        for file_index, first_batch in enumerate(sliced_batches):
            file_name = attempt_file_name(file_index, ".planes")
            with create_file(join(output_uri, file_name)) as stream:
                writer = PlaneWriter(stream, layout)
                for batch in chain([first_batch], sliced_batches):
                    writer.add(batch["doc_id"], *encode(batch["text"]))
                    if writer.n_tokens >= file_ids:
                        break
                writer.finish()
            yield [[file_name], [writer.n_documents], [writer.n_tokens]]

    manifest, offset = [], 0
    for entry in sorted(
        map_batches(
            _sort_in_stream_order(documents), write_files, _FILE_SCHEMA
        ).collect()
    ):
        manifest.append((*entry, offset))
        offset += entry.n_tokens
    create_small_dataframe(spark, manifest, f"{_FILE_SCHEMA}, start long").coalesce(
        1
    ).write.parquet(manifest_path(output_uri))


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` (its stream offset), ``n_tokens`` and ``ids``.

    A corrupt or truncated file fails the job.
    """
    input_uri = qualify_path(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(join(input_uri, entry["file"])) as file:
                reader = PlaneReader(file)
                _, batch_starts = np.unique(
                    reader.bounds[:-1] // _READ_BATCH_TOKENS, return_index=True
                )
                for start, end in pairwise([*batch_starts, len(reader.doc_ids)]):
                    offsets = reader.bounds[start : end + 1]
                    token_ids = build_id_column(
                        reader.read(offsets[0], offsets[-1]), offsets - offsets[0]
                    )
                    yield [
                        reader.doc_ids[start:end],
                        entry["start"] + offsets[:-1],
                        np.diff(offsets),
                        token_ids,
                    ]

    manifest_df = repartition_by_file(spark.read.parquet(manifest_path(input_uri)))
    return map_batches(
        manifest_df, read_files, "doc_id long, start long, n_tokens long, ids binary"
    )
