"""Streaming sinks. Sinks with an output folder write each row exactly once, even if a micro-batch is retried."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerwind.storage.batches import batch_writer, has_batch
from ledgerwind.storage.csv_files import csv_options
from ledgerwind.storage.keyed_table import KeyedTable


class Sink(ABC):
    """Base class for sinks passed to :func:`ledgerwind.streaming.control.start_stream`.

    ``name`` identifies the sink within a job, ``interval`` is the default trigger interval,
    and ``folder`` is the output directory, if any.
    """

    name: str
    interval: str = "20 seconds"
    folder: str | None = None

    @abstractmethod
    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer with everything configured except the trigger and checkpoint location."""


class CsvSink(Sink):
    """Appends CSV files to a folder. Read them with :func:`ledgerwind.storage.csv_files.read_csv`."""

    interval = "50 seconds"

    def __init__(self, folder: str, header: bool = False, name: str = "csv"):
        self.folder = folder
        self.header = header
        self.name = name

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.format("csv").options(
            path=self.folder, **csv_options(self.header)
        )


class ParquetSink(Sink):
    """Appends Parquet files to a folder."""

    def __init__(self, folder: str, name: str = "parquet"):
        self.folder = folder
        self.name = name

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.format("parquet").option("path", self.folder)


class BatchSink(Sink):
    """Base class for sinks that process each micro-batch as a static DataFrame via ``foreachBatch``."""

    output_mode = "append"

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. After a crash, the last batch is replayed with the same ID and rows."""

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.outputMode(self.output_mode).foreachBatch(self.write)


class CallbackSink(BatchSink):
    """Passes each micro-batch and its ID to a callback, which must tolerate a replay of the last batch."""

    def __init__(
        self, callback: Callable[[DataFrame, int], None], name: str = "callback"
    ):
        self.callback = callback
        self.name = name

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.callback(batch_df, batch_id)


class ConsoleSink(BatchSink):
    """Prints the first ``max_rows`` rows of each micro-batch without truncating values.

    Spark's built-in console sink collects the entire micro-batch to the driver; this sink fetches only
    the rows it prints. It then counts all rows in the micro-batch, grouped by ``tally_by``, into a ``rows``
    column. The counts are printed, or written to ``tally_folder``, in which case retries skip completed batches.
    """

    name = "console"

    def __init__(
        self,
        max_rows: int = 20,
        tally_folder: str | None = None,
        tally_by: Sequence[str] = (),
    ):
        self.max_rows = max_rows
        self.folder = tally_folder
        self.tally_by = tally_by

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.folder and has_batch(batch_df.sparkSession, self.folder, batch_id):
            return
        print(f"Batch: {batch_id}")
        batch_df.show(self.max_rows, truncate=False)
        counts_df = batch_df.groupBy(*self.tally_by).agg(F.count("*").alias("rows"))
        if self.folder:
            batch_writer(counts_df, batch_id).parquet(self.folder)
        else:
            counts_df.show(truncate=False)


class UpsertSink(BatchSink):
    """Upserts the updated rows of a streaming aggregation into a table on each micro-batch."""

    name = "table"
    output_mode = "update"

    def __init__(self, table: KeyedTable):
        self.table = table
        self.folder = table.folder

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)
