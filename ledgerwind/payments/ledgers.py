"""Ledger outputs, partitioned by destination: one folder per ledger and one for unrouted payments."""

from __future__ import annotations

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerwind.payments.routing import (
    EVEN_LEDGER,
    ODD_LEDGER,
    PAYMENT_SCHEMA,
    ROUTED_SCHEMA,
)
from ledgerwind.runtime.folders import exists, overwrite_output
from ledgerwind.storage.batches import batch_writer, read_batches
from ledgerwind.storage.compaction import CompactedTable
from ledgerwind.storage.csv_files import read_csv
from ledgerwind.streaming.sinks import BatchSink

UNROUTED = "unrouted"
DESTINATIONS = (ODD_LEDGER, EVEN_LEDGER, UNROUTED)


def with_destination(payments: DataFrame) -> DataFrame:
    """Add ``destination``, the output partition for each payment."""
    return payments.withColumn("destination", F.coalesce("Ledger", F.lit(UNROUTED)))


def write_ledgers(payments: DataFrame, folder: str) -> None:
    """Write routed payments to a new folder partitioned by destination, in one pass and without a shuffle."""
    with_destination(payments).write.partitionBy("destination").parquet(folder)


class LedgerSink(BatchSink):
    """Writes each routed payment in a stream to its ledger's partition.

    Spark's file sink hides uncommitted files left by a crash only from readers of the root folder. This sink
    replaces those files, so any Parquet reader can read a ``destination=...`` partition directly.
    """

    name = "ledgers"

    def __init__(self, folder: str):
        self.folder = folder

    def writer(self, df: DataFrame) -> DataStreamWriter:
        if "message_id" not in df.columns:
            raise ValueError(
                "ledger outputs need message_id, by which they are reconciled"
            )
        return super().writer(df)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_writer(with_destination(batch_df), batch_id, ["destination"]).parquet(
            self.folder
        )


def read_ledgers(spark: SparkSession, folder: str) -> DataFrame:
    """Read payments from all destinations, including the ``destination`` partition column."""
    return read_batches(spark, folder, f"{ROUTED_SCHEMA}, destination string")


def read_ledger(spark: SparkSession, folder: str, destination: str) -> DataFrame:
    """Read payments from one destination without listing the other partitions."""
    return read_batches(
        spark, join(folder, f"destination={destination}"), ROUTED_SCHEMA
    )


def reconcile(messages: DataFrame, folder: str) -> DataFrame:
    """Reconcile a topic's messages against the outputs in ``folder``, by day and topic partition.

    Counts come from the stored rows, so they reveal duplicated or missing payments. Neither
    payloads nor payment fields are read.
    """
    if not exists(messages.sparkSession, folder):
        raise FileNotFoundError(folder)
    count_cols = {
        f"in_{destination.lower()}": destination for destination in DESTINATIONS
    }
    ledger_counts = (
        read_ledgers(messages.sparkSession, folder)
        .groupBy("message_id")
        .agg(
            *(
                F.count_if(F.col("destination") == value).alias(name)
                for name, value in count_cols.items()
            )
        )
        .withColumn("found", F.lit(True))
    )
    return (
        messages.join(ledger_counts, "message_id", "left")
        .groupBy(F.col("logged_at").cast("date").alias("log_date"), "partition_no")
        .agg(
            F.count("*").alias("messages"),
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols),
            F.count_if(F.col("found").isNull()).alias("dropped"),
        )
    )


def compact_csv_folder(
    spark: SparkSession, csv_folder: str, table_folder: str
) -> DataFrame:
    """Compact small CSV files of routed payments (with headers) into a few large Parquet files per ledger.

    Identical rows are deduplicated, with their count in ``copies``; identical payments with different
    message ids are all kept. The CSV folder is not modified, and any previous compaction output is
    overwritten. Returns the new table.
    """
    if not exists(spark, csv_folder):
        raise FileNotFoundError(csv_folder)
    source_df = read_csv(spark, csv_folder, ROUTED_SCHEMA)
    deduplicated_df = source_df.groupBy(*source_df.columns).agg(
        F.count("*").alias("copies")
    )
    # Rebalancing coalesces a small ledger into one file and splits a large one across tasks.
    rebalanced_df = with_destination(deduplicated_df).hint("rebalance", "destination")
    overwrite_output(
        spark,
        rebalanced_df.write.format("parquet").partitionBy("destination"),
        table_folder,
    )
    return read_batches(spark, table_folder, f"{ROUTED_SCHEMA}, copies bigint").drop(
        "destination"
    )


def compact_gated_folder(
    spark: SparkSession, csv_folder: str, table_folder: str
) -> DataFrame:
    """Incrementally compact the gate's CSV output (nine payment columns, with headers) into a few large files.

    Duplicate payments are preserved. Safe to run while the gate is writing. Returns the full table.
    """
    table = CompactedTable(spark, table_folder, PAYMENT_SCHEMA)
    table.absorb(csv_folder)
    return table.read()
