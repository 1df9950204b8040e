"""Streaming payment queries, each run until it has processed all available messages."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import reduce
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwind.payments import streams
from ledgerwind.payments.gate import audit_table, gate_audit_table
from ledgerwind.payments.ledgers import compact_gated_folder, read_ledgers
from ledgerwind.payments.retries import read_booked_payments
from ledgerwind.payments.routing import PAYMENT_COLUMNS, PAYMENT_SCHEMA, ROUTED_SCHEMA
from ledgerwind.payments.totals import account_totals_table, hourly_totals_table
from ledgerwind.payments.wire import TOPIC
from ledgerwind.plans.inputs import (
    message_log,
    ordered_message_log,
    new_output_folder,
    new_stream_folders,
)
from ledgerwind.plans.ledgers import LEDGER_TOPICS
from ledgerwind.sources.messages import MessageFiles
from ledgerwind.storage.batches import read_batches
from ledgerwind.storage.csv_files import read_csv
from ledgerwind.streaming.control import CATCH_UP, StreamGroup
from ledgerwind.streaming.replay import OrderedReplay
from ledgerwind.streaming.sinks import ConsoleSink, CsvSink


def _run_catch_up_job(
    job: Callable[..., StreamingQuery],
    spark: SparkSession,
    source: MessageFiles | OrderedReplay,
) -> str:
    """Run a job from :mod:`ledgerwind.payments.streams` on the payments topic and return its output folder."""
    output, checkpoint = new_stream_folders(spark)
    job(spark, source, TOPIC, output, checkpoint, CATCH_UP).awaitTermination()
    return output


def _read_console_counts(spark: SparkSession, tally_folder: str) -> DataFrame:
    batch_counts_df = read_batches(spark, tally_folder, "Ledger string, rows bigint")
    return batch_counts_df.groupBy("Ledger").agg(F.sum("rows").alias("payments"))


def payments_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the payments topic from the earliest offset and archive the raw records."""
    output = _run_catch_up_job(streams.archive_topic, spark, message_log(data_dir))
    archived_df = MessageFiles(output).read_all(spark)
    return archived_df.withColumn("payload_md5", F.md5("payload")).drop("payload")


def payments_console_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write routed payments to the console sink and return its row counts per ledger."""
    counts_folder, checkpoint = new_stream_folders(spark)
    streams.route_to_console(
        spark, message_log(data_dir), TOPIC, checkpoint, CATCH_UP, counts_folder
    ).awaitTermination()
    return _read_console_counts(spark, counts_folder)


def payments_csv_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every routed payment to a CSV folder without headers."""
    output = _run_catch_up_job(streams.route_to_csv, spark, message_log(data_dir))
    return read_csv(spark, output, PAYMENT_SCHEMA, header=False)


def payments_fanout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out routed payments to CSV and console sinks and return row counts per sink and ledger."""
    output, checkpoint = new_stream_folders(spark)
    csv_sink = CsvSink(join(output, "csv"))
    console_sink = ConsoleSink(tally_folder=join(output, "tally"), tally_by=["Ledger"])
    streams.route_to_sinks(
        spark,
        message_log(data_dir),
        TOPIC,
        [csv_sink, console_sink],
        checkpoint,
        CATCH_UP,
    ).wait()
    csv_df = read_csv(spark, csv_sink.folder, PAYMENT_SCHEMA, header=False)
    csv_counts_df = csv_df.groupBy(F.lit(csv_sink.name).alias("sink"), "Ledger").agg(
        F.count("*").alias("payments")
    )
    console_counts_df = _read_console_counts(spark, console_sink.folder).withColumn(
        "sink", F.lit(console_sink.name)
    )
    return csv_counts_df.unionByName(console_counts_df)


def payments_gated_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each 20-second batch whose first payment routes to Sap to a CSV folder with headers."""
    output = _run_catch_up_job(
        streams.route_through_gate, spark, ordered_message_log(spark, data_dir)
    )
    return read_csv(spark, output, PAYMENT_SCHEMA)


def payments_gated_audit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate and audit each batch in a single pass, and return the audit records with the CSV output's row count."""
    (output, checkpoint), audit_folder = new_stream_folders(spark), new_output_folder(
        spark
    )
    source = ordered_message_log(spark, data_dir)
    streams.route_through_gate(
        spark, source, TOPIC, output, checkpoint, CATCH_UP, audit_folder
    ).awaitTermination()
    audit_df = (
        gate_audit_table(spark, audit_folder)
        .read()
        .drop("processed_at", "first_logged_at", "overtaken")
    )
    return audit_df.withColumn(
        "folder_rows",
        F.lit(read_csv(spark, output, PAYMENT_SCHEMA).count()).cast("bigint"),
    )


def gated_folder_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the gate's CSV folder into one table after its first micro-batch, and again at the end."""
    (output, checkpoint), table_folder = new_stream_folders(spark), new_output_folder(
        spark
    )
    source = ordered_message_log(spark, data_dir)
    for run_source in (replace(source, stop_after=1), source):
        streams.route_through_gate(
            spark, run_source, TOPIC, output, checkpoint, CATCH_UP
        ).awaitTermination()
        compacted_df = compact_gated_folder(spark, output, table_folder)
    return compacted_df


def payments_ordered_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log in broker order through the gate and deduplication streams, restarting each once."""
    source = ordered_message_log(spark, data_dir)
    folders = {mode: new_stream_folders(spark) for mode in streams.REPLAY_MODES}
    source = replace(source, shared_folder=new_output_folder(spark))
    for run_source in (replace(source, stop_after=1), source):
        StreamGroup(
            (
                mode,
                streams.replay_archive(spark, run_source, TOPIC, mode, *folders[mode]),
            )
            for mode in folders
        ).wait()
    output_dfs = [
        streams.read_replayed(spark, output).select(
            F.lit(mode).alias("replay_mode"), "*"
        )
        for mode, (output, _) in folders.items()
    ]
    return reduce(DataFrame.union, output_dfs)


def payments_ledger_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each payment to its ledger's output, and unrouted payments to a separate output."""
    output = _run_catch_up_job(streams.route_to_ledgers, spark, message_log(data_dir))
    return read_ledgers(spark, output).select(
        "message_id", "destination", *PAYMENT_COLUMNS
    )


def payments_topics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the payments and refunds topics concurrently, each to its own output."""
    output, checkpoint = new_stream_folders(spark)
    streams.route_topics(
        spark, message_log(data_dir), LEDGER_TOPICS, output, checkpoint, CATCH_UP
    ).wait()
    output_dfs = [
        read_batches(
            spark, streams.topic_folder(output, topic), ROUTED_SCHEMA
        ).withColumn("topic", F.lit(topic))
        for topic in LEDGER_TOPICS
    ]
    return reduce(DataFrame.union, output_dfs).select(
        "message_id", "topic", *PAYMENT_COLUMNS
    )


def payments_batch_audit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an audit table with each 20-second batch's ID, size and first payment's ledger."""
    output = _run_catch_up_job(streams.track_batch_audit, spark, message_log(data_dir))
    return audit_table(spark, output).read().drop("processed_at")


def payments_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate payments that a producer resends within ten minutes."""
    output = _run_catch_up_job(
        streams.route_without_retries, spark, ordered_message_log(spark, data_dir)
    )
    return read_booked_payments(spark, output)


def ledger_hourly_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly totals per ledger by event time."""
    output = _run_catch_up_job(
        streams.track_hourly_totals, spark, message_log(data_dir)
    )
    return hourly_totals_table(spark, output).read()


def account_totals_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert running credit and debit totals for each account."""
    output = _run_catch_up_job(
        streams.track_account_totals, spark, message_log(data_dir)
    )
    return account_totals_table(spark, output).read()
