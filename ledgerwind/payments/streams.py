"""Streaming jobs for payment topics.

Each job consumes a topic of a :class:`~ledgerwind.sources.messages.MessageSource` from its earliest message,
records its progress in a ``checkpoint`` folder and resumes from there on restart. For ``trigger``, see
:func:`~ledgerwind.streaming.control.start_stream`. Jobs are non-blocking and return a handle to wait on.
"""

from __future__ import annotations

from collections.abc import Sequence
from posixpath import join
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwind.payments.gate import (
    GatedCsvSink,
    GatedTableSink,
    audit_table,
    build_batch_audit,
)
from ledgerwind.payments.ledgers import LedgerSink
from ledgerwind.payments.retries import (
    BOOKED_SCHEMA,
    RETRY_WINDOW_SECONDS,
    RetryFilterSink,
)
from ledgerwind.payments.routing import route_payments
from ledgerwind.payments.totals import (
    compute_account_totals,
    account_totals_table,
    compute_hourly_totals,
    hourly_totals_table,
)
from ledgerwind.runtime.folders import exists, qualify_path, read_text, write_text
from ledgerwind.sources.messages import MessageSource
from ledgerwind.storage.batches import read_batches
from ledgerwind.streaming.control import (
    CATCH_UP,
    StreamGroup,
    fan_out,
    validate_output_matches_checkpoint,
    start_stream,
)
from ledgerwind.streaming.ordering import LAG_SECONDS, OrderedSink, start_ordered_stream
from ledgerwind.streaming.replay import OrderedReplay
from ledgerwind.streaming.sinks import (
    ConsoleSink,
    CsvSink,
    ParquetSink,
    Sink,
    UpsertSink,
)

REPLAY_MODES = ("gate", "dedup")


def archive_topic(
    spark: SparkSession,
    source: MessageSource,
    topic: str,
    output: str,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Archive a topic's raw messages to files, for repairs and replays after broker retention expires."""
    return start_stream(
        source.stream(spark, topic), ParquetSink(output), checkpoint, trigger
    )


def route_to_console(
    spark: SparkSession,
    source: MessageSource,
    topic: str,
    checkpoint: str,
    trigger: str | None = None,
    counts_folder: str | None = None,
) -> StreamingQuery:
    """Print routed payments to the console, and write per-ledger counts to ``counts_folder`` if given."""
    payments = route_payments(source.stream(spark, topic), topic, keep=())
    return start_stream(
        payments,
        ConsoleSink(tally_folder=counts_folder, tally_by=["Ledger"]),
        checkpoint,
        trigger,
    )


def route_to_csv(
    spark: SparkSession,
    source: MessageSource,
    topic: str,
    output: str,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Append the nine columns of every routed payment to a folder of CSV files without a header."""
    payments = route_payments(source.stream(spark, topic), topic, keep=())
    return start_stream(payments, CsvSink(output), checkpoint, trigger)


def route_to_table(
    spark: SparkSession,
    source: MessageSource,
    topic: str,
    output: str,
    checkpoint: str,
    trigger: str | None = None,
    run_no: int | None = None,
) -> StreamingQuery:
    """Append routed payments to a single Parquet table, adding ``run_no`` as a column if given."""
    payments = route_payments(source.stream(spark, topic), topic)
    if run_no is not None:
        payments = payments.withColumn("run_no", F.lit(run_no))
    return start_stream(payments, ParquetSink(output), checkpoint, trigger)


def route_to_sinks(
    spark: SparkSession,
    source: MessageSource,
    topic: str,
    sinks: Sequence[Sink],
    checkpoint: str,
    trigger: str | None = None,
    keep: Sequence[str] = (),
) -> StreamGroup:
    """Fan out routed payments to multiple sinks concurrently, with the ``keep`` message columns first."""
    return fan_out(
        route_payments(source.stream(spark, topic), topic, keep=keep),
        sinks,
        checkpoint,
        trigger,
    )


def route_to_ledgers(
    spark: SparkSession,
    source: MessageSource,
    topic: str,
    output: str,
    checkpoint: str,
    trigger: str | None = None,
    strict: bool = False,
) -> StreamingQuery:
    """Deliver each payment to its ledger's output. An invalid sort code stops the stream only if ``strict``."""
    payments = route_payments(source.stream(spark, topic), topic, strict=strict)
    return start_stream(payments, LedgerSink(output), checkpoint, trigger)


def _start_ordered_topic_stream(
    spark: SparkSession,
    source: MessageSource | OrderedReplay,
    topic: str,
    sink: OrderedSink,
    checkpoint: str,
    trigger: str | None,
    lag: float,
) -> StreamingQuery:
    if isinstance(source, OrderedReplay):
        return source.start(spark, topic, sink, checkpoint, trigger)
    return start_ordered_stream(
        source.stream(spark, topic), sink, checkpoint, trigger, lag
    )


def route_through_gate(
    spark: SparkSession,
    source: MessageSource | OrderedReplay,
    topic: str,
    output: str,
    checkpoint: str,
    trigger: str | None = None,
    audit: str | None = None,
    lag: float = LAG_SECONDS,
) -> StreamingQuery:
    """Append every 20-second batch whose first payment routes to Sap to a folder of CSV files with headers.

    The same stream maintains :func:`~ledgerwind.payments.gate.gate_audit_table` in ``audit``, which defaults to a
    subfolder of the checkpoint. Messages up to ``lag`` seconds late are reordered; see
    :mod:`~ledgerwind.streaming.ordering`.
    """
    sink = GatedCsvSink(spark, output, _resolve_audit_folder(spark, checkpoint, audit))
    return _start_ordered_topic_stream(
        spark, source, topic, sink, checkpoint, trigger, lag
    )


def _resolve_audit_folder(
    spark: SparkSession, checkpoint: str, requested_folder: str | None
) -> str:
    """Return the checkpoint's audit folder, which is pinned on the first run because it holds the gate's state."""
    pointer_file = join(checkpoint, "audit-folder")
    default_folder = join(checkpoint, "audit")
    if (
        requested_folder
        and not exists(spark, pointer_file)
        and not exists(spark, default_folder)
    ):
        validate_output_matches_checkpoint(spark, requested_folder, checkpoint)
        write_text(spark, pointer_file, qualify_path(spark, requested_folder))
    folder = (
        read_text(spark, pointer_file)
        if exists(spark, pointer_file)
        else default_folder
    )
    if requested_folder and qualify_path(spark, requested_folder) != qualify_path(
        spark, folder
    ):
        raise ValueError(
            f"the stream with checkpoint {checkpoint} keeps its audit in {folder}"
        )
    return folder


def route_without_retries(
    spark: SparkSession,
    source: MessageSource | OrderedReplay,
    topic: str,
    output: str,
    checkpoint: str,
    trigger: str | None = None,
    window: int = RETRY_WINDOW_SECONDS,
    lag: float = LAG_SECONDS,
) -> StreamingQuery:
    """Append routed payments to a Parquet table, deduplicating payloads repeated within ``window`` seconds.

    Messages up to ``lag`` seconds late are reordered; see :mod:`~ledgerwind.streaming.ordering`.
    """
    sink = RetryFilterSink(spark, topic, output, join(checkpoint, "retries"), window)
    return _start_ordered_topic_stream(
        spark, source, topic, sink, checkpoint, trigger, lag
    )


def replay_archive(
    spark: SparkSession,
    replay: OrderedReplay,
    topic: str,
    mode: str,
    output: str,
    checkpoint: str,
) -> StreamingQuery:
    """Replay an archive into a table through the batch gate (``gate``) or retry filter (``dedup``), then stop."""
    if mode not in REPLAY_MODES:
        raise ValueError(f"the mode must be one of {REPLAY_MODES}, got {mode!r}")
    if mode == "dedup":
        return route_without_retries(spark, replay, topic, output, checkpoint, CATCH_UP)
    return replay.start(
        spark,
        topic,
        GatedTableSink(spark, output, join(checkpoint, "audit")),
        checkpoint,
        CATCH_UP,
    )


def read_replayed(spark: SparkSession, output: str) -> DataFrame:
    """Read the payments written by :func:`replay_archive`, each with the ``batch_no`` of its micro-batch."""
    return read_batches(spark, output, BOOKED_SCHEMA, "batch_no")


def topic_folder(parent: str, topic: str) -> str:
    """Return the per-topic output or checkpoint path used by :func:`route_topics`."""
    return join(parent, f"topic-{quote(topic, safe='')}")


def route_topics(
    spark: SparkSession,
    source: MessageSource,
    topics: Sequence[str],
    output: str,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamGroup:
    """Run :func:`route_to_table` for multiple topics concurrently, each with its own output and checkpoint.

    To restart one topic while the others run, stop its stream and call this again with only that topic.
    """

    def start_topic_stream(topic: str) -> StreamingQuery:
        folders = topic_folder(output, topic), topic_folder(checkpoint, topic)
        return route_to_table(spark, source, topic, *folders, trigger)

    return StreamGroup(
        (topic, start_topic_stream(topic)) for topic in dict.fromkeys(topics)
    )


def track_batch_audit(
    spark: SparkSession,
    source: MessageSource,
    topic: str,
    output: str,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Upsert one row per 20-second batch into :func:`~ledgerwind.payments.gate.audit_table`."""
    audit = build_batch_audit(source.stream(spark, topic))
    return start_stream(
        audit, UpsertSink(audit_table(spark, output)), checkpoint, trigger
    )


def track_hourly_totals(
    spark: SparkSession,
    source: MessageSource,
    topic: str,
    output: str,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Upsert hourly totals, including late payments, into :func:`~ledgerwind.payments.totals.hourly_totals_table`."""
    totals = compute_hourly_totals(
        route_payments(source.stream(spark, topic), topic, keep=())
    )
    return start_stream(
        totals, UpsertSink(hourly_totals_table(spark, output)), checkpoint, trigger
    )


def track_account_totals(
    spark: SparkSession,
    source: MessageSource,
    topic: str,
    output: str,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch's updated totals into :func:`~ledgerwind.payments.totals.account_totals_table`."""
    totals = compute_account_totals(
        route_payments(source.stream(spark, topic), topic, keep=["logged_at"])
    )
    return start_stream(
        totals, UpsertSink(account_totals_table(spark, output)), checkpoint, trigger
    )
