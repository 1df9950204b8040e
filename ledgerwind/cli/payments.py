"""Commands for payment routing."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace

from pyspark.sql import SparkSession

from ledgerwind.cli.common import (
    add_command,
    add_report_options,
    add_stream_options,
    report,
)
from ledgerwind.payments import ledgers, quality, streams
from ledgerwind.payments.repairs import REPAIR_SCHEMA, LedgerTable
from ledgerwind.payments.routing import route_payments
from ledgerwind.payments.wire import TOPIC
from ledgerwind.sources.messages import (
    MESSAGES_PER_BATCH,
    KafkaBroker,
    MessageFiles,
    MessageSource,
)
from ledgerwind.streaming.ordering import LAG_SECONDS, read_late_messages
from ledgerwind.streaming.replay import OrderedReplay
from ledgerwind.streaming.sinks import ConsoleSink, CsvSink, ParquetSink, Sink

_ROUTE_WRITERS = {
    "csv": streams.route_to_csv,
    "table": streams.route_to_table,
    "ledgers": streams.route_to_ledgers,
    "gated": streams.route_through_gate,
    "deduplicated": streams.route_without_retries,
}
_ROUTE_OPTIONS = {
    "strict": ["ledgers"],
    "audit": ["gated"],
    "lag": ["gated", "deduplicated"],
}
_TRACKERS = {
    "audit": streams.track_batch_audit,
    "hours": streams.track_hourly_totals,
    "accounts": streams.track_account_totals,
}
_FOLDER_SINKS = {"csv": CsvSink, "parquet": ParquetSink, "ledgers": ledgers.LedgerSink}


def add_commands(subparsers) -> None:
    parser = _add_topic_command(subparsers, "watch", _watch)
    add_stream_options(parser)

    parser = _add_topic_command(subparsers, "archive", _run_archive)
    add_stream_options(parser)
    parser.add_argument("--output", required=True, help="folder for the message files")

    parser = _add_topic_command(subparsers, "route", _run_route)
    add_stream_options(parser)
    parser.add_argument(
        "--to",
        choices=_ROUTE_WRITERS,
        default="ledgers",
        help="kind of output (default: ledgers)",
    )
    parser.add_argument("--output", required=True, help="output folder")
    parser.add_argument(
        "--strict",
        action="store_true",
        default=None,
        help="ledgers: stop at an invalid sort code",
    )
    parser.add_argument(
        "--audit",
        metavar="FOLDER",
        help="gated: the audit table (default: in the checkpoint)",
    )
    parser.add_argument(
        "--lag",
        type=float,
        help=f"gated, deduplicated: seconds to wait for late messages (default: {LAG_SECONDS})",
    )

    parser = _add_topic_command(subparsers, "replay", _run_replay)
    parser.add_argument("mode", choices=streams.REPLAY_MODES)
    parser.add_argument("--output", required=True, help="the table's folder")
    parser.add_argument(
        "--checkpoint",
        required=True,
        help="folder for the sorted archive and the replay's progress",
    )
    parser.add_argument(
        "--max-messages",
        type=int,
        default=MESSAGES_PER_BATCH,
        help="in one micro-batch",
    )
    parser.add_argument(
        "--stop-after", type=int, help="micro-batches to handle (default: all)"
    )

    parser = add_command(subparsers, "late", _run_late_messages)
    parser.add_argument(
        "--checkpoint",
        required=True,
        help="checkpoint of a gated or deduplicated stream",
    )
    add_report_options(parser)

    parser = _add_topic_command(subparsers, "fan-out", _run_fan_out)
    add_stream_options(parser)
    parser.add_argument(
        "--sink",
        type=_sink,
        action="append",
        required=True,
        help="console, csv=DIR, parquet=DIR or ledgers=DIR",
    )
    parser.add_argument(
        "--keep",
        nargs="*",
        default=[],
        help="message columns to pass on; ledgers need message_id",
    )

    parser = add_command(subparsers, "route-topics", _run_route_topics)
    _add_source_options(parser)
    add_stream_options(parser)
    parser.add_argument(
        "--topics", nargs="+", required=True, help="exact names of the topics"
    )
    parser.add_argument(
        "--output", required=True, help="folder that gets one table per topic"
    )

    parser = _add_topic_command(subparsers, "track", _run_track)
    add_stream_options(parser)
    parser.add_argument("table", choices=_TRACKERS)
    parser.add_argument("--output", required=True, help="the table's folder")

    parser = _add_topic_command(subparsers, "quarantine", _run_quarantine)
    parser.add_argument("--output", required=True, help="the quarantine table's folder")

    parser = _add_topic_command(subparsers, "reconcile", _run_reconcile)
    parser.add_argument(
        "--ledgers", required=True, help="output folder of 'route --to ledgers'"
    )
    add_report_options(parser)

    parser = _add_topic_command(subparsers, "repair", _run_repair)
    parser.add_argument("--repairs", required=True, help="Parquet table of corrections")
    parser.add_argument(
        "--table",
        required=True,
        help="the ledger table's folder; loaded from the topic if new",
    )
    parser.add_argument(
        "--compact",
        action="store_true",
        help="then rewrite the ledger folders without moved payments",
    )

    parser = add_command(subparsers, "compact", _run_compact)
    parser.add_argument(
        "--csv",
        required=True,
        help="folder of headed CSV files of payments, such as the gate's",
    )
    parser.add_argument("--output", required=True, help="the compacted table's folder")


def _add_source_options(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--kafka", metavar="HOST:PORT", help="bootstrap servers of a broker"
    )
    source.add_argument(
        "--messages", metavar="PATH", help="Parquet file or folder of broker records"
    )
    parser.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="connector option",
    )


def _add_topic_command(subparsers, name: str, run) -> ArgumentParser:
    parser = add_command(subparsers, name, run)
    _add_source_options(parser)
    parser.add_argument(
        "--topic", default=TOPIC, help=f"exact name of the topic (default: {TOPIC})"
    )
    return parser


def _build_message_source(args: Namespace) -> MessageSource:
    if args.kafka:
        return KafkaBroker(args.kafka, dict(args.kafka_option))
    return MessageFiles(args.messages, files_per_batch=args.files_per_batch)


def _sink(text: str) -> Sink:
    sink_type, _, path = text.partition("=")
    if text == "console":
        return ConsoleSink()
    if sink_type in _FOLDER_SINKS and path:
        return _FOLDER_SINKS[sink_type](path)
    raise ArgumentTypeError(
        f"'{text}' is none of console, csv=DIR, parquet=DIR and ledgers=DIR"
    )


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Stream a topic and print its routed payments to the console."""
    streams.route_to_console(
        spark, _build_message_source(args), args.topic, args.checkpoint, args.trigger
    ).awaitTermination()


def _run_archive(spark: SparkSession, args: Namespace) -> None:
    """Archive a topic's raw messages to files that other commands can read with --messages."""
    query = streams.archive_topic(
        spark,
        _build_message_source(args),
        args.topic,
        args.output,
        args.checkpoint,
        args.trigger,
    )
    query.awaitTermination()


def _run_route(spark: SparkSession, args: Namespace) -> None:
    """Stream a topic and append its routed payments to a sink."""
    options = {
        name: getattr(args, name)
        for name in _ROUTE_OPTIONS
        if getattr(args, name) is not None
    }
    for name in options:
        if args.to not in _ROUTE_OPTIONS[name]:
            args.usage_error(f"--{name} needs --to {' or '.join(_ROUTE_OPTIONS[name])}")
    job = _ROUTE_WRITERS[args.to]
    job(
        spark,
        _build_message_source(args),
        args.topic,
        args.output,
        args.checkpoint,
        args.trigger,
        **options,
    ).awaitTermination()


def _run_replay(spark: SparkSession, args: Namespace) -> None:
    """Replay an archive in broker order through the gate or retry deduplication, in resumable micro-batches."""
    replay = OrderedReplay(
        _build_message_source(args), args.max_messages, args.stop_after
    )
    streams.replay_archive(
        spark, replay, args.topic, args.mode, args.output, args.checkpoint
    ).awaitTermination()


def _run_late_messages(spark: SparkSession, args: Namespace) -> None:
    """List messages that arrived too late for a stream to process them in order."""
    report(read_late_messages(spark, args.checkpoint), args)


def _run_fan_out(spark: SparkSession, args: Namespace) -> None:
    """Write a topic's routed payments to multiple sinks concurrently."""
    streams.route_to_sinks(
        spark,
        _build_message_source(args),
        args.topic,
        args.sink,
        args.checkpoint,
        args.trigger,
        args.keep,
    ).wait()


def _run_route_topics(spark: SparkSession, args: Namespace) -> None:
    """Route multiple topics concurrently, each with its own output and checkpoint."""
    streams.route_topics(
        spark,
        _build_message_source(args),
        args.topics,
        args.output,
        args.checkpoint,
        args.trigger,
    ).wait()


def _run_track(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a topic's batch audit, hourly totals or account totals."""
    job = _TRACKERS[args.table]
    job(
        spark,
        _build_message_source(args),
        args.topic,
        args.output,
        args.checkpoint,
        args.trigger,
    ).awaitTermination()


def _run_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine messages that are not routed to any ledger, with their rejection reason and payload."""
    quality.quarantine_rejected_messages(
        _build_message_source(args).read(spark, args.topic), args.output
    ).groupBy("reason").count().show()


def _run_reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile every message in a topic against the ledger outputs."""
    report(
        ledgers.reconcile(
            _build_message_source(args).read(spark, args.topic), args.ledgers
        ),
        args,
    )


def _run_repair(spark: SparkSession, args: Namespace) -> None:
    """Merge operators' corrections into the ledger table."""
    messages = _build_message_source(args).read(spark, args.topic)
    table = LedgerTable(spark, args.table)
    if not table.is_loaded():
        table.load(route_payments(messages, args.topic))
    table.merge(messages, spark.read.schema(REPAIR_SCHEMA).parquet(args.repairs))
    if args.compact:
        table.compact()
    table.read().groupBy("outcome").count().show()


def _run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a CSV sink's small files into one table. Only rows with a message_id are deduplicated."""
    header = spark.read.csv(
        args.csv, header=True, multiLine=True, recursiveFileLookup=True
    ).columns
    compact = (
        ledgers.compact_csv_folder
        if "message_id" in header
        else ledgers.compact_gated_folder
    )
    compact(spark, args.csv, args.output).groupBy("Ledger").count().show()
