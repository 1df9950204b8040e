"""Commands for forecast logs, stored tables and predefined queries."""

from __future__ import annotations

import inspect
from argparse import Namespace, RawDescriptionHelpFormatter

from pyspark.sql import SparkSession

from ledgerwind.cli.common import (
    add_command,
    add_report_options,
    add_stream_options,
    report,
)
from ledgerwind.forecasts.logs import STATUS_LOG_SCHEMA
from ledgerwind.forecasts.tracking import track_monthly_accuracy
from ledgerwind.plans import forecasts, ledgers, models, payments, storms, streams
from ledgerwind.sources.tables import Files
from ledgerwind.storage.csv_files import export_csv
from ledgerwind.storage.keyed_table import list_superseded_folders

QUERIES = {
    name: function
    for module in (payments, ledgers, streams, storms, models, forecasts)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def add_commands(subparsers) -> None:
    parser = add_command(subparsers, "track-accuracy", _track_accuracy)
    parser.add_argument(
        "--forecasts",
        required=True,
        help="Parquet folder in which status forecasts are logged",
    )
    parser.add_argument("--output", required=True, help="the accuracy table's folder")
    add_stream_options(parser)

    parser = add_command(subparsers, "export", _export)
    parser.add_argument("--table", required=True, help="Parquet file or folder")
    parser.add_argument("--output", required=True, help="folder for the CSV files")

    parser = add_command(subparsers, "superseded", _superseded)
    parser.add_argument("--table", required=True, help="folder of an upserted table")

    parser = add_command(subparsers, "query", _query)
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "data_dir",
        metavar="DATA_DIR",
        help="folder that holds the tables as NAME.parquet",
    )
    add_report_options(parser)
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "queries:\n" + "\n".join(
        f"  {name}: {query.__doc__}" for name, query in QUERIES.items()
    )


def _track_accuracy(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update each status model's monthly accuracy as forecasts are logged."""
    forecast_stream = Files(
        args.forecasts, files_per_batch=args.files_per_batch
    ).follow(spark, STATUS_LOG_SCHEMA)
    track_monthly_accuracy(
        forecast_stream, args.output, args.checkpoint, args.trigger
    ).awaitTermination()


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export a scored table as CSV files with headers, overwriting the previous export."""
    export_csv(spark.read.parquet(args.table), args.output)


def _superseded(spark: SparkSession, args: Namespace) -> None:
    """Print the folders of an upserted table that are no longer needed, one per line."""
    for folder in list_superseded_folders(spark, args.table):
        print(folder)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a directory of tables."""
    report(QUERIES[args.name](spark, args.data_dir), args)
