"""Shared helpers for CLI commands."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerwind.streaming.control import CATCH_UP


def add_command(
    subparsers, name: str, run: Callable[[SparkSession, Namespace], None]
) -> ArgumentParser:
    """Register a function as a subcommand, using its docstring as the help text."""
    parser = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
    parser.set_defaults(run=run, usage_error=parser.error, files_per_batch=None)
    return parser


def add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint",
        required=True,
        help="folder for the stream's progress; reuse it to continue",
    )
    parser.add_argument(
        "--trigger",
        help=f"time between micro-batches, such as '5 seconds', or '{CATCH_UP}' to stop when done",
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        help="most input files in one micro-batch (default: all new)",
    )


def add_report_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder",
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="rows to print if the result is not saved (default: 20)",
    )


def report(result_df: DataFrame, args: Namespace) -> None:
    """Write the full result to Parquet if ``--save`` is set; otherwise print the first rows."""
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=False)
