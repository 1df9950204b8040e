"""Command-line interface. Run ``python -m ledgerwind COMMAND --help`` for details on each job."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ledgerwind.cli import payments, reports, storms
from ledgerwind.runtime.session import build_session


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="ledgerwind",
        description="Payment routing and storm modelling on Apache Spark.",
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, else all local cores",
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for module in (payments, storms, reports):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command in the given Spark session or a new one. Streaming jobs block until terminated or interrupted."""
    args = build_parser().parse_args(argv)
    args.run(spark or build_session(master=args.master), args)
