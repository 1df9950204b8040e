"""Prepare a text corpus for training. Tables are stored as Parquet, and each output is written to a new directory."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.cli.common import add_command
from ledgerwind.llm.decontamination import contamination_report, drop_contaminated
from ledgerwind.llm.licenses import scan_licenses
from ledgerwind.llm.near_duplicates import (
    MAX_DISTANCE,
    SHINGLE_WORDS,
    drop_near_duplicates,
    near_duplicate_groups,
)
from ledgerwind.llm.packing import (
    SEQUENCE_TOKENS,
    assemble_sequences,
    split_into_pieces,
    place_pieces,
)
from ledgerwind.llm.personal_data import find_personal_data, mask_personal_data
from ledgerwind.llm.plane_files import PlaneLayout
from ledgerwind.llm.quality_features import FeatureSpace
from ledgerwind.llm.quality_model import SAMPLE_ROWS, fit_quality_model
from ledgerwind.llm.quality_rules import assess_quality, keep_quality
from ledgerwind.llm.secret_scan import redact_secrets, scan_secrets
from ledgerwind.llm.token_store import write_token_store
from ledgerwind.llm.tokens import tokenize
from ledgerwind.llm.warc_derivatives import build_derivatives
from ledgerwind.llm.warc_files import read_archives, write_archives
from ledgerwind.runtime.session import build_session

Operator = Callable[..., DataFrame]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.run(spark or build_session("ledgerwind-corpus"), args)


def _build_parser() -> ArgumentParser:
    root_parser = ArgumentParser(prog="python -m ledgerwind.llm", description=__doc__)
    subparsers = root_parser.add_subparsers(required=True, metavar="COMMAND")

    def add_corpus_command(
        name: str, run, supports_report: bool = False, needs_tokenizer: bool = False
    ) -> ArgumentParser:
        parser = add_command(subparsers, name, run)
        parser.add_argument("input")
        parser.add_argument("output")
        if supports_report:
            parser.add_argument(
                "--report",
                action="store_true",
                help="write the findings instead of the documents",
            )
        if needs_tokenizer:
            parser.add_argument(
                "--tokenizer", required=True, help="JSON file of the tokenizers library"
            )
            parser.add_argument(
                "--end-id",
                type=int,
                required=True,
                help="the id that ends every document",
            )
        return parser

    add_corpus_command("quality", _run_quality, supports_report=True)
    add_corpus_command("secrets", _run_secrets, supports_report=True)
    add_corpus_command("personal-data", _run_personal_data, supports_report=True)
    add_corpus_command("licenses", _run_licenses)
    add_corpus_command("derive", _run_derive)

    parser = add_corpus_command("dedup", _run_dedup, supports_report=True)
    parser.add_argument(
        "--shingle-words", type=int, default=SHINGLE_WORDS, help="default: %(default)s"
    )
    parser.add_argument(
        "--max-distance",
        type=int,
        default=MAX_DISTANCE,
        help="in bits (default: %(default)s)",
    )

    parser = add_corpus_command(
        "decontaminate", _run_decontaminate, supports_report=True
    )
    parser.add_argument("--benchmark", required=True, help="table of item_id and text")

    parser = add_corpus_command("score", _run_score)
    parser.add_argument(
        "--labels", required=True, help="table of doc_id and a label of 0 or 1"
    )
    parser.add_argument(
        "--label-column", default="quality", help="default: %(default)s"
    )
    parser.add_argument(
        "--metadata", nargs="*", default=[], help="further columns for the model to see"
    )
    parser.add_argument(
        "--sample-rows",
        type=int,
        default=SAMPLE_ROWS,
        help="to learn from (default: %(default)s)",
    )

    parser = add_corpus_command("tokenize", _run_tokenize, needs_tokenizer=True)
    parser.add_argument(
        "--plane-bits", type=int, choices=(1, 8), default=PlaneLayout.plane_bits
    )

    parser = add_corpus_command("pack", _run_pack, needs_tokenizer=True)
    parser.add_argument(
        "--length",
        type=int,
        default=SEQUENCE_TOKENS,
        help="of a sequence (default: %(default)s)",
    )
    return root_parser


def _apply_operator(
    spark: SparkSession,
    args: Namespace,
    report_fn: Operator,
    clean_fn: Operator,
    *operator_args,
) -> None:
    operator = report_fn if args.report else clean_fn
    operator(spark.read.parquet(args.input), *operator_args).write.parquet(args.output)


def _run_quality(spark: SparkSession, args: Namespace) -> None:
    """Keep documents that pass the text quality rules."""
    _apply_operator(spark, args, assess_quality, keep_quality)


def _run_secrets(spark: SparkSession, args: Namespace) -> None:
    """Redact credentials."""
    _apply_operator(spark, args, scan_secrets, redact_secrets)


def _run_personal_data(spark: SparkSession, args: Namespace) -> None:
    """Mask PII: addresses and card, account and phone numbers."""
    _apply_operator(spark, args, find_personal_data, mask_personal_data)


def _run_dedup(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate documents, keeping one per near-duplicate group."""
    _apply_operator(
        spark,
        args,
        near_duplicate_groups,
        drop_near_duplicates,
        args.shingle_words,
        args.max_distance,
    )


def _run_decontaminate(spark: SparkSession, args: Namespace) -> None:
    """Drop documents that contain a benchmark item."""
    _apply_operator(
        spark,
        args,
        contamination_report,
        drop_contaminated,
        spark.read.parquet(args.benchmark),
    )


def _run_licenses(spark: SparkSession, args: Namespace) -> None:
    """List the licence names and notices in every document."""
    scan_licenses(spark.read.parquet(args.input)).write.parquet(args.output)


def _run_score(spark: SparkSession, args: Namespace) -> None:
    """Train a quality classifier on a labelled sample and score all documents."""
    documents = spark.read.parquet(args.input)
    labels = spark.read.parquet(args.labels).select(
        "doc_id", F.col(args.label_column).alias("label")
    )
    model = fit_quality_model(
        documents,
        labels,
        FeatureSpace(tuple(args.metadata)),
        sample_rows=args.sample_rows,
    )
    model.score(documents).write.parquet(args.output)


def _run_tokenize(spark: SparkSession, args: Namespace) -> None:
    """Tokenize all documents into a single stream of token ids, stored in compressed, random-access files."""
    layout = PlaneLayout(plane_bits=args.plane_bits)
    write_token_store(
        spark.read.parquet(args.input), args.output, args.tokenizer, args.end_id, layout
    )


def _run_pack(spark: SparkSession, args: Namespace) -> None:
    """Pack all documents into training sequences, padded with the EOS token (--end-id)."""
    pieces = split_into_pieces(
        tokenize(spark.read.parquet(args.input), args.tokenizer, args.end_id),
        args.length,
    )
    assemble_sequences(
        place_pieces(pieces, args.length), args.length, args.end_id
    ).write.parquet(args.output)


def _run_derive(spark: SparkSession, args: Namespace) -> None:
    """Extract metadata and plain-text archives from WARC response records."""
    write_archives(build_derivatives(read_archives(spark, args.input)), args.output)
