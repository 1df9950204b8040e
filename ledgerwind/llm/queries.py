"""Queries that run the operators on a data directory's tables, each with the signature ``(spark, data_dir)``.

The directory contains ``documents`` and, for some queries, ``benchmark`` (``item_id``, ``text``) or ``labels``
(``doc_id``, ``quality``). Large outputs are reduced to counts and digests so that runs are easy to compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.llm.decontamination import contamination_report
from ledgerwind.llm.expressions import format_spans
from ledgerwind.llm.licenses import scan_licenses
from ledgerwind.llm.near_duplicates import near_duplicate_groups
from ledgerwind.llm.packing import split_into_pieces, place_pieces
from ledgerwind.llm.personal_data import find_personal_data
from ledgerwind.llm.quality_features import FeatureSpace
from ledgerwind.llm.quality_model import fit_quality_model
from ledgerwind.llm.quality_rules import assess_quality
from ledgerwind.llm.recognizers import HIGH_CONFIDENCE_RECOGNIZERS
from ledgerwind.llm.secret_scan import PATTERN_KINDS, scan_secrets
from ledgerwind.llm.token_store import read_token_store, write_token_store
from ledgerwind.llm.tokens import tokenize, resolve_tokenizer_path
from ledgerwind.runtime.scratch import create_scratch_folder
from ledgerwind.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"
STORE_END_ID = 2
PACKING_END_ID = 0
GOOD_QUALITY_SCORE = 0.7

# A license name alone is weaker evidence than a full notice.
_NAME_SCORE = 0.5


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items."""
    return contamination_report(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses matched by name (the base labels) or by notice text."""

    def format_labels(findings: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(findings.label)), ",")

    name_matches = F.filter("findings", lambda finding: finding.is_name)
    scores = F.transform(
        "findings",
        lambda finding: F.when(finding.is_name, _NAME_SCORE).otherwise(
            finding.coverage
        ),
    )
    return scan_licenses(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches.start).alias("first_word"),
        F.array_max(name_matches.start).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(F.col("findings")).alias("labels"),
        F.coalesce(F.array_max(scores), F.lit(0.0)).alias("score"),
    )


def stored_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read it back and return each document's offset and checksum."""
    folder = create_scratch_folder(spark, "tokens")
    write_token_store(
        read_table(spark, data_dir),
        folder,
        resolve_tokenizer_path(TOKENIZER),
        STORE_END_ID,
    )
    return read_token_store(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labels for 75% of the document IDs, then score every document."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = read_table(spark, data_dir)
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    model = fit_quality_model(documents, labels, FeatureSpace(metadata=("n_chars",)))
    predicted = (F.col("score") >= GOOD_QUALITY_SCORE).cast("int")
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _summarize_spans(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return the span count for each base kind, a hash of those spans, and all spans formatted as text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credentials in every document."""
    return _summarize_spans(scan_secrets(read_table(spark, data_dir)), PATTERN_KINDS)


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the personal data (PII) in every document."""
    return _summarize_spans(
        find_personal_data(read_table(spark, data_dir)),
        [recognizer.kind for recognizer in HIGH_CONFIDENCE_RECOGNIZERS],
    )


def checksummed_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize the documents and split them into chunks that fit a sequence, each with a checksum."""
    chunks = split_into_pieces(
        tokenize(documents, resolve_tokenizer_path(TOKENIZER), PACKING_END_ID)
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return place_pieces(checksummed_pieces(read_table(spark, data_dir)).drop("ids"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum ID in its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    return assess_quality(read_table(spark, data_dir))
