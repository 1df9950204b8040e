"""Corpus preprocessing pipeline, from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. All but the last preserve the input columns. Nulls, duplicate ids and extra columns are handled
as described in ``ledgerwind.llm``, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwind.llm.decontamination import drop_contaminated
from ledgerwind.llm.near_duplicates import drop_near_duplicates
from ledgerwind.llm.packing import place_pieces
from ledgerwind.llm.quality_rules import keep_quality
from ledgerwind.llm.queries import checksummed_pieces, read_table
from ledgerwind.llm.secret_scan import redact_secrets
from ledgerwind.llm.stages import run_stages


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or atypical of their language. Null and empty texts count as short."""
    return keep_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id per group, even if that id is duplicated."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No rows are dropped, and rows without secrets are unchanged."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids and sequence position. Null or empty text gives only EOS."""
    return place_pieces(checksummed_pieces(docs))


STAGES = [
    ("quality_rules", keep_prose),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``."""
    return run_stages(spark, read_table(spark, sf_dir), sf_dir, STAGES)
