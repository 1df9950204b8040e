"""Helpers for selecting document columns and filtering documents by row key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwind.runtime.scratch import broadcast_if_small

# IDs may be null or duplicated, so rows are identified by a composite key of ID and text hash.
ROW_KEY = ("doc_id", "text_hash")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any extra columns."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Return the ``select_texts`` columns plus ``text_hash``, which completes the row key."""
    return select_texts(documents, F.xxhash64(text_or_empty()).alias("text_hash"))


def _join_on_row_key(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    join_keys = broadcast_if_small(keys.select(*ROW_KEY)).alias("listed")
    same_id = F.col("document.doc_id").eqNullSafe(F.col("listed.doc_id"))
    same_text = F.xxhash64(text_or_empty()) == F.col("listed.text_hash")
    return documents.alias("document").join(join_keys, same_id & same_text, how)


def anti_join_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose row key is not in the materialized DataFrame ``keys``."""
    return _join_on_row_key(documents, keys, "left_anti")


def semi_join_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose row key is in the materialized DataFrame ``keys``."""
    return _join_on_row_key(documents, keys, "left_semi")
