"""Feature extraction for the quality classifier: text statistics, hashed words and hashed metadata."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerwind.llm.arrays import expand_ranges
from ledgerwind.llm.documents import select_texts
from ledgerwind.llm.factorisation import SparseRows
from ledgerwind.llm.words import Words, category_table, code_points

_CHARACTER_SHARES = (
    "symbols",
    "small letters",
    "capitals",
    "digits",
    "spaces",
    "line breaks",
    "punctuation",
)
STATISTICS = (
    *_CHARACTER_SHARES,
    "log words",
    "log word length",
    "distinct words",
    "top word",
    "stutter",
    "distinct lines",
)


@cache
def _character_classes() -> np.ndarray:
    """Return a lookup table from code point to character class, as an index into ``_CHARACTER_SHARES``."""
    category_masks = [
        category_table("Lu"),
        category_table("L", "M"),
        category_table("N"),
        category_table("Z"),
    ]
    classes = np.select(category_masks, [2, 1, 3, 4]).astype(np.uint8)
    for class_index, characters in ((4, "\t\r"), (5, "\n"), (6, ".,;:!?'\"()-")):
        classes[code_points(characters)] = class_index
    return classes


def _compute_statistics(texts: Sequence[str], words: Words) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text. Empty texts produce all zeros."""
    stats = np.zeros((len(texts), len(STATISTICS)))
    for row, text, start, end in zip(
        stats, texts, words.bounds, words.bounds[1:], strict=False
    ):
        classes = _character_classes().take(code_points(text), mode="clip")
        row[: len(_CHARACTER_SHARES)] = np.bincount(
            classes, minlength=len(_CHARACTER_SHARES)
        ) / max(1, len(text))
        if word_count := end - start:
            hashes = words.hashes[start:end]
            lines = list(filter(str.strip, text.split("\n")))
            _, term_counts = np.unique(hashes, return_counts=True)
            row[len(_CHARACTER_SHARES) :] = (
                np.log1p(word_count),
                np.log1p(words.lengths[start:end].sum() / word_count),
                len(term_counts) / word_count,
                (term_counts.max() - 1) / word_count,
                np.count_nonzero(hashes[1:] == hashes[:-1]) / word_count,
                len(set(lines)) / len(lines),
            )
    return stats


@dataclass(frozen=True)
class FeatureSpace:
    """Feature vector layout: statistics, ``2 ** word_bits`` word buckets, then ``2 ** metadata_bits`` metadata buckets.

    ``metadata`` lists the document columns to hash as categorical features. Numeric columns are binned on a log2
    scale, other columns are hashed by value, and null is its own category.
    """

    metadata: tuple[str, ...] = ()
    word_bits: int = 14
    metadata_bits: int = 10

    @property
    def size(self) -> int:
        return len(STATISTICS) + (1 << self.word_bits) + (1 << self.metadata_bits)

    def inputs(self, documents: DataFrame) -> DataFrame:
        """Select ``doc_id``, ``text`` and the hash buckets of the ``metadata`` columns."""

        def hash_to_bucket(column_name: str) -> Column:
            value = F.col(column_name)
            if isinstance(documents.schema[column_name].dataType, NumericType):
                value = F.rint(F.log2(F.abs(value.cast("double")) + 1))
            return F.pmod(
                F.xxhash64(F.lit(column_name), value.cast("string")),
                F.lit(1 << self.metadata_bits),
            )

        return select_texts(
            documents,
            F.array(*map(hash_to_bucket, self.metadata))
            .cast("array<long>")
            .alias("metadata"),
        )

    def rows(self, batch: pa.RecordBatch) -> SparseRows:
        """Build sparse feature vectors for a batch of inputs. Each text's word features have unit L2 norm."""
        texts = batch["text"].to_pylist()
        words = Words(texts)
        row_offsets = np.arange(len(texts) + 1) * self.size
        n_words = np.diff(words.bounds)
        word_buckets = len(STATISTICS) + (words.hashes >> 64 - self.word_bits).astype(
            np.int64
        )
        word_indices, term_counts = np.unique(
            np.repeat(row_offsets[:-1], n_words) + word_buckets, return_counts=True
        )

        metadata_buckets = (
            batch["metadata"]
            .flatten()
            .to_numpy()
            .reshape(len(texts), len(self.metadata))
        )
        metadata_indices = (
            row_offsets[:-1, None]
            + len(STATISTICS)
            + (1 << self.word_bits)
            + metadata_buckets
        )
        flat_indices = np.concatenate(
            [
                row_offsets[:-1, None] + np.arange(len(STATISTICS)),
                word_indices,
                metadata_indices,
            ],
            axis=None,
        )
        word_values = np.sqrt(term_counts / n_words[word_indices // self.size])
        feature_values = np.concatenate(
            [
                _compute_statistics(texts, words),
                word_values,
                np.ones(metadata_buckets.size),
            ],
            axis=None,
        )
        order = np.argsort(flat_indices, kind="stable")
        flat_indices = flat_indices[order]
        return SparseRows(
            np.searchsorted(flat_indices, row_offsets),
            (flat_indices % self.size).astype(np.int32),
            feature_values[order].astype(np.float32),
        )


def statistic_indices(rows: SparseRows) -> np.ndarray:
    """Return the indices of the statistics in ``rows.values``, with one row per document."""
    return expand_ranges(rows.bounds[:-1], rows.bounds[:-1] + len(STATISTICS))[
        1
    ].reshape(-1, len(STATISTICS))
