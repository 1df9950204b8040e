"""Detect benchmark items in documents to keep evaluation data out of the training set.

A window is a sequence of document words with the same length as a benchmark item. Windows and items get a SimHash
fingerprint of their word shingles, weighted by character count so that short, common words contribute less.
Multi-index hashing finds every item within a Hamming radius of a window, and exact shingle similarity verifies
each candidate.

Windows start at every word. Those with too little benchmark overlap to pass the exact check are pruned before
fingerprinting, which avoids nearly all the work without changing the results.

The benchmark is broadcast in blocks of bounded size. Each block requires one scan of the documents and no shuffle.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwind.llm.arrays import (
    covered,
    find_equal_pairs,
    expand_ranges,
    from_bits,
    prefix_sums,
    to_bits,
)
from ledgerwind.llm.documents import (
    ROW_KEY,
    select_keyed_texts,
    text_or_empty,
    anti_join_keys,
)
from ledgerwind.llm.hamming_index import HammingIndex
from ledgerwind.llm.words import Words
from ledgerwind.llm.workers import map_texts, slice_batches
from ledgerwind.runtime.scratch import materialize

_MATCHES_SCHEMA = "matches array<struct<item_id: long, first_word: long, n_words: long, similarity: double>>"
# Index overhead per item in addition to its text, measured in characters.
_ITEM_OVERHEAD = 50
_WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching document windows to benchmark items.

    Similarity is the weight of the shared shingles divided by the mean weight of both sides. An item shorter than a
    shingle is treated as a single shingle. Verbatim copies are always found, regardless of case and punctuation.
    Fingerprints of texts with 0.8 similarity differ by about 13 bits, and rarely by more than 17.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 17
    blocks: int = 6
    benchmark_block_chars: int = 32_000_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_similarity <= 1
            or self.shingle_words < 1
            or self.radius < 0
            or not 1 <= self.blocks <= 64
        ):
            raise ValueError(f"cannot match with {self}")

    def width(self, size: int) -> int:
        """Return the number of words per shingle for a window of ``size`` words."""
        return min(self.shingle_words, size)


def window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, span: int
) -> np.ndarray:
    """Compute the weighted SimHash of each window of ``span`` shingles. ``starts`` must be in ascending order."""
    positions = covered(starts, span)
    bit_sums = prefix_sums(
        (2 * to_bits(hashes[positions]).view(np.int8) - 1) * weights[positions, None]
    )
    offsets = np.searchsorted(positions, starts)
    return from_bits(bit_sums[offsets + span] > bit_sums[offsets])


def shingle_similarity(left: Sequence[str], right: Sequence[str], width: int) -> float:
    """Compute the weighted Dice coefficient of two word lists' shingle multisets, comparing words, not hashes."""

    def total_weight(shingles: Counter) -> int:
        return sum(
            count * sum(map(len, shingle)) for shingle, count in shingles.items()
        )

    left_counts, right_counts = (
        Counter(tuple(words[i : i + width]) for i in range(len(words) - width + 1))
        for words in (left, right)
    )
    return (
        2
        * total_weight(left_counts & right_counts)
        / (total_weight(left_counts) + total_weight(right_counts))
    )


class _ShingleSizeIndex:
    """Inverted index from benchmark shingle hashes to the word counts of the items containing them."""

    def __init__(self, by_size: dict[int, np.ndarray]) -> None:
        hashes = np.concatenate(list(by_size.values()))
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._sizes = np.repeat(
            np.array(list(by_size), np.int32),
            [len(group) for group in by_size.values()],
        )[order]
        # A sparse bitmap of hash prefixes rules out most lookups without a search.
        bits = max(20, len(hashes).bit_length() + 3)
        self._shift = 64 - bits
        self._present = np.zeros(1 << bits, bool)
        self._present[hashes >> self._shift] = True

    def positions(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each item size with the positions of the hashes that occur in items of that size."""
        candidates = np.flatnonzero(self._present[hashes >> self._shift])
        query_idx, stored_idx = find_equal_pairs(hashes[candidates], self._hashes)
        sizes = self._sizes[stored_idx]
        for size in np.unique(sizes).tolist():
            yield size, candidates[query_idx[sizes == size]]


class BenchmarkIndex:
    """A block of benchmark items, indexed by word count and fingerprint."""

    def __init__(
        self, items: Sequence[tuple[int | None, str]], matching: MatchConfig
    ) -> None:
        self._items, self._matching = items, matching
        item_indices = defaultdict(list)
        fingerprints = defaultdict(list)
        shingles = defaultdict(list)
        table = pa.record_batch(
            {
                "text": pa.array([text for _, text in items], pa.string()),
                "at": range(len(items)),
            }
        )
        for batch in slice_batches([table], "text"):
            words = Words(batch["text"].to_pylist())
            sizes = np.diff(words.bounds)
            shingles_by_width = {
                width: words.shingles(width)
                for width in range(1, matching.shingle_words + 1)
            }
            for size in np.unique(sizes[sizes > 0]).tolist():
                hashes, weights = shingles_by_width[matching.width(size)]
                starts = words.bounds[:-1][sizes == size]
                span = size - matching.width(size) + 1
                item_indices[size].append(batch["at"].to_numpy()[sizes == size])
                fingerprints[size].append(
                    window_fingerprints(hashes, weights, starts, span)
                )
                shingles[size].append(hashes[expand_ranges(starts, starts + span)[1]])

        self._numbers = {
            size: np.concatenate(parts) for size, parts in item_indices.items()
        }
        self._indexes = {
            size: HammingIndex(np.concatenate(parts), matching.radius, matching.blocks)
            for size, parts in fingerprints.items()
        }
        unique_shingles = defaultdict(dict)
        for size, parts in shingles.items():
            unique_shingles[matching.width(size)][size] = np.unique(
                np.concatenate(parts)
            )
        self._shingle_sizes = {
            width: _ShingleSizeIndex(by_size)
            for width, by_size in unique_shingles.items()
        }

    def _viable_windows(
        self,
        words: Words,
        weight_sums: np.ndarray,
        hits: np.ndarray,
        size: int,
        span: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and similarity upper bounds of windows that could reach ``min_similarity``."""
        starts = covered(hits - span + 1, span)
        starts = starts[starts >= 0]
        starts = starts[starts + size <= words.bounds[words.owners(starts) + 1]]
        hit_sums = prefix_sums(weight_sums[hits + 1] - weight_sums[hits])
        overlap = (
            hit_sums[np.searchsorted(hits, starts + span)]
            - hit_sums[np.searchsorted(hits, starts)]
        )
        upper_bounds = (
            2 * overlap / (overlap + weight_sums[starts + span] - weight_sums[starts])
        )
        is_viable = upper_bounds >= self._matching.min_similarity
        return starts[is_viable], upper_bounds[is_viable]

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int, float]]:
        """Yield (start, size, item index, similarity upper bound) for window-item pairs within the Hamming radius.

        Within each batch, candidates are ordered by descending upper bound.
        """
        for width, size_index in self._shingle_sizes.items():
            hashes, weights = words.shingles(width)
            weight_sums = prefix_sums(weights)
            for size, hits in size_index.positions(hashes):
                span = size - width + 1
                starts, upper_bounds = self._viable_windows(
                    words, weight_sums, hits, size, span
                )
                for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
                    fingerprints = window_fingerprints(
                        hashes,
                        weights,
                        starts[offset : offset + _WINDOW_BATCH_SIZE],
                        span,
                    )
                    windows, stored_idx = self._indexes[size].search(fingerprints)
                    windows = offset + windows
                    item_indices = self._numbers[size][stored_idx]
                    for i in np.argsort(-upper_bounds[windows], kind="stable"):
                        yield int(starts[windows[i]]), size, int(
                            item_indices[i]
                        ), upper_bounds[windows[i]]

    def matches(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[int, int | None, int, int, float]]:
        """Yield the best match per text and item as (text index, item ID, word offset, word count, similarity)."""
        words, best_matches = Words(texts), {}
        for start, size, item_idx, upper_bound in self._candidates(words):
            key = int(words.owners(start)), item_idx, size
            best_score = best_matches.get(key, (self._matching.min_similarity, -np.inf))
            if (upper_bound, -start) > best_score:
                item_words = Words([self._items[item_idx][1]]).spelled(0, size)
                similarity = shingle_similarity(
                    words.spelled(start, size), item_words, self._matching.width(size)
                )
                if (similarity, -start) > best_score:
                    best_matches[key] = similarity, -start
        for (text_idx, item_idx, size), (
            similarity,
            negated_start,
        ) in best_matches.items():
            yield text_idx, self._items[item_idx][0], -negated_start - int(
                words.bounds[text_idx]
            ), size, similarity


def _iter_item_blocks(
    benchmark: DataFrame, max_chars: int
) -> Iterator[list[tuple[int | None, str]]]:
    """Yield deduplicated items in blocks of at most ``max_chars``. An oversized item gets its own block."""
    block, block_chars = [], 0
    for item_id, text in (
        benchmark.select(F.col("item_id").cast("long"), text_or_empty())
        .distinct()
        .toLocalIterator()
    ):
        item_chars = len(text) + _ITEM_OVERHEAD
        if block and block_chars + item_chars > max_chars:
            yield block
            block, block_chars = [], 0
        block.append((item_id, text))
        block_chars += item_chars
    yield block


def _scan_block(documents: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return each document's row key and its ``matches`` against one benchmark block."""
    broadcast_index = documents.sparkSession.sparkContext.broadcast(index)

    def match_batch(texts: pa.Array) -> list:
        matches_by_text = [[] for _ in range(len(texts))]
        for text_idx, *match in broadcast_index.value.matches(texts.to_pylist()):
            matches_by_text[text_idx].append(tuple(match))
        return [matches_by_text]

    return map_texts(select_keyed_texts(documents), match_batch, _MATCHES_SCHEMA)


def _scan_all_blocks(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> list[DataFrame]:
    blocks = _iter_item_blocks(benchmark, matching.benchmark_block_chars)
    return [_scan_block(documents, BenchmarkIndex(items, matching)) for items in blocks]


def find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (``item_id``, ``text``).

    Each row describes the best window (the earliest on ties) with ``first_word`` (zero-based), ``n_words`` and
    ``similarity``. Items and documents without words never match. Items are deduplicated, and those with a null
    ``item_id`` are kept.
    """
    return reduce(
        DataFrame.union, _scan_all_blocks(documents, benchmark, matching)
    ).select(*ROW_KEY, F.inline("matches"))


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each document's ``contaminated`` flag, matched item count and highest ``similarity`` (0 if no match)."""
    report, *other_scans = _scan_all_blocks(documents, benchmark, matching)
    if other_scans:
        key = F.struct(*ROW_KEY)
        exploded = reduce(DataFrame.union, other_scans).select(
            key.alias("key"), F.explode("matches").alias("match")
        )
        other_matches = exploded.groupBy("key").agg(
            F.collect_set("match").alias("more")
        )
        merged_matches = F.coalesce(F.concat("matches", "more"), "matches")
        report = report.join(
            other_matches, key == other_matches.key, "left"
        ).withColumn("matches", merged_matches)
    return report.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size(F.array_distinct("matches.item_id")).cast("long").alias("n_items"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns. Rows with null or empty text are kept."""
    return anti_join_keys(
        documents,
        materialize(
            find_benchmark_matches(documents, benchmark, matching).select(*ROW_KEY)
        ),
    )
