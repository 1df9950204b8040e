"""Near-duplicate detection by Hamming distance between SimHash fingerprints.

Each distinct fingerprint is mapped to a point whose coordinates are the popcounts of its two-bit segments. Flipping
a bit changes one coordinate by 1, so Manhattan distance between points is a lower bound on Hamming distance.

Points within distance ``r`` differ along at most ``r`` axes. With the axes split into bands, they differ in at most
``r`` bands, and so share a cell in one of the unit grids that omit ``r`` bands. A range join within each cell
generates candidate pairs, which are verified by Hamming distance. There are no false negatives.

Fingerprints are deduplicated before the join. Skewed cells are split into tiles, with tile pairs spread across
tasks, and each task emits only a spanning forest of its edges rather than every pair in a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerwind.llm.arrays import from_bits, to_bits
from ledgerwind.llm.components import connected_components, find_local_components
from ledgerwind.llm.documents import (
    ROW_KEY,
    select_keyed_texts,
    semi_join_keys,
    text_or_empty,
    anti_join_keys,
)
from ledgerwind.llm.workers import map_batches, map_texts
from ledgerwind.runtime.scratch import (
    Materializer,
    broadcast_if_small,
    materialize,
    working_tables,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TILE_POINTS = 2048

_HASH_SEED = 42
_NUM_AXES = 32
_LOW_BIT_OF_EACH_SEGMENT = 0x5555555555555555
# Probability that two random segments have the same popcount: (1/4)^2 + (1/2)^2 + (1/4)^2.
_AXIS_AGREEMENT = 3 / 8
_FALSE_CANDIDATES_PER_CELL = 256


def simhash(text: bytes, shingle_words: int) -> np.uint64:
    """Compute the SimHash of a text: a bit is set if it is set in more than half of the shingle hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms
    a single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), np.uint64
    )
    return from_bits(2 * to_bits(hashes).sum(axis=0, dtype=np.uint32) > len(hashes))[0]


def _fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    def compute_fingerprints(texts: pa.Array) -> list:
        fingerprints = [
            simhash(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return [np.array(fingerprints, np.uint64).view(np.int64)]

    return map_texts(
        select_keyed_texts(documents), compute_fingerprints, "fingerprint long"
    )


def segment_counts(fingerprint: Column) -> Column:
    """Map a fingerprint to its point by replacing each segment with its popcount in unary (00, 01 or 11).

    The Manhattan distance between two points equals the Hamming distance between their encodings.
    """
    low = fingerprint.bitwiseAND(_LOW_BIT_OF_EACH_SEGMENT)
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BIT_OF_EACH_SEGMENT)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def grid_masks(num_points: int, max_distance: int) -> list[int]:
    """Return a signed bitmask of each grid's axes. Larger inputs use more, finer grids, which find the same edges."""
    if not 0 <= max_distance < _NUM_AXES - 1:
        raise ValueError(f"the distance must lie between 0 and {_NUM_AXES - 2} bits")
    num_bands = max_distance + 2
    while (
        num_bands < _NUM_AXES
        and num_points * _AXIS_AGREEMENT ** (_NUM_AXES * (1 - max_distance / num_bands))
        > _FALSE_CANDIDATES_PER_CELL
    ):
        num_bands += 1
    bands = [
        sum(0b11 << 2 * axis for axis in range(first_axis, _NUM_AXES, num_bands))
        for first_axis in range(num_bands)
    ]
    masks = [
        sum(selected_bands)
        for selected_bands in combinations(bands, num_bands - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_tiled_cells(
    fingerprints: DataFrame, max_distance: int, tile_points: int, store: Materializer
) -> DataFrame:
    """Assign each point to one cell per grid. In skewed cells, replicate it to every tile pair containing its tile."""
    masks = grid_masks(fingerprints.count(), max_distance)
    cell_keys = F.array(
        *(F.xxhash64(F.lit(mask), F.col("point").bitwiseAND(mask)) for mask in masks)
    )
    points = fingerprints.select(
        "fingerprint", segment_counts(F.col("fingerprint")).alias("point")
    )
    cell_points = points.withColumn("cell", F.explode(cell_keys))
    tile_counts = cell_points.groupBy("cell").agg(
        F.ceil(F.count("*") / tile_points).alias("tiles")
    )
    skewed_cells = broadcast_if_small(store(tile_counts.where(F.col("tiles") > 1)))

    num_tiles = F.coalesce("tiles", F.lit(1))
    tile_id = F.pmod(F.xxhash64("fingerprint"), num_tiles)
    replicated = cell_points.join(skewed_cells, "cell", "left").withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    tile_pair_key = F.xxhash64(
        "cell", F.least(tile_id, "other"), F.greatest(tile_id, "other")
    )
    return replicated.select(tile_pair_key.alias("cell"), "point", "fingerprint")


def _find_edges_in_cells(rows: np.ndarray, max_distance: int) -> list[np.ndarray]:
    """Return a spanning forest of the near-duplicate edges. Rows must be sorted by cell, then by L1 norm."""
    cells, points, fingerprints = rows.view(np.uint64)
    norms = np.bitwise_count(points).astype(np.int64)
    edges = [np.empty((2, 0), np.uint64)]
    left = np.arange(len(cells))
    offset = 0
    while len(left):
        offset += 1
        left = left[left + offset < len(cells)]
        left = left[
            (cells[left + offset] == cells[left])
            & (norms[left + offset] - norms[left] <= max_distance)
        ]
        candidates = left[
            np.bitwise_count(points[left] ^ points[left + offset]) <= max_distance
        ]
        pairs = fingerprints[np.stack([candidates, candidates + offset])]
        edges.append(pairs[:, np.bitwise_count(pairs[0] ^ pairs[1]) <= max_distance])
    nodes, roots = find_local_components(*np.hstack(edges).astype(np.int64))
    return [nodes[nodes != roots], roots[nodes != roots]]


def _range_join(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[list]:
    pending_rows = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending_rows, [column.to_numpy() for column in batch.columns]]
        )
        complete_cells, pending_rows = np.hsplit(
            rows, [np.searchsorted(rows[0], rows[0, -1])]
        )
        yield _find_edges_in_cells(complete_cells, max_distance)
    yield _find_edges_in_cells(pending_rows, max_distance)


def build_fingerprint_edges(
    fingerprints: DataFrame,
    store: Materializer,
    max_distance: int = MAX_DISTANCE,
    tile_points: int = TILE_POINTS,
) -> DataFrame:
    """Build an edge list with the same connected components as the full set of near-duplicate pairs.

    ``fingerprints`` must be distinct and materialized.
    """
    cells = _assign_tiled_cells(fingerprints, max_distance, tile_points, store)
    sorted_cells = cells.repartition("cell").sortWithinPartitions(
        "cell", F.bit_count("point")
    )
    return map_batches(
        sorted_cells,
        partial(_range_join, max_distance=max_distance),
        "left long, right long",
    )


def _assign_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, with the key of its group's representative in ``keeper``."""
    fingerprinted = materialize(_fingerprints(documents, shingle_words))
    with working_tables(documents.sparkSession) as store:
        sort_key = F.struct(F.col("doc_id").isNull().alias("nameless"), *ROW_KEY)
        distinct_fingerprints = store(
            fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        # Materialize the edges: two Python UDFs in one task would double the Python workers each executor keeps alive.
        components = connected_components(
            store(build_fingerprint_edges(distinct_fingerprints, store, max_distance)),
            store,
        )
        members = store(
            distinct_fingerprints.join(
                components, F.col("fingerprint") == F.col("node"), "left"
            ).select(
                "fingerprint",
                "first",
                F.coalesce("component", "fingerprint").alias("component"),
            )
        )
        representatives = store(
            members.groupBy("component").agg(F.min("first").alias("keeper"))
        )
        # Both sides of these joins are materialized, so AQE can split their skewed partitions.
        groups = materialize(
            members.join(representatives, "component").select("fingerprint", "keeper")
        )
    return fingerprinted.join(groups, "fingerprint")


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's hex ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Texts with no words have a zero fingerprint and are matched normally. ``component_id`` is null if every id in
    the component is null.
    """
    return _assign_representatives(documents, shingle_words, max_distance).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("keeper.doc_id").alias("component_id"),
    )


def _deduplicate_by_row_key(documents: DataFrame) -> DataFrame:
    """Keep one row per id and text. Spark also applies the window group limit before the shuffle."""
    window = Window.partitionBy("doc_id", F.xxhash64(text_or_empty())).orderBy(
        F.xxhash64(F.to_json(F.struct("*")))
    )
    ranked = documents.select(
        F.struct("*").alias("row"), F.row_number().over(window).alias("rank")
    )
    return ranked.where(F.col("rank") == 1).select("row.*")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest id (nulls last). Preserves all columns."""
    assignments = _assign_representatives(documents, shingle_words, max_distance)
    is_representative = F.col("doc_id").eqNullSafe(F.col("keeper.doc_id")) & (
        F.col("text_hash") == F.col("keeper.text_hash")
    )
    key_counts = (
        materialize(assignments.select(*ROW_KEY, is_representative.alias("stays")))
        .groupBy(*ROW_KEY, "stays")
        .count()
    )
    duplicate_keys = materialize(
        key_counts.where(~F.col("stays") | (F.col("count") > 1))
    )
    unique_docs = anti_join_keys(documents, duplicate_keys)
    repeated_representatives = duplicate_keys.where("stays")
    return (
        unique_docs
        if repeated_representatives.isEmpty()
        else unique_docs.union(
            _deduplicate_by_row_key(semi_join_keys(documents, repeated_representatives))
        )
    )
