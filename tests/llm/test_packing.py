import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerwind.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    plan_packing_patterns,
    place_pieces,
)
from ledgerwind.llm.queries import packing_plan
from ledgerwind.runtime.frames import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import assert_same_rows


def reference_pack_lengths(lengths, capacity):
    """Return sorted pack lengths from worst-fit decreasing bin packing (longest piece into the shortest pack)."""
    pack_lengths = []
    for length in sorted(lengths, reverse=True):
        if pack_lengths and min(pack_lengths) + length <= capacity:
            pack_lengths[pack_lengths.index(min(pack_lengths))] += length
        else:
            pack_lengths.append(length)
    return sorted(pack_lengths)


def contiguous_pack_lengths(pieces):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence in sequences.values():
        assert [piece.offset for piece in sequence] == [
            0,
            *accumulate(piece.length for piece in sequence),
        ][:-1]
    return sorted(
        sequence[-1].offset + sequence[-1].length for sequence in sequences.values()
    )


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 16), st.integers(1, 12)))
def test_packing_patterns_match_worst_fit_decreasing(histogram):
    packs = list(Counter(plan_packing_patterns(histogram, 16)).elements())
    assert Counter(length for pack in packs for length in pack) == histogram
    assert sorted(map(sum, packs)) == reference_pack_lengths(
        Counter(histogram).elements(), 16
    )


def test_pattern_count_is_bounded_for_large_corpus():
    patterns = plan_packing_patterns(
        {length: 10**9 // length for length in range(1, 1025)}, 1024
    )
    assert len(patterns) <= 2 * 1024


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_piece_lengths(length):
    with pytest.raises(ValueError, match="1 to 16 tokens"):
        plan_packing_patterns({length: 1, 3: 1}, 16)


def test_packs_every_token_once_with_low_padding(
    spark, corpus_dir, sample_rows, library_ids
):
    rows = [*sample_rows, *EDGE_CASE_ROWS]
    expected = []
    for doc_id, text in rows:
        token_ids = np.array([*library_ids(text), 0], "<u4")
        chunks = {
            start: token_ids[start : start + 1024]
            for start in range(0, len(token_ids), 1024)
        }
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(token_ids))
            for start, chunk in chunks.items()
        ]
    pieces = packing_plan(spark, corpus_dir(rows)).collect()
    assert_same_rows([piece[:5] for piece in pieces], expected)
    pack_lengths = contiguous_pack_lengths(pieces)
    assert (
        pack_lengths == reference_pack_lengths([piece.length for piece in pieces], 1024)
        and np.mean(pack_lengths) > 0.99 * 1024
    )


def test_skewed_piece_length_is_distributed_across_partitions(spark):
    pieces_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "0L AS start", "if(id % 10 = 0, 1 + id % 7, 5) AS length"
    )
    placed_df = place_pieces(
        pieces_df.withColumn("offset", F.lit("clash")), 16
    ).withColumn("task", F.spark_partition_id())
    rows = placed_df.collect()
    assert (
        sorted(row.doc_id for row in rows) == list(range(20_000))
        and max(contiguous_pack_lengths(rows)) <= 16
    )
    assert max(Counter(row.task for row in rows).values()) < 0.6 * len(rows)


@pytest.mark.parametrize("doc_id", ["NULL", "7"])
def test_skewed_doc_id_is_distributed_across_partitions(spark, doc_id):
    pieces_df = spark.range(20_000).selectExpr(
        f"if(id % 10 = 0, id, {doc_id}) AS doc_id", "0L AS start", "5L AS length"
    )
    rows = (
        place_pieces(pieces_df, 16).withColumn("task", F.spark_partition_id()).collect()
    )
    assert_same_rows([row[:3] for row in rows], pieces_df)
    assert max(contiguous_pack_lengths(rows)) <= 16
    assert max(Counter(row.task for row in rows).values()) < 0.6 * len(rows)


def test_packing_is_independent_of_input_partitioning(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0L AS start", "1 + id % 7 AS length", "'own' AS _metadata"
    )
    assert_same_rows(
        place_pieces(pieces_df.coalesce(1), 16),
        place_pieces(pieces_df.repartition(40), 16),
    )


def test_sequences_concatenate_pieces_and_pad_unless_length_is_power_of_two(spark):
    token_ids_by_doc = {
        1: range(100, 121),
        2: range(200, 214),
        3: range(300, 303),
        4: [],
    }
    rows = [
        *(
            (doc_id, np.array(ids, "<u4").tobytes())
            for doc_id, ids in token_ids_by_doc.items()
        ),
        (5, None),
    ]
    placed_df = place_pieces(
        split_into_pieces(
            create_small_dataframe(spark, rows, "doc_id long, ids binary"), 16
        ),
        16,
    )
    actual = [
        (np.frombuffer(row.ids, "<u4").tolist(), *row[2:])
        for row in assemble_sequences(placed_df, 16, 9).collect()
    ]
    expected = [
        ([*range(100, 116)], 16, [1], [0]),
        ([*range(200, 214), 9, 9], 14, [2], [0]),
        ([*range(116, 121), 300, 301, 302], 8, [1, 3], [0, 5]),
    ]
    assert_same_rows(actual, expected)


def test_empty_corpus(spark, corpus_dir):
    assert packing_plan(spark, corpus_dir([])).collect() == []
