"""Sequence packing that reduces padding using shortest-pack-first histogram packing (SPFHP).

Documents are split into pieces that fit in a training sequence. The packing plan is built only from the histogram
of piece lengths, so its size is independent of corpus size (Krell, Kosec, Perez and Fitzgibbon, 2021). Each piece
is then assigned to a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwind.llm.expressions import let
from ledgerwind.llm.tokens import ID_TYPE
from ledgerwind.runtime.frames import create_small_dataframe
from ledgerwind.runtime.scratch import broadcast_if_small, materialize
from ledgerwind.runtime.tasks import estimate_shuffle_partitions

SEQUENCE_TOKENS = 1024

_SLOT_SCHEMA = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"
_RANK_GROUPS_PER_TASK = 4
# Random variation alone should not put a salt bucket this many rows above twice its target size.
_SALT_MARGIN_ROWS = 100


def split_into_pieces(
    tokenized: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Split each row's ``ids`` into pieces of ``capacity`` tokens plus any remainder. Documents that fit stay whole.

    Each piece has ``doc_id``, its ``start`` offset in the document, ``length``, ``doc_tokens`` and its own ``ids``.
    Rows with null or empty ``ids`` produce no pieces.
    """
    bytes_per_id = ID_TYPE.itemsize

    def build_pieces(ids: Column) -> Column:
        doc_tokens = (F.octet_length(ids) / bytes_per_id).cast("long")
        return F.transform(
            F.when(
                doc_tokens > 0, F.sequence(F.lit(0), doc_tokens - 1, F.lit(capacity))
            ),
            lambda start: F.struct(
                start.alias("start"),
                F.least(doc_tokens - start, F.lit(capacity)).alias("length"),
                doc_tokens.alias("doc_tokens"),
                F.substring(
                    ids,
                    (start * bytes_per_id + 1).cast("int"),
                    F.lit(capacity * bytes_per_id),
                ).alias("ids"),
            ),
        )

    return tokenized.select("doc_id", F.inline(let(F.col("ids"), build_pieces)))


def plan_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> dict[tuple[int, ...], int]:
    """Return the number of sequences to build for each pattern of piece lengths.

    Lengths are processed in descending order and added to the shortest existing packs. New packs are opened only for
    pieces that fit in none, and hold as many of that length as possible. Each length adds at most two patterns.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    pack_heap: list[tuple[int, tuple[int, ...], int]] = []

    def push_pattern(pattern: tuple[int, ...], count: int) -> None:
        if pattern and count:
            heapq.heappush(pack_heap, (sum(pattern), pattern, count))

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and pack_heap and pack_heap[0][0] + length <= capacity:
            _, pattern, count = heapq.heappop(pack_heap)
            num_placed = min(count, remaining)
            push_pattern((*pattern, length), num_placed)
            push_pattern(pattern, count - num_placed)
            remaining -= num_placed
        num_full_packs, remainder = divmod(remaining, capacity // length)
        push_pattern((length,) * (capacity // length), num_full_packs)
        push_pattern((length,) * remainder, 1)

    patterns = Counter()
    for _, pattern, count in pack_heap:
        patterns[pattern] += count
    return dict(sorted(patterns.items(), reverse=True))


def _slots(patterns: Mapping[tuple[int, ...], int]) -> Iterator[tuple[int, ...]]:
    """Yield one row per pattern and distinct length, mapping a range of piece ranks to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for pattern, count in patterns.items():
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            yield length, next_rank[length], next_rank[
                length
            ] + count * per_sequence, per_sequence, sequence_id, offset
            next_rank[length] += count * per_sequence
            offset += length * per_sequence
        sequence_id += count


def _salt_pieces(
    materialized_pieces: DataFrame, histogram: Mapping[int, int], num_partitions: int
) -> DataFrame:
    """Add a ``salt`` that splits the pieces of each length into buckets of bounded size.

    Buckets are contiguous ranges of ``order``, a hash of id and start, so ranks are independent of partition count.
    Buckets skewed by null or duplicate ids are split further by a hash of file name and row index.
    """
    rows_per_bucket = 1 + sum(histogram.values()) // (
        _RANK_GROUPS_PER_TASK * num_partitions
    )
    bucket_counts = [
        (length, -(-count // rows_per_bucket)) for length, count in histogram.items()
    ]
    buckets_per_length = F.broadcast(
        create_small_dataframe(
            materialized_pieces.sparkSession, bucket_counts, "length long, groups long"
        )
    )
    file_metadata = materialized_pieces.metadataColumn("_metadata")
    keyed = materialized_pieces.select(
        "length",
        F.xxhash64("doc_id", "start").alias("order"),
        F.xxhash64(file_metadata.file_name, file_metadata.row_index).alias("place"),
        F.struct("*").alias("piece"),
    )
    hash_fraction = F.shiftright("order", 32) / 2.0**32 + 0.5
    salted = keyed.join(buckets_per_length, "length").withColumn(
        "salt", F.floor(hash_fraction * F.col("groups"))
    )
    split_counts = salted.groupBy("length", "salt").agg(
        F.ceil(F.count("*") / (2 * rows_per_bucket + _SALT_MARGIN_ROWS)).alias("parts")
    )
    skewed_buckets = broadcast_if_small(
        materialize(split_counts.where(F.col("parts") > 1))
    )
    salt = F.col("salt") + F.col("groups") * F.coalesce(
        F.pmod("place", "parts"), F.lit(0)
    )
    return salted.join(skewed_buckets, ["length", "salt"], "left").select(
        "length", salt.alias("salt"), "order", "piece"
    )


def _rank_within_length(
    materialized_pieces: DataFrame, histogram: Mapping[int, int]
) -> DataFrame:
    """Assign zero-based ranks within each length. Frequent lengths are salted and ranked per bucket to avoid skew."""
    num_partitions = estimate_shuffle_partitions(materialized_pieces)
    salted = _salt_pieces(materialized_pieces, histogram, num_partitions)
    cumulative_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    bucket_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .withColumn("earlier", cumulative_count - F.col("count"))
    )
    rank_in_bucket = (
        F.row_number().over(
            Window.partitionBy("length", "salt").orderBy("order", "piece")
        )
        - 1
    )
    return (
        salted.repartition(num_partitions, "length", "salt")
        .withColumn("in_group", rank_in_bucket)
        .join(
            broadcast_if_small(materialize(bucket_offsets.drop("count"))),
            ["length", "salt"],
        )
        .select("length", "piece", (F.col("earlier") + F.col("in_group")).alias("rank"))
    )


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, both zero-based and without gaps.

    Requires ``doc_id``, ``start`` and ``length``. Other columns go through one shuffle, so drop ``ids`` if only the
    plan is needed. Pieces with null or duplicate document ids are packed normally, exactly once each.
    With unique document ids, the result is deterministic across clusters.
    """
    materialized_pieces = materialize(pieces.drop("sequence_id", "offset"))
    # A valid histogram has at most `capacity` rows, so collecting one extra is enough to fail validation.
    histogram = dict(materialized_pieces.groupBy("length").count().take(capacity + 1))
    slots = create_small_dataframe(
        pieces.sparkSession,
        _slots(plan_packing_patterns(histogram, capacity)),
        _SLOT_SCHEMA,
    )
    candidate_slots = _rank_within_length(materialized_pieces, histogram).join(
        broadcast_if_small(slots), "length"
    )
    rank_in_slot = F.col("rank") - F.col("first_rank")
    return candidate_slots.where(
        (rank_in_slot >= 0) & (F.col("rank") < F.col("end_rank"))
    ).select(
        "piece.*",
        (
            F.col("first_sequence")
            + F.call_function("div", rank_in_slot, F.col("per_sequence"))
        ).alias("sequence_id"),
        (
            F.col("first_offset")
            + rank_in_slot % F.col("per_sequence") * F.col("length")
        ).alias("offset"),
    )


def assemble_sequences(
    placed_pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``ids``, the unpadded ``n_tokens``, and its pieces' ``doc_ids`` and ``offsets``.

    A sequence is padded to ``capacity``, unless its length is a power of two and so fits a smaller batch shape.
    """
    sequences = placed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
    )
    ids = F.aggregate("pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece.ids))
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    padded_ids = F.rpad(
        ids,
        padded_length * ID_TYPE.itemsize,
        F.lit(pad_id.to_bytes(ID_TYPE.itemsize, "little")),
    )
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
