"""Replay a message archive in broker order, even though its files and rows are unordered.

The first run partitions the topic into consecutive time segments and stages them with its checkpoint. Segment ``n``
then becomes micro-batch ``n`` of a stream, so at most one segment is reprocessed after a failure or stop.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import pairwise
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwind.functions.times import interval_index
from ledgerwind.operators.ordering import RANGE_COLUMN, with_range_id
from ledgerwind.runtime.folders import (
    list_entry_names,
    exists,
    qualify_path,
    make_folder,
    read_text,
    write_text,
)
from ledgerwind.sources.messages import (
    MESSAGE_SCHEMA,
    MESSAGES_PER_BATCH,
    MessageSource,
)
from ledgerwind.storage.batches import VersionFolders
from ledgerwind.streaming.control import start_stream
from ledgerwind.streaming.ordering import OrderedSink, TimeRange
from ledgerwind.streaming.sinks import BatchSink

_SEGMENT = "stretch"


def _find_segment_boundaries(
    interval_counts: Iterable[tuple[int, int]], max_messages: int
) -> Iterator[int]:
    """Yield the last interval of every segment but the final one, given ascending (interval, message count) pairs."""
    segment_size, previous_interval = 0, None
    for interval, count in interval_counts:
        if segment_size and segment_size + count > max_messages:
            yield previous_interval
            segment_size = 0
        segment_size = segment_size + count
        previous_interval = interval


def _note_cuts(
    spark: SparkSession, folder: str, last_intervals: list[int], interval_seconds: int
) -> None:
    """Record the segment boundaries. Each staging attempt does so first, so the latest file matches the staged data."""
    metadata = {"last_intervals": last_intervals, "interval_seconds": interval_seconds}
    write_text(
        spark,
        join(folder, str(len(list_entry_names(spark, folder)))),
        json.dumps(metadata),
    )


def _read_segment_ranges(spark: SparkSession, folder: str) -> list[TimeRange]:
    """Return the time range of each segment, or an empty list if no boundaries were recorded."""
    attempts = list_entry_names(spark, folder)
    if not attempts:
        return []
    metadata = json.loads(read_text(spark, join(folder, max(attempts, key=int))))
    # Messages with a null timestamp sort first, and a boundary directly after them is also null.
    boundaries = [
        None if interval is None else (interval + 1) * metadata["interval_seconds"]
        for interval in metadata["last_intervals"]
    ]
    return [TimeRange(start, end) for start, end in pairwise([None, *boundaries, None])]


class _SegmentSink(BatchSink):
    """Passes the wrapped sink the staged segment matching the batch ID instead of the micro-batch itself."""

    def __init__(self, sink: BatchSink, staging_folder: str, spans: list[TimeRange]):
        self.name = sink.name
        self.folder = sink.folder
        self.interval = sink.interval
        self._sink = sink
        self._staged = staging_folder
        self._spans = spans

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        segment_df = batch_df.sparkSession.read.schema(MESSAGE_SCHEMA).parquet(
            join(self._staged, f"{_SEGMENT}={batch_id}")
        )
        if self._spans and isinstance(self._sink, OrderedSink):
            self._sink.write(segment_df, batch_id, self._spans[batch_id])
        else:
            self._sink.write(segment_df, batch_id)


@dataclass(frozen=True)
class OrderedReplay:
    """A source for jobs that depend on broker order. It replays a snapshot of the archive taken on the first run.

    A micro-batch has at most ``max_messages``, unless they all fall in one interval of ``interval_seconds``.
    ``stop_after`` limits the stream to that many micro-batches; restart without it to finish the replay.

    Replays with the same archive, topic, limits and ``shared_folder`` share one sorted copy in that folder, so all
    see the snapshot taken by the first. Start them sequentially; once started, they can run concurrently.
    """

    archive: MessageSource
    max_messages: int = MESSAGES_PER_BATCH
    stop_after: int | None = None
    interval_seconds: int = 20
    shared_folder: str | None = None

    def _sorted_folder(self, spark: SparkSession, topic: str, checkpoint: str) -> str:
        """Return the sorted copy's folder, pinned on a checkpoint's first run because progress is tracked by segment."""
        pointer_file = join(checkpoint, "ordered-folder")
        default_folder = join(checkpoint, "ordered")
        if (
            self.shared_folder
            and not exists(spark, pointer_file)
            and not exists(spark, default_folder)
        ):
            cache_key = repr(
                (self.archive, topic, self.max_messages, self.interval_seconds)
            )
            shared_path = join(
                self.shared_folder, f"ordered-{sha256(cache_key.encode()).hexdigest()}"
            )
            write_text(spark, pointer_file, qualify_path(spark, shared_path))
        return (
            read_text(spark, pointer_file)
            if exists(spark, pointer_file)
            else default_folder
        )

    def _in_stretches(self, messages_df: DataFrame) -> tuple[DataFrame, list[int]]:
        """Return the messages with their segment IDs, and the intervals after which a new segment starts."""
        bucketed_df = messages_df.withColumn(
            "interval", interval_index(F.col("logged_at"), self.interval_seconds)
        )
        interval_counts = (
            bucketed_df.groupBy("interval")
            .count()
            .orderBy("interval")
            .toLocalIterator()
        )
        boundaries = list(_find_segment_boundaries(interval_counts, self.max_messages))
        segmented_df = with_range_id(bucketed_df, "interval", boundaries)
        # Rebalancing keeps the file count per segment low while still splitting large segments across tasks.
        return (
            segmented_df.select(
                *messages_df.columns, F.col(RANGE_COLUMN).alias(_SEGMENT)
            ).hint("rebalance", _SEGMENT),
            boundaries,
        )

    def start(
        self,
        spark: SparkSession,
        topic: str,
        sink: BatchSink,
        checkpoint: str,
        trigger: str | None = None,
    ) -> StreamingQuery:
        folder = self._sorted_folder(spark, topic, checkpoint)
        staging = VersionFolders(spark, folder, MESSAGE_SCHEMA, [_SEGMENT])
        boundaries_folder = join(folder, "cuts")
        if staging.newest() is None:
            segmented_df, boundaries = self._in_stretches(
                self.archive.read(spark, topic)
            )
            _note_cuts(spark, boundaries_folder, boundaries, self.interval_seconds)
            staging.write(segmented_df, 0)
        num_segments = sum(
            name.startswith(_SEGMENT)
            for name in list_entry_names(spark, staging.path(0))
        )

        # A file stream cannot batch by segment when file counts vary, so stream one marker file per segment instead.
        markers_folder = make_folder(spark, join(checkpoint, "tickets"))
        for segment_id in range(num_segments)[
            len(list_entry_names(spark, markers_folder)) : self.stop_after
        ]:
            write_text(spark, join(markers_folder, str(segment_id)), "next\n")
        markers_df = spark.readStream.load(
            markers_folder, "text", maxFilesPerTrigger=1, maxFileAge="36500d"
        )
        return start_stream(
            markers_df,
            _SegmentSink(
                sink, staging.path(0), _read_segment_ranges(spark, boundaries_folder)
            ),
            checkpoint,
            trigger,
        )
