"""Reorder an approximately ordered stream for jobs that depend on broker order.

Topic partitions advance at different rates, so each message is buffered until every active partition has passed it
by the configured lag, or until the stream has caught up. Messages that arrive even later are still processed, but
cannot change output that is already written. They are recorded in a separate table and a warning is logged.
"""

from __future__ import annotations

import logging
import time
from abc import abstractmethod
from concurrent.futures import Future, wait
from datetime import datetime, timedelta
from posixpath import join
from threading import RLock, Thread
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwind.functions.times import timestamp_ntz_literal, to_utc_timestamp_ntz
from ledgerwind.runtime.frames import create_small_dataframe
from ledgerwind.runtime.scratch import reused
from ledgerwind.sources.messages import MESSAGE_SCHEMA
from ledgerwind.storage.batches import (
    VersionFolders,
    batch_writer,
    has_batch,
    read_batches,
)
from ledgerwind.streaming.control import CATCH_UP, start_stream
from ledgerwind.streaming.sinks import BatchSink

logger = logging.getLogger(__name__)

LAG_SECONDS = 60

# A partition absent from this many consecutive micro-batches is considered idle and no longer blocks the others.
_IDLE_BATCHES = 3
_POLL_SECONDS = 1
_PROGRESS_SCHEMA = "settled timestamp_ntz, partitions array<struct<partition_no: int, reached: timestamp_ntz, seen_in: bigint>>"
_LATE_SCHEMA = "message_id bigint, logged_at timestamp_ntz, overtaken_by bigint"


class TimeRange(NamedTuple):
    """The time range covered exclusively by one step, in epoch seconds.

    Earlier steps contain only messages before ``start``, and later steps only messages at or after ``end``. The
    first step has no start, and the last has no end.
    """

    start: int | None
    end: int | None


class OrderedSink(BatchSink):
    """An order-sensitive sink for one topic's raw messages. Messages within a step may be in any order."""

    @abstractmethod
    def handle(
        self,
        messages_df: DataFrame,
        step: int,
        settled: datetime | None,
        span: TimeRange | None = None,
    ) -> DataFrame:
        """Process the next messages. Steps increase, and ``settled`` is the watermark: no earlier message is expected.

        ``span`` is provided either for every step of a stream or for none.

        Returns the ``message_id`` and ``logged_at`` of messages that should have preceded one that has already
        affected the output, with that message's ID as ``overtaken_by``.
        """

    def write(
        self, batch_df: DataFrame, batch_id: int, span: TimeRange | None = None
    ) -> None:
        """Process a micro-batch directly. Micro-batches must already arrive in broker order."""
        if span:
            settled = (
                None
                if span.start is None
                else datetime(1970, 1, 1) + timedelta(seconds=span.start)
            )
        else:
            settled = batch_df.agg(F.min("logged_at")).first()[0]
        self.handle(batch_df, batch_id, settled, span)


def _non_future_timestamp() -> Column:
    """Return ``logged_at``, or null if it is in the future, which reflects clock skew rather than partition progress."""
    return F.when(
        F.col("logged_at") <= to_utc_timestamp_ntz(F.current_timestamp()),
        F.col("logged_at"),
    )


class _ReorderBufferSink(BatchSink):
    """Buffers messages for an ordered sink. Micro-batch ``n`` is step ``2n``, and a flush after it is step ``2n + 1``.

    Each step persists its buffer first, so that a retry releases the same messages, and commits its progress last.
    """

    def __init__(
        self, spark: SparkSession, sink: OrderedSink, checkpoint: str, lag: float
    ):
        self.name = sink.name
        self.folder = sink.folder
        self.interval = sink.interval
        self._spark = spark
        self._sink = sink
        self._lag = lag
        self._late_folder = join(checkpoint, "late")
        self._held = VersionFolders(spark, join(checkpoint, "held"), MESSAGE_SCHEMA)
        self._progress = VersionFolders(
            spark, join(checkpoint, "progress"), _PROGRESS_SCHEMA
        )
        self._finished_step = self._progress.newest()
        self._last_arrival = time.monotonic()
        self._turn = RLock()

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._turn:
            if self._finished_step is None or self._finished_step < 2 * batch_id:
                if self._held.newest(before=2 * batch_id) != self._finished_step:
                    # A previous run failed partway through a flush.
                    self.flush()
                with reused(batch_df) as messages_df:
                    self._advance(messages_df, batch_id)
            self._last_arrival = time.monotonic()

    def is_quiet(self) -> bool:
        return time.monotonic() - self._last_arrival >= self._lag

    def flush(self) -> None:
        """Release all buffered messages."""
        with self._turn:
            if self._finished_step is not None and self._finished_step % 2 == 0:
                step = self._finished_step + 1
                buffered_df, (settled, partitions) = self._held.latest(
                    before=step
                ), self._progress_before(step)
                self._held.write(buffered_df.limit(0), step)
                self._release(buffered_df, step, None, settled)
                self._finish(step, settled, partitions)

    def _progress_before(self, step: int) -> tuple[datetime | None, list[tuple]]:
        return self._progress.latest(before=step).first() or (None, [])

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        step = 2 * batch_id
        previous_watermark, previous_progress = self._progress_before(step)
        # Collects only one row per topic partition.
        batch_progress = (
            batch_df.groupBy("partition_no")
            .agg(F.max(_non_future_timestamp()), F.lit(batch_id))
            .collect()
        )
        progress_by_partition = {
            row[0]: tuple(row)
            for row in [*previous_progress, *batch_progress]
            if row[1]
        }
        active_partitions = [
            row
            for row in progress_by_partition.values()
            if batch_id - row[2] < _IDLE_BATCHES
        ]
        min_partition_time = min(
            (partition_time for _, partition_time, _ in active_partitions), default=None
        )
        is_releasable = F.col("logged_at") < timestamp_ntz_literal(
            min_partition_time
        ) - timedelta(seconds=self._lag)

        pending_df = batch_df.unionByName(self._held.latest(before=step))
        self._held.write(pending_df.where(~is_releasable.eqNullSafe(True)), step)
        min_buffered_time = self._held.read([step]).agg(F.min("logged_at")).first()[0]
        released_df = (
            pending_df.where(
                F.col("logged_at") < timestamp_ntz_literal(min_buffered_time)
            )
            if min_buffered_time
            else pending_df
        )
        settled = released_df.agg(F.min(_non_future_timestamp())).first()[0]
        self._release(released_df, step, settled, previous_watermark)
        self._finish(
            step,
            max(filter(None, (settled, previous_watermark)), default=None),
            active_partitions,
        )

    def _release(
        self,
        messages_df: DataFrame,
        step: int,
        settled: datetime | None,
        previous_watermark: datetime | None,
    ) -> None:
        if messages_df.isEmpty():
            return
        out_of_order_df = self._sink.handle(messages_df, step, settled)
        late_df = messages_df.where(
            F.col("logged_at") < timestamp_ntz_literal(previous_watermark)
        ).select("message_id", "logged_at")
        batch_writer(
            late_df.join(out_of_order_df, late_df.columns, "full"), step
        ).parquet(self._late_folder)
        if has_batch(self._spark, self._late_folder, step):
            logger.warning(
                "messages came too late to be put in order; they are listed in %s",
                self._late_folder,
            )

    def _finish(
        self, step: int, settled: datetime | None, partitions: list[tuple]
    ) -> None:
        self._progress.write(
            create_small_dataframe(
                self._spark, [(settled, partitions)], _PROGRESS_SCHEMA
            ),
            step,
        )
        self._finished_step = step
        for versions in (self._held, self._progress):
            versions.discard_before(step)


class _FlushingQuery(StreamingQuery):
    """A streaming query that flushes its sink when the topic is idle and at the end of a catch-up run."""

    def __init__(
        self, query: StreamingQuery, sink: _ReorderBufferSink, flush_at_end: bool
    ):
        super().__init__(query._jsq)
        self._sink = sink
        self._flush_at_end = flush_at_end
        self._outcome = Future()
        Thread(target=self._watch, args=(query,), daemon=True).start()

    def _watch(self, query: StreamingQuery) -> None:
        try:
            while not query.awaitTermination(_POLL_SECONDS):
                if (
                    self._sink.is_quiet()
                    and query.lastProgress
                    and not query.status["isDataAvailable"]
                ):
                    self._sink.flush()
            if self._flush_at_end:
                self._sink.flush()
            self._outcome.set_result(None)
        except Exception as error:
            self._outcome.set_exception(error)
            query.stop()

    def awaitTermination(self, timeout: float | None = None) -> bool | None:
        terminated = bool(wait([self._outcome], timeout).done)
        if terminated:
            self._outcome.result()
        return None if timeout is None else terminated

    def processAllAvailable(self) -> None:
        super().processAllAvailable()
        self._sink.flush()

    def stop(self) -> None:
        """Stop without flushing. Buffered messages remain in the checkpoint for the next run."""
        self._flush_at_end = False
        super().stop()
        wait([self._outcome])


def start_ordered_stream(
    messages_df: DataFrame,
    sink: OrderedSink,
    checkpoint: str,
    trigger: str | None = None,
    lag: float = LAG_SECONDS,
) -> StreamingQuery:
    """Like :func:`~ledgerwind.streaming.control.start_stream`, but reorder messages up to ``lag`` seconds late."""
    buffer_sink = _ReorderBufferSink(messages_df.sparkSession, sink, checkpoint, lag)
    return _FlushingQuery(
        start_stream(messages_df, buffer_sink, checkpoint, trigger),
        buffer_sink,
        trigger == CATCH_UP,
    )


def read_late_messages(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the messages that arrived too late to be reordered.

    ``overtaken_by`` is the ID of the later message that determined the output instead. If it is null, the message
    was only behind the watermark, so the job may have already evicted the state for neighbouring messages.
    """
    return read_batches(spark, join(checkpoint, "late"), _LATE_SCHEMA)
