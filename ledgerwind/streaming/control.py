"""Triggers, checkpoints and groups of concurrent streaming queries."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from posixpath import join
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerwind.runtime.folders import exists, has_data
from ledgerwind.streaming.sinks import Sink

CATCH_UP = "catch-up"

_STREAM_SETTINGS = {
    # Per-account or per-forecast state outgrows the executor heap, so it is stored in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports costs an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Micro-batches are cached for only seconds, and compressing their text takes as long as parsing it.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}
# Held while the settings above are applied, so that a stream starting in another thread cannot unset them.
_STREAM_START_LOCK = Lock()
_POLL_SECONDS = 0.1


def start_stream(
    stream_df: DataFrame, sink: Sink, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Start writing a stream to a sink, resuming from the ``checkpoint`` folder.

    ``trigger`` is either a processing-time interval such as ``"5 seconds"``, or :data:`CATCH_UP` to process
    all available data and then stop. It defaults to the sink's interval.
    """
    spark = stream_df.sparkSession
    if sink.folder:
        validate_output_matches_checkpoint(spark, sink.folder, checkpoint)
    trigger_options = (
        {"availableNow": True}
        if trigger == CATCH_UP
        else {"processingTime": trigger or sink.interval}
    )
    with _STREAM_START_LOCK, _apply_default_settings(spark, _STREAM_SETTINGS):
        return (
            sink.writer(stream_df)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger_options)
            .start()
        )


def validate_output_matches_checkpoint(
    spark: SparkSession, folder: str, checkpoint: str
) -> None:
    """Reject a new checkpoint for existing output: batch IDs would restart at 0 and be mistaken for retries."""
    if has_data(spark, folder) and not exists(spark, join(checkpoint, "offsets")):
        raise FileExistsError(
            f"{folder} holds output that was not written with checkpoint {checkpoint}"
        )


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings not already set on the session. A stream copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamGroup:
    """Named streaming queries that run concurrently. If one fails to start, those already started are stopped."""

    def __init__(self, named_queries: Iterable[tuple[str, StreamingQuery]]):
        self.queries: dict[str, StreamingQuery] = {}
        try:
            for name, query in named_queries:
                self.queries[name] = query
        except BaseException:
            self.stop()
            raise

    def __getitem__(self, name: str) -> StreamingQuery:
        return self.queries[name]

    def wait(self) -> None:
        """Block until all queries terminate. If any fails, stop the others and raise its error."""
        active_queries = list(self.queries.values())
        try:
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries.values():
            query.stop()


def fan_out(
    stream_df: DataFrame,
    sinks: Sequence[Sink],
    checkpoint: str,
    trigger: str | None = None,
) -> StreamGroup:
    """Write one stream to several sinks concurrently.

    Each sink runs as an independent query, checkpointed in a subfolder of ``checkpoint`` named after it, so a
    slow sink does not block the others.
    """
    names = [sink.name for sink in sinks]
    if len(set(names)) < len(names):
        raise ValueError(f"sinks need different names, got {names}")
    return StreamGroup(
        (sink.name, start_stream(stream_df, sink, join(checkpoint, sink.name), trigger))
        for sink in sinks
    )
