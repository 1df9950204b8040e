"""Deduplication of producer retries: a payload resent within ten minutes of its last occurrence is booked once.

Every occurrence, booked or not, resets the window. ``dropDuplicatesWithinWatermark`` measures from the first
occurrence and depends on micro-batch boundaries, and session windows delay output, so neither fits this rule.

Time is divided into buckets (``slot``) as long as the retry window. Only a payload's first occurrence in a bucket
can be an original, and it is one unless the previous bucket has an occurrence within the window. This takes one
aggregation by digest and bucket, with partial aggregation before the shuffle, so a hot payload causes no skew.
Only the few buckets that contain a retry are joined back to the messages.
"""

from __future__ import annotations

from datetime import datetime
from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.functions.times import (
    timestamp_ntz_literal,
    interval_index,
    interval_start,
    seconds_interval,
)
from ledgerwind.payments.routing import PAYMENT_SCHEMA, route_payments
from ledgerwind.runtime.scratch import broadcast_if_small, materialize
from ledgerwind.storage.batches import VersionFolders, batch_writer, read_batches
from ledgerwind.streaming.ordering import OrderedSink, TimeRange

RETRY_WINDOW_SECONDS = 600
BOOKED_SCHEMA = f"message_id bigint, logged_at timestamp_ntz, {PAYMENT_SCHEMA}"

_DIGEST_SCHEMA = (
    "digest binary, logged_at timestamp_ntz, message_id bigint, is_new boolean"
)
_DUPLICATE_BUCKET_SCHEMA = (
    "digest binary, slot bigint, original struct<logged_at: timestamp_ntz, message_id: bigint>, overtaken_by bigint, "
    "recent_copy timestamp_ntz, only_later boolean"
)


def _payload_digest() -> Column:
    return F.unhex(F.sha2("payload", 256)).alias("digest")


def _time_bucket(window_seconds: int) -> Column:
    return interval_index(F.col("logged_at"), window_seconds)


def compute_message_digests(messages: DataFrame) -> DataFrame:
    """Return the columns needed to detect retries: each message's payload digest, timestamp and id."""
    return messages.select(
        _payload_digest(), "logged_at", "message_id", F.lit(True).alias("is_new")
    )


def find_duplicate_buckets(
    digests: DataFrame,
    window_seconds: int = RETRY_WINDOW_SECONDS,
    next_start: int | None = None,
) -> DataFrame:
    """Return the (digest, time bucket) pairs that contain a new message to drop as a duplicate.

    ``original`` is the bucket's only new message that is not a retry, if any. If a later duplicate was processed
    first and booked in its place, ``overtaken_by`` holds that duplicate's message id.

    If more messages follow from epoch second ``next_start``, ``recent_copy`` is the previous bucket's last occurrence
    time, provided one of them could duplicate it. Buckets returned only for this reason are flagged ``only_later``.
    """
    bucket_offset = F.col("ahead")
    is_new = F.col("is_new")
    message = F.struct("logged_at", "message_id")
    # Replicate each message to the next bucket for comparison, and already processed ones to the previous bucket too.
    exploded_df = digests.withColumn(
        "ahead", F.explode(F.when(is_new, F.lit([0, 1])).otherwise(F.lit([-1, 0, 1])))
    )
    buckets = exploded_df.groupBy(
        "digest", (_time_bucket(window_seconds) + bucket_offset).alias("slot")
    ).agg(
        F.count_if(is_new & (bucket_offset == 0)).alias("arrivals"),
        F.min(F.when(bucket_offset == 0, message.withField("is_new", is_new))).alias(
            "first"
        ),
        F.max(F.when(bucket_offset == 1, F.col("logged_at"))).alias("preceding"),
        F.min(F.when(~is_new & (bucket_offset < 1), message)).alias("following"),
    )
    first = F.col("first")
    following = F.col("following")
    is_original = first.is_new & ~(
        F.col("preceding") >= first.logged_at - seconds_interval(window_seconds)
    ).eqNullSafe(True)
    is_late_original = is_original & (
        following.logged_at <= first.logged_at + seconds_interval(window_seconds)
    ).eqNullSafe(True)
    has_retry = F.col("arrivals") > (is_original & ~is_late_original).cast("int")
    is_recent = F.col("preceding") >= interval_start(
        F.lit(next_start).cast("bigint"), 1
    ) - seconds_interval(window_seconds)
    return buckets.where(has_retry | is_recent).select(
        "digest",
        "slot",
        F.when(is_original, first.dropFields("is_new")).alias("original"),
        F.when(is_late_original, following.message_id).alias("overtaken_by"),
        F.when(is_recent, F.col("preceding")).alias("recent_copy"),
        (~has_retry).alias("only_later"),
    )


def _get_recent_digests(duplicate_buckets: DataFrame) -> DataFrame:
    """Return digests carried over by :func:`find_duplicate_buckets`. Later messages cannot predate them, so ids are null."""
    recent_df = duplicate_buckets.select(
        "digest", F.col("recent_copy").alias("logged_at")
    ).where(F.col("logged_at").isNotNull())
    return recent_df.withColumn("message_id", F.lit(None).cast("bigint"))


def _filter_bookable_messages(
    messages: DataFrame, duplicate_buckets: DataFrame, window_seconds: int
) -> DataFrame:
    """Return the messages to book, given the materialized output of :func:`find_duplicate_buckets`."""
    keyed_df = messages.select(
        "*", _payload_digest(), _time_bucket(window_seconds).alias("slot")
    )
    booked_id = F.when(
        duplicate_buckets.overtaken_by.isNull(), duplicate_buckets.original.message_id
    )
    join_conditions = [
        keyed_df.digest == duplicate_buckets.digest,
        keyed_df.slot == duplicate_buckets.slot,
        ~keyed_df.message_id.eqNullSafe(booked_id),
    ]
    return keyed_df.join(
        broadcast_if_small(duplicate_buckets), join_conditions, "left_anti"
    ).drop("digest", "slot")


def drop_retries(
    messages: DataFrame, window_seconds: int = RETRY_WINDOW_SECONDS
) -> DataFrame:
    """Drop the messages in a batch that duplicate a payload logged at most ``window_seconds`` earlier."""
    return _filter_bookable_messages(
        messages,
        materialize(
            find_duplicate_buckets(compute_message_digests(messages), window_seconds)
        ),
        window_seconds,
    )


class RetryFilterSink(OrderedSink):
    """Deduplicates and routes a single topic's message stream, appending the payments to a folder.

    Retries are dropped before parsing, since identical payloads are routed identically. Digests are retained in
    ``state_folder`` until they fall a retry window behind the watermark. A micro-batch with a ``span`` does not
    persist all its digests, because retry detection already returns the few that are still needed.
    """

    name = "deduplicated"

    def __init__(
        self,
        spark: SparkSession,
        topic: str,
        folder: str,
        state_folder: str,
        window_seconds: int = RETRY_WINDOW_SECONDS,
    ):
        self.folder = folder
        self._topic = topic
        self._window = window_seconds
        self._sightings = VersionFolders(
            spark, join(state_folder, "sightings"), _DIGEST_SCHEMA
        )
        self._contested = VersionFolders(
            spark, join(state_folder, "contested"), _DUPLICATE_BUCKET_SCHEMA
        )

    def handle(
        self,
        messages: DataFrame,
        micro_batch_id: int,
        settled: datetime | None,
        span: TimeRange | None = None,
    ) -> DataFrame:
        if span:
            previous_digests = _get_recent_digests(
                self._contested.latest(before=micro_batch_id)
            )
        else:
            previous_digests = self._sightings.latest(before=micro_batch_id)
        if settled:
            previous_digests = previous_digests.where(
                F.col("logged_at")
                >= timestamp_ntz_literal(settled) - seconds_interval(self._window)
            )
        digests = previous_digests.withColumn("is_new", F.lit(False)).union(
            compute_message_digests(messages)
        )
        if not span:
            self._sightings.write(digests, micro_batch_id)
            digests = self._sightings.read([micro_batch_id])
        self._contested.write(
            find_duplicate_buckets(digests, self._window, span.end if span else None),
            micro_batch_id,
        )
        buckets = self._contested.read([micro_batch_id])
        duplicate_buckets = buckets.where(~buckets.only_later.eqNullSafe(True)).drop(
            "recent_copy", "only_later"
        )

        deduplicated_df = _filter_bookable_messages(
            messages, duplicate_buckets, self._window
        )
        batch_writer(
            route_payments(
                deduplicated_df, self._topic, keep=("message_id", "logged_at")
            ),
            micro_batch_id,
        ).parquet(self.folder)
        self._sightings.discard_before(
            self._sightings.newest(before=micro_batch_id) or 0
        )
        self._contested.discard_before(micro_batch_id)
        return duplicate_buckets.where(F.col("overtaken_by").isNotNull()).select(
            "original.*", "overtaken_by"
        )


def read_booked_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Read the payments written by a :class:`RetryFilterSink`."""
    return read_batches(spark, folder, BOOKED_SCHEMA)
