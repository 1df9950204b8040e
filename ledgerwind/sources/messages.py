"""Message sources backed by a Kafka broker or by files of Kafka records. Both return the same schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.functions.times import to_utc_timestamp_ntz
from ledgerwind.sources.tables import Files

MESSAGE_SCHEMA = (
    "message_id bigint, topic string, partition_no int, msg_offset bigint, "
    "logged_at timestamp_ntz, msg_key string, payload binary"
)
MESSAGES_PER_BATCH = 500_000_000

_OFFSET_BITS = 48


class MessageSource(Protocol):
    """Interface for reading a topic's messages with :data:`MESSAGE_SCHEMA`."""

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read all messages currently in the topic as a batch."""

    def stream(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message."""


def filter_by_topic(messages: DataFrame, topic: str) -> DataFrame:
    """Filter messages by exact topic name. Matching is case- and whitespace-sensitive."""
    return messages.where(F.col("topic") == topic)


class MessageFiles(Files):
    """File-based message source. Files use :data:`MESSAGE_SCHEMA` and may contain multiple topics."""

    def read_all(self, spark: SparkSession) -> DataFrame:
        """Read the messages from all topics."""
        return self.load(spark, MESSAGE_SCHEMA)

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        return filter_by_topic(self.read_all(spark), topic)

    def stream(self, spark: SparkSession, topic: str) -> DataFrame:
        return filter_by_topic(self.follow(spark, MESSAGE_SCHEMA), topic)


@dataclass(frozen=True)
class KafkaBroker:
    """Kafka message source. The Spark session requires the ``spark-sql-kafka-0-10`` package.

    ``options`` are passed through to the connector, e.g. for authentication or ``maxOffsetsPerTrigger``.
    ``logged_at`` is the record timestamp, which the broker assigns if the topic uses ``LogAppendTime``.
    """

    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, topic: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": topic,
            "startingOffsets": "earliest",
            # Split large Kafka partitions across multiple tasks.
            "maxRecordsPerPartition": "1000000",
            **self.options,
        }

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        return from_kafka_records(
            spark.read.format("kafka").options(**self.reader_options(topic)).load()
        )

    def stream(self, spark: SparkSession, topic: str) -> DataFrame:
        # Limit the micro-batch size so that a failure reprocesses one batch rather than the whole backlog.
        options = {
            "maxOffsetsPerTrigger": MESSAGES_PER_BATCH,
            **self.reader_options(topic),
        }
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to :data:`MESSAGE_SCHEMA`.

    ``message_id`` packs the partition into the high bits and the offset into the low 48 bits, so it is
    unique within a topic and stable across replays.
    """
    return records.select(
        (
            F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS)
            + F.col("offset")
        ).alias("message_id"),
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        to_utc_timestamp_ntz(F.col("timestamp")).alias("logged_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").alias("payload"),
    )
