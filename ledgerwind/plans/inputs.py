"""Readers for the input tables in a data folder, and scratch folders for queries that write output."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from ledgerwind.forecasts.logs import INTENSIFICATION_LOG_SCHEMA, STATUS_LOG_SCHEMA
from ledgerwind.payments.repairs import REPAIR_SCHEMA
from ledgerwind.payments.wire import TOPIC
from ledgerwind.runtime.scratch import create_scratch_folder, working_tables
from ledgerwind.sources.messages import MESSAGES_PER_BATCH, MessageFiles
from ledgerwind.sources.tables import Files, table_path
from ledgerwind.storms.deliveries import DeliverySource
from ledgerwind.storms.features import TrainingData
from ledgerwind.storms.observations import read_observations
from ledgerwind.streaming.replay import OrderedReplay

# Streams process large tables in micro-batches of this size, so only one batch is reprocessed after a failure.
_BYTES_PER_BATCH = 1024**4


def message_log(data_dir: str) -> MessageFiles:
    """Return the source for the broker's message log, covering all topics."""
    return MessageFiles(
        table_path(data_dir, "payment_messages"), bytes_per_batch=_BYTES_PER_BATCH
    )


def ordered_message_log(spark: SparkSession, data_dir: str) -> OrderedReplay:
    """Return a replay of the log in broker order, with at most a third of the payments topic per micro-batch."""
    batch_size = -(-payment_messages(spark, data_dir).count() // 3)
    return OrderedReplay(message_log(data_dir), min(batch_size, MESSAGES_PER_BATCH))


def payment_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw messages of the payments topic."""
    return message_log(data_dir).read(spark, TOPIC)


def payment_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corrections entered by operators; a null field means no change."""
    return spark.read.schema(REPAIR_SCHEMA).parquet(
        table_path(data_dir, "payment_repairs")
    )


def storm_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw training observations, in which some numeric columns are still strings."""
    return read_observations(spark, table_path(data_dir, "storm_observations"))


def training_data(spark: SparkSession, data_dir: str) -> TrainingData:
    """Preprocess, index and split the observations for model training."""
    return TrainingData.from_observations(storm_observations(spark, data_dir))


@contextmanager
def training_data_for_now(spark: SparkSession, data_dir: str) -> Iterator[TrainingData]:
    """Yield temporary :func:`training_data`. Its tables are deleted on exit, so results must not depend on them."""
    with working_tables(spark) as store:
        yield TrainingData.from_observations(
            storm_observations(spark, data_dir), store=store
        )


def storm_files(data_dir: str) -> DeliverySource:
    """Return the source of CSV files delivered for scoring, one file per row."""
    return DeliverySource(
        table_path(data_dir, "storm_files"), bytes_per_batch=_BYTES_PER_BATCH
    )


def status_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the storm class predictions of earlier models, with their observed labels."""
    return spark.read.schema(STATUS_LOG_SCHEMA).parquet(
        table_path(data_dir, "status_forecasts")
    )


def status_forecast_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read :func:`status_forecasts` as a stream."""
    source = Files(
        table_path(data_dir, "status_forecasts"), bytes_per_batch=_BYTES_PER_BATCH
    )
    return source.follow(spark, STATUS_LOG_SCHEMA)


def intensification_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rapid-intensification scores of earlier models, with their observed labels."""
    return spark.read.schema(INTENSIFICATION_LOG_SCHEMA).parquet(
        table_path(data_dir, "intensification_forecasts")
    )


def new_output_folder(spark: SparkSession) -> str:
    """Return an unused output path in a new scratch folder."""
    return join(create_scratch_folder(spark, "job"), "output")


def new_stream_folders(spark: SparkSession) -> tuple[str, str]:
    """Return unused output and checkpoint paths for one stream."""
    folder = create_scratch_folder(spark, "stream")
    return join(folder, "output"), join(folder, "checkpoint")
