"""Incremental monthly accuracy for status models, tolerating late, out-of-order and duplicate forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwind.operators.metrics import is_correct
from ledgerwind.storage.keyed_table import KeyedTable
from ledgerwind.streaming.control import start_stream
from ledgerwind.streaming.sinks import UpsertSink

_KEY_COLUMNS = ("model_name", "month_start")
_COUNT_COLUMNS = ("forecasts", "judged", "correct")
_SCHEMA = "model_name string, month_start date, forecasts bigint, judged bigint, correct bigint, accuracy double"


def monthly_accuracy_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by :func:`track_monthly_accuracy`, with one row per model and issue month."""
    return KeyedTable(spark, path, _SCHEMA, _KEY_COLUMNS)


def track_monthly_accuracy(
    forecasts: DataFrame,
    output_path: str,
    checkpoint_path: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Update monthly accuracy from a status forecast stream, deduplicating each ``forecast_id`` with no time limit."""
    sink = _MonthlyAccuracySink(
        monthly_accuracy_table(forecasts.sparkSession, output_path)
    )
    return start_stream(
        _deduplicate_forecasts(forecasts), sink, checkpoint_path, trigger
    )


def _deduplicate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Emit each forecast once, in the micro-batch where it first appears.

    On a stream, ``dropDuplicates`` shuffles every duplicate of a key to one task, whereas an aggregation combines
    duplicates before the shuffle. ``current_timestamp`` is the micro-batch timestamp, which is stable across retries.
    """
    timestamped_df = forecasts.select(
        "forecast_id",
        "model_name",
        F.trunc(F.col("issued_at").cast("date"), "month").alias("month_start"),
        is_correct().alias("is_correct"),
        F.current_timestamp().alias("batch_time"),
    )
    batch_range_df = timestamped_df.groupBy(
        "forecast_id", *_KEY_COLUMNS, "is_correct"
    ).agg(
        F.min("batch_time").alias("first_batch"),
        F.max("batch_time").alias("last_batch"),
    )
    return batch_range_df.where(F.col("first_batch") == F.col("last_batch")).select(
        *_KEY_COLUMNS, "is_correct"
    )


class _MonthlyAccuracySink(UpsertSink):
    """Sink that merges each micro-batch's new forecasts into the stored counts per model and month."""

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = batch_df.groupBy(*_KEY_COLUMNS).agg(
            F.count("*").alias("forecasts"),
            F.count("is_correct").alias("judged"),
            F.count_if("is_correct").alias("correct"),
            F.lit(True).alias("touched"),
        )
        totals = (
            batch_counts.unionByName(
                self.table.read(before=batch_id), allowMissingColumns=True
            )
            .groupBy(*_KEY_COLUMNS)
            .agg(
                *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
                F.bool_or("touched").alias("touched"),
            )
        )
        super().write(
            totals.where("touched").withColumn(
                "accuracy", F.try_divide("correct", "judged")
            ),
            batch_id,
        )
