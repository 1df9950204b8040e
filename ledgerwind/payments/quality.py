"""Data quality reports for a topic: invalid messages, late payments and offset gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwind.functions.numbers import parse_bigint
from ledgerwind.functions.times import epoch_seconds
from ledgerwind.operators.ordering import find_rows_after_gaps
from ledgerwind.operators.records import all_not_null
from ledgerwind.payments.routing import derive_ledger
from ledgerwind.payments.totals import log_date, sent_at
from ledgerwind.payments.wire import FIELD_NAMES, FIELDS, parse_payments
from ledgerwind.runtime.folders import overwrite_output
from ledgerwind.runtime.scratch import broadcast_if_small, materialize

# Maximum delay in seconds (inclusive) for each lateness band.
LATENESS_BANDS = {
    "early": -1,
    "minute": 60,
    "ten_minutes": 600,
    "hour": 3600,
    "day": 86400,
}


def find_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that cannot be routed, with the rejection reason, offending keys and original payload."""
    parsed_df = parse_payments(
        messages, keep=("message_id", "partition_no", "msg_offset", "payload")
    )
    is_complete = all_not_null(FIELDS)
    payload_size = F.octet_length("payload")
    reason = (
        F.when(payload_size.isNull() | (payload_size == 0), "no_payload")
        .when(F.coalesce(*FIELDS).isNull(), "unreadable")
        .when(~is_complete, "incomplete")
        .otherwise("bad_sort_code")
    )
    null_checks = {key: F.col(name).isNull() for key, name in FIELD_NAMES.items()}
    sort_code_checks = {
        key: parse_bigint(F.col(FIELD_NAMES[key])).isNull() for key in ("DSN", "CSN")
    }
    bad_fields = F.when(
        F.col("reason") == "incomplete", _concat_matching_keys(null_checks)
    ).when(F.col("reason") == "bad_sort_code", _concat_matching_keys(sort_code_checks))
    return (
        parsed_df.where(~is_complete | derive_ledger().isNull())
        .withColumn("reason", reason)
        .withColumns({"bad_fields": bad_fields, "payload_bytes": payload_size})
        .select(
            "message_id",
            "partition_no",
            "msg_offset",
            "reason",
            "bad_fields",
            "payload_bytes",
            "payload",
        )
    )


def _concat_matching_keys(conditions: dict[str, Column]) -> Column:
    return F.concat_ws(
        ",", *(F.when(condition, key) for key, condition in conditions.items())
    )


def quarantine_rejected_messages(messages: DataFrame, folder: str) -> DataFrame:
    """Overwrite the quarantine table with the output of :func:`find_rejected_messages` and return the table."""
    spark = messages.sparkSession
    rejected_df = find_rejected_messages(messages)
    overwrite_output(spark, rejected_df.write.format("parquet"), folder)
    return spark.read.schema(rejected_df.schema).parquet(folder)


def find_strict_routing_failures(messages: DataFrame) -> DataFrame:
    """Report the offset where strict routing would fail per partition, with deliverable and blocked payment counts."""
    parsed_df = parse_payments(messages, keep=("partition_no", "msg_offset"))
    # Null for incomplete messages, which are dropped before strict routing.
    routing_status = F.when(all_not_null(FIELDS), derive_ledger().isNotNull()).alias(
        "has_ledger"
    )
    status_df = materialize(
        parsed_df.select("partition_no", "msg_offset", routing_status)
    )
    has_ledger = F.col("has_ledger")
    stop_offsets = (
        status_df.where(~has_ledger)
        .groupBy("partition_no")
        .agg(F.min("msg_offset").alias("stop_offset"))
    )
    is_before_stop = F.col("stop_offset").isNull() | (
        F.col("msg_offset") < F.col("stop_offset")
    )
    return (
        status_df.join(
            broadcast_if_small(materialize(stop_offsets)), "partition_no", "left"
        )
        .groupBy("partition_no", "stop_offset")
        .agg(
            F.count_if(~has_ledger).alias("offenders"),
            F.count_if(has_ledger & is_before_stop).alias("deliverable"),
            F.count_if(has_ledger & ~is_before_stop).alias("blocked"),
        )
    )


def build_lateness_report(payments: DataFrame) -> DataFrame:
    """Summarize the producer-to-broker latency of routed payments by day and lateness band."""
    delays = payments.select("logged_at", sent_at().alias("sent_at")).select(
        log_date(),
        (epoch_seconds(F.col("logged_at")) - epoch_seconds(F.col("sent_at"))).alias(
            "delay"
        ),
    )
    band = F.when(F.col("delay").isNull(), "unknown")
    for name, max_delay in LATENESS_BANDS.items():
        band = band.when(F.col("delay") <= max_delay, name)
    return delays.groupBy("log_date", band.otherwise("longer").alias("band")).agg(
        F.count("*").alias("payments"), F.max("delay").alias("max_delay_seconds")
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges in each topic partition, with the time the log resumed after each gap."""
    partition_cols = ["topic", "partition_no"]
    offsets = messages.groupBy(*partition_cols, "msg_offset").agg(
        F.min("logged_at").alias("resumed_at")
    )
    first_missing = F.col("previous") + 1
    offset = F.col("msg_offset")
    return find_rows_after_gaps(
        offsets, partition_cols, "msg_offset", "previous"
    ).select(
        *partition_cols,
        first_missing.alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - first_missing).alias("missing"),
        "resumed_at",
    )
