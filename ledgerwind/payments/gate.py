"""The batch gate: an entire batch is written if its first payment belongs to the target ledger.

A batch is a 20-second tumbling window of broker time, not a micro-batch, so decisions are the same on a replay
or a slow cluster. By design, a batch with mixed ledgers is partly misrouted or partly dropped.
:func:`find_gate_errors` lists those payments; :class:`ledgerwind.payments.ledgers.LedgerSink` avoids the problem.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.functions.times import interval_index, interval_start
from ledgerwind.operators.records import all_not_null
from ledgerwind.payments.routing import ODD_LEDGER, PAYMENT_COLUMNS, assign_ledger
from ledgerwind.payments.wire import FIELDS, parse_payments
from ledgerwind.runtime.scratch import broadcast_if_small, materialize, reused
from ledgerwind.storage.batches import batch_writer
from ledgerwind.storage.csv_files import csv_options
from ledgerwind.storage.keyed_table import KeyedTable
from ledgerwind.streaming.ordering import OrderedSink, TimeRange

BATCH_SECONDS = 20
GATE_TARGET_LEDGER = ODD_LEDGER
ARRIVAL_ORDER_COLUMNS = ("logged_at", "message_id")

_AUDIT_SCHEMA = (
    "batch_id bigint, batch_start timestamp_ntz, messages bigint, payments bigint, "
    "first_message_id bigint, first_ledger string, processed_at timestamp_ltz"
)


def _with_batch_id(df: DataFrame) -> DataFrame:
    return df.withColumn("batch_id", interval_index(F.col("logged_at"), BATCH_SECONDS))


def _batch_start() -> Column:
    return interval_start(F.col("batch_id"), BATCH_SECONDS).alias("batch_start")


def _get_gate_decisions(payments: DataFrame) -> DataFrame:
    first_payments = payments.groupBy("batch_id").agg(
        F.min(F.struct(*ARRIVAL_ORDER_COLUMNS, "Ledger")).alias("first")
    )
    return first_payments.select(
        "batch_id",
        F.col("first.message_id").alias("gate_message_id"),
        F.col("first.Ledger").eqNullSafe(GATE_TARGET_LEDGER).alias("is_open"),
    )


def find_gate_errors(payments: DataFrame) -> DataFrame:
    """Return the routed payments that the gate drops or misroutes, so that they can be rebooked.

    A payment is ``lost`` if it belongs to the target ledger but its batch is not written, and
    ``misfiled`` if it is written but does not belong to the target ledger.
    """
    batched_df = materialize(
        _with_batch_id(payments.select(*ARRIVAL_ORDER_COLUMNS, "Ledger"))
    )
    decisions = broadcast_if_small(materialize(_get_gate_decisions(batched_df)))
    return (
        batched_df.join(decisions, "batch_id")
        .where(F.col("Ledger").eqNullSafe(GATE_TARGET_LEDGER) != F.col("is_open"))
        .select(
            "message_id",
            "Ledger",
            _batch_start(),
            "gate_message_id",
            F.when(F.col("is_open"), "misfiled").otherwise("lost").alias("problem"),
        )
    )


def _parse_and_route(messages: DataFrame) -> DataFrame:
    return _with_batch_id(
        assign_ledger(parse_payments(messages, keep=ARRIVAL_ORDER_COLUMNS))
    )


def _summarize_batches(parsed_df: DataFrame) -> DataFrame:
    is_payment = all_not_null(FIELDS)
    return parsed_df.groupBy("batch_id").agg(
        F.count("*").alias("messages"),
        F.count_if(is_payment).alias("payments"),
        F.min(F.when(is_payment, F.struct(*ARRIVAL_ORDER_COLUMNS, "Ledger"))).alias(
            "first"
        ),
    )


def _audit_columns() -> list[str | Column]:
    return [
        "batch_id",
        _batch_start(),
        "messages",
        "payments",
        F.col("first.message_id").alias("first_message_id"),
        F.col("first.Ledger").alias("first_ledger"),
        F.current_timestamp().alias("processed_at"),
    ]


def build_batch_audit(messages: DataFrame) -> DataFrame:
    """Summarize each batch of a topic: message count, payment count, first payment and processing time."""
    return _summarize_batches(_parse_and_route(messages)).select(*_audit_columns())


def audit_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table that stores the output of :func:`build_batch_audit`."""
    return KeyedTable(spark, folder, _AUDIT_SCHEMA, ["batch_id"])


def gate_audit_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the gate's audit table, which extends :func:`audit_table` with the number of payments ``written``.

    ``overtaken`` identifies a late-arriving payment that would have reversed its batch's decision had it been on time.
    """
    extra_fields = "written bigint, first_logged_at timestamp_ntz, overtaken struct<logged_at: timestamp_ntz, message_id: long>"
    return KeyedTable(spark, folder, f"{_AUDIT_SCHEMA}, {extra_fields}", ["batch_id"])


def _opens_gate(payment: Column) -> Column:
    return payment.Ledger.eqNullSafe(GATE_TARGET_LEDGER)


def _merge_audit(summaries: DataFrame, existing_audit: DataFrame) -> DataFrame:
    """Merge batch summaries with their existing audit rows. Existing gate decisions are never changed."""
    existing = F.col("known")
    incoming_first = F.col("first")
    existing_fields = zip(
        (existing.first_logged_at, existing.first_message_id, existing.first_ledger),
        (*ARRIVAL_ORDER_COLUMNS, "Ledger"),
    )
    existing_first = F.when(
        existing.payments > 0,
        F.struct(*(value.alias(name) for value, name in existing_fields)),
    )
    is_late_conflict = (incoming_first < existing_first) & (
        _opens_gate(incoming_first) != _opens_gate(existing_first)
    )
    merged_df = summaries.join(
        existing_audit.select("batch_id", F.struct("*").alias("known")),
        "batch_id",
        "left",
    ).select(
        "batch_id",
        *(
            (F.col(name) + F.coalesce(existing[name], F.lit(0))).alias(name)
            for name in ("messages", "payments")
        ),
        F.when(is_late_conflict, existing_first)
        .otherwise(F.least(incoming_first, existing_first))
        .alias("first"),
        F.least(
            F.when(is_late_conflict, incoming_first.dropFields("Ledger")),
            existing.overtaken,
        ).alias("overtaken"),
    )
    written_count = (
        F.when(_opens_gate(F.col("first")), F.col("payments"))
        .otherwise(0)
        .alias("written")
    )
    return merged_df.select(
        *_audit_columns(),
        written_count,
        F.col("first.logged_at").alias("first_logged_at"),
        "overtaken",
    )


def _may_extend_audited_batch(parsed_df: DataFrame, span: TimeRange | None) -> Column:
    """Match the audited batches a micro-batch could extend. With ``span``, only one straddling its start can match."""
    batch_id = F.col("batch_id")
    if not span:
        return batch_id.between(
            *parsed_df.agg(F.min(batch_id), F.max(batch_id)).first()
        )
    if span.start is None or span.start % BATCH_SECONDS == 0:
        return F.lit(False)
    return batch_id == span.start // BATCH_SECONDS


class GatedCsvSink(OrderedSink):
    """Appends the batches of a single topic that pass the gate to a folder of CSV files with headers.

    The :func:`gate_audit_table` in ``audit_folder`` also stores the gate's state, so audit and state cannot diverge,
    and a batch's decision applies to its payments however late they arrive. Each message is parsed once.
    """

    name = "gated"

    def __init__(self, spark: SparkSession, folder: str, audit_folder: str):
        self.folder = folder
        self._audit = gate_audit_table(spark, audit_folder)

    def write(
        self, batch_df: DataFrame, batch_id: int, span: TimeRange | None = None
    ) -> None:
        """Process a micro-batch. Gate state never expires, so no scan is needed to compute a watermark."""
        self.handle(batch_df, batch_id, settled=None, span=span)

    def handle(
        self,
        messages: DataFrame,
        micro_batch_id: int,
        settled: datetime | None,
        span: TimeRange | None = None,
    ) -> DataFrame:
        with reused(_parse_and_route(messages)) as parsed_df:
            existing_audit = self._audit.read(before=micro_batch_id).where(
                _may_extend_audited_batch(parsed_df, span)
            )
            self._audit.upsert(
                _merge_audit(_summarize_batches(parsed_df), existing_audit),
                micro_batch_id,
            )
            updated_audit = self._audit.upserted(micro_batch_id)
            accepted_batches = broadcast_if_small(
                updated_audit.where(F.col("written") > 0).select("batch_id")
            )
            self._append(
                parsed_df.where(all_not_null(FIELDS)).join(
                    accepted_batches, "batch_id", "left_semi"
                ),
                micro_batch_id,
            )
        late_conflicts = updated_audit.select(
            "overtaken.*", F.col("first_message_id").alias("overtaken_by")
        )
        return late_conflicts.dropna().join(
            existing_audit.select("overtaken.message_id"), "message_id", "left_anti"
        )

    def _append(self, accepted_df: DataFrame, micro_batch_id: int) -> None:
        batch_writer(accepted_df.select(*PAYMENT_COLUMNS), micro_batch_id).options(
            **csv_options(header=True)
        ).csv(self.folder)


class GatedTableSink(GatedCsvSink):
    """A gated sink that writes to a Parquet table, retaining each payment's message id and timestamp."""

    def _append(self, accepted_df: DataFrame, micro_batch_id: int) -> None:
        batch_writer(
            accepted_df.select("message_id", "logged_at", *PAYMENT_COLUMNS),
            micro_batch_id,
        ).parquet(self.folder)
