"""A ledger table that supports manual corrections."""

from __future__ import annotations

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.operators.records import all_not_null, drop_incomplete
from ledgerwind.payments.routing import PAYMENT_COLUMNS, ROUTED_SCHEMA, assign_ledger
from ledgerwind.payments.wire import FIELD_NAMES, FIELDS, WIRE_KEYS, parse_payments
from ledgerwind.runtime.scratch import broadcast_if_small, materialize
from ledgerwind.storage.batches import read_batches
from ledgerwind.storage.keyed_table import KeyedTable

_NEW_FIELDS = ", ".join(f"{key.lower()}: string" for key in WIRE_KEYS)
REPAIR_SCHEMA = f"repair_id bigint, message_id bigint, repaired_at timestamp_ntz, new_fields struct<{_NEW_FIELDS}>"


def get_latest_corrections(repairs: DataFrame) -> DataFrame:
    """Return a ``corrected`` struct per message with each field's latest non-null repair value, or null if none."""
    ordering_key = F.struct("repaired_at", "repair_id")
    new_values = {
        name: F.col("new_fields")[key.lower()] for key, name in FIELD_NAMES.items()
    }
    latest_values = [
        F.max_by(value, F.when(value.isNotNull(), ordering_key)).alias(name)
        for name, value in new_values.items()
    ]
    return repairs.groupBy("message_id").agg(
        F.struct(*latest_values).alias("corrected")
    )


def apply_corrections(messages: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply the output of :func:`get_latest_corrections`, parsing and rerouting only the affected messages.

    ``outcome`` is relative to the original message: ``inserted`` if the original was incomplete, ``updated``
    if any field changed, and ``unchanged`` otherwise.
    """
    affected_df = messages.join(
        broadcast_if_small(materialize(corrections)), "message_id"
    )
    parsed_df = parse_payments(affected_df, keep=("message_id", "corrected"))
    corrected_fields = [
        F.coalesce(F.col("corrected")[name], name).alias(name) for name in FIELDS
    ]
    outcome = (
        F.when(~all_not_null(FIELDS), "inserted")
        .when(F.array(*corrected_fields) != F.array(*FIELDS), "updated")
        .otherwise("unchanged")
    )
    repaired_df = drop_incomplete(
        parsed_df.select("message_id", *corrected_fields, outcome.alias("outcome")),
        FIELDS,
    )
    return assign_ledger(repaired_df).select("message_id", *PAYMENT_COLUMNS, "outcome")


class LedgerTable:
    """Routed payments keyed by ``message_id`` and partitioned by ledger, with a log of merged repairs."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._repair_log = join(folder, "repairs")
        self._payments = KeyedTable(
            spark,
            join(folder, "payments"),
            f"{ROUTED_SCHEMA}, outcome string",
            ["message_id"],
            partition_by=["Ledger"],
        )

    def is_loaded(self) -> bool:
        return self._payments.exists()

    def load(self, payments: DataFrame) -> None:
        """Load the original, uncorrected routed payments."""
        self._payments.upsert(payments.withColumn("outcome", F.lit("unchanged")))

    def merge(self, messages: DataFrame, repairs: DataFrame) -> None:
        """Upsert the payments affected by ``repairs``. ``messages`` is the topic the table was loaded from.

        Only affected payments are written. Earlier repairs still apply, so merging is idempotent and the
        result does not depend on how repairs are batched or ordered.
        """
        new_repairs = repairs.distinct().join(
            self._logged_repairs(), "repair_id", "left_anti"
        )
        new_repairs.write.mode("append").parquet(self._repair_log)
        affected_ids = repairs.select("message_id").distinct()
        corrections = get_latest_corrections(self._logged_repairs()).join(
            affected_ids, "message_id", "left_semi"
        )
        self._payments.upsert(apply_corrections(messages, corrections))

    def compact(self) -> None:
        """Rewrite the table, physically removing rerouted payments from their previous ledger's partition.

        This requires a full table scan, whereas :meth:`merge` writes only the repaired payments.
        """
        self._payments.compact()

    def read(self) -> DataFrame:
        """Read the current payments. A rerouted payment appears only under its new ledger."""
        return self._payments.read()

    def _logged_repairs(self) -> DataFrame:
        return read_batches(self._spark, self._repair_log, REPAIR_SCHEMA)
