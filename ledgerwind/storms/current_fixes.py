"""Maintain the current version of each storm fix, with later deliveries superseding earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerwind.operators.ordering import last_per_key
from ledgerwind.operators.records import drop_incomplete
from ledgerwind.storage.keyed_table import KeyedTable
from ledgerwind.storms.deliveries import parse_delivered_lines
from ledgerwind.storms.observations import FIX_KEY, FIX_TYPES
from ledgerwind.streaming.control import start_stream
from ledgerwind.streaming.sinks import UpsertSink

_FIX_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in FIX_TYPES.items())
_DELIVERY_ORDER_COLUMNS = ("delivered_at", "file_id", "line_no")


def current_fixes_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that holds the most recently delivered record for each storm and observation time."""
    schema = f"{_FIX_SCHEMA}, file_id bigint, line_no int, delivered_at timestamp_ntz"
    return KeyedTable(spark, path, schema, FIX_KEY, precedence=_DELIVERY_ORDER_COLUMNS)


def get_latest_fixes(files_df: DataFrame) -> DataFrame:
    """Return the most recently delivered version of each fix, dropping records with no storm or observation time."""
    fixes_df = drop_incomplete(
        parse_delivered_lines(files_df, keep=["delivered_at"]), FIX_KEY
    )
    return last_per_key(fixes_df, FIX_KEY, _DELIVERY_ORDER_COLUMNS)


def track_current_fixes(
    files_df: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of deliveries into :func:`current_fixes_table`.

    Conflicts are resolved by delivery order rather than arrival order, so late or duplicate files are safe.
    """
    return start_stream(
        files_df,
        _FixSink(current_fixes_table(files_df.sparkSession, output_dir)),
        checkpoint_dir,
        trigger,
    )


class _FixSink(UpsertSink):
    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        super().write(get_latest_fixes(batch_df), batch_id)
