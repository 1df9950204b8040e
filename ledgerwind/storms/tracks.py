"""Validate the observations' lag columns against each storm's track.

Five features are derived from the previous fix. They are often left stale when a wind speed is later revised,
so a model ends up training on sequences of values that never occurred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwind.functions.times import seconds_interval
from ledgerwind.operators.ordering import last_per_key
from ledgerwind.operators.records import drop_incomplete
from ledgerwind.runtime.scratch import materialize
from ledgerwind.storms.observations import FIX_KEY, cast_observations

_SECONDS_BETWEEN_FIXES = 6 * 3600
_MEASURED_COLUMNS = ("maximumwind", "latitude", "longitude")


def find_track_mismatches(raw_df: DataFrame) -> DataFrame:
    """Return one row per fix and lag column where ``stated`` differs from the value ``expected`` from the previous fix.

    Fixes are deduplicated by keeping the highest ``row_no``. Unparseable values, and fixes with no predecessor
    exactly six hours earlier, are skipped. Previous fixes are looked up with a self-join on storm and time,
    so a long storm is distributed across many tasks.
    """
    previous_fix = F.col("before")
    expected_values = {
        "maximumwind_p": previous_fix["maximumwind"],
        "latitude_p": previous_fix["latitude"].try_cast("int"),
        "longitude_p": previous_fix["longitude"].try_cast("int"),
        "diff": F.col("maximumwind").cast("bigint") - previous_fix["maximumwind"],
        "persistence": previous_fix["diff"],
    }
    typed_df = cast_observations(
        raw_df.select("row_no", *FIX_KEY, *_MEASURED_COLUMNS, *expected_values)
    )
    fixes_df = materialize(
        last_per_key(drop_incomplete(typed_df, FIX_KEY), FIX_KEY, ["row_no"])
    )
    previous_fixes_df = fixes_df.select(
        "storm_id",
        (F.col("observed_at") + seconds_interval(_SECONDS_BETWEEN_FIXES)).alias(
            "observed_at"
        ),
        F.struct(*_MEASURED_COLUMNS, "diff").alias("before"),
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("stated"),
            value.cast("bigint").alias("expected"),
        )
        for name, value in expected_values.items()
    ]
    return (
        fixes_df.join(previous_fixes_df, list(FIX_KEY))
        .select("row_no", *FIX_KEY, F.inline(F.array(*comparisons)))
        .where(F.col("stated") != F.col("expected"))
    )
