"""Spark session setup with defaults tuned for this library's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let a task write to all ledger partitions concurrently instead of sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Recording a Python call site for every column makes wide projections slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "ledgerwind",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``.

    The settings only affect performance: every job returns the same rows in an externally created session,
    regardless of its time zone or ANSI mode.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        # The default of 200 would create 200 state stores for a streaming query on a single machine.
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")
