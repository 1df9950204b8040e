"""Run a corpus through pipeline stages, materializing each intermediate result."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from ledgerwind.runtime.scratch import materialize, working_tables

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_stages(
    spark: SparkSession, documents: DataFrame, data_dir: str, stages: Sequence[Stage]
) -> DataFrame:
    """Run the stages in order, checkpointing each output as Parquet on shared storage for the next stage to read.

    This avoids recomputing earlier stages when an executor is lost. Each intermediate table is deleted as soon as
    the next one is written, so at most two copies of the corpus are stored.
    """
    *upstream_stages, (_, final_stage) = stages
    with ExitStack() as stack:
        input_scope = ExitStack()
        for _, stage in upstream_stages:
            output_scope = stack.enter_context(ExitStack())
            checkpoint = output_scope.enter_context(working_tables(spark))
            documents = checkpoint(stage(spark, documents, data_dir))
            input_scope.close()
            input_scope = output_scope
        return materialize(final_stage(spark, documents, data_dir))
