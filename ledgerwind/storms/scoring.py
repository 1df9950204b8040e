"""Batch and streaming scoring of delivered files with a fitted forest."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from posixpath import join

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwind.operators.records import drop_incomplete
from ledgerwind.runtime.folders import list_entry_names
from ledgerwind.runtime.scratch import materialize
from ledgerwind.storage.batches import batch_writer, read_batches
from ledgerwind.storage.csv_files import export_csv
from ledgerwind.storms.deliveries import parse_delivered_lines, count_lines_per_file
from ledgerwind.storms.features import (
    INTENSIFICATION,
    STATUS_CODE,
    TrainingData,
    assemble_features,
)
from ledgerwind.storms.forest import Forest, ForestSettings, run_forest_experiment
from ledgerwind.storms.observations import cast_observations
from ledgerwind.streaming.control import start_stream
from ledgerwind.streaming.sinks import BatchSink

_SCORE_SCHEMA = (
    "file_id bigint, line_no int, status_code int, prediction int, probability double"
)


def score_lines(forest: Forest, lines_df: DataFrame) -> DataFrame:
    """Score every line that has a value for all of the forest's features. Labels are not required.

    Statuses use the encoding from training, never one derived from the files. An unseen status is encoded as the
    number of known statuses. A status forest also adds ``predicted_status`` and its probability, ``confidence``.
    """
    task, statuses = forest.task, forest.statuses
    valid_df = drop_incomplete(
        lines_df, ["status" if slot == STATUS_CODE else slot for slot in task.slots]
    )
    if STATUS_CODE in task.slots:
        valid_df = statuses.encode(valid_df, "status", STATUS_CODE).fillna(
            {STATUS_CODE: statuses.size}
        )
    scored_df = forest.predict(assemble_features(valid_df, task, statuses.size))
    scored_df = scored_df.withColumn("features", vector_to_array("features"))
    if task.is_binary:
        return scored_df
    decoded_df = statuses.decode(scored_df, "prediction", "predicted_status")
    return decoded_df.withColumn("confidence", F.array_max("probability"))


def score_files(
    forest: Forest, files_df: DataFrame, export_folder: str | None = None
) -> DataFrame:
    """Score delivered files. If ``export_folder`` is set, overwrite it with a CSV export of all columns."""
    return _export_if_requested(
        score_lines(forest, parse_delivered_lines(files_df)), export_folder
    )


def score_observations(
    forest: Forest, raw_df: DataFrame, export_folder: str | None = None
) -> DataFrame:
    """Like :func:`score_files`, but for raw rows in the training data format, from a table or CSV files of any size."""
    return _export_if_requested(
        score_lines(forest, cast_observations(raw_df)), export_folder
    )


def _export_if_requested(scored_df: DataFrame, export_folder: str | None) -> DataFrame:
    if export_folder:
        scored_df = materialize(scored_df)
        export_csv(scored_df, export_folder)
    return scored_df


def score_with_saved_model(
    model_folder: str, files_df: DataFrame, export_folder: str | None = None
) -> DataFrame:
    """Load a saved model and run :func:`score_files`. Nothing else from the training run is required."""
    return score_files(
        Forest.load(files_df.sparkSession, model_folder), files_df, export_folder
    )


def train_and_score_files(
    data: TrainingData,
    files_df: DataFrame,
    output_folder: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Run the intensification experiment and score the files with the resulting forest.

    The exports go to ``test_predictions`` and ``scores`` under ``output_folder``, so neither overwrites the other.
    """
    experiment = run_forest_experiment(
        data, INTENSIFICATION, join(output_folder, "test_predictions"), settings
    )
    return score_files(experiment.forest, files_df, join(output_folder, "scores"))


def select_intensification_scores(
    scored_df: DataFrame, keep: Sequence[str] = ("file_id", "line_no")
) -> DataFrame:
    """Select the ``keep`` columns, the status code, the prediction and the probability of intensification."""
    return scored_df.select(
        *keep, STATUS_CODE, "prediction", F.col("probability")[1].alias("probability")
    )


def start_scoring_stream(
    forest: Forest,
    files_df: DataFrame,
    output_folder: str,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Start a stream that scores delivered files for intensification and appends the scores to a table.

    The first run saves a copy of the forest in the checkpoint folder. Restarts use that copy regardless of
    the forest passed in, so a table never mixes scores from two models.
    """
    if not forest.task.is_binary:
        raise ValueError("the score stream needs an intensification forest")
    sink = _ScoreSink(
        _pin_model(files_df.sparkSession, forest, join(checkpoint, "model")),
        output_folder,
    )
    return start_stream(files_df, sink, checkpoint, trigger)


def _pin_model(spark: SparkSession, forest: Forest, folder: str) -> Forest:
    # Each attempt saves to its own subfolder, so a partial save left by a crash is skipped.
    for attempt in list_entry_names(spark, folder):
        if Forest.is_saved(spark, join(folder, attempt)):
            return Forest.load(spark, join(folder, attempt))
    forest.save(join(folder, uuid.uuid4().hex))
    return forest


class _ScoreSink(BatchSink):
    name = "scores"

    def __init__(self, forest: Forest, folder: str):
        self.folder = folder
        self._forest = forest

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        scores_df = select_intensification_scores(score_files(self._forest, batch_df))
        batch_writer(scores_df, batch_id).parquet(join(self.folder, "scores"))
        batch_writer(count_lines_per_file(batch_df), batch_id).parquet(
            join(self.folder, "deliveries")
        )


def read_scores(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the score table written by :func:`start_scoring_stream`."""
    return read_batches(spark, join(output_folder, "scores"), _SCORE_SCHEMA)


def summarize_deliveries(spark: SparkSession, output_folder: str) -> DataFrame:
    """Return the total, scored and flagged line counts for each file processed by :func:`start_scoring_stream`."""
    file_stats_df = (
        read_scores(spark, output_folder)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("scored"),
            F.count_if(F.col("prediction") == 1).alias("flagged"),
            F.max("probability").alias("max_probability"),
        )
    )
    deliveries_df = read_batches(
        spark, join(output_folder, "deliveries"), "file_id bigint, lines bigint"
    )
    return deliveries_df.join(file_stats_df, "file_id", "left").fillna(
        {"scored": 0, "flagged": 0}
    )
