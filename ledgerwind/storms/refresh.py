"""Retrain the intensification forest on newly delivered storms and publish it only if it performs better."""

from __future__ import annotations

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.functions.hashing import md5_bucket
from ledgerwind.operators.records import drop_incomplete
from ledgerwind.operators.splits import keyed_split, train_and_test
from ledgerwind.runtime.folders import list_entry_names
from ledgerwind.runtime.frames import create_small_dataframe
from ledgerwind.runtime.scratch import working_tables
from ledgerwind.storms.current_fixes import get_latest_fixes
from ledgerwind.storms.evaluation import (
    ClassificationMetrics,
    compute_classification_metrics,
)
from ledgerwind.storms.features import TrainingData
from ledgerwind.storms.forest import Forest
from ledgerwind.storms.observations import (
    FIX_TYPES,
    NUMBER_COLUMNS,
    prepare_observations,
)
from ledgerwind.storms.scoring import score_lines

REFRESH_SCHEMA = "model string, training_rows bigint, test_rows bigint, accuracy double, auc double, published boolean"

_NUM_FOLDS = 3


class ModelRegistry:
    """Stores forests as immutable versions in numbered subfolders. The latest complete version is the published one."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def _numbers(self) -> list[int]:
        return sorted(
            int(name)
            for name in list_entry_names(self._spark, self._folder)
            if name.isdecimal()
        )

    def published(self) -> str | None:
        """Return the folder of the published model, or ``None`` if there is none."""
        folders = (
            join(self._folder, str(version)) for version in reversed(self._numbers())
        )
        return next(
            (folder for folder in folders if Forest.is_saved(self._spark, folder)), None
        )

    def publish(self, forest: Forest) -> None:
        forest.save(join(self._folder, str(max(self._numbers(), default=0) + 1)))


def _evaluate_forest(forest: Forest, fixes_df: DataFrame) -> ClassificationMetrics:
    return compute_classification_metrics(
        score_lines(forest, fixes_df).withColumn("label", F.col(forest.task.label)),
        forest.task,
    )


def refresh_forest(
    current_forest: Forest,
    observations_df: DataFrame,
    files_df: DataFrame,
    registry: ModelRegistry,
) -> DataFrame:
    """Retrain with the delivered files added, and publish the better of the current and retrained forests.

    ``observations_df`` holds the raw rows whose deterministic split was used to train the current forest. From the
    files, only the latest complete, labelled fixes of unseen storms are used. A third of those storms is held out,
    split by storm, to evaluate both forests. The retrained forest is published only if its ROC AUC is strictly
    higher. Returns one report row per forest.
    """
    task = current_forest.task
    spark = files_df.sparkSession
    if not task.is_binary:
        raise ValueError("only an intensification forest can be refreshed")
    columns = ["status", *NUMBER_COLUMNS]
    labelled_df = drop_incomplete(get_latest_fixes(files_df), list(FIX_TYPES)).where(
        task.has_label()
    )
    base_train_df, _ = train_and_test(
        keyed_split(prepare_observations(observations_df), "row_no").where(
            task.has_label()
        )
    )
    is_holdout = md5_bucket(F.col("storm_id"), _NUM_FOLDS) == 0

    with working_tables(spark) as materialize:
        new_fixes_df = materialize(
            labelled_df.join(
                observations_df.select("storm_id").distinct(), "storm_id", "left_anti"
            )
        )
        new_train_df = new_fixes_df.where(~is_holdout).select(*columns)
        holdout_df = new_fixes_df.where(is_holdout)
        data = TrainingData.from_prepared(
            materialize(base_train_df.select(*columns).union(new_train_df))
        )
        new_forest = Forest.fit(
            data.examples(task), task, data.statuses, current_forest.settings
        )
        current_metrics = _evaluate_forest(current_forest, holdout_df)
        new_metrics = _evaluate_forest(new_forest, holdout_df)
        train_count = data.rows.count()
        is_improved = (
            new_metrics.auc is not None and new_metrics.auc > current_metrics.auc
        )
        registry.publish(new_forest if is_improved else current_forest)
        report_rows = [
            (
                "current",
                train_count - new_train_df.count(),
                current_metrics.rows,
                current_metrics.accuracy,
                current_metrics.auc,
                not is_improved,
            ),
            (
                "refreshed",
                train_count,
                new_metrics.rows,
                new_metrics.accuracy,
                new_metrics.auc,
                is_improved,
            ),
        ]
    return create_small_dataframe(spark, report_rows, REFRESH_SCHEMA)
