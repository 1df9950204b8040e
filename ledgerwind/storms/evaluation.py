"""Scoring and evaluation metrics for storm classifiers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwind.operators.categories import CategoryIndex
from ledgerwind.operators.metrics import is_correct
from ledgerwind.operators.roc import (
    area_from_counts,
    area_under_roc,
    one_vs_rest,
    side_counts,
)
from ledgerwind.runtime.scratch import working_tables
from ledgerwind.storms.features import PredictionTask


class InsufficientDataError(ValueError):
    """Raised when the training data has too few rows or too little label variation to fit the model."""


class TooManyStatusesError(ValueError):
    """Raised when there are so many distinct statuses, likely from bad data, that fitting would exhaust the cluster."""


@dataclass(frozen=True)
class ClassificationMetrics:
    """Evaluation results. ``auc`` is one-vs-rest for the task's positive label. Undefined metrics are ``None``."""

    rows: int
    positives: int
    accuracy: float | None
    auc: float | None


def classify(
    model: Transformer, examples_df: DataFrame, task: PredictionTask, num_classes: int
) -> DataFrame:
    """Apply an MLlib classifier, adding ``prediction`` and the ``rawPrediction`` and ``probability`` arrays."""
    scored_df = model.transform(examples_df).withColumns(
        {
            name: F.slice(vector_to_array(name), 1, num_classes)
            for name in ("rawPrediction", "probability")
        }
    )
    return with_prediction(scored_df, task)


def with_prediction(scored_df: DataFrame, task: PredictionTask) -> DataFrame:
    """Set ``prediction`` to the label with the highest reported probability, choosing the lowest label on ties."""
    if task.is_binary:
        predicted_label = F.col("probability")[1] > 0.5
    else:
        predicted_label = (
            F.array_position("probability", F.array_max("probability")) - 1
        )
    return scored_df.withColumn("prediction", predicted_label.cast("int"))


def compute_classification_metrics(
    scored_df: DataFrame, task: PredictionTask
) -> ClassificationMetrics:
    """Compute accuracy and exact ROC AUC from the ``label``, ``prediction`` and ``probability`` columns.

    The input is scanned once; all metrics are derived from the counts per score.
    """
    outcomes_df = scored_df.select(
        is_correct().alias("correct"),
        (F.col("label") == task.positive_label).cast("int").alias("label"),
        F.col("probability")[task.positive_label].alias("score"),
    )
    with working_tables(scored_df.sparkSession) as store:
        counts_df = store(
            outcomes_df.groupBy("score").agg(
                *side_counts(), F.count_if("correct").alias("correct")
            )
        )
        totals = counts_df.agg(
            *map(F.sum, ("positives", "negatives", "correct"))
        ).first()
        num_positives, num_negatives, num_correct = (total or 0 for total in totals)
        auc = (
            area_from_counts(counts_df).first().auc
            if num_positives and num_negatives
            else None
        )
    num_rows = num_positives + num_negatives
    return ClassificationMetrics(
        num_rows, num_positives, num_correct / num_rows if num_rows else None, auc
    )


def build_status_report(scored_df: DataFrame, status_index: CategoryIndex) -> DataFrame:
    """Report actual and predicted counts, recall, precision and one-vs-rest AUC for each status.

    Overall accuracy alone can hide that a shallow forest never predicts the rare statuses.
    """
    unpivoted_labels = F.explode(
        F.create_map(F.lit("actual"), "label", F.lit("predicted"), "prediction")
    ).alias("side", "code")
    is_actual = F.col("side") == "actual"
    counts_df = (
        scored_df.select(unpivoted_labels, is_correct().alias("is_correct"))
        .groupBy("code")
        .agg(
            F.count_if(is_actual).alias("actual"),
            F.count_if(~is_actual).alias("predicted"),
            F.count_if(is_actual & F.col("is_correct")).alias("correct"),
        )
    )
    auc_df = area_under_roc(one_vs_rest(scored_df), ["class_code"]).select(
        F.col("class_code").alias("code"), "auc"
    )
    report_df = (
        status_index.codes.join(counts_df, "code", "left")
        .fillna(0)
        .join(auc_df, "code", "left")
    )
    return report_df.select(
        F.col("category").alias("status"),
        "actual",
        "predicted",
        F.try_divide("correct", "actual").alias("recall"),
        F.try_divide("correct", "predicted").alias("precision"),
        "auc",
    )


def metrics_without_model(
    test_df: DataFrame, task: PredictionTask
) -> ClassificationMetrics:
    """Return metrics containing only the test set counts, for when no model could be fitted."""
    num_rows, num_positives = test_df.agg(
        F.count("*"), F.count_if(F.col("label") == task.positive_label)
    ).first()
    return ClassificationMetrics(num_rows, num_positives, None, None)
