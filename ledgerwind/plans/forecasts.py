"""Queries that evaluate the logged forecasts of earlier models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.forecasts.logs import STATUS_LOG_SCHEMA, filter_valid_scores
from ledgerwind.forecasts.tracking import monthly_accuracy_table, track_monthly_accuracy
from ledgerwind.operators import metrics, roc
from ledgerwind.plans.inputs import (
    intensification_forecasts,
    new_output_folder,
    status_forecast_stream,
    status_forecasts,
    new_stream_folders,
)
from ledgerwind.storage.csv_files import export_csv, read_csv
from ledgerwind.streaming.control import CATCH_UP

_MODEL_GROUP_KEYS = ("model_name",)


def _load_usable_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_scores(intensification_forecasts(spark, data_dir))


def forecast_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and R squared for each intensification model's scores."""
    return metrics.regression_metrics(
        _load_usable_scores(spark, data_dir), _MODEL_GROUP_KEYS, prediction="score"
    )


def forecast_area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each intensification model."""
    return roc.area_under_roc(_load_usable_scores(spark, data_dir), _MODEL_GROUP_KEYS)


def forecast_area_under_roc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per intensification model and season, to within 0.002."""
    with_season = _load_usable_scores(spark, data_dir).withColumn(
        "season", F.year(F.col("issued_at").cast("date"))
    )
    return roc.approx_area_under_roc(with_season, [*_MODEL_GROUP_KEYS, "season"])


def forecast_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true and false positive rates and precision at every score, for choosing a warning threshold."""
    return roc.roc_curve(_load_usable_scores(spark, data_dir), _MODEL_GROUP_KEYS)


def forecast_warning_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each intensification model's optimal threshold when a false negative costs 1, 3 or 10 false positives."""
    return roc.cheapest_thresholds(
        forecast_roc_curve(spark, data_dir), [1, 3, 10], _MODEL_GROUP_KEYS
    )


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's scores with the observed rate of rapid intensification."""
    return metrics.calibration(_load_usable_scores(spark, data_dir), _MODEL_GROUP_KEYS)


def forecast_one_vs_rest_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest ROC AUC per status model and class."""
    class_scores = roc.one_vs_rest(status_forecasts(spark, data_dir), _MODEL_GROUP_KEYS)
    return roc.area_under_roc(class_scores, [*_MODEL_GROUP_KEYS, "class_code"])


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each status model's accuracy and the majority-class baseline."""
    return metrics.accuracy(status_forecasts(spark, data_dir), _MODEL_GROUP_KEYS)


def forecast_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each status model's confusion matrix, with recall and precision."""
    return metrics.confusion_matrix(
        status_forecasts(spark, data_dir), _MODEL_GROUP_KEYS
    )


def forecast_accuracy_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each status model's monthly accuracy over the deduplicated forecast stream."""
    output, checkpoint = new_stream_folders(spark)
    track_monthly_accuracy(
        status_forecast_stream(spark, data_dir), output, checkpoint, CATCH_UP
    ).awaitTermination()
    return monthly_accuracy_table(spark, output).read()


def forecast_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the status forecasts as CSV with headers, overwrite them with a second export, and read them back."""
    forecasts = status_forecasts(spark, data_dir)
    folder = new_output_folder(spark)
    export_csv(forecasts, folder)
    export_csv(forecasts, folder)
    exported = read_csv(
        spark, folder, STATUS_LOG_SCHEMA.replace("array<double>", "string")
    )
    return exported.withColumnRenamed("probability", "probability_json")
