"""Queries that fit storm models. Each returns an empty DataFrame when there is no training data."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.plans.inputs import (
    new_output_folder,
    storm_files,
    storm_observations,
    new_stream_folders,
    training_data,
    training_data_for_now,
)
from ledgerwind.runtime.frames import create_small_dataframe
from ledgerwind.storms import scoring, studies
from ledgerwind.storms.evaluation import InsufficientDataError, build_status_report
from ledgerwind.storms.features import INTENSIFICATION, STATUS, PredictionTask
from ledgerwind.storms.forest import (
    Forest,
    ForestExperiment,
    run_forest_experiment,
    train_forest,
)
from ledgerwind.storms.refresh import REFRESH_SCHEMA, ModelRegistry, refresh_forest
from ledgerwind.storms.regression import fit_logistic_weights, run_linear_experiment
from ledgerwind.streaming.control import CATCH_UP

Query = Callable[[SparkSession, str], DataFrame]

_LINEAR_SCHEMA = "row_no bigint, label int, prediction double, rmse double, r2 double"


def _empty_without_training_rows(schema: str) -> Callable[[Query], Query]:
    def decorator(query: Query) -> Query:
        @wraps(query)
        def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir)
            except InsufficientDataError:
                return create_small_dataframe(spark, [], schema)

        return wrapper

    return decorator


def _metric_columns(**metrics: float | None) -> list[Column]:
    return [F.lit(value).cast("double").alias(name) for name, value in metrics.items()]


def _train_task_forest(
    spark: SparkSession, data_dir: str, task: PredictionTask
) -> Forest:
    with training_data_for_now(spark, data_dir) as data:
        return train_forest(data, task)


def _run_task_experiment(
    spark: SparkSession, data_dir: str, task: PredictionTask, export: str | None = None
) -> ForestExperiment:
    with training_data_for_now(spark, data_dir) as data:
        return run_forest_experiment(data, task, export)


def _build_forest_report(
    experiment: ForestExperiment, probability: Column
) -> DataFrame:
    metric_cols = _metric_columns(
        accuracy=experiment.quality.accuracy, auc=experiment.quality.auc
    )
    return experiment.predictions.select(
        "row_no", "label", "prediction", probability.alias("probability"), *metric_cols
    )


def _build_linear_report(
    spark: SparkSession, data_dir: str, task: PredictionTask
) -> DataFrame:
    experiment = run_linear_experiment(training_data(spark, data_dir), task)
    experiment.show()
    metric_cols = _metric_columns(rmse=experiment.rmse, r2=experiment.r2)
    return experiment.predictions.select("row_no", "label", "prediction", *metric_cols)


@_empty_without_training_rows(
    "row_no bigint, label int, prediction int, probability array<double>, accuracy double, auc double"
)
def status_forest_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on storm status, evaluate it on the test set and export its predictions."""
    experiment = _run_task_experiment(spark, data_dir, STATUS, new_output_folder(spark))
    return _build_forest_report(experiment, F.col("probability"))


@_empty_without_training_rows(
    "row_no bigint, label int, prediction int, probability double, accuracy double, auc double"
)
def intensification_forest_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on rapid intensification, evaluate it, export its predictions and save the model."""
    output = new_output_folder(spark)
    experiment = _run_task_experiment(
        spark, data_dir, INTENSIFICATION, join(output, "predictions")
    )
    experiment.forest.save(join(output, "model"))
    return _build_forest_report(experiment, F.col("probability")[1])


@_empty_without_training_rows(
    "status string, actual bigint, predicted bigint, recall double, precision double, auc double"
)
def status_forest_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status forest's per-class recall, precision and ROC AUC on the test set."""
    experiment = _run_task_experiment(spark, data_dir, STATUS)
    return build_status_report(experiment.predictions, experiment.forest.statuses)


@_empty_without_training_rows(_LINEAR_SCHEMA)
def status_linear_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression on the status code and score the test set."""
    return _build_linear_report(spark, data_dir, STATUS)


@_empty_without_training_rows(_LINEAR_SCHEMA)
def intensification_linear_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression on the rapid-intensification flag and score the test set."""
    return _build_linear_report(spark, data_dir, INTENSIFICATION)


def storm_linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and intercept of each task's linear model."""
    with training_data_for_now(spark, data_dir) as data:
        return studies.linear_weights(data)


def status_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic-net multinomial logistic regression and return the coefficients for each status."""
    with training_data_for_now(spark, data_dir) as data:
        return fit_logistic_weights(data, STATUS)


def intensification_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic-net logistic regression on rapid intensification and return its coefficients."""
    with training_data_for_now(spark, data_dir) as data:
        return fit_logistic_weights(data, INTENSIFICATION).drop("label")


@_empty_without_training_rows(
    "file_id bigint, line_no int, status_code int, prediction int, probability double"
)
def intensification_score_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the intensification forest, score the delivered files and export the scores."""
    files = storm_files(data_dir).read(spark)
    with training_data_for_now(spark, data_dir) as data:
        return scoring.select_intensification_scores(
            scoring.train_and_score_files(data, files, new_output_folder(spark))
        )


@_empty_without_training_rows(
    "row_no bigint, rapid_int int, status_code int, prediction int, probability double"
)
def intensification_score_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the intensification forest, then score and export every observation, with or without a label."""
    forest = _train_task_forest(spark, data_dir, INTENSIFICATION)
    scored = scoring.score_observations(
        forest, storm_observations(spark, data_dir), new_output_folder(spark)
    )
    return scoring.select_intensification_scores(scored, keep=["row_no", "rapid_int"])


@_empty_without_training_rows(
    "file_id bigint, lines bigint, scored bigint, flagged bigint, max_probability double"
)
def intensification_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score files for rapid intensification as they arrive, and summarise each delivery."""
    forest = _train_task_forest(spark, data_dir, INTENSIFICATION)
    output, checkpoint = new_stream_folders(spark)
    file_stream = storm_files(data_dir).stream(spark)
    scoring.start_scoring_stream(
        forest, file_stream, output, checkpoint, CATCH_UP
    ).awaitTermination()
    return scoring.summarize_deliveries(spark, output)


@_empty_without_training_rows(
    "file_id bigint, line_no int, status string, predicted_status string, confidence double"
)
def status_saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the status forest, then predict the status of every delivered observation using only the saved model."""
    model_folder = new_output_folder(spark)
    _train_task_forest(spark, data_dir, STATUS).save(model_folder)
    scored = scoring.score_with_saved_model(
        model_folder, storm_files(data_dir).read(spark)
    )
    return scored.select(
        "file_id", "line_no", "status", "predicted_status", "confidence"
    )


@_empty_without_training_rows(REFRESH_SCHEMA)
def intensification_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the intensification forest with the delivered storms; publish it if it outperforms the current model."""
    current_model = _train_task_forest(spark, data_dir, INTENSIFICATION)
    files = storm_files(data_dir).read(spark)
    registry = ModelRegistry(spark, new_output_folder(spark))
    return refresh_forest(
        current_model, storm_observations(spark, data_dir), files, registry
    )


def storm_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare random forest, logistic regression and majority-class models on both tasks, using the same split."""
    with training_data_for_now(spark, data_dir) as data:
        return studies.compare_models(data)


def intensification_forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the intensification forest's depth using cross-validation grouped by storm."""
    with training_data_for_now(spark, data_dir) as data:
        return studies.tune_forest_depth(data)


def intensification_logistic_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the logistic model along its regularization path. Fits that do not converge are logged."""
    with training_data_for_now(spark, data_dir) as data:
        return studies.penalty_path(data).drop("converged")


def intensification_season_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the intensification forest on the three latest seasons, retraining it for each."""
    with training_data_for_now(spark, data_dir) as data:
        return studies.backtest_seasons(data)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 18 features by importance for each task's random forest."""
    with training_data_for_now(spark, data_dir) as data:
        return studies.slot_importances(data)
