import csv
import json

import numpy as np
import pytest

from ledgerwind.cli.reports import QUERIES
from ledgerwind.plans import models
from ledgerwind.plans.storms_sql import STATUS_CODES
from ledgerwind.storms.features import INTENSIFICATION, STATUS, TASKS
from tests.plain_models import (
    Examples,
    area_under_roc,
    predict_class_probabilities,
    fit_logistic,
    fit_predict_forest,
)
from tests.support import assert_same_rows, run_sql


def compute_accuracy_and_auc(
    test: Examples, probabilities: np.ndarray, positive_label: int
) -> tuple[float, float]:
    """Return the accuracy and area under the ROC curve on the test set."""
    accuracy = (probabilities.argmax(axis=1) == test.y).mean()
    return accuracy, area_under_roc(
        test.y == positive_label, probabilities[:, positive_label]
    )


@pytest.mark.parametrize(
    ("task", "query"),
    [
        (STATUS, models.status_forest_experiment),
        (INTENSIFICATION, models.intensification_forest_experiment),
    ],
)
def test_experiment_metrics_match_predictions_and_reference_forest(
    spark, data_dir, task, query
):
    dataset = Examples.load(data_dir, task.name)
    train, test = dataset.split()
    result = query(spark, data_dir).orderBy("row_no").toPandas()
    probabilities = np.array(result.probability.tolist())
    probabilities = (
        np.column_stack([1 - probabilities, probabilities])
        if task.is_binary
        else probabilities
    )
    assert list(result.row_no) == list(test.row_no) and list(result.label) == list(
        test.y
    )
    assert (
        probabilities.shape[1] == dataset.y.max() + 1
        and probabilities.min() >= 0
        and np.allclose(probabilities.sum(axis=1), 1)
    )
    assert list(result.prediction) == list(probabilities.argmax(axis=1))
    reported_metrics = (*result.accuracy.unique(), *result.auc.unique())
    assert reported_metrics == pytest.approx(
        compute_accuracy_and_auc(test, probabilities, task.positive_label)
    )
    reference_probabilities = fit_predict_forest(train, test.x, task.is_binary)
    assert reported_metrics == pytest.approx(
        compute_accuracy_and_auc(test, reference_probabilities, task.positive_label),
        abs=0.03,
    )


def test_status_class_report_matches_metrics_computed_from_predictions(spark, odd_dir):
    predictions = models.status_forest_experiment(spark, odd_dir).toPandas()
    probabilities = np.array(predictions.probability.tolist())
    expected = []
    for status, code, _ in run_sql(STATUS_CODES, odd_dir).fetchall():
        actual = (predictions.label == code).to_numpy()
        predicted = (predictions.prediction == code).to_numpy()
        recall = predicted[actual].mean() if actual.any() else None
        precision = actual[predicted].mean() if predicted.any() else None
        auc = area_under_roc(actual, probabilities[:, code]) if actual.any() else None
        expected.append((status, actual.sum(), predicted.sum(), recall, precision, auc))
    assert_same_rows(models.status_forest_class_report(spark, odd_dir), expected)


def test_model_comparison_matches_reference_models(spark, data_dir):
    actual = {
        row[:2]: row[2:]
        for row in models.storm_model_comparison(spark, data_dir).collect()
    }
    expected = {}
    for task in TASKS:
        train, test = Examples.load(data_dir, task.name).split()
        references = {
            "forest": (fit_predict_forest(train, test.x, task.is_binary), 0.03),
            "logistic": (
                predict_class_probabilities(
                    test.x, fit_logistic(train, 0.3, task.is_binary)
                ),
                0.01,
            ),
            "majority": (np.tile(np.bincount(train.y), (len(test.y), 1)), 1e-12),
        }
        for model, (scores, tolerance) in references.items():
            accuracy, auc = compute_accuracy_and_auc(test, scores, task.positive_label)
            expected[task.name, model] = pytest.approx(
                (len(test.y), accuracy, auc), abs=tolerance
            )
    assert actual == expected


def test_tuning_cross_validates_with_folds_grouped_by_storm(spark, data_dir):
    dataset = Examples.load(data_dir, "intensification")
    result = models.intensification_forest_tuning(spark, data_dir).toPandas()
    assert (
        list(result.max_depth) == [2, 2, 2, 5, 5, 5, 8, 8, 8]
        and list(result.fold) == [0, 1, 2] * 3
    )
    mean_aucs = result.groupby("max_depth").auc.mean()
    for row in result.itertuples():
        train = dataset.where(dataset.fold != row.fold)
        test = dataset.where(dataset.fold == row.fold)
        _, reference_auc = compute_accuracy_and_auc(
            test, fit_predict_forest(train, test.x, True, row.max_depth), 1
        )
        assert (row.held_out, row.auc) == (
            len(test.y),
            pytest.approx(reference_auc, abs=0.03),
        )
        assert (row.mean_auc, row.chosen) == (
            pytest.approx(mean_aucs[row.max_depth]),
            row.max_depth == mean_aucs.idxmax(),
        )


def test_backtest_trains_on_earlier_seasons_only(spark, data_dir):
    dataset = Examples.load(data_dir, "intensification")
    rows = models.intensification_season_backtest(spark, data_dir).collect()
    assert [row.season for row in rows] == list(np.unique(dataset.season)[-3:])
    for row in rows:
        train = dataset.where(dataset.season < row.season)
        test = dataset.where(dataset.season == row.season)
        assert row[1:4] == (len(train.y), len(test.y), test.y.sum())
        assert row[4:] == pytest.approx(
            compute_accuracy_and_auc(test, fit_predict_forest(train, test.x, True), 1),
            abs=0.1,
        )


def test_feature_importance_ranks_maximum_wind_first_for_status(spark, data_dir):
    result = models.forest_feature_importance(spark, data_dir).toPandas()
    for _, features in result.groupby("task"):
        assert sorted(features.slot) == list(range(18)) and list(
            features["rank"]
        ) == list(range(1, 19))
        assert (
            features.importance.is_monotonic_decreasing
            and features.importance.sum() == pytest.approx(1)
        )
        assert np.allclose(
            features.term_importance,
            features.groupby("term").importance.transform("sum"),
        )
    assert result[result.task == "status"].term.iloc[0] == "maximumwind"


@pytest.mark.parametrize(
    "name",
    [name for name, query in QUERIES.items() if query.__module__ == models.__name__],
)
def test_model_queries_handle_empty_training_data(spark, empty_dir, name):
    fixed_row_counts = {"storm_model_comparison": 6, "intensification_forest_tuning": 9}
    assert len(QUERIES[name](spark, empty_dir).collect()) == fixed_row_counts.get(
        name, 0
    )
