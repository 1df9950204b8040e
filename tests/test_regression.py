import logging
from dataclasses import replace

import numpy as np
import pytest

from ledgerwind.plans import models
from ledgerwind.plans.inputs import storm_files, storm_observations
from ledgerwind.storms.features import INTENSIFICATION, STATUS, TASKS, TrainingData
from ledgerwind.storms.regression import (
    Logistic,
    fit_logistic_weights,
    run_linear_experiment,
)
from tests.plain_models import (
    Examples,
    fit_logistic,
    fit_least_squares,
    log_loss,
    logistic_objective,
    add_intercept,
)
from tests.samples import OBSERVATION_SCHEMA, create_dataframe, make_observation

parametrize_data_dirs = pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])


@parametrize_data_dirs
@pytest.mark.parametrize(
    ("task", "query"),
    [
        ("status", models.status_linear_experiment),
        ("intensification", models.intensification_linear_experiment),
    ],
)
def test_linear_predictions_match_least_squares(
    spark, request, capsys, tables, task, query
):
    input_dir = request.getfixturevalue(tables)
    train, test = Examples.load(input_dir, task).split()
    result = query(spark, input_dir).orderBy("row_no").toPandas()
    assert list(zip(result.row_no, result.label, strict=True)) == list(
        zip(test.row_no, test.y, strict=True)
    )
    prediction_diff = result.prediction - add_intercept(test.x) @ fit_least_squares(
        train
    )
    assert np.sqrt((prediction_diff**2).mean()) <= 0.01 * train.y.std()
    mse = ((result.prediction - test.y) ** 2).mean()
    assert result.rmse.unique() == pytest.approx([np.sqrt(mse)])
    assert result.r2.unique() == pytest.approx([1 - mse / test.y.var()])
    stdout = capsys.readouterr().out
    assert "only showing top 20 rows" in stdout and "intercept" in stdout


@parametrize_data_dirs
def test_linear_weights_minimize_training_mse(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    result = (
        models.storm_linear_coefficients(spark, input_dir).orderBy("slot").toPandas()
    )
    for task in TASKS:
        train, _ = Examples.load(input_dir, task.name).split()
        rows = result[result.task == task.name]
        assert list(zip(rows.slot, rows.term, strict=True)) == list(
            enumerate(["intercept", *task.slots], start=-1)
        )
        design_matrix = add_intercept(train.x)
        mse, min_mse = (
            ((design_matrix @ weights - train.y) ** 2).mean()
            for weights in (rows.weight, fit_least_squares(train))
        )
        assert mse <= min_mse + 1e-4 * train.y.var()


def test_linear_fit_handles_collinear_features(spark, data_dir, tmp_path):
    collinear_df = storm_observations(spark, data_dir).where(
        "try_cast(diff AS int) = maximumwind - try_cast(maximumwind_p AS int)"
    )
    collinear_df.write.parquet(str(tmp_path / "storm_observations.parquet"))
    storm_files(data_dir).read(spark).write.parquet(
        str(tmp_path / "storm_files.parquet")
    )
    result = models.storm_linear_coefficients(spark, str(tmp_path)).toPandas()
    for task, rows in result.groupby("task"):
        train, test = Examples.load(str(tmp_path), task).split()
        prediction_diff = add_intercept(test.x) @ (
            rows.weight - fit_least_squares(train)
        )
        assert np.sqrt((prediction_diff**2).mean()) <= 0.001 * train.y.std()


@parametrize_data_dirs
@pytest.mark.parametrize(
    ("task", "query"),
    [
        (STATUS, models.status_logistic_fit),
        (INTENSIFICATION, models.intensification_logistic_fit),
    ],
)
def test_logistic_objective_is_near_minimum_after_ten_iterations(
    spark, request, tables, task, query
):
    input_dir = request.getfixturevalue(tables)
    train, _ = Examples.load(input_dir, task.name).split()
    result = query(spark, input_dir).toPandas()
    if not task.is_binary:
        assert list(result.label) == list(np.repeat(np.unique(train.y), 19))
    objective = logistic_objective(train, result.weight.to_numpy().reshape(-1, 19), 0.3)
    min_objective = logistic_objective(
        train, fit_logistic(train, 0.3, task.is_binary), 0.3
    )
    class_priors = np.unique(train.y, return_counts=True)[1] / len(train.y)
    assert (
        objective
        <= min_objective
        + 0.001
        + (-(class_priors * np.log(class_priors)).sum() - min_objective) / 4
    )


def test_regularization_path_converges_for_each_penalty(spark, data_dir, caplog):
    train, test = Examples.load(data_dir, "intensification").split()
    rows = models.intensification_logistic_path(spark, data_dir).collect()
    assert [row[:2] for row in rows] == list(
        enumerate([0.3, 0.1, 0.03, 0.01, 0.003], start=1)
    )
    for row in rows:
        optimal_weights = fit_logistic(train, row.penalty, binomial=True)
        assert row.objective == pytest.approx(
            logistic_objective(train, optimal_weights, row.penalty), rel=0.001
        )
        assert row.test_log_loss == pytest.approx(
            log_loss(test, optimal_weights), rel=0.002
        )
    assert "did not converge" not in caplog.text


def test_single_class_input_yields_finite_weights_or_no_model(spark):
    raw_df = create_dataframe(
        spark,
        [make_observation(row_no, maximumwind=row_no) for row_no in range(30)],
        OBSERVATION_SCHEMA,
    )
    data = TrainingData.from_observations(raw_df)
    assert [row.weight for row in fit_logistic_weights(data, STATUS).collect()] == [
        0.0
    ] * 19
    assert fit_logistic_weights(data, INTENSIFICATION).collect() == []
    experiment = run_linear_experiment(data, STATUS)
    assert (experiment.rmse, experiment.r2) == (0.0, None)


def test_label_missing_from_training_data_is_never_predicted(spark):
    wind_speeds = {"TS": 50, "HU": 100, "TD": 20}
    statuses = ["TS"] * 30 + ["HU"] * 25 + ["TD"] * 20
    rows = [
        make_observation(row_no, status=status, maximumwind=wind_speeds[status])
        for row_no, status in enumerate(statuses)
    ]
    data = TrainingData.from_observations(
        create_dataframe(spark, rows, OBSERVATION_SCHEMA)
    )
    train_df = data.examples(STATUS).where("label != 1")
    model = Logistic.fit(train_df, STATUS)
    assert {term[0] for term in model.terms()} == {0, 2}
    assert {
        (row.label, row.prediction, row.probability[1])
        for row in model.predict(train_df).collect()
    } == {
        (0, 0, 0.0),
        (2, 2, 0.0),
    }
