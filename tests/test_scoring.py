import numpy as np
import pytest

from ledgerwind.plans import models
from ledgerwind.plans.inputs import storm_files, training_data
from ledgerwind.plans.storms_sql import STATUS_CODES, WITH_STORMS
from ledgerwind.storms.features import INTENSIFICATION, STATUS
from ledgerwind.storms.observations import MEASUREMENTS
from tests.plain_models import STATUS_SLOT, Examples, fit_predict_forest
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def data(spark, odd_dir):
    return training_data(spark, odd_dir)


def get_scorable_rows(data_dir, task):
    """Return the (file_id, line_no) keys and feature matrix of delivered rows with no null features for the task."""
    sql = f"""{WITH_STORMS}, coded AS (
            SELECT delivered.*, if(status IS NULL, NULL, coalesce(status_code, (SELECT count(*) FROM status_codes)))
                AS status_code
            FROM delivered LEFT JOIN status_codes USING (status))
        SELECT file_id, line_no, [{", ".join(task.slots)}] AS slots FROM coded
        WHERE list_count(slots) = 18 ORDER BY 1, 2"""
    rows = run_sql(sql, data_dir).fetchall()
    return [row[:2] for row in rows], np.array([row[2] for row in rows])


def test_intensification_scores_match_reference_forest_in_batch_and_stream(
    spark, data_dir
):
    row_keys, features = get_scorable_rows(data_dir, INTENSIFICATION)
    train, _ = Examples.load(data_dir, "intensification").split()
    result = (
        models.intensification_score_files(spark, data_dir)
        .orderBy("file_id", "line_no")
        .toPandas()
    )
    assert list(zip(result.file_id, result.line_no, strict=True)) == row_keys
    assert list(result.status_code) == list(features[:, STATUS_SLOT])
    assert list(result.prediction) == list(result.probability > 0.5)
    assert (
        result.prediction == fit_predict_forest(train, features, True).argmax(axis=1)
    ).mean() >= 0.95

    line_counts_sql = f"""{WITH_STORMS}
        SELECT file_id, count(line_no) FROM storm_files LEFT JOIN delivered USING (file_id) GROUP BY 1"""
    file_groups = result.groupby("file_id")
    scores = {
        file_id: (len(rows), rows.prediction.sum(), rows.probability.max())
        for file_id, rows in file_groups
    }
    expected = [
        (file_id, count, *scores.get(file_id, (0, 0, None)))
        for file_id, count in run_sql(line_counts_sql, data_dir).fetchall()
    ]
    assert_same_rows(models.intensification_score_stream(spark, data_dir), expected)


def test_predicted_statuses_match_reference_forest(spark, data_dir):
    row_keys, features = get_scorable_rows(data_dir, STATUS)
    train, _ = Examples.load(data_dir, "status").split()
    labels = np.array(
        [
            row[0]
            for row in run_sql(
                f"{STATUS_CODES} ORDER BY status_code", data_dir
            ).fetchall()
        ]
    )
    result = (
        models.status_saved_model_scoring(spark, data_dir)
        .orderBy("file_id", "line_no")
        .toPandas()
    )
    assert list(zip(result.file_id, result.line_no, strict=True)) == row_keys
    assert result.confidence.between(0, 1, inclusive="right").all()
    assert (
        result.predicted_status
        == labels[fit_predict_forest(train, features, False).argmax(axis=1)]
    ).mean() >= 0.9


def test_scores_all_complete_observations_with_high_holdout_accuracy(spark, data_dir):
    result = models.intensification_score_observations(spark, data_dir).toPandas()
    not_null_filter = " AND ".join(
        f"{name} IS NOT NULL" for name in ("status", *MEASUREMENTS)
    )
    expected = run_sql(
        f"{WITH_STORMS} SELECT row_no FROM converted WHERE {not_null_filter}", data_dir
    ).fetchall()
    assert_same_rows(zip(result.row_no), expected)
    holdout = result[
        result.row_no.isin(Examples.load(data_dir, "intensification").split()[1].row_no)
    ]
    assert (holdout.prediction == holdout.rapid_int).mean() > 0.9
