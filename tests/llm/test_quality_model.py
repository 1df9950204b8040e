import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwind.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    TrainingConfig,
)
from ledgerwind.llm.quality_features import FeatureSpace
from ledgerwind.llm.quality_model import fit_quality_model
from ledgerwind.llm.queries import quality_scores, read_table
from ledgerwind.runtime.frames import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, prose
from tests.support import assert_same_rows, get_executed_plan

SHORT_TRAINING_CONFIG = TrainingConfig(steps=100, batch_rows=32)


def to_sparse_rows(matrix):
    row_indices, col_indices = np.nonzero(matrix)
    return SparseRows(
        np.searchsorted(row_indices, np.arange(len(matrix) + 1)),
        col_indices,
        matrix[row_indices, col_indices],
    )


def make_random_features_and_model():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(6, 5)) * (rng.random((6, 5)) < 0.7)
    features[:, 0] = 1
    return features, FactorisationMachine(
        0.3, rng.normal(size=5), rng.normal(size=(3, 5))
    )


def test_linear_time_score_matches_pairwise_sum():
    features, model = make_random_features_and_model()
    pair_weights = model.factors.T @ model.factors
    interactions = [
        sum(pair_weights[i, j] * row[i] * row[j] for i, j in combinations(range(5), 2))
        for row in features
    ]
    logits = model.bias + features @ model.weights + interactions
    assert model.probabilities(to_sparse_rows(features)) == pytest.approx(
        1 / (1 + np.exp(-logits))
    )


def test_gradient_matches_finite_differences():
    (features, model), labels, epsilon = (
        make_random_features_and_model(),
        np.array([0, 1, 1, 0, 1, 0]),
        1e-6,
    )

    def log_loss():
        return -np.log(
            np.abs(1 - labels - model.probabilities(to_sparse_rows(features)))
        ).mean()

    _, *gradients = model.gradient(to_sparse_rows(features), labels)
    for parameters, gradient in zip(
        (model.weights, model.factors), gradients, strict=True
    ):
        for index in np.ndindex(parameters.shape):
            baseline_loss = log_loss()
            parameters[index] += epsilon
            assert (log_loss() - baseline_loss) / epsilon == pytest.approx(
                gradient[index], abs=1e-3
            )


def test_learns_nonlinear_feature_interaction():
    features = np.random.default_rng(2).choice([-1.0, 1.0], (200, 4))
    labels = (features[:, 0] == features[:, 1]).astype(float)
    model = FactorisationMachine.fit(
        to_sparse_rows(features), labels, 4, TrainingConfig()
    )
    assert np.array_equal(model.probabilities(to_sparse_rows(features)) > 0.5, labels)


def test_held_out_recall_meets_threshold_for_both_classes(spark, data_dir, sample_rows):
    result_df = quality_scores(spark, data_dir)
    scores = result_df.collect()
    labels = dict(
        read_table(spark, data_dir, "labels").select("doc_id", "quality").collect()
    )
    assert len(scores) == len(sample_rows) and "Exchange" not in get_executed_plan(
        result_df
    )
    for row in scores:
        assert (row.held_out, row.predicted) == (
            zlib.crc32(str(row.doc_id).encode()) % 4 == 2,
            row.score >= 0.7,
        )
    for label, min_recall in ((0, 0.9), (1, 0.97)):
        assert (
            np.mean(
                [
                    r.predicted == label
                    for r in scores
                    if r.held_out and labels.get(r.doc_id) == label
                ]
            )
            >= min_recall
        )


def test_scores_edge_case_rows_without_leaking_held_out_labels(spark, corpus_dir):
    labels = [
        (7, 0),
        (7, 0),
        (8, 0),
        (10, 1),
        (50, 1),
        (50, None),
        (None, 1),
        (999, 0),
        (4, 5),
    ]
    held_out_labels = [
        (doc_id, 1) for doc_id in range(12) if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert held_out_labels
    scores = quality_scores(spark, corpus_dir(EDGE_CASE_ROWS, labels=labels)).collect()
    assert_same_rows(
        [[row.doc_id] for row in scores], [[doc_id] for doc_id, _ in EDGE_CASE_ROWS]
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert_same_rows(
        quality_scores(
            spark, corpus_dir(EDGE_CASE_ROWS, labels=labels + held_out_labels)
        ),
        scores,
    )


def test_learns_from_metadata_alone_regardless_of_partitioning(spark):
    corpus_df = spark.range(40).selectExpr(
        "id AS doc_id", "'same text' AS text", "if(id % 2 = 0, 'a', NULL) AS site"
    )
    labels_df = corpus_df.select(
        "doc_id", F.col("site").isNull().cast("int").alias("label")
    )
    feature_space = FeatureSpace(("site",))
    model, repartitioned_model = (
        fit_quality_model(
            corpus_df.repartition(n),
            labels_df,
            feature_space,
            SHORT_TRAINING_CONFIG,
            sample_rows=20,
        )
        for n in (1, 3)
    )
    assert np.array_equal(model.machine.factors, repartitioned_model.machine.factors)
    assert all(
        (row.score > 0.5) == row.doc_id % 2 for row in model.score(corpus_df).collect()
    )


@pytest.mark.parametrize(
    ("bound", "most_rows"), [({"sample_rows": 7}, 7), ({"sample_entries": 500}, 5)]
)
def test_training_sample_respects_limits_with_duplicate_ids(
    spark, monkeypatch, bound, most_rows
):
    sample_sizes = []
    monkeypatch.setattr(
        FactorisationMachine,
        "fit",
        lambda rows, labels, *_: sample_sizes.append(len(labels)),
    )
    labels_df = create_small_dataframe(
        spark, [(doc_id, doc_id % 2) for doc_id in range(30)], "doc_id long, label int"
    )
    fit_quality_model(
        make_documents(spark, [(seed % 30, prose(seed)) for seed in range(90)]),
        labels_df,
        **bound
    )
    assert most_rows - 1 <= sample_sizes[0] <= most_rows


def test_empty_tables(spark, corpus_dir):
    assert quality_scores(spark, corpus_dir([], labels=[(1, 1)])).collect() == []
    assert [
        row.score
        for row in quality_scores(spark, corpus_dir([(1, "text")], labels=[])).collect()
    ] == [0.5]
