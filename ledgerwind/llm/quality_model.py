"""Document quality classifier: a factorisation machine over hashed words, text statistics and metadata.

Pairwise interactions let it learn, for example, that a low ratio of distinct words is normal in a long text but
signals poor quality in a short one. Features are computed on the executors. The fixed-size model is trained on a
bounded sample of the labelled documents, then broadcast to score every document in one scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwind.llm.arrays import prefix_sums
from ledgerwind.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    TrainingConfig,
)
from ledgerwind.llm.quality_features import FeatureSpace, statistic_indices
from ledgerwind.llm.workers import map_batches, slice_batches
from ledgerwind.runtime.scratch import working_tables

SAMPLE_ROWS = 20_000
SAMPLE_ENTRIES = 12_000_000

_MAX_Z_SCORE = 6


@dataclass(frozen=True)
class _FeatureScaler:
    """Scales the text statistics to zero mean and unit variance, and clips outliers."""

    means: np.ndarray
    spreads: np.ndarray

    @classmethod
    def of(cls, rows: SparseRows) -> _FeatureScaler:
        stats = rows.values[statistic_indices(rows)].astype(np.float64)
        means = stats.sum(axis=0) / max(1, len(stats))
        return cls(
            means,
            np.sqrt(np.square(stats - means).sum(axis=0) / max(1, len(stats))) + 0.01,
        )

    def apply(self, rows: SparseRows) -> SparseRows:
        values = rows.values.copy()
        indices = statistic_indices(rows)
        values[indices] = np.clip(
            (values[indices] - self.means) / self.spreads, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        return replace(rows, values=values)


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. It holds only small arrays, so it can be pickled and used on another corpus."""

    space: FeatureSpace
    scaling: _FeatureScaler
    machine: FactorisationMachine

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each document's ``score``, the probability of label 1. Null and empty texts are also scored."""
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)

        def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            model = broadcast_model.value
            for batch in slice_batches(batches, "text"):
                yield [
                    batch["doc_id"],
                    model.machine.probabilities(
                        model.scaling.apply(model.space.rows(batch))
                    ),
                ]

        return map_batches(
            self.space.inputs(documents), score_batches, "doc_id long, score double"
        )


def _sample_labels(labels: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` labelled ids in seeded hash order, averaging the labels of each id."""
    valid_labels = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("label").cast("double").alias("label"),
    )
    valid_labels = valid_labels.where(
        F.col("doc_id").isNotNull() & F.col("label").between(0, 1)
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    sample_key = F.xxhash64("doc_id", F.lit(seed)) / 2.0**64 + 0.5
    # Downsample first so that each task does not send a full sample's worth of rows to the final sort.
    sample_fraction = (2 * max_rows + 100) / max(1, mean_labels.count())
    return (
        mean_labels.where(sample_key <= sample_fraction)
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )


def _build_training_rows(
    documents: DataFrame, sampled_labels: DataFrame, feature_space: FeatureSpace
) -> DataFrame:
    """Compute features for the sampled documents, deduplicated by ``doc_id``."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_batches(batches, "text"):
            rows = feature_space.rows(batch)
            list_arrays = [
                pa.ListArray.from_arrays(rows.bounds, column)
                for column in (rows.features, rows.values)
            ]
            yield [batch["doc_id"], batch["label"], np.diff(rows.bounds), *list_arrays]

    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64("text", "metadata"))
    )
    labelled = (
        feature_space.inputs(documents)
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("turn", row_number)
    )
    schema = "doc_id long, label double, entries long, features array<int>, values array<float>"
    return map_batches(labelled.where(F.col("turn") == 1), featurize, schema)


def _collect_training_rows(
    training_rows: DataFrame, max_entries: int, seed: int
) -> pa.Table:
    """Collect materialized training rows, selected in seeded hash order up to ``max_entries`` total feature values."""
    sample_key = F.xxhash64("doc_id", F.lit(seed))
    row_sizes = (
        training_rows.select(sample_key.alias("lot"), "entries")
        .toArrow()
        .sort_by("lot")
    )
    cutoff_index = np.searchsorted(
        np.cumsum(row_sizes["entries"].to_numpy()), max_entries, "right"
    )
    if cutoff_index < len(row_sizes):
        training_rows = training_rows.where(
            sample_key < row_sizes["lot"][cutoff_index].as_py()
        )
    return training_rows.toArrow().sort_by("doc_id")


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    feature_space: FeatureSpace = FeatureSpace(),
    config: TrainingConfig = TrainingConfig(),
    sample_rows: int = SAMPLE_ROWS,
    sample_entries: int = SAMPLE_ENTRIES,
) -> QualityModel:
    """Fit a quality model on a uniform sample of ``labels`` (``doc_id`` and a ``label`` of 0 or 1).

    The sample is capped at ``sample_rows`` documents and ``sample_entries`` feature values of eight bytes each.
    Neither the sample nor the model depends on input partitioning. Null, out-of-range and unmatched labels are
    ignored, and multiple labels for one id are averaged. With no valid labels, every score is 0.5.
    """
    with working_tables(documents.sparkSession) as store:
        sampled_labels = _sample_labels(labels, sample_rows, config.seed)
        table = _collect_training_rows(
            store(_build_training_rows(documents, sampled_labels, feature_space)),
            sample_entries,
            config.seed,
        )
    feature_indices, values = (
        table[name].combine_chunks().flatten().to_numpy()
        for name in ("features", "values")
    )
    rows = SparseRows(prefix_sums(table["entries"].to_numpy()), feature_indices, values)
    scaler = _FeatureScaler.of(rows)
    classifier = FactorisationMachine.fit(
        scaler.apply(rows), table["label"].to_numpy(), feature_space.size, config
    )
    return QualityModel(feature_space, scaler, classifier)
