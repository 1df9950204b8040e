"""Linear and logistic regression models for the storm prediction tasks, and their weights."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwind.operators.metrics import regression_metrics
from ledgerwind.runtime.frames import create_small_dataframe
from ledgerwind.runtime.tasks import coalesce_small_partitions
from ledgerwind.storms.evaluation import (
    InsufficientDataError,
    TooManyStatusesError,
    classify,
)
from ledgerwind.storms.features import PredictionTask, TrainingData

logger = logging.getLogger(__name__)

WEIGHT_SCHEMA = "slot int, term string, weight double"

# Each iteration runs a Spark job. Below this many rows per task, startup overhead exceeds the compute time.
_LOGISTIC_ROWS_PER_TASK = 100_000


def _build_weight_rows(
    task: PredictionTask, intercept: float, weights: Sequence[float]
) -> list[tuple[int, str, float]]:
    """Build rows matching :data:`WEIGHT_SCHEMA`, with the intercept at slot -1."""
    term_weights = zip(("intercept", *task.slots), (intercept, *weights), strict=True)
    return [
        (slot, term, float(weight))
        for slot, (term, weight) in enumerate(term_weights, start=-1)
    ]


@dataclass(frozen=True)
class LeastSquares:
    """Ordinary least squares regression with an intercept. The label is treated as numeric."""

    task: PredictionTask
    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame, task: PredictionTask) -> LeastSquares:
        """Fit by solving the normal equations, which are aggregated in a single pass over the rows.

        Duplicate and constant features are excluded. They would make the system singular, and MLlib would
        fall back to an iterative solver.
        """
        columns = list(dict.fromkeys(task.slots))
        row_count, *has_variance = train_df.agg(
            F.count("*"), *(F.min(name) < F.max(name) for name in columns)
        ).first()
        if not row_count:
            raise InsufficientDataError(f"no training rows for {task.name}")
        feature_columns = list(compress(columns, has_variance)) or columns[:1]
        features_df = VectorAssembler(
            inputCols=feature_columns, outputCol="features"
        ).transform(train_df.select("label", *feature_columns))
        model = LinearRegression(
            solver="normal", regParam=0.0, maxIter=1000, tol=1e-12
        ).fit(features_df)
        return cls(
            task,
            model.intercept,
            dict(
                zip(feature_columns, model.coefficients.toArray().tolist(), strict=True)
            ),
        )

    def predict(self, examples_df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, without rounding or clipping."""
        weighted_features = (
            F.col(name) * weight for name, weight in self.weights.items()
        )
        return examples_df.withColumn(
            "prediction", sum(weighted_features, F.lit(self.intercept))
        )

    def terms(self) -> list[tuple[int, str, float]]:
        """Return the intercept and weights on the original scale. Duplicate features split their weight equally."""
        slots = self.task.slots
        return _build_weight_rows(
            self.task,
            self.intercept,
            [self.weights.get(name, 0.0) / slots.count(name) for name in slots],
        )


@dataclass(frozen=True)
class LinearExperiment:
    """Results of a linear regression run: test set predictions, feature weights and test metrics."""

    predictions: DataFrame
    weights: DataFrame
    rmse: float | None
    r2: float | None

    def show(self, num_predictions: int = 20) -> None:
        """Print the first predictions, the weights and the metrics."""
        self.predictions.select("row_no", "label", "prediction").show(num_predictions)
        self.weights.show(truncate=False)
        print(f"RMSE: {self.rmse}\nR squared: {self.r2}")


def run_linear_experiment(data: TrainingData, task: PredictionTask) -> LinearExperiment:
    """Fit least squares on the training set and evaluate it on the test set."""
    train_df, test_df = data.train_and_test(task)
    model = LeastSquares.fit(train_df, task)
    predictions_df = model.predict(test_df)
    metrics = regression_metrics(predictions_df).first()
    weights_df = create_small_dataframe(
        train_df.sparkSession, model.terms(), WEIGHT_SCHEMA
    )
    return LinearExperiment(predictions_df, weights_df, metrics.rmse, metrics.r2)


@dataclass(frozen=True)
class LogisticSettings:
    """Hyperparameters for minimising mean log loss plus an elastic-net penalty on the standardised weights.

    ``l1_share`` is the L1 fraction of the penalty; the rest is L2 (half the squared weights). With
    ``until_converged``, a warning is logged if the fit reaches ``max_iterations``.
    """

    penalty: float = 0.3
    l1_share: float = 0.8
    max_iterations: int = 10
    tolerance: float = 1e-6
    until_converged: bool = False
    max_classes: int = 1000


CONVERGENCE_SETTINGS = LogisticSettings(max_iterations=500, until_converged=True)


@dataclass(frozen=True)
class Logistic:
    """Binomial logistic regression for intensification, multinomial for status.

    ``labels`` lists the labels present in the training set. The model is trained on indices into that list,
    because a class with no rows has no finite optimal intercept.
    """

    task: PredictionTask
    labels: list[int]
    model: LogisticRegressionModel
    converged: bool

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        task: PredictionTask,
        settings: LogisticSettings = LogisticSettings(),
    ) -> Logistic:
        class_counts = dict(
            train_df.groupBy("label").count().take(settings.max_classes + 1)
        )
        if len(class_counts) > settings.max_classes:
            raise TooManyStatusesError(
                f"more than {settings.max_classes} statuses: clean them, or raise max_classes"
            )
        labels = sorted(class_counts)
        if len(labels) < (2 if task.is_binary else 1):
            raise InsufficientDataError(
                f"the training rows for {task.name} hold only the labels {labels}"
            )
        estimator = LogisticRegression(
            family="binomial" if task.is_binary else "multinomial",
            regParam=settings.penalty,
            elasticNetParam=settings.l1_share,
            maxIter=settings.max_iterations,
            tol=settings.tolerance,
        )
        label_index = F.array_position(F.lit(labels), F.col("label")) - 1
        examples_df = train_df.select(label_index.alias("label"), "features")
        model = estimator.fit(
            coalesce_small_partitions(
                examples_df, sum(class_counts.values()), _LOGISTIC_ROWS_PER_TASK
            )
        )
        converged = model.summary.totalIterations < settings.max_iterations
        if settings.until_converged and not converged:
            logger.warning(
                "the logistic fit for %s did not converge with %s", task.name, settings
            )
        return cls(task, labels, model, converged)

    @property
    def objective(self) -> float:
        """The final regularised training loss."""
        return self.model.summary.objectiveHistory[-1]

    def terms(self) -> list[tuple[int, int, str, float]]:
        """Return (label, slot, term, weight) rows on the original scale. A binomial model reports only label 1."""
        labels = [1] if self.task.is_binary else self.labels
        # With a single label every intercept fits equally well, and MLlib reports an infinite one.
        intercepts = (
            self.model.interceptVector.toArray() if len(self.labels) > 1 else [0.0]
        )
        label_coefficients = zip(
            labels, intercepts, self.model.coefficientMatrix.toArray(), strict=True
        )
        return [
            (label, *term)
            for label, intercept, weights in label_coefficients
            for term in _build_weight_rows(self.task, intercept, weights)
        ]

    def predict(self, examples_df: DataFrame) -> DataFrame:
        """Add ``prediction`` and a ``probability`` array indexed by label, up to the largest training label."""
        scored_df = classify(self.model, examples_df, self.task, len(self.labels)).drop(
            "rawPrediction"
        )
        probability_by_label = F.map_from_arrays(F.lit(self.labels), "probability")
        all_labels = F.sequence(F.lit(0), F.lit(self.labels[-1]))
        probability = F.transform(
            all_labels,
            lambda label: F.coalesce(
                F.try_element_at(probability_by_label, label), F.lit(0.0)
            ),
        )
        return scored_df.withColumns(
            {
                "probability": probability,
                "prediction": F.get(F.lit(self.labels), "prediction"),
            }
        )

    def log_loss(self, examples_df: DataFrame) -> float | None:
        """Compute a binomial model's mean log loss from the log odds, which stay finite when probabilities saturate."""
        log_odds_df = classify(self.model, examples_df, self.task, 2).select(
            F.get("rawPrediction", "label").alias("odds")
        )
        log_odds = F.col("odds")
        return log_odds_df.agg(
            F.avg(F.greatest(-log_odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds))))
        ).first()[0]


def fit_logistic_weights(
    data: TrainingData,
    task: PredictionTask,
    settings: LogisticSettings = LogisticSettings(),
) -> DataFrame:
    """Fit on the training set and return the weights per label, or an empty DataFrame if there is too little data."""
    train_df, _ = data.train_and_test(task)
    try:
        terms = Logistic.fit(train_df, task, settings).terms()
    except InsufficientDataError:
        terms = []
    return create_small_dataframe(
        train_df.sparkSession, terms, f"label int, {WEIGHT_SCHEMA}"
    )
