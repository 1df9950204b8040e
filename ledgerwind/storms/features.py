"""Definitions, labels and feature vectors for the two prediction tasks."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwind.operators.categories import CategoryIndex
from ledgerwind.operators.splits import keyed_split, random_split, train_and_test
from ledgerwind.runtime.scratch import Materializer, materialize
from ledgerwind.storms.observations import prepare_observations

STATUS_CODE = "status_code"


@dataclass(frozen=True)
class PredictionTask:
    """A model's label column and its ordered feature columns."""

    name: str
    label: str
    slots: tuple[str, ...]

    @property
    def is_binary(self) -> bool:
        return self.label != STATUS_CODE

    @property
    def positive_label(self) -> int:
        """The positive class for ROC curves: rapid intensification, or the most frequent status."""
        return 1 if self.is_binary else 0

    def has_label(self) -> Column:
        """Return a predicate matching prepared rows that have a valid label for this task."""
        return F.col(self.label).isin(0, 1) if self.is_binary else F.lit(True)


def _slots(other_label: str) -> tuple[str, ...]:
    """Return the 18 feature columns. ``initialmax`` appears twice, and index 6 holds the other task's label."""
    return (
        "latitude",
        "initialmax",
        "longitude",
        "maximumwind",
        "diff",
        "maximumwind_p",
        other_label,
        "i",
        "n",
        "persistence",
        "product",
        "initialmax",
        "speed",
        "speed_z",
        "speed_m",
        "jday",
        "latitude_p",
        "longitude_p",
    )


STATUS = PredictionTask("status", STATUS_CODE, _slots("rapid_int"))
INTENSIFICATION = PredictionTask("intensification", "rapid_int", _slots(STATUS_CODE))
TASKS = (STATUS, INTENSIFICATION)


def _categorical_metadata(num_categories: int) -> dict:
    """Return metadata marking a column as nominal codes below ``num_categories``, so MLlib uses categorical splits."""
    return {"ml_attr": {"type": "nominal", "num_vals": num_categories}}


def assemble_features(
    df: DataFrame, task: PredictionTask, num_statuses: int
) -> DataFrame:
    """Add the task's ``features`` vector. The status feature reserves one extra code for unseen statuses."""
    input_columns = ["_status" if name == STATUS_CODE else name for name in task.slots]
    if STATUS_CODE in task.slots:
        # VectorAssembler only propagates metadata from columns of type double.
        status = (
            F.col(STATUS_CODE)
            .cast("double")
            .alias("_status", metadata=_categorical_metadata(num_statuses + 1))
        )
        df = df.select("*", status)
    return (
        VectorAssembler(inputCols=input_columns, outputCol="features")
        .transform(df)
        .drop("_status")
    )


@dataclass(frozen=True)
class TrainingData:
    """Prepared observations with ``status_code`` and ``subset`` columns, and the index used to encode statuses."""

    rows: DataFrame
    statuses: CategoryIndex

    @classmethod
    def from_observations(
        cls,
        raw_df: DataFrame,
        split_seed: int | None = None,
        store: Materializer = materialize,
    ) -> TrainingData:
        """Prepare observations, split them 70/30 by ``row_no`` and index statuses. ``split_seed`` selects a random split.

        The prepared rows are materialized so that each training pass avoids parsing the strings again.
        """
        prepared_df = prepare_observations(raw_df)
        if split_seed is None:
            return cls.from_prepared(
                store(keyed_split(prepared_df, "row_no").drop("bucket_no"))
            )
        return cls.from_prepared(store(random_split(prepared_df, "row_no", split_seed)))

    @classmethod
    def from_prepared(cls, prepared_df: DataFrame) -> TrainingData:
        """Fit and apply a status index to prepared rows that are already materialized."""
        status_index = CategoryIndex.fit(prepared_df, "status")
        return cls(
            status_index.encode(prepared_df, "status", STATUS_CODE), status_index
        )

    def classes(self, task: PredictionTask) -> int:
        return 2 if task.is_binary else self.statuses.size

    def where(self, condition: Column) -> TrainingData:
        """Return a filtered copy with the same status index.

        Spark cannot push filters down past VectorAssembler, so filtering :meth:`examples` builds a vector for every row.
        """
        return replace(self, rows=self.rows.where(condition))

    def examples(self, task: PredictionTask) -> DataFrame:
        """Return the rows with a valid label for the task, adding ``label`` and ``features`` columns."""
        # MLlib's classifiers need at least two classes, even if only one occurs.
        label = F.col(task.label).alias(
            "label", metadata=_categorical_metadata(max(self.classes(task), 2))
        )
        return assemble_features(
            self.rows.where(task.has_label()).select("*", label),
            task,
            self.statuses.size,
        )

    def train_and_test(self, task: PredictionTask) -> tuple[DataFrame, DataFrame]:
        train_df, test_df = train_and_test(self.rows)
        return replace(self, rows=train_df).examples(task), replace(
            self, rows=test_df
        ).examples(task)


def build_feature_arrays(encoded_df: DataFrame) -> DataFrame:
    """Build each task's ``label`` and plain ``features`` array from prepared rows with a ``status_code``."""
    task_structs = [
        F.struct(
            F.lit(task.name).alias("task"),
            "row_no",
            F.col(task.label).alias("label"),
            F.array(*task.slots).alias("features"),
            task.has_label().alias("has_label"),
        )
        for task in TASKS
    ]
    return (
        encoded_df.select(F.inline(F.array(*task_structs)))
        .where("has_label")
        .drop("has_label")
    )
