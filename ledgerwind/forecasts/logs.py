"""Schemas and validation for the two forecast logs: storm class predictions and rapid intensification scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwind.functions.numbers import is_finite

_COMMON_FIELDS = (
    "forecast_id bigint, model_name string, issued_at timestamp_ntz, label int"
)
STATUS_LOG_SCHEMA = f"{_COMMON_FIELDS}, prediction int, probability array<double>"
INTENSIFICATION_LOG_SCHEMA = f"{_COMMON_FIELDS}, score double"


def filter_valid_scores(forecasts: DataFrame) -> DataFrame:
    """Return the intensification forecasts that can be evaluated: those with a 0 or 1 label and a finite score."""
    return forecasts.where(F.col("label").isin(0, 1) & is_finite(F.col("score")))
