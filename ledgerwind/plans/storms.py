"""Queries on storm observations and delivered files that do not require a fitted model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.operators.categories import CategoryIndex
from ledgerwind.operators.correlation import compute_correlations
from ledgerwind.operators.splits import keyed_split, random_split, train_and_test
from ledgerwind.operators.statistics import equal_frequency_boundaries
from ledgerwind.plans.inputs import (
    new_output_folder,
    storm_files,
    storm_observations,
    new_stream_folders,
)
from ledgerwind.storms.cleaning import build_cleaning_report
from ledgerwind.storms.current_fixes import current_fixes_table, track_current_fixes
from ledgerwind.storms.deliveries import parse_delivered_lines
from ledgerwind.storms.drift import compute_feature_drift, compute_status_code_drift
from ledgerwind.storms.features import STATUS_CODE, build_feature_arrays
from ledgerwind.storms.forest import ForestSettings
from ledgerwind.storms.observations import (
    MEASUREMENTS,
    NUMBER_COLUMNS,
    cast_observations,
    prepare_observations,
)
from ledgerwind.storms.tracks import find_track_mismatches
from ledgerwind.storms.type_inference import count_inferred_types
from ledgerwind.streaming.control import CATCH_UP


def storm_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the observations' numeric string columns to numbers, with nulls for unparseable values."""
    return cast_observations(storm_observations(spark, data_dir))


def storm_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the observations' numeric string columns and drop incomplete rows."""
    return prepare_observations(storm_observations(spark, data_dir))


def storm_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observations truncated or dropped during preparation, per column."""
    return build_cleaning_report(storm_observations(spark, data_dir))


def storm_track_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lagged values, such as the previous wind speed, that do not match the storm's previous fix."""
    return find_track_mismatches(storm_observations(spark, data_dir))


def status_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index storm statuses by descending frequency and save the index."""
    category_index = CategoryIndex.fit(storm_prepare(spark, data_dir), "status")
    category_index.save(new_output_folder(spark))
    return category_index.codes.toDF("status", STATUS_CODE, "observations")


def _with_status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add status codes to the prepared observations. Scanning twice is cheaper than materializing for one reuse."""
    prepared_df = storm_prepare(spark, data_dir)
    return CategoryIndex.fit(prepared_df, "status").encode(
        prepared_df, "status", STATUS_CODE
    )


def storm_status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and status code of each prepared observation."""
    return _with_status_codes(spark, data_dir).select("row_no", "status", STATUS_CODE)


def storm_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label and 18-element feature array of each prepared observation for both prediction tasks."""
    return build_feature_arrays(_with_status_codes(spark, data_dir))


def storm_keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic 70/30 train/test split shared by all runs and models."""
    return keyed_split(storm_prepare(spark, data_dir).select("row_no"), "row_no")


def storm_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate two random 70/30 train/test splits using seeds 1 and 2."""
    seeded_df = storm_prepare(spark, data_dir).select(
        F.explode(F.lit([1, 2])).alias("seed"), "row_no"
    )
    return random_split(seeded_df, "row_no", F.col("seed"))


def storm_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric columns to detect redundant features or target leakage."""
    return compute_correlations(storm_prepare(spark, data_dir), NUMBER_COLUMNS)


def storm_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measurement's boundaries for the 32 equal-frequency bins used by the random forest."""
    return equal_frequency_boundaries(
        storm_prepare(spark, data_dir), MEASUREMENTS, ForestSettings.bins
    )


def storm_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all delivered files into one typed DataFrame, using each file's own header."""
    return parse_delivered_lines(storm_files(data_dir).read(spark))


def storm_files_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivered files by column and inferred type."""
    return count_inferred_types(storm_files(data_dir).read(spark))


def storm_files_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert delivered records into the current fixes table, keeping the latest version of each fix."""
    output, checkpoint = new_stream_folders(spark)
    track_current_fixes(
        storm_files(data_dir).stream(spark), output, checkpoint, CATCH_UP
    ).awaitTermination()
    return current_fixes_table(spark, output).read()


def status_index_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivered file's frequency-based status codes with the training codes."""
    category_index = CategoryIndex.fit(storm_prepare(spark, data_dir), "status")
    return compute_status_code_drift(storm_files_load(spark, data_dir), category_index)


def storm_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measurement's drift between the training set and the delivered files."""
    train_df, _ = train_and_test(keyed_split(storm_prepare(spark, data_dir), "row_no"))
    return compute_feature_drift(train_df, storm_files_load(spark, data_dir))
