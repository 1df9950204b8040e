"""Every ready-made query with an exact result against its statement in DuckDB's SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerwind.plans import (
    forecasts,
    forecasts_sql,
    ledgers,
    ledgers_sql,
    payments,
    payments_sql,
    storms,
    storms_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    payments.payments_parse: payments_sql.PARSED_PAYMENTS,
    payments.payments_route_batch: payments_sql.ROUTED_PAYMENTS,
    payments.payments_custom_rule: payments_sql.ROUTING_DECISIONS,
    payments.payments_preview: payments_sql.FIRST_PAYMENTS,
    payments.payments_quarantine: payments_sql.REJECTED_MESSAGES,
    payments.payments_strict_check: payments_sql.STRICT_ROUTING_FAILURES,
    payments.payments_wire_profile: payments_sql.PAYLOAD_KEY_PROFILE,
    payments.payments_gate_errors: payments_sql.GATE_ERRORS,
    payments.payments_lateness_report: payments_sql.LATENESS_REPORT,
    payments.topic_offset_gaps: payments_sql.OFFSET_GAPS,
    payments.payments_decode: payments_sql.DECODED_PAYLOADS,
    payments.payments_wire_fields: payments_sql.WIRE_FIELDS,
    payments.payments_complete: payments_sql.COMPLETE_PAYMENTS,
    ledgers.ledger_daily_totals: ledgers_sql.DAILY_TOTALS,
    ledgers.ledger_hot_sort_codes: ledgers_sql.FREQUENT_SORT_CODES,
    ledgers.payments_reconciliation: ledgers_sql.RECONCILIATION,
    ledgers.ledger_repair_merge: ledgers_sql.REPAIRED_LEDGER,
    ledgers.ledger_csv_append: ledgers_sql.ROUTED_PAYMENTS_AND_REFUNDS,
    streams.payments_archive_stream: streams_sql.ARCHIVED_MESSAGES,
    streams.payments_console_stream: streams_sql.PAYMENTS_PER_LEDGER,
    streams.payments_csv_stream: streams_sql.PAYMENT_LINES,
    streams.payments_fanout_stream: streams_sql.PAYMENTS_PER_SINK,
    streams.payments_gated_stream: streams_sql.GATED_PAYMENTS,
    streams.payments_gated_audit_stream: streams_sql.GATE_AUDIT,
    streams.gated_folder_compaction: streams_sql.GATED_PAYMENTS,
    streams.payments_ledger_stream: streams_sql.DELIVERED_PAYMENTS,
    streams.payments_topics_stream: streams_sql.PAYMENTS_BY_TOPIC,
    streams.payments_batch_audit_stream: streams_sql.BATCH_AUDIT,
    streams.payments_dedup_stream: streams_sql.PAYMENTS_WITHOUT_RETRIES,
    streams.ledger_hourly_totals_stream: streams_sql.HOURLY_TOTALS,
    streams.account_totals_upsert_stream: streams_sql.ACCOUNT_TOTALS,
    storms.storm_prepare: storms_sql.PREPARED_OBSERVATIONS,
    storms.storm_cleaning_report: storms_sql.CLEANING_REPORT,
    storms.storm_track_audit: storms_sql.TRACK_MISMATCHES,
    storms.status_index: storms_sql.STATUS_CODES,
    storms.storm_feature_vectors: storms_sql.FEATURE_VECTORS,
    storms.storm_keyed_split: storms_sql.KEYED_SPLIT,
    storms.storm_feature_correlations: storms_sql.FEATURE_CORRELATIONS,
    storms.storm_files_load: storms_sql.DELIVERED_LINES,
    storms.storm_files_infer_types: storms_sql.INFERRED_TYPE_COUNTS,
    storms.storm_files_upsert: storms_sql.CURRENT_FIXES,
    storms.status_index_drift: storms_sql.STATUS_CODE_DRIFT,
    storms.storm_feature_drift: storms_sql.FEATURE_DRIFT,
    storms.storm_convert: storms_sql.CONVERTED_OBSERVATIONS,
    storms.storm_status_codes: storms_sql.CODED_OBSERVATIONS,
    forecasts.forecast_regression_metrics: forecasts_sql.REGRESSION_METRICS,
    forecasts.forecast_area_under_roc: forecasts_sql.AREA_UNDER_ROC,
    forecasts.forecast_roc_curve: forecasts_sql.ROC_CURVE,
    forecasts.forecast_warning_thresholds: forecasts_sql.CHEAPEST_THRESHOLDS,
    forecasts.forecast_calibration: forecasts_sql.CALIBRATION,
    forecasts.forecast_one_vs_rest_auc: forecasts_sql.ONE_VS_REST_AREA_UNDER_ROC,
    forecasts.forecast_accuracy: forecasts_sql.ACCURACY,
    forecasts.forecast_confusion_matrix: forecasts_sql.CONFUSION_MATRIX,
    forecasts.forecast_accuracy_stream: forecasts_sql.MONTHLY_ACCURACY,
}

# These reports have a row per column, however few rows the tables have.
EMPTY_INPUT_ROW_COUNTS = {
    storms.storm_cleaning_report: 20,
    storms.storm_feature_correlations: 136,
    storms.storm_feature_drift: 16,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_on_sample_awkward_and_empty_tables(spark, data_dir, odd_dir, empty_dir, query):
    def compare(folder):
        assert_matches_sql(query(spark, folder), SQL_BY_QUERY[query], folder)

    # Small jobs mostly wait, so the three run side by side.
    with ThreadPoolExecutor() as pool:
        on_samples = pool.submit(compare, data_dir)
        on_awkward_rows = pool.submit(compare, odd_dir)
        assert len(query(spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
            query, 0
        )
    on_samples.result()
    on_awkward_rows.result()
