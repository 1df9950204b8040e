"""Tests that sketches and moments use two-stage aggregation without reducing scan parallelism."""

import numpy as np
import pytest

from ledgerwind.operators.correlation import compute_correlations
from ledgerwind.operators.statistics import equal_frequency_boundaries
from ledgerwind.payments.totals import (
    estimate_amount_quantiles,
    estimate_distinct_accounts,
)
from ledgerwind.plans import ledgers, storms
from tests.support import get_executed_plan

NUM_ROWS = 200_000


@pytest.fixture
def numbers(spark):
    return spark.range(0, NUM_ROWS, numPartitions=300)


@pytest.mark.parametrize(
    "query",
    [
        ledgers.ledger_amount_quantiles,
        ledgers.ledger_distinct_accounts,
        storms.storm_feature_quantiles,
        storms.storm_feature_correlations,
    ],
)
def test_scan_is_not_coalesced(spark, odd_dir, query):
    plan = get_executed_plan(query(spark, odd_dir))
    assert (
        "Coalesce " not in plan
        and "SPARK_PARTITION_ID" in plan
        and "msg_key" not in plan
    )


def test_payment_sketches_are_accurate_across_partitions(numbers):
    payments = numbers.selectExpr(
        "timestamp_ntz '2025-03-09' AS logged_at",
        "'Sap' AS Ledger",
        "'Debit' AS Indicator",
        *(f"'11' AS {side}SortCode" for side in ("Debit", "Credit")),
        *(
            f"string(id) AS {name}"
            for name in ("Amount", "DebitAccountNumber", "CreditAccountNumber")
        ),
    )
    for row in estimate_amount_quantiles(payments).collect():
        assert (row.payments, float(row.amount)) == (
            NUM_ROWS,
            pytest.approx(NUM_ROWS * row.pct / 100, abs=NUM_ROWS / 1000),
        )
    assert [row.accounts for row in estimate_distinct_accounts(payments).collect()] == [
        pytest.approx(NUM_ROWS, rel=0.03)
    ] * 2


def test_bin_boundaries_and_correlations_are_accurate_across_partitions(numbers):
    boundaries = (
        equal_frequency_boundaries(numbers, ["id"], 4).orderBy("cut_no").collect()
    )
    assert [row.cut_value for row in boundaries] == pytest.approx(
        [50_000, 100_000, 150_000], abs=NUM_ROWS / 1000
    )
    features = numbers.selectExpr("id + 1e9 AS a", "sqrt(id) AS b", "0.1D AS c")
    actual = {
        row[:2]: row.correlation
        for row in compute_correlations(features, features.columns).collect()
    }
    expected_corr = np.corrcoef(np.arange(NUM_ROWS), np.sqrt(np.arange(NUM_ROWS)))[0, 1]
    assert actual == {
        ("a", "b"): pytest.approx(expected_corr, abs=1e-9),
        ("a", "c"): None,
        ("b", "c"): None,
    }
