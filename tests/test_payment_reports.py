"""Tests for the payment reports, using small inputs with hand-calculated expected results."""

from datetime import timedelta

from ledgerwind.payments.gate import ARRIVAL_ORDER_COLUMNS, find_gate_errors
from ledgerwind.payments.profile import profile_payload_keys
from ledgerwind.payments.quality import (
    build_lateness_report,
    quarantine_rejected_messages,
    find_strict_routing_failures,
)
from ledgerwind.payments.retries import (
    find_duplicate_buckets,
    drop_retries,
    compute_message_digests,
)
from ledgerwind.payments.routing import route_payments
from tests.samples import (
    ABSENT,
    START_TIME,
    create_dataframe,
    make_message,
    payload,
    make_ledger_payload,
)
from tests.support import assert_same_rows, get_executed_plan


def test_quarantine_stores_rejection_reason_and_raw_payload(spark, tmp_path):
    # Synthetic test data with deliberately corrupted payloads.
    expected_reasons = {
        None: ("no_payload", None),
        b"": ("no_payload", None),
        b"\xff{": ("unreadable", None),
        b"{}": ("unreadable", None),
        payload(DT=None, NM=ABSENT, DSN="junk"): ("incomplete", "NM,DT"),
        payload(CSN="1-2"): ("bad_sort_code", "CSN"),
        payload(DSN="", CSN=""): ("bad_sort_code", "DSN,CSN"),
    }
    messages = create_dataframe(
        spark,
        [
            make_message(message_id, body)
            for message_id, body in enumerate([*expected_reasons, payload()])
        ],
    )
    quarantined = quarantine_rejected_messages(messages, str(tmp_path)).collect()
    assert {
        row.payload: (row.reason, row.bad_fields) for row in quarantined
    } == expected_reasons


def test_payload_profile_distinguishes_value_types(spark):
    # Synthetic payloads covering JSON edge cases.
    json_objects = [
        b'{"NM":"null","AMT":12,"amt":"12"}',
        b'{"NM": "x", "NM": null, "AMT": ""}',
        b'{"NM":"a\\":","AMT":{"DT":"nested"}}',
        b'{"\\u004eM":":","amt":["s"]}',
    ]
    invalid_payloads = [b'{"NM":"cut', b'{"NM":"raw\nbreak"}', b'[{"NM":"x"}]', None]
    messages = create_dataframe(
        spark,
        [
            make_message(index, body, index)
            for index, body in enumerate(json_objects + invalid_payloads)
        ],
    )
    expected = [
        ("NM", True, 4, 1, 0, 0, START_TIME),
        ("AMT", True, 3, 0, 1, 2, START_TIME),
        ("amt", False, 2, 0, 0, 1, START_TIME),
    ]
    assert_same_rows(profile_payload_keys(messages), expected)


def test_strict_routing_stops_at_lowest_failing_offset(spark):
    payloads_by_partition = {
        0: [
            payload(),
            b"",
            make_ledger_payload(None),
            payload(),
            make_ledger_payload(None),
        ],
        1: [payload()],
        2: [b""],
    }
    messages = [
        make_message(
            10 * partition - offset, body, partition_no=partition, msg_offset=offset
        )
        for partition in payloads_by_partition
        for offset, body in enumerate(payloads_by_partition[partition])
    ]
    expected = [(0, 2, 2, 1, 1), (1, None, 0, 1, 0), (2, None, 0, 0, 0)]
    assert_same_rows(
        find_strict_routing_failures(create_dataframe(spark, messages)), expected
    )


def test_gate_errors_identify_lost_and_misrouted_payments(spark):
    arrivals = [
        (0, "Sap"),
        (1, "Unisys"),
        (19, None),
        (19, "Sap"),
        (20, None),
        (21, "Sap"),
        (22, "Unisys"),
    ]
    messages = [
        make_message(message_id, make_ledger_payload(ledger), second)
        for message_id, (second, ledger) in enumerate(arrivals)
    ]
    errors = find_gate_errors(
        route_payments(create_dataframe(spark, messages), keep=ARRIVAL_ORDER_COLUMNS)
    )
    expected = [(1, 0, "misfiled"), (2, 0, "misfiled"), (5, 4, "lost")]
    assert_same_rows(
        errors.select("message_id", "gate_message_id", "problem"), expected
    )


def test_lateness_buckets_have_inclusive_upper_bounds(spark):
    delays = [-1, 0, 60, 61, 600, 601, 3600, 3601, 86400, 86401]
    messages = [
        make_message(delay, payload(DT=str(START_TIME - timedelta(seconds=delay))), 0.9)
        for delay in delays
    ]
    report = build_lateness_report(
        route_payments(create_dataframe(spark, messages), keep=["logged_at"])
    ).drop("log_date")
    bounded_buckets = [
        ("minute", 2, 60),
        ("ten_minutes", 2, 600),
        ("hour", 2, 3600),
        ("day", 2, 86400),
    ]
    assert_same_rows(report, [("early", 1, -1), *bounded_buckets, ("longer", 1, 86401)])


def test_skewed_payload_is_partially_aggregated_before_single_shuffle(spark):
    skewed_messages = spark.range(300_000).selectExpr(
        "TIMESTAMP_NTZ '2025-03-03 00:00:00' + id * INTERVAL 10 MILLISECONDS AS logged_at",
        "id AS message_id",
        "'payments' AS topic",
        "binary(if(id % 3 = 0, 'flood', string(id))) AS payload",
    )
    count_df = drop_retries(skewed_messages).groupBy().count()
    # The duplicate buckets are materialized as an intermediate result, so the job has two query plans.
    plan = get_executed_plan(
        find_duplicate_buckets(compute_message_digests(skewed_messages))
    ) + get_executed_plan(count_df)
    assert count_df.first()[0] == 200_001
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and "partial_min" in plan
        and "Window" not in plan
    )
