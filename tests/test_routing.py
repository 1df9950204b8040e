import pytest
from pyspark.errors import SparkRuntimeException

from ledgerwind.operators.rules import apply_rule
from ledgerwind.payments.routing import route_payments
from ledgerwind.payments.wire import parse_payments
from ledgerwind.plans.payments import payments_route_batch
from tests.samples import (
    ABSENT,
    create_dataframe,
    make_message,
    payload,
    make_ledger_payload,
)
from tests.support import get_executed_plan

LEDGER_CASES = [
    ("Credit", "455", "452", "Unisys"),
    ("Credit", "454", "453", "Sap"),
    ("Debit", "454", "453", "Unisys"),
    ("Debit", "455", "452", "Sap"),
    ("credit", "455", "452", "Sap"),
    ("Credit ", "455", "452", "Sap"),
    ("", "454", "453", "Unisys"),
    ("Debit", "-3", "2", "Sap"),
    ("Debit", "-4", "1", "Unisys"),
    ("Debit", " 012 ", "1", "Unisys"),
    ("Debit", str(2**63 - 1), "2", "Sap"),
    ("Debit", str(2**63), "2", None),
    ("Credit", "n/a", "452", None),
    ("Debit", "12-34-56", "452", None),
    ("Debit", "1", "", None),
]


def create_messages_df(spark, payloads):
    return create_dataframe(
        spark,
        [make_message(message_id, body) for message_id, body in enumerate(payloads)],
    )


def test_routing_renames_fields_and_preserves_values(spark):
    routed_row = route_payments(
        create_messages_df(spark, [payload(NM=' Ada "A"\n')])
    ).first()
    assert list(routed_row.asDict().items()) == [
        ("message_id", 0),
        ("Name", ' Ada "A"\n'),
        ("Indicator", "Debit"),
        ("Amount", "10.50"),
        ("DebitAccountNumber", "001"),
        ("DebitSortCode", "11"),
        ("CreditAccountNumber", "002"),
        ("CreditSortCode", "22"),
        ("DateTime", "2025-03-09 02:00:00"),
        ("Ledger", "Sap"),
    ]


def test_ledger_rule(spark):
    payloads = [
        payload(CDI=indicator, DSN=debit, CSN=credit)
        for indicator, debit, credit, _ in LEDGER_CASES
    ]
    routed_df = route_payments(create_messages_df(spark, payloads)).orderBy(
        "message_id"
    )
    assert (
        routed_df.select(
            "Indicator", "DebitSortCode", "CreditSortCode", "Ledger"
        ).collect()
        == LEDGER_CASES
    )


def test_malformed_or_non_object_payloads_parse_to_nulls(spark):
    # Synthetic payloads, deliberately corrupted for this test.
    malformed = [
        None,
        b"",
        b" ",
        b"ping",
        b"42",
        b"[" + payload() + b"]",
        b'{"NM":"a","DT":"\\x}',
        b"\xff\xfe",
    ]
    truncated = [payload()[:length] for length in range(len(payload()))]
    parsed_rows = parse_payments(
        create_messages_df(spark, malformed + truncated), keep=()
    ).collect()
    assert parsed_rows == [(None,) * 8] * len(malformed + truncated)


def test_json_scalars_are_parsed_as_strings(spark):
    amounts = {
        12: "12",
        12.5: "12.5",
        12345678.9: "12345678.9",
        -0.0005: "-0.0005",
        True: "true",
        "1.5E7": "1.5E7",
    }
    parsed_df = parse_payments(
        create_messages_df(spark, [payload(AMT=amount) for amount in amounts])
    ).orderBy("message_id")
    assert [row.Amount for row in parsed_df.collect()] == list(amounts.values())


def test_drops_incomplete_messages_and_keeps_duplicates(spark):
    incomplete = [
        payload(NM=ABSENT),
        payload(NM=None),
        payload(NM=ABSENT, nm="x"),
        payload()[:-1] + b',"NM":null}',
    ]
    complete = [payload(NM=""), payload(REF="extra"), payload(), payload()]
    routed_df = route_payments(create_messages_df(spark, incomplete + complete))
    assert sorted(row.message_id for row in routed_df.collect()) == [4, 5, 6, 7]


def test_topic_filter_requires_exact_match(spark):
    topics = ["refunds", "Refunds", "refunds ", "payments"]
    messages_df = create_dataframe(
        spark,
        [
            make_message(message_id, payload(), topic=topic)
            for message_id, topic in enumerate(topics)
        ],
    )
    assert [
        row.message_id for row in route_payments(messages_df, "refunds").collect()
    ] == [0]


def test_strict_mode_fails_on_invalid_sort_code_but_ignores_dropped_messages(spark):
    messages_df = create_messages_df(
        spark, [payload(), make_ledger_payload(None, NM=ABSENT), b""]
    )
    assert len(route_payments(messages_df, strict=True).collect()) == 1
    with pytest.raises(SparkRuntimeException, match="invalid sort code: debit 'n/a'"):
        route_payments(
            create_messages_df(spark, [make_ledger_payload(None)]), strict=True
        ).collect()


def test_custom_rule_is_not_applied_to_dropped_messages(spark):
    payments_df = route_payments(
        create_messages_df(spark, [payload(), payload(NM=None), payload(NM="")])
    )
    input_cols = ["Name", "Amount", "Ledger"]
    labeled_df = apply_rule(
        payments_df,
        lambda *values: "/".join(values) if len(values[0]) else None,
        input_cols,
        "label",
    )
    assert [row.label for row in labeled_df.orderBy("message_id").collect()] == [
        "Ada Quill/10.50/Sap",
        None,
    ]


def test_routing_parses_once_in_jvm_with_predicate_pushdown_and_column_pruning(
    spark, data_dir
):
    plan = get_executed_plan(payments_route_batch(spark, data_dir))
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan and "Python" not in plan
    assert "EqualTo(topic,payments)" in plan
    assert "struct<message_id:bigint,topic:string,payload:binary>" in plan
