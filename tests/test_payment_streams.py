import time
from datetime import timedelta
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerwind.operators.rules import apply_rule
from ledgerwind.payments import streams
from ledgerwind.payments.gate import audit_table
from ledgerwind.payments.ledgers import read_ledger, read_ledgers
from ledgerwind.payments.retries import read_booked_payments
from ledgerwind.payments.routing import (
    PAYMENT_COLUMNS,
    PAYMENT_SCHEMA,
    ROUTED_SCHEMA,
    route_payments,
)
from ledgerwind.payments.totals import account_totals_table, hourly_totals_table
from ledgerwind.plans import streams_sql
from ledgerwind.sources.messages import MessageFiles
from ledgerwind.storage.batches import read_batches
from ledgerwind.storage.csv_files import read_csv
from ledgerwind.streaming.control import CATCH_UP, start_stream
from ledgerwind.streaming.sinks import CallbackSink, ConsoleSink, CsvSink, ParquetSink
from tests.odd_tables import generate_edge_case_messages
from tests.samples import (
    START_TIME,
    FileBackedTopic,
    make_message,
    payload,
    make_ledger_payload,
)
from tests.support import assert_matches_sql, assert_same_rows, remove_last_commit

JOBS = {
    streams.route_to_csv: (
        lambda spark, path: read_csv(spark, path, PAYMENT_SCHEMA, header=False),
        streams_sql.PAYMENT_LINES,
    ),
    streams.route_to_ledgers: (
        lambda spark, path: read_ledgers(spark, path).select(
            "message_id", "destination", *PAYMENT_COLUMNS
        ),
        streams_sql.DELIVERED_PAYMENTS,
    ),
    streams.route_through_gate: (
        lambda spark, path: read_csv(spark, path, PAYMENT_SCHEMA),
        streams_sql.GATED_PAYMENTS,
    ),
    streams.route_without_retries: (
        read_booked_payments,
        streams_sql.PAYMENTS_WITHOUT_RETRIES,
    ),
    streams.track_batch_audit: (
        lambda spark, path: audit_table(spark, path)
        .read()
        .dropna(subset="processed_at")
        .drop("processed_at"),
        streams_sql.BATCH_AUDIT,
    ),
    streams.track_hourly_totals: (
        lambda spark, path: hourly_totals_table(spark, path).read(),
        streams_sql.HOURLY_TOTALS,
    ),
    streams.track_account_totals: (
        lambda spark, path: account_totals_table(spark, path).read(),
        streams_sql.ACCOUNT_TOTALS,
    ),
}


@pytest.fixture
def topic(spark, tmp_path):
    return FileBackedTopic(spark, tmp_path)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_result_is_unaffected_by_batch_boundaries_restarts_and_crashes(
    spark, tmp_path, topic, job
):
    messages = generate_edge_case_messages(Random(11))
    topic.receive(*messages[:201])
    topic.catch_up(job)
    remove_last_commit(topic.checkpoint)
    topic.receive()
    topic.receive(*messages[201:404])
    topic.catch_up(job)
    remove_last_commit(topic.checkpoint)
    topic.receive(*messages[404:])
    topic.catch_up(job)
    read_output, expected_sql = JOBS[job]
    assert_matches_sql(read_output(spark, topic.output), expected_sql, str(tmp_path))


def test_restart_reads_only_new_messages(spark, topic):
    for run_no, new_messages in enumerate(
        [[make_message(1, payload())], [make_message(2, payload())], []], start=1
    ):
        if new_messages:
            topic.receive(*new_messages)
        topic.catch_up(streams.route_to_table, run_no=run_no)
    assert_same_rows(
        spark.read.parquet(topic.output).select("message_id", "run_no"),
        [(1, 1), (2, 2)],
    )


def test_new_checkpoint_cannot_overwrite_existing_output(tmp_path, topic):
    topic.receive(make_message(1, payload()))
    topic.catch_up(streams.route_to_ledgers)
    topic.checkpoint = str(tmp_path / "other")
    with pytest.raises(FileExistsError):
        topic.catch_up(streams.route_to_ledgers)


def test_ledger_partitions_can_be_read_independently(spark, topic):
    topic.receive(
        make_message(1, make_ledger_payload("Sap")),
        make_message(2, make_ledger_payload(None)),
    )
    topic.catch_up(streams.route_to_ledgers)
    assert pq.read_table(f"{topic.output}/destination=Sap")[
        "message_id"
    ].to_pylist() == [1]
    assert read_ledger(spark, topic.output, "unrouted").select(
        "message_id", "Ledger"
    ).collect() == [(2, None)]
    assert read_ledger(spark, topic.output, "Unisys").collect() == []


def test_strict_stream_fails_on_invalid_sort_code(topic):
    topic.receive(make_message(1, make_ledger_payload(None)))
    with pytest.raises(StreamingQueryException, match="invalid sort code"):
        topic.catch_up(streams.route_to_ledgers, strict=True)


def test_console_prints_untruncated_values_once_and_counts_all_rows(
    spark, topic, capsys
):
    long_name = "Quill " * 50
    topic.receive(
        *(make_message(message_id, payload(NM=long_name)) for message_id in range(30))
    )
    for _ in range(2):
        query = streams.route_to_console(
            spark, topic.source, "payments", topic.checkpoint, CATCH_UP, topic.output
        )
        query.awaitTermination()
        remove_last_commit(topic.checkpoint)
    assert capsys.readouterr().out.count(long_name) == 20
    assert read_batches(
        spark, topic.output, "Ledger string, rows bigint"
    ).collect() == [("Sap", 30)]


def test_gate_decision_persists_across_micro_batches(spark, tmp_path, topic):
    def make_named_message(message_id, ledger, seconds):
        return make_message(
            message_id, make_ledger_payload(ledger, NM=str(message_id)), seconds
        )

    topic.receive(
        make_message(0, b"", 0),
        make_named_message(2, "Unisys", 1),
        make_named_message(1, "Sap", 1),
    )
    topic.catch_up(streams.route_through_gate)
    topic.receive(make_message(3, b"", 10))
    topic.receive(
        make_named_message(4, None, 19.999999), make_named_message(5, "Unisys", 20)
    )
    topic.receive(
        make_named_message(6, "Sap", 39),
        make_named_message(7, None, 40),
        make_named_message(8, "Sap", 41),
    )
    topic.catch_up(streams.route_through_gate)
    assert_same_rows(
        read_csv(spark, topic.output, PAYMENT_SCHEMA).select("Name"), ["1", "2", "4"]
    )
    file_contents = [
        path.read_text().splitlines() for path in (tmp_path / "output").rglob("*.csv")
    ]
    assert all(
        lines[0] == ",".join(PAYMENT_COLUMNS) and lines[1:] for lines in file_contents
    )


@pytest.mark.parametrize("per_file", [1, 7])
def test_each_duplicate_extends_retry_window(spark, topic, per_file):
    time_offsets = [0, 0, 600, 1200, 1800.000001, 1801]
    messages = [
        make_message(message_id, payload(), seconds)
        for message_id, seconds in enumerate(time_offsets)
    ]
    messages.append(make_message(6, payload() + b" ", 1801))
    for start in range(0, len(messages), per_file):
        topic.receive(*messages[start : start + per_file])
    topic.catch_up(streams.route_without_retries)
    assert_same_rows(
        read_booked_payments(spark, topic.output).select("message_id"), [[0], [4], [6]]
    )


def test_deduplication_state_expires_after_retry_window(spark, topic):
    for message_id in range(5):
        topic.receive(
            make_message(message_id, payload(NM=str(message_id)), 601 * message_id)
        )
    topic.catch_up(streams.route_without_retries)
    state_df = (
        spark.read.parquet(f"{topic.checkpoint}/retries/sightings")
        .select("logged_at")
        .distinct()
    )
    assert_same_rows(
        state_df,
        [[START_TIME + timedelta(seconds=601 * message_id)] for message_id in (3, 4)],
    )


def test_far_future_timestamp_does_not_disable_deduplication(spark, topic):
    topic.receive(make_message(1, payload(NM="wrong clock"), 10**9))
    topic.receive(make_message(2, payload(), 1))
    topic.receive(make_message(3, payload(), 2))
    topic.catch_up(streams.route_without_retries)
    assert_same_rows(
        read_booked_payments(spark, topic.output).select("message_id"), [[1], [2]]
    )


@pytest.mark.parametrize(
    "job", [streams.route_through_gate, streams.route_without_retries]
)
def test_out_of_order_multi_file_backlog_matches_reference_sql(spark, tmp_path, job):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    topic = FileBackedTopic(session, tmp_path)
    messages = generate_edge_case_messages(Random(12))
    topic.source = MessageFiles(str(topic.log))
    num_files = 2 * spark.sparkContext.defaultParallelism + 1
    for file_index in range(num_files):
        topic.receive(*reversed(messages[file_index::num_files]))
    topic.catch_up(job)
    read_output, expected_sql = JOBS[job]
    assert_matches_sql(read_output(spark, topic.output), expected_sql, str(tmp_path))


def test_sink_failure_stops_other_sinks_and_propagates(spark, topic):
    def fail_batch(batch_df, batch_id):
        raise RuntimeError("ledger offline")

    topic.receive(make_message(1, payload()))
    sinks = [CsvSink(topic.output), CallbackSink(fail_batch)]
    group = streams.route_to_sinks(
        spark, topic.source, "payments", sinks, topic.checkpoint
    )
    with pytest.raises(StreamingQueryException, match="ledger offline"):
        group.wait()
    assert not group["csv"].isActive


def test_each_sink_resumes_from_its_own_checkpoint(spark, topic):
    batch_counts = []
    csv_sink = CsvSink(topic.output)
    callback_sink = CallbackSink(
        lambda batch_df, batch_id: batch_counts.append((batch_id, batch_df.count()))
    )
    for sinks, ids in [
        ([csv_sink], [1]),
        ([csv_sink, callback_sink], [2, 3]),
        ([csv_sink, callback_sink], [4, 5, 6]),
    ]:
        topic.receive(*(make_message(message_id, payload()) for message_id in ids))
        streams.route_to_sinks(
            spark, topic.source, "payments", sinks, topic.checkpoint, CATCH_UP
        ).wait()
    assert batch_counts == [(0, 1), (1, 2), (2, 3)]
    assert read_csv(spark, topic.output, PAYMENT_SCHEMA, header=False).count() == 6


def test_sinks_cannot_share_checkpoint(spark, topic):
    topic.receive()
    with pytest.raises(ValueError, match="different names"):
        streams.route_to_sinks(
            spark,
            topic.source,
            "payments",
            [ConsoleSink(), ConsoleSink()],
            topic.checkpoint,
        )


def test_each_sink_uses_its_default_trigger_interval(spark, topic):
    topic.receive()
    sinks = [CsvSink(topic.output), ConsoleSink()]
    group = streams.route_to_sinks(
        spark, topic.source, "payments", sinks, topic.checkpoint
    )
    intervals = {
        name: query._jsq.streamingQuery().trigger().intervalMs()
        for name, query in group.queries.items()
    }
    while not all(
        query.lastProgress for query in group.queries.values() if query.isActive
    ):
        time.sleep(0.1)
    group.stop()
    assert intervals == {"csv": 50_000, "console": 20_000}


def test_topic_streams_restart_independently(spark, topic):
    def start_streams(*topics):
        return streams.route_topics(
            spark,
            topic.source,
            topics,
            topic.output,
            topic.checkpoint,
            "100 milliseconds",
        )

    def read_message_ids(topic_name):
        return read_batches(
            spark, streams.topic_folder(topic.output, topic_name), ROUTED_SCHEMA
        ).select("message_id")

    topic.receive(
        make_message(1, payload()), make_message(2, payload(), topic="refunds")
    )
    initial_group = start_streams("payments", "refunds")
    initial_group["refunds"].processAllAvailable()
    initial_group["refunds"].stop()
    topic.receive(
        make_message(3, payload()), make_message(4, payload(), topic="refunds")
    )
    initial_group["payments"].processAllAvailable()
    assert_same_rows(read_message_ids("refunds"), [[2]])
    restarted_group = start_streams("refunds")
    restarted_group["refunds"].processAllAvailable()
    assert initial_group["payments"].isActive
    initial_group.stop()
    restarted_group.stop()
    assert_same_rows(read_message_ids("payments"), [[1], [3]])
    assert_same_rows(read_message_ids("refunds"), [[2], [4]])


def test_custom_rule_runs_on_stream(spark, topic):
    topic.receive(make_message(1, payload()))
    payments_df = route_payments(topic.source.stream(spark, "payments"))
    input_cols = ["DebitSortCode", "CreditSortCode", "Indicator"]
    labeled_df = apply_rule(
        payments_df, lambda *values: "-".join(values), input_cols, "tag"
    )
    start_stream(
        labeled_df, ParquetSink(topic.output), topic.checkpoint, CATCH_UP
    ).awaitTermination()
    assert spark.read.parquet(topic.output).first().tag == "11-22-Debit"


def test_uses_rocksdb_state_store_without_changing_session_conf(spark, tmp_path, topic):
    original_conf = spark.conf.getAll
    topic.receive(make_message(1, payload()))
    topic.catch_up(streams.track_account_totals)
    assert list((tmp_path / "checkpoint" / "state").rglob("*.changelog"))
    assert spark.conf.getAll == original_conf
