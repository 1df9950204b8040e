"""Tests for gating and retry deduplication of out-of-order messages, and for replaying unordered archives."""

import time
from dataclasses import replace
from datetime import timedelta
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from ledgerwind.payments import streams
from ledgerwind.payments.gate import GatedCsvSink, gate_audit_table
from ledgerwind.payments.ledgers import compact_gated_folder
from ledgerwind.payments.retries import (
    RetryFilterSink,
    drop_retries,
    read_booked_payments,
)
from ledgerwind.payments.routing import PAYMENT_COLUMNS, PAYMENT_SCHEMA
from ledgerwind.plans import streams_sql
from ledgerwind.plans.inputs import payment_messages
from ledgerwind.plans.streams import payments_ordered_replay
from ledgerwind.sources.messages import MessageFiles
from ledgerwind.storage.batches import VersionFolders
from ledgerwind.storage.csv_files import read_csv
from ledgerwind.storage.keyed_table import KeyedTable
from ledgerwind.streaming.control import CATCH_UP
from ledgerwind.streaming.ordering import read_late_messages
from ledgerwind.streaming.replay import OrderedReplay
from ledgerwind.streaming.sinks import CallbackSink
from tests.odd_tables import generate_edge_case_messages
from tests.samples import (
    START_TIME,
    FileBackedTopic,
    make_message,
    payload,
    make_ledger_payload,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    remove_last_commit,
    get_executed_plan,
)

GATE = streams.route_through_gate
DEDUP = streams.route_without_retries


@pytest.fixture
def topic(spark, tmp_path):
    return FileBackedTopic(spark, tmp_path)


def make_payment_message(message_id, ledger, offset_seconds, **overrides):
    return make_message(
        message_id,
        make_ledger_payload(ledger, NM=str(message_id)),
        offset_seconds,
        **overrides,
    )


def copy(message_id, offset_seconds):
    return make_message(message_id, payload(), offset_seconds)


def kept(topic, job):
    """Return the sorted message IDs in a job's output."""
    if job is GATE:
        return sorted(
            int(row.Name)
            for row in read_csv(topic.spark, topic.output, PAYMENT_SCHEMA).collect()
        )
    return sorted(
        row.message_id
        for row in read_booked_payments(topic.spark, topic.output).collect()
    )


def collect_late_messages(topic):
    return (
        read_late_messages(topic.spark, topic.checkpoint)
        .select("message_id", "overtaken_by")
        .collect()
    )


OUT_OF_ORDER_CASES = {
    "an hour late": (
        GATE,
        [
            [make_payment_message(1, "Sap", 1)],
            [make_payment_message(2, "Unisys", 4000)],
            [make_payment_message(3, "Unisys", 5)],
        ],
        [1, 3],
    ),
    "first payment second": (
        GATE,
        [[make_payment_message(1, "Unisys", 5)], [make_payment_message(2, "Sap", 3)]],
        [1, 2],
    ),
    "lagging retry": (
        DEDUP,
        [[copy(1, 0), make_payment_message(2, "Sap", 602)], [copy(3, 599)]],
        [1, 2],
    ),
    "wrong clock": (
        DEDUP,
        [[copy(1, 0), make_payment_message(2, "Sap", 10**9)], [copy(3, 1)]],
        [1, 2],
    ),
    "original second": (DEDUP, [[copy(2, 5)], [copy(1, 3)]], [1]),
}


@pytest.mark.parametrize("files_per_batch", [1, None])
@pytest.mark.parametrize("case", OUT_OF_ORDER_CASES)
def test_out_of_order_messages_are_not_lost_or_duplicated(topic, case, files_per_batch):
    job, files, expected = OUT_OF_ORDER_CASES[case]
    topic.source = replace(topic.source, files_per_batch=files_per_batch)
    for messages in files:
        topic.receive(*messages)
    for _ in range(2):
        topic.catch_up(job)
        remove_last_commit(topic.checkpoint)
    assert (kept(topic, job), collect_late_messages(topic)) == (expected, [])


def test_lagging_partition_delays_other_partitions(topic):
    topic.receive(make_payment_message(1, "Unisys", 0, partition_no=1))
    topic.receive(
        make_payment_message(2, "Unisys", 1005), make_payment_message(3, "Unisys", 5000)
    )
    topic.receive(make_payment_message(4, "Sap", 1001, partition_no=1))
    topic.catch_up(GATE)
    assert (kept(topic, GATE), collect_late_messages(topic)) == ([2, 4], [])


@pytest.mark.parametrize(
    ("case", "expected", "listed"),
    [("first payment second", [], (2, 1)), ("original second", [2], (1, 2))],
)
def test_message_conflicting_with_completed_run_is_reported_as_late(
    topic, caplog, case, expected, listed
):
    job, files, _ = OUT_OF_ORDER_CASES[case]
    for messages in files:
        topic.receive(*messages)
        topic.catch_up(job)
    assert (kept(topic, job), collect_late_messages(topic)) == (
        expected,
        [listed],
    ) and "too late" in caplog.text


def test_message_older_than_state_retention_is_booked_and_reported_as_late(topic):
    for messages in (
        [make_payment_message(1, "Sap", 2000), make_payment_message(2, "Sap", 3000)],
        [copy(3, 0)],
    ):
        topic.receive(*messages)
    topic.catch_up(DEDUP)
    assert (kept(topic, DEDUP), collect_late_messages(topic)) == (
        [1, 2, 3],
        [(3, None)],
    )


def test_running_stream_flushes_buffer_when_topic_is_idle(spark, topic):
    topic.receive(make_payment_message(1, "Sap", 0))
    query = GATE(
        spark,
        topic.source,
        "payments",
        topic.output,
        topic.checkpoint,
        "100 milliseconds",
        lag=1,
    )
    deadline = time.monotonic() + 120
    while not kept(topic, GATE) and time.monotonic() < deadline:
        assert query.awaitTermination(0.5) is False
    query.stop()
    assert kept(topic, GATE) == [1] and not query.isActive


def test_interrupted_flush_completes_before_next_micro_batch(topic, monkeypatch):
    topic.receive(make_payment_message(1, "Sap", 0))
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(GatedCsvSink, "_append", lambda *_: 1 / 0)
        topic.catch_up(GATE)
    topic.receive(make_payment_message(2, "Unisys", 1))
    topic.catch_up(GATE)
    assert kept(topic, GATE) == [1, 2]


def test_buffered_messages_are_processed_after_restart(spark, topic):
    topic.receive(copy(2, 5))
    query = DEDUP(
        spark,
        topic.source,
        "payments",
        topic.output,
        topic.checkpoint,
        "100 milliseconds",
    )
    while not query.lastProgress:
        assert query.awaitTermination(0.1) is False
    query.stop()
    topic.receive(copy(1, 3))
    query = DEDUP(
        spark,
        topic.source,
        "payments",
        topic.output,
        topic.checkpoint,
        "100 milliseconds",
    )
    query.processAllAvailable()
    query.stop()
    assert (kept(topic, DEDUP), collect_late_messages(topic)) == ([1], [])


def test_output_and_audit_are_consistent_after_crash_between_writes(
    spark, tmp_path, topic, monkeypatch
):
    messages = generate_edge_case_messages(Random(3))
    audit_path = str(tmp_path / "audit")
    topic.receive(*messages[:300])
    topic.receive(*messages[300:])
    with monkeypatch.context() as patcher, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patcher.setattr(GatedCsvSink, "_append", lambda *_: 1 / 0)
        topic.catch_up(GATE, audit=audit_path)
    topic.catch_up(GATE)
    row_count = read_csv(spark, topic.output, PAYMENT_SCHEMA).count()
    audit = (
        gate_audit_table(spark, audit_path)
        .read()
        .drop("processed_at", "first_logged_at", "overtaken")
    )
    assert_matches_sql(
        audit.selectExpr("*", f"{row_count} AS folder_rows"),
        streams_sql.GATE_AUDIT,
        str(tmp_path),
    )
    with pytest.raises(ValueError, match="keeps its audit in"):
        topic.catch_up(GATE, audit=str(tmp_path / "other"))


def test_retries_are_dropped_without_sorting_or_shuffling_payloads(spark, odd_dir):
    plan = get_executed_plan(drop_retries(payment_messages(spark, odd_dir)))
    assert "Sort" not in plan and "hashpartitioning" not in plan


def test_replay_emits_bounded_ordered_batches_and_resumes(spark, topic):
    seconds = [*range(0, 200, 10), *[100] * 10]
    for file_index in range(3):
        topic.receive(
            *(
                copy(message_id, second)
                for message_id, second in list(enumerate(seconds))[file_index::3][::-1]
            )
        )
    batches = []
    sink = CallbackSink(
        lambda batch, batch_id: batches.append(
            (batch_id, sorted(row.logged_at for row in batch.collect()))
        )
    )
    replay = OrderedReplay(MessageFiles(str(topic.log)), max_messages=6)
    replace(replay, stop_after=1).start(
        spark, "payments", sink, topic.checkpoint, CATCH_UP
    ).awaitTermination()
    assert len(batches) == 1
    replay.start(spark, "payments", sink, topic.checkpoint, CATCH_UP).awaitTermination()
    assert [(batch_id, len(timestamps)) for batch_id, timestamps in batches] == list(
        enumerate([6, 4, 12, 6, 2])
    )
    assert sum((timestamps for _, timestamps in batches), []) == [
        START_TIME + timedelta(seconds=second) for second in sorted(seconds)
    ]


def test_both_replay_modes_match_streaming_output(spark, data_dir, empty_dir):
    replayed = payments_ordered_replay(spark, data_dir)
    gated, booked = (
        replayed.where(replayed.replay_mode == mode).drop("replay_mode")
        for mode in streams.REPLAY_MODES
    )
    assert_matches_sql(
        gated.select(*PAYMENT_COLUMNS), streams_sql.GATED_PAYMENTS, data_dir
    )
    assert_matches_sql(
        booked.drop("batch_no"), streams_sql.PAYMENTS_WITHOUT_RETRIES, data_dir
    )
    for payments in (gated, booked):
        batch_numbers = [
            row.batch_no
            for row in payments.orderBy("logged_at", "message_id").collect()
        ]
        assert batch_numbers == sorted(batch_numbers) and len(set(batch_numbers)) >= 3
    assert payments_ordered_replay(spark, empty_dir).collect() == []


def test_archive_is_sorted_once_for_both_replay_modes(spark, tmp_path, topic):
    topic.receive(copy(1, 0), copy(2, 20))
    with patch.object(
        OrderedReplay,
        "_in_stretches",
        autospec=True,
        side_effect=OrderedReplay._in_stretches,
    ) as sort_spy:
        replayed = payments_ordered_replay(spark, str(tmp_path)).select(
            "replay_mode", "message_id", "batch_no"
        )
    assert_same_rows(replayed, [("gate", 1, 0), ("gate", 2, 1), ("dedup", 1, 0)])
    assert sort_spy.call_count == 1


def test_sorted_snapshot_is_shared_only_by_equivalent_replays_and_pinned_to_checkpoint(
    spark, tmp_path, topic
):
    def collect_batches(replay, checkpoint, topic_name="payments"):
        batches = []
        sink = CallbackSink(
            lambda batch, _: batches.append(
                sorted(row.message_id for row in batch.collect())
            )
        )
        replay.start(
            spark, topic_name, sink, str(tmp_path / checkpoint), CATCH_UP
        ).awaitTermination()
        return batches

    topic.receive(copy(1, 20), copy(2, 40), make_message(3, payload(), topic="refunds"))
    shared_replay = OrderedReplay(
        topic.source, max_messages=1, shared_folder=str(tmp_path / "shared 100%")
    )
    assert collect_batches(replace(shared_replay, stop_after=1), "stopped") == [[1]]
    assert collect_batches(shared_replay, "other topic", "refunds") == [[3]]
    assert collect_batches(replace(shared_replay, max_messages=2), "other limit") == [
        [1, 2]
    ]
    topic.receive(copy(4, 0))
    assert collect_batches(replace(shared_replay, shared_folder=None), "stopped") == [
        [2]
    ]


def test_replay_handles_nulls_and_duplicate_ids(spark, tmp_path, topic):
    # Synthetic bad records: null timestamp, null payload, empty payload, duplicate row and null ID.
    bad_messages = [
        make_message(1, payload(), logged_at=None),
        make_message(2, None),
        make_message(3, b""),
        copy(4, 1),
        copy(4, 1),
    ]
    topic.receive(
        *bad_messages,
        make_payment_message(None, "Sap", 20),
        *(copy(message_id, 21) for message_id in range(5, 14)),
    )
    replayed = payments_ordered_replay(spark, str(tmp_path)).select(
        "replay_mode", "message_id", "batch_no"
    )
    common_rows = [
        (mode, *row)
        for mode in streams.REPLAY_MODES
        for row in [(4, 0), (4, 0), (None, 1)]
    ]
    assert_same_rows(
        replayed,
        [
            *common_rows,
            ("dedup", 1, 0),
            *(("gate", message_id, 1) for message_id in range(5, 14)),
        ],
    )


def test_replay_scans_batch_once_to_find_retries_and_once_to_write(
    spark, tmp_path, topic, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    original_write = RetryFilterSink.write

    def count_read(_):
        rows_read.add(1)
        return True

    counting_filter = F.udf(count_read, "boolean", useArrow=False).asNondeterministic()(
        "message_id"
    )
    monkeypatch.setattr(
        RetryFilterSink,
        "write",
        lambda sink, batch, *args: original_write(
            sink, batch.where(counting_filter), *args
        ),
    )
    topic.receive(
        *(
            make_payment_message(message_id, "Sap", 1000 * message_id)
            for message_id in range(6)
        )
    )
    topic.source = OrderedReplay(topic.source, max_messages=4, stop_after=1)
    topic.catch_up(DEDUP)
    assert (kept(topic, DEDUP), rows_read.value) == ([0, 1, 2, 3], 2 * 4)
    # Only the last message is close enough to the batch boundary to have a retry in a later batch.
    assert (
        spark.read.parquet(
            *map(str, tmp_path.glob("checkpoint/retries/*/*/*.parquet"))
        ).count()
        == 1
    )


@pytest.mark.parametrize("max_messages", [1, 3])
def test_replay_keeps_dedup_state_across_small_batches_restarts_and_crashes(
    topic, max_messages
):
    topic.receive(
        copy(1, 0),
        make_payment_message(2, "Sap", 580),
        copy(3, 600),
        copy(4, 1200),
        copy(5, 1800.000001),
        copy(6, 1820),
    )
    replay = OrderedReplay(topic.source, max_messages)
    for stop_after in (1, 2, None):
        topic.source = replace(replay, stop_after=stop_after)
        topic.catch_up(DEDUP)
        remove_last_commit(topic.checkpoint)
    assert kept(topic, DEDUP) == [1, 2, 5]


def test_replay_ignores_batch_boundaries_from_failed_sort(topic, monkeypatch):
    topic.receive(
        make_payment_message(1, "Sap", 5000), make_payment_message(2, "Sap", 9000)
    )
    topic.source = OrderedReplay(topic.source, max_messages=1)
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(VersionFolders, "write", lambda *_: 1 / 0)
        topic.catch_up(DEDUP)
    topic.receive(copy(3, 0), copy(4, 20))
    topic.catch_up(DEDUP)
    assert kept(topic, DEDUP) == [1, 2, 3]


def test_replay_resumes_without_saved_batch_boundaries(topic):
    topic.receive(copy(1, 0), copy(2, 20), copy(3, 700))
    topic.source = OrderedReplay(topic.source, max_messages=1, stop_after=1)
    with patch("ledgerwind.streaming.replay._note_cuts"):
        topic.catch_up(DEDUP)
    topic.source = replace(topic.source, stop_after=None)
    topic.catch_up(DEDUP)
    assert kept(topic, DEDUP) == [1, 3]


@pytest.mark.parametrize(("job", "expected"), [(GATE, [2, 3]), (DEDUP, [1, 2, 3])])
def test_batch_boundary_after_null_timestamps_sets_no_time_bound(topic, job, expected):
    topic.receive(
        make_payment_message(1, "Sap", 0, logged_at=None),
        make_payment_message(2, "Sap", 0),
        make_payment_message(3, "Sap", 1),
    )
    topic.source = OrderedReplay(topic.source, max_messages=1)
    topic.catch_up(job)
    assert kept(topic, job) == expected


def test_replay_aligned_with_gate_batches_skips_audit_lookup(topic):
    topic.receive(
        make_payment_message(1, "Sap", 0),
        make_payment_message(2, "Unisys", 20),
        make_payment_message(3, "Sap", 40),
    )
    topic.source = OrderedReplay(topic.source, max_messages=1)
    with patch.object(
        KeyedTable, "upsert", autospec=True, side_effect=KeyedTable.upsert
    ) as upsert_spy:
        topic.catch_up(GATE)
    plan = upsert_spy.call_args.args[1]._jdf.queryExecution().sparkPlan().toString()
    assert (kept(topic, GATE), upsert_spy.call_count) == ([1, 3], 3)
    assert "Join" not in plan and plan.count("FileScan") == 1


def test_replay_splitting_gate_batches_preserves_gate_decisions(spark, topic):
    ledgers = ["Sap", "Unisys", "Unisys", "Sap"]
    topic.receive(
        *(
            make_payment_message(message_id, ledger, 10 * message_id)
            for message_id, ledger in enumerate(ledgers)
        )
    )
    archive = topic.source
    # The second run reuses the first run's batch boundaries, regardless of its own settings.
    for source in (
        OrderedReplay(archive, 1, stop_after=1, interval_seconds=5),
        OrderedReplay(archive),
    ):
        topic.source = source
        topic.catch_up(GATE)
    audit = gate_audit_table(spark, f"{topic.checkpoint}/audit").read()
    assert_same_rows(
        audit.select("first_message_id", "payments", "written"), [(0, 2, 2), (2, 2, 0)]
    )
    assert kept(topic, GATE) == [0, 1]


def test_rewritten_micro_batch_is_compacted_once(spark, tmp_path, topic):
    topic.receive(copy(1, 0), copy(2, 0), copy(3, 20), copy(4, 40))
    replay = OrderedReplay(topic.source, max_messages=2)
    table_path = str(tmp_path / "table")
    for source, expected_count in [
        (replace(replay, stop_after=1), 2),
        (replay, 4),
        (replay, 4),
    ]:
        topic.source = source
        topic.catch_up(GATE)
        remove_last_commit(topic.checkpoint)
        assert (
            compact_gated_folder(spark, topic.output, table_path).count()
            == expected_count
        )
    assert len(spark.read.parquet(table_path).inputFiles()) == 2
