from datetime import datetime, timezone

import pytest
from pyspark.sql.types import StructType

from ledgerwind.runtime.frames import create_small_dataframe
from ledgerwind.sources.headed_csv import read_csv_with_header
from ledgerwind.sources.messages import (
    MESSAGE_SCHEMA,
    KafkaBroker,
    MessageFiles,
    from_kafka_records,
)
from tests.samples import create_dataframe, make_message, payload
from tests.support import assert_same_rows, get_executed_plan


def test_kafka_reader_defaults_to_earliest_offset():
    options = KafkaBroker("broker:9092").reader_options("payments")
    assert options["kafka.bootstrap.servers"] == "broker:9092"
    assert (options["subscribe"], options["startingOffsets"]) == (
        "payments",
        "earliest",
    )
    assert (
        KafkaBroker("b", {"startingOffsets": "latest"}).reader_options("t")[
            "startingOffsets"
        ]
        == "latest"
    )


def test_kafka_records_are_mapped_to_message_schema(spark):
    logged_at = datetime(2025, 3, 9, 2, 30, 0, 123000)
    kafka_df = create_small_dataframe(
        spark,
        [
            (
                b"k",
                payload(),
                "payments",
                partition,
                5,
                logged_at.replace(tzinfo=timezone.utc),
                0,
            )
            for partition in (0, 3)
        ],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    messages_df = from_kafka_records(kafka_df)
    assert (
        messages_df.schema.simpleString()
        == StructType.fromDDL(MESSAGE_SCHEMA).simpleString()
    )
    expected = [
        ((partition << 48) + 5, "payments", partition, 5, logged_at, "k", payload())
        for partition in (0, 3)
    ]
    assert_same_rows(messages_df, expected)


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_reads_message_files_in_multiple_formats(spark, tmp_path, file_format):
    messages_df = create_dataframe(
        spark,
        [
            make_message(1, payload()),
            make_message(2, None),
            make_message(3, payload(), topic="refunds"),
        ],
    )
    messages_df.write.format(file_format).save(str(tmp_path / "log"))
    actual_df = MessageFiles(str(tmp_path / "log"), file_format).read(spark, "payments")
    assert_same_rows(actual_df, messages_df.where("topic = 'payments'"))


def test_topic_read_does_not_shuffle(spark, data_root):
    single_file_source = MessageFiles(
        str(data_root / "sf0.1" / "payment_messages.parquet")
    )
    assert "Exchange" not in get_executed_plan(
        single_file_source.read(spark, "refunds")
    )


def test_csv_schema_is_inferred_only_when_enabled(spark, tmp_path):
    (tmp_path / "a.csv").write_text(',wind,speed,diff\n1,20,1.5,NA\n2,25,"2",5\n')
    inferred_df = read_csv_with_header(spark, str(tmp_path), infer_types=True)
    assert inferred_df.dtypes == [
        ("_c0", "int"),
        ("wind", "int"),
        ("speed", "double"),
        ("diff", "string"),
    ]
    assert {
        dtype
        for _, dtype in read_csv_with_header(
            spark, str(tmp_path), infer_types=False
        ).dtypes
    } == {"string"}


@pytest.mark.parametrize("infer_types", [False, True])
def test_csv_read_fails_on_mismatched_headers(spark, tmp_path, infer_types):
    (tmp_path / "a.csv").write_text(",wind,speed\n1,20,1\n")
    (tmp_path / "b.csv").write_text(",speed,wind\n2,1,20\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv_with_header(spark, str(tmp_path), infer_types).collect()
