import csv
import json
import shutil
from itertools import product
from pathlib import Path
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from ledgerwind.plans.forecasts import forecast_export
from ledgerwind.plans.inputs import status_forecasts
from ledgerwind.runtime.folders import overwrite_output
from ledgerwind.runtime.frames import create_small_dataframe
from ledgerwind.runtime.scratch import (
    broadcast_if_small,
    materialize,
    create_scratch_folder,
    working_tables,
)
from ledgerwind.storage.batches import VersionFolders, batch_writer, read_batches
from ledgerwind.storage.compaction import CompactedTable
from ledgerwind.storage.csv_files import append_csv, export_csv, read_csv
from ledgerwind.storage.keyed_table import KeyedTable, list_superseded_folders
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import assert_same_rows, get_executed_plan

KEY_VALUE_SCHEMA = "key int, value int"


@pytest.mark.parametrize("header", [True, False])
def test_csv_round_trip_preserves_strings(spark, tmp_path, header):
    generated_strings = [
        "".join(characters) for characters in product('a ,"\\\n\r\x00', repeat=4)
    ]
    df = create_small_dataframe(
        spark,
        [(text, "x", text) for text in [None, *EDGE_CASE_STRINGS, *generated_strings]],
        "a string, b string, c string",
    )
    append_csv(df, str(tmp_path), header)
    assert_same_rows(
        read_csv(spark, str(tmp_path), "a string, b string, c string", header), df
    )


def test_headerless_csv_preserves_leading_byte_order_mark(spark, tmp_path):
    append_csv(
        create_small_dataframe(spark, [("\ufeffÅ", 1)], "a string, b int"),
        str(tmp_path),
        header=False,
    )
    assert read_csv(
        spark, str(tmp_path), "a string, b int", header=False
    ).collect() == [("\ufeffÅ", 1)]


@pytest.mark.parametrize(
    ("header", "schema"),
    [(True, "b string, a string"), (False, "a string, b string, c string")],
)
def test_csv_read_fails_on_schema_mismatch(spark, tmp_path, header, schema):
    append_csv(
        create_small_dataframe(spark, [("x", "y")], "a string, b string"),
        str(tmp_path),
        header,
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), schema, header).collect()


def test_append_does_not_modify_existing_files(spark, tmp_path):
    append_csv(spark.range(3), str(tmp_path))
    original_contents = {path: path.read_bytes() for path in tmp_path.glob("*.csv")}
    append_csv(spark.range(3), str(tmp_path))
    assert all(
        path.read_bytes() == content for path, content in original_contents.items()
    )
    assert read_csv(spark, str(tmp_path), "id bigint").count() == 6


def test_export_overwrites_previous_export_with_standard_csv(spark, tmp_path):
    export_csv(spark.range(100), str(tmp_path))
    vector_col = array_to_vector(F.array(F.lit(0.1), F.lit(0.0))).alias("vector")
    export_csv(
        spark.range(1).select(F.lit('a "b"').alias("text"), vector_col), str(tmp_path)
    )
    rows = [
        row
        for path in tmp_path.glob("*.csv")
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert rows == [{"text": 'a "b"', "vector": "[0.1,0.0]"}]


def test_export_rejects_target_with_unrelated_content(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            export_csv(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize("name", ["export", "export [v1] {a,b}"])
def test_export_rejects_previous_export_folder_with_unrelated_files(
    spark, tmp_path, name
):
    for _ in range(2):
        export_csv(spark.range(1), str(tmp_path / name))
    (tmp_path / name / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        export_csv(spark.range(1), str(tmp_path / name))


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_forecast_export_round_trips_exactly(spark, request, tables):
    input_dir = request.getfixturevalue(tables)

    def parse_probabilities(json_str):
        return json_str and [
            None if value is None else float(value) for value in json.loads(json_str)
        ]

    exported = [
        (*row[:-1], parse_probabilities(row.probability_json))
        for row in forecast_export(spark, input_dir).collect()
    ]
    assert sorted(map(repr, exported)) == sorted(
        repr(tuple(row)) for row in status_forecasts(spark, input_dir).collect()
    )


def test_batch_write_is_idempotent(spark, tmp_path):
    for batch_id in (0, 1, 1):
        batch_writer(spark.range(batch_id * 2, batch_id * 2 + 2), batch_id).parquet(
            str(tmp_path)
        )
    assert_same_rows(read_batches(spark, str(tmp_path), "id bigint"), spark.range(4))


def test_uncommitted_version_is_ignored_until_rewritten(spark, tmp_path):
    versions = VersionFolders(spark, str(tmp_path), "id bigint")
    versions.write(spark.range(1), 0)
    versions.write(spark.range(5), 1)
    # Simulate a restart after the first run crashed mid-write.
    (tmp_path / "version=1" / "_SUCCESS").unlink()
    versions = VersionFolders(spark, str(tmp_path), "id bigint")
    assert versions.latest().count() == 1
    versions.write(spark.range(2), 1)
    assert versions.latest().count() == 2


def test_cleanup_preserves_versions_from_previous_runs(spark, tmp_path):
    VersionFolders(spark, str(tmp_path), "id bigint").write(spark.range(1), 0)
    later_run = VersionFolders(spark, str(tmp_path), "id bigint")
    for version in (1, 2):
        later_run.write(spark.range(1), version)
    later_run.discard_before(2)
    assert later_run.versions() == [0, 2]


def test_keyed_table_upserts_match_dict_across_retries_and_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], changes_per_snapshot=2
    )
    expected = {}
    rng = Random(5)
    assert not table.exists() and table.read().collect() == []
    for version in range(8):
        changes = {
            key: rng.choice([None, version])
            for key in rng.sample([None, *range(6)], version % 4)
        }
        expected |= changes
        for _ in range(2):
            table.upsert(
                create_small_dataframe(spark, changes.items(), KEY_VALUE_SCHEMA),
                version,
            )
        assert_same_rows(table.read(), expected.items())
    assert sorted(path.name for path in (tmp_path / "snapshots").iterdir()) == [
        "version=3",
        "version=6",
    ]


def test_deleting_superseded_folders_reclaims_storage_without_data_loss(
    spark, tmp_path
):
    def open_table():
        return KeyedTable(
            spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], changes_per_snapshot=2
        )

    for key in range(11):
        open_table().upsert(
            create_small_dataframe(spark, [(key, key)], KEY_VALUE_SCHEMA)
        )
    for folder in list_superseded_folders(spark, str(tmp_path)):
        shutil.rmtree(folder)
    assert [
        len(list((tmp_path / name).iterdir())) for name in ("snapshots", "changes")
    ] == [2, 4]
    assert_same_rows(open_table().read(), [(key, key) for key in range(11)])


def test_compaction_ingests_each_file_exactly_once_after_crash(spark, tmp_path):
    source_dir = tmp_path / "csv 100%"
    table_dir = tmp_path / "table"
    for expected_count in (2, 4):
        append_csv(
            create_small_dataframe(spark, [(1, 1)] * 2, KEY_VALUE_SCHEMA),
            str(source_dir),
        )
        CompactedTable(spark, str(table_dir), KEY_VALUE_SCHEMA).absorb(str(source_dir))
        max(table_dir.glob("version=*/_SUCCESS")).unlink()
        table = CompactedTable(spark, str(table_dir), KEY_VALUE_SCHEMA)
        table.absorb(str(source_dir))
        assert table.read().collect() == [(1, 1)] * expected_count
    with pytest.raises(FileExistsError):
        CompactedTable(spark, str(source_dir), KEY_VALUE_SCHEMA).absorb(str(source_dir))


def test_compacted_table_is_read_without_join(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], partition_by=["value"]
    )
    for rows in ([(1, 1), (2, 1)], [(2, None)]):
        table.upsert(create_small_dataframe(spark, rows, KEY_VALUE_SCHEMA))
    table.compact()
    assert_same_rows(table.read(), [(1, 1), (2, None)])
    assert "Join" not in get_executed_plan(table.read())


def test_precedence_columns_override_upsert_order(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        ["key"],
        precedence=["value"],
        changes_per_snapshot=1,
    )
    for rows in ([(1, 5), (2, 5)], [(1, 3), (2, 7)], [(2, 6)], [(1, 4)]):
        table.upsert(create_small_dataframe(spark, rows, KEY_VALUE_SCHEMA))
    assert_same_rows(table.read(), [(1, 5), (2, 7)])


def test_writes_ignore_session_partition_overwrite_mode(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table_dir = str(tmp_path / "table")
    overwrite_dir = str(tmp_path / "replaced")
    for key in (1, 2):
        df = create_small_dataframe(session, [(key, key)], KEY_VALUE_SCHEMA)
        KeyedTable(
            session, table_dir, KEY_VALUE_SCHEMA, ["key"], partition_by=["value"]
        ).upsert(df)
        overwrite_output(session, df.write.partitionBy("value"), overwrite_dir)
    assert_same_rows(
        KeyedTable(session, table_dir, KEY_VALUE_SCHEMA, ["key"]).read(),
        [(1, 1), (2, 2)],
    )
    assert_same_rows(session.read.parquet(overwrite_dir), [(2, 2)])


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "table")


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        Path(checkpoint_dir).name in Path(file).parts
        for file in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_working_tables_are_deleted_on_context_exit(spark):
    with working_tables(spark) as store:
        files = [
            Path(file.removeprefix("file://"))
            for file in store(spark.range(3)).inputFiles()
        ]
        assert files and all(map(Path.exists, files))
    assert not any(map(Path.exists, files))


def test_broadcasts_only_within_size_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    fact_df = session.range(10)
    lookup_df = materialize(session.range(1000))
    assert "BroadcastHashJoin" in get_executed_plan(
        fact_df.join(broadcast_if_small(lookup_df), "id")
    )
    assert "BroadcastHashJoin" not in get_executed_plan(
        fact_df.join(broadcast_if_small(lookup_df, max_bytes=100), "id")
    )
