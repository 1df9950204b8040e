import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer

from ledgerwind.operators import categories
from ledgerwind.operators.categories import CategoryIndex
from ledgerwind.operators.correlation import compute_correlations
from ledgerwind.operators.splits import random_split
from ledgerwind.operators.statistics import equal_frequency_boundaries
from ledgerwind.plans import storms
from ledgerwind.plans.inputs import training_data
from ledgerwind.runtime.frames import create_small_dataframe
from ledgerwind.storms.features import TASKS
from ledgerwind.storms.observations import (
    MEASUREMENTS,
    prepare_observations,
    read_observations,
)
from ledgerwind.storms.tracks import find_track_mismatches
from tests.samples import (
    OBSERVATION_SCHEMA,
    START_TIME,
    make_observations_csv,
    create_dataframe,
    make_observation,
)
from tests.support import assert_same_rows

CATEGORY_VALUES = ["b", "b", "b", "a", "a", "Z", "Z", " a", "\uffff", "🌿", None]


@pytest.mark.parametrize(
    "types",
    [
        {},
        {"infer_types": True},
        {"schema": OBSERVATION_SCHEMA.replace("row_no", "_c0")},
    ],
)
def test_prepared_observations_match_for_csv_and_table_inputs(spark, tmp_path, types):
    overrides = [
        {},
        {"diff": "NA"},
        {"latitude": "north"},
        {"observed_at": "soon"},
        {"latitude_p": "-12.7"},
    ]
    header, *lines = make_observations_csv(*overrides).splitlines()
    numbered_lines = [
        f'"",{header.title()}',
        *(f'"{row_no}",{line}' for row_no, line in enumerate(lines)),
        "5,short",
    ]
    (tmp_path / "storms.csv").write_text("\n".join(numbered_lines))
    csv_df = prepare_observations(
        read_observations(spark, str(tmp_path), "csv", **types)
    )
    table_df = prepare_observations(
        create_dataframe(
            spark,
            [make_observation(0), make_observation(4, **overrides[4])],
            OBSERVATION_SCHEMA,
        )
    )
    assert csv_df.dtypes == table_df.dtypes
    assert_same_rows(csv_df, table_df)


def test_inferred_timestamps_are_not_shifted_by_session_time_zone(spark, tmp_path):
    header, line = make_observations_csv({}).splitlines()
    (tmp_path / "storms.csv").write_text(f",{header}\n1,{line}\n")
    prepared_df = prepare_observations(
        read_observations(spark, str(tmp_path), "csv", infer_types=True)
    )
    assert prepared_df.first().observed_at == make_observation(1)["observed_at"]


def test_track_audit_uses_latest_version_of_previous_observation(spark):
    def make_track_point(row_no, hours, **overrides):
        defaults = {"maximumwind_p": "50", "diff": "0", "persistence": "0"}
        return make_observation(
            row_no,
            observed_at=START_TIME + timedelta(hours=hours),
            **defaults | overrides,
        )

    track = [
        make_track_point(1, 0),
        make_track_point(2, 6),
        make_track_point(3, 12, persistence="NA"),
        make_track_point(4, 18, longitude_p="-61"),
        make_track_point(5, 30, diff="99"),
    ]
    revised_point = make_track_point(6, 6, maximumwind=55, latitude=math.nan)
    unrelated_points = [
        make_track_point(7, 12, storm_id="s1", diff="99"),
        make_track_point(8, 0, storm_id=None),
        make_track_point(9, 6, storm_id=None, diff="99"),
    ]
    mismatches_df = find_track_mismatches(
        create_dataframe(
            spark, [*track, revised_point, *unrelated_points], OBSERVATION_SCHEMA
        )
    )
    expected = [
        (6, "diff", 0, 5),
        (3, "maximumwind_p", 50, 55),
        (3, "diff", 0, -5),
        (4, "longitude_p", -61, -60),
    ]
    assert_same_rows(mismatches_df.drop("storm_id", "observed_at"), expected)


@pytest.mark.parametrize("limit", [categories.MAX_BROADCAST_CATEGORIES, 2])
def test_small_and_large_category_indexes_match_string_indexer(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(categories, "MAX_BROADCAST_CATEGORIES", limit)
    words_df = create_small_dataframe(spark, zip(CATEGORY_VALUES), "word string")
    labels = StringIndexer(inputCol="word", outputCol="code").fit(words_df).labels
    assert labels == ["b", "Z", "a", " a", "\uffff", "🌿"]
    CategoryIndex.fit(words_df, "word").save(str(tmp_path / "codes"))
    index = CategoryIndex.load(spark, str(tmp_path / "codes"))
    assert_same_rows(
        index.codes,
        [(word, code, CATEGORY_VALUES.count(word)) for code, word in enumerate(labels)],
    )
    encoded_df = index.encode(
        create_small_dataframe(spark, [["a"], ["A"]], "word string"), "word", "number"
    )
    assert_same_rows(
        index.decode(encoded_df, "number", "again"), [("a", 2, "a"), ("A", None, None)]
    )


@pytest.mark.parametrize("task", TASKS, ids=lambda task: task.name)
def test_training_examples_match_reported_feature_vectors(spark, odd_dir, task):
    examples = training_data(spark, odd_dir).examples(task).collect()
    reported_df = (
        storms.storm_feature_vectors(spark, odd_dir)
        .where(f"task = '{task.name}'")
        .drop("task")
    )
    assert_same_rows(
        [(row.row_no, row.label, row.features.toArray().tolist()) for row in examples],
        reported_df,
    )


def test_random_splits_are_complete_unbiased_and_independent(spark, data_dir):
    statuses = dict(
        storms.storm_prepare(spark, data_dir).select("row_no", "status").collect()
    )
    rows = storms.storm_random_split(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (seed, row_no) for seed in (1, 2) for row_no in statuses
    )
    train_flags = defaultdict(list)
    subsets_by_row = defaultdict(set)
    for seed, row_no, subset in rows:
        subsets_by_row[row_no].add(subset)
        for group in (None, statuses[row_no]):
            train_flags[seed, group].append(subset == "train")
    assert all(
        abs(sum(group) - 0.7 * len(group)) <= 2.5 * math.sqrt(len(group))
        for group in train_flags.values()
    )
    same_subset_count = sum(len(subsets) == 1 for subsets in subsets_by_row.values())
    assert abs(same_subset_count - 0.58 * len(statuses)) <= 2.5 * math.sqrt(
        len(statuses)
    )


def test_seeded_split_is_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        random_split(spark.range(0, 2000, numPartitions=n), "id", 9, (1, 3))
        for n in (1, 7)
    )
    assert_same_rows(single_partition_df, multi_partition_df)
    assert single_partition_df.where("subset = 'train'").count() == pytest.approx(
        500, abs=80
    )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_feature_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    prepared = storms.storm_prepare(spark, input_dir).collect()
    values = {
        name: sorted(row[name] for row in prepared) for name in MEASUREMENTS if prepared
    }
    quantiles = storms.storm_feature_quantiles(spark, input_dir).collect()
    tolerance = 0.001 * len(prepared) + 1
    assert sorted(row[:2] for row in quantiles) == sorted(
        (name, cut_no) for name in values for cut_no in range(1, 32)
    )
    for name, cut_no, observation_count, value in quantiles:
        min_rank = bisect_left(values[name], value) + 1
        max_rank = bisect_right(values[name], value)
        assert observation_count == len(prepared) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= observation_count * cut_no / 32
            <= max_rank + tolerance
        )


def test_feature_quantiles_are_accurate_across_many_partitions(spark):
    quantiles = equal_frequency_boundaries(
        spark.range(0, 640_000, numPartitions=100), ["id"], 32
    ).collect()
    assert [row.cut_value for row in quantiles] == [
        pytest.approx(20_000 * cut_no, abs=640) for cut_no in range(1, 32)
    ]


def test_correlations_handle_large_offsets_and_constant_columns(spark):
    columns = [
        "1e9 + id AS a",
        "1e9 - id + 9000 * sin(id) AS b",
        "0.1D AS c",
        "int(id / 25000) AS d",
    ]
    df = spark.range(0, 75_000, numPartitions=3).selectExpr(*columns)
    matrix = np.corrcoef(np.array(df.drop("c").collect()).T)
    expected = {
        "ab": matrix[0, 1],
        "ad": matrix[0, 2],
        "bd": matrix[1, 2],
        "ac": None,
        "bc": None,
        "cd": None,
    }
    assert_same_rows(
        compute_correlations(df, "abcd"),
        [(*pair, 75_000, value) for pair, value in expected.items()],
    )
