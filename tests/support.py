"""Comparing results with DuckDB and with plain Python."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    """Run a statement with every table of the folder as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection.execute(sql)


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    if value is None:
        return (0,)
    if isinstance(value, float):
        return 1, f"{value + 0.0:.6e}"
    return 1, value


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, collected), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """The same rows, equally often, in any order. Doubles may differ in their last digits."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for found, wanted in zip(actual, expected):
        assert _values_match(found, wanted), f"found {found}, wanted {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    result = run_sql(sql, data_dir)
    assert actual.columns == [column[0] for column in result.description]
    assert_same_rows(actual, result.fetchall())


def get_executed_plan(rows: DataFrame) -> str:
    """The plan as it really ran."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def remove_last_commit(checkpoint: str) -> None:
    """Leave a checkpoint as a crash does that strikes after a micro-batch is written and before it is recorded."""
    last = max(
        Path(checkpoint, "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
