"""Helpers to compare query results regardless of row order and run reference SQL in DuckDB."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows of a DataFrame as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the result of a DuckDB query."""
    columns, expected = run_sql(query, data_dir)
    assert df.columns == columns
    assert_same_rows(df, expected)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert equal rows in any order, with an absolute or relative float tolerance of 1e-9."""
    left, right = (
        sorted(
            collect_rows(side) if isinstance(side, DataFrame) else side, key=_sort_key
        )
        for side in (actual, expected)
    )
    for actual_row, expected_row in zip(left, right):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} ({len(left)} and {len(right)} rows)"
    assert len(left) == len(right)


def _is_nested(value: object) -> bool:
    return isinstance(value, (list, tuple))


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key from the non-float scalar columns, which identify rows in every result."""
    key_values = (
        value for value in row if not isinstance(value, float) and not _is_nested(value)
    )
    return tuple(repr(value) for value in key_values)


def _values_match(left: object, right: object) -> bool:
    if _is_nested(left) and _is_nested(right):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right
