"""Helpers for comparing Spark results with each other and with DuckDB."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from wardline.feeds import FEEDS
from wardline.schemas import DIAGNOSIS_CODES, EVENT_FILES, FEED_MESSAGES

INPUT_TABLES = (
    *(feed.bronze for feed in FEEDS),
    FEED_MESSAGES,
    EVENT_FILES,
    DIAGNOSIS_CODES,
)


def connect_duckdb(input_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``input_dir``."""
    connection = duckdb.connect()
    for spec in INPUT_TABLES:
        path = Path(input_dir) / f"{spec.name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(spec.name)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with naive UTC timestamps regardless of the local time zone."""

    def strip_timezone(value: object) -> object:
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    return [
        tuple(map(strip_timezone, row.values())) for row in df.toArrow().to_pylist()
    ]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match, including duplicates, ignoring order and float rounding error."""
    left = _sorted_rows(actual)
    right = _sorted_rows(expected)
    for actual_row, expected_row in zip(left, right):
        assert _rows_equal(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row} ({len(left)} and {len(right)} rows)"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: Sequence) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(
        collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
        key=sort_key,
    )


def _rows_equal(left: Sequence, right: Sequence) -> bool:
    def values_equal(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        return a == b

    return len(left) == len(right) and all(map(values_equal, left, right))
