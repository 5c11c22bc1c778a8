"""Helpers for comparing results with their SQL definitions, ignoring row order."""

import io
import json
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from cashloom.definitions import build_sql_definition


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def plan_of(df: DataFrame) -> str:
    """Return the physical plan as text (the final plan if the DataFrame has been collected)."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        exact_key = [
            "float" if isinstance(value, float) else repr(value) for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(_normalize_value, rows), key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs hold the same multiset of rows. Only floats get a tolerance."""
    actual, expected = (
        _sort_rows(rows.collect() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}\nwanted {expected_row}\n({len(actual)} rows for {len(expected)})"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql_definition(result: DataFrame, query_name: str, data_dir) -> int:
    """Assert that the result's columns and rows match its SQL definition; return the row count."""
    columns = result.columns
    with connect(data_dir) as connection:
        expected = connection.sql(build_sql_definition(query_name))
        assert columns == expected.columns
        expected_rows = expected.fetchall()

    def normalize_json(row) -> list:
        """Normalize JSON columns so that formatting and key order don't affect the comparison."""
        return [
            (
                json.dumps(json.loads(value, parse_int=float), sort_keys=True)
                if column.endswith("_json")
                else value
            )
            for column, value in zip(columns, row)
        ]

    assert_same_rows(
        map(normalize_json, result.collect()), map(normalize_json, expected_rows)
    )
    return len(expected_rows)
