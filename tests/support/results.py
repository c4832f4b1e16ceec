"""Helpers for collecting, normalizing and comparing results from Spark, DuckDB and files."""

import json
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pytest

from tests.support.shop import SCHEMAS


def records(df):
    """Collect a DataFrame's rows as dicts."""
    return df.toArrow().to_pylist()


def rows(df):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return normalize_and_sort_rows(record.values() for record in records(df))


def normalize_and_sort_rows(input_rows):
    """Return tuples sorted by their non-float values, with timezone-aware timestamps converted to naive UTC."""

    def normalize(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime) and value.tzinfo
            else value
        )

    def sort_key(row):
        return [
            (value is None, 0 if value is None or isinstance(value, float) else value)
            for value in row
        ]

    return sorted((tuple(map(normalize, row)) for row in input_rows), key=sort_key)


def sql(data_dir, query):
    """Run a DuckDB query over a data directory and return the column names and sorted rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(query)
        return result.columns, normalize_and_sort_rows(result.fetchall())


def sql_rows(data_dir, query):
    return sql(data_dir, query)[1]


def assert_same_rows(actual, expected):
    """Assert that rows match in order: floats within a relative tolerance of 1e-9, other values exactly."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )


def drop_null_fields(value):
    """Recursively drop null fields from the objects in a JSON value."""
    if isinstance(value, dict):
        return {
            name: drop_null_fields(child)
            for name, child in value.items()
            if child is not None
        }
    return (
        [drop_null_fields(element) for element in value]
        if isinstance(value, list)
        else value
    )


def read_json_lines(directory):
    """Read the JSON Lines records from a directory's part files."""
    parts = sorted(Path(directory).glob("part-*"))
    return [
        json.loads(line) for part in parts for line in part.read_bytes().splitlines()
    ]


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
