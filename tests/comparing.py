"""Compare Spark results with each other and with DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.sources.dataset import SCHEMAS, get_table_location


def run_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            if Path(location := get_table_location(data_dir, name)).exists():
                connection.execute(f"CREATE VIEW {name} AS FROM '{location}'")
        return pa.table(connection.sql(sql)).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Collect columns as sorted tuples (scalars for a single column), with nulls first."""
    rows = sorted(
        (tuple(row.values()) for row in collect_rows(df.selectExpr(*columns))),
        key=_nulls_first_key,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns and rows match, ignoring row order and float rounding error."""
    actual, expected = (
        collect_rows(r) if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert len(actual) == len(expected)
    for row, expected_row in zip(_sort_rows(actual), _sort_rows(expected), strict=True):
        assert list(row) == list(expected_row)
        mismatches = {
            name: expected_row[name]
            for name in row
            if _values_differ(row[name], expected_row[name])
        }
        assert not mismatches, f"expected {mismatches} in {row}"


def _sort_rows(rows: list[dict]) -> list[dict]:
    float_columns = {
        name for row in rows for name, value in row.items() if isinstance(value, float)
    }
    sort_columns = sorted(
        rows[0] if rows else (), key=lambda name: name in float_columns
    )
    return sorted(
        rows, key=lambda row: _nulls_first_key(row[name] for name in sort_columns)
    )


def _nulls_first_key(values) -> list[tuple]:
    return [(value is not None, value) for value in values]


def _values_differ(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return not math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left != right
