"""Helpers for comparing job output with DuckDB reference results from the same sources."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from landfall.sources.catalog import DATA_SETS, SOURCES

TABLES = [source.name for source in SOURCES] + [source.delivery for source in DATA_SETS]


def run_sql(sql: str, source_dir: str) -> pa.Table:
    """Run ``sql`` over views of the Parquet tables in ``source_dir``."""
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.sql(f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def to_sorted_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(actual: pa.Table | DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match within floating-point tolerance, ignoring order."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = _sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: pa.Table | DataFrame, sql: str, source_dir: str) -> None:
    """Assert that ``actual`` has the same columns, types and rows as the result of ``sql``."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = run_sql(sql, source_dir)
    assert actual.column_names == expected.column_names, expected.column_names
    assert actual.schema.types == expected.schema.types, expected.schema.types
    assert_rows(actual, to_sorted_tuples(expected))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.10g}"))
    return (1, value)


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float | int):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
