"""Assertion helpers for comparing DataFrames with each other and with DuckDB query results."""

import re
from collections.abc import Iterable

import duckdb
import pytest
from pyspark.sql import DataFrame

from ledgerhound.sources.inputs import INPUT_SCHEMAS, input_path

# Compatible Spark types for each DuckDB type. DuckDB widens integers more readily than Spark.
SPARK_TYPES = {
    "VARCHAR": {"string"},
    "BOOLEAN": {"boolean"},
    "DOUBLE": {"double"},
    "INTEGER": {"int"},
}
SPARK_TYPES |= dict.fromkeys(["BIGINT", "HUGEINT"], {"int", "bigint"})


def _execute(
    data_dir: str, sql: str, tables: Iterable[str]
) -> tuple[list[str], list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(input_path(data_dir, name)).create_view(name)
        result = connection.sql(sql)
        return result.columns, [str(dtype) for dtype in result.types], result.fetchall()


def run_sql(
    data_dir: str, sql: str, tables: Iterable[str] = INPUT_SCHEMAS
) -> tuple[list[str], list[tuple]]:
    columns, _, rows = _execute(data_dir, sql, tables)
    return columns, rows


def is_same_type(spark_type: str, duckdb_type: str) -> bool:
    """Check type compatibility. Decimals are compared by scale only, as the precision of a sum is engine-specific."""
    if duckdb_type.startswith("DECIMAL"):
        return (
            spark_type.startswith("decimal")
            and spark_type.split(",")[1] == duckdb_type.split(",")[1]
        )
    return spark_type in SPARK_TYPES[duckdb_type]


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values, since floats may differ by rounding error."""

    def sort_key(row: tuple) -> list[tuple]:
        return [
            () if value is None or isinstance(value, float) else (value,)
            for value in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert row == tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )


def assert_same_rows(actual, expected) -> None:
    assert_rows_equal(sort_rows(actual), sort_rows(expected))


def assert_matches_sql(
    actual: DataFrame, data_dir: str, sql: str, tables: Iterable[str] = INPUT_SCHEMAS
) -> None:
    """Assert that columns, types and rows match the SQL result. A top-level ORDER BY also enforces row order."""
    columns, types, expected = _execute(data_dir, sql, tables)
    assert actual.columns == columns
    assert not [
        (*field, sql_type)
        for field, sql_type in zip(actual.dtypes, types)
        if not is_same_type(field[1], sql_type)
    ]
    top_level_sql = sql
    while "(" in top_level_sql:
        top_level_sql = re.sub(r"\([^()]*\)", "", top_level_sql)
    if "ORDER BY" in top_level_sql:
        assert_rows_equal([tuple(row) for row in actual.collect()], expected)
    else:
        assert_same_rows(actual, expected)
