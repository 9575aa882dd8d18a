"""Assertion helpers for comparing Spark results with DuckDB results or explicit expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# These columns round a floating-point sum, so ties can round up or down depending on summation order.
ROUNDING_TOLERANCES = {
    "costo_promedio_consulta": 0.01,
    "costo_medio": 0.01,
    "edad_media": 0.01,
}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with one view per Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=tolerance * 1.001 + 1e-10
        )
    return actual == expected


def assert_rows(df: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` has exactly the expected rows in any order, comparing doubles to nine significant digits."""
    table = df if isinstance(df, pa.Table) else df.toArrow()
    actual = sorted(_to_rows(table), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:20]}"
    tolerances = [ROUNDING_TOLERANCES.get(name, 0.0) for name in table.column_names]
    for row, expected_row in zip(actual, expected):
        matches = row == expected_row or all(
            _values_match(*args)
            for args in zip(row, expected_row, tolerances, strict=True)
        )
        assert matches, f"{table.column_names}\n     got {row}\nexpected {expected_row}"


def _to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"array<{_type_name(data_type.value_type)}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``df`` has the schema and rows DuckDB returns for ``sql`` on the tables in ``data_dir``."""
    actual = df.toArrow()
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    schemas = [
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert_rows(actual, _to_rows(expected))
