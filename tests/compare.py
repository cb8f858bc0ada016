"""Helpers for comparing Spark results with each other and with reference SQL queries."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from spendwright.crosscheck import build_statement
from spendwright.sources.schemas import INPUT_SCHEMAS


def connect(folder: str, **overrides: pa.Table):
    """Open an in-memory DuckDB over a folder's input tables, with optional table overrides."""
    connection = duckdb.connect()
    connection.execute("SET timezone = 'UTC'")
    for name, table in overrides.items():
        connection.register(name, table)
    for name in INPUT_SCHEMAS.keys() - overrides.keys():
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def run_sql(folder: str, sql: str, **overrides: pa.Table) -> pa.Table:
    return connect(folder, **overrides).sql(sql).to_arrow_table()


def run_reference_query(folder: str, name: str, **overrides: pa.Table) -> pa.Table:
    """Run the named query's reference SQL in DuckDB and return the result."""
    return run_sql(folder, build_statement(name), **overrides)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def normalize(value):
        return value.timestamp() if isinstance(value, datetime) else value

    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: tuple) -> list[tuple]:
        non_floats = [value for value, is_float in zip(row, float_mask) if not is_float]
        floats = [value for value, is_float in zip(row, float_mask) if is_float]
        return [(value is None, normalize(value)) for value in non_floats + floats]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _type_name(data_type: pa.DataType) -> str:
    return (
        "timestamp"
        if pa.types.is_timestamp(data_type)
        else str(data_type).replace("large_", "")
    )


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats approximately."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    columns = [
        [(f.name, _type_name(f.type)) for f in table.schema]
        for table in (actual, expected)
    ]
    assert columns[0] == columns[1], f"{columns[0]} != {columns[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_is_close, left, right)), f"{left} != {right}"


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) of a small DataFrame as sorted tuples."""
    return _sorted_rows(df.selectExpr(*(columns or ["*"])).toArrow())
